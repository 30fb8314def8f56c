"""Survival task: passenger tables to features, reports and submissions.

Each public function of the form ``name(spark, data_dir)`` is one job over
the task's tables in ``data_dir``.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.functions.casts import u32_saturate, u32_wrap
from tabforge.functions.metrics import accuracy
from tabforge.operators.columns import drop_columns
from tabforge.operators.correlation import THRESHOLD, pearson
from tabforge.operators.features import fill_constant, fill_mean
from tabforge.operators.joins import attach_one_to_one, unmatched_right_keys
from tabforge.operators.profile import profile_report
from tabforge.operators.rows import first_rows, last_rows
from tabforge.plans.preparation import Prepared, Roles, prepare_table, roles_from_table
from tabforge.sources.csv import declared_schema, read_csv, write_csv
from tabforge.sources.tables import read_table, task_template
from tabforge.workspace import balanced, run_folder, written

log = logging.getLogger(__name__)

KEY, LABEL = "PassengerId", "Survived"

# Column roles of the passenger tables (the same as the task's role list).
ROLES = Roles(
    key=KEY, label=LABEL,
    numeric=["Age", "Fare", "SibSp", "Parch"],
    categorical=["Pclass", "Sex", "Embarked"],
    dropped=["Name", "Ticket", "Cabin"],
    fills={"Age": "mean", "Fare": "0", "Embarked": "S"},
)

# Model features of the survival jobs, in order.
MODEL_FEATURES = ["Pclass_1", "Pclass_3", "Fare", "Sex_female", "Sex_male",
                  "Embarked_C", "Embarked_S"]


def prepare(df: DataFrame) -> Prepared:
    """Prepare one passenger table on its own statistics (duplicates once)."""
    return prepare_table(df, ROLES)


def model_frame(df: DataFrame) -> DataFrame:
    """``PassengerId, [Survived], features`` with the seven model features."""
    p = prepare(df)
    keep = [KEY] + ([LABEL] if LABEL in p.df.columns else [])
    return p.df.select(*keep, p.select(MODEL_FEATURES).alias("features"))


def templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Template labels of the passenger task as ``(PassengerId, label int)``."""
    return task_template(spark, data_dir, "passengers").select(
        F.col("id").alias(KEY), F.col("target").cast("int").alias("label"))


# --- cleaning ----------------------------------------------------------------

def constant_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test passengers with a missing port set to 'S' and a missing fare to 0."""
    test = read_table(spark, data_dir, "passenger_test")
    filled = fill_constant(test, {"Embarked": "S", "Fare": 0.0})
    return filled.select(KEY, "Embarked", "Fare")


def mean_imputation(spark: SparkSession, data_dir: str, fit_on_test: bool = False) -> DataFrame:
    """Test passengers with Age and Fare nulls replaced by means of the training table.

    ``fit_on_test`` fits the means on the test table itself instead.
    """
    train = read_table(spark, data_dir, "passenger_train")
    test = read_table(spark, data_dir, "passenger_test")
    filled = fill_mean(test, ["Age", "Fare"], fit_on=test if fit_on_test else train)
    return filled.select(KEY, "Age", "Fare")


def prepared_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long feature table ``(source, PassengerId, feature, value)`` of both tables.

    Also written as Parquet under the run folder for reuse.
    """
    parts = []
    for source in ("train", "test"):
        p = prepare(read_table(spark, data_dir, f"passenger_{source}"))
        parts.append(p.long().select(F.lit(source).alias("source"), KEY, "feature", "value"))
    out = parts[0].unionByName(parts[1])
    path = run_folder(spark, "passenger_prepared_features")
    out.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def role_driven_preparation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training features prepared from the declared column roles of the task."""
    roles = roles_from_table(read_table(spark, data_dir, "column_roles"), "passengers")
    p = prepare_table(read_table(spark, data_dir, "passenger_train"), roles)
    return p.long().select(roles.key, "feature", "value")


def feature_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of every prepared training feature with survival; ``selected`` above 0.2."""
    p = prepare(read_table(spark, data_dir, "passenger_train"))
    y = F.col(LABEL).cast("double")
    aggs = []
    for i, _ in enumerate(p.names):
        x = F.col("features")[i]
        aggs += [pearson(x, y).alias(f"r{i}"), F.regr_count(y, x).alias(f"n{i}")]
    row = p.df.agg(*aggs)
    out = row.select(F.inline(F.array(*[
        F.struct(F.lit(n).alias("feature"), F.col(f"r{i}").alias("r"), F.col(f"n{i}").alias("n"))
        for i, n in enumerate(p.names)
    ])))
    return out.select(
        "feature", "r",
        F.coalesce(F.abs(F.col("r")) > THRESHOLD, F.lit(False)).alias("selected"), "n")


# --- looks and bundles ---------------------------------------------------------

def first_test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_rows(read_table(spark, data_dir, "passenger_test"), KEY, 10)


def last_test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return last_rows(read_table(spark, data_dir, "passenger_test"), KEY, 3)


def test_rows_with_template(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every test row with its template value; a repeated template id fails the job.

    Template ids without a test row are counted and logged.
    """
    test = read_table(spark, data_dir, "passenger_test")
    tmpl = task_template(spark, data_dir, "passengers")
    missing = unmatched_right_keys(test, tmpl, KEY, "id")
    log.info("passenger template ids without a test row: %d", missing)
    out = attach_one_to_one(test.select(KEY), tmpl, KEY, "id", ["target"], unique_left=False)
    return out.select(KEY, F.col("target").alias("template_target"))


def keyed_column_attach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test passengers with the template target attached by key, one to one."""
    test = read_table(spark, data_dir, "passenger_test").select(KEY, "Sex")
    tmpl = task_template(spark, data_dir, "passengers")
    return attach_one_to_one(test, tmpl, KEY, "id", ["target"]).select(KEY, "Sex", "target")


def prediction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of a class-based rule (upper classes survive) against template labels."""
    test = read_table(spark, data_dir, "passenger_test")
    pred = test.select(KEY, F.when(F.col("Pclass").isin(1, 2), 1).otherwise(0).alias("prediction"))
    joined = pred.join(templates(spark, data_dir), KEY)
    return joined.agg(F.count(F.lit(1)).alias("n"),
                      accuracy(F.col("label"), F.col("prediction")).alias("accuracy"))


def table_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exploratory profile of the training table as ``(column, statistic, value)``."""
    train = read_table(spark, data_dir, "passenger_train")
    return profile_report(train, ["Age", "Fare", "SibSp", "Parch"])


def unsigned_truncation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Network inputs as unsigned 32-bit values: doubles saturate, integers wrap."""
    passengers = read_table(spark, data_dir, "passenger_test").select(
        F.lit("passenger_test").alias("source"), F.col(KEY).alias("row_id"),
        u32_saturate(F.col("Fare")).alias("fare_u32"), u32_saturate(F.col("Age")).alias("age_u32"),
        F.lit(None).cast("bigint").alias("systolic_u32"))
    smokers = read_table(spark, data_dir, "smoker_test").select(
        F.lit("smoker_test").alias("source"), F.col("id").alias("row_id"),
        F.lit(None).cast("bigint").alias("fare_u32"), F.lit(None).cast("bigint").alias("age_u32"),
        u32_wrap(F.col("systolic")).alias("systolic_u32"))
    return passengers.unionByName(smokers)


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training table as CSV with a header and read it back under its schema."""
    train = read_table(spark, data_dir, "passenger_train")
    path = write_csv(train, run_folder(spark, "passenger_csv") + "/passenger_train.csv")
    return read_csv(spark, path, declared_schema(train))


# --- models ---------------------------------------------------------------------------

FEATURE_COLS = [f"f{i}" for i in range(len(MODEL_FEATURES))]


def _wide(df: DataFrame) -> DataFrame:
    return df.select("*", *[F.col("features")[i].alias(c) for i, c in enumerate(FEATURE_COLS)])


def knn_predictions(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """3-nearest-neighbour survival class per distinct test passenger."""
    from tabforge.operators.knn import knn_classify

    train = _wide(model_frame(read_table(spark, data_dir, "passenger_train")))
    test = _wide(model_frame(read_table(spark, data_dir, "passenger_test")))
    pred = knn_classify(train, test, KEY, KEY, FEATURE_COLS, LABEL, k=k, exact=True)
    return pred.select(KEY, F.coalesce("prediction", F.lit(0)).cast("int").alias(LABEL))


def knn_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    from tabforge.plans.submission import write_submission

    return write_submission(spark, knn_predictions(spark, data_dir), "passenger_knn_submission")


def forest_predictions(spark: SparkSession, data_dir: str, trees: int = 100,
                       seed: int = 11) -> DataFrame:
    """Survival class per distinct test passenger from a 100-tree forest."""
    from tabforge.plans.forest import fit_forest, forest_scores

    train = _wide(model_frame(read_table(spark, data_dir, "passenger_train")))
    test = _wide(model_frame(read_table(spark, data_dir, "passenger_test")))
    model = fit_forest(train, FEATURE_COLS, LABEL, trees=trees, seed=seed)
    scored = forest_scores(model, test, KEY, FEATURE_COLS)
    return scored.select(KEY, F.col("prediction").cast("int").alias(LABEL))


def forest_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    from tabforge.plans.submission import write_submission

    return write_submission(spark, forest_predictions(spark, data_dir), "passenger_forest_submission")


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the kNN and forest predictions against the template labels, ranked."""
    labels = templates(spark, data_dir)
    parts = []
    for name, pred in (("knn", knn_predictions(spark, data_dir)),
                       ("forest", forest_predictions(spark, data_dir))):
        joined = pred.join(labels, KEY)
        parts.append(joined.agg(F.count(F.lit(1)).alias("n"),
                                accuracy(F.col("label"), F.col(LABEL)).alias("accuracy"))
                     .select(F.lit(name).alias("model"), "n", "accuracy"))
    both = parts[0].unionByName(parts[1])
    from pyspark.sql import Window
    return both.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("accuracy").desc_nulls_last(), "model"))
    ).select("model", "n", "accuracy", F.col("rank").cast("int"))


def column_dropping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows without columns that no model uses.

    Identifying columns go where the table has them, exact in case; ``Cabin``
    must be there.
    """
    train = read_table(spark, data_dir, "passenger_train")
    kept = drop_columns(train, ["PassengerId", "Name", "Ticket", "sex"])
    return drop_columns(kept, ["Cabin"], strict=True)


# --- perceptron under an accuracy gate -------------------------------------------------------

MLP_HIDDEN = (512, 256)
MLP_RATE = 0.001
MLP_PASSES = 500
STOP_ACCURACY = 0.90
GATE_ACCURACY = 0.89


def _mlp_rows(spark: SparkSession, data_dir: str, unsigned: bool = False) -> DataFrame:
    """Training rows (role 0) and template-labelled test rows (role 1) for the network."""
    from tabforge.functions.casts import u32_saturate

    train = model_frame(read_table(spark, data_dir, "passenger_train"))
    test = model_frame(read_table(spark, data_dir, "passenger_test"))
    feats = F.col("features")
    if unsigned:
        feats = F.transform(feats, lambda v: u32_saturate(v).cast("double"))
    rows = train.select(feats.alias("x"), F.col(LABEL).cast("int").alias("y"), F.lit(0).alias("role"))
    ev = test.join(templates(spark, data_dir), KEY).select(
        feats.alias("x"), F.col("label").alias("y"), F.lit(1).alias("role"))
    return balanced(rows.unionByName(ev)).cache()


def gated_training(spark: SparkSession, data_dir: str, attempts: int = 5, seed: int = 1,
                   max_passes: int = MLP_PASSES, unsigned: bool = False):
    """Train until a model reaches the gate accuracy, from fresh seeded weights each attempt.

    Returns the accepted (or last) model, one record per attempt and the
    per-pass history of every attempt.  Only a failed gate is retried.
    """
    from tabforge.plans.training import full_batch_descent

    rows = _mlp_rows(spark, data_dir, unsigned)
    records, history, model = [], [], None
    for attempt in range(1, attempts + 1):
        s = seed * 1000 + attempt
        model, passes = full_batch_descent(rows, len(MODEL_FEATURES), MLP_HIDDEN, MLP_RATE,
                                           max_passes, s, stop_above=STOP_ACCURACY)
        acc = passes[-1].get("accuracy") if passes else None
        ok = acc is not None and acc >= GATE_ACCURACY
        records.append((attempt, s, None if acc is None else float(acc), bool(ok)))
        history += [(attempt, int(p["pass"]), float(p["loss"]),
                     None if p.get("accuracy") is None else float(p["accuracy"])) for p in passes]
        if ok:
            break
    if not records[-1][3]:
        log.warning("no passenger network reached accuracy %.2f in %d attempts",
                    GATE_ACCURACY, attempts)
    rows.unpersist()
    return model, records, history


def accuracy_gated_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per training attempt: seed, accuracy reached and whether it passed the gate."""
    _, records, _ = gated_training(spark, data_dir)
    return spark.createDataFrame(records, "attempt int, seed bigint, accuracy double, accepted boolean")


HISTORY_SCHEMA = "attempt int, epoch int, loss double, accuracy double"


def mlp_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loss before and template accuracy after every pass of each gated training attempt, written as a table."""
    _, _, history = gated_training(spark, data_dir)
    return written(spark.createDataFrame(history, HISTORY_SCHEMA), "passenger_mlp_history")


def mlp_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival class per test passenger from the gated perceptron, written as a submission."""
    from tabforge.plans.submission import write_submission
    from tabforge.plans.mlp_scoring import score_mlp

    model, _, history = gated_training(spark, data_dir)
    written(spark.createDataFrame(history, HISTORY_SCHEMA), "passenger_mlp_history")
    test = model_frame(read_table(spark, data_dir, "passenger_test"))
    scored = score_mlp(test, model, KEY, "features").select(KEY, F.col("prediction").alias(LABEL))
    return write_submission(spark, scored, "passenger_mlp_submission")


# --- reference SQL (DuckDB, tables registered as views under their names) -----------------

_TEMPLATE = "(SELECT id, target FROM submission_templates WHERE competition = 'passengers')"

COLUMN_DROPPING_SQL = """
SELECT Survived, Pclass, Sex, Age, SibSp, Parch, Fare, Embarked FROM passenger_train
"""

CONSTANT_FILL_SQL = """
SELECT PassengerId, coalesce(Embarked, 'S') AS Embarked, coalesce(Fare, 0.0) AS Fare
FROM passenger_test
"""

MEAN_IMPUTATION_SQL = """
SELECT PassengerId,
       coalesce(Age, (SELECT avg(Age) FROM passenger_train)) AS Age,
       coalesce(Fare, (SELECT avg(Fare) FROM passenger_train)) AS Fare
FROM passenger_test
"""

KEYED_COLUMN_ATTACH_SQL = f"""
SELECT t.PassengerId, t.Sex, s.target
FROM passenger_test t LEFT JOIN {_TEMPLATE} s ON s.id = t.PassengerId
"""

TEST_ROWS_WITH_TEMPLATE_SQL = f"""
SELECT t.PassengerId, s.target AS template_target
FROM passenger_test t LEFT JOIN {_TEMPLATE} s ON s.id = t.PassengerId
"""

PREDICTION_ACCURACY_SQL = f"""
SELECT count(*)::BIGINT AS n,
       avg(CASE WHEN (CASE WHEN t.Pclass IN (1, 2) THEN 1 ELSE 0 END) = trunc(s.target)
                THEN 1.0 ELSE 0.0 END) AS accuracy
FROM passenger_test t JOIN {_TEMPLATE} s ON s.id = t.PassengerId
"""

FIRST_ROWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY PassengerId) AS INTEGER) AS rank, *
FROM (SELECT * FROM passenger_test ORDER BY PassengerId LIMIT 10)
"""

LAST_ROWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY PassengerId) AS INTEGER) AS rank, *
FROM (SELECT * FROM passenger_test ORDER BY PassengerId DESC LIMIT 3)
"""

UNSIGNED_TRUNCATION_SQL = """
SELECT 'passenger_test' AS source, PassengerId AS row_id,
       CASE WHEN Fare IS NULL THEN NULL WHEN isnan(Fare) THEN 0
            ELSE CAST(floor(least(greatest(Fare, 0.0), 4294967295.0)) AS BIGINT) END AS fare_u32,
       CASE WHEN Age IS NULL THEN NULL WHEN isnan(Age) THEN 0
            ELSE CAST(floor(least(greatest(Age, 0.0), 4294967295.0)) AS BIGINT) END AS age_u32,
       CAST(NULL AS BIGINT) AS systolic_u32
FROM passenger_test
UNION ALL
SELECT 'smoker_test', id, NULL, NULL,
       ((systolic % 4294967296) + 4294967296) % 4294967296
FROM smoker_test
"""

CSV_ROUND_TRIP_SQL = "SELECT * FROM passenger_train"

# Prepared passenger rows of one table: duplicates once, Age mean, Fare 0, port 'S'.
_PREPARED = """
d_{t} AS (SELECT DISTINCT * FROM passenger_{t}),
p_{t} AS (
  SELECT PassengerId, coalesce(Age, (SELECT avg(Age) FROM d_{t})) AS Age,
         coalesce(Fare, 0.0) AS Fare, CAST(SibSp AS DOUBLE) AS SibSp,
         CAST(Parch AS DOUBLE) AS Parch, CAST(Pclass AS VARCHAR) AS Pclass, Sex,
         coalesce(Embarked, 'S') AS Embarked {label}
  FROM d_{t}),
lv_{t} AS (SELECT DISTINCT 'Pclass' AS c, Pclass AS v FROM p_{t}
           UNION SELECT DISTINCT 'Sex', Sex FROM p_{t}
           UNION SELECT DISTINCT 'Embarked', Embarked FROM p_{t}),
long_{t} AS (
  SELECT PassengerId, 'Age' AS feature, Age AS value {label} FROM p_{t}
  UNION ALL SELECT PassengerId, 'Fare', Fare {label} FROM p_{t}
  UNION ALL SELECT PassengerId, 'SibSp', SibSp {label} FROM p_{t}
  UNION ALL SELECT PassengerId, 'Parch', Parch {label} FROM p_{t}
  UNION ALL
  SELECT PassengerId, lv.c || '_' || lv.v,
         CASE WHEN (CASE lv.c WHEN 'Pclass' THEN p.Pclass WHEN 'Sex' THEN p.Sex
                    ELSE p.Embarked END) = lv.v THEN 1.0 ELSE 0.0 END {plabel}
  FROM p_{t} p, lv_{t} lv)
"""


def _prepared(t: str, label: bool) -> str:
    return _PREPARED.format(t=t, label=", Survived" if label else "",
                            plabel=", p.Survived" if label else "")


PREPARED_FEATURES_SQL = "WITH " + _prepared("train", False) + "," + _prepared("test", False) + """
SELECT 'train' AS source, PassengerId, feature, value FROM long_train
UNION ALL
SELECT 'test', PassengerId, feature, value FROM long_test
"""

ROLE_DRIVEN_PREPARATION_SQL = "WITH " + _prepared("train", False) + """
SELECT PassengerId, feature, value FROM long_train
"""

FEATURE_REPORT_SQL = "WITH " + _prepared("train", True) + """,
r AS (SELECT feature, corr(value, Survived) AS r, count(*) AS n FROM long_train GROUP BY feature)
SELECT feature, CASE WHEN isnan(r) THEN NULL ELSE r END AS r,
       coalesce(NOT isnan(r) AND abs(r) > 0.2, false) AS selected, n::BIGINT AS n
FROM r
"""

# The seven model features of one prepared table.
_MODEL_ROWS = """
m_{t} AS (
  SELECT PassengerId {label},
         CASE WHEN Pclass = 1 THEN 1.0 ELSE 0.0 END AS a,
         CASE WHEN Pclass = 3 THEN 1.0 ELSE 0.0 END AS b,
         coalesce(Fare, 0.0) AS c,
         CASE WHEN Sex = 'female' THEN 1.0 ELSE 0.0 END AS e,
         CASE WHEN Sex = 'male' THEN 1.0 ELSE 0.0 END AS f,
         CASE WHEN coalesce(Embarked, 'S') = 'C' THEN 1.0 ELSE 0.0 END AS g,
         CASE WHEN coalesce(Embarked, 'S') = 'S' THEN 1.0 ELSE 0.0 END AS h
  FROM (SELECT DISTINCT * FROM passenger_{t}))
"""

KNN_SUBMISSION_SQL = ("WITH " + _MODEL_ROWS.format(t="train", label=", Survived")
                      + "," + _MODEL_ROWS.format(t="test", label="") + """,
pairs AS (
  SELECT q.PassengerId AS qid, t.PassengerId AS tid, t.Survived AS label,
         (q.a-t.a)*(q.a-t.a) + (q.b-t.b)*(q.b-t.b) + (q.c-t.c)*(q.c-t.c) + (q.e-t.e)*(q.e-t.e)
         + (q.f-t.f)*(q.f-t.f) + (q.g-t.g)*(q.g-t.g) + (q.h-t.h)*(q.h-t.h) AS d2
  FROM (SELECT DISTINCT ON (PassengerId) * FROM m_test) q, m_train t),
top AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY qid ORDER BY d2, tid) AS r
                       FROM pairs) WHERE r <= 3),
votes AS (SELECT qid, label, count(*) AS n FROM top GROUP BY qid, label)
SELECT qid AS PassengerId, CAST(arg_max(label, n * 10 - label) AS INTEGER) AS Survived
FROM votes GROUP BY qid
""")
