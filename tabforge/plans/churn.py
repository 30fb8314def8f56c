"""Bank-churn task: feed cleaning, profiling, models and submissions.

The churn feed re-delivers rows and sends corrections; most jobs start
from the current version of every snapshot id (see
:mod:`tabforge.operators.snapshots`).
"""

from __future__ import annotations

import logging
import uuid
from functools import reduce
from operator import and_

import numpy as np

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabforge.functions.casts import to_double, to_long, to_uint64
from tabforge.functions.mathfn import sigmoid
from tabforge.functions.metrics import bce_with_logits
from tabforge.operators.features import consistent_by_key, fit_levels, one_hot_long, split_label
from tabforge.operators.profile import describe, null_counts
from tabforge.operators.snapshots import SnapshotStore, current_snapshots
from tabforge.sources.tables import read_table, task_template
from tabforge.workspace import run_folder, written

log = logging.getLogger(__name__)

KEY, LABEL = "id", "Exited"
ARRIVAL_ORDER = ("received_at", "Balance", "Exited")


def train_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "churn_train")


def current_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest version of every training id (exact re-deliveries once)."""
    return current_snapshots(train_table(spark, data_dir), KEY, ARRIVAL_ORDER, versions_col=None)


# --- casts, encoding, labels --------------------------------------------------

def safe_numeric_casts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-type casts that yield null instead of failing on unconvertible values."""
    df = train_table(spark, data_dir)
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.select(
        KEY,
        to_long(F.col("Age"), types["Age"]).alias("age_int"),
        to_long(F.col("Balance"), types["Balance"]).alias("balance_int"),
        to_double(F.col("Geography"), types["Geography"]).alias("geography_num"),
        to_uint64(F.col("CreditScore"), types["CreditScore"]).alias("score_u64"),
    )


ENCODED = ["Geography", "Gender", "NumOfProducts"]


def one_hot_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows encoded on levels fitted on the training table, in long form."""
    levels = fit_levels(train_table(spark, data_dir), ENCODED)
    test = consistent_by_key(read_table(spark, data_dir, "churn_test"), KEY, ENCODED)
    return one_hot_long(test, KEY, levels)


def label_extraction(spark: SparkSession, data_dir: str, drop_null: bool = True) -> DataFrame:
    """Label as int and the number of usable feature columns, per training row."""
    df = train_table(spark, data_dir)
    n_features = len([c for c in df.columns if c not in (KEY, LABEL)])
    out = split_label(df, LABEL, "int", drop_null=drop_null)
    return out.select(KEY, F.col(LABEL).alias("label"), F.lit(n_features).alias("feature_count"))


# --- profiling --------------------------------------------------------------------

def train_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return null_counts(train_table(spark, data_dir))


def describe_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe(train_table(spark, data_dir), exact=True)


def describe_approximate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric summary with quartiles within a rank error of 1% of the rows."""
    return describe(train_table(spark, data_dir), exact=False, relative_error=0.01,
                    numeric_only=True)


# --- the feed -----------------------------------------------------------------------

def current_snapshots_job(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Merge the training feed into the current-snapshot table kept in ``folder`` (by default a new one) and return it."""
    store = SnapshotStore(spark, folder or run_folder(spark, "churn_current"), KEY, ARRIVAL_ORDER)
    store.merge(train_table(spark, data_dir))
    return store.current()


def _utc_month(c: str):
    utc = F.expr(f"convert_timezone(current_timezone(), 'UTC', CAST(`{c}` AS TIMESTAMP_NTZ))")
    return F.date_format(utc, "yyyy-MM")


def feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot month: rows, exact repeats, ids, corrected ids and late rows."""
    df = train_table(spark, data_dir).withColumn("month", _utc_month("snapshot_at"))
    late = (F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("snapshot_at"))) > 86_400_000_000
    raw = df.groupBy("month").agg(F.count(F.lit(1)).alias("rows"),
                                  F.count_if(late).alias("late_rows"))
    per_id = df.dropDuplicates().groupBy("month", KEY).agg(F.count(F.lit(1)).alias("distinct_rows"))
    ids = per_id.groupBy("month").agg(
        F.sum("distinct_rows").alias("distinct_rows"), F.count(F.lit(1)).alias("ids"),
        F.count_if(F.col("distinct_rows") > 1).alias("corrected_ids"))
    return raw.join(ids, "month").select(
        "month", "rows", (F.col("rows") - F.col("distinct_rows")).alias("exact_repeats"),
        "ids", F.col("corrected_ids").cast("bigint"), F.col("late_rows").cast("bigint"))


def hot_customer_profile(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The customers holding most current snapshot ids, with their share and churn rate.

    The per-customer counts are partial aggregates, so a placeholder
    customer holding a large share of the feed is combined map-side.
    """
    current = current_training_rows(spark, data_dir)
    per_customer = current.groupBy("CustomerId").agg(
        F.count(F.lit(1)).alias("ids"), F.avg(F.col(LABEL).cast("double")).alias("churn_rate"))
    total = per_customer.agg(F.sum("ids")).first()[0] or 0
    ranked = per_customer.orderBy(F.col("ids").desc(), F.col("CustomerId").asc()).limit(top)
    return ranked.select(
        F.row_number().over(Window.orderBy(F.col("ids").desc(), F.col("CustomerId").asc()))
        .alias("rank"),
        "CustomerId", "ids",
        (F.col("ids") / F.lit(float(total) if total else None)).alias("share"), "churn_rate")


def submission_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage check of a constant submission (0.5 per test row) against the template ids."""
    submission = read_table(spark, data_dir, "churn_test").select(KEY, F.lit(0.5).alias(LABEL))
    return validate_submission(submission, task_template(spark, data_dir, "churn"), KEY)


def validate_submission(submission: DataFrame, template: DataFrame, key: str) -> DataFrame:
    """One row: template ids, covered, missing, extra and repeated ids, and ``valid``."""
    sub = submission.groupBy(F.col(key).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
    tmpl = template.select(F.col("id").alias("_k")).distinct().withColumn("_t", F.lit(True))
    both = sub.join(tmpl, "_k", "full_outer")
    out = both.agg(
        F.count_if(F.col("_t").isNotNull()).alias("template_ids"),
        F.count_if(F.col("_t").isNotNull() & F.col("_n").isNotNull()).alias("covered"),
        F.count_if(F.col("_t").isNotNull() & F.col("_n").isNull()).alias("missing"),
        F.count_if(F.col("_t").isNull()).alias("extra"),
        F.count_if(F.col("_n") > 1).alias("repeated"),
    )
    cols = ["template_ids", "covered", "missing", "extra", "repeated"]
    return out.select(*[F.col(c).cast("bigint") for c in cols],
                      ((F.col("missing") == 0) & (F.col("extra") == 0) & (F.col("repeated") == 0))
                      .alias("valid"))


# --- link functions and losses on stand-in scores ----------------------------------------

def sigmoid_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probabilities of a credit-score based raw score, stable for large |z|."""
    z = (F.col("CreditScore").cast("double") - 650.0) / 10.0
    return read_table(spark, data_dir, "churn_test").select(
        KEY, z.alias("z"), sigmoid(z).alias("p"))


def bce_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean binary cross-entropy of an age-based raw score against the churn label."""
    df = train_table(spark, data_dir).select(
        ((F.col("Age") - 40.0) / 2.0).alias("z"), F.col(LABEL).cast("double").alias("y"))
    scored = df.filter(F.col("z").isNotNull() & F.col("y").isNotNull())
    return scored.agg(F.count(F.lit(1)).alias("n"),
                      bce_with_logits(F.col("z"), F.col("y")).alias("loss"))


# --- models ----------------------------------------------------------------------------

SELECTION_EXCLUDED = (KEY, "CustomerId", LABEL)


def selection_candidates(df: DataFrame) -> list[str]:
    """Numeric columns other than the id, the customer and the label."""
    from tabforge.operators.columns import numeric_columns

    return [c for c in numeric_columns(df) if c not in SELECTION_EXCLUDED]


def selected_churn_features(current: DataFrame) -> list[str]:
    """Candidates whose int64-truncated values have |r| > 0.2 with the label."""
    from tabforge.operators.correlation import select_features

    return select_features(current, LABEL, selection_candidates(current), "int64", 0.2)


def truncated(df: DataFrame, features: list[str]) -> list:
    """The features truncated toward zero to 64-bit integers, as doubles."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return [to_long(F.col(c), types[c]).cast("double") for c in features]


def prepared_training_set(spark: SparkSession, data_dir: str, feats: list[str] | None = None) -> DataFrame:
    """Current snapshots with the label and the features ``feats``, written for reuse by several models.

    By default these are the numeric columns whose int64-truncated values correlate with the
    label over all delivered rows.
    """
    from tabforge.operators.columns import numeric_columns
    from tabforge.operators.correlation import select_features
    from tabforge.operators.features import assemble

    current = current_training_rows(spark, data_dir)
    if feats is None:
        delivered = train_table(spark, data_dir)
        feats = select_features(delivered, LABEL, [c for c in numeric_columns(delivered) if c not in (KEY, LABEL)], "int64", 0.2)
    log.info("churn features selected: %s", feats)
    staged = current.select(KEY, LABEL, *[x.alias(c) for x, c in zip(truncated(current, feats), feats)])
    out = staged.select(KEY, F.col(LABEL).alias("label"), assemble(feats).alias("features"))
    path = run_folder(spark, "churn_training_set")
    out.write.mode("errorifexists").parquet(path)
    spark.createDataFrame([(i, f) for i, f in enumerate(feats)], "position int, feature string") \
        .write.mode("errorifexists").parquet(path + "_features")
    return spark.read.parquet(path)


def _feature_names(spark: SparkSession, training_set: DataFrame) -> list[str]:
    path = training_set.inputFiles()[0].rsplit("/", 1)[0] + "_features"
    return [r["feature"] for r in spark.read.parquet(path).orderBy("position").collect()]


def fit_churn_model(spark: SparkSession, data_dir: str):
    """Logistic model on the prepared training set; returns the model and its features."""
    from tabforge.plans.linear import fit_logistic

    training = prepared_training_set(spark, data_dir, selected_churn_features(current_training_rows(spark, data_dir)))
    feats = _feature_names(spark, training)
    rows = training.filter(F.col("features").isNotNull()).select(
        "label", *[F.col("features")[i].alias(f) for i, f in enumerate(feats)])
    return fit_logistic(rows, feats, "label"), feats


def test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct test rows (test rows equal in id are copies)."""
    return read_table(spark, data_dir, "churn_test").dropDuplicates()


def score_rows(model, df: DataFrame) -> DataFrame:
    """``(id, probability)``; null when a feature is null."""
    return df.select(KEY, model.score(truncated(df, model.features)).alias("p"))


def logistic_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn probability per distinct test id, written as a CSV submission."""
    from tabforge.plans.submission import write_submission

    model, _ = fit_churn_model(spark, data_dir)
    out = score_rows(model, test_rows(spark, data_dir)).select(
        KEY, F.col("p").cast("float").alias(LABEL))
    return write_submission(spark, out, "churn_submission")


def model_save_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probabilities before saving and after loading the fitted model, per test id."""
    from tabforge.plans.linear import LinearModel

    model, _ = fit_churn_model(spark, data_dir)
    path = model.save(spark, run_folder(spark, "churn_model"))
    loaded = LinearModel.load(spark, path)
    test = test_rows(spark, data_dir)
    return test.select(KEY, model.score(truncated(test, model.features)).alias("p_saved"),
                       loaded.score(truncated(test, loaded.features)).alias("p_loaded"))


LOGIT_FEATURES = ["Age", "NumOfProducts", "IsActiveMember"]


def logistic_regression_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpenalised logistic coefficients of churn on age, products and activity."""
    from tabforge.plans.linear import fit_logistic

    current = current_training_rows(spark, data_dir).filter(F.col("Age").isNotNull())
    model = fit_logistic(current, LOGIT_FEATURES, LABEL)
    rows = [(f, float(w)) for f, w in zip(LOGIT_FEATURES, model.weights)]
    return spark.createDataFrame(rows + [("intercept", model.bias)], "term string, coefficient double")


def training_history(spark: SparkSession, data_dir: str, steps: int = 20,
                     rate: float = 0.01) -> DataFrame:
    """Loss before and accuracy after each of ``steps`` logistic descent epochs."""
    from tabforge.plans.linear import logistic_descent

    current = current_training_rows(spark, data_dir).filter(F.col("Age").isNotNull())
    records = logistic_descent(current, LOGIT_FEATURES, LABEL, rate, steps)
    rows = [(1, r["epoch"], float(r["loss"]), float(r["accuracy"])) for r in records]
    return spark.createDataFrame(rows, "attempt int, epoch int, loss double, accuracy double")


KNN_FEATURES = ["CreditScore", "Tenure", "Balance", "NumOfProducts", "HasCrCard",
                "IsActiveMember", "EstimatedSalary"]


def knn_classification(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Exact 3-nearest-neighbour churn class for every distinct test id."""
    from tabforge.operators.knn import knn_classify

    train = current_training_rows(spark, data_dir)
    test = read_table(spark, data_dir, "churn_test")
    return knn_classify(train, test, KEY, KEY, KNN_FEATURES, LABEL, k=k, exact=True)


def approximate_knn_classification(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Nearest-neighbour churn class from the grid index's neighbouring cells only."""
    from tabforge.operators.knn import knn_classify

    train = current_training_rows(spark, data_dir)
    test = read_table(spark, data_dir, "churn_test")
    return knn_classify(train, test, KEY, KEY, KNN_FEATURES, LABEL, k=k, exact=False)


MLP_FEATURES = ["CreditScore", "Age", "Tenure", "Balance", "NumOfProducts", "HasCrCard",
                "IsActiveMember", "EstimatedSalary"]
MLP_EPOCHS = 8
BATCHES_PER_PART = 64
MLP_SEED = 31


def _standardised(vector, stats):
    """An array column less the means in ``stats``, divided by the deviations there."""
    means, scales = (F.array(*[F.lit(x) for x in column]) for column in zip(*stats))
    return F.transform(vector, lambda v, i: (v - F.get(means, i)) / F.get(scales, i))


def fit_network(train: DataFrame, width: int, epochs: int = MLP_EPOCHS, seed: int = MLP_SEED, batch: int = 64):
    """Two-hidden-layer ReLU network (512, 256) for rows ``(key, x, label)``: network, weights and input statistics.

    Inputs are standardised by the training statistics.  Training runs
    ``epochs`` epochs of AdamW over batches of about 64 rows, each
    partition on its own batches with weights averaged after every epoch.
    """
    from tabforge.plans.nn import MLP, flatten
    from tabforge.plans.training import epoch_training, fresh_optimizer

    agg = train.agg(*[F.avg(F.col("x")[i]).alias(f"m{i}") for i in range(width)],
                    *[F.stddev_pop(F.col("x")[i]).alias(f"s{i}") for i in range(width)],
                    F.count(F.lit(1)).alias("n")).first()
    stats = [(agg[f"m{i}"] or 0.0, agg[f"s{i}"] or 1.0) for i in range(width)]
    n_batches = max(1, agg["n"] // batch)
    rows = train.select(
        _standardised(F.col("x"), stats).alias("x"), F.col("label").cast("int").alias("y"), F.lit(0).alias("role"),
        F.pmod(F.xxhash64("key", F.lit(seed)), F.lit(n_batches)).alias("batch"))
    rows = rows.repartition(max(1, n_batches // BATCHES_PER_PART), "batch").cache()  # whole batches in each task
    net = MLP(width, (512, 256), 2)
    state = fresh_optimizer(net, flatten(net.init(seed), net.names).astype(np.float32), 0)
    state, _ = epoch_training(rows, state, epochs, seed)
    rows.unpersist()
    return net, state.vec, stats


def _complete(features: list[str]):
    """The features as one array of doubles, null where any is missing."""
    from tabforge.operators.features import assemble

    return F.when(reduce(and_, [F.col(c).isNotNull() for c in features]), assemble(features))


def mlp_classifier(spark: SparkSession, data_dir: str, epochs: int = MLP_EPOCHS, seed: int = MLP_SEED) -> DataFrame:
    """Churn class per distinct test id from a two-hidden-layer network; null where a feature is missing."""
    from tabforge.plans.training import predict_images

    train = current_training_rows(spark, data_dir).select(
        F.col(KEY).alias("key"), _complete(MLP_FEATURES).alias("x"), F.col(LABEL).alias("label")).filter("x is not null and label is not null")
    net, weights, stats = fit_network(train, len(MLP_FEATURES), epochs, seed)
    test = read_table(spark, data_dir, "churn_test").dropDuplicates([KEY]).select(KEY, _complete(MLP_FEATURES).alias("x"))
    frame = test.select(KEY, F.coalesce(_standardised(F.col("x"), stats), F.array_repeat(F.lit(0.0), len(MLP_FEATURES))).alias("x"),
                        F.col("x").isNotNull().alias("valid"))
    return predict_images(frame, net, weights, KEY).select(KEY, F.col("label").alias("prediction"))


def prepared_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn probabilities of three models side by side, for every row of the prepared training set.

    Rows whose id is divisible by 5 are held out; all models learn from the others.  One pass over
    the set applies all of them, and the scores are written as a table.
    """
    from tabforge.plans.forest import fit_forest, forest_probability
    from tabforge.plans.linear import fit_logistic
    from tabforge.plans.training import class_probability

    prepared = prepared_training_set(spark, data_dir)
    feats = _feature_names(spark, prepared)
    x = F.col("features")
    values = [x[i] for i in range(len(feats))]
    train = prepared.filter((F.col(KEY) % 5 != 0) & x.isNotNull())
    logistic = fit_logistic(train.select("label", *[v.alias(f) for v, f in zip(values, feats)]), feats, "label")
    forest = fit_forest(train, feats, "label", values=values)
    net, weights, stats = fit_network(train.select(F.col(KEY).alias("key"), x.alias("x"), "label"), len(feats))
    scored = forest_probability(forest, prepared, x, "forest").select(
        KEY, "label", (F.col(KEY) % 5 == 0).alias("held_out"), logistic.score(values).alias("logistic"), "forest",
        class_probability(spark, net, weights, _standardised(x, stats)).alias("perceptron"))
    return written(scored, "churn_model_scores")


# --- streaming -----------------------------------------------------------------------------

def stream_current_snapshots(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The training feed read as a stream and merged into the current table.

    Table and progress are kept in ``folder`` (by default a new one): a run on the same folder goes on where the last one stopped.
    """
    from tabforge.streaming.feed import run_current_snapshots

    folder = folder or run_folder(spark, "churn_stream_current")
    store = run_current_snapshots(spark, f"{data_dir.rstrip('/')}/churn_train.parquet",
                                  f"{folder}/table", f"{folder}/checkpoint", KEY, ARRIVAL_ORDER)
    return store.current()


def stream_scoring(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Test rows scored as they arrive by a model fitted once; one probability per id.

    Model, scores and progress are kept in ``folder`` (by default a new one): a run on the same
    folder takes the same model and goes on where the last one stopped.
    """
    from tabforge.plans.linear import LinearModel
    from tabforge.sources.weights import last_complete
    from tabforge.streaming.feed import run_scoring

    folder = folder or run_folder(spark, "churn_stream_scores")
    saved = last_complete(spark, f"{folder}/models")
    if saved is None:
        attempt = f"{folder}/attempts/{uuid.uuid4().hex}"
        fit_churn_model(spark, data_dir)[0].save(spark, attempt)
        spark.createDataFrame([(attempt,)], "path string").write.parquet(f"{folder}/models/first")  # the model counts from here on
        saved = f"{folder}/models/first"
    model = LinearModel.load(spark, spark.read.parquet(saved).first()["path"])

    def score(batch: DataFrame) -> DataFrame:
        return score_rows(model, batch).select(KEY, F.col("p").alias(LABEL))

    table = run_scoring(spark, f"{data_dir.rstrip('/')}/churn_test.parquet", f"{folder}/scores",
                        f"{folder}/checkpoint", score, KEY)
    return table.read()


# --- reference SQL (DuckDB, tables registered as views under their names) -----------------

CHURN_COLUMNS = [("id", "n"), ("CustomerId", "n"), ("Surname", "s"), ("CreditScore", "n"),
                 ("Geography", "s"), ("Gender", "s"), ("Age", "n"), ("Tenure", "n"),
                 ("Balance", "n"), ("NumOfProducts", "n"), ("HasCrCard", "n"),
                 ("IsActiveMember", "n"), ("EstimatedSalary", "n"), ("Exited", "n"),
                 ("snapshot_at", "t"), ("received_at", "t")]

SAFE_NUMERIC_CASTS_SQL = """
SELECT id, CAST(trunc(Age) AS BIGINT) AS age_int, CAST(trunc(Balance) AS BIGINT) AS balance_int,
       TRY_CAST(Geography AS DOUBLE) AS geography_num,
       CASE WHEN CreditScore >= 0 THEN CAST(CreditScore AS DECIMAL(20, 0)) END AS score_u64
FROM churn_train
"""

LABEL_EXTRACTION_SQL = """
SELECT id, CAST(Exited AS INTEGER) AS label, 14 AS feature_count FROM churn_train
WHERE Exited IS NOT NULL
"""

ONE_HOT_ENCODING_SQL = """
WITH lv AS (
  SELECT DISTINCT 'Geography' AS c, Geography AS v FROM churn_train
  UNION SELECT DISTINCT 'Gender', Gender FROM churn_train
  UNION SELECT DISTINCT 'NumOfProducts', CAST(NumOfProducts AS VARCHAR) FROM churn_train),
t AS (SELECT DISTINCT id, Geography, Gender, CAST(NumOfProducts AS VARCHAR) AS NumOfProducts
      FROM churn_test)
SELECT t.id, lv.c || '_' || coalesce(lv.v, 'null') AS feature,
       CASE WHEN (CASE lv.c WHEN 'Geography' THEN t.Geography WHEN 'Gender' THEN t.Gender
                  ELSE t.NumOfProducts END) IS NOT DISTINCT FROM lv.v THEN 1 ELSE 0 END AS indicator
FROM t, lv
"""

NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, (count(*) - count({c}))::BIGINT AS nulls FROM churn_train"
    for c, _ in CHURN_COLUMNS)


def _describe_row(c: str, kind: str) -> str:
    if kind == "n":
        x = f"{c}::DOUBLE"
        return (f"SELECT '{c}' AS column_name, count({c})::BIGINT AS count, "
                f"(count(*) - count({c}))::BIGINT AS nulls, avg({x}) AS mean, stddev_samp({x}) AS std, "
                f"min({x}) AS min, quantile_cont({x}, 0.25) AS q25, quantile_cont({x}, 0.5) AS q50, "
                f"quantile_cont({x}, 0.75) AS q75, max({x}) AS max, NULL::VARCHAR AS min_text, "
                f"NULL::VARCHAR AS max_text FROM churn_train")
    if kind == "t":
        fmt = "'%Y-%m-%dT%H:%M:%S.%fZ'"
        lo, hi = f"strftime(min({c}), {fmt})", f"strftime(max({c}), {fmt})"
    else:
        lo, hi = f"min({c})", f"max({c})"
    return (f"SELECT '{c}', count({c})::BIGINT, (count(*) - count({c}))::BIGINT, NULL::DOUBLE, "
            f"NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, "
            f"{lo}, {hi} FROM churn_train")


DESCRIBE_EXACT_SQL = " UNION ALL ".join(_describe_row(c, k) for c, k in CHURN_COLUMNS)

_CURRENT = """
d AS (SELECT DISTINCT * FROM churn_train),
v AS (SELECT id, count(*) AS versions FROM d GROUP BY id),
cur AS (SELECT * EXCLUDE (rn) FROM (
          SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at DESC, Balance DESC,
                                       Exited DESC) AS rn FROM d) WHERE rn = 1)
"""

CURRENT_SNAPSHOTS_SQL = "WITH " + _CURRENT + """
SELECT cur.*, v.versions::BIGINT AS versions FROM cur JOIN v USING (id)
"""

FEED_QUALITY_SQL = """
WITH r AS (SELECT *, strftime(snapshot_at, '%Y-%m') AS month FROM churn_train),
d AS (SELECT DISTINCT * FROM r),
per_id AS (SELECT month, id, count(*) AS dr FROM d GROUP BY ALL),
a AS (SELECT month, count(*) AS rows,
             count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(snapshot_at) > 86400000000) AS late
      FROM r GROUP BY month),
b AS (SELECT month, sum(dr) AS dr, count(*) AS ids, count(*) FILTER (WHERE dr > 1) AS corrected
      FROM per_id GROUP BY month)
SELECT month, rows::BIGINT AS rows, (rows - dr)::BIGINT AS exact_repeats, ids::BIGINT AS ids,
       corrected::BIGINT AS corrected_ids, late::BIGINT AS late_rows
FROM a JOIN b USING (month)
"""

HOT_CUSTOMER_PROFILE_SQL = "WITH " + _CURRENT + """,
c AS (SELECT CustomerId, count(*) AS ids, avg(Exited::DOUBLE) AS churn_rate FROM cur GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY ids DESC, CustomerId) AS INTEGER) AS rank, CustomerId,
       ids::BIGINT AS ids, ids / (SELECT count(*) FROM cur) AS share, churn_rate
FROM c ORDER BY ids DESC, CustomerId LIMIT 10
"""

SUBMISSION_VALIDATION_SQL = """
WITH s AS (SELECT id, count(*) AS n FROM churn_test GROUP BY id),
t AS (SELECT DISTINCT id FROM submission_templates WHERE competition = 'churn')
SELECT (SELECT count(*) FROM t)::BIGINT AS template_ids,
       (SELECT count(*) FROM t JOIN s USING (id))::BIGINT AS covered,
       (SELECT count(*) FROM t ANTI JOIN s USING (id))::BIGINT AS missing,
       (SELECT count(*) FROM s ANTI JOIN t USING (id))::BIGINT AS extra,
       (SELECT count(*) FROM s WHERE n > 1)::BIGINT AS repeated,
       (SELECT count(*) FROM t ANTI JOIN s USING (id)) = 0
         AND (SELECT count(*) FROM s ANTI JOIN t USING (id)) = 0
         AND (SELECT count(*) FROM s WHERE n > 1) = 0 AS valid
"""

SIGMOID_PROBABILITIES_SQL = """
SELECT id, (CreditScore - 650) / 10.0 AS z, 1 / (1 + exp(-((CreditScore - 650) / 10.0))) AS p
FROM churn_test
"""

BCE_LOSS_SQL = """
WITH s AS (SELECT (Age - 40) / 2 AS z, Exited::DOUBLE AS y FROM churn_train
           WHERE Age IS NOT NULL AND Exited IS NOT NULL)
SELECT count(*)::BIGINT AS n, avg(greatest(z, 0) - z * y + ln(1 + exp(-abs(z)))) AS loss FROM s
"""

KNN_CLASSIFICATION_SQL = "WITH " + _CURRENT + """,
tr AS (SELECT id AS tid, Exited AS label, CreditScore::DOUBLE AS a, Tenure::DOUBLE AS b,
              Balance AS c, NumOfProducts::DOUBLE AS e, HasCrCard AS f, IsActiveMember AS g,
              EstimatedSalary AS h FROM cur
       WHERE CreditScore IS NOT NULL AND Tenure IS NOT NULL AND Balance IS NOT NULL
         AND NumOfProducts IS NOT NULL AND HasCrCard IS NOT NULL AND IsActiveMember IS NOT NULL
         AND EstimatedSalary IS NOT NULL),
te AS (SELECT DISTINCT ON (id) id AS qid, CreditScore::DOUBLE AS a, Tenure::DOUBLE AS b,
              Balance AS c, NumOfProducts::DOUBLE AS e, HasCrCard AS f, IsActiveMember AS g,
              EstimatedSalary AS h FROM churn_test),
pairs AS (SELECT qid, tid, label,
                 (te.a-tr.a)^2 + (te.b-tr.b)^2 + (te.c-tr.c)^2 + (te.e-tr.e)^2 + (te.f-tr.f)^2
                 + (te.g-tr.g)^2 + (te.h-tr.h)^2 AS d2
          FROM te, tr
          WHERE te.a IS NOT NULL AND te.b IS NOT NULL AND te.c IS NOT NULL AND te.e IS NOT NULL
            AND te.f IS NOT NULL AND te.g IS NOT NULL AND te.h IS NOT NULL),
top AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY qid ORDER BY d2, tid) AS r
                       FROM pairs) WHERE r <= 3),
votes AS (SELECT qid, label, count(*) AS n FROM top GROUP BY ALL),
pred AS (SELECT qid, arg_max(label, n * 10 - label) AS p FROM votes GROUP BY qid)
SELECT te.qid AS id, CAST(pred.p AS INTEGER) AS prediction FROM te LEFT JOIN pred USING (qid)
"""
