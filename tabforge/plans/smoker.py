"""Health-screening task: profiling, correlation, linear models and submissions."""

from __future__ import annotations

import logging

import numpy as np

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.functions.mathfn import sigmoid
from tabforge.functions.metrics import mse
from tabforge.operators.columns import col, numeric_columns
from tabforge.operators.correlation import pairwise_pearson, target_correlations
from tabforge.operators.features import assemble
from tabforge.operators.profile import column_means, histograms, table_shape
from tabforge.sources.ids import ordinals_by_key
from tabforge.sources.tables import read_table

log = logging.getLogger(__name__)

KEY, LABEL = "id", "smoking"


def train_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "smoker_train")


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """One dense vector of five screening values per training row (null if any is missing)."""
    cols = ["age", "height_cm", "weight_kg", "hemoglobin", "gtp"]
    return train_table(spark, data_dir).select(KEY, assemble(cols).alias("features"))


def train_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_shape(train_table(spark, data_dir))


def train_column_means(spark: SparkSession, data_dir: str) -> DataFrame:
    df = train_table(spark, data_dir)
    return column_means(df, numeric_columns(df))


HISTOGRAM_COLUMNS = ["age", "hemoglobin", "gtp", "triglyceride", "waist_cm", "serum_creatinine"]


def equal_width_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    return histograms(train_table(spark, data_dir), HISTOGRAM_COLUMNS, 10)


PAIRS = [("hemoglobin", "smoking"), ("gtp", "smoking"), ("height_cm", "weight_kg"),
         ("waist_cm", "gtp")]


def pearson_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return pairwise_pearson(train_table(spark, data_dir), PAIRS)


def label_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of every screening column with the smoking label, in one pass."""
    df = train_table(spark, data_dir)
    cands = [c for c in df.columns if c not in (KEY, LABEL)]
    corr = target_correlations(df, LABEL, cands, "float64")
    return corr.select("feature", "r", F.abs("r").alias("abs_r"), "n")


def minibatch_assignment(spark: SparkSession, data_dir: str, size: int = 64) -> DataFrame:
    """Contiguous batches of ``size`` rows in id order; the incomplete last batch is dropped."""
    rows = train_table(spark, data_dir).dropDuplicates()
    return assign_batches(rows, KEY, size)


def assign_batches(rows: DataFrame, key: str, size: int) -> DataFrame:
    """``(key, batch)`` with ``batch = ordinal div size``, keeping only full batches."""
    ordered = ordinals_by_key(rows.select(col(key)), key).cache()
    n = ordered.count()
    full = n // size
    out = ordered.select(col(key), F.floor(F.col("_ordinal") / size).cast("bigint").alias("batch"))
    return out.filter(F.col("batch") < full)


EPOCHS = 199
ORDER_SEED = 17


def epoch_batch_order(spark: SparkSession, data_dir: str, epochs: int = EPOCHS,
                      seed: int = ORDER_SEED, size: int = 64) -> DataFrame:
    """The batch that stands at each position of each epoch, drawn anew per epoch from ``seed``.

    Epochs are of equal length, so one distributed sort by epoch and hash gives all positions.
    """
    batches = train_table(spark, data_dir).select(KEY).distinct().count() // size
    visits = spark.range(epochs * batches).select(
        (F.floor(F.col("id") / max(1, batches)) + 1).cast("int").alias("epoch"),
        (F.col("id") % max(1, batches)).alias("batch"))
    drawn = visits.withColumn(
        "_turn", F.struct("epoch", F.xxhash64(F.lit(seed), "epoch", "batch").alias("draw"), "batch"))
    return ordinals_by_key(drawn, "_turn").select(
        "epoch", (F.col("_ordinal") % max(1, batches) + 1).alias("position"), "batch")


def mse_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean squared error of a hemoglobin-based score against the smoking label."""
    df = train_table(spark, data_dir).select(
        ((F.col("hemoglobin") - 13.0) / 4.0).alias("p"), F.col(LABEL).cast("double").alias("y"))
    used = df.filter(F.col("p").isNotNull() & F.col("y").isNotNull())
    return used.agg(F.count(F.lit(1)).alias("n"), mse(F.col("p"), F.col("y")).alias("mse"))


# Fixed weights of the scoring example: hemoglobin, gtp, hdl and the bias.
FIXED_WEIGHTS = {"hemoglobin": 0.1, "gtp": 0.002, "hdl": -0.01}
FIXED_BIAS = -1.5


def linear_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw score and probability of every test row under fixed linear weights."""
    test = read_table(spark, data_dir, "smoker_test").dropDuplicates()
    score = F.lit(FIXED_BIAS)
    for name, w in FIXED_WEIGHTS.items():
        score = score + F.lit(w) * col(name).cast("double")
    return test.select(KEY, score.alias("score"), sigmoid(score).alias("probability"))


# --- linear models -----------------------------------------------------------------

LINEAR_FEATURES = ["hemoglobin", "height_cm", "gtp", "triglyceride", "hdl"]


def linear_regression_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpenalised least-squares coefficients of smoking on five screening values."""
    from tabforge.plans.linear import least_squares, moments

    m = moments(train_table(spark, data_dir), LINEAR_FEATURES, LABEL)
    w, b = least_squares(m)
    rows = [(f, float(c)) for f, c in zip(LINEAR_FEATURES, w)] + [("intercept", b)]
    return spark.createDataFrame(rows, "term string, coefficient double")


DESCENT_FEATURES = ["hemoglobin", "gtp"]
DESCENT_RATE = 1e-5


def fixed_rate_gradient_descent(spark: SparkSession, data_dir: str, steps: int = 5) -> DataFrame:
    """Weights and loss after each of ``steps`` full-batch descent steps from zero."""
    from tabforge.plans.linear import mse_at, mse_descent, moments

    m = moments(train_table(spark, data_dir), DESCENT_FEATURES, LABEL)
    records, _ = mse_descent(m, DESCENT_RATE, steps)
    rows = [(0, 0.0, 0.0, 0.0, mse_at(m, np.zeros(2), 0.0))]
    rows += [(r["step"], float(r["w"][0]), float(r["w"][1]), float(r["b"]),
              mse_at(m, r["w"], r["b"])) for r in records]
    return spark.createDataFrame(rows, "step int, w1 double, w2 double, b double, loss double")


def early_stopping_training(spark: SparkSession, data_dir: str, target: float = 0.2,
                            max_steps: int = 200, round_steps: int = 50) -> DataFrame:
    """Descent in rounds of ``round_steps``, resuming each round from saved weights.

    Stops after the first step whose loss before the update is below
    ``target`` or after ``max_steps``.  Between rounds the weights go to a
    weight table and are read back, exactly as a stopped run would resume.
    """
    from tabforge.plans.linear import DescentState, mse_descent, moments
    from tabforge.sources.weights import load_weights, save_weights
    from tabforge.workspace import run_folder

    m = moments(train_table(spark, data_dir), DESCENT_FEATURES, LABEL)
    folder = run_folder(spark, "smoker_early_stopping")
    state, rows, done = None, [], False
    while not done and (state.step if state else 0) < max_steps:
        todo = min(round_steps, max_steps - (state.step if state else 0))
        records, state = mse_descent(m, DESCENT_RATE, todo, state, stop_below=target)
        rows += [(r["step"], r["loss_before"], r["stopped"]) for r in records]
        done = bool(records and records[-1]["stopped"])
        path = f"{folder}/after_step_{state.step:06d}"
        save_weights(spark, {"w": state.w, "b": np.array([state.b]),
                             "step": np.array([state.step])}, path)
        t = load_weights(spark, path)
        state = DescentState(int(t["step"][0]), t["w"], float(t["b"][0]))
    if rows and not rows[-1][2]:
        rows[-1] = (rows[-1][0], rows[-1][1], True)
    return spark.createDataFrame(rows, "step int, loss double, stopped boolean")


def selected_screening_features(train: DataFrame) -> list[str]:
    """Screening columns whose int64-truncated values have |r| > 0.2 with smoking."""
    from tabforge.operators.correlation import select_features

    cands = [c for c in train.columns if c not in (KEY, LABEL)]
    return select_features(train, LABEL, cands, "int64", 0.2)


def linear_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw linear score of smoking per test screening, written as a CSV submission."""
    from tabforge.plans.linear import LinearModel, least_squares, moments
    from tabforge.plans.submission import write_submission

    train = train_table(spark, data_dir).dropDuplicates()
    feats = selected_screening_features(train)
    log.info("smoker features selected: %s", feats)
    w, b = least_squares(moments(train, feats, LABEL))
    model = LinearModel(feats, w, b, "identity")
    test = read_table(spark, data_dir, "smoker_test").dropDuplicates()
    out = test.select(KEY, model.score().cast("float").alias(LABEL))
    return write_submission(spark, out, "smoker_submission")


# --- random forest -------------------------------------------------------------------------

def random_forest_classifier(spark: SparkSession, data_dir: str, trees: int = 100,
                             seed: int = 7) -> DataFrame:
    """100-tree forest on all screening values; class and class-1 probability per test id."""
    from tabforge.plans.forest import fit_forest, forest_scores

    train = train_table(spark, data_dir)
    feats = [c for c in train.columns if c not in (KEY, LABEL)]
    model = fit_forest(train.dropDuplicates(), feats, LABEL, trees=trees, seed=seed)
    test = read_table(spark, data_dir, "smoker_test").dropDuplicates()
    return forest_scores(model, test, KEY, feats)


# --- reference SQL (DuckDB, tables registered as views under their names) -----------------

SCREENING = ["age", "height_cm", "weight_kg", "waist_cm", "eyesight_left", "eyesight_right",
             "hearing_left", "hearing_right", "systolic", "relaxation", "fasting_blood_sugar",
             "cholesterol", "triglyceride", "hdl", "ldl", "hemoglobin", "urine_protein",
             "serum_creatinine", "ast", "alt", "gtp", "dental_caries"]

FEATURE_VECTORS_SQL = """
SELECT id, CASE WHEN age IS NULL OR height_cm IS NULL OR weight_kg IS NULL
                  OR hemoglobin IS NULL OR gtp IS NULL THEN NULL
           ELSE [age::DOUBLE, height_cm::DOUBLE, weight_kg::DOUBLE, hemoglobin::DOUBLE,
                 gtp::DOUBLE] END AS features
FROM smoker_train
"""

TABLE_SHAPE_SQL = """
SELECT CAST(column_index AS INTEGER) AS position, column_name, lower(data_type) AS data_type,
       (SELECT count(*) FROM smoker_train)::BIGINT AS rows
FROM duckdb_columns() WHERE table_name = 'smoker_train'
"""

COLUMN_MEANS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, avg({c}::DOUBLE) AS mean, count({c})::BIGINT AS n FROM smoker_train"
    for c in ["id"] + SCREENING + ["smoking"])

EQUAL_WIDTH_HISTOGRAMS_SQL = "WITH v AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c}::DOUBLE AS x FROM smoker_train "
    f"WHERE {c} IS NOT NULL AND NOT isnan({c}::DOUBLE)" for c in HISTOGRAM_COLUMNS) + """),
b AS (SELECT column_name, min(x) AS lo, max(x) AS hi FROM v GROUP BY column_name),
c AS (SELECT v.column_name,
             CASE WHEN b.hi = b.lo THEN 0
                  ELSE least(floor((v.x - b.lo) / ((b.hi - b.lo) / 10)), 9) END AS bin
      FROM v JOIN b USING (column_name)),
n AS (SELECT column_name, bin, count(*) AS cnt FROM c GROUP BY ALL),
g AS (SELECT b.column_name, r.range AS bin, b.lo, b.hi FROM b, range(10) r)
SELECT g.column_name, CAST(g.bin AS INTEGER) AS bin,
       g.lo + g.bin * ((g.hi - g.lo) / 10) AS lower,
       CASE WHEN g.bin = 9 THEN g.hi ELSE g.lo + (g.bin + 1) * ((g.hi - g.lo) / 10) END AS upper,
       coalesce(n.cnt, 0)::BIGINT AS count
FROM g LEFT JOIN n ON n.column_name = g.column_name AND n.bin = g.bin
"""

PAIRWISE_PEARSON_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS x, '{b}' AS y, CASE WHEN isnan(corr({b}::DOUBLE, {a}::DOUBLE)) THEN NULL "
    f"ELSE corr({b}::DOUBLE, {a}::DOUBLE) END AS r, "
    f"count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL)::BIGINT AS n FROM smoker_train"
    for a, b in PAIRS)

TARGET_CORRELATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS feature, CASE WHEN isnan(corr({c}::DOUBLE, smoking::DOUBLE)) THEN NULL "
    f"ELSE corr({c}::DOUBLE, smoking::DOUBLE) END AS r, "
    f"abs(CASE WHEN isnan(corr({c}::DOUBLE, smoking::DOUBLE)) THEN NULL "
    f"ELSE corr({c}::DOUBLE, smoking::DOUBLE) END) AS abs_r, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND smoking IS NOT NULL)::BIGINT AS n FROM smoker_train"
    for c in SCREENING)

MINIBATCH_ASSIGNMENT_SQL = """
WITH d AS (SELECT DISTINCT * FROM smoker_train),
o AS (SELECT id, row_number() OVER (ORDER BY id) - 1 AS o FROM d)
SELECT id, CAST(floor(o / 64) AS BIGINT) AS batch FROM o
WHERE floor(o / 64) < floor((SELECT count(*) FROM d) / 64)
"""

MSE_LOSS_SQL = """
SELECT count(*)::BIGINT AS n, avg(((hemoglobin - 13) / 4 - smoking) * ((hemoglobin - 13) / 4 - smoking)) AS mse
FROM smoker_train WHERE hemoglobin IS NOT NULL AND smoking IS NOT NULL
"""

LINEAR_MODEL_SCORING_SQL = """
WITH s AS (SELECT DISTINCT id, -1.5 + 0.1 * hemoglobin + 0.002 * gtp - 0.01 * hdl AS score
           FROM smoker_test)
SELECT id, score, 1 / (1 + exp(-score)) AS probability FROM s
"""
