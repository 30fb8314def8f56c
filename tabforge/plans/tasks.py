"""Jobs that run over the tables of every task at once."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.functions.casts import cast_mode, to_long
from tabforge.operators.columns import col, numeric_columns, require_columns
from tabforge.operators.correlation import correlation_selection
from tabforge.operators.features import pack_columns_arrow, pixel_columns
from tabforge.operators.ranking import ranking_quality
from tabforge.plans import churn, smoker
from tabforge.plans.linear import LinearModel, fit_logistic, least_squares, moments
from tabforge.sources.tables import read_table
from tabforge.workspace import run_folder, written

log = logging.getLogger(__name__)

# Training table, its key (None when it has none), label and label domain.
TRAINING = [
    ("passenger_train", "PassengerId", "Survived", (0, 1)),
    ("smoker_train", "id", "smoking", (0, 1)),
    ("churn_train", "id", "Exited", (0, 1)),
    ("digit_train", None, "label", (0, 9)),
]


def _outcome(table: str, key: str | None, label: str, domain: tuple[int, int]) -> Column:
    lab = col(label)
    rule = F.when(lab.isNull(), F.lit("label_null")).when(
        (lab < domain[0]) | (lab > domain[1]) | (lab != F.floor(lab)), F.lit("label_domain"))
    if key is not None:
        rule = rule.when(col(key).isNull(), F.lit("key_null"))
    if table == "digit_train":
        px = F.col("_pixels")
        rule = rule.when(F.exists(px, lambda x: x.isNull()), F.lit("pixel_null")).when(
            F.exists(px, lambda x: (x < 0) | (x > 255)), F.lit("pixel_range"))
    return rule.otherwise(F.lit("ok"))


def training_input_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per ``(table_name, outcome)``; bad rows are written with their reason.

    A declared column missing from a table fails the run.
    """
    quarantine = run_folder(spark, "training_quarantine")
    parts = []
    for table, key, label, domain in TRAINING:
        df = read_table(spark, data_dir, table)
        declared = [label] + ([key] if key else []) + (
            pixel_columns(784) if table == "digit_train" else [])
        require_columns(df, declared)
        if table == "digit_train":
            df = pack_columns_arrow(df, [label], pixel_columns(784), "_pixels")
        checked = df.withColumn("_outcome", _outcome(table, key, label, domain)).cache()
        (checked.filter(F.col("_outcome") != "ok").withColumnRenamed("_outcome", "reason")
         .write.mode("errorifexists").parquet(f"{quarantine}/{table}"))
        parts.append(checked.groupBy(F.col("_outcome").alias("outcome"))
                     .agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(table).alias("table_name"), "outcome", "rows"))
    log.info("quarantined training rows written under %s", quarantine)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and share per label value of every training table (null labels kept)."""
    parts = []
    for table, _, label, _ in TRAINING:
        df = read_table(spark, data_dir, table).select(col(label).cast("bigint").alias("label"))
        counts = df.groupBy("label").agg(F.count(F.lit(1)).alias("rows"))
        total = counts.agg(F.sum("rows")).first()[0] or 0
        parts.append(counts.select(
            F.lit(table).alias("table_name"), "label", "rows",
            (F.col("rows") / F.lit(float(total) if total else None)).alias("share")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


DRIFT_COLUMNS = [
    ("churn", "churn", ["Geography", "Gender"]),
    ("passengers", "passenger", ["Pclass", "Sex", "Embarked"]),
]


def level_counts(df: DataFrame, cols: list[str], count_col: str) -> DataFrame:
    """``(column_name, level, count)`` of exact values; null is the level ``'null'``."""
    cells = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 F.coalesce(col(c).cast("string"), F.lit("null")).alias("level"))
        for c in cols
    ])).alias("cell")
    return (df.select(cells).select("cell.*").groupBy("column_name", "level")
            .agg(F.count(F.lit(1)).alias(count_col)))


def train_test_level_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorical levels that occur in only one of a task's training and test tables."""
    parts = []
    for task, prefix, cols in DRIFT_COLUMNS:
        train = level_counts(read_table(spark, data_dir, f"{prefix}_train"), cols, "train_rows")
        test = level_counts(read_table(spark, data_dir, f"{prefix}_test"), cols, "test_rows")
        both = train.join(test, ["column_name", "level"], "full_outer").select(
            F.lit(task).alias("task"), "column_name", "level",
            F.coalesce("train_rows", F.lit(0)).alias("train_rows"),
            F.coalesce("test_rows", F.lit(0)).alias("test_rows"))
        parts.append(both.filter((F.col("train_rows") == 0) | (F.col("test_rows") == 0)))
    return parts[0].unionByName(parts[1])


SELECTION_TABLES = [("smoker_train", "id", "smoking"), ("churn_train", "id", "Exited")]


def correlation_feature_selection(spark: SparkSession, data_dir: str,
                                  threshold: float = 0.2) -> DataFrame:
    """Correlation selection of every candidate under the int64 and float64 casting modes."""
    parts = []
    for table, key, label in SELECTION_TABLES:
        df = read_table(spark, data_dir, table)
        cands = [c for c in df.columns if c not in (key, label)]
        for mode in ("int64", "float64"):
            sel = correlation_selection(df, label, cands, mode, threshold)
            parts.append(sel.select(F.lit(table).alias("table_name"), F.lit(mode).alias("mode"),
                                    "feature", F.col("position").cast("int"), "r", "selected"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unsigned_correlation_selection(spark: SparkSession, data_dir: str,
                                   threshold: float = 0.2) -> DataFrame:
    """Correlation selection of candidates cast to unsigned 64-bit integers; text counts as null."""
    parts = []
    for table, key, label in SELECTION_TABLES:
        df = read_table(spark, data_dir, table)
        numeric = set(numeric_columns(df))
        cands = [c for c in df.columns if c not in (key, label)]
        values = df.select(col(label), *[
            (cast_mode(col(c), df.schema[c].dataType, "uint64") if c in numeric
             else F.lit(None).cast("double")).alias(c) for c in cands])
        sel = correlation_selection(values, label, cands, "float64", threshold)
        parts.append(sel.select(F.lit(table).alias("table_name"), "feature", "n", "r", "selected"))
    return parts[0].unionByName(parts[1])


def holdout_auc_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the smoker and churn models rank outcomes they have not seen.

    Rows whose id is divisible by 5 are held out of feature selection and
    fitting.  Scores stay linear: probabilities near 0 or 1 would round to ties.
    """
    reports = []
    for task, rows, label, select in [
            ("smoker", smoker.train_table(spark, data_dir).dropDuplicates(), smoker.LABEL,
             smoker.selected_screening_features),
            ("churn", churn.current_training_rows(spark, data_dir), churn.LABEL,
             churn.selected_churn_features)]:
        rows = written(rows, f"{task}_holdout")
        held_out = F.col("id") % 5 == 0
        feats = select(rows.filter(~held_out))
        types = {f.name: f.dataType for f in rows.schema.fields}
        whole = rows.select("id", label, *[to_long(col(c), types[c]).cast("double").alias(c) for c in feats])
        whole = whole.dropna(subset=[label, *feats])
        learnt = whole.filter(~held_out)
        if task == "smoker":
            weights, bias = least_squares(moments(learnt, feats, label))
        else:
            fitted = fit_logistic(learnt, feats, label)
            weights, bias = fitted.weights, fitted.bias
        score = LinearModel(feats, weights, bias, "identity").score()
        quality = ranking_quality(whole.filter(held_out).select(score.alias("score"), label), "score", label)
        reports.append(quality.select(F.lit(task).alias("task"), F.array(*map(F.lit, feats)).alias("features"),
                                      "n", "positives", "auc"))
    return reports[0].unionByName(reports[1])


# --- reference SQL (DuckDB, tables registered as views under their names) -----------------

LABEL_BALANCE_SQL = " UNION ALL ".join(f"""
SELECT '{t}' AS table_name, CAST({lab} AS BIGINT) AS label, count(*)::BIGINT AS rows,
       count(*) / (SELECT count(*) FROM {t}) AS share FROM {t} GROUP BY 2""" for t, _, lab, _ in TRAINING)

TRAIN_TEST_LEVEL_DRIFT_SQL = " UNION ALL ".join(f"""
SELECT * FROM (
  SELECT '{task}' AS task, '{c}' AS column_name, level,
         coalesce(a.n, 0)::BIGINT AS train_rows, coalesce(b.n, 0)::BIGINT AS test_rows
  FROM (SELECT coalesce(CAST({c} AS VARCHAR), 'null') AS level, count(*) AS n
        FROM {prefix}_train GROUP BY 1) a
  FULL OUTER JOIN (SELECT coalesce(CAST({c} AS VARCHAR), 'null') AS level, count(*) AS n
        FROM {prefix}_test GROUP BY 1) b USING (level))
WHERE train_rows = 0 OR test_rows = 0""" for task, prefix, cols in DRIFT_COLUMNS for c in cols)

# Candidate columns with their kind: n numeric, s text, t timestamp.
_SELECTION_CANDIDATES = {
    "smoker_train": [(c, "n") for c in [
        "age", "height_cm", "weight_kg", "waist_cm", "eyesight_left", "eyesight_right",
        "hearing_left", "hearing_right", "systolic", "relaxation", "fasting_blood_sugar",
        "cholesterol", "triglyceride", "hdl", "ldl", "hemoglobin", "urine_protein",
        "serum_creatinine", "ast", "alt", "gtp", "dental_caries"]],
    "churn_train": [("CustomerId", "n"), ("Surname", "s"), ("CreditScore", "n"),
                    ("Geography", "s"), ("Gender", "s"), ("Age", "n"), ("Tenure", "n"),
                    ("Balance", "n"), ("NumOfProducts", "n"), ("HasCrCard", "n"),
                    ("IsActiveMember", "n"), ("EstimatedSalary", "n"), ("snapshot_at", "t"),
                    ("received_at", "t")],
}
# Schema positions (1-based) of the candidates in their tables.
_POSITIONS = {
    "smoker_train": {c: i + 2 for i, (c, _) in enumerate(_SELECTION_CANDIDATES["smoker_train"])},
    "churn_train": {"CustomerId": 2, "Surname": 3, "CreditScore": 4, "Geography": 5, "Gender": 6,
                    "Age": 7, "Tenure": 8, "Balance": 9, "NumOfProducts": 10, "HasCrCard": 11,
                    "IsActiveMember": 12, "EstimatedSalary": 13, "snapshot_at": 15,
                    "received_at": 16},
}


def _selection_rows(table: str, label: str, mode: str) -> str:
    parts = []
    for c, kind in _SELECTION_CANDIDATES[table]:
        position = _POSITIONS[table][c]
        if kind == "n":
            x = f"trunc({c}::DOUBLE)" if mode == "int64" else f"{c}::DOUBLE"
        elif kind == "s":
            x = f"TRY_CAST({c} AS BIGINT)::DOUBLE" if mode == "int64" else f"TRY_CAST({c} AS DOUBLE)"
        else:
            x = "NULL::DOUBLE"
        r = f"corr({x}, {label}::DOUBLE)"
        parts.append(
            f"SELECT '{table}' AS table_name, '{mode}' AS mode, '{c}' AS feature, "
            f"{position} AS position, CASE WHEN isnan({r}) THEN NULL ELSE {r} END AS r, "
            f"coalesce(NOT isnan({r}) AND abs({r}) > 0.2, false) AS selected FROM {table}")
    return " UNION ALL ".join(parts)



def _unsigned_rows(table: str, label: str) -> str:
    parts = []
    for c, kind in _SELECTION_CANDIDATES[table]:
        x = (f"CASE WHEN trunc({c}::DOUBLE) >= 0 AND trunc({c}::DOUBLE) < 18446744073709551616.0 "
             f"AND NOT isnan({c}::DOUBLE) THEN trunc({c}::DOUBLE) END" if kind == "n" else "NULL::DOUBLE")
        r = f"corr({x}, {label}::DOUBLE)"
        parts.append(f"SELECT '{table}' AS table_name, '{c}' AS feature, count({x})::BIGINT AS n, "
                     f"CASE WHEN isnan({r}) THEN NULL ELSE {r} END AS r, "
                     f"coalesce(NOT isnan({r}) AND abs({r}) > 0.2, false) AS selected FROM {table}")
    return " UNION ALL ".join(parts)


UNSIGNED_CORRELATION_SELECTION_SQL = " UNION ALL ".join(_unsigned_rows(t, lab) for t, _, lab in SELECTION_TABLES)

CORRELATION_FEATURE_SELECTION_SQL = " UNION ALL ".join(
    _selection_rows(t, lab, m) for t, _, lab in SELECTION_TABLES for m in ("int64", "float64"))
