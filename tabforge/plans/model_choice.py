"""Decisions around a model, taken on rows that it has not seen: which features to use, whom to contact, what has shifted.

Rows whose id is divisible by 5 are held out of selection and fitting.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabforge.functions.casts import to_long
from tabforge.functions.metrics import bce_with_logits_term
from tabforge.operators.columns import col, numeric_columns
from tabforge.operators.correlation import target_correlations
from tabforge.operators.running import with_earlier
from tabforge.plans import churn, smoker
from tabforge.plans.linear import fit_logistic_groups, least_squares, moments
from tabforge.sources.tables import read_table
from tabforge.workspace import written

THRESHOLDS = (0.05, 0.1, 0.16, 0.2)
HELD_OUT = "id % 5 = 0"


# --- the threshold of feature selection --------------------------------------------------

def squared_errors(learnt: DataFrame, unseen: DataFrame, choices: list[tuple[str, ...]], label: str) -> dict:
    """Mean squared error on ``unseen`` of a least-squares model for each choice of features.

    Every fit and every error follows from the moments of the largest choice, so each table is read once.  The
    error is None where rows are missing or the best fit is not unique.
    """
    widest = list(max(choices, key=len))
    try:
        fitted_on, tested_on = (moments(rows, widest, label) for rows in (learnt, unseen))
    except ValueError:  # a side without rows
        return dict.fromkeys(choices)
    errors = {}
    for features in choices:
        at = [widest.index(f) for f in features] + [len(widest)]
        part = type(fitted_on)(fitted_on.n, fitted_on.mean[at], fitted_on.cov[np.ix_(at, at)])
        try:
            weights, bias = least_squares(part) if features else (np.zeros(0), float(part.mean[-1]))
        except ValueError:
            errors[features] = None
            continue
        w = np.r_[-weights, 1.0]  # the error is label - weights . features - bias
        errors[features] = float(w @ tested_on.cov[np.ix_(at, at)] @ w + (w @ tested_on.mean[at] - bias) ** 2)
    return errors


def log_losses(learnt: DataFrame, unseen: DataFrame, choices: list[tuple[str, ...]], label: str) -> dict:
    """Mean log loss on ``unseen`` of an unpenalised logistic model for each choice of features.

    All models are fitted together: each has its copy of the rows, in which the features it
    does not use are 0.  The loss is None where no finite best fit exists or no row is held out.
    """
    widest = max(choices, key=len)
    copies = F.explode(F.array(*[F.struct(F.lit(i).alias("choice"), *[
        (col(f) if f in features else F.lit(0.0)).alias(f"x{j}") for j, f in enumerate(widest)])
        for i, features in enumerate(choices)])).alias("copy")
    names = [f"x{j}" for j in range(len(widest))]
    cells = (learnt.select(copies, label).select("copy.*", label).groupBy("choice", *names)
             .agg(F.count(F.lit(1)).alias("n"), F.sum(label).alias("k")))
    models = fit_logistic_groups(written(cells, "threshold_search"), "choice", names)
    fitted = {i: m for i, m in models.items() if m is not None}
    losses = unseen.agg(F.count(F.lit(1)).alias("n"), *[
        F.avg(bce_with_logits_term(m.raw_score([col(f) for f in widest]), col(label))).alias(f"loss{i}")
        for i, m in fitted.items()]).first()
    return {features: losses[f"loss{i}"] if i in fitted else None for i, features in enumerate(choices)}


def threshold_search(spark: SparkSession, data_dir: str, thresholds: tuple[float, ...] = THRESHOLDS) -> DataFrame:
    """Held-out loss of the smoker and churn models for each correlation threshold; the best is ``chosen``.

    Of thresholds with the same loss the highest is chosen, as it needs no more features.
    """
    out = []
    for task, table, label, losses in [
            ("smoker", smoker.train_table(spark, data_dir).dropDuplicates(), smoker.LABEL, squared_errors),
            ("churn", churn.current_training_rows(spark, data_dir), churn.LABEL, log_losses)]:
        candidates = [c for c in numeric_columns(table) if c not in ("id", "CustomerId", label)]
        rows = written(table.select("id", label, *[
            to_long(col(c), table.schema[c].dataType).cast("double").alias(c) for c in candidates]).dropna(), "threshold_search")
        learnt, unseen = rows.filter(f"not ({HELD_OUT})"), rows.filter(HELD_OUT)
        r = {x["feature"]: x["r"] for x in target_correlations(learnt, label, candidates).collect()}
        chosen = {t: tuple(c for c in candidates if r[c] is not None and abs(r[c]) > t) for t in thresholds}
        loss = losses(learnt, unseen, sorted(set(chosen.values())), label)
        known = [(loss[f], -t) for t, f in chosen.items() if loss[f] is not None]
        best = -min(known)[1] if known else None
        out += [(task, t, list(f), loss[f], t == best) for t, f in chosen.items()]
    return spark.createDataFrame(out, "task string, threshold double, features array<string>, loss double, chosen boolean")


# --- whom a campaign reaches ---------------------------------------------------------------

def campaign_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out customers in tenths from the likeliest churners down: expected and true churn, and churners reached.

    Rows are counted by their features first, and customers with equal features share a tenth.  Without a
    finite best fit there are no rows.
    """
    features = churn.LOGIT_FEATURES
    rows = churn.current_training_rows(spark, data_dir).filter("Age is not null")
    cells = written(rows.groupBy(F.expr(HELD_OUT).alias("held_out"), *features).agg(
        F.count(F.lit(1)).alias("n"), F.sum(churn.LABEL).alias("k")), "campaign_gains")
    model = fit_logistic_groups(cells.filter("not held_out").withColumn("all", F.lit(0)), "all", features).get(0)
    if model is None:
        return spark.createDataFrame([], "tenth int, rows long, mean_probability double, churn_rate double, reached double")
    scored = cells.filter("held_out").groupBy(model.score().alias("p")).agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
    ranked = with_earlier(scored.withColumn("place", -F.col("p")), [], ["place"], ["n"])
    total = scored.agg(F.sum("n").alias("all_n"), F.sum("k").alias("all_k"))
    tenths = ranked.join(F.broadcast(total)).groupBy((F.expr("10 * earlier_n div all_n") + 1).cast("int").alias("tenth")).agg(
        F.sum("n").alias("rows"), (F.sum(F.col("n") * F.col("p")) / F.sum("n")).alias("mean_probability"),
        (F.sum("k") / F.sum("n")).alias("churn_rate"), F.sum("k").alias("k"), F.first("all_k").alias("all_k"))
    so_far = F.sum("k").over(Window.orderBy("tenth"))  # over ten rows at most
    return tenths.select("tenth", "rows", "mean_probability", "churn_rate", F.try_divide(so_far, "all_k").alias("reached"))


# --- shifts between training and test tables -------------------------------------------------

DRIFT_TASKS = {"passengers": "passenger", "smoker": "smoker", "churn": "churn"}


def largest_gaps(cells: DataFrame, keys: list[str]) -> DataFrame:
    """Per group, the two-sample Kolmogorov-Smirnov distance of ``cells`` ``(<keys>, value, train, test)``.

    ``train`` and ``test`` count how often a value occurs.  Returns ``(<keys>, train_n, test_n, distance)``;
    the distance is null if either side has no values.
    """
    cells = written(cells, "numeric_drift")
    totals = cells.groupBy(*keys).agg(F.sum("train").alias("train_n"), F.sum("test").alias("test_n"))
    at_most = with_earlier(cells, keys, ["value"], ["train", "test"]).join(totals, keys)
    gap = F.abs(F.try_divide(F.col("earlier_train") + F.col("train"), "train_n")
                - F.try_divide(F.col("earlier_test") + F.col("test"), "test_n"))
    return at_most.groupBy(*keys, "train_n", "test_n").agg(F.max(gap).alias("distance"))


def numeric_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each numeric column's distribution differs between a task's training and test tables."""
    roles = read_table(spark, data_dir, "column_roles").filter(F.col("role") == "numeric")
    roles = roles.filter(F.col("competition").isin(*DRIFT_TASKS)).select(F.col("competition").alias("task"), "column_name").distinct()
    names: dict[str, list[str]] = {}
    for r in roles.collect():  # the fixed list of columns
        names.setdefault(r["task"], []).append(r["column_name"])
    values = None
    for task, columns in names.items():
        for side in ("train", "test"):
            if (task, side) == ("churn", "train"):
                table = churn.current_training_rows(spark, data_dir)
            else:
                table = read_table(spark, data_dir, f"{DRIFT_TASKS[task]}_{side}").dropDuplicates()
            part = table.select(F.explode(F.array(*[
                F.struct(F.lit(c).alias("column_name"), col(c).cast("double").alias("value")) for c in columns])).alias("cell")).select(
                F.lit(task).alias("task"), "cell.*", *[F.lit(int(side == s)).alias(s) for s in ("train", "test")])
            values = part if values is None else values.unionByName(part)
    cells = (values.filter("value is not null and not isnan(value)").groupBy("task", "column_name", "value")
             .agg(F.sum("train").alias("train"), F.sum("test").alias("test")))
    found = largest_gaps(cells, ["task", "column_name"])
    return roles.join(found, ["task", "column_name"], "left").select(
        "task", "column_name", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("train_n", "test_n")], "distance")


# --- reference SQL (DuckDB, tables registered as views under their names) -----------------

_DRIFT_SIDES = {
    "passengers": ("(SELECT DISTINCT * FROM passenger_train)", "(SELECT DISTINCT * FROM passenger_test)",
                   ["Age", "SibSp", "Parch", "Fare"]),
    "smoker": ("(SELECT DISTINCT * FROM smoker_train)", "(SELECT DISTINCT * FROM smoker_test)",
               ["age", "height_cm", "weight_kg", "waist_cm", "eyesight_left", "eyesight_right", "hearing_left", "hearing_right",
                "systolic", "relaxation", "fasting_blood_sugar", "cholesterol", "triglyceride", "hdl", "ldl", "hemoglobin",
                "urine_protein", "serum_creatinine", "ast", "alt", "gtp", "dental_caries"]),
    "churn": ("(SELECT * FROM churn_train QUALIFY row_number() OVER "
              "(PARTITION BY id ORDER BY received_at DESC, Balance DESC, Exited DESC) = 1)", "(SELECT DISTINCT * FROM churn_test)",
              ["CreditScore", "Age", "Tenure", "Balance", "NumOfProducts", "HasCrCard", "IsActiveMember", "EstimatedSalary"]),
}

NUMERIC_DRIFT_SQL = "WITH v AS (" + " UNION ALL ".join(
    f"SELECT '{task}' AS task, '{c}' AS column_name, {int(side == 0)} AS train, {c}::DOUBLE AS x FROM {tables[side]}"
    for task, (*tables, columns) in _DRIFT_SIDES.items() for c in columns for side in (0, 1)) + """),
c AS (SELECT *, sum(train) OVER w AS a, sum(1 - train) OVER w AS b,
             sum(train) OVER (PARTITION BY task, column_name) AS n, sum(1 - train) OVER (PARTITION BY task, column_name) AS m
      FROM v WHERE x IS NOT NULL AND NOT isnan(x) WINDOW w AS (PARTITION BY task, column_name ORDER BY x))
SELECT task, column_name, max(n)::BIGINT AS train_n, max(m)::BIGINT AS test_n,
       CASE WHEN max(n) > 0 AND max(m) > 0 THEN max(abs(a / n - b / m)) END AS distance
FROM c GROUP BY task, column_name"""
