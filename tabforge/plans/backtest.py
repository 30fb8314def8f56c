"""Churn models replayed over time: what was known at each month's start, and how it did afterwards.

A version of a snapshot is what the bank knew of it from its arrival until the next
version's.  With these intervals, one pass over the feed gives the rows known at the start
of every month.  Rows are counted by their features before they are dealt to months, and the
models of all months are fitted together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabforge.plans.churn import ARRIVAL_ORDER, KEY, LABEL, LOGIT_FEATURES, train_table
from tabforge.plans.linear import fit_logistic_groups
from tabforge.workspace import written


def utc_month(time: str) -> Column:
    """Months since the year 0 of a timestamp, in UTC."""
    utc = F.expr(f"convert_timezone(current_timezone(), 'UTC', CAST(`{time}` AS TIMESTAMP_NTZ))")
    return F.year(utc) * 12 + F.month(utc) - 1


def with_validity(feed: DataFrame, key: str = KEY, arrival: str = "received_at", order: tuple[str, ...] = ARRIVAL_ORDER) -> DataFrame:
    """Each version of every key once, with ``replaced_at``: the next version's arrival, null for the current one.

    Of different rows that arrive at the same time only the last by ``order`` is a version.
    """
    rest = [c for c in feed.columns if c not in (key, *order)]
    versions = feed.groupBy(key, arrival).agg(F.max(F.struct(*[c for c in order if c != arrival], *rest)).alias("_row"))
    ahead = F.lead(arrival).over(Window.partitionBy(key).orderBy(arrival))
    return versions.withColumn("replaced_at", ahead).select(
        *[c if c in (key, arrival) else F.col("_row")[c].alias(c) for c in feed.columns], "replaced_at")


def monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: the loss of a churn model that saw only what had arrived before, on that month's snapshots.

    ``baseline_loss`` is that of always expecting the churn rate of the rows learnt from.
    """
    feed = train_table(spark, data_dir).select(KEY, LABEL, *LOGIT_FEATURES, "Balance", "snapshot_at", "received_at")
    versions = with_validity(feed).filter("Age is not null").select(
        *LOGIT_FEATURES, LABEL, utc_month("received_at").alias("known"), utc_month("replaced_at").alias("replaced"),
        F.when(F.col("replaced_at").isNull(), utc_month("snapshot_at")).alias("tested"))
    counted = written(versions.groupBy(*LOGIT_FEATURES, "known", "replaced", "tested").agg(
        F.count(F.lit(1)).alias("n"), F.sum(LABEL).alias("k")), "churn_backtest")
    sums = [F.sum("n").alias("n"), F.sum("k").alias("k")]
    test = counted.filter("tested is not null").groupBy(F.col("tested").alias("month"), *LOGIT_FEATURES).agg(*sums)
    months = test.select("month").distinct()
    # A month learns from versions that arrived before it began and were not replaced by then.
    last = F.coalesce("replaced", F.lit(months.agg(F.max("month")).first()[0]))
    spans = counted.filter(F.col("known") < last).withColumn("month", F.explode(F.sequence(F.col("known") + 1, last)))
    train = spans.join(F.broadcast(months), "month").groupBy("month", *LOGIT_FEATURES).agg(*sums)

    models = fit_logistic_groups(written(train, "churn_backtest"), "month", LOGIT_FEATURES)
    weights = spark.createDataFrame([(m, [float(w) for w in f.weights], float(f.bias)) for m, f in models.items() if f],
                                    "month int, w array<double>, b double")
    z = F.col("b") + sum(F.col("w")[i] * F.col(c) for i, c in enumerate(LOGIT_FEATURES))
    missed = F.greatest(z, F.lit(0.0)) + F.log1p(F.exp(-F.abs(z)))
    tested = test.join(F.broadcast(weights), "month", "left").groupBy("month").agg(
        *sums, F.sum(F.col("n") * missed - F.col("k") * z).alias("loss"))
    learnt = train.groupBy("month").agg(F.sum("n").alias("train_rows"), (F.sum("k") / F.sum("n")).alias("rate"))
    rate = F.when((F.col("rate") > 0) & (F.col("rate") < 1), F.col("rate"))
    return tested.join(learnt, "month", "left").select(
        F.format_string("%04d-%02d", F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1).alias("month"),
        F.coalesce("train_rows", F.lit(0)).cast("long").alias("train_rows"), F.col("n").alias("test_rows"), (F.col("k") / F.col("n")).alias("churn_rate"),
        (F.col("loss") / F.col("n")).alias("log_loss"),
        (-(F.col("k") * F.log(rate) + (F.col("n") - F.col("k")) * F.log(1 - rate)) / F.col("n")).alias("baseline_loss"))
