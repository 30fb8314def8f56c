"""Ranking quality of scores against a 0/1 label."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabforge.operators.columns import col
from tabforge.workspace import spread_by_range, written


def ranking_quality(df: DataFrame, score: str, label: str) -> DataFrame:
    """One row ``(n, positives, auc)`` over the rows of ``df``.

    ``auc`` is the share of (positive, negative) pairs in which the positive
    has the higher score, equal scores counting half; null without a pair.
    Labels are counted per distinct score first.  Running counts then need
    only the scores of one range and the totals of the ranges below it.
    """
    counts = df.groupBy(col(score).alias("score")).agg(
        F.count_if(col(label) == 1).alias("pos"), F.count_if(col(label) == 0).alias("neg"))
    placed = written(spread_by_range(counts, "score").withColumn("part", F.spark_partition_id()), "ranking")
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    lower_parts = placed.groupBy("part").agg(F.sum("neg").alias("neg")).select(
        "part", F.coalesce(F.sum("neg").over(before.orderBy("part")), F.lit(0)).alias("offset"))
    below = F.coalesce(F.sum("neg").over(before.partitionBy("part").orderBy("score")), F.lit(0))
    won = (placed.withColumn("below", below).join(F.broadcast(lower_parts), "part")
           .select("pos", "neg", (F.col("pos") * (F.col("offset") + F.col("below") + F.col("neg") / 2)).alias("won")))
    total = won.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("pos", "neg", "won")])
    return total.select((F.col("pos") + F.col("neg")).alias("n"), F.col("pos").alias("positives"),
                        F.try_divide("won", F.col("pos").cast("double") * F.col("neg")).alias("auc"))
