"""Keyed joins that must stay one-to-one.

The positional append of a column from one table to another becomes a
join on a key.  A repeated key on a side that must be unique fails the
job instead of multiplying rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabforge.operators.columns import col


def unique_by(df: DataFrame, key: str, what: str) -> DataFrame:
    """``df`` unchanged, failing the job if ``key`` occurs twice.

    The check is part of the key column itself, so the optimizer cannot
    prune it while the key is used.
    """
    counted = df.withColumn("_copies", F.count(F.lit(1)).over(Window.partitionBy(col(key))))
    checked = F.when(F.col("_copies") > 1,
                     F.raise_error(F.concat(F.lit(f"{what} key {key} repeats: "),
                                            col(key).cast("string")))).otherwise(col(key))
    return counted.withColumn(key, checked).drop("_copies")


def attach_one_to_one(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                      right_cols: list[str], unique_left: bool = True) -> DataFrame:
    """Left rows with ``right_cols`` of the right row whose key matches (null if none).

    Both sides are partitioned on the key once; the uniqueness checks and
    the join then share that partitioning, so no further shuffle runs.
    With ``unique_left=False`` repeated left keys are allowed and each
    left row gets the matching right row.
    """
    r = unique_by(right.select(col(right_key).alias("_rk"), *[col(c) for c in right_cols]),
                  "_rk", "right")
    l_side = unique_by(left, left_key, "left") if unique_left else left
    joined = l_side.join(r, col(left_key) == F.col("_rk"), "left")
    return joined.drop("_rk")


def unmatched_right_keys(left: DataFrame, right: DataFrame, left_key: str,
                         right_key: str) -> int:
    """Number of distinct right keys with no left row."""
    lk = left.select(col(left_key).alias("_k")).distinct()
    rk = right.select(col(right_key).alias("_k")).distinct()
    return rk.join(lk, "_k", "left_anti").count()
