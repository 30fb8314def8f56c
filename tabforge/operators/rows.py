"""First and last rows of a table in key order.

``orderBy(...).limit(n)`` plans as a per-partition top-n followed by a
merge of at most ``n`` rows per partition, so no full sort runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabforge.operators.columns import col


def first_rows(df: DataFrame, key: str, n: int = 10) -> DataFrame:
    """The ``n`` rows with the smallest key, with ``rank`` 1..n."""
    others = [col(c) for c in df.columns if c != key]
    top = df.orderBy(col(key).asc_nulls_last(), *others).limit(n)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(col(key).asc_nulls_last(), *others)))
    return ranked.select("rank", *[col(c) for c in df.columns])


def last_rows(df: DataFrame, key: str, n: int = 3) -> DataFrame:
    """The ``n`` rows with the largest key, ranked 1..n in ascending key order."""
    others = [col(c) for c in df.columns if c != key]
    top = df.orderBy(col(key).desc_nulls_first(), *[o.desc() for o in others]).limit(n)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(col(key).asc_nulls_first(), *others)))
    return ranked.select("rank", *[col(c) for c in df.columns])
