"""Running totals over ordered groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabforge.workspace import spread_by_range, written


def with_earlier(df: DataFrame, groups: Sequence[str], order: Sequence[str], sums: Sequence[str] = (),
                 maxima: Sequence[str] = ()) -> DataFrame:
    """``df`` plus ``earlier_<column>``: the sum or largest value of the column over the rows before, in the same group.

    A plain window would gather each group in one task.  Here rows are cut into ranges of
    ``(groups, order)``, so a large group spans several tasks.  Each of them needs only its own rows
    and the totals of the group's ranges before it; at most one group crosses from a range to the next,
    so these totals are no more rows than there are ranges.

    Sums are 0 and maxima null where no row comes before.  Columns in ``groups`` must not be null, and rows
    that are equal in ``order`` come in any order.
    """
    placed = written(spread_by_range(df, *groups, *order).withColumn("_part", F.spark_partition_id()), "running")
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    within = before.partitionBy("_part", *groups).orderBy(*order)
    across = before.partitionBy(*groups).orderBy("_part")
    wanted = [(F.sum, c) for c in sums] + [(F.max, c) for c in maxima]

    parts = placed.groupBy("_part", *groups).agg(*[total(c).alias(c) for total, c in wanted])
    offsets = parts.select("_part", *groups, *[total(c).over(across).alias(f"_before_{c}") for total, c in wanted],
                           F.count(F.lit(1)).over(across).alias("_ranges")).filter("_ranges > 0").drop("_ranges")
    rows = (placed.select("*", *[total(c).over(within).alias(f"_within_{c}") for total, c in wanted])
            .join(F.broadcast(offsets), ["_part", *groups], "left"))
    none = F.lit(0)
    return rows.select(
        *df.columns,
        *[(F.coalesce(f"_within_{c}", none) + F.coalesce(f"_before_{c}", none)).alias(f"earlier_{c}") for c in sums],
        *[F.greatest(f"_within_{c}", f"_before_{c}").alias(f"earlier_{c}") for c in maxima])
