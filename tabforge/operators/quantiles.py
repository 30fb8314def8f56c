"""Exact quantiles by distributed selection.

Spark's exact ``percentile`` keeps every distinct value of a column in one
aggregation buffer, which does not survive very large tables.  Here each
wanted order statistic is found by narrowing a value window:

1. one aggregate gives count, min and max per column;
2. each round counts the values inside every open window in ``buckets``
   equal-width buckets (a ``groupBy(target, bucket)`` with map-side
   combining, so at most ``targets * buckets`` rows reach the driver) and
   keeps the bucket that holds the wanted rank, with its exact min and max;
3. once a window holds at most ``cap`` values, its distinct values are
   counted and the rank is read off.

In steps 2 and 3 the wanted rank is found inside Spark by a running count
per window, so one row per wanted rank reaches the driver.

Quartile ``p`` of ``n`` sorted values is the linear interpolation at
position ``p * (n - 1)``.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabforge.operators.columns import col


@dataclass
class _Window:
    column: int
    rank: int          # 0-based rank wanted among the non-null values
    lo: float          # inclusive value bounds of the window
    hi: float
    below: int         # number of values < lo
    count: int         # number of values in [lo, hi]
    value: float | None = None


def exact_quantiles(df: DataFrame, cols: list[str], probs: list[float],
                    cap: int = 20_000, buckets: int = 1024,
                    max_rounds: int = 200) -> dict[tuple[str, float], float | None]:
    """Exact interpolated quantiles of each column; NaN and null are skipped."""
    values = [F.when(~F.isnan(col(c).cast("double")), col(c).cast("double")) for c in cols]
    base = df.select(*[v.alias(f"x{i}") for i, v in enumerate(values)])
    stats = base.agg(*[
        e for i in range(len(cols)) for e in (
            F.count(f"x{i}").alias(f"n{i}"), F.min(f"x{i}").alias(f"lo{i}"),
            F.max(f"x{i}").alias(f"hi{i}"))
    ]).first()

    windows: dict[tuple[int, int], _Window] = {}
    for i in range(len(cols)):
        n = stats[f"n{i}"]
        if not n:
            continue
        for p in probs:
            pos = p * (n - 1)
            for k in {math.floor(pos), min(math.ceil(pos), n - 1)}:
                windows[(i, k)] = _Window(i, k, stats[f"lo{i}"], stats[f"hi{i}"], 0, n)

    for _ in range(max_rounds):
        open_ = [w for w in windows.values()
                 if w.value is None and w.lo < w.hi and w.count > cap]
        for w in windows.values():
            if w.value is None and w.lo == w.hi:
                w.value = w.lo
        if not open_:
            break
        _narrow(base, open_, buckets)
    else:
        raise RuntimeError("exact quantile search did not converge")

    _finish(base, [w for w in windows.values() if w.value is None])

    out: dict[tuple[str, float], float | None] = {}
    for i, c in enumerate(cols):
        n = stats[f"n{i}"]
        for p in probs:
            if not n:
                out[(c, p)] = None
                continue
            pos = p * (n - 1)
            k0, k1 = math.floor(pos), min(math.ceil(pos), n - 1)
            v0, v1 = windows[(i, k0)].value, windows[(i, k1)].value
            out[(c, p)] = v0 + (pos - k0) * (v1 - v0)
    return out


def _distinct_windows(windows: list[_Window]) -> tuple[list[tuple[int, float, float]], list[int]]:
    """Value ranges to count (one per column and range) and each window's range index."""
    ranges: dict[tuple[int, float, float], int] = {}
    index = [ranges.setdefault((w.column, w.lo, w.hi), len(ranges)) for w in windows]
    return list(ranges), index


def _pick(counts: DataFrame, order: str, windows: list[_Window], index: list[int]) -> dict[int, dict]:
    """Inside Spark: for each window ``t``, the row of ``counts`` holding its wanted rank.

    ``counts`` has one row per ``(u, order)`` with a count ``n``, where ``u``
    is a value range shared by windows of the same column.  A running sum
    of ``n`` in ``order`` within each range finds the row where each rank
    falls.  A range's rows stay bounded (buckets, or at most ``cap``
    distinct values), and one row per window reaches the driver.
    """
    spark = counts.sparkSession
    want = spark.createDataFrame(
        [(t, u, w.below, w.rank) for t, (w, u) in enumerate(zip(windows, index))],
        "t int, u int, below long, rank long")
    upto = Window.partitionBy("u").orderBy(order).rowsBetween(Window.unboundedPreceding,
                                                              Window.currentRow)
    seen = F.col("below") + F.col("_cum")
    hits = (counts.withColumn("_cum", F.sum("n").over(upto))
            .join(F.broadcast(want), "u")
            .filter((seen > F.col("rank")) & (seen - F.col("n") <= F.col("rank")))
            .withColumn("below", seen - F.col("n"))
            .collect())
    return {r["t"]: r.asDict() for r in hits}


def _narrow(base: DataFrame, open_: list[_Window], buckets: int) -> None:
    """One pass: bucket counts inside every open window; keep the wanted bucket."""
    ranges, index = _distinct_windows(open_)
    cells = []
    for u, (c, lo, hi) in enumerate(ranges):
        x = F.col(f"x{c}")
        width = (hi - lo) / buckets
        b = F.least(F.floor((x - F.lit(lo)) / F.lit(width)), F.lit(buckets - 1))
        cells.append(F.when((x >= lo) & (x <= hi),
                            F.struct(F.lit(u).alias("u"), b.alias("b"), x.alias("x"))))
    counts = (
        base.select(F.explode(F.array(*cells)).alias("c"))
        .filter(F.col("c").isNotNull())
        .groupBy(F.col("c.u").alias("u"), F.col("c.b").alias("b"))
        .agg(F.count(F.lit(1)).alias("n"), F.min("c.x").alias("lo"), F.max("c.x").alias("hi"))
    )
    for t, r in _pick(counts, "b", open_, index).items():
        w = open_[t]
        w.lo, w.hi, w.below, w.count = r["lo"], r["hi"], r["below"], r["n"]


def _finish(base: DataFrame, todo: list[_Window]) -> None:
    """Read off the ranks of small windows from their distinct values and counts."""
    if not todo:
        return
    ranges, index = _distinct_windows(todo)
    cells = [
        F.when((F.col(f"x{c}") >= lo) & (F.col(f"x{c}") <= hi),
               F.struct(F.lit(u).alias("u"), F.col(f"x{c}").alias("x")))
        for u, (c, lo, hi) in enumerate(ranges)
    ]
    counts = (
        base.select(F.explode(F.array(*cells)).alias("c"))
        .filter(F.col("c").isNotNull())
        .groupBy(F.col("c.u").alias("u"), F.col("c.x").alias("x"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    for t, r in _pick(counts, "x", todo, index).items():
        todo[t].value = r["x"]
