"""Table profiling: shape, null counts, means, summaries and histograms.

Every statistic of a table is computed in as few scans as possible: one
aggregate holds the per-column expressions, and its one-row result is
turned into long ``(column, ...)`` rows with ``inline`` inside Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (DateType, NumericType, StringType, TimestampNTZType,
                               TimestampType)

from tabforge.operators.columns import col, numeric_columns, require_columns
from tabforge.operators.quantiles import exact_quantiles

QUARTILES = [0.25, 0.5, 0.75]


def table_shape(df: DataFrame) -> DataFrame:
    """One row per column in schema order: position, name, simple type, row count."""
    fields = df.schema.fields
    counted = df.agg(F.count(F.lit(1)).alias("rows"))
    return counted.select(F.inline(F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col("rows").alias("rows"))
        for i, f in enumerate(fields)
    ])))


def null_counts(df: DataFrame) -> DataFrame:
    """Nulls per column over all rows (NaN and empty strings are values)."""
    names = df.columns
    counted = df.agg(*[F.count_if(col(c).isNull()).alias(f"n{i}") for i, c in enumerate(names)])
    return counted.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").cast("bigint").alias("nulls"))
        for i, c in enumerate(names)
    ])))


def column_means(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Mean of the non-null values and their count for each numeric column."""
    cols = cols if cols is not None else numeric_columns(df)
    require_columns(df, cols)
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.avg(col(c).cast("double")).alias(f"m{i}"), F.count(col(c)).alias(f"n{i}")]
    counted = df.agg(*aggs)
    return counted.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"m{i}").alias("mean"),
                 F.col(f"n{i}").alias("n"))
        for i, c in enumerate(cols)
    ])))


def _utc_text(c):
    """Timestamp as ISO-8601 text in UTC, whatever the session time zone."""
    utc = F.expr(f"convert_timezone(current_timezone(), 'UTC', CAST({c} AS TIMESTAMP_NTZ))")
    return F.date_format(utc, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")


def describe(df: DataFrame, exact: bool = True, relative_error: float = 0.01,
             cols: list[str] | None = None, numeric_only: bool = False) -> DataFrame:
    """Summary per column: count, nulls, mean, std, min, quartiles, max.

    Numeric statistics are computed on numeric columns only; text and
    timestamp columns get ``min_text``/``max_text`` (binary string order,
    timestamps as UTC ISO text).  ``exact`` quartiles interpolate linearly
    (see :mod:`tabforge.operators.quantiles`); otherwise they come from
    ``percentile_approx`` with rank error at most ``relative_error * n``.
    """
    fields = [f for f in df.schema.fields if cols is None or f.name in cols]
    if numeric_only:
        fields = [f for f in fields if isinstance(f.dataType, NumericType)]
    numeric = [f.name for f in fields if isinstance(f.dataType, NumericType)]
    accuracy = max(1, int(round(1.0 / relative_error))) * 2

    aggs = []
    for i, f in enumerate(fields):
        c = col(f.name)
        aggs += [F.count(c).alias(f"count{i}"), F.count_if(c.isNull()).alias(f"nulls{i}")]
        if isinstance(f.dataType, NumericType):
            x = c.cast("double")
            aggs += [F.avg(x).alias(f"mean{i}"), F.stddev_samp(x).alias(f"std{i}"),
                     F.min(x).alias(f"min{i}"), F.max(x).alias(f"max{i}")]
            if not exact:
                aggs.append(F.percentile_approx(x, QUARTILES, accuracy).alias(f"q{i}"))
        elif isinstance(f.dataType, (TimestampType, TimestampNTZType, DateType)):
            aggs += [F.min(c).alias(f"tmin{i}"), F.max(c).alias(f"tmax{i}")]
        elif isinstance(f.dataType, StringType):
            aggs += [F.min(c).alias(f"tmin{i}"), F.max(c).alias(f"tmax{i}")]
    summary = df.agg(*aggs)

    quart = exact_quantiles(df, numeric, QUARTILES) if exact and numeric else {}
    none_d = F.lit(None).cast("double")
    none_s = F.lit(None).cast("string")
    rows = []
    for i, f in enumerate(fields):
        is_num = isinstance(f.dataType, NumericType)
        if is_num and exact:
            qs = [F.lit(quart[(f.name, p)]).cast("double") for p in QUARTILES]
        elif is_num:
            qs = [F.col(f"q{i}")[j] for j in range(3)]
        else:
            qs = [none_d] * 3
        if isinstance(f.dataType, (TimestampType, TimestampNTZType)):
            tmin, tmax = _utc_text(f"tmin{i}"), _utc_text(f"tmax{i}")
        elif isinstance(f.dataType, (StringType, DateType)):
            tmin, tmax = F.col(f"tmin{i}").cast("string"), F.col(f"tmax{i}").cast("string")
        else:
            tmin = tmax = none_s
        num = (lambda name: F.col(name)) if is_num else (lambda name: none_d)
        rows.append(F.struct(
            F.lit(f.name).alias("column_name"),
            F.col(f"count{i}").alias("count"),
            F.col(f"nulls{i}").cast("bigint").alias("nulls"),
            num(f"mean{i}").alias("mean"), num(f"std{i}").alias("std"),
            num(f"min{i}").alias("min"),
            qs[0].alias("q25"), qs[1].alias("q50"), qs[2].alias("q75"),
            num(f"max{i}").alias("max"),
            tmin.alias("min_text"), tmax.alias("max_text"),
        ))
    out = summary.select(F.inline(F.array(*rows)))
    if numeric_only:
        out = out.drop("min_text", "max_text")
    return out


def histograms(df: DataFrame, cols: list[str], bins: int = 10) -> DataFrame:
    """Equal-width bins between each column's min and max; empty bins kept.

    Bin ``b`` covers ``[min + b*w, min + (b+1)*w)`` with ``w = (max - min) /
    bins``; the last bin also holds the maximum.  Null and NaN are skipped;
    a constant column puts every value in bin 0.  One aggregate finds the
    bounds; the counts come from a ``groupBy(column, bin)`` over the
    unpivoted values with map-side combining.
    """
    require_columns(df, cols)
    xs = [F.when(~F.isnan(col(c).cast("double")), col(c).cast("double")) for c in cols]
    base = df.select(*[x.alias(f"x{i}") for i, x in enumerate(xs)])
    # Two numbers per column reach the driver and return as literals.
    first = base.agg(*[e for i in range(len(cols)) for e in (
        F.min(f"x{i}").alias(f"lo{i}"), F.max(f"x{i}").alias(f"hi{i}"))]).first()
    bounds = [(first[f"lo{i}"], first[f"hi{i}"]) for i in range(len(cols))]
    cells = []
    for i, (lo, hi) in enumerate(bounds):
        if lo is None:
            continue
        x = F.col(f"x{i}")
        if hi == lo:
            b = F.lit(0)
        else:
            b = F.least(F.floor((x - F.lit(lo)) / F.lit((hi - lo) / bins)),
                        F.lit(bins - 1)).cast("int")
        cells.append(F.when(x.isNotNull(), F.struct(F.lit(i).alias("i"), b.alias("bin"))))
    spark = df.sparkSession
    grid_rows = []
    for i, (c, (lo, hi)) in enumerate(zip(cols, bounds)):
        if lo is None:
            continue
        w = (hi - lo) / bins
        for b in range(bins):
            upper = hi if b == bins - 1 else lo + (b + 1) * w
            grid_rows.append((i, c, b, lo + b * w, upper))
    grid = spark.createDataFrame(
        grid_rows, "i int, column_name string, bin int, lower double, upper double")
    if not cells:
        return grid.select("column_name", "bin", "lower", "upper",
                           F.lit(0).cast("bigint").alias("count"))
    counts = (
        base.select(F.explode(F.array(*cells)).alias("c"))
        .filter(F.col("c").isNotNull())
        .groupBy("c.i", "c.bin").agg(F.count(F.lit(1)).alias("count"))
    )
    # The grid has columns x bins rows; the counts at most as many.
    return (
        grid.join(F.broadcast(counts), ["i", "bin"], "left")
        .select("column_name", "bin", "lower", "upper",
                F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"))
    )


def profile_report(df: DataFrame, histogram_cols: list[str], bins: int = 10) -> DataFrame:
    """The exploratory report as ``(column_name, statistic, value)`` rows.

    Every column gets ``rows``, ``nulls`` and ``non_null``; numeric columns
    also mean, sample std, min, exact quartiles and max; the histogram
    columns also ``bin_0`` .. ``bin_<bins-1>``.
    """
    summary = describe(df, exact=True)
    stats = ["mean", "std", "min", "q25", "q50", "q75", "max"]
    numeric = set(numeric_columns(df))
    long = summary.withColumn("rows", F.col("count") + F.col("nulls")).select(
        "column_name",
        F.explode(F.array(
            F.struct(F.lit("rows").alias("statistic"), F.col("rows").cast("double").alias("value")),
            F.struct(F.lit("nulls").alias("statistic"), F.col("nulls").cast("double").alias("value")),
            F.struct(F.lit("non_null").alias("statistic"), F.col("count").cast("double").alias("value")),
            *[F.struct(F.lit(s).alias("statistic"), F.col(s).alias("value")) for s in stats],
        )).alias("s"),
    ).select("column_name", "s.statistic", "s.value")
    long = long.filter(
        F.col("statistic").isin("rows", "nulls", "non_null")
        | F.col("column_name").isin(*sorted(numeric))
    )
    if not histogram_cols:
        return long
    hist = histograms(df, histogram_cols, bins).select(
        "column_name", F.concat(F.lit("bin_"), F.col("bin").cast("string")).alias("statistic"),
        F.col("count").cast("double").alias("value"))
    return long.unionByName(hist)
