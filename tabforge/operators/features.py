"""Cleaning and encoding operators.

Stateless steps are plain functions of a DataFrame.  Steps that learn from
a table (means, one-hot levels) are split into ``fit_*`` (one aggregate,
returns a small driver-side value) and an apply step that is a pure
projection, so the fitted state can be applied to another table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from tabforge.operators.columns import col, require_columns

NULL_LEVEL = "null"


# --- fills -----------------------------------------------------------------

def fill_constant(df: DataFrame, values: dict[str, object]) -> DataFrame:
    """Replace nulls by constants; NaN is a value and stays."""
    require_columns(df, list(values))
    return df.withColumns({
        c: F.coalesce(col(c), v if isinstance(v, Column) else F.lit(v)) for c, v in values.items()
    })


def fit_means(df: DataFrame, cols: list[str]) -> dict[str, float | None]:
    """Mean of the non-null values of each column, in one aggregate."""
    require_columns(df, cols)
    row = df.agg(*[F.avg(col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(cols)]).first()
    return {c: row[f"m{i}"] for i, c in enumerate(cols)}


def fill_mean(df: DataFrame, cols: list[str], fit_on: DataFrame | None = None,
              means: dict[str, float | None] | None = None) -> DataFrame:
    """Fill nulls with column means fitted on ``fit_on`` (default: ``df`` itself).

    Filled columns become doubles, so a fractional mean is never truncated.
    A column without any non-null value in the fit table stays null.
    """
    fitted = means if means is not None else fit_means(fit_on if fit_on is not None else df, cols)
    return df.withColumns({
        c: F.coalesce(col(c).cast("double"), F.lit(fitted[c]).cast("double")) for c in cols
    })


# --- one-hot encoding ------------------------------------------------------

@dataclass(frozen=True)
class Level:
    column: str
    value: object  # None for the null level

    @property
    def feature(self) -> str:
        text = NULL_LEVEL if self.value is None else str(self.value)
        return f"{self.column}_{text}"

    def indicator(self) -> Column:
        c = col(self.column)
        if self.value is None:
            return c.isNull().cast("int")
        return c.eqNullSafe(F.lit(self.value)).cast("int")


def fit_levels(df: DataFrame, cols: list[str], max_levels: int = 1000) -> list[Level]:
    """Distinct exact values of each column (null is a level of its own).

    One distinct aggregate over all columns at once; only the levels reach
    the driver, and a column with more than ``max_levels`` levels is an
    error instead of an unbounded collect.
    """
    require_columns(df, cols)
    pairs = F.explode(F.array(*[
        F.struct(F.lit(i).alias("i"), col(c).cast("string").alias("v"),
                 col(c).isNull().alias("isnull"))
        for i, c in enumerate(cols)
    ])).alias("p")
    cap = max_levels * len(cols) + 1
    rows = df.select(pairs).select("p.*").distinct().limit(cap).collect()
    by_col: dict[int, list] = {}
    for r in rows:
        by_col.setdefault(r["i"], []).append(None if r["isnull"] else r["v"])
    types = {f.name: f.dataType for f in df.schema.fields}
    levels: list[Level] = []
    for i, c in enumerate(cols):
        vals = by_col.get(i, [])
        if len(vals) > max_levels:
            raise ValueError(f"column {c!r} has more than {max_levels} levels")
        typed = [None if v is None else _typed(v, types[c]) for v in vals]
        present = sorted((v for v in typed if v is not None), key=lambda v: (str(type(v)), v))
        if None in typed:
            present.append(None)
        levels.extend(Level(c, v) for v in present)
    names = [lv.feature for lv in levels]
    if len(set(names)) != len(names):
        raise ValueError(f"one-hot feature names collide: {names}")
    return levels


def _typed(text: str, dtype: DataType):
    name = dtype.typeName()
    if name in ("long", "integer", "short", "byte"):
        return int(text)
    if name in ("double", "float"):
        return float(text)
    if name == "boolean":
        return text == "true"
    return text


def one_hot_wide(df: DataFrame, levels: list[Level], drop_source: bool = True) -> DataFrame:
    """Append one 0/1 int column per fitted level; values unseen in the fit give 0."""
    existing = {c.lower() for c in df.columns}
    clashes = [lv.feature for lv in levels if lv.feature.lower() in existing]
    if clashes:
        raise ValueError(f"one-hot columns clash with existing columns: {clashes}")
    lower = [lv.feature.lower() for lv in levels]
    if len(set(lower)) != len(lower):
        raise ValueError("one-hot column names differ only by case")
    out = df.withColumns({lv.feature: lv.indicator() for lv in levels})
    if drop_source:
        out = out.drop(*sorted({lv.column for lv in levels}))
    return out


def one_hot_long(df: DataFrame, key: str, levels: list[Level],
                 feature_col: str = "feature", value_col: str = "indicator") -> DataFrame:
    """Long form: one ``(key, feature, indicator)`` row per row and fitted level."""
    cells = F.explode(F.array(*[
        F.struct(F.lit(lv.feature).alias(feature_col), lv.indicator().alias(value_col))
        for lv in levels
    ])).alias("cell")
    return df.select(col(key), cells).select(key, f"cell.{feature_col}", f"cell.{value_col}")


def consistent_by_key(df: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """One row per key; the job fails if rows of one key disagree on ``cols``.

    One shuffle on the key with map-side combining (min and max of the
    row values), so a key with many equal copies stays cheap.
    """
    values = F.struct(*[col(c) for c in cols])
    grouped = df.groupBy(col(key)).agg(F.min(values).alias("_v"), F.max(values).alias("_hi"))
    checked = grouped.withColumn(
        "_v",
        F.when(~F.col("_v").eqNullSafe(F.col("_hi")),
               F.raise_error(F.concat(F.lit(f"rows of one {key} disagree: "),
                                      col(key).cast("string"))))
        .otherwise(F.col("_v")),
    )
    return checked.select(col(key), *[F.col("_v").getField(c).alias(c) for c in cols])


# --- labels and vectors ----------------------------------------------------

def split_label(df: DataFrame, label: str, dtype: str = "int", key: str | None = None,
                drop_null: bool = False) -> DataFrame:
    """Cast the label in place; a null label fails the job unless ``drop_null``."""
    require_columns(df, [label])
    if drop_null:
        out = df.filter(col(label).isNotNull())
        return out.withColumn(label, col(label).cast(dtype))
    guarded = F.when(col(label).isNull(),
                     F.raise_error(F.lit(f"null label in column {label}"))).otherwise(col(label))
    return df.withColumn(label, guarded.cast(dtype))


def feature_columns(df: DataFrame, exclude: list[str]) -> list[str]:
    """Columns the model may use: all except key, label and other exclusions."""
    drop = set(exclude)
    return [c for c in df.columns if c not in drop]


def assemble(cols: list[str]) -> Column:
    """Dense ``array<double>`` in the given order; null when any input is null."""
    values = [col(c).cast("double") for c in cols]
    any_null = F.lit(False)
    for v in values:
        any_null = any_null | v.isNull()
    return F.when(~any_null, F.array(*values))


# --- images ----------------------------------------------------------------

def pixel_columns(n: int = 784, prefix: str = "pixel") -> list[str]:
    return [f"{prefix}{i}" for i in range(n)]


def pack_pixels(cols: list[str]) -> Column:
    """The pixel columns as one ``array<bigint>``, nulls kept in their slots."""
    return F.array(*[col(c).cast("bigint") for c in cols])


def scale_pixels(pixels: Column, divisor: float = 255.0) -> Column:
    """Divide every intensity by ``divisor`` as floats; null stays null."""
    return F.transform(pixels, lambda x: (x / F.lit(divisor)).cast("float"))


def pixels_valid(pixels: Column, low: int = 0, high: int = 255) -> Column:
    """True when every pixel is present and within ``low..high``."""
    return F.forall(pixels, lambda x: x.isNotNull() & (x >= low) & (x <= high))


def image_rows(pixels: Column, height: int = 28, width: int = 28) -> Column:
    """Split a flat row-major image into ``height`` rows of ``width`` values.

    The job fails on an array whose length is not ``height * width``.
    """
    checked = F.when(
        F.size(pixels) != height * width,
        F.raise_error(F.concat(F.lit(f"image length is not {height * width}: "),
                               F.size(pixels).cast("string"))),
    ).otherwise(pixels)
    return F.transform(F.sequence(F.lit(0), F.lit(height - 1)),
                       lambda r: F.slice(checked, r * width + 1, width))


def flatten_rows(rows: Column) -> Column:
    """Inverse of :func:`image_rows`."""
    return F.flatten(rows)


def array_type_of(df: DataFrame, name: str) -> DataType:
    dtype = df.schema[name].dataType
    if not isinstance(dtype, ArrayType):
        raise TypeError(f"{name} is not an array column")
    return dtype.elementType


def packed_batches(batches, keep: list[str], cols: list[str], out: str, rows: int = 512):
    """Arrow batches with ``cols`` packed into one list column, at most ``rows`` rows at a time."""
    import numpy as np
    import pyarrow as pa

    width = len(cols)
    for whole in batches:
        for start in range(0, whole.num_rows, rows):
            b = whole.slice(start, rows)
            n = b.num_rows
            vals = np.zeros((n, width), dtype=np.int64)
            mask = np.zeros((n, width), dtype=bool)
            for j, c in enumerate(cols):
                a = b.column(c)
                if a.null_count:
                    mask[:, j] = a.is_null().to_numpy(zero_copy_only=False)
                    a = a.fill_null(0)
                vals[:, j] = a.cast(pa.int64()).to_numpy(zero_copy_only=False)
            flat = pa.array(vals.ravel(), type=pa.int64(), mask=mask.ravel())
            offsets = pa.array(np.arange(0, n * width + 1, width, dtype=np.int32))
            lists = pa.ListArray.from_arrays(offsets, flat)
            yield pa.RecordBatch.from_arrays([b.column(k) for k in keep] + [lists],
                                             names=list(keep) + [out])


def pack_columns_arrow(df: DataFrame, keep: list[str], cols: list[str],
                       out: str = "pixels") -> DataFrame:
    """``keep`` columns plus ``cols`` packed into one ``array<bigint>``, nulls kept.

    A projection of hundreds of columns into one array is slow to compile
    and evaluate row by row; here slices of each Arrow batch are stacked into a
    matrix with NumPy instead.  The work stays partitioned like the scan, and a
    task holds one Arrow batch and a slice of it, however many rows it has.
    """
    from pyspark.sql.types import ArrayType, LongType, StructField, StructType

    from tabforge.workspace import ship_package

    ship_package(df.sparkSession)
    schema = StructType([df.schema[k] for k in keep]
                        + [StructField(out, ArrayType(LongType(), True), True)])
    return df.select(*[col(k) for k in keep], *[col(c) for c in cols]).mapInArrow(
        lambda batches: packed_batches(batches, keep, cols, out), schema)
