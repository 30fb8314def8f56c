"""Numeric casts that never fail a job.

Under ANSI mode a plain ``cast`` raises on text that is not a number and on
out-of-range values; the helpers here return null instead.  Spark has no
unsigned types, so unsigned 64-bit values are held as ``decimal(20,0)`` and
unsigned 32-bit values as ``bigint``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (DataType, DateType, DoubleType, FloatType, IntegralType,
                               StringType, TimestampNTZType, TimestampType)

U32_MAX = 4294967295
U64_LIMIT = 18446744073709551616  # 2**64

# Text that a numeric cast could accept starts, after characters Spark trims
# and an optional sign, with a digit or a point (or i/n for infinity and NaN).
# Testing this first skips the failing parse, which is costly per row, on
# names and codes; every text the cast accepts still reaches it.
_MAY_BE_WHOLE = r"^[\x00-\x20]*[+-]?[0-9.]"
_MAY_BE_REAL = r"^[\x00-\x20]*[+-]?[0-9.iInN]"


def _guarded(col: Column, dtype: DataType, pattern: str, target: str) -> Column:
    if isinstance(dtype, StringType):
        return F.when(col.rlike(pattern), col.try_cast(target))
    return col.try_cast(target)


def to_long(col: Column, dtype: DataType) -> Column:
    """Truncate toward zero to a 64-bit integer; null when not representable.

    Numbers truncate (2.7 -> 2, -2.7 -> -2), NaN and out-of-range values
    give null, text gives its integer value or null, timestamps and dates
    give null.
    """
    if isinstance(dtype, (TimestampType, TimestampNTZType, DateType)):
        return F.lit(None).cast("bigint")
    return _guarded(col, dtype, _MAY_BE_WHOLE, "bigint")


def to_double(col: Column, dtype: DataType) -> Column:
    """Cast to double; text that is not a number, timestamps and dates give null."""
    if isinstance(dtype, (TimestampType, TimestampNTZType, DateType)):
        return F.lit(None).cast("double")
    return _guarded(col, dtype, _MAY_BE_REAL, "double")


def to_uint64(col: Column, dtype: DataType) -> Column:
    """Truncate toward zero to an unsigned 64-bit value held as ``decimal(20,0)``.

    Negative and too large values give null (a plain decimal cast would
    round and accept negatives); NaN and text that is not a number too.
    """
    if isinstance(dtype, (TimestampType, TimestampNTZType, DateType)):
        return F.lit(None).cast("decimal(20,0)")
    if isinstance(dtype, IntegralType):
        whole = col.cast("decimal(20,0)")
        return F.when(whole >= 0, whole)
    if isinstance(dtype, (FloatType, DoubleType)):
        x = col.cast("double")
        ok = ~F.isnan(x) & (x > -1.0) & (x < float(U64_LIMIT))
        d = F.when(ok, F.greatest(x, F.lit(0.0))).cast("decimal(38,6)")
    else:
        d = col.try_cast("decimal(38,6)")
        d = F.when((d > -1) & (d < F.lit(U64_LIMIT).cast("decimal(38,0)")),
                   F.greatest(d, F.lit(0).cast("decimal(38,6)")))
    return F.floor(d).cast("decimal(20,0)")


def cast_mode(col: Column, dtype: DataType, mode: str) -> Column:
    """Cast by a named mode: ``int64``, ``float64`` or ``uint64``."""
    if mode == "int64":
        return to_long(col, dtype).cast("double")
    if mode == "float64":
        return to_double(col, dtype)
    if mode == "uint64":
        return to_uint64(col, dtype).cast("double")
    raise ValueError(f"unknown casting mode {mode!r}; use int64, float64 or uint64")


def u32_saturate(col: Column) -> Column:
    """Double to unsigned 32-bit: truncate toward zero, clamp to 0..2**32-1, NaN -> 0."""
    x = col.cast("double")
    clamped = F.least(F.greatest(x, F.lit(0.0)), F.lit(float(U32_MAX)))
    return (
        F.when(x.isNull(), F.lit(None).cast("bigint"))
        .when(F.isnan(x), F.lit(0).cast("bigint"))
        .otherwise(F.floor(clamped).cast("bigint"))
    )


def u32_wrap(col: Column) -> Column:
    """Integer to unsigned 32-bit by wrapping: the value modulo 2**32, non-negative."""
    return F.pmod(col.cast("bigint"), F.lit(U32_MAX + 1).cast("bigint"))
