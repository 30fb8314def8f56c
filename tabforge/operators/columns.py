"""Helpers for column names that contain spaces, dots, parentheses or backticks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType


def quote(name: str) -> str:
    """Backtick-quote a column name for use in expressions."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    """Column reference that is safe for any name."""
    return F.col(quote(name))


def numeric_columns(df: DataFrame) -> list[str]:
    """Names of numeric columns, in schema order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def require_columns(df: DataFrame, names: list[str]) -> None:
    """Fail with a clear message when a declared column is missing (exact case)."""
    present = set(df.columns)
    missing = [n for n in names if n not in present]
    if missing:
        raise ValueError(f"missing columns: {missing}; table has {df.columns}")


def drop_columns(df: DataFrame, names: list[str], strict: bool = False) -> DataFrame:
    """Drop columns; with ``strict`` an unknown name is an error."""
    if strict:
        require_columns(df, names)
    return df.drop(*[n for n in names if n in df.columns])
