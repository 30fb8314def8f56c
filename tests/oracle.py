"""DuckDB oracle: run a query's reference SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = [
    "passenger_train", "passenger_test", "smoker_train", "smoker_test", "churn_train",
    "churn_test", "digit_train", "digit_test", "submission_templates", "column_roles",
]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, places=6):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, places)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    return v


def rows_equal(spark_rows, duck_rows, places=6):
    a = sorted((tuple(norm(x, places) for x in r) for r in spark_rows), key=repr)
    b = sorted((tuple(norm(x, places) for x in r) for r in duck_rows), key=repr)
    return a, b


def _plain(v):
    import datetime
    import decimal

    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_plain(x) for x in v)
    return v


def close_rows(spark_rows, duck_rows, rel=1e-6, abs_=1e-9):
    """Compare two row multisets with a tolerance on floats."""
    spark_rows = [tuple(_plain(x) for x in r) for r in spark_rows]
    duck_rows = [tuple(_plain(x) for x in r) for r in duck_rows]
    def key(r):
        return tuple(("" if x is None else (f"{x:.3g}" if isinstance(x, float) else str(x)))
                     for x in r)
    a = sorted((tuple(r) for r in spark_rows), key=key)
    b = sorted((tuple(r) for r in duck_rows), key=key)
    if len(a) != len(b):
        return False, f"row counts {len(a)} != {len(b)}"
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, tuple) and isinstance(y, tuple):
                if len(x) != len(y) or any(
                        not ((a is None and b is None) or (a is not None and b is not None and (
                            math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
                            if isinstance(a, float) or isinstance(b, float) else a == b)))
                        for a, b in zip(x, y)):
                    return False, f"{ra} != {rb}"
                continue
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None or (isinstance(x, float) and math.isnan(x)):
                    if not ((x is None or (isinstance(x, float) and math.isnan(x)))
                            and (y is None or (isinstance(y, float) and math.isnan(y)))):
                        return False, f"{ra} != {rb}"
                    continue
                if not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_):
                    return False, f"{ra} != {rb}"
            elif x != y:
                return False, f"{ra} != {rb}"
    return True, ""
