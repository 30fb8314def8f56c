"""Current version of every snapshot id in a feed with re-deliveries and corrections.

A feed delivers rows keyed by an id.  Exact re-deliveries are the same row
again; a correction is a different row for the same id that arrives later.
The current version of an id is its latest arrival, with ties broken by
the listed columns.

:func:`current_snapshots` computes this in two aggregations with map-side
combining (distinct rows, then one max per id), so an id or a row that is
repeated very often never gathers in one task.

:class:`SnapshotStore` keeps the result as a persistent table keyed by id
and merges new batches into it (upsert).  The current table is a function
of the set of distinct rows seen, so merging the same input again, in any
order or split into batches gives the same table.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tabforge.operators.columns import col


def current_snapshots(df: DataFrame, key: str = "id",
                      order: tuple[str, ...] = ("received_at", "Balance", "Exited"),
                      versions_col: str | None = "versions") -> DataFrame:
    """One row per key: the row that is largest by ``order``, plus its distinct-row count.

    With ``versions_col=None`` the count is left out; the latest row does
    not depend on repeats, so a single aggregation per key suffices.
    """
    cols = df.columns
    rest = [c for c in cols if c != key and c not in order]
    ranked = F.struct(*[col(c) for c in order], *[col(c) for c in rest])
    picked = [col(key) if c == key else F.col("_row").getField(c).alias(c) for c in cols]
    if versions_col is None:
        return df.groupBy(col(key)).agg(F.max(ranked).alias("_row")).select(*picked)
    latest = df.dropDuplicates().groupBy(col(key)).agg(
        F.max(ranked).alias("_row"), F.count(F.lit(1)).alias(versions_col))
    return latest.select(*picked, F.col(versions_col).cast("bigint").alias(versions_col))


def _same_row(left: DataFrame, right: DataFrame, cols: list[str]):
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])


class SnapshotStore:
    """Persistent current-snapshot table under ``root`` with upsert by key.

    Layout: ``history`` holds each distinct row once with the version that
    added it; ``current/v<N>-<attempt>`` holds version ``N`` of the current table;
    ``log`` lists committed versions and their folders.  A version becomes visible only once
    its log row is written, so a merge interrupted at any point is redone
    by the next merge without applying any row twice.
    """

    def __init__(self, spark: SparkSession, root: str, key: str = "id",
                 order: tuple[str, ...] = ("received_at", "Balance", "Exited")):
        self.spark, self.root, self.key, self.order = spark, root.rstrip("/"), key, order

    def _read(self, sub: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.root}/{sub}")
        except AnalysisException:
            return None

    def version(self) -> int:
        log = self._read("log")
        if log is None:
            return 0
        v = log.agg(F.max("version")).first()[0]
        return int(v or 0)

    def current(self) -> DataFrame | None:
        log = self._read("log")
        if log is None:
            return None
        last = log.orderBy(F.col("version").desc()).first()
        return self.spark.read.parquet(last["path"]) if last else None

    def merge(self, batch: DataFrame) -> int:
        """Upsert ``batch`` and return the committed version."""
        committed = self.version()
        target = committed + 1
        cols = batch.columns
        history = self._read("history")
        fresh = batch.dropDuplicates()
        if history is not None:
            known = history.select(*cols)
            fresh = fresh.join(known, _same_row(fresh, known, cols), "left_anti")
        fresh.withColumn("_version", F.lit(target)).write.mode("append").parquet(
            f"{self.root}/history")
        history = self._read("history")
        pending = history.filter(F.col("_version") > committed)
        if pending.limit(1).count() == 0:
            return committed
        old = self.current()
        if old is None:
            # Nothing committed yet: every key is new and all history counts.
            new = current_snapshots(history.drop("_version"), self.key, self.order)
        else:
            affected = pending.select(col(self.key)).distinct()
            rows = history.join(affected, self.key, "left_semi").drop("_version")
            recomputed = current_snapshots(rows, self.key, self.order)
            new = old.join(affected, self.key, "left_anti").unionByName(recomputed)
        path = f"{self.root}/current/v{target:08d}-{uuid.uuid4().hex}"
        new.write.mode("errorifexists").parquet(path)
        self.spark.range(1).select(F.lit(target).cast("long").alias("version"),
                                   F.lit(path).alias("path")).write.mode(
            "append").parquet(f"{self.root}/log")
        return target
