"""Streaming versions of the churn feed jobs.

Both jobs read a table as a stream of arrivals with the file source and
process micro-batches with ``foreachBatch``; the query's checkpoint keeps
the progress so a stopped job resumes where it left off.  Each batch is
applied idempotently (an upsert by id, or an append of ids not yet
present), so a batch that is replayed after a failure has no further
effect: no row is applied twice and none is lost.  Late rows are never
dropped because no watermark limits the state: the current table itself
is the state.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tabforge.operators.snapshots import SnapshotStore

log = logging.getLogger(__name__)


def stream_table(spark: SparkSession, path: str, schema, files_per_batch: int | None = None):
    """A file stream over a Parquet table stored as a folder or as a single file."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" not in local and os.path.isfile(local):
        folder, name = os.path.split(local.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def run_current_snapshots(spark: SparkSession, source: str, store_root: str,
                          checkpoint: str, key: str = "id",
                          order: tuple[str, ...] = ("received_at", "Balance", "Exited"),
                          timeout: float | None = None) -> SnapshotStore:
    """Stream ``source`` into a current-snapshot table at ``store_root`` until caught up."""
    schema = spark.read.parquet(source).schema
    store = SnapshotStore(spark, store_root, key, order)

    def apply(batch: DataFrame, batch_id: int) -> None:
        store.merge(batch)

    query = (stream_table(spark, source, schema).writeStream
             .foreachBatch(apply).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination(timeout)
    return store


class ScoreTable:
    """Append-only output table with one row per id."""

    def __init__(self, spark: SparkSession, path: str, key: str):
        self.spark, self.path, self.key = spark, path, key

    def read(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(self.path)
        except AnalysisException:
            return None

    def append_new(self, scored: DataFrame) -> None:
        fresh = scored.dropDuplicates([self.key])
        existing = self.read()
        if existing is not None:
            fresh = fresh.join(existing.select(self.key), self.key, "left_anti")
        fresh.write.mode("append").parquet(self.path)


def run_scoring(spark: SparkSession, source: str, output: str, checkpoint: str, score,
                key: str = "id", timeout: float | None = None) -> ScoreTable:
    """Stream ``source`` through ``score(batch) -> DataFrame`` into an output table."""
    schema = spark.read.parquet(source).schema
    table = ScoreTable(spark, output, key)

    def apply(batch: DataFrame, batch_id: int) -> None:
        table.append_new(score(batch))

    query = (stream_table(spark, source, schema).writeStream
             .foreachBatch(apply).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination(timeout)
    return table
