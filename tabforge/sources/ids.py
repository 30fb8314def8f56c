"""Consecutive ids for keyless tables, in the order rows stand in their files.

Spark packs file splits into partitions by size, so neither partition order
nor ``monotonically_increasing_id`` follows file order.  Instead each row
keeps its file path and its row index inside that file (hidden Parquet
metadata), or the split it comes from in a text file.  The id of a row is ``start`` plus the number of rows in files
that sort before its own, plus its row index.  Only the per-file counts
(one row per file) are aggregated; no global sort or single-partition
window is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabforge.workspace import spread_by_range, written


def with_file_position(df: DataFrame) -> DataFrame:
    """Add ``_file`` and ``_row`` (row index inside the file) to a Parquet scan."""
    return df.select("*", F.col("_metadata.file_path").alias("_file"),
                     F.col("_metadata.row_index").alias("_row"))


def assign_file_order_ids(df: DataFrame, id_col: str = "id", start: int = 0) -> DataFrame:
    """Attach consecutive ids ``start, start+1, ...`` in file order.

    ``df`` must be a direct Parquet scan (the hidden metadata columns are read
    at the scan).  Files are ordered by path.
    """
    positioned = with_file_position(df)
    per_file = positioned.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    # One row per input file: a window over it is tiny.
    offsets = per_file.select(
        "_file",
        (F.sum("_n").over(Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    ).fillna(0, subset=["_offset"])
    return (
        positioned.join(F.broadcast(offsets), "_file")
        .withColumn(id_col, F.lit(start) + F.col("_offset") + F.col("_row"))
        .drop("_file", "_row", "_offset")
    )


def number_text_rows(df: DataFrame, id_col: str = "id", start: int = 1) -> DataFrame:
    """Attach consecutive ids to rows of text files such as CSV, in the order of the file names and from top to bottom.

    Text files have no row index.  Spark reads each split of a file from top to bottom in one
    task, though, so a row's place follows from its split's position in the file and from its own place
    in the split.  The rows are written before they are counted, so that both come from one
    read.  How files are split never changes an id.  ``df`` must be a direct scan of the files.
    """
    read = written(df.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_block"),
                             F.monotonically_increasing_id().alias("_at")), "numbered")
    blocks = read.groupBy("_file", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_at").alias("_first"))
    # One row per split: a window over it is tiny.
    before = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("_file", "_block", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (read.join(offsets, ["_file", "_block"])
            .withColumn(id_col, start + F.col("_offset") + F.col("_at") - F.col("_first"))
            .drop("_file", "_block", "_at", "_first", "_offset"))


def ordinals_by_key(df: DataFrame, key: str, ordinal_col: str = "_ordinal",
                    buckets: int | None = None) -> DataFrame:
    """0-based position of each row in ``key`` order, without a global window.

    Rows are range-partitioned on ``key`` and sorted inside each partition;
    a row's local position follows from ``monotonically_increasing_id``
    (partition index in the upper bits, row number in the lower bits), and
    the row count of all earlier partitions comes from one small aggregate
    over partition counts.  The positions are written before they are counted:
    Spark samples range boundaries anew for each plan, so a second pass over
    the rows could cut them elsewhere.  ``key`` must be unique.
    """
    local = (
        (df.repartitionByRange(buckets, key) if buckets else spread_by_range(df, key))
        .sortWithinPartitions(key)
        .withColumn("_part", F.spark_partition_id())
        .withColumn(
            "_local",
            F.monotonically_increasing_id() - F.shiftleft(F.col("_part").cast("long"), 33),
        )
    )
    local = written(local, "ordinals")
    counts = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn(ordinal_col, F.col("_offset") + F.col("_local"))
        .drop("_part", "_local", "_offset")
    )
