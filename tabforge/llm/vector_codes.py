"""Vector compression: each part of a vector becomes the index of its nearest codebook entry.

Codebooks are fitted by Lloyd's method over all vectors, in whole numbers, so that
results do not depend on how the table is partitioned.  Each round uses what the last
one knew.  A part keeps its entry and its exact distance from it.  While that entry
stands still, only entries that moved can be nearer, so only those are compared; a part
whose entry moved is compared with all entries again.  Ties go to the lower index.

The vectors lie in blocks, with the codes and distances beside them.  A round reads and
writes every block once.  Sums by entry are added up in Spark, and only they and the
codebooks, whose size does not depend on the number of vectors, reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from tabforge.llm.vectors import floored, matrix, usable_vectors
from tabforge.sources.tables import read_table
from tabforge.workspace import discard, ship_package, written

PARTS, ENTRIES, ROUNDS, SCALE = 8, 16, 6, 4096
LARGEST = 1 << 26  # squared distances then fit into 64 bits
BLOCK_VALUES = 1 << 20


def nearest(values: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest entry, the lowest of several, and its squared distance, for each row."""
    gaps = np.stack([((values - entry) ** 2).sum(1) for entry in entries], 1)
    best = gaps.argmin(1)
    return best, gaps[np.arange(len(gaps)), best]


def reassign(values: np.ndarray, entries: np.ndarray, moved: np.ndarray, codes: np.ndarray, gaps: np.ndarray) -> None:
    """Bring ``codes`` and squared distances ``gaps`` up to date after some entries moved, in place."""
    lost = np.flatnonzero(moved[codes])
    if len(lost):
        codes[lost], gaps[lost] = nearest(values[lost], entries)
    steady = np.ones(len(codes), np.bool_)
    steady[lost] = False
    steady, others = np.flatnonzero(steady), np.flatnonzero(moved)
    if len(steady) and len(others):
        best, gap = nearest(values[steady], entries[others])
        best = others[best]
        won = (gap < gaps[steady]) | ((gap == gaps[steady]) & (best < codes[steady]))
        codes[steady[won]], gaps[steady[won]] = best[won], gap[won]


def _pack(length: int, scale: float):
    """Blocks of whole-number vectors, with no codes yet."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = max(1, BLOCK_VALUES // length)
        for whole in batches:
            for at in range(0, whole.num_rows, rows):
                batch = whole.slice(at, rows)
                values = floored(matrix(batch["v"], length), scale, LARGEST)
                ends = pa.array([0, batch.num_rows], pa.int32())
                kept = pa.StructArray.from_arrays([batch["id"], batch["carried"]], ["id", "carried"])
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(ends, kept), pa.array([values.astype(np.int32).tobytes()]),
                     pa.array([None], pa.binary()), pa.array([None], pa.binary()), pa.array([None], pa.list_(pa.int64()))],
                    ["rows", "vectors", "codes", "gaps", "sums"])
    return run


def _assigned(block: dict, books: np.ndarray, moved: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Values, codes and squared distances of a block under the present codebooks."""
    parts, _, width = books.shape
    values = np.frombuffer(block["vectors"], np.int32).astype(np.int64).reshape(-1, parts, width)
    if block["codes"] is None:
        codes, gaps = np.zeros((len(values), parts), np.uint8), np.zeros((len(values), parts), np.int64)
        for p in range(parts):
            codes[:, p], gaps[:, p] = nearest(values[:, p], books[p])
    else:
        codes = np.frombuffer(block["codes"], np.uint8).reshape(-1, parts).copy()
        gaps = np.frombuffer(block["gaps"], np.int64).reshape(-1, parts).copy()
        for p in range(parts):
            reassign(values[:, p], books[p], moved[p], codes[:, p], gaps[:, p])
    return values, codes, gaps


def _round(books: np.ndarray, moved: np.ndarray):
    """Blocks with new codes, and for each entry the number and the sum of its parts."""
    parts, entries, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                values, codes, gaps = _assigned({c: batch[c][i].as_py() for c in ("vectors", "codes", "gaps")}, books, moved)
                sums = np.zeros((parts, entries, width + 1), np.int64)
                for p in range(parts):
                    np.add.at(sums[p, :, 0], codes[:, p], 1)
                    np.add.at(sums[p, :, 1:], codes[:, p], values[:, p])
                yield pa.RecordBatch.from_arrays(
                    [batch["rows"].slice(i, 1), batch["vectors"].slice(i, 1), pa.array([codes.tobytes()]),
                     pa.array([gaps.tobytes()]), pa.array([sums.reshape(-1)], pa.list_(pa.int64()))], batch.schema.names)
    return run


def _finish(books: np.ndarray, moved: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                _, codes, gaps = _assigned({c: batch[c][i].as_py() for c in ("vectors", "codes", "gaps")}, books, moved)
                rows = batch["rows"].slice(i, 1).flatten()
                yield pa.RecordBatch.from_arrays([*rows.flatten(), pa.array([x.tobytes() for x in codes], pa.binary()),
                                                  pa.array(gaps.sum(1))], ["id", "carried", "code", "error"])
    return run


def compress_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", carry: tuple[str, ...] = (),
                     parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE,
                     ) -> tuple[np.ndarray, DataFrame]:
    """Codebooks fitted to ``vectors``, and the code of every vector.

    A component ``x`` counts as ``floor(scale * x)``.  Vectors are cut into ``parts`` equal
    parts.  Codebooks start from the ``entries`` smallest ids, and each of ``rounds``
    rounds replaces an entry by the mean of its parts, rounded down; entries
    without parts stay.  The codebooks are an array by part, entry and position.  The
    table has ``(<id_col>, *carry, code, error)``: one byte per part, and the squared distance
    between the vector and what its code stands for.

    Vectors that are null, empty, of an unusual length or hold null or non-finite
    components have no row.  Rows that repeat an id are vectors of their own; those without
    one start no entry unless there are too few others.  Other columns are ignored.  An empty
    table gives no rows and no entries.  Raises where a component is too large for exact
    distances, or ``parts`` does not divide the length.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    usable, length = usable_vectors(vectors.select(F.col(id_col).cast("long").alias("id"), vector_col, F.struct(
        F.lit(0), *(F.col(c).alias(f"c{i}") for i, c in enumerate(carry))).alias("carried")), vector_col, {"id": "id", "carried": "carried"})
    if length % parts or entries > 256:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} parts with {entries} entries")
    first = usable.select("id", "v").orderBy(F.col("id").asc_nulls_last(), "v").limit(entries).collect() if length else []
    books = floored(np.array([r["v"] for r in first]).reshape(len(first), parts, -1 if first else 0), scale, LARGEST).transpose(1, 0, 2)
    names = [F.col("carried")[f"c{i}"].alias(c) for i, c in enumerate(carry)]
    schema = StructType().add("id", "long").add("carried", usable.schema["carried"].dataType)
    if not first:
        return books, usable.select(F.col("id").alias(id_col), *names, F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error"))

    packed = StructType([StructField("rows", ArrayType(StructType(list(schema.fields)))), *StructType.fromDDL(
        "vectors binary, codes binary, gaps binary, sums array<long>")])
    blocks = written(usable.select("id", "carried", "v").mapInArrow(_pack(length, scale), packed), "vector-codes")
    moved = np.ones(books.shape[:2], np.bool_)
    for _ in range(rounds):
        earlier, blocks = blocks, written(blocks.mapInArrow(_round(books, moved), packed), "vector-codes")
        discard(earlier)
        totals = blocks.select(F.posexplode("sums").alias("at", "sum")).groupBy("at").agg(F.sum("sum").alias("sum")).orderBy("at").collect()
        sums = np.array([r["sum"] for r in totals]).reshape(*books.shape[:2], -1)
        counts = sums[:, :, :1]
        means = np.where(counts > 0, sums[:, :, 1:] // np.maximum(counts, 1), books)
        moved, books = (means != books).any(2), means
    coded = blocks.mapInArrow(_finish(books, moved), schema.add("code", "binary").add("error", "long"))
    return books, coded.select(F.col("id").alias(id_col), *names, "code", "error")


def restore_vectors(codes: DataFrame, books: np.ndarray, scale: int = SCALE, code_col: str = "code",
                    vector_col: str = "embedding") -> DataFrame:
    """``codes`` with the vector that each code stands for, in ``vector_col``; a null code gives null."""
    tables = F.array(*(F.array(*(F.array(*(F.lit(x / scale) for x in entry.tolist())) for entry in part)) for part in books))
    at = F.sequence(F.lit(1), F.lit(len(books)))
    part = F.transform(at, lambda p: F.element_at(F.element_at(tables, p), F.conv(F.hex(F.substring(F.col(code_col), p, F.lit(1))), 16, 10).cast("int") + 1))
    return codes.withColumn(vector_col, F.when(F.col(code_col).isNotNull(), F.flatten(part)))


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of the ``embeddings`` table in hexadecimal digits, errors by vector and label, and a digest of the codebooks."""
    books, codes = compress_vectors(read_table(spark, data_dir, "embeddings"), carry=("label",))
    codes = written(codes, "vector-codes")
    by_label = codes.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of")
    flat = ",".join(map(str, books.reshape(-1).tolist()))
    return (codes.join(by_label, F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
                    F.sha2(F.lit(flat), 256).alias("codebooks_sha256")))
