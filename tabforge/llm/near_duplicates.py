"""Near-duplicate documents by MinHash, banding and checks on full shingle sets.

1. Every text becomes its set of five-word shingles.  Texts with equal sets
   are one text from here on, however many copies there are.
2. A signature keeps the minimum of the set under each of 128 universal hash
   functions.  Bands of four minima are bucket keys: two texts with a
   similarity of 0.75 share a bucket with a chance of 1 - 5e-6.
3. Inside a bucket, signatures that agree in at least 72 of 128 places (three
   in a million pairs at 0.75 agree in fewer) join texts into candidate groups.
4. Each candidate group's texts are read once and compared by their full sets.
   Only links confirmed there count; their connected components are the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.llm.components import connected_components
from tabforge.llm.groups import forest, in_blocks, whole_groups
from tabforge.llm.words import hash_windows, mix, shingle_sets, text_pieces
from tabforge.sources.tables import read_table
from tabforge.workspace import discard, ship_package, written

WORDS = 5
SIMILAR = 75  # per cent
ROWS, BANDS = 4, 32
AGREE = 72
BUCKET_ROWS = 4096
GROUP_SHINGLES = 1_500_000


def minima(sets: np.ndarray, offsets: np.ndarray, count: int, seed: int = 7) -> np.ndarray:
    """Minimum of every non-empty set under ``count`` universal hash functions."""
    rng = np.random.default_rng(seed)
    factors = rng.integers(0, 1 << 63, count, np.uint64) * np.uint64(2) + np.uint64(1)
    shifts = rng.integers(0, 1 << 63, count, np.uint64)
    starts = offsets[:-1]
    out = np.empty((len(starts), count), np.uint64)
    at = 0
    while at < len(starts):  # some sets at a time, to stay in the processor's cache
        to = max(at + 1, int(np.searchsorted(starts, starts[at] + 16384)))
        part = sets[starts[at]:offsets[to]]
        value = np.empty_like(part)
        for i in range(count):
            np.multiply(part, factors[i], out=value)
            value += shifts[i]
            out[at:to, i] = np.minimum.reduceat(value, starts[at:to] - starts[at])
        at = to
    return out


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_pieces(batches):
        sets, offsets = shingle_sets(batch["text"], WORDS)
        sizes = np.diff(offsets)
        full = np.flatnonzero(sizes)
        prints = np.zeros((2, len(sizes)), np.uint64)
        signature = np.zeros((len(sizes), ROWS * BANDS), np.uint8)
        bands = np.zeros((len(sizes), BANDS), np.uint64)
        if len(full):
            starts = offsets[:-1][full]
            prints[0, full] = np.add.reduceat(mix(sets), starts)
            prints[1, full] = np.add.reduceat(mix(sets ^ np.uint64(0x5555555555555555)), starts)
            least = mix(minima(sets, np.r_[starts, len(sets)], ROWS * BANDS))
            signature[full] = least >> np.uint64(56)
            salts = np.arange(BANDS, dtype=np.uint64)
            bands[full] = mix(hash_windows(least.reshape(-1), ROWS)[::ROWS].reshape(-1, BANDS) + salts)
        flat = pa.array(bands.reshape(-1).view(np.int64))
        yield pa.RecordBatch.from_arrays([
            batch["row"], batch["id"], pa.array(sizes), pa.array(prints[0].view(np.int64)),
            pa.array(prints[1].view(np.int64)),
            pa.array([x.tobytes() for x in signature], pa.binary()),
            pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, BANDS, dtype=np.int32)), flat),
        ], ["row", "id", "n", "p", "q", "signature", "bands"])


def _bucket_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that join members of a bucket whose signatures agree often enough."""
    for table, cuts in whole_groups(batches):
        ids = table["row"].to_numpy()
        marks = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint8).reshape(len(ids), -1)
        sizes = np.diff(cuts)
        first = cuts[:-1][sizes == 2]  # most buckets are a pair: all compared at once
        first = first[(marks[first] == marks[first + 1]).sum(1) >= AGREE]
        a, b = [ids[first]], [ids[first + 1]]
        for lo, hi in zip(cuts[:-1][sizes > 2], cuts[1:][sizes > 2]):
            own = marks[lo:hi]
            for i, found in forest(hi - lo, lambda i, rest: (own[rest] == own[i]).sum(1) >= AGREE):
                a.append(ids[lo + i])
                b.append(ids[lo + found])
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])


def _set_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between members of a candidate group, decided by their full sets."""
    for table, cuts in whole_groups(batches):
        ids = table["row"].to_numpy()
        a, b = [ids[:0]], [ids[:0]]
        for lo, hi in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            sets, offsets = shingle_sets(table["text"].slice(lo, hi - lo), WORDS)
            sizes = np.diff(offsets)
            names, codes = np.unique(sets, return_inverse=True)
            marked = np.zeros(len(names), np.bool_)

            def alike(i: int, rest: np.ndarray) -> np.ndarray:
                possible = (100 * np.minimum(sizes[rest], sizes[i]) >= SIMILAR * np.maximum(sizes[rest], sizes[i]))
                out = np.zeros(len(rest), np.bool_)
                near = rest[possible]
                if len(near):
                    marked[codes[offsets[i]:offsets[i + 1]]] = True
                    spans = np.repeat(offsets[near] - np.r_[0, np.cumsum(sizes[near])[:-1]], sizes[near])
                    shared = np.add.reduceat(marked[codes[spans + np.arange(len(spans))]],
                                             np.r_[0, np.cumsum(sizes[near])[:-1]], dtype=np.int64)
                    marked[codes[offsets[i]:offsets[i + 1]]] = False
                    out[possible] = 100 * shared >= SIMILAR * (sizes[near] + sizes[i] - shared)
                return out

            for i, found in forest(hi - lo, alike):
                a.append(ids[lo + i])
                b.append(ids[lo + found])
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])


def _groups(rows: DataFrame) -> DataFrame:
    """``(row, id, n, first_id, kept)`` from ``(row, id, text)`` with a unique ``row``.

    ``first_id`` is the smallest id in the row's group, null if none has one; one row of each group is ``kept``.
    """
    ship_package(rows.sparkSession)
    sketches = written(rows.select("row", "id", "text").mapInArrow(
        _sketch, "row long, id long, n long, p long, q long, signature binary, bands array<long>"), "near-duplicates")
    # Smallest id first, rows without one last.
    place = F.struct(F.col("id").isNull().alias("none"), F.col("id").alias("id"), F.col("row").alias("row"))
    some = sketches.filter("n > 0")
    firsts = written(some.groupBy("n", "p", "q").agg(F.min(place).alias("first")), "near-duplicates")
    unique = some.join(firsts.select("first.row"), "row", "left_semi")

    members = unique.select("row", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.count(F.lit(1)).alias("c")).filter("c > 1").select("band")
    near = written(members.join(shared, "band", "left_semi").join(unique.select("row", "signature"), "row"), "near-duplicates")
    likely = (in_blocks(near.withColumn("w", F.lit(1)), "band", "row", "w", BUCKET_ROWS)
              .select("k", "i", "j", "row", "signature").mapInArrow(_bucket_links, "a long, b long").distinct())
    groups = connected_components(likely).select(F.col("node").alias("row"), F.col("component").alias("g"))
    discard(near)

    weights = groups.join(unique.select("row", "n"), "row")
    dealt = in_blocks(weights, "g", "row", "n", GROUP_SHINGLES).select("k", "i", "j", "row")
    compared = (dealt.join(rows.select("row", "text"), "row").repartition("k", "i", "j")
                .sortWithinPartitions("k", "i", "j", "row"))
    links = compared.select("k", "i", "j", "row", "text").mapInArrow(_set_links, "a long, b long")
    components = connected_components(links).select(F.col("node").alias("row"), F.col("component").alias("c"))

    linked = firsts.withColumn("row", F.col("first.row")).join(components, "row", "left")
    leads = linked.filter("c is not null").groupBy("c").agg(F.min("first").alias("lead"))
    leads = linked.join(leads, "c", "left").select("n", "p", "q", F.coalesce("lead", "first").alias("lead"))
    return (sketches.select("row", "id", "n", "p", "q").join(leads, ["n", "p", "q"], "left")
            .select("row", "id", "n", F.when(F.col("lead").isNull(), F.col("id")).otherwise(F.col("lead.id")).alias("first_id"),
                    F.coalesce(F.col("lead.row") == F.col("row"), F.lit(True)).alias("kept")))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose word shingles overlap by 75 per cent or more.

    A-Z is lower-cased and a word is a run of characters other than ASCII
    white space.  Returns ``(<id_col>, n_shingles, component_id, kept)``, one
    row per input row: ``component_id`` is the smallest id reachable over
    links, ``kept`` marks one row that has it.

    Null and blank texts have no shingles and are linked with nothing.  Rows
    are documents of their own, also if they repeat an id or have none; where
    no row of a group has an id, ``component_id`` is null and one row is kept.
    Other columns are ignored.  An empty table gives no rows.
    """
    rows = written(docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("id"),
                               F.col(text_col).cast("string").alias("text")), "near-duplicates")
    return _groups(rows).select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                                F.col("first_id").alias("component_id"), "kept")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep one row, one with the smallest id, of each near-duplicate group."""
    rows = written(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("doc")), "near-duplicates")
    gone = _groups(rows.select("row", F.col("doc")[id_col].cast("long").alias("id"),
                               F.col("doc")[text_col].cast("string").alias("text"))).filter("not kept").select("row")
    return rows.join(gone, "row", "left_anti").select("doc.*")
