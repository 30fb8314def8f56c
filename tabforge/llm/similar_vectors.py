"""Near-duplicate embeddings by randomly rotated binary codes and exact checks.

A unit vector is rotated at random and stored as the signs of its coordinates,
with a correction factor: how much of the vector its signs keep.  From the code
of one vector and the coordinates of another, rounded to 8 bits, follows an
unbiased estimate of their cosine whose spread is known.  Pairs whose estimate
lies five deviations under the threshold are dismissed; all others are computed
again from the vectors themselves in double precision.

Which pairs are tried at all is decided by bits of further rotations: vectors
that agree in a whole band of signs share a bucket.  The bands grow with the
table, so that a vector meets about as many strangers in a bucket at any size,
and their number is set so that a pair at the threshold shares none of them with
a chance of 1e-5.  Equal vectors are compared once, whatever their number.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.llm.components import connected_components
from tabforge.llm.groups import forest, in_blocks, whole_groups
from tabforge.llm.words import mix
from tabforge.sources.tables import read_table
from tabforge.workspace import ship_package, written

SIMILAR = 0.93
MISSED = 1e-5
DEVIATIONS = 5.0
BLOCK_ROWS = 1024
ROUNDING = 0.02  # covers what 8-bit levels lose


def rotation(size: int, number: int) -> np.ndarray:
    """The ``number``-th random orthogonal matrix for vectors of ``size`` coordinates."""
    q, r = np.linalg.qr(np.random.default_rng((size, number)).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def band_plan(rows: int, similar: float = SIMILAR) -> tuple[int, int]:
    """Signs per band and number of bands for a table of ``rows`` vectors."""
    signs = max(8, math.ceil(math.log2(rows + 1)))
    shared = (1 - math.acos(similar) / math.pi) ** signs
    return signs, math.ceil(math.log(MISSED) / math.log(1 - shared))


def encode(units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Codes (signs), correction factors, 8-bit levels and their scales of unit vectors."""
    turned = units @ rotation(units.shape[1], 0)
    codes = np.where(turned >= 0, 1.0, -1.0)
    scales = np.maximum(np.abs(turned).max(1), 1e-30) / 127
    return (codes, (turned * codes).sum(1) / math.sqrt(units.shape[1]),
            np.round(turned / scales[:, None]), scales)


def estimates(codes: np.ndarray, factors: np.ndarray, levels: np.ndarray, scales: np.ndarray) -> np.ndarray:
    """Estimated cosine of each row of ``levels`` with each row of ``codes``."""
    return (levels @ codes.T) * (scales[:, None] / (math.sqrt(codes.shape[1]) * factors[None, :]))


def lowest(factors: np.ndarray, size: int, similar: float) -> np.ndarray:
    """Smallest estimate, by code, at which the true cosine may reach ``similar``."""
    kept = np.minimum(factors, 1.0)
    spread = np.sqrt((1 - kept**2) / kept**2 * (1 - similar**2) / max(size - 1, 1))
    return similar - DEVIATIONS * spread - ROUNDING


def _sketch(signs: int, bands: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch["v"]
            sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            for size in np.unique(sizes):
                at = np.flatnonzero(sizes == size)
                part = column.take(pa.array(at))
                flat = part.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
                values = flat.reshape(len(at), size) if size else np.zeros((len(at), 1))
                largest = np.abs(values).max(1)
                good = np.isfinite(largest) & (largest > 0)
                values, at = values[good], at[good]
                values = values / largest[good][:, None]  # squares then neither overflow nor vanish
                units = values / np.sqrt((values**2).sum(1))[:, None]
                if not len(at):
                    continue
                codes, factors, levels, scales = encode(units)
                bits = np.concatenate([units @ rotation(int(size), 1 + i) >= 0
                                       for i in range(-(-signs * bands // int(size)))], 1)[:, :signs * bands]
                weights = np.uint64(1) << np.arange(signs, dtype=np.uint64)
                keys = (bits.reshape(len(at), bands, signs) * weights).sum(2, dtype=np.uint64)
                keys = mix(keys + (np.arange(bands, dtype=np.uint64) << np.uint64(48)) + (np.uint64(size) << np.uint64(56)))
                whole = units.view(np.uint64) * (2 * np.arange(size, dtype=np.uint64) + np.uint64(3))
                prints = [mix(whole ^ np.uint64(salt)).sum(1, dtype=np.uint64).view(np.int64) for salt in (1, 2)]
                small = np.concatenate([np.packbits(codes > 0, 1), levels.astype(np.int8).view(np.uint8)], 1)
                yield pa.RecordBatch.from_arrays([
                    batch["id"].take(pa.array(at)), batch["label"].take(pa.array(at)), *map(pa.array, prints),
                    pa.array([x.tobytes() for x in units], pa.binary()), pa.array([x.tobytes() for x in small], pa.binary()),
                    pa.array(factors), pa.array(scales),
                    pa.ListArray.from_arrays(pa.array(np.arange(0, keys.size + 1, bands, dtype=np.int32)),
                                             pa.array(keys.reshape(-1).view(np.int64)))],
                    ["id", "label", "p", "q", "unit", "code", "factor", "scale", "bands"])
    return run


def _unpack(packed: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Codes and levels of rows that hold the signs as bits, then the levels as bytes."""
    both = np.frombuffer(b"".join(packed), np.uint8).reshape(len(packed), -1)
    size = both.shape[1] * 8 // 9
    while size + -(-size // 8) < both.shape[1]:
        size += 1
    bits = np.unpackbits(both[:, :both.shape[1] - size], 1, count=size)
    return bits * np.float32(2) - 1, both[:, both.shape[1] - size:].view(np.int8).astype(np.float32)


def _bucket_links(similar: float):
    """Links that join the members of a bucket whose estimates may reach the threshold."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, cuts in whole_groups(batches):
            ids, factors, scales = (table[c].to_numpy() for c in ("id", "factor", "scale"))
            packed = table["code"].to_pylist()
            a, b = [ids[:0]], [ids[:0]]
            for lo, hi in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
                codes, levels = _unpack(packed[lo:hi])
                least = lowest(factors[lo:hi], codes.shape[1], similar)

                def alike(i: int, rest: np.ndarray) -> np.ndarray:
                    found = estimates(codes[rest], factors[lo:hi][rest], levels[i:i + 1], scales[lo + i:lo + i + 1])
                    return found[0] >= least[rest]

                for i, found in forest(hi - lo, alike):
                    a.append(np.full(len(found), ids[lo + i[0]]))
                    b.append(ids[lo + found])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])
    return run


def _exact_links(similar: float, rows_at_once: int = 256):
    """Per member, how many vectors it is linked with here; and links that connect the members.

    Counts come as rows without ``b``.  In the part of two blocks, only links
    from one block to the other are counted: each block has a part of its own.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, cuts in whole_groups(batches):
            ids, own, copies = (table[c].to_numpy() for c in ("id", "own", "copies"))
            two = table["i"].to_numpy() != table["j"].to_numpy()
            packed = table["unit"].to_pylist()
            a, b, n = [ids[:0]], [ids[:0]], np.zeros(len(ids), np.int64)
            for lo, hi in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
                units = np.frombuffer(b"".join(packed[lo:hi])).reshape(hi - lo, -1)
                codes, factors, levels, scales = encode(units)
                least = lowest(factors, units.shape[1], similar)
                linked = np.zeros((hi - lo, hi - lo), np.bool_)
                for at in range(0, hi - lo, rows_at_once):
                    rows = slice(at, min(at + rows_at_once, hi - lo))
                    unsure = estimates(codes, factors, levels[rows], scales[rows]) >= least
                    some = np.flatnonzero(unsure.any(0))
                    linked[rows, some] = units[rows] @ units[some].T >= similar
                linked |= linked.T
                np.fill_diagonal(linked, False)
                if two[lo]:
                    counted = linked & (own[lo:hi, None] != own[None, lo:hi])
                else:
                    counted = linked
                n[lo:hi] = counted @ copies[lo:hi]
                for i, found in forest(hi - lo, lambda i, rest: linked[i, rest]):
                    a.append(ids[lo + i])
                    b.append(ids[lo + found])
            links = np.concatenate(a)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.r_[ids, links]), pa.array(np.r_[ids, np.concatenate(b)], mask=np.arange(len(ids) + len(links)) < len(ids)),
                pa.array(np.r_[n, np.zeros(len(links), np.int64)])], ["a", "b", "n"])
    return run


def similar_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    label_col: str = "label", similar: float = SIMILAR) -> DataFrame:
    """Link vectors of the same label whose cosine is ``similar`` or more.

    Returns ``(<id_col>, n_links, component_id, kept)``, one row per input row:
    the number of other vectors linked directly, the smallest id reachable over
    links, and whether the vector has that id itself.

    Vectors that are null, empty or zero or hold null or non-finite values link
    with nothing, nor do rows with a null label or id (a null id gives a null
    ``component_id`` and is kept).  Vectors of different lengths never link.
    Rows that repeat an id count as vectors of their own and share its
    component.  Other columns are ignored; an empty table gives no rows.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"),
                          F.col(vector_col).cast("array<double>").alias("v"))
    usable = rows.filter("id is not null and label is not null and v is not null and not exists(v, x -> x is null)")
    signs, bands = band_plan(rows.count(), similar)
    sketches = written(usable.mapInArrow(_sketch(signs, bands), "id long, label string, p long, q long, unit binary, "
                                         "code binary, factor double, scale double, bands array<long>"), "vectors")
    same = ["label", "p", "q"]
    firsts = sketches.groupBy(*same).agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"))
    unique = (sketches.join(firsts.select(F.col("first").alias("id"), *same, "copies"), ["id", *same])
              .dropDuplicates(["id", *same]).withColumn("node", F.xxhash64("id", *same)))
    unique = written(unique, "vectors")

    members = unique.select("node", F.explode("bands").alias("band"), "label").select(
        "node", F.xxhash64("label", "band").alias("band"))
    shared = members.groupBy("band").agg(F.count(F.lit(1)).alias("c")).filter("c > 1").select("band")
    near = (members.join(shared, "band", "left_semi")
            .join(unique.select("node", "code", "factor", "scale"), "node").withColumn("w", F.lit(1)))
    likely = (in_blocks(near, "band", "node", "w", BLOCK_ROWS).select("k", "i", "j", F.col("node").alias("id"), "code", "factor", "scale")
              .mapInArrow(_bucket_links(similar), "a long, b long").distinct())
    groups = connected_components(likely).select("node", F.col("component").alias("g"), F.lit(1).alias("w"))

    compared = in_blocks(groups.join(unique.select("node", "unit", "copies"), "node"), "g", "node", "w", BLOCK_ROWS)
    found = written(compared.select("k", "i", "j", "own", F.col("node").alias("id"), "unit", "copies")
                    .mapInArrow(_exact_links(similar), "a long, b long, n long"), "vectors")
    counts = found.filter("b is null").groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("others"))
    names = unique.select("node", F.col("id").alias("name"))
    links = (found.filter("b is not null").select("a", "b").join(names.withColumnsRenamed({"node": "a", "name": "x"}), "a")
             .join(names.withColumnsRenamed({"node": "b", "name": "y"}), "b"))
    components = connected_components(links, "x", "y").select(F.col("node").alias("first"), F.col("component").alias("c"))

    known = (sketches.select("id", *same).join(firsts, same).join(components, "first", "left")
             .join(unique.select("node", *same).join(counts, "node"), same, "left")
             .groupBy("id").agg(F.max(F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n"),
                                F.min(F.coalesce("c", "first")).alias("c")))
    component = F.coalesce("c", "id")
    return (rows.select("id").join(known, "id", "left")
            .select(F.col("id").alias(id_col), F.coalesce("n", F.lit(0)).cast("long").alias("n_links"),
                    component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept")))


def linked_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of the ``embeddings`` table."""
    return similar_vectors(read_table(spark, data_dir, "embeddings"))
