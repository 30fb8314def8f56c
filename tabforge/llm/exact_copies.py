"""Exact duplicates by composable polynomial fingerprints, confirmed by comparison of the texts.

Texts count as equal when they are the same after each run of white space becomes one blank.

1. Every text is read in pieces of bounded length.  The fingerprint of a piece is a polynomial
   in its bytes, modulo two primes.  Fingerprints of neighbouring pieces combine into that of
   both: the second is multiplied by the base to the power of the first one's length.  So the
   pieces of a very long text are hashed by different tasks.
2. Only texts whose fingerprint occurs again are compared.  Piece by piece they meet in sorted
   streams, a few megabytes at a time.  A group with more text than that is dealt to several
   tasks; one copy of each goes on to the next round, until they all met.
3. Texts are one group if all their pieces are equal, so a chance collision of
   fingerprints joins nothing.

Which fingerprints occur again is told to the tasks by a table of at most 2^20 hash slots,
so its size does not grow with the corpus.  Texts that share a slot by chance are compared
in vain, never missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.llm.groups import whole_groups
from tabforge.llm.words import text_bytes
from tabforge.sources.tables import read_table
from tabforge.workspace import discard, ship_package, spread, written

BLANKS = r"[\x20\x09-\x0D]+"
PIECE = 1 << 18  # characters
PRIMES = (2147483629, 2147483587)  # the largest two below 2^31 - 1
BASES = (911382323, 972663749)
HALF = 31  # bits of each remainder in a packed pair
SLOTS = 1 << 20
GROUP_BYTES = 16_000_000


def _powers(base: int, prime: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base``, modulo ``prime``."""
    out = np.ones(max(n, 1), np.uint64)
    have = 1
    while have < n:
        more = min(have, n - have)
        out[have:have + more] = out[:more] * np.uint64(pow(base, have, prime)) % np.uint64(prime)
        have += more
    return out


def _raised(base: int, exponents: np.ndarray, prime: int) -> np.ndarray:
    """``base`` to each of the exponents, modulo ``prime``."""
    out = np.ones(len(exponents), np.uint64)
    left = exponents.astype(np.uint64)
    while left.any():
        out = np.where(left & np.uint64(1), out * np.uint64(base) % np.uint64(prime), out)
        left, base = left >> np.uint64(1), base * base % prime
    return out


def fingerprints(column: pa.Array, bytes_at_once: int = 1 << 20) -> tuple[np.ndarray, np.ndarray]:
    """Packed fingerprints of the texts, and the factors that shift what follows each of them."""
    data, bounds = text_bytes(column)
    prints, shifts = np.zeros(len(bounds) - 1, np.uint64), np.zeros(len(bounds) - 1, np.uint64)
    most = int(min(bounds[-1], max(bytes_at_once, np.diff(bounds).max(initial=0))))
    powers = [_powers(base, prime, most) for base, prime in zip(BASES, PRIMES)]
    at = 0
    while at < len(prints):
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + bytes_at_once, "right")) - 1)
        part = data[bounds[at]:bounds[to]].astype(np.uint64) + np.uint64(1)
        starts, ends = bounds[at:to] - bounds[at], bounds[at + 1:to + 1] - bounds[at]
        for base, prime, power in zip(BASES, PRIMES, powers):
            sums = np.r_[np.uint64(0), np.cumsum(part * power[:len(part)])]
            own = (sums[ends] - sums[starts]) % np.uint64(prime) * _raised(pow(base, -1, prime), starts, prime) % np.uint64(prime)
            prints[at:to] = prints[at:to] << np.uint64(HALF) | own
            shifts[at:to] = shifts[at:to] << np.uint64(HALF) | _raised(base, ends - starts, prime)
        at = to
    return prints.view(np.int64), shifts.view(np.int64)


def _combined(pieces: Column) -> Column:
    """Fingerprint of a whole text from its pieces' ``(piece, print, shift)``, in order."""
    def pair(x: Column) -> list[Column]:
        return [F.shiftright(x, HALF), x.bitwiseAND((1 << HALF) - 1)]

    def step(done: Column, piece: Column) -> Column:
        of = [(h + s * p % prime) % prime for h, s, p, prime in zip(pair(done["print"]), pair(done["shift"]), pair(piece["print"]), PRIMES)]
        by = [s * p % prime for s, p, prime in zip(pair(done["shift"]), pair(piece["shift"]), PRIMES)]
        return F.struct(*((F.shiftleft(a, HALF).bitwiseOR(b)).alias(name) for (a, b), name in ((of, "print"), (by, "shift"))))

    none = F.struct(F.lit(0).cast("long").alias("print"), F.lit((1 << HALF) + 1).cast("long").alias("shift"))
    return F.aggregate(F.sort_array(pieces), none, step)["print"]


def _pieces(docs: DataFrame, id_col: str, text_col: str, measures: dict[str, Callable[[Column], Column]]) -> DataFrame:
    """A written table of all texts by piece: ``row``, ``id``, ``own`` measures, ``piece``, ``text``, ``print`` and bytes ``n`` of the whole."""
    def hashed(text: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(list(map(pa.array, fingerprints(text))), ["print", "shift"])

    mark = F.arrow_udf(hashed, "print long, shift long")
    raw = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("id"),
                      F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("raw"))
    text = F.regexp_replace("raw", BLANKS, " ").alias("text")
    own = F.struct(F.lit(0).alias("_"), *(f(F.col("text")).alias(name) for name, f in measures.items())).alias("own")
    size = F.octet_length("text").cast("long").alias("n")
    short = (raw.filter(F.octet_length("raw") <= PIECE).select((2 * F.col("row")).alias("row"), "id", text)
             .select("row", "id", own, F.lit(0).alias("piece"), "text", mark("text")["print"].alias("print"), size))

    starts = F.transform(F.sequence(F.lit(0), F.floor((F.greatest(F.length("text"), F.lit(1)) - 1) / PIECE).cast("int")),
                         lambda i: F.substring(F.col("text"), i * PIECE + 1, F.lit(PIECE)))
    cut = (raw.filter(F.octet_length("raw") > PIECE).select((2 * F.col("row") + 1).alias("row"), "id", text)
           .select("row", "id", own, size, F.posexplode(starts).alias("piece", "text")))
    cut = written(spread(cut, "row", "piece").withColumn("mark", mark("text")), "exact-copies")
    whole = cut.groupBy("row").agg(_combined(F.collect_list(F.struct("piece", "mark.print", "mark.shift"))).alias("print"))
    long = cut.join(whole, "row").select(*short.columns)
    table = written(short.union(long), "exact-copies")
    discard(cut)
    return table


def _first_equal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each piece the first row here whose piece is equal; texts go on where other tasks have more of the group."""
    keys = ("print", "n", "piece", "slot")
    for table, cuts in whole_groups(batches, keys):
        rows, text = table["row"].to_numpy(), table["text"]
        roots = np.repeat(rows[cuts[:-1]], np.diff(cuts))
        differs = np.r_[False, ~pc.equal(text[1:], text[:-1]).to_numpy()] if len(rows) > 1 else np.zeros(1, np.bool_)
        differs[cuts[:-1]] = False
        for group in np.unique(np.searchsorted(cuts, np.flatnonzero(differs), "right") - 1):  # fingerprints collided
            first: dict[str, int] = {}
            for i in range(cuts[group], cuts[group + 1]):
                roots[i] = first.setdefault(text[i].as_py(), rows[i])
        more = (roots == rows) & (table["slots"].to_numpy() > 1)
        yield from pa.table([table["row"], table["piece"], pa.array(roots), table["print"], table["n"], table["slots"],
                             text.take(pa.array(np.arange(len(rows)), mask=~more))],
                            ["row", "piece", "root", "print", "n", "slots", "text"]).to_batches()


def _equal_pieces(texts: DataFrame) -> DataFrame:
    """``(row, piece, root)``: rows with equal pieces have one ``root``, from texts with their number of ``slots``."""
    rounds = []
    while True:
        dealt = texts.withColumn("slot", F.pmod(F.xxhash64("row"), "slots"))
        keys = ["print", "n", "piece", "slot"]
        found = written(dealt.repartition(*keys).sortWithinPartitions(*keys, "row").select(*keys, "slots", "row", "text").mapInArrow(
            _first_equal, "row long, piece int, root long, print long, n long, slots long, text string"), "exact-copies")
        rounds.append(found)
        texts = found.filter("text is not null").withColumn("slots", _slots(F.col("slots"), F.col("n")))
        if texts.isEmpty():
            break
    out = rounds[-1].select("row", "piece", "root")
    for earlier in rounds[-2::-1]:
        later = out.select(F.col("row").alias("root"), "piece", F.col("root").alias("last"))
        out = earlier.join(later, ["root", "piece"], "left").select("row", "piece", F.coalesce("last", "root").alias("root"))
    return out


def _slots(texts: Column, size: Column) -> Column:
    """Tasks that so many pieces of texts of this size are dealt to."""
    return F.ceil(texts * F.least(size + 64, F.lit(4 * PIECE)) / GROUP_BYTES).cast("long")


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 measures: dict[str, Callable[[Column], Column]] | None = None) -> DataFrame:
    """Group documents whose texts are equal up to the amount of white space between words.

    Returns ``(<id_col>, keep_id, group_size, kept, *measures)``, one row per input row.  Of each
    group one row with the smallest id is ``kept``, and ``keep_id`` is its id.  ``measures`` names further
    columns, each computed from the text with single blanks.

    A null text counts as empty, and all empty texts are equal; a text of white space only is one blank.  Rows are
    documents of their own, also if they repeat an id or have none; where no row of a group has an id,
    ``keep_id`` is null and one row is kept.  Other columns are ignored.  An empty table gives no rows.
    """
    ship_package(docs.sparkSession)
    measures = measures or {}
    pieces = _pieces(docs, id_col, text_col, measures)
    rows = pieces.filter("piece = 0").select("row", "id", "own", "print", "n")
    again = rows.groupBy("print", "n").agg(F.count(F.lit(1)).alias("c")).filter("c > 1")
    place = F.pmod("print", F.lit(SLOTS)).alias("place")
    places = again.groupBy(place).agg(F.max(_slots(F.col("c"), F.col("n"))).alias("slots"))  # SLOTS rows at most
    texts = pieces.withColumn("place", place).join(F.broadcast(places), "place").select("row", "piece", "print", "n", "slots", "text")

    equal = (_equal_pieces(texts).groupBy("row").agg(F.sort_array(F.collect_list(F.struct("piece", "root"))).alias("same"))
             .select("row", F.col("same.root").alias("same")))
    known = rows.join(equal, "row", "left").withColumn("same", F.coalesce("same", F.array("row")))
    # Smallest id first, rows without one last.
    first = F.min(F.struct(F.col("id").isNull().alias("none"), F.col("id").alias("id"), F.col("row").alias("row")))
    # Written, so that the join shuffles the rows by themselves and Spark can split those of a large group.
    groups = written(known.groupBy("n", "same").agg(first.alias("first"), F.count(F.lit(1)).alias("size")), "exact-copies")
    return known.join(groups, ["n", "same"]).select(
        F.col("id").alias(id_col), F.col("first.id").alias("keep_id"), F.col("size").alias("group_size"),
        (F.col("first.row") == F.col("row")).alias("kept"), *(F.col("own")[name].alias(name) for name in measures))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact copies among the ``documents``, with a digest of each text."""
    return exact_copies(read_table(spark, data_dir, "documents"), measures={"text_sha256": lambda text: F.sha2(text, 256)})
