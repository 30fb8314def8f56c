"""Removal of long word passages that an earlier document already holds.

Every document is cut into blocks of 25 words.  Any passage of 50 words covers
one whole block of each document it stands in, so blocks that some other
document repeats, at any position, are anchors for all long repeats.  Anchored
places are extended to 50-word windows, and the windows of all documents are
compared by hash to find the smallest id that each occurs in.

Documents are dealt into chunks.  In each of the two searches a chunk sorts its
distinct window hashes and sends them, packed, to the tasks that own the hash
ranges; an owner sees the hashes of every chunk and answers with one bit for
each.  A passage is sent once a chunk, however many documents share it, so
popular passages burden no single task, and no pairs of documents are formed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabforge.llm.words import Words, hash_windows, hash_words, split_words, text_pieces, window_starts
from tabforge.sources.tables import read_table
from tabforge.workspace import ship_package

WINDOW = 50
BLOCK = WINDOW // 2
CHUNK_BYTES = 8_000_000
RANGE_BYTES = 16_000_000
ANCHORS, WINDOWS = 0, 1


def pack(values: np.ndarray) -> bytes:
    """Byte planes of a 64-bit array: planes that are constant compress to nothing."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).reshape(-1).view(np.uint64)


class Passages:
    """Window hashes of a chunk's documents, and what the owners answered on them."""

    def __init__(self, chunk: pa.Table, bits: int):
        order = np.argsort(chunk["id"].fill_null(-(1 << 63)).to_numpy(), kind="stable")
        self.table = chunk.take(pa.array(order))
        self.bits = bits
        self.words: Words = split_words(self.table["text"])
        self.known = np.asarray(self.table["id"].is_valid())
        self.ids = self.table["id"].fill_null(0).to_numpy()
        self.owner = self.words.owners()
        self.hashes = hash_words(self.words)

    def _distinct(self, size: int, at: np.ndarray, low: int = 0) -> None:
        """Sort the windows that start at words ``at``; ids rise with the owner, so the first is smallest."""
        self.at = at
        found = hash_windows(self.hashes, size)[at] >> np.uint64(low)
        self.order = np.argsort(found, kind="stable")
        found = found[self.order]
        new = np.ones(len(found), np.bool_)
        new[1:] = found[1:] != found[:-1]
        self.first = np.flatnonzero(new)
        self.values = found[new] << np.uint64(low)

    def _spread(self, answers: np.ndarray) -> np.ndarray:
        """From one value per distinct window to one per word of ``at``."""
        out = np.empty(len(self.at), answers.dtype)
        out[self.order] = np.repeat(answers, np.diff(np.r_[self.first, len(self.at)]))
        return out

    def anchors(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct block-sized windows; whether each is a block here, and in two documents here."""
        fits = window_starts(self.words.offsets, BLOCK) & self.known[self.owner]
        at = np.flatnonzero(fits)
        self._distinct(BLOCK, at, low=16)  # only a filter: 48 bits are enough
        if not len(at):
            return self.values, np.zeros(0, np.bool_), np.zeros(0, np.bool_)
        block = ((at - self.words.offsets[self.owner[at]]) % BLOCK == 0)[self.order]
        documents = self.ids[self.owner[at]][self.order]
        last = np.r_[self.first[1:], len(at)] - 1
        return self.values, np.logical_or.reduceat(block, self.first), documents[self.first] != documents[last]

    def windows(self, anchored: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct windows around anchored blocks, and the smallest id here that has each."""
        repeated = np.zeros(len(self.hashes) + BLOCK, np.bool_)
        repeated[self.at] = self._spread(anchored)
        at = np.flatnonzero(window_starts(self.words.offsets, WINDOW) & self.known[self.owner])
        inside = at - self.words.offsets[self.owner[at]]
        at = at[repeated[at + (-inside) % BLOCK]]
        self._distinct(WINDOW, at)
        return self.values, self.ids[self.owner[at]][self.order][self.first]

    def removed(self, earlier: np.ndarray) -> np.ndarray:
        """Mask of words in windows that also start in a document with a smaller id."""
        documents = self.ids[self.owner[self.at]]
        smallest = documents[self.order][self.first] if len(self.at) else documents
        again = self.at[self._spread(earlier) | (documents > self._spread(smallest))]
        cover = np.zeros(len(self.hashes) + 1, np.int32)
        cover[again] += 1
        cover[again + WINDOW - (again + WINDOW > len(self.hashes) + 1)] -= 1
        return np.cumsum(cover[:-1]) > 0

    def messages(self, chunk: int, values: np.ndarray, more: list[np.ndarray]) -> pa.Table:
        """One row per hash range with that range's part of ``values`` and ``more``."""
        cuts = np.searchsorted(values, np.arange(1, 1 << self.bits, dtype=np.uint64) << np.uint64(64 - self.bits)
                               ) if self.bits else np.zeros(0, np.int64)
        cuts = np.r_[0, cuts, len(values)]
        full = np.flatnonzero(np.diff(cuts))
        parts = [slice(cuts[i], cuts[i + 1]) for i in full]
        steps = [np.diff(values[p], prepend=np.uint64(0)) for p in parts]
        return pa.table({
            "range": pa.array(full, pa.int64()), "chunk": pa.array([chunk] * len(full), pa.int64()),
            "hashes": pa.array(map(pack, steps), pa.binary()),
            "facts": pa.array([b"".join(pack(m[p]) if m.dtype != np.bool_ else np.packbits(m[p]).tobytes()
                                        for m in more) for p in parts], pa.binary())})

    def answers(self, rows: pa.Table, step: int, n: int) -> np.ndarray:
        """The owners' bits on ``n`` distinct values, put together in order of the ranges."""
        rows = rows.filter(pa.array(rows["step"].to_numpy() == step)).sort_by("range")
        out = [np.unpackbits(np.frombuffer(b, np.uint8), count=c)
               for b, c in zip(rows["bits"].to_pylist(), rows["n"].to_pylist())]
        out = np.concatenate(out).astype(np.bool_) if out else np.zeros(0, np.bool_)
        if len(out) != n:
            raise RuntimeError("the documents changed while they were read")
        return out


def _answer(rows: pa.Table, step: int) -> pa.Table:
    """What the owner of a hash range tells each chunk about the hashes it sent."""
    rows = rows.sort_by("chunk")
    values = [np.cumsum(unpack(b), dtype=np.uint64) for b in rows["hashes"].to_pylist()]
    sizes = [len(v) for v in values]
    facts = rows["facts"].to_pylist()
    flat = np.concatenate(values)
    del values  # each of these arrays is as large as all hashes of the range
    order = np.argsort(flat, kind="stable")
    flat = flat[order]
    first = np.flatnonzero(np.r_[True, flat[1:] != flat[:-1]])
    counts = np.diff(np.r_[first, len(flat)]).astype(np.int32)
    del flat
    if step == ANCHORS:
        halves = [(f[:len(f) // 2], f[len(f) // 2:]) for f in facts]
        block, shared = (np.concatenate([np.unpackbits(np.frombuffer(h[i], np.uint8), count=n)
                                         for h, n in zip(halves, sizes)])[order] for i in (0, 1))
        yes = np.repeat(np.logical_or.reduceat(block, first)
                        & ((counts > 1) | np.logical_or.reduceat(shared, first)), counts)
    else:
        ids = np.concatenate([unpack(f) for f in facts]).view(np.int64)[order]
        yes = ids > np.repeat(np.minimum.reduceat(ids, first), counts)
    out = np.empty(len(order), np.bool_)
    out[order] = yes
    cuts = np.cumsum(sizes)[:-1]
    return pa.table({"chunk": rows["chunk"], "range": rows["range"], "step": pa.array([step] * len(sizes), pa.int32()),
                     "n": pa.array(sizes, pa.int64()),
                     "bits": pa.array([np.packbits(x).tobytes() for x in np.split(out, cuts)], pa.binary())})


def _kept_text(words: Words, keep: np.ndarray, layout: bool) -> pa.Array:
    """Texts of the kept words: with the white space after each, or joined by single blanks."""
    data = words.data.copy()
    kept = np.flatnonzero(keep)
    owner = np.searchsorted(words.offsets, kept, "right") - 1
    last = np.r_[owner[1:] != owner[:-1], True][:len(kept)]
    starts, ends = words.starts[kept], words.ends[kept].copy()
    if layout:
        following = np.r_[words.starts, len(data)][kept + 1]
        ends[~last] = following[~last]
    else:
        data[ends[~last]] = 32
        ends[~last] += 1
    inside = np.zeros(len(data) + 1, np.int8)
    inside[starts] += 1
    inside[ends] -= 1
    data = data[np.cumsum(inside[:-1], dtype=np.int8).view(np.bool_)]
    sizes = np.bincount(owner, ends - starts, len(words.offsets) - 1).astype(np.int64)
    offsets = np.r_[0, np.cumsum(sizes)].astype(np.int32)
    return pa.StringArray.from_buffers(len(sizes), pa.py_buffer(offsets), pa.py_buffer(data))


def _finished(table: pa.Table, words: Words, removed: np.ndarray, layout: bool) -> pa.Table:
    """Result rows for texts of which the words marked in ``removed`` go."""
    counts = np.diff(np.r_[0, np.cumsum(removed)][words.offsets])
    kept = _kept_text(words, ~removed, layout)
    if layout:  # texts that lose nothing come from the table, as they are
        both = pa.chunked_array([*table["text"].chunks, kept])
        kept = both.take(pa.array(np.arange(len(counts)) + np.where(counts > 0, len(counts), 0)))
    return pa.table({"id": table["id"], "n_words": pa.array(np.diff(words.offsets), pa.int64()),
                     "n_removed": pa.array(counts, pa.int64()), "kept": kept,
                     **({"row": table["row"]} if "row" in table.column_names else {})})


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   layout: bool = True, carry: list[str] | None = None) -> DataFrame:
    """Remove words covered by a 50-word window that also starts in a document with a smaller id.

    Words are runs of characters other than ASCII white space, compared as they
    are.  Windows are judged on the input, not on what is left.  Returns
    ``(<id_col>, n_words, n_removed, kept)``, one row per input row; ``kept`` is
    the remaining text with its line breaks, or its words joined by single
    blanks without ``layout``.  The columns named in ``carry`` follow in a struct, ``row``.

    With ``layout``, a text that loses nothing stays as it is, null included;
    without, null and blank texts give an empty ``kept``.  Rows with a null id
    lose nothing and take nothing from others.  Rows that repeat an id keep
    passages they share with each other.  Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    size = docs.agg(F.sum(F.octet_length(F.col(text_col).cast("string")))).first()[0] or 0
    chunks = 1 + size // CHUNK_BYTES
    bits = max(0, int(np.ceil(np.log2(max(1, size / RANGE_BYTES)))))
    more = [F.struct(*carry).alias("row")] if carry else []
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"), *more)
    alone = rows.filter("id is null")
    rows = rows.filter("id is not null").withColumn("chunk", F.pmod(F.xxhash64("id"), F.lit(chunks)))
    sent = "range long, chunk long, hashes binary, facts binary"
    answered = "chunk long, range long, step int, n long, bits binary"

    def send_anchors(key, chunk):
        passages = Passages(chunk, bits)
        values, block, shared = passages.anchors()
        return passages.messages(key[0].as_py(), values, [block, shared])

    def send_windows(key, chunk, answers):
        passages = Passages(chunk, bits)
        anchored = passages.answers(answers, ANCHORS, len(passages.anchors()[0]))
        values, smallest = passages.windows(anchored)
        return passages.messages(key[0].as_py(), values, [smallest])

    def finish(key, chunk, answers):
        passages = Passages(chunk, bits)
        anchored = passages.answers(answers, ANCHORS, len(passages.anchors()[0]))
        values, _ = passages.windows(anchored)
        removed = passages.removed(passages.answers(answers, WINDOWS, len(values)))
        return _finished(passages.table, passages.words, removed, layout)

    def untouched(batches):
        for batch in text_pieces(batches):
            words = split_words(batch["text"])
            done = _finished(pa.Table.from_batches([batch]), words, np.zeros(len(words.starts), np.bool_), layout)
            yield from done.to_batches()

    def answer(step: int):
        return lambda rows: _answer(rows, step)

    chunked = rows.groupBy("chunk")  # all three searches read one shuffle
    anchors = chunked.applyInArrow(send_anchors, sent).groupBy("range").applyInArrow(answer(ANCHORS), answered)
    windows = (chunked.cogroup(anchors.groupBy("chunk")).applyInArrow(send_windows, sent)
               .groupBy("range").applyInArrow(answer(WINDOWS), answered))
    schema = StructType.fromDDL("id long, n_words long, n_removed long, kept string")
    for field in rows.schema[2:-1]:
        schema.add(field)
    done = chunked.cogroup(anchors.union(windows).groupBy("chunk")).applyInArrow(finish, schema)
    return done.union(alone.mapInArrow(untouched, schema)).withColumnRenamed("id", id_col)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each of the ``documents``, as word counts and a digest of the kept words."""
    left = remove_repeats(read_table(spark, data_dir, "documents"), layout=False)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size_col: str = "n_chars") -> DataFrame:
    """``docs`` with only the kept part of each text, and its length in ``size_col`` if there is such a column.

    Documents that lose all their words go; ones that had none before stay.
    """
    others = [c for c in docs.columns if c != text_col]
    left = remove_repeats(docs, id_col, text_col, carry=others).filter("n_removed = 0 or n_removed < n_words")
    values = {c: F.col("row")[c] for c in others} | {text_col: F.col("kept")}
    if size_col in others:
        values[size_col] = F.when(F.col("n_removed") > 0, F.length("kept").cast("long")).otherwise(values[size_col])
    return left.select(*(values[c].alias(c) for c in docs.columns))
