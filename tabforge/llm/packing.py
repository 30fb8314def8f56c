"""Training sequences without padding: documents cut into power-of-two pieces.

A tokenised document is cut into full sequences and then into the powers of two
that its remaining length is made of (1,300 tokens become 1024 + 256 + 16 + 4).
Each piece is a sequence of its own, so no sequence crosses documents and none
is padded.  ``in_buckets`` files sequences by length, so that a training job
reads batches of equal length.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.llm.words import Words, hash_words, split_words, text_bytes, text_pieces
from tabforge.sources.tables import read_table
from tabforge.workspace import run_folder, ship_package

LONGEST = 2048
END = 1
SEPARATOR = "<|endoftext|>"
PUNCTUATION = b",.!?;:*%$&#"  # not the signs that special tokens are written with


def _encode_words(texts: list[str], tokenizer, at_once: int = 512) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids of many words in one array, with the start and number of each word's ids.

    Calls cost more than words, so words are joined by a special token, which
    splits texts wherever it stands.  Words that contain it go alone.
    """
    mark = tokenizer.token_to_id(SEPARATOR)
    alone = [i for i, text in enumerate(texts) if mark is None or SEPARATOR in text]
    plain = [*texts]
    for i in alone:
        plain[i] = ""
    joined = [SEPARATOR.join([*plain[i:i + at_once], ""]) for i in range(0, len(plain), at_once)] if mark else []
    parts = [np.array(x.ids, np.uint32) for x in tokenizer.encode_batch_fast(joined, add_special_tokens=False)]
    pool = np.concatenate([np.zeros(0, np.uint32), *parts])
    ends = np.flatnonzero(pool == mark) if mark else np.zeros(len(texts), np.int64)
    begins = np.r_[0, ends[:-1] + 1][:len(ends)]
    sizes = ends - begins if mark else np.zeros(len(texts), np.int64)
    for i in alone:
        ids = np.array(tokenizer.encode(texts[i], add_special_tokens=False).ids, np.uint32)
        begins[i], sizes[i] = len(pool), len(ids)
        pool = np.append(pool, ids)
    return pool, begins, sizes


def _part(words: Words) -> Words:
    """Cut words where common punctuation follows an ASCII letter."""
    data = words.data
    letter = (data | 32) - np.uint8(97) < 26
    cuts = np.zeros(len(data), np.bool_)
    cuts[1:] = letter[:-1] & np.isin(np.arange(256), list(PUNCTUATION))[data[1:]]
    cuts[words.starts] = False  # there, the letter before ends another text
    cuts = np.flatnonzero(cuts)
    starts = np.sort(np.r_[words.starts, cuts])
    first = np.r_[words.starts, len(data)][words.offsets]
    return Words(data, starts, np.sort(np.r_[words.ends, cuts]), np.searchsorted(starts, first))


def _lower_words(column: pa.Array, tokenizer) -> Words:
    """Words in lower case, but as written where a special token might stand: those are told by case."""
    words = split_words(column, lower=True)
    signs = {token.content.encode()[0] for token in tokenizer.get_added_tokens_decoder().values() if token.content}
    marked = np.flatnonzero(np.isin(np.arange(256), list(signs))[words.data])
    if len(marked):
        exact = np.unique(np.searchsorted(words.ends, marked, "right"))
        exact = exact[exact < len(words.ends)]
        edges = np.zeros(len(words.data) + 1, np.int8)
        edges[words.starts[exact]] += 1
        edges[words.ends[exact]] -= 1
        words.data = np.where(np.cumsum(edges[:-1], dtype=np.int8) > 0, text_bytes(column)[0], words.data)
    return words


def tokenise(column: pa.Array, tokenizer, end: int = END) -> tuple[np.ndarray, np.ndarray]:
    """Ids of every text followed by ``end``, as one array, and each text's offsets in it.

    Each distinct word is encoded once, in lower case and apart from punctuation
    after it.  That equals encoding whole texts for tokenizers that lower-case,
    drop white space and never join letters with what follows them.
    """
    words = _part(_lower_words(column, tokenizer))
    names, first, which = np.unique(hash_words(words), return_index=True, return_inverse=True)
    data = words.data.tobytes()
    texts = [data[s:e].decode() for s, e in zip(words.starts[first].tolist(), words.ends[first].tolist())]
    pool, begins, sizes = _encode_words(texts, tokenizer)
    pool = np.append(pool, np.uint32(end))
    begins, sizes = np.append(begins, len(pool) - 1), np.append(sizes, 1)
    del texts
    which = np.insert(which, words.offsets[1:], len(names))
    ends = words.offsets[1:] + np.arange(1, len(words.offsets))
    spans = sizes[which]
    at = np.r_[0, np.cumsum(spans)]
    source = np.repeat(begins[which] - at[:-1], spans)
    source += np.arange(len(source))
    return pool[source], at[np.r_[0, ends]]


def cut(lengths: np.ndarray, longest: int = LONGEST) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pieces of documents with these lengths: document, start and length of each."""
    powers = longest >> np.arange(longest.bit_length())
    counts = np.concatenate([(lengths // longest)[:, None], (lengths[:, None] & powers[1:]) > 0], 1).astype(np.int64)
    document, power = np.divmod(np.repeat(np.arange(counts.size), counts.reshape(-1)), len(powers))
    size = powers[power]
    ends = np.cumsum(size)
    return document, ends - size - np.r_[0, np.cumsum(lengths)][document], size


def pack(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
         longest: int = LONGEST) -> DataFrame:
    """Cut documents into sequences of ``longest`` tokens or smaller powers of two.

    Returns one row per sequence: ``<id_col>``, ``start`` (tokens of the document
    before it), ``length``, ``ids`` (little-endian unsigned 32-bit integers),
    ``doc_tokens`` and ``sequence_id``, which is unique in the result.

    Every document ends with the id 1; a null or empty text is that id alone.
    Rows with a null id and rows that repeat an id are documents of their own.
    ``longest`` must be a power of two.  Other columns are ignored.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    ship_package(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(vocabulary)
        for batch in text_pieces(batches, size=8_000_000):
            ids, offsets = tokenise(batch["text"], tokenizer)
            document, start, size = cut(np.diff(offsets), longest)
            data, begins = ids.tobytes(), (offsets[document] + start) * 4
            order = np.argsort(-size, kind="stable")
            for rows in np.array_split(order, 1 + len(data) // 8_000_000):
                yield pa.RecordBatch.from_arrays([
                    batch["id"].take(pa.array(document[rows])), pa.array(start[rows]), pa.array(size[rows]),
                    pa.array([data[b:b + 4 * n] for b, n in zip(begins[rows].tolist(), size[rows].tolist())], pa.binary()),
                    pa.array(np.diff(offsets)[document[rows]]),
                ], ["id", "start", "length", "ids", "doc_tokens"])

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(run, "id long, start long, length long, ids binary, doc_tokens long")
            .withColumn("sequence_id", F.monotonically_increasing_id()).withColumnRenamed("id", id_col))


def in_buckets(packed: DataFrame, folder: str) -> DataFrame:
    """Write sequences to ``folder`` with a subfolder for each length, and return them reread.

    Every task writes its own files, so nothing is shuffled.  A filter on
    ``length`` then reads just that bucket.  Fails if ``folder`` exists.
    """
    packed.write.partitionBy("length").parquet(folder)
    return packed.sparkSession.read.schema(packed.schema).parquet(folder).select(packed.columns)


def with_checksums(packed: DataFrame) -> DataFrame:
    """A listing of packed sequences with a CRC-32 of each one's ids in place of the ids."""
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", F.lit(0).cast("long").alias("offset"))


def tokenizer_path() -> str:
    """The lower-casing word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of all ``documents``, each a sequence without padding, from buckets of equal length."""
    packed = pack(read_table(spark, data_dir, "documents"), tokenizer_path())
    return with_checksums(in_buckets(packed, run_folder(spark, "packing")))
