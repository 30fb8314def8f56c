"""Exact top-k BM25 search: an inverted index in shards, searched by block-max WAND.

Every batch of documents becomes a shard: its terms, and for each term the
documents that hold it, with their counts.  Weights use the document count,
document frequencies and mean length of the whole collection, so scores of
different shards compare and their best hits merge into exact results.

Each query has a threshold: the score of its ``k``-th best document so far, which
rises from shard to shard.  Frequent terms whose largest contributions together
stay below it cannot bring a document in by themselves, so their posting lists
are left out at first.  The documents of the other lists get their score from these,
plus a bound for the lists left out: the sum of each list's largest contribution
within the document's block.  Where that reaches the threshold, the document is a
pivot and is scored in full; all others are passed over.

The lists of a shard's frequent terms lie side by side in a matrix, so one matrix
product adds those that count for many queries.  Only rare terms' lists are walked.

Queries lie in a table of their own.  A task holds a few shards at a time and
reads the queries past them, so neither side has to fit into one place.  A few
shards are searched first, then four times as many as so far, and so on; every
wave starts from the thresholds that the last ones reached together.  A query
then gets a bounded number of hits from a wave, however many shards it has.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from tabforge.llm.words import hash_words, split_words, text_pieces
from tabforge.sources.tables import read_table
from tabforge.workspace import ship_package, written

K1, B = 1.2, 0.75
BLOCK = 4
COMMON = 16  # a term is frequent in a shard if one document in so many holds it
SHARD_BYTES = 10_000_000
SHARDS = 8  # held by a task at a time
FIRST_WAVE, GROWTH = 8, 4  # shards searched first; how a wave multiplies what has been searched
QUERIES = 1024  # read at a time
CELLS = 400_000  # scores computed at a time
POSTINGS = 100_000  # walked at a time, or one query's; few enough for a processor's cache
PIVOTS = 2_000  # scored at a time
DECIMALS = 6
SLACK = 2e-6  # covers rounding


def term_counts(column) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Terms of each text: text number, term hash and count, by term and text; and text lengths."""
    words = split_words(column, lower=True, punctuation=False)
    hashes, owner = hash_words(words), words.owners()
    order = np.argsort(hashes, kind="stable")  # words come by text, so equal hashes stay in that order
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), np.bool_)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    first = np.flatnonzero(new)
    return owner[first], hashes[first], np.diff(np.r_[first, len(hashes)]), np.diff(words.offsets)


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_pieces(batches, size=SHARD_BYTES):
        docs, hashes, counts, lengths = term_counts(batch["text"])
        first = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]][:len(hashes)])
        ids = batch["id"].to_numpy(zero_copy_only=False).astype(np.int64)
        parts = [ids, lengths.astype(np.int64), hashes[first], np.diff(np.r_[first, len(hashes)]).astype(np.int32),
                 docs.astype(np.int32), counts.astype(np.uint32)]
        yield pa.RecordBatch.from_arrays(
            [pa.array([len(ids)]), pa.array([int(lengths.sum())]), *(pa.array([x.tobytes()], pa.binary()) for x in parts)],
            ["n", "words", "ids", "lengths", "terms", "sizes", "docs", "counts"])


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for terms, sizes in zip(batch["terms"].to_pylist(), batch["sizes"].to_pylist()):
            yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(terms, np.int64)),
                                              pa.array(np.frombuffer(sizes, np.int32).astype(np.int64))], ["term", "n"])


class Shard:
    """Posting lists of some documents with their contributions and block maxima."""

    def __init__(self, row: dict, mean_length: float):
        self.ids = np.frombuffer(row["ids"], np.int64)
        self.terms = np.frombuffer(row["terms"], np.uint64)
        self.sizes = np.frombuffer(row["sizes"], np.int32).astype(np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.docs = np.frombuffer(row["docs"], np.int32)
        counts = np.frombuffer(row["counts"], np.uint32)
        norm = K1 * (1 - B + B * np.frombuffer(row["lengths"], np.int64) / mean_length)
        self.gains = counts * (K1 + 1) / (counts + norm[self.docs])
        self.most = np.maximum.reduceat(self.gains, self.starts) if len(self.starts) else self.gains
        frequent = np.flatnonzero(self.sizes >= max(len(self.ids) / COMMON, BLOCK))
        self.column = np.full(len(self.terms), -1)
        self.column[frequent] = np.arange(len(frequent))
        # Contributions of frequent terms by document.
        self.table = np.zeros((-(-len(self.ids) // BLOCK) * BLOCK, len(frequent)))
        for column, term in enumerate(frequent):
            part = slice(self.starts[term], self.starts[term] + self.sizes[term])
            self.table[self.docs[part], column] = self.gains[part]
        self.block_most = self.table.reshape(-1, BLOCK, len(frequent)).max(1).T

    def hits(self, queries: Queries, least: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Query, id and score of all documents that may be among a query's ``k`` best.

        ``least`` has each query's threshold; documents below it are left out.
        """
        if not len(self.terms):
            return
        place = np.minimum(np.searchsorted(self.terms, queries.names), len(self.terms) - 1)
        here = (self.terms[place] == queries.names)[queries.which]
        query, lists, rates = queries.query[here], place[queries.which[here]], queries.weights[here]
        column = self.column[lists]
        bounds = np.cumsum(np.where(column >= 0, rates * self.most[lists], 0))
        first = np.searchsorted(query, np.arange(len(least) + 1))
        before = np.r_[0, bounds][first[:-1]]
        late = (column >= 0) & (bounds - before[query] < least[query] - SLACK)  # cannot reach the threshold together
        step = max(1, CELLS // len(self.table))
        for low in range(0, len(least), step):
            part = slice(first[low], first[min(low + step, len(least))])
            yield self._score(low, least[low:low + step], k, query[part] - low, lists[part], rates[part], late[part])

    def _score(self, low: int, least: np.ndarray, k: int, query: np.ndarray, lists: np.ndarray, rates: np.ndarray,
               late: np.ndarray) -> tuple:
        """Hits of the queries from ``low`` on: add up some lists, bound the late ones by block, score the pivots."""
        width, column = len(self.table), self.column[lists]
        early, rest = np.zeros((2, len(least), self.table.shape[1]))
        now = (column >= 0) & ~late
        early[query[now], column[now]] = rates[now]
        rest[query[late], column[late]] = rates[late]
        scores = early @ self.table.T
        rare = column < 0
        self._walk(scores, query[rare], lists[rare], rates[rare])
        open_ = np.flatnonzero(least == 0)
        if len(open_) and width > k:  # scores so far are a floor for the k-th best
            least = least.copy()
            least[open_] = np.partition(scores[open_], width - k, 1)[:, width - k]
        most = scores.reshape(len(least), -1, BLOCK) + (rest @ self.block_most)[:, :, None]
        query, doc = np.nonzero(most.reshape(-1, width) >= np.maximum(least - SLACK, SLACK)[:, None])
        found = np.round(scores[query, doc] + self._late(rest, query, doc), DECIMALS)
        kept = (found > 0) & (found >= least[query] - SLACK)
        return query[kept] + low, self.ids[doc[kept]], found[kept]

    def _walk(self, scores: np.ndarray, query: np.ndarray, lists: np.ndarray, rates: np.ndarray) -> None:
        """Add the contributions of posting lists to the queries' ``scores``, a few queries at a time."""
        sizes, width = self.sizes[lists], scores.shape[1]
        first = np.searchsorted(query, np.arange(len(scores) + 1))
        walked = np.r_[0, np.cumsum(sizes)][first]
        low = 0
        while low < len(scores):
            high = max(int(np.searchsorted(walked, walked[low] + POSTINGS, "right")) - 1, low + 1)
            part = slice(first[low], first[high])
            postings = _ranges(self.starts[lists[part]], sizes[part])
            cells = np.repeat((query[part] - low) * width, sizes[part])
            cells += self.docs[postings]
            gains = np.repeat(rates[part], sizes[part])
            gains *= self.gains[postings]
            scores[low:high] += np.bincount(cells, gains, (high - low) * width).reshape(-1, width)
            low = high

    def _late(self, rest: np.ndarray, query: np.ndarray, doc: np.ndarray) -> np.ndarray:
        """Contributions of the late lists to pivots, which come by query."""
        return np.concatenate([np.zeros(0), *(np.einsum("ij,ij->i", rest[query[i:i + PIVOTS]], self.table[doc[i:i + PIVOTS]])
                                              for i in range(0, len(query), PIVOTS))])


class Queries:
    """Terms, weights and thresholds of some queries; ``names`` are the distinct terms, in order."""

    def __init__(self, batch: pa.RecordBatch):
        self.ids = batch["query"].to_numpy()
        self.query = np.repeat(np.arange(len(self.ids)), batch["terms"].value_lengths().to_numpy())
        self.weights = batch["weights"].flatten().to_numpy()
        self.least = batch["least"].to_numpy()
        self.names, self.which = np.unique(batch["terms"].flatten().to_numpy().view(np.uint64), return_inverse=True)


def best(shards: list[Shard], queries: Queries, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query id, document id and score of the ``k`` best documents of all ``shards`` for each query."""
    query, ids, scores = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    least = queries.least.copy()
    for shard in shards:
        more = [np.concatenate(x) for x in zip((query, ids, scores), *shard.hits(queries, least, k))]
        order = np.lexsort((more[1], -more[2], more[0]))
        query, ids, scores = (x[order] for x in more)
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        least[query[rank == k - 1]] = scores[rank == k - 1]
        query, ids, scores = (x[rank < k] for x in (query, ids, scores))
    return queries.ids[query], ids, scores


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of the ranges with these starts and sizes, one after another."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_pieces(batches):
        texts, hashes, counts, _ = term_counts(batch["text"])
        yield pa.RecordBatch.from_arrays([batch["id"].take(pa.array(texts)), pa.array(hashes.view(np.int64)),
                                          pa.array(counts.astype(np.int64))], ["query", "term", "times"])


def _answers(files: list[str], mean: float, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Task function that searches shards for all queries in the Parquet ``files``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(batch.num_rows))
        while held := [Shard(row, mean) for row in islice(rows, SHARDS)]:
            for file in files:
                store, path = FileSystem.from_uri(file)
                with store.open_input_file(path) as source:
                    for batch in pq.ParquetFile(source).iter_batches(QUERIES):
                        yield pa.RecordBatch.from_arrays([pa.array(x) for x in best(held, Queries(batch), k)], ["query", "id", "score"])
    return run


def search(docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
           query_id_col: str = "query_id", query_col: str = "text") -> DataFrame:
    """The ``k`` documents with the highest BM25 score for every query.

    A-Z is lower-cased; terms are runs of characters other than ASCII white
    space and punctuation.  Each term of a query counts as often as it occurs.
    Returns ``(<query_id_col>, rank, <id_col>, score)``; scores are rounded to
    six decimals, and of equal ones the smaller id comes first.

    Only documents that share a term with the query are hits, so null and empty
    texts have none and are none.  Rows with a null id are left out on both
    sides.  Rows that repeat an id are documents of their own; queries that
    repeat one are searched as one text.  Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).filter("id is not null")
    shards = written(rows.mapInArrow(_index, "n long, words long, ids binary, lengths binary, terms binary, "
                                             "sizes binary, docs binary, counts binary"), "search-index")
    total = shards.agg(F.sum("n").alias("n"), F.sum("words").alias("words"), F.count(F.lit(1)).alias("shards")).first()
    mean = max((total["words"] or 0) / max(total["n"] or 0, 1), 1e-9)

    asked = (queries.select(F.col(query_id_col).cast("long").alias("id"), F.col(query_col).cast("string").alias("text"))
             .filter("id is not null").mapInArrow(_query_terms, "query long, term long, times long")
             .groupBy("query", "term").agg(F.sum("times").alias("times")))
    frequencies = (shards.select("terms", "sizes").mapInArrow(_frequencies, "term long, n long")
                   .groupBy("term").agg(F.sum("n").alias("n")))
    idf = F.log1p((F.lit(total["n"] or 0) - F.col("n") + 0.5) / (F.col("n") + 0.5))
    # Frequent terms first, the order in which a search leaves lists out.
    weighted = (asked.join(frequencies, "term").groupBy("query")
                .agg(F.sort_array(F.collect_list(F.struct((-F.col("n")).alias("n"), "term", (idf * F.col("times")).alias("weight"))))
                     .alias("terms"))
                .select("query", F.col("terms.term").alias("terms"), F.col("terms.weight").alias("weights")))
    weighted = written(weighted, "search-queries")

    waves = max(0, math.ceil(math.log(max(total["shards"], 1) / FIRST_WAVE, GROWTH)))
    place = F.pmod(F.xxhash64("ids"), F.lit(1 << 30)) / F.lit(1 << 30)
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    hits = None
    for wave in range(waves + 1):
        part = shards.filter((place < GROWTH ** (wave - waves)) & (place >= (GROWTH ** (wave - 1 - waves) if wave else 0)))
        if hits is None:
            asked = weighted.withColumn("least", F.lit(0.0))
        else:
            hits = written(hits, "search-hits")
            reached = hits.filter(F.col("rank") == k).select("query", F.col("score").alias("least"))
            asked = weighted.join(reached, "query", "left").fillna(0.0, "least")
        found = part.mapInArrow(_answers(written(asked, "search-queries").inputFiles(), mean, k), "query long, id long, score double")
        found = found if hits is None else found.union(hits.drop("rank"))
        hits = found.withColumn("rank", rank).filter(F.col("rank") <= k)
    return hits.select(F.col("query").alias(query_id_col), F.col("rank").cast("long").alias("rank"),
                      F.col("id").alias("hit_id" if id_col == query_id_col else id_col), "score")


def related_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every fiftieth of the ``documents``, the ten that answer its whole text best."""
    docs = read_table(spark, data_dir, "documents")
    return search(docs, docs.filter("doc_id % 50 = 0").withColumnRenamed("doc_id", "query_id"))
