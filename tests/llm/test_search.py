"""BM25 search against a score computed for every document."""

from __future__ import annotations

import math
import re
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tabforge.llm.search import B, K1, Queries, Shard, _index, best, related_documents, search, term_counts


def brute_force(docs, queries, k):
    split = re.compile("[ \t-\r" + re.escape(string.punctuation) + "]+")
    lower = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    bags = [(i, Counter(w for w in split.split((t or "").translate(lower)) if w)) for i, t in docs if i is not None]
    mean = sum(sum(b.values()) for _, b in bags) / len(bags)
    df = Counter(w for _, b in bags for w in b)
    hits = {}
    for q, text in queries:
        terms = Counter(w for w in split.split((text or "").translate(lower)) if w in df)
        scores = []
        for i, bag in bags:
            norm = K1 * (1 - B + B * sum(bag.values()) / mean)
            score = sum(n * math.log1p((len(bags) - df[w] + 0.5) / (df[w] + 0.5)) * bag[w] * (K1 + 1) / (bag[w] + norm)
                        for w, n in terms.items() if w in bag)
            if score > 0:
                scores.append((-round(score, 5), i))
        hits[q] = sorted(scores)[:k]
    return hits


def found(result, query="query_id"):
    hits = {}
    for r in result.orderBy(query, "rank").collect():
        hits.setdefault(r[query], []).append((-round(r["score"], 5), r["doc_id"]))
    return hits


def same(got, expected):
    assert {q for q, h in expected.items() if h} == set(got)
    for q, hits in got.items():
        assert [s for s, _ in hits] == pytest.approx([s for s, _ in expected[q]], abs=2e-5)
        assert len({i for _, i in hits} - {i for _, i in expected[q]}) <= 1  # ties at the fifth decimal


def test_table_against_brute_force(spark, medium):
    docs = [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{medium}/documents.parquet").collect()]
    same(found(related_documents(spark, medium)), brute_force(docs, [d for d in docs if d[0] % 50 == 0], 10))


def test_thresholds_carry_over_shards(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet").filter("doc_id < 1500").coalesce(1)
    queries = docs.filter("doc_id % 100 = 0").withColumnRenamed("doc_id", "query_id")
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, 60)  # as many documents in a shard
    try:
        got = found(search(docs, queries, k=3))
    finally:
        spark.conf.set(size, before)
    rows = [(r["doc_id"], r["text"]) for r in docs.collect()]
    same(got, brute_force(rows, [r for r in rows if r[0] % 100 == 0], 3))


def test_odd_rows_and_ties(spark):
    rows = [(i, "same words here", "x") for i in range(40)] + [
        (100, None, "x"), (101, "", "x"), (None, "same words", "x"), (102, "Only, ONCE! same", "x"), (103, " \n", "x"),
        (104, "long " * 70000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string").repartition(3)
    asked = [(1, "same"), (2, None), (3, "once once words"), (4, "unknown"), (5, "LONG")]
    queries = spark.createDataFrame(asked, "query_id long, text string")
    got = found(search(docs, queries, k=5))
    assert [i for _, i in got[1]] == [0, 1, 2, 3, 4]
    assert got[3][0][1] == 102 and got[5] == got[5][:1] and got[5][0][1] == 104
    assert set(got) == {1, 3, 5}
    assert search(docs.limit(0), queries).count() == 0 and search(docs, queries.limit(0)).count() == 0


def test_only_rare_terms_are_walked(monkeypatch):
    texts = [f"here there w{i % 10} only{i}" for i in range(200)]
    docs = pa.RecordBatch.from_pydict({"id": list(range(200)), "text": texts})
    shard = Shard(next(_index(iter([docs]))).to_pylist()[0], 4)
    terms = term_counts(pa.array([texts[7]]))[1].view(np.int64)
    queries = Queries(pa.RecordBatch.from_pydict({"query": [1], "terms": [terms], "weights": [[1.0] * 4], "least": [0.0]}))
    walked = []
    monkeypatch.setattr("tabforge.llm.search._ranges", lambda starts, sizes: walked.extend(sizes) or np.concatenate(
        [np.arange(a, a + n) for a, n in zip(starts, sizes)]))
    _, ids, scores = best([shard], queries, 3)
    assert ids.tolist() == [7, 17, 27] and scores == pytest.approx([4, 3, 3])
    assert walked == [1]  # the word of this text alone, not those of every tenth or of all texts
