"""Groups of equal texts against plain Python; fingerprints that combine and that collide."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa

from tabforge.llm import exact_copies


def plain(rows):
    """Groups by dictionary: ``(id, keep_id, size, kept, digest)`` of every row."""
    groups = defaultdict(list)
    texts = [re.sub("[ \t-\r]+", " ", r[1] or "") for r in rows]
    for row, text in zip(rows, texts):
        groups[text].append(row[0])
    seen, out = set(), []
    for (i, *_), text in sorted(zip(rows, texts), key=lambda x: (x[0][0] is None, x[0][0])):
        keep = min((x for x in groups[text] if x is not None), default=None)
        out.append((i, keep, len(groups[text]), text not in seen, hashlib.sha256(text.encode()).hexdigest()))
        seen.add(text)
    return out


ROWS = ([(i, f"text  {i % 40}\tö {'x' * (i % 7)}") for i in range(600)]
        + [(700, None), (701, ""), (702, " \n"), (703, "\t"), (704, " text 1"), (None, "alone"), (None, "alone"), (None, "text 1 ö x"),
           (705, "same"), (705, "same"), (705, "other")]
        + [(710 + i, "long ö " * 3000 + end) for i, end in enumerate(("a", "b", "a", "a "))])


def found(spark, rows):
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, kept string").repartition(5)
    measures = {"digest": lambda text: exact_copies.F.sha2(text, 256)}
    return sorted(map(tuple, exact_copies.exact_copies(docs, measures=measures).collect()), key=str)


def test_groups_of_equal_texts(spark):
    assert found(spark, ROWS) == sorted(plain(ROWS), key=str)
    assert found(spark, []) == []


def test_long_texts_in_pieces_and_groups_over_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(exact_copies, "PIECE", 1000)
    monkeypatch.setattr(exact_copies, "GROUP_BYTES", 9000)
    assert found(spark, ROWS) == sorted(plain(ROWS), key=str)


def test_colliding_fingerprints_join_nothing(spark, monkeypatch):
    monkeypatch.setattr(exact_copies, "fingerprints", lambda column: (np.zeros(len(column), np.int64), np.ones(len(column), np.int64)))
    monkeypatch.setattr(exact_copies, "PIECE", 1000)
    monkeypatch.setattr(exact_copies, "GROUP_BYTES", 9000)
    assert found(spark, ROWS) == sorted(plain(ROWS), key=str)


def test_fingerprints_combine(spark):
    texts = ["", "a", "ab", "ba", "\0", "\0\0", "ö" * 5000, "x" * 3_000_000]
    prints, _ = exact_copies.fingerprints(pa.array(texts))
    assert len(set(prints.tolist())) == len(texts)
    cuts = [(i, t[:k], t[k:]) for i, t in enumerate(texts) for k in (0, 1, 777, 2_000_000)]
    parts, shifts = exact_copies.fingerprints(pa.array([x for _, a, b in cuts for x in (a, b)]))
    marks = [[(j, int(parts[2 * k + j]), int(shifts[2 * k + j])) for j in (0, 1)] for k in range(len(cuts))]
    table = spark.createDataFrame([(i, m) for (i, *_), m in zip(cuts, marks)], "i int, pieces array<struct<piece int, print long, shift long>>")
    for r in table.select("i", exact_copies._combined(exact_copies.F.col("pieces")).alias("print")).collect():
        assert r["print"] == prints[r["i"]]
