"""Vector codes against a plain run of Lloyd's method, and back from codes to vectors."""

from __future__ import annotations

import numpy as np

from tabforge.llm import vector_codes


def plain(vectors: np.ndarray, parts: int, entries: int, rounds: int, scale: int):
    """Every part compared with every entry in every round."""
    values = np.floor(scale * vectors).astype(np.int64).reshape(len(vectors), parts, -1)
    books = values[:entries].transpose(1, 0, 2).copy()
    for step in range(rounds + 1):
        gaps = ((values[:, :, None] - books[None]) ** 2).sum(3)
        codes = gaps.argmin(2)
        if step < rounds:
            for p in range(parts):
                for e in range(books.shape[1]):
                    own = values[codes[:, p] == e, p]
                    if len(own):
                        books[p, e] = own.sum(0) // len(own)
    return books, codes, gaps.min(2).sum(1)


def test_codes_match_a_plain_run(spark):
    rng = np.random.default_rng(3)
    points = np.round(rng.standard_normal((700, 12)), 1)  # coarse values give ties
    points[3], points[200:260] = points[1], points[5]
    rows = [(i, p.tolist(), i % 3, "x") for i, p in enumerate(points)]
    odd = [(700, None, 1, "x"), (701, [float("nan")] * 12, 1, "x"), (702, [None] * 12, 1, "x"), (703, [1.0], None, "x"), (704, [], 1, "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int, code string").repartition(5)
    for rounds in (0, 6):
        books, codes = vector_codes.compress_vectors(table, carry=("label",), parts=4, entries=9, rounds=rounds, scale=16)
        want = plain(points, 4, 9, rounds, 16)
        got = {r["vec_id"]: r for r in codes.collect()}
        assert np.array_equal(books, want[0])
        assert sorted(got) == list(range(700))
        assert [list(got[i]["code"]) for i in range(700)] == want[1].tolist()
        assert [(got[i]["error"], got[i]["label"]) for i in range(700)] == [(e, i % 3) for i, e in enumerate(want[2])]
    back = {r["vec_id"]: r["embedding"] for r in vector_codes.restore_vectors(codes, books, 16).collect()}
    error = ((np.floor(points * 16) - np.array([back[i] for i in range(700)]) * 16) ** 2).sum(1)
    assert error.round().astype(int).tolist() == want[2].tolist()


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(2, [1.0] * 8), (None, [0.5] * 8), (2, [1.0] * 8)], "vec_id long, embedding array<float>")
    books, codes = vector_codes.compress_vectors(table)
    assert books.shape == (8, 3, 1)
    assert sorted((r["vec_id"] or 0, bytes(r["code"]), r["error"]) for r in codes.collect()) == [
        (0, b"\x02" * 8, 0), (2, b"\0" * 8, 0), (2, b"\0" * 8, 0)]
    books, codes = vector_codes.compress_vectors(table.limit(0))
    assert codes.count() == 0 and books.size == 0
