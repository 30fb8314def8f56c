"""Mixing: domains are recognised, and copies reach the target shares."""

from __future__ import annotations

import numpy as np
import pytest

from tabforge.llm.mixing import TARGETS, fit_rates, labelled_domains, mix, rate


def test_held_out_domains_and_totals(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet")
    known = labelled_domains(docs, spark.read.parquet(f"{medium}/labels.parquet"))
    mixed = mix(docs, known.filter("id % 3 <> 0"))
    rows = {r["doc_id"]: r for r in mixed.collect()}
    held = [(r["id"], r["domain"]) for r in known.filter("id % 3 = 0").collect()]
    right = np.mean([list(TARGETS)[int(np.argmax(rows[i]["mix_domains"]))] == d for i, d in held])
    assert right > 0.85
    totals = np.sum([np.array(r["mix_domains"]) * r["mix_rate"] * r["mix_tokens"] for r in rows.values()], 0)
    assert totals / totals.sum() == pytest.approx(list(TARGETS.values()), abs=0.01)
    assert all(abs(r["mix_copies"] - r["mix_rate"]) < 1 for r in rows.values())
    assert all(r["mix_copies"] >= 1 for r in rows.values() if r["mix_domains"][list(TARGETS).index("poor")] < 0.01)
    rates = np.array([r["mix_rate"] for r in rows.values()])
    assert abs(np.mean([r["mix_copies"] for r in rows.values()]) - rates.mean()) < 0.1


@pytest.mark.parametrize("least", [0.0, 1.0])
def test_rates_solve_the_least_squares_problem(spark, least):
    rng = np.random.default_rng(3)
    p = np.round(rng.dirichlet([0.4] * 3, 200), 2)
    tokens = rng.integers(1, 900, 200)
    shares = np.array([0.2, 0.3, 0.5])
    members = spark.createDataFrame([(x.tolist(), int(t)) for x, t in zip(p, tokens)], "p array<double>, tokens long")
    found = members.select(rate("p", fit_rates(members, shares.tolist(), least)).alias("r")).collect()
    rates = np.array([r["r"] for r in found])
    whole = ((p * tokens[:, None]).sum(0) / shares).max()
    best = np.ones(200)
    for _ in range(3000):
        best = np.maximum(least, best - p @ ((p * (best * tokens)[:, None]).sum(0) / whole / shares - 1))
    totals, reached = ((p * (r * tokens)[:, None]).sum(0) / whole for r in (rates, best))
    assert totals == pytest.approx(reached, abs=0.01)
    if not least:
        assert totals == pytest.approx(shares, abs=2e-3)
    assert rates.min() >= least


def test_rare_domains_reach_their_targets(spark):
    tokens = [950_000, 30_000, 10_000, 500, 9_500]
    members = spark.createDataFrame([([float(i == d) for i in range(5)], n) for d, n in enumerate(tokens)], "p array<double>, tokens long")
    rates = np.array([r["r"] for r in members.select(rate("p", fit_rates(members, list(TARGETS.values()), 1.0)).alias("r")).collect()])
    totals = rates * tokens
    assert totals / totals.sum() == pytest.approx(list(TARGETS.values()), rel=0.01)


def test_odd_rows(spark):
    rows = [(1, "the cat and the dog", "x"), (1, "the cat and the dog", "x"), (None, "und der Hund", "y"), (3, None, "z"), (4, "", "z"),
            (5, "und " * 50_000, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, tokens string")
    known = spark.createDataFrame([(1, "en"), (5, "de"), (5, "de"), (3, None), (4, "other"), (None, "en")], "id long, domain string")
    got = mix(docs, known, {"en": 1, "de": 1})
    assert got.columns == ["doc_id", "text", "tokens", "mix_tokens", "mix_domains", "mix_rate", "mix_copies"]
    assert sorted(r["mix_tokens"] for r in got.collect()) == [0, 0, 3, 5, 5, 50_000]
    assert mix(docs.limit(0), known, {"en": 1, "de": 1}).count() == 0
    assert mix(docs, known.limit(0), {"en": 1, "de": 1}).count() == 6
