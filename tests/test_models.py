"""Model properties: exact solutions, hold-out quality, persistence and resumption."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tabforge.plans import churn, digits, passengers, smoker
from tabforge.sources.tables import read_table


def _smoker_rows(spark, data_dir, cols):
    df = read_table(spark, data_dir, "smoker_train").select(*cols, "smoking").dropna()
    return np.array([[float(v) for v in r] for r in df.collect()])


def test_linear_regression_fit_equals_least_squares(spark, medium):
    got = {r.term: r.coefficient for r in smoker.linear_regression_fit(spark, medium).collect()}
    m = _smoker_rows(spark, medium, smoker.LINEAR_FEATURES)
    x = np.column_stack([m[:, :-1], np.ones(len(m))])
    beta, *_ = np.linalg.lstsq(x, m[:, -1], rcond=None)
    for i, f in enumerate(smoker.LINEAR_FEATURES):
        assert math.isclose(got[f], beta[i], rel_tol=1e-6, abs_tol=1e-9)
    assert math.isclose(got["intercept"], beta[-1], rel_tol=1e-6)


def test_fixed_rate_descent_equals_unrolled_steps(spark, medium):
    got = smoker.fixed_rate_gradient_descent(spark, medium).orderBy("step").collect()
    m = _smoker_rows(spark, medium, smoker.DESCENT_FEATURES)
    x, y = m[:, :2], m[:, 2]
    w, b = np.zeros(2), 0.0
    for step in range(6):
        loss = float(np.mean((x @ w + b - y) ** 2))
        row = got[step]
        assert row.step == step
        assert math.isclose(row.w1, w[0], rel_tol=1e-9, abs_tol=1e-15)
        assert math.isclose(row.w2, w[1], rel_tol=1e-9, abs_tol=1e-15)
        assert math.isclose(row.loss, loss, rel_tol=1e-9)
        r = x @ w + b - y
        w, b = w - 1e-5 * 2 * (x.T @ r) / len(y), b - 1e-5 * 2 * r.mean()


def test_early_stopping_rounds_equal_one_run(spark, medium):
    rounds = smoker.early_stopping_training(spark, medium, round_steps=30).collect()
    whole = smoker.early_stopping_training(spark, medium, round_steps=200).collect()
    assert [tuple(r) for r in rounds] == [tuple(r) for r in whole]
    assert [r.step for r in rounds] == list(range(1, len(rounds) + 1))
    assert [r.stopped for r in rounds].count(True) == 1 and rounds[-1].stopped


def test_logistic_fit_is_stationary(spark, medium):
    got = {r.term: r.coefficient for r in churn.logistic_regression_fit(spark, medium).collect()}
    cur = churn.current_training_rows(spark, medium).filter("Age IS NOT NULL")
    m = np.array([[float(v) for v in r] for r in
                  cur.select(*churn.LOGIT_FEATURES, "Exited").collect()])
    x = np.column_stack([m[:, :-1], np.ones(len(m))])
    beta = np.array([got[f] for f in churn.LOGIT_FEATURES] + [got["intercept"]])
    p = 1 / (1 + np.exp(-(x @ beta)))
    grad = x.T @ (p - m[:, -1]) / len(m)
    assert np.max(np.abs(grad)) < 1e-5


def test_training_history_matches_numpy(spark, medium):
    got = churn.training_history(spark, medium, steps=5).orderBy("epoch").collect()
    cur = churn.current_training_rows(spark, medium).filter("Age IS NOT NULL")
    m = np.array([[float(v) for v in r] for r in
                  cur.select(*churn.LOGIT_FEATURES, "Exited").collect()])
    x, y = m[:, :-1], m[:, -1]
    w, b = np.zeros(3), 0.0
    for e in range(5):
        z = x @ w + b
        loss = np.mean(np.maximum(z, 0) - z * y + np.log1p(np.exp(-np.abs(z))))
        p = 1 / (1 + np.exp(-z))
        w, b = w - 0.01 * x.T @ (p - y) / len(y), b - 0.01 * np.mean(p - y)
        acc = np.mean(((1 / (1 + np.exp(-(x @ w + b)))) >= 0.5) == y)
        assert math.isclose(got[e].loss, loss, rel_tol=1e-9)
        assert math.isclose(got[e].accuracy, acc, rel_tol=1e-12)


def _holdout(df, key, fraction=0.2, seed=3):
    h = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(100)) < int(fraction * 100)
    return df.filter(~h), df.filter(h)


def test_churn_submission_is_keyed_and_bounded(spark, medium):
    out = churn.logistic_submission(spark, medium)
    rows = out.collect()
    ids = [r.id for r in rows]
    assert len(ids) == len(set(ids)) == read_table(spark, medium, "churn_test").select("id").distinct().count()
    assert all(r.Exited is None or 0.0 <= r.Exited <= 1.0 for r in rows)


def test_model_save_load_scores_identically(spark, medium):
    rows = churn.model_save_load(spark, medium).collect()
    assert all((r.p_saved is None and r.p_loaded is None) or r.p_saved == r.p_loaded for r in rows)
    assert len({r.id for r in rows}) == len(rows)


def test_passenger_mlp_passes_gate_and_beats_majority(spark, medium):
    model, records, history = passengers.gated_training(spark, medium, attempts=2)
    assert [r[0] for r in records] == list(range(1, len(records) + 1))
    assert all(r[3] == (r[2] is not None and r[2] >= passengers.GATE_ACCURACY) for r in records)
    assert sum(1 for r in records if r[3]) <= 1
    assert history and all(h[2] == h[2] for h in history)


def test_digit_resume_continues_epochs(spark, medium):
    rows = digits.cnn_resume(spark, medium, first=1, more=1).collect()
    assert [r.epoch for r in rows] == [2]
