"""Customer history, parties, held-out decisions and drift against plain recomputation."""

from __future__ import annotations

import datetime

import duckdb
import numpy as np
import pandas as pd
import pytest

from oracle import close_rows, duck
from tabforge.operators.running import with_earlier
from tabforge.plans import customer_history, families, model_choice
from tabforge.plans.churn import LOGIT_FEATURES
from test_backtest import plain_fit


@pytest.mark.parametrize("table", ["small", "medium", "odd"])
@pytest.mark.parametrize("job,sql", [
    (customer_history.customer_history, customer_history.CUSTOMER_HISTORY_SQL),
    (families.family_features, families.FAMILY_FEATURES_SQL),
    (model_choice.numeric_drift, model_choice.NUMERIC_DRIFT_SQL),
], ids=["history", "families", "drift"])
def test_matches_sql(spark, request, table, job, sql):
    folder = request.getfixturevalue(table)
    ok, msg = close_rows([tuple(r) for r in job(spark, folder).collect()], duck(folder).execute(sql).fetchall())
    assert ok, msg


def test_running_totals_of_a_group_over_many_ranges(spark):
    rows = [("hot" if i % 10 else f"g{i}", i * 37 % 1000, i % 7) for i in range(1000)]
    got = with_earlier(spark.createDataFrame(rows, "g string, t long, x long"), ["g"], ["t"], ["x"], ["t"]).collect()
    assert len(got) == 1000
    for r in got:
        before = [(t, x) for g, t, x in rows if g == r.g and t < r.t]
        assert r.earlier_x == sum(x for _, x in before) and r.earlier_t == max((t for t, _ in before), default=None)
    assert with_earlier(spark.createDataFrame([], "t long"), [], ["t"], ["t"]).count() == 0


def test_history_where_own_versions_came_before_the_snapshot(spark):
    rng = np.random.default_rng(3)
    start = datetime.datetime(2024, 1, 1)

    def moment():
        return start + datetime.timedelta(hours=int(rng.integers(0, 12)))

    feed = {(int(rng.integers(1, 9)), moment()): (int(rng.integers(1, 3)), float(rng.integers(0, 99)), int(rng.integers(0, 2)))
            for _ in range(60)}
    rows = [(i, c, t, b, e) for (i, t), (c, b, e) in feed.items()]
    asked = [(s, i, int(rng.integers(1, 4)), moment()) for s in ("train", "test") for i in range(1, 12)]
    got = customer_history.with_history(
        spark.createDataFrame(asked, "source string, id long, CustomerId long, snapshot_at timestamp"),
        spark.createDataFrame(rows, "id long, CustomerId long, received_at timestamp, Balance double, Exited long"))
    want = []
    for source, i, customer, at in asked:
        known = {}
        for other, c, t, balance, exited in sorted(rows, key=lambda r: r[2]):
            if c == customer and other != i and t < at:
                known[other] = (t, other, balance, exited)
        last = max(known.values(), default=(None,) * 4)
        want.append((source, i, len(known), sum(x[3] for x in known.values()), last[0], last[2]))
    assert sorted(map(tuple, got.collect())) == sorted(want)


def current(folder: str) -> pd.DataFrame:
    return duckdb.sql(f"""SELECT * FROM '{folder}/churn_train.parquet'
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC, Balance DESC, Exited DESC) = 1""").df()


def test_gains_equal_a_plain_recomputation(spark, medium):
    rows = current(medium)
    rows = rows[rows.Age.notna()]
    learnt, held = rows[rows.id % 5 != 0], rows[rows.id % 5 == 0]
    p = np.round(plain_fit(learnt[LOGIT_FEATURES].to_numpy(float), learnt.Exited.to_numpy(float))(held[LOGIT_FEATURES].to_numpy(float)), 12)
    tenth = np.array([1 + 10 * int((p > x).sum()) // len(p) for x in p])
    y, want = held.Exited.to_numpy(float), []
    for t in sorted(set(tenth)):
        want.append((int(t), int((tenth == t).sum()), p[tenth == t].mean(), y[tenth == t].mean(), y[tenth <= t].sum() / y.sum()))
    ok, msg = close_rows([tuple(r) for r in model_choice.campaign_gains(spark, medium).collect()], want)
    assert ok, msg


def test_threshold_search_equals_plain_fits(spark, medium):
    got = {(r.task, r.threshold): r for r in model_choice.threshold_search(spark, medium).collect()}
    assert len(got) == 8
    smokers = duckdb.sql(f"SELECT DISTINCT * FROM '{medium}/smoker_train.parquet'").df()
    for task, rows, label in [("smoker", smokers, "smoking"), ("churn", current(medium), "Exited")]:
        names = [c for c in rows.columns if c not in ("id", "CustomerId", label) and pd.api.types.is_numeric_dtype(rows[c])]
        rows = rows.dropna(subset=names)
        x, y, held = np.trunc(rows[names].astype(float)), rows[label].to_numpy(float), (rows.id % 5 == 0).to_numpy()
        losses = {}
        for t in model_choice.THRESHOLDS:
            r = [np.corrcoef(x[c][~held], y[~held])[0, 1] if x[c][~held].std() else 0 for c in names]
            used = [c for c, v in zip(names, r) if abs(v) > t]
            assert got[task, t].features == used
            a, b = (np.c_[x[used].to_numpy()[m], np.ones(m.sum())] for m in (~held, held))
            if task == "smoker":
                losses[t] = np.mean((b @ np.linalg.lstsq(a, y[~held], rcond=None)[0] - y[held]) ** 2)
            else:
                p = plain_fit(a[:, :-1], y[~held])(b[:, :-1])
                losses[t] = -np.mean(np.where(y[held] == 1, np.log(p), np.log(1 - p)))
            assert got[task, t].loss == pytest.approx(losses[t], rel=1e-6)
        least = min(losses.values())
        assert [t for t in losses if got[task, t].chosen] == [max(t for t in losses if losses[t] <= least * (1 + 1e-12))]
