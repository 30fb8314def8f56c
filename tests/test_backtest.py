"""The monthly backtest against a plain recomputation of every month."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tabforge.plans import backtest
from tabforge.plans.churn import LOGIT_FEATURES


def plain_fit(x, y):
    """Newton's method on standardised rows; None if it does not settle."""
    mean, scale = x.mean(0), np.where(x.std(0) > 0, x.std(0), 1)
    u = np.c_[(x - mean) / scale, np.ones(len(x))]
    w = np.zeros(u.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-u @ w))
        step = np.linalg.pinv((u * (p * (1 - p))[:, None]).T @ u, rcond=1e-13) @ (u.T @ (y - p))
        w = w + step
        if np.abs(step).max() < 1e-9:
            return lambda new: 1 / (1 + np.exp(-np.c_[(new - mean) / scale, np.ones(len(new))] @ w))
    return None


def plain(feed: pd.DataFrame) -> dict:
    feed = feed.drop_duplicates().sort_values(["received_at", "Balance", "Exited"])
    current = feed.groupby("id").tail(1)
    out = {}
    for month in sorted(set(current[current.Age.notna()].snapshot_at.dt.strftime("%Y-%m"))):
        test = current[(current.snapshot_at.dt.strftime("%Y-%m") == month) & current.Age.notna()]
        train = feed[feed.received_at < pd.Timestamp(f"{month}-01")].groupby("id").tail(1)
        train = train[train.Age.notna()]
        y, losses = test.Exited.to_numpy(float), (None, None)
        if 0 < train.Exited.sum() < len(train):
            model = plain_fit(train[LOGIT_FEATURES].to_numpy(float), train.Exited.to_numpy(float))
            losses = [None if p is None else -np.mean(np.where(y == 1, np.log(p), np.log(1 - p)))
                      for p in (model and model(test[LOGIT_FEATURES].to_numpy(float)), train.Exited.mean())]
        out[month] = (len(train), len(test), y.mean(), *losses)
    return out


@pytest.mark.parametrize("table", ["small", "medium", "odd"])
def test_every_month_equals_a_plain_recomputation(spark, request, table):
    folder = request.getfixturevalue(table)
    feed = pd.read_parquet(f"{folder}/churn_train.parquet")
    for c in ("snapshot_at", "received_at"):
        feed[c] = feed[c].dt.tz_localize(None) if feed[c].dt.tz is None else feed[c].dt.tz_convert("UTC").dt.tz_localize(None)
    want = plain(feed)
    got = {r["month"]: tuple(r)[1:] for r in backtest.monthly_backtest(spark, folder).collect()}
    assert sorted(got) == sorted(want) and len(got) > 3
    for month, row in want.items():
        assert [x is None for x in got[month]] == [x is None for x in row], month
        assert [x or 0 for x in got[month]] == pytest.approx([x or 0 for x in row], rel=1e-6), month
