"""Whole jobs: what they promise about every row they return, and that stopped jobs go on."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tabforge.plans import churn, digits, passengers, smoker, tasks
from tabforge.plans.submission import publish_submission, submission_faults, submission_path
from tabforge.sources.csv import read_csv, write_csv
from tabforge.sources.ids import number_text_rows


def table(folder, name):
    return pd.read_parquet(f"{folder}/{name}.parquet")


def by_key(df, *keys):
    rows = df.collect()
    out = {tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]: r for r in rows}
    assert len(out) == len(rows)
    return out


def test_profile_report(spark, medium):
    got = {k: r["value"] for k, r in by_key(passengers.table_profile_report(spark, medium), "column_name", "statistic").items()}
    people = table(medium, "passenger_train")
    for c in people.columns:
        assert got[c, "rows"] == len(people) and got[c, "nulls"] == people[c].isna().sum() and got[c, "non_null"] == people[c].notna().sum()
    for c in ("Age", "Fare"):
        for name, want in (("mean", people[c].mean()), ("std", people[c].std()), ("q25", people[c].quantile(0.25)), ("max", people[c].max())):
            assert got[c, name] == pytest.approx(want)
        assert [got[c, f"bin_{i}"] for i in range(10)] == np.histogram(people[c].dropna(), 10)[0].tolist()


def test_input_validation_counts_every_row(spark, odd):
    got = by_key(tasks.training_input_validation(spark, odd), "table_name", "outcome")
    for name in ("passenger_train", "smoker_train", "churn_train", "digit_train"):
        assert sum(r["rows"] for (t, _), r in got.items() if t == name) == len(table(odd, name))
    label = table(odd, "digit_train")["label"]
    wrong = got.get(("digit_train", "label_domain"))
    assert (wrong["rows"] if wrong else 0) == int((label.notna() & ~label.between(0, 9)).sum())


def test_stream_scores_equal_batch_scores_and_survive_a_restart(spark, medium, scratch_dir):
    first = by_key(churn.stream_scoring(spark, medium, scratch_dir), "id")
    again = by_key(churn.stream_scoring(spark, medium, scratch_dir), "id")
    assert first == again and set(first) == set(table(medium, "churn_test")["id"])
    model, _ = churn.fit_churn_model(spark, medium)
    batch = by_key(churn.score_rows(model, churn.test_rows(spark, medium)), "id")
    assert all(first[i]["Exited"] == (None if r["p"] is None else pytest.approx(r["p"], abs=1e-6)) for i, r in batch.items())


def test_forest_submission_and_comparison(spark, medium):
    got = by_key(passengers.forest_submission(spark, medium), "PassengerId")
    assert set(got) == set(table(medium, "passenger_test").PassengerId) and {r["Survived"] for r in got.values()} == {0, 1}
    held = read_csv(spark, submission_path(spark, "passenger_forest_submission"))
    assert held.columns == ["PassengerId", "Survived"] and held.count() == len(got)
    ranks = by_key(passengers.model_comparison(spark, medium), "model")
    assert set(ranks) == {"knn", "forest"} and sorted(r["rank"] for r in ranks.values()) == [1, 2]
    best = min(ranks.values(), key=lambda r: r["rank"])
    assert best["accuracy"] == max(r["accuracy"] for r in ranks.values()) and all(r["n"] == len(got) for r in ranks.values())


def test_smoker_scores_follow_least_squares(spark, medium):
    people, test = table(medium, "smoker_train").drop_duplicates(), table(medium, "smoker_test").drop_duplicates()
    whole = np.trunc(people.drop(columns=["id", "smoking"]))
    names = [c for c in whole if abs(whole[c].corr(people.smoking)) > 0.2]
    used = people[names].notna().all(axis=1)
    weights = np.linalg.lstsq(np.c_[people[names][used], np.ones(used.sum())], people.smoking[used], rcond=None)[0]
    want = np.c_[test[names], np.ones(len(test))] @ weights
    got = by_key(smoker.linear_submission(spark, medium), "id")
    assert len(got) == len(test)
    for i, score in zip(test.id, want):
        assert got[i]["smoking"] is None if np.isnan(score) else got[i]["smoking"] == pytest.approx(score, abs=1e-4)


def test_prepared_models_side_by_side(spark, medium):
    rows = pd.DataFrame([r.asDict() for r in by_key(churn.prepared_model_scores(spark, medium), "id").values()])
    held = rows[rows.held_out]
    assert len(rows) == table(medium, "churn_train").id.nunique() and (held.id % 5 == 0).all()
    for model in ("logistic", "forest", "perceptron"):
        assert rows[model].dropna().between(0, 1).all()
        assert held[held.label == 1][model].mean() > held[held.label == 0][model].mean()


def test_approximate_quartiles_and_neighbours(spark, medium):
    feed = table(medium, "churn_train")
    got = by_key(churn.describe_approximate(spark, medium), "column_name")
    for c in ("Balance", "Age", "EstimatedSalary"):
        values = np.sort(feed[c].dropna())
        for name, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
            low, high = np.searchsorted(values, got[c][name], "left"), np.searchsorted(values, got[c][name], "right")
            assert low < high and low - 0.01 * len(values) <= p * len(values) <= high + 0.01 * len(values)
    exact, near = (by_key(f(spark, medium), "id") for f in (churn.knn_classification, churn.approximate_knn_classification))
    assert np.mean([near[i]["prediction"] == r["prediction"] for i, r in exact.items()]) > 0.85


def test_epochs_visit_every_batch_once(spark, small):
    rows = smoker.epoch_batch_order(spark, small).toPandas()
    full = len(table(small, "smoker_train").drop_duplicates()) // 64
    assert sorted(rows.epoch.unique()) == (list(range(1, 200)) if full else [])
    for _, epoch in rows.groupby("epoch"):
        assert sorted(epoch.position) == list(range(1, full + 1)) and epoch.batch.nunique() == full


def test_digit_training_goes_on_from_an_earlier_run(spark, small, medium, scratch_dir):
    epochs = [[r["epoch"] for r in digits.continue_training(spark, small, scratch_dir, n).collect()] for n in (2, 1)]
    assert epochs == [[1, 2], [3]]
    pairs = by_key(digits.confusion_matrix(spark, medium), "label", "predicted")
    assert len(pairs) == 100 and all(sum(pairs[a, b]["images"] for b in range(10)) == pairs[a, 0]["label_images"] for a in range(10))


def test_only_whole_submissions_are_published(spark, scratch_dir):
    template = spark.createDataFrame([(1, 0.0), (2, 0.0), (3, 0.0)], "id long, target double")
    target = f"{scratch_dir}/task.csv"

    def run(*rows):
        return publish_submission(spark.createDataFrame(list(rows), "key long, y double"), template, target)

    assert not run((1, 0.5)) and not run((1, 1.0), (2, 1.0), (3, 1.0), (3, 1.0))
    assert run((1, 1.5), (2, 2.5), (3, None))
    assert not run((1, 0.0), (2, 0.0), (3, 0.0), (None, 0.0)) and not run((1, 0.0), (2, 0.0), (4, 0.0))
    assert sorted(map(tuple, read_csv(spark, target).collect())) == [(1, 1.5), (2, 2.5), (3, None)]
    assert run((1, 4.5), (2, 4.5), (3, 4.5)) and {r["y"] for r in read_csv(spark, target).collect()} == {4.5}
    faults = submission_faults(spark.createDataFrame([(1,), (4,), (2,), (2,)], "key long"), template, "key")
    assert sorted(map(tuple, faults.collect())) == [(2, "repeated"), (3, "missing"), (4, "extra")]


def test_rows_of_split_text_files_are_numbered_in_file_order(spark, scratch_dir):
    rows = spark.range(20_000).select("id", F.when(F.col("id") % 7 > 0, F.col("id")).alias("x"))
    path = write_csv(rows.repartitionByRange(3, "id").sortWithinPartitions("id"), f"{scratch_dir}/rows")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
        numbered = number_text_rows(read_csv(spark, path, rows.schema), "place", start=5)
        assert numbered.filter("place = id + 5").count() == numbered.count() == 20_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
