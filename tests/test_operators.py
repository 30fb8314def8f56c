"""Edge cases of the operators on small rows built here."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from tabforge.functions.casts import cast_mode, to_double, to_long, to_uint64, u32_saturate, u32_wrap
from tabforge.functions.mathfn import argmax, log_softmax, sigmoid
from tabforge.functions.metrics import bce_with_logits
from tabforge.operators.features import (consistent_by_key, fill_mean, fit_levels, image_rows,
                                         one_hot_long, one_hot_wide, split_label)
from tabforge.operators.joins import attach_one_to_one
from tabforge.operators.profile import describe, histograms, null_counts
from tabforge.operators.quantiles import exact_quantiles
from tabforge.operators.rows import first_rows, last_rows
from tabforge.operators.snapshots import SnapshotStore, current_snapshots
from tabforge.sources.csv import declared_schema, read_csv, write_csv
from tabforge.sources.ids import assign_file_order_ids, ordinals_by_key


def test_fill_mean_keeps_fraction_of_integer_column(spark):
    df = spark.createDataFrame([(1, 1), (2, 2), (3, None)], "k int, v long")
    out = {r.k: r.v for r in fill_mean(df, ["v"]).collect()}
    assert out == {1: 1.0, 2: 2.0, 3: 1.5}


def test_fill_mean_all_null_stays_null(spark):
    df = spark.createDataFrame([(1, None), (2, None)], "k int, v double")
    assert [r.v for r in fill_mean(df, ["v"]).collect()] == [None, None]


def test_one_hot_null_level_unseen_and_case(spark):
    train = spark.createDataFrame([(1, "a"), (2, "A"), (3, None)], "id long, c string")
    test = spark.createDataFrame([(10, "a"), (11, "b"), (12, None)], "id long, c string")
    levels = fit_levels(train, ["c"])
    assert [lv.feature for lv in levels] == ["c_A", "c_a", "c_null"]
    rows = {(r.id, r.feature): r.indicator for r in one_hot_long(test, "id", levels).collect()}
    assert rows[(10, "c_a")] == 1 and rows[(10, "c_A")] == 0
    assert all(rows[(11, f)] == 0 for f in ("c_A", "c_a", "c_null"))
    assert rows[(12, "c_null")] == 1
    with pytest.raises(ValueError):
        one_hot_wide(train, levels)  # c_A and c_a differ only by case


def test_consistent_by_key_fails_on_disagreeing_rows(spark):
    df = spark.createDataFrame([(1, "x"), (1, "x"), (2, "y"), (2, "z")], "id long, c string")
    with pytest.raises(Exception):
        consistent_by_key(df, "id", ["c"]).collect()
    ok = consistent_by_key(df.filter("id = 1"), "id", ["c"]).collect()
    assert [(r.id, r.c) for r in ok] == [(1, "x")]


def test_split_label_null_fails_unless_dropped(spark):
    df = spark.createDataFrame([(1, 1), (2, None)], "id long, y long")
    with pytest.raises(Exception):
        split_label(df, "y").collect()
    assert split_label(df, "y", drop_null=True).count() == 1


def test_casts_never_fail(spark):
    df = spark.createDataFrame(
        [(-2.7, "abc"), (7.25, "2.7"), (float("nan"), "12"), (1e30, None), (None, " 5")],
        "x double, s string")
    rows = df.select(
        to_long(F.col("x"), DoubleType()).alias("xl"),
        to_long(F.col("s"), StringType()).alias("sl"),
        to_uint64(F.col("x"), DoubleType()).alias("xu"),
        u32_saturate(F.col("x")).alias("x32")).collect()
    assert [r.xl for r in rows] == [-2, 7, None, None, None]
    assert [r.sl for r in rows][:3] == [None, None, 12]
    assert [None if r.xu is None else int(r.xu) for r in rows] == [None, 7, None, None, None]
    assert [r.x32 for r in rows] == [0, 7, 0, 4294967295, None]


def test_u32_wrap_and_uint64_of_negative(spark):
    df = spark.createDataFrame([(-1,), (4294967296 + 5,), (7,)], "v long")
    rows = df.select(u32_wrap(F.col("v")).alias("w"),
                     to_uint64(F.col("v"), LongType()).alias("u")).collect()
    assert [r.w for r in rows] == [4294967295, 5, 7]
    assert rows[0].u is None and int(rows[2].u) == 7


def test_int64_mode_truncates_fractions(spark):
    df = spark.createDataFrame([(0.1, 0.0), (0.5, 1.0), (0.9, 1.0)], "x double, y double")
    out = df.select(cast_mode(F.col("x"), DoubleType(), "int64").alias("t")).collect()
    assert [r.t for r in out] == [0.0, 0.0, 0.0]
    with pytest.raises(ValueError):
        cast_mode(F.col("x"), DoubleType(), "int32")


def test_histogram_edges_and_constant(spark):
    df = spark.createDataFrame([(0.0, 3.0), (10.0, 3.0), (5.0, 3.0), (1.0, 3.0), (None, None),
                                (float("nan"), 3.0)], "a double, b double")
    rows = {(r.column_name, r.bin): r for r in histograms(df, ["a", "b"], 10).collect()}
    n = {k: r["count"] for k, r in rows.items()}
    assert n[("a", 0)] == 1 and n[("a", 1)] == 1
    assert n[("a", 5)] == 1 and n[("a", 9)] == 1  # the maximum
    assert sum(n[("a", b)] for b in range(10)) == 4
    assert n[("b", 0)] == 5 and rows[("b", 0)].lower == rows[("b", 0)].upper == 3.0
    assert all(n[("b", b)] == 0 for b in range(1, 10))


def test_exact_quantiles_match_numpy_with_narrowing(spark):
    rng = random.Random(5)
    values = [rng.choice([0.0, 0.0, 1.5, rng.expovariate(0.01)]) for _ in range(3000)] + [None]
    df = spark.createDataFrame([(v,) for v in values], "x double").repartition(4)
    probs = [0.1, 0.25, 0.5, 0.75, 0.99]
    got = exact_quantiles(df, ["x"], probs, cap=50, buckets=8)
    clean = np.array([v for v in values if v is not None])
    for p in probs:
        assert math.isclose(got[("x", p)], float(np.quantile(clean, p)), rel_tol=1e-12)


def test_describe_empty_and_single_row(spark):
    empty = spark.createDataFrame([], "x double, s string")
    row = describe(empty).filter("column_name = 'x'").first()
    assert row["count"] == 0 and row["mean"] is None and row["q50"] is None
    one = spark.createDataFrame([(2.0, "b")], "x double, s string")
    r = {x.column_name: x for x in describe(one).collect()}
    assert r["x"].std is None and r["x"].q25 == 2.0 and r["s"].min_text == "b"


def test_null_counts_nan_and_blank_are_values(spark):
    df = spark.createDataFrame([(float("nan"), ""), (None, None)], "x double, s string")
    assert {r.column_name: r.nulls for r in null_counts(df).collect()} == {"x": 1, "s": 1}


def test_first_and_last_rows_with_fewer_rows(spark):
    df = spark.createDataFrame([(3, "c"), (1, "a")], "k long, v string")
    assert [(r["rank"], r.k) for r in first_rows(df, "k", 10).collect()] == [(1, 1), (2, 3)]
    assert [(r["rank"], r.k) for r in last_rows(df, "k", 1).collect()] == [(1, 3)]


def test_attach_one_to_one_fails_on_repeated_key(spark):
    left = spark.createDataFrame([(1,), (2,)], "k long")
    right = spark.createDataFrame([(1, 0.5), (1, 0.7)], "id long, t double")
    with pytest.raises(Exception):
        attach_one_to_one(left, right, "k", "id", ["t"]).collect()
    right_ok = spark.createDataFrame([(1, 0.5)], "id long, t double")
    out = {r.k: r.t for r in attach_one_to_one(left, right_ok, "k", "id", ["t"]).collect()}
    assert out == {1: 0.5, 2: None}


def test_image_rows_reject_wrong_length(spark):
    df = spark.createDataFrame([([1, 2, 3],)], "p array<bigint>")
    with pytest.raises(Exception):
        df.select(image_rows(F.col("p"), 2, 2)).collect()
    ok = spark.createDataFrame([([1, 2, 3, 4],)], "p array<bigint>")
    assert ok.select(image_rows(F.col("p"), 2, 2).alias("r")).first().r == [[1, 2], [3, 4]]


def test_link_functions_stay_finite(spark):
    df = spark.createDataFrame([(1000.0, 1.0), (-1000.0, 0.0), (0.0, 1.0)], "z double, y double")
    rows = df.select(sigmoid(F.col("z")).alias("p"), sigmoid(-F.col("z")).alias("q")).collect()
    assert [r.p for r in rows] == [1.0, 0.0, 0.5]
    assert all(math.isclose(r.p + r.q, 1.0) for r in rows)
    loss = df.agg(bce_with_logits(F.col("z"), F.col("y")).alias("l")).first().l
    assert math.isfinite(loss)
    arr = spark.createDataFrame([([1000.0, 1000.0, -1000.0],)], "a array<double>")
    r = arr.select(log_softmax(F.col("a")).alias("l"), argmax(F.col("a")).alias("m")).first()
    assert math.isclose(sum(math.exp(v) for v in r.l), 1.0) and r.m == 0


def test_ordinals_by_key_follow_key_order(spark):
    df = spark.createDataFrame([(k,) for k in random.Random(1).sample(range(10000), 500)], "k long")
    rows = ordinals_by_key(df, "k", buckets=7).collect()
    got = sorted((r.k, r["_ordinal"]) for r in rows)
    assert [o for _, o in got] == list(range(500))


def test_ordinals_of_a_large_table_with_more_columns(spark):
    df = spark.range(2_000_000).select(F.xxhash64("id").alias("k"), F.col("id").alias("other"))
    rows = ordinals_by_key(df, "k")
    before = F.lag("k").over(Window.partitionBy(F.floor(F.col("_ordinal") / 1000)).orderBy("_ordinal"))
    found = rows.withColumn("before", before).agg(F.count_distinct("_ordinal"), F.min("_ordinal"), F.max("_ordinal"),
                                                  F.count_if(F.col("before") >= F.col("k"))).first()
    assert tuple(found) == (2_000_000, 0, 1_999_999, 0)


def test_file_order_ids(spark, scratch_dir):
    path = f"{scratch_dir}/ids"
    spark.createDataFrame([(i * 7 % 11,) for i in range(50)], "v long").coalesce(1) \
        .write.parquet(path)
    got = assign_file_order_ids(spark.read.parquet(path), "rid", 1).orderBy("rid").collect()
    assert [r.rid for r in got] == list(range(1, 51))
    assert [r.v for r in got] == [i * 7 % 11 for i in range(50)]


def test_csv_round_trip_keeps_awkward_text(spark, scratch_dir):
    # Made-up names for the test: quotes, commas, blanks, non-ASCII letters.
    schema = StructType([StructField("id", LongType()), StructField("name (full)", StringType()),
                         StructField("x", DoubleType())])
    rows = [(1, ' O\'Neil, Mr. "Jack" ', 0.1), (2, None, None), (3, "Ærø, Mrs. Åse", 1e-300),
            (3, "Ærø, Mrs. Åse", 1e-300)]
    df = spark.createDataFrame(rows, schema)
    path = write_csv(df, f"{scratch_dir}/out.csv")
    back = read_csv(spark, path, declared_schema(df))
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)
    write_csv(df.limit(1), path)  # replaces the earlier output
    assert read_csv(spark, path, declared_schema(df)).count() == 1


FEED = "id long, v double, received_at long, Balance double, Exited long"


def test_current_snapshots_latest_wins_and_counts_versions(spark):
    rows = [(1, 1.0, 10, 5.0, 0), (1, 1.0, 10, 5.0, 0), (1, 2.0, 20, 6.0, 1),
            (2, 3.0, 5, 1.0, 0), (2, 4.0, 5, 2.0, 0)]
    out = {r.id: r for r in current_snapshots(spark.createDataFrame(rows, FEED)).collect()}
    assert out[1].v == 2.0 and out[1].versions == 2
    assert out[2].v == 4.0 and out[2].versions == 2  # tie on arrival: larger Balance


def test_snapshot_store_merges_batches_idempotently(spark, scratch_dir):
    rows = [(i % 7, float(i), i % 5, float(i % 3), i % 2) for i in range(40)]
    whole = current_snapshots(spark.createDataFrame(rows, FEED)).collect()
    store = SnapshotStore(spark, f"{scratch_dir}/store")
    for part in (rows[25:], rows[:10], rows[10:25], rows[:10]):
        store.merge(spark.createDataFrame(part, FEED))
    got = store.current().collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, whole))


def test_text_cast_guard_keeps_every_parseable_text(spark):
    texts = ["12", " 7", "\t-3", "+4", "2.7", ".5", "-.5", "1e3", "NaN", "nan", "Infinity",
             "-inf", "abc", "", " ", "x1", "1x", "--1", "٣", "9223372036854775808", None]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = df.select(to_long(F.col("s"), StringType()).alias("l"),
                    to_double(F.col("s"), StringType()).alias("d"),
                    F.col("s").try_cast("bigint").alias("raw_l"),
                    F.col("s").try_cast("double").alias("raw_d")).collect()
    for t, r in zip(texts, got):
        assert r.l == r.raw_l, t
        assert (r.d == r.raw_d) or (r.d is not None and r.raw_d is not None
                                    and math.isnan(r.d) and math.isnan(r.raw_d)), t


def test_exact_quantiles_many_ranks_over_several_columns(spark):
    rng = random.Random(11)
    rows = [(rng.choice([0.0, 0.0, rng.uniform(0, 9)]), float(rng.randint(0, 3)),
             rng.gauss(0, 1) if i % 9 else None) for i in range(2000)]
    df = spark.createDataFrame(rows, "a double, b double, c double").repartition(3)
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]
    got = exact_quantiles(df, ["a", "b", "c"], probs, cap=40, buckets=4)
    for j, name in enumerate(["a", "b", "c"]):
        clean = np.array([r[j] for r in rows if r[j] is not None])
        for p in probs:
            assert math.isclose(got[(name, p)], float(np.quantile(clean, p)),
                                rel_tol=1e-12, abs_tol=1e-12), (name, p)


def test_current_snapshots_without_versions_is_the_same_rows(spark):
    rows = [(i % 5, float(i % 4), i % 3, float(i % 2), i % 2) for i in range(30)] * 2
    df = spark.createDataFrame(rows, FEED)
    with_versions = current_snapshots(df).drop("versions").collect()
    without = current_snapshots(df, versions_col=None).collect()
    assert sorted(map(tuple, without)) == sorted(map(tuple, with_versions))


def test_spread_gives_one_task_per_core_at_least(spark):
    from tabforge.workspace import spread

    small = spark.range(10).coalesce(1)
    want = max(spark.sparkContext.defaultParallelism,
               int(spark.conf.get("spark.sql.shuffle.partitions")))
    assert spread(small).rdd.getNumPartitions() == want
    keyed = spread(small.withColumn("k", F.col("id") % 3), "k")
    assert keyed.rdd.getNumPartitions() == want
    assert sorted(r.id for r in keyed.collect()) == list(range(10))


def test_pixels_are_packed_a_slice_at_a_time():
    import pyarrow as pa

    from tabforge.operators.features import packed_batches

    n = 1300
    batch = pa.RecordBatch.from_pydict({"k": list(range(n)), "a": [None if i % 7 == 0 else i for i in range(n)], "b": [2 * i for i in range(n)]})
    out = list(packed_batches([batch], ["k"], ["a", "b"], "x"))
    assert max(b.num_rows for b in out) <= 512
    assert [r for b in out for r in b.to_pylist()] == [{"k": i, "x": [None if i % 7 == 0 else i, 2 * i]} for i in range(n)]
