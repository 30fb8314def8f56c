"""Ranking quality, and column types found in CSV files."""

from __future__ import annotations

import os

from tabforge.operators.ranking import ranking_quality
from tabforge.sources.csv import bundle_report, read_csv_bundle


def test_ranking_quality_equals_comparing_all_pairs(spark):
    rows = [(float(i * 7 % 11), int(i * i % 5 < 2)) for i in range(60)]
    won = [(p > q) + (p == q) / 2 for p, a in rows for q, b in rows if a == 1 and b == 0]
    got = ranking_quality(spark.createDataFrame(rows, "s double, y int"), "s", "y").first()
    assert (got.n, got.positives) == (60, sum(y for _, y in rows))
    assert abs(got.auc - sum(won) / len(won)) < 1e-12


def test_csv_columns_get_the_type_of_their_values(spark, scratch_dir):
    # Made-up files: a line break and quotes inside text, a number with blanks, a column without values.
    files = {
        "train": 'id,x,name,flag,at,none\n1,1.5,"a ""b"",\nc",true,2024-01-02T03:04:05Z,\n2,,d,false,,\n',
        "test": 'id,x,name,flag,at,none\n3, 4,e,true,2024-01-02 03:04:05,\n',
        "template": "id,target\n3,0.5\n",
    }
    for name, text in files.items():
        with open(os.path.join(scratch_dir, name), "w", encoding="utf-8") as f:
            f.write(text)
    got = {(r.file, r.column_name): (r.data_type, r.rows, r.nulls, r.same_type)
           for r in bundle_report(read_csv_bundle(spark, scratch_dir)).collect()}
    assert got["train", "id"] == ("bigint", 2, 0, True)
    assert got["train", "x"] == ("double", 2, 1, False)
    assert got["test", "x"] == ("string", 1, 0, False)
    assert got["train", "name"] == ("string", 2, 0, True)
    assert got["train", "flag"] == ("boolean", 2, 0, True)
    assert got["train", "at"] == ("timestamp", 2, 1, True)
    assert got["train", "none"] == ("string", 2, 2, True)
    assert got["template", "target"] == ("double", 1, 0, None)
