"""What the bank already knew about a customer when a churn snapshot was taken."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabforge.operators.running import with_earlier
from tabforge.plans.churn import KEY, LABEL, current_training_rows, train_table
from tabforge.sources.tables import read_table
from tabforge.workspace import written

CUSTOMER = "CustomerId"


def with_history(snapshots: DataFrame, feed: DataFrame) -> DataFrame:
    """History features of ``snapshots`` ``(source, id, CustomerId, snapshot_at)`` from the rows of ``feed``.

    A snapshot's history are the feed's rows of the same customer and other ids that were received
    before it was taken, of each id the latest.  Nothing received later bears on it.

    Feed rows and snapshots are put in one order of time per customer, where running totals
    give the history of every snapshot.  A new version of an id changes the number of exits by the
    difference to the version before.  What a snapshot's own id added is taken out again: the latest row of
    another id is either the latest of all, or the one just before some row of the own id.
    """
    versions = feed.groupBy(CUSTOMER, KEY, "received_at").agg(F.max(F.struct("Balance", LABEL)).alias("row"))
    own = Window.partitionBy(CUSTOMER, KEY).orderBy("received_at")
    exited = (F.col("row")[LABEL] == 1).cast("long")
    arrivals = versions.select(
        CUSTOMER, F.col("received_at").alias("time"), F.lit(1).alias("kind"), KEY, F.lit("").alias("source"),
        F.when(F.row_number().over(own) == 1, 1).otherwise(0).cast("long").alias("ids"),
        (exited - F.coalesce(F.lag(exited).over(own), F.lit(0))).alias("exits"), exited.alias("exited"),
        F.struct("received_at", KEY, F.col("row.Balance").alias("Balance")).alias("latest"))
    asked = snapshots.select(CUSTOMER, F.col("snapshot_at").alias("time"), F.lit(0).alias("kind"), KEY, "source")
    # Snapshots come before arrivals of the same moment: only earlier ones are known.
    known = written(with_earlier(asked.unionByName(arrivals, allowMissingColumns=True), [CUSTOMER],
                                 ["time", "kind", KEY, "source"], ["ids", "exits"], ["latest"]), "customer_history")

    asked = known.filter("kind = 0").select("source", KEY, CUSTOMER, "time", "earlier_ids", "earlier_exits", "earlier_latest")
    other = F.col("earlier_latest")
    arrived = known.filter("kind = 1").select(CUSTOMER, KEY, F.col("time").alias("arrived"), "exited",
                                              F.when(other[KEY] != F.col(KEY), other).alias("other"))
    mine = (asked.select("source", KEY, CUSTOMER, "time").join(arrived, [CUSTOMER, KEY]).filter("arrived < time")
            .groupBy("source", KEY).agg(F.max_by("exited", "arrived").alias("own_exits"), F.max("other").alias("other")))
    latest = F.when(other[KEY] != F.col(KEY), other).otherwise(F.col("other"))
    return asked.join(mine, ["source", KEY], "left").select(
        "source", KEY, (F.col("earlier_ids") - F.col("own_exits").isNotNull().cast("long")).alias("known_snapshots"),
        (F.col("earlier_exits") - F.coalesce("own_exits", F.lit(0))).alias("known_exits"),
        latest["received_at"].alias("last_received_at"), latest["Balance"].alias("last_balance"))


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """History features of every current training snapshot and every test snapshot."""
    columns = [KEY, CUSTOMER, "snapshot_at"]
    train = current_training_rows(spark, data_dir).select(F.lit("train").alias("source"), *columns)
    test = read_table(spark, data_dir, "churn_test").select(F.lit("test").alias("source"), *columns).dropDuplicates([KEY])
    return with_history(train.unionByName(test), train_table(spark, data_dir))


# --- reference SQL (DuckDB, tables registered as views under their names) -----------------

CUSTOMER_HISTORY_SQL = """
WITH snapshots AS (
  SELECT 'train' AS source, id, CustomerId, snapshot_at FROM churn_train
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC, Balance DESC, Exited DESC) = 1
  UNION ALL SELECT DISTINCT 'test', id, CustomerId, snapshot_at FROM churn_test),
known AS (
  SELECT s.source, s.id, f.id AS other, f.received_at, f.Balance, f.Exited
  FROM snapshots s JOIN churn_train f
    ON f.CustomerId = s.CustomerId AND f.id <> s.id AND f.received_at < s.snapshot_at
  QUALIFY row_number() OVER (PARTITION BY s.source, s.id, f.id ORDER BY f.received_at DESC) = 1)
SELECT s.source, s.id, count(k.other) AS known_snapshots, count(*) FILTER (k.Exited = 1) AS known_exits,
       max(k.received_at) AS last_received_at, arg_max(k.Balance, (k.received_at, k.other)) AS last_balance
FROM snapshots s LEFT JOIN known k USING (source, id) GROUP BY s.source, s.id"""
