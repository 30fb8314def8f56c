"""Shared working folder for checkpoints and job outputs.

Jobs that write files (submissions, quarantines, weight tables, streaming
checkpoints) put them under the folder the cluster names in
``spark.checkpoint.dir``.  That folder must be visible to every executor,
so it is read from the session and never invented here.
"""

from __future__ import annotations

import pickle
import uuid
from typing import Any
from weakref import WeakKeyDictionary

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession


_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder configured on the session.

    On a cluster the setting is required.  A local-mode session (one
    machine) without it gets a fresh folder of its own, set on the session.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
        import tempfile

        root = tempfile.mkdtemp(prefix="tabforge-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` inside the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/tabforge/{job}/{uuid.uuid4().hex}"


def ship_package(spark: SparkSession) -> None:
    """Let tasks run this package's functions on executors that lack the package.

    Task functions are then serialised by value, so nothing is installed or
    copied to the executors, whatever store ``spark.checkpoint.dir`` names.
    """
    import tabforge

    cloudpickle.register_pickle_by_value(tabforge)


def send(spark: SparkSession, value: Any):
    """Broadcast ``value`` to tasks, which get it back with :func:`received`.

    Objects of this package travel by value, like the task functions, so that executors
    need not have the package.
    """
    ship_package(spark)
    return spark.sparkContext.broadcast(cloudpickle.dumps(value))


def received(sent) -> Any:
    """The value behind a broadcast made by :func:`send`."""
    return pickle.loads(sent.value)


def written(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and return it reread.

    This cuts the lineage: later steps, and tasks repeated after an executor
    is lost, read the files instead of computing ``df`` again.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Remove tables that :func:`written` made in this process, once nothing will read them again."""
    for table in tables:
        path = table.sparkSession._jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
        path.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(path, True)


def spread(df, *keys):
    """Repartition ``df`` for a CPU-heavy stage: at least one task per core.

    Adaptive execution merges small shuffle outputs into a few partitions,
    which is right for cheap operators but leaves most cores idle under
    model fitting, distance computations or network training.  An explicit
    partition count (the larger of the cluster's cores and the configured
    shuffle partitions, which grows with the data on a large cluster) is
    kept as asked.  ``keys`` hash-partition instead of round-robin.
    """
    spark = df.sparkSession
    n = max(spark.sparkContext.defaultParallelism,
            int(spark.conf.get("spark.sql.shuffle.partitions")))
    return df.repartition(n, *keys) if keys else df.repartition(n)


def spread_by_range(df, *keys: str):
    """Range-partition ``df`` on ``keys`` into as many parts as :func:`spread` makes."""
    spark = df.sparkSession
    n = max(spark.sparkContext.defaultParallelism,
            int(spark.conf.get("spark.sql.shuffle.partitions")))
    return df.repartitionByRange(n, *keys)


def balanced(df, rows_per_partition: int = 200_000):
    """Repartition ``df`` so partitions hold about ``rows_per_partition`` rows.

    Iterative jobs pay a fixed cost per task on every pass; sizing the
    partitions by the data keeps small tables in few tasks and spreads
    large ones over the cluster.
    """
    n = df.count()
    parts = max(1, -(-n // rows_per_partition))
    return df.repartition(parts)
