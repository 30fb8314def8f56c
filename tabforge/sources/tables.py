"""Table loading: one Parquet dataset per table name inside a data folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


@dataclass
class Bundle:
    """Training, test and example-submission tables of one prediction task."""

    train: DataFrame
    test: DataFrame
    template: DataFrame
    key: str
    label: str


# Task name in the example-submission table, its key column and its label.
TASKS = {
    "passengers": ("passenger", "PassengerId", "Survived"),
    "smoker": ("smoker", "id", "smoking"),
    "churn": ("churn", "id", "Exited"),
    "digits": ("digit", "ImageId", "label"),
}


def task_template(spark: SparkSession, data_dir: str, task: str) -> DataFrame:
    """Example-submission rows of one task as ``(id, target)``."""
    return (
        read_table(spark, data_dir, "submission_templates")
        .filter(F.col("competition") == task)
        .select("id", "target")
    )


def load_bundle(spark: SparkSession, data_dir: str, task: str) -> Bundle:
    """Load the three tables of ``task`` (one of ``TASKS``)."""
    prefix, key, label = TASKS[task]
    return Bundle(
        train=read_table(spark, data_dir, f"{prefix}_train"),
        test=read_table(spark, data_dir, f"{prefix}_test"),
        template=task_template(spark, data_dir, task),
        key=key,
        label=label,
    )
