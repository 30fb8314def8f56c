"""Submission files: keyed predictions as one CSV file with a header, at a fixed place.

A new file is written beside the last one and then takes its place in one rename.  A reader
finds the old file or the new one, whole, also when a run stops midway.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.sources.csv import declared_schema, read_csv, write_csv
from tabforge.workspace import checkpoint_root, written

log = logging.getLogger(__name__)


def submission_path(spark: SparkSession, job: str) -> str:
    """Where the latest submission of ``job`` lies."""
    return f"{checkpoint_root(spark)}/tabforge/submissions/{job}.csv"


def replace_csv(df: DataFrame, target: str) -> None:
    """Write ``df`` as the single CSV file ``target``, replacing an earlier one at the last moment."""
    spark = df.sparkSession
    hadoop = spark._jvm.org.apache.hadoop.fs
    beside = f"{target}.{uuid.uuid4().hex}"
    write_csv(df.repartition(1), beside, mode="errorifexists")
    folder = hadoop.Path(beside)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    part = files.globStatus(hadoop.Path(f"{beside}/part-*"))[0].getPath()
    rename = getattr(hadoop, "Options$Rename")
    how = spark.sparkContext._gateway.new_array(rename, 1)
    how[0] = rename.OVERWRITE
    hadoop.FileContext.getFileContext(part.toUri(), spark._jsc.hadoopConfiguration()).rename(part, hadoop.Path(target), how)
    files.delete(folder, True)


def write_submission(spark: SparkSession, df: DataFrame, job: str, path: str | None = None) -> DataFrame:
    """Write ``df`` as the submission of ``job``, at its fixed place or at ``path``, and return the rows read back."""
    target = path or submission_path(spark, job)
    replace_csv(df, target)
    log.info("%s submission written to %s", job, target)
    return read_csv(spark, target, declared_schema(df))


def submission_faults(submission: DataFrame, template: DataFrame, key: str) -> DataFrame:
    """``(id, fault)`` for every id that is ``missing`` from the submission, ``extra`` or ``repeated`` in it."""
    held = submission.groupBy(F.col(key).alias("id")).agg(F.count(F.lit(1)).alias("rows"))
    wanted = template.select(F.col("id").alias("wanted")).distinct()
    fault = (F.when(F.col("rows").isNull(), "missing").when(F.col("wanted").isNull(), "extra").when(F.col("rows") > 1, "repeated"))
    both = held.join(wanted, F.col("id") == F.col("wanted"), "full_outer")
    return both.select(F.coalesce("id", "wanted").alias("id"), fault.alias("fault")).filter("fault is not null")


def publish_submission(submission: DataFrame, template: DataFrame, target: str) -> bool:
    """Let ``submission`` replace the file ``target`` if it has every id of ``template`` once and no other.

    Its first column is the key.  A refused submission changes nothing; its faulty ids are
    written to a table that the log names.
    """
    checked = written(submission, "submission")
    faults = written(submission_faults(checked, template, checked.columns[0]), "submission-faults")
    counts = {r["fault"]: r["count"] for r in faults.groupBy("fault").count().collect()}
    if counts:
        log.warning("submission for %s refused: %s, listed in %s", target, counts, faults.inputFiles()[:1])
        return False
    replace_csv(checked, target)
    return True
