"""Handwritten-digit task: pixel packing, validation, the convolutional model and scoring."""

from __future__ import annotations

import logging

import numpy as np

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tabforge.functions.mathfn import argmax, log_softmax
from tabforge.functions.metrics import nll
from tabforge.operators.columns import require_columns
from tabforge.operators.features import (image_rows, pack_columns_arrow, pixel_columns,
                                         pixels_valid, scale_pixels)
from tabforge.sources.csv import read_csv
from tabforge.sources.ids import assign_file_order_ids, number_text_rows
from tabforge.sources.tables import read_table
from tabforge.sources.weights import last_complete
from tabforge.workspace import run_folder, written

log = logging.getLogger(__name__)

PIXELS = pixel_columns(784)
SIDE = 28


def packed(df: DataFrame, keep: list[str]) -> DataFrame:
    """Keep ``keep`` columns and the 784 pixel columns as one ``pixels`` array."""
    require_columns(df, PIXELS)
    return pack_columns_arrow(df, keep, PIXELS, "pixels")


def pixel_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test images as arrays of intensities / 255, with a validity flag."""
    df = packed(read_table(spark, data_dir, "digit_test"), ["ImageId"])
    return df.select("ImageId", scale_pixels(F.col("pixels")).alias("pixels"),
                     pixels_valid(F.col("pixels")).alias("valid"))


def image_reshape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each test image as 28 rows of 28 values (``r`` 0..27)."""
    df = packed(read_table(spark, data_dir, "digit_test"), ["ImageId"])
    return df.select("ImageId", F.posexplode(image_rows(F.col("pixels"), SIDE, SIDE))
                     .alias("r", "values")).select("ImageId", F.col("r").cast("int"), "values")


def image_ids(spark: SparkSession, data_dir: str, start: int = 1) -> DataFrame:
    """Training images with consecutive ids in file order, starting at ``start``."""
    df = assign_file_order_ids(read_table(spark, data_dir, "digit_train"), "image_id", start)
    return packed(df, ["image_id", "label"])


def stand_in_logits(pixels: Column) -> Column:
    """Ten class scores: the sum of pixels 78c .. 78c+77 divided by 10 (nulls as 0)."""
    return F.array(*[
        F.aggregate(F.slice(pixels, 78 * c + 1, 78), F.lit(0.0),
                    lambda acc, x: acc + F.coalesce(x.cast("double"), F.lit(0.0))) / 10.0
        for c in range(10)
    ])


def log_softmax_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    df = packed(read_table(spark, data_dir, "digit_test"), ["ImageId"])
    return df.select("ImageId", log_softmax(stand_in_logits(F.col("pixels"))).alias("logp"))


def argmax_class(spark: SparkSession, data_dir: str) -> DataFrame:
    df = packed(read_table(spark, data_dir, "digit_test"), ["ImageId"])
    return df.select("ImageId", argmax(stand_in_logits(F.col("pixels"))).alias("predicted"))


def nll_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean negative log-probability of the true digit under the stand-in scores."""
    df = packed(read_table(spark, data_dir, "digit_train"), ["label"])
    df = df.filter(F.col("label").between(0, 9))
    logp = log_softmax(stand_in_logits(F.col("pixels")))
    return df.agg(F.count(F.lit(1)).alias("n"), nll(logp, F.col("label")).alias("loss"))


# --- validation ------------------------------------------------------------------------

def image_reason(label: Column, pixels: Column) -> Column:
    """First failing rule of a training image, or null when it is usable."""
    return (
        F.when(label.isNull() | (label < 0) | (label > 9), F.lit("bad_label"))
        .when(F.exists(pixels, lambda x: x.isNull()), F.lit("null_pixel"))
        .when(F.exists(pixels, lambda x: (x < 0) | (x > 255)), F.lit("pixel_range"))
    )


def classify_images(df: DataFrame) -> DataFrame:
    """Training images with ``reason``: a rule, ``duplicate`` or ``ok``.

    An exact copy of an image is a duplicate of the copy that stands first
    in the file.  The first position of each distinct image is found with
    a map-side-combined ``min``, then joined back, so a heavily repeated
    image never gathers in one task.
    """
    positioned = df.select("*", F.col("_metadata.file_path").alias("_file"),
                           F.col("_metadata.row_index").alias("_row"))
    imgs = packed(positioned, ["label", "_file", "_row"]).withColumn(
        "reason", image_reason(F.col("label"), F.col("pixels")))
    first = (imgs.filter(F.col("reason").isNull())
             .groupBy("label", "pixels")
             .agg(F.min(F.struct("_file", "_row")).alias("_first")))
    marked = imgs.join(first, ["label", "pixels"], "left")
    return marked.select(
        "_file", "_row", "label", "pixels",
        F.coalesce(
            F.col("reason"),
            F.when(F.struct("_file", "_row") != F.col("_first"), F.lit("duplicate")),
            F.lit("ok"),
        ).alias("reason"),
    )


def numbered_images(spark: SparkSession, path: str) -> DataFrame:
    """Test images from CSV files without a key, numbered from 1 in file order: ``ImageId`` and ``pixels``."""
    schema = StructType([StructField(c, LongType()) for c in PIXELS])
    return packed(number_text_rows(read_csv(spark, path, schema), "ImageId"), ["ImageId"])


def image_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per reason; quarantined images are written with their reason."""
    classified = classify_images(read_table(spark, data_dir, "digit_train")).cache()
    quarantine = run_folder(spark, "digit_quarantine")
    classified.filter(F.col("reason") != "ok").write.mode("errorifexists").parquet(quarantine)
    log.info("quarantined digit images written to %s", quarantine)
    return classified.groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))


# --- the convolutional classifier ------------------------------------------------------

BATCH = 64
BATCHES_PER_PART = 8
EPOCHS = 3
SEED = 2024


def usable_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid training images, exact copies once; the others are written to a table with their reason."""
    classified = written(classify_images(read_table(spark, data_dir, "digit_train")), "digit_images")
    bad = written(classified.filter("reason <> 'ok'"), "digit_quarantine")
    log.info("%d digit images quarantined in %s", bad.count(), bad.inputFiles()[:1])
    return classified.filter("reason = 'ok'").drop("reason")


def training_rows(usable: DataFrame, size: int = BATCH) -> DataFrame:
    """Images in file order, cut into full batches of ``size``; the incomplete last batch is dropped."""
    from tabforge.sources.ids import ordinals_by_key

    ordered = ordinals_by_key(usable.withColumn("_pos", F.struct("_file", "_row")), "_pos")
    full = ordered.count() // size
    return ordered.select(
        scale_pixels(F.col("pixels")).alias("x"), F.col("label").cast("int").alias("y"),
        F.lit(0).alias("role"), F.floor(F.col("_ordinal") / size).cast("long").alias("batch"),
    ).filter(F.col("batch") < full)


def template_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test images with their template label, for the per-epoch accuracy.

    Their ``batch`` is negative and only spreads them over the tasks.
    """
    from tabforge.sources.tables import task_template

    test = packed(read_table(spark, data_dir, "digit_test"), ["ImageId"])
    labels = task_template(spark, data_dir, "digits").select(
        F.col("id").alias("ImageId"), F.col("target").cast("int").alias("y"))
    nan_pixels = F.transform(scale_pixels(F.col("pixels")),
                             lambda v: F.coalesce(v, F.lit(float("nan")).cast("float")))
    return test.join(labels, "ImageId").select(
        nan_pixels.alias("x"), "y", F.lit(1).alias("role"), (-1 - F.pmod(F.xxhash64("ImageId"), F.lit(4096))).alias("batch"))


def _train_frame(train: DataFrame, evaluated: DataFrame | None = None) -> DataFrame:
    """Rows dealt by batch; how many batches a partition trains on never depends on the cluster."""
    batches = (train.agg(F.max("batch")).first()[0] or 0) + 1
    rows = train if evaluated is None else train.unionByName(evaluated)
    return rows.repartition(max(1, batches // BATCHES_PER_PART), "batch").cache()


def _history_frame(spark: SparkSession, history: list[dict]) -> DataFrame:
    rows = [(h["epoch"], None if h["train_loss"] is None else float(h["train_loss"]),
             None if h.get("test_accuracy") is None else float(h["test_accuracy"]))
            for h in history]
    return spark.createDataFrame(rows, "epoch int, train_loss double, test_accuracy double")


def _saver(spark: SparkSession, folder: str):
    from tabforge.sources.weights import save_weights

    def save(state):
        tensors = dict(state.params())
        tensors["epoch"] = np.array([state.epoch])
        save_weights(spark, tensors, f"{folder}/epoch_{state.epoch:05d}", mode="errorifexists")
    return save


def load_state(spark: SparkSession, path: str, net) -> "object":
    """Weights saved after an epoch, with a fresh optimizer state."""
    from tabforge.plans.nn import flatten
    from tabforge.plans.training import fresh_optimizer
    from tabforge.sources.weights import load_weights

    t = load_weights(spark, path)
    epoch = int(t.pop("epoch").ravel()[0])
    vec = flatten({k: v.astype(np.float32) for k, v in t.items()}, net.names)
    return fresh_optimizer(net, vec, epoch)


def train_cnn(spark: SparkSession, data_dir: str, epochs: int = EPOCHS, seed: int = SEED,
              save_to: str | None = None, start=None, net=None, usable: DataFrame | None = None):
    """Train the digit network; returns the final state and per-epoch records.

    It learns from all valid training images and is evaluated on the template, or
    learns from the ``usable`` images alone.
    """
    from tabforge.plans.nn import ConvNet, flatten
    from tabforge.plans.training import epoch_training, fresh_optimizer

    net = net or ConvNet()
    rows = (_train_frame(training_rows(usable)) if usable is not None else
            _train_frame(training_rows(usable_images(spark, data_dir)), template_rows(spark, data_dir)))
    state = start or fresh_optimizer(net, flatten(net.init(seed), net.names), 0)
    saver = _saver(spark, save_to) if save_to else None
    state, history = epoch_training(rows, state, epochs, seed, on_epoch=saver)
    rows.unpersist()
    return state, history


def cnn_training(spark: SparkSession, data_dir: str, epochs: int = EPOCHS) -> DataFrame:
    """Loss and template accuracy per epoch; weights saved after every epoch."""
    folder = run_folder(spark, "digit_cnn")
    _, history = train_cnn(spark, data_dir, epochs, save_to=folder)
    log.info("digit weights saved under %s", folder)
    return _history_frame(spark, history)


def continue_training(spark: SparkSession, data_dir: str, folder: str, epochs: int) -> DataFrame:
    """Train ``epochs`` further epochs from the last weights that any earlier run saved completely in ``folder``.

    Starts from fresh weights if there are none.  The optimizer state starts afresh and epoch
    numbers go on, so a run that was stopped midway neither repeats nor skips a finished epoch.
    """
    from tabforge.plans.nn import ConvNet

    saved = last_complete(spark, folder)
    start = load_state(spark, saved, ConvNet()) if saved else None
    _, history = train_cnn(spark, data_dir, epochs, save_to=folder, start=start)
    return _history_frame(spark, history)


def cnn_resume(spark: SparkSession, data_dir: str, first: int = 1, more: int = 2) -> DataFrame:
    """Train ``first`` epochs and stop, then continue for ``more`` epochs from what was saved."""
    folder = run_folder(spark, "digit_cnn_resume")
    continue_training(spark, data_dir, folder, first)
    return continue_training(spark, data_dir, folder, more)


def confusion_matrix(spark: SparkSession, data_dir: str, epochs: int = EPOCHS) -> DataFrame:
    """How often the network takes each digit for each other one, on labelled images it did not learn from.

    Images whose pixel values add up to a multiple of 5 are held out, so copies of an image, whatever
    their labels, are all on one side.  Every pair of digits has its row.
    """
    from tabforge.plans.nn import ConvNet
    from tabforge.plans.training import predict_images

    total = F.aggregate("pixels", F.lit(0).cast("long"), lambda t, x: t + x)
    images = usable_images(spark, data_dir).withColumn("held_out", total % 5 == 0)
    state, _ = train_cnn(spark, data_dir, epochs, usable=images.filter("not held_out"))
    held = images.filter("held_out").select(F.struct("_file", "_row", "label").alias("image"), scale_pixels(F.col("pixels")).alias("x"),
                                            F.lit(True).alias("valid"))
    counts = (predict_images(held, ConvNet(), state.vec, "image")
              .groupBy(F.col("image.label").cast("int").alias("label"), F.col("label").alias("predicted")).agg(F.count(F.lit(1)).alias("images")))
    pairs = spark.range(100).select(F.floor(F.col("id") / 10).cast("int").alias("label"), (F.col("id") % 10).cast("int").alias("predicted"))
    both = pairs.join(written(counts, "digit_confusion"), ["label", "predicted"], "left").fillna(0, ["images"])
    return both.withColumn("label_images", F.sum("images").over(Window.partitionBy("label")))


def digit_submission(spark: SparkSession, data_dir: str, weights: str | None = None,
                     epochs: int = EPOCHS) -> DataFrame:
    """Predicted digit per test image (null for unscorable images), written as a submission."""
    from tabforge.plans.nn import ConvNet
    from tabforge.plans.submission import write_submission
    from tabforge.plans.training import predict_images

    net = ConvNet()
    state = load_state(spark, weights, net) if weights else train_cnn(spark, data_dir, epochs)[0]
    test = packed(read_table(spark, data_dir, "digit_test"), ["ImageId"]).dropDuplicates(["ImageId"])
    frame = test.select("ImageId", scale_pixels(F.col("pixels")).alias("x"),
                        pixels_valid(F.col("pixels")).alias("valid"))
    frame = frame.select("ImageId", F.transform("x", lambda v: F.coalesce(
        v, F.lit(float("nan")).cast("float"))).alias("x"), "valid")
    scored = predict_images(frame, net, state.vec, "ImageId").select(
        "ImageId", F.col("label").cast("bigint").alias("Label")).cache()
    bad = scored.filter(F.col("Label").isNull())
    report = run_folder(spark, "digit_unscorable")
    bad.select("ImageId").write.mode("errorifexists").parquet(report)
    log.info("unscorable test images listed under %s", report)
    return write_submission(spark, scored, "digit_submission")


# --- reference SQL (DuckDB, tables registered as views under their names) -----------------

def _pixel_list(scale: bool = False) -> str:
    if scale:
        return "[" + ", ".join(f"CAST(pixel{i} / 255.0 AS FLOAT)" for i in range(784)) + "]"
    return "[" + ", ".join(f"pixel{i}" for i in range(784)) + "]"


_ALL_PRESENT = " AND ".join(f"pixel{i} IS NOT NULL" for i in range(784))
_ALL_IN_RANGE = " AND ".join(f"pixel{i} BETWEEN 0 AND 255" for i in range(784))
_ANY_NULL = " OR ".join(f"pixel{i} IS NULL" for i in range(784))
_ANY_OUT = " OR ".join(f"pixel{i} NOT BETWEEN 0 AND 255" for i in range(784))

PIXEL_SCALING_SQL = f"""
SELECT ImageId, {_pixel_list(True)} AS pixels,
       coalesce(({_ALL_PRESENT}) AND ({_ALL_IN_RANGE}), false) AS valid
FROM digit_test
"""

IMAGE_RESHAPE_SQL = f"""
WITH p AS (SELECT ImageId, {_pixel_list()} AS px FROM digit_test)
SELECT ImageId, CAST(r.range AS INTEGER) AS r, px[r.range * 28 + 1 : r.range * 28 + 28] AS "values"
FROM p, range(28) r
"""

_LOGITS = "[" + ", ".join(
    "(" + " + ".join(f"coalesce(pixel{78 * c + j}, 0)" for j in range(78)) + ") / 10.0"
    for c in range(10)) + "]"

_LOGP = """
list_transform(z, lambda v: v - (list_max(z) + ln(list_sum(list_transform(z, lambda u: exp(u - list_max(z)))))))
"""

LOG_SOFTMAX_ROWS_SQL = f"""
WITH l AS (SELECT ImageId, {_LOGITS} AS z FROM digit_test)
SELECT ImageId, {_LOGP} AS logp FROM l
"""

ARGMAX_CLASS_SQL = f"""
WITH l AS (SELECT ImageId, {_LOGITS} AS z FROM digit_test)
SELECT ImageId, CAST(list_position(z, list_max(z)) - 1 AS INTEGER) AS predicted FROM l
"""

NLL_LOSS_SQL = f"""
WITH l AS (SELECT label, {_LOGITS} AS z FROM digit_train WHERE label BETWEEN 0 AND 9),
p AS (SELECT label, {_LOGP} AS logp FROM l)
SELECT count(*)::BIGINT AS n, -avg(logp[label + 1]) AS loss FROM p
"""

IMAGE_VALIDATION_SQL = f"""
WITH c AS (
  SELECT label, {_pixel_list()} AS px,
         CASE WHEN label IS NULL OR label < 0 OR label > 9 THEN 'bad_label'
              WHEN {_ANY_NULL} THEN 'null_pixel'
              WHEN {_ANY_OUT} THEN 'pixel_range' END AS rule
  FROM digit_train),
g AS (SELECT label, px, count(*) AS n FROM c WHERE rule IS NULL GROUP BY ALL)
SELECT reason, sum(n)::BIGINT AS rows FROM (
  SELECT rule AS reason, count(*) AS n FROM c WHERE rule IS NOT NULL GROUP BY 1
  UNION ALL SELECT 'ok', count(*) FROM g
  UNION ALL SELECT 'duplicate', sum(n - 1) FROM g)
WHERE n > 0 GROUP BY reason
"""
