"""Model weights as a table of ``(name, shape, chunk, values)`` rows.

A model is a set of named tensors.  Each tensor is stored row-major in
chunks of at most ``CHUNK`` floats so that no single row grows with the
model; loading reassembles the chunks in order.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import SparkSession
from pyspark.sql.types import (ArrayType, DoubleType, IntegerType, StringType,
                               StructField, StructType)

CHUNK = 1 << 16

WEIGHTS_SCHEMA = StructType([
    StructField("name", StringType(), False),
    StructField("shape", ArrayType(IntegerType(), False), False),
    StructField("chunk", IntegerType(), False),
    StructField("values", ArrayType(DoubleType(), False), False),
])


def weights_rows(weights: dict[str, np.ndarray]) -> list[tuple]:
    rows = []
    for name, arr in weights.items():
        a = np.asarray(arr, dtype=np.float64)
        flat = a.ravel()
        shape = [int(s) for s in a.shape]
        for c, start in enumerate(range(0, max(flat.size, 1), CHUNK)):
            rows.append((name, shape, c, flat[start:start + CHUNK].tolist()))
    return rows


def save_weights(spark: SparkSession, weights: dict[str, np.ndarray], path: str,
                 mode: str = "overwrite") -> str:
    """Write named weight tensors to a Parquet table at ``path``."""
    spark.createDataFrame(weights_rows(weights), WEIGHTS_SCHEMA).write.mode(mode).parquet(path)
    return path


def load_weights(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    """Read a weight table written by :func:`save_weights`.

    The table is model-sized (not data-sized), so it is gathered to the driver.
    """
    parts: dict[str, list] = {}
    shapes: dict[str, list[int]] = {}
    for row in spark.read.parquet(path).collect():
        parts.setdefault(row["name"], []).append((row["chunk"], row["values"]))
        shapes[row["name"]] = list(row["shape"])
    out = {}
    for name, chunks in parts.items():
        flat = np.concatenate([np.asarray(v, dtype=np.float64) for _, v in sorted(chunks)])
        out[name] = flat.reshape(shapes[name]) if shapes[name] else flat.reshape(())
    return out


def last_complete(spark: SparkSession, folder: str) -> str | None:
    """The last of the weight tables in ``folder``, by name, that was written to its end; null if there is none."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/*/_SUCCESS")
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return max((f.getPath().getParent().toString() for f in found or []), default=None)
