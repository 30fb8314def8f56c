"""Evaluation aggregates: accuracy and the three training losses.

Each function returns an aggregate ``Column`` for use in ``df.agg(...)``,
so several metrics over the same rows share one scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def accuracy(label: Column, prediction: Column) -> Column:
    """Fraction of rows whose prediction equals the label (null on no rows)."""
    return F.avg((prediction == label).cast("double"))


def nll(log_probs: Column, label: Column) -> Column:
    """Mean negative log-probability of the true class (0-based int label)."""
    return -F.avg(F.get(log_probs, label.cast("int")))


def mse(prediction: Column, label: Column) -> Column:
    """Mean squared error."""
    d = prediction - label
    return F.avg(d * d)


def bce_with_logits_term(z: Column, y: Column) -> Column:
    """Per-row binary cross-entropy of raw score ``z`` against 0/1 label ``y``."""
    return F.greatest(z, F.lit(0.0)) - z * y + F.log1p(F.exp(-F.abs(z)))


def bce_with_logits(z: Column, y: Column) -> Column:
    """Mean binary cross-entropy of raw scores, stable for any |z|."""
    return F.avg(bce_with_logits_term(z, y))
