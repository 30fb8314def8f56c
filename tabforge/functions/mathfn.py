"""Link functions on score columns, written to stay finite for extreme scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sigmoid(z: Column) -> Column:
    """Logistic function without overflow: both branches only exponentiate -|z|."""
    e = F.exp(-F.abs(z))
    return F.when(z >= 0, 1.0 / (1.0 + e)).otherwise(e / (1.0 + e))


def log_sigmoid(z: Column) -> Column:
    """log(sigmoid(z)) = -(max(-z, 0) + log1p(exp(-|z|)))."""
    return -(F.greatest(-z, F.lit(0.0)) + F.log1p(F.exp(-F.abs(z))))


def log_softmax(logits: Column) -> Column:
    """Log-probabilities of an array of class scores (max subtracted first)."""
    m = F.array_max(logits)
    total = F.aggregate(logits, F.lit(0.0), lambda acc, x: acc + F.exp(x - m))
    lse = m + F.log(total)
    return F.transform(logits, lambda x: x - lse)


def argmax(scores: Column) -> Column:
    """0-based index of the largest score; the first one wins on ties."""
    return (F.array_position(scores, F.array_max(scores)) - 1).cast("int")
