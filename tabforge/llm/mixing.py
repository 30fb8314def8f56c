"""Mixing a corpus to target weights with soft domain membership.

A naive Bayes classifier, trained on a labelled table, gives every document a
probability for each domain.  A document's tokens then count towards each
domain by that probability.  Every document gets a rate, the number of copies to
use on average, so that the expected tokens of the domains come as close as
possible, in weighted least squares, to the target shares.  Projected gradient
descent finds the rates: each step moves all of them downhill, lifts those that
fell below their minimum, and carries on a little further with growing momentum.

Probabilities are rounded to hundredths, so a step of the search is one pass over
a small table of token sums that Spark grouped by them.
"""

from __future__ import annotations

import json
import math
import warnings
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.sources.tables import read_table
from tabforge.workspace import discard, written

SLOTS = 1 << 14
TEMPER = 0.5  # likelihoods are divided by the number of words to this power

# Expected share of the tokens by domain: clean text by language, and text of poor quality.
TARGETS = {"en": 0.50, "de": 0.16, "fr": 0.16, "es": 0.12, "poor": 0.06}
THINNED = {"poor": 0.2}  # smallest rate of documents that may be used less than once


@dataclass
class Rates:
    """Fitted steps towards the target shares, one number per domain in each list.

    ``present`` is what part of its target each domain held at first and ``least`` the smallest rate of
    its documents.  Each of ``steps`` has the relative distances from the targets that were descended, and how
    far the rates then went on in the direction they had moved.
    """

    present: list[float]
    least: list[float]
    steps: list[tuple[list[float], float]]


def _slots(text: Column) -> Column:
    """Hashed words and runs of punctuation of a text."""
    apart = F.regexp_replace(F.lower(text), r"([^\p{L}\p{N}\s]+)", " $1 ")
    words = F.filter(F.split(apart, r"\s+"), lambda w: w != "")
    return F.transform(words, lambda w: F.pmod(F.xxhash64(w), F.lit(SLOTS)).cast("int"))


def train_domains(labelled: DataFrame, domains: list[str]) -> tuple[list[list[float]], list[float]]:
    """Log-likelihoods by domain and slot, and log-priors, from ``(text, domain)`` rows."""
    rows = written(labelled.select("domain", F.array_distinct(_slots(F.col("text"))).alias("slots")), "domains")
    sizes = {r["domain"]: r["n"] for r in rows.groupBy("domain").agg(F.count(F.lit(1)).alias("n")).collect()}
    counts = rows.select("domain", F.explode("slots").alias("slot")).groupBy("domain", "slot").count()
    tables = {d: [0.0] * SLOTS for d in domains}
    for domain, slot, n in counts.collect():  # at most one row for each domain and slot
        tables[domain][slot] = n
    total = sum(sizes.values())

    logs = [[math.log((n + 0.1) / (sizes.get(d, 0) + 0.2)) for n in tables[d]] for d in domains]
    return logs, [math.log((sizes.get(d, 0) + 0.5) / (total + 0.5 * len(domains))) for d in domains]


def with_posteriors(docs: DataFrame, tables: list[list[float]], priors: list[float]) -> DataFrame:
    """Add ``tokens``, the number of words of ``text``, and ``p``, its domain probabilities in hundredths.

    A text without words has the priors as its probabilities.
    """
    slotted = docs.withColumn("slots", _slots(F.coalesce("text", F.lit(""))))
    tokens = F.size("slots")
    scores = []
    for table, prior in zip(tables, priors):
        weights = F.split(F.lit(",".join(f"{w:.4g}" for w in table)), ",").cast("array<float>")
        total = F.aggregate("slots", F.lit(0.0), lambda t, s: t + F.get(weights, s))  # built at once, with these weights
        scores.append(prior + total / F.pow(F.greatest(tokens, F.lit(1)), F.lit(TEMPER)))
    scored = slotted.select(*docs.columns, tokens.cast("long").alias("tokens"), F.array(*scores).alias("z")).drop("text")
    odds = scored.withColumn("e", F.transform("z", lambda z: F.exp(z - F.array_max("z"))))
    total = F.aggregate("e", F.lit(0.0), lambda t, x: t + x)
    return odds.withColumn("p", F.transform("e", lambda x: F.round(x / total, 2))).drop("z", "e")


def _inner(p: Column, weights: list[float]) -> Column:
    """Sum of the probabilities, each times its domain's weight."""
    return F.aggregate(F.zip_with(p, F.array(*map(F.lit, weights)), lambda a, b: a * b), F.lit(0.0), lambda t, x: t + x)


def rate(p: Column, fitted: Rates) -> Column:
    """The rate of a document with domain probabilities ``p``, after all steps of the descent."""
    floor = F.round(_inner(p, fitted.least) / F.greatest(_inner(p, [1.0] * len(fitted.least)), F.lit(0.01)), 6)
    if not fitted.steps:
        return F.greatest(F.lit(1.0), floor)
    pace = F.greatest(_inner(p, fitted.present), F.lit(1e-12))
    steps = json.dumps([{"slope": slope, "push": push} for slope, push in fitted.steps])  # one literal, however many steps
    slopes = F.from_json(F.lit(steps), "array<struct<slope: array<double>, push: double>>")

    def step(at: Column, taken: Column) -> Column:
        downhill = F.aggregate(F.zip_with(p, taken["slope"], lambda a, b: a * b), F.lit(0.0), lambda t, x: t + x)
        low = F.greatest(floor, at["ahead"] - downhill / pace)
        return F.struct(low.alias("low"), F.greatest(floor, low + taken["push"] * (low - at["low"])).alias("ahead"))

    return F.aggregate(slopes, F.struct(F.lit(1.0).alias("low"), F.lit(1.0).alias("ahead")), step)["ahead"]


def fit_rates(members: DataFrame, shares: list[float], least: float | list[float] = 0.0, most_steps: int = 300,
              close: float = 1e-3) -> Rates:
    """Rates at which the expected tokens of the domains reach ``shares``, from ``(p, tokens)`` rows.

    ``least`` is the smallest rate of a document of each domain, or of all.  The total is
    the smallest at which no domain needs fewer tokens than it has, leaving out those whose
    ``least`` is lower than that of others.  A document's step is divided by how much of
    their targets its domains hold already, so rare domains grow as fast as common ones.
    The momentum (Nesterov's) starts again whenever the distance from the targets grows.

    The descent ends when every domain is within ``close`` / 10 of its target, relative to it, or when
    a step changes them by less than that; it warns if a domain then stays further than ``close`` of the total
    away, and raises if neither happens in ``most_steps`` steps.  Without tokens all rates are 1.
    """
    n = len(shares)
    groups = written(members.groupBy("p").agg(F.sum("tokens").cast("double").alias("tokens")).filter("tokens > 0"), "rates")
    least = np.broadcast_to(np.array(least, np.float64), n)

    def totals(fitted: Rates) -> np.ndarray:
        used = groups.withColumn("used", rate(F.col("p"), fitted) * F.col("tokens"))
        return np.array([x or 0.0 for x in used.agg(*(F.sum(F.col("used") * F.get("p", i)) for i in range(n))).first()])

    now = totals(Rates([1.0] * n, [0.0] * n, []))
    whole = max(t / s for t, s, low in zip(now, shares, least) if low == least.max())
    if not whole:
        discard(groups)
        return Rates([1.0] * n, least.tolist(), [])
    wanted = np.array(shares) * whole
    fitted = Rates((now / wanted).tolist(), least.tolist(), [])
    last, pace, distance = None, 1.0, math.inf
    for _ in range(most_steps):
        off = (now - wanted) / wanted
        if np.abs(off).max() <= close / 10 or last is not None and np.abs(off - last).max() <= close / 10:
            if np.abs(now - wanted).max() > close * whole:
                warnings.warn(f"target shares cannot be met: a domain stays {np.abs(now - wanted).max() / whole:.1%} of all tokens away", stacklevel=2)
            discard(groups)
            return fitted
        if (off ** 2 * wanted).sum() > distance:
            pace = 1.0
        distance, faster = (off ** 2 * wanted).sum(), (1 + math.sqrt(1 + 4 * pace * pace)) / 2
        fitted.steps.append((off.round(9).tolist(), (pace - 1) / faster))
        last, pace, now = off, faster, totals(fitted)
    raise RuntimeError(f"no rates found in {most_steps} steps")


def mix(docs: DataFrame, labelled: DataFrame, targets: dict[str, float] = TARGETS, id_col: str = "doc_id",
        text_col: str = "text", least: float = 1.0, thinned: dict[str, float] = THINNED, max_training_rows: int = 20_000,
        carry: list[str] | None = None) -> DataFrame:
    """Give every document the rate at which to use it, for ``targets`` to hold in tokens.

    ``labelled`` has the ``(id, domain)`` of some documents; domains that are not
    among ``targets`` are ignored, and of the others at most ``max_training_rows``,
    chosen by a hash of the id, train the classifier.  Returns one row per input
    row with the columns named in ``carry`` (all, if null) and ``mix_tokens``,
    ``mix_domains`` (domain probabilities, in order of ``targets``), ``mix_rate``
    and ``mix_copies``: the rate rounded up or down by a hash of the id, so that
    the copies match the rates on average.

    With ``least`` at 1 documents are repeated but not lost, except for domains in
    ``thinned``, which names lower rates for them; with 0 all common domains may be thinned out.  Null and empty texts have no
    tokens and get the rate of their probabilities, which are the priors.  Rows
    that repeat an id are documents of their own.  Columns of any name but the
    four added ones may be there; an empty table stays empty.
    """
    shares = [share / sum(targets.values()) for share in targets.values()]
    if min(shares) <= 0:
        raise ValueError("target weights must be positive")
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    chosen = (labelled.filter(F.col("domain").isin(list(targets))).groupBy("id").agg(F.min("domain").alias("domain"))
              .orderBy(F.xxhash64("id"), "id").limit(max_training_rows))
    sample = docs.select(F.col(id_col).alias("id"), text.alias("text")).join(F.broadcast(chosen), "id")
    tables, priors = train_domains(sample, list(targets))
    kept = F.struct(*(carry or docs.columns)).alias("row")
    scored = written(with_posteriors(docs.select(kept, F.col(id_col).alias("id"), text.alias("text")), tables, priors), "mixing")
    fitted = fit_rates(scored, shares, [min(least, thinned.get(d, least)) for d in targets])
    chance = F.pmod(F.xxhash64("id", F.lit("copies")), F.lit(1_000_000)) / 1_000_000
    return scored.select("row.*", F.col("tokens").alias("mix_tokens"), F.col("p").alias("mix_domains"),
                         rate(F.col("p"), fitted).alias("mix_rate"), F.floor(rate(F.col("p"), fitted) + chance).alias("mix_copies"))


def labelled_domains(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(id, domain)`` of labelled documents: the language, or ``poor`` for low quality."""
    rows = labels.filter("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    return docs.select("doc_id", "lang").join(rows, "doc_id").select(
        F.col("doc_id").alias("id"), F.when(F.col("quality") == 0, "poor").otherwise(F.col("lang")).alias("domain"))


def document_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rates for all ``documents`` at which languages and poor text reach their target shares."""
    docs = read_table(spark, data_dir, "documents")
    return mix(docs, labelled_domains(docs, read_table(spark, data_dir, "labels")), carry=["doc_id"])


def repeat_to_targets(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents, each as often as its rate says, in the columns of ``docs``; only poor ones may be left out."""
    mixed = mix(docs, labelled_domains(docs, labels)).filter("mix_copies > 0")
    return mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("mix_copies").cast("int")))).select(*docs.columns)
