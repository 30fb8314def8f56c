"""Toxicity scores from a weighted lexicon matched after undoing disguises.

Texts are folded first: lower case, look-alike letters of other alphabets to
Latin ones, digits and signs that stand for letters to those letters, anything
else to blanks.  The lexicon holds word beginnings and whole words that are
far more frequent in texts labelled toxic.  One Aho-Corasick pass finds the
longest entry at each word; exception phrases are entries without weight, so
they shield the words that they cover.  The weight found, and its share of the
text's length, give the score by a logistic curve fitted on other labelled rows.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabforge.llm.words import text_pieces
from tabforge.sources.tables import read_table
from tabforge.workspace import ship_package, written

# Letters of other alphabets that look like Latin ones, and the letters they imitate.
LOOKS = "абвеёіјкмнорсѕтухԁɡαβεικμνορτυχ"
LATIN = "abbeeijkmhopcstyxdgabeikmvoptux"
# Digits and signs written for letters, and those letters.
SIGNS = "01345789@$!|€"
MEANT = "oieastbgasile"
PREFIXES = (4, 5, 6)
LONGEST_WORD = 24
REJECT_FROM = 0.3
# Harmless phrases that contain a word which is an insult elsewhere.
EXCEPTIONS = ("clown fish", "clownfish", "trash can", "trash bin", "trash bag", "white trash bag",
              "sore loser rule", "path", "paths", "pathway", "worth", "worthy", "worthwhile")


def fold(texts: Iterable[str | None]) -> Iterator[str]:
    """Each text in lower case without disguises: words of letters between single blanks."""
    table = str.maketrans(LOOKS + SIGNS, LATIN + MEANT)
    wide = re.compile("[＀-￯\U0001d400-\U0001d7ff​-‏­]")
    gaps = re.compile(r"[^\w]+|[\d_]+")
    signs = re.compile(r"[@$!|€]+(?![^\W\d_])")  # signs that no letter follows are punctuation
    for text in texts:
        text = text or ""
        if wide.search(text):
            text = re.sub("[​-‏­]", "", unicodedata.normalize("NFKC", text))
        yield " " + gaps.sub(" ", signs.sub(" ", text.lower()).translate(table)) + " "


def terms(folded: str) -> set[str]:
    """Candidates for the lexicon: ``' word '`` and ``' begi'`` strings of a folded text."""
    words = {w for w in folded.split() if len(w) >= PREFIXES[0]}
    found = {f" {w[:n]}" for w in words for n in PREFIXES if len(w) >= n}
    found.update(f" {w} " for w in words if len(w) <= LONGEST_WORD)
    return found


def learn_lexicon(labelled: DataFrame, least: int = 3, largest: int = 20_000) -> dict[str, float]:
    """Weights of the strings that mark toxic texts, from ``(text, toxic)`` rows.

    An entry occurs in at least ``least`` toxic texts and is at least 20 times
    as frequent there as in others; its weight is the smoothed log ratio less an
    allowance for chance.  Whole words more usual in clean texts than in toxic
    ones get weight 0, as exceptions to the beginnings they share.  At most
    ``largest`` entries of either kind, the most frequent, are kept.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: tuple[Counter, Counter] = Counter(), Counter()
        rows = [0, 0]

        def batch_of(which: int) -> pa.RecordBatch:
            names = list(seen[which])
            return pa.RecordBatch.from_arrays(
                [pa.array([*names, ""], pa.string()), pa.array([which] * (len(names) + 1), pa.int32()),
                 pa.array([*seen[which].values(), rows[which]], pa.int64())], ["term", "toxic", "n"])

        for batch in text_pieces(batches):
            for text, toxic in zip(fold(batch["text"].to_pylist()), batch["toxic"].to_pylist()):
                seen[toxic].update(terms(text))
                rows[toxic] += 1
            for which in (0, 1):
                if len(seen[which]) > 500_000:
                    yield batch_of(which)
                    seen[which].clear()
                    rows[which] = 0
        yield batch_of(0)
        yield batch_of(1)

    counts = written(labelled.mapInArrow(count, "term string, toxic int, n long").groupBy("term")
                     .agg(F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("t"),
                          F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0)).alias("c")), "lexicon")
    totals = counts.filter("term = ''").first()
    ratio = (F.log((F.col("t") + 0.5) / (totals["t"] + 1)) - F.log((F.col("c") + 0.5) / (totals["c"] + 1))
             if totals else F.lit(0.0))
    weight = (ratio - 2 / F.sqrt("t")).alias("weight")  # less for entries seen only a few times
    strong = {r["term"]: r["weight"] for r in
              counts.filter((F.col("term") != "") & (F.col("t") >= least) & (ratio >= float(np.log(20))))
              .select("term", weight, "t").filter("weight > 0").orderBy(F.desc("t"), "term").limit(largest).collect()}
    begins = [t for t in strong if not t.endswith(" ")]
    shared = F.greatest(*(F.substring("term", 1, n + 1).isin(begins) for n in PREFIXES))
    shields = (counts.filter(F.col("term").endswith(" ") & (ratio < 0) & shared)
               .orderBy(F.desc("c"), "term").limit(largest).collect() if begins else [])
    return strong | {r["term"]: 0.0 for r in shields}


def match(docs: DataFrame, lexicon: dict[str, float], exceptions: Iterable[str] = EXCEPTIONS,
          carry: Iterable[str] = ()) -> DataFrame:
    """Lexicon weight and number of words of each ``text``; keeps ``id`` and the columns in ``carry``."""
    entries = dict(lexicon) | {f" {x} ": 0.0 for x in exceptions}
    kept = list(carry)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = ahocorasick.Automaton()
        for term, weight in entries.items():
            finder.add_word(term, (weight, len(term)))
        finder.make_automaton()
        for batch in text_pieces(batches):
            weights, sizes = [], []
            for text in fold(batch["text"].to_pylist()):
                best: dict[int, tuple[int, float]] = {}  # by the word's start: the longest entry
                for end, (weight, size) in finder.iter(text):
                    if best.get(end - size, (0, 0.0))[0] < size:
                        best[end - size] = (size, weight)
                covered, total = -1, 0.0
                for start, (size, weight) in sorted(best.items()):
                    if start >= covered:
                        total += weight
                    if not weight:
                        covered = max(covered, start + size - 1)
                weights.append(total)
                sizes.append(text.count(" ") - 1)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], *(batch[c] for c in kept), pa.array(weights, pa.float64()), pa.array(sizes, pa.int64())],
                ["id", *kept, "weight", "words"])

    schema = StructType([*docs.select("id", *kept).schema]).add("weight", "double").add("words", "long")
    return docs.select("id", *kept, "text").mapInArrow(scan, schema)


def fit_curve(x: np.ndarray, y: np.ndarray, penalty: float = 0.05, steps: int = 60) -> list[float]:
    """Penalised logistic regression with an intercept, by Newton's method."""
    x = np.c_[np.ones(len(x)), x]
    keep = np.diag([1e-3] + [penalty] * (x.shape[1] - 1))
    beta = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + keep, x.T @ (y - p) - keep @ beta)
        beta = beta + np.clip(step, -3, 3)
        if np.abs(step).max() < 1e-8:
            break
    return beta.tolist()


def toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             label_col: str = "toxic", held_out: str = "false", max_training_rows: int = 20_000,
             exceptions: Iterable[str] = EXCEPTIONS, carry: list[str] | None = None) -> DataFrame:
    """Score every document between 0 and 1; higher is likelier toxic.

    Learns from at most ``max_training_rows`` labelled rows, chosen by a hash of
    their id; three quarters give the lexicon and one quarter the curve.  Rows
    for which the SQL condition ``held_out`` holds are never learnt from.
    Returns ``(<id_col>, held_out, score, predicted)``, one row per input row.
    The columns named in ``carry`` follow in a struct, ``row``.

    Null and empty texts have no weight and get the lowest score.  Rows with a
    null id are scored too.  Labels that are null or not 0 or 1, and those
    without a document, are ignored; without any, nothing is found toxic.
    """
    spark = docs.sparkSession
    ship_package(spark)
    more = ["row"] if carry else []
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"),
                       F.coalesce(F.expr(held_out), F.lit(False)).alias("held_out"),
                       *(F.struct(*carry).alias(c) for c in more))
    chosen = (labels.filter(F.col(label_col).isin(0, 1))
              .select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("int").alias("toxic"))
              .filter(~F.coalesce(F.expr(held_out.replace(id_col, "id")), F.lit(True)))
              .dropDuplicates(["id"]).withColumn("dealt", F.xxhash64("id"))
              .orderBy("dealt", "id").limit(max_training_rows))
    sample = rows.filter("not held_out").join(F.broadcast(chosen), "id")
    lexicon = learn_lexicon(sample.filter("dealt % 4 <> 0").select("text", "toxic"))
    curve = match(sample.filter("dealt % 4 = 0"), lexicon, exceptions, ["toxic"]).toPandas()
    # Expected counts keep the curve sane where few or no rows of one kind are known.
    share = 100 * curve["weight"] / (curve["words"] + 20)
    x = np.c_[np.log1p(curve["weight"]), np.log1p(share)]
    x = np.r_[x, [[0.0, 0.0], [np.log1p(12.0), np.log1p(10.0)]]]
    base, by_weight, by_share = fit_curve(x, np.r_[curve["toxic"], 0, 1])
    z = (F.lit(base) + by_weight * F.log1p("weight")
         + by_share * F.log1p(100 * F.col("weight") / (F.col("words") + 20)))
    score = 1 / (1 + F.exp(-z))
    return (match(rows, lexicon, exceptions, ["held_out", *more])
            .select(F.col("id").alias(id_col), "held_out", score.alias("score"),
                    (score >= REJECT_FROM).cast("int").alias("predicted"), *more))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of ``documents``, learnt from ``labels`` outside a held-out quarter of the ids."""
    return toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"),
                    held_out="crc32(cast(doc_id as string)) % 4 = 2")


def drop_toxic(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents that are not predicted to be toxic, each row judged by its own text."""
    return toxicity(docs, labels, id_col, text_col, carry=docs.columns).filter("predicted = 0").select("row.*")
