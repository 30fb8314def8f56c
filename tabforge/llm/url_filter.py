"""URL filter: rules first, then a ratio of two character language models.

URLs that a rule allows and URLs that a rule blocks train one smoothed Markov
model of characters each.  A model's order varies: the probability of a
character after a long context is mixed with that after the next shorter one,
by how often the long context was seen.  The difference of the two
log-likelihoods, divided by the URL's length, decides on URLs without a rule.
Its threshold is where as many allowed as blocked URLs fall on the wrong side.

Counts cover all URLs with a rule.  They are turned into one log-ratio for each
character sequence and stay in Spark tables keyed by the sequence, which grow
with the URLs.  To score, the distinct sequences of all URLs are joined to them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.sources.tables import read_table
from tabforge.workspace import written

# Rule (host and start of the path) and what it says.
RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
ORDER = 3  # longest context, in characters
ALPHABET = 100.0
UNIT = 1e-6  # log-ratios are whole multiples of it, so that sums do not depend on their order


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path; both empty for null and for URLs without ``://``."""
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule for this host or a parent domain whose path starts this path, else null."""
    cases = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        cases.append(F.when(fits, rule))
    return F.coalesce(*cases, F.lit(None).cast("string"))


def _padded(url: Column) -> Column:
    """``url`` after as many blanks as the longest context has characters."""
    return F.concat(F.lit(" " * ORDER), url)


def _sequence(text: Column, at: Column, size: int) -> Column:
    """The character at ``at`` after its context of ``size`` characters."""
    return F.substring(text, at - size, F.lit(size + 1))


def _positions(text: Column) -> Column:
    return F.sequence(F.lit(ORDER + 1), F.length(text))


def train(urls: DataFrame) -> list[DataFrame]:
    """Log-ratios of allowed to blocked URLs from ``(u, good)`` rows.

    One table ``(s, ratio)`` for each context length from 0 to ``ORDER``, with a
    row for each character sequence seen; ``ratio`` counts ``UNIT``.
    """
    text = _padded(F.col("u"))
    found = F.flatten(F.transform(_positions(text), lambda at: F.array(*(_sequence(text, at, n) for n in range(ORDER + 1)))))
    seen = written(urls.filter("u <> ''").select("good", F.explode(found).alias("s")).groupBy("s")
                   .agg(F.count_if("good").alias("a"), F.count_if(~F.col("good")).alias("b")), "url-model")
    kinds = ("a", "b")
    shorter = None
    tables = []
    for size in range(ORDER + 1):
        own = seen.filter(F.length("s") == size + 1).withColumn("context", F.substring("s", 1, size))
        contexts = own.groupBy("context").agg(*(F.sum(k).alias(f"{k}_all") for k in kinds),
                                              *(F.greatest(F.count_if(F.col(k) > 0), F.lit(1)).alias(f"{k}_next") for k in kinds))
        own = own.join(contexts, "context")
        if shorter is None:
            own = own.withColumns({f"{k}_less": F.lit(1 / ALPHABET) for k in kinds})
        else:
            own = own.withColumn("tail", F.expr("substring(s, 2)")).join(shorter, "tail")
        # The shorter context weighs as much as the longer one has had different successors.
        own = written(own.select("s", "a", "b", *(
            ((F.col(k) + F.col(f"{k}_next") * F.col(f"{k}_less")) / (F.col(f"{k}_all") + F.col(f"{k}_next"))).alias(f"{k}_p")
            for k in kinds)), "url-model")
        shorter = own.select(F.col("s").alias("tail"), *(F.col(f"{k}_p").alias(f"{k}_less") for k in kinds))
        tables.append(own.select("s", F.round(F.log(F.col("a_p") / F.col("b_p")) / UNIT).cast("long").alias("ratio")))
    return tables


def log_ratios(urls: DataFrame, tables: list[DataFrame]) -> DataFrame:
    """Log-likelihood ratio per character of each URL, each character by its longest known context.

    Takes ``(row, u)`` with a unique ``row`` and returns ``(row, ratio)`` for URLs that are not empty.
    """
    text = _padded(F.col("u"))
    placed = urls.filter("u <> ''").select("row", F.explode(F.transform(
        _positions(text), lambda at: _sequence(text, at, ORDER))).alias("s"))
    weights = placed.select("s").distinct()
    for size, table in enumerate(tables):
        known = table.select(F.col("s").alias(f"s{size}"), F.col("ratio").alias(f"ratio{size}"))
        weights = weights.join(known, F.substring("s", ORDER + 1 - size, size + 1) == F.col(f"s{size}"), "left")
    longest_first = [f"ratio{size}" for size in reversed(range(len(tables)))]
    weights = written(weights.select("s", F.coalesce(*longest_first, F.lit(0)).alias("ratio")), "url-model")
    return placed.join(weights, "s").groupBy("row").agg((F.sum("ratio") * UNIT / F.count(F.lit(1))).alias("ratio"))


def threshold(scores: DataFrame) -> float:
    """Where as large a share of good URLs scores lower as of bad ones scores higher, from ``(score, good)``."""
    bins = (scores.groupBy(F.round("score", 2).alias("score"))
            .agg(F.count_if("good").alias("a"), F.count_if(~F.col("good")).alias("b")).orderBy("score").collect())
    good, bad = sum(r["a"] for r in bins), sum(r["b"] for r in bins)
    if not good or not bad:
        return 0.0
    below, above, best, last = 0, bad, (2.0, 0.0), bins[0]["score"]
    for r in bins:  # each time, half-way from the scores before to these
        best = min(best, (abs(below / good - above / bad), (last + r["score"]) / 2))
        last = r["score"]
        below, above = below + r["a"], above - r["b"]
    return best[1]


def filter_urls(pages: DataFrame, rules: dict[str, str] = RULES, id_col: str = "page_id",
                url_col: str = "url") -> DataFrame:
    """Judge every URL by the longest rule that fits it, else by the models.

    Returns ``(<id_col>, host, path, rule, verdict, score)``, one row per input
    row.  ``score`` is the log-likelihood ratio per character less the
    threshold: from 0 on the verdict is ``allow``.  A quarter of the URLs with a
    rule, by hash, set the threshold; the models are trained on the others.

    Null and empty URLs have a ratio of 0.  If the rules allow nothing or block
    nothing, all ratios and the threshold are 0.  Repeated rows are judged, and
    trained on, one by one.  Other columns are ignored.
    """
    url = F.coalesce(F.col(url_col).cast("string"), F.lit(""))
    host, path = host_and_path(url)
    rows = written(pages.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), url.alias("u"),
                                host.alias("host"), path.alias("path"))
                   .withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules)), "urls")
    allowing = F.col("rule").isin([r for r, says in rules.items() if says == "allow"])
    ruled = rows.filter("rule is not null").select("u", allowing.alias("good"))
    if ruled.agg(F.count_distinct("good")).first()[0] < 2:
        rows, least = rows.withColumn("ratio", F.lit(0.0)), 0.0
    else:
        held = F.pmod(F.xxhash64("u"), F.lit(4)) == 0
        ratios = written(log_ratios(rows.select("row", "u"), train(ruled.filter(~held))), "urls")
        rows = rows.join(ratios, "row", "left").withColumn("ratio", F.coalesce("ratio", F.lit(0.0)))
        least = threshold(rows.filter(held & F.col("rule").isNotNull()).select(F.col("ratio").alias("score"), allowing.alias("good")))
    verdict = F.when(allowing, "allow").when(F.col("rule").isNotNull(), "block").when(F.col("score") >= 0, "allow").otherwise("block")
    return (rows.withColumn("score", F.col("ratio") - least)
            .select(F.col("id").alias(id_col), "host", "path", "rule", verdict.alias("verdict"), "score"))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts on the URLs of ``pages``."""
    return filter_urls(read_table(spark, data_dir, "pages"))
