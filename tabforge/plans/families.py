"""Passengers who travelled together, told by surname and ticket."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.sources.tables import read_table


def surname(name: Column) -> Column:
    """The part before the first comma; null without a comma."""
    return F.when(name.contains(","), F.trim(F.substring_index(name, ",", 1)))


def title(name: Column) -> Column:
    """The part between the first comma and the next full stop; null if either is missing."""
    rest = name.substr(F.locate(",", name) + 1, F.length(name))
    return F.when(name.contains(",") & rest.contains("."), F.trim(F.substring_index(rest, ".", 1)))


def with_party(people: DataFrame) -> DataFrame:
    """Party features of ``people``, who have ``surname``, ``Ticket`` and, where it is known, ``Survived``.

    A party are all others with the same surname, the same ticket or both.  Those with both would count
    twice, so they are taken off once; that needs three grouped counts and no list of pairs.
    """
    sums = {"party": F.count(F.lit(1)), "known": F.count("Survived"), "survived": F.coalesce(F.sum("Survived"), F.lit(0))}
    out = people
    for tag, keys in [("s", ["surname"]), ("t", ["Ticket"]), ("b", ["surname", "Ticket"])]:
        out = out.join(people.dropna(subset=keys).groupBy(*keys).agg(*[x.alias(f"{c}_{tag}") for c, x in sums.items()]), keys, "left")
    some = F.col("surname").isNotNull() | F.col("Ticket").isNotNull()
    own = {"party": F.lit(1), "known": F.col("Survived").isNotNull().cast("long"), "survived": F.coalesce("Survived", F.lit(0))}

    def others(c: str) -> Column:
        s, t, b = (F.coalesce(f"{c}_{tag}", F.lit(0)) for tag in "stb")
        return s + t - b - F.when(some, own[c]).otherwise(0)

    return out.select(*people.columns, others("party").alias("party"), others("known").alias("party_known"),
                      F.try_divide(others("survived"), others("known")).alias("party_survival"))


def family_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title, party size and how the party fared, for every passenger of both tables."""
    columns = ["PassengerId", "Name", "Ticket", "Survived"]
    train = read_table(spark, data_dir, "passenger_train").dropDuplicates().select(F.lit("train").alias("source"), *columns)
    test = read_table(spark, data_dir, "passenger_test").dropDuplicates().select(F.lit("test").alias("source"), *columns[:-1])
    people = train.unionByName(test, allowMissingColumns=True).select(
        "source", "PassengerId", title(F.col("Name")).alias("title"), surname(F.col("Name")).alias("surname"), "Ticket", "Survived")
    return with_party(people).select("source", "PassengerId", "title", "party", "party_known", "party_survival")


# --- reference SQL (DuckDB, tables registered as views under their names) -----------------

FAMILY_FEATURES_SQL = r"""
WITH people AS (
  SELECT source, PassengerId, Ticket, Survived,
         CASE WHEN contains(Name, ',') THEN trim(split_part(Name, ',', 1)) END AS surname,
         trim(nullif(regexp_extract(Name, '^[^,]*,([^.]*)\.', 1, 's'), '')) AS title
  FROM (SELECT 'train' AS source, * FROM (SELECT DISTINCT * FROM passenger_train)
        UNION ALL BY NAME SELECT 'test' AS source, * FROM (SELECT DISTINCT * FROM passenger_test)))
SELECT a.source, a.PassengerId, any_value(a.title) AS title, count(b.PassengerId) AS party,
       count(*) FILTER (b.source = 'train') AS party_known, avg(b.Survived) AS party_survival
FROM people a LEFT JOIN people b
  ON (a.surname = b.surname OR a.Ticket = b.Ticket) AND (a.source, a.PassengerId) <> (b.source, b.PassengerId)
GROUP BY a.source, a.PassengerId"""
