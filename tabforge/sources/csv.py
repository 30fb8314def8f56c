"""CSV files with a header row, written and read without losing text.

Spark's CSV writer trims leading and trailing blanks by default and its
reader treats a backslash as the escape character; both would damage names
such as ``"  O'Neil, Mr. ""Jack"" "``.  The options below keep every
character, write nulls as empty fields and double embedded quotes, which is
what other CSV tools expect.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tabforge.operators.columns import col

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV files with a header.

    With ``schema`` the columns are taken as declared and no inference pass
    runs.  Without it each column gets the type that :func:`typed` finds for
    its values.  ``multi_line`` is
    needed only when quoted fields hold line breaks; it makes each file a
    single split.
    """
    reader = spark.read.options(**_COMMON).option("multiLine", str(multi_line).lower())
    if schema is not None:
        return reader.option("enforceSchema", "false").schema(schema).csv(path)
    return typed(reader.csv(path))


# Narrowest type first: the form its text takes.
_FORMS = {
    "bigint": r"^[+-]?[0-9]+$",
    "double": r"^[+-]?([0-9]+\.?[0-9]*([eE][+-]?[0-9]+)?|\.[0-9]+([eE][+-]?[0-9]+)?|NaN|Inf|Infinity)$",
    "boolean": r"^(?i:true|false)$",
    "timestamp": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})?$",
}


def typed(text: DataFrame) -> DataFrame:
    """Columns of text under the narrowest type that holds all their values.

    Types are ``bigint``, ``double``, ``boolean`` and ``timestamp``, else
    ``string``, also for columns without a value.  Blanks around a number
    make it text, and empty text is null.  All columns are judged in one pass.
    """
    values = {c: F.nullif(col(c), F.lit("")) for c in text.columns}
    fits = text.agg(*[
        F.bool_and(F.when(v.isNotNull(), v.rlike(form) & v.try_cast(kind).isNotNull())).alias(f"{i}_{kind}")
        for i, v in enumerate(values.values()) for kind, form in _FORMS.items()]).first()
    return text.select(*[
        v.try_cast(next((kind for kind in _FORMS if fits[f"{i}_{kind}"]), "string")).alias(c)
        for i, (c, v) in enumerate(values.items())])


def read_csv_bundle(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The CSV files ``train``, ``test`` and ``template`` of one task in ``folder``, with inferred types."""
    return {name: read_csv(spark, f"{folder}/{name}", multi_line=True) for name in ("train", "test", "template")}


def bundle_report(bundle: dict[str, DataFrame]) -> DataFrame:
    """Type, rows and nulls of every column of a task's files, and whether ``train`` and ``test`` agree on its type."""
    types = {name: dict(df.dtypes) for name, df in bundle.items()}
    parts = []
    for name, df in bundle.items():
        other = types.get({"train": "test", "test": "train"}.get(name), {})
        counts = df.agg(F.count(F.lit(1)).alias("rows"), *[
            F.count_if(col(c).isNull()).alias(f"n{i}") for i, c in enumerate(df.columns)])
        parts.append(counts.select(F.inline(F.array(*[
            F.struct(F.lit(name).alias("file"), F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"),
                     F.lit(kind).alias("data_type"), F.col("rows"), F.col(f"n{i}").alias("nulls"),
                     F.lit(other[c] == kind if c in other else None).cast("boolean").alias("same_type"))
            for i, (c, kind) in enumerate(df.dtypes)]))))
    return reduce(DataFrame.unionByName, parts)


def write_csv(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    order_by: list[str] | None = None,
    single_file: bool = False,
) -> str:
    """Write ``df`` as CSV with a header and return ``path``.

    ``mode='overwrite'`` replaces earlier output at ``path``.  A single sorted
    part file is produced only on request (``single_file`` with
    ``order_by``); it funnels the rows through one task, so keep it for
    submission-sized outputs.
    """
    out = df
    if single_file:
        out = out.orderBy(*(order_by or [])).coalesce(1) if order_by else out.coalesce(1)
    (
        out.write.mode(mode)
        .options(**_COMMON)
        .option("emptyValue", '""')
        .csv(path)
    )
    return path


def declared_schema(df: DataFrame) -> StructType:
    """The schema of ``df`` with every column nullable, for reading back."""
    return StructType([StructField(f.name, f.dataType, True) for f in df.schema.fields])
