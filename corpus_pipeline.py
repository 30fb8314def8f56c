"""Corpus preparation: raw documents to packed training sequences, in five stages.

Each stage is a function of ``(spark, docs, data_dir)``.  All but the last
return the columns of ``documents``; the last returns packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabforge.llm import mixing, near_duplicates, packing, repeats, toxicity
from tabforge.sources.tables import read_table
from tabforge.workspace import written


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity lexicon, learnt from ``labels``, does not reject."""
    return toxicity.drop_toxic(docs, read_table(spark, data_dir, "labels"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return near_duplicates.drop_near_duplicates(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the long passages that an earlier document holds."""
    return repeats.without_repeats(docs)


def mix_domains(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated so that languages and poor text have their target shares of the tokens."""
    return mixing.repeat_to_targets(docs, read_table(spark, data_dir, "labels"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences of at most 2048 ids, cut at powers of two."""
    return packing.pack(docs, packing.tokenizer_path())


STAGES = [
    ("toxicity", remove_toxic),
    ("near duplicates", remove_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("mixing", mix_domains),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``data_dir``; each stage's result is written and reread."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
