"""Prepares a table of documents for language-model training, one stored stage after another.

Texts without a known language go, runs of lines and passages that repeat are cut out, one document
of each near-duplicate group stays, and what is left is packed into sequences.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktally.llm.language import identify, learn
from sparktally.llm.lines import remove_repeated_lines
from sparktally.llm.packing import pack_table
from sparktally.llm.simhash import near_duplicates
from sparktally.llm.substrings import remove_repeated_passages
from sparktally.llm.tables import read_table, with_text
from sparktally.session import stored


def known_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drops documents whose text has no letter or resembles no language that `lang` labels."""
    return with_text(identify(docs, learn(docs)).filter("NOT rejected"), docs.columns)


def unrepeated_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cuts out long lines and runs of lines that occurred in an earlier document or place."""
    return with_text(remove_repeated_lines(docs), docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keeps the document with the smallest doc_id of each near-duplicate group.

    A group without any doc_id stays whole.
    """
    groups = near_duplicates(docs, shingle_words=3, max_bits=2)
    stay = groups.filter(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("stays")).distinct()
    return docs.join(stay, docs["doc_id"].eqNullSafe(stay["stays"]), "left_semi")


def unrepeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cuts out passages of 35 words and more that occur more than once."""
    return with_text(remove_repeated_passages(docs), docs.columns)


def packed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Packs the documents into sequences of at most 2048 tokens, related ones together."""
    return pack_table(docs)


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
STAGES: list[tuple[str, Stage]] = [
    ("language", known_language),
    ("lines", unrepeated_lines),
    ("near_duplicates", one_of_each_group),
    ("passages", unrepeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents table; each is written as Parquet and read by the next."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), f"stage-{name}")
    return docs
