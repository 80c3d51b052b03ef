"""Exact duplicates of documents, found with DataFrame functions alone."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktally.llm.tables import read_table
from sparktally.session import stored

#: What exact_duplicates computes, for comparison over small tables.
EXACT_DUPLICATES_SQL = """
WITH normal AS (
  SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS t
  FROM documents)
SELECT doc_id, max(doc_id) OVER (PARTITION BY t) AS keep_id, count(*) OVER (PARTITION BY t) AS group_size,
       doc_id = max(doc_id) OVER (PARTITION BY t) AS kept, sha256(t) AS text_sha256
FROM normal
"""


def exact_duplicates(docs: DataFrame, salts: int = 64) -> DataFrame:
    """Which document stays of each set of equal texts.

    Texts are equal when identical after lower-casing A-Z only; null counts as empty. Of equal texts
    the row with the largest doc_id stays. Returns one row per row of `docs`: `doc_id`, `keep_id`,
    `group_size`, `kept` and `text_sha256` of the normalised text. Rows that repeat the kept doc_id
    are all kept; in a group without any doc_id, `keep_id` and `kept` are null.

    Equal texts are combined three times: within each task, then by digest and one of `salts` salts,
    then by digest. So a text that a third of all rows share reaches its last task as a few rows.
    The whole text is part of the key each time, which makes the comparison exact. Rows then find
    their group by digest; the job stops if two texts should ever share a SHA-256 digest.
    """
    text = F.translate(F.coalesce("text", F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    rows = docs.select(F.col("doc_id").cast("long"), text.alias("text")).withColumn("digest", F.unhex(F.sha2("text", 256)))
    salted = rows.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(salts)))
    winners = salted.groupBy("digest", "salt", "text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("n"))
    groups = winners.groupBy("digest", "text").agg(F.max("keep_id").alias("keep_id"), F.sum("n").alias("group_size"))
    clash = F.raise_error(F.lit("two different texts share a SHA-256 digest"))
    groups = groups.groupBy("digest").agg(
        F.max("keep_id").alias("keep_id"),
        F.when(F.count("*") == 1, F.max("group_size")).otherwise(clash.cast("long")).alias("group_size"),
    )
    return rows.select("doc_id", "digest").join(stored(groups, "text-groups"), "digest").select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def run_exact_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Exact duplicates among the documents table."""
    return exact_duplicates(read_table(spark, tables, "documents"))
