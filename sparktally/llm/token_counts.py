"""Token counts of texts."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktally.llm.tables import map_batches, read_table, tokenizer_file
from sparktally.llm.tokens import library_memory


def token_counts(docs: DataFrame, vocabulary: str, limit: int = 512) -> DataFrame:
    """`doc_id`, `n_bytes` (UTF-8), `n_tokens` and `over_limit` (more than `limit` tokens) of every row.

    `vocabulary` is a file of the tokenizers library. No begin, end or other special token is added;
    special strings inside a text count as the library takes them by default. Null counts as empty.
    Whole texts are encoded in batches balanced by size, long ones in parts cut where no token can
    reach across; only the lengths leave the Arrow function. Other columns are not read.
    """

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokens = [len(x) // 4 for x in library_memory(vocabulary).encode(batch["text"].to_pylist())]
        size = pc.fill_null(pc.binary_length(batch["text"]).cast(pa.int64()), 0)
        return pa.RecordBatch.from_arrays([batch["doc_id"], size, pa.array(tokens, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    counted = map_batches(rows, run, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def run_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Tokens of each text of the documents table in a byte-level vocabulary of 50,257 ids."""
    return token_counts(read_table(spark, tables, "documents"), tokenizer_file("byte_bpe_50k.json"))
