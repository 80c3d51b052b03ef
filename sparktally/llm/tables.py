"""Helpers shared by the operators: tables, rows beside their texts and Arrow columns."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType



def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def text_key(text: str = "text") -> Column:
    """Tells apart rows that share a doc_id but not their text."""
    return F.xxhash64(F.col(text))


def beside_text(docs: DataFrame) -> DataFrame:
    """`text`, and all other columns in a struct `row`, where no name can clash with added columns."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row"), "text")


def with_text(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The columns that `beside_text` set apart, in their order, with the `text` of `rows`."""
    return rows.select(*[F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in columns])


def map_batches(df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch | None], schema: StructType | str) -> DataFrame:
    """`function` applied to every Arrow batch of `df`; a batch may give None for no rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows and (out := function(batch)) is not None:
                yield out

    return df.mapInArrow(run, schema)


def texts_as_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; null gives no bytes."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in `folder`, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
