"""Fill-in-middle: texts rearranged so that a model learns to write what stands between two parts."""

from __future__ import annotations

import hashlib

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparktally.llm.tables import beside_text, map_batches, read_table

#: Markers before the prefix, the suffix and the middle.
MARKERS = ("<P>", "<S>", "<M>")

#: A line with its line feed, or a last line without one. Neither alternative gives back what it took.
LINE = r"[^\n]*+\n|[^\n]++"


def draws(doc_id: int | None, seed: int) -> list[int]:
    """Four numbers below 2**32 that depend on nothing but the id and the seed; a null id counts as an empty one."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]


def rearranged(text: str, numbers: list[int], units: regex.Pattern, percent: int, spm_percent: int) -> tuple[int, str, int | None, int | None, str]:
    """Units, form, code points of prefix and middle, and the text in that form.

    One match of the whole text keeps the end of every repetition of its unit, so the last one tells
    how many there are and any two of them are the cuts.
    """
    ends = [0, *units.fullmatch(text).ends(1)]
    first, second, chance, order = numbers
    if not text or any(marker in text for marker in MARKERS) or chance % 100 >= percent:
        return len(ends) - 1, "plain", None, None, text
    low, high = sorted((ends[first % len(ends)], ends[second % len(ends)]))
    p, s, m = MARKERS
    prefix, middle, suffix = p + text[:low], m + text[low:high], s + text[high:]
    if order % 100 < spm_percent:
        return len(ends) - 1, "spm", low, high - low, suffix + prefix + middle
    return len(ends) - 1, "psm", low, high - low, prefix + suffix + middle


def fill_in_middle(docs: DataFrame, seed: int = 7, percent: int = 100, spm_percent: int = 50, unit: str = LINE) -> DataFrame:
    """Every document with its middle moved to the end.

    A text is cut twice between units, by default lines, at places drawn from `doc_id` and `seed`.
    `form` is psm (prefix, suffix, middle) or, for about `spm_percent` of 100 documents, spm (suffix,
    prefix, middle); each part follows its marker. About `percent` of 100 documents are rearranged. The
    others stay plain, as do empty texts and those that contain a marker. Repeated ids are cut alike.
    `unit` is a pattern without groups whose repetition matches any text.

    Returns one row per row of `docs`: its other columns in a struct `row`, the `text` (null counts
    as empty), `n` units, `form`, `prefix_chars` and `middle_chars` in code points (null if plain)
    and the `output`.
    """
    rows = beside_text(docs.withColumn("text", F.coalesce("text", F.lit(""))))
    rows = rows.withColumn("id", F.col("row.doc_id").cast("long"))
    units = f"({unit})*+"

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        pattern = regex.compile(units)
        ids, texts = batch["id"].to_pylist(), batch["text"].to_pylist()
        n, form, prefix, middle, output = zip(*(
            rearranged(text, draws(i, seed), pattern, percent, spm_percent) for i, text in zip(ids, texts)))
        return pa.RecordBatch.from_arrays(
            [batch["row"], batch["text"], pa.array(n, pa.int64()), pa.array(form, pa.string()), pa.array(prefix, pa.int64()),
             pa.array(middle, pa.int64()), pa.array(output, pa.string())],
            ["row", "text", "n", "form", "prefix_chars", "middle_chars", "output"],
        )

    schema = T.StructType([rows.schema["row"], rows.schema["text"]]).add("n", "long").add("form", "string")
    return map_batches(rows, run, schema.add("prefix_chars", "long").add("middle_chars", "long").add("output", "string"))


def restored(output: str = "output", form: str = "form") -> Column:
    """The text that `fill_in_middle` rearranged. Each marker stands in a rearranged output once."""

    def part(marker: str) -> Column:
        after = F.split_part(F.col(output), F.lit(marker), F.lit(2))
        for other in MARKERS:
            if other != marker:
                after = F.split_part(after, F.lit(other), F.lit(1))
        return after

    p, s, m = MARKERS
    return F.when(F.col(form) == "plain", F.col(output)).otherwise(F.concat(part(p), part(m), part(s)))


def run_fill_in_middle(spark: SparkSession, tables: str) -> DataFrame:
    """How each text of the documents table is cut, with digests of the output and of the text rebuilt from it."""
    found = fill_in_middle(read_table(spark, tables, "documents").select("doc_id", "text"))
    return found.select(
        "row.doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored(), 256).alias("restored_sha256"),
    )
