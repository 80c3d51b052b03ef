"""Tokenizing text and selecting the word-count corpus."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparktally.functions.text import is_hidden_path, strip_bom, token_array


def tokenize(df: DataFrame, column: str, keep: Sequence[str] = (), word: str = "word") -> DataFrame:
    """One row per whitespace-separated token of `column`, keeping the `keep` columns.

    Tokens split at space, tab, LF, CR and form feed only; nothing is normalized, so `The`,
    `the` and `the,` are three words. Blank, empty and NULL text give no rows. The split runs
    in the JVM as one generator inside the scan's code-generated stage.
    """
    return df.select(*keep, F.explode(token_array(column)).alias(word))


def corpus_lines(
    text_lines: DataFrame,
    path: str = "file_path",
    line_no: str = "line_no",
    line: str = "line",
) -> DataFrame:
    """The lines a folder reader would see: hidden files dropped, an opening U+FEFF removed.

    `text_lines` holds one row per stored line (path, 1-based line number, text). Files whose
    base name starts with '_' or '.' are skipped, as Hadoop and Spark folder readers skip them,
    and a byte-order mark at the start of line 1 is not part of the first word.
    """
    return text_lines.where(~is_hidden_path(path)).withColumn(
        line, F.when(F.col(line_no) == 1, strip_bom(line)).otherwise(F.col(line))
    )


def corpus_tokens(text_lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Tokens of the corpus lines of `text_lines`, column `word`, plus the `keep` columns."""
    return tokenize(corpus_lines(text_lines), "line", keep=keep)
