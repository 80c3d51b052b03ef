"""Column expressions for splitting and cleaning text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The word delimiters: space, tab, line feed, carriage return and form feed, exactly.
# Vertical tab, no-break space and ideographic space are part of words.
DELIMITERS = " \t\n\r\f"

# A token is a maximal run of characters that are not delimiters (Java regex syntax).
TOKEN_PATTERN = r"[^ \t\n\r\f]+"

# A byte-order mark opening a file, as a Java regex.
BOM_PATTERN = r"^\x{FEFF}"

# A path whose base name starts with '_' or '.': folder readers skip such files.
HIDDEN_PATH_PATTERN = r"(^|/)[_.][^/]*$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def token_array(text: str | Column) -> Column:
    """All tokens of a text column, in order, as an array; empty for NULL or blank text."""
    return F.coalesce(
        F.regexp_extract_all(_col(text), F.lit(TOKEN_PATTERN), F.lit(0)),
        F.array().cast("array<string>"),
    )


def token_count(text: str | Column) -> Column:
    """Number of tokens in a text column."""
    return F.size(token_array(text)).cast("bigint")


def strip_bom(text: str | Column) -> Column:
    """Drops a U+FEFF opening the text."""
    return F.regexp_replace(_col(text), BOM_PATTERN, "")


def is_hidden_path(path: str | Column) -> Column:
    """True where the base name of a path starts with '_' or '.'."""
    return F.regexp_like(_col(path), F.lit(HIDDEN_PATH_PATTERN))


def escape_field(text: str | Column) -> Column:
    """Escapes a field for tab-separated lines: backslash, tab, LF and CR become \\\\, \\t, \\n, \\r."""
    c = F.replace(_col(text), F.lit("\\"), F.lit("\\\\"))
    c = F.replace(c, F.lit("\t"), F.lit("\\t"))
    c = F.replace(c, F.lit("\n"), F.lit("\\n"))
    return F.replace(c, F.lit("\r"), F.lit("\\r"))
