"""Read jobs over keyed tables: column and family scans, key ranges, value filters.

They run on dumps in long form (one row per stored version). Key filters reach the Parquet
scan before the merge to current cells; value filters run after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktally.operators.cells import (
    first_cell,
    key_range,
    latest_cells,
    scan_column,
    table_census,
    to_cells,
    value_any_of,
    value_equals,
)
from sparktally.operators.text import tokenize
from sparktally.sources.dumps import read_table


def sentence_dump(spark: SparkSession, tables: str) -> DataFrame:
    """The stored rows of the sentence table."""
    return read_table(spark, tables, "sentence_cells")


def column_values(dump: DataFrame, family: str, qualifier: str = "") -> DataFrame:
    """(row_key, value): current values of one column; the column filter is pushed to the scan."""
    one = dump.where((F.col("family") == family) & (F.col("qualifier") == qualifier))
    return scan_column(latest_cells(one), family, qualifier)


def conditional_scan(dump: DataFrame, family: str, value: str, begin: str = "", end: str = "") -> DataFrame:
    """(row_key, value) in [begin, end) whose current unnamed column of `family` equals `value`.

    Rows lacking that column are omitted; only the filtered column is returned, in key order.
    """
    in_range = key_range(dump, begin, end)
    return value_equals(column_values(in_range, family), value).orderBy("row_key")


def word_count_by_lang(dump: DataFrame, text_family: str = "content", lang_family: str = "lang") -> DataFrame:
    """(lang, word, cnt): tokens of each row's current text, attributed to its current language.

    Both columns are merged in one aggregation keyed by row: per family, the newest
    (version, value) of the unnamed qualifier. A row without a language counts under NULL.
    """
    both = dump.where(F.col("family").isin(text_family, lang_family) & (F.col("qualifier") == ""))
    rows = both.groupBy("row_key").agg(
        F.max(F.when(F.col("family") == text_family, F.struct("version", "value"))).alias("_text"),
        F.max(F.when(F.col("family") == lang_family, F.struct("version", "value"))).alias("_lang"),
    )
    texts = rows.where(F.col("_text").isNotNull()).select(
        F.col("_lang.value").alias("lang"), F.col("_text.value").alias("text")
    )
    tokens = tokenize(texts, "text", keep=["lang"])
    return tokens.groupBy("lang", "word").agg(F.count(F.lit(1)).alias("cnt"))


def line_cells(text_lines: DataFrame, family: str = "line") -> DataFrame:
    """One cell per stored line: row key = file path, qualifier = line number, value = the line."""
    return to_cells(text_lines, "file_path", F.lit(family), F.col("line_no").cast("string"), "line")


def run_column_scan(spark: SparkSession, tables: str) -> DataFrame:
    """The current content:'' sentence of every row of the sentence table."""
    return column_values(sentence_dump(spark, tables), "content", "")


def run_key_range(spark: SparkSession, tables: str) -> DataFrame:
    """Current cells of the sentence table whose row key lies in ['1', '3') as bytes."""
    cells = latest_cells(key_range(sentence_dump(spark, tables), "1", "3"))
    return cells.select("row_key", "family", "qualifier", "value")


def run_value_equals(spark: SparkSession, tables: str) -> DataFrame:
    """Rows whose current lang:'' value is exactly 'fr'."""
    return value_equals(column_values(sentence_dump(spark, tables), "lang"), "fr")


def run_value_any_of(spark: SparkSession, tables: str) -> DataFrame:
    """Rows whose current lang:'' value is exactly 'fr' or 'de'."""
    return value_any_of(column_values(sentence_dump(spark, tables), "lang"), ["fr", "de"])


def run_first_cell(spark: SparkSession, tables: str) -> DataFrame:
    """Each row's first current cell by family, then qualifier."""
    return first_cell(latest_cells(sentence_dump(spark, tables)))


def run_conditional_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Rows in ['1', '3') whose current lang:'' value is exactly 'en', in key order."""
    return conditional_scan(sentence_dump(spark, tables), "lang", "en", "1", "3")


def run_word_count_by_lang(spark: SparkSession, tables: str) -> DataFrame:
    """Word frequencies of the current sentences per current language code."""
    return word_count_by_lang(sentence_dump(spark, tables))


def run_to_cells(spark: SparkSession, tables: str) -> DataFrame:
    """One cell per stored text line: path as row key, line number as qualifier."""
    return line_cells(read_table(spark, tables, "text_lines"))


def run_table_census(spark: SparkSession, tables: str) -> DataFrame:
    """Row keys, cells and distinct stored rows of each keyed-table dump."""
    parts = [
        table_census(read_table(spark, tables, name)).select(F.lit(name).alias("table_name"), "*")
        for name in ("sentence_cells", "rank_cells", "word_stats")
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _current(table: str) -> str:
    return f"""
{table}_cur AS (
  SELECT row_key, family, qualifier, value, version FROM (SELECT DISTINCT * FROM {table})
  QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC, value DESC) = 1)"""


# DuckDB statements over the same tables stating what the read jobs return.
COLUMN_SCAN_SQL = "WITH" + _current("sentence_cells") + """
SELECT row_key, value FROM sentence_cells_cur WHERE family = 'content' AND qualifier = ''"""
KEY_RANGE_SQL = "WITH" + _current("sentence_cells") + """
SELECT row_key, family, qualifier, value FROM sentence_cells_cur WHERE row_key >= '1' AND row_key < '3'"""
VALUE_EQUALS_SQL = "WITH" + _current("sentence_cells") + """
SELECT row_key, value FROM sentence_cells_cur WHERE family = 'lang' AND qualifier = '' AND value = 'fr'"""
VALUE_ANY_OF_SQL = "WITH" + _current("sentence_cells") + """
SELECT row_key, value FROM sentence_cells_cur WHERE family = 'lang' AND qualifier = '' AND value IN ('fr', 'de')"""
FIRST_CELL_SQL = "WITH" + _current("sentence_cells") + """
SELECT row_key, family, qualifier, value FROM sentence_cells_cur
QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY family, qualifier) = 1"""
CONDITIONAL_SCAN_SQL = "WITH" + _current("sentence_cells") + """
SELECT row_key, value FROM sentence_cells_cur
WHERE family = 'lang' AND qualifier = '' AND value = 'en' AND row_key >= '1' AND row_key < '3'
ORDER BY row_key"""
WORD_COUNT_BY_LANG_SQL = "WITH" + _current("sentence_cells") + r""",
texts AS (SELECT row_key, value FROM sentence_cells_cur WHERE family = 'content' AND qualifier = ''),
langs AS (SELECT row_key, value FROM sentence_cells_cur WHERE family = 'lang' AND qualifier = '')
SELECT l.value AS lang, w.word, count(*) AS cnt
FROM (SELECT row_key, unnest(regexp_extract_all(value, '[^ \t\n\r\f]+')) AS word FROM texts) w
LEFT JOIN langs l USING (row_key) GROUP BY ALL"""
TO_CELLS_SQL = """
SELECT file_path AS row_key, 'line' AS family, CAST(line_no AS VARCHAR) AS qualifier, line AS value FROM text_lines"""
TABLE_CENSUS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, count(DISTINCT row_key) AS row_keys,
  count(DISTINCT (row_key, family, qualifier)) AS cells,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS stored_rows FROM {t}"""
    for t in ("sentence_cells", "rank_cells", "word_stats")
)
