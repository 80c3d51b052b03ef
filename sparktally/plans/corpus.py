"""Word-count jobs over the lines of a text corpus.

`text_lines` holds one row per stored line of a folder of text files: file_path, line_no
(1-based) and line. The corpus is what a folder reader sees: hidden files are skipped and a
byte-order mark opening a file is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktally.functions.text import token_count
from sparktally.operators.counts import (
    by_count_order,
    count_by_key,
    sort_by_count,
    sort_by_key,
    sum_by_key,
    top_k,
    word_counts,
)
from sparktally.operators.text import corpus_lines, corpus_tokens, tokenize
from sparktally.session import new_work_folder, stored
from sparktally.sources.dumps import read_table


def text_lines_of(spark: SparkSession, tables: str) -> DataFrame:
    """The `text_lines` table."""
    return read_table(spark, tables, "text_lines")


def corpus_word_counts(text_lines: DataFrame) -> DataFrame:
    """(word, cnt): occurrences of each distinct token of the corpus."""
    return word_counts(corpus_tokens(text_lines))


def tokens_per_file(text_lines: DataFrame) -> DataFrame:
    """(file_path, total): tokens of each corpus file that has at least one."""
    per_line = corpus_lines(text_lines).select("file_path", token_count("line").alias("n"))
    return sum_by_key(per_line.where(F.col("n") > 0), "file_path", "n", "total")


def vocabulary_size(text_lines: DataFrame) -> DataFrame:
    """One row: tokens (occurrences) and distinct_words of the corpus."""
    counts = corpus_word_counts(text_lines)
    return counts.agg(
        F.coalesce(F.sum("cnt"), F.lit(0)).cast("bigint").alias("tokens"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_words"),
    )


def word_count_per_file(text_lines: DataFrame) -> DataFrame:
    """(file_path, word, cnt): word frequencies within each corpus file."""
    return count_by_key(corpus_tokens(text_lines, keep=["file_path"]), ["file_path", "word"])


def word_file_frequency(text_lines: DataFrame) -> DataFrame:
    """(word, files): the number of corpus files containing each word."""
    pairs = corpus_tokens(text_lines, keep=["file_path"]).select("word", "file_path").distinct()
    return count_by_key(pairs, "word", "files")


def word_weights(counts: DataFrame) -> DataFrame:
    """Adds `weight` to (file_path, word, cnt): the count times ln(files / files with the word).

    `counts` is read three times, so it should be a stored table rather than a plan over the corpus. The
    number of files per word is stored too, so that the join can split a word that all files hold.
    """
    files = counts.select("file_path").distinct().select(F.count("*")).scalar()
    spread = stored(count_by_key(counts, "word", "files"), "word-spread")
    return counts.join(spread, "word").select("file_path", "word", "cnt", (F.col("cnt") * F.ln(files / F.col("files"))).alias("weight"))


def file_stats(text_lines: DataFrame) -> DataFrame:
    """Lines, words and characters per corpus file, as `wc` reports them.

    Characters are code points of the lines as stored (a stored CR or byte-order mark counts,
    line terminators do not); words do not see a byte-order mark opening the file.
    """
    lines = (
        corpus_lines(text_lines.withColumn("stored", F.col("line")))
        .select(
            "file_path",
            token_count("line").alias("w"),
            F.char_length("stored").cast("bigint").alias("c"),
        )
    )
    return lines.groupBy("file_path").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.sum("w").cast("bigint").alias("words"),
        F.sum("c").cast("bigint").alias("chars"),
    )


def merge_word_counts(outputs: DataFrame, word: str = "word", count: str = "cnt") -> DataFrame:
    """Merges several word-count outputs, stacked in one DataFrame, by summing per word."""
    return sum_by_key(outputs, word, count, count)


def run_document_word_count(spark: SparkSession, tables: str) -> DataFrame:
    """Word frequencies of the `text` column of the `documents` table, unsorted.

    The same tokenizer and count as the corpus jobs, applied to a table of whole documents
    rather than lines.
    """
    docs = read_table(spark, tables, "documents").select("text")
    return word_counts(tokenize(docs, "text"))


def run_tokenize(spark: SparkSession, tables: str) -> DataFrame:
    """Every token of every stored line, hidden files and byte-order marks included."""
    return tokenize(text_lines_of(spark, tables), "line", keep=["file_path", "line_no"])


def run_word_count(spark: SparkSession, tables: str) -> DataFrame:
    """Corpus word frequencies ordered by word."""
    return sort_by_key(corpus_word_counts(text_lines_of(spark, tables)), "word")


def run_sum_by_key(spark: SparkSession, tables: str) -> DataFrame:
    """Token total per corpus file."""
    return tokens_per_file(text_lines_of(spark, tables))


def run_words_by_count(spark: SparkSession, tables: str) -> DataFrame:
    """Corpus word counts, most frequent first, ties by word."""
    return sort_by_count(corpus_word_counts(text_lines_of(spark, tables)), "cnt", "word")


def run_top_words(spark: SparkSession, tables: str, k: int = 100) -> DataFrame:
    """The k most frequent corpus words with their place."""
    counts = corpus_word_counts(text_lines_of(spark, tables))
    return top_k(counts, k, by_count_order("cnt", "word")).select("place", "word", "cnt")


def run_vocabulary_size(spark: SparkSession, tables: str) -> DataFrame:
    """Token total and distinct words of the corpus."""
    return vocabulary_size(text_lines_of(spark, tables))


def run_word_count_per_file(spark: SparkSession, tables: str) -> DataFrame:
    """Word frequencies per corpus file."""
    return word_count_per_file(text_lines_of(spark, tables))


def run_file_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Lines, words and characters per corpus file."""
    return file_stats(text_lines_of(spark, tables))


def run_word_file_frequency(spark: SparkSession, tables: str) -> DataFrame:
    """Number of corpus files holding each word."""
    return word_file_frequency(text_lines_of(spark, tables))


# DuckDB statements over the same tables stating what each corpus job returns; tests compare
# the jobs with them. They share the corpus and token definitions below.
CORPUS_CTE = r"""
corpus AS (
  SELECT file_path, line_no,
         CASE WHEN line_no = 1 THEN regexp_replace(line, '^\x{FEFF}', '') ELSE line END AS line
  FROM text_lines
  WHERE NOT regexp_matches(file_path, '(^|/)[_.][^/]*$')),
tokens AS (
  SELECT file_path, line_no, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM corpus),
counts AS (SELECT word, count(*) AS cnt FROM tokens GROUP BY word)
"""

DOCUMENT_WORD_COUNT_SQL = r"""
SELECT word, count(*) AS cnt
FROM (SELECT unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM documents) GROUP BY word
"""

TOKENIZE_SQL = r"""
SELECT file_path, line_no, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM text_lines
"""

WORD_COUNT_SQL = "WITH" + CORPUS_CTE + "SELECT word, cnt FROM counts ORDER BY word"

WORDS_BY_COUNT_SQL = "WITH" + CORPUS_CTE + "SELECT word, cnt FROM counts ORDER BY cnt DESC, word"

TOP_WORDS_SQL = (
    "WITH" + CORPUS_CTE + "SELECT CAST(row_number() OVER (ORDER BY cnt DESC, word) AS INTEGER) AS place, "
    "word, cnt FROM counts ORDER BY cnt DESC, word LIMIT 100"
)

TOKENS_PER_FILE_SQL = (
    "WITH" + CORPUS_CTE + "SELECT file_path, count(*) AS total FROM tokens GROUP BY file_path"
)

VOCABULARY_SIZE_SQL = (
    "WITH" + CORPUS_CTE
    + "SELECT CAST(coalesce(sum(cnt), 0) AS BIGINT) AS tokens, count(*) AS distinct_words FROM counts"
)

WORD_COUNT_PER_FILE_SQL = (
    "WITH" + CORPUS_CTE + "SELECT file_path, word, count(*) AS cnt FROM tokens GROUP BY file_path, word"
)

WORD_FILE_FREQUENCY_SQL = (
    "WITH" + CORPUS_CTE + "SELECT word, count(DISTINCT file_path) AS files FROM tokens GROUP BY word"
)

FILE_STATS_SQL = r"""
SELECT file_path, count(*) AS lines,
       CAST(sum(len(regexp_extract_all(
         CASE WHEN line_no = 1 THEN regexp_replace(line, '^\x{FEFF}', '') ELSE line END,
         '[^ \t\n\r\f]+'))) AS BIGINT) AS words,
       CAST(sum(length(line)) AS BIGINT) AS chars
FROM text_lines
WHERE NOT regexp_matches(file_path, '(^|/)[_.][^/]*$')
GROUP BY file_path
"""


def stored_counts(word_stats: DataFrame, family: str = "result", qualifier: str = "num") -> DataFrame:
    """(row_key, value) of the current count cells of a word-count table."""
    from sparktally.operators.cells import latest_cells, scan_column

    cells = word_stats.where((F.col("family") == family) & (F.col("qualifier") == qualifier))
    return scan_column(latest_cells(cells), family, qualifier)


def stale_count_keys(word_stats: DataFrame, text_lines: DataFrame) -> DataFrame:
    """(row_key, value): stored counts whose word is no longer a corpus token."""
    words = corpus_word_counts(text_lines).select(F.col("word").alias("row_key"))
    return stored_counts(word_stats).join(words, "row_key", "left_anti")


def parse_count(text: str) -> F.Column:
    """A stored count read as a decimal integer: optional sign and digits only, else NULL."""
    c = F.col(text)
    return F.when(c.rlike(r"^[+-]?[0-9]+\z"), F.expr(f"try_cast({text} AS BIGINT)"))


def count_diff(word_stats: DataFrame, text_lines: DataFrame) -> DataFrame:
    """(word, old_cnt, new_cnt): stored counts against fresh corpus counts, word by word.

    A full outer join on the word: words only stored get new_cnt NULL, words only in the
    corpus get old_cnt NULL.
    """
    old = stored_counts(word_stats).select(F.col("row_key").alias("word"), parse_count("value").alias("old_cnt"))
    new = corpus_word_counts(text_lines).withColumnRenamed("cnt", "new_cnt")
    return old.join(new, "word", "full_outer").select("word", "old_cnt", "new_cnt")


def run_stale_count_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Stored word counts whose word no longer occurs in the corpus."""
    return stale_count_keys(read_table(spark, tables, "word_stats"), text_lines_of(spark, tables))


def run_count_diff(spark: SparkSession, tables: str) -> DataFrame:
    """Stored against fresh corpus word counts, word by word."""
    return count_diff(read_table(spark, tables, "word_stats"), text_lines_of(spark, tables))


_STORED_CTE = """
stored AS (
  SELECT row_key, value FROM (SELECT DISTINCT * FROM word_stats WHERE family = 'result' AND qualifier = 'num')
  QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY version DESC, value DESC) = 1)
"""
STALE_COUNT_KEYS_SQL = (
    "WITH" + CORPUS_CTE + "," + _STORED_CTE
    + "SELECT row_key, value FROM stored WHERE row_key NOT IN (SELECT word FROM counts)"
)
COUNT_DIFF_SQL = (
    "WITH" + CORPUS_CTE + "," + _STORED_CTE
    + """SELECT coalesce(s.row_key, c.word) AS word,
  CASE WHEN regexp_full_match(s.value, '[+-]?[0-9]+') THEN TRY_CAST(s.value AS BIGINT) END AS old_cnt,
  c.cnt AS new_cnt
FROM stored s FULL OUTER JOIN counts c ON s.row_key = c.word"""
)


def run_word_weights(spark: SparkSession, tables: str) -> DataFrame:
    """How characteristic each word is of each corpus file (TF-IDF)."""
    path = new_work_folder(spark, "words-per-file")
    word_count_per_file(text_lines_of(spark, tables)).write.parquet(path)
    return word_weights(spark.read.parquet(path))


WORD_WEIGHTS_SQL = f"""
WITH per_file AS ({WORD_COUNT_PER_FILE_SQL})
SELECT file_path, word, cnt, cnt * ln((SELECT count(DISTINCT file_path) FROM per_file) / count(*) OVER (PARTITION BY word)) AS weight
FROM per_file
"""


def run_approx_distinct_words(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated number of distinct corpus words."""
    from sparktally.operators.sketches import approx_distinct

    return approx_distinct(corpus_tokens(text_lines_of(spark, tables)), "word", "distinct_words")


# Heavy-hitter cut: a word is reported when it fills at least 0.075% of all token occurrences,
# between the 0.05% that may never be reported and the 0.1% that must always be.
HEAVY_HITTER_SHARE = 0.00075


# Partial sketches that are merged before the last step, so that no task has to take one from every task.
SKETCH_GROUPS = 64


def approx_top_words(text_lines: DataFrame, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """(word, cnt): the corpus words that fill at least about `share` of all tokens, with estimated counts."""
    from sparktally.operators.sketches import frequency_sketch, heavy_hitters, merge_frequencies

    group = F.pmod(F.spark_partition_id(), F.lit(SKETCH_GROUPS)).alias("part")
    partial = frequency_sketch(corpus_tokens(text_lines).select("word", group), "word", ["part"])
    return heavy_hitters(merge_frequencies(partial), share, "word")


def run_approx_top_words(spark: SparkSession, tables: str) -> DataFrame:
    """The corpus words that fill at least 0.075% of all tokens, estimated from sketches."""
    return approx_top_words(text_lines_of(spark, tables))
