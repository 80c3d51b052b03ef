"""Words that belong together, and sentences that hold a phrase."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktally.functions.text import token_array
from sparktally.operators.text import corpus_lines
from sparktally.plans.cells import column_values, sentence_dump
from sparktally.plans.corpus import CORPUS_CTE, text_lines_of
from sparktally.plans.domains import rank_dump
from sparktally.plans.writes import current_cells_sql, word_index
from sparktally.session import new_work_folder, stored

# Log-likelihood ratio that chance alone exceeds once in a thousand times (chi-square, one degree).
SIGNIFICANT = 10.83

# Pairs that one task counts, which takes about 200 MB of its memory if half of them are distinct.
PAIRS_PER_TASK = 1_250_000

# Fewer words than this are dealt to several tasks, so that the list of them stays small.
MOST_SHARED_WORDS = 10_000


def near_pairs(text_lines: DataFrame, reach: int = 4, deal: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """(word_a, word_b): every token of a line with each of the next `reach` tokens.

    Each token first gets the tokens that follow it as one text, in a time that grows with the length
    of the line. `deal` may move these rows (word_a, line_id, next) to other tasks, which takes fewer
    bytes than moving pairs, and may put other columns in place of line_id; they stay beside the pairs.
    """
    line_id = F.xxhash64("file_path", "line_no").alias("line_id")
    lines = corpus_lines(text_lines).select(line_id, F.explode(F.array(token_array("line"))).alias("words"))
    following = [F.slice("words", n + 1, F.size("words")) for n in range(1, reach + 1)]
    names = [f"_{n}" for n in range(1, reach + 1)]
    places = lines.select("line_id", F.inline(F.arrays_zip("words", *following)).alias("word_a", *names))
    rows = places.where(F.col("_1").isNotNull()).select("word_a", "line_id", F.concat_ws(" ", *names).alias("next"))
    rows = deal(rows) if deal else rows.drop("line_id")
    return rows.select(*[c for c in rows.columns if c != "next"], F.explode(F.split("next", " ")).alias("word_b"))


def pair_totals(text_lines: DataFrame, reach: int = 4) -> DataFrame:
    """(word, firsts, seconds): how many of the `near_pairs` have the word first, and how many second.

    Both follow from the places of a word in its lines, so no pair is made.
    """
    words = corpus_lines(text_lines).select(F.explode(F.array(token_array("line"))).alias("words"))
    places = words.select(F.size("words").alias("size"), F.posexplode("words").alias("place", "word"))
    after, before = F.least(F.col("size") - F.col("place") - 1, F.lit(reach)), F.least("place", F.lit(reach))
    return places.groupBy("word").agg(F.sum(after).alias("firsts"), F.sum(before).alias("seconds"))


def log_likelihood(together: str, a: str, b: str, total: str):
    """How far a 2x2 table of counts is from independence: twice the sum of observed * ln(observed / expected).

    `together` pairs have both words in their places, `a` and `b` have one of them there, of `total`.
    """
    cells = [
        (f"{together}", f"{a} * {b}"), (f"({a} - {together})", f"{a} * ({total} - {b})"),
        (f"({b} - {together})", f"({total} - {a}) * {b}"), (f"({total} - {a} - {b} + {together})", f"({total} - {a}) * ({total} - {b})"),
    ]
    return F.expr("2 * (" + " + ".join(f"if({o} > 0, {o} * ln({o} * {total} / ({e})), 0)" for o, e in cells) + ")")


def word_pairs(text_lines: DataFrame, reach: int = 4, least: int = 2, score: float = SIGNIFICANT) -> DataFrame:
    """(word_a, word_b, cnt, expected, score): words that follow each other closely more often than chance explains.

    `cnt` pairs of tokens at most `reach` places apart have word_a first and word_b second; `expected`
    is that number if the words were independent. All pairs that begin with one word are counted in one
    task, and the number of pairs sets the number of tasks, so that the counts of a task fit in memory at
    any size of the corpus. Words that begin too many pairs for one task are dealt to several by line, and
    their counts are added up. The totals of each word are stored, so that the joins can split a common word.
    """
    totals = stored(pair_totals(text_lines, reach), "pair-totals")
    total = totals.agg(F.sum("firsts")).first()[0] or 0
    tasks = total // PAIRS_PER_TASK + 1
    frequent = totals.where(F.col("firsts") > max(PAIRS_PER_TASK, total // MOST_SHARED_WORDS)).select(
        F.col("word").alias("word_a"), F.ceil(F.col("firsts") / PAIRS_PER_TASK).alias("_shares"))

    def by_first_word(rows: DataFrame) -> DataFrame:
        shared = rows.join(F.broadcast(frequent), "word_a", "left")
        return shared.select("word_a", F.expr("pmod(line_id, _shares)").alias("share"), "next").repartition(tasks, "word_a", "share")

    counts = near_pairs(text_lines, reach, by_first_word).groupBy("word_a", "share", "word_b").agg(F.count("*").alias("cnt"))
    counts = stored(counts.where(F.col("share").isNotNull() | (F.col("cnt") >= least)), "pair-counts")
    added = counts.where(F.col("share").isNotNull()).groupBy("word_a", "word_b").agg(F.sum("cnt").alias("cnt"))
    repeated = counts.where(F.col("share").isNull()).drop("share").unionByName(added.where(F.col("cnt") >= least))
    firsts = totals.select(F.col("word").alias("word_a"), F.col("firsts").cast("double").alias("_a"))
    seconds = totals.select(F.col("word").alias("word_b"), F.col("seconds").cast("double").alias("_b"))
    both = repeated.join(firsts, "word_a").join(seconds, "word_b").withColumn("_n", F.lit(float(total)))
    scored = both.select(
        "word_a", "word_b", "cnt", F.expr("_a * _b / _n").alias("expected"), log_likelihood("cnt", "_a", "_b", "_n").alias("score"))
    return scored.where((F.col("cnt") > F.col("expected")) & (F.col("score") >= score))


def phrase_search(index: DataFrame, phrases: DataFrame) -> DataFrame:
    """(phrase, row_key, positions): the rows of a word index that hold each phrase, and where it starts.

    `index` is the stored output of `word_index`, `phrases` has a column `phrase`. Both sides are cut
    into the same words, and phrases with the same words are one. A phrase of one word is looked up in
    the index. For longer ones, the positions of all their words are put in order within each row. Where
    one of these words begins phrases of some size and that many stand side by side, they are compared
    with the phrases as a whole. So the work grows with the words of the rows, not with rows times phrases.
    """
    words = phrases.select(token_array("phrase").alias("words")).where(F.size("words") > 0).distinct()
    words = stored(words.select(F.array_join("words", " ").alias("phrase"), "words"), "phrases")
    longer = words.where(F.size("words") > 1)
    places = longer.select(F.size("words").alias("size"), F.posexplode("words").alias("place", "word"))
    begun = F.collect_set(F.when(F.col("place") == 0, F.col("size")))
    parts = stored(places.groupBy("word").agg(begun.alias("sizes")), "phrase-words")

    held = index.join(parts, "word").groupBy("row_key").agg(F.collect_list(F.struct("positions", "word", "sizes")).alias("_w"))
    placed = F.flatten(F.transform("_w", lambda w: F.transform(
        w["positions"], lambda at: F.struct(at.alias("at"), w["word"].alias("word"), w["sizes"].alias("sizes")))))
    rows = held.select("row_key", F.explode(F.array(F.sort_array(placed))).alias("_w"))
    starts = rows.select("row_key", "_w", F.posexplode("_w").alias("_i", "_first"))
    starts = starts.select("row_key", "_w", "_i", F.col("_first.at").alias("at"), F.explode("_first.sizes").alias("size"))
    side_by_side = starts.where(F.get("_w", F.col("_i") + F.col("size") - 1)["at"] == F.col("at") + F.col("size") - 1)
    runs = side_by_side.select("row_key", "at", F.array_join(F.slice("_w", F.col("_i") + 1, F.col("size"))["word"], " ").alias("phrase"))
    runs = runs.groupBy("row_key", "phrase").agg(F.sort_array(F.collect_list("at")).alias("positions"))

    single = index.withColumnRenamed("word", "phrase").join(words.where(F.size("words") == 1), "phrase", "left_semi")
    return single.select("phrase", "row_key", "positions").unionByName(runs.join(longer, "phrase", "left_semi"))


def run_word_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Words of the corpus that stand near each other more often than chance explains."""
    return word_pairs(text_lines_of(spark, tables))


def run_phrase_search(spark: SparkSession, tables: str) -> DataFrame:
    """Sentences that hold the text of a tracked keyword, as an exact phrase."""
    index = word_index(sentence_dump(spark, tables), new_work_folder(spark, "word-index"))
    return phrase_search(index, column_values(rank_dump(spark, tables), "META", "keyword").select(F.col("value").alias("phrase")))


WORD_PAIRS_SQL = "WITH" + CORPUS_CTE + r""",
words AS (SELECT file_path, line_no, line, regexp_extract_all(line, '[^ \t\n\r\f]+') AS w FROM corpus),
places AS (SELECT w, unnest(range(1, len(w))) AS i FROM words),
pairs AS (SELECT w[i] AS word_a, unnest(w[i + 1 : i + 4]) AS word_b FROM places),
counted AS (SELECT word_a, word_b, CAST(count(*) AS DOUBLE) AS o FROM pairs GROUP BY ALL),
totals AS (
  SELECT *, sum(o) OVER (PARTITION BY word_a) AS a, sum(o) OVER (PARTITION BY word_b) AS b, sum(o) OVER () AS n FROM counted),
scored AS (
  SELECT word_a, word_b, CAST(o AS BIGINT) AS cnt, a * b / n AS expected, 2 * (
    o * ln(o * n / (a * b)) + CASE WHEN a > o THEN (a - o) * ln((a - o) * n / (a * (n - b))) ELSE 0 END
    + CASE WHEN b > o THEN (b - o) * ln((b - o) * n / ((n - a) * b)) ELSE 0 END
    + CASE WHEN n - a - b + o > 0 THEN (n - a - b + o) * ln((n - a - b + o) * n / ((n - a) * (n - b))) ELSE 0 END) AS score
  FROM totals WHERE o >= 2)
SELECT * FROM scored WHERE cnt > expected AND score >= 10.83
"""

PHRASE_SEARCH_SQL = r"""
WITH phrases AS (
  SELECT DISTINCT regexp_extract_all(value, '[^ \t\n\r\f]+') AS p FROM """ + current_cells_sql("rank_cells") + r"""
  WHERE family = 'META' AND qualifier = 'keyword'),
sentences AS (
  SELECT row_key, regexp_extract_all(value, '[^ \t\n\r\f]+') AS w FROM """ + current_cells_sql("sentence_cells") + """
  WHERE family = 'content' AND qualifier = ''),
places AS (SELECT row_key, w, unnest(range(1, len(w) + 1)) AS i FROM sentences)
SELECT array_to_string(p, ' ') AS phrase, row_key, list(CAST(i AS INTEGER) ORDER BY i) AS positions
FROM places JOIN phrases ON w[i] = p[1] AND w[i : i + len(p) - 1] = p WHERE len(p) > 0 GROUP BY ALL
"""
