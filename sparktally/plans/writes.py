"""Jobs that write: keyed-table loads and upserts, compaction, quarantines and file exports.

Each `run_*` function writes into a fresh folder under the session's checkpoint folder and
returns what it wrote, read back lazily.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktally.functions.text import escape_field, token_array
from sparktally.operators.cells import CELL_COLUMNS, latest_cells, to_cells, version_trim
from sparktally.operators.counts import sort_by_count
from sparktally.operators.puts import dedup_puts, put_version, valid_puts, with_reason
from sparktally.operators.slots import corrupt_slots, domain_counts
from sparktally.plans.corpus import corpus_word_counts, text_lines_of
from sparktally.plans.domains import current_domains, current_slots, rank_dump
from sparktally.session import new_work_folder
from sparktally.sources.dumps import read_table
from sparktally.sources.files import (
    parse_pairs_text,
    read_lines,
    read_pairs_seqfile,
    remove_own_folder,
    write_lines,
    write_pairs_seqfile,
    write_pairs_text,
)
from sparktally.sources.store import KeyedStore


def declarations(table_families: DataFrame, *names: str) -> dict[str, dict[str, int | None]]:
    """{table: {family: max_versions}} of the named tables, or of all, from a families table.

    The declarations are catalog metadata, one row per (table, family); they are brought to the
    Spark driver because it issues the DDL for each table.
    """
    wanted = table_families.where(F.col("table_name").isin(*names)) if names else table_families
    rows = wanted.select("table_name", "family", "max_versions").distinct().collect()
    out: dict[str, dict[str, int | None]] = {}
    for r in rows:
        out.setdefault(r["table_name"], {})[r["family"]] = r["max_versions"]
    return out


def put_counts(
    store: KeyedStore, name: str, counts: DataFrame, key: str, count: str, family: str, qualifier: str
) -> DataFrame:
    """Upserts each count as plain decimal text into cell (key, family, qualifier).

    The counts get one version newer than anything stored, so they replace old values; keys
    that are not produced keep their cells. Returns the rejected rows (empty keys).
    """
    cells = to_cells(counts, key, F.lit(family), F.lit(qualifier), F.col(count).cast("bigint").cast("string"))
    return store.put(name, cells)


def load_dump_table(store: KeyedStore, name: str, decl: dict[str, int | None], dump: DataFrame) -> None:
    """Creates a table with its declared families and bulk-loads a dump into it."""
    store.create(name, decl.keys(), decl)
    store.load(name, dump)


def compact_dump(rows: DataFrame, path: str) -> DataFrame:
    """Writes cells to `path` as Parquet, range-partitioned and sorted by row key, and reads
    them back. Sorted files let key lookups and ranges skip row groups by their statistics."""
    rows.repartitionByRange("row_key", "family", "qualifier", "version").sortWithinPartitions("row_key", "family", "qualifier", "version").write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def run_batch_put(spark: SparkSession, tables: str, target: str = "sentence_cells") -> DataFrame:
    """Applies the put log to the sentence table; the newest version per cell wins."""
    work = new_work_folder(spark, "batch-put")
    families = read_table(spark, tables, "table_families")
    decl = declarations(families, target)
    store = KeyedStore(spark, work)
    load_dump_table(store, target, decl[target], read_table(spark, tables, target))
    puts = read_table(spark, tables, "cell_puts").where(F.col("target") == target)
    checked = with_reason(dedup_puts(puts), families)
    checked.where(F.col("reason").isNotNull()).write.parquet(f"{work}/quarantine")
    # The batch holds only puts that passed validation, so the store rejects none of them.
    store.put(target, valid_puts(puts, families).select(*CELL_COLUMNS))
    store.compact(target)
    return store.current(target)


def run_create_and_load(spark: SparkSession, tables: str) -> DataFrame:
    """Recreates every declared table empty, then loads all valid puts into them."""
    work = new_work_folder(spark, "create-and-load")
    families = read_table(spark, tables, "table_families")
    decl = declarations(families)
    store = KeyedStore(spark, work)
    for name, fams in sorted(decl.items()):
        store.create(name, fams.keys(), fams)
    staged = f"{work}/_valid_puts"
    valid_puts(read_table(spark, tables, "cell_puts"), families).write.partitionBy("target").parquet(staged)
    store.put_many(spark.read.parquet(staged))
    parts = [store.current(n).select(F.lit(n).alias("table_name"), *CELL_COLUMNS) for n in sorted(decl)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_table_create(spark: SparkSession, tables: str, name: str = "sentence_cells") -> DataFrame:
    """Creates a table, fills it, creates it again and puts only the lang cells: nothing older survives."""
    work = new_work_folder(spark, "table-create")
    decl = declarations(read_table(spark, tables, "table_families"), name)[name]
    current = latest_cells(read_table(spark, tables, name))
    store = KeyedStore(spark, work)
    store.create(name, decl.keys(), decl)
    store.put(name, current)
    store.create(name, decl.keys(), decl)
    store.put(name, current.where(F.col("family") == "lang"))
    return store.current(name).select("row_key", "family", "qualifier", "value")


def upsert_word_counts(spark: SparkSession, tables: str, counts: DataFrame) -> DataFrame:
    """Loads word_stats into a new store, upserts the counts into result:num and returns its current cells."""
    work = new_work_folder(spark, "word-stats")
    decl = declarations(read_table(spark, tables, "table_families"), "word_stats")["word_stats"]
    store = KeyedStore(spark, work)
    load_dump_table(store, "word_stats", decl, read_table(spark, tables, "word_stats"))
    put_counts(store, "word_stats", counts, "word", "cnt", "result", "num")
    return store.current("word_stats").select("row_key", "family", "qualifier", "value")


def run_counts_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Stores the corpus word counts in result:num of word_stats, keeping stale keys."""
    return upsert_word_counts(spark, tables, corpus_word_counts(text_lines_of(spark, tables)))


def column_word_counts(cells: DataFrame, family: str = "content", qualifier: str = "") -> DataFrame:
    """(word, cnt) over the current values of one column of a keyed table's stored rows.

    Only that column is read: the family and qualifier filters reach the scan (and the family
    partition of a stored table) before the merge to current values.
    """
    from sparktally.operators.text import tokenize
    from sparktally.plans.cells import column_values

    texts = column_values(cells, family, qualifier)
    return tokenize(texts, "value").groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def table_word_count(
    store: KeyedStore, source: str, target: str, family: str = "content", qualifier: str = "",
    out_family: str = "result", out_qualifier: str = "num",
) -> DataFrame:
    """Counts the words of one column of table `source` and upserts each count, as decimal
    text, into out_family:out_qualifier of table `target`. Returns rejected rows (empty words
    cannot occur, so normally none). A rerun writes the same values again and changes nothing."""
    counts = column_word_counts(store.stored(source), family, qualifier)
    return put_counts(store, target, counts, "word", "cnt", out_family, out_qualifier)


def run_table_word_count(spark: SparkSession, tables: str) -> DataFrame:
    """Counts the words of the current content:'' column of the sentence table into word_stats."""
    counts = column_word_counts(read_table(spark, tables, "sentence_cells"))
    return upsert_word_counts(spark, tables, counts)


def word_index(cells: DataFrame, path: str) -> DataFrame:
    """Writes (word, row_key, positions) of the current content:'' sentences to `path`, sorted by word.

    Positions count the words of a sentence from 1. Sorted files let a lookup of one word skip all
    others by their statistics; a word found in many sentences may span several files.
    """
    from sparktally.plans.cells import column_values

    words = column_values(cells, "content", "").select("row_key", F.posexplode(token_array("value")).alias("at", "word"))
    index = words.groupBy("word", "row_key").agg(F.sort_array(F.collect_list(F.col("at") + 1)).alias("positions"))
    index.repartitionByRange("word", "row_key").sortWithinPartitions("word", "row_key").write.parquet(path)
    return cells.sparkSession.read.parquet(path)


def run_word_index(spark: SparkSession, tables: str) -> DataFrame:
    """A search index over the sentence table: where each word occurs."""
    return word_index(read_table(spark, tables, "sentence_cells"), new_work_folder(spark, "word-index"))


def refresh_results(
    store: KeyedStore, puts: DataFrame, sentences: str, results: str, words: str, domains: str, work: str
) -> None:
    """Applies the put log to the tables of `store`, then refreshes both result tables from them.

    Invalid puts are set aside with a reason under `work`. The words of table `sentences` are counted
    into `words`, the domains of table `results` into `domains`. A stage that fails ends the job;
    running it again is safe, as puts and counts replace equal values.
    """
    batch = puts.select("target", "row_key", "family", "qualifier", "value", put_version().alias("version"))
    store.put_many(batch).write.parquet(f"{work}/rejected-puts")
    table_word_count(store, sentences, words)
    domain_rank_table(store, results, domains, work)


def run_refresh_results(spark: SparkSession, tables: str) -> DataFrame:
    """Loads the stored tables, applies the waiting puts and returns the refreshed result cells."""
    work = new_work_folder(spark, "refresh-results")
    store = KeyedStore(spark, work)
    for name, families in declarations(read_table(spark, tables, "table_families")).items():
        store.create(name, families.keys(), families)
    for name in ("sentence_cells", "rank_cells", "word_stats"):
        store.load(name, read_table(spark, tables, name))
    refresh_results(store, read_table(spark, tables, "cell_puts"), "sentence_cells", "rank_cells", "word_stats", "domain_stats", work)
    cells = [store.current(n).select(F.lit(n).alias("table_name"), "row_key", "family", "qualifier", "value") for n in ("word_stats", "domain_stats")]
    return cells[0].unionByName(cells[1])


def run_latest_cells(spark: SparkSession, tables: str) -> DataFrame:
    """Compacts the search-result dump to its current cells and writes that table."""
    path = new_work_folder(spark, "rank-cells-current")
    return compact_dump(latest_cells(rank_dump(spark, tables)), path).select(*CELL_COLUMNS)


def run_version_trim(spark: SparkSession, tables: str, name: str = "sentence_cells") -> DataFrame:
    """Keeps the versions each declared family allows and writes the compacted table."""
    decl = declarations(read_table(spark, tables, "table_families"), name).get(name, {})
    path = new_work_folder(spark, "version-trim")
    return compact_dump(version_trim(read_table(spark, tables, name), decl), path).select(*CELL_COLUMNS)


def run_corrupt_rank_records(spark: SparkSession, tables: str) -> DataFrame:
    """Writes the current slots whose record yields no domain, with a reason, as a table."""
    path = new_work_folder(spark, "corrupt-slots")
    corrupt_slots(current_slots(rank_dump(spark, tables))).write.parquet(path)
    return spark.read.parquet(path).select("row_key", "slot", "value", "reason")


def rank_domains_to_table(
    spark: SparkSession, dump: DataFrame, store: KeyedStore, work: str, target: str = "domain_stats"
) -> DataFrame:
    """Counts domain slots into an intermediate SequenceFile, then upserts RESULT:NUM per domain
    into table `target` of `store`.

    The job runs in two stages: the counts are materialized as a Text/IntWritable SequenceFile
    under `work`, which the upsert then reads. The intermediate folder
    is deleted only after both stages succeed; any failure fails the job. Returns the counts that
    were stored, most frequent first.
    """
    seq = f"{work}/domain-counts.seq"
    write_pairs_seqfile(domain_counts(current_domains(dump)), "domain", "cnt", seq)
    read_pairs_seqfile(spark, seq, "domain", "cnt").write.parquet(f"{work}/domain-counts")
    counts = spark.read.parquet(f"{work}/domain-counts")
    put_counts(store, target, counts, "domain", "cnt", "RESULT", "NUM")
    remove_own_folder(spark, seq)
    return sort_by_count(counts, "cnt", "domain")


def domain_rank_table(store: KeyedStore, source: str, target: str, work: str) -> DataFrame:
    """Domain ranking between stored tables: counts the domains of `source`'s current slots into
    RESULT:NUM of `target`, and returns the counts most frequent first."""
    return rank_domains_to_table(store.spark, store.stored(source), store, work, target)


def run_domain_rank(spark: SparkSession, tables: str) -> DataFrame:
    """Domain slot counts, most frequent first, also upserted into domain_stats."""
    work = new_work_folder(spark, "domain-rank")
    decl = declarations(read_table(spark, tables, "table_families"), "domain_stats")
    store = KeyedStore(spark, work)
    store.create("domain_stats", decl["domain_stats"].keys(), decl["domain_stats"])
    return rank_domains_to_table(spark, rank_dump(spark, tables), store, work)


def run_table_export_text(spark: SparkSession, tables: str) -> DataFrame:
    """Exports current sentence cells as escaped tab-separated lines into a new folder."""
    path = new_work_folder(spark, "sentence-export")
    cells = latest_cells(read_table(spark, tables, "sentence_cells"))
    line = F.concat_ws(
        "\t",
        *[escape_field(F.col(c).cast("string")) for c in ("row_key", "family", "qualifier", "version", "value")],
    )
    write_lines(cells, line, path)
    return read_lines(spark, path)


def run_text_sink(spark: SparkSession, tables: str) -> DataFrame:
    """Writes the corpus word counts as word<TAB>count lines into a new folder, read back."""
    path = new_work_folder(spark, "word-counts-text")
    write_pairs_text(corpus_word_counts(text_lines_of(spark, tables)), "word", "cnt", path)
    return read_lines(spark, path)


def run_seqfile_sink(spark: SparkSession, tables: str) -> DataFrame:
    """Writes the domain counts as a Text/IntWritable SequenceFile and reads them back."""
    path = new_work_folder(spark, "domain-counts-seq")
    write_pairs_seqfile(domain_counts(current_domains(rank_dump(spark, tables))), "domain", "cnt", path)
    return read_pairs_seqfile(spark, path, "domain", "cnt")


def read_word_count_text(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """(word, cnt) from a folder of word<TAB>count lines."""
    pairs = parse_pairs_text(read_lines(spark, path), "word", "cnt")
    return pairs.select("word", F.col("cnt").cast("bigint").alias("cnt"))


# DuckDB statements over the same tables stating what the write jobs leave behind.
def current_cells_sql(table: str, where: str = "") -> str:
    return f"""(SELECT row_key, family, qualifier, value, version FROM (SELECT DISTINCT * FROM {table}) {where}
  QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC, value DESC) = 1)"""


_VALID_PUTS = """(SELECT target, row_key, family, coalesce(qualifier, '') AS qualifier, value,
    coalesce(version, epoch_us(received_at) // 1000) AS version
  FROM (SELECT DISTINCT ON (put_id) * FROM cell_puts ORDER BY put_id) p
  WHERE EXISTS (SELECT 1 FROM table_families f WHERE f.table_name = p.target AND f.family = p.family)
    AND row_key IS NOT NULL AND row_key <> '' AND value IS NOT NULL)"""

BATCH_PUT_SQL = f"""
SELECT row_key, family, qualifier, value, version FROM (
  SELECT row_key, family, qualifier, value, version FROM {current_cells_sql('sentence_cells')}
  UNION ALL SELECT row_key, family, qualifier, value, version FROM {_VALID_PUTS} WHERE target = 'sentence_cells')
QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC, value DESC) = 1
"""
CREATE_AND_LOAD_SQL = f"""
SELECT target AS table_name, row_key, family, qualifier, value, version FROM {_VALID_PUTS}
QUALIFY row_number() OVER (PARTITION BY target, row_key, family, qualifier ORDER BY version DESC, value DESC) = 1
"""
TABLE_CREATE_SQL = f"SELECT row_key, family, qualifier, value FROM {current_cells_sql('sentence_cells')} WHERE family = 'lang'"
_CORPUS_COUNTS = r"""(SELECT word, count(*) AS cnt FROM (
    SELECT unnest(regexp_extract_all(
      CASE WHEN line_no = 1 THEN regexp_replace(line, '^\x{FEFF}', '') ELSE line END, '[^ \t\n\r\f]+')) AS word
    FROM text_lines WHERE NOT regexp_matches(file_path, '(^|/)[_.][^/]*$')) GROUP BY word)"""
_CONTENT_COUNTS = r"""(SELECT word, count(*) AS cnt FROM (
    SELECT unnest(regexp_extract_all(value, '[^ \t\n\r\f]+')) AS word FROM """ + current_cells_sql("sentence_cells") + r"""
    WHERE family = 'content' AND qualifier = '') GROUP BY word)"""


def _upsert_sql(counts: str) -> str:
    return f"""
SELECT row_key, family, qualifier, value FROM {current_cells_sql('word_stats')} c
WHERE NOT (family = 'result' AND qualifier = 'num' AND row_key IN (SELECT word FROM {counts}))
UNION ALL SELECT word, 'result', 'num', CAST(cnt AS VARCHAR) FROM {counts}
"""


WORD_INDEX_SQL = r"""
SELECT word, row_key, list(CAST(place AS INTEGER) ORDER BY place) AS positions FROM (
  SELECT row_key, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM (
    SELECT row_key, regexp_extract_all(value, '[^ \t\n\r\f]+') AS words FROM """ + current_cells_sql("sentence_cells") + """
    WHERE family = 'content' AND qualifier = '')) GROUP BY word, row_key
"""


def _updated(table: str) -> str:
    return f"""(SELECT * FROM (SELECT row_key, family, qualifier, value, version FROM {table}
    UNION ALL SELECT row_key, family, qualifier, value, version FROM {_VALID_PUTS} WHERE target = '{table}')
  QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC, value DESC) = 1)"""


REFRESH_RESULTS_SQL = rf"""
WITH words AS (
  SELECT word, count(*) AS cnt FROM (SELECT unnest(regexp_extract_all(value, '[^ \t\n\r\f]+')) AS word
    FROM {_updated('sentence_cells')} WHERE family = 'content' AND qualifier = '') GROUP BY word),
domains AS (
  SELECT json_extract_string(value, '$.domain') AS domain, count(*) AS cnt FROM {_updated('rank_cells')}
  WHERE family = 'DATA' AND regexp_full_match(qualifier, 'RANK_([1-9]|1[0-9]|20)')
    AND CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' AND json_type(value, '$.domain') = 'VARCHAR'
      AND json_extract_string(value, '$.domain') <> '' END GROUP BY domain)
SELECT 'word_stats' AS table_name, row_key, family, qualifier, value FROM {_updated('word_stats')}
WHERE NOT (family = 'result' AND qualifier = 'num' AND row_key IN (SELECT word FROM words))
UNION ALL SELECT 'word_stats', word, 'result', 'num', CAST(cnt AS VARCHAR) FROM words
UNION ALL SELECT 'domain_stats', domain, 'RESULT', 'NUM', CAST(cnt AS VARCHAR) FROM domains
UNION ALL SELECT 'domain_stats', row_key, family, qualifier, value
FROM (SELECT * FROM {_VALID_PUTS} WHERE target = 'domain_stats'
  QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC, value DESC) = 1)
WHERE NOT (family = 'RESULT' AND qualifier = 'NUM' AND row_key IN (SELECT domain FROM domains))
"""
COUNTS_UPSERT_SQL = _upsert_sql(_CORPUS_COUNTS)
TABLE_WORD_COUNT_SQL = _upsert_sql(_CONTENT_COUNTS)
VERSION_TRIM_SQL = """
SELECT row_key, family, qualifier, value, version FROM (
  SELECT s.*, f.max_versions,
    row_number() OVER (PARTITION BY row_key, s.family, qualifier ORDER BY version DESC, value DESC) AS n
  FROM (SELECT DISTINCT * FROM sentence_cells) s
  JOIN table_families f ON f.table_name = 'sentence_cells' AND f.family = s.family)
WHERE max_versions IS NULL OR n <= max_versions
"""


def _escape_sql(x: str) -> str:
    return f"replace(replace(replace(replace({x}, '\\', '\\\\'), chr(9), '\\t'), chr(10), '\\n'), chr(13), '\\r')"


TABLE_EXPORT_TEXT_SQL = (
    "SELECT concat_ws(chr(9), "
    + ", ".join(_escape_sql(c) for c in ("row_key", "family", "qualifier", "CAST(version AS VARCHAR)", "value"))
    + f") AS value FROM {current_cells_sql('sentence_cells')}"
)
TEXT_SINK_SQL = f"SELECT word || chr(9) || CAST(cnt AS VARCHAR) AS value FROM {_CORPUS_COUNTS}"


def word_count_files(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Counts every word in the files of folder `source` and writes `word<TAB>count` lines,
    sorted by word, into the new folder `target`; fails without writing if `target` exists.

    Hidden files are skipped and compressed files decompressed. Returns the written counts
    read back, ordered by word.
    """
    from sparktally.operators.text import tokenize
    lines = read_lines(spark, source)
    counts = tokenize(lines, "value").groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))
    write_pairs_text(counts.orderBy("word"), "word", "cnt", target)
    return read_word_count_text(spark, target).orderBy("word")


def merge_word_count_outputs(spark: SparkSession, folders: list[str]) -> DataFrame:
    """Merges several `word<TAB>count` output folders into one (word, cnt) by summing."""
    from sparktally.plans.corpus import merge_word_counts

    return merge_word_counts(read_word_count_text(spark, folders))
