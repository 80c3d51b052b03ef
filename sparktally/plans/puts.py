"""Jobs over the put log: validation, replay removal, batch reports, late puts and changed cells."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktally.operators.cells import CELL_COLUMNS
from sparktally.operators.counts import count_by_key
from sparktally.operators.puts import batch_report, dedup_puts, lag_quantiles, late_puts, put_bursts, valid_puts, with_reason
from sparktally.session import new_work_folder, stored
from sparktally.sources.dumps import read_table

KEYED_TABLES = ("sentence_cells", "rank_cells", "word_stats")


def put_log(spark: SparkSession, tables: str) -> DataFrame:
    """The put log table."""
    return read_table(spark, tables, "cell_puts")


def table_families(spark: SparkSession, tables: str) -> DataFrame:
    """The declared families of the keyed tables."""
    return read_table(spark, tables, "table_families")


def split_put_log(puts: DataFrame, families: DataFrame, accepted_path: str, quarantine_path: str) -> DataFrame:
    """Writes distinct valid puts to `accepted_path` and rejected ones, with their reason, to
    `quarantine_path` (both Parquet). Returns (put_id, reason) read back from both outputs."""
    checked = with_reason(dedup_puts(puts), families).cache()
    try:
        checked.where(F.col("reason").isNull()).drop("reason").write.parquet(accepted_path)
        checked.where(F.col("reason").isNotNull()).write.parquet(quarantine_path)
    finally:
        checked.unpersist()
    spark = puts.sparkSession
    accepted = spark.read.parquet(accepted_path).select("put_id", F.lit(None).cast("string").alias("reason"))
    rejected = spark.read.parquet(quarantine_path).select("put_id", "reason")
    return accepted.unionByName(rejected)


def current_versions(spark: SparkSession, tables: str, names=KEYED_TABLES) -> DataFrame:
    """(table_name, row_key, family, qualifier, version): the newest stored version per cell.

    The versions of a cell are combined and stored before any join, so a busy cell is one row there, and
    the join can split it if many puts write to it.
    """
    cells = stored_rows_of(spark, tables, names).groupBy("table_name", "row_key", "family", "qualifier")
    return stored(cells.agg(F.max("version").alias("version")), "current-versions")


def cell_changes(stored_rows: DataFrame, puts: DataFrame) -> DataFrame:
    """(table_name, row_key, family, qualifier, old_value, new_value, version): cells whose current value `puts` change.

    `stored_rows` are the stored versions of all target tables with their `table_name`, `puts` the valid
    puts. Only stored rows of cells that a put names are looked at further, and the versions of a cell are
    combined in every task first. `old_value` is NULL for a new cell; `version` is that of `new_value`.
    """
    key = ["table_name", "row_key", "family", "qualifier"]
    newest = F.max(F.struct("version", "value"))
    written = stored(puts.groupBy(F.col("target").alias("table_name"), *key[1:]).agg(newest.alias("put")), "newest-puts")
    touched = stored_rows.join(written.select(*key), key, "left_semi").groupBy(*key).agg(newest.alias("old"))
    both = written.join(stored(touched, "touched-cells"), key, "left")
    changed = both.where("old IS NULL OR put > old AND put.value <> old.value")
    return changed.select(*key, F.col("old.value").alias("old_value"), F.col("put.value").alias("new_value"), F.col("put.version").alias("version"))


def stored_rows_of(spark: SparkSession, tables: str, names=KEYED_TABLES) -> DataFrame:
    """The stored rows of several keyed tables, each with its `table_name`."""
    return reduce(DataFrame.unionByName, [read_table(spark, tables, n).select(F.lit(n).alias("table_name"), *CELL_COLUMNS) for n in names])


def run_cell_changes(spark: SparkSession, tables: str) -> DataFrame:
    """What the waiting puts change in the stored tables, written as a table for jobs that follow them."""
    puts = valid_puts(put_log(spark, tables), table_families(spark, tables))
    return stored(cell_changes(stored_rows_of(spark, tables), puts), "cell-changes")


def run_count_by_key(spark: SparkSession, tables: str) -> DataFrame:
    """Rows per target of the put log, replays included."""
    return count_by_key(put_log(spark, tables), "target")


def run_put_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """One row per put_id of the put log, replays dropped."""
    return dedup_puts(put_log(spark, tables))


def run_put_validation(spark: SparkSession, tables: str) -> DataFrame:
    """Every distinct put with the reason it is rejected (NULL when valid)."""
    work = new_work_folder(spark, "put-validation")
    return split_put_log(put_log(spark, tables), table_families(spark, tables), f"{work}/accepted", f"{work}/quarantine")


def run_batch_report(spark: SparkSession, tables: str) -> DataFrame:
    """Rows, puts, accepted and rejected puts and receipt span per batch."""
    return batch_report(put_log(spark, tables), table_families(spark, tables))


def run_put_bursts(spark: SparkSession, tables: str) -> DataFrame:
    """When each target table was written without a pause of more than five minutes."""
    return put_bursts(dedup_puts(put_log(spark, tables)))


def run_late_puts(spark: SparkSession, tables: str) -> DataFrame:
    """Valid puts older than their cell's current stored version."""
    valid = valid_puts(put_log(spark, tables), table_families(spark, tables))
    return late_puts(valid, current_versions(spark, tables))


def run_put_lag(spark: SparkSession, tables: str) -> DataFrame:
    """How far the explicit version of late puts lies behind their receipt, per target table."""
    explicit = put_log(spark, tables).where(F.col("version").isNotNull())
    valid = valid_puts(explicit, table_families(spark, tables), keep=["received_at"])
    late = late_puts(valid, current_versions(spark, tables), keep=["received_at"])
    lags = late.groupBy("target", (F.unix_millis("received_at") - F.col("put_version")).alias("lag")).agg(F.count("*").alias("n"))
    path = new_work_folder(spark, "put-lags")
    lags.write.parquet(path)
    return lag_quantiles(spark.read.parquet(path))


# DuckDB statements over the same tables stating what the put-log jobs return.
_VALID_CTE = """
puts AS (SELECT DISTINCT ON (put_id) * FROM cell_puts ORDER BY put_id),
checked AS (
  SELECT p.*, CASE
      WHEN NOT EXISTS (SELECT 1 FROM table_families f WHERE f.table_name = p.target) THEN 'unknown_target'
      WHEN p.row_key IS NULL OR p.row_key = '' THEN 'bad_key'
      WHEN p.family IS NULL OR NOT EXISTS (
        SELECT 1 FROM table_families f WHERE f.table_name = p.target AND f.family = p.family) THEN 'bad_family'
      WHEN p.value IS NULL THEN 'null_value' END AS reason,
    coalesce(p.version, epoch_us(p.received_at) // 1000) AS put_version
  FROM puts p)
"""
COUNT_BY_KEY_SQL = "SELECT target, count(*) AS cnt FROM cell_puts GROUP BY target"
PUT_DEDUP_SQL = "SELECT DISTINCT * FROM cell_puts"
PUT_VALIDATION_SQL = "WITH" + _VALID_CTE + "SELECT put_id, reason FROM checked"
BATCH_REPORT_SQL = """
WITH checked AS (
  SELECT p.*, (EXISTS (SELECT 1 FROM table_families f WHERE f.table_name = p.target AND f.family = p.family)
               AND p.row_key IS NOT NULL AND p.row_key <> '' AND p.value IS NOT NULL) AS ok
  FROM cell_puts p)
SELECT batch_id, count(*) AS rows, count(DISTINCT put_id) AS puts,
       count(DISTINCT put_id) FILTER (WHERE ok) AS accepted,
       count(DISTINCT put_id) FILTER (WHERE NOT ok) AS rejected,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM checked GROUP BY batch_id
"""
_STORED_CTE = """,
stored AS (
  SELECT 'sentence_cells' AS t, row_key, family, qualifier, max(version) AS v FROM sentence_cells GROUP BY ALL
  UNION ALL SELECT 'rank_cells', row_key, family, qualifier, max(version) FROM rank_cells GROUP BY ALL
  UNION ALL SELECT 'word_stats', row_key, family, qualifier, max(version) FROM word_stats GROUP BY ALL),
late AS (
  SELECT c.*, s.v AS stored_version
  FROM checked c JOIN stored s
    ON s.t = c.target AND s.row_key = c.row_key AND s.family = c.family AND s.qualifier = coalesce(c.qualifier, '')
  WHERE c.reason IS NULL AND s.v > c.put_version)
"""
LATE_PUTS_SQL = "WITH" + _VALID_CTE + _STORED_CTE + "SELECT put_id, target, put_version, stored_version FROM late"
PUT_LAG_SQL = "WITH" + _VALID_CTE + _STORED_CTE + """
SELECT target, count(*) AS late_puts, quantile_disc(lag, 0.5) AS p50_ms, quantile_disc(lag, 0.9) AS p90_ms,
  quantile_disc(lag, 0.99) AS p99_ms, max(lag) AS max_ms
FROM (SELECT target, epoch_us(received_at) // 1000 - version AS lag FROM late WHERE version IS NOT NULL) GROUP BY target
"""

CELL_CHANGES_SQL = "WITH" + _VALID_CTE + """,
rows AS (
  SELECT 'sentence_cells' AS table_name, row_key, family, qualifier, value, version, true AS old FROM sentence_cells
  UNION ALL SELECT 'rank_cells', row_key, family, qualifier, value, version, true FROM rank_cells
  UNION ALL SELECT 'word_stats', row_key, family, qualifier, value, version, true FROM word_stats
  UNION ALL SELECT target, row_key, family, coalesce(qualifier, ''), value, put_version, false FROM checked WHERE reason IS NULL),
cells AS (
  SELECT table_name, row_key, family, qualifier, max((version, value)) FILTER (WHERE old) AS was, max((version, value)) AS now
  FROM rows GROUP BY ALL)
SELECT table_name, row_key, family, qualifier, was[2] AS old_value, now[2] AS new_value, now[1] AS version
FROM cells WHERE was IS NULL OR was[2] <> now[2]
"""
PUT_BURSTS_SQL = """
WITH puts AS (SELECT DISTINCT put_id, target, received_at FROM cell_puts),
starts AS (
  SELECT *, coalesce(received_at - lag(received_at) OVER w > INTERVAL 5 MINUTE, true)::INT AS apart FROM puts
  WINDOW w AS (PARTITION BY target ORDER BY received_at, put_id)),
runs AS (SELECT *, sum(apart) OVER (PARTITION BY target ORDER BY received_at, put_id) AS run FROM starts)
SELECT target, min(received_at) AS first_received, max(received_at) AS last_received, count(*) AS puts
FROM runs GROUP BY target, run
"""
