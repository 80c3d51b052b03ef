"""Streaming jobs. Each `start_*` function starts a query and returns it; the matching
`read_*` function reads the job's output table as it stands."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from sparktally.operators.puts import dedup_puts, merge_bursts, put_bursts, with_reason
from sparktally.operators.slots import slot_rows, utc_day, utc_hour, with_domain
from sparktally.operators.text import tokenize
from sparktally.plans.corpus import stored_counts
from sparktally.plans.writes import put_counts
from sparktally.sources.files import complete_folders, path_exists
from sparktally.sources.store import KeyedStore
from sparktally.streaming.changes import apply_newest_values

PUT_LOG_SCHEMA = (
    "put_id BIGINT, batch_id BIGINT, target STRING, row_key STRING, family STRING, qualifier STRING, "
    "value STRING, version BIGINT, received_at TIMESTAMP"
)
CELLS_SCHEMA = "row_key STRING, family STRING, qualifier STRING, value STRING, version BIGINT"


def arriving(spark: SparkSession) -> DataStreamReader:
    """A reader that takes every file of a folder, however old it is when it arrives.

    By default a file stream skips files that are a week older than the newest one it has seen.
    """
    return spark.readStream.option("maxFileAge", "36500d")


def _writer(df: DataFrame, checkpoint: str, once: bool):
    w = df.writeStream.option("checkpointLocation", checkpoint)
    return w.trigger(availableNow=True) if once else w.trigger(processingTime="10 seconds")


def _write_epoch(df: DataFrame, folder: str, epoch: int) -> None:
    """Writes one micro-batch's rows to folder/epoch=N, replacing that batch's earlier attempt."""
    df.withColumn("epoch", F.lit(epoch)).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("epoch").parquet(folder)


# Running word counts over a folder of text files.

def _running_counts(spark: SparkSession, source: str) -> DataFrame:
    """(word, cnt): running counts over the text files arriving in `source`."""
    lines = arriving(spark).format("text").option("recursiveFileLookup", "true").load(source)
    lines = lines.where(~F.col("_metadata.file_name").rlike("^[_.]"))
    return tokenize(lines, "value").groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def start_word_count_stream(spark: SparkSession, source: str, checkpoint: str, table: str, once: bool = True) -> StreamingQuery:
    """Counts words of the text files arriving in `source`, keeping running counts.

    The file source records the files it has read in the checkpoint, so each file counts
    once across restarts; the running counts live in the checkpointed state store. After each
    micro-batch, the words whose count changed are written to `table` under the batch id.
    """
    return (
        _writer(_running_counts(spark, source), checkpoint, once)
        .outputMode("update")
        .foreachBatch(lambda df, epoch: _write_epoch(df, table, epoch))
        .start()
    )


def read_word_counts(spark: SparkSession, table: str) -> DataFrame:
    """(word, cnt): the latest running count of every word."""
    t = spark.read.parquet(table)
    latest = t.groupBy("word").agg(F.max(F.struct("epoch", "cnt")).alias("_l"))
    return latest.select("word", F.col("_l.cnt").alias("cnt"))


def start_word_count_diff_stream(
    spark: SparkSession, source: str, checkpoint: str, table: str, word_stats: DataFrame, once: bool = True,
) -> StreamingQuery:
    """Maintains the difference between stored word counts and those of the files arriving in `source`.

    Each micro-batch writes the words whose running count changed, with the stored count beside it, to
    `table` under the batch id; the first one also writes all stored words that it does not contain. So
    the table is right after every micro-batch, and one that is tried again overwrites its own rows.
    """

    def apply(changed: DataFrame, epoch: int) -> None:
        _write_epoch(word_count_differences(word_stats, changed, "full_outer" if epoch == 0 else "right"), table, epoch)

    return _writer(_running_counts(spark, source), checkpoint, once).outputMode("update").foreachBatch(apply).start()


def read_word_count_differences(spark: SparkSession, table: str) -> DataFrame:
    """(word, old_cnt, new_cnt, diff): the latest difference of every word."""
    latest = spark.read.parquet(table).groupBy("word").agg(F.max_by(F.struct("old_cnt", "new_cnt", "diff"), "epoch").alias("_l"))
    return latest.select("word", "_l.old_cnt", "_l.new_cnt", "_l.diff")


def word_count_differences(word_stats: DataFrame, counts: DataFrame, words: str = "full_outer") -> DataFrame:
    """(word, old_cnt, new_cnt, diff): counts against the stored ones, for all words or (`right`) those of `counts`.

    A stored value that is not plain digits counts as none. In `diff` a missing count is 0.
    """
    digits = F.when(F.col("value").rlike(r"^[0-9]+\z"), F.expr("try_cast(value AS BIGINT)"))
    old = stored_counts(word_stats).select(F.col("row_key").alias("word"), digits.alias("old_cnt"))
    both = old.join(counts.select("word", F.col("cnt").alias("new_cnt")), "word", words)
    diff = F.coalesce("new_cnt", F.lit(0)) - F.coalesce("old_cnt", F.lit(0))
    return both.select("word", "old_cnt", "new_cnt", diff.alias("diff"))


# Put-log replay removal.

def start_put_dedup_stream(spark: SparkSession, source: str, checkpoint: str, target: str, once: bool = True) -> StreamingQuery:
    """Passes each put_id of the put-log files arriving in `source` once, into Parquet `target`.

    The seen put_ids are kept in the checkpointed state without a watermark, so a replay is
    recognised however late it comes. The file sink commits each batch exactly once.
    """
    puts = arriving(spark).schema(PUT_LOG_SCHEMA).parquet(source)
    return (
        _writer(dedup_puts(puts), checkpoint, once)
        .outputMode("append")
        .format("parquet")
        .option("path", target)
        .start()
    )


# Bursts of writing in the put log.

def start_put_burst_stream(
    spark: SparkSession, source: str, checkpoint: str, table: str, gap_seconds: int = 300, once: bool = True,
) -> StreamingQuery:
    """Keeps the bursts of writing per target of the put-log files arriving in `source`.

    Replays are dropped by put_id, however late they come. Each micro-batch joins its puts with the
    bursts found so far and writes the result to `table` under the batch id. A late put can thus still
    join two bursts, which a watermark would have closed.
    """
    puts = dedup_puts(arriving(spark).schema(PUT_LOG_SCHEMA).parquet(source)).select("target", "received_at")

    def apply(batch: DataFrame, epoch: int) -> None:
        bursts = put_bursts(batch, gap_seconds)
        if epoch > 0:
            bursts = merge_bursts(bursts.union(_bursts_after(spark, table, epoch - 1)), gap_seconds)
        bursts.write.mode("overwrite").parquet(f"{table}/batch={epoch}")

    return _writer(puts, checkpoint, once).outputMode("append").foreachBatch(apply).start()


def _bursts_after(spark: SparkSession, table: str, epoch: int) -> DataFrame:
    return spark.read.parquet(f"{table}/batch={epoch}")


def read_put_bursts(spark: SparkSession, table: str) -> DataFrame:
    """(target, first_received, last_received, puts): the bursts after the newest complete micro-batch."""
    newest = max(int(name[len("batch="):]) for name in complete_folders(spark, table) if name.startswith("batch="))
    return _bursts_after(spark, table, newest)


# Put-log application to keyed tables.

def start_put_upsert_stream(
    spark: SparkSession, source: str, checkpoint: str, store: KeyedStore, families: DataFrame,
    quarantine: str, once: bool = True,
) -> StreamingQuery:
    """Applies the put-log files arriving in `source` to the tables of `store`.

    Replays are dropped by put_id across restarts; invalid puts go to `quarantine` with a reason;
    each valid put is appended to its target table with its version (explicit, else receipt
    time in ms), so the newest version per cell wins whatever the arrival order. A table records
    the last batch it took and does not take it twice.
    """
    from sparktally.operators.puts import put_version

    puts = dedup_puts(arriving(spark).schema(PUT_LOG_SCHEMA).parquet(source))

    def apply(batch: DataFrame, epoch: int) -> None:
        checked = with_reason(batch, families).persist()
        try:
            _write_epoch(checked.where(F.col("reason").isNotNull()), quarantine, epoch)
            valid = checked.where(F.col("reason").isNull()).withColumn("version", put_version())
            # A batch that is tried again skips the tables that already took it.
            stream = json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]
            store.put_many(valid.select("target", "row_key", "family", "qualifier", "value", "version"), batch_id=(stream, epoch))
        finally:
            checked.unpersist()

    return _writer(puts, checkpoint, once).outputMode("append").foreachBatch(apply).start()


# Domain slot counts from a stream of search-result cells.

def start_domain_rank_stream(
    spark: SparkSession, source: str, checkpoint: str, deltas: str, store: KeyedStore | None = None, once: bool = True,
) -> StreamingQuery:
    """Maintains domain slot counts over current cells while crawl versions stream in.

    A newer version of a slot cell retracts the domain of the value it replaces. Each batch's
    signed domain changes are written to `deltas` under the batch id; the newest value of every
    slot cell is kept beside them in `deltas`/_cells. With a `store`, the new totals of the
    touched domains are upserted into RESULT:NUM of its domain_stats table.
    """
    rows = slot_rows(arriving(spark).schema(CELLS_SCHEMA).parquet(source)).select("row_key", "qualifier", "version", "value")

    def apply(batch: DataFrame, epoch: int) -> None:
        def emit(changes: DataFrame) -> None:
            signed = with_domain(changes).groupBy("domain").agg(F.sum("sign").cast("bigint").alias("delta"))
            _write_epoch(signed, f"{deltas}/counts", epoch)

        apply_newest_values(batch, f"{deltas}/_cells", ["row_key", "qualifier"], epoch, emit)
        if store is not None and path_exists(spark, f"{deltas}/counts"):
            touched = spark.read.parquet(f"{deltas}/counts").where(F.col("epoch") == epoch).select("domain")
            totals = read_domain_counts(spark, deltas, keep_zero=True).join(touched, "domain", "left_semi")
            put_counts(store, "domain_stats", totals, "domain", "cnt", "RESULT", "NUM")

    return _writer(rows, checkpoint, once).outputMode("append").foreachBatch(apply).start()


def read_domain_counts(spark: SparkSession, deltas: str, keep_zero: bool = False) -> DataFrame:
    """(domain, cnt): the sum of all signed changes per domain."""
    changes = spark.read.parquet(f"{deltas}/counts")
    totals = changes.groupBy("domain").agg(F.sum("delta").cast("bigint").alias("cnt"))
    return totals if keep_zero else totals.where(F.col("cnt") > 0)


# Hourly domain observations from a stream of crawl rows, late rows included.

def start_hourly_domain_stream(spark: SparkSession, source: str, checkpoint: str, deltas: str, once: bool = True) -> StreamingQuery:
    """Counts domain slot observations per UTC hour of crawl time, with no row dropped as late.

    An observation is a stored slot row keyed by (row_key, qualifier, version); repeats count
    once and a greater value at the same key replaces the smaller one, retracting it. No
    watermark is needed: counts are additive deltas per (hour, domain), and the observations
    seen so far are kept partitioned by crawl day, so a late row reads only its own day.
    """
    rows = slot_rows(arriving(spark).schema(CELLS_SCHEMA).parquet(source)).select(
        "row_key", "qualifier", F.col("version").alias("observed"), F.lit(0).cast("bigint").alias("version"), "value",
        utc_day("version").alias("day"),
    )

    def apply(batch: DataFrame, epoch: int) -> None:
        def emit(changes: DataFrame) -> None:
            hourly = with_domain(changes).withColumn("hour_start", utc_hour("observed"))
            signed = hourly.groupBy("hour_start", "domain").agg(F.sum("sign").cast("bigint").alias("delta"))
            _write_epoch(signed, f"{deltas}/counts", epoch)

        apply_newest_values(batch, f"{deltas}/_observations", ["row_key", "qualifier", "observed"], epoch, emit, partition="day")

    return _writer(rows, checkpoint, once).outputMode("append").foreachBatch(apply).start()


def read_hourly_domain_counts(spark: SparkSession, deltas: str) -> DataFrame:
    """(hour_start, domain, cnt) from the signed hourly changes."""
    changes = spark.read.parquet(f"{deltas}/counts")
    totals = changes.groupBy("hour_start", "domain").agg(F.sum("delta").cast("bigint").alias("cnt"))
    return totals.where(F.col("cnt") > 0)
