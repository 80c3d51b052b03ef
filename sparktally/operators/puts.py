"""Operators over a put log: validation, replay removal and versions.

A put log row (put_id, batch_id, target, row_key, family, qualifier, value, version,
received_at) asks to write one cell of the keyed table named by `target`. Rows sharing a
put_id are replays of one put. A put without a version takes its receipt time in epoch
milliseconds. `table_families` (table_name, family, max_versions) declares the tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The checks a put must pass, in the order they are applied; the first failure is its reason.
REASONS = ["unknown_target", "bad_key", "bad_family", "null_value"]


def put_version() -> Column:
    """The explicit version, else received_at in epoch milliseconds (truncated)."""
    return F.coalesce(F.col("version"), F.unix_millis(F.col("received_at")))


def dedup_puts(puts: DataFrame) -> DataFrame:
    """One row per put_id. Replays are copies, so any of them is the put.

    Runs as an aggregate with a partial step, so a put replayed many times is reduced on the
    map side before the shuffle.
    """
    return puts.dropDuplicates(["put_id"])


def declared_families(table_families: DataFrame) -> DataFrame:
    """(table_name, families): the declared families of each table as an array."""
    return table_families.groupBy("table_name").agg(F.collect_set("family").alias("families"))


def with_reason(puts: DataFrame, table_families: DataFrame) -> DataFrame:
    """Adds `reason`: the first failing check of each put, NULL for a valid one.

    The declarations are one row per table, small enough for Spark to broadcast by its own
    size check; the put log is never shuffled for this.
    """
    decl = declared_families(table_families).withColumnRenamed("table_name", "_table")
    joined = puts.join(decl, puts["target"] == decl["_table"], "left")
    reason = (
        F.when(F.col("_table").isNull(), F.lit("unknown_target"))
        .when(F.col("row_key").isNull() | (F.col("row_key") == ""), F.lit("bad_key"))
        .when(F.col("family").isNull() | ~F.array_contains(F.col("families"), F.col("family")), F.lit("bad_family"))
        .when(F.col("value").isNull(), F.lit("null_value"))
    )
    return joined.withColumn("reason", reason).drop("_table", "families")


def valid_puts(puts: DataFrame, table_families: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Distinct valid puts as cells: target, row_key, family, qualifier ('' for NULL), value, version,
    and the `keep` columns of the log."""
    checked = with_reason(dedup_puts(puts), table_families).where(F.col("reason").isNull())
    return checked.select(
        "put_id",
        "target",
        "row_key",
        "family",
        F.coalesce(F.col("qualifier"), F.lit("")).alias("qualifier"),
        "value",
        put_version().alias("version"),
        *keep,
    )


def batch_report(puts: DataFrame, table_families: DataFrame) -> DataFrame:
    """Per batch: rows, distinct puts, accepted and rejected puts, first and last receipt."""
    checked = with_reason(puts, table_families)
    return checked.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("put_id").alias("puts"),
        F.count_distinct(F.when(F.col("reason").isNull(), F.col("put_id"))).alias("accepted"),
        F.count_distinct(F.when(F.col("reason").isNotNull(), F.col("put_id"))).alias("rejected"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )


def late_puts(valid: DataFrame, current: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Valid puts whose cell already holds a strictly newer stored version, with their `keep` columns.

    `current` has (table_name, row_key, family, qualifier, version) of the current cells.
    """
    cur = current.select(
        F.col("table_name").alias("target"), "row_key", "family", "qualifier", F.col("version").alias("stored_version")
    )
    joined = valid.join(cur, ["target", "row_key", "family", "qualifier"])
    return joined.where(F.col("stored_version") > F.col("version")).select(
        "put_id", "target", F.col("version").alias("put_version"), "stored_version", *keep
    )


def lag_quantiles(lags: DataFrame) -> DataFrame:
    """Number, quantiles and maximum of `lag` (milliseconds) per `target`, for (target, lag, n) counts.

    A quantile is the smallest lag that at least 50, 90 or 99 percent of the puts do not exceed. It
    is found exactly in two steps, so that no task orders all lags of a target: the hour it lies in
    from hourly totals, then its place among the lags of that hour.
    """
    hourly = lags.groupBy("target", F.expr("floor(lag / 3600000)").alias("hour")).agg(F.sum("n").alias("n"), F.max("lag").alias("most"))
    whole = Window.partitionBy("target")
    placed = hourly.select(
        "target", "hour", F.max("most").over(whole).alias("max_ms"), F.sum("n").over(whole).alias("late_puts"),
        (F.sum("n").over(whole.orderBy("hour")) - F.col("n")).alias("before"), "n",
    ).withColumn("percent", F.explode(F.array(*map(F.lit, (50, 90, 99)))))
    placed = placed.withColumn("place", F.expr("(late_puts * percent + 99) div 100 - before")).where("place BETWEEN 1 AND n").drop("n")
    within = lags.withColumn("hour", F.expr("floor(lag / 3600000)")).join(placed, ["target", "hour"])
    running = F.sum("n").over(Window.partitionBy("target", "percent").orderBy("lag"))
    found = within.withColumn("reached", running).where("reached >= place")
    quantiles = [F.min(F.when(F.col("percent") == p, F.col("lag"))).alias(f"p{p}_ms") for p in (50, 90, 99)]
    return found.groupBy("target", "late_puts", "max_ms").agg(*quantiles).select(
        "target", "late_puts", "p50_ms", "p90_ms", "p99_ms", "max_ms")


def _joined_bursts(bursts: DataFrame, gap_seconds: int, *part: str) -> DataFrame:
    """Joins bursts of one `part` that begin at most `gap_seconds` after all before them have ended."""
    order = Window.partitionBy(*part).orderBy("first_received", "last_received")
    ended = F.max("last_received").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.unix_micros("first_received") - F.unix_micros(ended) > gap_seconds * 1_000_000, F.lit(True))
    numbered = bursts.withColumn("_apart", apart.cast("int")).withColumn("_burst", F.sum("_apart").over(order))
    return numbered.groupBy(*part, "_burst").agg(
        F.min("first_received").alias("first_received"), F.max("last_received").alias("last_received"), F.sum("puts").alias("puts"))


def merge_bursts(bursts: DataFrame, gap_seconds: int = 300) -> DataFrame:
    """(target, first_received, last_received, puts): the given bursts, joined where no longer gap parts them.

    Equal moments are added up first, and bursts are joined within each hour before those of all hours
    meet. So the last step sees a number of rows per target that time bounds, not the number of puts.
    """
    moments = bursts.groupBy("target", "first_received", "last_received").agg(F.sum("puts").alias("puts"))
    hourly = _joined_bursts(moments.withColumn("_hour", F.date_trunc("hour", "first_received")), gap_seconds, "target", "_hour")
    return _joined_bursts(hourly, gap_seconds, "target").select("target", "first_received", "last_received", "puts")


def put_bursts(puts: DataFrame, gap_seconds: int = 300) -> DataFrame:
    """Bursts of writing per target: longest runs of distinct puts with no more than `gap_seconds` between two."""
    each = puts.select("target", F.col("received_at").alias("first_received"), F.col("received_at").alias("last_received"), F.lit(1).cast("long").alias("puts"))
    return merge_bursts(each, gap_seconds)
