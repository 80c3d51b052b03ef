"""Tracking the newest value per key across micro-batches, with retractions.

A key's newest value is its highest (version, value). Each micro-batch is merged with a
Parquet table of the values seen in earlier batches: where the batch brings a newer value, the
merge emits a retraction (-1) of the value it replaces and an addition (+1) of the new one, and
the new value is appended to the table. Summing the signed rows of a report computed from the
values gives that report over the newest values, however late or out of order rows arrive.

Rows written by a batch carry its batch id, and a batch reads only the rows of earlier batches,
so a batch that is retried after a failure computes the same changes and overwrites its own
earlier output. Every few batches the newest value per key is written as a snapshot, and later
batches read the newest complete snapshot plus the batches after it, so a batch's merge costs
the number of keys rather than the length of the history. Everything runs as DataFrame joins and
aggregates in the JVM.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparktally.sources.files import complete_folders, path_exists

# A snapshot of the newest value per key is written after every this many batches.
SNAPSHOT_EVERY = 10
_SNAPSHOTS = "_snapshots"


def _complete_snapshots(spark, seen: str) -> list[int]:
    """Batch ids up to which a complete snapshot exists (its commit marker is written last)."""
    names = complete_folders(spark, f"{seen}/{_SNAPSHOTS}")
    return sorted(int(name[len("upto="):]) for name in names if name.startswith("upto="))


def _values_before(spark, seen: str, epoch: int, columns: list[str]) -> DataFrame | None:
    """Rows of every batch before `epoch`: the newest snapshot taken before it plus later batches."""
    if not path_exists(spark, seen):
        return None
    earlier = [u for u in _complete_snapshots(spark, seen) if u < epoch]
    batches = spark.read.parquet(seen).where(F.col("epoch") < F.lit(epoch))
    if not earlier:
        return batches.select(*columns)
    upto = earlier[-1]
    snapshot = spark.read.parquet(f"{seen}/{_SNAPSHOTS}/upto={upto}")
    return snapshot.select(*columns).unionByName(batches.where(F.col("epoch") > F.lit(upto)).select(*columns))


def apply_newest_values(
    batch: DataFrame,
    seen: str,
    key: Sequence[str],
    epoch: int,
    emit: Callable[[DataFrame], None],
    partition: str | None = None,
    version: str = "version",
    value: str = "value",
) -> None:
    """Passes the signed changes (*key, version, value, sign) that `batch` makes to `emit`,
    then records the batch's newest values in the folder `seen` under `epoch`.

    With `partition`, a column derived from the key, `seen` is partitioned by it and only the
    partitions the batch touches are read. Their distinct values in one batch are brought to the
    Spark driver, so the column must have a small domain per batch (a calendar day, for instance).
    """
    spark = batch.sparkSession
    key = list(key)
    carry = [partition] if partition and partition not in key else []
    newest = batch.groupBy(*key, *carry).agg(F.max(F.struct(version, value)).alias("_new")).persist()
    try:
        _merge(newest, spark, seen, key, carry, epoch, emit, partition, version, value)
    finally:
        newest.unpersist()


def _merge(newest, spark, seen, key, carry, epoch, emit, partition, version, value) -> None:
    columns = [*key, *carry, version, value]
    earlier = _values_before(spark, seen, epoch, columns)
    if earlier is not None:
        if partition:
            touched = [r[0] for r in newest.select(partition).distinct().collect()]
            earlier = earlier.where(F.col(partition).isin(touched))
        # Only values that the batch touches matter; a small batch is sent to them, so that they alone are shuffled.
        earlier = earlier.join(newest.select(*key), key, "left_semi")
        # Grouped and joined by the same columns as the batch, whose rows then stay where they are.
        old = earlier.groupBy(*key, *carry).agg(F.max(F.struct(version, value)).alias("_old"))
        merged = newest.join(old, [*key, *carry], "left")
    else:
        merged = newest.withColumn("_old", F.lit(None).cast(newest.schema["_new"].dataType))
    changed = merged.where(F.col("_old").isNull() | (F.col("_new") > F.col("_old"))).persist()
    try:
        added, removed = (
            F.struct(F.col(f"{side}.version").alias(version), F.col(f"{side}.value").alias(value), F.lit(sign).alias("sign"))
            for side, sign in (("_new", 1), ("_old", -1)))
        signed = F.when(F.col("_old").isNull(), F.array(added)).otherwise(F.array(added, removed))
        emit(changed.select(*key, F.inline(signed)))
        rows = changed.select(*key, *carry, F.col("_new.version").alias(version), F.col("_new.value").alias(value))
        if partition:
            # Each task then writes few partition folders, not one file in every folder it holds; large ones are split.
            rows = rows.hint("rebalance", partition)
        parts = [partition, "epoch"] if partition else ["epoch"]
        rows.withColumn("epoch", F.lit(epoch)).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy(*parts).parquet(seen)
    finally:
        changed.unpersist()
    if epoch > 0 and epoch % SNAPSHOT_EVERY == 0:
        _write_snapshot(spark, seen, epoch, key, carry, partition, version, value)


def _write_snapshot(spark, seen, epoch, key, carry, partition, version, value) -> None:
    """Writes the newest value per key over batches up to `epoch`; a rerun overwrites it."""
    rows = _values_before(spark, seen, epoch + 1, [*key, *carry, version, value])
    newest = rows.groupBy(*key, *carry).agg(F.max(F.struct(version, value)).alias("_n")).select(
        *key, *carry, F.col("_n").getField(version).alias(version), F.col("_n").getField(value).alias(value)
    )
    writer = newest.repartitionByRange(partition, *key) if partition else newest
    out = writer.write.mode("overwrite")
    if partition:
        out = out.partitionBy(partition)
    out.parquet(f"{seen}/{_SNAPSHOTS}/upto={epoch}")
