"""Result slots of the search-result table and the domains they hold.

Each crawl of a keyword stores its results in family DATA, qualifiers RANK_1..RANK_20 (slot 1
is the top result), each holding a JSON record with a `domain` field. Only those exact,
unpadded, case-sensitive qualifiers are slots; a gap does not end the list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparktally.functions.records import record_domain, record_problem

RESULT_FAMILY = "DATA"
SLOT_PREFIX = "RANK_"
SLOTS = 20


def slot_qualifiers(n: int = SLOTS, prefix: str = SLOT_PREFIX) -> list[str]:
    """The qualifiers of slots 1..n: RANK_1, RANK_2, ..., RANK_n."""
    return [f"{prefix}{i}" for i in range(1, n + 1)]


def slot_rows(df: DataFrame, n: int = SLOTS, prefix: str = SLOT_PREFIX, family: str = RESULT_FAMILY) -> DataFrame:
    """Rows of `df` (cells or stored versions) that are slots, with an INT column `slot`.

    The family and the literal qualifier list are pushed to the Parquet scan as an IN filter.
    """
    slots = df.where((F.col("family") == family) & F.col("qualifier").isin(slot_qualifiers(n, prefix)))
    return slots.withColumn("slot", F.substring("qualifier", len(prefix) + 1, 10).cast("int"))


def rank_slots(cells: DataFrame, n: int = SLOTS, prefix: str = SLOT_PREFIX) -> DataFrame:
    """(row_key, slot, value): the slot cells of each keyword, values undecoded."""
    return slot_rows(cells, n, prefix).select("row_key", "slot", "value")


def with_domain(df: DataFrame, value: str = "value", domain: str = "domain") -> DataFrame:
    """Adds the decoded domain and keeps only rows whose record yields a non-empty one.

    The domain is produced by a one-element generator: Catalyst does not inline a generator's
    output into the filter above it, so each record is parsed once instead of once for the
    filter and again for the projection.
    """
    decoded = df.select("*", F.explode(F.array(record_domain(value))).alias(domain))
    return decoded.where(F.col(domain) != F.lit(""))


def slot_domains(cells: DataFrame, n: int = SLOTS) -> DataFrame:
    """(row_key, slot, domain): the decodable slots of the current cells."""
    return with_domain(rank_slots(cells, n)).select("row_key", "slot", "domain")


def corrupt_slots(cells: DataFrame, n: int = SLOTS) -> DataFrame:
    """(row_key, slot, value, reason): slots whose record yields no domain, and why."""
    slots = rank_slots(cells, n)
    checked = slots.select("*", F.explode(F.array(record_problem("value"))).alias("reason"))
    return checked.where(F.col("reason").isNotNull())


def domain_counts(domains: DataFrame) -> DataFrame:
    """(domain, cnt): slots holding each domain; a domain in three slots of one keyword counts three."""
    return domains.groupBy("domain").agg(F.count(F.lit(1)).alias("cnt"))


def observations(dump: DataFrame, n: int = SLOTS) -> DataFrame:
    """Every stored crawl observation of a slot, over the whole history.

    Exact repeats count once, and rows sharing (row_key, qualifier, version) count only their
    greatest value. Columns row_key, slot, version, domain; undecodable records are skipped.
    """
    slots = slot_rows(dump, n)
    one = slots.groupBy("row_key", "slot", "version").agg(F.max("value").alias("value"))
    return with_domain(one).select("row_key", "slot", "version", "domain")


def utc_day(epoch_ms: str = "version"):
    """The UTC calendar date of an epoch-millisecond column, independent of the session zone."""
    return F.date_from_unix_date(F.expr(f"{epoch_ms} div 86400000").cast("int"))


def utc_hour(epoch_ms: str = "version"):
    """The start of the UTC hour holding an epoch-millisecond column, as TIMESTAMP."""
    return F.timestamp_seconds(F.expr(f"({epoch_ms} div 3600000) * 3600"))
