"""The crawl history of the search-result table: changes between crawls and domains seen over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparktally.operators.sketches import HLL_LG_K, distinct_in_ranges
from sparktally.operators.slots import SLOTS, observations, slot_rows, utc_day, with_domain
from sparktally.plans.domains import OBSERVATIONS_CTE, rank_dump
from sparktally.session import stored

# How much less each place of a result list weighs than the one above it.
PERSISTENCE = 0.9


def _before(crawls: DataFrame, *part: str) -> F.Column:
    """The crawl before each one, by version, within `part`."""
    return F.lag("last").over(Window.partitionBy(*part).orderBy("version"))


def successive_crawls(dump: DataFrame) -> DataFrame:
    """(row_key, version, places, before): every crawl of a keyword with its predecessor.

    `places` maps each domain to its best slot; `before` is (version, places) of the crawl with the next
    lower version, NULL for the first. Predecessors are looked up within each day first, and then among
    the last crawls of days, so that the history of a busy keyword does not fill one task.
    """
    best = observations(dump).groupBy("row_key", "version", "domain").agg(F.min("slot").alias("slot"))
    crawls = best.groupBy("row_key", "version").agg(F.map_from_entries(F.collect_list(F.struct("domain", "slot"))).alias("places"))
    crawls = stored(crawls.withColumn("day", utc_day("version")), "crawls").withColumn("last", F.struct("version", "places"))
    days = crawls.groupBy("row_key", "day").agg(F.max_by("last", "version").alias("last"), F.max("version").alias("version"))
    days = days.select("row_key", "day", _before(days, "row_key").alias("earlier"))
    within = crawls.select("row_key", "day", "version", "places", _before(crawls, "row_key", "day").alias("before"))
    first, later = within.where("before IS NULL"), within.where("before IS NOT NULL").drop("day")
    return later.unionByName(first.join(days, ["row_key", "day"]).select("row_key", "version", "places", F.col("earlier").alias("before")))


def rank_agreement(a: str, b: str, depth: int = SLOTS, persistence: float = PERSISTENCE) -> F.Column:
    """How alike two result lists are, from 0 to 1; each column maps a domain to its best slot.

    At each depth the lists agree by twice the domains that both show down to there over all that each
    shows. The result is the mean, where a depth weighs `persistence` times the one above it. Depths at
    which neither list has a domain are left out.
    """
    slots_a, slots_b = F.map_values(a), F.map_values(b)
    shared = F.transform(
        F.filter(F.map_keys(a), lambda d: F.map_contains_key(F.col(b), d)), lambda d: F.greatest(F.col(a)[d], F.col(b)[d]))
    total = weights = F.lit(0.0)
    for d in range(1, depth + 1):
        def down_to(slots: F.Column) -> F.Column:
            return F.size(F.filter(slots, lambda s: s <= d))

        size, weight = down_to(slots_a) + down_to(slots_b), F.lit(persistence ** (d - 1))
        total += F.when(size > 0, weight * 2 * down_to(shared) / size).otherwise(0.0)
        weights += F.when(size > 0, weight).otherwise(0.0)
    return total / weights


def crawl_similarity(dump: DataFrame) -> DataFrame:
    """(row_key, version, previous_version, similarity): how alike each crawl's results are to those before."""
    pairs = successive_crawls(dump).where("before IS NOT NULL").withColumn("_old", F.col("before.places"))
    return pairs.select("row_key", "version", F.col("before.version").alias("previous_version"), rank_agreement("_old", "places").alias("similarity"))


def daily_domain_sketches(dump: DataFrame) -> DataFrame:
    """(day, sketch): one mergeable summary per UTC day of the domains observed in a result slot."""
    seen = with_domain(slot_rows(dump)).withColumn("day", utc_day("version"))
    return seen.groupBy("day").agg(F.hll_sketch_agg("domain", HLL_LG_K).alias("sketch"))


def distinct_domains_in_days(daily: DataFrame, days: int = 28) -> DataFrame:
    """(last_day, distinct_domains): for every day from the first to the last, the estimate for the `days` ending with it."""
    span = daily.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first IS NOT NULL")
    last = span.select(F.explode(F.sequence("first", "last")).alias("range"))
    ranges = last.select("range", F.sequence(F.date_sub("range", days - 1), F.col("range")).alias("parts"))
    return distinct_in_ranges(daily, ranges, "day", "distinct_domains").withColumnRenamed("range", "last_day")


def run_crawl_similarity(spark: SparkSession, tables: str) -> DataFrame:
    """How much each keyword's result list changed from crawl to crawl."""
    return crawl_similarity(rank_dump(spark, tables))


def run_approx_domain_distinct_range(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct domains of every 28 days, from one stored summary per day."""
    return distinct_domains_in_days(stored(daily_domain_sketches(rank_dump(spark, tables)), "daily-domains"))


CRAWL_SIMILARITY_SQL = "WITH" + OBSERVATIONS_CTE + """,
best AS (SELECT row_key, version, domain, min(slot) AS slot FROM obs_dom WHERE domain <> '' GROUP BY ALL),
crawls AS (
  SELECT row_key, version, lag(version) OVER (PARTITION BY row_key ORDER BY version) AS previous_version
  FROM (SELECT DISTINCT row_key, version FROM best)),
lists AS (
  SELECT c.row_key, c.version, previous_version, domain,
    min(slot) FILTER (WHERE b.version = c.version) AS x, min(slot) FILTER (WHERE b.version = previous_version) AS y
  FROM crawls c JOIN best b ON b.row_key = c.row_key AND b.version IN (c.version, previous_version)
  WHERE previous_version IS NOT NULL GROUP BY ALL),
depths AS (
  SELECT row_key, version, previous_version, d, count(*) FILTER (WHERE x <= d) + count(*) FILTER (WHERE y <= d) AS size,
    count(*) FILTER (WHERE greatest(x, y) <= d AND x IS NOT NULL AND y IS NOT NULL) AS shared
  FROM lists, range(1, 21) t(d) GROUP BY ALL)
SELECT row_key, version, previous_version, sum(pow(0.9, d - 1) * 2 * shared / size) / sum(pow(0.9, d - 1)) AS similarity
FROM depths WHERE size > 0 GROUP BY ALL
"""
