"""How domains relate: rivals, groups that search results show together, and names that look alike."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktally.operators.slots import domain_counts
from sparktally.plans.domains import COMPETING_DOMAINS_SQL, RANK_CTE, competing_domains, current_domains, rank_dump
from sparktally.plans.graph import connected_components
from sparktally.session import stored


def lookalike_domains(counts: DataFrame) -> DataFrame:
    """(domain_a, domain_b, cnt_a, cnt_b): pairs of (domain, cnt) whose names differ by one character.

    Every name is listed once for each of its characters, without that character. Two names that are
    then equal at the same place differ by a replacement there; a name that equals a shortened one
    differs from it by an insertion. So every pair is found by an equality join, and none has to be
    checked. Characters are code points.
    """
    counts = stored(counts, "domain-counts")
    place = F.explode(F.sequence(F.lit(0), F.char_length("domain") - 1)).alias("place")
    short = stored(
        counts.select("domain", "cnt", place).select(
            "domain", "cnt", "place", F.expr("left(domain, place) || substring(domain, place + 2)").alias("rest")),
        "shortened-names")
    replaced = short.toDF("domain_a", "cnt_a", "place", "rest").join(short.toDF("domain_b", "cnt_b", "place", "rest"), ["place", "rest"])
    replaced = replaced.where("domain_a < domain_b").select("domain_a", "domain_b", "cnt_a", "cnt_b")
    inserted = short.select("domain", "cnt", "rest").distinct().join(counts.toDF("rest", "other"), "rest")
    a, b = F.struct("domain", "cnt"), F.struct(F.col("rest").alias("domain"), F.col("other").alias("cnt"))
    inserted = inserted.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).select("a.domain", "b.domain", "a.cnt", "b.cnt")
    return replaced.union(inserted)


def domain_groups(domains: DataFrame, overlaps: DataFrame, least: float = 0.5) -> DataFrame:
    """(domain, leader, members): domains linked by an overlap above `least`, directly or through others.

    `leader` is the least name of the group. A domain without links is a group of its own.
    """
    links = overlaps.where(F.col("overlap") > least).select(F.col("domain_a").alias("a"), F.col("domain_b").alias("b"))
    roots = connected_components(links).toDF("domain", "root")
    grouped = stored(domains.join(roots, "domain", "left").select("domain", F.coalesce("root", "domain").alias("leader")), "led-domains")
    sizes = stored(grouped.groupBy("leader").agg(F.count("*").alias("members")), "group-sizes")
    return grouped.join(sizes, "leader").select("domain", "leader", "members")


def keyword_gaps(slots: DataFrame, overlaps: DataFrame) -> DataFrame:
    """(domain, rival, row_key, rival_slot): keywords that show a domain's closest rival but not the domain.

    The rival is the other domain with the highest overlap, then with the most shared keywords, then
    the lesser name. `slots` holds (row_key, slot, domain), `overlaps` the pairs of `competing_domains`.
    """
    mirrored = overlaps.select(F.col("domain_b").alias("domain_a"), F.col("domain_a").alias("domain_b"), "shared", "overlap")
    both = overlaps.select("domain_a", "domain_b", "shared", "overlap").union(mirrored)
    closest = F.min(F.struct(-F.col("overlap"), -F.col("shared"), F.col("domain_b").alias("rival")))
    rivals = stored(both.groupBy(F.col("domain_a").alias("domain")).agg(closest.alias("_c")).select("domain", "_c.rival"), "rivals")
    best = stored(slots.groupBy("domain", "row_key").agg(F.min("slot").alias("rival_slot")), "best-slots")
    shown = rivals.join(best.withColumnRenamed("domain", "rival"), "rival")
    return shown.join(best.select("domain", "row_key"), ["domain", "row_key"], "left_anti").select("domain", "rival", "row_key", "rival_slot")


def run_lookalike_domains(spark: SparkSession, tables: str) -> DataFrame:
    """Ranked domains whose names differ by a single character."""
    return lookalike_domains(domain_counts(current_domains(rank_dump(spark, tables))))


def run_domain_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Domains that more than half of their keywords show together."""
    dump = rank_dump(spark, tables)
    return domain_groups(current_domains(dump).select("domain").distinct(), competing_domains(dump))


def run_keyword_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Where the closest rival of each domain is shown and the domain is not."""
    dump = rank_dump(spark, tables)
    return keyword_gaps(current_domains(dump), competing_domains(dump))


LOOKALIKE_DOMAINS_SQL = "WITH" + RANK_CTE + """,
near AS (
  SELECT a.domain AS domain_a, b.domain AS domain_b, a.cnt AS cnt_a, b.cnt AS cnt_b
  FROM counts a JOIN counts b ON a.domain < b.domain AND abs(length(a.domain) - length(b.domain)) <= 1),
parted AS (
  SELECT *, length(domain_a) AS m, length(domain_b) AS n,
    list_aggregate(list_transform(range(1, least(length(domain_a), length(domain_b)) + 1), lambda i: CASE WHEN domain_a[:i] = domain_b[:i] THEN 1 ELSE 0 END), 'sum') AS same
  FROM near)
SELECT domain_a, domain_b, cnt_a, cnt_b FROM parted
WHERE substr(domain_a, CAST(same AS INTEGER) + 1 + CASE WHEN m >= n THEN 1 ELSE 0 END) = substr(domain_b, CAST(same AS INTEGER) + 1 + CASE WHEN n >= m THEN 1 ELSE 0 END)
"""

DOMAIN_GROUPS_SQL = f"""
WITH RECURSIVE over AS ({COMPETING_DOMAINS_SQL}),
names AS (WITH {RANK_CTE} SELECT domain FROM counts),
links AS (
  SELECT domain_a AS a, domain_b AS b FROM over WHERE overlap > 0.5
  UNION ALL SELECT domain_b, domain_a FROM over WHERE overlap > 0.5),
reached AS (
  SELECT domain, domain AS other FROM names
  UNION SELECT r.domain, l.b FROM reached r JOIN links l ON r.other = l.a)
SELECT domain, min(other) AS leader, count(*) AS members FROM reached GROUP BY domain
"""

KEYWORD_GAPS_SQL = f"""
WITH over AS ({COMPETING_DOMAINS_SQL}),
best AS (WITH {RANK_CTE} SELECT domain, row_key, min(slot) AS slot FROM doms GROUP BY ALL),
both_ways AS (SELECT domain_a AS domain, domain_b AS rival, shared, overlap FROM over
  UNION ALL SELECT domain_b, domain_a, shared, overlap FROM over),
rivals AS (SELECT domain, rival FROM both_ways
  QUALIFY row_number() OVER (PARTITION BY domain ORDER BY overlap DESC, shared DESC, rival) = 1)
SELECT r.domain, rival, b.row_key, b.slot AS rival_slot FROM rivals r JOIN best b ON b.domain = r.rival
WHERE NOT EXISTS (SELECT 1 FROM best own WHERE own.domain = r.domain AND own.row_key = b.row_key)
"""
