"""Domain-ranking jobs over the search-result table.

The search-result table `rank_cells` is a keyed-table dump: row key = tracked keyword, family
DATA with result slots RANK_1..RANK_20 (JSON records with a `domain`), family META with crawl
metadata. Every crawl adds a version. Most jobs read the current cells; the history jobs read
every stored version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparktally.operators.cells import (
    CELL_KEY,
    cell_history,
    column_census,
    get_row,
    keys_by_rows,
    latest_cells,
    scan_family,
    split_points,
)
from sparktally.operators.counts import by_count_order, invert_pairs, sort_by_count, top_k
from sparktally.functions.records import record_domain
from sparktally.operators.slots import (
    RESULT_FAMILY,
    SLOTS,
    corrupt_slots,
    domain_counts,
    observations,
    rank_slots,
    slot_domains,
    slot_qualifiers,
    slot_rows,
    utc_day,
    with_domain,
)
from sparktally.session import stored
from sparktally.sources.dumps import read_table

MONITORED_KEYWORD = "kw000000000042"


def rank_dump(spark: SparkSession, tables: str) -> DataFrame:
    """The stored rows of the search-result table."""
    return read_table(spark, tables, "rank_cells")


def current_slots(dump: DataFrame, n: int = SLOTS) -> DataFrame:
    """Current slot cells: the slot filter is applied to stored rows before the merge, so the
    merge only shuffles slot versions."""
    return latest_cells(slot_rows(dump, n).drop("slot"))


def current_domains(dump: DataFrame, n: int = SLOTS) -> DataFrame:
    """(row_key, slot, domain) of the current decodable slots."""
    return slot_domains(current_slots(dump, n), n)


def domain_rank(dump: DataFrame, n: int = SLOTS) -> DataFrame:
    """(domain, cnt): slots holding each domain, most frequent first, ties by domain."""
    return sort_by_count(domain_counts(current_domains(dump, n)), "cnt", "domain")


def domain_share(dump: DataFrame) -> DataFrame:
    """(domain, cnt, share): each domain's fraction of all decodable slots.

    The total is a scalar subquery, evaluated once and inlined; no join or global window.
    """
    counts = domain_counts(current_domains(dump))
    total = counts.select(F.sum("cnt")).scalar()
    return counts.select("domain", "cnt", (F.col("cnt") / total).cast("double").alias("share"))


def count_histogram(dump: DataFrame) -> DataFrame:
    """(cnt, domains): how many domains fill each number of slots."""
    counts = domain_counts(current_domains(dump))
    return counts.groupBy("cnt").agg(F.count(F.lit(1)).alias("domains"))


def domain_reach(dump: DataFrame) -> DataFrame:
    """(domain, keywords): distinct keywords showing each domain in a current slot."""
    pairs = current_domains(dump).select("domain", "row_key").distinct()
    return pairs.groupBy("domain").agg(F.count(F.lit(1)).alias("keywords"))


def rank_list(dump: DataFrame) -> DataFrame:
    """(row_key, domains): each keyword's decodable domains in slot order.

    A keyword has at most 20 slots, so each collected list is bounded.
    """
    per_key = current_domains(dump).groupBy("row_key").agg(
        F.sort_array(F.collect_list(F.struct("slot", "domain"))).alias("_slots")
    )
    return per_key.select("row_key", F.transform("_slots", lambda s: s["domain"]).alias("domains"))


def keyword_domain_count(dump: DataFrame) -> DataFrame:
    """(row_key, slots, distinct_domains) per keyword with at least one decodable slot."""
    return current_domains(dump).groupBy("row_key").agg(
        F.count(F.lit(1)).alias("slots"), F.count_distinct("domain").alias("distinct_domains")
    )


def competing_domains(dump: DataFrame) -> DataFrame:
    """(domain_a, domain_b, shared, overlap): domains shown together by `shared` keywords.

    `overlap` is that number over the keywords showing either. A keyword has at most 20 slots, so it
    gives at most 190 pairs, and they are counted in every task before the shuffle. The counts are
    stored, so that the joins can split the pairs of a domain shown nearly everywhere.
    """
    shown = stored(current_domains(dump).groupBy("row_key").agg(F.array_sort(F.collect_set("domain")).alias("domains")), "shown-domains")
    pairs = shown.select("domains", F.posexplode("domains").alias("at", "domain_a")).select(
        "domain_a", F.explode(F.expr("slice(domains, at + 2, size(domains))")).alias("domain_b"))
    shared = stored(pairs.groupBy("domain_a", "domain_b").agg(F.count("*").alias("shared")), "shared-keywords")
    reach = stored(shown.select(F.explode("domains").alias("domain")).groupBy("domain").agg(F.count("*").alias("n")), "domain-reach")
    both = shared.join(reach.toDF("domain_a", "a"), "domain_a").join(reach.toDF("domain_b", "b"), "domain_b")
    return both.select("domain_a", "domain_b", "shared", (F.col("shared") / (F.col("a") + F.col("b") - F.col("shared"))).alias("overlap"))


def _runs(rows: DataFrame, *part: str) -> DataFrame:
    """Joins successive rows of the same domain within each `part`."""
    order = Window.partitionBy(*part).orderBy("first_version")
    starts = F.when(F.lag("domain").over(order) == F.col("domain"), 0).otherwise(1)
    numbered = rows.withColumn("_starts", starts).withColumn("_run", F.sum("_starts").over(order))
    return numbered.groupBy(*part, "_run", "domain").agg(
        F.min("first_version").alias("first_version"), F.max("last_version").alias("last_version"), F.sum("crawls").alias("crawls"))


def slot_tenure(dump: DataFrame) -> DataFrame:
    """(row_key, slot, domain, first_version, last_version, crawls): how long a domain held a slot.

    A tenure is an unbroken run of crawls whose record names the same domain; records without one do
    not end it. The crawls of each day are joined first, so that the long history of a busy keyword
    is spread over many tasks and only its daily runs meet in one.
    """
    seen = observations(dump).select(
        "row_key", "slot", "domain", F.col("version").alias("first_version"), F.col("version").alias("last_version"),
        F.lit(1).cast("long").alias("crawls"), utc_day("version").alias("day"))
    tenures = _runs(_runs(seen, "row_key", "slot", "day"), "row_key", "slot")
    return tenures.select("row_key", "slot", "domain", "first_version", "last_version", "crawls")


def domain_slot_histogram(dump: DataFrame) -> DataFrame:
    """(domain, slot, cnt): keywords whose current slot of that number holds the domain."""
    return current_domains(dump).groupBy("domain", "slot").agg(F.count(F.lit(1)).alias("cnt"))


def domain_mean_slot(dump: DataFrame) -> DataFrame:
    """(domain, appearances, mean_slot, best_slot) over the current decodable slots."""
    return current_domains(dump).groupBy("domain").agg(
        F.count(F.lit(1)).alias("appearances"),
        F.avg("slot").cast("double").alias("mean_slot"),
        F.min("slot").cast("int").alias("best_slot"),
    )


def domain_rank_by_day(dump: DataFrame) -> DataFrame:
    """(day, domain, cnt): slot observations per UTC crawl day over the whole history."""
    obs = observations(dump).withColumn("day", utc_day("version"))
    return obs.groupBy("day", "domain").agg(F.count(F.lit(1)).alias("cnt"))


def domain_rank_delta(dump: DataFrame, as_of_ms: int) -> DataFrame:
    """(domain, cnt_then, cnt_now, delta): slot counts as of `as_of_ms` against now.

    Both snapshots come out of one merge: per cell, the newest version overall and the newest
    version older than `as_of_ms` are two aggregates of the same shuffle.
    """
    slots = slot_rows(dump)
    merged = slots.groupBy(*CELL_KEY, "slot").agg(
        F.max(F.struct("version", "value")).alias("_now"),
        F.max(F.when(F.col("version") < F.lit(as_of_ms), F.struct("version", "value"))).alias("_then"),
    )
    snaps = merged.select(
        "slot",
        F.explode(
            F.array(
                F.struct(F.lit(0).alias("snap"), F.col("_then.value").alias("value")),
                F.struct(F.lit(1).alias("snap"), F.col("_now.value").alias("value")),
            )
        ).alias("_s"),
    ).select("_s.snap", "_s.value").where(F.col("value").isNotNull())
    doms = with_domain(snaps)
    counts = doms.groupBy("domain").agg(
        F.sum(F.when(F.col("snap") == 0, 1).otherwise(0)).cast("bigint").alias("cnt_then"),
        F.sum(F.when(F.col("snap") == 1, 1).otherwise(0)).cast("bigint").alias("cnt_now"),
    )
    return counts.withColumn("delta", F.col("cnt_now") - F.col("cnt_then"))


def family_to_map(dump: DataFrame, family: str = "META") -> DataFrame:
    """(row_key, meta): the current cells of one family per row key as a qualifier -> value map."""
    cells = latest_cells(dump.where(F.col("family") == family))
    return cells.groupBy("row_key").agg(
        F.map_from_entries(F.collect_list(F.struct("qualifier", "value"))).alias("meta")
    )


def domain_rank_by_engine(dump: DataFrame, engine_family: str = "META", engine_qualifier: str = "engine") -> DataFrame:
    """(engine, domain, cnt): current domain slot counts per search engine of the keyword.

    The engine is the keyword's current META:engine value, kept exactly ('web' and 'Web' differ);
    a keyword without one counts under NULL. Slots and engines come out of one merge to current
    cells; each keyword has one engine cell and at most 20 slots, so the join by row key is
    bounded per key even for a keyword with a long history.
    """
    wanted = (F.col("family") == RESULT_FAMILY) & F.col("qualifier").isin(slot_qualifiers()) | (
        (F.col("family") == engine_family) & (F.col("qualifier") == engine_qualifier)
    )
    cur = latest_cells(dump.where(wanted))
    engines = cur.where(F.col("family") == engine_family).select("row_key", F.col("value").alias("engine"))
    domains = slot_domains(cur.where(F.col("family") == RESULT_FAMILY))
    joined = domains.join(engines, "row_key", "left")
    return joined.groupBy("engine", "domain").agg(F.count(F.lit(1)).alias("cnt"))


def keyword_churn(dump: DataFrame, n: int = SLOTS) -> DataFrame:
    """(row_key, newest_version, previous_version, changed_slots) for keywords with two crawls.

    A crawl is a version at which the keyword stored at least one slot row. For its two newest
    crawls, a slot's domain is the decoded domain stored at that version (greatest value if a
    version holds two), or NULL when the slot is absent or undecodable; changed_slots counts the
    slots 1..n whose domain differs between the two crawls, NULL-safely. Only the two newest
    versions per keyword are kept, with a limit Spark applies in every partition before the
    shuffle, so a keyword crawled very often costs no more than one crawled twice.
    """
    from pyspark.sql import Window

    obs = slot_rows(dump, n).groupBy("row_key", "slot", "version").agg(F.max("value").alias("value"))
    newest = Window.partitionBy("row_key").orderBy(F.col("version").desc())
    two = obs.withColumn("_crawl", F.dense_rank().over(newest)).where(F.col("_crawl") <= F.lit(2))
    two = two.select("*", F.explode(F.array(record_domain_or_null("value"))).alias("domain"))
    per_slot = two.groupBy("row_key", "slot").agg(
        F.max(F.when(F.col("_crawl") == 1, F.col("domain"))).alias("_d1"),
        F.max(F.when(F.col("_crawl") == 2, F.col("domain"))).alias("_d2"),
        F.max("version").alias("_vmax"),
        F.min("version").alias("_vmin"),
        F.max("_crawl").alias("_crawls"),
    )
    per_key = per_slot.groupBy("row_key").agg(
        F.max("_vmax").alias("newest_version"),
        F.min("_vmin").alias("previous_version"),
        F.max("_crawls").alias("_crawls"),
        F.sum(F.when(~F.col("_d1").eqNullSafe(F.col("_d2")), 1).otherwise(0)).cast("bigint").alias("changed_slots"),
    )
    return per_key.where(F.col("_crawls") == 2).select("row_key", "newest_version", "previous_version", "changed_slots")


def record_domain_or_null(value: str):
    """The decoded domain of a record, NULL when it yields none (empty included)."""
    d = record_domain(value)
    return F.when(d != F.lit(""), d)


def approx_distinct_domains_per_day(dump: DataFrame) -> DataFrame:
    """(day, distinct_domains): estimated distinct domains observed per UTC crawl day.

    Each task keeps one fixed-size HLL sketch per day and only sketches are shuffled, so memory
    does not grow with the data; days with few domains are counted almost exactly.
    """
    from sparktally.operators.sketches import distinct_per_group

    obs = with_domain(slot_rows(dump)).withColumn("day", utc_day("version"))
    return distinct_per_group(obs, ["day"], "domain", "distinct_domains")


def run_domain_rank_by_engine(spark: SparkSession, tables: str) -> DataFrame:
    """Current domain slot counts per search engine."""
    return domain_rank_by_engine(rank_dump(spark, tables))


def run_keyword_churn(spark: SparkSession, tables: str) -> DataFrame:
    """Slots that changed domain between each keyword's two newest crawls."""
    return keyword_churn(rank_dump(spark, tables))


def run_family_scan(spark: SparkSession, tables: str) -> DataFrame:
    """All current DATA cells of the search-result table."""
    dump = rank_dump(spark, tables).where(F.col("family") == RESULT_FAMILY)
    return scan_family(latest_cells(dump), RESULT_FAMILY)


def run_row_get(spark: SparkSession, tables: str) -> DataFrame:
    """The current cells of the monitored keyword."""
    cells = latest_cells(get_row(rank_dump(spark, tables), MONITORED_KEYWORD))
    return cells.select("family", "qualifier", "value", "version")


def run_latest_cells_view(spark: SparkSession, tables: str) -> DataFrame:
    """Current cells of the search-result table, every family and qualifier."""
    return latest_cells(rank_dump(spark, tables))


def run_rank_slots(spark: SparkSession, tables: str) -> DataFrame:
    """The current result slots of every keyword, values undecoded."""
    return rank_slots(current_slots(rank_dump(spark, tables)))


def run_extract_domain(spark: SparkSession, tables: str) -> DataFrame:
    """The decoded domain of every current result slot that has one."""
    return current_domains(rank_dump(spark, tables))


def run_domain_counts_ranked(spark: SparkSession, tables: str) -> DataFrame:
    """Domain slot counts, most frequent first, ties by domain."""
    return domain_rank(rank_dump(spark, tables))


def run_invert_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Domain slot counts as (count, domain) pairs."""
    return invert_pairs(domain_counts(current_domains(rank_dump(spark, tables))), "domain", "cnt")


def run_top_domains(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """The ten domains filling the most current result slots, with their place."""
    counts = domain_counts(current_domains(rank_dump(spark, tables)))
    return top_k(counts, k, by_count_order("cnt", "domain")).select("place", "domain", "cnt")


def run_count_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """How many domains fill each number of slots."""
    return count_histogram(rank_dump(spark, tables))


def run_domain_share(spark: SparkSession, tables: str) -> DataFrame:
    """Each domain's share of all decodable current result slots."""
    return domain_share(rank_dump(spark, tables))


def run_domain_reach(spark: SparkSession, tables: str) -> DataFrame:
    """How many keywords show each domain in their current results."""
    return domain_reach(rank_dump(spark, tables))


def run_rank_list(spark: SparkSession, tables: str) -> DataFrame:
    """Each keyword's current result domains in slot order."""
    return rank_list(rank_dump(spark, tables))


def run_keyword_domain_count(spark: SparkSession, tables: str) -> DataFrame:
    """Decodable slots and distinct domains per keyword."""
    return keyword_domain_count(rank_dump(spark, tables))


def run_competing_domains(spark: SparkSession, tables: str) -> DataFrame:
    """Domains that compete for the same keywords, and how strongly."""
    return competing_domains(rank_dump(spark, tables))


def run_slot_tenure(spark: SparkSession, tables: str) -> DataFrame:
    """How long each domain held each result slot before another took it."""
    return slot_tenure(rank_dump(spark, tables))


def run_domain_slot_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Keywords holding each domain at each slot position."""
    return domain_slot_histogram(rank_dump(spark, tables))


def run_domain_mean_slot(spark: SparkSession, tables: str) -> DataFrame:
    """Appearances, mean and best slot of each domain."""
    return domain_mean_slot(rank_dump(spark, tables))


def run_domain_rank_by_day(spark: SparkSession, tables: str) -> DataFrame:
    """Domain slot observations per UTC crawl day over the whole history."""
    return domain_rank_by_day(rank_dump(spark, tables))


# 2026-04-01 00:00 UTC in epoch milliseconds: the earlier snapshot of the delta report.
DELTA_AS_OF_MS = 1775001600000


def run_domain_rank_delta(spark: SparkSession, tables: str) -> DataFrame:
    """Domain slot counts as of 2026-04-01 UTC against now."""
    return domain_rank_delta(rank_dump(spark, tables), DELTA_AS_OF_MS)


def run_family_to_map(spark: SparkSession, tables: str) -> DataFrame:
    """Each keyword's current META cells as one map."""
    return family_to_map(rank_dump(spark, tables))


def run_column_census(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct row keys holding each column of the search-result table."""
    return column_census(rank_dump(spark, tables))


def run_widest_rows(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """The ten row keys with the most stored rows, with their place."""
    per_key = keys_by_rows(rank_dump(spark, tables))
    return top_k(per_key, k, by_count_order("stored_rows", "row_key")).select("place", "row_key", "stored_rows")


def run_split_points(spark: SparkSession, tables: str) -> DataFrame:
    """Fifteen row keys splitting the stored rows into sixteen equal ranges."""
    return split_points(rank_dump(spark, tables), 16)


def run_approx_split_points(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated row keys splitting the stored rows into sixteen near-equal ranges."""
    from sparktally.operators.cells import approx_split_points

    return approx_split_points(rank_dump(spark, tables), 16)


def run_cell_history(spark: SparkSession, tables: str) -> DataFrame:
    """Every stored version of RANK_1 of the monitored keyword, newest first."""
    return cell_history(rank_dump(spark, tables), MONITORED_KEYWORD, RESULT_FAMILY, "RANK_1")


def run_approx_domain_distinct_per_day(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct domains observed per UTC crawl day."""
    return approx_distinct_domains_per_day(rank_dump(spark, tables))


def run_corrupt_slots_view(spark: SparkSession, tables: str) -> DataFrame:
    """Current result slots whose record yields no domain, with the reason."""
    return corrupt_slots(current_slots(rank_dump(spark, tables)))


_SLOT_LIST = ", ".join(f"'{q}'" for q in slot_qualifiers())

# DuckDB statements over the same tables stating what the domain jobs return.
RANK_CTE = f"""
cur AS (
  SELECT row_key, family, qualifier, value, version FROM (SELECT DISTINCT * FROM rank_cells)
  QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC, value DESC) = 1),
slots AS (
  SELECT row_key, CAST(substr(qualifier, 6) AS INTEGER) AS slot, value FROM cur
  WHERE family = 'DATA' AND qualifier IN ({_SLOT_LIST})),
decoded AS (
  SELECT row_key, slot, value,
    CASE WHEN json_valid(value) THEN
      CASE WHEN json_type(value) = 'OBJECT' AND json_type(value, '$.domain') = 'VARCHAR'
           THEN json_extract_string(value, '$.domain') END END AS domain
  FROM slots),
doms AS (SELECT row_key, slot, domain FROM decoded WHERE domain <> ''),
counts AS (SELECT domain, count(*) AS cnt FROM doms GROUP BY domain)
"""

FAMILY_SCAN_SQL = "WITH" + RANK_CTE + "SELECT row_key, qualifier, value FROM cur WHERE family = 'DATA'"
ROW_GET_SQL = "WITH" + RANK_CTE + f"SELECT family, qualifier, value, version FROM cur WHERE row_key = '{MONITORED_KEYWORD}'"
LATEST_CELLS_SQL = "WITH" + RANK_CTE + "SELECT row_key, family, qualifier, value, version FROM cur"
RANK_SLOTS_SQL = "WITH" + RANK_CTE + "SELECT row_key, slot, value FROM slots"
EXTRACT_DOMAIN_SQL = "WITH" + RANK_CTE + "SELECT row_key, slot, domain FROM doms"
DOMAIN_RANK_SQL = "WITH" + RANK_CTE + "SELECT domain, cnt FROM counts ORDER BY cnt DESC, domain"
DOMAIN_COUNTS_SQL = "WITH" + RANK_CTE + "SELECT domain, cnt FROM counts"
INVERT_PAIRS_SQL = "WITH" + RANK_CTE + "SELECT cnt AS key, domain AS value FROM counts"
TOP_DOMAINS_SQL = (
    "WITH" + RANK_CTE + "SELECT CAST(row_number() OVER (ORDER BY cnt DESC, domain) AS INTEGER) AS place, "
    "domain, cnt FROM counts ORDER BY cnt DESC, domain LIMIT 10"
)
COUNT_HISTOGRAM_SQL = "WITH" + RANK_CTE + "SELECT cnt, count(*) AS domains FROM counts GROUP BY cnt"
DOMAIN_SHARE_SQL = (
    "WITH" + RANK_CTE + "SELECT domain, cnt, cnt / (SELECT sum(cnt) FROM counts) AS share FROM counts"
)
DOMAIN_REACH_SQL = "WITH" + RANK_CTE + "SELECT domain, count(DISTINCT row_key) AS keywords FROM doms GROUP BY domain"
RANK_LIST_SQL = "WITH" + RANK_CTE + "SELECT row_key, list(domain ORDER BY slot) AS domains FROM doms GROUP BY row_key"
KEYWORD_DOMAIN_COUNT_SQL = (
    "WITH" + RANK_CTE
    + "SELECT row_key, count(*) AS slots, count(DISTINCT domain) AS distinct_domains FROM doms GROUP BY row_key"
)
DOMAIN_SLOT_HISTOGRAM_SQL = "WITH" + RANK_CTE + "SELECT domain, slot, count(*) AS cnt FROM doms GROUP BY domain, slot"
DOMAIN_MEAN_SLOT_SQL = (
    "WITH" + RANK_CTE + "SELECT domain, count(*) AS appearances, avg(slot) AS mean_slot, "
    "CAST(min(slot) AS INTEGER) AS best_slot FROM doms GROUP BY domain"
)
OBSERVATIONS_CTE = f"""
obs AS (
  SELECT row_key, CAST(substr(qualifier, 6) AS INTEGER) AS slot, version, max(value) AS value
  FROM rank_cells WHERE family = 'DATA' AND qualifier IN ({_SLOT_LIST})
  GROUP BY row_key, qualifier, version),
obs_dom AS (
  SELECT row_key, slot, version,
    CASE WHEN json_valid(value) THEN
      CASE WHEN json_type(value) = 'OBJECT' AND json_type(value, '$.domain') = 'VARCHAR'
           THEN json_extract_string(value, '$.domain') END END AS domain
  FROM obs)
"""
COMPETING_DOMAINS_SQL = "WITH" + RANK_CTE + """,
shown AS (SELECT DISTINCT row_key, domain FROM doms),
reach AS (SELECT domain, count(*) AS n FROM shown GROUP BY domain),
pairs AS (
  SELECT a.domain AS domain_a, b.domain AS domain_b, count(*) AS shared
  FROM shown a JOIN shown b ON a.row_key = b.row_key AND a.domain < b.domain GROUP BY ALL)
SELECT domain_a, domain_b, shared, shared / (a.n + b.n - shared) AS overlap
FROM pairs JOIN reach a ON a.domain = domain_a JOIN reach b ON b.domain = domain_b
"""
SLOT_TENURE_SQL = "WITH" + OBSERVATIONS_CTE + """,
placed AS (
  SELECT *, row_number() OVER (PARTITION BY row_key, slot ORDER BY version)
    - row_number() OVER (PARTITION BY row_key, slot, domain ORDER BY version) AS run
  FROM obs_dom WHERE domain <> '')
SELECT row_key, slot, domain, min(version) AS first_version, max(version) AS last_version, count(*) AS crawls
FROM placed GROUP BY row_key, slot, domain, run
"""
DOMAIN_RANK_BY_DAY_SQL = (
    "WITH" + OBSERVATIONS_CTE + "SELECT CAST(to_timestamp(version / 1000) AS DATE) AS day, domain, count(*) AS cnt "
    "FROM obs_dom WHERE domain <> '' GROUP BY ALL"
)
DOMAIN_RANK_BY_HOUR_SQL = (
    "WITH" + OBSERVATIONS_CTE + "SELECT make_timestamp((version // 3600000) * 3600000000) AS hour_start, domain, "
    "count(*) AS cnt FROM obs_dom WHERE domain <> '' GROUP BY ALL"
)
DOMAIN_RANK_DELTA_SQL = f"""
WITH snaps AS (
  SELECT 'then' AS snap, * FROM rank_cells WHERE version < {DELTA_AS_OF_MS}
  UNION ALL SELECT 'now' AS snap, * FROM rank_cells),
cur AS (
  SELECT snap, row_key, family, qualifier, value FROM snaps
  QUALIFY row_number() OVER (PARTITION BY snap, row_key, family, qualifier ORDER BY version DESC, value DESC) = 1),
dec AS (
  SELECT snap, CASE WHEN json_valid(value) THEN
      CASE WHEN json_type(value) = 'OBJECT' AND json_type(value, '$.domain') = 'VARCHAR'
           THEN json_extract_string(value, '$.domain') END END AS domain
  FROM cur WHERE family = 'DATA' AND qualifier IN ({_SLOT_LIST}))
SELECT domain, count(*) FILTER (WHERE snap = 'then') AS cnt_then, count(*) FILTER (WHERE snap = 'now') AS cnt_now,
       count(*) FILTER (WHERE snap = 'now') - count(*) FILTER (WHERE snap = 'then') AS delta
FROM dec WHERE domain <> '' GROUP BY domain
"""
FAMILY_TO_MAP_SQL = (
    "WITH" + RANK_CTE + "SELECT row_key, map_from_entries(list((qualifier, value))) AS meta "
    "FROM cur WHERE family = 'META' GROUP BY row_key"
)
COLUMN_CENSUS_SQL = "SELECT family, qualifier, count(DISTINCT row_key) AS row_keys FROM rank_cells GROUP BY ALL"
WIDEST_ROWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, row_key) AS INTEGER) AS place, row_key,
       count(*) AS stored_rows
FROM rank_cells GROUP BY row_key ORDER BY stored_rows DESC, row_key LIMIT 10
"""
SPLIT_POINTS_SQL = """
WITH r AS (SELECT row_key, row_number() OVER (ORDER BY row_key) - 1 AS pos, count(*) OVER () AS n FROM rank_cells)
SELECT CAST(i AS INTEGER) AS idx, row_key FROM r JOIN range(1, 16) t(i) ON pos = (i * n) // 16
"""
CELL_HISTORY_SQL = f"""
SELECT DISTINCT version, value FROM rank_cells
WHERE row_key = '{MONITORED_KEYWORD}' AND family = 'DATA' AND qualifier = 'RANK_1'
ORDER BY version DESC, value DESC
"""
CORRUPT_SLOTS_SQL = "WITH" + RANK_CTE + """
SELECT row_key, slot, value,
  CASE WHEN NOT json_valid(value) THEN 'not_object'
       WHEN json_type(value) <> 'OBJECT' THEN 'not_object'
       WHEN coalesce(json_type(value, '$.domain'), 'NULL') <> 'VARCHAR' THEN 'no_domain'
       ELSE 'empty_domain' END AS reason
FROM decoded WHERE domain IS NULL OR domain = ''
"""

DOMAIN_RANK_BY_ENGINE_SQL = "WITH" + RANK_CTE + """,
engines AS (SELECT row_key, value AS engine FROM cur WHERE family = 'META' AND qualifier = 'engine')
SELECT e.engine, d.domain, count(*) AS cnt FROM doms d LEFT JOIN engines e USING (row_key) GROUP BY ALL"""

KEYWORD_CHURN_SQL = f"""
WITH obs AS (
  SELECT row_key, CAST(substr(qualifier, 6) AS INTEGER) AS slot, version, max(value) AS value
  FROM rank_cells WHERE family = 'DATA' AND qualifier IN ({_SLOT_LIST})
  GROUP BY row_key, qualifier, version),
ranked AS (SELECT *, dense_rank() OVER (PARTITION BY row_key ORDER BY version DESC) AS crawl FROM obs),
two AS (
  SELECT row_key, slot, version, crawl,
    nullif(CASE WHEN json_valid(value) THEN
      CASE WHEN json_type(value) = 'OBJECT' AND json_type(value, '$.domain') = 'VARCHAR'
           THEN json_extract_string(value, '$.domain') END END, '') AS domain
  FROM ranked WHERE crawl <= 2),
per_slot AS (
  SELECT row_key, slot, max(domain) FILTER (WHERE crawl = 1) AS d1, max(domain) FILTER (WHERE crawl = 2) AS d2
  FROM two GROUP BY row_key, slot)
SELECT v.row_key, v.newest_version, v.previous_version, c.changed_slots
FROM (SELECT row_key, max(version) AS newest_version, min(version) AS previous_version, max(crawl) AS crawls
      FROM two GROUP BY row_key) v
JOIN (SELECT row_key, CAST(sum(CASE WHEN d1 IS DISTINCT FROM d2 THEN 1 ELSE 0 END) AS BIGINT) AS changed_slots
      FROM per_slot GROUP BY row_key) c USING (row_key)
WHERE v.crawls = 2
"""
