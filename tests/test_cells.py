"""Keyed-table operators and the keyed store on the small table of the examples."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from sparktally.operators.cells import (
    first_cell,
    get_row,
    key_range,
    latest_cells,
    split_points,
    version_trim,
)
from sparktally.plans.cells import conditional_scan
from sparktally.plans.writes import put_counts
from sparktally.sources.store import KeyedStore

ROWS = [
    ("1", "c", "", "x", 1),
    ("10", "c", "", "x", 1),
    ("10", "c", "note", "n", 1),
    ("2", "c", "", "x", 1),
    ("2", "c", "", "y", 2),
    ("3", "c", "note", "x", 1),
    ("4", "c", "", "x", 1),
]
SCHEMA = "row_key string, family string, qualifier string, value string, version bigint"


@pytest.fixture()
def dump(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def keys(df):
    return sorted(r.row_key for r in df.collect())


def test_latest_keeps_newest_version(dump):
    cur = latest_cells(dump)
    assert cur.count() == 6
    assert cur.where("row_key = '2'").first().value == "y"


def test_latest_ties_go_to_greatest_value_and_repeats_count_once(spark):
    df = spark.createDataFrame([("k", "f", "", "a", 5), ("k", "f", "", "b", 5), ("k", "f", "", "b", 5)], SCHEMA)
    assert [tuple(r) for r in latest_cells(df).collect()] == [("k", "f", "", "b", 5)]
    assert latest_cells(latest_cells(df)).collect() == latest_cells(df).collect()


def test_get_row(dump):
    cur = latest_cells(dump)
    assert get_row(cur, "10").count() == 2
    assert get_row(cur, "9").count() == 0


def test_key_ranges_compare_bytes(dump):
    cur = latest_cells(dump)
    assert sorted(set(keys(key_range(cur, "1", "2")))) == ["1", "10"]
    assert key_range(cur, "", "").count() == 6
    assert key_range(cur, "2", "2").count() == 0
    assert key_range(cur, "4", "1").count() == 0


def test_adjacent_ranges_partition_the_table(dump):
    cur = latest_cells(dump)
    parts = [key_range(cur, "", "2"), key_range(cur, "2", "3"), key_range(cur, "3", "")]
    assert sum(p.count() for p in parts) == cur.count()


def test_conditional_scan(dump):
    got = [tuple(r) for r in conditional_scan(dump, "c", "x", "1", "4").collect()]
    assert got == [("1", "x"), ("10", "x")]


def test_first_cell(dump):
    got = {r.row_key: (r.family, r.qualifier) for r in first_cell(latest_cells(dump)).collect()}
    assert got["10"] == ("c", "") and got["3"] == ("c", "note")


def test_version_trim(spark):
    rows = [("k", "a", "", f"v{i}", i) for i in range(5)] + [("k", "b", "", "z", 1), ("k", "u", "", "z", 1)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted((r.family, r.version) for r in version_trim(df, {"a": 2, "b": None}).collect())
    assert got == [("a", 3), ("a", 4), ("b", 1)]


def test_split_points_match_positions(spark):
    keys_ = ["a"] * 40 + ["b", "c", "d"] * 5 + ["e"] * 25
    df = spark.createDataFrame([(k, "f", "", "v", 1) for k in keys_], SCHEMA)
    got = {r.idx: r.row_key for r in split_points(df.repartition(5), 4).collect()}
    ordered = sorted(keys_)
    assert got == {i: ordered[i * len(keys_) // 4] for i in (1, 2, 3)}


@pytest.fixture()
def store(spark, scratch):
    s = KeyedStore(spark, scratch)
    s.create("t", ["c"])
    return s


def test_put_null_and_empty_qualifier_are_one_cell(spark, store):
    store.put("t", spark.createDataFrame([("k", "c", None, "a", 1)], SCHEMA))
    store.put("t", spark.createDataFrame([("k", "c", "", "b", 2)], SCHEMA))
    assert [tuple(r) for r in store.current("t").collect()] == [("k", "c", "", "b", 2)]


def test_invalid_puts_are_rejected_and_change_nothing(spark, store):
    batch = spark.createDataFrame(
        [("k", "x", "", "v", 1), ("", "c", "", "v", 1), (None, "c", "", "v", 1), ("k", "c", "", None, 1), ("ok", "c", "", "v", 1)],
        SCHEMA,
    )
    rejected = sorted((r.row_key or "", r.reason) for r in store.put("t", batch).collect())
    assert rejected == [("", "bad_key"), ("", "bad_key"), ("k", "bad_family"), ("k", "null_value")]
    assert [r.row_key for r in store.current("t").collect()] == ["ok"]


def test_recreating_a_table_drops_its_cells(spark, store):
    store.put("t", spark.createDataFrame([("k", "c", "", "a", 1)], SCHEMA))
    store.create("t", ["c", "d"])
    assert store.current("t").count() == 0
    assert store.families("t") == ["c", "d"]


def test_counts_upsert_replaces_and_keeps_stale_keys(spark, scratch):
    s = KeyedStore(spark, scratch)
    s.create("stats", ["result"])
    s.load("stats", spark.createDataFrame([("a", "result", "num", "5", 10), ("z", "result", "num", "9", 10)], SCHEMA))
    counts = spark.createDataFrame([("a", 1)], "word string, cnt bigint")
    put_counts(s, "stats", counts, "word", "cnt", "result", "num")
    got = {r.row_key: r.value for r in s.current("stats").collect()}
    assert got == {"a": "1", "z": "9"}
    put_counts(s, "stats", counts, "word", "cnt", "result", "num")
    assert {r.row_key: r.value for r in s.current("stats").collect()} == got


def test_compaction_keeps_current_cells(spark, store):
    store.put("t", spark.createDataFrame([("k", "c", "", "a", 1), ("k", "c", "", "b", 2), ("j", "c", "q", "x", 1)], SCHEMA))
    before = sorted(tuple(r) for r in store.current("t").collect())
    store.compact("t", current_only=True)
    assert store.stored("t").count() == 2
    assert sorted(tuple(r) for r in store.current("t").collect()) == before


def test_late_put_loses(spark, store):
    store.put("t", spark.createDataFrame([("k", "c", "", "new", 100)], SCHEMA))
    store.put("t", spark.createDataFrame([("k", "c", "", "old", 50)], SCHEMA))
    assert store.current("t").first().value == "new"
    assert store.current("t").where(F.col("version") == 100).count() == 1


def test_table_word_count_between_stored_tables(spark, scratch):
    from sparktally.plans.writes import table_word_count

    from .test_text import SEED

    s = KeyedStore(spark, scratch)
    s.create("word", ["content"])
    s.create("stat", ["result"])
    s.put("word", spark.createDataFrame([(str(i + 1), "content", None, t) for i, t in enumerate(SEED)],
                                        "row_key string, family string, qualifier string, value string"))
    table_word_count(s, "word", "stat")
    got = {r.row_key: r.value for r in s.current("stat").collect()}
    assert len(got) == 21 and got["train"] == "5" and got["The"] == "2"
    table_word_count(s, "word", "stat")
    assert {r.row_key: r.value for r in s.current("stat").collect()} == got


def test_domain_rank_table_between_stored_tables(spark, scratch):
    from sparktally.plans.writes import domain_rank_table

    s = KeyedStore(spark, scratch)
    s.create("pages", ["DATA", "META"])
    s.create("result", ["RESULT"])
    rows = [("q1", "DATA", "RANK_1", '{"domain":"a"}', 1), ("q1", "DATA", "RANK_2", '{"domain":"a"}', 1),
            ("q2", "DATA", "RANK_1", '{"domain":"b"}', 1), ("q2", "META", "RANK_1", '{"domain":"z"}', 1)]
    s.put("pages", spark.createDataFrame(rows, SCHEMA))
    ranked = [tuple(r) for r in domain_rank_table(s, "pages", "result", f"{scratch}/work").collect()]
    assert ranked == [("a", 2), ("b", 1)]
    assert {r.row_key: r.value for r in s.current("result").collect()} == {"a": "2", "b": "1"}
    assert not os.path.exists(f"{scratch}/work/domain-counts.seq")


def test_family_names_are_checked(spark, scratch):
    s = KeyedStore(spark, scratch)
    for bad in ([], [""], ["a,b"], ["it's"]):
        with pytest.raises(ValueError):
            s.create("t", bad)


def test_strict_put_refuses_a_bad_batch_whole(spark, store):
    store.put("t", spark.createDataFrame([("k", "c", "", "a", 1)], SCHEMA))
    bad = spark.createDataFrame([("k", "c", "", "b", 2), ("j", "nope", "", "x", 2)], SCHEMA)
    with pytest.raises(ValueError, match="bad_family"):
        store.put("t", bad, strict=True)
    assert [tuple(r) for r in store.current("t").collect()] == [("k", "c", "", "a", 1)]


def test_compacting_one_family_leaves_the_others(spark, scratch):
    s = KeyedStore(spark, scratch)
    s.create("t", ["a", "b"])
    rows = [("k", "a", "", "old", 1), ("k", "a", "", "new", 2), ("k", "b", "", "x", 1), ("k", "b", "", "y", 2)]
    s.put("t", spark.createDataFrame(rows, SCHEMA))
    s.compact("t", current_only=True, families=["a"])
    stored = sorted((r.family, r.value) for r in s.stored("t").collect())
    assert stored == [("a", "new"), ("b", "x"), ("b", "y")]
    assert sorted((r.family, r.value) for r in s.current("t").collect()) == [("a", "new"), ("b", "y")]


def test_reads_skip_the_merge_only_while_compacted(spark, store):
    import contextlib
    import io

    def plan(df):
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            df.explain()
        return out.getvalue()

    store.put("t", spark.createDataFrame([("k", "c", "", "a", 1), ("k", "c", "", "b", 2)], SCHEMA))
    assert "Aggregate" in plan(store.current("t"))
    store.compact("t", current_only=True)
    assert "Aggregate" not in plan(store.current("t"))
    assert [tuple(r) for r in store.current("t").collect()] == [("k", "c", "", "b", 2)]
    store.put("t", spark.createDataFrame([("k", "c", "", "c", 3)], SCHEMA))
    assert "Aggregate" in plan(store.current("t"))
    assert [tuple(r) for r in store.current("t").collect()] == [("k", "c", "", "c", 3)]


def test_compaction_keeps_the_declared_versions(spark, scratch):
    s = KeyedStore(spark, scratch)
    s.create("t", ["c", "d", "e"], {"c": 2, "d": 1, "e": None})
    rows = [("k", f, "", f"v{i}", i) for f in "cde" for i in range(1, 5)]
    s.put("t", spark.createDataFrame(rows, SCHEMA))
    s.compact("t")
    kept = {f: sorted(r.version for r in s.stored("t").where(F.col("family") == f).collect()) for f in "cde"}
    assert kept == {"c": [3, 4], "d": [4], "e": [1, 2, 3, 4]}
    assert s.newest_version("t") == 4 and s.max_versions("t") == {"c": 2, "d": 1, "e": None}
    assert [t.name for t in spark.catalog.listTables(s.database)] == ["t"]


def test_a_put_computes_its_input_once(spark, store):
    seen = spark.sparkContext.accumulator(0)

    def count(key):
        seen.add(1)
        return key

    batch = spark.range(500).select(F.udf(count, "string").asNondeterministic()(F.col("id").cast("string")).alias("row_key"))
    batch = batch.select("row_key", F.lit("c").alias("family"), F.lit("").alias("qualifier"), F.lit("v").alias("value"), F.lit(7).cast("bigint").alias("version"))
    store.put("t", batch)
    assert seen.value == 500 and store.newest_version("t") == 7


def test_empty_batches_change_nothing(spark, store):
    none = spark.createDataFrame([], SCHEMA)
    store.put("t", none)
    store.load("t", none)
    assert store.current("t").count() == 0


def test_rows_that_a_store_cannot_take_are_returned(spark, store):
    rows = [("t", "k", "c", None, "v", 1), ("t", "", "c", "", "v", 1), ("t", "k", "x", "", "v", 1), ("none", "k", "c", "", "v", 1), (None, "k", "c", "", "v", 1)]
    batch = spark.createDataFrame(rows, "target string, " + SCHEMA)
    first = store.put_many(batch, batch_id=("stream", 3))
    assert sorted(r.reason for r in first.collect()) == ["bad_family", "bad_key", "bad_target", "bad_target"]
    store.put_many(batch, batch_id=("stream", 3))
    assert store.stored("t").count() == 1
    store.put_many(batch, batch_id=("another stream", 0))
    assert store.stored("t").count() == 2
    dump = spark.createDataFrame([("k", "c", "", "v", 9), ("k", "gone", "", "v", 9)], SCHEMA)
    assert [r.family for r in store.load("t", dump).collect()] == ["gone"]


def test_split_points_do_not_depend_on_shared_exchanges(spark):
    keys = spark.range(1_000_000).select(F.format_string("%08d", "id").alias("row_key"))
    try:
        for reuse in ("true", "false"):
            spark.conf.set("spark.sql.exchange.reuse", reuse)
            got = [r.row_key for r in split_points(keys, 16).orderBy("idx").collect()]
            assert got == [f"{i * 62_500:08d}" for i in range(1, 16)]
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_command_line_counts_between_stored_tables(spark, scratch):
    from sparktally.__main__ import main

    s = KeyedStore(spark, scratch, "between_tables")
    for name, families in (("said", ["content", "DATA"]), ("words", ["result"]), ("domains", ["RESULT"])):
        s.create(name, families)
    s.put("said", spark.createDataFrame([("1", "content", "", "b a b", 1), ("1", "DATA", "RANK_1", '{"domain":"d.example"}', 1)], SCHEMA))
    assert main(["table-word-count", scratch, "between_tables", "said", "words"]) == 0
    assert main(["table-domain-rank", scratch, "between_tables", "said", "domains"]) == 0
    assert {r.row_key: r.value for r in s.current("words").collect()} == {"a": "1", "b": "2"}
    assert {r.row_key: r.value for r in s.current("domains").collect()} == {"d.example": "1"}


def test_command_line_refreshes_results_from_a_put_log(spark, scratch):
    from sparktally.__main__ import main

    s = KeyedStore(spark, scratch, "refreshed")
    for name, families in (("said", ["content"]), ("found", ["DATA"]), ("words", ["result"]), ("domains", ["RESULT"])):
        s.create(name, families)
    s.put("said", spark.createDataFrame([("1", "content", "", "old text", 1)], SCHEMA))
    s.put("words", spark.createDataFrame([("stale", "result", "num", "8", 1)], SCHEMA))
    puts = [("said", "1", "content", None, "b a b", 2), ("found", "q", "DATA", "RANK_1", '{"domain":"d.example"}', None), ("gone", "1", "content", "", "x", 3)]
    log = spark.createDataFrame(puts, "target string, row_key string, family string, qualifier string, value string, version bigint")
    log.withColumn("received_at", F.timestamp_seconds(F.lit(5))).write.parquet(f"{scratch}/puts")
    assert main(["refresh-results", scratch, "refreshed", f"{scratch}/puts", "said", "found", "words", "domains"]) == 0
    assert {r.row_key: r.value for r in s.current("words").collect()} == {"a": "1", "b": "2", "stale": "8"}
    assert {r.row_key: r.value for r in s.current("domains").collect()} == {"d.example": "1"}


def test_row_of_a_stored_table_reads_only_files_that_may_hold_the_key(spark, store):
    store.create("t", ["c"])
    for first in (0, 1):  # both puts span all keys, so only the filters can tell their files apart
        keys = spark.range(first, 40000, 2, 1).select(F.format_string("k%06d", "id").alias("row_key"))
        store.put("t", keys.select("row_key", F.lit("c").alias("family"), F.lit("").alias("qualifier"), F.lit("v").alias("value")), version=1)

    def rows_read(key: str) -> int:
        cells = get_row(store.stored("t"), key)
        cells.collect()
        return cells._jdf.queryExecution().executedPlan().collectLeaves().head().metrics().apply("numOutputRows").value()

    assert rows_read("k020000x") == 0
    assert 0 < rows_read("k020000") <= 20000
    assert [tuple(r) for r in store.row("t", "k020001").collect()] == [("k020001", "c", "", "v", 1)]
    assert store.row("t", "k020000x").count() == 0
