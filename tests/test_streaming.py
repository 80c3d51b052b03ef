"""Streaming jobs restarted from their checkpoints between made-up input waves."""

from __future__ import annotations

import datetime as dt
import os

from sparktally.sources.store import KeyedStore
from sparktally.streaming import jobs

CELLS = "row_key string, family string, qualifier string, value string, version bigint"


def run(query) -> None:
    query.awaitTermination()
    assert query.exception() is None


def d(x):
    return '{"domain":"%s"}' % x


def test_word_count_stream_counts_each_file_once(spark, scratch):
    src, ck, out = f"{scratch}/src", f"{scratch}/ck", f"{scratch}/counts"
    os.makedirs(f"{src}/m1")
    with open(f"{src}/m1/a.txt", "w") as f:
        f.write("a b a\n")
    run(jobs.start_word_count_stream(spark, src, ck, out))
    run(jobs.start_word_count_stream(spark, src, ck, out))
    with open(f"{src}/m1/b.txt", "w") as f:
        f.write("b c\n")
    with open(f"{src}/m1/_skip.txt", "w") as f:
        f.write("hidden\n")
    run(jobs.start_word_count_stream(spark, src, ck, out))
    got = sorted(tuple(r) for r in jobs.read_word_counts(spark, out).collect())
    assert got == [("a", 2), ("b", 2), ("c", 1)]


def test_domain_counts_follow_newest_versions_in_any_order(spark, scratch):
    src, ck, deltas = f"{scratch}/src", f"{scratch}/ck", f"{scratch}/deltas"
    store = KeyedStore(spark, scratch)
    store.create("domain_stats", ["RESULT"])
    waves = [
        [("k1", "DATA", "RANK_1", d("new.example"), 5), ("k2", "DATA", "RANK_1", d("a.example"), 1)],
        [("k1", "DATA", "RANK_1", d("old.example"), 3), ("k2", "DATA", "RANK_1", d("b.example"), 2)],
        [("k2", "DATA", "RANK_1", "broken", 9), ("k3", "META", "RANK_1", d("meta.example"), 9)],
    ]
    for wave in waves:
        spark.createDataFrame(wave, CELLS).write.mode("append").parquet(src)
        run(jobs.start_domain_rank_stream(spark, src, ck, deltas, store))
    got = sorted(tuple(r) for r in jobs.read_domain_counts(spark, deltas).collect())
    assert got == [("new.example", 1)]
    stats = {r.row_key: r.value for r in store.current("domain_stats").collect()}
    assert stats["new.example"] == "1" and stats["b.example"] == "0"


def test_hourly_counts_keep_greatest_value_per_observation(spark, scratch):
    src, ck, deltas = f"{scratch}/src", f"{scratch}/ck", f"{scratch}/deltas"
    hour = 3_600_000
    waves = [
        [("k", "DATA", "RANK_1", d("a.example"), 10 * hour + 5)],
        [("k", "DATA", "RANK_1", d("b.example"), 10 * hour + 5), ("k", "DATA", "RANK_2", d("a.example"), 2 * hour)],
    ]
    for wave in waves:
        spark.createDataFrame(wave, CELLS).write.mode("append").parquet(src)
        run(jobs.start_hourly_domain_stream(spark, src, ck, deltas))
    got = sorted((r.hour_start.hour, r.domain, r.cnt) for r in jobs.read_hourly_domain_counts(spark, deltas).collect())
    assert got == [(2, "a.example", 1), (10, "b.example", 1)]


def test_put_streams_drop_replays_and_apply_newest(spark, scratch):
    src = f"{scratch}/src"
    schema = jobs.PUT_LOG_SCHEMA
    t0 = dt.datetime(2026, 1, 1, 0, 0, 0, 123456, tzinfo=dt.timezone.utc)
    put = (1, 1, "t", "k", "c", None, "v1", 100, t0)
    families = spark.createDataFrame([("t", "c", None)], "table_name string, family string, max_versions int")
    store = KeyedStore(spark, scratch)
    store.create("t", ["c"])
    waves = [
        [put, (2, 1, "t", "k", "c", "", "late", 50, t0), (3, 1, "nope", "k", "c", "", "x", 1, t0)],
        [put, (4, 2, "t", "j", "c", "", "recv", None, t0), (5, 2, "t", "j", "bad", "", "x", None, t0)],
    ]
    for wave in waves:
        spark.createDataFrame(wave, schema).write.mode("append").parquet(src)
        run(jobs.start_put_dedup_stream(spark, src, f"{scratch}/ck1", f"{scratch}/dedup"))
        run(jobs.start_put_upsert_stream(spark, src, f"{scratch}/ck2", store, families, f"{scratch}/quarantine"))
    assert sorted(r.put_id for r in spark.read.parquet(f"{scratch}/dedup").collect()) == [1, 2, 3, 4, 5]
    got = sorted((r.row_key, r.value, r.version) for r in store.current("t").collect())
    assert got == [("j", "recv", 1767225600123), ("k", "v1", 100)]
    reasons = sorted((r.put_id, r.reason) for r in spark.read.parquet(f"{scratch}/quarantine").collect())
    assert reasons == [(3, "unknown_target"), (5, "bad_family")]


def test_snapshots_give_the_same_counts(spark, scratch, monkeypatch):
    from sparktally.streaming import changes

    monkeypatch.setattr(changes, "SNAPSHOT_EVERY", 1)
    src, ck, deltas = f"{scratch}/src", f"{scratch}/ck", f"{scratch}/deltas"
    waves = [
        [("k1", "DATA", "RANK_1", d("a.example"), 1), ("k2", "DATA", "RANK_1", d("a.example"), 1)],
        [("k1", "DATA", "RANK_1", d("b.example"), 2)],
        [("k1", "DATA", "RANK_1", d("stale.example"), 1), ("k2", "DATA", "RANK_1", d("c.example"), 3)],
        [("k1", "DATA", "RANK_1", d("d.example"), 4)],
    ]
    for wave in waves:
        spark.createDataFrame(wave, CELLS).write.mode("append").parquet(src)
        run(jobs.start_domain_rank_stream(spark, src, ck, deltas))
    got = sorted(tuple(r) for r in jobs.read_domain_counts(spark, deltas).collect())
    assert got == [("c.example", 1), ("d.example", 1)]
    assert changes._complete_snapshots(spark, f"{deltas}/_cells") == [1, 2, 3]


def test_files_count_however_old_they_are(spark, scratch):
    import time

    src, ck, out = f"{scratch}/src", f"{scratch}/ck", f"{scratch}/counts"
    os.makedirs(src)
    for name, days in (("new.txt", 0), ("old.txt", 30), ("older.txt", 3000)):
        with open(f"{src}/{name}", "w") as f:
            f.write("word\n")
        then = time.time() - days * 86_400
        os.utime(f"{src}/{name}", (then, then))
        run(jobs.start_word_count_stream(spark, src, ck, out))
    assert [tuple(r) for r in jobs.read_word_counts(spark, out).collect()] == [("word", 3)]


def test_differences_take_missing_counts_as_zero(spark):
    stored = spark.createDataFrame(
        [("a", "5", 1), ("a", "7", 2), ("b", "+3", 1), ("c", "4\n", 1), ("d", "2", 1)], "row_key string, value string, version bigint"
    ).selectExpr("row_key", "'result' AS family", "'num' AS qualifier", "value", "version")
    counts = spark.createDataFrame([("a", 9), ("b", 1), ("e", 6)], "word string, cnt bigint")
    assert sorted(map(tuple, jobs.word_count_differences(stored, counts).collect())) == [
        ("a", 7, 9, 2), ("b", None, 1, 1), ("c", None, None, 0), ("d", 2, None, -2), ("e", None, 6, 6)]


def test_changes_are_read_once_and_replace_older_values(spark, scratch):
    """Repeats, older and equal values, rows without a key, a value or a day, in two batches."""
    from sparktally.streaming.changes import apply_newest_values

    schema = "key string, observed bigint, version bigint, value string, day date"
    d1, d2 = dt.date(2026, 1, 1), dt.date(2026, 1, 2)
    batches = [
        [("a", 1, 0, "m", d1), ("a", 1, 0, "k", d1), ("b", 1, 0, "m", d1), ("c", 2, 0, "m", d2), (None, 1, 0, "n", d1), ("d", None, 0, "m", None), ("e", 1, 0, None, d1)],
        [("a", 1, 0, "z", d1), ("a", 1, 0, "z", d1), ("b", 1, 0, "b", d1), ("c", 2, 0, "m", d2), (None, 1, 0, "n", d1), ("d", None, 0, "m", None), ("e", 1, 0, "v", d1)],
    ]
    emitted = []

    def emit(changes):
        assert changes._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 1
        emitted.append(sorted((tuple(r) for r in changes.select("key", "value", "sign").collect()), key=str))

    for epoch, rows in enumerate(batches):
        apply_newest_values(spark.createDataFrame(rows, schema), f"{scratch}/seen", ["key", "observed"], epoch, emit, partition="day")
    assert emitted == [
        [("a", "m", 1), ("b", "m", 1), ("c", "m", 1), ("d", "m", 1), ("e", None, 1), (None, "n", 1)],
        [("a", "m", -1), ("a", "z", 1), ("d", "m", 1), ("e", "v", 1), ("e", None, -1), (None, "n", 1)],
    ]
