"""Word pairs, phrases, domain networks, crawl changes and bursts, worked out by hand over made-up rows."""

from __future__ import annotations

import datetime as dt
import itertools
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sparktally.operators import sketches
from sparktally.operators.puts import merge_bursts, put_bursts
from sparktally.operators.slots import observations, utc_day
from sparktally.plans import crawls, domains, networks, pairs
from sparktally.plans.graph import connected_components
from sparktally.plans.writes import word_index
from sparktally.sources.files import read_lines
from sparktally.streaming import jobs

CELLS = "row_key string, family string, qualifier string, value string, version bigint"


def test_frequencies_of_merged_sketches(spark):
    """A value that half of all rows share, some frequent ones and a long tail, counted in two halves."""
    rows = spark.range(200_000).selectExpr("CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 50 = 1 THEN concat('w', id % 7) ELSE concat('rare', id) END AS w", "id % 2 AS half")
    exact = {r["w"]: r["count"] for r in rows.groupBy("w").count().collect()}
    merged = sketches.merge_frequencies(sketches.frequency_sketch(rows, "w", ["half"]))
    found = {r["w"]: r["cnt"] for r in sketches.heavy_hitters(merged, 0.001, "w").collect()}
    assert set(found) == {w for w, n in exact.items() if n >= 200}
    assert all(abs(n - exact[w]) <= 0.00022 * 200_000 for w, n in found.items())
    empty = sketches.frequency_sketch(rows.limit(0), "w")
    assert sketches.heavy_hitters(empty, 0.001, "w").collect() == []


def test_word_estimates_shuffle_sketches_only(spark, tables):
    from sparktally.plans import corpus

    from .test_plans import plan_of

    plan = plan_of(corpus.run_approx_top_words(spark, tables))
    exchanges = [part for part in plan.split("\n\n") if ") Exchange" in part.split("\n")[0]]
    assert exchanges and all("word" not in part for part in exchanges)


def test_pairs_of_a_line(spark):
    lines = spark.createDataFrame([("/a/x.txt", 1, "﻿a b  a c d e"), ("/a/x.txt", 2, "one"), ("/a/_y.txt", 1, "not this"), ("/a/x.txt", 3, "")],
                                  "file_path string, line_no bigint, line string")
    words = "a b a c d e".split()
    expected = sorted((x, words[j]) for i, x in enumerate(words) for j in range(i + 1, min(i + 5, len(words))))
    assert sorted(map(tuple, pairs.near_pairs(lines).collect())) == expected


def test_pairs_are_counted_in_tasks_of_bounded_size(spark, monkeypatch):
    """A word that begins a third of all pairs, equal lines, rows that appear twice, a null and an empty line."""
    texts = [*(f"the w{i % 7} of the w{i % 5} x{i}" for i in range(60)), "the end", "the end", "", None, "one"]
    rows = [("/a/x.txt", i + 1, text) for i, text in enumerate(texts)]
    lines = spark.createDataFrame([*rows, *rows[:9]], "file_path string, line_no bigint, line string")
    near = Counter()
    for _, _, text in [*rows, *rows[:9]]:
        words = (text or "").split()
        near.update((a, b) for i, a in enumerate(words) for b in words[i + 1:i + 5])
    first, second = Counter(), Counter()
    for (a, b), n in near.items():
        first[a] += n
        second[b] += n
    expected = {(a, b, n, first[a] * second[b] / near.total()) for (a, b), n in near.items() if n >= 2}

    tasks = []

    def stored(df, purpose, store=pairs.stored):
        plan = df._jdf.queryExecution().toString()
        tasks.extend(int(n) for n in re.findall(r"hashpartitioning\(word_a#\d+, share#\d+L?, (\d+)\)", plan))
        return store(df, purpose)

    monkeypatch.setattr(pairs, "stored", stored)
    for size in (1_000_000, 100):
        monkeypatch.setattr(pairs, "PAIRS_PER_TASK", size)
        found = pairs.word_pairs(lines, score=0).collect()
        assert {tuple(r)[:4] for r in found} == {r for r in expected if r[2] > r[3]} and len(found) == len({tuple(r)[:2] for r in found})
    assert set(tasks) == {near.total() // 100 + 1}


def test_phrases_in_sentences(spark, scratch):
    sentences = {"1": "a b a b a", "2": "b a, b\ta", "3": "the the the end", "4": "", "5": "the end of a b"}
    cells = spark.createDataFrame([(k, "content", "", v, 1) for k, v in sentences.items()], CELLS)
    asked = ["a b a", " a  b a ", "the the", "the end", "b", "of b", "missing", "a missing", " \t", "a b\x0b"]
    found = pairs.phrase_search(word_index(cells, f"{scratch}/index"), spark.createDataFrame([(x,) for x in asked], "phrase string"))
    assert sorted(map(tuple, found.collect())) == [
        ("a b a", "1", [1, 3]), ("b", "1", [2, 4]), ("b", "2", [1, 3]), ("b", "5", [5]),
        ("the end", "3", [3]), ("the end", "5", [1]), ("the the", "3", [1, 2])]


def test_phrase_search_stores_no_row_per_phrase_and_sentence(spark, scratch, monkeypatch):
    """Every sentence holds the words of every phrase, but few of them side by side."""
    kept, words = [], [f"w{i:02}" for i in range(12)]
    monkeypatch.setattr(pairs, "stored", lambda df, purpose, store=pairs.stored: kept.append(store(df, purpose)) or kept[-1])
    cells = spark.createDataFrame([(f"{k}", "content", "", " ".join([*words[:6], "between", *words[6:]]), 1) for k in range(40)], CELLS)
    asked = spark.createDataFrame([(f"{a} {b}",) for a, b in itertools.permutations(words, 2)], "phrase string")
    found = pairs.phrase_search(word_index(cells, f"{scratch}/common-words"), asked)
    places = {f"{a} {b}": [i + 1 + (i > 5)] for i, (a, b) in enumerate(itertools.pairwise(words)) if i != 5}
    assert sorted(map(tuple, found.collect())) == sorted((p, f"{k}", at) for p, at in places.items() for k in range(40))
    assert sum(df.count() for df in kept) < 400


def test_lookalikes_equal_brute_force(spark):
    rnd = random.Random(5)
    names = {"".join(rnd.choices("abé𝒳", k=rnd.randint(1, 5))) for _ in range(150)} | {"shop.example", "sh0p.example", "shhop.example", "hsop.example", "Shop.example"}
    counts = {n: i + 1 for i, n in enumerate(sorted(names))}

    def one_apart(a: str, b: str) -> bool:
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))

    expected = sorted((a, b, counts[a], counts[b]) for a, b in itertools.combinations(sorted(names), 2) if one_apart(a, b))
    found = networks.lookalike_domains(spark.createDataFrame(list(counts.items()), "domain string, cnt bigint"))
    assert sorted(map(tuple, found.collect())) == expected


@pytest.mark.parametrize("parts", [1, 7])
def test_components_of_any_partitioning(spark, parts):
    chain = [(f"c{i:03}", f"c{i + 1:03}") for i in range(40)]
    star = [("z", f"s{i}") for i in range(30)]
    links = spark.createDataFrame(chain + star + [("q", "q"), ("p", "q"), ("q", "p")], "a string, b string").repartition(parts)
    found = {r["node"]: r["root"] for r in connected_components(links).collect()}
    assert found == {f"c{i:03}": "c000" for i in range(1, 41)} | {f"s{i}": "s0" for i in range(1, 30)} | {"z": "s0", "q": "p"}


def test_agreement_of_result_lists(spark):
    def alike(a: dict, b: dict) -> float:
        rows = spark.createDataFrame([(a, b)], "a map<string,int>, b map<string,int>")
        return rows.select(crawls.rank_agreement("a", "b", depth=3, persistence=0.5)).first()[0]

    assert alike({"x": 1, "y": 2}, {"x": 1, "y": 2}) == 1
    assert alike({"x": 1}, {"y": 1}) == 0
    # Depth 1: nothing shared of 2; depth 2: both shared, 4 of 4; depth 3: 4 of 5. Weights 1, 1/2, 1/4.
    assert alike({"x": 1, "y": 2}, {"y": 1, "x": 2, "z": 3}) == pytest.approx((0.5 + 0.25 * 0.8) / 1.75)
    # Neither list has a domain at depth 1, so depths 2 and 3 count alone.
    assert alike({"x": 2}, {"x": 3}) == pytest.approx(0.25 / 0.75)


def test_crawls_follow_each_other_over_days(spark):
    day, record = 86_400_000, '{"domain": "%s.example"}'
    moments = [5, 9, day + 1, 4 * day, 4 * day + 7, 4 * day + 8]
    rows = [("k", "DATA", "RANK_1", record % "a", m) for m in moments] + [("k", "DATA", "RANK_1", "broken", 2 * day), ("j", "DATA", "RANK_1", record % "a", 3)]
    found = crawls.crawl_similarity(spark.createDataFrame(rows, CELLS)).collect()
    assert sorted(map(tuple, found)) == [("k", b, a, 1.0) for a, b in zip(moments, moments[1:])]


def test_distinct_domains_of_ranges(spark, tables):
    found = {r["last_day"]: r["distinct_domains"] for r in crawls.run_approx_domain_distinct_range(spark, tables).collect()}
    seen = observations(domains.rank_dump(spark, tables)).select(utc_day().alias("day"), "domain").distinct().collect()
    first, last = min(r["day"] for r in seen), max(r["day"] for r in seen)
    assert sorted(found) == [first + dt.timedelta(i) for i in range((last - first).days + 1)]
    for day, estimate in found.items():
        exact = len({r["domain"] for r in seen if 0 <= (day - r["day"]).days < 28})
        assert abs(estimate - exact) <= 0.05 * exact


def test_ranges_without_observations_count_none(spark):
    daily = spark.createDataFrame([("a", 1), ("b", 1), ("a", 40)], "domain string, n int").withColumn("day", F.date_add(F.lit("2026-01-01").cast("date"), "n"))
    daily = daily.groupBy("day").agg(F.hll_sketch_agg("domain").alias("sketch"))
    found = crawls.distinct_domains_in_days(daily).orderBy("last_day").collect()
    assert [r["distinct_domains"] for r in found] == [2] * 28 + [0] * 11 + [1]
    assert crawls.distinct_domains_in_days(daily.limit(0)).collect() == []


PUTS = "put_id bigint, target string, received_at timestamp"
START = dt.datetime(2026, 1, 1, 10, 50, tzinfo=dt.timezone.utc)


def moment(seconds: float) -> dt.datetime:
    return START + dt.timedelta(seconds=seconds)


def bursts_of(df) -> list[tuple]:
    return sorted((r["target"], (r["first_received"].replace(tzinfo=dt.timezone.utc) - START).total_seconds(), (r["last_received"].replace(tzinfo=dt.timezone.utc) - START).total_seconds(), r["puts"]) for r in df.collect())


def test_bursts_end_after_five_minutes(spark):
    seconds = [0, 300, 600, 600, 900.000001, 1000, 5000]
    puts = spark.createDataFrame([(i, "t", moment(s)) for i, s in enumerate(seconds)] + [(99, "u", moment(10))], PUTS)
    expected = [("t", 0, 600, 4), ("t", 900.000001, 1000, 2), ("t", 5000, 5000, 1), ("u", 10, 10, 1)]
    assert bursts_of(put_bursts(puts)) == expected
    halves = [put_bursts(puts.where(F.col("put_id") % 2 == i)) for i in (0, 1)]
    assert bursts_of(merge_bursts(halves[0].union(halves[1]))) == expected


def run(query) -> None:
    query.awaitTermination()
    assert query.exception() is None


def test_late_puts_join_bursts_in_a_stream(spark, scratch):
    rows = [(i, 1, "t", "k", "f", "", "v", None, moment(s)) for i, s in enumerate([0, 500, 250, 4000])]
    states = []
    for wave in (rows[:2], [rows[2], rows[0]], [rows[3], rows[2]]):
        spark.createDataFrame(wave, jobs.PUT_LOG_SCHEMA).write.mode("append").parquet(f"{scratch}/puts")
        run(jobs.start_put_burst_stream(spark, f"{scratch}/puts", f"{scratch}/progress", f"{scratch}/bursts"))
        states.append(bursts_of(jobs.read_put_bursts(spark, f"{scratch}/bursts")))
    assert states == [[("t", 0, 0, 1), ("t", 500, 500, 1)], [("t", 0, 500, 3)], [("t", 0, 500, 3), ("t", 4000, 4000, 1)]]


def test_differences_are_right_after_every_wave(spark, scratch):
    os.makedirs(f"{scratch}/in")
    stored = spark.createDataFrame([("a", "result", "num", "5", 1), ("old", "result", "num", "2", 1), ("odd", "result", "num", "x", 1)], CELLS)
    states = []
    for i, text in enumerate(("a new a\n", "b\n", "a b\n")):
        with open(f"{scratch}/in/{i}.txt", "w") as f:
            f.write(text)
        run(jobs.start_word_count_diff_stream(spark, f"{scratch}/in", f"{scratch}/progress", f"{scratch}/table", stored))
        states.append(sorted(map(tuple, jobs.read_word_count_differences(spark, f"{scratch}/table").collect())))
    rest = [("new", None, 1, 1), ("odd", None, None, 0), ("old", 2, None, -2)]
    assert states == [[("a", 5, 2, -3), *rest], [("a", 5, 2, -3), ("b", None, 1, 1), *rest], [("a", 5, 3, -2), ("b", None, 2, 2), *rest]]


def test_files_in_hidden_folders_are_read(spark, scratch):
    for name in ("a.txt", "_x/b.txt", "_x/.y/c.txt", "plain/.z/d.txt", "_x/_skipped.txt", ".skipped"):
        os.makedirs(os.path.dirname(f"{scratch}/{name}"), exist_ok=True)
        with open(f"{scratch}/{name}", "w") as f:
            f.write(name + "\n")
    assert sorted(r["value"] for r in read_lines(spark, scratch).collect()) == ["_x/.y/c.txt", "_x/b.txt", "a.txt", "plain/.z/d.txt"]
