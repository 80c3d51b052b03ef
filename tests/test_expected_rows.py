"""Operators against rows worked out by hand; all input is made up for the tests."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from sparktally.functions.text import escape_field
from sparktally.operators.cells import column_census, latest_cells, scan_column, scan_family, table_census, value_any_of
from sparktally.operators.counts import invert_pairs
from sparktally.operators.puts import batch_report, late_puts, valid_puts
from sparktally.plans.cells import word_count_by_lang
from sparktally.plans.corpus import count_diff, stale_count_keys
from sparktally.plans.domains import domain_rank_delta, domain_reach, family_to_map
from sparktally.plans.puts import split_put_log

DUMP = "row_key string, family string, qualifier string, value string, version bigint"


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture()
def dump(spark):
    return spark.createDataFrame([
        ("k1", "text", "", "old words", 1),
        ("k1", "text", "", "new new words", 2),
        ("k1", "text", "", "new new words", 2),
        ("k1", "lang", "", "en", 1),
        ("k2", "text", "", "words", 1),
        ("k2", "text", "note", "aside", 1),
        ("k2", "Text", "", "other family", 1),
    ], DUMP)


def test_family_scan_matches_the_name_exactly(dump):
    assert rows(scan_family(latest_cells(dump), "text")) == [("k1", "", "new new words"), ("k2", "", "words"), ("k2", "note", "aside")]


def test_values_listed_twice_match_once(dump):
    texts = scan_column(latest_cells(dump), "text")
    assert rows(value_any_of(texts, ["words", "words", "old words"])) == [("k2", "words")]


def test_censuses_count_distinct_rows(dump):
    assert rows(table_census(dump)) == [(2, 5, 6)]
    assert rows(column_census(dump)) == [("Text", "", 1), ("lang", "", 1), ("text", "", 2), ("text", "note", 1)]


def test_words_count_under_the_current_language(dump):
    assert rows(word_count_by_lang(dump, text_family="text")) == [("en", "new", 2), ("en", "words", 1), (None, "words", 1)]


def test_family_becomes_a_map_of_current_values(dump):
    assert {r.row_key: r.meta for r in family_to_map(dump, "text").collect()} == {
        "k1": {"": "new new words"}, "k2": {"": "words", "note": "aside"}}


def test_inverted_pairs(spark):
    inverted = invert_pairs(spark.createDataFrame([("a", 2), ("b", 2)], "word string, cnt bigint"), "word", "cnt")
    assert inverted.columns == ["key", "value"] and rows(inverted) == [(2, "a"), (2, "b")]


def test_escaped_fields_stay_on_one_line(spark):
    text = spark.createDataFrame([("a\tb\nc\rd\\n",)], "text string")
    assert text.select(escape_field("text")).first()[0] == "a\\tb\\nc\\rd\\\\n"


def test_stored_counts_against_the_corpus(spark):
    lines = spark.createDataFrame([("/in/2026/01/a.txt", 1, "one two two")], "file_path string, line_no int, line string")
    stored = spark.createDataFrame([("two", "result", "num", "1", 1), ("gone", "result", "num", "x", 1)], DUMP)
    assert rows(count_diff(stored, lines)) == [("gone", None, None), ("one", None, 1), ("two", 1, 2)]
    assert rows(stale_count_keys(stored, lines)) == [("gone", "x")]


def test_domain_reach_and_change(spark):
    def slot(key, place, domain, version):
        return key, "DATA", f"RANK_{place}", '{"domain":"%s"}' % domain, version

    crawls = spark.createDataFrame([
        slot("q1", 1, "a.example", 10), slot("q1", 2, "a.example", 10), slot("q2", 1, "a.example", 10),
        slot("q2", 1, "b.example", 20),
    ], DUMP)
    assert rows(domain_reach(crawls)) == [("a.example", 1), ("b.example", 1)]
    assert rows(domain_rank_delta(crawls, 20)) == [("a.example", 3, 2, -1), ("b.example", 0, 1, 1)]


@pytest.fixture()
def puts(spark):
    first, last = datetime(2026, 1, 1), datetime(2026, 1, 2)
    return spark.createDataFrame([
        ("p1", "b1", "t", "k", "f", None, "v", 5, first),
        ("p1", "b1", "t", "k", "f", None, "v", 5, last),
        ("p2", "b1", "t", "", "f", None, "v", 5, first),
        ("p3", "b2", "none", "k", "f", None, "v", 5, first),
        ("p4", "b2", "t", "k", "f", "", "v", 9, last),
    ], "put_id string, batch_id string, target string, row_key string, family string, qualifier string, value string,"
       " version bigint, received_at timestamp")


@pytest.fixture()
def families(spark):
    return spark.createDataFrame([("t", "f", 1)], "table_name string, family string, max_versions int")


def test_batch_report_counts_replays_once(puts, families):
    first, last = datetime(2026, 1, 1), datetime(2026, 1, 2)
    assert rows(batch_report(puts, families)) == [("b1", 3, 2, 1, 1, first, last), ("b2", 2, 2, 1, 1, first, last)]


def test_only_puts_older_than_the_stored_cell_are_late(spark, puts, families):
    current = spark.createDataFrame([("t", "k", "f", "", 9)], "table_name string, row_key string, family string, qualifier string, version bigint")
    assert rows(late_puts(valid_puts(puts, families), current)) == [("p1", "t", 5, 9)]


def test_put_log_splits_into_accepted_and_rejected(spark, puts, families, scratch):
    split = split_put_log(puts, families, f"{scratch}/accepted", f"{scratch}/rejected")
    assert rows(split) == [("p1", None), ("p2", "bad_key"), ("p3", "unknown_target"), ("p4", None)]
    assert spark.read.parquet(f"{scratch}/rejected").filter(F.col("reason").isNull()).count() == 0
