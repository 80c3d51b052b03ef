"""Result slots and domain decoding on made-up search results."""

from __future__ import annotations

from sparktally.operators.slots import corrupt_slots
from sparktally.plans.domains import competing_domains, domain_rank, rank_list, slot_tenure


def d(x):
    return '{"domain":"%s"}' % x


CELLS = [
    ("q1", "DATA", "RANK_1", d("a.example")),
    ("q1", "DATA", "RANK_2", d("a.example")),
    ("q1", "DATA", "RANK_20", d("b.example")),
    ("q1", "DATA", "RANK_21", d("z.example")),
    ("q2", "DATA", "RANK_3", d("a.example")),
    ("q2", "DATA", "RANK_4", "not json"),
    ("q2", "DATA", "RANK_5", "{}"),
    ("q2", "DATA", "RANK_6", d("A.example")),
    ("q2", "DATA", "RANK_7", '{"domain": 5}'),
    ("q2", "DATA", "RANK_8", '{"domain": ""}'),
    ("q2", "DATA", "RANK_9", '  {"domain": "padded.example"}\n'),
    ("q2", "DATA", "RANK_10", '{"domain": "cut.example", "url": "ht'),
    ("q2", "DATA", "RANK_11", '[{"domain": "list.example"}]'),
    ("q2", "DATA", "RANK_12", '{"domain": "tail.example"} x'),
    ("q3", "DATA", "RANK_0", d("z.example")),
    ("q3", "DATA", "RANK_01", d("z.example")),
    ("q3", "META", "RANK_1", d("z.example")),
    ("q3", "DATA", "rank_5", d("z.example")),
]


def dump(spark):
    return spark.createDataFrame([(*c, 1) for c in CELLS], "row_key string, family string, qualifier string, value string, version bigint")


def test_domain_rank(spark):
    got = [tuple(r) for r in domain_rank(dump(spark)).collect()]
    assert got == [("a.example", 3), ("A.example", 1), ("b.example", 1), ("padded.example", 1)]


def test_newer_version_replaces_a_slot(spark):
    df = dump(spark).union(spark.createDataFrame([("q1", "DATA", "RANK_1", d("new.example"), 2)], dump(spark).schema))
    got = dict(tuple(r) for r in domain_rank(df).collect())
    assert got["a.example"] == 2 and got["new.example"] == 1


def test_rank_list_orders_by_slot(spark):
    got = {r.row_key: r.domains for r in rank_list(dump(spark)).collect()}
    assert got["q1"] == ["a.example", "a.example", "b.example"]
    assert got["q2"] == ["a.example", "A.example", "padded.example"]
    assert "q3" not in got


def test_corrupt_slot_reasons(spark):
    from sparktally.plans.domains import current_slots

    got = {r.slot: r.reason for r in corrupt_slots(current_slots(dump(spark))).collect()}
    assert got == {
        4: "not_object",
        5: "no_domain",
        7: "no_domain",
        8: "empty_domain",
        10: "not_object",
        11: "not_object",
        12: "not_object",
    }


def test_keyword_churn_compares_two_newest_crawls(spark):
    from sparktally.plans.domains import keyword_churn

    rows = [
        # k1: three crawls; only versions 3 and 2 count. Slot 1 same, slot 2 changed, slot 3 gone.
        ("k1", "DATA", "RANK_1", d("a"), 1), ("k1", "DATA", "RANK_1", d("a"), 2), ("k1", "DATA", "RANK_1", d("a"), 3),
        ("k1", "DATA", "RANK_2", d("x"), 2), ("k1", "DATA", "RANK_2", d("y"), 3),
        ("k1", "DATA", "RANK_3", d("z"), 2), ("k1", "DATA", "RANK_3", "broken", 3),
        # k2: one crawl only, so no row.
        ("k2", "DATA", "RANK_1", d("a"), 5),
        # k3: two values at one version; the greatest counts.
        ("k3", "DATA", "RANK_1", d("p"), 1), ("k3", "DATA", "RANK_1", d("q"), 2), ("k3", "DATA", "RANK_1", d("p"), 2),
    ]
    df = spark.createDataFrame(rows, "row_key string, family string, qualifier string, value string, version bigint")
    got = sorted(tuple(r) for r in keyword_churn(df).collect())
    assert got == [("k1", 3, 2, 2), ("k3", 2, 1, 1)]


def test_domain_rank_by_engine(spark):
    from sparktally.plans.domains import domain_rank_by_engine

    rows = [
        ("k1", "DATA", "RANK_1", d("a"), 1), ("k1", "META", "engine", "web", 1),
        ("k2", "DATA", "RANK_1", d("a"), 1), ("k2", "META", "engine", "Web", 1), ("k2", "META", "engine", "mobile", 2),
        ("k3", "DATA", "RANK_2", d("b"), 1),
    ]
    df = spark.createDataFrame(rows, "row_key string, family string, qualifier string, value string, version bigint")
    got = sorted(domain_rank_by_engine(df).collect(), key=repr)
    assert sorted((r.engine, r.domain, r.cnt) for r in got if r.engine) == [("mobile", "a", 1), ("web", "a", 1)]
    assert [(r.domain, r.cnt) for r in got if r.engine is None] == [("b", 1)]


def test_only_one_whole_json_object_is_a_record(spark):
    from pyspark.sql import functions as F

    from sparktally.functions.records import record_domain, record_problem

    odd = ["{'domain':'a'}", '{"domain":"a"}}', '{"domain":"a"} {"b":1}', '{"domain":"a"} x}', '{"domain":"a","rank":NaN}',
           '{"domain":"a"},{"b":1}', '[{"domain":"a"}]', "5", "", "null", '{"domain":"a"', None]
    good = {'{"domain":"a"}': "a", ' {"b":[{}], "domain":"a"}\r\n ': "a", '{"domain":"{x}"}': "{x}"}
    df = spark.createDataFrame([(v,) for v in [*odd, *good]], "v string")
    got = {r.v: (r.d, r.p) for r in df.select("v", record_domain("v").alias("d"), record_problem("v").alias("p")).collect()}
    assert got == {v: (None, "not_object") for v in odd} | {v: (d, None) for v, d in good.items()}


def test_competing_domains_count_a_keyword_once(spark):
    got = {(r.domain_a, r.domain_b): (r.shared, r.overlap) for r in competing_domains(dump(spark)).collect()}
    assert got == {
        ("a.example", "b.example"): (1, 0.5),
        ("A.example", "a.example"): (1, 0.5),
        ("A.example", "padded.example"): (1, 1.0),
        ("a.example", "padded.example"): (1, 0.5),
    }


def test_slot_tenure_spans_days_and_gaps(spark):
    day = 86_400_000
    crawls = [(1, "a"), (2, "a"), (day, "a"), (day + 1, "b"), (3 * day, "a"), (3 * day + 2, "a")]
    rows = [("q", "DATA", "RANK_2", d(x), v) for v, x in crawls] + [("q", "DATA", "RANK_2", "{}", 3 * day + 1), ("q", "DATA", "RANK_3", d("b"), 5)]
    cells = spark.createDataFrame(rows, "row_key string, family string, qualifier string, value string, version bigint")
    assert sorted(map(tuple, slot_tenure(cells).collect())) == [
        ("q", 2, "a", 1, day, 3),
        ("q", 2, "a", 3 * day, 3 * day + 2, 2),
        ("q", 2, "b", day + 1, day + 1, 1),
        ("q", 3, "b", 5, 5, 1),
    ]
