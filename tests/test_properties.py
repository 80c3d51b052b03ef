"""Properties checked against brute-force Python on generated inputs."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sparktally.operators.cells import latest_cells, split_points
from sparktally.operators.counts import word_counts
from sparktally.operators.text import tokenize

FAST = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

# Letters, the five delimiters and characters that look like white space but are not delimiters.
ALPHABET = st.sampled_from(list("abAB,.") + [" ", "\t", "\n", "\r", "\f", "\x0b", "\xa0", "　", "é", "字"])
TEXTS = st.lists(st.one_of(st.none(), st.text(ALPHABET, max_size=30)), max_size=12)
CELL = st.tuples(
    st.sampled_from(["1", "10", "2", "k", "K"]),
    st.sampled_from(["c", "d"]),
    st.sampled_from(["", "q"]),
    st.sampled_from(["x", "y", "", "Z"]),
    st.integers(min_value=0, max_value=4),
)
SCHEMA = "row_key string, family string, qualifier string, value string, version bigint"


@FAST
@given(texts=TEXTS)
def test_word_counts_match_python_and_partitioning(spark, texts):
    expected: dict[str, int] = {}
    for t in texts:
        for w in re.findall(r"[^ \t\n\r\f]+", t or ""):
            expected[w] = expected.get(w, 0) + 1
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    for parts in (1, 5):
        got = {r.word: r.cnt for r in word_counts(tokenize(df.repartition(parts), "text")).collect()}
        assert got == expected


@FAST
@given(rows=st.lists(CELL, max_size=25))
def test_latest_cells_match_brute_force(spark, rows):
    newest: dict[tuple, tuple] = {}
    for k, f, q, v, ver in rows:
        cur = newest.get((k, f, q))
        if cur is None or (ver, v) > cur:
            newest[(k, f, q)] = (ver, v)
    want = sorted((k, f, q, v, ver) for (k, f, q), (ver, v) in newest.items())
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = sorted(tuple(r) for r in latest_cells(df).collect())
    assert got == want
    assert sorted(tuple(r) for r in latest_cells(latest_cells(df)).collect()) == want


@FAST
@given(keys=st.lists(st.sampled_from(["1", "10", "2", "20", "3", "a", "B"]), min_size=1, max_size=60), parts=st.integers(2, 8))
def test_split_points_match_brute_force(spark, keys, parts):
    ordered = sorted(keys, key=lambda s: s.encode())
    want = {i: ordered[i * len(keys) // parts] for i in range(1, parts)}
    df = spark.createDataFrame([(k, "f", "", "v", 1) for k in keys], SCHEMA).repartition(4)
    got = {r.idx: r.row_key for r in split_points(df, parts).collect()}
    assert got == want
