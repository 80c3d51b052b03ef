"""Tokenizer, corpus selection and word counts on small made-up inputs."""

from __future__ import annotations

import pytest

from sparktally.operators.counts import sort_by_key, word_counts
from sparktally.operators.text import corpus_lines, tokenize
from sparktally.plans.corpus import file_stats, tokens_per_file, vocabulary_size

# Five short sentences with a known word count: 31 tokens, 21 distinct words.
SEED = [
    "The night train leaves the station at nine",
    "Every train needs a driver and a guard",
    "The guard waves and the train rolls",
    "Nobody saw the last train",
    "A train sleeps",
]


def words_of(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    return [r.word for r in tokenize(df, "text").collect()]


@pytest.mark.parametrize(
    "text,tokens",
    [
        ("  a  b ", ["a", "b"]),
        ("a\tb\nc\rd\fe", ["a", "b", "c", "d", "e"]),
        ("a\x0bb", ["a\x0bb"]),
        ("a\xa0b", ["a\xa0b"]),
        ("a　b", ["a　b"]),
        ("The the the,", ["The", "the", "the,"]),
        ("", []),
        (" \t", []),
        (None, []),
    ],
)
def test_tokenizer_splits_only_at_the_five_delimiters(spark, text, tokens):
    assert words_of(spark, [text]) == tokens


def test_seed_counts(spark):
    df = spark.createDataFrame([(t,) for t in SEED], "text string")
    counts = sort_by_key(word_counts(tokenize(df, "text")), "word").collect()
    assert sum(r.cnt for r in counts) == 31
    assert len(counts) == 21
    got = {r.word: r.cnt for r in counts}
    assert got["train"] == 5 and got["the"] == 3 and got["The"] == 2
    assert [r.word for r in counts[:4]] == ["A", "Every", "Nobody", "The"]


def test_corpus_drops_hidden_files_and_opening_bom(spark):
    rows = [
        ("/c/2026/01/a.txt", 1, "﻿Hello world"),
        ("/c/2026/01/a.txt", 2, "﻿not at start"),
        ("/c/2026/01/_tmp.txt", 1, "hidden"),
        ("/c/2026/01/.x.txt", 1, "hidden"),
        ("/c/_dir/b.txt", 1, "dir name is not the base name"),
    ]
    df = spark.createDataFrame(rows, "file_path string, line_no bigint, line string")
    lines = {(r.file_path, r.line_no): r.line for r in corpus_lines(df).collect()}
    assert lines == {
        ("/c/2026/01/a.txt", 1): "Hello world",
        ("/c/2026/01/a.txt", 2): "﻿not at start",
        ("/c/_dir/b.txt", 1): "dir name is not the base name",
    }


def test_file_stats_count_stored_characters(spark):
    rows = [
        ("/f.txt", 1, "﻿ab cd\r"),
        ("/f.txt", 2, ""),
        ("/g.txt", 1, "  "),
    ]
    df = spark.createDataFrame(rows, "file_path string, line_no bigint, line string")
    got = {r.file_path: (r.lines, r.words, r.chars) for r in file_stats(df).collect()}
    assert got == {"/f.txt": (2, 2, 7), "/g.txt": (1, 0, 2)}
    totals = {r.file_path: r.total for r in tokens_per_file(df).collect()}
    assert totals == {"/f.txt": 2}


def test_vocabulary_of_empty_corpus(spark):
    df = spark.createDataFrame([], "file_path string, line_no bigint, line string")
    assert [tuple(r) for r in vocabulary_size(df).collect()] == [(0, 0)]


def test_word_weights_favour_rare_words(spark):
    from math import log

    from sparktally.plans.corpus import word_weights

    counts = spark.createDataFrame([("f", "the", 3), ("g", "the", 1), ("f", "owl", 2)], "file_path string, word string, cnt bigint")
    assert {(r.file_path, r.word): r.weight for r in word_weights(counts).collect()} == {
        ("f", "the"): 0.0, ("g", "the"): 0.0, ("f", "owl"): 2 * log(2)}


def test_word_index_numbers_the_words_of_a_sentence(spark, scratch):
    from sparktally.plans.writes import word_index

    cells = spark.createDataFrame(
        [("1", "content", "", "old words", 1), ("1", "content", "", " so and  so", 2), ("2", "content", "", "so", 1), ("2", "lang", "", "en", 1)],
        "row_key string, family string, qualifier string, value string, version bigint")
    assert sorted(map(tuple, word_index(cells, f"{scratch}/index").collect())) == [("and", "1", [2]), ("so", "1", [1, 3]), ("so", "2", [1])]


def test_lag_quantiles_are_lags_that_occur(spark):
    from sparktally.operators.puts import lag_quantiles

    hour = 3_600_000
    lags = spark.createDataFrame([("t", -5, 49), ("t", 7, 1), ("t", hour, 40), ("t", 9 * hour, 10), ("u", 3, 1)], "target string, lag bigint, n bigint")
    assert sorted(map(tuple, lag_quantiles(lags).collect())) == [("t", 100, 7, hour, 9 * hour, 9 * hour), ("u", 1, 3, 3, 3, 3)]
