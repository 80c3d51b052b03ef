"""Text files and SequenceFiles: reading, writing, refusals and round trips."""

from __future__ import annotations

import gzip
import os

import pytest
from pyspark.errors import AnalysisException

from sparktally.plans.writes import merge_word_count_outputs, read_word_count_text, word_count_files
from sparktally.sources.files import (
    read_lines,
    read_pairs_seqfile,
    write_pairs_seqfile,
    write_pairs_text,
)


def write(path: str, data: bytes) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)


def test_lines_end_at_lf_cr_and_crlf_and_bom_is_dropped(spark, scratch):
    write(f"{scratch}/in/a.txt", b"\xef\xbb\xbfa b\r\nc\rd\n\ne")
    assert [r.value for r in read_lines(spark, f"{scratch}/in").collect()] == ["a b", "c", "d", "", "e"]


def test_hidden_files_are_skipped_and_gzip_is_read(spark, scratch):
    for name in ("_h", ".h"):
        write(f"{scratch}/in/{name}", b"hidden\n")
    write(f"{scratch}/in/sub/x", b"nested\n")
    write(f"{scratch}/in/b.gz", gzip.compress(b"zipped\n"))
    got = sorted(r.value for r in read_lines(spark, f"{scratch}/in").collect())
    assert got == ["nested", "zipped"]


def test_bad_bytes_become_replacement_characters(spark, scratch):
    write(f"{scratch}/in/a.txt", b"a\xff a\xfe\n")
    out = word_count_files(spark, f"{scratch}/in", f"{scratch}/out")
    assert [tuple(r) for r in out.collect()] == [("a�", 2)]


def test_text_pairs_are_not_quoted(spark, scratch):
    df = spark.createDataFrame([('"q"', 1)], "word string, cnt bigint")
    write_pairs_text(df, "word", "cnt", f"{scratch}/out")
    assert [r.value for r in read_lines(spark, f"{scratch}/out").collect()] == ['"q"\t1']


def test_existing_output_folder_is_refused_and_kept(spark, scratch):
    write(f"{scratch}/out/keep.txt", b"old\n")
    df = spark.createDataFrame([("w", 1)], "word string, cnt bigint")
    with pytest.raises(AnalysisException):
        write_pairs_text(df, "word", "cnt", f"{scratch}/out")
    assert open(f"{scratch}/out/keep.txt", "rb").read() == b"old\n"


def test_word_count_files_sorted_and_merged(spark, scratch):
    write(f"{scratch}/in/1.txt", b"b a\nZeta a\n")
    write(f"{scratch}/in/2.txt", b"a\n")
    out = word_count_files(spark, f"{scratch}/in", f"{scratch}/out")
    assert [tuple(r) for r in out.collect()] == [("Zeta", 1), ("a", 3), ("b", 1)]
    lines = sorted(r.value for r in read_lines(spark, f"{scratch}/out").collect())
    assert lines == ["Zeta\t1", "a\t3", "b\t1"]
    word_count_files(spark, f"{scratch}/in", f"{scratch}/out2")
    merged = merge_word_count_outputs(spark, [f"{scratch}/out", f"{scratch}/out2"])
    assert sorted(tuple(r) for r in merged.collect()) == [("Zeta", 2), ("a", 6), ("b", 2)]
    assert read_word_count_text(spark, f"{scratch}/out").count() == 3


@pytest.mark.parametrize("rows", [[], [("big", 2**31 - 1), ("one", 1), ("neg", -(2**31))]])
def test_seqfile_round_trip(spark, scratch, rows):
    df = spark.createDataFrame(rows, "k string, v bigint")
    write_pairs_seqfile(df, "k", "v", f"{scratch}/seq")
    back = read_pairs_seqfile(spark, f"{scratch}/seq", "k", "v")
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)
    assert any(f.startswith("part-") for f in os.listdir(f"{scratch}/seq"))


def test_seqfile_rejects_values_beyond_32_bits(spark, scratch):
    df = spark.createDataFrame([("big", 2**31)], "k string, v bigint")
    with pytest.raises(Exception, match="32-bit"):
        write_pairs_seqfile(df, "k", "v", f"{scratch}/seq")


def test_command_line_word_count(spark, scratch):
    from sparktally.__main__ import main, table_jobs

    write(f"{scratch}/in/a.txt", b"x y x\n")
    assert main(["word-count", f"{scratch}/in", f"{scratch}/out"]) == 0
    assert sorted(r.value for r in read_lines(spark, f"{scratch}/out").collect()) == ["x\t2", "y\t1"]
    assert {"word_count", "domain_share", "batch_put"} <= set(table_jobs())


def test_words_with_unusual_separators_and_marks_survive_text_files(spark, scratch):
    words = ["a\u0085b", "c\u2028d", "\ufeffmark", "plain"]
    for i, order in enumerate((words, words[::-1], words[2:])):
        df = spark.createDataFrame([(w, n) for n, w in enumerate(order)], "word string, cnt bigint").coalesce(1)
        write_pairs_text(df, "word", "cnt", f"{scratch}/{i}")
        assert {tuple(r) for r in read_word_count_text(spark, f"{scratch}/{i}").collect()} == {(w, n) for n, w in enumerate(order)}


def test_hidden_names_with_an_equals_sign_are_skipped(spark, scratch):
    os.makedirs(f"{scratch}/in")
    for name in ("_a=b.txt", ".c=d.txt", "e=f.txt"):
        with open(f"{scratch}/in/{name}", "w") as f:
            f.write(name + "\n")
    assert [r.value for r in read_lines(spark, f"{scratch}/in").collect()] == ["e=f.txt"]
