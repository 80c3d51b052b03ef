"""The stages of the corpus pipeline, by what they leave of texts made up for the tests, and over odd rows."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from corpus_pipeline import STAGES, run
from sparktally.llm.tables import tokenizer_file
from tests.llm.rows import documents, prose


def texts_after(spark, stage: str, docs: DataFrame) -> dict[int, str]:
    """What a stage leaves of each document."""
    return {r["doc_id"]: r["text"] for r in dict(STAGES)[stage](spark, docs, "").collect()}


def test_language_stage_drops_texts_in_unknown_languages_only(spark, small_tables):
    labelled = spark.read.parquet(f"{small_tables}/documents.parquet")
    finnish = "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan. Heille on annettu järki ja omatunto."
    first = labelled.agg({"doc_id": "max"}).first()[0] + 1
    added = spark.createDataFrame([(first, finnish), (first + 1, "12 34 ☃"), (first + 2, None)], "doc_id long, text string")
    before = {r["doc_id"]: r["text"] for r in labelled.filter("lang IS NOT NULL").collect()}
    after = texts_after(spark, "language", labelled.unionByName(added, allowMissingColumns=True))
    assert not {first, first + 1, first + 2} & set(after)
    kept = [i for i in before if i in after]
    assert len(kept) >= 0.98 * len(before) and all(after[i] == before[i] for i in kept)


def test_line_stage_keeps_the_first_copy_of_a_line(spark):
    line, own = "this notice stands at the end of every page", ["the first page", "the second page", "the third page"]
    docs = documents(spark, [f"{own[0]}\n{line}", f"{line}\n{own[1]}\n{line}", own[2]])
    assert texts_after(spark, "lines", docs) == {10: f"{own[0]}\n{line}", 11: own[1], 12: own[2]}


def test_near_duplicate_stage_keeps_one_document_of_each_group(spark):
    texts = [prose(1, 300), prose(2, 300), prose(1, 300).upper(), prose(2, 300), prose(3, 300), prose(1, 300)]
    assert texts_after(spark, "near_duplicates", documents(spark, texts)) == {10: texts[0], 11: texts[1], 14: texts[4]}


def test_passage_stage_cuts_what_repeats(spark):
    shared = " ".join(f"shared{i}" for i in range(36))
    texts = [f"one two {shared} three", f"four {shared}", f"five {shared[:-9]} six"]
    # 35 of the 36 shared words stand in the third text too, so nothing shorter than a passage is left.
    assert texts_after(spark, "passages", documents(spark, texts)) == {10: "one two three", 11: "four", 12: "five six"}
    short = " ".join(shared.split()[:34])
    texts = [f"one {short} two", f"three {short} four"]
    assert texts_after(spark, "passages", documents(spark, texts)) == {10: texts[0], 11: texts[1]}


def test_packing_stage_holds_every_token(spark):
    texts = [prose(i, 400) for i in range(12)] + ["", None]
    whole = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    lengths: dict[int, int] = {}
    for r in dict(STAGES)["packing"](spark, documents(spark, texts), "").collect():
        lengths[r["doc_id"]] = lengths.get(r["doc_id"], 0) + r["length"]
    assert lengths == {10 + i: len(whole.encode(t or "", add_special_tokens=False).ids) + 1 for i, t in enumerate(texts)}


def test_stages_keep_the_columns_of_documents(spark, scratch):
    docs = documents(spark)
    for i, (name, stage) in enumerate(STAGES):
        out = stage(spark, docs, scratch)
        if name != "packing":
            assert out.columns == docs.columns
        out.write.parquet(f"{scratch}/{i}")
        docs = spark.read.parquet(f"{scratch}/{i}")
    assert 0 < docs.select("doc_id").distinct().count() < documents(spark).count()


def test_stages_of_an_empty_table(spark, scratch):
    docs = documents(spark, [])
    for _, stage in STAGES:
        assert stage(spark, docs, scratch).count() == 0


def test_pipeline_runs_over_the_documents_table(spark, small_tables):
    assert os.path.exists(small_tables)
    assert run(spark, small_tables).filter("length > 0").count() > 50
