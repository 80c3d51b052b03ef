"""Nearest neighbours against brute force, and languages against held-out labels."""

from __future__ import annotations

import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparktally.llm import language, neighbours
from tests.llm.rows import documents, prose


def plain_nearest(rows: list[tuple[int, list[float]]], query: int, k: int) -> list[tuple[int, float]]:
    vectors = {i: np.array(v, float) for i, v in rows}
    scored = sorted((float(np.sqrt(((v - vectors[query]) ** 2).sum())), i) for i, v in vectors.items() if i != query)
    return [(i, s) for s, i in scored[:k]]


def recall(spark, rows, **options) -> float:
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    rows = [(r[0], r[1]) for r in table.collect()]
    found, hits, total = {}, 0, 0
    for r in neighbours.nearest(table, F.col("id") % 20 == 0, **options).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["id"], r["score"]))
    for query in {i for i, _ in rows if i % 20 == 0}:
        expected = plain_nearest(rows, query, 10)
        assert len(found[query]) == len(expected)
        assert found[query] == sorted(found[query], key=lambda x: (x[1], x[0]))
        hits, total = hits + len({i for i, _ in found[query]} & {i for i, _ in expected}), total + len(expected)
    return hits / total


def test_nearest_recall_over_many_cells(spark):
    draws = np.random.default_rng(1)
    centres = draws.standard_normal((30, 24))
    rows = [(i, (centres[i % 30] + 0.4 * draws.standard_normal(24)).tolist()) for i in range(3000)]
    assert recall(spark, rows, cell_rows=100) >= 0.9
    assert recall(spark, rows, cell_rows=100, probes_at_once=7) >= 0.9
    assert recall(spark, rows, max_cells=2, rows_at_once=200, probes_at_once=40) >= 0.9
    assert recall(spark, rows[:15], cell_rows=100) == 1


def test_nearest_of_copies_and_unusable_vectors(spark):
    rows = [(i, [1.0, 2.0]) for i in range(40)] + [(100, [0.0, 0.0]), (120, None), (140, [1.0, None]), (160, [math.nan, 1.0]),
                                                  (180, [math.inf, 1.0]), (200, [4.0, 6.0]), (220, [1.0, 2.0, 3.0]), (None, [1.0, 2.0])]
    table = spark.createDataFrame(rows + rows[:3], "vec_id long, embedding array<float>")
    found = {}
    for r in neighbours.nearest(table, F.col("id") % 20 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["id"], r["score"]))
    assert found == {0: [(i, 0.0) for i in range(1, 11)], 20: [(i, 0.0) for i in range(10)], 200: [(i, 5.0) for i in range(10)]}
    assert neighbours.nearest(table.limit(0), F.col("id") % 20 == 0).count() == 0


def test_chi_square_quantile():
    assert abs(neighbours.chi_square_quantile(0.95, 8) - 15.507) < 1e-3


def test_languages_of_held_out_documents(spark, data_root):
    docs = language.held_out(spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")))
    found = language.identify(docs, language.learn(docs.filter("NOT held_out"))).filter("row.held_out").select("row.lang", "lang_pred", "rejected").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in found) >= 0.95 * len(found) > 100
    assert sum(r["rejected"] for r in found) <= 0.01 * len(found)


def test_texts_in_unlisted_languages_are_rejected(spark, data_root):
    texts = [
        "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan. Heille on annettu järki ja omatunto.",
        "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw. Są oni obdarzeni rozumem i sumieniem.",
        "Bütün insanlar hür, haysiyet ve haklar bakımından eşit doğarlar. Akıl ve vicdana sahiptirler.",
        "Tutti gli esseri umani nascono liberi ed eguali in dignità e diritti. Essi sono dotati di ragione e di coscienza.",
    ]
    rnd = random.Random(1)  # letters without meaning, made up for this test
    texts += [" ".join("".join(rnd.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(n)) for n in (20, 200, 2000)]
    labelled = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    found = language.identify(documents(spark, texts), language.learn(labelled)).select("text", "score", "rejected").collect()
    assert [r for r in found if not r["rejected"]] == []


def test_symbols_are_no_letters(spark):
    texts = ["😀😀", "🎉 12", "☃ … ①", "𝒳𝒴𝒵", "漢字"]
    found = language.identify(documents(spark, texts), language.learn(documents(spark))).orderBy("row.doc_id").collect()
    assert [r["lang_pred"] for r in found] == ["und", "und", "und", "en", "en"]
    assert all(r["rejected"] and r["score"] == 0 for r in found[:3])


def test_predictions_equal_a_plain_search_of_all_centroids(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
    learned = language.learn(docs)
    for r in language.identify(docs, learned).select("text", "lang_pred", "score").collect():
        if (counts := language.ngram_counts(r["text"])) is not None:
            row = [math.log1p(c) * w for c, w in zip(counts.tolist(), learned.rarity.tolist())]
            length = math.sqrt(sum(x * x for x in row))
            cosines = [sum(x * y for x, y in zip(row, v) if x) / length for v in learned.vectors.tolist()]
            assert r["score"] == pytest.approx(max(cosines), abs=1e-4)
            assert max(c for c, name in zip(cosines, learned.languages) if name == r["lang_pred"]) > max(cosines) - 1e-4


def test_copies_of_a_text_teach_once(spark):
    docs = documents(spark, [prose(i, 60) for i in range(8) for _ in range(10)])
    assert len(language.learn(docs, most_rows=6).vectors) > 1


def test_languages_of_odd_rows(spark):
    docs = documents(spark)
    found = language.identify(docs, language.learn(docs)).select("row.doc_id", "row.key", "text", "lang_pred", "score", "rejected").collect()
    assert len(found) == docs.count()
    for r in found:
        letters = any(c.isalpha() for c in r["text"] or "")
        assert r["lang_pred"] == ("en" if letters else "und") and 0 <= r["score"] <= 1
        assert letters or r["rejected"]
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert language.learn(unlabelled) is None
    assert {r["lang_pred"] for r in language.identify(docs, None).collect()} == {"und"}
    assert language.identify(docs.limit(0), None).count() == 0
