"""Fill-in-middle, vector codes and benchmark passages against plain versions over small made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparktally.llm import contamination, middle, vector_codes
from sparktally.llm.word_index import WordIndex, sorted_suffixes
from tests.llm.rows import documents, odd_texts, prose


def plain_middle(doc_id, text: str) -> tuple:
    """Form, parts and output worked out line by line."""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, _, h4 = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")):
        return len(lines), "plain", None, None, text
    a, b = sorted((h1 % (len(lines) + 1), h2 % (len(lines) + 1)))
    prefix, mid, suffix = ("".join(x) for x in (lines[:a], lines[a:b], lines[b:]))
    output = f"<S>{suffix}<P>{prefix}<M>{mid}" if h4 % 100 < 50 else f"<P>{prefix}<S>{suffix}<M>{mid}"
    return len(lines), "spm" if h4 % 100 < 50 else "psm", len(prefix), len(mid), output


def test_middle_of_odd_rows(spark):
    texts = odd_texts() + ["\n", "\n\n\n", "a\r\nb\nc", "x <P> y\nz", "<", "S>\n<\nM>\n<P\n", "𝒳\n𝒴é\nz"]
    docs = documents(spark, texts).union(documents(spark).filter("doc_id IS NULL OR doc_id = 23"))
    found = middle.fill_in_middle(docs).withColumn("back", middle.restored()).select("*", "row.doc_id", "row.key").collect()
    assert len(found) == docs.count()
    for r in found:
        assert (r["n"], r["form"], r["prefix_chars"], r["middle_chars"], r["output"]) == plain_middle(r["doc_id"], r["text"])
        assert r["back"] == r["text"] and r["key"] == "k"
    assert {r["form"] for r in found} == {"plain", "psm", "spm"}
    assert middle.fill_in_middle(docs.limit(0)).count() == 0
    assert {r["form"] for r in middle.fill_in_middle(docs, percent=0).collect()} == {"plain"}


def test_equal_average_search_equals_brute_force():
    rnd = np.random.default_rng(3)
    for size, entries, spread in ((8, 16, 900), (3, 16, 2), (1, 5, 3), (4, 1, 10), (0, 4, 5), (8, 16, 1 << 23)):
        points, book = rnd.integers(-spread, spread, (500, size)), rnd.integers(-spread, spread, (entries, size))
        distances = ((points[:, None] - book[None]) ** 2).sum(axis=2)
        chosen, best = vector_codes.nearest_entries(points, book)
        assert (chosen == distances.argmin(axis=1)).all() and (best == distances.min(axis=1)).all()


def plain_codes(rows: list[tuple], parts: int = 8, entries: int = 16) -> tuple[dict[int, str], dict[int, int], str]:
    rows = sorted((i, [math.floor(4096 * x) for x in v]) for i, v in rows)
    size = len(rows[0][1]) // parts
    codes, errors, books = {i: "" for i, _ in rows}, {i: 0 for i, _ in rows}, []
    for p in range(parts):
        cut = [(i, v[p * size : (p + 1) * size]) for i, v in rows]
        book = [v for _, v in cut[:entries]]
        for turn in range(7):
            near = [min((sum((a - b) ** 2 for a, b in zip(v, e)), k) for k, e in enumerate(book)) for _, v in cut]
            for k in range(len(book) if turn < 6 else 0):
                mine = [v for (_, v), (_, e) in zip(cut, near) if e == k]
                book[k] = [sum(x) // len(mine) for x in zip(*mine)] if mine else book[k]
        for (i, _), (d, k) in zip(cut, near):
            codes[i], errors[i] = codes[i] + f"{k:02x}", errors[i] + d
        books += [str(x) for e in book for x in e]
    return codes, errors, hashlib.sha256(",".join(books).encode()).hexdigest()


@pytest.mark.parametrize("count", [1, 11, 400])
def test_vector_codes_equal_a_plain_version(spark, tmp_path, count):
    rnd = random.Random(count)
    rows = [(i * 3, [rnd.gauss(0, 0.2) for _ in range(16)], rnd.choice([None, 1, 1, 1, 2])) for i in range(count)]
    rows += [(3000 + i, rows[0][1], 1) for i in range(count // 4)]
    left_out = [(1, None, 1), (2, [1.0] * 15 + [None], 2), (4, [math.nan] * 16, 2), (5, [math.inf] * 16, None), (7, [1.0] * 3, 1)]
    table = spark.createDataFrame(rows + left_out[: 4 if count == 1 else 5], "vec_id long, embedding array<float>, label int")
    table.repartition(5).write.parquet(f"{tmp_path}/embeddings.parquet")
    kept = [(r["vec_id"], r["embedding"]) for r in table.collect()][: len(rows)]
    codes, errors, digest = plain_codes(kept)
    totals: dict = {}
    for i, _, label in rows:
        totals[label] = totals.get(label, 0) + errors[i]
    found = vector_codes.run_vector_codes(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, found)) == sorted((i, codes[i], errors[i], totals[label], digest) for i, _, label in rows)


def test_vector_codes_of_no_vectors(spark, tmp_path):
    empty = spark.createDataFrame([(1, None, 1)], "vec_id long, embedding array<float>, label int")
    empty.write.parquet(f"{tmp_path}/embeddings.parquet")
    assert vector_codes.run_vector_codes(spark, str(tmp_path)).collect() == []


def test_codes_stand_for_near_vectors():
    book = vector_codes.Codebooks([0, 1, 2], [np.array([[4096], [0]]), np.array([[-4096], [8192]])])
    assert vector_codes.decode(bytes([1, 0]), book).tolist() == [0, -1]


@pytest.mark.parametrize("size,length", [(2, 300), (4, 900), (40, 2000)])
def test_word_index_finds_every_occurrence(size, length):
    rnd = np.random.default_rng(length)
    symbols = rnd.integers(0, size, length)
    symbols[50:90] = symbols[100:140] = symbols[5:45]
    symbols[-1] = 0
    text = symbols.tolist()
    suffixes = {i: (text[i : text.index(0, i)], text.index(0, i)) for i in range(length)}
    assert sorted_suffixes(symbols).tolist() == sorted(suffixes, key=suffixes.get)
    phrases = {tuple(text[i : i + n]) for i in range(length - 6) for n in (1, 3, 6) if 0 not in text[i : i + n]} | {(1, 1, 1, 1, 1, 1)}
    padded = np.array([(0,) * (6 - len(p)) + p for p in phrases])
    which, at = WordIndex(symbols, size, sample=8).occurrences(padded)
    plain = [(i, at) for i, p in enumerate(phrases) for at in range(length) if tuple(text[at : at + len(p)]) == p]
    assert sorted(zip(which.tolist(), at.tolist())) == plain


def plain_passages(texts: list[str | None], items: list[tuple], window: int) -> list[tuple]:
    def words(text: str | None) -> list[str]:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)

    out = []
    windows = [(i, w[a : a + window]) for i, t in items if i is not None and (w := words(t)) for a in range(max(1, len(w) - window + 1))]
    for text in texts:
        own, hit, ids = words(text), set(), set()
        for item, phrase in windows:
            for at in range(len(own) - len(phrase) + 1):
                if own[at : at + len(phrase)] == phrase:
                    hit.update(range(at, at + len(phrase)))
                    ids.add(str(item))
        out.append((len(own), sorted(hit), sorted(ids)))
    return out


ITEMS = [(1, prose(70, 30)), (2, prose(71, 14)), (10, "only FOUR words, here"), (3, prose(70, 30).upper()), (4, None), (5, " ... "),
         (None, prose(72, 20)), (6, "Été über naïve"), (2, prose(73, 12))]


@pytest.mark.parametrize("limits", [{}, {"PASS_WORDS": 40, "ROW_WORDS": 5, "SHARD_BYTES": 3000}])
def test_passages_equal_a_plain_search(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(contamination, name, value)
    item = [t for _, t in ITEMS]
    texts = odd_texts() + [
        item[0], prose(80, 40) + " " + item[0] + "!! " + item[1], item[1][:-9] + " x", "say: Only four - words;here", "only four words",
        "été ÜBER naïve", "Été Über naïve", "Été über naïve " * 30, item[8] + item[0] + item[0], prose(81, 9), item[6],
        " ".join(item[0].split()[3:13]), " ".join(item[0].split()[3:12]), "x\x7fonly|four~words`here",
    ]
    docs = documents(spark, texts)
    found = contamination.find_passages(docs, spark.createDataFrame(ITEMS, "item_id long, text string"))
    rows = {r["row"]["doc_id"]: r for r in found.collect()}
    cut = {r["row"]["doc_id"]: r["text"] for r in contamination.without_passages(found).collect()}
    for i, (text, (size, hit, ids)) in enumerate(zip(texts, plain_passages(texts, ITEMS, 10)), 10):
        r = rows[i]
        assert (r["n_words"], r["items"], r["text"]) == (size, ids, text)
        assert [w for s in r["spans"] for w in range(s["first"], s["after"])] == hit
        assert cut[i] == text if not hit else plain_passages([cut[i]], [], 10)[0][0] == size - len(hit)


def test_passages_of_no_rows_and_no_items(spark):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    docs = documents(spark)
    assert contamination.find_passages(docs.limit(0), items).count() == 0
    found = contamination.find_passages(docs, items.limit(0)).select("n_words", F.size("spans").alias("spans")).collect()
    assert len(found) == docs.count() and {r["spans"] for r in found} == {0} and max(r["n_words"] for r in found) > 5000
