"""Exact and near duplicates, repeated lines and repeated passages against plain versions."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from sparktally.llm import exact, lines, simhash, substrings
from sparktally.plans.graph import connected_components
from tests.llm.rows import documents, odd_texts


def by_id(rows, *columns):
    return sorted((tuple(r[c] for c in ("doc_id", *columns)) for r in rows), key=str)


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    n = min(3, len(words))
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + n]), 42) for i in range(len(words) - n + 1)] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def plain_groups(prints: list[int], max_bits: int) -> list[int]:
    """For each fingerprint the position of the first one that it reaches."""
    group = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= max_bits and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_near_duplicates_match_all_pairs(spark):
    rows = documents(spark).filter("doc_id IS NOT NULL").dropDuplicates(["doc_id"]).orderBy("doc_id").collect()
    prints = [plain_fingerprint(r["text"]) for r in rows]
    groups = plain_groups(prints, 2)
    expected = [(r["doc_id"], f"{p:016x}", rows[g]["doc_id"]) for r, p, g in zip(rows, prints, groups)]
    found = simhash.near_duplicates(documents(spark).filter("doc_id IS NOT NULL")).distinct().collect()
    assert by_id(found, "fingerprint", "component_id") == sorted(expected, key=str)
    assert len(set(groups)) < len(groups)


def test_near_duplicates_keep_every_row(spark):
    docs = documents(spark)
    assert simhash.near_duplicates(docs).count() == docs.count()
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("node_rows", [8, 100, 1 << 15])
def test_trie_join_finds_all_links_at_any_node_size(spark, node_rows):
    rnd = random.Random(3)
    centres = [rnd.getrandbits(64) for _ in range(20)] + [0, (1 << 64) - 1]
    prints = sorted({c ^ sum(1 << b for b in rnd.sample(range(64), rnd.randrange(5))) for c in centres for _ in range(15)})
    table = spark.createDataFrame([(p - (1 << 64) if p >> 63 else p,) for p in prints], "print long")
    roots = {r["node"]: r["root"] for r in connected_components(simhash.near_links(table, 2, node_rows)).collect()}
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    expected = plain_groups(prints, 2)
    found = [roots.get(p, p) for p in signed]
    assert len(set(zip(expected, found))) == len(set(expected)) == len(set(found))


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (3, 2)]
    found = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 1 for i in range(2, 41)} | {i: 100 for i in range(101, 130)}


def test_exact_duplicates_match_sql(spark):
    docs = documents(spark).filter("doc_id IS NOT NULL")
    table = docs.select("doc_id", "text").toPandas()
    table["text"] = table["text"].astype(object).where(table["text"].notna(), None)
    con = duckdb.connect()
    con.register("documents", table)
    expected = con.execute(exact.EXACT_DUPLICATES_SQL).fetchall()
    found = exact.exact_duplicates(docs).collect()
    assert sorted(map(tuple, found)) == sorted(expected)


def test_exact_duplicates_without_ids_or_rows(spark):
    docs = documents(spark)
    assert exact.exact_duplicates(docs).count() == docs.count()
    alone = exact.exact_duplicates(docs.filter("text = 'no id'")).first()
    assert (alone["keep_id"], alone["kept"], alone["group_size"]) == (None, None, 1)
    assert exact.exact_duplicates(docs.limit(0)).count() == 0


def plain_line_dedup(rows: list[tuple[int, str | None]], window: int, lone_bytes: int) -> dict[int, str | None]:
    seen, out = set(), {}
    for doc_id, text in sorted(rows):
        parts = (text or "").split("\n")
        full = [i for i, x in enumerate(parts) if x.encode().strip()]
        gone = set()
        for s in range(len(full) - window + 1):
            run = tuple(parts[i] for i in full[s : s + window])
            gone |= set(full[s : s + window]) if run in seen else set()
            seen.add(run)
        for i in full:
            if len(parts[i].encode().strip()) >= lone_bytes:
                gone |= {i} if parts[i] in seen else set()
                seen.add(parts[i])
        out[doc_id] = text if not gone else "" if len(gone) == len(full) else "\n".join(x for i, x in enumerate(parts) if i not in gone)
    return out


@pytest.mark.parametrize(("window", "lone_bytes"), [(2, 30), (3, 3), (5, 30), (2, 1 << 20), (3, 1 << 20), (5, 1 << 20)])
def test_repeated_lines_match_a_scan_in_order(spark, window, lone_bytes):
    rnd = random.Random(window)
    texts = odd_texts() + ["\n".join(rnd.choice(["a", "b", "c", "", "d e"]) for _ in range(rnd.randrange(30))) for _ in range(40)]
    docs = documents(spark, texts)
    found = {r["doc_id"]: r["text"] for r in lines.remove_repeated_lines(docs, window, lone_bytes).select("row.doc_id", "text").collect()}
    assert found == plain_line_dedup([(r["doc_id"], r["text"]) for r in docs.collect()], window, lone_bytes)


def test_a_long_line_repeats_alone_and_a_short_one_in_runs(spark):
    line = "This sentence stands between other lines."
    docs = documents(spark, [f"a\n{line}\nb", f"c\n{line}\nd", line, "b\nc", "b"])
    found = {r["doc_id"]: r["text"] for r in lines.remove_repeated_lines(docs).select("row.doc_id", "text").collect()}
    assert found == {10: f"a\n{line}\nb", 11: "c\nd", 12: "", 13: "b\nc", 14: "b"}


def test_repeated_lines_of_repeated_rows_and_null_ids(spark):
    docs = documents(spark)
    found = lines.remove_repeated_lines(docs).select("row.doc_id", "row.key", "text", "n_removed").collect()
    assert len(found) == docs.count() and {r["key"] for r in found} == {"k"}
    assert [r["n_removed"] for r in found if r["doc_id"] == 23] == [0, 0]  # a row given twice is one document
    assert lines.remove_repeated_lines(docs.limit(0)).count() == 0


def plain_passages(rows: list[tuple[int, str | None]], window: int) -> list[tuple]:
    words = [(i, (t or "").encode().split()) for i, t in rows]
    seen = Counter(tuple(w[s : s + window]) for _, w in words for s in range(len(w) - window + 1))
    out = []
    for doc_id, w in words:
        gone = {s + i for s in range(len(w) - window + 1) if seen[tuple(w[s : s + window])] > 1 for i in range(window)}
        kept = b" ".join(x for i, x in enumerate(w) if i not in gone)
        out.append((doc_id, len(w), len(gone), hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize(("window", "prefix", "letters"), [(35, 12, None), (5, 2, "ab"), (6, 3, "abcdef"), (4, 4, "abc")])
def test_repeated_passages_match_a_count_of_windows(spark, window, prefix, letters):
    rnd = random.Random(window)
    texts = None if letters is None else [" ".join(rnd.choices(letters, k=rnd.randrange(25))) for _ in range(60)]
    docs = documents(spark, texts)
    found = substrings.remove_repeated_passages(docs, window, prefix).select("row.doc_id", "n_words", "n_removed", "kept_sha256").collect()
    expected = plain_passages([(r["doc_id"], r["text"]) for r in docs.collect()], window)
    assert by_id(found, "n_words", "n_removed", "kept_sha256") == expected
    assert any(r[2] for r in expected)


@pytest.mark.parametrize("subtree_bytes", [0, 700])
def test_crowded_prefixes_are_split_by_longer_ones(spark, subtree_bytes):
    """One passage stands in ever different surroundings, so its prefix has a branch for each text."""
    rnd = random.Random(9)
    passage = "a b c d e f g h i j k l"
    texts = [" ".join([*rnd.choices("abxyz", k=9), passage, *rnd.choices("klxyz", k=9)]) for _ in range(40)]
    docs = documents(spark, texts + [" ".join(rnd.choices("ab", k=30)) for _ in range(10)])
    found = substrings.remove_repeated_passages(docs, 9, 3, subtree_bytes).select("row.doc_id", "n_words", "n_removed", "kept_sha256")
    assert by_id(found.collect(), "n_words", "n_removed", "kept_sha256") == plain_passages([(r["doc_id"], r["text"]) for r in docs.collect()], 9)


def test_deep_nodes_join_equal_suffixes_of_different_texts():
    texts = pa.array(["x a b c", "a b c y", "a b d", "q r s"])
    row, place = substrings.deep_suffixes(texts, np.array([2, 2, 1, 1]), np.array([1, 1, 1, 2]), 3)
    assert list(zip(row.tolist(), place.tolist())) == [(0, 1), (1, 0), (3, 0)]


def test_repeated_passages_of_an_empty_table(spark):
    assert substrings.remove_repeated_passages(documents(spark, [])).count() == 0


def test_window_minima_are_shared_by_equal_runs():
    hashes = np.array([5, 3, 3, 9, 1, 7])
    assert lines.minima(hashes, 3).tolist() == [2, 2, 4, 4]
    assert lines.minima(hashes[:2], 3).tolist() == []


def test_large_groups_of_copies_stay_whole(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.expr("if(id % 3 = 0, 'same text here', concat('text ', id))").alias("text"))
    kept = exact.exact_duplicates(docs).filter("group_size = 1000")
    assert kept.count() == 1000 and kept.filter("kept").first()["doc_id"] == 2997
