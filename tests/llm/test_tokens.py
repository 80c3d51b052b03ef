"""Token ids, counts, files and sequences against the tokenizer libraries and round trips."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sparktally.llm import byte_pairs, packing, token_counts, token_files
from sparktally.llm.tables import tokenizer_file
from sparktally.llm.tokens import library_memory
from tests.llm.rows import documents, odd_texts


def strange_texts() -> list[str]:
    rnd = random.Random(1)
    return ["".join(rnd.choice("abİA  \n\t's.,1é \x1c\x85日Σ́\r!<|") for _ in range(60)) for _ in range(400)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_encode_like_whole_texts(name):
    memory, whole = library_memory(tokenizer_file(name)), Tokenizer.from_file(tokenizer_file(name))
    texts = odd_texts() + strange_texts()
    expected = [whole.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert [np.frombuffer(x, "<u4").tolist() for x in memory.encode(texts)] == expected
    memory.batch, usual = 40, memory.batch  # long texts are then encoded in many parts
    assert [np.frombuffer(x, "<u4").tolist() for x in memory.encode(texts)] == expected
    memory.batch = usual


def test_forms_of_a_word_are_remembered_once():
    memory = library_memory(tokenizer_file("word_bpe_49k.json"))
    memory.encode(["Quixotry quixotry, QUIXOTRY. quixotry!?"])
    assert [w for w in memory.known if "quixotry" in w.lower()] == ["quixotry"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"])
def test_byte_pairs_encode_like_the_library(name):
    path = tokenizer_file(name)
    ranks = byte_pairs.read_ranks(path)
    library = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT, mergeable_ranks=ranks, special_tokens={})
    texts = odd_texts() + strange_texts()
    encoded = byte_pairs.byte_pairs(path).encode(texts)
    assert [np.frombuffer(x, "<u4").tolist() for x in encoded] == [library.encode_ordinary(t or "") for t in texts]
    assert [byte_pairs.decode(x, path) for x in encoded] == [(t or "").encode() for t in texts]


def test_byte_pairs_over_rows(spark):
    docs, ranks = documents(spark), tokenizer_file("byte_bpe_50k.tiktoken")
    decoded = byte_pairs.decode_texts(byte_pairs.encode_texts(docs, ranks), ranks)
    texts = sorted((str(r["doc_id"]), (r["text"] or "").encode()) for r in docs.collect())
    assert sorted(map(tuple, byte_pairs.round_trip(docs, ranks).collect()), key=str) == sorted(map(tuple, decoded.collect()), key=str)
    assert sorted((str(r["doc_id"]), bytes(r["bytes"])) for r in decoded.collect()) == texts
    assert byte_pairs.encode_texts(docs.limit(0), ranks).count() == 0


def test_token_counts(spark):
    docs, path = documents(spark), tokenizer_file("byte_bpe_50k.json")
    whole = Tokenizer.from_file(path)
    expected = []
    for r in docs.collect():
        n = len(whole.encode(r["text"] or "", add_special_tokens=False).ids)
        expected.append((r["doc_id"], len((r["text"] or "").encode()), n, n > 512))
    assert sorted(map(tuple, token_counts.token_counts(docs, path).collect()), key=str) == sorted(expected, key=str)


@pytest.mark.parametrize(("size", "kinds"), [(1, 1), (63, 2), (5000, 1), (70_000, 300), (3000, 40_000)])
def test_blocks_decode_to_their_ids(size, kinds):
    ids = np.minimum(np.random.default_rng(size).geometric(3 / kinds if kinds > 3 else 1, size), kinds).astype(np.uint32) + 5
    frequencies = token_files.scaled(np.bincount(ids))
    assert frequencies.sum() == 1 << token_files.PRECISION
    lanes, payload = token_files.encode_block(ids, frequencies)
    assert (token_files.Decoder(frequencies).decode(payload, lanes, size) == ids).all()


@pytest.mark.parametrize("block_ids", [50, 1 << 19])
def test_token_files_read_back(spark, scratch, block_ids):
    docs, path = documents(spark), tokenizer_file("word_bpe_49k.json")
    token_files.write_token_files(docs, f"{scratch}/files", path, end_id=2, block_ids=block_ids)
    found = token_files.read_token_files(spark, f"{scratch}/files").orderBy("start").collect()
    whole, start = Tokenizer.from_file(path), 0
    rows = sorted(docs.collect(), key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, r["text"] is not None, r["text"] or ""))
    assert len(found) == len(rows)
    for row, out in zip(rows, found):
        ids = [*whole.encode(row["text"] or "", add_special_tokens=False).ids, 2]
        assert (out["doc_id"], out["start"], out["n_tokens"]) == (row["doc_id"], start, len(ids))
        assert np.frombuffer(out["ids"], "<u4").tolist() == ids
        start += len(ids)


def test_token_files_of_an_empty_table(spark, scratch):
    token_files.write_token_files(documents(spark, []), f"{scratch}/none", tokenizer_file("word_bpe_49k.json"))
    assert token_files.read_token_files(spark, f"{scratch}/none").count() == 0


def test_damaged_blocks_stop_the_job(spark, scratch):
    token_files.write_token_files(documents(spark), f"{scratch}/files", tokenizer_file("word_bpe_49k.json"))
    blocks = spark.read.schema(token_files.BLOCKS).parquet(f"{scratch}/files/blocks")
    damaged = blocks.withColumn("payload", F.expr("concat(substr(payload, 1, 2), X'3C', substr(payload, 4))"))
    damaged.write.partitionBy("part").parquet(f"{scratch}/damaged/blocks")
    spark.read.parquet(f"{scratch}/files/frequencies").write.parquet(f"{scratch}/damaged/frequencies")
    with pytest.raises(Exception, match="damaged"):
        token_files.read_token_files(spark, f"{scratch}/damaged").collect()


@pytest.mark.parametrize("shard_documents", [3, 4096])
def test_packing_holds_every_id_once(spark, shard_documents):
    docs, path = documents(spark).filter("doc_id IS NOT NULL").dropDuplicates(["doc_id"]), tokenizer_file("word_bpe_49k.json")
    pieces = packing.pack(docs, path, end_id=1, window=256, shard_documents=shard_documents).collect()
    whole, by_document, by_sequence = Tokenizer.from_file(path), defaultdict(list), defaultdict(list)
    for p in pieces:
        assert p["length"] == len(p["ids"]) // 4 > 0
        by_document[p["doc_id"]].append(p)
        by_sequence[p["sequence_id"]].append(p)
    for row in docs.collect():
        parts = sorted(by_document.pop(row["doc_id"]), key=lambda p: p["start"])
        ids = np.frombuffer(b"".join(p["ids"] for p in parts), "<u4").tolist()
        assert ids == [*whole.encode(row["text"] or "", add_special_tokens=False).ids, 1]
        assert [p["start"] for p in parts] == np.cumsum([0, *(p["length"] for p in parts)])[:-1].tolist()
        assert {p["doc_tokens"] for p in parts} == {len(ids)}
    assert not by_document
    for parts in by_sequence.values():
        parts.sort(key=lambda p: p["offset"])
        ends = np.cumsum([p["length"] for p in parts]).tolist()
        assert [p["offset"] for p in parts] == [0, *ends[:-1]]
        assert ends[-1] <= 256 and ends[-1].bit_count() == 1  # full, or a power of two


def test_neighbours_score_best_of_the_free_documents():
    rnd = np.random.default_rng(5)
    documents = [np.minimum(rnd.geometric(0.02, rnd.integers(1, 90)), 499) for _ in range(120)]
    holders = np.bincount(np.concatenate([np.unique(d) for d in documents]), minlength=500)
    weights = packing.Weights(holders, len(documents), 45.0)
    shard = packing.Shard(documents, weights, query_terms=16)
    shard.free[[3, 15]] = False
    terms = [dict(zip(*(x.tolist() for x in weights.of(d)))) for d in documents]
    query = sorted(terms[3], key=lambda t: (-terms[3][t], t))[:16]
    scores = {i: sum(found.get(t, 0) for t in query) for i, found in enumerate(terms) if i not in (3, 15)}
    near = shard.neighbours(3, most=8)
    assert np.allclose([scores[i] for i in near], sorted(scores.values())[-8:])


def test_packing_of_an_empty_table_and_repeated_rows(spark):
    path = tokenizer_file("word_bpe_49k.json")
    assert packing.pack(documents(spark, []), path).count() == 0
    docs = documents(spark)
    assert packing.pack(docs, path).filter("start = 0").count() == docs.count()
