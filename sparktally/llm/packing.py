"""Packing of related documents into training sequences of fixed length."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktally.llm.tables import map_batches, read_table, tokenizer_file
from sparktally.llm.tokens import id_type, library_memory
from sparktally.session import stored

#: The usual BM25 constants: how soon repeats of a term stop counting, and how far length is evened out.
REPEATS, LENGTH = 1.2, 0.75


def counted_terms(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids of a document, ascending, and how often each occurs.

    A stable sort of 16-bit numbers is a radix sort, many times faster than the sort of `np.unique`.
    """
    ids = np.sort(ids, kind="stable")
    starts = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
    return ids[starts], np.diff(np.append(starts, len(ids)))


class Weights:
    """BM25 weights of the terms of a document, terms being token ids."""

    def __init__(self, holders: np.ndarray, documents: int, mean_length: float):
        self.rarity = np.log1p((documents - holders + 0.5) / (holders + 0.5)).astype(np.float32)
        self.mean_length = mean_length

    def of(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The terms of a document and their weights."""
        terms, n = counted_terms(ids)
        evened = REPEATS * (1 - LENGTH + LENGTH * len(ids) / self.mean_length)
        return terms, self.rarity[terms] * (n * (REPEATS + 1) / (n + evened)).astype(np.float32)


def weightiest(terms: np.ndarray, weights: np.ndarray, most: int) -> np.ndarray:
    """The `most` terms of greatest weight, in no order."""
    return terms[np.argpartition(weights, -most)[-most:]] if len(terms) > most else terms


class Shard:
    """An inverted index over some documents, from which each can be taken once."""

    def __init__(self, documents: list[np.ndarray], weights: Weights, query_terms: int):
        found = [weights.of(ids) for ids in documents]
        self.queries = [weightiest(t, w, query_terms) for t, w in found]
        terms = np.concatenate([t for t, _ in found])
        order = np.argsort(terms, kind="stable")
        self.holders = np.repeat(np.arange(len(found)), [len(t) for t, _ in found])[order]
        self.weights = np.concatenate([w for _, w in found])[order]
        self.ends = np.cumsum(np.bincount(terms, minlength=len(weights.rarity)))
        self.free, self.next = np.ones(len(found), bool), 0

    def neighbours(self, seed: int, most: int = 16) -> list[int]:
        """Documents not taken yet that score best for the seed's weightiest terms, best last."""
        scores = np.zeros(len(self.free), np.float32)
        for term in self.queries[seed]:
            postings = slice(self.ends[term - 1] if term else 0, self.ends[term])
            scores[self.holders[postings]] += self.weights[postings]
        scores *= self.free
        best = np.argpartition(scores, -most)[-most:] if len(scores) > most else np.arange(len(scores))
        best = best[scores[best] > 0]
        return best[np.lexsort((-best, scores[best]))].tolist()

    def first_free(self) -> int | None:
        while self.next < len(self.free) and not self.free[self.next]:
            self.next += 1
        return self.next if self.next < len(self.free) else None


def fill(shard: Shard, lengths: list[int], window: int) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) that put all documents into sequences.

    The document that begins a window is its seed. Its neighbours follow, each found among the
    documents not yet taken; one that does not fit is cut, and its rest seeds the next window. What
    remains at the end is cut into sequences as long as powers of two, which need no padding.
    """
    pieces, sequence, offset, seed, near = [], 0, 0, None, []
    while True:
        if not near and offset:
            near = shard.neighbours(seed)
        document = near.pop() if near else shard.first_free()
        if document is None:
            break
        shard.free[document] = False
        start = 0
        while start < lengths[document]:
            if not offset:
                seed, near = document, []
            n = min(window - offset, lengths[document] - start)
            pieces.append((document, start, n, sequence, offset))
            start, offset = start + n, (offset + n) % window
            sequence += not offset
    last = []
    while offset:
        last.append(pieces.pop())
        offset = last[-1][4]
    left = sum(p[2] for p in last)
    room = 0
    for document, start, n, _, _ in reversed(last):
        while n:
            if not room:
                size = room = 1 << (left.bit_length() - 1)
            cut = min(n, room)
            pieces.append((document, start, cut, sequence, size - room))
            start, n, left, room = start + cut, n - cut, left - cut, room - cut
            sequence += not room
    return pieces


def pack(docs: DataFrame, vocabulary: str, end_id: int = 1, window: int = 2048, query_terms: int = 16,
         shard_documents: int = 4096, shard_ids: int = 1 << 23) -> DataFrame:
    """Packs whole texts into sequences of `window` tokens, related documents together.

    Each text (null: empty) is encoded with a file of the tokenizers library, without special
    tokens, and followed by `end_id`. Document frequencies are counted over the whole corpus. The
    documents are ordered by their two weightiest terms and dealt evenly into shards; a text with many
    copies spreads over as many shards as it needs. Each shard of at most `shard_documents` documents
    and about `shard_ids` ids has a BM25 index that returns unused neighbours for the document that
    begins a window. Documents are cut freely. Sequences are full, but for a few at the end of a
    shard whose lengths are powers of two.

    Returns one row per piece: `doc_id`, `start` (ids of the document before it), `length`,
    `doc_tokens`, `sequence_id`, `offset` (place in the sequence) and `ids` as little-endian unsigned
    32-bit integers. Repeated rows are packed each for itself. Other columns are not read.
    """
    kind = id_type(vocabulary)

    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = library_memory(vocabulary).encode(batch["text"].to_pylist())
        ids = [np.append(np.frombuffer(x, "<u4"), end_id).astype(kind).tobytes() for x in texts]
        return pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(ids, pa.binary())], ["doc_id", "ids"])

    def holders(batch: pa.RecordBatch) -> pa.RecordBatch:
        terms, n = counted_terms(np.concatenate([counted_terms(np.frombuffer(x, kind))[0] for x in batch["ids"].to_pylist()]))
        return pa.RecordBatch.from_arrays([pa.array(terms.astype(np.int64)), pa.array(n)], ["id", "n"])

    encoded = stored(map_batches(docs.select(F.col("doc_id").cast("long"), "text"), encode, "doc_id long, ids binary"), "token-ids", "zstd")
    counted = map_batches(encoded.select("ids"), holders, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    frequency = np.zeros(int(counted["id"].max()) + 1 if len(counted) else 1)
    frequency[counted["id"]] = counted["n"]
    size = encoded.agg(F.count("*").alias("n"), F.avg(F.octet_length("ids")).alias("mean")).first()
    weights = Weights(frequency, size["n"], (size["mean"] or 1) / np.dtype(kind).itemsize)

    def leading(batch: pa.RecordBatch) -> pa.RecordBatch:
        lead = np.zeros((batch.num_rows, 2), np.int64)
        for row, x in zip(lead, batch["ids"].to_pylist()):
            terms, value = weights.of(np.frombuffer(x, kind))
            for place in range(min(2, len(terms))):
                best = value.argmax()
                row[place], value[best] = terms[best], -np.inf
        return pa.RecordBatch.from_arrays([pa.array(lead[:, 0].copy()), pa.array(lead[:, 1].copy()), *batch.columns], ["first", "second", "doc_id", "ids"])

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, held, size, sequence = [], [], 0, TaskContext.get().partitionId() << 32
        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), batch["ids"].to_pylist()):
                keys.append(doc_id)
                held.append(np.frombuffer(ids, kind))
                size += len(held[-1])
                if len(keys) == shard_documents or size >= shard_ids:
                    out = _packed(keys, held, weights, window, query_terms, sequence)
                    yield out
                    keys, held, size, sequence = [], [], 0, out["sequence_id"][-1].as_py() + 1
        if keys:
            yield _packed(keys, held, weights, window, query_terms, sequence)

    # Stored, as dealing by range reads its input twice.
    dealt = stored(map_batches(encoded, leading, "first long, second long, doc_id long, ids binary"), "leading-terms", "zstd")
    dealt = dealt.repartitionByRange("first", "second", "doc_id").sortWithinPartitions("first", "second", "doc_id", "ids")
    return dealt.select("doc_id", "ids").mapInArrow(
        shards, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")


def _packed(keys: list[int | None], held: list[np.ndarray], weights: Weights, window: int, query_terms: int, sequence: int) -> pa.RecordBatch:
    lengths = [len(x) for x in held]
    pieces = fill(Shard(held, weights, query_terms), lengths, window)
    document, start, length, number, offset = np.array(pieces, np.int64).T.copy()
    ids = [held[d][s : s + n].astype("<u4").tobytes() for d, s, n, _, _ in pieces]
    columns = [start, length, np.array(lengths)[document], number + sequence, offset]
    return pa.RecordBatch.from_arrays(
        [pa.array(keys, pa.int64()).take(pa.array(document)), *map(pa.array, columns), pa.array(ids, pa.binary())],
        ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
    )


def pack_table(docs: DataFrame) -> DataFrame:
    """Packs `docs` into sequences of at most 2048 tokens; a checksum stands for each piece's ids."""
    pieces = pack(docs, tokenizer_file("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def run_packing(spark: SparkSession, tables: str) -> DataFrame:
    """The documents table packed into sequences of at most 2048 tokens."""
    return pack_table(read_table(spark, tables, "documents"))
