"""Byte-level BPE encoding and decoding by backtracking over vocabulary matches."""

from __future__ import annotations

import base64
import functools
import math
from array import array

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktally.llm.tables import map_batches, read_table, tokenizer_file
from sparktally.llm.tokens import PieceMemory

#: The split pattern that belongs to the rank files, each match of which is encoded by itself.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file and their ids."""
    with open(path, "rb") as file:
        pairs = [line.split() for line in file if line.strip()]
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


@functools.cache
def tokens_by_id(path: str) -> dict[int, bytes]:
    return {rank: token for token, rank in read_ranks(path).items()}


def decode(ids: bytes, path: str) -> bytes:
    """The bytes that little-endian unsigned 32-bit ids of a rank file stand for."""
    return b"".join(map(tokens_by_id(path).__getitem__, np.frombuffer(ids, "<u4").tolist()))


class BytePairs:
    """Encodes with a rank file: a token is a byte string, its id the rank of its merge.

    Bytes are handled as Latin-1 characters, so an Aho-Corasick automaton finds every token in a
    word in one pass. A row of tokens is what merging by rank would give exactly if each two
    neighbours would also stay apart alone. So the encoder takes the longest match that is compatible
    with the token before, falls back to shorter ones, and steps back where none fits. A place that
    was stepped back from cannot be part of the answer and is not tried again, which keeps the work
    linear in the length of a word.
    """

    def __init__(self, path: str):
        self.ranks = {token.decode("latin-1"): rank for token, rank in read_ranks(path).items()}
        self.automaton = ahocorasick.Automaton()
        for token in self.ranks:
            self.automaton.add_word(token, token)
        self.automaton.make_automaton()
        space = r"\p{White_Space}"
        self.split = regex.compile(SPLIT.replace(r"[^\s", f"[^{space}").replace(r"\S", r"\P{White_Space}").replace(r"\s", space))
        self.compatible = functools.lru_cache(1 << 18)(self._compatible)
        self.edges = functools.cache(self._edges)

    def _halves(self, token: str) -> tuple[str, str]:
        """The two tokens whose merge makes this one."""
        parts = list(token)
        while len(parts) > 2:
            ranks = [self.ranks.get(a + b, math.inf) for a, b in zip(parts, parts[1:])]
            i = ranks.index(min(ranks))
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts[0], parts[1]

    def _edges(self, token: str, side: int) -> list[tuple[str, float]]:
        """What stands at one end of a token (0: left, 1: right) while it is merged together.

        Each stage comes with the rank of the merge that ends it.
        """
        stages, until = [], math.inf
        while True:
            stages.append((token, until))
            if len(token) == 1:
                return stages[::-1]
            until = self.ranks[token]
            token = self._halves(token)[side]

    def _compatible(self, left: str, right: str) -> bool:
        """Whether merging `left + right` by rank ends in these two tokens.

        It does unless at some time the parts that meet at the border merge before either of them
        merges inward. Of equal ranks the merge further left comes first.
        """
        a, b = self.edges(left, 1), self.edges(right, 0)
        i = j = 0
        while True:
            (x, x_until), (y, y_until) = a[i], b[j]
            across = self.ranks.get(x + y, math.inf)
            if across < x_until and across <= y_until and across < math.inf:
                return False
            if x_until == y_until == math.inf:
                return True
            if x_until <= y_until:
                i += 1
            else:
                j += 1

    def encode_word(self, word: str) -> list[int]:
        """Ids of one match of the split pattern, given as Latin-1 characters."""
        if word in self.ranks:
            return [self.ranks[word]]
        starting: list[list[str]] = [[] for _ in word]
        for end, token in self.automaton.iter(word):
            starting[end + 1 - len(token)].append(token)
        tokens, ends, dead = [], [0], set()
        while ends[-1] < len(word):
            at = starting[ends[-1]]
            while at:
                token = at.pop()  # the longest that is left
                if ends[-1] + len(token) not in dead and (not tokens or self.compatible(tokens[-1], token)):
                    tokens.append(token)
                    ends.append(ends[-1] + len(token))
                    break
            else:
                dead.add(ends.pop())
                tokens.pop()
        return [self.ranks[t] for t in tokens]

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        word, split = self.encode_word, self.split.findall
        return [
            array("I", [i for x in split(piece) for i in word(x.encode().decode("latin-1"))]).tobytes() for piece in pieces
        ]


@functools.cache
def byte_pairs(path: str) -> PieceMemory:
    """One encoder per Python worker and rank file, with the pieces it has encoded."""
    return PieceMemory(BytePairs(path).encode_pieces)


def encode_texts(docs: DataFrame, ranks: str) -> DataFrame:
    """`doc_id` and `ids` of every row: the text's token ids as little-endian unsigned 32-bit integers.

    `ranks` is a rank file. Special strings in a text are ordinary text; a null text has no ids.
    Other columns are not read.
    """

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = byte_pairs(ranks).encode(batch["text"].to_pylist())
        return pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), run, "doc_id long, ids binary")


def decode_texts(encoded: DataFrame, ranks: str) -> DataFrame:
    """`doc_id`, `ids` and the `bytes` they decode to; null ids decode to none."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        decoded = [decode(x or b"", ranks) for x in batch["ids"].to_pylist()]
        return pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())], ["doc_id", "ids", "bytes"])

    return map_batches(encoded.select("doc_id", "ids"), run, "doc_id long, ids binary, bytes binary")


def round_trip(docs: DataFrame, ranks: str) -> DataFrame:
    """`encode_texts` and `decode_texts` in one step, which takes one Python worker a task instead of two."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = byte_pairs(ranks).encode(batch["text"].to_pylist())
        decoded = [decode(x, ranks) for x in ids]
        return pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(ids, pa.binary()), pa.array(decoded, pa.binary())], ["doc_id", "ids", "bytes"])

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), run, "doc_id long, ids binary, bytes binary")


def run_encode_decode(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of the ids of each text of the documents table, and of what they decode to."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    decoded = round_trip(read_table(spark, tables, "documents"), ranks)
    return decoded.select(
        "doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("bytes", 256).alias("decoded_sha256"),
    )
