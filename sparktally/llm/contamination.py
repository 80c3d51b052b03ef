"""Passages of benchmark items in a corpus, found through an index of the words of each shard."""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparktally.llm.tables import beside_text, map_batches, read_table, texts_as_bytes
from sparktally.llm.word_index import WordIndex
from sparktally.session import stored

#: A word: ASCII digits and letters in lower case, and all characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: The same rule for UTF-8 bytes: A-Z in lower case, and a space for all that belongs to no word.
BYTES = bytes(ord(c.lower()) if (c := chr(i)).isalnum() or i > 127 else 32 for i in range(128)) + bytes(range(128, 256))

#: Text of one index, in bytes. A longer document has an index of its own.
SHARD_BYTES = 1 << 24

#: Words of items that are searched for in one pass over the corpus, and of one row of them.
PASS_WORDS, ROW_WORDS = 1 << 20, 1 << 13


@dataclass
class Phrases:
    """The distinct windows of some items, as numbers of their words from 1, padded with 0 in front.

    Window i occurs in the items `items[starts[i] : starts[i + 1]]`.
    """

    numbers: dict[bytes, int]
    windows: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    starts: np.ndarray

    @staticmethod
    def of(rows: list[tuple[str, list[str]]], window: int) -> Phrases:
        numbers: dict[bytes, int] = {}
        found: dict[tuple[int, ...], set[str]] = {}
        for item, words in rows:
            row = [numbers.setdefault(w.encode(), len(numbers) + 1) for w in words]
            for i in range(max(1, len(row) - window + 1)):
                found.setdefault(tuple(row[i : i + window]), set()).add(item)
        windows = np.array([(0,) * (window - len(w)) + w for w in found], np.int64).reshape(-1, window)
        items = [sorted(x) for x in found.values()]
        return Phrases(numbers, windows, (windows > 0).sum(axis=1), np.array([i for x in items for i in x], object),
                       np.append(0, np.cumsum([len(x) for x in items], dtype=np.int64)))


def item_passes(items: DataFrame, window: int) -> Iterator[list[tuple[str, list[str]]]]:
    """(item_id, words) of all items, in parts of bounded size. Long items are cut so that no window is lost."""
    words = F.regexp_extract_all(F.translate("text", string.ascii_uppercase, string.ascii_lowercase), F.lit(WORD), F.lit(0))
    rows = items.select(F.col("item_id").cast("string").alias("item_id"), words.alias("words")).filter("item_id IS NOT NULL AND size(words) > 0")
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - window, F.lit(0)), F.lit(ROW_WORDS))
    rows = rows.select("item_id", "words", F.explode(starts).alias("at")).select(
        "item_id", "at", F.slice("words", F.col("at") + 1, ROW_WORDS + window - 1).alias("words"))
    total = rows.agg(F.sum(F.size("words"))).first()[0] or 0
    passes = -(-total // PASS_WORDS)
    for i in range(passes):
        part = rows.filter(F.pmod(F.xxhash64("item_id", "at"), F.lit(passes)) == i).select("item_id", "words").collect()
        if part:
            yield [(r["item_id"], r["words"]) for r in part]


def _shards(texts: list[bytes]) -> Iterator[tuple[int, int]]:
    """Successive ranges of texts of about SHARD_BYTES together."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > SHARD_BYTES:
            yield start, i
            start, size = i, 0
        size += len(text)
    if texts:
        yield start, len(texts)


def search(texts: list[bytes], phrases: Phrases) -> tuple[list[int], list[list[tuple[int, int]]], list[list[str]]]:
    """For each text its number of words, the word ranges that occurrences cover, merged, and their items.

    Only runs of words that items have, and at least as long as the shortest phrase, can hold an
    occurrence; so the index is built over those.
    """
    words = [np.fromiter(map(phrases.numbers.get, w, repeat(0)), np.int64, len(w)) for w in (t.translate(BYTES).split() for t in texts)]
    sizes = [len(w) for w in words]
    spans: list[list[tuple[int, int]]] = [[] for _ in texts]
    items: list[list[str]] = [[] for _ in texts]
    joined = np.concatenate([np.append(w, 0) for w in words])
    edges = np.flatnonzero(np.diff(np.concatenate(([0], joined > 0)).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    long = ends - starts >= phrases.lengths.min()
    if not long.any():
        return sizes, spans, items
    change = np.zeros(len(joined) + 1, np.int8)
    change[starts[long]] += 1
    change[ends[long] + 1] -= 1
    origin = np.flatnonzero(np.cumsum(change[:-1]))  # the runs, each with the 0 after it
    which, at = WordIndex(joined[origin], len(phrases.numbers) + 1).occurrences(phrases.windows)
    if not len(which):
        return sizes, spans, items

    at = origin[at]
    cover = np.zeros(len(joined) + 1, np.int64)
    np.add.at(cover, at, 1)
    np.add.at(cover, at + phrases.lengths[which], -1)
    edges = np.flatnonzero(np.diff(np.append(0, np.cumsum(cover) > 0).astype(np.int8)))
    offsets = np.append(0, np.cumsum([n + 1 for n in sizes]))
    owner = np.searchsorted(offsets, edges[::2], side="right") - 1
    for text, a, b in zip(owner.tolist(), (edges[::2] - offsets[owner]).tolist(), (edges[1::2] - offsets[owner]).tolist()):
        spans[text].append((a, b))
    owner = np.searchsorted(offsets, at, side="right") - 1
    for key in np.unique(owner * len(phrases.windows) + which).tolist():
        text, window = divmod(key, len(phrases.windows))
        items[text] += phrases.items[phrases.starts[window] : phrases.starts[window + 1]].tolist()
    return sizes, spans, [sorted(set(x)) for x in items]


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The ranges that the given ones cover together; ranges that touch become one."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = out[-1][0], max(b, out[-1][1])
        else:
            out.append((a, b))
    return out


SPANS = "array<struct<first:int,after:int>>"


def _search_pass(rows: DataFrame, phrases: Broadcast) -> DataFrame:
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = texts_as_bytes(batch["text"])
        found = [search(texts[a:b], phrases.value) for a, b in _shards(texts)]
        sizes, spans, items = (sum(column, []) for column in zip(*found))
        spans = [merged([(s["first"], s["after"]) for s in old] + new) if old else new for old, new in zip(batch["spans"].to_pylist(), spans)]
        items = [sorted({*old, *new}) if old else new for old, new in zip(batch["items"].to_pylist(), items)]
        flat = [s for x in spans for s in x]
        pairs = pa.StructArray.from_arrays([pa.array([s[i] for s in flat], pa.int32()) for i in (0, 1)], ["first", "after"])
        lists = pa.ListArray.from_arrays(np.append(0, np.cumsum([len(x) for x in spans])).astype(np.int32), pairs)
        return pa.RecordBatch.from_arrays(
            [batch["row"], batch["text"], pa.array(sizes, pa.int64()), lists, pa.array(items, pa.list_(pa.string()))],
            ["row", "text", "n_words", "spans", "items"])

    return map_batches(rows, run, rows.schema)


def find_passages(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Where each document repeats a passage of `items` (`item_id`, `text`).

    A passage is `window` words in a row of one item, or the whole of a shorter item. Words are as in
    WORD, after lower-casing A-Z; what stands between them does not count. Every task builds an
    FM-index over the words of a shard of documents and searches it for all passages. Items of more
    than about a million words together take several passes over the corpus, each stored.

    Returns one row per row of `docs`: its other columns in a struct `row`, the `text`, its number of
    words `n_words`, the `spans` of words (from 0, `after` excluded) that passages cover, and the ids
    of their `items` as sorted strings. Null texts have no words; items without an id or a word are
    not looked for.
    """
    rows = beside_text(docs).select(
        "row", "text", F.lit(0).cast("long").alias("n_words"), F.array().cast(SPANS).alias("spans"), F.array().cast("array<string>").alias("items"))
    first = True
    for part in item_passes(items, window):
        rows = _search_pass(rows if first else stored(rows, "passages"), docs.sparkSession.sparkContext.broadcast(Phrases.of(part, window)))
        first = False
    return rows.withColumn("n_words", F.size(_words()).cast("long")) if first else rows


def _words():
    lower = F.translate(F.coalesce("text", F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lower, F.lit(WORD), F.lit(0))


def without_passages(found: DataFrame) -> DataFrame:
    """The rows of `find_passages` with their passages cut out of the `text`, up to the next word that stays."""

    def cut(text: str, spans: list[dict[str, int]]) -> str:
        data = text.encode()
        inside = np.frombuffer(data.translate(BYTES), np.uint8) != 32
        begins = np.flatnonzero(inside & ~np.append(False, inside[:-1]))
        begins = np.append(begins, len(data))
        out, at = [], 0
        for span in spans:
            out.append(data[at : begins[span["first"]]])
            at = begins[span["after"]]
        return b"".join([*out, data[at:]]).decode()

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [cut(t, s) if s else t for t, s in zip(batch["text"].to_pylist(), batch["spans"].to_pylist())]
        return batch.set_column(1, "text", pa.array(texts, pa.string()))

    return map_batches(found, run, T.StructType(found.schema.fields))


def run_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each document repeats items of the benchmark table, and which."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    found = find_passages(docs, read_table(spark, tables, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["after"] - s["first"])
    return found.select("row.doc_id", "n_words", hit.alias("n_hit"), "items").select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
