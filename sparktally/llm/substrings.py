"""Removal of word passages that occur more than once."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparktally.llm.lines import minima
from sparktally.llm.tables import beside_text, map_batches, read_table, text_key
from sparktally.llm.word_index import sorted_suffixes
from sparktally.session import stored


class Words:
    """The words of a text, which end at ASCII white space, and hashes of runs of them."""

    def __init__(self, text: str | None):
        self.words = (text or "").encode().split()
        self.line = b" ".join(self.words)
        self.ends = np.cumsum([len(w) + 1 for w in self.words], dtype=np.int64) - 1
        self.starts = np.append(0, self.ends[:-1] + 1)

    def hashes(self, first: np.ndarray, size: int, seed: int) -> np.ndarray:
        """Hash of the `size` words from each of the positions `first`."""
        line, digest = self.line, xxhash.xxh3_64_digest
        runs = zip(self.starts[first].tolist(), self.ends[first + size - 1].tolist())
        return np.frombuffer(b"".join([digest(line[a:b], seed) for a, b in runs]), "<i8")

    def prefixes(self, window: int, prefix: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of `prefix` words, and for each window the run in it that stands for it."""
        if len(self.words) < window:
            return np.empty(0, np.int64), np.empty(0, int)
        hashes = self.hashes(np.arange(len(self.words) - prefix + 1), prefix, 0)
        return hashes, minima(hashes, window - prefix + 1)


def _shared_prefixes(rows: DataFrame, window: int, prefix: int) -> DataFrame:
    """`key` and the `marks` that occur in it and elsewhere, or twice in it."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = []
        for text in batch["text"].to_pylist():
            hashes, chosen = Words(text).prefixes(window, prefix)
            found.append(hashes[chosen[np.flatnonzero(np.diff(chosen, prepend=-1))]])
        keys = np.repeat(batch["key"].to_numpy(), [len(x) for x in found])
        return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(np.concatenate(found))], ["key", "mark"])

    marks = stored(map_batches(rows.select("key", "text"), run, "key long, mark long"), "prefixes")
    shared = stored(marks.groupBy("mark").count().filter("count > 1").select("mark"), "shared-prefixes")
    return stored(marks.join(shared, "mark").groupBy("key").agg(F.collect_set("mark").alias("marks")), "prefixes-by-text")


def _stretches(rows: DataFrame, shared: DataFrame, window: int, prefix: int) -> DataFrame:
    """The text around each shared prefix: the `windows` neighbouring windows that it stands for.

    `first` is the start of the first of them, `words` their text and `branch` the hash of that.
    """

    def run(batch: pa.RecordBatch) -> pa.RecordBatch | None:
        out = []
        for doc_id, key, text, marks in zip(*(batch[n].to_pylist() for n in ("doc_id", "key", "text", "marks"))):
            words = Words(text)
            hashes, chosen = words.prefixes(window, prefix)
            firsts = np.flatnonzero(np.diff(chosen, prepend=-1))
            lasts = np.append(firsts[1:], len(chosen))
            for a, b in np.stack([firsts, lasts], axis=1)[np.isin(hashes[chosen[firsts]], marks)].tolist():
                part = words.line[words.starts[a] : words.ends[b + window - 2]]
                out.append((doc_id, key, int(hashes[chosen[a]]), xxhash.xxh3_64_intdigest(part) - (1 << 63), a, b - a, part))
        if not out:
            return None
        types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*out), types)],
                                          ["doc_id", "key", "mark", "branch", "first", "windows", "words"])

    joined = rows.select("doc_id", "key", "text").join(shared, "key")
    return map_batches(joined, run, "doc_id long, key long, mark long, branch long, first int, windows int, words string")


def deep_suffixes(texts: pa.Array, windows: np.ndarray, times: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Text and place of each suffix below a node of the suffix tree that is `window` words deep or more.

    The suffixes are those from the first `windows` words of each text, and each text counts `times`
    times. Sorted suffixes are the leaves of the tree from left to right: neighbours that share their
    first `window` words hang from the same deep node.
    """
    words = pc.split_pattern(texts, " ")
    sizes = pc.list_value_length(words).to_numpy().astype(np.int64) + 1
    ends = np.cumsum(sizes)
    symbols = np.ones(ends[-1], np.int64)
    symbols[ends - 1] = 0
    symbols[symbols > 0] = words.flatten().dictionary_encode().indices.to_numpy() + 1
    row = np.repeat(np.arange(len(texts)), windows)
    place = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
    first = (ends - sizes)[row] + place
    number = np.full(len(symbols), -1)
    number[first] = np.arange(len(row))
    leaves = number[sorted_suffixes(symbols)]
    leaves = leaves[leaves >= 0]
    left, right = first[leaves[:-1]], first[leaves[1:]]
    same = np.ones(len(left), bool)
    for depth in range(window):
        same &= symbols[left + depth] == symbols[right + depth]
    node = np.append(0, np.cumsum(~same))
    deep = np.sort(leaves[np.bincount(node, times[row[leaves]])[node] > 1])
    return row[deep], place[deep]


def _subtrees(suffixes: DataFrame, window: int) -> DataFrame:
    """`mark`, `branch` and the places `at` of repeated windows, from one subtree for each `prefix`."""

    def grown(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        if rows.num_rows:
            rows = rows.combine_chunks()
            windows, times, at = (rows[n].to_numpy() for n in ("windows", "n", "at"))
            row, place = deep_suffixes(rows["words"].chunk(0), windows, times, window)
            ends = np.append(0, np.cumsum(np.bincount(row, minlength=rows.num_rows)))
            places = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(place + at[row], pa.int32()))
            found = pa.array((times == 1) & (np.diff(ends) > 0))
            yield pa.RecordBatch.from_arrays([rows["mark"].chunk(0), rows["branch"].chunk(0), places], ["mark", "branch", "at"]).filter(found)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in filter(len, batches):
            rows = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
            whole = int(np.searchsorted(rows["prefix"].to_numpy(), batch["prefix"][-1].as_py()))
            yield from grown(rows[:whole])
            rest = rows[whole:]
        if rest is not None:
            yield from grown(rest)

    return suffixes.repartition("prefix").sortWithinPartitions("prefix").mapInArrow(run, "mark long, branch long, at array<int>")


def _repeats(suffixes: DataFrame, window: int, length: int, subtree_bytes: int) -> DataFrame:
    """The subtrees of all prefixes; a prefix with more than `subtree_bytes` of text is lengthened first.

    At the length of a window no tree is needed: the suffixes behind such a prefix are all equal.
    """
    crowded = suffixes.groupBy("prefix").agg(F.sum(F.octet_length("words")).alias("bytes")).filter(F.col("bytes") > subtree_bytes)
    crowded = stored(crowded.select("prefix"), "crowded-prefixes")
    if crowded.isEmpty():
        return _subtrees(suffixes, window)
    small = _subtrees(suffixes.join(crowded, "prefix", "left_anti"), window)
    length = min(2 * length, window)
    words = F.split("words", " ")
    each = F.transform(F.sequence(F.lit(1), "windows"), lambda i: F.array_join(F.slice(words, i, window), " "))
    longer = suffixes.join(crowded, "prefix", "left_semi").select("mark", "branch", "n", "at", F.posexplode(each).alias("place", "words"))
    longer = stored(longer.select(
        F.xxhash64(F.substring_index("words", " ", length)).alias("prefix"), "mark", "branch", "n", F.lit(1).alias("windows"),
        (F.col("at") + F.col("place")).alias("at"), "words"), "longer-prefixes", "zstd")
    if length < window:
        return small.union(_repeats(longer, window, length, subtree_bytes))
    nodes = stored(longer.groupBy("words").agg(F.sum("n").alias("all")).filter("all > 1").select("words"), "nodes")
    return small.union(longer.filter("n = 1").join(nodes, "words", "left_semi").select("mark", "branch", F.array("at").alias("at")))


def repeated_windows(rows: DataFrame, window: int, prefix: int, subtree_bytes: int) -> DataFrame:
    """`doc_id`, `key` and the `starts` of windows whose words also start elsewhere, in several rows.

    The suffix tree of the corpus in parts, one for each prefix. Every window is filed under one of
    the runs of `prefix` words in it, the one with the smallest hash, so equal windows are filed alike
    and a dozen neighbours share an entry. Prefixes that occur once are leaves and drop out. Entries
    with equal text form a branch; a branch with several entries repeats as a whole. Only prefixes with
    several branches need a subtree, which holds each branch once: its nodes at the depth of a window
    or deeper are the repeats. Prefixes with more than `subtree_bytes` of text are split by longer ones.
    """
    stretches = stored(_stretches(rows, _shared_prefixes(rows, window, prefix), window, prefix), "stretches", "zstd")
    branches = stored(stretches.groupBy("mark", "branch").agg(F.count("*").alias("n"), F.max("windows").alias("windows")), "branches")
    forked = stored(branches.groupBy("mark").count().filter("count > 1").select("mark"), "forked-prefixes")
    suffixes = stretches.join(forked, "mark").groupBy("mark", "branch").agg(
        F.count("*").alias("n"), F.max("windows").alias("windows"), F.any_value("words").alias("words"))
    suffixes = stored(suffixes.select(F.col("mark").alias("prefix"), "*", F.lit(0).alias("at")), "suffixes", "zstd")
    whole = branches.filter("n > 1").select("mark", "branch", F.sequence(F.lit(0), F.col("windows") - 1).alias("at"))
    repeats = stored(whole.union(_repeats(suffixes, window, prefix, subtree_bytes)), "repeats")
    found = stretches.select("doc_id", "key", "mark", "branch", "first").join(repeats, ["mark", "branch"])
    return found.select("doc_id", "key", F.transform("at", lambda i: i + F.col("first")).alias("starts"))


def without_windows(text: str | None, starts: np.ndarray, window: int) -> tuple[list[bytes], int]:
    """The words that no window from `starts` covers, and the number of all words."""
    words = (text or "").encode().split()
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + window, -1)
    kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
    return [words[i] for i in kept.tolist()], len(words)


def remove_repeated_passages(docs: DataFrame, window: int = 35, prefix: int = 12, subtree_bytes: int = 1 << 24) -> DataFrame:
    """The texts of `docs` without passages of `window` or more words that occur more than once.

    Each word covered by a window of words that also starts anywhere else, in the same text
    included, is removed, at all places. Words end at ASCII white space and are compared unchanged.
    Windows are judged on the input, so all copies of a repeated row or text lose the same words.
    `subtree_bytes` bounds the text that one suffix tree is grown from.

    Returns one row per row of `docs`: its other columns in a struct `row`, `text`, `n_words` and
    `n_removed`. A text that loses nothing stays as it is (null stays null); otherwise the kept words
    are joined by one space. `kept_sha256` is the digest of the kept words joined so.
    """
    rows = beside_text(docs).withColumns({"doc_id": F.col("row.doc_id").cast("long"), "key": text_key()})
    found = repeated_windows(rows, window, prefix, subtree_bytes).groupBy("doc_id", "key").agg(F.flatten(F.collect_list("starts")).alias("starts"))
    found = stored(found, "repeated-windows")
    same = (rows["key"] == found["key"]) & rows["doc_id"].eqNullSafe(found["doc_id"])
    joined = rows.join(found, same, "left").select("row", "text", "starts")

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts, counts = [], []
        for text, starts in zip(batch["text"].to_pylist(), batch["starts"]):
            starts = np.unique(starts.values.to_numpy()) if starts.is_valid else np.empty(0, np.int64)
            kept, total = without_windows(text, starts, window)
            line = b" ".join(kept)
            texts.append(text if len(kept) == total else line.decode())
            counts.append((total, total - len(kept), hashlib.sha256(line).hexdigest()))
        total, removed, digest = zip(*counts)
        return pa.RecordBatch.from_arrays(
            [batch["row"], pa.array(texts, pa.string()), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(digest)],
            ["row", "text", "n_words", "n_removed", "kept_sha256"],
        )

    schema = T.StructType([rows.schema["row"], rows.schema["text"]]).add("n_words", "long").add("n_removed", "long")
    return map_batches(joined, run, schema.add("kept_sha256", "string"))


def run_repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What removing passages of 35 words and more that repeat leaves of the documents table."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs).select("row.doc_id", "n_words", "n_removed", "kept_sha256")
