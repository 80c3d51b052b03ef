"""Near-duplicate documents by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktally.llm.tables import map_batches, read_table, texts_as_bytes
from sparktally.plans.graph import connected_components
from sparktally.session import stored

BITS = 64
#: Bits by which one step of the distributed traversal descends, so 16 children a node.
STEP = 4
#: Hashes whose bits are counted at once, which bounds the memory a long text takes.
HASHES_AT_ONCE = 1 << 15


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of a text: each bit is the majority of that bit over the hashes of its word shingles.

    Letters A-Z are lower-cased, words end at ASCII white space, repeated shingles count each time.
    A text with fewer words than a shingle is one shingle; one without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    size = min(shingle_words, len(words))
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(words) - size + 1].tolist()
    ends = ends[size - 1 :].tolist()
    digest, ones = xxhash.xxh64_digest, np.zeros(BITS, np.int64)
    for i in range(0, len(starts), HASHES_AT_ONCE):
        part = zip(starts[i : i + HASHES_AT_ONCE], ends[i : i + HASHES_AT_ONCE])
        hashes = np.frombuffer(b"".join([digest(line[a:b], 42) for a, b in part]), np.uint8)
        ones += np.unpackbits(hashes.reshape(-1, 8), axis=1).sum(axis=0, dtype=np.uint32)
    majority = np.packbits(ones * 2 > len(starts))
    return int.from_bytes(majority.tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """`doc_id` and `print`, the fingerprint as a signed 64-bit number, of every row."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        prints = [fingerprint(t, shingle_words) for t in texts_as_bytes(batch["text"])]
        return pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(prints, pa.int64())], ["doc_id", "print"])

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), run, "doc_id long, print long")


def _descend(pairs: DataFrame, depth: int, max_bits: int) -> DataFrame:
    """Each pair of trie nodes at `depth` replaced by the pairs of their children STEP bits below.

    A row is a fingerprint with the node pair (`a`, `b`) it takes part in; nodes are named by their
    prefix. Pairs whose prefixes already differ in more than `max_bits` bits are pruned.
    """
    own = F.shiftrightunsigned("print", BITS - depth - STEP)
    parent = F.shiftrightunsigned("print", BITS - depth) if depth else F.lit(0).cast("long")
    other = F.col("a").bitwiseXOR(F.col("b")).bitwiseXOR(parent)
    child = F.explode(F.array(*[F.lit(i).cast("long") for i in range(1 << STEP)]))
    return (
        pairs.select("print", own.alias("own"), F.shiftleft(other, STEP).alias("other"), child.alias("child"))
        .withColumn("other", F.col("other").bitwiseOR(F.col("child")))
        .filter(F.bit_count(F.col("own").bitwiseXOR(F.col("other"))) <= max_bits)
        .select("print", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"))
    )


def _merge(labels: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Joins the sets of `i` and `j`; labels[x] is the smallest member of x's set."""
    while (apart := labels[i] != labels[j]).any():
        a, b = labels[i[apart]], labels[j[apart]]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while (up := labels[labels]).tobytes() != labels.tobytes():
            labels = up
    return labels


def near_sets(prints: np.ndarray, depth: int, a: int, b: int, max_bits: int, leaf: int = 64, at_once: int = 1 << 14) -> np.ndarray:
    """Labels the sorted unsigned `prints` by sets linked within one pair of trie nodes.

    The two subtrees are walked together, a bit at a time. A pair of nodes carries the number of
    bits in which their prefixes differ and is dropped once that exceeds `max_bits`; pairs with at
    most `leaf` combinations are compared directly. `at_once` node pairs are in hand at a time.
    """
    labels = np.arange(len(prints))
    at = np.array([0, len(prints)] * 2)
    if depth:
        prefixes, ends = prints >> np.uint64(BITS - depth), np.array([a, b], np.uint64)
        at = np.stack([np.searchsorted(prefixes, ends), np.searchsorted(prefixes, ends, "right")], axis=1).ravel()
    todo = [(depth, np.concatenate((at, [bin(a ^ b).count("1")])).reshape(5, 1))]
    while todo:
        depth, nodes = todo.pop()
        if nodes.shape[1] > at_once:
            todo += [(depth, nodes[:, at_once:]), (depth, nodes[:, :at_once])]
            continue
        a_lo, a_hi, b_lo, b_hi, bits = nodes
        size = (a_hi - a_lo) * (b_hi - b_lo)
        small = (size <= leaf) | (depth == BITS)
        if small.any():
            lo, wide, other, n = a_lo[small], (b_hi - b_lo)[small], b_lo[small], size[small]
            k = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            wide = np.repeat(wide, n)
            i, j = np.repeat(lo, n) + k // wide, np.repeat(other, n) + k % wide
            near = (i != j) & (np.bitwise_count(prints[i] ^ prints[j]) <= max_bits)
            labels = _merge(labels, i[near], j[near])
        if small.all():
            continue
        a_lo, a_hi, b_lo, b_hi, bits = nodes[:, ~small]
        bit = np.uint64(1 << (BITS - depth - 1))
        below = ~np.uint64((1 << (BITS - depth)) - 1) if depth else np.uint64(0)
        a_mid = np.searchsorted(prints, (prints[a_lo] & below) | bit)
        b_mid = np.searchsorted(prints, (prints[b_lo] & below) | bit)
        twice = a_lo == b_lo
        children = np.concatenate([
            np.stack([a_lo, a_mid, b_lo, b_mid, bits]), np.stack([a_mid, a_hi, b_mid, b_hi, bits]),
            np.stack([a_lo, a_mid, b_mid, b_hi, bits + 1]), np.stack([a_mid, a_hi, b_lo, b_mid, bits + 1])[:, ~twice],
        ], axis=1)
        keep = (children[0] < children[1]) & (children[2] < children[3]) & (children[4] <= max_bits)
        todo.append((depth + 1, children[:, keep]))
    return labels


def near_links(prints: DataFrame, max_bits: int = 2, node_rows: int = 1 << 15) -> DataFrame:
    """Links `a`, `b` that connect all distinct fingerprints of at most `max_bits` differing bits.

    A self-join of the binary trie of fingerprints: pairs of nodes descend together from the root.
    The upper levels are DataFrame steps; a pair of nodes holding at most `node_rows` fingerprints
    is walked to its leaves in one task, fuller ones descend further, so no task grows with the
    table or with a dense group. Each task links a near group as a tree, not as all of its pairs.
    """
    prints = prints.select("print").distinct()
    zero = F.lit(0).cast("long")
    depth, pairs = 0, prints.select("print", zero.alias("a"), zero.alias("b"))
    for _ in range(max(1, math.ceil(math.log(max(prints.count(), 1) / node_rows, 1 << STEP)))):
        pairs, depth = _descend(pairs, depth, max_bits), depth + STEP
    links = None
    while True:
        pairs = stored(pairs, "node-pairs")
        full = pairs.groupBy("a", "b").count().filter(F.col("count") > node_rows).select("a", "b")
        full = stored(full, "full-nodes") if depth < BITS else full.limit(0)
        here = _walk(pairs.join(full, ["a", "b"], "left_anti"), depth, max_bits)
        links = here if links is None else links.union(here)
        if full.isEmpty():
            return links
        pairs, depth = _descend(pairs.join(full, ["a", "b"], "left_semi"), depth, max_bits), depth + STEP


def _walk(pairs: DataFrame, depth: int, max_bits: int) -> DataFrame:
    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        values = np.sort(rows["print"].to_numpy().view(np.uint64))
        mask = (1 << BITS) - 1
        labels = near_sets(values, depth, int(key[0]) & mask, int(key[1]) & mask, max_bits)
        linked = labels != np.arange(len(labels))
        signed = values.view(np.int64)
        return pd.DataFrame({"a": signed[linked], "b": signed[labels[linked]]})

    return pairs.groupBy("a", "b").applyInPandas(run, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """The group of near-duplicates of every document, by SimHash.

    Returns `doc_id`, `fingerprint` (16 lowercase hex digits) and `component_id`, the smallest doc_id
    that can be reached over fingerprints of at most `max_bits` differing bits. Null and empty texts
    have fingerprint 0 and link like others. A repeated row gives a repeated result; a null doc_id
    takes part but never names a group that has another id. Other columns of `docs` are not read.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    first = prints.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(near_links(prints, max_bits))
    grouped = first.join(roots, first["print"] == roots["node"], "left").select(
        "print", "first_id", F.coalesce("root", "print").alias("root")
    )
    least = stored(grouped.groupBy("root").agg(F.min("first_id").alias("component_id")), "component-ids")
    groups = grouped.join(least, "root").select("print", "component_id")
    return prints.join(groups, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def run_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of the documents table: 3-word shingles, at most 2 differing bits."""
    return near_duplicates(read_table(spark, tables, "documents"), shingle_words=3, max_bits=2)
