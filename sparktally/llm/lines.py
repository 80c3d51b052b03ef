"""Removal of lines that occurred before, in runs or long enough to count alone."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparktally.llm.tables import beside_text, map_batches, read_table, text_key
from sparktally.session import stored

#: Bytes from which a line is long enough to be a repeat by itself: about a short sentence.
LONE_BYTES = 30


def minima(hashes: np.ndarray, window: int) -> np.ndarray:
    """Position of the smallest hash in each window, the rightmost of equal ones."""
    if len(hashes) < window:
        return np.empty(0, int)
    views = np.lib.stride_tricks.sliding_window_view(hashes, window)
    return np.arange(len(views)) + window - 1 - views[:, ::-1].argmin(axis=1)


def _hash_lines(text: str, lone_bytes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Signed hashes of the lines that are not blank, a second hash of the long ones, and which those are."""
    lines = [(x, n) for x in text.encode().split(b"\n") if (n := len(x.strip()))]
    hashes = np.array([xxhash.xxh64_intdigest(x) for x, _ in lines], np.uint64).view(np.int64)
    second = np.array([xxhash.xxh3_64_intdigest(x) if n >= lone_bytes else 0 for x, n in lines], np.uint64).view(np.int64)
    return hashes, second, np.array([n >= lone_bytes for _, n in lines], bool)


def _fingerprints(docs: DataFrame, window: int, lone_bytes: int) -> DataFrame:
    """The fingerprint lines of each document.

    A row has the line's hash `mark`, the number `start` of the first window that selects it, and
    the hashes `lines` of all lines in the windows that do. A long line is a window of its own, with
    the inverted hash as its mark and a second hash as its `lines`, so that 128 bits tell it apart as
    they do a run of two lines. Windows of long lines only would add nothing and are left out.
    """

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        row, marks, starts, lines = [], [], [], []
        for i, text in enumerate(batch["text"].to_pylist()):
            hashes, second, long = _hash_lines(text or "", lone_bytes)
            short = np.append(0, np.cumsum(~long))
            chosen = np.where(short[window:] > short[:-window], minima(hashes, window), -1)
            firsts = np.flatnonzero(np.diff(chosen, prepend=-2))
            lasts = np.append(firsts[1:], len(chosen))
            firsts, lasts = firsts[chosen[firsts] >= 0], lasts[chosen[firsts] >= 0]
            alone = np.flatnonzero(long)
            row += [i] * (len(firsts) + len(alone))
            marks += hashes[chosen[firsts]].tolist() + (~hashes[alone]).tolist()
            starts += firsts.tolist() + alone.tolist()
            lines += [hashes[a : b + window - 1] for a, b in zip(firsts, lasts)] + [second[a : a + 1] for a in alone]
        keys = batch.select(["doc_id", "version"]).take(pa.array(row, pa.int64()))
        return pa.RecordBatch.from_arrays(
            [*keys.columns, pa.array(marks, pa.int64()), pa.array(starts, pa.int32()), pa.array(lines, pa.list_(pa.int64()))],
            ["doc_id", "version", "mark", "start", "lines"],
        )

    rows = docs.select(F.col("doc_id").cast("long"), text_key().alias("version"), "text")
    return map_batches(rows, run, "doc_id long, version long, mark long, start int, lines array<long>")


def repeated_runs(docs: DataFrame, window: int = 2, lone_bytes: int = LONE_BYTES) -> DataFrame:
    """`doc_id`, `version`, the `starts` of the windows of lines that occurred earlier, and such long lines `alone`.

    Winnowing: of every `window` lines in a row, the one with the smallest hash is a fingerprint, so
    two runs that share at least that many lines share a fingerprint at the same place. Positions
    whose fingerprint occurs once drop out. The others are extended to both sides, over all windows
    that chose them, and each window is matched with its first occurrence. A line of at least
    `lone_bytes` bytes, not counting white space around it, is matched by itself.
    """
    marks = stored(_fingerprints(docs, window, lone_bytes), "line-marks")
    shared = stored(marks.groupBy("mark").count().filter("count > 1").select("mark"), "shared-lines")
    step = F.explode(F.sequence(F.lit(0), F.greatest(F.size("lines") - window, F.lit(0)))).alias("step")
    alone = F.when(F.size("lines") < window, F.col("mark")).otherwise(F.lit(0)).alias("line")
    windows = marks.join(shared, "mark").select("doc_id", "version", "start", "lines", alone, step).select(
        "doc_id", "version", (F.col("start") + F.col("step")).alias("start"), "line",
        F.slice("lines", F.col("step") + 1, window).alias("lines"),
    )
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "version", "start")
    first = windows.groupBy("line", "lines").agg(F.min(place).alias("first"), F.max(place).alias("other")).filter("first <> other")
    later = windows.join(stored(first.select("line", "lines", "first"), "first-runs"), ["line", "lines"]).filter(place > F.col("first"))
    lone = F.size("lines") < window
    return later.groupBy("doc_id", "version").agg(
        F.collect_set(F.when(~lone, F.col("start"))).alias("starts"), F.collect_set(F.when(lone, F.col("start"))).alias("alone")
    )


def without_lines(text: str | None, starts: list[int] | None, alone: list[int] | None, window: int) -> tuple[str | None, int, int]:
    """The text without the lines `alone` and in windows that begin at `starts`, its lines and those removed.

    Only lines that are not blank count. Blank lines stay, unless nothing else does.
    """
    lines = (text or "").split("\n")
    full = [i for i, x in enumerate(lines) if x.encode().strip()]
    gone = {full[s + i] for s in starts or () for i in range(window)} | {full[s] for s in alone or ()}
    if not gone:
        return text, len(full), 0
    kept = [x for i, x in enumerate(lines) if i not in gone]
    return "" if len(gone) == len(full) else "\n".join(kept), len(full), len(gone)


def remove_repeated_lines(docs: DataFrame, window: int = 2, lone_bytes: int = LONE_BYTES) -> DataFrame:
    """The texts of `docs` without later copies of repeated lines.

    A run of at least `window` lines that also occurs earlier, in the same or another document, is
    deleted, and so is a single line of at least `lone_bytes` bytes (UTF-8, without white space around
    it). Shorter lines, such as a brace or a heading, go only as part of a run. Documents are ordered by doc_id (null last), then by a hash of their text. Lines are
    compared whole and unchanged; blank lines do not count. Rows that repeat doc_id and text are the
    same document and lose the same lines. Null texts stay null; a document may end up empty.

    Returns one row per row of `docs`: its other columns in a struct `row`, the new `text`,
    `n_lines` (not blank) and `n_removed`.
    """
    runs = repeated_runs(docs, window, lone_bytes).select(F.struct("doc_id", "version").alias("key"), "starts", "alone")
    rows = beside_text(docs).withColumn("key", F.struct(F.col("row.doc_id").cast("long").alias("doc_id"), text_key().alias("version")))
    joined = rows.join(runs, rows["key"].eqNullSafe(runs["key"]), "left").select("row", "text", "starts", "alone")

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        out = [without_lines(*x, window) for x in zip(*(batch[n].to_pylist() for n in ("text", "starts", "alone")))]
        text, total, removed = zip(*out)
        return pa.RecordBatch.from_arrays(
            [batch["row"], pa.array(text, pa.string()), pa.array(total, pa.int64()), pa.array(removed, pa.int64())],
            ["row", "text", "n_lines", "n_removed"],
        )

    schema = T.StructType([rows.schema["row"], rows.schema["text"]]).add("n_lines", "long").add("n_removed", "long")
    return map_batches(joined, run, schema)


def run_repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """What removing repeated lines leaves of each text of the documents table."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs).select(
        "row.doc_id", "n_lines", "n_removed", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    )
