"""Compression of vectors to short codes, one codebook for each part of a vector."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparktally.llm.tables import map_batches, read_table
from sparktally.session import stored

#: Components become integers in steps of 1 / SCALE.
SCALE = 4096

#: Larger components would make squared distances too large for 64 bits.
LARGEST = 4096


def nearest_entries(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each point and its squared distance, ties to the lower index; all integers.

    Equal-average search: by the Cauchy-Schwarz inequality, the squared gap between the component sums
    of two points, divided by their dimension, never exceeds their squared distance. So entries are
    sorted by sum, and each point looks at them outward from its own sum until that bound exceeds the
    best distance so far.
    """
    order = np.argsort(entries.sum(axis=1), kind="stable")
    limit = np.iinfo(np.int64).max
    sums = np.pad(entries[order].sum(axis=1), 1)
    own, size = points.sum(axis=1), max(1, points.shape[1])
    best, chosen = np.full(len(points), limit), np.full(len(points), len(entries))
    at = np.arange(len(points))
    above = np.searchsorted(sums[1:-1], own) + 1
    below = above - 1
    while True:
        ends = (below[at] == 0) & (above[at] == len(sums) - 1)
        at = at[~ends]
        low, high = below[at], above[at]
        down = (high == len(sums) - 1) | ((low > 0) & (own[at] - sums[low] <= sums[high] - own[at]))
        place = np.where(down, low, high)
        near = (own[at] - sums[place]) ** 2 <= np.minimum(best[at], limit // size) * size
        at, place, down = at[near], place[near], down[near]
        if not len(at):
            return chosen, best
        entry = order[place - 1]
        distance = ((points[at] - entries[entry]) ** 2).sum(axis=1)
        better = (distance < best[at]) | ((distance == best[at]) & (entry < chosen[at]))
        best[at[better]], chosen[at[better]] = distance[better], entry[better]
        below[at[down]] -= 1
        above[at[~down]] += 1


@dataclass
class Codebooks:
    """`entries[i]` is the codebook of part i, whose components are those from `cuts[i]` to `cuts[i + 1]`."""

    cuts: list[int]
    entries: list[np.ndarray]

    def parts(self, vectors: np.ndarray) -> list[np.ndarray]:
        return [vectors[:, a:b] for a, b in zip(self.cuts, self.cuts[1:])]

    def assign(self, vectors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each part, the nearest entry of every vector and its squared distance."""
        return [nearest_entries(points, entries) for points, entries in zip(self.parts(vectors), self.entries)]

    def digest(self) -> str:
        """SHA-256 of all components as decimal numbers, by part, entry and position, joined by commas."""
        numbers = (str(x) for entries in self.entries for x in entries.ravel().tolist())
        return hashlib.sha256(",".join(numbers).encode()).hexdigest()


def whole_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """`row`, `id` and the `vector` in whole steps of 1 / SCALE, rounded down, of the rows that take part.

    Left out are vectors that are null, hold a null, non-finite or very large component (from LARGEST
    on) or differ in length from most.
    """
    value = F.col(vector_column)
    usable = F.forall(value, lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)))
    whole = F.transform(value, lambda x: F.floor(x.cast("double") * SCALE).cast("int"))
    other = F.struct(*[F.col(f"`{c}`") for c in vectors.columns if c != vector_column])
    rows = vectors.filter(value.isNotNull() & usable).select(
        other.alias("row"), F.col(id_column).cast("long").alias("id"), whole.alias("vector"))
    rows = stored(rows, "whole-vectors")
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows if length is None else rows.filter(F.size("vector") == length["n"])


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.int64)


def learn(whole: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> Codebooks | None:
    """Codebooks fitted to `whole_vectors` by k-means; None without vectors.

    Each of the `parts` codebooks starts as that part of the vectors with the smallest ids. In every
    round each task adds up the parts nearest to each entry, and only these sums, as many as the
    codebooks have components, leave it. Entries become the mean, rounded down; unused ones stay.
    """
    first = whole.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).select("vector").collect()
    if not first:
        return None
    start = np.array([r["vector"] for r in first], np.int64)
    cuts = [i * start.shape[1] // parts for i in range(parts + 1)]
    books = Codebooks(cuts, [start[:, a:b] for a, b in zip(cuts, cuts[1:])])

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, counts = [np.zeros_like(e) for e in books.entries], [np.zeros(len(e), np.int64) for e in books.entries]
        for batch in batches:
            vectors = _matrix(batch["vector"])
            for total, count, points, (chosen, _) in zip(totals, counts, books.parts(vectors), books.assign(vectors)):
                np.add.at(total, chosen, points)
                count += np.bincount(chosen, minlength=len(count))
        rows = [(i, j, int(n), total[j].tolist()) for i, (total, count) in enumerate(zip(totals, counts)) for j, n in enumerate(count) if n]
        columns = zip(*rows) if rows else [[]] * 4
        types = (pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["part", "entry", "n", "total"])

    for _ in range(rounds):
        found = whole.select("vector").mapInArrow(sums, "part int, entry int, n long, total array<long>")
        added = found.select("part", "entry", "n", F.posexplode_outer("total").alias("at", "x")).groupBy("part", "entry", "at").agg(
            F.sum("n").alias("n"), F.sum(F.col("x").cast("decimal(38,0)")).alias("x"))
        moved = [e.copy() for e in books.entries]
        for r in added.filter("at IS NOT NULL").collect():
            moved[r["part"]][r["entry"], r["at"]] = int(r["x"]) // r["n"]
        books = Codebooks(cuts, moved)
    return books


def encode(whole: DataFrame, books: Codebooks | None) -> DataFrame:
    """`row`, `code` and `error` of every vector: one byte a part, the index of its nearest entry, and all squared distances."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        chosen, distances = zip(*books.assign(_matrix(batch["vector"])))
        codes = [x.tobytes() for x in np.stack(chosen, axis=1).astype(np.uint8)]
        return pa.RecordBatch.from_arrays([batch["row"], pa.array(codes, pa.binary()), pa.array(sum(distances))], ["row", "code", "error"])

    return map_batches(whole.select("row", "vector"), run, T.StructType([whole.schema["row"]]).add("code", "binary").add("error", "long"))


def decode(code: bytes, books: Codebooks) -> np.ndarray:
    """The vector that a code stands for."""
    return np.concatenate([entries[i] for i, entries in zip(code, books.entries)]) / SCALE


def run_vector_codes(spark: SparkSession, tables: str) -> DataFrame:
    """Codes of the embeddings, with their errors by vector and by label.

    The errors are added up by label in a table of their own, so that a label of many vectors does
    not bring them all into one task.
    """
    whole = whole_vectors(read_table(spark, tables, "embeddings"))
    books = learn(whole)
    rows = stored(encode(whole, books).select("row.vec_id", "row.label", "code", "error"), "codes")
    labels = stored(rows.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label-errors")
    return rows.join(labels, rows["label"].eqNullSafe(labels["of"])).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(books.digest() if books else None).cast("string").alias("codebooks_sha256"),
    )
