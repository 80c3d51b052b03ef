"""Approximate nearest neighbours of vectors by Euclidean distance."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparktally.llm.tables import map_batches, read_table
from sparktally.session import stored


def chi_square_quantile(p: float, freedom: int) -> float:
    """The value that a chi-square variable of an even number of degrees stays below with chance `p`."""
    low, high = 0.0, 1000.0
    for _ in range(60):
        x = (low + high) / 2
        below = 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(freedom // 2))
        low, high = (x, high) if below < p else (low, x)
    return high


@dataclass
class ProjectionTree:
    """A kd-tree over Gaussian projections of the vectors.

    The normal distribution is 2-stable: the squared projected distance of two points, divided by
    their squared distance, follows a chi-square law with as many degrees as there are directions.
    `axes` and `cuts` are the inner nodes in heap order; the leaves are the cells 0, 1, ...
    """

    directions: np.ndarray
    axes: np.ndarray
    cuts: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @staticmethod
    def fit(sample: np.ndarray, directions: np.ndarray, levels: int) -> ProjectionTree:
        """Splits `levels` times at the sample's median of the axis on which it spreads most."""
        inner, m = (1 << levels) - 1, directions.shape[1]
        axes, cuts = np.zeros(inner, int), np.zeros(inner)
        low, high = np.full((2 * inner + 1, m), -np.inf), np.full((2 * inner + 1, m), np.inf)
        groups = {0: sample @ directions}
        for node in range(inner):
            points = groups.pop(node)
            if len(points):
                axes[node] = np.argmax(points.std(axis=0))
                cuts[node] = np.median(points[:, axes[node]])
            axis, cut = axes[node], cuts[node]
            right = points[:, axis] > cut
            groups |= {2 * node + 1: points[~right], 2 * node + 2: points[right]}
            for child in (2 * node + 1, 2 * node + 2):
                low[child], high[child] = low[node], high[node]
            high[2 * node + 1, axis] = low[2 * node + 2, axis] = cut
        return ProjectionTree(directions, axes, cuts, low[inner:], high[inner:])

    def cells(self, projected: np.ndarray) -> np.ndarray:
        """The cell of each projected point."""
        node, inner = np.zeros(len(projected), int), len(self.axes)
        while inner and node[0] < inner:
            node = 2 * node + 1 + (projected[np.arange(len(node)), self.axes[node]] > self.cuts[node])
        return node - inner

    def gaps(self, point: np.ndarray) -> np.ndarray:
        """Squared projected distance from a point to each cell."""
        return (np.maximum(0, np.maximum(self.low - point, point - self.high)) ** 2).sum(axis=1)


def search_cell(vectors: np.ndarray, ids: np.ndarray, projected: np.ndarray, query: np.ndarray, at: np.ndarray,
                k: int, stop: float, best: float = math.inf) -> tuple[np.ndarray, np.ndarray]:
    """Distances and ids of the `k` nearest found in one cell, ties to the smaller id.

    Points are verified in order of projected distance. The search ends once the next one lies
    farther out than `stop` times the k-th best squared distance: by the chi-square law, a nearer
    neighbour would have been met by then with the chance for which `stop` was computed. `best` is a
    k-th distance known from elsewhere.
    """
    gaps = ((projected - at) ** 2).sum(axis=1)
    order = np.argsort(gaps, kind="stable")
    found, who, done, step = np.empty(0), np.empty(0, ids.dtype), 0, max(4 * k, 64)
    slack = 1 + 1e-9
    while done < len(order) and gaps[order[done]] <= stop * best * best * slack + 1e-12:
        part = order[done : done + step]
        found = np.concatenate((found, np.sqrt(((vectors[part] - query) ** 2).sum(axis=1))))
        who = np.concatenate((who, ids[part]))
        top = np.lexsort((who, found))[:k]
        found, who, done, step = found[top], who[top], done + step, step * 2
        if len(found) == k:
            best = min(best, found[-1])
    return found, who


def _clean(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """`id` and `vector` (doubles, without negative zeros) of the rows that can take part."""
    value = F.transform(F.col(vector_column), lambda x: x.cast("double") + F.lit(0.0))
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), value.alias("vector"))
    return rows.filter(F.col("id").isNotNull() & usable & F.exists("vector", lambda x: x != 0)).distinct()


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, id_column: str = "vec_id", vector_column: str = "embedding",
            chance: float = 0.97, directions: int = 8, cell_rows: int = 4096, max_cells: int = 4096,
            sample_rows: int = 1 << 15, probes_at_once: int = 1 << 14, rows_at_once: int = 1 << 14, seed: int = 7) -> DataFrame:
    """The `k` nearest other vectors of every query row.

    `is_query` is a condition on the column `id`. Every vector is indexed in a kd-tree over a few
    stable projections, whose split points are fitted on a sample of at most `sample_rows` rows.
    A query first searches its own cell. The k-th distance found there bounds, by the chi-square
    law, how far a nearer neighbour's projection can lie; each cell within that bound is searched
    too. A true neighbour is missed with a chance of at most about 1 - `chance`. No task holds more than
    about `rows_at_once` rows of a cell and `probes_at_once` queries, however large the table.

    Returns `query_id`, `rank` (from 1), `id` and `score`, the distance in double precision. Ties go
    to the smaller id. Vectors that are null, zero or hold null or non-finite components take no
    part, nor do those of another length than most. Exact copies of a row count once. Of equal
    vectors only the k + 1 smallest ids can appear in an answer, so only those are searched.
    """
    clean = stored(_clean(vectors, id_column, vector_column), "vectors")
    length = clean.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    schema = "query_id long, rank int, id long, score double"
    if length is None:
        return clean.sparkSession.createDataFrame([], schema)
    clean = clean.filter(F.size("vector") == length["n"])
    same = Window.partitionBy("vector").orderBy("id")
    rows = clean.withColumn("copy", F.row_number().over(same)).filter(F.col("copy") <= k + 1).drop("copy")

    total = clean.count()
    # Only about twice the sample has to be sorted: hashes are spread evenly.
    low = clean.filter(F.xxhash64("id") <= F.lit(2.0**64 * (2 * sample_rows + 200) / max(1, total) - 2.0**63))
    sample = low.orderBy(F.xxhash64("id"), "id").limit(sample_rows).select("vector").toPandas()["vector"]
    draws = np.random.default_rng(seed).standard_normal((length["n"], directions))
    levels = max(0, math.ceil(math.log2(min(max_cells, max(1, total / cell_rows)))))
    tree = ProjectionTree.fit(np.stack(sample.to_list()), draws, levels)
    stop = chi_square_quantile(chance, directions)

    def place(batch: pa.RecordBatch) -> pa.RecordBatch:
        cells = tree.cells(_matrix(batch["vector"]) @ tree.directions)
        return pa.RecordBatch.from_arrays([pa.array(cells, pa.int32()), *batch.columns], ["cell", *batch.schema.names])

    indexed = stored(map_batches(rows, place, "cell int, id long, vector array<double>"), "cells")
    slices = stored(indexed.groupBy("cell").agg(F.ceil(F.count("*") / rows_at_once).cast("int").alias("slices")), "cell-slices")
    queries = clean.filter(is_query)
    probes = queries.groupBy("vector").agg(F.min("id").alias("id"))
    own = map_batches(probes.select("id", "vector"), place, "cell int, id long, vector array<double>")
    own = stored(own.withColumn("best", F.lit(math.inf)), "probes")
    first = stored(_search(indexed, slices, own, probes_at_once, k + 1, tree, stop), "found")

    scores = F.sort_array(F.collect_list("score"))
    kth = first.groupBy("probe").agg(F.coalesce(F.get(scores, F.lit(k)), F.lit(math.inf)).alias("best"))

    def spread(batch: pa.RecordBatch) -> pa.RecordBatch | None:
        points = _matrix(batch["vector"]) @ tree.directions
        bounds = stop * batch["best"].to_numpy(zero_copy_only=False) ** 2
        near = [np.flatnonzero(tree.gaps(p) <= b * (1 + 1e-9) + 1e-12) for p, b in zip(points, bounds)]
        which = np.repeat(np.arange(len(near)), [len(x) for x in near])
        cells = np.concatenate(near).astype(np.int32)
        other = cells != batch["cell"].to_numpy()[which]
        taken = batch.take(pa.array(which[other]))
        return pa.RecordBatch.from_arrays([pa.array(cells[other]), *taken.columns[1:]], taken.schema.names)

    again = own.drop("best").join(kth, F.col("id") == F.col("probe")).select("cell", "id", "vector", "best")
    again = stored(map_batches(again, spread, "cell int, id long, vector array<double>, best double"), "further-probes")
    found = first.union(_search(indexed, slices, again, probes_at_once, k + 1, tree, stop))
    best = Window.partitionBy("probe").orderBy("score", "id")
    found = found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k + 1)

    askers = queries.join(probes.withColumnRenamed("id", "probe"), "vector").select(F.col("id").alias("query_id"), "probe")
    order = Window.partitionBy("query_id").orderBy("score", "id")
    answers = found.drop("rank").join(askers, "probe").filter(F.col("id") != F.col("query_id"))
    return answers.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "id", "score"
    )


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _search(indexed: DataFrame, slices: DataFrame, probes: DataFrame, at_once: int, k: int, tree: ProjectionTree,
            stop: float) -> DataFrame:
    """`probe`, `id`, `score` of the nearest in each slice of the cells that a probe is sent to.

    A crowded cell is dealt into as many slices as `slices` says, and every probe meets each of them.
    Where a cell has more than `at_once` probes, they are dealt into blocks, each of which meets the
    whole cell. Cells without probes are not sent anywhere.
    """

    def run(cell: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = {"probe": [], "id": [], "score": []}
        if len(cell) and len(asked):
            vectors, ids = np.stack(cell["vector"].to_list()), cell["id"].to_numpy()
            projected = vectors @ tree.directions
            for probe, vector, best in zip(asked["id"], asked["vector"], asked["best"]):
                scores, who = search_cell(vectors, ids, projected, vector, vector @ tree.directions, k, stop, best)
                found["probe"].append(np.full(len(who), probe))
                found["id"].append(who)
                found["score"].append(scores)
        types = {"probe": np.int64, "id": np.int64, "score": np.float64}
        return pd.DataFrame({n: np.concatenate([np.empty(0, types[n]), *v]).astype(types[n]) for n, v in found.items()})

    def dealt(into: str) -> Column:
        return F.pmod(F.xxhash64("id"), F.col(into)).cast("int")

    def each(of: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(of) - 1))

    blocks = probes.groupBy("cell").agg(F.ceil(F.count("*") / at_once).cast("int").alias("blocks"))
    parts = stored(blocks.join(slices, "cell"), "probe-blocks")
    left = indexed.join(parts, "cell").withColumn("slice", dealt("slices")).withColumn("block", each("blocks"))
    right = probes.join(parts, "cell").withColumn("block", dealt("blocks")).withColumn("slice", each("slices"))
    key = ["cell", "slice", "block"]
    left, right = (x.drop("slices", "blocks").groupBy(*key) for x in (left, right))
    return left.cogroup(right).applyInPandas(run, "probe long, id long, score double")


def run_nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The 10 nearest embeddings of every vector whose vec_id is divisible by 100."""
    found = nearest(read_table(spark, tables, "embeddings"), F.col("id") % 100 == 0, k=10)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
