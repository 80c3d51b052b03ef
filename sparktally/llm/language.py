"""Language identification by the nearest of several centroids per language."""

from __future__ import annotations

import sys
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparktally.llm.tables import beside_text, map_batches, read_table
from sparktally.session import stored

#: Character n-grams are hashed to so many features.
FEATURES = 1 << 13
#: n-grams (about a third as many letters) from which a text's length no longer lowers its similarity.
ENOUGH = 450
UNKNOWN = "und"
#: For each code point whether it is a letter.
LETTERS = np.array([chr(i).isalpha() for i in range(sys.maxunicode + 1)])


def ngram_counts(text: str | None) -> np.ndarray | None:
    """Counts of hashed letter n-grams (1 to 3) of a whole text, lower-cased; None without a letter.

    Everything between two words counts as one space.
    """
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
    letter = LETTERS[points]
    if not letter.any():
        return None
    points = np.where(letter, points, 32)[letter | np.append(letter[1:], False) | np.append(False, letter[:-1])]
    points = np.concatenate(([32], points[~((points == 32) & (np.append(0, points[:-1]) == 32))], [32])).astype(np.uint32)
    counts, mixed = np.zeros(FEATURES, np.int64), points * np.uint32(2654435761)
    for n in range(3):
        if n:
            mixed = (mixed[:-1] ^ (mixed[:-1] >> np.uint32(15)) ^ points[n:]) * np.uint32(2246822519 + 2 * n)
        counts += np.bincount(mixed >> np.uint32(19), minlength=FEATURES)
    return counts


@dataclass
class Centroids:
    """Unit vectors that stand for the clusters of each language.

    `reach` is the lowest similarity at which a text is still taken for a member of the language; for
    short texts it is lowered by `_evidence`.
    """

    rarity: np.ndarray
    vectors: np.ndarray
    languages: list[str]
    reach: np.ndarray

    @staticmethod
    def fit(counts: np.ndarray, languages: list[str], clusters: int, slack: float, rounds: int = 10) -> Centroids:
        """Clusters the training rows of each language by cosine.

        The reach of a language is `slack` times the similarity that 99 of 100 of its rows have to the
        nearest of its centroids, where a row does not count towards its own centroid. So neither
        short nor mislabelled rows decide it. A language with a single row rejects nothing.
        """
        rarity = (np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))) + 1).astype(np.float32)
        rows, labels = _unit(np.log1p(counts, dtype=np.float32) * rarity), np.array(languages)
        vectors, names, reach = [], [], []
        for language in sorted(set(languages)):
            own = rows[labels == language]
            central = np.argsort(own @ own.mean(axis=0), kind="stable")
            chosen = own[central[np.linspace(0, len(own) - 1, min(clusters, len(own)) + 2).astype(int)[1:-1]]]
            for _ in range(rounds):
                nearest = (own @ chosen.T).argmax(axis=1)
                chosen = _unit(np.stack([own[nearest == c].mean(axis=0) for c in np.unique(nearest)]))
            vectors.append(chosen)
            names += [language] * len(chosen)
            similar = own @ chosen.T
            nearest = similar.argmax(axis=1)
            others = np.stack([own[nearest == c].sum(axis=0) for c in range(len(chosen))])[nearest] - own
            similar[np.arange(len(own)), nearest] = np.einsum("ij,ij->i", own, others) / np.maximum(np.linalg.norm(others, axis=1), 1e-6)
            reach += [slack * np.quantile(similar.max(axis=1) / _evidence(counts[labels == language]), 0.01)] * len(chosen)
        return Centroids(rarity, np.concatenate(vectors), names, np.array(reach))

    def predict(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The nearest centroid of each row, the cosine to it, and whether the row lies beyond its reach."""
        similar = _unit(np.log1p(counts, dtype=np.float32) * self.rarity) @ self.vectors.T
        nearest, best = similar.argmax(axis=1), similar.max(axis=1)
        return nearest, best, best < self.reach[nearest] * _evidence(counts)


def _evidence(counts: np.ndarray) -> np.ndarray:
    """The share of its full similarity that a text of this length can show: it grows with the root of the length."""
    return np.minimum(1, np.sqrt(counts.sum(axis=1) / ENOUGH))


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def learn(labelled: DataFrame, clusters: int = 4, most_rows: int = 2000, slack: float = 0.7) -> Centroids | None:
    """Centroids fitted on `text` and `lang` of at most `most_rows` rows; None if no row can teach.

    The rows are spread evenly over the languages and chosen by a hash of the text; copies of a text
    teach once. Rows without `lang` or without a letter do not teach.
    """

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [(l, m, zlib.compress(c.astype(np.uint32).tobytes())) for l, m, t in zip(*(batch[n].to_pylist() for n in ("lang", "mark", "text")))
                 if (c := ngram_counts(t)) is not None]
        return pa.RecordBatch.from_pylist([{"lang": l, "mark": m, "counts": c} for l, m, c in found],
                                          pa.schema([("lang", pa.string()), ("mark", pa.int64()), ("counts", pa.binary())]))

    usable = labelled.select("lang", "text").filter("lang IS NOT NULL AND text RLIKE '\\\\p{L}'")
    marked = usable.withColumn("mark", F.xxhash64("text"))
    marks = stored(marked.select("lang", "mark").distinct(), "text-marks")
    counts = stored(marks.groupBy("lang").agg(F.count("*").alias("texts")), "texts-by-language")
    share = max(1, most_rows // max(1, counts.count()))
    # Hashes are spread evenly, so the lowest ones of a language lie below a bound that its count gives.
    # With twice as many and a few more let through, fewer than its share is as good as impossible.
    bound = F.lit(2.0**64) * (2 * share + 200) / F.col("texts") - F.lit(2.0**63)
    lowest = marks.join(counts, "lang").filter(F.col("mark") <= bound)
    lowest = lowest.withColumn("n", F.row_number().over(Window.partitionBy("lang").orderBy("mark")))
    last = lowest.filter(F.col("n") <= share).groupBy("lang").agg(F.max("mark").alias("last"))
    chosen = marked.join(F.broadcast(last), "lang").filter("mark <= last").groupBy("lang", "mark").agg(F.min("text").alias("text"))
    rows = map_batches(chosen, count, "lang string, mark long, counts binary").toPandas().sort_values(["lang", "mark"])
    if not len(rows):
        return None
    counts = np.stack([np.frombuffer(zlib.decompress(x), np.uint32) for x in rows["counts"]])
    return Centroids.fit(counts, rows["lang"].tolist(), clusters, slack)


def identify(docs: DataFrame, centroids: Centroids | None) -> DataFrame:
    """Every row of `docs` with the language of its whole text.

    Returns the other columns of `docs` in a struct `row`, `text`, `lang_pred`, `score` (the cosine to
    the nearest centroid) and `rejected`. The language is that of the nearest centroid, `und` if the
    text is null or has no letter. A text is rejected if it has no letter or lies beyond the reach of
    the nearest centroid. Without centroids every text is `und` and rejected.
    """
    rows = beside_text(docs)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        n = batch.num_rows
        names, score, rejected = np.full(n, UNKNOWN, object), np.zeros(n), np.ones(n, bool)
        texts = batch["text"].to_pylist()
        for i in range(0, n, 512):
            counts = [ngram_counts(t) if centroids else None for t in texts[i : i + 512]]
            at = np.flatnonzero([c is not None for c in counts])
            if len(at):
                nearest, similar, beyond = centroids.predict(np.stack([counts[j] for j in at]))
                names[i + at] = np.array(centroids.languages, object)[nearest]
                score[i + at], rejected[i + at] = np.clip(similar, 0, 1), beyond
        return pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(names, pa.string()), pa.array(score), pa.array(rejected)],
            ["row", "text", "lang_pred", "score", "rejected"],
        )

    schema = T.StructType(list(rows.schema.fields)).add("lang_pred", "string").add("score", "double").add("rejected", "boolean")
    return map_batches(rows, run, schema)


def held_out(docs: DataFrame) -> DataFrame:
    """`docs` with `held_out`: true for the fifth of doc_ids that is kept from training."""
    return docs.withColumn("held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False)))


def run_language(spark: SparkSession, tables: str) -> DataFrame:
    """The language of each text of the documents table, learned from four fifths of its labels."""
    docs = held_out(read_table(spark, tables, "documents").select("doc_id", "text", "lang"))
    found = identify(docs.select("doc_id", "held_out", "text"), learn(docs.filter("NOT held_out")))
    return found.select("row.doc_id", "row.held_out", "lang_pred", "score", "rejected")
