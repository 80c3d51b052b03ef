"""Small document tables for the tests; all texts are made up."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

#: Extra columns bear names that the operators use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, row string, mark int, ids string, starts int"
WORDS = "the river runs past old mills and quiet fields while clouds drift over hills toward distant towns by night".split()


def prose(seed: int, words: int, per_line: int = 9) -> str:
    rnd = random.Random(seed)
    out = [rnd.choice(WORDS) + rnd.choice(["", "", "s", "ing", "ed", ","]) for _ in range(words)]
    return "\n".join(" ".join(out[i : i + per_line]) for i in range(0, words, per_line))


def odd_texts() -> list[str | None]:
    """Nulls, blanks, copies, near copies, shared passages, a long text and unusual characters."""
    long, shared = prose(1, 6000), prose(2, 60)
    texts = [None, "", "   \n\t ", "a", "one two", "One TWO", "Été ÉTÉ İI", "x\x1cy 　 z\u0085w", "<|endoftext|> a<|endoftext|>", "12 34\n\n56"]
    texts += [long, long.upper(), long + " end", prose(3, 200), prose(3, 200), prose(3, 200)]
    texts += [prose(i, 80) + "\n" + shared + "\n" + prose(i + 50, 70) for i in range(10, 16)]
    texts += [shared + "\n" + shared, "again and " * 90, prose(20, 35), "before " + prose(20, 35), prose(21, 34), prose(21, 34)]
    for i in range(30, 34):
        near = prose(30, 400).split(" ")
        near[i * 3] = "changed"
        texts.append(" ".join(near))
    return texts


def documents(spark: SparkSession, texts: list[str | None] | None = None) -> DataFrame:
    """One row per text with ids 10, 11, ...; without given texts also a repeated row and null ids."""
    rows = [(10 + i, t) for i, t in enumerate(odd_texts() if texts is None else texts)]
    if texts is None:
        rows += [rows[13], (None, "no id"), (None, None), (None, prose(3, 200))]
    filled = [(i, t, None if not t else "en", "src0", None, "k", "r", 1, "x", 2) for i, t in rows]
    return spark.createDataFrame(filled, SCHEMA).repartition(3)
