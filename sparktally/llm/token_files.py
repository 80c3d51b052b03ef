"""Token-id files, entropy-coded in blocks that can be decoded in parallel."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktally.llm.tables import map_batches, read_table, tokenizer_file
from sparktally.llm.tokens import id_type, library_memory
from sparktally.session import new_work_folder, stored

#: Frequencies of a table add up to 2 ** PRECISION.
PRECISION = 20
#: A coder's state is at least LOWEST; it moves 32 bits at a time to or from the payload.
LOWEST, WORD_BITS = np.uint64(1 << 31), np.uint64(32)


def scaled(counts: np.ndarray) -> np.ndarray:
    """Frequencies in proportion to `counts` that add up to 2 ** PRECISION, each id seen at least 1."""
    seen = counts > 0
    room = (1 << PRECISION) - int(seen.sum())
    frequencies = np.where(seen, 1 + (counts * (room / counts.sum())).astype(np.int64), 0)
    frequencies[counts.argmax()] += (1 << PRECISION) - frequencies.sum()
    return frequencies.astype(np.uint64)


def encode_block(ids: np.ndarray, frequencies: np.ndarray, most_lanes: int = 1024) -> tuple[int, bytes]:
    """A range asymmetric numeral system over interleaved lanes: the number of lanes and the payload.

    Every lane is a coder of its own that takes each `lanes`-th id, so all lanes step together in
    vector operations. The payload starts with the final states; the words that the coders gave off
    follow in the order in which decoding takes them back.
    """
    lanes = min(most_lanes, 1 << max(0, len(ids) // 64).bit_length())
    grid = np.full(-(-len(ids) // lanes) * lanes, ids[0])
    grid[: len(ids)] = ids
    starts = np.cumsum(frequencies) - frequencies
    state, words = np.full(lanes, LOWEST), []
    for row in grid.reshape(-1, lanes)[::-1]:
        frequency = frequencies[row]
        full = state >= frequency << np.uint64(63 - PRECISION)
        words.append(state[full].astype("<u4"))
        state[full] >>= WORD_BITS
        whole, rest = np.divmod(state, frequency)
        state = (whole << np.uint64(PRECISION)) + rest + starts[row]
    return lanes, state.astype("<u8").tobytes() + b"".join(w.tobytes() for w in reversed(words))


class Decoder:
    """Takes blocks of one frequency table back to ids."""

    def __init__(self, frequencies: np.ndarray):
        self.frequencies, self.starts = frequencies, np.cumsum(frequencies) - frequencies
        self.ids = np.repeat(np.arange(len(frequencies), dtype=np.uint32), frequencies.astype(np.int64))

    def decode(self, payload: bytes, lanes: int, count: int) -> np.ndarray:
        state = np.frombuffer(payload, "<u8", lanes).copy()
        words, at = np.frombuffer(payload, "<u4", offset=8 * lanes), 0
        grid = np.empty((-(-count // lanes), lanes), np.uint32)
        for row in grid:
            slot = state & np.uint64((1 << PRECISION) - 1)
            row[:] = ids = self.ids[slot]
            state = self.frequencies[ids] * (state >> np.uint64(PRECISION)) + slot - self.starts[ids]
            low = np.flatnonzero(state < LOWEST)
            if at + len(low) > len(words):
                raise ValueError("a damaged block ends early")
            state[low] = (state[low] << WORD_BITS) | words[at : at + len(low)]
            at += len(low)
        return grid.ravel()[:count]


BLOCKS = "doc_ids array<long>, lengths array<long>, skipped long, start long, crc32 long, lanes int, payload binary, part int"


def _blocks(docs: DataFrame, vocabulary: str, end_id: int, block_ids: int) -> DataFrame:
    """Ids of consecutive documents, in blocks of whole documents and about `block_ids` ids.

    A document of more than `block_ids` ids has blocks of its own, in which `skipped` counts its ids in
    the blocks before; elsewhere that is null. `part` numbers the ranges of doc_id, `start` counts the
    ids before the block within its part.
    """
    kind = id_type(vocabulary)
    names = ["part", "start", "skipped", "doc_ids", "lengths", "ids"]
    types = [pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
        for batch in batches:
            texts = library_memory(vocabulary).encode(batch["text"].to_pylist())
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), texts):
                yield doc_id, np.append(np.frombuffer(ids, "<u4"), end_id).astype(kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start, size, held = TaskContext.get().partitionId(), 0, 0, []

        def block(documents: list[tuple[int, np.ndarray]], start: int, skipped: int | None = None) -> pa.RecordBatch:
            doc_ids, ids = zip(*documents)
            row = [part, start, skipped, doc_ids, [len(x) for x in ids], np.concatenate(ids).tobytes()]
            return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, types)], names)

        for doc_id, ids in encoded(batches):
            long = len(ids) > block_ids
            if held and (long or size >= block_ids):
                yield block(held, start)
                start, size, held = start + size, 0, []
            if long:
                for skipped in range(0, len(ids), block_ids):
                    yield block([(doc_id, ids[skipped : skipped + block_ids])], start + skipped, skipped)
                start += len(ids)
            else:
                held.append((doc_id, ids))
                size += len(ids)
        if held:
            yield block(held, start)

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return ordered.mapInArrow(run, "part int, start long, skipped long, doc_ids array<long>, lengths array<long>, ids binary")


def id_counts(ids: DataFrame, kind: type) -> np.ndarray:
    """How often each id occurs in the binary column `ids`; as long as the vocabulary."""

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        total = np.zeros(0, np.int64)
        for x in batch["ids"].to_pylist():
            found = np.bincount(np.frombuffer(x, kind), minlength=len(total))
            found[: len(total)] += total
            total = found
        seen = np.flatnonzero(total)
        return pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(total[seen])], ["id", "n"])

    rows = map_batches(ids.select("ids"), count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(int(rows["id"].max()) + 1 if len(rows) else 0, np.int64)
    counts[rows["id"]] = rows["n"]
    return counts


def write_token_files(docs: DataFrame, folder: str, vocabulary: str, end_id: int = 2, block_ids: int = 1 << 19) -> None:
    """Writes the token ids of all texts, in ascending doc_id order, to a new folder.

    Each text (null: empty) is encoded with a file of the tokenizers library, without special tokens,
    and followed by `end_id`. Null doc_ids come first, rows that share one in the order of their text.

    The ids are coded with one static frequency table, counted over the whole corpus and stored in
    `frequencies`. `blocks` holds a row for each block of whole documents and about `block_ids` ids,
    in one subfolder for each range of doc_id; a longer document is cut into blocks of its own. A block
    decodes by itself: it has its place in the corpus, its documents and how many of their ids it
    holds, the states of its coders and a checksum of its ids. The files are Parquet, so
    Spark commits them whole even if an executor is lost, on any storage it can write to.
    """
    kind = id_type(vocabulary)
    blocks = stored(_blocks(docs, vocabulary, end_id, block_ids), "token-blocks", "zstd")
    counts = id_counts(blocks, kind)
    frequencies = scaled(counts) if len(counts) else counts.astype(np.uint64)
    width = np.dtype(kind).itemsize
    sizes = {r["part"]: r["n"] for r in blocks.groupBy("part").agg(F.sum(F.octet_length("ids") / width).alias("n")).collect()}
    before, total = {}, 0
    for part in sorted(sizes):
        before[part], total = total, total + int(sizes[part])

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        out = []
        for part, start, ids in zip(*(batch[n].to_pylist() for n in ("part", "start", "ids"))):
            ids = np.frombuffer(ids, kind)
            out.append((before[part] + start, zlib.crc32(ids.astype("<u4").tobytes()), *encode_block(ids, frequencies)))
        start, crc, lanes, payload = zip(*out)
        return pa.RecordBatch.from_arrays(
            [batch["doc_ids"], batch["lengths"], batch["skipped"], pa.array(start, pa.int64()), pa.array(crc, pa.int64()),
             pa.array(lanes, pa.int32()), pa.array(payload, pa.binary()), batch["part"]],
            ["doc_ids", "lengths", "skipped", "start", "crc32", "lanes", "payload", "part"],
        )

    table = [(int(i), int(frequencies[i])) for i in np.flatnonzero(frequencies)]
    docs.sparkSession.createDataFrame(table, "id long, frequency long").coalesce(1).write.parquet(f"{folder}/frequencies")
    map_batches(blocks, run, BLOCKS).write.partitionBy("part").parquet(f"{folder}/blocks", compression="uncompressed")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents in a folder of token files, blocks decoded in parallel and long documents put together.

    Returns `doc_id`, `start` (ids of all documents before it), `n_tokens` (with the end id) and
    `ids` as little-endian unsigned 32-bit integers. A block whose checksum is wrong stops the job.
    """
    table = spark.read.schema("id long, frequency long").parquet(f"{folder}/frequencies").toPandas()
    frequencies = np.zeros(int(table["id"].max()) + 1 if len(table) else 0, np.uint64)
    frequencies[table["id"]] = table["frequency"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(frequencies)
        for batch in batches:
            for block in batch.to_pylist():
                ends = np.cumsum(block["lengths"])
                ids = decoder.decode(block["payload"], block["lanes"], int(ends[-1])).astype("<u4").tobytes()
                if zlib.crc32(ids) != block["crc32"]:
                    raise ValueError(f"the block at id {block['start']} is damaged")
                starts = ends - block["lengths"]
                parts = [ids[4 * a : 4 * b] for a, b in zip(starts.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(block["doc_ids"], pa.int64()), pa.array(starts + block["start"]), pa.array(block["lengths"], pa.int64()),
                     pa.array(parts, pa.binary()), pa.array([block["skipped"]] * len(parts), pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids", "skipped"],
                )

    blocks, schema = spark.read.schema(BLOCKS).parquet(f"{folder}/blocks"), "doc_id long, start long, n_tokens long, ids binary, skipped long"
    whole = blocks.filter("skipped IS NULL").mapInArrow(run, schema).drop("skipped")
    pieces = blocks.filter("skipped IS NOT NULL").mapInArrow(run, schema).withColumn("start", F.col("start") - F.col("skipped"))
    joined = pieces.groupBy("doc_id", "start").agg(
        F.sum("n_tokens").alias("n_tokens"), F.expr("listagg(ids) WITHIN GROUP (ORDER BY skipped)").alias("ids")
    )
    return whole.union(joined)


def run_token_files(spark: SparkSession, tables: str) -> DataFrame:
    """Writes the documents table as token files and reports what reading them back gives."""
    folder = new_work_folder(spark, "token-files")
    write_token_files(read_table(spark, tables, "documents"), folder, tokenizer_file("word_bpe_49k.json"))
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
