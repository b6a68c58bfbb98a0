"""Stores token ids in files of canonical Huffman codes and reads them back.

The files are Parquet tables under one folder: ``codes`` (each id's code
length) and ``blocks``.  A block holds the ids of consecutive documents, in
ascending ``doc_id`` order, as one run of bits that decodes without any other
block.  Every ``LANE`` ids it notes the bit offset, so that all lanes of a
block decode side by side, one table lookup per id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sporecast.llm.tokens import default_tokenizer, tokenized
from sporecast.session import new_job_dir

LANE = 512
BLOCK_IDS = 1 << 20
CODE_BITS = 18
BLOCK_SCHEMA = "part int, block int, doc_ids array<long>, lengths array<long>, lanes array<long>, bits binary"


def code_lengths(counts: np.ndarray, limit: int = CODE_BITS) -> np.ndarray:
    """Optimal code lengths of at most ``limit`` bits for symbols with these counts (package-merge)."""
    n = len(counts)
    if n < 2:
        return np.ones(n, dtype=np.int64)
    limit = max(limit, int(n - 1).bit_length())
    order = np.argsort(counts, kind="stable")
    leaves = counts[order].astype(np.int64)
    level, leaf_masks = leaves, [np.ones(n, dtype=bool)]
    for _ in range(limit - 1):
        packages = level[: len(level) // 2 * 2].reshape(-1, 2).sum(axis=1)
        merged = np.concatenate([leaves, packages])
        by_weight = np.argsort(merged, kind="stable")
        level = merged[by_weight]
        leaf_masks.append(by_weight < n)
    lengths, taken = np.zeros(n, dtype=np.int64), 2 * n - 2
    for leaf in reversed(leaf_masks):
        own = int(leaf[:taken].sum())
        lengths[:own] += 1
        taken = 2 * (taken - own)
    out = np.empty(n, dtype=np.int64)
    out[order] = lengths
    return out


class Codebook:
    """Canonical codes of ``ids`` (ascending) with these lengths: shorter codes first, then smaller ids."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, lengths))
        self.bits = int(lengths.max(initial=1))
        self.symbols = ids[order].astype(np.uint32)
        self.lengths = lengths[order]
        spans = 1 << (self.bits - self.lengths)
        self.firsts = np.cumsum(spans) - spans  # of the codes, padded to full length

    def encode(self, ids: np.ndarray) -> tuple[np.ndarray, bytes]:
        """The bit offset of every ``LANE``-th id, and the bits."""
        size = int(self.symbols.max(initial=0)) + 1
        code, length = np.zeros(size, dtype=np.uint64), np.zeros(size, dtype=np.int64)
        code[self.symbols], length[self.symbols] = self.firsts >> (self.bits - self.lengths), self.lengths
        own = length[ids]
        ends = np.cumsum(own)
        at = ends - own
        words = np.zeros((int(ends[-1]) >> 5) + 3, dtype=np.uint64)
        word = at >> 5
        window = code[ids] << (64 - (at & 31) - own).astype(np.uint64)
        heads = np.flatnonzero(np.diff(word, prepend=-1))
        sums = np.add.reduceat(window, heads)
        words[word[heads]] += sums >> np.uint64(32)
        words[word[heads] + 1] += sums & np.uint64(0xFFFFFFFF)
        return at[::LANE], words.astype(">u4").tobytes()

    def decode(self, bits: bytes, lanes: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` ids of a block."""
        spans = 1 << (self.bits - self.lengths)
        symbol, length = np.repeat(self.symbols, spans), np.repeat(self.lengths, spans)
        symbol, length = (np.pad(x, (0, (1 << self.bits) - len(x)), mode="edge") for x in (symbol, length))
        words = np.frombuffer(bits, dtype=">u4").astype(np.uint64)
        pairs = words[:-1] << np.uint64(32) | words[1:]
        at, out = lanes.astype(np.int64), np.empty((min(LANE, n), len(lanes)), dtype=np.uint32)
        for step in range(len(out)):
            pair = pairs[np.minimum(at >> 5, len(pairs) - 1)]  # a short last lane may read on past its end
            code = pair << (at & 31).astype(np.uint64) >> np.uint64(64 - self.bits)
            out[step] = symbol[code]
            at += length[code]
        return out.T.reshape(-1)[:n]


def _id_counts(tokens: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Every id that occurs, ascending, and how often; at most one row per id of the vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1, dtype=np.int64)
        for batch in batches:
            for ids in batch["ids"]:
                here = np.bincount(np.frombuffer(ids.as_buffer(), dtype="<u4"))
                if len(here) > len(total):
                    total = np.pad(total, (0, len(here) - len(total)))
                total[: len(here)] += here
        seen = np.flatnonzero(total)
        yield pa.record_batch([pa.array(seen), pa.array(total[seen])], ["id", "n"])

    counts = tokens.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    table = np.array(sorted(tuple(r) for r in counts.collect()), dtype=np.int64).reshape(-1, 2)
    return table[:, 0], table[:, 1]


def write_token_files(docs: DataFrame, folder: str, tokenizer: str) -> None:
    """Writes the ids of every text (null: empty) and its end id to ``folder``.

    Repeated ``doc_id``s keep all their rows, null ones come first, and an
    empty table gives an empty file set.
    """
    spark = docs.sparkSession
    staged = new_job_dir(spark, "token-ids")
    tokenized(docs, tokenizer).write.option("compression", "zstd").parquet(staged)
    tokens = spark.read.schema("doc_id long, ids binary").parquet(staged)
    ids, counts = _id_counts(tokens)
    lengths = code_lengths(counts)
    book = Codebook(ids, lengths)
    codes = spark.createDataFrame(zip(ids.tolist(), lengths.tolist(), strict=True), "id long, length long")
    codes.coalesce(1).write.parquet(f"{folder}/codes")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, doc_ids, texts, size = TaskContext.get().partitionId(), 0, [], [], 0

        def block() -> pa.RecordBatch:
            lanes, bits = book.encode(np.concatenate(texts))
            row = ([part], [number], [doc_ids], [[len(t) for t in texts]], [lanes.tolist()], [bits])
            kinds = (pa.int32(), pa.int32(), *[pa.list_(pa.int64())] * 3, pa.binary())
            names = ["part", "block", "doc_ids", "lengths", "lanes", "bits"]
            return pa.record_batch([pa.array(v, k) for v, k in zip(row, kinds, strict=True)], names)

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["ids"], strict=True):
                doc_ids.append(doc_id)
                texts.append(np.frombuffer(text.as_buffer(), dtype="<u4"))
                size += len(texts[-1])
                if size >= BLOCK_IDS:
                    yield block()
                    number, doc_ids, texts, size = number + 1, [], [], 0
        if texts:
            yield block()

    ordered = tokens.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(blocks, BLOCK_SCHEMA).write.option("compression", "none").parquet(f"{folder}/blocks")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every stored document; ``start`` counts the ids of all documents before."""
    codes = np.array(
        sorted(tuple(r) for r in spark.read.schema("id long, length long").parquet(f"{folder}/codes").collect()),
        dtype=np.int64,
    ).reshape(-1, 2)
    book = Codebook(codes[:, 0], codes[:, 1])
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(f"{folder}/blocks")

    size = F.aggregate("lengths", F.lit(0).cast("long"), lambda total, n: total + n)
    sizes = blocks.select("part", "block", size.alias("n"))
    before = lambda w: F.coalesce(F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n")).select("part", before(Window.orderBy("part")).alias("base"))
    starts = sizes.select("part", "block", before(Window.partitionBy("part").orderBy("block")).alias("start"))
    starts = starts.join(parts, "part").select("part", "block", (F.col("start") + F.col("base")).alias("start"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                doc_ids, lengths, lanes = (batch[c][row].values for c in ("doc_ids", "lengths", "lanes"))
                ends = np.cumsum(lengths.to_numpy())
                ids = book.decode(batch["bits"][row].as_buffer(), lanes.to_numpy(), int(ends[-1]))
                bounds = np.concatenate([[0], ends]).astype(np.int32) * 4
                data = [None, pa.py_buffer(bounds), pa.py_buffer(ids.astype("<u4"))]
                begins = pa.array(batch["start"][row].as_py() + ends - lengths.to_numpy())
                texts = pa.BinaryArray.from_buffers(pa.binary(), len(lengths), data)
                yield pa.record_batch([doc_ids, begins, lengths, texts], ["doc_id", "start", "n_tokens", "ids"])

    located = blocks.join(F.broadcast(starts), ["part", "block"])
    return located.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores the whole ``documents`` table as token files and describes each document as read back from them."""
    folder = new_job_dir(spark, "token-files")
    write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"), folder, default_tokenizer())
    read = read_token_files(spark, folder)
    return read.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
