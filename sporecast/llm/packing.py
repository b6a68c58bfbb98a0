"""Packs token sequences of fixed capacity from documents of any length.

Best fit needs to know lengths, not documents.  The plan is made from the
number of pieces of each length (at most ``capacity`` numbers), and says in
runs which ranks of a length go to which sequences.  Every piece then finds
its place from its length and its rank among pieces of that length.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sporecast.llm.tokens import default_tokenizer, tokenized
from sporecast.session import materialize

CAPACITY = 4096
ROWS_PER_RANKING = 20_000


class Run(NamedTuple):
    """Pieces of one length, from rank ``rank`` on, go ``each`` to a sequence, from ``sequence`` and ``offset`` on."""

    length: int
    rank: int
    each: int
    sequence: int
    offset: int


def plan_runs(counts: dict[int, int], capacity: int = CAPACITY) -> list[Run]:
    """Best-fit decreasing over ``counts`` (pieces by length), many equal sequences at a time."""
    runs: list[Run] = []
    open_by_room: dict[int, list[tuple[int, int]]] = {}  # room left -> (first sequence, how many)
    rooms: list[int] = []
    used = 0

    def leave(room: int, first: int, many: int) -> None:
        if room and many:
            if room not in open_by_room:
                bisect.insort(rooms, room)
            open_by_room.setdefault(room, []).append((first, many))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect.bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                first, many = open_by_room[room].pop()
                if not open_by_room[room]:
                    del open_by_room[room], rooms[at]
            else:
                room, first, many = capacity, used, -(-left // (capacity // length))
                used += many
            each = min(room // length, left)
            filled = min(many, left // each)
            runs.append(Run(length, rank, each, first, capacity - room))
            rank, left = rank + each * filled, left - each * filled
            leave(room - each * length, first, filled)
            leave(room, first + filled, many - filled)
    return runs


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """``doc_id, piece, start, length, ids``: each document's ids and end id, cut only where longer than ``capacity``."""
    cut = tokenized(docs, tokenizer).select(
        "doc_id",
        "ids",
        F.explode(F.sequence(F.lit(0), ((F.length("ids") / 4 - 1) / capacity).cast("int"))).alias("piece"),
    )
    start = F.col("piece").cast("long") * capacity
    ids = F.expr(f"substring(ids, piece * {4 * capacity} + 1, {4 * capacity})")
    return cut.select("doc_id", "piece", start.alias("start"), (F.length(ids) / 4).cast("long").alias("length"), ids.alias("ids"))


def pack(pieces: DataFrame, keys: list[str], capacity: int = CAPACITY) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to a stored table of pieces with a ``length`` from 1 to ``capacity``.

    ``keys`` order pieces of equal length, so that reruns agree; rows equal in
    them are interchangeable.  A length that many pieces share is ranked in
    several hash buckets.  An empty table stays empty.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    runs = sorted(plan_runs(counts, capacity))
    buckets = spark.createDataFrame(
        [(k, -(-n // ROWS_PER_RANKING)) for k, n in counts.items()], "length long, _buckets long"
    )
    dealt = pieces.join(F.broadcast(buckets), "length").withColumn("_bucket", F.pmod(F.xxhash64(*keys), "_buckets"))
    before = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    bases = (
        dealt.groupBy("length", "_bucket")
        .agg(F.count("*").alias("_n"))
        .select("length", "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    )
    within = Window.partitionBy("length", "_bucket").orderBy(*keys)
    ranked = dealt.withColumn("_rank", F.row_number().over(within) - 1).join(bases, ["length", "_bucket"])
    ranked = ranked.select(*pieces.columns, (F.col("_rank") + F.col("_base")).alias("_rank"))

    columns = np.array(runs, dtype=np.int64).reshape(-1, 5).T
    starts = columns[0] << 48 | columns[1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch[c].to_numpy(zero_copy_only=False) for c in ("length", "_rank"))
            _, first, each, sequence, offset = columns[:, np.searchsorted(starts, length << 48 | rank, side="right") - 1]
            nth, turn = np.divmod(rank - first, np.maximum(each, 1))
            kept = [batch[c] for c in batch.schema.names if c != "_rank"]
            yield pa.record_batch([*kept, pa.array(sequence + nth), pa.array(offset + turn * length)], names)

    names = [*pieces.columns, "sequence_id", "offset"]
    schema = ", ".join(f"`{n}` {t}" for n, t in pieces.dtypes)
    return ranked.mapInArrow(place, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Where each piece of each document goes: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    Null and empty texts are pieces of one end id; repeated documents are packed as often as they occur.
    """
    pieces = token_pieces(docs, tokenizer or default_tokenizer(), capacity)
    stored = materialize(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
    return pack(stored, ["doc_id", "piece", "ids_crc32"], capacity)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packs the whole ``documents`` table into sequences of 4096 tokens."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
