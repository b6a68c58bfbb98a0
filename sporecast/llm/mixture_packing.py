"""Packs documents so that every sequence mixes the sources in the wanted proportion.

Each source is a queue of tokens in the order in which its documents lie in
the table.  Queues are served by deficit round-robin, a turn of ``TURN``
tokens at a time: credit grows with a queue's weight, and half a turn of
credit buys the next turn, so a queue runs at most half a turn ahead of its
share or behind it, and what it is owed carries over from one sequence to the
next.  Its turn number ``i`` thus comes when ``(2i + 1) / weight`` is reached.
That depends on the queues' lengths alone, so every task works out where its
own documents go, picking up the rounds in the middle.  No text is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sporecast.llm.packing import CAPACITY
from sporecast.llm.tokens import default_tokenizer, token_batches
from sporecast.session import materialize

END_ID = 2
TURN = 256
STORED = "doc_id long, source string, part long, before long, ids binary"
PIECES = (
    "doc_id long, source string, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
)


class Rounds:
    """Who is served when, for queues of these many whole turns and these weights."""

    SCALE = 1 << 64

    def __init__(self, turns: list[int], weights: list[int], per_window: int):
        self.turns, self.weights, self.per_window = turns, weights, per_window
        self.windows = sum(turns) // per_window
        self.known: dict[int, list[int]] = {}

    def due(self, queue: int, turn: int) -> int:
        return (2 * turn + 1) * self.SCALE // self.weights[queue]

    def due_before(self, queue: int, time: int) -> int:
        """How many turns of ``queue`` fall due before ``time``."""
        return min(self.turns[queue], (time * self.weights[queue] + self.SCALE - 1) // (2 * self.SCALE))

    def window_of(self, queue: int, turn: int) -> int:
        """The window that takes this turn; of turns due at once, the first queue's goes first."""
        time = self.due(queue, turn)
        others = (self.due_before(q, time + (q < queue)) for q in range(len(self.turns)) if q != queue)
        return (turn + sum(others)) // self.per_window

    def before(self, window: int) -> list[int]:
        """How many turns each queue has had before ``window``."""
        if window not in self.known:
            if len(self.known) > 10_000:
                self.known.clear()
            last = self.known.get(window - 1)
            self.known[window] = self._jump(window) if last is None else self._round(last)
        return self.known[window]

    def _round(self, served: list[int]) -> list[int]:
        """Serves one window from where the last one left off."""
        served = list(served)
        waiting = {q: self.due(q, served[q]) for q in range(len(served)) if served[q] < self.turns[q]}
        for _ in range(self.per_window):
            queue = min(waiting, key=waiting.__getitem__)
            served[queue] += 1
            if served[queue] < self.turns[queue]:
                waiting[queue] = self.due(queue, served[queue])
            else:
                del waiting[queue]
        return served

    def _jump(self, window: int) -> list[int]:
        """The same without the windows before: finds the time by which so many turns are due."""
        queues, total = range(len(self.turns)), window * self.per_window
        low, high = 0, max((self.due(q, self.turns[q]) for q in queues), default=0) + 1
        while high - low > 1:
            middle = (low + high) // 2
            enough = sum(self.due_before(q, middle) for q in queues) > total
            low, high = (low, middle) if enough else (middle, high)
        served = [self.due_before(q, low) for q in queues]
        for q in queues:
            if sum(served) < total:
                served[q] = self.due_before(q, low + 1)
        return served


class Places:
    """Where each stretch of a queue goes: its sequence and the offset there."""

    def __init__(self, sizes: list[int], weights: list[int], capacity: int = CAPACITY, turn: int = TURN):
        self.turn, self.capacity = turn, capacity
        self.rounds = Rounds([n // turn for n in sizes], weights, capacity // turn)
        self.windows = self.rounds.windows
        # Less than a window of turns is left, and less than a turn of each queue.  They fill the
        # last sequences one after the other; the very last ones are as long as powers of two.
        self.served = [turn * n for n in self.rounds.before(self.windows)]
        rest = [n - s for n, s in zip(sizes, self.served, strict=True)]
        self.rest_starts = np.cumsum([0, *rest])
        full, odd = divmod(sum(rest), capacity)
        lengths = [capacity] * full + [1 << bit for bit in reversed(range(odd.bit_length())) if odd >> bit & 1]
        self.ends = np.cumsum(lengths)

    def pieces(self, queue: int, first: int, end: int) -> Iterator[tuple[int, int, int, int]]:
        """``(position, length, sequence, offset)`` of all parts of the queue's tokens from ``first`` to ``end``."""
        window = None
        while first < end:
            if first >= self.served[queue]:
                at = int(self.rest_starts[queue]) + first - self.served[queue]
                sequence = int(np.searchsorted(self.ends, at, side="right"))
                stop = min(end, first + int(self.ends[sequence]) - at)
                offset = at - int(self.ends[sequence - 1]) if sequence else at
                sequence += self.windows
            else:
                if window is None or first >= self.rounds.before(window + 1)[queue] * self.turn:
                    window = self.rounds.window_of(queue, first // self.turn)
                old, new = self.rounds.before(window), self.rounds.before(window + 1)
                ahead = sum(new[:queue]) - sum(old[:queue])
                stop, sequence = min(end, new[queue] * self.turn), window
                offset = (ahead - old[queue]) * self.turn + first
            yield first, stop - first, sequence, offset
            first = stop


def _queued(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Stores each document's ids, and how many tokens of its source come before it in its part of the table."""

    kept = ["doc_id", "source"]

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), {}
        for batch in token_batches(batches, tokenizer, kept, end_id):
            before = []
            for source, size in zip(batch["source"].to_pylist(), pc.binary_length(batch["ids"]).to_pylist(), strict=True):
                before.append(seen.get(source, 0))
                seen[source] = before[-1] + size // 4
            numbers = [pa.array([part] * len(batch), pa.int64()), pa.array(before, pa.int64())]
            yield pa.record_batch([batch["doc_id"], batch["source"], *numbers, batch["ids"]], [*kept, "part", "before", "ids"])

    texts = docs.select(*(F.col(c).cast(t).alias(c) for c, t in (("doc_id", "long"), ("source", "string"), ("text", "string"))))
    return materialize(texts.mapInArrow(number, STORED))


def pack_mixture(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    tokenizer: str | None = None,
    end_id: int = END_ID,
    capacity: int = CAPACITY,
    turn: int = TURN,
) -> DataFrame:
    """Every token of ``docs`` (``doc_id, text, source``) in sequences of ``capacity`` tokens, as rows of ``PIECES``.

    ``weights`` are the sources' wanted shares of tokens (missing ones: 1);
    when a source is used up, the others share its room by their weights.
    Without ``weights``, sources weigh what they hold, so all last to the end.
    ``turn`` divides ``capacity``.  All sequences are full but some of the last
    ones, whose lengths are powers of two, so nothing needs padding.

    A null source is a source of its own.  Null and empty texts are one end
    id.  Repeated rows are packed as often as they occur, an empty table gives
    no rows, and further columns are left out.  Sources must be few: their
    totals (one number each) pass through the driver.
    """
    if capacity % turn:
        raise ValueError(f"turn {turn} does not divide the capacity {capacity}")
    stored = _queued(docs, tokenizer or default_tokenizer(), end_id)
    tokens = F.sum(F.length("ids") / 4).cast("long")
    parts = materialize(stored.groupBy("source", "part").agg(tokens.alias("tokens")))
    sizes = {r["source"]: r["tokens"] for r in parts.groupBy("source").agg(F.sum("tokens").alias("tokens")).collect()}
    sources = sorted(sizes, key=lambda s: (s is None, s))
    shares = [sizes[s] if weights is None else round(weights.get(s, 1) * 1_000_000) for s in sources]
    if min(shares, default=1) <= 0:
        raise ValueError("every source needs a weight above 0")
    totals = [sizes[s] for s in sources]

    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = parts.select(
        F.col("source").alias("_source"), F.col("part").alias("_part"), F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("base")
    )
    same = F.col("source").eqNullSafe(F.col("_source")) & (F.col("part") == F.col("_part"))
    placed = stored.join(bases, same).select("doc_id", "source", (F.col("before") + F.col("base")).alias("first"), "ids")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, queues = Places(totals, shares, capacity, turn), {s: i for i, s in enumerate(sources)}
        for batch in batches:
            for at in range(0, len(batch), 1000):
                yield from _cut(batch.slice(at, 1000), places, queues)

    return placed.mapInArrow(cut, PIECES)


def _cut(batch: pa.RecordBatch, places: Places, queues: dict[str | None, int]) -> Iterator[pa.RecordBatch]:
    ids, rows = batch["ids"], []
    sizes = pc.divide(pc.binary_length(ids), 4).to_pylist()
    for row, (source, first, size) in enumerate(zip(batch["source"].to_pylist(), batch["first"].to_pylist(), sizes, strict=True)):
        for position, length, sequence, offset in places.pieces(queues[source], first, first + size):
            rows.append((row, position - first, length, size, sequence, offset))
    row, start, length, size, sequence, offset = np.array(rows, dtype=np.int64).reshape(-1, 6).T
    # The pieces follow each other as the ids do, so they need new bounds only.
    _, bounds, data = ids.buffers()
    begin = np.frombuffer(bounds, np.int32)[ids.offset]
    ends = pa.py_buffer((begin + 4 * np.cumsum([0, *length])).astype(np.int32))
    pieces = pa.BinaryArray.from_buffers(pa.binary(), len(rows), [None, ends, data])
    columns = [batch["doc_id"].take(pa.array(row)), batch["source"].take(pa.array(row)), *map(pa.array, (start, length)), pieces]
    names = ["doc_id", "source", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    yield pa.record_batch([*columns, *map(pa.array, (size, sequence, offset))], names)


def mixed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packs the whole ``documents`` table into sequences of 4096 tokens, each mixed like the table."""
    pieces = pack_mixture(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "source"
    )
