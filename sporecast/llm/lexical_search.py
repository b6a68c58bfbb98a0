"""Ranks documents by the words they share with given items.

The index holds, for every run of documents ("block"), which terms occur in
which of them and how often.  A search needs the rows of the items' terms
only.  Each block turns them into a K2-treap: the grid of terms and documents
is quartered down to single cells, empty quarters are left out, and each
quarter notes the greatest impact inside.  An item's terms descend from the
root together over halves of the document range, always where the sum of
their maxima promises most, until no range left can reach the best documents.

Scores are whole numbers, so they are the same wherever they are added up.
A term's weight is ``floor(1000 * ln((2N + 2) / (2df + 1)))``, and its impact
``1000000000 tf / (1000 tf + 12 m)`` with ``m = 75 + 25 n N / L``: N documents
with L terms in all, df of them with the term, tf times in one of n terms.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sporecast.llm.arrays import binaries
from sporecast.llm.tokens import text_slices
from sporecast.session import materialize

BEST = 20
BLOCK_BYTES = 8_000_000
ITEMS_TOGETHER = 1000
WAVE = 256
# Letters, digits and everything outside ASCII make terms.
NO_TERM = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
INDEX = "block long, kind string, term string, docs binary, numbers binary, documents long, terms long"


def block_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct terms of ``texts``, and each occurrence's term and text, by number."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, bounds, data = texts.buffers()
    spaced = pa.py_buffer((data.to_pybytes() if data else b"").translate(_TERM_BYTES))
    words = pc.ascii_split_whitespace(
        pa.LargeStringArray.from_buffers(len(texts), bounds, spaced, offset=texts.offset)
    )
    text = np.repeat(np.arange(len(texts)), pc.list_value_length(words).to_numpy())
    coded = words.flatten().dictionary_encode()
    term, real = coded.indices.to_numpy(), pc.binary_length(coded.dictionary).to_numpy() > 0
    named = real[term] if len(term) else slice(0)
    return coded.dictionary, term[named], text[named]


def _index_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in INDEX.split(", ")]
    block = TaskContext.get().partitionId() << 32
    for batch in batches:
        for first, texts in text_slices(batch["text"], BLOCK_BYTES):
            size = len(texts)
            words, term, text = block_terms(texts)
            cells, times = np.unique(term * np.int64(size) + text, return_counts=True)
            rows, starts = np.unique(cells // size, return_index=True)
            n = np.bincount(text, minlength=size)
            ids = batch["doc_id"].slice(first, size).to_numpy()
            yield pa.record_batch(
                [[block], ["documents"], pa.array([None], pa.string()), [ids.tobytes()], [n.tobytes()], [int((n > 0).sum())], [int(n.sum())]],
                names,
            )
            none = pa.nulls(len(rows), pa.int64())
            postings = [binaries(x.astype("<i4"), starts) for x in (cells % size, times)]
            yield pa.record_batch(
                [pa.array([block] * len(rows), pa.int64()), pa.array(["terms"] * len(rows), pa.string()), words.take(pa.array(rows)).cast(pa.string()), *postings, none, none],
                names,
            )
            block += 1


def build_index(docs: DataFrame) -> DataFrame:
    """Stores the term-document grid of ``doc_id, text`` in blocks; the table serves any number of searches.

    Null and empty texts hold no terms, rows without a ``doc_id`` are left out,
    and repeated rows are documents of their own.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return materialize(texts.where("doc_id IS NOT NULL").mapInArrow(_index_blocks, INDEX), partition_by=["kind"])


class Treap:
    """A quadtree over cells ``(row, column)`` whose nodes know the greatest ``value`` below them.

    Nodes lie in one array, children side by side: a node keeps its first
    child and four bits saying which quarters there are.  Node 0 is the empty
    quarter.
    """

    # By bits and quarter: how many quarters come before it, or -1 where it is empty.
    _PLACE = np.array([[(bits & ((1 << q) - 1)).bit_count() if bits >> q & 1 else -1 for q in range(4)] for bits in range(16)])

    def __init__(self, row: np.ndarray, column: np.ndarray, value: np.ndarray, size: int):
        self.height = max(int(size - 1).bit_length(), 1)
        code = np.zeros(len(row), dtype=np.int64)
        for bit in range(self.height):
            code |= (row >> bit & 1) << (2 * bit + 1) | (column >> bit & 1) << (2 * bit)
        order = np.argsort(code)
        code, value = code[order], value[order]
        best, first, bits, start = [np.zeros(1, np.int64), value], [np.zeros(1 + len(value), np.int64)], [np.zeros(1 + len(value), np.int64)], 1
        for _ in range(self.height):
            heads = np.flatnonzero(np.diff(code >> 2, prepend=-1))
            first.append(start + heads)
            bits.append(np.add.reduceat(1 << (code & 3), heads))
            start += len(code)
            value = np.maximum.reduceat(value, heads)
            best.append(value)
            code = code[heads] >> 2
        self.best, self.first, self.bits = map(np.concatenate, (best, first, bits))
        self.root = len(self.best) - 1

    def search(self, rows: np.ndarray, weights: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` columns with the largest sums of weighted values (above 0) in ``rows``, ties to smaller ``ids``, and the sums."""
        nodes = np.full((1, len(rows)), self.root)
        column, level = np.zeros(1, np.int64), np.full(1, self.height)
        bound = self.best[nodes] @ weights
        found, scores, least = np.empty(0, np.int64), np.empty(0, np.int64), 1
        while len(bound):
            if len(bound) > WAVE:
                by_promise = np.argpartition(-bound, WAVE)
                now, later = by_promise[:WAVE], by_promise[WAVE:]
            else:
                now, later = np.arange(len(bound)), np.empty(0, np.int64)
            at, below = nodes[now], level[now] - 1
            upper = (rows >> below[:, None] & 1) * 2
            halves = []
            for half in (0, 1):
                place = self._PLACE[self.bits[at], upper + half]
                halves.append(np.where(place < 0, 0, self.first[at] + place))
            nodes = np.concatenate([nodes[later], *halves])
            column = np.concatenate([column[later], column[now] * 2, column[now] * 2 + 1])
            level = np.concatenate([level[later], below, below])
            bound = np.concatenate([bound[later], *(self.best[h] @ weights for h in halves)])
            done = (level == 0) & (bound >= least)
            if done.any():
                found, scores = np.concatenate([found, column[done]]), np.concatenate([scores, bound[done]])
                if len(scores) > k:
                    top = np.lexsort((ids[found], -scores))[:k]
                    found, scores = found[top], scores[top]
                if len(scores) == k:
                    least = int(scores.min())
            going = (level > 0) & (bound >= least)
            nodes, column, level, bound = nodes[going], column[going], level[going], bound[going]
        return found, scores


def _search_block(rows: pa.Table, documents: int, terms: int, k: int) -> pa.Table:
    """The best documents of one block for every item whose terms are given."""
    rows = rows.to_pylist()
    block = next(r for r in rows if r["uses"] is None)
    ids, n = (np.frombuffer(block[c], np.int64) for c in ("docs", "numbers"))
    lists = [r for r in rows if r["uses"] is not None]
    out: list[tuple] = []
    if lists:
        column = np.concatenate([np.frombuffer(r["docs"], "<i4") for r in lists]).astype(np.int64)
        times = np.concatenate([np.frombuffer(r["numbers"], "<i4") for r in lists]).astype(np.int64)
        row = np.repeat(np.arange(len(lists)), [len(r["docs"]) // 4 for r in lists])
        spread = 100 - 25 + 25 * n * documents // terms
        treap = Treap(row, column, 1_000_000_000 * times // (1000 * times + 12 * spread[column]), max(len(lists), len(ids)))
        items: dict[tuple, list[tuple[int, int]]] = {}
        for at, r in enumerate(lists):
            for use in r["uses"]:
                items.setdefault((use["item_id"], use["version"]), []).append((at, use["weight"]))
        for item, uses in items.items():
            own, weights = np.array(uses, dtype=np.int64).T
            found, scores = treap.search(own, weights, ids, k)
            out.extend((*item, int(d), int(s)) for d, s in zip(ids[found], scores))
    columns = list(zip(*out)) or [[]] * 4
    return pa.table({c: pa.array(v, pa.int64()) for c, v in zip(("item_id", "version", "doc_id", "score"), columns)})


def search(index: DataFrame, items: DataFrame, k: int = BEST) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best documents above score 0 for each item (``item_id, text``), ties to the smaller ``doc_id``.

    Repeated items count once; one ``item_id`` with several texts gets a ranking for each.
    Items without terms, or whose terms no document has, get no rows.
    """
    total = index.where("kind = 'documents'").agg(F.sum("documents"), F.sum("terms"), F.count("*")).first()
    documents, terms = int(total[0] or 0), int(total[1] or 0)
    plain = F.translate(F.col("text").cast("string"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = items.select(
        F.col("item_id").cast("long").alias("item_id"),
        F.xxhash64("text").alias("version"),
        F.regexp_extract_all(plain, F.lit(f"[^{NO_TERM}]+"), 0).alias("words"),
    ).distinct()
    chunks = -(-words.count() // ITEMS_TOGETHER) or 1
    asked = materialize(
        words.withColumn("chunk", F.pmod(F.xxhash64("item_id", "version"), F.lit(chunks)).cast("int"))
        .select("chunk", "item_id", "version", F.explode("words").alias("term"))
        .groupBy("chunk", "item_id", "version", "term")
        .agg(F.count("*").alias("times"))
    )
    postings = index.where("kind = 'terms'").select("block", "term", "docs", "numbers")
    held = postings.join(asked.select("term").distinct(), "term", "left_semi")
    frequencies = held.groupBy("term").agg(F.sum(F.length("docs") / 4).cast("long").alias("df"))
    weight = F.floor(1000 * F.log(F.lit(2.0 * documents + 2) / (2 * F.col("df") + 1)))
    use = F.struct("item_id", "version", (F.col("times") * weight).alias("weight"))
    uses = asked.join(frequencies, "term").groupBy("chunk", "term").agg(F.collect_list(use).alias("uses"))
    lists = held.join(uses, "term").select("block", "chunk", "docs", "numbers", "uses")
    blocks = index.where("kind = 'documents'").select(
        "block", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))).alias("chunk"), "docs", "numbers",
        F.lit(None).cast(lists.schema["uses"].dataType).alias("uses"),
    )
    found = (
        lists.unionByName(blocks)
        .groupBy("block", "chunk")
        .applyInArrow(lambda rows: _search_block(rows, documents, terms, k), "item_id long, version long, doc_id long, score long")
    )
    best = Window.partitionBy("item_id", "version").orderBy(F.col("score").desc(), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "doc_id", "score")


def benchmark_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that share most with each ``benchmark`` item."""
    index = build_index(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return search(index, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
