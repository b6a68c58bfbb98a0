"""Finds near-duplicate embeddings within each label.

Vectors meet where random planes leave them in one cell, in enough tables that
a pair at the limit is almost never apart in all of them.  Within a cell,
binary codes of randomly rotated vectors estimate inner products without bias;
each code stores how well it fits its vector, which corrects the estimate and
bounds its error.  Only pairs that may reach the limit are computed exactly.
Links are counted where they are found, never written out pair by pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sporecast.llm.components import connected_components
from sporecast.llm.vectors import HASH_BITS, cell_bits, in_cells, matrix, unit, usable, with_hashes
from sporecast.session import materialize

LEAST_COSINE = 0.93
CELL_ROWS = 1000
PART_ROWS = 2000
#: Accepted chance that a pair at the limit shares no cell.
MISS = 1e-4
CODE_BITS = 256
#: Standard errors that an estimate may be off.
CONFIDENCE = 5.0


@lru_cache(maxsize=4)
def rotation(size: int, seed: int = 11) -> np.ndarray:
    """Turns vectors of ``size`` numbers into ``CODE_BITS`` (or ``size``, if more) by a random rotation."""
    wide = max(size, CODE_BITS)
    return np.linalg.qr(np.random.default_rng(seed).standard_normal((wide, wide)))[0][:size].astype(np.float32)


def encode(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The codes of unit vectors, one bit for each number of the rotated vector, and how well each fits its vector."""
    turned = x.astype(np.float32) @ rotation(x.shape[1])
    return np.packbits(turned > 0, axis=1), np.abs(turned).sum(axis=1) * np.float32(turned.shape[1] ** -0.5)


def may_link(x: np.ndarray, codes: np.ndarray, fit: np.ndarray, least: float) -> np.ndarray:
    """Which pairs of a unit vector and a code may have a cosine of ``least`` or more.

    Codes are turned back first, so that a pair costs no more than the vectors' own size.
    """
    turn = rotation(x.shape[1])
    wide = turn.shape[1]
    signs = np.unpackbits(codes, axis=1, count=wide).astype(np.float32) * 2 - 1
    back = (signs @ turn.T) * np.float32(wide**-0.5)
    estimate = x.astype(np.float32) @ back.T / fit
    return estimate + CONFIDENCE * np.sqrt(np.maximum(1 - fit**2, 0) / fit**2 / (wide - 1)) >= least


def with_codes(vectors: DataFrame) -> DataFrame:
    """Adds each vector's ``code`` and its correction factor ``fit``."""
    schema = ", ".join(f"`{n}` {t}" for n, t in vectors.dtypes)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                codes, fit = encode(unit(matrix(batch["embedding"])))
                columns = [*batch.columns, pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(fit, pa.float32())]
                yield pa.record_batch(columns, [*batch.schema.names, "code", "fit"])

    return vectors.mapInArrow(encoded, f"{schema}, code binary, fit float")


def _local_roots(n: int, ones: np.ndarray, others: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes, one node that stands for all it is linked with."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[ones], root[others])
        new = root.copy()
        np.minimum.at(new, root[ones], low)
        np.minimum.at(new, root[others], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _linked(least: float):
    """``node, links, root`` of the vectors of two parts of a cell (or of one with itself)."""

    def link(group: pa.Table) -> pa.Table:
        low, high, table = (group[c][0].as_py() for c in ("low", "high", "tree"))
        part, node, copies = (group[c].to_numpy() for c in ("part", "node", "copies"))
        x = unit(matrix(group["embedding"]))
        before = np.stack(group["cells"].to_numpy())[:, :table]
        ones, others = np.flatnonzero(part == low), np.flatnonzero(part == high)
        codes = np.frombuffer(b"".join(group["code"].to_pylist()), np.uint8).reshape(len(x), -1)
        i, j = np.nonzero(may_link(x[ones], codes[others], group["fit"].to_numpy()[others], least))
        i, j = ones[i], others[j]
        if low == high:
            i, j = i[i < j], j[i < j]
        linked = np.zeros(len(i), dtype=bool)
        for at in range(0, len(i), 1 << 16):
            a, b = i[at : at + (1 << 16)], j[at : at + (1 << 16)]
            linked[at : at + (1 << 16)] = (x[a] * x[b]).sum(axis=1) >= least
            linked[at : at + (1 << 16)] &= ~(before[a] == before[b]).any(axis=1)  # an earlier table has counted them
        i, j = i[linked], j[linked]
        links = np.bincount(i, copies[j], len(x)) + np.bincount(j, copies[i], len(x))
        root, some = node[_local_roots(len(x), i, j)], links > 0
        return pa.table({"node": node[some], "links": links[some].astype(np.int64), "root": root[some]})

    return link


def near_vectors(vectors: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row.

    Vectors link if their labels are equal and not null and their cosine is at
    least ``least``.  Equal vectors are compared once, with their number.
    Unusable vectors (null, zero, or with null or non-finite numbers) link with
    nothing.  Rows that repeat an id stay and link by their own vectors.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", "embedding")
    node = F.when(usable(F.col("embedding")) & F.col("label").isNotNull(), F.xxhash64("label", "embedding"))
    rows = rows.withColumn("node", node)
    distinct = (
        rows.where("node is not null")
        .groupBy("node", "label", "embedding")
        .agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
    )
    distinct = materialize(with_codes(distinct))
    largest = distinct.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    bits = cell_bits(largest, CELL_ROWS)
    together = (1 - np.arccos(least) / np.pi) ** bits
    tables = 1 if bits == 0 else int(np.ceil(np.log(MISS) / np.log(1 - together)))

    hashed = with_hashes(distinct.select("node", "label", "embedding", "copies", "code", "fit"), tables)
    placed = in_cells(hashed, bits).withColumn("cells", F.transform("hashes", lambda h: F.shiftright(h, HASH_BITS - bits)))
    keys = ["label", "tree", "cell"]
    parts = placed.groupBy(*keys).agg(F.ceil(F.count("*") / PART_ROWS).cast("int").alias("parts"))
    dealt = placed.join(parts, keys).withColumn("part", F.pmod(F.xxhash64("node", F.lit(1)), "parts").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
    dealt = dealt.select(
        *keys, "node", "copies", "embedding", "code", "fit", "cells", "part",
        F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
    )
    found = materialize(
        dealt.groupBy(*keys, "low", "high").applyInArrow(_linked(least), "node long, links long, root long")
    )

    groups = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = (
        distinct.select("node", "copies", "first_id")
        .join(counts, "node", "left")
        .join(groups, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    first = nodes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    known = nodes.join(first, "component").select(
        "node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"
    )
    component = F.coalesce("component_id", "vec_id")
    return rows.join(known, "node", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near duplicates among all rows of ``embeddings`` with equal labels."""
    return near_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
