"""Shared steps of the operators on embeddings: which vectors count, and how they fall into cells."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HASH_BITS = 30


def usable(vector: Column) -> Column:
    """True for vectors with finite numbers only, not all of them zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Equally long vectors as the rows of a matrix of doubles."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1) if len(column) else np.empty((0, 1))


def unit(x: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; very large and very small numbers are scaled first."""
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def with_hashes(vectors: DataFrame, trees: int, seed: int = 5) -> DataFrame:
    """Adds ``hashes``: for each tree, ``HASH_BITS`` bits that say on which side of random planes a vector lies."""
    schema = ", ".join(f"`{n}` {t}" for n, t in vectors.dtypes)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes = None
        for batch in batches:
            x = matrix(batch["embedding"])
            if planes is None:
                planes = np.random.default_rng(seed).standard_normal((x.shape[1], trees * HASH_BITS))
            sides = (x @ planes > 0).reshape(len(x), trees, HASH_BITS)
            hashes = sides @ (1 << np.arange(HASH_BITS)[::-1])
            column = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * trees, hashes.reshape(-1))
            yield pa.record_batch([*batch.columns, column], [*batch.schema.names, "hashes"])

    return vectors.mapInArrow(hashed, f"{schema}, hashes array<long>")


def in_cells(vectors: DataFrame, bits: int) -> DataFrame:
    """One row per vector and tree, with ``tree, hash`` and the ``cell`` that the hash's first bits name."""
    placed = vectors.select("*", F.posexplode("hashes").alias("tree", "hash"))
    return placed.withColumn("cell", F.shiftright("hash", HASH_BITS - bits))


def cell_bits(rows: int, cell_rows: int) -> int:
    """How many bits leave about ``cell_rows`` of ``rows`` in a cell."""
    return min(HASH_BITS, max(0, int(np.ceil(np.log2(max(rows, 1) / cell_rows)))))
