"""Nearest neighbours by cosine with a forest of sorted hash strings.

Each tree sorts all vectors by a long string of hash bits.  A query first
descends to where its own string would stand in every tree and scores the
vectors around.  What it finds says how far to ascend: a vector nearer than
the worst one found shares each bit with a known chance, so all trees go up
together until a missing neighbour would be unlikely, and every vector below
is scored.  Queries with close neighbours stop early; others see more rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sporecast.llm.vectors import HASH_BITS, cell_bits, in_cells, unit, usable, with_hashes
from sporecast.session import materialize

TREES = 16
CELL_ROWS = 4000
#: Vectors scored on either side of a query's place before it ascends.
FIRST_LOOK = 100
#: Accepted chance that a neighbour shares no long enough string in any tree.
MISS = 0.05
FOUND = "query_id long, vec_id long, score double"


def _best(k: int):
    """Scores each query of a cell against the cell's vectors that share its first ``level`` bits."""

    def search(index: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(index) and len(queries):
            index = index.sort_values("hash")
            hashes, ids = index["hash"].to_numpy(), index["vec_id"].to_numpy()
            x = unit(np.stack(index["embedding"]).astype(np.float64))
            q = unit(np.stack(queries["vector"]).astype(np.float64))
            for own, place, level, vector in zip(queries["query_id"], queries["place"], queries["level"], q, strict=True):
                if level < 0:
                    at = int(np.searchsorted(hashes, place))
                    low, high = max(0, at - FIRST_LOOK), at + FIRST_LOOK
                else:
                    shift = HASH_BITS - level
                    low, high = np.searchsorted(hashes, [place >> shift << shift, ((place >> shift) + 1) << shift])
                near, scores = ids[low:high], x[low:high] @ vector
                scores[near == own] = -2
                if len(near) > k:
                    top = np.flatnonzero(scores >= np.partition(scores, -k)[-k] - 1e-9)
                else:
                    top = np.arange(len(near))
                # Equal vectors must get equal scores, so the last digits are summed row by row.
                exact = (x[low:high][top] * vector).sum(axis=1)
                first = [i for i in np.lexsort((near[top], -exact)) if near[top[i]] != own][:k]
                out.append(pd.DataFrame({"query_id": own, "vec_id": near[top[first]], "score": exact[first]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})

    return search


def nearest(vectors: DataFrame, is_query: str, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each row that meets ``is_query``, its ``k`` nearest other rows.

    Ties go to the smaller ``vec_id``.  Unusable vectors (null, zero, or with
    null or non-finite numbers) and null ids take no part.  Repeated rows count
    once; rows that share an id never find each other.
    """
    rows = vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
    rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").distinct()
    hashed = materialize(with_hashes(rows, TREES))
    bits = cell_bits(hashed.count(), CELL_ROWS)
    placed = in_cells(hashed, bits).drop("hashes")
    # A cell of many like vectors is searched in several parts.
    parts = placed.groupBy("tree", "cell").agg(F.ceil(F.count("*") / (2 * CELL_ROWS)).cast("int").alias("parts"))
    index = placed.join(parts, ["tree", "cell"]).withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts").cast("int"))
    queries = hashed.where(is_query).withColumnRenamed("vec_id", "query_id")

    def search(levelled: DataFrame) -> DataFrame:
        """``levelled``: queries with a ``level``; one above the cells goes to every cell below it."""
        above = F.greatest(F.lit(0), F.lit(bits) - F.when(F.col("level") < 0, bits).otherwise(F.col("level")))
        first = F.expr("shiftleft(shiftright(cell, above), above)")
        spread = (
            in_cells(levelled, bits)
            .withColumn("above", above)
            .withColumn("cell", F.explode(F.sequence(first, first + F.expr("shiftleft(1L, above)") - 1)))
            .join(parts, ["tree", "cell"])
            .select("query_id", "embedding", "hash", "level", "tree", "cell", F.explode(F.expr("sequence(0, parts - 1)")).alias("part"))
        )
        spread = spread.toDF("query_id", "vector", "place", "level", "in_tree", "in_cell", "in_part")
        cells = index.groupBy("tree", "cell", "part").cogroup(spread.groupBy("in_tree", "in_cell", "in_part"))
        found = cells.applyInPandas(_best(k), FOUND)
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        scored = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
        return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    seen = search(queries.withColumn("level", F.lit(-1)))
    worst = seen.groupBy("query_id").agg(F.min("score").alias("score"), F.count("*").alias("n"))
    same_side = 1 - F.acos(F.greatest(F.lit(-1.0), F.least(F.col("score"), F.lit(1 - 1e-12)))) / np.pi
    level = F.floor(F.log(F.lit(1 - MISS ** (1 / TREES))) / F.log(same_side))
    level = F.when(F.col("n") < k, 0).otherwise(F.least(level, F.lit(HASH_BITS)))
    levels = materialize(worst.select("query_id", level.cast("int").alias("level")))
    ascended = search(queries.join(levels, "query_id", "left").withColumn("level", F.coalesce("level", F.lit(0))))
    return ascended.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 nearest rows of ``embeddings`` for every row whose id is divisible by 50."""
    return nearest(spark.read.parquet(f"{data_dir}/embeddings.parquet"), "vec_id % 50 = 0")
