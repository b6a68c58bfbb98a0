"""Probabilities that never fall as a score grows, fitted to observed outcomes."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

from sporecast.functions.columns import col

_BAND = "low double, high double, n long, hits long"


def _pool(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Joins neighbouring bands of a sorted partition until the share of hits rises strictly."""
    bands: list[list] = []
    for batch in batches:
        for low, high, n, hits in zip(batch["low"], batch["high"], batch["n"].tolist(), batch["hits"].tolist()):
            # Shares are compared as whole numbers, so equal ones are always joined.
            while bands and bands[-1][3] * n >= hits * bands[-1][2]:
                low, _, n_before, hits_before = bands.pop()
                n, hits = n + n_before, hits + hits_before
            bands.append([low, high, n, hits])
    yield pd.DataFrame(bands, columns=["low", "high", "n", "hits"])


def rising_bands(counts: DataFrame, score: str, n: str, hits: str) -> DataFrame:
    """The bands of scores in which the least-squares rising fit of ``hits`` per row is constant.

    ``counts`` has one row per ``score``, with its rows and those among them
    that are hits.  Returns ``band`` (from 1), ``low``, ``high``, ``n`` and ``hits``;
    no rows for none.  Score ranges are pooled side by side, and one task then
    pools the bands that are left.  These are few: their shares of hits all
    differ and rise within a range, so N rows leave in the order of N^(2/3) bands at the very most.
    """
    single = counts.select(col(score).alias("low"), col(score).alias("high"), col(n).alias("n"), col(hits).alias("hits"))
    ranged = single.repartitionByRange("low").sortWithinPartitions("low").mapInPandas(_pool, _BAND)

    def numbered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for bands in _pool(batches):
            bands.insert(0, "band", range(1, len(bands) + 1))
            yield bands

    return ranged.repartition(1).sortWithinPartitions("low").mapInPandas(numbered, f"band int, {_BAND}")
