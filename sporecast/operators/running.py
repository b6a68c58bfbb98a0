"""Running totals over a whole table in sorted order, without one task seeing all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sporecast.functions.columns import col
from sporecast.session import materialize


def totals_before(df: DataFrame, order: str, columns: Sequence[str]) -> DataFrame:
    """Adds ``<column>_before``: the column's sum over all rows with a smaller ``order``, which must be unique.

    Rows are sorted into ranges.  Only the sums of whole ranges, one row per
    task, are added up across ranges; the rest happens inside each range.
    """
    # The exchange deals rows to partitions by range, and its partition number names the range.
    ranged = materialize(df.repartitionByRange(col(order)).withColumn("_range", F.spark_partition_id()))
    sums = ranged.groupBy("_range").agg(*[F.sum(col(c)).alias(c) for c in columns])
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    bases = sums.select(
        "_range", *[F.coalesce(F.sum(col(c)).over(earlier), F.lit(0)).alias(f"_base{i}") for i, c in enumerate(columns)]
    )
    within = Window.partitionBy("_range").orderBy(col(order)).rowsBetween(Window.unboundedPreceding, -1)
    inside = [F.coalesce(F.sum(col(c)).over(within), F.lit(0)) + F.col(f"_base{i}") for i, c in enumerate(columns)]
    joined = ranged.join(F.broadcast(bases), "_range")
    return joined.select(*[col(c) for c in df.columns], *[x.alias(f"{c}_before") for x, c in zip(inside, columns)])
