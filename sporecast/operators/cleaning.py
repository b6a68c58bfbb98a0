"""Column and row cleaning: drops, constant columns and imputation.

Every statistic is computed in as few passes as possible and only the
statistics (one value per column) reach the driver; the table itself is then
rewritten by one ``select`` or ``filter``.

NaN counts as missing everywhere.  Column names are matched exactly
(case-sensitive), unlike Spark's default resolution.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sporecast.functions.columns import col, is_missing, nan_to_null
from sporecast.operators.running import totals_before

__all__ = ["is_missing"]

log = logging.getLogger(__name__)

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
_FLOATING = (T.FloatType, T.DoubleType)
STRATEGIES = ("drop_row", "fill")


def _value(df: DataFrame, name: str) -> Column:
    """The column with NaN turned into NULL."""
    if isinstance(df.schema[name].dataType, _FLOATING):
        return nan_to_null(col(name))
    return col(name)


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop columns by exact name; names that are absent are ignored."""
    drop = set(names)
    return df.select(*[col(c).alias(c) for c in df.columns if c not in drop])


def constant_columns(df: DataFrame, columns: Sequence[str] | None = None) -> list[str]:
    """Columns with fewer than two distinct non-null values (NaN is null).

    One global aggregate of min and max per column: a column is constant
    exactly when its non-null min equals its max, or it has no value at all.
    """
    columns = list(df.columns if columns is None else columns)
    if not columns:
        return []
    stats = df.agg(
        *[F.min(_value(df, c)).alias(f"mn{i}") for i, c in enumerate(columns)],
        *[F.max(_value(df, c)).alias(f"mx{i}") for i, c in enumerate(columns)],
    ).collect()[0]
    return [c for i, c in enumerate(columns) if stats[f"mn{i}"] is None or stats[f"mn{i}"] == stats[f"mx{i}"]]


def drop_constant_columns(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop every column (of ``columns``, default all) with at most one distinct non-null value."""
    return drop_columns(df, constant_columns(df, columns))


def drop_missing_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Keep rows with no NULL (or NaN) in ``columns`` (default: every column)."""
    columns = list(df.columns if columns is None else columns)
    keep = F.lit(True)
    for c in columns:
        keep = keep & ~is_missing(df, c)
    return df.where(keep)


def _fill_type(dtype: T.DataType, fill) -> T.DataType:
    """The narrowest type that holds both the column's values and the fill."""
    if isinstance(fill, bool):
        return dtype if isinstance(dtype, T.BooleanType) else T.StringType()
    if isinstance(fill, int):
        return dtype if isinstance(dtype, _NUMERIC) else T.StringType()
    if isinstance(fill, float):
        if isinstance(dtype, _FLOATING):
            return dtype
        return T.DoubleType() if isinstance(dtype, _NUMERIC) else T.StringType()
    return dtype if isinstance(dtype, T.StringType) else T.StringType()


def _widened(df: DataFrame, name: str, fill) -> tuple[Column, T.DataType]:
    dtype = df.schema[name].dataType
    target = _fill_type(dtype, fill)
    if dtype == target:
        return _value(df, name), dtype
    return _value(df, name).cast(target), target


def columns_with_gaps(df: DataFrame, columns: Sequence[str] | None = None) -> list[str]:
    """The columns that have a missing cell."""
    columns = list(df.columns if columns is None else columns)
    if not columns:
        return []
    counts = df.agg(*[F.count_if(is_missing(df, c)).alias(f"n{i}") for i, c in enumerate(columns)]).first()
    return [c for c, n in zip(columns, counts, strict=True) if n]


def fill_constant(df: DataFrame, value, columns: Sequence[str] | None = None) -> DataFrame:
    """Fill every missing cell of ``columns`` with one constant.

    A column whose type cannot hold the constant is widened (to double for a
    fractional number, to string for text).  Named columns always are, so
    their types do not depend on the rows; when none are named, columns
    without missing cells keep their type.
    """
    if columns is None:
        columns = columns_with_gaps(df)
    out = []
    for c in df.columns:
        if c in columns:
            expr, target = _widened(df, c, value)
            fill = F.lit(str(value)) if isinstance(target, T.StringType) else F.lit(value).cast(target)
            out.append(F.coalesce(expr, fill).alias(c))
        else:
            out.append(col(c).alias(c))
    return df.select(*out)


def numeric_columns(df: DataFrame, columns: Sequence[str] | None = None) -> list[str]:
    columns = list(df.columns if columns is None else columns)
    return [c for c in columns if isinstance(df.schema[c].dataType, _NUMERIC)]


def _fill_with(df: DataFrame, fills: dict[str, object], as_double: bool) -> DataFrame:
    out = []
    for c in df.columns:
        if c in fills:
            base = _value(df, c).cast("double") if as_double else _value(df, c)
            fill = F.lit(fills[c])
            out.append((F.coalesce(base, fill.cast("double") if as_double else fill.cast(df.schema[c].dataType))).alias(c))
        else:
            out.append(col(c).alias(c))
    return df.select(*out)


def column_means(df: DataFrame, columns: Sequence[str] | None = None) -> dict[str, float | None]:
    cols = numeric_columns(df, columns)
    row = df.agg(*[F.avg(_value(df, c).cast("double")).alias(f"m{i}") for i, c in enumerate(cols)]).collect()[0] if cols else {}
    return {c: row[f"m{i}"] for i, c in enumerate(cols)}


def _values_at(df: DataFrame, cols: Sequence[str], ranges: Sequence, places: Sequence[int]) -> list[float | None]:
    """The values at ``places`` (from 0) when the sorted values of all ``cols`` are laid end to end.

    Only the values within a column's range are told apart, those below and
    above it being counted together; a place among these gives None.
    """
    long = df.select(
        F.inline(
            F.array(
                *[F.struct(F.lit(i).alias("i"), (_value(df, c).cast("double") + 0.0).alias("v")) for i, c in enumerate(cols)]
            )
        )
    ).where("v IS NOT NULL")
    low = F.array(*[F.lit(low) for low, _ in ranges])[F.col("i")]
    high = F.array(*[F.lit(high) for _, high in ranges])[F.col("i")]
    side = F.when(F.col("v") < low, -1).when(F.col("v") > high, 1).otherwise(0)
    at = F.struct("i", side.alias("side"), F.when(side == 0, F.col("v")).alias("v"))
    counted = totals_before(long.groupBy(at.alias("at")).agg(F.count(F.lit(1)).alias("n")), "at", ["n"])
    holds = [(F.col("n_before") <= place) & (F.col("n_before") + F.col("n") > place) for place in places]
    return list(counted.agg(*[F.max(F.when(h, F.col("at.v"))).alias(f"p{j}") for j, h in enumerate(holds)]).first())


def column_medians(df: DataFrame, columns: Sequence[str] | None = None, accuracy: int = 10_000) -> dict[str, float | None]:
    """Exact medians (the mean of the two middle values for an even count).

    A quantile sketch proposes a narrow range around each column's middle, and
    only the values in it are ranked.  The counts decide: should a middle lie
    outside its range, all values are ranked.  Columns without values have no median.
    """
    cols = numeric_columns(df, columns)
    medians: dict[str, float | None] = {c: None for c in cols}
    if not cols:
        return medians
    margin = min(0.5, 2 / accuracy)
    around = F.array(F.lit(0.5 - margin), F.lit(0.5 + margin))
    numbers = [_value(df, c).cast("double") for c in cols]
    stats = df.agg(
        *[F.count(v).alias(f"n{i}") for i, v in enumerate(numbers)],
        *[F.percentile_approx(v, around, accuracy).alias(f"r{i}") for i, v in enumerate(numbers)],
    ).first()
    filled = [i for i in range(len(cols)) if stats[f"n{i}"]]
    if not filled:
        return medians
    places, start = [], 0
    for i in filled:
        n = stats[f"n{i}"]
        places += [start + (n - 1) // 2, start + n // 2]
        start += n
    names = [cols[i] for i in filled]
    found = _values_at(df, names, [stats[f"r{i}"] for i in filled], places)
    if None in found:
        found = _values_at(df, names, [(-math.inf, math.inf)] * len(names), places)
    return medians | {c: (found[2 * j] + found[2 * j + 1]) / 2 for j, c in enumerate(names)}


def column_approx_medians(df: DataFrame, columns: Sequence[str] | None = None, accuracy: int = 10_000) -> dict[str, float | None]:
    """Medians from mergeable quantile sketches: rank error at most n / accuracy."""
    cols = numeric_columns(df, columns)
    row = (
        df.agg(*[F.percentile_approx(_value(df, c).cast("double"), 0.5, accuracy).alias(f"m{i}") for i, c in enumerate(cols)]).collect()[0]
        if cols
        else {}
    )
    return {c: row[f"m{i}"] for i, c in enumerate(cols)}


def fill_mean(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Fill numeric columns with their mean (as double); others keep their nulls."""
    return _fill_with(df, column_means(df, columns), as_double=True)


def fill_median(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Fill numeric columns with their exact median (as double)."""
    return _fill_with(df, column_medians(df, columns), as_double=True)


def _type_family(dtype: T.DataType) -> str:
    return dtype.simpleString()


def column_modes(df: DataFrame, columns: Sequence[str] | None = None) -> dict[str, object]:
    """Most frequent non-null value per column; ties go to the smallest value.

    Columns of one type are unpivoted together, counted per (column, value)
    with map-side combine, and reduced per column by a min over
    (-count, value) - so even a column of unique values never lands whole in
    one task.
    """
    columns = list(df.columns if columns is None else columns)
    families: dict[str, list[str]] = {}
    for c in columns:
        families.setdefault(_type_family(df.schema[c].dataType), []).append(c)
    modes: dict[str, object] = {c: None for c in columns}
    for cols in families.values():
        long = df.select(*[_value(df, c).alias(c) for c in cols]).unpivot(
            ids=[], values=cols, variableColumnName="column_name", valueColumnName="value"
        )
        counts = long.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
        best = counts.groupBy("column_name").agg(F.min(F.struct((-F.col("n")).alias("k"), F.col("value").alias("v"))).alias("b"))
        for r in best.collect():
            modes[r["column_name"]] = r["b"]["v"]
    return modes


def fill_mode(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Fill each column's missing cells with its mode; types do not change.

    Only columns with gaps have their values counted.
    """
    modes = {c: m for c, m in column_modes(df, columns_with_gaps(df, columns)).items() if m is not None}
    out = []
    for c in df.columns:
        if c in modes:
            out.append(F.coalesce(_value(df, c), F.lit(modes[c]).cast(df.schema[c].dataType)).alias(c))
        else:
            out.append(col(c).alias(c))
    return df.select(*out)


def distinct_counts(df: DataFrame, columns: Sequence[str] | None = None) -> dict[str, int]:
    """Exact distinct non-null values per column (NaN is null), in one pass per type."""
    columns = list(df.columns if columns is None else columns)
    families: dict[str, list[str]] = {}
    for c in columns:
        families.setdefault(_type_family(df.schema[c].dataType), []).append(c)
    out = {c: 0 for c in columns}
    for cols in families.values():
        long = df.select(*[_value(df, c).alias(c) for c in cols]).unpivot(
            ids=[], values=cols, variableColumnName="column_name", valueColumnName="value"
        )
        distinct = long.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.lit(1).alias("_x"))
        for r in distinct.groupBy("column_name").count().collect():
            out[r["column_name"]] = int(r["count"])
    return out


def cleaning_report(df: DataFrame) -> DataFrame:
    """One row per column: position, distinct values, nulls, constant flag and
    ``rows_with_null`` - rows with a null in this or any earlier column."""
    columns = df.columns
    # Position of a row's first missing cell: it has a null at or before
    # column i exactly when this position is <= i.
    first_missing = F.coalesce(*[F.when(is_missing(df, c), F.lit(i)) for i, c in enumerate(columns)], F.lit(len(columns)))
    probe = df.select(first_missing.alias("_first"), *[is_missing(df, c).alias(f"_m{i}") for i, c in enumerate(columns)])
    aggs = []
    for i in range(len(columns)):
        aggs.append(F.count_if(F.col(f"_m{i}")).alias(f"n{i}"))
        aggs.append(F.count_if(F.col("_first") <= i).alias(f"r{i}"))
    stats = probe.agg(*aggs).collect()[0]
    distinct = distinct_counts(df)
    rows = [
        (c, i + 1, distinct[c], int(stats[f"n{i}"]), distinct[c] < 2, int(stats[f"r{i}"]))
        for i, c in enumerate(columns)
    ]
    return df.sparkSession.createDataFrame(
        rows,
        "column_name string, position int, distinct_values bigint, null_count bigint, constant boolean, rows_with_null bigint",
    )


@dataclass(frozen=True)
class CleaningResult:
    """The cleaned table and what cleaning removed."""

    table: DataFrame
    dropped_columns: tuple[str, ...]
    constant_columns: tuple[str, ...]
    dropped_rows: int | None


def clean(
    df: DataFrame,
    columns_to_drop: Sequence[str] = (),
    remove_constants: bool = True,
    missing_value_strategy: str | None = None,
    fill_value=None,
    constant_candidates: Sequence[str] | None = None,
    missing_subset: Sequence[str] | None = None,
    count_dropped_rows: bool = True,
) -> CleaningResult:
    """Drop named columns, then constant columns, then handle missing values.

    ``missing_value_strategy`` is ``None``, ``"drop_row"`` or ``"fill"``; with
    ``"fill"``, ``fill_value`` is ``"mean"``, ``"median"``, ``"mode"`` or a
    constant (required).
    """
    if missing_value_strategy not in (None, *STRATEGIES):
        raise ValueError(f"missing_value_strategy must be one of {STRATEGIES} or None, got {missing_value_strategy!r}")
    if missing_value_strategy == "fill" and fill_value is None:
        raise ValueError("the 'fill' strategy needs a fill_value")
    dropped = tuple(c for c in columns_to_drop if c in df.columns)
    out = drop_columns(df, columns_to_drop)
    constants: tuple[str, ...] = ()
    if remove_constants:
        candidates = [c for c in (constant_candidates or out.columns) if c in out.columns]
        constants = tuple(constant_columns(out, candidates))
        out = drop_columns(out, constants)
    dropped_rows = None
    if missing_value_strategy == "drop_row":
        subset = [c for c in (missing_subset or out.columns) if c in out.columns]
        kept = drop_missing_rows(out, subset)
        if count_dropped_rows:
            dropped_rows = int(out.agg(F.count_if(~_all_present(out, subset))).collect()[0][0])
        out = kept
    elif missing_value_strategy == "fill":
        if fill_value == "mean":
            out = fill_mean(out)
        elif fill_value == "median":
            out = fill_median(out)
        elif fill_value == "mode":
            out = fill_mode(out)
        else:
            out = fill_constant(out, fill_value)
    log.info("cleaning dropped columns %s, constant columns %s, rows %s", dropped, constants, dropped_rows)
    return CleaningResult(out, dropped, constants, dropped_rows)


def _all_present(df: DataFrame, columns: Sequence[str]) -> Column:
    keep = F.lit(True)
    for c in columns:
        keep = keep & ~is_missing(df, c)
    return keep
