"""Cleaning jobs on the specimen table.

Each function takes ``(spark, data_dir)`` and returns the cleaned table or a
description of it.  They run on every delivered row (repeats included), the
way a cleaning step sees a freshly landed table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sporecast.functions.columns import col
from sporecast.operators import cleaning
from sporecast.plans.specimens import FEATURES, ID, LABEL, TRAITS, read_table
from sporecast.session import new_job_dir

# Columns the cleaning job removes by name: stalk_root is mostly "?", notes is free text.
DROPPED_BY_NAME = ("stalk_root", "notes")


def _specimens(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "specimens")


def drop_named_columns(spark: SparkSession, data_dir: str, names=(*DROPPED_BY_NAME, "no_such_column")) -> DataFrame:
    """Specimens without the named columns; absent names are ignored."""
    return cleaning.drop_columns(_specimens(spark, data_dir), names)


def drop_constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Specimens without the columns that hold at most one distinct non-null value."""
    return cleaning.drop_constant_columns(_specimens(spark, data_dir))


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Specimen rows with the label and every model feature present."""
    keep = [ID, "site_id", LABEL, *FEATURES]
    df = _specimens(spark, data_dir).select(*[col(c) for c in keep])
    return cleaning.drop_missing_rows(df)


def fill_with_constant(spark: SparkSession, data_dir: str, value: str = "Unknown") -> DataFrame:
    """Label, traits and spot count with every missing cell set to ``value``."""
    df = _specimens(spark, data_dir).select(ID, "ingested_at", LABEL, *TRAITS, "spot_count")
    return cleaning.fill_constant(df, value, [LABEL, *TRAITS, "spot_count"])


def _numeric_fill(spark: SparkSession, data_dir: str, method) -> DataFrame:
    df = _specimens(spark, data_dir).select(ID, "ingested_at", "cap_diameter", "spot_count", LABEL)
    return method(df, ["cap_diameter", "spot_count"])


def fill_with_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap diameter and spot count with gaps filled by the column mean."""
    return _numeric_fill(spark, data_dir, cleaning.fill_mean)


def fill_with_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap diameter and spot count with gaps filled by the exact column median."""
    return _numeric_fill(spark, data_dir, cleaning.fill_median)


def fill_with_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every specimen column with gaps filled by its most frequent value."""
    return cleaning.fill_mode(_specimens(spark, data_dir))


def approx_median_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate medians of cap diameter and spot count, and how many gaps each fills.

    Quantile sketches merge per partition, so the job needs no sort and
    no per-value state, whatever the table size.
    """
    df = _specimens(spark, data_dir)
    cols = ["cap_diameter", "spot_count"]
    medians = cleaning.column_approx_medians(df, cols)
    gaps = df.agg(*[F.count_if(cleaning.is_missing(df, c)).alias(c) for c in cols]).collect()[0]
    return spark.createDataFrame(
        [(c, medians[c], int(gaps[c])) for c in cols],
        "column_name string, fill_value double, filled_rows bigint",
    )


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column: distinct values, nulls, constant flag and cumulative rows with a null."""
    return cleaning.cleaning_report(_specimens(spark, data_dir))


def clean_specimens(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """Drop stalk_root and notes, then constant columns, then rows with a missing value.

    What was dropped is written to ``report_dir`` as a table of one row:
    ``dropped_columns, constant_columns, dropped_rows``.
    """
    result = cleaning.clean(
        _specimens(spark, data_dir),
        columns_to_drop=DROPPED_BY_NAME,
        remove_constants=True,
        missing_value_strategy="drop_row",
    )
    report = spark.createDataFrame(
        [(list(result.dropped_columns), list(result.constant_columns), result.dropped_rows)],
        "dropped_columns array<string>, constant_columns array<string>, dropped_rows bigint",
    )
    report.coalesce(1).write.mode("overwrite").parquet(report_dir or new_job_dir(spark, "cleaning_report"))
    return result.table
