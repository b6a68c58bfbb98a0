"""Specimen-table summaries: the current table and sketch-based statistics.

The sketches are mergeable per partition, so a site or value holding a third
of all rows is pre-aggregated on the map side and never lands whole in one
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sporecast.functions.columns import utc_month
from sporecast.operators import training
from sporecast.plans.specimens import ID, TRAITS, latest_versions, read_table
from sporecast.session import new_job_dir

# log2 of the register count of the distinct-count sketches.
SKETCH_LG_K = 12
# Values at least this share of a trait's non-null cells are frequent.
FREQUENT_SHARE = 0.01


def current_specimens(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """One row per specimen: its latest delivery, written as a table keyed by specimen_id.

    The table is hash-partitioned on specimen_id and sorted within files, so
    a lookup by id touches one file and Parquet row-group statistics skip
    the rest.
    """
    current = latest_versions(read_table(spark, data_dir, "specimens"))
    path = output_dir or new_job_dir(spark, "current_specimens")
    current.repartition(ID).sortWithinPartitions(ID).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def approx_specimens_per_site_month(spark: SparkSession, data_dir: str, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct specimens per site and UTC month of observation.

    Uses HyperLogLog sketches that stay small for small groups (they hold the
    few hashes themselves until they fill up), so millions of (site, month)
    groups of a few rows cost little, while a site holding a tenth of all
    rows still gets a sketch of at most 2^lg_k registers (relative standard
    error about 1.04 / sqrt(2^lg_k), 1.6% for the default).
    """
    df = read_table(spark, data_dir, "specimens")
    return df.groupBy("site_id", utc_month(F.col("observed_at")).alias("month")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(ID, lg_k)).cast("double").alias("approx_specimens")
    )


def approx_value_frequencies(spark: SparkSession, data_dir: str, share: float = FREQUENT_SHARE) -> DataFrame:
    """Each trait's frequent codes (at least ``share`` of its non-null cells) with their counts.

    Counts per (trait, code) are aggregated map-side, so the shuffle carries
    one partial count per code and partition; the reported counts are exact,
    well inside any error bound.
    """
    df = read_table(spark, data_dir, "specimens").withColumn("_none", F.lit(None).cast("string"))
    long = training.long_form(df, "_none", TRAITS).where(F.col("value").isNotNull())
    counts = long.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("approx_count"))
    total = F.sum("approx_count").over(Window.partitionBy("feature"))
    counts = counts.withColumn("_n", total)
    return counts.where(F.col("approx_count") >= F.lit(share) * F.col("_n")).select("feature", "value", "approx_count")


def label_corrections_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site: specimens, how many were corrected after landing, and how many
    corrections changed the edibility label - a data-quality signal for the
    sites whose labels the model learns from.

    A specimen is corrected when it has more than one distinct ``ingested_at``
    and relabelled when its versions carry more than one distinct non-null
    label.  Aggregated per (site, specimen) first, so a large site is spread
    over many tasks, then per site with map-side combine.
    """
    df = read_table(spark, data_dir, "specimens")
    per_specimen = df.groupBy("site_id", ID).agg(
        F.count_distinct("ingested_at").alias("_versions"),
        F.count_distinct("poisonous").alias("_labels"),
    )
    per_site = per_specimen.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("specimens"),
        F.count_if(F.col("_versions") > 1).alias("corrected_specimens"),
        F.count_if(F.col("_labels") > 1).alias("relabelled_specimens"),
    )
    return per_site.withColumn(
        "relabel_share", F.col("relabelled_specimens").cast("double") / F.col("specimens").cast("double")
    )
