"""One archive of specimen records from all the ways they arrive.

Records come as deliveries, in uploaded files and on fetched field pages.
The archive keeps, per specimen, the record that landed last, whole: its
missing values are never filled from an older one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sporecast.plans import upload_jobs
from sporecast.plans.specimens import ID, LABEL, TRAITS, VERSION, read_table
from sporecast.session import materialize, new_job_dir
from sporecast.sources import uploads
from sporecast.streaming.tables import RangedTable

RECORD = (LABEL, *TRAITS, "cap_diameter", "spot_count", "notes")
# What tells which of a specimen's records landed last; of records that landed together,
# deliveries come before files and files before pages.
LANDED = ("source", "landed_at", "origin_id", "record_no")


def _from_origin(records: DataFrame, origins: DataFrame, source: str) -> DataFrame:
    """Parsed ``records`` with the time at which their file or page (``file_id, landed_at``) landed."""
    landed = records.join(origins, "file_id").withColumn("source", F.lit(source))
    return landed.select(ID, *RECORD, "source", "landed_at", F.col("file_id").alias("origin_id"), "record_no")


def last_landed(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Per specimen, the record that landed last."""
    rows = batch if stored is None else stored.unionByName(batch)
    order = Window.partitionBy(ID).orderBy(
        F.col("landed_at").desc(), "source", F.col("origin_id").desc(), F.col("record_no").desc()
    )
    return rows.withColumn("_rank", F.row_number().over(order)).where("_rank = 1").drop("_rank")


def merge_specimen_sources(spark: SparkSession, data_dir: str, archive_dir: str | None = None, batch_id: int = 0) -> DataFrame:
    """Merges all deliveries, uploaded files and field pages into the archive at ``archive_dir`` and returns it.

    Run again with the next ``batch_id`` on newly landed tables, it rewrites
    only the id ranges they touch; records that are already there change
    nothing.  Malformed records and unreadable files are kept in the folder
    ``quarantine`` of the archive, with their source, origin and record number.
    """
    archive_dir = archive_dir or new_job_dir(spark, "specimen_archive")
    deliveries = read_table(spark, data_dir, "specimens").select(
        ID, *RECORD, F.lit("delivery").alias("source"), F.col(VERSION).alias("landed_at"),
        F.lit(None).cast("bigint").alias("origin_id"), F.lit(None).cast("bigint").alias("record_no"),
    )
    from_files, bad_files = upload_jobs.screened_files(spark, data_dir)
    received = read_table(spark, data_dir, "specimen_files").select("file_id", F.col("received_at").alias("landed_at"))
    pages = read_table(spark, data_dir, "field_pages")
    typed = materialize(upload_jobs.typed_records(uploads.parse_pages(pages, "page_id", "html")))
    fetched = pages.select(F.col("page_id").alias("file_id"), F.col("fetched_at").alias("landed_at"))

    rejects = bad_files.withColumn("source", F.lit("file")).unionByName(upload_jobs.refused(typed).withColumn("source", F.lit("page")))
    rejects.withColumnRenamed("file_id", "origin_id").write.mode("overwrite").parquet(f"{archive_dir}/quarantine/b{batch_id:09d}")

    landed = _from_origin(from_files, received, "file").unionByName(_from_origin(upload_jobs.accepted(typed), fetched, "page"))
    batch = materialize(last_landed(None, deliveries.unionByName(landed)))
    archive = RangedTable(spark, archive_dir, ID)
    archive.merge(batch, batch_id, last_landed)
    return archive.read(batch.schema).select(ID, "source", "landed_at", *RECORD)
