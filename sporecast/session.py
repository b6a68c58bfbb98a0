"""Where jobs keep their intermediate and output tables.

Jobs that write tables (models, streaming sinks and checkpoints, lineage
cuts) place them in the shared folder the cluster names in
``spark.checkpoint.dir``.  When a session names none, the session's
warehouse folder (``spark.sql.warehouse.dir``), where Spark keeps managed
tables, is used instead.  Nothing here picks a machine-local temporary path.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for job outputs, as configured on the session."""
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir")
    return base.rstrip("/")


def new_job_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/sporecast/{job}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
    """Compute ``df`` once and cut its lineage.

    Used for intermediate tables (count cubes, models, split assignments)
    that several later steps read.  The rows are written once as a Parquet
    table in the shared folder and read back, which survives the loss of the
    executors that computed them (a reliable ``checkpoint()`` would compute
    an unpersisted plan twice: once to count, once to write).  With
    ``partition_by``, readers filtering on those columns read only their
    folders.
    """
    spark = df.sparkSession
    path = new_job_dir(spark, "stage")
    writer = df.write.partitionBy(*partition_by) if partition_by else df.write
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
