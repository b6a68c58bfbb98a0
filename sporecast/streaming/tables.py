"""Stream sources and a merge-on-write table for Structured Streaming jobs.

Sources are Parquet folders or files read as file streams with their
schema taken from the data at start.

:class:`VersionedTable` is the target of jobs that *update* rows (upserts,
running counts): each micro-batch writes a complete new version of the
table into its own folder named by the batch id, then records the version
in an append-only commit log.  Re-running a batch after a failure rewrites
the same version from the same inputs, so a batch is never applied twice
and readers only ever see committed versions.

:class:`RangedTable` does the same for large keyed tables: it keeps rows in
ranges of their key, and a batch rewrites only the ranges it has keys in.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

_COMMIT_SCHEMA = "batch_id bigint, version string"


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def stream_path(spark: SparkSession, path: str) -> str:
    """File streams watch folders; a single file is watched through a glob matching only it."""
    path = path.rstrip("/")
    if _is_file(spark, path) and not any(ch in path for ch in "*?[{"):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file or folder as a stream source (schema read once from the data)."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(spark, path))


def run_available_now(writer: DataStreamWriter, checkpoint: str, name: str | None = None) -> None:
    """Process everything available, checkpointing progress, then stop.

    Run again with the same checkpoint, the query resumes after the last
    committed batch.
    """
    w = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        w = w.queryName(name)
    query = w.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")


class VersionedTable:
    """A table rewritten as a new version per micro-batch (see module docs)."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _commits(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(_COMMIT_SCHEMA).parquet(f"{self.path}/_commits")
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise  # only a missing folder means that nothing is committed yet
            return None

    def version_before(self, batch_id: int) -> str | None:
        """The latest version committed by an earlier batch."""
        commits = self._commits()
        if commits is None:
            return None
        row = commits.where(F.col("batch_id") < batch_id).orderBy(F.col("batch_id").desc()).limit(1).collect()
        return row[0]["version"] if row else None

    def latest(self) -> str | None:
        return self.version_before(2**62)

    def read(self, schema=None) -> DataFrame:
        """The latest committed version (empty with ``schema`` when nothing is committed)."""
        version = self.latest()
        if version is None:
            if schema is None:
                raise FileNotFoundError(f"no committed version of {self.path}")
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(version)

    def commit(self, batch_id: int, rows: DataFrame) -> None:
        """Write ``rows`` as the version of ``batch_id`` and record it."""
        version = f"{self.path}/v{batch_id:09d}"
        rows.write.mode("overwrite").parquet(version)
        log = self.spark.createDataFrame([(batch_id, version)], _COMMIT_SCHEMA)
        log.coalesce(1).write.mode("append").parquet(f"{self.path}/_commits")

    def merge_batch(self, merge: Callable[[DataFrame | None, DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
        """A ``foreachBatch`` function: new version = merge(previous version, batch)."""

        def apply(batch: DataFrame, batch_id: int) -> None:
            previous = self.version_before(batch_id)
            current = self.spark.read.parquet(previous) if previous else None
            self.commit(batch_id, merge(current, batch))

        return apply


class RangedTable:
    """A table with one row per integer ``key``, stored in ranges of ``width`` keys.

    Which folder holds which range is itself a :class:`VersionedTable`, so a
    batch appears as a whole or not at all, and repeating it gives the same.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, width: int = 1_000_000):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = key
        self.width = width
        self.ranges = VersionedTable(spark, f"{self.path}/ranges")

    def folders(self, before: int = 2**62) -> dict[int, str]:
        """The folder of every stored range, as of the last batch before ``before``."""
        version = self.ranges.version_before(before)
        return {r["range"]: r["folder"] for r in self.spark.read.parquet(version).collect()} if version else {}

    def read(self, schema) -> DataFrame:
        """All rows of the last committed batch."""
        folders = sorted(self.folders().values())
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def merge(self, batch: DataFrame, batch_id: int, pick: Callable[[DataFrame | None, DataFrame], DataFrame]) -> None:
        """Replaces each range that ``batch`` has keys in by ``pick(its rows, the batch)``.

        ``batch`` is read twice, so it should be stored or cheap to read.
        """
        number = F.floor(F.col(self.key) / self.width)
        touched = [r[0] for r in batch.select(number).distinct().collect()]
        if not touched:
            return
        stored = self.folders(batch_id)
        old = [stored[r] for r in touched if r in stored]
        rows = pick(self.spark.read.schema(batch.schema).parquet(*old) if old else None, batch)
        folder = f"{self.path}/rows/b{batch_id:09d}"
        ranged = rows.withColumn("_range", number).repartitionByRange(self.key)
        ranged.write.mode("overwrite").partitionBy("_range").parquet(folder)
        stored |= {r: f"{folder}/_range={r}" for r in touched}
        self.ranges.commit(batch_id, self.spark.createDataFrame(sorted(stored.items()), "range long, folder string").coalesce(1))
