"""Structured Streaming jobs over the request log and specimen deliveries.

Each job reads its table as a file stream, keeps its progress in a
checkpoint folder and runs until all available input is processed
(``availableNow``); started again with the same folders it resumes where it
stopped, without losing or repeating output.  Stateful steps bound their
state by event-time watermarks.  The ``*_job`` functions take explicit
paths; the ``(spark, data_dir)`` functions run a job into a fresh folder
under the shared checkpoint folder and return its final output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sporecast.operators import requests as req
from sporecast.operators import training
from sporecast.operators.model import load_model
from sporecast.plans.model_jobs import model_for_requests
from sporecast.plans.request_jobs import EXPECTED_KEYS, KEY_NAMES
from sporecast.plans.specimens import FEATURES, ID, LABEL, VERSION
from sporecast.session import new_job_dir
from sporecast.streaming.tables import RangedTable, VersionedTable, read_stream, run_available_now

# How far behind the newest event a late delivery may still arrive.
REQUEST_LATENESS = "1 day"
SPECIMEN_LATENESS = "1 day"
FEEDBACK_LATENESS = "1 day"
# Feedback further than this after the request is not paired with it.
FEEDBACK_WINDOW = "30 days"


def _table(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


# ------------------------------------------------------------------ scoring


def score_requests_stream_job(
    spark: SparkSession, requests_path: str, model_dir: str, output_dir: str, checkpoint_dir: str
) -> None:
    """Score arriving requests against the model stored at ``model_dir``.

    The model is loaded once at start (a missing model fails the job before
    any input is read); scoring is a stateless projection, appended to a
    Parquet table with exactly-once file-sink commits.
    """
    model = load_model(spark, model_dir)
    stream = read_stream(spark, requests_path)
    scored = req.score_requests(stream, model, KEY_NAMES).select("request_id", "status", "detail", "prediction")
    run_available_now(scored.writeStream.format("parquet").option("path", output_dir).outputMode("append"), checkpoint_dir)


def score_requests_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and store the model, then score the request log as a stream."""
    job = new_job_dir(spark, "score_requests_stream")
    model_for_requests(spark, data_dir).save(f"{job}/model")
    score_requests_stream_job(spark, _table(data_dir, "predict_requests"), f"{job}/model", f"{job}/out", f"{job}/checkpoint")
    return spark.read.parquet(f"{job}/out")


# ------------------------------------------------------------ deduplication


def dedup_requests(stream: DataFrame) -> DataFrame:
    """Drop retried deliveries: the first row of each request_id passes.

    Dedup state for an id is kept until the watermark passes its
    ``received_at`` by :data:`REQUEST_LATENESS`.
    """
    return stream.withWatermark("received_at", REQUEST_LATENESS).dropDuplicatesWithinWatermark(["request_id"])


def request_dedup_stream_job(spark: SparkSession, requests_path: str, output_dir: str, checkpoint_dir: str) -> None:
    """Append each request once to ``output_dir``."""
    stream = dedup_requests(read_stream(spark, requests_path)).select("request_id", "sent_at", "received_at", "client")
    run_available_now(stream.writeStream.format("parquet").option("path", output_dir).outputMode("append"), checkpoint_dir)


def request_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The request log with retried deliveries removed, processed as a stream."""
    job = new_job_dir(spark, "request_dedup_stream")
    request_dedup_stream_job(spark, _table(data_dir, "predict_requests"), f"{job}/out", f"{job}/checkpoint")
    return spark.read.parquet(f"{job}/out")


# ---------------------------------------------------------- hourly key checks

_HOURLY_SCHEMA = "hour timestamp, requests bigint, missing_features bigint, unknown_features bigint, keys_ok bigint"


def _upsert_by(keys: list[str]):
    def merge(current: DataFrame | None, batch: DataFrame) -> DataFrame:
        if current is None:
            return batch
        return current.join(batch.select(*keys), keys, "left_anti").unionByName(batch)

    return merge


def request_key_errors_hourly_job(spark: SparkSession, requests_path: str, target_dir: str, checkpoint_dir: str) -> None:
    """Per UTC hour of arrival: distinct requests and their key-check outcome.

    Hourly counts are kept in watermarked aggregation state; every batch's
    updated hours are upserted into a versioned target table.
    """
    stream = dedup_requests(read_stream(spark, requests_path))
    status = req.key_check_status(EXPECTED_KEYS)
    hourly = (
        stream.withColumn("_status", status)
        .groupBy(F.window("received_at", "1 hour").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if(F.col("_status") == "missing_features").alias("missing_features"),
            F.count_if(F.col("_status") == "unknown_features").alias("unknown_features"),
            F.count_if(F.col("_status") == "keys_ok").alias("keys_ok"),
        )
        .select(F.col("w.start").alias("hour"), "requests", "missing_features", "unknown_features", "keys_ok")
    )
    target = VersionedTable(spark, target_dir)
    writer = hourly.writeStream.outputMode("update").foreachBatch(target.merge_batch(_upsert_by(["hour"])))
    run_available_now(writer, checkpoint_dir)


def request_key_errors_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly request counts with missing- and unknown-feature failures, as a stream."""
    job = new_job_dir(spark, "request_key_errors_hourly")
    request_key_errors_hourly_job(spark, _table(data_dir, "predict_requests"), f"{job}/target", f"{job}/checkpoint")
    return VersionedTable(spark, f"{job}/target").read(_HOURLY_SCHEMA)


# ------------------------------------------------------------ feedback join


def feedback_join_stream_job(
    spark: SparkSession, requests_path: str, feedback_path: str, output_dir: str, checkpoint_dir: str
) -> None:
    """Pair each request with the verdicts verified within 30 days of its arrival.

    A stream-stream inner join whose time-range condition, with watermarks
    on both sides, lets Spark drop request state 30 days after arrival and
    feedback state once no request can still match it.
    """
    requests = dedup_requests(read_stream(spark, requests_path)).select(
        F.col("request_id").alias("r_id"), "client", "received_at"
    )
    feedback = read_stream(spark, feedback_path).withWatermark("verified_at", FEEDBACK_LATENESS).select(
        "feedback_id", F.col("request_id").alias("f_id"), "verified_at", "poisonous"
    )
    cond = (
        (F.col("r_id") == F.col("f_id"))
        & (F.col("verified_at") >= F.col("received_at"))
        & (F.col("verified_at") <= F.col("received_at") + F.expr(f"INTERVAL {FEEDBACK_WINDOW}"))
    )
    pairs = requests.join(feedback, cond, "inner").select(
        F.col("r_id").alias("request_id"), "client", "received_at", "feedback_id", "verified_at", "poisonous"
    )
    run_available_now(pairs.writeStream.format("parquet").option("path", output_dir).outputMode("append"), checkpoint_dir)


def feedback_join_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests joined with their verification feedback, both read as streams."""
    job = new_job_dir(spark, "feedback_join_stream")
    feedback_join_stream_job(
        spark, _table(data_dir, "predict_requests"), _table(data_dir, "request_feedback"), f"{job}/out", f"{job}/checkpoint"
    )
    return spark.read.parquet(f"{job}/out")


# ------------------------------------------------------------ specimen upserts


def _keep_newest(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Per specimen_id, the row with the greatest ingested_at; on equal ingested_at the stored row stays."""
    incoming = batch.withColumn("_src", F.lit(1))
    rows = incoming if current is None else current.withColumn("_src", F.lit(0)).unionByName(incoming)
    w = Window.partitionBy(ID).orderBy(F.col(VERSION).desc(), F.col("_src"))
    return rows.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn", "_src")


def upsert_specimens_stream_job(spark: SparkSession, specimens_path: str, target_dir: str, checkpoint_dir: str) -> None:
    """Merge each batch of deliveries into the current-specimens table by specimen_id.

    A delivery replaces the stored row only when its ingested_at is greater,
    so re-deliveries and late older versions change nothing.  Only the id
    ranges of the batch's specimens are rewritten.
    """
    stream = read_stream(spark, specimens_path)
    target = RangedTable(spark, target_dir, ID)
    run_available_now(stream.writeStream.foreachBatch(lambda batch, i: target.merge(batch, i, _keep_newest)), checkpoint_dir)


def upsert_specimens_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current-specimens table kept up to date from the delivery stream."""
    job = new_job_dir(spark, "upsert_specimens_stream")
    path = _table(data_dir, "specimens")
    upsert_specimens_stream_job(spark, path, f"{job}/target", f"{job}/checkpoint")
    return RangedTable(spark, f"{job}/target", ID).read(spark.read.parquet(path).schema)


# ------------------------------------------------------- incremental counts

_COUNTS_SCHEMA = "poisonous string, feature string, value string, n bigint"


def incremental_value_counts_job(spark: SparkSession, specimens_path: str, target_dir: str, checkpoint_dir: str) -> None:
    """Running (label, feature, value) counts over distinct delivered rows.

    Copies share (specimen_id, ingested_at) and are dropped within the
    watermark; the counts are aggregation state (bounded by the value
    domain) and each batch writes the complete count table as a new version.
    """
    stream = (
        read_stream(spark, specimens_path)
        .withWatermark(VERSION, SPECIMEN_LATENESS)
        .dropDuplicatesWithinWatermark([ID, VERSION])
        .where(F.col(LABEL).isNotNull())
    )
    long = training.long_form(stream, LABEL, FEATURES).where(F.col("value").isNotNull())
    counts = long.groupBy("label", "feature", "value").agg(F.count(F.lit(1)).alias("n")).select(
        F.col("label").alias(LABEL), "feature", "value", "n"
    )
    target = VersionedTable(spark, target_dir)
    run_available_now(counts.writeStream.outputMode("complete").foreachBatch(lambda df, i: target.commit(i, df)), checkpoint_dir)


def incremental_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training counts per (label, feature, value), maintained as deliveries stream in."""
    job = new_job_dir(spark, "incremental_value_counts")
    incremental_value_counts_job(spark, _table(data_dir, "specimens"), f"{job}/target", f"{job}/checkpoint")
    return VersionedTable(spark, f"{job}/target").read(_COUNTS_SCHEMA)
