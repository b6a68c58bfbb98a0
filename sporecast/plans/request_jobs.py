"""Jobs over the prediction-request log and its verification feedback.

Requests name features with ``-`` (``cap-shape``); the model trained on the
specimen table names them with ``_``.  Retried deliveries repeat a request
row exactly, so jobs that count requests count each ``request_id`` once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sporecast.functions.columns import utc_month, utc_week
from sporecast.operators import requests as req
from sporecast.operators.model import NaiveBayesModel, fit
from sporecast.plans.model_jobs import model_for_requests, trained_model
from sporecast.plans.specimens import FEATURES, LABEL, read_table, request_key
from sporecast.session import materialize

EXPECTED_KEYS = tuple(request_key(f) for f in FEATURES)
KEY_NAMES = {f: request_key(f) for f in FEATURES}


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "predict_requests")


def distinct_requests(df: DataFrame) -> DataFrame:
    """One row per request_id; retried copies are identical, so any copy will do."""
    return df.dropDuplicates(["request_id"])


def validate_requests(spark: SparkSession, data_dir: str, schema_dir: str | None = None) -> DataFrame:
    """Missing and unknown feature names of every logged request row.

    The expected names are those of the feature schema published to
    ``schema_dir``, or of the standard model features without one.
    """
    expected = EXPECTED_KEYS
    if schema_dir:
        expected = tuple(request_key(r["feature"]) for r in spark.read.parquet(schema_dir).select("feature").collect())
    out = req.validate_requests(_requests(spark, data_dir), expected)
    return out.select("request_id", "missing", "unknown")


def scored_requests(df: DataFrame, model: NaiveBayesModel) -> DataFrame:
    """Requests with status, detail and prediction against ``model``."""
    return req.score_requests(df, model, KEY_NAMES)


def score_requests_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every logged request and predict or give the rejection reason."""
    model = model_for_requests(spark, data_dir)
    return scored_requests(_requests(spark, data_dir), model).select("request_id", "status", "detail", "prediction")


def answer_misspelt_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions for requests that were rejected only for the spelling of a trait's name or value.

    Names and values are compared without outer spaces and capitals, against a
    model fitted to values folded in the same way.  Requests that lack a trait
    under every spelling stay rejected.
    """
    model, train, _ = trained_model(spark, data_dir)
    scored = scored_requests(distinct_requests(_requests(spark, data_dir)), model)
    rejected = scored.where("status <> 'ok'").select(
        "request_id", F.col("status").alias("rejected_as"), req.mend_spelling(EXPECTED_KEYS).alias("features")
    )
    folded = fit(train.select(LABEL, *[req.fold_value(F.col(f)).alias(f) for f in FEATURES]), LABEL, FEATURES)
    return scored_requests(rejected, folded).where("status = 'ok'").select("request_id", "rejected_as", "prediction")


def request_rejection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct requests per (status, detail), with their share of all requests."""
    model = model_for_requests(spark, data_dir)
    scored = scored_requests(distinct_requests(_requests(spark, data_dir)), model)
    counts = scored.groupBy("status", "detail").agg(F.count(F.lit(1)).alias("requests"))
    counts = materialize(counts)
    total = counts.agg(F.sum("requests")).first()[0]
    return counts.select("status", "detail", "requests", (F.col("requests") / F.lit(total)).alias("share"))


def _request_values(df: DataFrame, time_col: Column) -> DataFrame:
    """(period, feature, value) for every expected key present with a non-null value."""
    entries = df.select(time_col.alias("period"), F.explode(F.col("features")).alias("key", "value"))
    return entries.where(F.col("key").isin(list(EXPECTED_KEYS)) & F.col("value").isNotNull()).select(
        "period", F.col("key").alias("feature"), "value"
    )


def _train_domain(model: NaiveBayesModel) -> DataFrame:
    """(feature, value) of the training domain, features named as request keys."""
    return model.likelihoods.select(
        F.regexp_replace("feature", "_", "-").alias("feature"), "value"
    ).distinct()


def unseen_value_drift_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC week and feature: requests carrying the feature, and how many
    carry a value never seen in training."""
    model = model_for_requests(spark, data_dir)
    reqs = distinct_requests(_requests(spark, data_dir))
    values = _request_values(reqs, utc_week(F.col("received_at")))
    counts = values.groupBy("period", "feature", "value").agg(F.count(F.lit(1)).alias("n"))
    domain = _train_domain(model).withColumn("_seen", F.lit(True))
    marked = counts.join(domain, on=["feature", "value"], how="left")
    out = marked.groupBy("period", "feature").agg(
        F.sum("n").alias("requests"),
        F.coalesce(F.sum(F.when(F.col("_seen").isNull(), F.col("n"))), F.lit(0)).alias("unseen"),
    )
    return out.select(
        F.col("period").alias("week"),
        "feature",
        F.col("requests").cast("long"),
        F.col("unseen").cast("long"),
        (F.col("unseen") / F.col("requests")).alias("share"),
    )


def feature_distribution_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature, the total variation distance between the training value
    mix and the value mix of prediction requests (0 = same, 1 = disjoint)."""
    model = model_for_requests(spark, data_dir)
    train = (
        model.likelihoods.groupBy("feature", "value")
        .agg(F.sum("n").alias("n_train"))
        .select(F.regexp_replace("feature", "_", "-").alias("feature"), "value", "n_train")
    )
    reqs = distinct_requests(_requests(spark, data_dir))
    values = _request_values(reqs, F.lit(0))
    req_counts = values.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n_req"))
    both = train.join(req_counts, on=["feature", "value"], how="full_outer").fillna(0, ["n_train", "n_req"])
    per_feature = Window.partitionBy("feature")
    shares = both.select(
        "feature",
        F.sum("n_req").over(per_feature).alias("requests"),
        F.abs(
            F.coalesce(F.try_divide(F.col("n_train"), F.sum("n_train").over(per_feature)), F.lit(0.0))
            - F.coalesce(F.try_divide(F.col("n_req"), F.sum("n_req").over(per_feature)), F.lit(0.0))
        ).alias("gap"),
    )
    return shares.groupBy("feature").agg(
        F.max("requests").cast("long").alias("requests"), (F.sum("gap") / 2).alias("distance")
    )


# A week is reported when a feature's unseen share or its distance from training passes these.
MAX_UNSEEN_SHARE = 0.0025
MAX_DISTANCE = 0.05


def drift_alerts(
    spark: SparkSession, data_dir: str, max_unseen_share: float = MAX_UNSEEN_SHARE, max_distance: float = MAX_DISTANCE
) -> DataFrame:
    """Weeks and features in which requests drift from the training data.

    ``distance`` is half the sum of all differences between a value's share in
    training and in the week's requests.  Only the values a week holds are
    compared; the training share of all others is what these leave of 1.
    """
    model = model_for_requests(spark, data_dir)
    trained = model.likelihoods.groupBy("feature", "value").agg(F.sum("n").alias("_n"))
    rows = model.priors.agg(F.sum("n")).first()[0]
    shares = trained.select(F.regexp_replace("feature", "_", "-").alias("feature"), "value", (F.col("_n") / rows).alias("_trained"))
    values = _request_values(distinct_requests(_requests(spark, data_dir)), utc_week(F.col("received_at")))
    counts = materialize(values.groupBy("period", "feature", "value").agg(F.count(F.lit(1)).alias("n")))
    totals = counts.groupBy("period", "feature").agg(F.sum("n").alias("requests"))
    compared = counts.join(shares, ["feature", "value"], "left").join(totals, ["period", "feature"])
    known = F.coalesce("_trained", F.lit(0.0))
    out = compared.groupBy(F.col("period").alias("week"), "feature", "requests").agg(
        (F.coalesce(F.sum(F.when(F.col("_trained").isNull(), F.col("n"))), F.lit(0)) / F.col("requests")).alias("unseen_share"),
        ((F.sum(F.abs(F.col("n") / F.col("requests") - known)) + 1 - F.sum(known)) / 2).alias("distance"),
    )
    return out.where((F.col("unseen_share") > max_unseen_share) | (F.col("distance") > max_distance))


def latest_verdicts(feedback: DataFrame) -> DataFrame:
    """Per request, the verdict with the latest verified_at (ties: larger feedback_id),
    among feedback rows with a non-null verdict."""
    rows = feedback.where(F.col("poisonous").isNotNull())
    w = Window.partitionBy("request_id").orderBy(F.col("verified_at").desc(), F.col("feedback_id").desc())
    return rows.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").select(
        "request_id", F.col("poisonous").alias("verdict")
    )


def served_prediction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC month of arrival: ok requests, verified ones, and how many
    served predictions matched the latest verified verdict."""
    model = model_for_requests(spark, data_dir)
    scored = scored_requests(distinct_requests(_requests(spark, data_dir)), model)
    verdicts = latest_verdicts(read_table(spark, data_dir, "request_feedback"))
    joined = scored.select("request_id", "received_at", "status", "prediction").join(verdicts, "request_id", "left")
    ok = F.col("status") == "ok"
    monthly = joined.groupBy(utc_month(F.col("received_at")).alias("month")).agg(
        F.count_if(ok).alias("ok_requests"),
        F.count_if(ok & F.col("verdict").isNotNull()).alias("verified"),
        F.count_if(ok & (F.col("prediction") == F.col("verdict"))).alias("correct"),
    )
    return monthly.withColumn(
        "accuracy", F.coalesce(F.try_divide(F.col("correct").cast("double"), F.col("verified").cast("double")), F.lit(0.0))
    )


def verdict_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests whose non-null verified verdicts disagree, with the first and last verdict."""
    fb = read_table(spark, data_dir, "request_feedback").where(F.col("poisonous").isNotNull())
    per_request = fb.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("verdicts"),
        F.size(F.collect_set("poisonous")).alias("_kinds"),
        F.min(F.struct(F.col("verified_at"), (-F.col("feedback_id")).alias("k"), F.col("poisonous").alias("v"))).alias("_first"),
        F.max(F.struct(F.col("verified_at"), F.col("feedback_id").alias("k"), F.col("poisonous").alias("v"))).alias("_last"),
    )
    return per_request.where(F.col("_kinds") >= 2).select(
        "request_id", "verdicts", F.col("_first.v").alias("first_verdict"), F.col("_last.v").alias("last_verdict")
    )
