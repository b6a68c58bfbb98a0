"""Jobs around the edibility model trained on the time-based split.

Every job reads the specimen table from ``data_dir``, keeps the clean current
rows, trains on specimens observed before 2026-01-01 UTC and works on the
later ones.  Each function takes ``(spark, data_dir)`` and returns a
DataFrame; jobs that publish something write it under the shared
checkpoint folder first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sporecast.operators import evaluation, scoring, splitting, training
from sporecast.operators.calibration import rising_bands
from sporecast.operators.model import NaiveBayesModel, feature_domain, fit, load_model
from sporecast.operators.running import totals_before
from sporecast.plans.specimens import (
    FEATURES,
    ID,
    LABEL,
    MIN_ACCURACY,
    POSITIVE_CLASS,
    read_table,
    request_key,
    time_split,
)
from sporecast.session import materialize, new_job_dir


def trained_model(spark: SparkSession, data_dir: str, force_smoothing: bool = False, alpha: float = 1.0):
    """(model, TRAIN, TEST) for the time-based split."""
    train, test = time_split(spark, data_dir)
    model = fit(train, LABEL, FEATURES, alpha=alpha, force_smoothing=force_smoothing)
    return model, train, test


def _named(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("label", LABEL)


# ----------------------------------------------------------------- training tables


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows per class, with the total."""
    model, _, _ = trained_model(spark, data_dir)
    total = F.sum("n").over(Window.partitionBy())
    return model.priors.select(F.col("label").alias(LABEL), "n", total.alias("total"))


def class_log_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unsmoothed log prior per class."""
    model, _, _ = trained_model(spark, data_dir)
    return model.priors.select(F.col("label").alias(LABEL), "n", "log_prior")


def feature_domain_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct training values of every model feature."""
    train, _ = time_split(spark, data_dir)
    return feature_domain(train, FEATURES)


def feature_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows per (class, feature, value), zero cells included."""
    train, _ = time_split(spark, data_dir)
    cube = training.count_cube(train, LABEL, FEATURES)
    return _named(training.with_zero_cells(cube)).select(LABEL, "feature", "value", "n")


def log_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-likelihoods with smoothing only in (class, feature) groups holding a zero count."""
    model, _, _ = trained_model(spark, data_dir)
    return _named(model.likelihoods)


def log_likelihoods_forced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-likelihoods with additive smoothing in every (class, feature) group."""
    model, _, _ = trained_model(spark, data_dir, force_smoothing=True)
    return _named(model.likelihoods)


def fit_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model as one table: a prior row per class (feature and value NULL)
    and a likelihood row per (class, feature, value).  The model is also
    stored as priors, likelihoods and metadata tables."""
    model, _, _ = trained_model(spark, data_dir)
    model.save(new_job_dir(spark, "fit_model"))
    priors = model.priors.select(
        F.col("label").alias(LABEL),
        F.lit(None).cast("string").alias("feature"),
        F.lit(None).cast("string").alias("value"),
        "n",
        F.col("log_prior").alias("log_weight"),
    )
    lik = model.likelihoods.select(F.col("label").alias(LABEL), "feature", "value", "n", F.col("log_prob").alias("log_weight"))
    return priors.unionByName(lik)


def class_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes ranked by their first training row in (ingested_at, specimen_id) order."""
    train, _ = time_split(spark, data_dir)
    return training.class_ranks(train, LABEL, ["ingested_at", ID]).select(F.col("label").alias(LABEL), "class_rank")


def class_details(spark: SparkSession, data_dir: str, class_label: str = POSITIVE_CLASS) -> DataFrame:
    """Prior and likelihoods of one class; no rows for an unknown class."""
    model, _, _ = trained_model(spark, data_dir)
    return model.class_details(class_label)


def save_and_reload_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the fitted model, read it back, and return the stored likelihoods."""
    model, _, _ = trained_model(spark, data_dir)
    path = new_job_dir(spark, "model")
    model.save(path)
    reloaded = load_model(spark, path)
    return _named(reloaded.likelihoods).select(LABEL, "feature", "value", "n", "smoothed", "log_prob")


def publish_feature_schema(spark: SparkSession, data_dir: str, schema_dir: str | None = None) -> DataFrame:
    """Sorted allowed values per feature, written to ``schema_dir``, from which ``validate_requests`` reads them."""
    model, _, _ = trained_model(spark, data_dir)
    path = schema_dir or new_job_dir(spark, "feature_schema")
    model.feature_schema().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# -------------------------------------------------------------------- hold-out rows


def _scored_test(spark: SparkSession, data_dir: str, **kwargs):
    model, _, test = trained_model(spark, data_dir)
    return model, scoring.score(test, model, **kwargs)


def drop_unseen_test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out rows whose every feature value occurs in training."""
    _, scored = _scored_test(spark, data_dir)
    return scored.where("all_known").select(ID, LABEL)


def unseen_test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (hold-out row, feature) whose value never occurs in training.

    Scoring already tells which rows hold such a value; only those are taken apart.
    """
    model, scored = _scored_test(spark, data_dir)
    domain = model.likelihoods.select("feature", "value").distinct()
    return splitting.unseen_values(scored.where(~F.col("all_known")), domain, FEATURES, [ID])


def split_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training, hold-out, dropped and kept row counts of the time-based split."""
    model, scored = _scored_test(spark, data_dir)
    train_rows = sum(r["n"] for r in model.priors.select("n").collect())
    sides = scored.groupBy("all_known").agg(F.count(F.lit(1)).alias("_n"))
    return sides.agg(
        F.lit(train_rows).cast("long").alias("train_rows"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("test_rows"),
        F.coalesce(F.sum(F.when(~F.col("all_known"), F.col("_n"))), F.lit(0)).cast("long").alias("dropped_test_rows"),
        F.coalesce(F.sum(F.when(F.col("all_known"), F.col("_n"))), F.lit(0)).cast("long").alias("kept_test_rows"),
    )


def class_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unnormalised log score per (scorable hold-out row, class)."""
    model, scored = _scored_test(spark, data_dir, keep_scores=True)
    classes = F.array(*[F.lit(c) for c in model.classes])
    pairs = F.arrays_zip(classes.alias("c"), F.col("scores").alias("s"))
    return scored.where("all_known").select(ID, F.inline(pairs)).select(ID, F.col("c").alias(LABEL), F.col("s").alias("score"))


def predict_top_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest-scoring class of every scorable hold-out row (ties to the smaller label)."""
    _, scored = _scored_test(spark, data_dir)
    return scored.where("all_known").select(ID, "prediction")


def predict_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every hold-out row; the job fails on the first unseen feature value.

    The filter keeps every row but forces the prediction to be computed, so
    even a ``count()`` raises.
    """
    _, scored = _scored_test(spark, data_dir, unseen="fail")
    return scored.where(F.col("prediction").isNotNull()).select(ID, "prediction")


def predict_ignore_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every hold-out row, skipping features with unseen values."""
    _, scored = _scored_test(spark, data_dir, unseen="ignore")
    return scored.select(ID, "prediction")


def predict_or_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hold-out row with its prediction, NULL when a value is unseen."""
    _, scored = _scored_test(spark, data_dir)
    return scored.select(ID, LABEL, "prediction")


# The feature subset used by the partial-prediction job.
PARTIAL_FEATURES = ("odor", "spore_print_color", "cap_color", "habitat")


def predict_partial(spark: SparkSession, data_dir: str, features=PARTIAL_FEATURES) -> DataFrame:
    """Predict from a subset of the model's features; an unknown name is an error."""
    model, _, test = trained_model(spark, data_dir)
    scored = scoring.score(test, model, features=features)
    return scored.where("all_known").select(ID, "prediction")


def misclassified_test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scorable hold-out rows predicted wrongly, with the winning margin."""
    _, scored = _scored_test(spark, data_dir, keep_margin=True)
    return scored.where(F.col("all_known") & (F.col("prediction") != F.col(LABEL))).select(
        ID, "site_id", LABEL, "prediction", "margin"
    )


def _counts_by_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poisonous (``p``) and edible (``e``) scorable hold-out rows by the score for p less that for e.

    Without both classes in training there are no margins.
    """
    model, scored = _scored_test(spark, data_dir, keep_scores=True)
    place = {c: F.col("scores")[i] for i, c in enumerate(model.classes)}
    margin = F.round(place["p"] - place["e"], 6) if {"p", "e"} <= set(place) else F.lit(None).cast("double")
    known = scored.where("all_known").select(margin.alias("margin"), LABEL).where("margin IS NOT NULL")
    return known.groupBy("margin").agg(F.count_if(F.col(LABEL) == "p").alias("p"), F.count_if(F.col(LABEL) == "e").alias("e"))


# How many of 1000 poisonous specimens a cutoff may miss.
TOLERATED_MISSES = (0, 1, 10, 50)


def poisonous_cutoffs(spark: SparkSession, data_dir: str, rates=TOLERATED_MISSES) -> DataFrame:
    """Per tolerated rate of missed poisonous specimens, the highest score cutoff that keeps it.

    A cutoff flags the scorable hold-out rows whose score for p exceeds that
    for e by at least so much; rows with equal margins are flagged together.
    """
    running = materialize(totals_before(_counts_by_margin(spark, data_dir), "margin", ["p", "e"]))
    all_p, all_e = (int(x or 0) for x in running.agg(F.sum("p"), F.sum("e")).first())
    best = [
        F.max(F.when(F.col("p_before") * 1000 <= rate * all_p, F.struct("margin", "p_before", "e_before"))).alias(f"r{i}")
        for i, rate in enumerate(rates)
    ]
    found = running.agg(*best).first()
    rows = [
        (rate, *((c["margin"], all_p, all_e, c["p_before"], all_e - c["e_before"]) if c else (None, all_p, all_e, 0, 0)))
        for rate, c in zip(rates, found)
    ]
    return spark.createDataFrame(
        rows, "misses_per_1000 int, cutoff double, poisonous_rows bigint, edible_rows bigint, missed bigint, false_alarms bigint"
    )


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bands of score margins with the share of poisonous specimens in each, for reading scores as probabilities.

    The shares are the least-squares fit to the scorable hold-out rows that never falls as the margin grows.
    """
    counts = _counts_by_margin(spark, data_dir).withColumn("rows", F.col("p") + F.col("e"))
    return rising_bands(counts, "margin", "rows", "p").select(
        "band",
        F.col("low").alias("margin_from"),
        F.col("high").alias("margin_to"),
        F.col("n").alias("rows"),
        F.col("hits").alias("poisonous_rows"),
        (F.col("hits") / F.col("n")).alias("probability"),
    )


# ---------------------------------------------------------------------- evaluation


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """tp, fp, tn, fn of the scorable hold-out rows against class p."""
    _, scored = _scored_test(spark, data_dir)
    return evaluation.confusion_counts(scored, LABEL, POSITIVE_CLASS).select("tp", "fp", "tn", "fn")


def evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, precision, recall, F1, exact-match accuracy and counts for class p."""
    _, scored = _scored_test(spark, data_dir)
    return evaluation.evaluation_report(scored, LABEL, POSITIVE_CLASS)


def accuracy_gate(spark: SparkSession, data_dir: str, min_accuracy: float = MIN_ACCURACY) -> DataFrame:
    """Accepts the model if hold-out accuracy reaches ``min_accuracy`` (equality passes), and fails otherwise."""
    report = evaluation_report(spark, data_dir)
    gate = evaluation.accuracy_gate(report, min_accuracy).select("accuracy", "min_accuracy", "passed")
    row = gate.first()
    evaluation.enforce_gate(row)
    return spark.createDataFrame([row], gate.schema)


def score_specimen_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the current version of every specimen; NULL when a value is missing or unseen."""
    from sporecast.plans.specimens import latest_versions

    model, _, _ = trained_model(spark, data_dir)
    current = latest_versions(read_table(spark, data_dir, "specimens"))
    return scoring.score(current, model).select(ID, "prediction")


def model_for_requests(spark: SparkSession, data_dir: str) -> NaiveBayesModel:
    """The time-split model, for jobs that serve prediction requests."""
    model, _, _ = trained_model(spark, data_dir)
    return model


def request_values(features=FEATURES, map_col: str = "features") -> dict:
    """Feature -> request-map lookup (request keys spell ``_`` as ``-``)."""
    return {f: F.try_element_at(F.col(map_col), F.lit(request_key(f))) for f in features}

