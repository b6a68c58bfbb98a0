"""Jobs that decide between models: which release served best, and whether a new one replaces it.

The verdicts that later verify served answers measure the served model and,
as further training rows, improve the next one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sporecast.functions.columns import utc_month
from sporecast.operators import evaluation, requests, scoring, training
from sporecast.operators.model import fit
from sporecast.operators.registry import ModelRegistry
from sporecast.plans import request_jobs
from sporecast.plans.model_jobs import request_values
from sporecast.plans.specimens import FEATURES, HOLDOUT_START, ID, LABEL, MIN_ACCURACY, VERSION, clean_rows, read_table
from sporecast.session import materialize, shared_dir


def _share(part: str, whole: str) -> Column:
    return F.coalesce(F.try_divide(F.col(part).cast("double"), F.col(whole).cast("double")), F.lit(0.0))


def cubes_as_of(versions: DataFrame, releases: DataFrame) -> DataFrame:
    """The count cube of every release's training rows, from one scan of all specimen versions.

    A version counts from its landing until the next one replaces it: +1 for
    the first release trained after it landed, -1 for the first one trained
    after its successor did.  Summing up these changes from release to release
    gives each its cube.  ``releases`` has ``release_id, trained_at``.
    """
    trained = sorted((r["trained_at"], r["release_id"]) for r in releases.select("trained_at", "release_id").collect())
    times = F.array(*[F.lit(t) for t, _ in trained]).cast("array<timestamp>")
    first_after = lambda time: F.size(F.filter(times, lambda t: t <= time))
    following = F.lead(VERSION).over(Window.partitionBy(ID).orderBy(VERSION))
    spans = versions.select(LABEL, *FEATURES, first_after(F.col(VERSION)).alias("_from"), following.alias("_next"))
    spans = spans.withColumn("_until", F.when(F.col("_next").isNull(), len(trained)).otherwise(first_after(F.col("_next"))))
    complete = F.lit(True)
    for c in (LABEL, *FEATURES):
        complete = complete & F.col(c).isNotNull()
    changes = F.array(
        F.struct(F.col("_from").alias("at"), F.lit(1).alias("sign")), F.struct(F.col("_until").alias("at"), F.lit(-1).alias("sign"))
    )
    signed = spans.where(complete & (F.col("_from") < F.col("_until"))).select(LABEL, *FEATURES, F.inline(changes))
    cube = training.count_cube(signed.where(F.col("at") < len(trained)), LABEL, FEATURES, ["at"], weight="sign")
    ids = F.array(*[F.lit(r) for _, r in trained]).cast("array<bigint>")
    later = F.slice(ids, F.col("at") + 1, len(trained) or 1)
    summed = cube.select(F.explode(later).alias("release_id"), "label", "feature", "value", "n")
    return summed.groupBy("release_id", "label", "feature", "value").agg(F.sum("n").alias("n")).where("n > 0")


def release_models(spark: SparkSession, data_dir: str, releases: DataFrame) -> training.GroupedModels:
    """The model of every release, learned from what had landed when it was trained; later corrections never change it."""
    cube = cubes_as_of(read_table(spark, data_dir, "specimens"), releases)
    return training.fit_groups_from_cube(cube, ["release_id"], FEATURES)


def _routed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request that a release answered, once, with ``_keys`` saying whether its feature names are right."""
    routing = read_table(spark, data_dir, "request_routing").where(F.col("release_id").isNotNull())
    log = request_jobs.distinct_requests(read_table(spark, data_dir, "predict_requests"))
    return log.withColumn("_keys", requests.key_check_status(request_jobs.EXPECTED_KEYS)).join(routing, "request_id")


def _score_by_release(rows: DataFrame, models: training.GroupedModels) -> DataFrame:
    """Scores requests with the model of their ``release_id``; ``_ok`` says whether it can answer them."""
    scored = scoring.score_grouped(
        rows, models.likelihoods, models.priors, models.group_cols, models.features, models.classes, models.cells,
        values=request_values(),
    )
    return scored.withColumn("_ok", (F.col("_keys") == "keys_ok") & F.col("all_known"))


def served_accuracy_by_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model release: the requests it answered, and how often later verdicts agreed."""
    releases = read_table(spark, data_dir, "model_releases")
    scored = _score_by_release(_routed_requests(spark, data_dir), release_models(spark, data_dir, releases))
    verdicts = request_jobs.latest_verdicts(read_table(spark, data_dir, "request_feedback"))
    answers = scored.select("release_id", "request_id", "_ok", "prediction").join(verdicts, "request_id", "left")
    counts = answers.groupBy("release_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if("_ok").alias("ok_requests"),
        F.count_if(F.col("_ok") & F.col("verdict").isNotNull()).alias("verified"),
        F.count_if(F.col("_ok") & (F.col("prediction") == F.col("verdict"))).alias("correct"),
    )
    listed = releases.select("release_id", "version").join(counts, "release_id", "left").fillna(0)
    return listed.select("release_id", "version", "requests", "ok_requests", "verified", "correct", _share("correct", "verified").alias("accuracy"))


def answers_to_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests answered edible that are now held to be poisonous, so that their senders can be warned.

    The latest verdict decides; where there is none, the newest release's
    prediction for the same request does.
    """
    releases = read_table(spark, data_dir, "model_releases")
    newest = releases.agg(F.max(F.struct("released_at", "release_id"))["release_id"]).first()[0]
    models = release_models(spark, data_dir, releases)
    columns = ["request_id", "client", "received_at", "features", "_keys"]
    served = _score_by_release(_routed_requests(spark, data_dir), models).where("_ok AND prediction = 'e'")
    again = served.select(*columns, F.col("release_id").alias("_served"), F.lit(newest).cast("bigint").alias("release_id"))
    rescored = _score_by_release(again, models).select(
        "request_id", "client", "received_at", F.col("_served").alias("release_id"),
        F.when(F.col("_ok"), F.col("prediction")).alias("newest_prediction"),
    )
    verdicts = request_jobs.latest_verdicts(read_table(spark, data_dir, "request_feedback"))
    judged = rescored.join(verdicts, "request_id", "left").where(F.coalesce("verdict", "newest_prediction") == "p")
    return judged.select("request_id", "client", "received_at", "release_id", "verdict", "newest_prediction")


def usable_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests that name every feature, and no other, with a value: ``request_id, received_at`` and the features."""
    log = request_jobs.distinct_requests(read_table(spark, data_dir, "predict_requests"))
    rows = log.select(
        "request_id", "received_at", requests.key_check_status(request_jobs.EXPECTED_KEYS).alias("_keys"),
        *[value.alias(f) for f, value in request_values().items()],
    )
    return rows.where("_keys = 'keys_ok'").dropna(subset=list(FEATURES)).drop("_keys")


def retrain_with_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out accuracy on later requests of a model of specimens alone, and of one that also learned from verified requests.

    Both sets are counted once; the second model comes from the sum of their counts.
    """
    specimens = clean_rows(read_table(spark, data_dir, "specimens")).where(F.col("observed_at") < F.lit(HOLDOUT_START))
    feedback = read_table(spark, data_dir, "request_feedback")
    asked = materialize(usable_requests(spark, data_dir))
    early = asked.where(F.col("received_at") < F.lit(HOLDOUT_START))
    learned = early.join(request_jobs.latest_verdicts(feedback.where(F.col("verified_at") < F.lit(HOLDOUT_START))), "request_id")
    test = asked.where(F.col("received_at") >= F.lit(HOLDOUT_START)).join(request_jobs.latest_verdicts(feedback), "request_id")

    sets = {"specimens": ("specimens", "combined"), "requests": ("combined",)}
    counted = training.count_cube(specimens, LABEL, FEATURES).withColumn("sets", F.array(*map(F.lit, sets["specimens"])))
    added = training.count_cube(learned, "verdict", FEATURES).withColumn("sets", F.array(*map(F.lit, sets["requests"])))
    cube = counted.unionByName(added).select(F.explode("sets").alias("training_set"), "label", "feature", "value", "n")
    cube = cube.groupBy("training_set", "label", "feature", "value").agg(F.sum("n").alias("n"))
    models = training.fit_groups_from_cube(cube, ["training_set"], FEATURES)
    both = test.select(F.explode(F.array(*map(F.lit, sets["specimens"]))).alias("training_set"), F.col("verdict").alias(LABEL), *FEATURES)
    scored = scoring.score_grouped(
        both, models.likelihoods, models.priors, models.group_cols, models.features, models.classes, models.cells
    )
    tested = evaluation.correct_share(scored, LABEL, group_cols=["training_set"])
    trained = models.priors.groupBy("training_set").agg(F.sum("n").alias("train_rows"))
    names = spark.createDataFrame([(s,) for s in sets["specimens"]], "training_set string")
    out = names.join(trained, "training_set", "left").join(tested, "training_set", "left").fillna(0)
    return out.select("training_set", "train_rows", F.col("rows").alias("test_rows"), F.col("kept").alias("kept_test_rows"), "accuracy")


def retrain_decision(
    spark: SparkSession, data_dir: str, min_accuracy: float = MIN_ACCURACY, registry_dir: str | None = None
) -> DataFrame:
    """Whether a model retrained for the month of the latest request replaces the served one.

    The candidate learns from specimens observed before that month and is
    tested on those observed in it.  It is published to the registry only when
    it reaches ``min_accuracy`` and beats the accuracy of the month's served
    answers; otherwise the published model stays as it is.
    """
    schema = "month date, verified bigint, served_accuracy double, kept_test_rows bigint, backtest_accuracy double, publish boolean"
    month = read_table(spark, data_dir, "predict_requests").agg(utc_month(F.max("received_at"))).first()[0]
    if month is None:
        return spark.createDataFrame([], schema)
    served = request_jobs.served_prediction_accuracy(spark, data_dir).where(F.col("month") == F.lit(month)).first()
    observed = utc_month(F.col("observed_at"))
    clean = clean_rows(read_table(spark, data_dir, "specimens")).select(LABEL, *FEATURES, observed.alias("month"))
    clean = materialize(clean.where(F.col("month") <= F.lit(month)))
    earlier = clean.where(F.col("month") < F.lit(month))
    kept, accuracy = 0, 0.0
    if not earlier.isEmpty():
        candidate = fit(earlier, LABEL, FEATURES)
        result = evaluation.correct_share(scoring.score(clean.where(F.col("month") == F.lit(month)), candidate), LABEL).first()
        kept, accuracy = result["kept"], result["accuracy"]
    publish = accuracy >= min_accuracy and accuracy > served["accuracy"]
    if publish:
        ModelRegistry(spark, registry_dir or f"{shared_dir(spark)}/sporecast/published").publish(candidate)
    return spark.createDataFrame([(month, served["verified"], served["accuracy"], kept, accuracy, publish)], schema)
