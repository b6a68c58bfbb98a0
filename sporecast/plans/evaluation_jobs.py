"""Model-quality jobs that train many models at once.

Per-site and per-biome models, k-fold cross-validation, smoothing and alpha
comparisons and the monthly retraining backtest all train *grouped* models:
one count cube keyed by the group, turned into one model per group, and the
scored rows join their group's packed model (broadcast when provably small,
salted otherwise).  A backtest or cross-validation therefore scans the
specimens once for training, however many models it fits.

Also here: the seeded stratified split of the clean specimens and the gated
training job that publishes a model only when it is accurate enough.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sporecast.functions.columns import utc_month
from sporecast.operators import cleaning, evaluation, scoring, splitting, training
from sporecast.operators.evaluation import AccuracyGateError
from sporecast.operators.linked import fit_linked
from sporecast.operators.model import fit
from sporecast.plans.specimens import (
    FEATURES,
    ID,
    LABEL,
    MIN_ACCURACY,
    POSITIVE_CLASS,
    SEED,
    TEST_SHARE,
    TRAITS,
    clean_rows,
    latest_versions,
    read_table,
    time_split,
)
from sporecast.plans.gated_training import train_and_gate
from sporecast.session import materialize, new_job_dir

log = logging.getLogger(__name__)


def _grouped_eval(train: DataFrame, test: DataFrame, group_cols, alpha=1.0, force=False):
    """Fit one model per group on ``train`` and score ``test`` with its group's model."""
    cube = training.count_cube(train, LABEL, FEATURES, group_cols)
    models = training.fit_groups_from_cube(cube, group_cols, FEATURES, alpha=alpha, force_smoothing=force)
    return models, _score_with(models, test)


def _score_with(models: training.GroupedModels, test: DataFrame) -> DataFrame:
    return scoring.score_grouped(
        test, models.likelihoods, models.priors, models.group_cols, models.features, models.classes, models.cells
    )


def _group_summary(models: training.GroupedModels, scored: DataFrame, group_cols) -> DataFrame:
    """train_rows, test_rows, kept_test_rows and accuracy per group with both sides."""
    g = list(group_cols)
    train_rows = models.priors.groupBy(*g).agg(F.sum("n").cast("long").alias("train_rows"))
    test = evaluation.correct_share(scored, LABEL, "prediction", g).select(
        *g,
        F.col("rows").alias("test_rows"),
        F.col("kept").alias("kept_test_rows"),
        F.col("correct").alias("_correct"),
    )
    cond = [train_rows[c].eqNullSafe(test[c]) for c in g]
    joined = train_rows.join(test, on=cond, how="inner").select(
        *[train_rows[c] for c in g], "train_rows", "test_rows", "kept_test_rows", "_correct"
    )
    return joined.select(
        *g,
        "train_rows",
        "test_rows",
        "kept_test_rows",
        F.coalesce(F.try_divide(F.col("_correct").cast("double"), F.col("kept_test_rows").cast("double")), F.lit(0.0)).alias("accuracy"),
    )


def per_site_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """A separate classifier per collecting site, trained and evaluated on the time split."""
    train, test = time_split(spark, data_dir)
    models, scored = _grouped_eval(train, test, ["site_id"])
    return _group_summary(models, scored, ["site_id"])


def per_biome_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """One classifier per site biome (a NULL biome is its own group)."""
    sites = read_table(spark, data_dir, "sites").select("site_id", "biome")
    train, test = time_split(spark, data_dir)
    train = train.join(sites, "site_id", "left")
    test = test.join(sites, "site_id", "left")
    models, scored = _grouped_eval(train, test, ["biome"])
    return _group_summary(models, scored, ["biome"])


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_rows(read_table(spark, data_dir, "specimens"))


def kfold_cross_validation(spark: SparkSession, data_dir: str, k: int = 5, seed: int = SEED) -> DataFrame:
    """Stratified k-fold cross-validation over the clean specimens.

    The cube is counted once per fold of the rows; each target fold's
    training cube is the sum over the other folds.
    """
    rows = splitting.kfold_assign(_clean(spark, data_dir), LABEL, [ID], k=k, seed=seed)
    rows = materialize(rows.select(ID, LABEL, *FEATURES, "fold"))
    by_fold = training.count_cube(rows, LABEL, FEATURES, ["fold"]).withColumnRenamed("fold", "_src")
    others = F.filter(F.sequence(F.lit(1), F.lit(k)), lambda x: x != F.col("_src"))
    cube = (
        by_fold.select(F.explode(others).alias("fold"), "label", "feature", "value", "n")
        .groupBy("fold", "label", "feature", "value")
        .agg(F.sum("n").alias("n"))
    )
    models = training.fit_groups_from_cube(cube, ["fold"], FEATURES)
    scored = _score_with(models, rows)
    return _group_summary(models, scored, ["fold"]).select(
        F.col("fold").cast("int"), "train_rows", "test_rows", "kept_test_rows", "accuracy"
    )


def smoothing_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out accuracy of conditional against forced (every group) smoothing."""
    train, test = time_split(spark, data_dir)
    base = training.count_cube(train, LABEL, FEATURES)
    modes = F.array(F.lit("conditional"), F.lit("forced"))
    cube = base.select(F.explode(modes).alias("mode"), "*")
    models = training.fit_groups_from_cube(cube, ["mode"], FEATURES, force_smoothing=F.col("mode") == "forced")
    scored = _score_with(models, test.select(F.explode(modes).alias("mode"), "*"))
    return _group_summary(models, scored, ["mode"]).select("mode", "kept_test_rows", "accuracy")


def linked_traits_classifier(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Hold-out results of a classifier whose traits may each depend on one other, beside those of the present one.

    The links and weights are written to ``model_dir``.
    """
    train, test = time_split(spark, data_dir)
    independent = fit(train, LABEL, FEATURES)
    linked = fit_linked(train, independent)
    linked.save(model_dir or new_job_dir(spark, "linked_model"))
    results = []
    for name, scored in (
        # Pairs of values are many. Hash joins find their weights; constant maps would be searched entry by entry.
        ("linked", scoring.score(test, linked.model, values=linked.values(), literal_domain_max=0)),
        ("independent", scoring.score(test, independent)),
    ):
        counts = evaluation.confusion_counts(scored.where("all_known"), LABEL, POSITIVE_CLASS)
        accuracy = F.coalesce(F.try_divide((F.col("tp") + F.col("tn")).cast("double"), F.col("n").cast("double")), F.lit(0.0))
        results.append(counts.select(F.lit(name).alias("classifier"), "tp", "fp", "tn", "fn", accuracy.alias("accuracy")))
    return results[0].unionByName(results[1])


# Scores closer than this are a tie, which goes to edible.
TIE = 1e-9


def shortest_request_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traits in the order in which a request form should ask for them.

    Each step adds the trait that, with those chosen before, predicts most
    hold-out rows correctly.  What each trait adds to the score for p over that
    for e is stored once; a step is one aggregate that tries all traits left.
    """
    train, test = time_split(spark, data_dir)
    model = fit(train, LABEL, FEATURES)
    rows, weights, _ = scoring.weigh(test, model, {f: F.col(f) for f in FEATURES}, FEATURES)
    prior = {r["label"]: r["log_prior"] for r in model.priors.select("label", "log_prior").collect()}
    both = {"p", "e"} <= set(prior)
    place = {c: i for i, c in enumerate(model.classes)}
    leads = {f: (w[place["p"]] - w[place["e"]]) if both else w[0] * 0 for f, w in weights.items()}
    leads = materialize(rows.select((F.col(LABEL) == "p").alias("_p"), *[lead.alias(f) for f, lead in leads.items()]).dropna())
    score = F.lit(prior["p"] - prior["e"] if both else float("inf") if "p" in prior else float("-inf"))
    left, steps = list(FEATURES), []
    while left:
        right = [F.count_if((score + F.col(f) >= TIE) == F.col("_p")).alias(f) for f in left]
        kept, *correct = leads.agg(F.count(F.lit(1)), *right).first()
        best = max(range(len(left)), key=lambda i: (correct[i], -i))
        steps.append((len(steps) + 1, left[best], kept, correct[best], correct[best] / kept if kept else 0.0))
        score = score + F.col(left.pop(best))
    return spark.createDataFrame(steps, "step int, feature string, kept_rows bigint, correct bigint, accuracy double")


# Smoothing strengths compared by the alpha sweep.
SWEEP_ALPHAS = (0.01, 0.1, 0.5, 1.0, 2.0, 5.0)


def alpha_sweep(spark: SparkSession, data_dir: str, alphas=SWEEP_ALPHAS) -> DataFrame:
    """Confusion counts and accuracy of fully smoothed models across alphas."""
    train, test = time_split(spark, data_dir)
    base = training.count_cube(train, LABEL, FEATURES)
    values = F.array(*[F.lit(float(a)) for a in alphas])
    cube = base.select(F.explode(values).alias("alpha"), "*")
    models = training.fit_groups_from_cube(cube, ["alpha"], FEATURES, alpha=F.col("alpha"), force_smoothing=True)
    scored = _score_with(models, test.select(F.explode(values).alias("alpha"), "*"))
    counts = evaluation.confusion_counts(scored, LABEL, POSITIVE_CLASS, group_cols=["alpha"])
    grid = spark.createDataFrame([(float(a),) for a in alphas], "alpha double")
    out = grid.join(counts, "alpha", "left").fillna(0, ["tp", "fp", "tn", "fn", "n"])
    acc = F.coalesce(F.try_divide((F.col("tp") + F.col("tn")).cast("double"), F.col("n").cast("double")), F.lit(0.0))
    return out.select("alpha", "tp", "fp", "tn", "fn", acc.alias("accuracy"))


# The backtest replays these months (first days, UTC).
BACKTEST_FIRST = date(2025, 1, 1)
BACKTEST_LAST = date(2026, 12, 1)


def _month_lit(d: date) -> Column:
    return F.lit(d).cast("date")


def monthly_retrain_backtest(
    spark: SparkSession, data_dir: str, first: date = BACKTEST_FIRST, last: date = BACKTEST_LAST
) -> DataFrame:
    """Each month, a model fit on all clean specimens observed before it, scored on that month.

    Counts are taken once per observation month; each month's training cube
    is the running sum of earlier months, built by fanning every monthly
    cube row out to the later target months.
    """
    rows = _clean(spark, data_dir).withColumn("_obs_month", utc_month(F.col("observed_at")))
    rows = materialize(rows.select(ID, LABEL, *FEATURES, "_obs_month"))
    by_month = training.count_cube(rows, LABEL, FEATURES, ["_obs_month"])
    start = F.greatest(F.add_months(F.col("_obs_month"), 1), _month_lit(first))
    targets = F.sequence(start, _month_lit(last), F.expr("INTERVAL 1 MONTH"))
    targets = F.when(start <= _month_lit(last), targets).otherwise(F.array().cast("array<date>"))
    cube = (
        by_month.select(F.explode(targets).alias("month"), "label", "feature", "value", "n")
        .groupBy("month", "label", "feature", "value")
        .agg(F.sum("n").alias("n"))
    )
    models = training.fit_groups_from_cube(cube, ["month"], FEATURES)
    test = rows.where((F.col("_obs_month") >= _month_lit(first)) & (F.col("_obs_month") <= _month_lit(last)))
    scored = _score_with(models, test.withColumnRenamed("_obs_month", "month"))
    summary = _group_summary(models, scored, ["month"])
    months = spark.createDataFrame([(first, last)], "a date, b date").select(
        F.explode(F.sequence("a", "b", F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    train_rows = models.priors.groupBy("month").agg(F.sum("n").cast("long").alias("_tr"))
    out = months.join(summary, "month", "left").join(train_rows, "month", "left")
    return out.select(
        "month",
        F.coalesce("train_rows", "_tr", F.lit(0)).cast("long").alias("train_rows"),
        F.coalesce("test_rows", F.lit(0)).cast("long").alias("test_rows"),
        F.coalesce("kept_test_rows", F.lit(0)).cast("long").alias("kept_test_rows"),
        F.coalesce("accuracy", F.lit(0.0)).alias("accuracy"),
    )


def stratified_split(spark: SparkSession, data_dir: str, test_share: float = TEST_SHARE, seed: int = SEED) -> DataFrame:
    """Seeded, exact stratified train/test assignment of the clean specimens."""
    rows = _clean(spark, data_dir).select(ID, LABEL)
    rows = materialize(rows)
    return splitting.stratified_split(rows, LABEL, [ID], test_share, seed).select(ID, LABEL, "side")


def train_gated_classifier(
    spark: SparkSession,
    data_dir: str,
    min_accuracy: float = MIN_ACCURACY,
    test_share: float = TEST_SHARE,
    seed: int = SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Load, clean, split, fit, evaluate and gate the edibility classifier.

    Current specimen versions lose stalk_root by name and constant traits;
    rows with a missing label or feature go.  A seeded stratified hold-out
    gives the test rows, of which those with values unseen in training are
    not scored.  The model and its feature schema are written only when
    hold-out accuracy reaches ``min_accuracy``; otherwise the job raises
    :class:`AccuracyGateError` and publishes nothing.
    """
    current = latest_versions(read_table(spark, data_dir, "specimens"))
    candidates = [t for t in TRAITS if t != "stalk_root"]
    constants = cleaning.constant_columns(current, candidates)
    features = [t for t in candidates if t not in constants]
    log.info("train_gated_classifier: dropped stalk_root and constant columns %s", constants)
    rows = materialize(cleaning.drop_missing_rows(current.select(ID, LABEL, *features)))
    return train_and_gate(rows, LABEL, features, [ID], POSITIVE_CLASS, min_accuracy, test_share, seed, output_dir)


__all__ = [
    "AccuracyGateError",
    "alpha_sweep",
    "kfold_cross_validation",
    "monthly_retrain_backtest",
    "per_biome_evaluation",
    "per_site_evaluation",
    "smoothing_comparison",
    "stratified_split",
    "train_gated_classifier",
]
