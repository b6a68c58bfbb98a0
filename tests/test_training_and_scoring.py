"""Hand-computed training, scoring and evaluation on a tiny table."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from sporecast.operators import evaluation, scoring, training
from sporecast.operators.model import fit, load_model

TRAIN = [
    (1, "foul", "flat", "p"),
    (2, "foul", "bell", "p"),
    (3, "none", "flat", "p"),
    (4, "none", "bell", "e"),
    (5, "none", "flat", "e"),
    (6, "almond", "bell", "e"),
    (7, "almond", "bell", "e"),
    (8, "foul", "bell", "e"),
]
TEST = [
    (11, "foul", "flat", "p"),
    (12, "foul", "flat", "p"),
    (13, "foul", "bell", "p"),
    (14, "almond", "flat", "p"),
    (15, "none", "flat", "e"),
    (16, "none", "bell", "e"),
    (17, "almond", "bell", "e"),
    (18, "almond", "bell", "e"),
    (19, "musty", "flat", "p"),
]
SCHEMA = "id bigint, odor string, `cap-shape` string, label string"
FEATURES = ["odor", "cap-shape"]


@pytest.fixture(scope="module")
def tiny(spark):
    return spark.createDataFrame(TRAIN, SCHEMA), spark.createDataFrame(TEST, SCHEMA)


def _probs(model):
    return {(r["label"], r["feature"], r["value"]): math.exp(r["log_prob"]) for r in model.likelihoods.collect()}


def test_conditional_smoothing_probabilities(tiny):
    train, _ = tiny
    model = fit(train, "label", FEATURES)
    p = _probs(model)
    expected = {
        ("p", "odor", "almond"): 1 / 6, ("p", "odor", "foul"): 3 / 6, ("p", "odor", "none"): 2 / 6,
        ("p", "cap-shape", "bell"): 1 / 3, ("p", "cap-shape", "flat"): 2 / 3,
        ("e", "odor", "almond"): 2 / 5, ("e", "odor", "foul"): 1 / 5, ("e", "odor", "none"): 2 / 5,
        ("e", "cap-shape", "bell"): 4 / 5, ("e", "cap-shape", "flat"): 1 / 5,
    }
    assert set(p) == set(expected)
    for key, value in expected.items():
        assert p[key] == pytest.approx(value, rel=1e-12)
    smoothed = {(r["label"], r["feature"]) for r in model.likelihoods.where("smoothed").collect()}
    assert smoothed == {("p", "odor")}
    priors = {r["label"]: math.exp(r["log_prior"]) for r in model.priors.collect()}
    assert priors == pytest.approx({"p": 3 / 8, "e": 5 / 8})


def test_forced_smoothing_probabilities(tiny):
    train, _ = tiny
    p = _probs(fit(train, "label", FEATURES, force_smoothing=True))
    assert p[("p", "cap-shape", "bell")] == pytest.approx(2 / 5)
    assert p[("e", "odor", "almond")] == pytest.approx(3 / 8)
    assert p[("e", "cap-shape", "flat")] == pytest.approx(2 / 7)


def test_probabilities_sum_to_one_per_class_and_feature(tiny):
    train, _ = tiny
    model = fit(train, "label", FEATURES)
    sums = model.likelihoods.groupBy("label", "feature").agg(F.sum(F.exp("log_prob")).alias("s")).collect()
    for r in sums:
        assert r["s"] == pytest.approx(1.0)


EXPECTED_PRED = {11: "p", 12: "p", 13: "e", 14: "e", 15: "p", 16: "e", 17: "e", 18: "e", 19: None}


def test_predictions_and_scores(tiny):
    train, test = tiny
    model = fit(train, "label", FEATURES)
    rows = {r["id"]: r for r in scoring.score(test, model, keep_scores=True).collect()}
    assert {i: r["prediction"] for i, r in rows.items()} == EXPECTED_PRED
    idx = {c: i for i, c in enumerate(model.classes)}
    assert math.exp(rows[11]["scores"][idx["p"]]) == pytest.approx(1 / 8)
    assert math.exp(rows[11]["scores"][idx["e"]]) == pytest.approx(1 / 40)
    assert rows[19]["first_unseen"] == "odor=musty"


def test_both_lookup_plans_agree(tiny):
    train, test = tiny
    model = fit(train, "label", FEATURES)
    literal = {r["id"]: r["prediction"] for r in scoring.score(test, model).collect()}
    joined = {r["id"]: r["prediction"] for r in scoring.score(test, model, literal_domain_max=0).collect()}
    shuffled = {
        r["id"]: r["prediction"]
        for r in scoring.score(test, model, literal_domain_max=0, broadcast_limit=0, salt_buckets=4).collect()
    }
    assert literal == joined == shuffled == EXPECTED_PRED


def test_unseen_value_modes(tiny):
    train, test = tiny
    model = fit(train, "label", FEATURES)
    ignore = {r["id"]: r["prediction"] for r in scoring.score(test, model, unseen="ignore").collect()}
    assert ignore[19] == "p"
    with pytest.raises(Exception, match="odor=musty"):
        scoring.score(test, model, unseen="fail").where(F.col("prediction").isNotNull()).count()
    with pytest.raises(ValueError):
        scoring.score(test, model, unseen="skip")


def test_partial_features_and_unknown_feature(tiny):
    train, test = tiny
    model = fit(train, "label", FEATURES)
    scored = scoring.score(test, model, features=["odor"]).collect()
    assert all(r["prediction"] is not None for r in scored if r["odor"] != "musty")
    with pytest.raises(ValueError, match="stalk"):
        scoring.score(test, model, features=["stalk-root"])


def test_evaluation_report_and_gate(tiny):
    train, test = tiny
    model = fit(train, "label", FEATURES)
    scored = scoring.score(test, model)
    counts = evaluation.confusion_counts(scored, "label", "p").collect()[0]
    assert (counts["tp"], counts["fp"], counts["tn"], counts["fn"]) == (2, 1, 3, 2)
    report = evaluation.evaluation_report(scored, "label", "p").collect()[0]
    assert report["accuracy"] == pytest.approx(5 / 8)
    assert report["precision"] == pytest.approx(2 / 3)
    assert report["recall"] == pytest.approx(1 / 2)
    assert report["f1_score"] == pytest.approx(4 / 7)
    assert report["total_samples"] == 8
    gate = evaluation.accuracy_gate(evaluation.evaluation_report(scored, "label", "p"), 0.625).collect()[0]
    assert gate["passed"]
    failing = evaluation.accuracy_gate(evaluation.evaluation_report(scored, "label", "p"), 0.8).collect()[0]
    with pytest.raises(evaluation.AccuracyGateError, match="0.625"):
        evaluation.enforce_gate(failing)


def test_degenerate_reports(spark, tiny):
    train, test = tiny
    model = fit(train, "label", FEATURES)
    empty = evaluation.evaluation_report(scoring.score(test.limit(0), model), "label", "p").collect()[0]
    assert empty["accuracy"] == 0.0 and empty["total_samples"] == 0
    only_unseen = scoring.score(test.where("id = 19"), model)
    report = evaluation.evaluation_report(only_unseen, "label", "p").collect()[0]
    assert report["total_samples"] == 0 and report["f1_score"] == 0.0


def test_ties_go_to_the_smaller_label(spark):
    train = spark.createDataFrame([(1, "none", "flat", "p"), (2, "none", "flat", "e")], SCHEMA)
    model = fit(train, "label", FEATURES)
    assert scoring.score(train, model).select("prediction").distinct().collect()[0][0] == "e"


def test_fit_rejects_bad_input(spark):
    with pytest.raises(ValueError, match="empty"):
        fit(spark.createDataFrame([], SCHEMA), "label", FEATURES)
    with_null = spark.createDataFrame([(1, None, "flat", "p"), (2, "foul", "bell", "e")], SCHEMA)
    with pytest.raises(ValueError, match="odor"):
        fit(with_null, "label", FEATURES)
    null_label = spark.createDataFrame([(1, "foul", "flat", None), (2, "foul", "bell", "e")], SCHEMA)
    with pytest.raises(ValueError, match="label"):
        fit(null_label, "label", FEATURES)
    with pytest.raises(ValueError, match="alpha"):
        fit(null_label, "label", FEATURES, alpha=-1)


def test_model_round_trip(spark, tiny, tmp_path):
    train, test = tiny
    model = fit(train, "label", FEATURES)
    model.save(str(tmp_path / "model"))
    again = load_model(spark, str(tmp_path / "model"))
    assert again.features == model.features and again.classes == model.classes
    first = {r["id"]: r["prediction"] for r in scoring.score(test, model).collect()}
    second = {r["id"]: r["prediction"] for r in scoring.score(test, again).collect()}
    assert first == second
    with pytest.raises(FileNotFoundError):
        load_model(spark, str(tmp_path / "missing"))


def test_feature_schema_sorted(tiny):
    train, _ = tiny
    schema = {r["feature"]: r["values"] for r in fit(train, "label", FEATURES).feature_schema().collect()}
    assert schema == {"odor": ["almond", "foul", "none"], "cap-shape": ["bell", "flat"]}


def test_grouped_models_match_single_models(spark, tiny):
    train, test = tiny
    both = train.withColumn("g", F.lit("a")).unionByName(train.withColumn("g", F.lit("b")))
    cube = training.count_cube(both, "label", FEATURES, ["g"])
    models = training.fit_groups_from_cube(cube, ["g"], FEATURES)
    scored = scoring.score_grouped(
        test.withColumn("g", F.lit("b")), models.likelihoods, models.priors, ["g"], models.features, models.classes, models.cells
    )
    assert {r["id"]: r["prediction"] for r in scored.collect()} == EXPECTED_PRED
    for broadcast_limit in (scoring.BROADCAST_LIMIT_BYTES, 0):
        joined = scoring.score_grouped(
            test.withColumn("g", F.lit("b")), models.likelihoods, models.priors, ["g"], models.features, models.classes,
            models.cells, broadcast_limit=broadcast_limit, literal_cells_max=0,
        )
        assert {r["id"]: r["prediction"] for r in joined.collect()} == EXPECTED_PRED


def test_grouped_lookup_plans_agree_with_null_and_missing_groups(spark, tiny):
    train, test = tiny
    groups = train.withColumn("g", F.when(F.col("id") % 2 == 0, F.lit("even"))).unionByName(
        train.withColumn("g", F.lit("all"))
    )
    cube = training.count_cube(groups, "label", FEATURES, ["g"])
    models = training.fit_groups_from_cube(cube, ["g"], FEATURES)
    probe = (
        test.withColumn("g", F.lit("all"))
        .unionByName(test.withColumn("g", F.lit(None).cast("string")))
        .unionByName(test.withColumn("g", F.lit("unknown")))
    )
    results = []
    for literal_max, limit in ((10_000, scoring.BROADCAST_LIMIT_BYTES), (0, scoring.BROADCAST_LIMIT_BYTES), (0, 0)):
        scored = scoring.score_grouped(
            probe, models.likelihoods, models.priors, ["g"], models.features, models.classes, models.cells,
            broadcast_limit=limit, literal_cells_max=literal_max, salt_buckets=3,
        )
        results.append(sorted((r["g"] or "", r["id"], r["prediction"] or "") for r in scored.collect()))
    assert results[0] == results[1] == results[2]
    by_key = {(g, i): p for g, i, p in results[0]}
    assert all(by_key[("all", i)] == (p or "") for i, p in EXPECTED_PRED.items())
    assert all(by_key[("unknown", i)] == "" for i in EXPECTED_PRED)
