"""Retraining decisions and the registry of published models."""

from __future__ import annotations

import pytest

from sporecast.operators.model import fit
from sporecast.operators.registry import ModelRegistry
from sporecast.plans import evaluation_jobs, release_jobs, request_jobs


def test_decision_agrees_with_backtest_and_served_accuracy(spark, sf001, tmp_path):
    row = release_jobs.retrain_decision(spark, sf001, registry_dir=str(tmp_path)).first()
    served = request_jobs.served_prediction_accuracy(spark, sf001).where(f"month = '{row.month}'").first()
    backtest = evaluation_jobs.monthly_retrain_backtest(spark, sf001).where(f"month = '{row.month}'").first()
    assert (row.verified, row.served_accuracy) == (served.verified, served.accuracy)
    assert (row.kept_test_rows, row.backtest_accuracy) == (backtest.kept_test_rows, backtest.accuracy)
    assert row.publish == (backtest.accuracy >= 0.8 and backtest.accuracy > served.accuracy)
    assert ModelRegistry(spark, str(tmp_path)).feature_schema().count() == 18


def test_rejected_candidate_leaves_the_published_model(spark, sf001, tmp_path):
    registry = ModelRegistry(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        registry.model()
    rows = spark.createDataFrame([("e", "x"), ("p", "y")], "label string, cap string")
    registry.publish(fit(rows, "label", ["cap"]))
    assert not release_jobs.retrain_decision(spark, sf001, min_accuracy=1.0, registry_dir=str(tmp_path)).first().publish
    assert registry.model().features == ("cap",)
    registry.publish(fit(rows.withColumnRenamed("cap", "gill"), "label", ["gill"]))
    assert registry.model().features == ("gill",) and registry.feature_schema().first()["feature"] == "gill"
