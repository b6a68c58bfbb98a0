"""Laws of the split jobs on the sf0.01 specimens, and k-fold against separately fitted models."""

from __future__ import annotations

from pyspark.sql import functions as F

from sporecast.operators import scoring, splitting
from sporecast.operators.model import fit
from sporecast.plans import evaluation_jobs
from sporecast.plans.specimens import FEATURES, ID, LABEL, clean_rows, read_table


def _clean(spark, sf001):
    return clean_rows(read_table(spark, sf001, "specimens"))


def test_stratified_split_laws(spark, sf001):
    clean = _clean(spark, sf001)
    counts = {r[LABEL]: r["count"] for r in clean.groupBy(LABEL).count().collect()}
    split = evaluation_jobs.stratified_split(spark, sf001)
    assert split.count() == sum(counts.values()) == split.select(ID).distinct().count()
    quotas = splitting.class_quotas(counts, 0.3)
    trained = {r[LABEL]: r["count"] for r in split.where("side = 'train'").groupBy(LABEL).count().collect()}
    assert trained == quotas
    again = {r[ID]: r["side"] for r in evaluation_jobs.stratified_split(spark, sf001).collect()}
    assert again == {r[ID]: r["side"] for r in split.collect()}


def test_kfold_matches_separately_fitted_models(spark, sf001):
    result = {r["fold"]: r for r in evaluation_jobs.kfold_cross_validation(spark, sf001).collect()}
    clean = _clean(spark, sf001).select(ID, LABEL, *FEATURES)
    folds = splitting.kfold_assign(clean, LABEL, [ID], k=5, seed=42).cache()
    total = clean.count()
    assert sum(r["test_rows"] for r in result.values()) == total
    for k in range(1, 6):
        train = folds.where(F.col("fold") != k)
        test = folds.where(F.col("fold") == k)
        model = fit(train, LABEL, FEATURES)
        scored = scoring.score(test, model).where("all_known")
        kept = scored.count()
        correct = scored.where(F.col("prediction") == F.col(LABEL)).count()
        row = result[k]
        assert row["train_rows"] + row["test_rows"] == total
        assert row["kept_test_rows"] == kept
        assert abs(row["accuracy"] - correct / kept) < 1e-12
    folds.unpersist()


def test_gated_training_laws(spark, sf001, tmp_path):
    row = evaluation_jobs.train_gated_classifier(spark, sf001, output_dir=str(tmp_path / "out")).collect()[0]
    assert row["tp"] + row["fp"] + row["tn"] + row["fn"] == row["kept_test_rows"] <= row["test_rows"]
    assert row["passed"] and row["accuracy"] >= 0.8
    assert spark.read.parquet(str(tmp_path / "out" / "feature_schema")).count() == len(FEATURES)


def test_rejection_summary_covers_each_request_once(spark, sf001):
    from sporecast.plans import request_jobs

    rows = request_jobs.request_rejection_summary(spark, sf001).collect()
    distinct = spark.read.parquet(f"{sf001}/predict_requests.parquet").select("request_id").distinct().count()
    assert sum(r["requests"] for r in rows) == distinct
    assert abs(sum(r["share"] for r in rows) - 1.0) < 1e-9
    assert {r["status"] for r in rows} <= {"ok", "missing_features", "unknown_features", "unseen_value"}
    assert all((r["detail"] is None) == (r["status"] == "ok") for r in rows)
