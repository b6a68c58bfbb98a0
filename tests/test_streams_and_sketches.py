"""Streaming restarts and sketch accuracy on the sf0.01 tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sporecast.plans import specimen_summaries
from sporecast.plans.reference_sql import reference_sql
from sporecast.session import new_job_dir
from sporecast.streaming import jobs
from tests.compare import duck


def test_dedup_stream_resumes_without_repeating(spark, sf001, tmp_path):
    # Feed the request log in two halves through one checkpoint.
    source = tmp_path / "requests"
    source.mkdir()
    full = spark.read.parquet(f"{sf001}/predict_requests.parquet")
    ids = full.select("request_id").distinct().count()
    first = full.where(F.col("received_at") < F.lit("2025-06-01").cast("timestamp"))
    second = full.where(F.col("received_at") >= F.lit("2025-06-01").cast("timestamp"))
    first.write.parquet(str(source / "part1"))
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    jobs.request_dedup_stream_job(spark, str(source / "part*"), out, ckpt)
    n1 = spark.read.parquet(out).count()
    jobs.request_dedup_stream_job(spark, str(source / "part*"), out, ckpt)
    assert spark.read.parquet(out).count() == n1
    second.write.parquet(str(source / "part2"))
    jobs.request_dedup_stream_job(spark, str(source / "part*"), out, ckpt)
    result = spark.read.parquet(out)
    assert result.count() == ids == result.select("request_id").distinct().count()


def test_score_stream_fails_without_model(spark, sf001, tmp_path):
    with pytest.raises(FileNotFoundError):
        jobs.score_requests_stream_job(
            spark, f"{sf001}/predict_requests.parquet", str(tmp_path / "no-model"), str(tmp_path / "o"), str(tmp_path / "c")
        )


def test_distinct_count_sketch_within_error(spark, sf001):
    approx = {
        (r["site_id"], r["month"]): r["approx_specimens"]
        for r in specimen_summaries.approx_specimens_per_site_month(spark, sf001).collect()
    }
    exact = {(r[0], r[1]): r[2] for r in duck(sf001).execute(reference_sql("exact_specimens_per_site_month")).fetchall()}
    assert set(approx) == set(exact)
    errors = [abs(approx[k] - exact[k]) / exact[k] for k in exact]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_frequent_values_and_approx_median(spark, sf001):
    con = duck(sf001)
    freq = {(r["feature"], r["value"]): r["approx_count"] for r in specimen_summaries.approx_value_frequencies(spark, sf001).collect()}
    for feature in ("odor", "cap_color", "veil_type"):
        counts = con.execute(f"SELECT {feature}, count(*) FROM specimens WHERE {feature} IS NOT NULL GROUP BY 1").fetchall()
        n = sum(c for _, c in counts)
        for value, c in counts:
            if c >= 0.01 * n:
                assert abs(freq[(feature, value)] - c) <= 0.001 * n
            elif c < 0.009 * n:
                assert (feature, value) not in freq
    from sporecast.plans import cleaning_jobs

    fills = {r["column_name"]: r for r in cleaning_jobs.approx_median_fill(spark, sf001).collect()}
    for column in ("cap_diameter", "spot_count"):
        values = sorted(
            v for (v,) in con.execute(f"SELECT {column}::DOUBLE FROM specimens WHERE {column} IS NOT NULL AND NOT isnan({column}::DOUBLE)").fetchall()
        )
        n = len(values)
        below = sum(v < fills[column]["fill_value"] for v in values)
        at_most = sum(v <= fills[column]["fill_value"] for v in values)
        assert below - 0.01 * n <= n / 2 <= at_most + 0.01 * n
        assert fills[column]["filled_rows"] == con.execute(
            f"SELECT count(*) FROM specimens WHERE {column} IS NULL OR isnan({column}::DOUBLE)"
        ).fetchall()[0][0]


def test_job_folders_are_fresh(spark):
    assert new_job_dir(spark, "x") != new_job_dir(spark, "x")


def test_upsert_stream_over_two_deliveries_equals_current(spark, sf001, tmp_path):
    # Deliver the specimens in two halves through one checkpoint; the target must
    # end as the latest version of every specimen.
    source = tmp_path / "deliveries"
    source.mkdir()
    full = spark.read.parquet(f"{sf001}/specimens.parquet")
    cut = F.lit("2025-07-01").cast("timestamp")
    full.where(F.col("ingested_at") < cut).write.parquet(str(source / "part1"))
    target, ckpt = str(tmp_path / "target"), str(tmp_path / "ckpt")
    jobs.upsert_specimens_stream_job(spark, str(source / "part*"), target, ckpt)
    full.where(F.col("ingested_at") >= cut).write.parquet(str(source / "part2"))
    jobs.upsert_specimens_stream_job(spark, str(source / "part*"), target, ckpt)
    jobs.upsert_specimens_stream_job(spark, str(source / "part*"), target, ckpt)
    from sporecast.streaming.tables import RangedTable

    got = RangedTable(spark, target, "specimen_id").read(full.schema).select("specimen_id", "ingested_at", "poisonous")
    expected = specimen_summaries.current_specimens(spark, sf001, str(tmp_path / "current")).select(
        "specimen_id", "ingested_at", "poisonous"
    )
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
