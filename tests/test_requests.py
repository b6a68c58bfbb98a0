"""Request validation and scoring, in batch and as a stream."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sporecast.operators import requests as req
from sporecast.operators import scoring
from sporecast.operators.model import fit
from sporecast.plans import cleaning_jobs, model_jobs, request_jobs
from sporecast.streaming.tables import VersionedTable

TRAIN = [
    (1, "foul", "flat", "p"), (2, "foul", "bell", "p"), (3, "none", "flat", "p"), (4, "none", "bell", "e"),
    (5, "none", "flat", "e"), (6, "almond", "bell", "e"), (7, "almond", "bell", "e"), (8, "foul", "bell", "e"),
]


@pytest.fixture(scope="module")
def model(spark):
    df = spark.createDataFrame(TRAIN, "id bigint, odor string, `cap-shape` string, label string")
    return fit(df, "label", ["odor", "cap-shape"])


REQUESTS = [
    (1, {"odor": "foul", "cap-shape": "flat"}),
    (2, {}),
    (3, {"odor": "foul", "zzz": "1"}),
    (4, {"odor": "foul", "cap-shape": "flat", "zzz": "1"}),
    (5, {"odor": "musty", "cap-shape": "flat"}),
    (6, None),
    (7, {"odor": "foul", "cap-shape": None}),
    (8, {"odor ": "foul", "cap-shape": "flat", "Odor": "x"}),
]


def test_request_statuses(spark, model):
    df = spark.createDataFrame(REQUESTS, "request_id bigint, features map<string,string>")
    out = {r["request_id"]: (r["status"], r["detail"], r["prediction"]) for r in req.score_requests(df, model).collect()}
    assert out == {
        1: ("ok", None, "p"),
        2: ("missing_features", "cap-shape, odor", None),
        3: ("missing_features", "cap-shape", None),
        4: ("unknown_features", "zzz", None),
        5: ("unseen_value", "odor=musty", None),
        6: ("missing_features", "cap-shape, odor", None),
        7: ("unseen_value", "cap-shape=", None),
        8: ("missing_features", "odor", None),
    }


def test_validate_requests(spark):
    df = spark.createDataFrame(REQUESTS, "request_id bigint, features map<string,string>")
    out = {r["request_id"]: (r["missing"], r["unknown"]) for r in req.validate_requests(df, ["odor", "cap-shape"]).collect()}
    assert out[1] == (None, None) and out[6] == ("cap-shape, odor", None)
    assert out[8] == ("odor", "Odor, odor ")


def test_versioned_table_rewrites_a_batch_idempotently(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"))
    assert table.latest() is None
    merge = table.merge_batch(lambda cur, batch: batch if cur is None else cur.unionByName(batch))
    merge(spark.createDataFrame([(1,)], "x int"), 0)
    merge(spark.createDataFrame([(2,)], "x int"), 1)
    merge(spark.createDataFrame([(2,)], "x int"), 1)
    assert sorted(r["x"] for r in table.read().collect()) == [1, 2]


def test_request_values_match_the_trained_type_at_any_model_size(spark):
    rows = [("e", 5.0, 1), ("e", 5.0, 2), ("p", 7.5, 3), ("p", 5.0, 3)]
    model = fit(spark.createDataFrame(rows, "label string, width double, rings int"), "label", ["width", "rings"])
    requests = [
        (1, {"width": "5", "rings": "2"}),
        (2, {"width": "7.50", "rings": "3"}),
        (3, {"width": "wide", "rings": "3"}),
        (4, {"width": "5", "rings": "2.5"}),
    ]
    table = spark.createDataFrame(requests, "id int, features map<string,string>")
    values = {f: F.try_element_at("features", F.lit(f)) for f in model.features}
    for sizes in ({}, {"literal_domain_max": 0}, {"literal_domain_max": 0, "broadcast_limit": 0}):
        scored = scoring.score(table, model, values=values, **sizes).collect()
        found = {r["id"]: (r["prediction"], r["first_unseen"]) for r in scored}
        assert found == {1: ("e", None), 2: ("p", None), 3: (None, "width=wide"), 4: (None, "rings=2.5")}


def test_requests_are_checked_against_the_published_schema(spark, sf0001, tmp_path):
    published = model_jobs.publish_feature_schema(spark, sf0001, str(tmp_path / "schema"))
    plain = request_jobs.validate_requests(spark, sf0001)
    assert plain.exceptAll(request_jobs.validate_requests(spark, sf0001, str(tmp_path / "schema"))).isEmpty()
    published.where("feature <> 'odor'").write.parquet(str(tmp_path / "smaller"))
    unknown = request_jobs.validate_requests(spark, sf0001, str(tmp_path / "smaller")).where("unknown LIKE '%odor%'")
    assert unknown.count() > 0


def test_cleaning_reports_what_it_dropped(spark, sf0001, tmp_path):
    kept = cleaning_jobs.clean_specimens(spark, sf0001, str(tmp_path)).count()
    report = spark.read.parquet(str(tmp_path)).first()
    assert report.dropped_columns == ["stalk_root", "notes"] and report.constant_columns == ["veil_type"]
    assert report.dropped_rows + kept == spark.read.parquet(f"{sf0001}/specimens.parquet").count()
