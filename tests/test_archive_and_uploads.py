"""The specimen archive, tables kept in ranges, and models of uploaded records, on small made-up tables."""

from __future__ import annotations

import os
import random
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from sporecast.operators import scoring, splitting
from sporecast.operators.model import fit
from sporecast.operators.running import totals_before
from sporecast.plans import specimen_archive, upload_jobs, upload_models
from sporecast.plans.specimens import TRAITS
from sporecast.streaming.jobs import _keep_newest
from sporecast.streaming.tables import RangedTable

DAY = lambda d: datetime(2025, 1, d)


def _files_in(folder: str) -> dict[str, float]:
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, fs in os.walk(folder) for f in fs if f.endswith(".parquet")}


def test_batch_rewrites_only_the_ranges_it_touches(spark, tmp_path):
    schema = "specimen_id long, ingested_at int, note string"
    table = RangedTable(spark, str(tmp_path / "t"), "specimen_id", width=10)
    table.merge(spark.createDataFrame([(i, 1, "old") for i in range(-5, 45)], schema), 0, _keep_newest)
    before = _files_in(tmp_path / "t" / "rows")
    kept = {r: f for r, f in table.folders().items() if r != 2}
    change = spark.createDataFrame([(25, 2, "new"), (26, 0, "late"), (29, 3, None)], schema)
    for _ in range(2):  # a repeated batch changes nothing more
        table.merge(change, 1, _keep_newest)
    table.merge(change.limit(0), 2, _keep_newest)
    assert before.items() <= _files_in(tmp_path / "t" / "rows").items()
    assert {r: f for r, f in table.folders().items() if r != 2} == kept
    rows = {r.specimen_id: r.note for r in table.read(schema).collect()}
    assert rows == {i: "old" for i in range(-5, 45)} | {25: "new", 29: None}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Deliveries, files and pages that share some specimens."""
    folder = str(tmp_path_factory.mktemp("tables"))
    traits = ", ".join(f"{t} string" for t in TRAITS)
    empty = (None,) * len(TRAITS)
    spark.createDataFrame(
        [(1, DAY(3), "e", *empty, 1.5, 7, "delivered"), (1, DAY(3), "e", *empty, 1.5, 7, "delivered"), (2, DAY(1), "p", *empty, 2.5, 8, None), (3, DAY(9), None, *empty, None, None, None)],
        f"specimen_id long, ingested_at timestamp, poisonous string, {traits}, cap_diameter double, spot_count long, notes string",
    ).write.parquet(f"{folder}/specimens.parquet")
    text = "specimen_id,poisonous,odor,spot-count\n1,p,a,07\n2,e,b,7.0\n2,p,c,7\nx,e,a,1\n4,e,a\n5,p,a,7.5\n"
    spark.createDataFrame(
        [(1, DAY(3), "a.csv", "utf-8", text), (2, DAY(2), "b.TSV", "utf-8", text.replace(",", "\t").replace("\n5", "\n6")), (3, DAY(9), "c.json", "utf-8", "{}"), (4, DAY(9), "", "utf-8", text), (5, DAY(9), "d.csv", "klingon", text)],
        "file_id long, received_at timestamp, path string, encoding string, content string",
    ).withColumn("content", F.encode("content", "utf-8")).write.parquet(f"{folder}/specimen_files.parquet")
    page = "<table><tr><th>specimen_id</th><th>odor</th></tr><tr><td>6</td><td>z</td></tr><tr><td>7</td><td>NA</td></tr><tr><td>?</td><td>a</td></tr></table>"
    spark.createDataFrame([(9, DAY(2), page), (10, DAY(1), page), (11, DAY(9), "no table")], "page_id long, fetched_at timestamp, html string").write.parquet(
        f"{folder}/field_pages.parquet"
    )
    return folder


def test_archive_keeps_the_record_that_landed_last(spark, tables, tmp_path):
    for batch in (0, 1):  # merging the same tables again changes nothing
        archive = specimen_archive.merge_specimen_sources(spark, tables, str(tmp_path), batch)
        found = {r.specimen_id: (r.source, r.landed_at, r.poisonous, r.odor, r.spot_count) for r in archive.collect()}
        assert found == {
            1: ("delivery", DAY(3), "e", None, 7),  # landed together with a file
            2: ("file", DAY(3), "p", "c", 7),  # the later record of the later file
            3: ("delivery", DAY(9), None, None, None),
            5: ("file", DAY(3), "p", "a", None),
            6: ("file", DAY(2), "p", "a", None),  # landed together with a page
            7: ("page", DAY(2), None, None, None),
        }
    bad = spark.read.parquet(f"{tmp_path}/quarantine/b000000000").collect()
    assert Counter((r.source, r.origin_id, r.record_no) for r in bad) == Counter(
        [("file", 1, 4), ("file", 1, 5), ("file", 2, 4), ("file", 2, 5), ("file", 3, None), ("file", 4, None), ("file", 5, None), ("page", 9, 3), ("page", 10, 3)]
    )
    assert all(r.reason for r in bad)


def test_status_counts_what_loading_keeps(spark, tables):
    status = {r.file_id: (r.status, r.records_loaded, r.records_rejected) for r in upload_jobs.upload_file_status(spark, tables).collect()}
    assert status == {1: ("loaded", 4, 2), 2: ("loaded", 4, 2), 3: ("unsupported_suffix", 0, 0), 4: ("empty_path", 0, 0), 5: ("unreadable", 0, 0)}


def test_keyless_split_counts_equal_rows(spark):
    rng = random.Random(4)
    rows = [(rng.choice("ep"), rng.choice(("a", "b", None)), rng.choice(("x", None))) for _ in range(500)] + [("e", "same", "same")] * 700
    df = spark.createDataFrame(rows, "label string, a string, b string")
    splits = []
    for parts in (1, 9):
        split = splitting.split_counts(df.repartition(parts), "label", ["a", "b"]).collect()
        splits.append(sorted(map(str, split)))
        assert Counter({(r.label, r.a, r.b): r.train_rows + r.test_rows for r in split}) == Counter(rows)
        assert all(r.train_rows >= 0 and r.test_rows >= 0 for r in split)
        train = Counter()
        for r in split:
            train[r.label] += r.train_rows
        assert train == splitting.class_quotas(dict(Counter(r[0] for r in rows)), 0.3)
    assert splits[0] == splits[1]
    other = splitting.split_counts(df, "label", ["a", "b"], seed=1).collect()
    assert sorted(map(str, other)) != splits[0]


def test_keyless_split_over_many_hash_ranges(spark, monkeypatch):
    monkeypatch.setattr(splitting, "TARGET_BUCKET_ROWS", 10)
    df = spark.range(800).select((F.col("id") % 3).cast("string").alias("label"), (F.col("id") % 190).cast("string").alias("a"))
    split = splitting.split_counts(df, "label", ["a"])
    totals = {r.label: r["n"] for r in split.groupBy("label").agg(F.sum("train_rows").alias("n")).collect()}
    assert totals == splitting.class_quotas({"0": 267, "1": 267, "2": 266}, 0.3)


def test_numbers_match_by_value_and_ties_follow_class_order(spark):
    train = spark.createDataFrame([("p", 7), ("e", 7), ("p", 1000), ("e", 1000)], "label string, spots long")
    model = fit(train, "label", ["spots"])
    asked = spark.createDataFrame([(t,) for t in ("7", "07", "7.0", "1e3", "7.5", "seven", "", None)], "spots string")
    for classes in (("e", "p"), ("p", "e")):
        scored = scoring.score(asked, model.with_class_order(classes)).collect()
        assert [r.prediction for r in scored] == [classes[0]] * 4 + [None] * 4
    with pytest.raises(ValueError):
        model.with_class_order(["e"])


def test_weights_count_rows(spark):
    rows = [("e", "a", 3), ("p", "b", 1), ("p", "a", 2)]
    weighted = fit(spark.createDataFrame(rows, "label string, f string, n long"), "label", ["f"], weight="n")
    plain = fit(spark.createDataFrame([r[:2] for r in rows for _ in range(r[2])], "label string, f string"), "label", ["f"])
    assert sorted(weighted.likelihoods.collect()) == sorted(plain.likelihoods.collect())


def test_uploaded_records_are_trained_on_and_scored(spark, sf001):
    report = upload_models.train_from_uploads(spark, sf001).first()
    records = upload_jobs.load_uploaded_files(spark, sf001)
    assert report.records == records.where("poisonous IS NOT NULL").count() == report.train_rows + report.test_rows
    assert report.kept_test_rows <= report.test_rows == -(-3 * report.records // 10) and report.accuracy >= 0.8
    with pytest.raises(Exception, match="model rejected"):
        upload_models.train_from_uploads(spark, sf001, min_accuracy=1.0)
    scored = upload_models.score_uploaded_files(spark, sf001)
    joined = scored.join(records, ["file_id", "record_no"])
    assert scored.count() == joined.count() == records.count()
    assert joined.where("(unseen_feature IS NULL) = (prediction IS NULL)").isEmpty()
    assert joined.where("spot_count IS NULL AND unseen_feature IS NULL").isEmpty()


def test_running_totals_cross_ranges(spark):
    rng = random.Random(1)
    rows = [(k / 7, rng.randrange(5), rng.randrange(3)) for k in rng.sample(range(-500, 500), 300)]
    found = totals_before(spark.createDataFrame(rows, "k double, a long, b long").repartition(6), "k", ["a", "b"]).collect()
    for r in found:
        assert (r.a_before, r.b_before) == (sum(a for k, a, _ in rows if k < r.k), sum(b for k, _, b in rows if k < r.k))
    assert len(found) == 300
