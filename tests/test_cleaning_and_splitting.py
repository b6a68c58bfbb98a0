"""Cleaning statistics and fills, and the exact seeded splits."""

from __future__ import annotations

import math
import random
import statistics

import pytest
from pyspark.sql import functions as F

from sporecast.operators import cleaning, splitting

DIRTY = [
    (1, 1, 1.0, "red", "k", "x", None),
    (2, 2, float("nan"), "blue", "k", None, None),
    (3, None, 3.0, "red", "k", "x", None),
    (4, 3, 3.0, None, "k", "x", None),
    (5, 9, 9.0, "blue", "k", None, None),
]
DIRTY_SCHEMA = "id bigint, qty bigint, price double, color string, const string, almost string, empty string"


@pytest.fixture(scope="module")
def dirty(spark):
    return spark.createDataFrame(DIRTY, DIRTY_SCHEMA)


def test_constant_columns(dirty):
    assert cleaning.constant_columns(dirty) == ["const", "almost", "empty"]
    kept = cleaning.drop_missing_rows(cleaning.drop_constant_columns(dirty))
    assert sorted(r["id"] for r in kept.collect()) == [1, 5]
    assert cleaning.drop_missing_rows(dirty).count() == 0


def test_drop_columns_matches_names_exactly(dirty):
    assert cleaning.drop_columns(dirty, ["ID", "qty", "nope"]).columns == ["id", "price", "color", "const", "almost", "empty"]


def test_mean_median_mode(dirty):
    mean = {r["id"]: r for r in cleaning.fill_mean(dirty.select("id", "qty", "price", "color"), ["qty", "price", "color"]).collect()}
    assert mean[3]["qty"] == pytest.approx(3.75) and mean[2]["price"] == pytest.approx(4.0) and mean[4]["color"] is None
    median = {r["id"]: r for r in cleaning.fill_median(dirty.select("id", "qty", "price", "color"), ["qty", "price", "color"]).collect()}
    assert median[3]["qty"] == pytest.approx(2.5) and median[2]["price"] == pytest.approx(3.0)
    mode = {r["id"]: r for r in cleaning.fill_mode(dirty.select("id", "qty", "price", "color")).collect()}
    assert mode[3]["qty"] == 1 and mode[2]["price"] == 3.0 and mode[4]["color"] == "blue"


@pytest.mark.parametrize("accuracy", [2, 10, 10_000])
def test_medians_equal_those_of_the_sorted_values(spark, accuracy):
    rng = random.Random(5)
    columns = {
        "spread": [rng.gauss(0, 1e6) for _ in range(3001)],
        "few": [float(rng.choice([1, 1, 2, 9])) for _ in range(3000)] + [None],
        "two": [1.0, 4.0] + [None] * 2999,
        "halves": [0.0] * 1500 + [8.0] * 1500 + [float("nan")],
        "infinite": [math.inf] * 1501 + [-math.inf] * 1500,
        "none": [None] * 3001,
    }
    df = spark.createDataFrame(list(zip(*columns.values())), ", ".join(f"{c} double" for c in columns)).repartition(5)
    plain = {c: [x for x in v if x is not None and not math.isnan(x)] for c, v in columns.items()}
    expected = {c: statistics.median(v) if v else None for c, v in plain.items()}
    assert cleaning.column_medians(df, accuracy=accuracy) == expected
    assert cleaning.column_medians(df.limit(0)) == dict.fromkeys(columns)


def test_a_middle_outside_the_proposed_range_is_not_guessed(spark):
    df = spark.createDataFrame([(float(x),) for x in range(9)], "x double")
    assert cleaning._values_at(df, ["x"], [(3.0, 5.0)], [4, 5]) == [4.0, 5.0]
    assert cleaning._values_at(df, ["x"], [(6.0, 7.0)], [4, 8]) == [None, None]


def test_mode_counts_only_columns_with_gaps(dirty):
    assert cleaning.columns_with_gaps(dirty) == ["qty", "price", "color", "almost", "empty"]
    assert cleaning.columns_with_gaps(dirty, ["id", "price"]) == ["price"]


def test_constant_fill_widens_only_columns_with_gaps(dirty):
    out = cleaning.fill_constant(dirty.select("id", "qty", "price", "color"), "Unknown")
    types = dict(out.dtypes)
    assert types["id"] == "bigint" and types["qty"] == "string" and types["price"] == "string"
    row = {r["id"]: r for r in out.collect()}
    assert row[3]["qty"] == "Unknown" and row[2]["price"] == "Unknown" and row[4]["color"] == "Unknown"


def test_cleaning_report(dirty):
    report = {r["column_name"]: r for r in cleaning.cleaning_report(dirty).collect()}
    assert report["price"]["null_count"] == 1 and report["price"]["distinct_values"] == 3
    assert report["empty"]["constant"] and report["empty"]["rows_with_null"] == 5
    assert report["qty"]["rows_with_null"] == 1 and report["color"]["rows_with_null"] == 3


def test_clean_requires_fill_value(dirty):
    with pytest.raises(ValueError, match="fill_value"):
        cleaning.clean(dirty, missing_value_strategy="fill")
    with pytest.raises(ValueError):
        cleaning.clean(dirty, missing_value_strategy="impute")


def test_class_quotas():
    assert splitting.class_quotas({"a": 150, "b": 100}, 0.3) == {"a": 105, "b": 70}
    quota = splitting.class_quotas({"de": 31, "en": 127, "es": 17, "fr": 25}, 0.3)
    assert quota == {"de": 22, "en": 89, "es": 12, "fr": 17}
    with pytest.raises(ValueError):
        splitting.class_quotas({"a": 1, "b": 10}, 0.3)


def _labelled(spark, n_a, n_b, partitions):
    rows = [(i, "a" if i < n_a else "b") for i in range(n_a + n_b)]
    return spark.createDataFrame(rows, "id bigint, label string").repartition(partitions)


def test_stratified_split_is_exact_and_stable(spark, monkeypatch):
    monkeypatch.setattr(splitting, "TARGET_BUCKET_ROWS", 50)
    df = _labelled(spark, 700, 300, 3)
    split = splitting.stratified_split(df, "label", ["id"], 0.3, 42)
    counts = {(r["label"], r["side"]): r["count"] for r in split.groupBy("label", "side").count().collect()}
    assert counts == {("a", "train"): 490, ("a", "test"): 210, ("b", "train"): 210, ("b", "test"): 90}
    again = splitting.stratified_split(_labelled(spark, 700, 300, 7), "label", ["id"], 0.3, 42)
    first = {r["id"]: r["side"] for r in split.collect()}
    assert first == {r["id"]: r["side"] for r in again.collect()}
    # The buckets and cutoffs agree with a full ranking by the seeded hash.
    ranked = df.withColumn("h", F.xxhash64(F.lit(42), F.col("id"))).collect()
    for label, quota in (("a", 490), ("b", 210)):
        rows = sorted((r["h"], r["id"]) for r in ranked if r["label"] == label)
        assert {i for _, i in rows[:quota]} == {i for i, s in first.items() if s == "train" and i in {x for _, x in rows}}


def test_kfold_sizes(spark, monkeypatch):
    monkeypatch.setattr(splitting, "TARGET_BUCKET_ROWS", 40)
    df = _labelled(spark, 503, 251, 4)
    folds = splitting.kfold_assign(df, "label", ["id"], k=5, seed=42)
    sizes = {}
    for r in folds.groupBy("label", "fold").count().collect():
        sizes.setdefault(r["label"], []).append(r["count"])
    for label, n in (("a", 503), ("b", 251)):
        assert sum(sizes[label]) == n and max(sizes[label]) - min(sizes[label]) <= 1 and len(sizes[label]) == 5


def test_nan_counts_as_missing(spark):
    df = spark.createDataFrame([(1, float("nan")), (2, 2.0), (3, 2.0)], "id bigint, x double")
    assert cleaning.constant_columns(df) == ["x"]
    assert math.isclose(cleaning.column_means(df)["x"], 2.0)


def test_unseen_values_and_drop_unseen_rows(spark):
    train = spark.createDataFrame([(1, "a", "x"), (2, "b", "y")], "id bigint, f string, g string")
    test = spark.createDataFrame([(3, "a", "y"), (4, "c", "x"), (5, "b", None), (6, "d", "z")], "id bigint, f string, g string")
    from sporecast.operators.model import feature_domain

    domain = feature_domain(train, ["f", "g"])
    unseen = {(r["id"], r["feature"], r["value"]) for r in splitting.unseen_values(test, domain, ["f", "g"], ["id"]).collect()}
    assert unseen == {(4, "f", "c"), (5, "g", None), (6, "f", "d"), (6, "g", "z")}
    kept = [r["id"] for r in splitting.drop_unseen_rows(test, domain, ["f", "g"], ["id"]).collect()]
    assert kept == [3]
