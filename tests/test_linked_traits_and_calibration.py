"""Linked traits, the request form's order, calibrated bands and spelling, against plain readings."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter
from fractions import Fraction

import pytest

from sporecast.operators import requests
from sporecast.operators.calibration import rising_bands
from sporecast.operators.linked import pair_counts, strongest_links
from sporecast.operators.model import load_model
from sporecast.plans import evaluation_jobs
from sporecast.plans.specimens import FEATURES, LABEL, time_split


@pytest.fixture(scope="module")
def sides(spark, sf0001):
    train, test = ([r.asDict() for r in side.select(LABEL, *FEATURES).collect()] for side in time_split(spark, sf0001))
    domain = {f: {r[f] for r in train} for f in FEATURES}
    return train, [r for r in test if all(r[f] in domain[f] for f in FEATURES)], domain


def _confusion(rows, score):
    counts = Counter((score(r, "p") > score(r, "e"), r[LABEL] == "p") for r in rows)
    return [counts[True, True], counts[True, False], counts[False, False], counts[False, True]]


def test_linked_traits_equal_a_plain_reading(spark, sf0001, sides, tmp_path):
    train, kept, domain = sides
    n_c = Counter(r[LABEL] for r in train)
    one = Counter((r[LABEL], f, r[f]) for r in train for f in FEATURES)
    two = Counter((r[LABEL], a, r[a], b, r[b]) for r in train for a in FEATURES for b in FEATURES if a != b)
    strength = dict.fromkeys(itertools.combinations(FEATURES, 2), 0.0)
    for (c, a, u, b, v), n in two.items():
        if (a, b) in strength:
            strength[a, b] += n / len(train) * math.log(n * n_c[c] / (one[c, a, u] * one[c, b, v]))
    parents = strongest_links([(a, b, round(x, 9)) for (a, b), x in strength.items()], FEATURES)

    def linked(r, c):
        total = math.log(n_c[c] / len(train))
        for f in FEATURES:
            g = parents.get(f)
            n, given = (two[c, g, r[g], f, r[f]], one[c, g, r[g]]) if g else (one[c, f, r[f]], n_c[c])
            total += math.log((n + 1) / (given + len(domain[f])))
        return total

    out = {r[0]: list(r)[1:] for r in evaluation_jobs.linked_traits_classifier(spark, sf0001, str(tmp_path / "m")).collect()}
    assert set(parents) == set(FEATURES) - {"cap_shape"}
    assert {r.feature: r.parent for r in spark.read.parquet(str(tmp_path / "m/links")).collect()} == parents
    assert load_model(spark, str(tmp_path / "m")).features == FEATURES
    assert out["linked"][:4] == _confusion(kept, linked)
    assert out["linked"][4] == pytest.approx((out["linked"][0] + out["linked"][2]) / len(kept))
    assert sum(out["independent"][:4]) == len(kept)


def test_pairs_of_values_are_counted_within_tasks(spark):
    rng = random.Random(5)
    features = ("cap.shape", "odor", "spots")
    rows = [(rng.choice("pe"), rng.choice(["x", "é", " x", ""]), rng.choice(["n", None]), rng.randint(0, 40)) for _ in range(3000)]
    df = spark.createDataFrame(rows, "label string, `cap.shape` string, odor string, spots int").repartition(3)
    expected = Counter()
    for label, *values in rows:
        texts = [None if v is None else str(v) for v in values]
        expected.update((label, features[i], features[j], texts[i], texts[j]) for i, j in itertools.combinations(range(3), 2))
    counts = pair_counts(df, "label", features)
    assert {tuple(r)[:5]: r.n for r in counts.collect()} == expected
    assert counts.count() == len(expected)
    # No step of the plan makes a row for every pair of every row.
    assert "Generate" not in counts._jdf.queryExecution().toString()
    assert pair_counts(df.limit(0), "label", features).count() == 0


def test_strongest_links_close_no_cycle():
    pairs = [("a", "b", 0.5), ("b", "c", 0.5), ("a", "c", 0.5), ("c", "d", 0.1), ("a", "d", 0.0), ("b", "d", 0.1)]
    assert strongest_links(pairs, "abcd") == {"b": "a", "c": "a", "d": "b"}
    assert strongest_links([], "a") == {}


def test_request_form_equals_a_greedy_search(spark, sf0001, sides):
    train, kept, domain = sides
    n_c, cells = Counter(r[LABEL] for r in train), Counter((r[LABEL], f, r[f]) for r in train for f in FEATURES)

    def weight(c, f, v):
        if all(cells[c, f, x] for x in domain[f]):
            return math.log(cells[c, f, v] / n_c[c])
        return math.log((cells[c, f, v] + 1) / (n_c[c] + len(domain[f])))

    leads = [(r[LABEL] == "p", {f: weight("p", f, r[f]) - weight("e", f, r[f]) for f in FEATURES}) for r in kept]
    chosen, expected = [], []
    while len(chosen) < len(FEATURES):
        right = {
            f: sum((math.log(n_c["p"] / n_c["e"]) + sum(w[g] for g in [*chosen, f]) >= 1e-9) == p for p, w in leads)
            for f in FEATURES
            if f not in chosen
        }
        chosen.append(max(right, key=right.get))
        expected.append((len(chosen), chosen[-1], len(kept), right[chosen[-1]], right[chosen[-1]] / len(kept)))
    assert [tuple(r) for r in evaluation_jobs.shortest_request_form(spark, sf0001).collect()] == expected


def test_bands_are_the_least_squares_rising_fit(spark):
    rng = random.Random(3)
    counts = [(x / 4, n, rng.randint(0, n)) for x in range(-60, 60) for n in [rng.randint(1, 4)]]
    df = spark.createDataFrame(counts, "margin double, rows long, p long").repartition(7)
    bands = rising_bands(df, "margin", "rows", "p").orderBy("band").collect()
    mean = lambda a, b: Fraction(sum(c[2] for c in counts[a : b + 1]), sum(c[1] for c in counts[a : b + 1]))
    # The fit at a place is the largest, over all starts up to it, of the least mean to any end from it on.
    fit = [max(min(mean(a, b) for b in range(i, len(counts))) for a in range(i + 1)) for i in range(len(counts))]
    expected = []
    for share, run in itertools.groupby(range(len(counts)), key=fit.__getitem__):
        run = list(run)
        assert mean(run[0], run[-1]) == share
        part = counts[run[0] : run[-1] + 1]
        expected.append((len(expected) + 1, part[0][0], part[-1][0], sum(c[1] for c in part), sum(c[2] for c in part)))
    assert [tuple(b) for b in bands] == expected
    assert rising_bands(df.limit(0), "margin", "rows", "p").count() == 0


@pytest.mark.parametrize(
    "asked, mended",
    [
        ({" Cap_Shape ": " X", "odor": "N "}, {"cap-shape": "x", "odor": "n"}),
        ({"Odor": "a", "ODOR": "b", "odor ": "c"}, {"odor": "b"}),
        ({"odor": None, "Odor": "a"}, {"odor": None}),
        ({"odour": "A", "ODOR\t": "n"}, {"odour": "A", "ODOR\t": "n"}),
        ({}, {}),
        (None, {}),
    ],
)
def test_spelling_is_mended_by_name_then_code_point(spark, asked, mended):
    df = spark.createDataFrame([(asked,)], "features map<string,string>")
    assert df.select(requests.mend_spelling(["cap-shape", "odor"])).first()[0] == mended
