"""Operators on embeddings against brute force over small made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from sporecast.llm import near_vectors, nearest

SCHEMA = "vec_id long, embedding array<float>, label int, tree string"
ODD = [None, [0.0] * 16, [math.nan] + [1.0] * 15, [None] + [1.0] * 15, [math.inf] + [1.0] * 15]


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(4)
    x = rng.standard_normal((900, 16)).astype(np.float32)
    x[600:700] = x[:100] + 0.1 * rng.standard_normal((100, 16)).astype(np.float32)
    x[700:760] = x[0]
    x[760:860] = x[1] + 0.2 * rng.standard_normal((100, 16)).astype(np.float32)
    return x


@pytest.fixture(scope="module")
def table(spark, vectors):
    rows = [(i, v.tolist(), i % 2 if i < 890 else None, "clash") for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows + [(1000 + i, v, 0, None) for i, v in enumerate(ODD)], SCHEMA)


def cosines(x):
    x = x.astype(np.float64)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    return x @ x.T


def test_nearest_reaches_the_promised_recall(table, vectors):
    found = nearest.nearest(table, "vec_id % 50 = 0").toPandas()
    scores = cosines(vectors)
    np.fill_diagonal(scores, -2)
    hits = 0
    for query, rows in found.groupby("query_id"):
        rows = rows.sort_values("rank")
        assert rows["rank"].tolist() == [1, 2, 3, 4, 5]
        assert np.allclose(rows.score, scores[query, rows.vec_id], atol=1e-12)
        best = np.lexsort((np.arange(len(scores)), -scores[query].round(12)))[:5]
        hits += len(set(best) & set(rows.vec_id))
    assert found.query_id.nunique() == 18 and hits >= 0.9 * 90


@pytest.mark.parametrize("cell_rows, part_rows", [(1000, 2000), (60, 40)])
def test_near_vectors_match_brute_force(table, vectors, monkeypatch, cell_rows, part_rows):
    monkeypatch.setattr(near_vectors, "CELL_ROWS", cell_rows)
    monkeypatch.setattr(near_vectors, "PART_ROWS", part_rows)
    found = near_vectors.near_vectors(table).toPandas().set_index("vec_id")
    label = np.array([i % 2 if i < 890 else -1 - i for i in range(len(vectors))])
    linked = (cosines(vectors) >= near_vectors.LEAST_COSINE) & (label[:, None] == label)
    np.fill_diagonal(linked, True)
    component = np.arange(len(vectors))
    for _ in range(20):
        component = np.array([component[row].min() for row in linked])
    mine = found.loc[range(len(vectors))]
    assert (mine.n_links == linked.sum(axis=1) - 1).all()
    assert (mine.component_id == component).all()
    odd = found[found.index >= 1000]
    assert len(odd) == len(ODD) and (odd.n_links == 0).all() and odd.kept.all()


def test_codes_estimate_inner_products_without_bias():
    rng = np.random.default_rng(8)
    x = near_vectors.unit(rng.standard_normal((400, 64)))
    y = near_vectors.unit(x + 0.03 * rng.standard_normal(x.shape))
    codes, fit = near_vectors.encode(y)
    assert codes.shape == (400, near_vectors.CODE_BITS // 8)
    exact = x @ y.T
    assert near_vectors.may_link(x, codes, fit, 0.93)[exact >= 0.93].all()
    assert near_vectors.may_link(x, codes, fit, 0.93)[exact < 0.3].mean() < 0.01


def test_empty_tables(table):
    assert nearest.nearest(table.limit(0), "true").count() == 0
    assert near_vectors.near_vectors(table.limit(0)).count() == 0
