"""Training from a file to a published model, and the gate that stops it."""

from __future__ import annotations

import random

import pytest

from sporecast.operators.evaluation import AccuracyGateError
from sporecast.operators.model import load_model
from sporecast.plans.gated_training import train_from_file


def _write_table(path, n=400, noise=0.05, seed=7):
    # Made-up specimens: odor mostly decides the label, cap-shape is noise.
    rnd = random.Random(seed)
    lines = ["poisonous,odor,cap-shape,stalk-root,veil-type"]
    for _ in range(n):
        label = rnd.choice("pe")
        odor = rnd.choice("fpc" if label == "p" else "anl")
        if rnd.random() < noise:
            label = "e" if label == "p" else "p"
        lines.append(f"{label},{odor},{rnd.choice('xbf')},{rnd.choice('?bc')},p")
    path.write_text("\n".join(lines) + "\n")


def test_training_publishes_a_passing_model(spark, tmp_path):
    _write_table(tmp_path / "mushrooms.csv")
    out = str(tmp_path / "published")
    report = train_from_file(
        spark, str(tmp_path / "mushrooms.csv"), "poisonous", "p", columns_to_drop=["stalk-root"], output_dir=out
    ).collect()[0]
    assert report["passed"] and report["accuracy"] >= 0.8
    assert report["train_rows"] + report["test_rows"] == 400
    assert report["tp"] + report["fp"] + report["tn"] + report["fn"] == report["kept_test_rows"]
    model = load_model(spark, f"{out}/model")
    assert set(model.features) == {"odor", "cap-shape"}
    assert spark.read.parquet(f"{out}/feature_schema").count() == 2


def test_training_rejects_and_publishes_nothing(spark, tmp_path):
    _write_table(tmp_path / "noisy.csv", noise=0.5)
    out = tmp_path / "published"
    with pytest.raises(AccuracyGateError, match="below the minimum"):
        train_from_file(spark, str(tmp_path / "noisy.csv"), "poisonous", "p", min_accuracy=0.99, output_dir=str(out))
    assert not out.exists()
