"""All stages one after the other, on a small table with odd rows.  All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, length string, bucket int"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rng = random.Random(9)
    words = [f"{a}{b}" for a in ("mo", "ra", "ti", "lu", "ke") for b in ("sen", "ka", "dor", "vi", "ne")]
    clean = [" ".join(rng.choices(words, k=60)) for _ in range(150)]
    toxic = [" ".join(rng.choices([*words, "vilescum", "rotbrain"], k=40) + ["vilescum rotbrain"]) for _ in range(60)]
    texts = [*clean, *toxic, None, "", "write to someone@made-up.example now", clean[3], clean[4] + " more"]
    rows = [(i, t, "en", ("a", "b", None)[i % 3], len(t or ""), "clash", 5) for i, t in enumerate(texts)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([*rows, rows[0], (None, None, None, None, None, None, None)], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(len(clean) <= i < len(clean) + len(toxic))) for i in range(len(clean) + len(toxic))]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_stages_take_effect_and_keep_clean_documents(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialize(stage(spark, docs, tables))
        assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
        kept[name] = docs.collect()
    ids = {name: {r.doc_id for r in rows} for name, rows in kept.items()}
    assert not ids["toxicity"] & set(range(150, 210)) and ids["toxicity"] >= {*range(150), 210, 211, 212, None}
    assert ids["toxicity"] - ids["near duplicates"] == {213, 214}
    assert len([r for r in kept["near duplicates"] if r.doc_id == 0]) == 1
    assert not any("someone@made-up.example" in (r.text or "") for r in kept["personal data"])
    assert len(kept["personal data"]) == len(kept["near duplicates"])
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, tables).collect()
    assert {r.doc_id for r in pieces} == {r.doc_id for r in kept["source mix"]}
    assert len(corpus_pipeline.run(spark, tables).collect()) == len(pieces)


def test_no_documents(spark, tables, tmp_path):
    spark.read.parquet(f"{tables}/documents.parquet").limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{tables}/labels.parquet").limit(0).write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
