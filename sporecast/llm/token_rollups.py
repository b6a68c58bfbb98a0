"""Keeps token totals by source, language and tokenizer up to date from changes alone.

A batch of changes (documents added, removed or revised) becomes a few signed
totals, stored as one file.  Committing a batch again adds an attempt that
readers ignore, so a retried job never counts twice.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sporecast.llm.tokens import text_slices, word_ids

KEYS = ["source", "lang", "tokenizer"]
SCHEMA = "source string, lang string, tokenizer string, documents long, tokens long, batch string, attempt string"


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``sign, source, lang, tokens`` of each row of ``docs``; a null or empty text has no tokens."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(tokenizer)
        for batch in batches:
            for first, texts in text_slices(batch["text"]):
                counts = pa.array(np.diff(words.encode(texts)[1]))
                rest = batch.select(["sign", "source", "lang"]).slice(first, len(texts))
                yield pa.record_batch([*rest.columns, counts], ["sign", "source", "lang", "tokens"])

    columns = [F.col("sign").cast("long").alias("sign"), *(F.col(c).cast("string").alias(c) for c in ("source", "lang", "text"))]
    return docs.select(*columns).mapInArrow(count, "sign long, source string, lang string, tokens long")


def document_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """``sign, source, lang, text``: what turns the rows of ``before`` into those of ``after``.

    A removed row has sign -1, an added one 1, and a revised document one of
    each.  Rows that repeat on both sides cancel as often as they do.
    """
    columns = ["doc_id", "source", "lang", "text"]
    removed, added = (x.select(columns).exceptAll(y.select(columns)) for x, y in ((before, after), (after, before)))
    return removed.withColumn("sign", F.lit(-1)).union(added.withColumn("sign", F.lit(1))).drop("doc_id")


def commit_batch(changes: DataFrame, folder: str, batch: str, tokenizer: str, version: str) -> None:
    """Adds the signed totals of ``changes`` to the rollup in ``folder`` under the name ``batch``."""
    sign = F.col("sign")
    totals = (
        count_tokens(changes, tokenizer)
        .groupBy("source", "lang", F.lit(version).alias("tokenizer"))
        .agg(F.sum(sign).alias("documents"), F.sum(sign * F.col("tokens")).alias("tokens"))
    )
    named = totals.withColumns({"batch": F.lit(batch), "attempt": F.lit(uuid.uuid4().hex)})
    named.coalesce(1).write.mode("append").parquet(folder)  # one file appears whole or not at all


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """``source, lang, tokenizer, documents, tokens`` over all batches, each counted once; emptied groups are left out."""
    rows = spark.read.schema(SCHEMA).parquet(folder)
    counted = rows.groupBy("batch").agg(F.min("attempt").alias("attempt"))
    totals = rows.join(counted, ["batch", "attempt"]).groupBy(*KEYS)
    sums = totals.agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    return sums.where("documents != 0 or tokens != 0")
