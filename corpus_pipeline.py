"""Prepares documents for language-model training, from raw texts to packed sequences.

Each stage takes the documents that the one before kept.  Stages are written
as tables in the shared folder, so a lost executor costs no earlier stage.

All stages take documents with nulls in any column, repeated rows, further
columns (which stay) and none at all: null and empty texts are never toxic or
near duplicates, hold no personal data, take no share of the mix, and are one
end id each when packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sporecast.llm import mixing, near_duplicates, packing, personal_data, toxicity
from sporecast.session import materialize


BATCH_BYTES = 8_000_000


def _limit_batches(spark: SparkSession) -> None:
    """Hands whole texts to Python in batches of limited size; by the number of rows alone they could be of any size."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leaves out documents that a lexicon learned from the ``labels`` table rejects."""
    _limit_batches(spark)
    return toxicity.drop_toxic(docs, toxicity.learn_from_tables(docs, data_dir))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    _limit_batches(spark)
    return near_duplicates.drop_near_duplicates(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces personal data in the texts by its kind."""
    _limit_batches(spark)
    return personal_data.redact(docs, personal_data.learn_weights(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats and cuts sources to their target weights."""
    return mixing.mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Says which sequence each piece of each document goes to, and where in it."""
    _limit_batches(spark)
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table and returns the packing plan."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir))
    return STAGES[-1][1](spark, docs, data_dir)
