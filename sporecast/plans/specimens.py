"""The specimen tables and the preparation every specimen job shares.

``specimens`` holds one row per *delivery*: exact re-deliveries repeat a row,
and corrections re-send a specimen with a later ``ingested_at``.  Jobs work
on the *current* version of each specimen, and models train on the *clean*
current rows (label and all model features present).

The standard hold-out is time based: specimens observed before 2026-01-01
UTC train, later ones test.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sporecast.functions.columns import col
from sporecast.session import materialize

LABEL = "poisonous"
POSITIVE_CLASS = "p"
ID = "specimen_id"
VERSION = "ingested_at"

# The 20 trait columns of a specimen record, in table order.
TRAITS = (
    "cap_shape",
    "cap_surface",
    "cap_color",
    "bruises",
    "odor",
    "gill_attachment",
    "gill_spacing",
    "gill_size",
    "gill_color",
    "stalk_shape",
    "stalk_root",
    "stalk_surface_above_ring",
    "stalk_color_above_ring",
    "veil_type",
    "veil_color",
    "ring_number",
    "ring_type",
    "spore_print_color",
    "population",
    "habitat",
)

# stalk_root is mostly "?" and veil_type holds a single value: neither is a model feature.
EXCLUDED_TRAITS = ("stalk_root", "veil_type")
FEATURES = tuple(t for t in TRAITS if t not in EXCLUDED_TRAITS)

# Observations from this instant on form the hold-out set.
HOLDOUT_START = datetime(2026, 1, 1, tzinfo=timezone.utc)
SEED = 42
TEST_SHARE = 0.3
MIN_ACCURACY = 0.8


def request_key(feature: str) -> str:
    """The name a feature carries in request maps, uploads and pages (``cap-shape``)."""
    return feature.replace("_", "-")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of the specimen data set, stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def latest_versions(df: DataFrame, key: str = ID, version: str = VERSION) -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``.

    Rows equal in (key, version) are copies, so any of them will do.  Plans
    as one shuffle on the key with a per-key top-1 (Spark pushes the limit
    below the shuffle); a key holds only its few versions, so no task sees a
    hot group.
    """
    w = Window.partitionBy(col(key)).orderBy(col(version).desc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def clean_rows(specimens: DataFrame, features=FEATURES, label: str = LABEL) -> DataFrame:
    """Current specimens whose label and every model feature are present.

    Deduplication comes first: a specimen whose latest version lacks a value
    is left out rather than replaced by an older version.
    """
    current = latest_versions(specimens)
    complete = F.lit(True)
    for c in (label, *features):
        complete = complete & col(c).isNotNull()
    return current.where(complete)


def with_time_side(clean: DataFrame) -> DataFrame:
    """Add ``side``: ``train`` before :data:`HOLDOUT_START`, ``test`` from then on."""
    return clean.withColumn(
        "side", F.when(F.col("observed_at") < F.lit(HOLDOUT_START), F.lit("train")).otherwise(F.lit("test"))
    )


# Columns the model jobs read from a clean specimen row.
MODEL_COLUMNS = (ID, "site_id", "observed_at", VERSION, LABEL, *FEATURES)


def time_split(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(TRAIN, TEST) of the clean current specimens, split at :data:`HOLDOUT_START`.

    The deduplicated rows are computed once and written partitioned by side,
    so training and scoring each read only their half and the shuffle that
    finds current versions runs once per job.
    """
    clean = with_time_side(clean_rows(read_table(spark, data_dir, "specimens")).select(*MODEL_COLUMNS))
    stored = materialize(clean, partition_by=["side"])
    train = stored.where(F.col("side") == "train").drop("side")
    test = stored.where(F.col("side") == "test").drop("side")
    return train, test
