"""Models trained on, or applied to, the records of uploaded specimen files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sporecast.operators import cleaning, evaluation, scoring, splitting, training
from sporecast.operators.model import fit
from sporecast.plans.gated_training import publish
from sporecast.plans.specimens import (
    FEATURES, HOLDOUT_START, ID, LABEL, MIN_ACCURACY, POSITIVE_CLASS, SEED, TEST_SHARE, TRAITS, VERSION, clean_rows, read_table,
)
from sporecast.plans.upload_jobs import screened_files
from sporecast.session import materialize

FILL_VALUE = "Unknown"
SPOTS = "spot_count"


def train_from_uploads(
    spark: SparkSession, data_dir: str, min_accuracy: float = MIN_ACCURACY, output_dir: str | None = None
) -> DataFrame:
    """Trains and gates the edibility classifier on uploaded records, missing traits filled with ``Unknown``.

    Records have no key, and repeated ones stay, so they are split by counting
    equal records.  The model and its feature schema are published only when
    hold-out accuracy reaches ``min_accuracy``; otherwise the job fails.
    """
    records, _ = screened_files(spark, data_dir)
    labelled = records.where(F.col(LABEL).isNotNull())
    candidates = [t for t in TRAITS if t != "stalk_root"]
    constant = cleaning.constant_columns(labelled, candidates)
    features = [t for t in candidates if t not in constant]
    empty = sum((F.col(f).isNull().cast("int") for f in features), F.lit(0))
    sizes = labelled.agg(F.count(F.lit(1)).alias("records"), F.coalesce(F.sum(empty), F.lit(0)).alias("filled")).first()
    filled = labelled.select(LABEL, *[F.coalesce(f, F.lit(FILL_VALUE)).alias(f) for f in features])
    split = materialize(splitting.split_counts(filled, LABEL, features, TEST_SHARE, SEED))
    model = fit(split.where("train_rows > 0"), LABEL, features, weight="train_rows")
    scored = scoring.score(split.where("test_rows > 0"), model)
    counts = evaluation.confusion_counts(scored, LABEL, POSITIVE_CLASS, weight="test_rows")
    rows = split.agg(F.sum("train_rows").alias("train"), F.sum("test_rows").alias("test")).first()
    report = counts.select(
        F.lit(sizes["records"]).alias("records"),
        F.lit(sizes["filled"]).cast("long").alias("filled_cells"),
        F.lit(rows["train"]).alias("train_rows"),
        F.lit(rows["test"]).alias("test_rows"),
        F.col("n").alias("kept_test_rows"),
        *evaluation.report_columns()[:4],
    )
    row = evaluation.accuracy_gate(report, min_accuracy).first()
    evaluation.enforce_gate(row)
    publish(model, output_dir)
    return spark.createDataFrame([row[: len(report.columns)]], report.schema)


def score_uploaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicts every accepted uploaded record with a model of the traits and the number of spots.

    Numbers match by value, however a file writes them.  ``unseen_feature``
    names the first feature whose cell is missing or was never trained on.
    Score ties go to the class that was trained on first.
    """
    features = [*FEATURES, SPOTS]
    clean = clean_rows(read_table(spark, data_dir, "specimens"), features)
    train = materialize(clean.where(F.col("observed_at") < F.lit(HOLDOUT_START)).select(ID, VERSION, LABEL, *features))
    order = training.class_ranks(train, LABEL, [VERSION, ID]).orderBy("class_rank").collect()
    model = fit(train, LABEL, features).with_class_order([r["label"] for r in order])
    records, _ = screened_files(spark, data_dir)
    scored = scoring.score(records, model)
    unseen = F.substring_index("first_unseen", "=", 1)
    return scored.select("file_id", "record_no", ID, unseen.alias("unseen_feature"), "prediction")
