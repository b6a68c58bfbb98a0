"""End-to-end gated training: load, clean, split, fit, evaluate, gate, publish.

``train_and_gate`` works on any table with a label and categorical
features; ``train_from_file`` first loads the table from a CSV, TSV or HTML
file.  Cleaning runs before the split, so imputation statistics and constant
columns are decided over all rows.  The model and its feature schema are
written only when the hold-out accuracy reaches the minimum; otherwise
:class:`~sporecast.operators.evaluation.AccuracyGateError` is raised and
nothing is published.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sporecast.operators import cleaning, evaluation, scoring, splitting
from sporecast.operators.model import NaiveBayesModel, fit
from sporecast.session import materialize, new_job_dir
from sporecast.sources.files import load_table

log = logging.getLogger(__name__)

REPORT_COLUMNS = (
    "train_rows", "test_rows", "kept_test_rows", "tp", "fp", "tn", "fn",
    "accuracy", "precision", "recall", "f1_score", "passed",
)
REPORT_SCHEMA = (
    "train_rows bigint, test_rows bigint, kept_test_rows bigint, tp bigint, fp bigint, tn bigint, fn bigint, "
    "accuracy double, precision double, recall double, f1_score double, passed boolean"
)


def train_and_gate(
    rows: DataFrame,
    label: str,
    features: Sequence[str],
    id_cols: Sequence[str],
    pos_label: str,
    min_accuracy: float = 0.8,
    test_share: float = 0.3,
    seed: int = 42,
    output_dir: str | None = None,
    alpha: float = 1.0,
) -> DataFrame:
    """Split, fit, evaluate and gate; publish the model when it passes.

    ``rows`` must be clean (no missing label or feature).  Returns one row:
    split sizes, confusion counts against ``pos_label``, the ratios and
    ``passed``.  Test rows with a value unseen in training are not scored.
    """
    spark = rows.sparkSession
    split = materialize(splitting.stratified_split(rows, label, id_cols, test_share, seed))
    train = split.where(F.col("side") == "train")
    test = split.where(F.col("side") == "test")
    model = fit(train, label, features, alpha=alpha)
    counts = evaluation.confusion_counts(scoring.score(test, model), label, pos_label)
    sizes = split.agg(
        F.count_if(F.col("side") == "train").alias("train_rows"),
        F.count_if(F.col("side") == "test").alias("test_rows"),
    ).collect()[0]
    report = counts.select(
        F.lit(sizes["train_rows"]).cast("long").alias("train_rows"),
        F.lit(sizes["test_rows"]).cast("long").alias("test_rows"),
        F.col("n").alias("kept_test_rows"),
        "tp", "fp", "tn", "fn",
        *evaluation.report_columns()[:4],
    )
    row = evaluation.accuracy_gate(report, min_accuracy).collect()[0]
    evaluation.enforce_gate(row)
    publish(model, output_dir)
    return spark.createDataFrame([tuple(row[c] for c in REPORT_COLUMNS)], REPORT_SCHEMA)


def publish(model: NaiveBayesModel, output_dir: str | None = None) -> str:
    """Writes the model's tables and its feature schema, and returns their folder."""
    out_dir = output_dir or new_job_dir(model.priors.sparkSession, "model")
    model.save(f"{out_dir}/model")
    model.feature_schema().write.mode("overwrite").parquet(f"{out_dir}/feature_schema")
    log.info("published model and feature schema to %s", out_dir)
    return out_dir


def train_from_file(
    spark: SparkSession,
    path: str,
    target_col: str,
    pos_label: str,
    min_accuracy: float = 0.8,
    columns_to_drop: Sequence[str] = (),
    id_cols: Sequence[str] | None = None,
    encoding: str = "utf-8",
    test_share: float = 0.3,
    seed: int = 42,
    output_dir: str | None = None,
) -> DataFrame:
    """Load a table file, drop named and constant columns and incomplete rows,
    then :func:`train_and_gate` on every remaining column.

    Without ``id_cols`` each row is identified by its position in the input
    files, which is stable for the same files read the same way.
    """
    df = load_table(spark, path, encoding=encoding)
    ids = list(id_cols or [])
    if not ids:
        df = df.withColumn("_row", F.monotonically_increasing_id())
        ids = ["_row"]
    candidates = [c for c in df.columns if c not in ids]
    result = cleaning.clean(
        df,
        columns_to_drop=columns_to_drop,
        remove_constants=True,
        missing_value_strategy="drop_row",
        constant_candidates=candidates,
        missing_subset=candidates,
    )
    if target_col not in result.table.columns:
        raise ValueError(f"the label {target_col} was dropped by cleaning or does not exist")
    features = [c for c in result.table.columns if c not in (*ids, target_col)]
    rows = materialize(result.table)
    return train_and_gate(rows, target_col, features, ids, pos_label, min_accuracy, test_share, seed, output_dir)
