"""Hold-out evaluation: confusion counts, the report and the accuracy gate.

All metrics are one partial aggregate over the scored rows.  ``accuracy`` is
one-vs-rest against ``pos_label`` (confusing two negative classes counts as
correct), and ``exact_match_accuracy`` is the share of rows whose prediction
equals the label.  A zero denominator gives 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _ratio(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def outcome_pairs(
    scored: DataFrame, label: str, prediction: str = "prediction", group_cols: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Rows per (group..., prediction, label): a tiny table, one aggregation.

    Every metric is derived from these pairs.  Grouping on the prediction
    (instead of several conditional counts over it) keeps the scoring
    expressions that define the prediction single in the plan.  A row counts
    once, or as often as its integer column ``weight`` says.
    """
    rows = F.count(F.lit(1)) if weight is None else F.sum(weight)
    return scored.groupBy(
        *group_cols, F.col(prediction).alias("_p"), F.col(label).cast("string").alias("_y")
    ).agg(rows.alias("_n"))


def confusion_counts(
    scored: DataFrame,
    label: str,
    pos_label: str,
    prediction: str = "prediction",
    group_cols: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """tp, fp, tn, fn (and ``n``, ``exact``) over rows with a non-null prediction."""
    pairs = outcome_pairs(scored, label, prediction, group_cols, weight).where(F.col("_p").isNotNull())
    p, y, n = F.col("_p"), F.col("_y"), F.col("_n")
    pos = F.lit(pos_label)

    def total(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, n)), F.lit(0)).cast("long")

    aggs = [
        total((p == pos) & (y == pos)).alias("tp"),
        total((p == pos) & ~(y == pos)).alias("fp"),
        total(~(p == pos) & ~(y == pos)).alias("tn"),
        total(~(p == pos) & (y == pos)).alias("fn"),
        total(p == y).alias("exact"),
        total(F.lit(True)).alias("n"),
    ]
    if group_cols:
        return pairs.groupBy(*group_cols).agg(*aggs)
    return pairs.agg(*aggs)


def report_columns() -> list[Column]:
    """Projection of confusion counts into the evaluation report."""
    tp, fp, tn, fn, n = (F.col(c) for c in ("tp", "fp", "tn", "fn", "n"))
    precision = _ratio(tp, tp + fp)
    recall = _ratio(tp, tp + fn)
    return [
        _ratio(tp + tn, n).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
        _ratio(F.lit(2.0) * precision * recall, precision + recall).alias("f1_score"),
        _ratio(F.col("exact"), n).alias("exact_match_accuracy"),
        n.alias("total_samples"),
        (tp + tn).alias("correct_predictions"),
        (n - tp - tn).alias("incorrect_predictions"),
    ]


def evaluation_report(scored: DataFrame, label: str, pos_label: str, prediction: str = "prediction") -> DataFrame:
    """One row: accuracy, precision, recall, f1_score, exact_match_accuracy and counts."""
    return confusion_counts(scored, label, pos_label, prediction).select(*report_columns())


def accuracy_gate(report: DataFrame, min_accuracy: float) -> DataFrame:
    """Add ``min_accuracy`` and ``passed`` (accuracy >= min_accuracy; equality passes)."""
    return report.select(
        "*",
        F.lit(float(min_accuracy)).alias("min_accuracy"),
        (F.col("accuracy") >= F.lit(float(min_accuracy))).alias("passed"),
    )


class AccuracyGateError(RuntimeError):
    """The model's hold-out accuracy is below the required minimum."""


def enforce_gate(gate_row) -> None:
    """Raise :class:`AccuracyGateError` when a collected gate row did not pass."""
    if not gate_row["passed"]:
        raise AccuracyGateError(
            f"model rejected: hold-out accuracy {gate_row['accuracy']:.6f} "
            f"is below the minimum {gate_row['min_accuracy']:.6f}"
        )


def correct_share(scored: DataFrame, label: str, prediction: str = "prediction", group_cols: Sequence[str] = ()) -> DataFrame:
    """Per group: scored rows (``kept``), rows predicted correctly and their share."""
    pairs = outcome_pairs(scored, label, prediction, group_cols)
    kept = F.col("_p").isNotNull()
    aggs = [
        F.coalesce(F.sum(F.when(kept, F.col("_n"))), F.lit(0)).cast("long").alias("kept"),
        F.coalesce(F.sum(F.when(kept & (F.col("_p") == F.col("_y")), F.col("_n"))), F.lit(0)).cast("long").alias("correct"),
        F.sum("_n").cast("long").alias("rows"),
    ]
    agg = pairs.groupBy(*group_cols).agg(*aggs) if group_cols else pairs.agg(*aggs)
    return agg.withColumn("accuracy", _ratio(F.col("correct"), F.col("kept")))
