"""Training a categorical Naive Bayes model as DataFrame aggregations.

Everything starts from the *count cube*: one row per (group, class, feature,
value) with the number of training rows, built by unpivoting the feature
columns and running one partially-aggregated ``groupBy``.  The cube is tiny
next to the data (classes x the sum of the feature domains), so every later
step - zero cells, smoothing, priors - runs on it and never rescans the input.

Group columns let one pass train many independent models at once (one per
site, per fold, per month, per smoothing strength); an empty group list
trains a single model.

The probabilities follow the classic categorical rule with *conditional*
smoothing::

    log_prior(c)    = ln(n_c / N)                     never smoothed
    smoothed(c, f)  = force OR some v in V_f has n(c, f, v) = 0
    log_prob(c,f,v) = ln((n + alpha) / (n_c + alpha * |V_f|))   if smoothed
                    = ln(n / n_c)                               otherwise

where ``V_f`` is the set of training values of feature ``f`` across all
classes of the group, so every class lists the whole domain.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sporecast.functions.columns import col


def _as_alpha(alpha: float | Column) -> Column:
    if isinstance(alpha, Column):
        return alpha.cast("double")
    if alpha < 0:
        raise ValueError(f"alpha must be non-negative, got {alpha}")
    return F.lit(float(alpha))


def long_form(
    rows: DataFrame,
    label: str,
    features: Sequence[str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Unpivot feature columns into (group..., label, feature, value) rows.

    Values become strings so that features of different types share one
    column; the feature name is the original column name.
    """
    ids = [col(g).alias(g) for g in group_cols] + [col(label).cast("string").alias("label")]
    values = [col(f).cast("string").alias(f) for f in features]
    return rows.select(*ids, *values).unpivot(
        ids=[*group_cols, "label"],
        values=list(features),
        variableColumnName="feature",
        valueColumnName="value",
    )


def count_cube(
    rows: DataFrame,
    label: str,
    features: Sequence[str],
    group_cols: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Rows per (group..., label, feature, value); only non-zero cells.

    One scan and one hash aggregation with map-side combine, so a hot class,
    group or value is pre-aggregated before the shuffle.  With ``weight``, a
    row counts as often as that integer column says, also a negative number of times.
    """
    if not features:
        raise ValueError("at least one feature is needed")
    if weight is None:
        return (
            long_form(rows, label, features, group_cols)
            .groupBy(*group_cols, "label", "feature", "value")
            .agg(F.count(F.lit(1)).alias("n"))
        )
    long = long_form(rows, label, features, [*group_cols, weight])
    cube = long.groupBy(*group_cols, "label", "feature", "value").agg(F.sum(col(weight)).cast("long").alias("n"))
    return cube.where("n <> 0")


def check_cube(cube: DataFrame, label: str) -> int:
    """Fail on empty training input or on nulls in the label or a feature.

    Runs one small aggregate over the cube (no extra scan of the input) and
    returns the number of non-zero cells.
    """
    bad_name = F.when(F.col("label").isNull(), F.lit(label)).when(F.col("value").isNull(), F.col("feature"))
    stats = cube.agg(
        F.count(F.lit(1)).alias("cells"),
        F.array_sort(F.collect_set(bad_name)).alias("bad"),
    ).collect()[0]
    if stats["cells"] == 0:
        raise ValueError("the training table is empty: the model would have no classes")
    if stats["bad"]:
        raise ValueError(f"null values in training column(s): {', '.join(stats['bad'])}")
    return int(stats["cells"])


def check_cube_rows(rows, label: str) -> None:
    """:func:`check_cube` for a cube already collected to the driver."""
    if not rows:
        raise ValueError("the training table is empty: the model would have no classes")
    bad = sorted({label if r["label"] is None else r["feature"] for r in rows if r["label"] is None or r["value"] is None})
    if bad:
        raise ValueError(f"null values in training column(s): {', '.join(bad)}")


def with_zero_cells(cube: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Add the zero cells so that every class lists each feature's whole domain.

    Every training row carries every feature, so the classes seen for any
    feature are the group's classes.  The set of classes is gathered per
    (group, feature) with a window over the small cube, then each
    (feature, value) cell is expanded to all classes - no join, no cross
    product of the data.
    """
    g = list(group_cols)
    per_feature = Window.partitionBy(*g, "feature")
    cells = (
        cube.withColumn("_classes", F.array_sort(F.collect_set("label").over(per_feature)))
        .groupBy(*g, "feature", "value")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("label", "n"))).alias("_by_class"),
            F.first("_classes").alias("_classes"),
        )
    )
    expanded = F.transform(
        "_classes",
        lambda c: F.struct(
            c.alias("label"),
            F.coalesce(F.try_element_at("_by_class", c), F.lit(0).cast("long")).alias("n"),
        ),
    )
    return cells.select(*g, "feature", "value", F.inline(expanded))


def log_likelihoods(
    cube: DataFrame,
    group_cols: Sequence[str] = (),
    alpha: float | Column = 1.0,
    force_smoothing: bool | Column = False,
) -> DataFrame:
    """Per-value log-likelihoods from a count cube.

    Returns (group..., label, feature, value, n, smoothed, log_prob).  The
    smoothing test and the class totals are windows over (group, class,
    feature) of the small cube.
    """
    g = list(group_cols)
    a = _as_alpha(alpha)
    force = force_smoothing if isinstance(force_smoothing, Column) else F.lit(bool(force_smoothing))
    grid = with_zero_cells(cube, g)
    w = Window.partitionBy(*g, "label", "feature")
    n = F.col("n").cast("double")
    n_c = F.sum("n").over(w).cast("double")
    size = F.count(F.lit(1)).over(w).cast("double")
    has_zero = F.min("n").over(w) == 0
    grid = grid.select(
        *g, "label", "feature", "value", "n",
        (force | has_zero).alias("smoothed"),
        n.alias("_n"), n_c.alias("_nc"), size.alias("_size"), a.alias("_alpha"),
    )
    smoothed_p = (F.col("_n") + F.col("_alpha")) / (F.col("_nc") + F.col("_alpha") * F.col("_size"))
    log_prob = (
        F.when(
            F.col("smoothed") & (F.col("_n") + F.col("_alpha") <= 0),
            F.raise_error(F.lit("alpha = 0 meets a zero count: the log-likelihood would be -infinity")),
        )
        .when(F.col("smoothed"), F.log(smoothed_p))
        .otherwise(F.log(F.col("_n") / F.col("_nc")))
    )
    return grid.select(*g, "label", "feature", "value", "n", "smoothed", log_prob.alias("log_prob"))


def log_priors(cube: DataFrame, feature: str, group_cols: Sequence[str] = ()) -> DataFrame:
    """Class counts and unsmoothed log priors, read off one feature of the cube.

    Every training row has exactly one value per feature, so the counts of
    any one feature add up to the class sizes.  Returns
    (group..., label, n, log_prior).
    """
    g = list(group_cols)
    counts = cube.where(F.col("feature") == F.lit(feature)).groupBy(*g, "label").agg(F.sum("n").alias("n"))
    total = F.sum("n").over(Window.partitionBy(*g))
    return counts.select(*g, "label", "n", F.log(F.col("n") / total).alias("log_prior"))


def class_ranks(
    rows: DataFrame,
    label: str,
    order_cols: Sequence[str],
) -> DataFrame:
    """Rank classes by their first training row in ``order_cols`` order.

    Works with hash aggregates only: the earliest value of the first order
    column per class, then the earliest next column among the rows holding
    it, and so on.  Returns (label, class_rank).
    """
    lbl = col(label).alias("label")
    cur = rows.groupBy(lbl).agg(F.min(col(order_cols[0])).alias("_o0"))
    keys = ["_o0"]
    for i, name in enumerate(order_cols[1:], start=1):
        probe = rows.select(lbl, *[col(o).alias(f"_o{j}") for j, o in enumerate(order_cols[: i + 1])])
        cur = (
            probe.join(F.broadcast(cur), on=["label", *keys], how="inner")
            .groupBy("label", *keys)
            .agg(F.min(f"_o{i}").alias(f"_o{i}"))
        )
        keys.append(f"_o{i}")
    rank = F.row_number().over(Window.orderBy(*keys, "label")).cast("int")
    return cur.select("label", rank.alias("class_rank"))


@dataclass(frozen=True)
class GroupedModels:
    """Independent models, one per value of ``group_cols``, trained in one pass.

    ``cells`` is the number of likelihood rows over all groups; it bounds
    the size of the packed models that scoring joins to the rows.
    """

    likelihoods: DataFrame
    priors: DataFrame
    group_cols: tuple[str, ...]
    features: tuple[str, ...]
    classes: tuple[str, ...]
    cells: int


def fit_groups_from_cube(
    cube: DataFrame,
    group_cols: Sequence[str],
    features: Sequence[str],
    alpha: float | Column = 1.0,
    force_smoothing: bool | Column = False,
) -> GroupedModels:
    """Turn a grouped count cube into per-group models.

    The cube (group..., label, feature, value, n) may come straight from
    :func:`count_cube` or be assembled from other cubes - summed over earlier
    months, or over the other folds - which is how a whole backtest trains
    in one aggregation.
    """
    from sporecast.session import materialize

    g = tuple(group_cols)
    # Only the cube is stored; priors and likelihoods are cheap derivations of it.
    cube = materialize(cube)
    lik = log_likelihoods(cube, g, alpha=alpha, force_smoothing=force_smoothing)
    pri = log_priors(cube, features[0], g)
    classes = tuple(sorted(r["label"] for r in cube.select("label").distinct().collect()))
    return GroupedModels(lik, pri, g, tuple(features), classes, lik.count())
