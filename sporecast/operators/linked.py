"""A classifier in which each feature may depend on one other feature.

Which features are linked follows from the training rows: of all pairs, the
strongest dependences within the classes are kept that close no cycle.  The
fitted model is a :class:`NaiveBayesModel` whose linked features take the pair
of both values as their value, so it is stored and scored like any other.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sporecast.functions.columns import col
from sporecast.operators.model import NaiveBayesModel
from sporecast.session import materialize


@dataclass(frozen=True)
class LinkedModel:
    """``parents`` names the feature that each feature but the first depends on; ``model`` holds the weights."""

    parents: dict[str, str]
    model: NaiveBayesModel

    def values(self) -> dict[str, Column]:
        """What each feature of ``model`` is read from, as :func:`sporecast.operators.scoring.score` takes it."""
        text = lambda f: col(f).cast("string")
        return {f: _pair(text(self.parents[f]), text(f)) if f in self.parents else text(f) for f in self.model.features}

    def save(self, path: str) -> None:
        """Writes the links and the model's tables under ``path``."""
        spark = self.model.priors.sparkSession
        spark.createDataFrame(list(self.parents.items()), "feature string, parent string").write.parquet(f"{path}/links")
        self.model.save(path)


def _pair(parent: Column, value: Column) -> Column:
    """Both values in one text; the length of the first keeps different pairs apart."""
    return F.concat(F.length(parent).cast("string"), F.lit(":"), parent, value)


def pair_counts(rows: DataFrame, label: str, features: Sequence[str]) -> DataFrame:
    """Rows per class and pair of values: ``label, a, b, u, v, n`` for every two features ``a`` before ``b``.

    Tasks count their rows batch by batch, so Spark groups these counts instead of every pair of every row.
    """
    pairs = list(combinations(features, 2))
    texts = rows.select(*[col(c).cast("string").alias(f"c{i}") for i, c in enumerate([label, *features])])
    counted = texts.mapInArrow(_count_batches, "label string, pair int, u string, v string, n bigint")
    names = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a, b in pairs])[F.col("pair")]
    totals = counted.groupBy("label", "pair", "u", "v").agg(F.sum("n").alias("n"))
    return totals.select("label", names["a"].alias("a"), names["b"].alias("b"), "u", "v", "n")


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts rows per class (the first column) and values of two others, with the pairs numbered in order.

    Ten batches are counted together, as more rows then share a count.
    """
    for some in batched(batches, 10):
        coded = [c.dictionary_encode(null_encoding="encode") for c in pa.concat_batches(some).columns]
        label, *codes = [c.indices.to_numpy().astype("int64") for c in coded]
        labels, *values = [c.dictionary for c in coded]
        for pair, (i, j) in enumerate(combinations(range(len(codes)), 2)):
            cells = pa.array((label * len(values[i]) + codes[i]) * len(values[j]) + codes[j]).value_counts()
            rest, v = np.divmod(cells.field("values").to_numpy(), len(values[j]))
            c, u = np.divmod(rest, len(values[i]))
            number = pa.array(np.full(len(cells), pair, "int32"))
            columns = [labels.take(pa.array(c)), number, values[i].take(pa.array(u)), values[j].take(pa.array(v)), cells.field("counts")]
            yield pa.record_batch(columns, ["label", "pair", "u", "v", "n"])


def dependences(pairs: DataFrame, independent: NaiveBayesModel) -> DataFrame:
    """How much two features tell about each other within the classes: ``a, b, dependence``, to 9 decimals."""
    counts = independent.likelihoods.select("label", "feature", "value", "n")
    of = lambda feature, value, n: counts.select(
        "label", F.col("feature").alias(feature), F.col("value").alias(value), F.col("n").alias(n)
    )
    classes = independent.priors.select("label", F.col("n").alias("n_c"), F.sum("n").over(Window.partitionBy()).alias("total"))
    joined = pairs.join(of("a", "u", "n_u"), ["label", "a", "u"]).join(of("b", "v", "n_v"), ["label", "b", "v"]).join(classes, "label")
    gain = F.col("n") / F.col("total") * F.log(F.col("n") * F.col("n_c") / (F.col("n_u") * F.col("n_v")))
    return joined.groupBy("a", "b").agg(F.round(F.sum(gain), 9).alias("dependence"))


def strongest_links(weighted: Sequence[tuple[str, str, float]], features: Sequence[str]) -> dict[str, str]:
    """Each feature's parent in the tree of strongest links that leads away from the first feature.

    Equal dependences go by the order of ``features``.
    """
    place = {f: i for i, f in enumerate(features)}
    group = {f: f for f in features}
    near: dict[str, list[str]] = {f: [] for f in features}
    for a, b, _ in sorted(weighted, key=lambda w: (-w[2], place[w[0]], place[w[1]])):
        if group[a] != group[b]:
            joined, gone = group[a], group[b]
            group = {f: joined if g == gone else g for f, g in group.items()}
            near[a].append(b)
            near[b].append(a)
    parents: dict[str, str] = {}
    reached = [features[0]]
    for f in reached:
        for other in near[f]:
            if other not in reached:
                parents[other] = f
                reached.append(other)
    return parents


def fit_linked(rows: DataFrame, independent: NaiveBayesModel) -> LinkedModel:
    """Fits the links and weights to the rows that ``independent`` was fitted to.

    Every weight is smoothed by adding one row per value of the feature.
    """
    spark = rows.sparkSession
    features, label = independent.features, independent.label
    pairs = materialize(pair_counts(rows, label, features))
    # One row per pair of features.
    parents = strongest_links([tuple(r) for r in dependences(pairs, independent).collect()], features)
    counts = independent.likelihoods.select("label", "feature", "value", "n")
    domain = counts.select("feature", "value").distinct()
    sizes = domain.groupBy("feature").agg(F.count(F.lit(1)).alias("size"))
    links = spark.createDataFrame(list(parents.items()), "feature string, parent string")

    either_way = pairs.select("label", F.col("a").alias("parent"), F.col("b").alias("feature"), F.col("u").alias("given"), F.col("v").alias("value"), "n")
    either_way = either_way.unionByName(
        pairs.select("label", F.col("b").alias("parent"), F.col("a").alias("feature"), F.col("v").alias("given"), F.col("u").alias("value"), "n")
    )
    given = counts.select("label", F.col("feature").alias("parent"), F.col("value").alias("given"), F.col("n").alias("n_given"))
    cells = links.join(given, "parent").join(domain, "feature").join(
        either_way, ["label", "parent", "feature", "given", "value"], "left"
    )
    linked = cells.select("label", "feature", _pair(F.col("given"), F.col("value")).alias("value"), F.coalesce("n", F.lit(0)).alias("n"), "n_given")
    first = counts.where(F.col("feature") == features[0]).join(independent.priors.select("label", F.col("n").alias("n_given")), "label")
    weights = linked.unionByName(first.select(*linked.columns)).join(sizes, "feature")
    likelihoods = materialize(
        weights.select(
            "label", "feature", "value", "n", F.lit(True).alias("smoothed"),
            F.log((F.col("n") + 1) / (F.col("n_given") + F.col("size"))).alias("log_prob"),
        )
    )
    held = {r[0]: r[1] for r in likelihoods.groupBy("feature").agg(F.count_distinct("value")).collect()}
    model = NaiveBayesModel(
        priors=independent.priors, likelihoods=likelihoods, label=label, features=features,
        feature_types=("string",) * len(features), classes=independent.classes, domain_sizes=held, force_smoothing=True,
    )
    return LinkedModel(parents, model)
