"""The fitted model: two small tables plus metadata.

``priors``       label, class_rank, n, log_prior            (one row per class)
``likelihoods``  label, feature, value, n, smoothed, log_prob (class x domain)

Priors live in their own table, so a feature may be called anything.  The
metadata keeps the label name, the ordered features and their original
types, the smoothing settings and the class order used to break score ties.

A model is stored as three Parquet folders (``priors``, ``likelihoods``,
``metadata``) under one directory and read back unchanged, so scoring jobs
use exactly the trained weights.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sporecast.operators import training
from sporecast.session import materialize

_METADATA_SCHEMA = T.StructType([T.StructField("metadata_json", T.StringType())])


@dataclass(frozen=True)
class NaiveBayesModel:
    """A fitted categorical Naive Bayes model.

    ``classes`` lists the class labels in tie-break order: when two classes
    score the same, the earlier one wins.
    """

    priors: DataFrame
    likelihoods: DataFrame
    label: str
    features: tuple[str, ...]
    feature_types: tuple[str, ...]
    classes: tuple[str, ...]
    domain_sizes: dict[str, int] = field(default_factory=dict)
    alpha: float = 1.0
    force_smoothing: bool = False
    # Driver-side copies of small models: class -> log prior, and
    # feature -> value -> log-weights aligned with ``classes``.
    local_priors: dict[str, float] | None = None
    local_weights: dict[str, dict[str, list]] | None = None

    # ------------------------------------------------------------------ queries
    def class_labels(self) -> DataFrame:
        """Classes with their rank (1 = first in tie-break order)."""
        return self.priors.select(F.col("label"), F.col("class_rank")).orderBy("class_rank")

    def class_details(self, class_label: str) -> DataFrame:
        """One class's likelihoods with its prior repeated; empty for an unknown class."""
        prior = self.priors.where(F.col("label") == F.lit(class_label)).select("label", "log_prior")
        return (
            self.likelihoods.where(F.col("label") == F.lit(class_label))
            .join(prior, on="label", how="inner")
            .select("feature", "value", "log_prob", "log_prior")
        )

    def feature_schema(self) -> DataFrame:
        """Per feature, the sorted array of values a request may use.

        Values are sorted by code point for text features and numerically for
        numeric ones (the stored strings are cast back for sorting).
        """
        types = dict(zip(self.features, self.feature_types))
        numeric = [f for f, t in types.items() if t in _NUMERIC_TYPES]
        lik = self.likelihoods.select("feature", "value").distinct()
        sort_key = F.when(F.col("feature").isin(numeric), F.col("value").try_cast("double"))
        ordered = lik.groupBy("feature").agg(
            F.array_sort(F.collect_list(F.struct(sort_key.alias("k"), F.col("value").alias("v")))).alias("_s")
        )
        return ordered.select("feature", F.transform("_s", lambda s: s["v"]).alias("values"))

    def metadata(self) -> dict:
        return {
            "label": self.label,
            "features": list(self.features),
            "feature_types": list(self.feature_types),
            "classes": list(self.classes),
            "domain_sizes": dict(self.domain_sizes),
            "alpha": self.alpha,
            "force_smoothing": self.force_smoothing,
        }

    def with_class_order(self, classes: Sequence[str]) -> NaiveBayesModel:
        """The same model, with score ties going to the class that comes first in ``classes``."""
        if sorted(classes) != sorted(self.classes):
            raise ValueError(f"not the model's classes: {', '.join(classes)}")
        place = F.array_position(F.array(*[F.lit(c) for c in classes]), F.col("label")).cast("int")
        moved = [self.classes.index(c) for c in classes]
        weights = self.local_weights and {
            f: {v: [w[i] for i in moved] for v, w in values.items()} for f, values in self.local_weights.items()
        }
        priors = self.priors.withColumn("class_rank", place)
        return replace(self, priors=priors, classes=tuple(classes), local_weights=weights)

    # ------------------------------------------------------------- persistence
    def save(self, path: str) -> None:
        """Write priors, likelihoods and metadata as Parquet under ``path``."""
        spark = self.priors.sparkSession
        self.priors.write.mode("overwrite").parquet(f"{path}/priors")
        self.likelihoods.write.mode("overwrite").parquet(f"{path}/likelihoods")
        meta = spark.createDataFrame([(json.dumps(self.metadata()),)], _METADATA_SCHEMA)
        meta.coalesce(1).write.mode("overwrite").parquet(f"{path}/metadata")


_NUMERIC_TYPES = {"tinyint", "smallint", "int", "bigint", "float", "double", "decimal", "byte", "short", "long", "integer"}


def load_model(spark: SparkSession, path: str) -> NaiveBayesModel:
    """Read a model written by :meth:`NaiveBayesModel.save`.

    Fails with ``FileNotFoundError`` when no model is stored at ``path``.
    """
    try:
        meta_rows = spark.read.schema(_METADATA_SCHEMA).parquet(f"{path}/metadata").collect()
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        raise FileNotFoundError(f"no stored model at {path}") from exc
    if not meta_rows:
        raise FileNotFoundError(f"no stored model at {path}")
    meta = json.loads(meta_rows[0]["metadata_json"])
    return NaiveBayesModel(
        priors=spark.read.parquet(f"{path}/priors"),
        likelihoods=spark.read.parquet(f"{path}/likelihoods"),
        label=meta["label"],
        features=tuple(meta["features"]),
        feature_types=tuple(meta["feature_types"]),
        classes=tuple(meta["classes"]),
        domain_sizes={k: int(v) for k, v in meta["domain_sizes"].items()},
        alpha=float(meta["alpha"]),
        force_smoothing=bool(meta["force_smoothing"]),
    )


def fit(
    rows: DataFrame,
    label: str,
    features: Sequence[str],
    alpha: float = 1.0,
    force_smoothing: bool = False,
    weight: str | None = None,
) -> NaiveBayesModel:
    """Fit a categorical Naive Bayes model from a training table.

    Scans ``rows`` once to build the count cube, which is checkpointed; the
    priors and likelihoods are derived from it.  Raises ``ValueError`` on an
    empty table, on a null label or feature value (naming the column) and on
    a negative ``alpha``.  Class ties go to the smaller label.  ``weight`` names
    an integer column saying how often each row counts.
    """
    features = tuple(features)
    if alpha < 0:
        raise ValueError(f"alpha must be non-negative, got {alpha}")
    missing = [c for c in (label, *features) if c not in rows.columns]
    if missing:
        raise ValueError(f"unknown column(s): {', '.join(missing)}")
    if label in features:
        raise ValueError("the label cannot also be a feature")
    types = {f.name: f.dataType for f in rows.schema.fields}
    for f in features:
        if isinstance(types[f], (T.ArrayType, T.MapType, T.StructType)):
            raise ValueError(f"feature {f} has a nested type, which cannot be a category")

    spark = rows.sparkSession
    types_out = tuple(types[f].simpleString() for f in features)
    # A small cube (classes x domain) comes to the driver in the same job that
    # scans the input; larger ones are then written from the cache to the shared folder.
    cube = training.count_cube(rows, label, features, weight=weight).persist()
    head = cube.limit(LOCAL_MODEL_MAX_CELLS + 1).collect()
    if len(head) <= LOCAL_MODEL_MAX_CELLS:
        training.check_cube_rows(head, label)
        local_cube = spark.createDataFrame(head, cube.schema)
        cube.unpersist()
        lik = training.log_likelihoods(local_cube, alpha=alpha, force_smoothing=force_smoothing)
        lik_rows = lik.collect()
        likelihoods = spark.createDataFrame(lik_rows, lik.schema)
        return _from_local(spark, lik_rows, likelihoods, label, features, types_out, alpha, force_smoothing)
    counted, cube = cube, materialize(cube)
    counted.unpersist()
    training.check_cube(cube, label)
    lik = materialize(training.log_likelihoods(cube, alpha=alpha, force_smoothing=force_smoothing))
    prior_rows = training.log_priors(cube, features[0]).collect()
    classes = tuple(sorted(r["label"] for r in prior_rows))
    sizes = {r["feature"]: int(r["k"]) for r in lik.groupBy("feature").agg(F.count_distinct("value").alias("k")).collect()}
    return NaiveBayesModel(
        priors=_priors_frame(spark, {r["label"]: (int(r["n"]), float(r["log_prior"])) for r in prior_rows}, classes),
        likelihoods=lik,
        label=label,
        features=features,
        feature_types=types_out,
        classes=classes,
        domain_sizes=sizes,
        alpha=float(alpha),
        force_smoothing=bool(force_smoothing),
    )


# Models with at most this many likelihood rows are kept on the driver too.
LOCAL_MODEL_MAX_CELLS = 500_000


def _priors_frame(spark: SparkSession, priors: dict, classes) -> DataFrame:
    rank = {c: i + 1 for i, c in enumerate(classes)}
    return spark.createDataFrame(
        [(c, rank[c], priors[c][0], priors[c][1]) for c in classes],
        "label string, class_rank int, n bigint, log_prior double",
    )


def _from_local(spark, lik_rows, likelihoods, label, features, types_out, alpha, force_smoothing) -> NaiveBayesModel:
    first = features[0]
    n_c: dict[str, int] = {}
    for r in lik_rows:
        if r["feature"] == first:
            n_c[r["label"]] = n_c.get(r["label"], 0) + int(r["n"])
    total = sum(n_c.values())
    classes = tuple(sorted(n_c))
    priors = {c: (n_c[c], math.log(n_c[c] / total)) for c in classes}
    index = {c: i for i, c in enumerate(classes)}
    weights: dict[str, dict[str, list]] = {f: {} for f in features}
    for r in lik_rows:
        w = weights[r["feature"]].setdefault(r["value"], [None] * len(classes))
        w[index[r["label"]]] = float(r["log_prob"])
    return NaiveBayesModel(
        priors=_priors_frame(spark, priors, classes),
        likelihoods=likelihoods,
        label=label,
        features=tuple(features),
        feature_types=types_out,
        classes=classes,
        domain_sizes={f: len(weights[f]) for f in features},
        alpha=float(alpha),
        force_smoothing=bool(force_smoothing),
        local_priors={c: priors[c][1] for c in classes},
        local_weights=weights,
    )


def feature_domain(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Distinct values of every feature: (feature, value) as strings."""
    return (
        training.long_form(rows.withColumn("__none", F.lit(None).cast("string")), "__none", features)
        .where(F.col("value").isNotNull())
        .select("feature", "value")
        .distinct()
    )

