"""Validating and scoring prediction requests held as map columns.

A request carries ``features: map<string, string>`` from feature name to
value.  Checks run in a fixed order and the first failure wins:

1. ``missing_features`` - expected names absent from the map
2. ``unknown_features`` - keys that are not expected names
3. ``unseen_value``     - the first feature (in model order) whose value is
   NULL or was never seen in training, as ``feature=value``
4. ``ok``               - the prediction

Name lists are sorted by code point and joined by ``", "``.  Keys compare
exactly, so ``Cap-Shape`` and ``odor `` (trailing space) are unknown.  A
NULL map counts as empty.  Everything is a projection, so the same code
scores a batch table or a stream without shuffling it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sporecast.functions.columns import sorted_join
from sporecast.operators import scoring
from sporecast.operators.model import NaiveBayesModel


def request_keys(map_col: str = "features") -> Column:
    """The map's keys; a NULL map has none."""
    return F.coalesce(F.map_keys(F.col(map_col)), F.array().cast("array<string>"))


def missing_names(expected: Sequence[str], map_col: str = "features") -> Column:
    """Expected names absent from the map, sorted and joined; NULL when none."""
    return sorted_join(F.array_except(F.array(*[F.lit(k) for k in expected]), request_keys(map_col)))


def unknown_names(expected: Sequence[str], map_col: str = "features") -> Column:
    """Keys that are not expected names, sorted and joined; NULL when none."""
    return sorted_join(F.array_except(request_keys(map_col), F.array(*[F.lit(k) for k in expected])))


_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def fold_value(text: Column) -> Column:
    """``text`` without outer spaces and with A-Z as small letters."""
    return F.translate(F.trim(text), _CAPITALS, _CAPITALS.lower())


def fold_name(text: Column) -> Column:
    """As :func:`fold_value`, with ``_`` spelt ``-``."""
    return F.translate(fold_value(text), "_", "-")


def mend_spelling(expected: Sequence[str], map_col: str = "features") -> Column:
    """The request map with misspelt expected names put right and all their values folded.

    A value under the exact name counts first, even a null; otherwise the first
    by code point of the names that fold to it does.  Names that fold to no
    expected name stay as they are.
    """
    entries = F.coalesce(F.map_entries(F.col(map_col)), F.array().cast("array<struct<key:string,value:string>>"))
    names = F.array(*[F.lit(k) for k in expected])
    found = F.filter(entries, lambda e: F.array_contains(names, fold_name(e["key"])))
    ranked = F.array_sort(
        F.transform(
            found,
            lambda e: F.struct(
                fold_name(e["key"]).alias("name"),
                (e["key"] != fold_name(e["key"])).alias("misspelt"),
                e["key"].alias("key"),
                fold_value(e["value"]).alias("value"),
            ),
        )
    )
    before = F.concat(F.array(F.lit("")), F.transform(ranked, lambda e: e["name"]))
    firsts = F.zip_with(ranked, before, lambda e, name: F.when(e["name"] != name, F.struct(e["name"].alias("key"), e["value"].alias("value"))))
    others = F.filter(entries, lambda e: ~F.array_contains(names, fold_name(e["key"])))
    return F.map_from_entries(F.concat(F.filter(firsts, lambda e: e.isNotNull()), others))


def validate_requests(df: DataFrame, expected: Sequence[str], map_col: str = "features") -> DataFrame:
    """Add ``missing`` and ``unknown`` name lists to every request row."""
    return df.withColumn("missing", missing_names(expected, map_col)).withColumn(
        "unknown", unknown_names(expected, map_col)
    )


def key_check_status(expected: Sequence[str], map_col: str = "features") -> Column:
    """``missing_features``, ``unknown_features`` or ``keys_ok``."""
    missing = missing_names(expected, map_col)
    unknown = unknown_names(expected, map_col)
    return (
        F.when(missing.isNotNull(), F.lit("missing_features"))
        .when(unknown.isNotNull(), F.lit("unknown_features"))
        .otherwise(F.lit("keys_ok"))
    )


def score_requests(
    df: DataFrame,
    model: NaiveBayesModel,
    key_names: Mapping[str, str] | None = None,
    map_col: str = "features",
) -> DataFrame:
    """Add ``status``, ``detail`` and ``prediction`` to every request row.

    ``key_names`` maps a model feature to its key in the request map
    (default: the feature name itself).
    """
    key_names = {f: (key_names or {}).get(f, f) for f in model.features}
    expected = [key_names[f] for f in model.features]
    values = {f: F.try_element_at(F.col(map_col), F.lit(key_names[f])) for f in model.features}
    checked = df.select(
        "*",
        missing_names(expected, map_col).alias("_missing"),
        unknown_names(expected, map_col).alias("_unknown"),
    )
    scored = scoring.score(checked, model, values=values, names=key_names)
    missing, unknown = F.col("_missing"), F.col("_unknown")
    status = (
        F.when(missing.isNotNull(), F.lit("missing_features"))
        .when(unknown.isNotNull(), F.lit("unknown_features"))
        .when(~F.col("all_known"), F.lit("unseen_value"))
        .otherwise(F.lit("ok"))
    )
    detail = F.coalesce(missing, unknown, F.when(~F.col("all_known"), F.col("first_unseen")))
    kept = [F.col(c) for c in df.columns if c not in ("status", "detail", "prediction")]
    return scored.select(
        *kept,
        status.alias("status"),
        detail.alias("detail"),
        F.when(status == "ok", F.col("prediction")).alias("prediction"),
    )
