"""Scoring rows with a fitted model, without shuffling the scored table.

For each feature the row's value is looked up once to get an array of K
log-weights (one per class, in the model's tie-break order).  The class
score is the log prior plus the sum of these weights, added in the model's
feature order so that sums are repeatable.

Two lookup plans:

* **literal map** - domains of up to ``LITERAL_DOMAIN_MAX`` values are
  inlined into the plan as constant maps; the projection stays inside
  whole-stage code generation and works unchanged on a stream.
* **lookup join** - larger domains join a (value, weights) table; it is
  broadcast when its size, known from the model metadata, is below the
  broadcast limit, and shuffled otherwise.

Grouped models (one per site, fold, month, ...) are packed into one row per
group and joined to the scored rows on the group key - broadcast when the
packed tables are provably small, otherwise a salted shuffle join so that a
group holding a third of the rows is spread over many tasks.

Unseen values (a value not in the feature's training domain, or NULL) are
handled by ``unseen``:

``"null"``    the prediction is NULL for such a row
``"ignore"``  the feature adds nothing to any class score
``"fail"``    the job fails, naming the first unseen feature and value
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sporecast.functions.columns import col, whole_number
from sporecast.operators.model import NaiveBayesModel

LITERAL_DOMAIN_MAX = 256
LITERAL_GROUPED_CELLS_MAX = 100_000
LITERAL_GROUPS_MAX = 1_000
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
_UNSEEN_MODES = ("null", "ignore", "fail")
_WHOLE_TYPES = ("tinyint", "smallint", "int", "bigint")


def check_features(model: NaiveBayesModel, features: Sequence[str] | None) -> tuple[str, ...]:
    """The features to score with; every name must be one of the model's."""
    if features is None:
        return model.features
    unknown = [f for f in features if f not in model.features]
    if unknown:
        raise ValueError(f"the model has no feature(s): {', '.join(unknown)}")
    return tuple(f for f in model.features if f in set(features))


def _literal_lookups(model: NaiveBayesModel, feats: Sequence[str]) -> dict[str, Column]:
    if not feats:
        return {}
    if model.local_weights is not None:
        tables = model.local_weights
    else:
        index = {c: i for i, c in enumerate(model.classes)}
        rows = (
            model.likelihoods.where(F.col("feature").isin(list(feats)))
            .select("feature", "value", "label", "log_prob")
            .collect()
        )
        tables = {f: {} for f in feats}
        for r in rows:
            weights = tables[r["feature"]].setdefault(r["value"], [None] * len(model.classes))
            weights[index[r["label"]]] = float(r["log_prob"])
    # One JSON string literal per feature: Catalyst folds it into a constant
    # map once, at planning time.
    return {
        f: F.from_json(F.lit(json.dumps({k: tables[f][k] for k in sorted(tables[f])})), "map<string,array<double>>")
        for f in feats
    }


def _weights_table(model: NaiveBayesModel, feature: str, idx: int) -> DataFrame:
    classes = F.array(*[F.lit(c) for c in model.classes])
    return (
        model.likelihoods.where(F.col("feature") == F.lit(feature))
        .groupBy("value")
        .agg(F.map_from_entries(F.collect_list(F.struct("label", "log_prob"))).alias("_m"))
        .select(
            F.col("value").alias(f"_lv{idx}"),
            F.transform(classes, lambda c: F.try_element_at("_m", c)).alias(f"_lw{idx}"),
        )
    )


def sql_string(text: str) -> str:
    """``text`` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _finish(
    df: DataFrame,
    feats: Sequence[str],
    values: Mapping[str, Column],
    weights: Mapping[str, Column],
    priors: Sequence[Column],
    classes: Sequence[str],
    unseen: str,
    keep_scores: bool,
    keep_margin: bool,
    names: Mapping[str, str],
    drop: Sequence[str],
) -> DataFrame:
    """Scores and prediction, in three small projections.

    The first stage looks up each feature's weights once (``_w<i>``); the
    later stages are generated SQL over those columns, so building the plan
    costs a handful of calls however many features and classes there are.
    ``_argmax`` order: highest score, then the earlier class.
    """
    outputs = {"all_known", "first_unseen", "scores", "margin", "prediction"}
    base = [c for c in df.columns if c not in set(drop) | outputs]
    n, k_max = len(feats), len(classes)
    staged = df.select(
        *[col(c) for c in base],
        *[weights[f].alias(f"_w{i}") for i, f in enumerate(feats)],
        *[values[f].cast("string").alias(f"_v{i}") for i, f in enumerate(feats)],
        *[p.alias(f"_p{k}") for k, p in enumerate(priors)],
    )
    # Count the rows entering scoring.  The observation also keeps Catalyst
    # from inlining each lookup (a constant map) into every expression that
    # uses it, which would multiply the plan by the number of classes.
    staged = staged.observe(f"scored_rows_{uuid.uuid4().hex}", F.count(F.lit(1)).alias("rows"))
    all_known = " AND ".join(f"_w{i} IS NOT NULL" for i in range(n)) or "true"
    first_unseen = "coalesce(" + ", ".join(
        [
            f"CASE WHEN _w{i} IS NULL THEN concat({sql_string(names.get(f, f) + '=')}, coalesce(_v{i}, '')) END"
            for i, f in enumerate(feats)
        ]
        + ["CAST(NULL AS STRING)"]
    ) + ")"

    def term(i: int, k: int) -> str:
        return f"coalesce(_w{i}[{k}], 0D)" if unseen == "ignore" else f"_w{i}[{k}]"

    score_sql = [" + ".join([f"_p{k}"] + [term(i, k) for i in range(n)]) + f" AS _s{k}" for k in range(k_max)]
    scored = staged.selectExpr(
        *[_q(c) for c in base], f"({all_known}) AS all_known", f"{first_unseen} AS first_unseen", *score_sql
    )
    candidates = [
        f"CASE WHEN _s{k} IS NOT NULL THEN named_struct('s', _s{k}, 'r', {-k}, 'c', {sql_string(c)}) END"
        for k, c in enumerate(classes)
    ]
    best = (candidates[0] if k_max == 1 else "greatest(" + ", ".join(candidates) + ")") + ".c"
    if unseen == "null":
        prediction = f"CASE WHEN all_known THEN {best} END"
    elif unseen == "ignore":
        prediction = best
    else:
        prediction = (
            "CASE WHEN NOT all_known THEN raise_error(concat('unseen value in prediction input: ', first_unseen)) "
            f"ELSE {best} END"
        )
    added = []
    score_list = ", ".join(f"_s{k}" for k in range(k_max))
    if keep_scores:
        added.append(f"array({score_list}) AS scores")
    if keep_margin:
        margin = "0D" if k_max == 1 else f"sort_array(array({score_list}), false)[0] - sort_array(array({score_list}), false)[1]"
        added.append(f"{margin} AS margin")
    added.append(f"{prediction} AS prediction")
    return scored.selectExpr(*[_q(c) for c in base], "all_known", "first_unseen", *added)


def _as_trained(value: Column, trained_type: str) -> Column:
    """``value`` as the model spells it; what the trained type cannot hold stays as written."""
    text = value.cast("string")
    if trained_type == "string":
        return text
    number = whole_number(text) if trained_type in _WHOLE_TYPES else text.try_cast(trained_type)
    return F.coalesce(number.cast("string"), text)


def weigh(
    df: DataFrame,
    model: NaiveBayesModel,
    values: Mapping[str, Column],
    feats: Sequence[str],
    literal_domain_max: int = LITERAL_DOMAIN_MAX,
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
    salt_buckets: int = 32,
) -> tuple[DataFrame, dict[str, Column], list[str]]:
    """Brings the model's log-likelihoods to the rows.

    Returns the table, for each feature the array of its value's weights
    (aligned with ``model.classes``, NULL for an unseen value), and the helper
    columns to drop when done.
    """
    types = dict(zip(model.features, model.feature_types, strict=True))
    keys = {f: _as_trained(values[f], types[f]) for f in feats}
    small = [f for f in feats if model.domain_sizes.get(f, 0) <= literal_domain_max]
    weights = {f: F.try_element_at(m, keys[f]) for f, m in _literal_lookups(model, small).items()}
    drop: list[str] = []
    for i, f in enumerate(feats):
        if f in weights:
            continue
        table = _weights_table(model, f, i)
        est = model.domain_sizes.get(f, 0) * (len(model.classes) * 16 + 96)
        key = f"_lk{i}"
        df = df.withColumn(key, keys[f])
        cond = [F.col(key) == F.col(f"_lv{i}")]
        if est <= broadcast_limit:
            table = F.broadcast(table)
        else:
            # A shuffle join on the value alone would send a dominant value
            # to one task: salt the rows and replicate the (smaller) table.
            # Maps cannot be hashed, but their values can.
            hashed = [F.map_values(col(c)) if t.startswith("map<") else col(c) for c, t in df.dtypes]
            salt = F.pmod(F.xxhash64(*hashed), F.lit(salt_buckets))
            df = df.withColumn(f"_ls{i}", salt.cast("int"))
            table = table.withColumn(f"_lt{i}", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
            cond.append(F.col(f"_ls{i}") == F.col(f"_lt{i}"))
            drop += [f"_ls{i}", f"_lt{i}"]
        df = df.join(table, on=cond, how="left")
        weights[f] = F.col(f"_lw{i}")
        drop += [key, f"_lv{i}", f"_lw{i}"]
    return df, weights, drop


def score(
    df: DataFrame,
    model: NaiveBayesModel,
    values: Mapping[str, Column] | None = None,
    features: Sequence[str] | None = None,
    unseen: str = "null",
    keep_scores: bool = False,
    keep_margin: bool = False,
    names: Mapping[str, str] | None = None,
    literal_domain_max: int = LITERAL_DOMAIN_MAX,
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
    salt_buckets: int = 32,
) -> DataFrame:
    """Add ``all_known``, ``first_unseen``, ``prediction`` (and optionally
    ``scores`` and ``margin``) to ``df``.

    ``values`` maps a feature to the column holding its value (default: the
    column of the same name).  ``features`` restricts scoring to a subset of
    the model's features; a name the model does not have is an error.
    ``scores`` is aligned with ``model.classes``.  ``names`` renames features
    in ``first_unseen`` (``feature=value``).  Values are read as the type the
    feature was trained on, so the text ``5`` matches a trained 5.0,
    and ``7.0`` a trained 7.
    """
    if unseen not in _UNSEEN_MODES:
        raise ValueError(f"unseen must be one of {_UNSEEN_MODES}, got {unseen!r}")
    feats = check_features(model, features)
    values = dict(values or {})
    for f in feats:
        values.setdefault(f, col(f))
    df, weights, drop = weigh(df, model, values, feats, literal_domain_max, broadcast_limit, salt_buckets)
    priors = _prior_literals(model)
    return _finish(df, feats, values, weights, priors, model.classes, unseen, keep_scores, keep_margin, names or {}, drop)


def _prior_literals(model: NaiveBayesModel) -> list[Column]:
    rows = model.local_priors
    if rows is None:
        rows = {r["label"]: float(r["log_prior"]) for r in model.priors.select("label", "log_prior").collect()}
    return [F.lit(rows[c]) for c in model.classes]


# --------------------------------------------------------------------------- grouped models


def _packed_groups(
    likelihoods: DataFrame,
    priors: DataFrame,
    group_cols: Sequence[str],
    features: Sequence[str],
    classes: Sequence[str],
) -> DataFrame:
    """One row per group: its keys ``_g<j>``, each feature's map from value to weights ``_m<i>``, and ``_priors``.

    Arrays are aligned with ``classes``; a class absent from a group has a
    NULL prior and NULL weights, so it can never win there.
    """
    g = list(group_cols)
    aligned = lambda by_class: F.transform(F.array(*[F.lit(c) for c in classes]), lambda c: F.try_element_at(by_class, c))
    per_value = likelihoods.groupBy(*g, "feature", "value").agg(
        F.map_from_entries(F.collect_list(F.struct("label", "log_prob"))).alias("_m")
    )
    entry = F.struct("value", aligned(F.col("_m")))
    weights = per_value.groupBy(*[col(c).alias(f"_l{j}") for j, c in enumerate(g)]).agg(
        *[F.map_from_entries(F.collect_list(F.when(F.col("feature") == f, entry))).alias(f"_m{i}") for i, f in enumerate(features)]
    )
    by_class = F.map_from_entries(F.collect_list(F.struct("label", "log_prior")))
    packed = priors.groupBy(*[col(c).alias(f"_g{j}") for j, c in enumerate(g)]).agg(aligned(by_class).alias("_priors"))
    same_group = [F.col(f"_g{j}").eqNullSafe(F.col(f"_l{j}")) for j in range(len(g))]
    return packed.join(weights, on=same_group, how="left").drop(*[f"_l{j}" for j in range(len(g))])


def score_grouped(
    df: DataFrame,
    likelihoods: DataFrame,
    priors: DataFrame,
    group_cols: Sequence[str],
    features: Sequence[str],
    classes: Sequence[str],
    model_cells: int,
    values: Mapping[str, Column] | None = None,
    unseen: str = "null",
    keep_scores: bool = False,
    keep_margin: bool = False,
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
    literal_cells_max: int = LITERAL_GROUPED_CELLS_MAX,
    literal_groups_max: int = LITERAL_GROUPS_MAX,
    salt_buckets: int = 32,
) -> DataFrame:
    """Score rows against the model of their group.

    Models of up to ``literal_cells_max`` likelihood rows and
    ``literal_groups_max`` groups in all are inlined as constant maps (group
    to index, value to per-group weights), so scoring is a projection with
    no join at all.  Larger ones are packed into one row per group, which one
    join brings to the group's rows.  ``model_cells`` bounds the size of the
    packed models: below ``broadcast_limit`` they are broadcast and the scored
    table is not shuffled at all; above it the join is salted, so a hot
    group's rows spread over ``salt_buckets`` tasks.  Group keys match
    null-safely, so a NULL group (say, an unknown biome) is a group too.
    Rows whose group has no model get no prediction.
    """
    if unseen not in _UNSEEN_MODES:
        raise ValueError(f"unseen must be one of {_UNSEEN_MODES}, got {unseen!r}")
    g = list(group_cols)
    values = dict(values or {})
    for f in features:
        values.setdefault(f, col(f))
    if model_cells <= literal_cells_max:
        prior_rows = priors.select(_group_key(g).alias("gk"), "label", "log_prior").collect()
        if len({r["gk"] for r in prior_rows}) <= literal_groups_max:
            return _score_grouped_literal(
                df, likelihoods, prior_rows, g, features, classes, values, unseen, keep_scores, keep_margin
            )
    models = _packed_groups(likelihoods, priors, g, features, classes)
    same_group = [col(c).eqNullSafe(F.col(f"_g{j}")) for j, c in enumerate(g)]
    keys = {f: values[f].cast("string") for f in features}
    if model_cells * (len(classes) * 16 + 96) <= broadcast_limit:
        out = df.join(F.broadcast(models), on=same_group, how="left")
    else:
        salt = F.pmod(F.xxhash64(*keys.values(), *[col(c) for c in g]), F.lit(salt_buckets)).cast("int")
        models = models.withColumn("_bucket", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
        out = df.withColumn("_salt", salt).join(models, on=[*same_group, F.col("_salt") == F.col("_bucket")], how="left")
    weights = {f: F.try_element_at(F.col(f"_m{i}"), keys[f]) for i, f in enumerate(features)}
    prior_cols = [F.col("_priors")[k] for k in range(len(classes))]
    drop = [*[f"_g{j}" for j in range(len(g))], *[f"_m{i}" for i in range(len(features))], "_priors", "_salt", "_bucket"]
    return _finish(out, features, values, weights, prior_cols, classes, unseen, keep_scores, keep_margin, {}, drop)


def _group_key(group_cols: Sequence[str]) -> Column:
    """One string per group value (NULL-safe), the same on the model and the rows."""
    return F.to_json(F.struct(*[col(c).alias(f"g{i}") for i, c in enumerate(group_cols)]))


def _score_grouped_literal(df, likelihoods, prior_rows, g, features, classes, values, unseen, keep_scores, keep_margin):
    """Grouped scoring with the models inlined: a constant map from group to
    its index, and per feature a constant map from value to the weights of
    every group, so each lookup scans only a feature's (short) domain."""
    index = {c: i for i, c in enumerate(classes)}
    lik_rows = likelihoods.select(_group_key(g).alias("gk"), "feature", "value", "label", "log_prob").collect()
    groups = sorted({r["gk"] for r in prior_rows})
    gidx = {k: i for i, k in enumerate(groups)}
    tables: dict[str, dict[str, list]] = {f: {} for f in features}
    for r in lik_rows:
        per_group = tables[r["feature"]].setdefault(r["value"], [None] * len(groups))
        if per_group[gidx[r["gk"]]] is None:
            per_group[gidx[r["gk"]]] = [None] * len(classes)
        per_group[gidx[r["gk"]]][index[r["label"]]] = float(r["log_prob"])
    prior_table = [[None] * len(classes) for _ in groups]
    for r in prior_rows:
        prior_table[gidx[r["gk"]]][index[r["label"]]] = float(r["log_prior"])
    keyed = df.withColumn(
        "_gi", F.try_element_at(F.from_json(F.lit(json.dumps(gidx)), "map<string,int>"), _group_key(g)) + 1
    )
    weights = {
        f: F.try_element_at(
            F.try_element_at(
                F.from_json(F.lit(json.dumps(tables[f])), "map<string,array<array<double>>>"), values[f].cast("string")
            ),
            F.col("_gi"),
        )
        for f in features
    }
    prior_arr = F.try_element_at(F.from_json(F.lit(json.dumps({"p": prior_table})), "struct<p:array<array<double>>>")["p"], F.col("_gi"))
    keyed = keyed.withColumn("_priors", prior_arr)
    prior_cols = [F.col("_priors")[k] for k in range(len(classes))]
    return _finish(keyed, features, values, weights, prior_cols, classes, unseen, keep_scores, keep_margin, {}, ["_gi", "_priors"])
