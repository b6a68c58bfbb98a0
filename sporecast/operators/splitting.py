"""Seeded, exact stratified splits and k-fold assignment at any scale.

Rows of each class are ordered by a seeded 64-bit hash of their id columns
(ties broken by the ids), so the split depends only on the seed and the rows,
never on partitioning or row order.

**Quotas** follow the usual stratified rule: with ``N`` rows,
``n_test = ceil(test_share * N)`` (in floating point) and
``n_train = N - n_test``; class ``c`` gets ``floor(n_c * n_train / N)``
training rows and the leftover training rows go to the classes with the
largest remainders, ties to the smaller label.

**Exactness without a global sort.**  A plain ``row_number`` per class would
push a whole class through one task.  Instead the hash range is cut into
2^b buckets (b grows with the input): a tiny aggregate counts rows per
(class, bucket), prefix sums locate the bucket where each class's quota is
reached, and only the rows of that one bucket are ranked.  Every row is then
classified by comparing its (hash, ids) with its class's cutoff - a
broadcast lookup of K rows, no shuffle of the data.

For k folds every row needs its rank in the class: the same bucket counts
give each bucket's offset, and ranks inside a bucket come from a window over
(class, bucket), whose partitions hold about ``TARGET_BUCKET_ROWS`` rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sporecast.functions.columns import col
from sporecast.session import materialize

TARGET_BUCKET_ROWS = 50_000
MAX_BUCKET_BITS = 16


def bucket_bits(n_rows: int) -> int:
    """Hash-prefix bits so that an average (class, bucket) holds about TARGET_BUCKET_ROWS rows."""
    if n_rows <= TARGET_BUCKET_ROWS:
        return 0
    return min(MAX_BUCKET_BITS, math.ceil(math.log2(n_rows / TARGET_BUCKET_ROWS)))


def _hashed(df: DataFrame, id_cols: Sequence[str], seed: int, bits: int) -> DataFrame:
    h = F.xxhash64(F.lit(seed), *[col(c) for c in id_cols])
    out = df.withColumn("_h", h)
    return out.withColumn("_b", F.shiftright(F.col("_h"), 64 - bits) if bits else F.lit(0).cast("long"))


def class_quotas(counts: dict[str, int], test_share: float) -> dict[str, int]:
    """Training rows per class for a stratified hold-out of ``test_share``."""
    if not 0 < test_share < 1:
        raise ValueError(f"test_share must lie strictly between 0 and 1, got {test_share}")
    n = sum(counts.values())
    small = sorted(c for c, k in counts.items() if k < 2)
    if small:
        raise ValueError(f"classes with fewer than two rows cannot be stratified: {small}")
    n_test = math.ceil(test_share * n)
    n_train = n - n_test
    if n_train < len(counts) or n_test < len(counts):
        raise ValueError(f"{n} rows cannot give every one of {len(counts)} classes a row on both sides")
    quota = {c: (k * n_train) // n for c, k in counts.items()}
    rest = n_train - sum(quota.values())
    by_remainder = sorted(counts, key=lambda c: (-((counts[c] * n_train) % n), c))
    for c in by_remainder[:rest]:
        quota[c] += 1
    return quota


def stratified_split(
    df: DataFrame,
    label: str,
    id_cols: Sequence[str],
    test_share: float = 0.3,
    seed: int = 42,
) -> DataFrame:
    """Add ``side`` (``train`` or ``test``) to every row of ``df``.

    ``id_cols`` must identify rows uniquely.  Each class's training rows are
    exactly its quota; the rows are those with the smallest seeded hashes.
    """
    counts = {r[0]: int(r[1]) for r in df.groupBy(col(label).cast("string")).count().collect()}
    if None in counts:
        raise ValueError(f"the label column {label} has nulls")
    quotas = class_quotas(counts, test_share)
    bits = bucket_bits(max(counts.values()))
    hashed = _hashed(df, id_cols, seed, bits)
    spark = df.sparkSession
    ids = list(id_cols)

    # Bucket in which each class's quota is reached, and how many rows of it are needed.
    per_bucket = hashed.groupBy(col(label).cast("string").alias("_label"), "_b").agg(F.count(F.lit(1)).alias("_n"))
    cum = F.sum("_n").over(Window.partitionBy("_label").orderBy("_b"))
    quota_df = spark.createDataFrame([(c, q) for c, q in quotas.items()], "_label string, _quota long")
    target = (
        per_bucket.withColumn("_cum", cum)
        .join(F.broadcast(quota_df), "_label")
        .where((F.col("_cum") - F.col("_n") < F.col("_quota")) & (F.col("_quota") <= F.col("_cum")))
        .select("_label", "_b", (F.col("_quota") - (F.col("_cum") - F.col("_n"))).alias("_need"))
    )
    # Rank only that bucket's rows to find each class's cutoff (hash, ids).
    in_bucket = hashed.select(col(label).cast("string").alias("_label"), "_b", "_h", *[col(c).alias(f"_id{i}") for i, c in enumerate(ids)])
    in_bucket = in_bucket.join(F.broadcast(target), ["_label", "_b"])
    rank = F.row_number().over(Window.partitionBy("_label").orderBy("_h", *[f"_id{i}" for i in range(len(ids))]))
    cutoffs = (
        in_bucket.withColumn("_r", rank)
        .where(F.col("_r") == F.col("_need"))
        .select("_label", F.struct(F.col("_h"), *[F.col(f"_id{i}") for i in range(len(ids))]).alias("_cut"))
        .collect()
    )
    cut_df = spark.createDataFrame(
        [(r["_label"], r["_cut"]) for r in cutoffs],
        _cut_schema(hashed, ids),
    )
    key = F.struct(F.col("_h"), *[col(c).alias(f"_id{i}") for i, c in enumerate(ids)])
    marked = hashed.join(F.broadcast(cut_df), col(label).cast("string") == cut_df["_label"], "left")
    side = F.when(F.col("_cut").isNotNull() & (key <= F.col("_cut")), F.lit("train")).otherwise(F.lit("test"))
    return marked.withColumn("side", side).drop("_h", "_b", "_label", "_cut")


def _cut_schema(hashed: DataFrame, ids: Sequence[str]) -> str:
    fields = ", ".join(f"_id{i}: {hashed.schema[c].dataType.simpleString()}" for i, c in enumerate(ids))
    return f"_label string, _cut struct<_h: bigint, {fields}>"


def split_counts(
    df: DataFrame, label: str, columns: Sequence[str], test_share: float = 0.3, seed: int = 42
) -> DataFrame:
    """A stratified split of rows that have no key: ``label``, ``columns``, ``train_rows`` and ``test_rows``.

    Equal rows are counted, and the distinct ones ordered by a seeded hash of
    their values.  Each class's quota is then cut off by count, so the split
    depends on the rows and the seed alone, on any partitioning and with any
    number of equal rows.  Sizes are those of :func:`stratified_split`.
    """
    names = [label, *columns]
    counted = df.groupBy(*[col(c) for c in names]).agg(F.count(F.lit(1)).alias("_n"))
    # Nulls would not change the hash, so their places are hashed as well.
    nulls = [col(c).isNull() for c in columns]
    hashed = materialize(counted.withColumn("_h", F.xxhash64(F.lit(seed), *[col(c) for c in columns], *nulls)))
    counts = {r[0]: int(r[1]) for r in hashed.groupBy(col(label).cast("string")).agg(F.sum("_n")).collect()}
    if None in counts:
        raise ValueError(f"the label column {label} has nulls")
    quotas = class_quotas(counts, test_share)
    bits = bucket_bits(max(counts.values()))
    bucket = F.shiftright(F.col("_h"), 64 - bits) if bits else F.lit(0).cast("long")
    dealt = hashed.withColumn("_b", bucket).withColumn("_label", col(label).cast("string"))
    earlier = Window.partitionBy("_label").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    bases = dealt.groupBy("_label", "_b").agg(F.sum("_n").alias("_sum"))
    bases = bases.select("_label", "_b", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_base"))
    spark = df.sparkSession
    quota = spark.createDataFrame(list(quotas.items()), "_label string, _quota long")
    within = Window.partitionBy("_label", "_b").orderBy("_h", *[col(c) for c in columns])
    before = F.col("_base") + F.sum("_n").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_n")
    train = F.greatest(F.lit(0), F.least(F.col("_n"), F.col("_quota") - before)).cast("long")
    placed = dealt.join(bases, ["_label", "_b"]).join(F.broadcast(quota), "_label").withColumn("train_rows", train)
    return placed.select(*[col(c) for c in names], "train_rows", (F.col("_n") - F.col("train_rows")).alias("test_rows"))


def kfold_assign(
    df: DataFrame,
    label: str,
    id_cols: Sequence[str],
    k: int = 5,
    seed: int = 42,
) -> DataFrame:
    """Add ``fold`` (1..k): each class is dealt round-robin in seeded hash order,
    so per class the fold sizes differ by at most one."""
    if k < 2:
        raise ValueError("k must be at least 2")
    n_max = df.groupBy(col(label)).count().agg(F.max("count")).collect()[0][0] or 0
    bits = bucket_bits(int(n_max))
    hashed = _hashed(df, id_cols, seed, bits).withColumn("_label", col(label).cast("string"))
    per_bucket = hashed.groupBy("_label", "_b").agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.partitionBy("_label").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1))
    offsets = per_bucket.select("_label", "_b", F.coalesce(before, F.lit(0)).alias("_off"))
    ranked = hashed.join(F.broadcast(offsets), ["_label", "_b"])
    within = F.row_number().over(Window.partitionBy("_label", "_b").orderBy("_h", *[col(c) for c in id_cols]))
    rank = F.col("_off") + within - 1
    return ranked.withColumn("fold", (F.pmod(rank, F.lit(k)) + 1).cast("int")).drop("_h", "_b", "_label", "_off")


def unseen_values(test: DataFrame, domain: DataFrame, features: Sequence[str], id_cols: Sequence[str]) -> DataFrame:
    """(ids..., feature, value) for every test value absent from its feature's domain.

    ``domain`` is (feature, value) as strings, for example
    :func:`sporecast.operators.model.feature_domain` of the training rows.
    Features are checked separately; NULL values count as unseen.
    """
    long = test.select(*[col(c).alias(c) for c in id_cols], *[col(f).cast("string").alias(f) for f in features]).unpivot(
        ids=list(id_cols), values=list(features), variableColumnName="feature", valueColumnName="value"
    )
    return long.join(domain.select("feature", "value"), on=["feature", "value"], how="left_anti").select(
        *id_cols, "feature", "value"
    )


def drop_unseen_rows(test: DataFrame, domain: DataFrame, features: Sequence[str], id_cols: Sequence[str]) -> DataFrame:
    """Test rows whose every feature value occurs in the domain (the label is not checked)."""
    bad = unseen_values(test, domain, features, id_cols).select(*id_cols).distinct()
    return test.join(bad, on=list(id_cols), how="left_anti")


def split_report(split: DataFrame, kept_test: DataFrame) -> DataFrame:
    """One row: training, hold-out, dropped and kept hold-out rows."""
    sides = split.groupBy("side").count().collect()
    counts = {r["side"]: int(r["count"]) for r in sides}
    kept = kept_test.count()
    spark = split.sparkSession
    test_rows = counts.get("test", 0)
    return spark.createDataFrame(
        [(counts.get("train", 0), test_rows, test_rows - kept, kept)],
        "train_rows bigint, test_rows bigint, dropped_test_rows bigint, kept_test_rows bigint",
    )
