"""Mixes sources to target weights, to the word.

Each source gets its share of all words by weight, up to a few repeats of its
own words.  Its documents are sorted by a random hash; running totals of their
sizes say how far the source's budget reaches.  Everything is DataFrame work:
a source of any size is spread over ranges of the hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sporecast.session import materialize

WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
ROWS_PER_RANGE = 20_000
SEED = 17


def word_count(text: Column) -> Column:
    """Runs of anything but space, tab and line breaks; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, repeats: int = MAX_REPEATS) -> DataFrame:
    """``source, n, source_size, target``: words each source gives to the mix.

    Sources take ``weights`` in turn, by code point, null last.  A source that
    would exceed ``repeats`` times its size stops there, and the others share
    the excess by weight.  In order of (limit / weight), a source stops at its
    limit exactly if an equal share of what those before it leave exceeds it.
    """
    per_source = sizes.groupBy("source").agg(F.count("*").alias("n"), F.sum("size").alias("source_size"))
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights) + 1
    limit = F.col("source_size") * repeats
    by_ratio = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier, onward = (
        by_ratio.rowsBetween(Window.unboundedPreceding, -1),
        by_ratio.rowsBetween(Window.currentRow, Window.unboundedFollowing),
    )
    everything = Window.partitionBy()
    rate = (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(earlier), F.lit(0))) / F.sum(
        "weight"
    ).over(onward)
    shared = (
        per_source.withColumn("weight", F.element_at(F.lit(list(weights)), turn))
        .withColumn("limit", limit)
        .withColumn("rate", rate)
        .withColumn("stops", F.col("rate") * F.col("weight") >= F.col("limit"))
    )
    final_rate = F.min(F.when(~F.col("stops"), F.struct(F.col("limit") / F.col("weight"), F.col("rate")))).over(everything)
    target = F.when(F.col("stops"), F.col("limit")).otherwise(final_rate["rate"] * F.col("weight"))
    return shared.select("source", "n", "source_size", target.cast("double").alias("target"))


def plan_mix(
    docs: DataFrame, carry: list[str], weights: tuple[int, ...] = WEIGHTS, repeats: int = MAX_REPEATS, seed: int = SEED
) -> DataFrame:
    """``document`` (the columns in ``carry``), ``doc_id, source, size, source_size, target, taken``.

    ``taken`` counts the words the mix takes of a document, repeats included:
    whole passes over the source, then a last pass cut at the exact budget.
    Texts that are null or blank have size 0 and are never taken.  Repeated
    rows count as often as they occur.  An empty table gives an empty plan.
    """
    sized = materialize(
        docs.select(
            F.struct(*carry).alias("document"),
            F.col("doc_id").alias("doc_id"),
            F.col("source").alias("source"),
            word_count(F.col("text")).alias("size"),
            F.xxhash64(F.lit(seed), "doc_id").alias("key"),
        )
    )
    targets = source_targets(sized, weights, repeats).withColumnRenamed("source", "_source")
    place = F.shiftrightunsigned("key", 33) * F.ceil(F.col("n") / ROWS_PER_RANGE)
    ranged = sized.join(targets, F.col("source").eqNullSafe(F.col("_source"))).withColumn("range", F.shiftright(place, 31))

    before = Window.partitionBy("_source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (
        ranged.groupBy(F.col("source").alias("_source"), F.col("range").alias("_range"))
        .agg(F.sum("size").alias("range_size"))
        .select("_source", "_range", F.coalesce(F.sum("range_size").over(before), F.lit(0)).alias("base"))
    )
    order = Window.partitionBy("source", "range").orderBy(F.shiftrightunsigned("key", 1), "key", "doc_id", "size")
    running = F.coalesce(F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    summed = ranged.drop("_source").withColumn("running", running)
    placed = summed.join(ranges, F.col("source").eqNullSafe(F.col("_source")) & (F.col("range") == F.col("_range")))

    budget = F.round("target").cast("long")
    passes = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    left = budget - passes * F.col("source_size") - F.col("base") - F.col("running")
    taken = passes * F.col("size") + F.greatest(F.lit(0), F.least(left, F.col("size")))
    return placed.select("document", "doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken"))


def first_words(text: Column, n: Column) -> Column:
    """The text up to the end of its ``n``-th word; ``n`` must be less than its number of words."""
    gap = F.lit(r"[\x20\x09-\x0D]+")
    led = F.when(text.rlike(r"^[\x20\x09-\x0D]"), 1).otherwise(0)
    rest = F.element_at(F.split(text, gap, n + led + 1), -1)
    return F.regexp_replace(F.left(text, F.length(text) - F.length(rest)), r"[\x20\x09-\x0D]+$", "")


def mix_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, repeats: int = MAX_REPEATS) -> DataFrame:
    """The mix itself, with the columns of ``docs``: whole documents as often as taken, the last of a source cut to fit."""
    plan = plan_mix(docs, docs.columns, weights, repeats).where("taken > 0")
    copies = plan.withColumn("copy", F.explode(F.expr("sequence(1, cast(ceil(taken / size) as int))")))
    words = F.col("taken") - (F.col("copy") - 1) * F.col("size")
    text = F.when(words >= F.col("size"), F.col("document.text")).otherwise(
        first_words(F.col("document.text"), words.cast("int"))
    )
    mixed = copies.select("document.*", text.alias("_mixed_text"))
    changed = {"text": F.col("_mixed_text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length("_mixed_text").cast(docs.schema["n_chars"].dataType)
    return mixed.withColumns(changed).select(*docs.columns)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the mix takes of every row of ``documents``."""
    plan = plan_mix(spark.read.parquet(f"{data_dir}/documents.parquet"), ["doc_id"])
    return plan.select("doc_id", "size", "source_size", "target", "taken")
