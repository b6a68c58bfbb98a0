"""Finds documents that share most of their five-word shingles.

Min-max hashing keeps both the least and the greatest hash of a document's
shingles under each permutation, so half the hash evaluations give a whole
signature.  Most copies are neighbours when all signatures are sorted, once for
each of several bands to start from, which joins large groups at little cost.
Then all documents that agree on any of many small buckets of values are
compared, except within a group.  Every link is confirmed on the full shingle
sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sporecast.llm.components import connected_components
from sporecast.llm.near_vectors import _local_roots
from sporecast.llm.tokens import text_slices
from sporecast.session import materialize

WORDS = 5
PERMUTATIONS = 64
BANDS = 16
NEIGHBOURS = 8
#: Values of 128 that must agree: five standard deviations below what a similarity of 0.75 gives.
LEAST_AGREEING = 71
#: Values that sets of one bucket share; a pair at 0.75 is apart in all 32 buckets with a chance of 5e-6.
BUCKET_VALUES = 4
#: Most sets, and shingles in them, that a task compares with as many others; more are dealt to several tasks.
PART_ROWS = 1000
PART_SHINGLES = 2_000_000

_SPACES = np.zeros(256, dtype=bool)
_SPACES[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_RANDOM = np.random.default_rng(7).integers(0, 1 << 63, (3, PERMUTATIONS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spreads each 64-bit value over all bits."""
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    """The powers 0 to n - 1 of ``base``, modulo 2 ** 64."""
    return np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(n - 1, base)]))


def shingles(texts: pa.Array) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted 64-bit hashes; fewer than five words are one shingle, no words none."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    first, last = int(bounds[0]), int(bounds[-1])
    if first == last:
        return [np.empty(0, dtype=np.uint64)] * len(texts)
    raw = np.frombuffer(data, dtype=np.uint8)[first:last]
    bounds = bounds - first

    inside = ~_SPACES[raw]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cut = bounds[:-1][bounds[:-1] < len(raw)]
    begins[cut] = inside[cut]  # a text begins a word even where the one before ends without a space
    starts = np.flatnonzero(begins)
    gaps = np.flatnonzero(~inside)
    next_gap = np.append(gaps, len(raw))[np.searchsorted(gaps, starts)]
    ends = np.minimum(next_gap, np.append(starts[1:], len(raw)))
    # A word's hash is the sum of its bytes times powers of an odd number, divided so as to start at power 0.
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum((_LOWER[raw].astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(raw)), out=sums[1:])
    word = (sums[ends] - sums[starts]) * _powers(_INVERSE, len(raw))[starts]
    word = _mixed(word + (ends - starts).astype(np.uint64))

    first_word = np.searchsorted(starts, bounds)
    padded = np.concatenate([word, np.zeros(WORDS, dtype=np.uint64)])
    runs = padded[: len(word)].copy()
    for n in range(1, WORDS):
        runs = _mixed(runs) + padded[n : n + len(word)]
    runs = _mixed(runs)
    out = []
    for begin, end in zip(first_word[:-1], first_word[1:], strict=True):
        if end - begin >= WORDS:
            out.append(np.unique(runs[begin : end - WORDS + 1]))
        elif end > begin:
            whole = np.array([end - begin], dtype=np.uint64)
            for value in word[begin:end]:
                whole = _mixed(whole) + value
            out.append(_mixed(whole))
        else:
            out.append(np.empty(0, dtype=np.uint64))
    return out


def signature(hashes: np.ndarray) -> bytes:
    """One byte of the least and one of the greatest hash under each permutation."""
    low = np.full(PERMUTATIONS, np.iinfo(np.uint64).max, dtype=np.uint64)
    high = np.zeros(PERMUTATIONS, dtype=np.uint64)
    for at in range(0, len(hashes), 2048):
        permuted = (hashes[at : at + 2048] ^ _RANDOM[1][:, None]) * _RANDOM[0][:, None]
        permuted ^= permuted >> np.uint64(29)
        permuted *= _RANDOM[2][:, None]
        np.minimum(low, permuted.min(axis=1), out=low)
        np.maximum(high, permuted.max(axis=1), out=high)
    return (_mixed(np.stack([low, high], axis=1).reshape(-1)) >> np.uint64(56)).astype(np.uint8).tobytes()


def _signed(docs: DataFrame) -> DataFrame:
    """``doc_id, row_key, n_shingles, set_id (equal for equal sets, null for none), signature``."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_slices(batch["text"], 2_000_000):
                sets = shingles(texts)
                columns = [
                    *(batch[c].slice(first, len(texts)) for c in ("doc_id", "row_key")),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([set_id(s) for s in sets], pa.int64()),
                    pa.array([signature(s) if len(s) else None for s in sets], pa.binary()),
                ]
                yield pa.record_batch(columns, ["doc_id", "row_key", "n_shingles", "set_id", "signature"])

    return docs.mapInArrow(sign, "doc_id long, row_key long, n_shingles long, set_id long, signature binary")


def set_id(hashes: np.ndarray) -> int | None:
    """A 64-bit name for a set of shingles."""
    if not len(hashes):
        return None
    total = _mixed(hashes + _BASE).sum(dtype=np.uint64)
    return int(_mixed(np.array([total + np.uint64(len(hashes))])).astype(np.int64)[0])


def _likeliest(distinct: DataFrame) -> DataFrame:
    """``a, b, agreeing``: each set with the likeliest of those just before it in each order, if they agree on enough values."""
    size = 2 * PERMUTATIONS
    turned = F.expr(f"concat(substring(signature, turn + 1, {size}), substring(signature, 1, turn))")
    orders = distinct.select(
        "set_id", "signature", F.explode(F.sequence(F.lit(0), F.lit(size - 1), F.lit(size // BANDS))).alias("turn")
    ).select("turn", turned.alias("turned"), "set_id")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, turns, values = np.empty(0, np.int64), np.empty(0, np.int64), np.empty((0, size), np.uint8)
        for batch in batches:
            old = len(ids)
            ids = np.concatenate([ids, batch["set_id"].to_numpy()])
            turns = np.concatenate([turns, batch["turn"].to_numpy()])
            fresh = np.frombuffer(b"".join(batch["turned"].to_pylist()), np.uint8).reshape(-1, size)
            values = np.concatenate([values, fresh])
            agreeing = np.zeros((NEIGHBOURS, len(fresh)), np.int64)
            for back in range(1, min(NEIGHBOURS, len(ids) - 1) + 1):
                begin = max(old, back)
                before = slice(begin - back, len(ids) - back)
                same_order = turns[begin:] == turns[before]
                agreeing[back - 1, begin - old :] = same_order * (values[begin:] == values[before]).sum(axis=1)
            near = (agreeing >= LEAST_AGREEING) & (np.arange(NEIGHBOURS)[:, None] == agreeing.argmax(axis=0))
            back, at = np.nonzero(near)
            one, other = ids[old + at], ids[old + at - back - 1]
            columns = [np.minimum(one, other), np.maximum(one, other), agreeing[near]]
            yield pa.record_batch([pa.array(c) for c in columns], ["a", "b", "agreeing"])
            ids, turns, values = (x[-NEIGHBOURS:] for x in (ids, turns, values))

    ordered = orders.repartitionByRange("turn", "turned").sortWithinPartitions("turn", "turned")
    return ordered.mapInArrow(compare, "a long, b long, agreeing long").distinct()


def _buckets(grouped: DataFrame) -> DataFrame:
    """``bucket, set_id, group``: each set once for every few values of its signature."""
    buckets = 2 * PERMUTATIONS // BUCKET_VALUES

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.frombuffer(b"".join(batch["signature"].to_pylist()), np.uint8).reshape(-1, BUCKET_VALUES, buckets)
            codes = np.zeros((len(values), buckets), np.int64) + np.arange(buckets)
            for n in range(BUCKET_VALUES):  # far apart in the signature, so from different permutations
                codes = codes << 8 | values[:, n]
            columns = [codes.reshape(-1), *(np.repeat(batch[c].to_numpy(), buckets) for c in ("set_id", "group"))]
            yield pa.record_batch([pa.array(c) for c in columns], ["bucket", "set_id", "group"])

    return grouped.select("set_id", "group", "signature").mapInArrow(place, "bucket long, set_id long, group long")


def _in_blocks(rows: DataFrame, key: str, parts: DataFrame) -> DataFrame:
    """``rows`` with the ``part`` of their ``key`` they are dealt to, once for each pair of parts (``low, high``) it is in."""
    dealt = rows.join(parts, key).withColumn("part", F.pmod(F.xxhash64("set_id", F.lit(1)), "parts").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.expr("sequence(0, cast(parts as int) - 1)"))).drop("parts")
    return dealt.withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")}).drop("other")


def _near_pairs(block: pa.Table) -> np.ndarray:
    """Places of rows of different groups, one from each part of a block, that agree on enough values, and on how many."""
    low, high = block["low"][0].as_py(), block["high"][0].as_py()
    part, group = block["part"].to_numpy(), block["group"].to_numpy()
    values = np.frombuffer(b"".join(block["signature"].to_pylist()), np.uint8).reshape(len(part), -1).T
    ones, others = np.flatnonzero(part == low), np.flatnonzero(part == high)
    against, groups = np.ascontiguousarray(values[:, others]), group[others]
    found = [np.empty((3, 0), np.int64)]
    for i in ones:
        agreeing = (values[:, i, None] == against).sum(axis=0, dtype=np.uint8)
        near = (agreeing >= LEAST_AGREEING) & (groups != group[i])
        if low == high:
            near &= others > i
        if near.any():
            found.append(np.stack([np.full(near.sum(), i), others[near], agreeing[near]]))
    return np.concatenate(found, axis=1)


def _clusters(grouped: DataFrame) -> DataFrame:
    """``node, component`` of all sets that may link with one of another group; sets that may link share a component."""

    def gather(block: pa.Table) -> pa.Table:
        one, other, _ = _near_pairs(block)
        node, near = block["set_id"].to_numpy(), np.union1d(one, other)
        return pa.table({"a": node[near], "b": node[_local_roots(len(node), one, other)[near]]})

    placed = _buckets(grouped)
    sizes = placed.groupBy("bucket").agg(F.min("group").alias("least"), F.max("group").alias("most"), F.count("*").alias("rows"))
    parts = sizes.where("least < most").select("bucket", F.ceil(F.col("rows") / PART_ROWS).alias("parts"))
    rows = _in_blocks(placed, "bucket", parts).join(grouped.select("set_id", "signature"), "set_id")
    return connected_components(materialize(rows.groupBy("bucket", "low", "high").applyInArrow(gather, "a long, b long")))


def _links(grouped: DataFrame, clusters: DataFrame, sets: DataFrame) -> DataFrame:
    """``a, b``: links that join all groups which a confirmed link within a cluster joins."""

    def link(block: pa.Table) -> pa.Table:
        one, other, agreeing = _near_pairs(block)
        order = np.lexsort((-agreeing, one))
        likeliest = np.diff(one[order], prepend=-1) != 0
        order = np.concatenate([order[likeliest], order[~likeliest]])  # what these join needs no more comparing
        hashes = block["hashes"].to_pylist()
        ends = np.cumsum([len(x) // 8 for x in hashes])
        known, places = np.unique(np.frombuffer(b"".join(hashes), np.uint64), return_inverse=True)
        sets, marks, marked = np.split(places, ends[:-1]), np.zeros(len(known), bool), -1
        joined, linked = block["group"].to_numpy().copy(), []
        for i, j in zip(one[order].tolist(), other[order].tolist(), strict=True):
            if joined[i] == joined[j]:
                continue
            if i != marked:
                marks[sets[marked]] = False
                marks[sets[i]] = True
                marked = i
            shared = np.count_nonzero(marks[sets[j]])
            if 100 * shared >= 75 * (len(sets[i]) + len(sets[j]) - shared):
                linked.append((i, j))
                joined[joined == joined[j]] = joined[i]
        a, b = block["set_id"].to_numpy()[np.array(linked, np.int64).reshape(-1, 2)].T
        return pa.table({"a": a, "b": b})

    rows = sets.join(clusters.toDF("set_id", "cluster"), "set_id")
    most = F.greatest(F.count("*") / PART_ROWS, F.sum(F.octet_length("hashes")) / (8 * PART_SHINGLES))
    parts = rows.groupBy("cluster").agg(F.ceil(most).alias("parts"))
    rows = rows.join(grouped.select("set_id", "group", "signature"), "set_id")
    return _in_blocks(rows, "cluster", parts).groupBy("cluster", "low", "high").applyInArrow(link, "a long, b long")


def _full_sets(docs: DataFrame, distinct: DataFrame, candidates: DataFrame) -> DataFrame:
    """``set_id, hashes`` of every set in ``candidates``, from one document of each."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in text_slices(batch["text"], 2_000_000):
                sets = [s for s in shingles(texts) if len(s)]
                columns = [pa.array([set_id(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())]
                yield pa.record_batch(columns, ["set_id", "hashes"])

    named = candidates.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    chosen = distinct.join(named, "set_id").select("row_key")
    texts = docs.withColumn("row_key", _row_key()).join(chosen, "row_key", "left_semi").select("text")
    return materialize(texts.mapInArrow(hashed, "set_id long, hashes binary"))


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose full sets have a similarity of at least 0.75."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for one, other in zip(batch["hashes_a"], batch["hashes_b"], strict=True):
                one, other = (np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in (one, other))
                shared = len(np.intersect1d(one, other, assume_unique=True))
                linked.append(100 * shared >= 75 * (len(one) + len(other) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    joined = pairs.select("a", "b").join(sets.toDF("a", "hashes_a"), "a").join(sets.toDF("b", "hashes_b"), "b")
    return joined.mapInArrow(confirm, "a long, b long")


def _groups(docs: DataFrame, distinct: DataFrame) -> DataFrame:
    """``node, component`` of all sets with a confirmed link.

    Within a group of many copies most candidates say nothing new.  So groups
    are first joined by the likeliest candidates of each set, and only then
    are all sets that are still in different groups compared.
    """
    likeliest = materialize(_likeliest(distinct))
    sets = _full_sets(docs, distinct, likeliest)
    closest = likeliest.groupBy("b").agg(F.max_by("a", F.struct("agreeing", "a")).alias("a"))
    groups = connected_components(materialize(_confirmed(closest, sets)))
    groups = _joined(groups, likeliest.join(closest, ["a", "b"], "left_anti"), sets)

    grouped = distinct.join(groups.toDF("set_id", "component"), "set_id", "left")
    grouped = materialize(grouped.select("set_id", F.coalesce("component", "set_id").alias("group"), "signature"))
    clusters = _clusters(grouped)
    if clusters.isEmpty():
        return groups
    links = materialize(_links(grouped, clusters, _full_sets(docs, distinct, clusters.toDF("a", "b"))))
    return groups if links.isEmpty() else connected_components(groups.toDF("a", "b").union(links))


def _joined(groups: DataFrame, left: DataFrame, sets: DataFrame) -> DataFrame:
    """``groups`` after confirming, for each two of them, the likeliest candidate in ``left`` between them."""
    group_a, group_b = F.coalesce("group_a", "a"), F.coalesce("group_b", "b")
    apart = (
        left.join(groups.toDF("a", "group_a"), "a", "left")
        .join(groups.toDF("b", "group_b"), "b", "left")
        .where(group_a != group_b)
        .groupBy(F.least(group_a, group_b), F.greatest(group_a, group_b))
        .agg(F.max_by(F.struct("a", "b"), "agreeing").alias("pair"))
    )
    links = materialize(_confirmed(materialize(apart.select("pair.*")), sets))
    return groups if links.isEmpty() else connected_components(groups.toDF("a", "b").union(links))


def _row_key() -> Column:
    """Names a document by its id and text; rows that agree in both are copies of each other."""
    return F.xxhash64(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def _grouped(docs: DataFrame) -> DataFrame:
    """``doc_id, row_key, n_shingles, group`` for every row; the group is null where there are no shingles."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = materialize(_signed(docs.withColumn("row_key", _row_key())))
    distinct = materialize(
        signed.where("set_id is not null")
        .groupBy("set_id")
        .agg(F.min_by("row_key", F.struct("doc_id", "row_key")).alias("row_key"), F.first("signature").alias("signature"))
    )
    found = _groups(docs, distinct)
    joined = signed.drop("signature").join(found, F.col("set_id") == F.col("node"), "left")
    return joined.select("doc_id", "row_key", "n_shingles", F.coalesce("component", "set_id").alias("group"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row.

    Documents are linked if their sets of distinct five-word shingles (words
    lower-cased in A-Z) have a similarity of 0.75 or more; ``component_id`` is
    the smallest id reachable by links, and ``kept`` marks that document.
    Null, empty and blank texts have no shingles and no links.  Rows that
    repeat a ``doc_id`` stay, each linked by its own text.  A row without an
    id counts as the others do and is kept only if its whole group has none.
    """
    grouped = _grouped(docs)
    first = grouped.groupBy("group").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("size")).where("size > 1")
    component = F.when(F.col("group").isNull(), F.col("doc_id")).otherwise(F.coalesce("first_id", "doc_id"))
    return (
        grouped.join(first, "group", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, the one with the smallest id.

    Texts without words belong to no group and all stay.
    """
    grouped = materialize(_grouped(docs))
    first = F.min_by("row_key", F.struct(F.coalesce("doc_id", F.lit(2**63 - 1)), "row_key"))
    kept = grouped.where("group is not null").groupBy("group").agg(first.alias("row_key")).select("row_key")
    blank = grouped.where("group is null").select("row_key").distinct()
    rows = docs.select(F.struct("*").alias("document"), _row_key().alias("row_key"))
    one_each = rows.join(kept, "row_key", "left_semi").dropDuplicates(["row_key"])
    return one_each.union(rows.join(blank, "row_key", "left_semi")).select("document.*")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near duplicates among all rows of ``documents``."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
