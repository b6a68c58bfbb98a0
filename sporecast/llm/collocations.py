"""Finds phrases whose words occur together far more often than their parts would by chance.

Phrases are counted in weighted acyclic automata.  A state stands for the
words read so far and weighs how often they occur, so phrases with a common
beginning share its states.  Each shard of texts grows its automaton word by
word from its sorted phrases, and hands it on in ranges of two-word prefixes.
All automata of a range are then united and their weights summed up.

A frequent phrase has only frequent pairs of neighbouring words.  So the hashes
of all pairs are counted first, and the automata follow texts only along pairs
that may be frequent.  A bit set of fixed size tells them; where it errs, more
is counted, never less.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sporecast.llm.arrays import binaries
from sporecast.llm.tokens import text_slices
from sporecast.session import materialize

LONGEST = 5
LEAST = 100
BEST = 2000
SHARD_BYTES = 4_000_000
RANGE_BYTES = 2_000_000
PAIR_BITS = 26
NO_LANG = "und"
SHARDS = "lang string, range long, words array<string>, sizes array<long>, parents binary, labels binary, weights binary"
COUNTS = "lang string, phrase string, size int, n long"

# Lower-cases A-Z, and turns all marks that end a piece of text into full stops, which no word holds.
_BREAKS = b".,;:!?\n\x0b\x0c\r"
_PLAIN = bytes(46 if b in _BREAKS else b for b in range(256)).lower()

# One level of an automaton: each state's parent in the level above, its word and its weight.
Level = tuple[np.ndarray, np.ndarray, np.ndarray]


def merged(levels: list[Level], labels: int) -> list[Level]:
    """Makes states one that follow the same state with the same label (below ``labels``), and sums their weights."""
    out, state = [], np.zeros(1, dtype=np.int64)
    for parent, label, weight in levels:
        keys, state = np.unique(state[parent] * labels + label, return_inverse=True)
        out.append((keys // labels, keys % labels, np.bincount(state, weight, len(keys)).astype(np.int64)))
    return out


def _read(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct words of ``texts``, each one's hash and whether it is a word and no break;
    the texts as numbers of words, where two words follow each other, and the hashes of these pairs."""
    plain = "\n".join(texts.to_pylist()).encode().translate(_PLAIN).replace(b".", b" . ")
    coded = pc.ascii_split_whitespace(pa.array([plain], pa.large_binary()).cast(pa.large_string())).flatten().dictionary_encode()
    words, word = coded.dictionary, coded.indices.to_numpy()
    spoken = ~pc.is_in(words, pa.array([".", ""], words.type)).to_numpy(zero_copy_only=False)
    hashes = pd.util.hash_array(words.to_numpy(zero_copy_only=False).astype(object), categorize=False)
    at = np.flatnonzero(spoken[word[:-1]] & spoken[word[1:]])
    pairs = hashes[word[at]] * np.uint64(0x9E3779B97F4A7C15) + hashes[word[at + 1]]
    pairs = (pairs ^ pairs >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return words, hashes, spoken, word, at, pairs ^ pairs >> np.uint64(32)


def _pair_bits(hashes: np.ndarray) -> np.ndarray:
    """The bit of each pair, from the lower half of its hash."""
    return ((hashes & np.uint64(0xFFFFFFFF)) >> np.uint64(32 - PAIR_BITS)).astype(np.int64)


def _count_pairs(batches: Iterator[pa.RecordBatch], ranges: int) -> Iterator[pa.RecordBatch]:
    """How often each pair occurs in a shard: the range from the upper half of the hash, and the lower half."""
    for batch in batches:
        for _, texts in text_slices(batch["text"], SHARD_BYTES):
            pairs = _read(texts.fill_null(""))[-1]
            ranged = (pairs >> np.uint64(32)) % np.uint64(ranges) << np.uint64(32) | pairs & np.uint64(0xFFFFFFFF)
            keys, times = np.unique(ranged, return_counts=True)
            parts, starts = np.unique(keys >> np.uint64(32), return_index=True)
            columns = [binaries(x.astype("<u4"), starts) for x in (keys, times)]
            yield pa.record_batch([pa.array(parts.astype(np.int64)), *columns], ["range", "keys", "times"])


def _frequent_pairs(rows: pa.Table, least: int) -> pa.Table:
    """The bits of one range's pairs that occur at least ``least`` times."""
    keys, times = (np.concatenate([np.frombuffer(x, "<u4") for x in rows[c].to_pylist()]) for c in ("keys", "times"))
    keys, pair = np.unique(keys, return_inverse=True)
    often = keys[np.bincount(pair, times, len(keys)) >= least]
    return pa.table({"pair": np.unique(_pair_bits(often.astype(np.uint64)))})


def likely_pairs(texts: DataFrame, ranges: int, least: int) -> np.ndarray:
    """A bit set with the bits of all pairs of words that occur at least ``least`` times in ``texts``."""
    shards = texts.select("text").mapInArrow(lambda b: _count_pairs(b, ranges), "range long, keys binary, times binary")
    pairs = shards.groupBy("range").applyInArrow(lambda rows: _frequent_pairs(rows, least), "pair long")
    bits = pairs.groupBy(F.expr(f"pair div {1 << 15}").alias("at")).agg(F.bitmap_construct_agg(F.col("pair") % (1 << 15)).alias("bits"))
    likely = np.zeros(1 << PAIR_BITS - 3, dtype=np.uint8)
    for r in bits.collect():
        likely[r["at"] << 12 : r["at"] + 1 << 12] = np.frombuffer(r["bits"], np.uint8)
    return likely


def shard_automaton(texts: pa.Array, ranges: int, longest: int, likely: np.ndarray) -> tuple[pa.Array, list[Level]]:
    """The words of ``texts``, and the automaton of all phrases of up to ``longest`` words along likely pairs.

    Its first level has the ranges; below it, single words lie in the range of
    their own hash and longer phrases in that of their first two words.
    """
    words, hashes, spoken, word, at, pairs = _read(texts)
    order = pc.sort_indices(words).to_numpy()
    rank = np.empty(len(order), dtype=np.int64)
    rank[order] = np.arange(len(order))
    words, hashes, spoken, word = words.take(pa.array(order)), hashes[order], spoken[order], rank[word]
    bits = _pair_bits(pairs)
    kept = likely[bits >> 3] >> (bits & 7) & 1 == 1
    at, pairs = at[kept], pairs[kept]
    follows = np.zeros(len(word), dtype=bool)  # whether a phrase may go on to the next word
    follows[at] = True
    single = np.flatnonzero(spoken)
    times = np.bincount(word, minlength=len(words))[single]
    count = np.uint64(ranges)
    part = np.concatenate([hashes[single] % count, pairs % count]).astype(np.int64)
    none = np.zeros(len(part), dtype=np.int64)
    levels = [
        (none, part, none),
        (np.arange(len(part)), np.concatenate([single, word[at]]), np.concatenate([times, np.zeros(len(at), np.int64)])),
        (len(single) + np.arange(len(at)), word[at + 1], np.ones(len(at), np.int64)),
    ]
    for step in range(2, longest):
        longer = np.flatnonzero(follows[np.minimum(at + step - 1, len(word) - 1)])
        at = at[longer]
        levels.append((longer, word[at + step], np.ones(len(at), np.int64)))
    return words, merged(levels, max(len(words), ranges))


def _shards(batches: Iterator[pa.RecordBatch], ranges: int, longest: int, likely: np.ndarray) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in SHARDS.split(", ")]
    for batch in batches:
        for lang in pc.unique(batch["lang"]).to_pylist():
            for _, texts in text_slices(batch["text"].filter(pc.equal(batch["lang"], lang)), SHARD_BYTES):
                words, (heads, *levels) = shard_automaton(texts.fill_null(""), ranges, longest, likely)
                rows = []
                for at, part in enumerate(heads[1].tolist()):
                    low, high, cut = at, at + 1, []
                    for parent, label, weight in levels:
                        start, end = np.searchsorted(parent, (low, high))
                        cut.append((parent[start:end] - low, label[start:end], weight[start:end]))
                        low, high = start, end
                    parents, labels, weights = map(np.concatenate, zip(*cut))
                    used, labels = np.unique(labels, return_inverse=True)
                    arrays = [x.astype("<i4").tobytes() for x in (parents, labels, weights)]
                    rows.append((lang, part, words.take(pa.array(used)).to_pylist(), [len(level[0]) for level in cut], *arrays))
                    if len(rows) == 200 or at == len(heads[1]) - 1:
                        yield pa.record_batch([pa.array(c) for c in zip(*rows)], names)
                        rows = []


def _united(rows: pa.Table, least: int) -> pa.Table:
    """The phrases of one range that occur at least ``least`` times, and the number of all its words (phrase null)."""
    lists = rows["words"].combine_chunks()
    coded = lists.flatten().dictionary_encode()
    words, label_of = coded.dictionary.to_numpy(zero_copy_only=False), coded.indices.to_numpy()
    first_word = np.cumsum([0, *pc.list_value_length(lists).to_pylist()])
    sizes = np.array(rows["sizes"].to_pylist())
    parents, labels, weights = (
        [np.frombuffer(x, "<i4").astype(np.int64) for x in rows[c].to_pylist()] for c in ("parents", "labels", "weights")
    )
    ends = np.cumsum(sizes, axis=1)
    before = np.cumsum(sizes, axis=0) - sizes  # states of earlier shards in each level
    levels = []
    for depth in range(sizes.shape[1]):
        cuts = [slice(end - size, end) for end, size in zip(ends[:, depth], sizes[:, depth])]
        above = before[:, depth - 1] if depth else np.zeros(len(sizes), np.int64)
        levels.append((
            np.concatenate([p[c] + a for p, c, a in zip(parents, cuts, above)]),
            np.concatenate([label_of[x[c] + f] for x, c, f in zip(labels, cuts, first_word)]),
            np.concatenate([w[c] for w, c in zip(weights, cuts)]),
        ))
    levels = merged(levels, len(words))
    lang, out = rows["lang"][0].as_py(), []
    out.append((lang, None, 0, int(levels[0][2].sum())))
    phrases = words[levels[0][1]]
    for depth, (parent, label, weight) in enumerate(levels):
        often = np.flatnonzero(weight >= least)
        if depth:
            longer = np.empty(len(weight), dtype=object)
            longer[often] = [f"{a} {b}" for a, b in zip(phrases[parent[often]], words[label[often]])]
            phrases = longer
        out.extend(zip([lang] * len(often), phrases[often].tolist(), [depth + 1] * len(often), weight[often].tolist()))
    schema = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("size", pa.int32()), ("n", pa.int64())])
    return pa.table([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)


def phrase_counts(docs: DataFrame, longest: int = LONGEST, least: int = LEAST) -> DataFrame:
    """``lang, phrase, size, n``: phrases of up to ``longest`` words that occur at least ``least`` times in a language.

    The rows without a phrase add up to the number of words of each language.
    """
    texts = docs.select(
        F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANG)).alias("lang"), F.col("text").cast("string").alias("text")
    )
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = 1 + size // RANGE_BYTES
    likely = likely_pairs(texts, ranges, least)
    shards = texts.mapInArrow(lambda batches: _shards(batches, ranges, longest, likely), SHARDS)
    return materialize(shards.groupBy("lang", "range").applyInArrow(lambda rows: _united(rows, least), COUNTS))


def collocations(docs: DataFrame, longest: int = LONGEST, least: int = LEAST, best: int = BEST) -> DataFrame:
    """The ``best`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase occurs ``a`` times, its two parts ``l`` and ``r`` times among
    ``n`` words.  Parts are cut where ``score = 1000 a n / (l r)`` is lowest.
    Phrases that occur only inside one longer phrase are left out.  Texts
    without a language count as ``und``; null and empty texts hold nothing,
    repeated rows count again, and an empty table has no phrases.
    """
    counts = phrase_counts(docs, longest, least)
    totals = counts.where("phrase IS NULL").groupBy("lang").agg(F.sum("n").alias("total"))
    known = counts.where("phrase IS NOT NULL")
    phrases = known.where("size > 1")
    part = lambda name, n: known.select("lang", F.col("phrase").alias(name), F.col("n").alias(n))
    cuts = (
        phrases.select("lang", "phrase", "size", F.col("n").alias("a"), F.explode(F.expr("sequence(1, size - 1)")).alias("k"))
        .withColumn("head", F.expr("substring_index(phrase, ' ', k)"))
        .withColumn("tail", F.expr("substring_index(phrase, ' ', k - size)"))
        .join(part("head", "l"), ["lang", "head"])
        .join(part("tail", "r"), ["lang", "tail"])
        .join(totals, "lang")
    )
    whole = lambda c: f"CAST({c} AS DECIMAL(18, 0))"
    score = F.expr(f"({whole('1000 * a')} * {whole('total')}) div ({whole('l')} * {whole('r')})")
    lowest = F.min(F.struct(score.alias("score"), "k", "l", "r", F.col("total").alias("n"))).alias("cut")
    scored = cuts.groupBy("lang", "phrase", "a").agg(lowest)
    # If a longer phrase occurs as often, so does the one with only one word more.
    inner = F.array(F.expr("substring_index(phrase, ' ', size - 1)"), F.expr("substring_index(phrase, ' ', 1 - size)"))
    around = phrases.where("size > 2").select("lang", F.explode(inner).alias("phrase"), "n")
    around = around.groupBy("lang", "phrase").agg(F.max("n").alias("around"))
    free = scored.join(around, ["lang", "phrase"], "left").where("around IS NULL OR around < a")
    order = Window.partitionBy("lang").orderBy(F.col("cut.score").desc(), F.col("a").desc(), "phrase")
    ranked = free.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "cut.n", "cut.score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language of the ``documents`` table."""
    return collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
