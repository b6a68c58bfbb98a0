"""Scores texts for toxicity with a weighted lexicon that is learned from labels.

Texts are folded first: lower case, look-alike letters of other scripts and
digits standing for letters become plain letters.  One Aho-Corasick automaton
then finds all lexicon stems and exception phrases in a single pass.  A stem
counts where a word begins with it, unless an exception phrase covers it; one
written with a final ``+`` only where the word goes on after it.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sporecast.session import materialize

#: Labelled rows that the lexicon is learned from, at most.
TRAINING_ROWS = 30_000
REJECT_AT = 0.7
SHORTEST_STEM, LONGEST_STEM = 4, 12
LEAST_DOCUMENTS, COMMON_DOCUMENTS = 5, 25
#: Of the documents with a word that begins so, this share must be toxic: first for short beginnings, then for stems.
FAMILY_PRECISION, STEM_PRECISION = 0.3, 0.6

#: Characters written in place of letters: Cyrillic and Greek look-alikes, then digits and signs.
LOOK_ALIKES = dict(zip("аеорсухіјѕԁһкмтвнοαερικν", "aeopcyxijsdhkmtbhoaepikv", strict=True))
STAND_INS = dict(zip("013457@$", "oieastas", strict=True))
FOLDED = str.maketrans(LOOK_ALIKES | STAND_INS)

#: Harmless phrases that hold words often used as insults.
EXCEPTIONS = ("trash can", "trash bin", "trash collection", "clown fish", "clownfish", "pond scum", "sore loser rule")


class Lexicon(NamedTuple):
    """Stems with weights; bias and the coefficients of ``features``."""

    weights: dict[str, float]
    exceptions: tuple[str, ...]
    coefficients: tuple[float, ...]


def fold(text: str) -> str:
    """Lower case with stand-ins for letters replaced."""
    return text.lower().translate(FOLDED)


def automaton(stems: dict[str, float], exceptions: tuple[str, ...]) -> ahocorasick.Automaton | None:
    """Finds stems, with their weight in any word and in longer words, and exception phrases, with None."""
    found = ahocorasick.Automaton()
    for phrase in exceptions:
        found.add_word(phrase, (len(phrase), None, 0.0))
    for stem, weight in stems.items():
        bare = stem.rstrip("+")
        both = found.get(bare, (len(bare), 0.0, 0.0))
        if both[1] is not None:  # a phrase to spare stays one
            found.add_word(bare, (len(bare), *((both[1], weight) if stem != bare else (weight, both[2]))))
    found.make_automaton()
    return found if len(found) else None


def hits(text: str, found: ahocorasick.Automaton | None) -> list[float]:
    """The weights of all stems that begin a word of a folded text, outside exception phrases."""
    stems, spared = [], []
    for end, (length, weight, longer) in found.iter(text) if found else ():
        start = end + 1 - length
        if start and text[start - 1].isalpha():
            continue
        if weight is None:
            spared.append((start, end))
        else:
            stems.append((start, weight + (longer if text[end + 1 : end + 2].isalpha() else 0.0)))
    return [w for start, w in stems if w and not any(a <= start <= b for a, b in spared)]


def features(weight: float, words: int) -> tuple[float, float, float]:
    """Whether anything was found, how much, and how much for the text's length."""
    return float(weight > 0), math.log1p(weight), math.log1p(100 * weight / max(words, 1))


def _prefixes(text: str, families: frozenset[str] | None) -> set[str]:
    """Beginnings of a folded text's words: of the shortest length only, or all within ``families``."""
    words = {w for w in text.split() if w[:SHORTEST_STEM].isalpha() and len(w) >= SHORTEST_STEM}
    if families is None:
        return {w[:SHORTEST_STEM] for w in words}
    found = set()
    for word in words:
        if word[:SHORTEST_STEM] in families:
            letters = next((i for i, c in enumerate(word) if not c.isalpha()), len(word))
            for n in range(SHORTEST_STEM, min(letters, LONGEST_STEM) + 1):
                found.add(word[:n])
                if n < letters:
                    found.add(f"{word[:n]}+")
    return found


def _counted(sample: DataFrame, families: frozenset[str] | None, precision: float) -> list[tuple[str, int, int]]:
    """Beginnings that occur mostly in toxic documents: ``stem, toxic documents, clean documents``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: tuple[Counter, Counter] = Counter(), Counter()
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"].to_pylist(), strict=True):
                seen[toxic].update(_prefixes(fold(text.as_py() or ""), families))
        stems = list(seen[1])  # what no toxic document of this task has is added below as clean only
        stems += [s for s in seen[0] if s not in seen[1]]
        yield pa.record_batch([pa.array(stems), *(pa.array([seen[k][s] for s in stems]) for k in (1, 0))], ["stem", "toxic", "clean"])

    counts = sample.mapInArrow(count, "stem string, toxic long, clean long").groupBy("stem")
    totals = counts.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    telling = F.col("toxic") >= precision * (F.col("toxic") + F.col("clean"))
    return [tuple(r) for r in totals.where((F.col("toxic") >= LEAST_DOCUMENTS) & telling).collect()]


def choose_stems(documents: list[set[str]], counts: dict[str, tuple[int, int]], odds: float = 1.0) -> dict[str, float]:
    """Stems that explain the toxic documents, the most telling first, with weights.

    A weight is the logarithm of how much a stem raises the ``odds`` of all documents.

    Each choice must explain enough documents that no earlier one does, so
    words that merely share a document with an insult stay out.  A stem is
    lengthened as long as it loses almost none of its documents.  Stems that
    are common in toxic documents and all but absent elsewhere come last.
    """
    chosen: dict[str, float] = {}
    left = [d for d in documents if d]
    while left:
        new = Counter(s for d in left for s in d)
        best, many = max(new.items(), key=lambda x: (x[1] * counts[x[0]][0] / sum(counts[x[0]]), -len(x[0]), x[0]))
        if many < LEAST_DOCUMENTS:
            break
        bare = best.rstrip("+")
        while longer := [s for s in new if s[-1] != "+" and len(s) == len(bare) + 1 and s.startswith(bare) and new[s] >= 0.95 * many]:
            best = bare = longer[0]
        toxic, clean = counts[best]
        chosen[best] = math.log((toxic + 0.5) / (clean + 0.5) / odds)
        left = [d for d in left if best not in d]
    often = Counter(s for d in documents for s in d)
    least = max(COMMON_DOCUMENTS, 0.02 * len(documents))
    for stem, many in sorted(often.items(), key=lambda x: (len(x[0]), x[0])):
        pure = many >= least and counts[stem][1] <= 0.01 * many and stem[-1] != "+"
        if pure and not any(stem.startswith(c.rstrip("+")) or c.startswith(stem) for c in chosen):
            while longer := [s for s in often if s[-1] != "+" and s[:-1] == stem and often[s] >= 0.95 * many]:
                stem = longer[0]
            chosen[stem] = math.log((counts[stem][0] + 0.5) / (counts[stem][1] + 0.5) / odds)
    return chosen


def _fit(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> tuple[float, ...]:
    """Logistic regression with a bias, by Newton's method."""
    x = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve(x.T * (p * (1 - p)) @ x + ridge * np.eye(len(w)), x.T @ (y - p) - ridge * w)
    return tuple(w.tolist())


def _without_copies(sample: DataFrame) -> DataFrame:
    """One document of those whose lines have the same least and greatest hash, as most copies do."""
    lines = F.transform(F.split("text", "\n"), lambda line: F.xxhash64(line))
    groups = sample.groupBy("toxic", F.array_min(lines).alias("least"), F.array_max(lines).alias("greatest"))
    return groups.agg(F.min_by("text", "doc_id").alias("text")).select("text", "toxic")


def learn_lexicon(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Lexicon:
    """Learns stems and weights from at most about ``rows`` labelled documents, chosen by a hash of their id.

    Rows with a null label or text are left out.  Without toxic documents the
    lexicon is empty and every text scores low.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    share = min(1.0, rows / max(known.count(), 1))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    # Stored, as every step below reads it.
    sample = materialize(_without_copies(docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")))

    families = frozenset(s for s, _, _ in _counted(sample, None, FAMILY_PRECISION))
    counts = {s: (a, b) for s, a, b in _counted(sample, families, STEM_PRECISION)} if families else {}

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [fold(t.as_py()) for t in batch["text"]]
            found = [[s for s in _prefixes(t, families) if s in counts] for t in texts]
            yield pa.record_batch([pa.array(found, pa.list_(pa.string()))], ["stems"])

    explained = sample.where("toxic = 1").mapInArrow(candidates, "stems array<string>").collect() if counts else []
    odds = max(len(explained), 1) / max(sample.where("toxic = 0").count(), 1)
    stems = choose_stems([set(r["stems"]) for r in explained], counts, odds)

    measured = _measured(sample.select(F.col("toxic").cast("long").alias("doc_id"), "text"), stems, EXCEPTIONS)
    rows_seen = np.array([tuple(r) for r in measured.collect()], dtype=float).reshape(-1, 3)
    x = np.array([features(weight, words) for _, weight, words in rows_seen]).reshape(-1, 3)
    return Lexicon(stems, EXCEPTIONS, _fit(x, rows_seen[:, 0]))


def _measured(docs: DataFrame, stems: dict[str, float], exceptions: tuple[str, ...]) -> DataFrame:
    """``doc_id, weight, words`` of each text: the summed weight of its hits and its number of words."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = automaton(stems, exceptions)
        for batch in batches:
            weights, words = [], []
            for text in batch["text"]:
                folded = fold(text.as_py() or "")
                weights.append(float(sum(hits(folded, found))))
                words.append(folded.count(" ") + folded.count("\n") + 1)
            yield pa.record_batch([batch["doc_id"], pa.array(weights, pa.float64()), pa.array(words, pa.int64())], ["doc_id", "weight", "words"])

    return docs.mapInArrow(measure, "doc_id long, weight double, words long")


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``doc_id, score`` for each row; null and empty texts score as texts without any hit."""
    measured = _measured(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), lexicon.weights, lexicon.exceptions)
    return measured.select("doc_id", toxic_probability(F.col("weight"), F.col("words"), lexicon).alias("score"))


def toxic_probability(weight, words, lexicon: Lexicon):
    """The fitted model on columns of weights and word counts."""
    bias, any_hit, amount, density = (F.lit(c) for c in lexicon.coefficients)
    per_word = F.log1p(100 * weight / F.greatest(words, F.lit(1)))
    total = bias + any_hit * (weight > 0).cast("double") + amount * F.log1p(weight) + density * per_word
    return 1 / (1 + F.exp(-total))


def held_out(doc_id: str = "doc_id"):
    """True for the third of all ids that labels are never learned from."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def learn_from_tables(docs: DataFrame, data_dir: str) -> Lexicon:
    """The lexicon from the ``labels`` table, without held-out rows."""
    labels = docs.sparkSession.read.parquet(f"{data_dir}/labels.parquet")
    return learn_lexicon(docs, labels.where(~held_out()))


def drop_toxic(docs: DataFrame, lexicon: Lexicon, reject_at: float = REJECT_AT) -> DataFrame:
    """``docs`` without the rows that score ``reject_at`` or more; all columns stay as they are."""
    names = [f"c{i}" for i in range(len(docs.columns))]
    text = docs.columns.index("text")
    schema = ", ".join(f"{n} {t}" for n, (_, t) in zip(names, docs.dtypes, strict=True))
    stems, exceptions = lexicon.weights, lexicon.exceptions

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = automaton(stems, exceptions)
        for batch in batches:
            folded = [fold(t.as_py() or "") for t in batch.column(text)]
            weights = pa.array([float(sum(hits(t, found))) for t in folded], pa.float64())
            words = pa.array([t.count(" ") + t.count("\n") + 1 for t in folded], pa.int64())
            yield pa.record_batch([*batch.columns, weights, words], [*names, "weight", "words"])

    measured = docs.toDF(*names).mapInArrow(measure, f"{schema}, weight double, words long")
    kept = measured.where(toxic_probability(F.col("weight"), F.col("words"), lexicon) < reject_at)
    return kept.select(*names).toDF(*docs.columns)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores every row of ``documents``, with a lexicon learned from the labels that are not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    scored = score_toxicity(docs, learn_from_tables(docs, data_dir))
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= REJECT_AT).cast("int").alias("predicted")
    )
