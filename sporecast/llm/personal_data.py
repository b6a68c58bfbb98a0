"""Finds e-mail addresses, IP addresses, card and phone numbers in texts.

Plain rules find the clear cases, and those always stand.  Where numbers and
addresses run into each other the rules fail, so a semi-Markov conditional
random field reads what they leave: it scores whole spans of up to
``LONGEST`` tokens by features of the span, and dynamic programming picks the
boundaries and kinds of all spans in a stretch together.  It learns from
stretches in which the rules explain every long number and address.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
LONGEST = 6
#: Tokens whose spans are scored at a time.
WINDOW = 1000
#: Tokens of a stretch to learn from, at most, and how many stretches.
TRAINING_TOKENS, TRAINING_STRETCHES = 10, 4000

_EMAIL_START = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_EMAIL_END = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_ANCHOR = re.compile(r"[0-9@]")
_SPACE = re.compile(r"\s")
_TOKEN = re.compile(r"[^\s,;:=<>\"'|]+")
_DIGITS = re.compile(r"[^0-9]+")

Span = tuple[int, int, int]  # start, kind, end


def luhn(digits: str) -> bool:
    """The check sum of card numbers."""
    doubled = [d * 2 - 9 * (d > 4) for d in map(int, digits[-2::-2])]
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def _is_ip(text: str) -> bool:
    return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in text.split("."))


def _is_card(text: str) -> bool:
    digits = _DIGITS.sub("", text)
    return 14 <= len(digits) <= 19 and luhn(digits)


def rule_spans(text: str) -> list[Span]:
    """What the plain rules find, by start, then kind; kinds may overlap each other."""
    spans: list[Span] = []
    if not _ANCHOR.search(text):
        return spans
    done, at = 0, text.find("@")
    while at >= 0:
        before = text[done:at]
        start = done + len(before.rstrip(_EMAIL_START))
        found = _EMAIL_END.match(text, at + 1) if start < at else None
        done = found.end() if found else at + 1
        if found:
            spans.append((start, 0, done))
        at = text.find("@", done)
    spans += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if _is_ip(m.group())]
    spans += [(m.start(), 2, m.end()) for m in _CARD.finditer(text) if _is_card(m.group())]
    phones = _PHONE.finditer(text) if "+" in text else ()
    spans += [(m.start(), 3, m.end()) for m in phones if 10 <= len(_DIGITS.sub("", m.group())) <= 15]
    return sorted(spans)


def stretches(text: str) -> Iterator[list[tuple[int, int]]]:
    """Runs of neighbouring words that hold a digit or an at sign, each as its tokens' places."""
    at, run_end, tokens = 0, -2, []
    while anchor := _ANCHOR.search(text, at):
        start = anchor.start()
        while start > at and not text[start - 1].isspace():
            start -= 1
        space = _SPACE.search(text, anchor.end())
        end = space.start() if space else len(text)
        if start > run_end + 1 or text[run_end : run_end + 1] == "\n":
            if tokens:
                yield tokens
            tokens = []
        tokens += [(m.start(), m.start() + len(m.group().rstrip(".")) or m.end()) for m in _TOKEN.finditer(text, start, end)]
        at = run_end = end
    if tokens:
        yield tokens


def span_features(text: str, tokens: int) -> list[float]:
    """What a whole span looks like; every feature is 0 or 1."""
    digits = _DIGITS.sub("", text)
    n = len(digits)
    name, _, host = text.partition("@")
    numeric = not text.strip("0123456789 -")
    dialled = not text.strip("0123456789 ().-+") and text.rfind("+") <= 0
    return [
        1.0,
        float(bool(name) and not name.strip(_EMAIL_START) and bool(_EMAIL_END.fullmatch(host))),
        float("@" in text),
        float(bool(_IP.fullmatch(text)) and _is_ip(text)),
        float(numeric and 14 <= n <= 19 and luhn(digits)),
        float(numeric and 14 <= n <= 19),
        float(dialled and text[0] == "+" and 10 <= n <= 15),
        float(text[0] == "+"),
        float(dialled and 10 <= n <= 15 and text.count("(") == text.count(")")),
        float(n > 19),
        float(n < 7),
        float(tokens > 1),
        float(tokens > 3),
        float(any(c.isalpha() for c in text)),
    ]


N_FEATURES = len(span_features("0", 1))


def _segments(text: str, tokens: list[tuple[int, int]], first: int = 0, count: int | None = None) -> np.ndarray:
    """Features of the span that ends with each token and has each length; NaN where there is none.

    Spans of several tokens are at most 300 characters long.  ``first`` and
    ``count`` choose the last tokens looked at.
    """
    ends = tokens[first:] if count is None else tokens[first : first + count]
    x = np.full((len(ends), LONGEST, N_FEATURES), np.nan)
    for last, (_, end) in enumerate(ends, first):
        for length in range(1, min(LONGEST, last + 1) + 1):
            start = tokens[last - length + 1][0]
            if length > 1 and tokens[last - length + 2][0] - tokens[last - length + 1][1] > 1 or end - start > 300 and length > 1:
                break  # only single spaces may stand inside a span
            x[last - first, length - 1] = span_features(text[start:end], length)
    return x


def _scores(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Scores of spans by kind, the last kind for a single token that is nothing."""
    s = np.where(np.isnan(x[..., :1]), -np.inf, np.nan_to_num(x) @ weights.T)
    s[..., 1:, len(KINDS)] = -np.inf
    return s


def best_spans(text: str, tokens: list[tuple[int, int]], weights: np.ndarray) -> list[Span]:
    """The most likely spans of a stretch, taken together.

    Features are held for a window of tokens at a time; the best scores carry over.
    """
    best, choice = np.zeros(len(tokens) + 1), []
    for first in range(0, len(tokens), WINDOW):
        for last, scores in enumerate(_scores(_segments(text, tokens, first, WINDOW), weights), first):
            lengths = min(LONGEST, last + 1)
            total = scores[:lengths] + best[last - np.arange(lengths)][:, None]
            choice.append(divmod(int(total.argmax()), total.shape[1]))
            best[last + 1] = total.max()
    spans, at = [], len(tokens)
    while at:
        length, kind = choice[at - 1]
        if kind < len(KINDS):
            spans.append((tokens[at - 1 - length][0], kind, tokens[at - 1][1]))
        at -= length + 1
    return spans[::-1]


def fit_weights(examples: list[tuple[np.ndarray, np.ndarray]], steps: int = 150, ridge: float = 1e-3) -> np.ndarray:
    """Maximises the likelihood of labelled stretches: ``(features, labels)``, labels being 1 for the true spans.

    All stretches are padded to one length, so that the sums over all ways to
    cut them run over all stretches at once.
    """
    kinds = len(KINDS) + 1
    weights = np.zeros((kinds, N_FEATURES))
    if not examples:
        weights[-1, 0] = 1.0  # everything is nothing
        return weights
    n, width = len(examples), max(len(x) for x, _ in examples)
    x = np.full((n, width, LONGEST, N_FEATURES), np.nan)
    gold = np.zeros((n, width, LONGEST, kinds))
    ends = np.array([len(a) for a, _ in examples])
    for i, (a, b) in enumerate(examples):
        x[i, : len(a)], gold[i, : len(b)] = a, b
    clean = np.nan_to_num(x)
    observed = np.einsum("ntlk,ntlf->kf", gold, clean) / n
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    with np.errstate(divide="ignore", invalid="ignore"):
        for step in range(1, steps + 1):
            s = _scores(x, weights)
            forward = np.full((n, width + 1), -np.inf)
            forward[:, 0] = 0
            for t in range(width):
                ways = [s[:, t, m].T + forward[:, t - m] for m in range(min(LONGEST, t + 1))]
                forward[:, t + 1] = np.logaddexp.reduce(np.concatenate(ways), axis=0)
            backward = np.where(np.arange(width + 1) == ends[:, None], 0.0, -np.inf)
            for t in range(width - 1, -1, -1):
                ways = [s[:, t + m, m].T + backward[:, t + m + 1] for m in range(min(LONGEST, width - t))]
                backward[:, t] = np.logaddexp(backward[:, t], np.logaddexp.reduce(np.concatenate(ways), axis=0))
            chance = np.zeros_like(s)
            for m in range(min(LONGEST, width)):
                inside = forward[:, : width - m] if m else forward[:, :width]
                chance[:, m:, m] = np.exp(s[:, m:, m] + (inside + backward[:, m + 1 :] - backward[:, :1])[..., None])
            gradient = observed - np.einsum("ntlk,ntlf->kf", np.nan_to_num(chance), clean) / n - ridge * weights
            first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient**2
            weights += 0.2 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return weights


def training_example(text: str, tokens: list[tuple[int, int]], spans: list[Span]) -> tuple[np.ndarray, np.ndarray] | None:
    """A stretch labelled by the rules, or None where they leave a long number or an address unexplained."""
    starts, ends = {a: i for i, (a, _) in enumerate(tokens)}, {b: i for i, (_, b) in enumerate(tokens)}
    labels, covered = np.zeros((len(tokens), LONGEST, len(KINDS) + 1)), set()
    for start, kind, end in spans:
        if end <= tokens[0][0] or start >= tokens[-1][1]:
            continue
        if start not in starts or end not in ends or not 0 <= ends[end] - starts[start] < LONGEST:
            return None
        own = set(range(starts[start], ends[end] + 1))
        if own & covered:
            return None
        covered |= own
        labels[ends[end], ends[end] - starts[start], kind] = 1
    free = [i for i in range(len(tokens)) if i not in covered]
    rest = " ".join(text[tokens[i][0] : tokens[i][1]] for i in free)
    if "@" in rest or len(_DIGITS.sub("", rest)) >= 10 and not any(c.isalpha() for c in rest):
        return None
    labels[free, 0, len(KINDS)] = 1
    return _segments(text, tokens), labels


def learn_weights(docs: DataFrame, stretches_used: int = TRAINING_STRETCHES) -> np.ndarray:
    """Learns from at most ``stretches_used`` stretches of text, chosen by a hash of what they say."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch["text"]:
                text = text.as_py() or ""
                for tokens in stretches(text):
                    if len(tokens) <= TRAINING_TOKENS and tokens[-1][1] - tokens[0][0] <= 300:
                        found.append(text[tokens[0][0] : tokens[-1][1]])
            yield pa.record_batch([pa.array(found, pa.string())], ["stretch"])

    found = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(collect, "stretch string")
    sample = found.distinct().orderBy(F.xxhash64("stretch"), "stretch").limit(stretches_used).collect()
    examples = [training_example(s, tokens, rule_spans(s)) for (s,) in sample for tokens in stretches(s)]
    return fit_weights([e for e in examples if e])


def all_spans(text: str, weights: np.ndarray) -> tuple[list[Span], list[Span]]:
    """The rules' spans, and those together with what the model adds outside them."""
    ruled = rule_spans(text)
    taken: list[list[int]] = []
    for start, _, end in sorted(ruled):
        if taken and start < taken[-1][1]:
            taken[-1][1] = max(end, taken[-1][1])
        else:
            taken.append([start, end])
    added, at = [], 0
    for tokens in stretches(text):
        free: list[tuple[int, int]] = []
        for token in [*tokens, None]:
            while token and at < len(taken) and taken[at][1] <= token[0]:
                at += 1
            if token and not (at < len(taken) and taken[at][0] < token[1]):
                free.append(token)
            elif free:
                added += best_spans(text, free, weights)
                free = []
    return ruled, sorted(ruled + added)


def find_personal_data(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id, n_email, n_ip, n_card, n_phone, base, spans`` for every row.

    The counts and ``base`` tell what the plain rules find, ``spans`` also
    what the model adds, each as ``kind:start:end`` in characters, by start.
    Null and empty texts have none.  Repeated rows stay.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        written = lambda spans: ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in spans)
        for batch in batches:
            found = [all_spans(t.as_py() or "", weights) for t in batch["text"]]
            counts = [pa.array([sum(s[1] == k for s in ruled) for ruled, _ in found], pa.int64()) for k in range(len(KINDS))]
            texts = [pa.array([written(f[i]) for f in found], pa.string()) for i in (0, 1)]
            yield pa.record_batch([batch["doc_id"], *counts, *texts], names)

    names = ["doc_id", *(f"n_{k}" for k in KINDS), "base", "spans"]
    counts = ", ".join(f"n_{k} long" for k in KINDS)
    columns = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return columns.mapInArrow(find, f"doc_id long, {counts}, base string, spans string")


def redact(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``docs`` with each span of personal data in ``text`` replaced by its kind in brackets; ``n_chars`` follows."""

    def replaced(text: str | None) -> str | None:
        if text is None:
            return None
        out, at = [], 0
        for start, kind, end in all_spans(text, weights)[1]:
            if start >= at:
                out += [text[at:start], f"[{KINDS[kind].upper()}]"]
            at = max(at, end)
        return "".join([*out, text[at:]])

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = list(batch.columns)
            columns[place] = pa.array([replaced(t.as_py()) for t in columns[place]], pa.string())
            yield pa.record_batch(columns, names)

    names, place = [f"c{i}" for i in range(len(docs.columns))], docs.columns.index("text")
    schema = ", ".join(f"{n} {t}" for n, (_, t) in zip(names, docs.dtypes, strict=True))
    redacted = docs.toDF(*names).mapInArrow(rewrite, schema).toDF(*docs.columns)
    if "n_chars" in docs.columns:
        redacted = redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return redacted


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every row of ``documents``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = find_personal_data(docs, learn_weights(docs))
    return found.select(
        "doc_id", *(f"n_{k}" for k in KINDS), F.sha2(F.col("base").cast("binary"), 256).alias("base_sha256"), "spans"
    )
