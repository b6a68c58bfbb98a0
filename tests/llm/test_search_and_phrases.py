"""Lexical search and collocations against plain readings of the same small rows.

All texts are made up for the tests.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from sporecast.llm.collocations import collocations, shard_automaton
from sporecast.llm.lexical_search import Treap, build_index, search

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, lang string, term string, block int, size int"
ODD_TEXTS = ["", None, " .,; \n\t ", "Ärger ärger x İI", "a_b-c\x1cd\x85e 12a", "one", "cap " * 3000, "\x1d tab\tgap\x0bend"]


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(5)
    words = ["Cap", "gill", "ring,", "stem", "of", "the", "spore.", "print", "brown", "é"]
    texts = ODD_TEXTS + [" ".join(rng.choices(words, range(len(words), 0, -1), k=rng.choice((1, 8, 90)))) for _ in range(400)]
    texts += [texts[50]] * 30
    rows = [(i, t, ("en", "de", None)[i % 3], "clash", 1, 2) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, "no id cap", "en", None, None, None)], SCHEMA).repartition(5)


def ranked_plainly(docs, items, k):
    terms = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    held = {d: Counter(terms.findall((t or "").translate(LOWER))) for d, t in docs if d is not None}
    n = sum(1 for c in held.values() if c)
    length = sum(sum(c.values()) for c in held.values())
    df = Counter(w for c in held.values() for w in c)
    out = []
    for item, text in items:
        scores = Counter()
        for word, times in Counter(terms.findall((text or "").translate(LOWER))).items():
            weight = math.floor(1000 * math.log((2 * n + 2) / (2 * df[word] + 1)))
            for doc, c in held.items():
                if word in c:
                    m = 100 - 25 + (25 * sum(c.values()) * n) // length
                    scores[doc] += times * weight * ((1000000000 * c[word]) // (1000 * c[word] + 12 * m))
        best = sorted(((-s, d) for d, s in scores.items() if s > 0))[:k]
        out += [(item, i + 1, d, -s) for i, (s, d) in enumerate(best)]
    return out


def test_search_equals_scoring_every_document(spark, documents):
    items = [(1, "The cap of brown"), (2, "é é GILL one"), (3, None), (4, "unheard words"), (5, "12a ärger"), (5, "stem"), (1, "The cap of brown")]
    asked = spark.createDataFrame([(*i, "clash") for i in items], "item_id long, text string, lang string")
    found = search(build_index(documents), asked, 7)
    expected = ranked_plainly([(r.doc_id, r.text) for r in documents.collect()], dict.fromkeys(items), 7)
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_search_of_nothing(spark, documents):
    items = spark.createDataFrame([(1, "cap")], "item_id long, text string")
    index = build_index(documents)
    assert search(build_index(documents.limit(0)), items).collect() == []
    assert search(index, items.limit(0)).collect() == []


def test_quadtree_finds_the_largest_sums():
    rng = np.random.default_rng(2)
    grid = rng.integers(1, 50, (37, 900)) * (rng.random((37, 900)) < 0.2)
    row, column = grid.nonzero()
    treap = Treap(row, column, grid[row, column], 900)
    for rows in ([0], [5, 9, 36], list(range(37))):
        weights = rng.integers(0, 9, len(rows))
        sums = weights @ grid[rows]
        order = [c for c in np.lexsort((np.arange(900), -sums))[:600] if sums[c] > 0]
        found, scores = treap.search(np.array(rows), weights, np.arange(900), 600)
        assert sorted(found.tolist()) == sorted(order) and sorted(scores.tolist()) == sorted(sums[order].tolist())


def phrases_plainly(docs, longest, least, best):
    count, total, out = defaultdict(Counter), Counter(), []
    for lang, text in docs:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for i in range(len(words)):
                for k in range(1, min(longest, len(words) - i) + 1):
                    count[lang or "und"][tuple(words[i : i + k])] += 1
    for lang, f in count.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inner = {q[i : i + k] for q, b in often.items() for k in range(2, len(q)) for i in range(len(q) - k + 1) if b >= often[q[i : i + k]]}
        rows = []
        for p, a in often.items():
            if p not in inner:
                score, k = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:best])]
    return out


@pytest.mark.parametrize("least, best", ((4, 2000), (20, 9), (1, 50)))
def test_collocations_equal_counting_every_phrase(documents, least, best):
    found = collocations(documents, least=least, best=best)
    expected = phrases_plainly([(r.lang, r.text) for r in documents.collect()], 5, least, best)
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_no_texts_have_no_collocations(documents):
    assert collocations(documents.limit(0)).collect() == []


def test_automaton_shares_the_beginnings_of_phrases():
    words, levels = shard_automaton(pa.array(["a b c. a b d", "a b"]), 1, 3, np.full(1 << 23, 255, np.uint8))
    assert words.to_pylist() == [".", "a", "b", "c", "d"]
    assert [len(level[0]) for level in levels] == [1, 4, 3, 2]  # the range; a b c d; ab bc bd; abc abd
    assert levels[1][2].tolist() == [3, 3, 1, 1] and levels[2][2].tolist() == [3, 1, 1]
