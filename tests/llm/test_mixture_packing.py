"""Mixture-controlled packing against credits counted step by step, and against the tokenizer itself.

All texts are made up for the tests.
"""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from tokenizers import Tokenizer

from sporecast.llm.mixture_packing import Rounds, pack_mixture
from sporecast.llm.tokens import default_tokenizer

SCHEMA = "doc_id long, source string, text string, length string, part int, before int"


def served_step_by_step(turns, weights):
    """Lets every queue's credit grow with its weight and serves it once it has half a turn of credit."""
    credit, served, order = [Fraction(0)] * len(turns), [0] * len(turns), []
    while served != turns:
        wait, queue = min(
            ((Fraction(1, 2) - credit[q]) / weights[q], q) for q in range(len(turns)) if served[q] < turns[q]
        )
        credit = [c + wait * w for c, w in zip(credit, weights)]
        credit[queue] -= 1
        served[queue] += 1
        order.append(queue)
    return order


@pytest.mark.parametrize("seed", range(5))
def test_rounds_equal_credits_counted_step_by_step(seed):
    rng = random.Random(seed)
    turns = [rng.choice((0, 1, 7, 60, 200)) for _ in range(6)]
    weights = [t or 1 for t in turns] if seed % 2 else [rng.randrange(1, 9) for _ in turns]
    order = served_step_by_step(turns, weights)
    for window in range(sum(turns) // 4):
        before = Counter(order[: 4 * window])
        assert Rounds(turns, weights, 4).before(window) == [before[q] for q in range(len(turns))]
    rounds, seen = Rounds(turns, weights, 4), Counter()
    for at, queue in enumerate(order):
        assert rounds.window_of(queue, seen[queue]) == at // 4
        seen[queue] += 1
        assert rounds.before(at // 4) == Rounds(turns, weights, 4).before(at // 4)


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(8)
    sizes = [rng.choice((0, 3, 40, 300)) for _ in range(150)] + [9000]
    texts = [" ".join(rng.choices(("spore", "cap", "Gill,", "é"), k=n)) for n in sizes]
    rows = [(i, ("a", "a", "b", "é", None)[i % 5], t, "clash", 1, 2) for i, t in enumerate(texts)]
    rows += [(900, "a", None, None, None, None), (None, None, "no id", None, None, None), rows[7]]
    return spark.createDataFrame(rows, SCHEMA).repartition(7)


@pytest.mark.parametrize("weights", (None, {"a": 5, "b": 0.5}))
def test_every_token_has_one_place(documents, weights):
    pieces = pack_mixture(documents, weights, capacity=512, turn=64).collect()
    tokenizer = Tokenizer.from_file(default_tokenizer())
    expected = Counter(
        (r.doc_id, np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2], "<u4").tobytes())
        for r in documents.collect()
    )
    texts, sequences = defaultdict(dict), defaultdict(list)
    for p in pieces:
        assert len(p.ids) == 4 * p.length
        texts[p.doc_id].setdefault(p.start, []).append(bytes(p.ids))
        sequences[p.sequence_id].append((p.offset, p.length))
    for doc, starts in texts.items():
        if doc != 7:  # the repeated row may be cut in two ways
            assert expected[doc, b"".join(starts[s][0] for s in sorted(starts))] == 1
    assert sum(p.length for p in pieces) == sum(len(ids) * n // 4 for (_, ids), n in expected.items())
    lengths = []
    for parts in sequences.values():
        parts.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(parts, [*parts[1:], (sum(n for _, n in parts), 0)]))
        lengths.append(sum(n for _, n in parts))
    assert sorted(sequences) == list(range(len(sequences)))
    assert all(n == 512 or n & (n - 1) == 0 for n in lengths) and sum(n < 512 for n in lengths) < 10


def test_sources_keep_their_share_in_every_sequence(documents):
    pieces = pack_mixture(documents, capacity=512, turn=64).collect()
    total = Counter()
    for p in pieces:
        total[p.source] += p.length
    taken, size = Counter(), sum(total.values())
    by_sequence = defaultdict(Counter)
    for p in pieces:
        by_sequence[p.sequence_id][p.source] += p.length
    for window in range(size // 512 - 1):
        taken += by_sequence[window]
        for source in total:
            assert abs(taken[source] - 512 * (window + 1) * total[source] / size) <= 2 * 64


def test_heavier_sources_come_first_and_odd_input(spark, documents):
    first = [p.source for p in pack_mixture(documents, {"b": 1000}, capacity=512, turn=64).collect() if p.sequence_id == 0]
    assert set(first) == {"b"}
    assert pack_mixture(documents.limit(0)).collect() == []
    with pytest.raises(ValueError):
        pack_mixture(documents, capacity=100, turn=64)
    with pytest.raises(ValueError):
        pack_mixture(documents, {"a": 0})
