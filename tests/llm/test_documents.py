"""Operators on texts against plain readings of the same small rows.

All texts, ids and personal data here are made up for the tests.
"""

from __future__ import annotations

import itertools
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sporecast.llm import main_text, mixing, near_duplicates, packing, personal_data, token_files, token_rollups, toxicity
from sporecast.llm.components import connected_components
from sporecast.llm.tokens import default_tokenizer
from sporecast.session import new_job_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, length string"
ODD_TEXTS = ["", " \n\t ", None, "one", "İstanbul Σίσυφος ΣΑΣ é é", "a<|endoftext|>b 's don't 12,5 !!", "x" * 5000, "\x1c\x85  end."]


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(3)
    words = [f"{a}{b}" for a in ("mo", "ra", "ti", "lu") for b in ("sen", "ka", "dor", "vi", "Ne")]
    long = [" ".join(rng.choices(words, k=n)) for n in (30, 60, 200, 9000)]
    near = [t.replace(" ", " changed ", 1) for t in long]
    texts = [*ODD_TEXTS, *long, *near, *long]
    rows = [(i, t, "en", ("a", "b", "é", None)[i % 4], len(t or ""), "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[9], (None, "lost id", None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def true_ids(documents):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return [
        (r.doc_id, np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1], dtype="<u4"))
        for r in documents.collect()
    ]


def test_token_files_round_trip(spark, documents, true_ids):
    folder = new_job_dir(spark, "test-token-files")
    token_files.write_token_files(documents, folder, default_tokenizer())
    read = sorted(token_files.read_token_files(spark, folder).collect(), key=lambda r: r.start)
    assert sorted((str(r.doc_id), bytes(r.ids)) for r in read) == sorted((str(i), x.tobytes()) for i, x in true_ids)
    assert [r.start for r in read] == [0, *itertools.accumulate(r.n_tokens for r in read)][:-1]
    ids = [-1 if r.doc_id is None else r.doc_id for r in read]
    assert ids == sorted(ids)


def test_code_lengths_are_limited_and_complete():
    counts = np.array([1 << i for i in range(40)] + [1] * 100)
    lengths = token_files.code_lengths(counts, 12)
    assert lengths.max() <= 12 and sum(2.0**-n for n in lengths) == 1
    assert token_files.code_lengths(np.array([5, 1, 1, 2])).tolist() == [1, 3, 3, 2]


def test_packing_places_every_piece_once(documents, true_ids):
    placed = packing.pack_documents(documents, capacity=64).collect()
    pieces = [(str(i), n // 64, x[n : n + 64]) for i, x in true_ids for n in range(0, len(x), 64)]
    assert sorted((str(r.doc_id), r.piece, r.length, r.ids_crc32) for r in placed) == sorted(
        (i, n, len(x), zlib.crc32(x.tobytes())) for i, n, x in pieces
    )
    sequences = defaultdict(list)
    for row in placed:
        sequences[row.sequence_id].append((row.offset, row.length))
    for places in sequences.values():
        ends = [0, *itertools.accumulate(n for _, n in sorted(places))]
        assert [at for at, _ in sorted(places)] == ends[:-1] and ends[-1] <= 64
    assert len(sequences) <= sum(len(x) for _, _, x in pieces) / 64 * 1.2 + 1


def test_mix_meets_every_target(documents):
    plan = mixing.plan_mix(documents, ["doc_id"]).toPandas()
    assert sorted(plan["size"]) == sorted(len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in documents.collect())
    for _, rows in plan.groupby("source", dropna=False):
        assert abs(rows.taken.sum() - rows.target.iloc[0]) <= 1
        assert (rows.taken <= 3 * rows["size"]).all()
    assert abs(plan.groupby("source", dropna=False).target.first().sum() - plan["size"].sum()) < 1e-6
    mixed = mixing.mix_documents(documents)
    assert mixed.columns == documents.columns
    assert mixed.agg(F.sum(mixing.word_count(F.col("text")))).first()[0] == plan.taken.sum()


def shingle_set(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_brute_force(documents):
    rows = documents.where("doc_id is not null").collect()
    sets = [shingle_set(r.text) for r in rows]
    component = {r.doc_id: r.doc_id for r in rows}
    for _ in rows:
        for (a, x), (b, y) in itertools.combinations(zip(rows, sets, strict=True), 2):
            if x and 100 * len(x & y) >= 75 * len(x | y):
                component[a.doc_id] = component[b.doc_id] = min(component[a.doc_id], component[b.doc_id])
    found = near_duplicates.near_duplicates(documents).where("doc_id is not null").collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in found) == sorted(
        (r.doc_id, len(s), component[r.doc_id], component[r.doc_id] == r.doc_id) for r, s in zip(rows, sets, strict=True)
    )
    kept = near_duplicates.drop_near_duplicates(documents)
    assert kept.columns == documents.columns
    expected = {r.doc_id for r in rows if component[r.doc_id] == r.doc_id} | {None}
    assert sorted(map(str, (r.doc_id for r in kept.collect()))) == sorted(map(str, expected))


def test_one_original_of_many_unlike_copies(spark):
    """Copies made up for the test, each edited in other places, link with their original but not with each other."""
    rng = random.Random(5)
    original = [f"w{n}" for n in range(604)]
    texts = [original]
    for n in range(2000):
        copy = original.copy()
        for at in rng.sample(range(2, 600, 5), 14):
            copy[at] = f"edit{n}"
        texts.append(copy)
    rows = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = near_duplicates.near_duplicates(rows.repartition(8))
    assert [tuple(r) for r in found.groupBy("component_id").count().collect()] == [(0, 2001)]


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 150)] + [(7, 7), (None, 3)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 150)}


def plain_spans(text):
    """The rules as plain patterns, without the shortcuts."""
    found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        found += [(m.start(), 1, m.end())] if max(map(int, m.group().split("."))) <= 255 else []
    for kind, pattern, least, most in ((2, r"[0-9]([\x20-]?[0-9])+", 14, 19), (3, r"\+[0-9][\x20().0-9-]+[0-9]", 10, 15)):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m.group())
            if least <= len(digits) <= most and (kind == 3 or personal_data.luhn(digits)):
                found.append((m.start(), kind, m.end()))
    return sorted(found)


def test_rules_match_plain_patterns():
    rng = random.Random(5)
    parts = ["1", "22", "4111 1111 1111 1111", ".", "@", "a", "b-", "+", "+1 ", " ", "-", "(", "x.y", "255", "%", "\n", "999"]
    for _ in range(5000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 16)))
        assert personal_data.rule_spans(text) == plain_spans(text), text


def test_model_separates_what_runs_together(spark):
    # Made-up people and numbers.
    clear = ["mail ann.{0}@post.example.org now", "from 10.0.{0}.7 today", "card 4111111111111111 x{0}", "ring +1 (555) 010-{0}99 soon"]
    rows = [(i, clear[i % 4].format(10 + i % 80)) for i in range(200)] + [(900, None), (901, "room 12, 3.5 kg")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    weights = personal_data.learn_weights(docs)
    text = "ring +1 (555) 010-9999 4111111111111111 please"
    assert personal_data.rule_spans(text) == []
    assert personal_data.all_spans(text, weights)[1] == [(5, 3, 22), (23, 2, 39)]
    assert personal_data.all_spans("room 12, 3.5 kg in 2024", weights)[1] == []
    redacted = {r.doc_id: r.text for r in personal_data.redact(docs, weights).collect()}
    assert redacted[0] == "mail [EMAIL] now" and redacted[900] is None and redacted[901] == rows[-1][1]


def test_spans_are_the_best_way_to_cut_a_stretch(monkeypatch):
    monkeypatch.setattr(personal_data, "WINDOW", 2)
    rng = np.random.default_rng(2)
    kinds = len(personal_data.KINDS)
    for text in ("12 345 +49 30", "a@b.de 1.2.3.4 7 x", "5", "(030) 12 34 56-7 8"):
        (tokens,) = personal_data.stretches(text)
        for _ in range(5):
            weights = rng.standard_normal((kinds + 1, personal_data.N_FEATURES))

            def ways(at):
                """The total and the spans of every way to cut the first ``at`` tokens."""
                if not at:
                    yield 0.0, []
                for length in range(1, min(at, personal_data.LONGEST) + 1):
                    start, end = tokens[at - length][0], tokens[at - 1][1]
                    scores = weights @ personal_data.span_features(text[start:end], length)
                    for total, spans in ways(at - length):
                        for kind in range(kinds + (length == 1)):
                            yield total + scores[kind], spans + [(start, kind, end)] * (kind < kinds)

            assert personal_data.best_spans(text, tokens, weights) == max(ways(len(tokens)))[1]


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(1)
    words = ["stone", "river", "lamp", "green", "walk", "table", "cloud", "paper"]
    insults = ["blockhead", "numpty", "dimwit"]  # made-up training labels
    rows = []
    for i in range(600):
        text = rng.choices(words, k=rng.randint(5, 60))
        if toxic := i % 5 == 0:
            text[rng.randrange(len(text))] = rng.choice(insults)
        rows.append((i, " ".join(text), int(toxic)))
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    lexicon = toxicity.learn_lexicon(labelled.select("doc_id", "text"), labelled.select("doc_id", "toxic").where("doc_id < 400"))
    assert set(lexicon.weights) == set(insults)
    later = [r for r in rows if r[0] >= 400] + [(1000, "you D1mwіt", 1), (1001, None, 0), (1002, "", 0)]
    docs = spark.createDataFrame(later, "doc_id long, text string, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, lexicon).collect()}
    assert all((scores[i] >= toxicity.REJECT_AT) == bool(t) for i, _, t in later)
    assert toxicity.drop_toxic(docs, lexicon).where("toxic = 1").isEmpty()


def test_exception_phrases_are_spared():
    found = toxicity.automaton({"trash": 2.0, "clow+": 1.0}, ("trash can",))
    assert toxicity.hits("a trash can of trash", found) == [2.0]
    assert toxicity.hits("clow clown eyetrash", found) == [1.0]


PAGE = (
    "<html><head><title>t</title></head><body><nav><a href='/'>Home</a></nav>{0}<div>Same line on each page</div>"
    "<script>var a = '<p>no</p>';</script><footer>&copy; us</footer></body></html>"
)


def test_main_text_drops_shared_and_marked_lines(spark):
    pages = [
        (1, "http://a.example/x/1", PAGE.format("<p>First &amp; <b>own</b><br> text<p>More")),
        (2, "http://a.example/x/2", PAGE.format("<p>Second text<div class='user-comments'><p>Nice!</div>")),
        (3, "http://b.example/", PAGE.format("<article><h1>Title</h1><p>Body</p><aside>ad</aside></article>")),
        (4, None, None),
        (5, None, "<p>unclosed <b"),
    ]
    found = main_text.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1))
    texts = {r.page_id: (r.text, r.n_chars) for r in found.collect()}
    assert {i: t for i, (t, _) in texts.items()} == {1: "First & own text\nMore", 2: "Second text", 3: "Title\nBody", 4: "", 5: "unclosed <b"}
    assert all(len(t) == n for t, n in texts.values())


def test_main_text_beside_teasers_marked_as_articles():
    page = "<div><p>Site name</div><div><p>{0} body</div><article><p>Teaser</article>"
    one, other = (main_text.page_lines(page.format(x)) for x in ("First", "Second"))
    assert main_text.main_text(one, other) == "First body\nTeaser"


def test_shared_lines_are_a_longest_common_subsequence():
    rng = random.Random(2)
    for _ in range(300):
        a, b = (rng.choices("abc", k=rng.randint(0, 9)) for _ in range(2))
        best = max(n for n in range(len(a) + 1) if any(is_subsequence(c, b) for c in itertools.combinations(a, n)))
        shared = main_text.shared_lines(a, b)
        assert len(shared) == best and is_subsequence([a[i] for i in sorted(shared)], b)


def is_subsequence(part, whole):
    rest = iter(whole)
    return all(x in rest for x in part)


def test_token_totals_count_each_batch_once(spark, documents):
    folder, tokenizer = new_job_dir(spark, "test-rollup"), default_tokenizer()
    before, after = documents.where("doc_id < 12"), documents.where("doc_id >= 4")
    token_rollups.commit_batch(before.withColumn("sign", F.lit(1)), folder, "first", tokenizer, os.path.basename(tokenizer))
    for _ in range(2):
        token_rollups.commit_batch(token_rollups.document_changes(before, after), folder, "second", tokenizer, os.path.basename(tokenizer))
    counts = token_rollups.count_tokens(after.withColumn("sign", F.lit(1)), tokenizer)
    expected = counts.groupBy("source", "lang").agg(F.count("*"), F.sum("tokens")).collect()
    found = token_rollups.token_totals(spark, folder).drop("tokenizer").collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, map(tuple, expected)))


def test_empty_tables(spark, documents):
    none = documents.limit(0)
    folder = new_job_dir(spark, "test-empty")
    token_files.write_token_files(none, folder, default_tokenizer())
    weights = personal_data.learn_weights(none)
    lexicon = toxicity.learn_lexicon(none, spark.createDataFrame([], "doc_id long, toxic int"))
    for result in (
        token_files.read_token_files(spark, folder),
        packing.pack_documents(none),
        mixing.mix_documents(none),
        near_duplicates.near_duplicates(none),
        near_duplicates.drop_near_duplicates(none),
        personal_data.find_personal_data(none, weights),
        toxicity.score_toxicity(none, lexicon),
    ):
        assert result.count() == 0


def test_main_text_reads_the_marks_of_every_block():
    page = (
        "<div><p class='advertisement'>Buy<p>Kept<ul><li class=comment>Nice<p>Very nice<ul><li>deep</ul><li>Item</ul>"
        "<svg width=1/><p>After <svg><text>no</text></svg>the drawing<math/></p><p id='ad'>Ad<div>Block</div></div>"
    )
    assert [x.text for x in main_text.page_lines(page)] == ["Kept", "Item", "After the drawing", "Block"]


def test_main_text_is_the_same_however_the_table_is_cut(spark):
    page = "<div><p>Site {0}</div><div><p>Shared</p><p>Own text {1}</p></div>"
    rows = [(i, f"http://h{i % 3}.example/{i // 3:03}", page.format(i % 3, i)) for i in range(90)]
    rows += [(200, "http://copies.example/a", page.format("c", "c")), (201, "http://copies.example/b", page.format("c", "c")), rows[4], (None, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found, parts = [], spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for n in (1, 50):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            found.append(sorted(map(str, main_text.extract_main_text(pages.repartition(n)).collect())))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", parts)
    assert found[0] == found[1] and len(found[0]) == len(rows)
    texts = {r.page_id: r.text for r in main_text.extract_main_text(pages).collect()}
    assert all(texts[i] == f"Own text {i}" for i in range(90) if i != 4)
    assert texts[200] == texts[201] == "Site c\nShared\nOwn text c"
    assert main_text.extract_main_text(pages.limit(0)).collect() == []


def test_long_pages_are_aligned_in_halves(monkeypatch):
    rng = random.Random(6)
    pairs = [[rng.choices("abcdef", k=rng.randint(0, 60)) for _ in range(2)] for _ in range(100)]
    whole = [len(main_text.shared_lines(*p)) for p in pairs]
    monkeypatch.setattr(main_text, "CELLS_TOGETHER", 5)
    for (a, b), n in zip(pairs, whole):
        shared = main_text.shared_lines(a, b)
        assert len(shared) == n and is_subsequence([a[i] for i in sorted(shared)], b)
