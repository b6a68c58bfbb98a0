"""Token ids of whole texts, fast enough for a corpus.

The usual tokenizer drops white space and never joins characters across it, so
a text's ids are the ids of its space-separated words in order.  Words repeat
far more often than texts, so each batch looks up its distinct words once, and
each worker keeps the ids of the words it has met, up to a fixed number.
Tokenizers of another kind encode whole texts.
"""

from __future__ import annotations

import functools
import os
import unicodedata
from array import array
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

END_ID = 1
WORDS_KEPT = 1_000_000
LONGEST_KEPT = 100
# Says whether a tokenizer drops white space, lower-cases and parts letters from full stops.
PROBE = "Ab  cD\tef. gh,\nI"


def default_tokenizer() -> str:
    """The word-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _byte_letters() -> dict[int, str]:
    """Byte-level BPE writes byte b as character b if that prints, else as the next one from 256 on."""
    printed = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printed)]
    return {b: chr(b) for b in printed} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordIds:
    """The ids of whole texts, as unsigned 32-bit integers (little-endian on all machines Spark runs on).

    Words met before are found by a 128-bit hash of their bytes, in arrays of some 40 bytes a word.
    """

    def __init__(self, path: str, kept: int = WORDS_KEPT):
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.byte_letters = _byte_letters()
        self.special = [t.content.encode().lower() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.kept = kept
        self.factors = np.random.default_rng(1).integers(0, 1 << 64, (2, LONGEST_KEPT), np.uint64) | np.uint64(1)
        self.marks = {mark: self.ids(mark) for mark in ".,"}
        self._forget()
        parts = [self.ids(part) for part in ("ab", "cd", "ef", ".", "gh", ",", "i")]
        self.by_word = self.ids(PROBE) == b"".join(parts)

    def _forget(self) -> None:
        self.hashes = np.empty(0, np.uint64)  # ascending
        self.checks = np.empty(0, np.uint64)
        self.spans = np.empty((0, 2), np.int32)  # where a word's ids begin in ``flat``, and how many they are
        self.flat = np.empty(0, np.uint32)

    def ids(self, text: str) -> bytes:
        """What the tokenizer itself makes of ``text``."""
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def word(self, word: str) -> bytes:
        """The same for a word without spaces, by a shorter way where there is one."""
        if len(word) > 1 and word[-1] in ".," and word[-2].isascii() and word[-2].isalpha():
            return self.word(word[:-1]) + self.marks[word[-1]]
        if word.isascii() and word.isalpha():
            return array("I", [t.id for t in self.model.tokenize(word.lower())]).tobytes()
        if word.isalpha() and word.islower() and unicodedata.is_normalized("NFC", word):
            # One piece of letters that normalising leaves alone: the model can take it at once.
            spelled = word.encode().decode("latin-1").translate(self.byte_letters)
            return array("I", [t.id for t in self.model.tokenize(spelled)]).tobytes()
        return self.ids(word)

    def _lowered(self, texts: pa.Array) -> pa.Array:
        """``texts`` with A-Z in lower case, as the tokenizer reads them, unless they may hold special tokens."""
        _, bounds, data = texts.buffers()
        first, last = np.frombuffer(bounds, np.int32)[[texts.offset, texts.offset + len(texts)]].tolist() if len(texts) else (0, 0)
        lowered = data.slice(first, last - first).to_pybytes().lower() if last > first else b""
        if any(token in lowered for token in self.special):
            return texts
        ends = np.frombuffer(bounds, np.int32)[texts.offset :][: len(texts) + 1] - first if len(texts) else np.zeros(1, np.int32)
        return pa.StringArray.from_buffers(len(texts), pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(lowered))

    def _hashed(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Two hashes of each word, and whether it is short enough to be kept."""
        bounds = np.frombuffer(words.buffers()[1], np.int32)[words.offset : words.offset + len(words) + 1]
        sizes = np.diff(bounds)
        place = np.arange(bounds[0], bounds[-1]) - np.repeat(bounds[:-1], sizes)
        letters = np.frombuffer(words.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]].astype(np.uint64) + np.uint64(1)
        hashes = []
        for factors in self.factors:
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(letters * factors[np.minimum(place, LONGEST_KEPT - 1)])])
            hashes.append(sums[bounds[1:] - bounds[0]] - sums[bounds[:-1] - bounds[0]])
        return *hashes, sizes < LONGEST_KEPT

    def _known(self, hashes: np.ndarray, checks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's place among the kept ones, and whether it really is there."""
        at = np.searchsorted(self.hashes, hashes)
        inside = np.minimum(at, max(len(self.hashes) - 1, 0))
        if not len(self.hashes):
            return at, np.zeros(len(hashes), dtype=bool)
        return inside, (self.hashes[inside] == hashes) & (self.checks[inside] == checks)

    def _spans(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """An array of ids, and where in it each word's ids begin and how many they are."""
        if not len(words):
            return self.flat, np.empty((0, 2), np.int64)
        if len(self.hashes) > self.kept:
            self._forget()
        hashes, checks, short = self._hashed(words)
        at, known = self._known(hashes, checks)
        known &= short
        new = np.flatnonzero(~known)
        found = [self.word(w) for w in words.take(pa.array(new)).to_pylist()]
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        flat = np.concatenate([self.flat, np.frombuffer(b"".join(found), np.uint32)])
        spans = np.empty((len(words), 2), np.int64)
        spans[known] = self.spans[at[known]]
        spans[new] = np.stack([len(self.flat) + np.cumsum(sizes) - sizes, sizes], axis=1)
        kept = new[short[new]]
        kept = kept[np.argsort(hashes[kept])]
        places = np.searchsorted(self.hashes, hashes[kept])
        self.hashes = np.insert(self.hashes, places, hashes[kept])
        self.checks = np.insert(self.checks, places, checks[kept])
        self.spans = np.insert(self.spans, places, spans[kept], axis=0)
        self.flat = flat
        return flat, spans

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where each text begins in it (and the last one ends)."""
        texts = texts.fill_null("")
        if not self.by_word:
            found = [self.ids(t) for t in texts.to_pylist()]
            return np.frombuffer(b"".join(found), np.uint32), np.cumsum([0, *map(len, found)]) // 4
        words = pc.ascii_split_whitespace(self._lowered(texts))
        coded = words.flatten().dictionary_encode()
        flat, spans = self._spans(coded.dictionary)
        starts, lengths = spans[coded.indices.to_numpy()].T
        ends = np.cumsum(lengths)
        shift = np.repeat((starts - (ends - lengths)).astype(np.int32), lengths)
        ids = flat[shift + np.arange(len(shift), dtype=np.int32)]
        bounds = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(pc.list_value_length(words).to_numpy())])]
        return ids, bounds


def text_slices(texts: pa.Array, size: int = 1_000_000) -> Iterator[tuple[int, pa.Array]]:
    """Runs of rows of about ``size`` bytes (a longer text comes alone), each with its first row's number."""
    ends = np.cumsum(pc.binary_length(texts.fill_null("")).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(texts):
        done = ends[first - 1] if first else 0
        after = max(first + 1, int(np.searchsorted(ends, done + size, side="right")))
        yield first, texts.slice(first, after - first)
        first = after


@functools.lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    """This worker's tokenizer for ``path``, kept from task to task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordIds(path)


def token_batches(
    batches: Iterator[pa.RecordBatch], tokenizer: str, kept: Sequence[str] = ("doc_id",), end_id: int = END_ID
) -> Iterator[pa.RecordBatch]:
    """The columns ``kept`` and ``ids``: each text's token ids and the end id, as little-endian unsigned 32-bit integers."""
    words = word_ids(tokenizer)
    for batch in batches:
        for first, texts in text_slices(batch["text"]):
            ids, bounds = words.encode(texts)
            ids = np.insert(ids, bounds[1:], end_id)
            ends = (bounds + np.arange(len(bounds))) * 4
            column = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(texts), [None, pa.py_buffer(ends), pa.py_buffer(ids.astype("<u4"))]
            )
            yield pa.record_batch([*(batch[c].slice(first, len(texts)) for c in kept), column.cast(pa.binary())], [*kept, "ids"])


def tokenized(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id, ids`` as :func:`token_batches` gives them.

    A null or empty text has the end id alone.  Repeated rows stay; other columns are left out.
    """
    columns = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return columns.mapInArrow(lambda batches: token_batches(batches, tokenizer), "doc_id long, ids binary")
