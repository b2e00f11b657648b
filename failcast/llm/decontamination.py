"""Training documents that hold benchmark passages, exact or edited.

Each benchmark passage is searched by its rare word n-grams: those that few other
passages have, and in any case its rarest ones. How often documents have them doesn't matter, so a copy that very many
documents share is still found. Where a seed occurs in a document, Smith-Waterman alignment scores the surrounding
words against the whole passage, which tolerates replaced, added and missing
words. Surroundings that have too few of the passage's words for the least score
aren't aligned.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from failcast.llm.tables import match_documents, text_bytes, text_key
from failcast.session import ship_package

MATCH, MISMATCH, GAP = 2, -1, 1
#: Passages that may share a seed, and the share of a passage's n-grams, rarest first, that are seeds however common they are.
COMMON, ALWAYS = 30, 0.25
_SPACES = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(256))


def words_of(text: bytes) -> list[bytes]:
    """Words without punctuation, with A-Z as a-z."""
    return text.lower().translate(_SPACES).split()


def align(item: np.ndarray, window: np.ndarray) -> tuple[int, int]:
    """Best local alignment of two arrays of word numbers: its score and its end in ``window``.

    Words numbered 0 match nothing. One row of the score table is computed at a time.
    """
    steps = GAP * np.arange(len(window) + 1)
    row = np.zeros(len(window) + 1, np.int64)
    best, end = 0, 0
    for word in item:
        new = np.maximum(row - GAP, 0)
        new[1:] = np.maximum(new[1:], row[:-1] + np.where((window == word) & (window > 0), MATCH, MISMATCH))
        row = np.maximum.accumulate(new + steps) - steps  # gaps along the window
        if row.max() > best:
            best, end = int(row.max()), int(row.argmax())
    return best, end


def highest_score(item: np.ndarray, window: np.ndarray) -> int:
    """A score that no alignment of the two exceeds: every word of ``window`` that ``item`` has counts as a match."""
    total = np.cumsum(np.r_[0, np.where(np.isin(window, item), MATCH, max(MISMATCH, -GAP))])
    return int((total - np.minimum.accumulate(total)).max())


class PassageIndex:
    """The rare n-grams of some benchmark passages and where they occur in them."""

    def __init__(self, items: list[tuple[object, bytes]], seed_words: int) -> None:
        self.n = seed_words
        self.ids, texts = zip(*items) if items else ((), ())
        split = [words_of(t) for t in texts]
        self.vocabulary = {w: i for i, w in enumerate(sorted({w for ws in split for w in ws}), 1)}
        self.items = [self.numbers(ws) for ws in split]
        grams = [self.grams(x) for x in self.items]
        distinct = np.concatenate([*map(np.unique, grams), np.zeros(0, np.int64)])
        keys, passages = np.unique(distinct, return_counts=True)
        places = []
        for item, codes in enumerate(grams):
            shared = passages[np.searchsorted(keys, codes)]
            rarest = np.argsort(shared, kind="stable")[: -int(-ALWAYS * len(codes) // 1)]
            seeds = np.union1d(np.flatnonzero(shared <= COMMON), rarest).astype(int)
            places += [(int(codes[at]), item, at) for at in seeds.tolist()]
        self.keys = np.unique(np.array([code for code, _, _ in places], np.int64))
        self.places: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for key, (_, item, at) in zip(np.searchsorted(self.keys, [code for code, _, _ in places]).tolist(), places):
            self.places[key].append((item, at))

    def numbers(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.vocabulary.get, words, repeat(0)), np.int64, len(words))

    def grams(self, numbers: np.ndarray) -> np.ndarray:
        """One number for each n-gram; those with an unknown word get -1. Wrapped numbers are harmless: alignment decides."""
        count = max(len(numbers) - self.n + 1, 0)
        codes, known = np.zeros(count, np.int64), np.ones(count, bool)
        for i in range(self.n):
            part = numbers[i : i + count]
            codes = codes * (len(self.vocabulary) + 1) + part
            known &= part > 0
        return np.where(known, codes, -1)

    def find(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in a document at which a known n-gram starts, and that n-gram's place in ``keys``."""
        codes = self.grams(numbers)
        at = np.flatnonzero(codes >= 0)
        if not len(at) or not len(self.keys):
            return at[:0], at[:0]
        key = np.searchsorted(self.keys, codes[at]).clip(max=len(self.keys) - 1)
        hit = self.keys[key] == codes[at]
        return at[hit], key[hit]

    def matches(self, text: bytes, least: float) -> Iterator[tuple[object, float, int, int]]:
        """Passages that ``text`` holds: id, score, and the words of the text between which it lies."""
        numbers = self.numbers(words_of(text))
        windows: dict[int, list[list[int]]] = defaultdict(list)
        for position, key in zip(*(x.tolist() for x in self.find(numbers))):
            for item, at in self.places.get(key, ()):
                size = len(self.items[item])
                start, stop = max(position - at - size // 4, 0), position - at + size + size // 4 + 1
                if windows[item] and start <= windows[item][-1][1]:
                    last = windows[item][-1]
                    last[:] = min(start, last[0]), max(stop, last[1])
                else:
                    windows[item].append([start, stop])
        for item, spans in windows.items():
            size = len(self.items[item])
            likely = [(a, b) for a, b in spans if highest_score(self.items[item], numbers[a:b]) >= least * MATCH * size]
            score, end = max(((s, a + e) for a, b in likely for s, e in [align(self.items[item], numbers[a:b])]), default=(-1, 0))
            if score >= least * MATCH * size:
                yield self.ids[item], score / (MATCH * size), max(end - size, 0), end


def find_passages(
    docs: DataFrame, benchmark: DataFrame, seed_words: int = 3, least: float = 0.5, block_bytes: int = 16_000_000
) -> DataFrame:
    """Pairs of documents and the benchmark passages (``item_id``, ``text``) that they hold.

    Returns ``doc_id``, ``text_key``, ``item_id``, ``score`` (share of the best
    possible alignment score, at least ``least``), and ``first_word`` and
    ``end_word``, about where the best copy lies. Passages with fewer than
    ``seed_words`` words, empty and NULL ones match nothing. Repeated documents
    each get their rows, repeated passages count once.

    The passages go to the tasks in blocks of about ``block_bytes``, so a benchmark of
    any size can be searched; the documents are read once for each block and
    never shuffled.
    """
    ship_package(docs.sparkSession)
    texts = docs.select("doc_id", text_key(docs).alias("text_key"), text_bytes(docs).alias("text"))
    items = benchmark.where("text is not null").select("item_id", F.col("text").cast("binary").alias("text")).distinct()
    blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_bytes
    schema = texts.select("doc_id", "text_key", F.lit(0.0).alias("score"), F.lit(0).alias("first_word"), F.lit(0).alias("end_word")).schema
    schema.add(items.schema["item_id"])

    def search(block: int) -> DataFrame:
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()  # about block_bytes
        shared = docs.sparkSession.sparkContext.broadcast(PassageIndex([(r[0], bytes(r[1])) for r in rows], seed_words))

        def match(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            index = shared.value
            for batch in batches:
                found = [
                    (doc, key, score, first, end, item)
                    for doc, key, text in zip(batch["doc_id"], batch["text_key"], batch["text"])
                    for item, score, first, end in index.matches(text, least)
                ]
                yield pd.DataFrame(found, columns=schema.names)

        return texts.mapInPandas(match, schema)

    found = reduce(DataFrame.union, map(search, range(blocks)))
    return found.select("doc_id", "text_key", "item_id", "score", "first_word", "end_word")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage, with their columns unchanged."""
    return match_documents(docs, find_passages(docs, benchmark), "left_anti")
