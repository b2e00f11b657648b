"""Tokenizing texts word by word, each distinct word once per Python worker.

For tokenizers whose tokens never span white space, a text's ids are those of
its words in a row. Words repeat, so most texts need table lookups only.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import chain, islice
from unicodedata import is_normalized

#: Words, or stems of words, that a worker remembers as used lately, and texts whose new words are encoded together.
_LIMIT, _TOGETHER = 250_000, 100
#: Punctuation and symbols that may follow a word's letters.
_BEHIND = ".,;:!?#*$%&|<>()[]\"'"


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class Memory:
    """Values made once for each key that is in use; keys unused while ``limit`` others came are forgotten."""

    def __init__(self, make: Callable[[list], Iterable[bytes]], limit: int = _LIMIT) -> None:
        self._make, self._limit, self._recent, self._older = make, limit, {}, {}

    def holding(self, keys: set) -> dict:
        """A dictionary with the values of ``keys``, valid until the next call."""
        new = keys.difference(self._recent)
        if len(self._recent) + len(new) > self._limit:
            self._recent, self._older, new = {}, self._recent, keys
        unknown = list(new.difference(self._older))
        self._recent.update((k, self._older[k]) for k in new.difference(unknown))
        self._recent.update(zip(unknown, self._make(unknown)))
        return self._recent


class WordEncoder:
    """Token ids of words as little-endian unsigned 32-bit numbers, from a function that encodes many words."""

    def __init__(self, encode: Callable[[list[str]], Iterable[bytes]]) -> None:
        self._words = Memory(lambda new: encode([w.decode("utf-8", "replace") for w in new]))

    def texts(self, texts: Iterable[bytes]) -> Iterator[tuple[list[bytes], bytes]]:
        """Words and ids of each text; bytes that aren't UTF-8 count as replacement characters."""
        texts = iter(texts)
        while part := [t.split() for t in islice(texts, _TOGETHER)]:
            known = self._words.holding(set(chain.from_iterable(part)))
            for words in part:
                yield words, b"".join(map(known.__getitem__, words))


@cache
def word_bpe(path: str) -> WordEncoder:
    """Encoder for a ``tokenizers`` file that lower-cases and splits letters from punctuation; special tokens are not added.

    Most words are letters with perhaps some punctuation behind them. Their
    letters skip the tokenizer's normalizing and splitting, which take longer than the encoding.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker for each core
    from tokenizers import Tokenizer, pre_tokenizers

    whole, letters = Tokenizer.from_file(path), Tokenizer.from_file(path)
    letters.normalizer = None
    letters.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)

    def memory(tokenizer: Tokenizer) -> Memory:
        return Memory(lambda texts: (_packed(e.ids) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)))

    # The same letters come with many kinds of punctuation and capitals.
    stems, others = memory(letters), memory(whole)

    def encode(words: list[str]) -> Iterator[bytes]:
        split = []
        for word in words:
            stem = word.rstrip(_BEHIND)
            lower = stem.lower()
            plain = stem.isalpha() and (stem.isascii() or stem == lower and is_normalized("NFC", stem))
            split.append((lower, word[len(stem) :]) if plain else ("", word))
        first, second = stems.holding({s for s, _ in split}), others.holding({r for _, r in split})
        return (first[s] + second[r] for s, r in split)

    return WordEncoder(encode)


@cache
def sentence_pieces(path: str):
    """The ``sentencepiece`` model in a file."""
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=path)


@cache
def word_pieces(path: str) -> WordEncoder:
    """Encoder for a ``sentencepiece`` file; every word is encoded as one that follows a space."""
    return WordEncoder(lambda words: map(_packed, sentence_pieces(path).encode(words, num_threads=1)))
