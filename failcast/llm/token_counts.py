"""Token counts under a unigram model of a public vocabulary, without tokenizing any text twice.

The likeliest segmentation of a word is found by dynamic programming over its
prefixes. Words are kept in a trie whose nodes hold the best score and token count
of their prefix, so words that begin alike share the work, and a known word is one look-up.
"""

from __future__ import annotations

import math
import os
from collections.abc import Callable
from functools import cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from failcast.llm.tables import text_bytes
from failcast.llm.words import sentence_pieces
from failcast.session import ship_package

_SPACE = "▁"
_NODES = 2_000_000


def piece_scores(pieces: list[str]) -> dict[str, float]:
    """Log-probabilities for pieces listed from the most frequent, by Zipf's law."""
    total = math.log(sum(1 / rank for rank in range(1, len(pieces) + 1)))
    return {piece: -math.log(rank) - total for rank, piece in enumerate(pieces, 1)}


class PrefixCounts:
    """Token counts of words, from a trie of all words seen.

    A character that no piece covers costs a token for each of its UTF-8
    bytes, each as unlikely as the rarest piece.
    """

    def __init__(self, scores: dict[str, float], most_nodes: int = _NODES) -> None:
        self._scores, self._most = scores, most_nodes
        self._longest = max(map(len, scores), default=1)
        self._rarest = min(scores.values(), default=-1.0)
        self._clear()

    def _clear(self) -> None:
        self._root: tuple[float, int, dict] = (0.0, 0, {})
        self._counts: dict[bytes, int] = {}
        self._size = 0

    def count(self, word: bytes) -> int:
        """Tokens in the likeliest segmentation of ``word`` after a space."""
        known = self._counts.get(word)
        if known is None:
            if self._size > self._most:
                self._clear()
            known = self._counts[word] = self._insert(_SPACE + word.decode("utf-8", "replace"))
        return known

    def _insert(self, word: str) -> int:
        path = [self._root]
        for end, char in enumerate(word, 1):
            node = path[-1][2].get(char)
            if node is None:
                n_bytes = len(char.encode())
                best, fewest = path[-1][0] + n_bytes * self._rarest, path[-1][1] + n_bytes
                for start in range(max(end - self._longest, 0), end):
                    score = self._scores.get(word[start:end])
                    if score is not None:
                        score, count = path[start][0] + score, path[start][1] + 1
                        # Of equally likely segmentations the one with fewer tokens counts.
                        if score > best or score == best and count < fewest:
                            best, fewest = score, count
                node = path[-1][2][char] = (best, fewest, {})
                self._size += 1
            path.append(node)
        return path[-1][1]


@cache
def counter(path: str) -> Callable[[bytes], int]:
    """A worker's word counter for the vocabulary of a ``sentencepiece`` file."""
    model = sentence_pieces(path)
    skipped = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_byte(i)
    return PrefixCounts(piece_scores([model.id_to_piece(i) for i in range(model.vocab_size()) if not skipped(i)])).count


def count_tokens(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens`` of every document's whole text.

    Empty and NULL texts have none. Repeated rows each get a row; other columns
    are ignored. Nothing is shuffled. ``model_path`` must exist on every executor and
    defaults to the SentencePiece model in the folder that TOKENIZER_DIR names.
    """
    ship_package(docs.sparkSession)
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    @F.pandas_udf("n_words long, n_tokens long")
    def count(texts: pd.Series) -> pd.DataFrame:
        of_word = counter(path)
        words = map(bytes.split, texts)
        return pd.DataFrame([(len(w), sum(map(of_word, w))) for w in words], columns=["n_words", "n_tokens"])

    return docs.select("doc_id", count(text_bytes(docs)).alias("found")).select("doc_id", "found.*")
