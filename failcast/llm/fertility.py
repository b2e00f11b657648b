"""Quality rules on how well a public tokenizer's vocabulary fits a text.

Natural text in a language that the vocabulary covers takes few tokens for its
characters, hardly any single-byte tokens, and many different tokens. Garbled,
encoded or endlessly repeated text doesn't. What is normal depends on the
script, so each script has its own bands, and on the language: a text's tokens per word and
per character are held against the median of its language in the corpus.
Simple rules on length and repetition come first.
"""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from failcast.llm.tables import join_spread, stored, text_bytes
from failcast.llm.words import sentence_pieces, word_pieces
from failcast.session import ship_package

#: First bytes of the UTF-8 characters of each script; Latin is what is left.
LEAD_BYTES = {
    "greek": range(0xCD, 0xD0), "cyrillic": range(0xD0, 0xD4), "hebrew": range(0xD6, 0xD8), "arabic": range(0xD8, 0xDC),
    "indic": range(0xE0, 0xE2), "east_asian": range(0xE3, 0xEE),
}
#: For each script: least and most characters per token, greatest share of byte tokens, least token entropy in bits.
BANDS = {
    "latin": (1.3, 8.0, 0.10, 3.5),
    "greek": (0.7, 4.0, 0.30, 3.0),
    "cyrillic": (1.2, 7.0, 0.15, 3.5),
    "hebrew": (0.6, 4.0, 0.30, 3.0),
    "arabic": (0.6, 4.0, 0.30, 3.0),
    "indic": (0.3, 4.0, 0.90, 2.5),
    "east_asian": (0.3, 3.0, 0.80, 3.0),
}
#: How many times its language's median number of tokens a text may take for its words and for its characters.
MOST_TOKENS = 1.5
#: Symbols per word from which a text is reported to have many; text has hardly any, markup and table remains have.
MOST_SYMBOLS = 0.5
_SYMBOLS = b"#*$%&|<>"
#: Bytes of a UTF-8 character after its first.
_CONTINUED = bytes(range(0x80, 0xC0))
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MEASURES = ("chars_per_token", "byte_share", "token_entropy")


def script_of(text: bytes) -> str:
    """The script of most letters, judged by the characters' first bytes."""
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    letters = {name: int(counts[leads.start : leads.stop].sum()) for name, leads in LEAD_BYTES.items()}
    letters["latin"] = int(counts[65:91].sum() + counts[97:123].sum() + counts[0xC3:0xCA].sum())
    return max(letters, key=letters.get) if any(letters.values()) else "latin"


def repeated_words(words: list[bytes], size: int = 3) -> int:
    """Words that lie in a run of ``size`` words that the text has twice or more."""
    runs = list(zip(*(words[i:] for i in range(size))))
    counts = Counter(runs)
    if len(counts) == len(runs):
        return 0
    again = np.fromiter((counts[r] > 1 for r in runs), bool, len(runs))
    inside = np.zeros(len(words), bool)
    for i in range(size):
        inside[i : i + len(runs)] |= again
    return int(inside.sum())


def simple_counts(text: bytes, words: list[bytes]) -> tuple[int, ...]:
    """The values named in :data:`COUNTS`."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    chars = sum(map(len, words)) - (len(text) - len(text.translate(None, _CONTINUED)))
    return len(words), chars, len(text) - len(text.translate(None, _SYMBOLS)), len(lines) - len(set(lines)), repeated_words(words)


def fertility(n_chars: int, ids: np.ndarray, byte_ids: np.ndarray) -> tuple[float, float, float]:
    """The values named in :data:`MEASURES`; all 0 without tokens."""
    if not len(ids):
        return 0.0, 0.0, 0.0
    counts = np.bincount(ids)
    used = counts[counts > 0] / len(ids)
    return n_chars / len(ids), float(counts[byte_ids[byte_ids < len(counts)]].sum() / len(ids)), float(-(used * np.log2(used)).sum())


def measure_documents(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """``doc_id``, ``language``, the :data:`COUNTS`, ``script``, the :data:`MEASURES` and ``tokens_per_word`` of every whole text."""
    ship_package(docs.sparkSession)
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    fields = [f"{c} long" for c in COUNTS] + ["script string"] + [f"{c} double" for c in MEASURES]

    @F.pandas_udf(", ".join(fields))
    def measure(texts: pd.Series) -> pd.DataFrame:
        model = sentence_pieces(path)
        byte_ids = np.array([i for i in range(model.vocab_size()) if model.is_byte(i)], np.int64)
        rows = []
        for text, (words, ids) in zip(texts, word_pieces(path).texts(texts)):
            counts = simple_counts(text, words)
            rows.append((*counts, script_of(text), *fertility(counts[1], np.frombuffer(ids, "<u4"), byte_ids)))
        return pd.DataFrame(rows, columns=[*COUNTS, "script", *MEASURES])

    language = (F.lower(F.coalesce(docs["lang"].cast("string"), F.lit(""))) if "lang" in docs.columns else F.lit("")).alias("language")
    measured = docs.select("doc_id", language, measure(text_bytes(docs)).alias("found")).select("doc_id", "language", "found.*")
    n_tokens = F.try_divide("word_chars", "chars_per_token")
    return measured.withColumn("tokens_per_word", F.coalesce(F.try_divide(n_tokens, "n_words"), F.lit(0.0)))


def judge_documents(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Measures and verdict of every document.

    ``base_failed`` is true for texts with fewer than 50 words or with over
    half of them in repeated runs. ``kept`` is true for the others if the tokenizer's
    measures lie in their script's bands and they take at most :data:`MOST_TOKENS` times as
    many tokens as is usual in their language (``lang``, if there is such a column), which all documents
    that pass the simple rules define. ``many_symbols`` is for information. Empty and NULL texts
    fail. Repeated rows each get a row; other columns are ignored. ``model_path`` must exist on every
    executor and defaults to the SentencePiece model in the folder that TOKENIZER_DIR names.
    """
    measured = stored(measure_documents(docs, model_path), "tokenizer-measures")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    within = F.lit(False)
    for script, (least, most, byte_share, entropy) in BANDS.items():
        fits = F.col("chars_per_token").between(least, most) & (F.col("byte_share") <= byte_share) & (F.col("token_entropy") >= entropy)
        within = within | ((F.col("script") == script) & fits)
    group = ["language", "script"]
    usual = measured.where(~failed).groupBy(*group).agg(
        F.percentile_approx("tokens_per_word", 0.5).alias("usual_per_word"), F.percentile_approx("chars_per_token", 0.5).alias("usual_chars")
    )
    normal = (F.col("tokens_per_word") <= MOST_TOKENS * F.col("usual_per_word")) & (MOST_TOKENS * F.col("chars_per_token") >= F.col("usual_chars"))
    judged = join_spread(measured, usual, group).withColumn("base_failed", failed).withColumn("kept", ~failed & within & F.coalesce(normal, F.lit(True)))
    many = (F.col("n_symbols") > MOST_SYMBOLS * F.col("n_words")).alias("many_symbols")
    return judged.select("doc_id", *COUNTS, "base_failed", "kept", "script", *MEASURES, "tokens_per_word", many)
