"""Phrases whose words occur together far more often than apart, mined as relations.

The occurrences of phrases of one length are a stored relation, sorted by text
and place. Occurrences at adjacent places of a piece of text merge into those of
the next length, which are counted as groups; only the occurrences of frequent
groups are kept for the length after. A text's occurrences are one row, so merging
needs no shuffle, and only counts leave the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from failcast.llm.tables import join_spread, stored, text_bytes
from failcast.session import ship_package

SEED = 42
#: Bits of the filter that marks frequent phrases; it has this size for any corpus. A bucket is what Spark's bitmaps hold.
FILTER_BITS, _BUCKET = 1 << 27, 1 << 15
#: Places that a task counts together, and words that it remembers.
_TOGETHER, _LIMIT = 400_000, 150_000
_BORDER = b"\xff"  # UTF-8 never has this byte
_MARKED = bytes(255 if b in b".,;:!?\n\x0b\x0c\r" else b for b in range(256))


@contextmanager
def few_texts_together(spark: SparkSession, texts: int = 1000) -> Iterator[None]:
    """Until the end, hand texts to Python in smaller batches: their occurrences are larger than the texts."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, texts)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def occurrences(docs: DataFrame, attempt: int) -> DataFrame:
    """The relation of single words, stored: ``language``, ``n_words``, ``places`` and ``new_words`` of each text.

    ``places`` has a 64-bit number for each word in order and a 0 at each border of a piece.
    ``new_words`` are those that no earlier text of the same task had.
    """

    columns = ["language", "n_words", "places", "new_words"]

    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[bytes, dict[bytes, int]] = {}  # of each language
        for batch in batches:
            rows, size = [], 0
            for language, text in zip(batch["language"], batch["text"]):
                if size >= _TOGETHER:
                    yield pd.DataFrame(rows, columns=columns)
                    rows, size = [], 0
                words = text.lower().translate(_MARKED).replace(_BORDER, b" \xff ").replace(b"\t", b" ").split(b" ")
                numbers = known.setdefault(language, {b"": 0, _BORDER: 0})
                new = set(words).difference(numbers)
                if sum(map(len, known.values())) + len(new) > _LIMIT:
                    known.clear()
                    numbers = known.setdefault(language, {b"": 0, _BORDER: 0})
                    new = set(words).difference(numbers)
                for word in new:
                    numbers[word] = xxhash.xxh64_intdigest(b"%d %b %b" % (attempt, language, word), SEED)
                # Empty strings lie between spaces: they are no places.
                found = np.fromiter((numbers[w] for w in words if w), np.uint64)
                rows.append((language, int(np.count_nonzero(found)), np.append(found, np.uint64(0)).tobytes(), b" ".join(new)))
                size += len(found)
            yield pd.DataFrame(rows, columns=columns)

    return stored(docs.mapInPandas(listed, "language binary, n_words long, places binary, new_words binary"), "word-occurrences")


def _columns(length: int) -> list[str]:
    return [f"w{i}" for i in range(length)]


def _slot(parts: list) -> object:
    """A phrase's bit in the filter, from its words' numbers: the same for columns and for arrays."""
    shift = (lambda x, n: F.shiftright(x, n)) if isinstance(parts[0], Column) else (lambda x, n: x >> n)
    both = lambda a, b: a.bitwiseXOR(b) if isinstance(a, Column) else a ^ b
    mixed = reduce(both, (shift(p, 7 * i) for i, p in enumerate(parts)))
    return mixed.bitwiseAND(FILTER_BITS - 1) if isinstance(mixed, Column) else mixed & (FILTER_BITS - 1)


def frequent_filter(phrases: DataFrame, length: int) -> np.ndarray:
    """Bits that are set for all ``phrases``. Others may share them, so it saves work and decides nothing."""
    slots = phrases.select(_slot([F.col(c) for c in _columns(length)]).alias("slot"))
    buckets = slots.groupBy(F.shiftright("slot", 15).alias("bucket")).agg(F.bitmap_construct_agg(F.col("slot").bitwiseAND(_BUCKET - 1)).alias("bits"))
    bits = np.zeros((FILTER_BITS // _BUCKET, _BUCKET // 8), np.uint8)
    for bucket, part in buckets.collect():  # at most as many as the filter's size allows
        bits[bucket] = np.frombuffer(part, np.uint8)
    return bits.reshape(-1)


def _kept(places: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """``places`` (a row each, a column for each word of the phrase) with zeros where the phrase isn't in the filter."""
    slot = _slot(list(places.T))
    marked = (bits[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1
    return np.where((marked == 1)[:, None], places, 0)


def merged(places: np.ndarray) -> np.ndarray:
    """Phrases one word longer, from phrases at adjacent places; the last place starts none."""
    longer = np.zeros((len(places), places.shape[1] + 1), np.int64)
    both = (places[:-1, 0] != 0) & (places[1:, 0] != 0)
    longer[:-1][both] = np.hstack([places[:-1], places[1:, -1:]])[both]
    return longer


def _counted(places: np.ndarray) -> pa.RecordBatch:
    """How often each phrase occurs, holes left out."""
    places = places[places[:, 0] != 0]
    code = np.zeros(len(places), np.int64)
    for column in places.T:
        # Numbers from 0 stand for what was seen so far, so that a pair of them fits into one number.
        values, of = np.unique(column, return_inverse=True)
        code = np.unique(code * len(values) + of, return_inverse=True)[1]
    _, first, n = np.unique(code, return_index=True, return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(c) for c in (*places[first].T, n)], [*_columns(places.shape[1]), "n"])


def _content(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The places of all texts of a batch in a row, without a copy, and where each text begins and ends."""
    if not len(column):
        return np.zeros((0, width), np.int64), np.zeros(1, np.int64)
    kind = np.int64 if pa.types.is_large_binary(column.type) else np.int32
    borders = np.frombuffer(column.buffers()[1], kind)[column.offset : column.offset + len(column) + 1].astype(np.int64) // 8
    places = np.frombuffer(column.buffers()[2], np.int64, borders[-1] - borders[0], 8 * borders[0])
    return places.reshape(-1, width), (borders - borders[0]) // width


def count_phrases(relation: DataFrame, length: int, bits=None) -> DataFrame:
    """Occurrences ``n`` of the phrases of ``length`` words that merge from the ``relation`` of one word less.

    Without ``bits`` (a broadcast filter) the relation's own phrases are counted.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, _ = _content(batch.column(0), length if bits is None else length - 1)
            for at in range(0, len(places), _TOGETHER):
                if bits is None:
                    yield _counted(places[at : at + _TOGETHER])
                else:
                    # One place more, as the last one starts no phrase.
                    yield _counted(merged(_kept(places[at : at + _TOGETHER + 1], bits.value)))

    columns = _columns(length)
    found = relation.select("places").mapInArrow(counted, ", ".join(f"{c} long" for c in [*columns, "n"]))
    return found.groupBy(*columns).agg(F.sum("n").alias("n"))


def extended(relation: DataFrame, length: int, shorter, longer) -> DataFrame:
    """The relation of phrases of ``length`` words, stored: merged from those in ``shorter``, without those not in ``longer``."""

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, borders = _content(batch.column(0), length - 1)
            first = 0
            while first < len(borders) - 1:
                # As many whole texts as are handled together, or one longer one.
                end = max(int(np.searchsorted(borders, borders[first] + _TOGETHER, side="right")) - 1, first + 1)
                longer_places = _kept(merged(_kept(places[borders[first] : borders[end]], shorter.value)), longer.value)
                at = borders[first : end + 1] - borders[first]
                texts = [longer_places[a:b].tobytes() for a, b in zip(at[:-1], at[1:])]
                yield pa.RecordBatch.from_arrays([pa.array(texts, pa.binary())], ["places"])
                first = end

    return stored(relation.select("places").mapInArrow(extend, "places binary"), "phrase-occurrences")


def _words(relation: DataFrame, attempt: int) -> DataFrame:
    """Every distinct word with its number: ``language``, ``phrase``, ``w0``."""
    found = relation.where("length(new_words) > 0").select("language", F.explode(F.split(F.col("new_words").cast("string"), " ")).alias("phrase")).distinct()
    key = F.concat(F.lit(f"{attempt} ").cast("binary"), "language", F.lit(b" "), F.col("phrase").cast("binary"))
    return found.select(F.col("language").cast("string").alias("language"), "phrase", F.xxhash64(key).alias("w0"))


def frequent_phrases(docs: DataFrame, longest: int, least: int) -> tuple[dict[int, DataFrame], DataFrame]:
    """Phrases of each length up to ``longest`` that occur at least ``least`` times, and each language's number of words.

    A table has the words' numbers ``w0``, ``w1`` and so on, and ``n``; that of single words also ``language`` and ``phrase``.
    """
    spark = docs.sparkSession
    for attempt in count():
        relation = occurrences(docs, attempt)
        words = stored(_words(relation, attempt), "words")
        # Two words hardly ever share a number; if they do, all words get new ones.
        if words.groupBy("w0").count().where("count > 1").isEmpty():
            break
    totals = relation.groupBy(F.col("language").cast("string").alias("language")).agg(F.sum("n_words").alias("n_language"))
    tables = {1: stored(count_phrases(relation, 1).where(F.col("n") >= least).join(words, "w0"), "frequent-phrases")}
    shorter = spark.sparkContext.broadcast(frequent_filter(tables[1], 1))
    for length in range(2, longest + 1):
        tables[length] = stored(count_phrases(relation, length, shorter).where(F.col("n") >= least), "frequent-phrases")
        if length < longest:
            longer = spark.sparkContext.broadcast(frequent_filter(tables[length], length))
            relation, shorter = extended(relation, length, shorter, longer), longer
    return tables, totals


def find_collocations(docs: DataFrame, longest: int = 3, least: int = 10, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by how strongly their words belong together.

    Words are what spaces and tabs separate, A-Z as a-z; phrases never cross one of
    ``. , ; : ! ?`` or a line's end. A phrase of 2 to ``longest`` words that occurs ``a`` times, at
    least ``least``, scores floor(1,000,000 a a / (l r)), where l and r count its first part and
    the rest, at the cut where that is lowest (the first of equals). A phrase is left out if a
    longer one that holds it occurs at least half as often.

    Returns ``lang`` (``und`` for NULL), ``rank`` (by score, then frequency, then
    phrase), ``phrase``, ``a``, ``l``, ``r``, ``n`` (the language's words) and ``score``. NULL and empty
    texts have no words; repeated rows count each time; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).cast("binary").alias("language"), text_bytes(docs).alias("text"))
    with few_texts_together(docs.sparkSession):
        tables, totals = frequent_phrases(texts, longest, least)
    named, scored = {1: tables[1]}, []
    for length in range(2, longest + 1):
        columns = _columns(length)
        rows = tables[length]
        for cut in range(1, length):
            for part, own, name in ((columns[:cut], named[cut], "l"), (columns[cut:], named[length - cut], "r")):
                sides = [F.col(old).alias(new) for old, new in zip(_columns(len(part)), part)]
                rows = join_spread(rows, own.select(*sides, F.struct("n", "phrase", "language").alias(f"{name}{cut}")), part, copies=4)
        cuts = [
            F.struct(
                F.expr(f"(1000000 * cast(n as decimal(19,0)) * cast(n as decimal(19,0))) div (cast(l{k}.n as decimal(19,0)) * cast(r{k}.n as decimal(19,0)))").alias("score"),
                F.lit(k).alias("cut"), F.col(f"l{k}.n").alias("l"), F.col(f"r{k}.n").alias("r"),
            )
            for k in range(1, length)
        ]
        phrase = F.concat_ws(" ", f"l{length - 1}.phrase", f"r{length - 1}.phrase")
        best = F.array_min(F.array(*cuts)).alias("best")
        named[length] = stored(rows.select(*columns, "n", phrase.alias("phrase"), F.col("l1.language").alias("language"), best), "scored-phrases")
    for length in range(2, longest + 1):
        rows, columns = named[length], _columns(length)
        if length < longest:
            inner = [
                tables[length + 1].select(*(F.col(f"w{i + shift}").alias(f"w{i}") for i in range(length)), F.col("n").alias("longer")) for shift in (0, 1)
            ]
            around = inner[0].union(inner[1]).groupBy(*columns).agg(F.max("longer").alias("longer"))
            rows = rows.join(around, columns, "left").where(F.coalesce(2 * F.col("longer") < F.col("n"), F.lit(True)))
        scored.append(rows.select("language", "phrase", F.col("n").alias("a"), "best.l", "best.r", "best.score"))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # The best of each part of a language are enough to find the best of the whole.
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    parts = reduce(DataFrame.union, scored).withColumn("_part", part).withColumn("rank", F.row_number().over(Window.partitionBy("language", "_part").orderBy(*order)))
    ranked = parts.where(F.col("rank") <= top).withColumn("rank", F.row_number().over(Window.partitionBy("language").orderBy(*order)).cast("long"))
    return ranked.where(F.col("rank") <= top).join(F.broadcast(totals), "language").select(
        F.col("language").alias("lang"), "rank", "phrase", "a", "l", "r", F.col("n_language").alias("n"), F.col("score").cast("long").alias("score")
    )
