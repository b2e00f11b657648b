"""Text probabilities by prediction by partial matching, beside a unigram baseline.

The model predicts each byte from the bytes before it: from the longest context
that has been seen, else by escaping to shorter ones, where the symbols that the
longer context knows are excluded. Training counts byte sequences over all
training texts as a plain distributed sum. Scoring looks the counts up
in sorted arrays, so a task never walks a tree byte by byte.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from failcast.llm.tables import stored, text_bytes
from failcast.session import ship_package

ORDER = 5
#: Ends a text and fills the context before its start; UTF-8 never has this byte.
END = b"\xff"
_PART = 1 << 20
#: Sequences that a task collects before it sums up their counts.
_TOGETHER = 4 << 20


def normal_words(text: bytes) -> list[bytes]:
    return text.lower().split()


def byte_stream(words: list[bytes], order: int) -> bytes:
    """The words with single spaces, between the end marks that start and end a text."""
    return END * order + b" ".join(words) + END


def windows(stream: bytes, order: int) -> np.ndarray:
    """Each byte with the ``order`` bytes before it, as one number with the byte itself last."""
    data = np.frombuffer(stream, np.uint8)
    out = np.zeros(max(len(data) - order, 0), np.uint64)
    for i in range(order + 1):
        out = (out << np.uint64(8)) | data[i : i + len(out)]
    return out


def parts(texts: Iterable[bytes], order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Windows of the texts' streams, in parts of about a million, and each window's text by its place in ``texts``."""
    found, size = [], 0
    for i, text in enumerate(texts):
        stream = byte_stream(normal_words(text), order)
        for at in range(0, len(stream) - order, _PART):
            found.append((i, windows(stream[at : at + _PART + order], order)))
            size += len(found[-1][1])
            if size >= _PART:
                yield _joined(found)
                found, size = [], 0
    if found:
        yield _joined(found)


def _joined(found: list[tuple[int, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    owners, values = zip(*found)
    return np.concatenate(values), np.repeat(owners, [len(v) for v in values])


def _look_up(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``wanted`` in the sorted ``keys``, and which of them are there."""
    at = np.searchsorted(keys, wanted)
    at[at == len(keys)] = 0
    return at, keys[at] == wanted if len(keys) else np.zeros(len(wanted), bool)


class ByteModel:
    """Escape probabilities and counts for every context of up to ``order`` bytes.

    Built from the counts of sequences of ``order`` + 1 bytes. A context with n
    occurrences and q different next bytes gives a seen byte count / (n + q) and an
    escape q / (n + q). After an escape, the bytes that the longer context knows are left out of n and q.
    """

    def __init__(self, keys: np.ndarray, counts: np.ndarray, order: int) -> None:
        self.order = order
        levels = []
        for length in range(order, -1, -1):
            keys, inverse = np.unique(keys & np.uint64((1 << 8 * (length + 1)) - 1), return_inverse=True)
            counts = np.bincount(inverse, counts, len(keys))
            contexts, of = np.unique(keys >> np.uint64(8), return_inverse=True)
            total, kinds = np.bincount(of, counts, len(contexts)), np.bincount(of, minlength=len(contexts)).astype(float)
            levels.append((keys, counts, contexts, of, total, kinds))
        self.levels = []
        for length, (keys, counts, contexts, of, total, kinds) in zip(range(order, -1, -1), levels):
            # What is left in the next shorter context once this one's symbols are excluded.
            rest_total, rest_kinds = np.zeros(len(contexts)), 256 - kinds
            if length:
                short_keys, short_counts, short_contexts, _, short_total, short_kinds = levels[order - length + 1]
                shorter = np.uint64((1 << 8 * length) - 1)
                known = np.bincount(of, short_counts[_look_up(short_keys, keys & shorter)[0]], len(contexts))
                parent = _look_up(short_contexts, contexts & np.uint64((1 << 8 * (length - 1)) - 1))[0]
                rest_total, rest_kinds = short_total[parent] - known, short_kinds[parent] - kinds
            self.levels.append((keys, np.log10(counts).astype("f4"), contexts, total, kinds, rest_total, rest_kinds))
        keys, counts, _, of, total, kinds = levels[0]
        self.whole = np.log10(counts / (total + kinds)[of])

    def log10_probabilities(self, wanted: np.ndarray) -> np.ndarray:
        """The log10 probability of the last byte of each window, given the bytes before it."""
        # Most windows are known whole; the others need their contexts.
        at, found = _look_up(self.levels[0][0], wanted)
        result = np.where(found, self.whole[at], 0.0) if len(self.whole) else np.zeros(len(wanted))
        left = np.flatnonzero(~found)
        total = kinds = None  # of the current context without the excluded symbols, where an escape led to it
        for length, (keys, log_counts, contexts, all_total, all_kinds, rest_total, rest_kinds) in zip(range(self.order, -1, -1), self.levels):
            sequences = wanted[left] & np.uint64((1 << 8 * (length + 1)) - 1)
            context, seen = _look_up(contexts, sequences >> np.uint64(8))
            n, q = (all_total[context], all_kinds[context]) if len(contexts) else (np.zeros(len(left)),) * 2
            if total is not None:
                n, q = np.where(np.isnan(total), n, total), np.where(np.isnan(kinds), q, kinds)
            weight = np.where(seen, n + q, 0)
            at, found = _look_up(keys, sequences)
            if len(keys):
                result[left[found]] += log_counts[at[found]] - np.log10(weight[found])
            # An escape is certain where the context is new or has no other symbols.
            escape = ~found & (weight > 0)
            result[left[escape]] += np.log10(q[escape]) - np.log10(weight[escape])
            total = np.where(seen, rest_total[context], np.nan)[~found] if len(contexts) else np.full((~found).sum(), np.nan)
            kinds = np.where(seen, rest_kinds[context], np.nan)[~found] if len(contexts) else np.full((~found).sum(), np.nan)
            left = left[~found]
        result[left] -= np.log10(np.where(np.isnan(kinds), 256, kinds))
        return result


def held_out(doc_id: str) -> Column:
    """True for the fifth of the ids that nothing is learnt from; false for NULL."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 1, F.lit(False))


def in_chunks(texts: DataFrame, size: int) -> DataFrame:
    """``texts`` with a ``chunk``: neighbouring rows of about ``size`` bytes share the ``row_id`` of their first."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chunk, room = 0, 0
        for batch in batches:
            chunks = []
            for row, text in zip(batch["row_id"], batch["text"]):
                if room <= 0:
                    chunk, room = row, size
                room -= len(text) + 1
                chunks.append(chunk)
            yield batch.assign(chunk=np.array(chunks, np.int64))

    return texts.mapInPandas(cut, StructType([*texts.schema.fields, StructField("chunk", LongType())]))


def _summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys, sorted, and the sum of each one's counts."""
    every, n = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(every, kind="stable")
    every = every[order]
    first = np.flatnonzero(np.append(True, every[1:] != every[:-1]))
    return every[first], np.add.reduceat(n[order], first)


def chunk_sequences(texts: DataFrame, order: int) -> DataFrame:
    """The sequences of ``order`` + 1 bytes of each ``chunk``: ``chunk``, ``sequence`` and ``n``, how often texts not ``held_out`` have it.

    A chunk that two tasks read has some sequences twice, each with a share of ``n``.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chunk, keys, counts = None, [], []

        def found() -> pd.DataFrame:
            sequences, n = _summed(keys, counts)
            return pd.DataFrame({"chunk": np.full(len(n), chunk), "sequence": sequences.astype(np.int64), "n": n})

        for batch in batches:
            for (of, held), rows in batch.groupby(["chunk", "held_out"], sort=True):
                if of != chunk and keys:
                    yield found()
                    keys, counts = [], []
                chunk = of
                for part, _ in parts(rows["text"], order):
                    sequences, n = np.unique(part, return_counts=True)
                    keys.append(sequences)
                    counts.append(np.zeros_like(n) if held else n)
                    if sum(map(len, keys[1:])) > _TOGETHER:
                        keys, counts = ([merged] for merged in _summed(keys, counts))
        if keys:
            yield found()

    return texts.select("chunk", "held_out", "text").mapInPandas(count, "chunk long, sequence long, n long")


def count_words(texts: DataFrame) -> DataFrame:
    """How often each token occurs in the column ``text``: ``token``, ``n``; the end of a text is the empty token."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            total = Counter({b"": len(batch)})
            for text in batch["text"]:
                total.update(normal_words(text))
            yield pd.DataFrame({"token": list(total), "n": list(total.values())})

    return texts.mapInPandas(count, "token binary, n long").groupBy("token").agg(F.sum("n").alias("n"))


def sequence_probabilities(counts: DataFrame, order: int, block: int) -> DataFrame:
    """The log10 probability of the last byte of each ``sequence`` after the others, learnt from the counts ``n``; 0 counts as new.

    Tasks get the counts in blocks of about ``block`` sequences. A block
    holds all sequences whose last two context bytes are the same, and with them
    every context of two bytes or more that the predictions after those bytes need. The few shorter
    ones are in every block. So each byte is predicted by one block, exactly as by the whole model.
    """
    blocks = 1 + counts.count() // block
    home = F.shiftright("sequence", 8).bitwiseAND(0xFFFF) % F.lit(blocks).cast("long")
    own = counts.select(home.alias("block"), "sequence", "n", F.lit(True).alias("own"))
    # Other blocks' sequences stand in for themselves by their last three bytes, for the shorter contexts' counts.
    short = counts.where("n > 0").groupBy(F.col("sequence").bitwiseAND(0xFFFFFF).alias("sequence")).agg(F.sum("n").alias("n"))
    others = short.select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"), "sequence", "n", F.lit(False).alias("own"))

    def predict(rows: pd.DataFrame) -> pd.DataFrame:
        sequences, n, mine = rows["sequence"].to_numpy().astype(np.uint64), rows["n"].to_numpy(), rows["own"].to_numpy()
        model = ByteModel(sequences[n > 0], n[n > 0].astype(float), order)
        wanted = np.sort(sequences[mine])
        return pd.DataFrame({"sequence": wanted.astype(np.int64), "log10": model.log10_probabilities(wanted)})

    return own.union(others.where(home != F.col("block"))).groupBy("block").applyInPandas(predict, "sequence long, log10 float")


def sequence_scores(texts: DataFrame, order: int, block: int) -> DataFrame:
    """``row_id`` and ``score`` of all ``texts``, learnt from those not ``held_out``.

    The texts are read twice, however large the model: to find each chunk's
    distinct sequences, and to add up their probabilities once these have been joined to the chunk.
    """
    found = chunk_sequences(texts, order).groupBy("sequence").agg(F.sum("n").alias("n"), F.collect_list("chunk").alias("chunks"))
    found = stored(found, "byte-sequences")
    scored = sequence_probabilities(found.select("sequence", "n"), order, block)
    known = found.select("sequence", "chunks").join(scored, "sequence").select(F.explode("chunks").alias("chunk"), "sequence", "log10")

    def score(rows: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        known = known.sort_values("sequence")
        sequences, logs = known["sequence"].to_numpy().astype(np.uint64), known["log10"].to_numpy()
        total = np.zeros(len(rows))
        for part, owners in parts(rows["text"], order):
            sorted_ = np.argsort(part)  # looking up in order is several times faster
            total += np.bincount(owners[sorted_], logs[np.searchsorted(sequences, part[sorted_])], len(rows))
        return pd.DataFrame({"row_id": rows["row_id"], "score": total})

    by_chunk = texts.select("chunk", "row_id", "text").groupBy("chunk")
    return by_chunk.cogroup(known.groupBy("chunk")).applyInPandas(score, "row_id long, score double")


def word_scores(texts: DataFrame, frequent: int) -> tuple[DataFrame, int]:
    """Unigram sums of all ``texts`` (``row_id``, ``n_tokens``, ``n_known``, ``base_score``, to be added up) and the training tokens.

    The ``frequent`` commonest tokens go to every task. Only the others are
    shuffled to their counts, and none of those is common enough to make a hot key.
    """
    counts = stored(count_words(texts.where("not held_out").select("text")), "word-counts")
    n_all, n_distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    whole = n_all + 0.5 * (n_distinct + 1)
    top = counts.orderBy(F.desc("n"), "token").limit(frequent).toArrow()
    known = dict(zip(top["token"].to_pylist(), np.log10((top["n"].to_numpy() + 0.5) / whole).tolist()))

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for row, text in zip(batch["row_id"], batch["text"]):
                tokens = [*normal_words(text), b""]
                logs = [known[t] for t in tokens if t in known]
                rows.append((row, len(tokens), len(logs), sum(logs), [t for t in tokens if t not in known]))
            yield pd.DataFrame(rows, columns=["row_id", "n_tokens", "n_known", "base_score", "rare"])

    found = stored(texts.select("row_id", "text").mapInPandas(look_up, "row_id long, n_tokens long, n_known long, base_score double, rare array<binary>"), "word-scores")
    n = F.coalesce("n", F.lit(0))
    rare = found.select("row_id", F.explode("rare").alias("token")).join(counts, "token", "left").select(
        "row_id", F.lit(0).alias("n_tokens"), (n > 0).cast("long").alias("n_known"), F.log10((n + 0.5) / F.lit(float(whole))).alias("base_score")
    )
    return found.drop("rare").union(rare), n_all


def score_documents(docs: DataFrame, order: int = ORDER, frequent: int = 200_000, block: int = 1_000_000, chunk: int = 32 << 20) -> DataFrame:
    """The log10 probability of every document's whole text, under the byte model and under word counts.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and one end),
    ``n_known`` (those seen in training), ``train_tokens``, ``base_score``
    (unigram, add a half) and ``score``. A-Z count as a-z and white space as one
    space. Empty and NULL texts are one end. Repeated rows each get a row; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.monotonically_increasing_id().alias("row_id"), "doc_id", held_out("doc_id").alias("held_out"), text_bytes(docs).alias("text"))
    texts = stored(in_chunks(texts, chunk), "texts")
    words, n_all = word_scores(texts, frequent)
    bytes_ = sequence_scores(texts, order, block)
    sums = words.withColumn("score", F.lit(0.0)).unionByName(bytes_, allowMissingColumns=True).groupBy("row_id").agg(
        *(F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score"))
    )
    return texts.select("row_id", "doc_id", "held_out").join(sums, "row_id").select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(n_all).cast("long").alias("train_tokens"), "base_score", "score"
    )
