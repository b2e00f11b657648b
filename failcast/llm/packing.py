"""Packing documents into training sequences of a fixed number of tokens.

The pieces to pack are dealt at random to islands of a few thousand, each of
which runs a grouping genetic algorithm: a crossover injects another solution's
well-filled sequences whole, takes their pieces out of the old ones and best-fits
the displaced pieces. Between two epochs each island passes the lengths in its
best sequences on to the next one, which rebuilds them from its own pieces.
The emptiest sequences of all islands, unless they are full, are then opened and packed together.
"""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from failcast.llm.tables import stored, text_bytes
from failcast.llm.words import word_bpe
from failcast.session import ship_package

#: Pieces on an island, solutions on it, crossovers in an epoch, sequences passed on, and sequences reopened at most at the end.
ISLAND, POPULATION, CROSSOVERS, MIGRANTS, REOPENED = 8192, 4, 8, 64, 2


class Packing:
    """Pieces in sequences of limited capacity, with best-fit insertion."""

    def __init__(self, lengths: np.ndarray, capacity: int) -> None:
        self.lengths, self.capacity = lengths, capacity
        self.groups: dict[int, list[int]] = {}
        self.free: dict[int, int] = {}
        self._by_free: dict[int, set[int]] = defaultdict(set)
        self._spaces = 0  # bit n is set if some sequence has n tokens free
        self._next = 0

    def _file(self, group: int, free: int) -> None:
        self.free[group] = free
        self._by_free[free].add(group)
        self._spaces |= 1 << free

    def _unfile(self, group: int) -> None:
        free = self.free.pop(group)
        self._by_free[free].discard(group)
        if not self._by_free[free]:
            self._spaces &= ~(1 << free)

    def add_group(self, pieces: list[int]) -> None:
        self.groups[self._next] = list(pieces)
        self._file(self._next, self.capacity - int(self.lengths[pieces].sum()))
        self._next += 1

    def remove_group(self, group: int) -> list[int]:
        self._unfile(group)
        return self.groups.pop(group)

    def insert(self, pieces: Iterable[int]) -> None:
        """Put each piece, the longest first, where it leaves the least space."""
        for piece in sorted(pieces, key=self.lengths.__getitem__, reverse=True):
            length = int(self.lengths[piece])
            fitting = self._spaces >> length
            if not fitting:
                self.add_group([piece])
                continue
            free = length + (fitting & -fitting).bit_length() - 1
            group = next(iter(self._by_free[free]))
            self._unfile(group)
            self.groups[group].append(piece)
            self._file(group, free - length)

    def inject(self, groups: list[list[int]]) -> "Packing":
        """A new packing that has ``groups`` whole; the pieces they displace are best-fitted."""
        taken = {p for g in groups for p in g}
        child, displaced = Packing(self.lengths, self.capacity), []
        for group in self.groups.values():
            if taken.isdisjoint(group):
                child.add_group(group)
            else:
                displaced.extend(p for p in group if p not in taken)
        for group in groups:
            child.add_group(group)
        child.insert(displaced)
        return child

    def fullest(self) -> list[int]:
        return sorted(self.groups, key=self.free.__getitem__)

    def fitness(self) -> tuple[int, float]:
        """Fewer sequences are better; among equals, those with the free space in few sequences."""
        return -len(self.groups), sum(f * f for f in self.free.values())


def evolve(lengths: np.ndarray, capacity: int, rng: np.random.Generator, start: list[list[int]] | None = None, patterns: Iterable[tuple[int, ...]] = ()) -> Packing:
    """The best packing after some crossovers between a few solutions.

    ``start`` is an earlier solution; ``patterns`` are the lengths in good
    sequences elsewhere, rebuilt here from pieces of the same lengths as far as there are any.
    """
    population = []
    for i in range(POPULATION):
        one = Packing(lengths, capacity)
        if i == 0 and start:
            for group in start:
                one.add_group(group)
        else:
            # Solutions differ by a random share of pieces that are placed first.
            first = rng.random(len(lengths)) < 0.2 * i
            one.insert(np.flatnonzero(first).tolist())
            one.insert(np.flatnonzero(~first).tolist())
        population.append(one)
    spare = defaultdict(list)
    for piece, length in enumerate(lengths.tolist()):
        spare[length].append(piece)
    rebuilt = []
    for pattern in patterns:
        need = Counter(pattern)
        if all(len(spare[x]) >= n for x, n in need.items()):
            rebuilt.append([spare[x].pop() for x in pattern])
    if rebuilt:
        population.append(population[0].inject(rebuilt))
    for _ in range(CROSSOVERS):
        population.sort(key=Packing.fitness, reverse=True)
        best = population[0]
        if len(best.groups) <= -(-int(lengths.sum()) // capacity):
            break  # no packing can have fewer sequences
        mother, father = (population[i] for i in rng.choice(len(population), 2, replace=False))
        full = father.fullest()[: max(len(father.groups) // 2, 1)]
        child = mother.inject([father.groups[g] for g in full if rng.random() < 0.5])
        # Mutation: the emptiest sequences are dissolved and their pieces fitted anew.
        child.insert([p for g in child.fullest()[-3:] for p in child.remove_group(g)])
        population[-1] = child if child.fitness() > population[-1].fitness() else population[-1]
    return max(population, key=Packing.fitness)


_SOLVED = "island long, piece_id long, length int, sequence_id long, offset int, place int"


def _rows(island: int, ids: np.ndarray, packing: Packing) -> pd.DataFrame:
    """A row per piece; ``place`` numbers the sequences from the fullest; those to reopen are -1, -2 and so on from the emptiest."""
    order = packing.fullest()
    groups = [packing.groups[g] for g in order]
    pieces = np.array([p for g in groups for p in g], np.int64)
    place = np.repeat(np.arange(len(groups)), [len(g) for g in groups])
    lengths = packing.lengths[pieces]
    before = np.cumsum(lengths) - lengths
    first = np.r_[True, place[1:] != place[:-1]] if len(place) else np.zeros(0, bool)
    start = np.flatnonzero(first)[np.cumsum(first) - 1]
    reopened = min(REOPENED, sum(free > 0 for free in packing.free.values()))
    place = np.where(place >= len(groups) - reopened, place - len(groups), place)
    return pd.DataFrame({"island": island, "piece_id": ids[pieces], "length": lengths, "sequence_id": ids[pieces[start]], "offset": before - before[start], "place": place})


def pack_lengths(pieces: DataFrame, capacity: int) -> DataFrame:
    """Pack ``pieces`` (``piece_id``, ``length`` of at most ``capacity``) into few sequences.

    Returns ``piece_id``, ``sequence_id`` (the id of one of its pieces) and ``offset``.
    """

    def first_epoch(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("piece_id")
        island = int(rows["island"].iloc[0])
        return _rows(island, rows["piece_id"].to_numpy(), evolve(rows["length"].to_numpy(), capacity, np.random.default_rng(island)))

    def second_epoch(rows: pd.DataFrame, migrants: pd.DataFrame) -> pd.DataFrame:
        if not len(rows):
            return _rows(0, np.zeros(0, np.int64), Packing(np.zeros(0, np.int64), capacity))
        rows = rows.sort_values("piece_id").reset_index(drop=True)
        island = int(rows["island"].iloc[0])
        start = [list(g) for g in rows.groupby("sequence_id").indices.values()]
        patterns = sorted(tuple(sorted(g)) for _, g in migrants.groupby("sequence_id")["length"])
        best = evolve(rows["length"].to_numpy(), capacity, np.random.default_rng(~island & 0xFFFFFFFF), start, patterns)
        return _rows(island, rows["piece_id"].to_numpy(), best)

    whole = pieces.where(F.col("length") == capacity).select("piece_id", F.col("piece_id").alias("sequence_id"), F.lit(0).alias("offset"))
    done, rest = [whole], pieces.where(F.col("length") < capacity)
    most = math.inf
    while True:
        # At most half as many islands each time: this ends even where an island's pieces fill no sequence. What is
        # reopened on two islands has less than 2 * REOPENED * capacity tokens, so no island outgrows that or ISLAND by much.
        islands = min(1 + rest.count() // ISLAND, most)
        dealt = rest.select(F.pmod(F.xxhash64("piece_id"), F.lit(islands)).alias("island"), "piece_id", F.col("length").cast("int"))
        solved = stored(dealt.groupBy("island").applyInPandas(first_epoch, _SOLVED), "first-epoch")
        migrants = solved.where(F.col("place").between(0, MIGRANTS - 1)).withColumn("island", (F.col("island") + 1) % islands)
        solved = stored(solved.groupBy("island").cogroup(migrants.groupBy("island")).applyInPandas(second_epoch, _SOLVED), "second-epoch")
        if islands == 1:
            return reduce(DataFrame.union, [*done, solved.select("piece_id", "sequence_id", "offset")])
        done.append(solved.where("place >= 0").select("piece_id", "sequence_id", "offset"))
        rest = solved.where("place < 0").select("piece_id", "length")
        most = (islands + 1) // 2


def tokenize(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int) -> DataFrame:
    """Every document's pieces, stored: ``piece_id``, ``doc_id``, ``piece``, ``start``, ``length``, ``token_ids``."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc, (_, ids) in zip(batch["doc_id"], word_bpe(tokenizer_path).texts(batch["text"])):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc, piece, at // 4, len(part) // 4, part))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "token_ids"])

    texts = docs.select("doc_id", text_bytes(docs).alias("text"))
    schema = texts.select("doc_id", F.lit(0).alias("piece"), F.lit(0).cast("long").alias("start"), F.lit(0).cast("long").alias("length"), F.lit(b"").alias("token_ids")).schema
    return stored(texts.mapInPandas(cut, schema).withColumn("piece_id", F.monotonically_increasing_id()), "pieces")


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    A document is its text's ids and ``end_id``; only longer ones are cut.
    Returns a row per piece: ``doc_id``, ``piece`` and ``start`` (its place in
    the document), ``length``, ``token_ids`` (little-endian unsigned 32-bit),
    ``sequence_id`` and ``offset`` (its place in the sequence, without gaps).
    NULL and empty texts are one token. Repeated rows are packed like others;
    other columns are ignored. ``tokenizer_path`` must exist on every executor and defaults
    to the word tokenizer in the folder that TOKENIZER_DIR names.
    """
    return _pack(docs, F.col("token_ids"), tokenizer_path, capacity, end_id)


def _pack(docs: DataFrame, content: Column, tokenizer_path: str | None = None, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """The packing with what ``content`` makes of each piece's ids, made before the pieces are shuffled."""
    ship_package(docs.sparkSession)
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = tokenize(docs, path, capacity, end_id)
    places = pack_lengths(pieces.select("piece_id", "length"), capacity)
    return pieces.select("piece_id", "doc_id", "piece", "start", "length", content).join(places, "piece_id").drop("piece_id")


def list_packing(docs: DataFrame) -> DataFrame:
    """The packing with a CRC-32 of each piece's ids (``ids_crc32``) in place of the ids."""
    return _pack(docs, F.crc32("token_ids").alias("ids_crc32")).withColumn("offset", F.col("offset").cast("long"))
