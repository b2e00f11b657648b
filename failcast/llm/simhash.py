"""Near-duplicate groups from 64-bit SimHash fingerprints.

A fingerprint sums up a text's word shingles; texts link when their
fingerprints differ in few bits. Candidates come from a covering family of bit
masks: for a radius of r bits there are 2^(r+1) - 1 masks, and every pair of
fingerprints within the radius agrees on all bits of at least one mask. No
link is missed, whatever the data.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from failcast.llm.components import connected_components
from failcast.llm.tables import join_spread, match_documents, stored, text_bytes, text_key
from failcast.session import ship_package

SEED = 42
#: Fingerprints that one bucket may hold before a second family of masks splits it.
CROWDED = 2_000
_CHUNK = 1 << 16


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """SimHash of the text's shingles, repeats included, as a signed 64-bit number.

    A-Z count as a-z. A bit is set if it is set in over half the shingle
    hashes. A text with fewer words than a shingle is one shingle; a text
    without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    n, ones = len(words) - size + 1, np.zeros(64, np.int64)
    for i in range(0, n, _CHUNK):
        part = words[i : i + _CHUNK + size - 1]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in zip(*(part[k:] for k in range(size)))], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprint_column(docs: DataFrame, shingle_words: int = 3) -> Column:
    """The fingerprint of each row's whole text; NULL texts count as empty."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: fingerprint(t, shingle_words)).astype("int64")

    return fingerprints(text_bytes(docs))


def covering_masks(free: int, radius: int) -> list[int]:
    """Masks over the bits set in ``free``, of which one avoids any ``radius`` bits.

    Each free bit gets a non-zero vector of radius + 1 binary digits, in turn.
    Each non-zero vector v gives a mask: the bits whose vectors have an odd
    product with v. Whatever ``radius`` bits differ, some v has an even product
    with all of them, since so many equations in one more unknown have a
    non-zero solution; that v's mask leaves all the differing bits out.
    """
    size = 1 << (radius + 1)
    bits = [b for b in range(64) if free >> b & 1]
    return [
        sum(1 << b for i, b in enumerate(bits) if ((i % (size - 1) + 1) & v).bit_count() % 2)
        for v in range(1, size)
    ]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def near_fingerprints(values: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """Links (value, first value of its group) that connect all ``values`` within reach of each other."""
    rest = values
    while len(rest) > 1:
        first, rest = rest[0], rest[1:]
        todo = [first]
        while todo and len(rest):
            # Unsigned, as bitwise_count takes the absolute value of signed numbers.
            near = np.bitwise_count((rest ^ todo.pop()).view(np.uint64)) <= radius
            if near.any():
                todo.extend(rest[near])
                yield from ((int(v), int(first)) for v in rest[near])
                rest = rest[~near]


def fingerprint_links(fingerprints: DataFrame, radius: int = 3, crowded: int = CROWDED) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``fingerprint`` values within ``radius`` bits.

    Buckets hold the values that agree on a mask. A bucket with more than
    ``crowded`` values is split by a second family of masks over its other
    bits, which again misses no pair; about 16 bits then remain open, so no
    bucket can exceed some hundred thousand numbers however large the data.
    Within a bucket, a group of n linked values gives n - 1 links, not all pairs.
    """
    full = (1 << 64) - 1
    masks = covering_masks(full, radius)
    inner = [[m | n for n in covering_masks(full & ~m, radius)] for m in masks]

    def spread(rows: DataFrame, mask_array: Column) -> DataFrame:
        cut = rows.select("fingerprint", "tables", F.posexplode(mask_array).alias("at", "mask"))
        return cut.select("fingerprint", (F.col("tables") * len(masks) + F.col("at")).alias("tables"), F.col("fingerprint").bitwiseAND(F.col("mask")).alias("bucket"))

    rows = spread(fingerprints.select("fingerprint", F.lit(0).alias("tables")), F.array(*(F.lit(_signed(m)) for m in masks)))
    sizes = rows.groupBy("tables", "bucket").agg(F.count("*").alias("size")).where("size > 1")
    shared = stored(rows.join(sizes, ["tables", "bucket"]), "buckets")
    second = F.array(*(F.array(*(F.lit(_signed(m)) for m in ms)) for ms in inner))
    split = spread(shared.where(F.col("size") > crowded), second[F.col("tables")])
    # Tables of the second family are numbered after those of the first.
    groups = shared.where(F.col("size") <= crowded).select("fingerprint", "tables", "bucket").union(
        split.select("fingerprint", F.col("tables") + len(masks), "bucket")
    ).groupBy("tables", "bucket").agg(F.collect_list("fingerprint").alias("values")).where("size(values) > 1")

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [pair for values in batch["values"] for pair in near_fingerprints(np.sort(np.asarray(values, np.int64)), radius)]
            yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return groups.select("values").mapInPandas(link, "a long, b long").distinct()


def group_documents(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """``doc_id``, ``text_key``, ``fingerprint`` (long) and ``component_id`` for every document.

    ``component_id`` is the smallest ``doc_id`` that links of at most
    ``radius`` differing bits reach, the document itself included. Copies share
    a fingerprint, so a group of any size enters the search as one value. Texts
    without words all have fingerprint 0 and link like any others. Repeated
    rows each get a row; a NULL id never names a group unless it has no other.
    Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    prints = stored(docs.select("doc_id", text_key(docs).alias("text_key"), fingerprint_column(docs, shingle_words).alias("fingerprint")), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    groups = connected_components(fingerprint_links(distinct, radius)).withColumnRenamed("node", "fingerprint")
    members = distinct.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    named = members.join(members.groupBy("component").agg(F.min("first_id").alias("component_id")), "component")
    return join_spread(prints, named.select("fingerprint", "component_id"), ["fingerprint"]).select("doc_id", "text_key", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """One row of ``docs`` for each near-duplicate group: that with the smallest ``doc_id``.

    Repeated ids are told apart by their texts, and of repeated rows one stays.
    """
    groups = group_documents(docs, shingle_words, radius)
    chosen = groups.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")).alias("first"))
    kept = match_documents(docs, chosen.select("first.doc_id", "first.text_key"), "left_semi")
    return kept.dropDuplicates(["doc_id", "text"])
