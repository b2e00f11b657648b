"""Shared beginnings of conversations, as a prefix tree built by grouping.

Every turn becomes a short digest. A conversation's turns lie side by side in
columns, so one ROLLUP over these columns groups all prefixes together. Longer
conversations go on in further rows, keyed by the prefix that the rows before
reach; all rows are grouped at once, however long the conversations are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from failcast.llm.tables import stored
from failcast.operators.running import sorted_blocks, with_earlier
from failcast.session import ship_package

#: Turns side by side in a row, and range of conversation ids whose list is hashed in one piece.
WIDTH, _IDS = 8, 1 << 16
_TURNS = [f"t{i}" for i in range(WIDTH)]
_WORDS = [f"w{i}" for i in range(WIDTH)]
_HALF = 1 << 50


def _digest(role: Column, text: Column) -> Column:
    """128 bits of a SHA-256 that identify a turn."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    return F.substring(F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(" "), role, text), 256)), 1, 16)


def _row_key(turns: list[Column]) -> Column:
    """A 100-bit number for the turns of one row; 0 without turns. NULLs count as missing, so a shorter prefix has a number of its own.

    A prefix's key is the sum of its rows' numbers. Keys of earlier rows are running sums, without a loop over rows.
    """
    half = lambda seed: F.xxhash64(F.lit(seed), F.col("block"), *turns).bitwiseAND(_HALF - 1).cast("decimal(16,0)")
    return F.when(turns[0].isNull(), F.lit(0)).otherwise(half(1) * F.lit(_HALF).cast("decimal(16,0)") + half(2)).cast("decimal(33,0)")


def _in_rows(turns: DataFrame, conversations: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """The turns of every conversation in rows of :data:`WIDTH`, and one row per conversation with its turns and words; both stored."""
    spark = turns.sparkSession
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    short = turns.where("conv_id is not null").select("conv_id", "turn", _digest(F.col("role"), F.col("text")).alias("id"), words.alias("words"))
    placed = with_earlier(sorted_blocks(spark, short, ["conv_id"], ["turn", "id"], "turns"), ["conv_id"], ["turn", "id"], {"at": ("sum", F.lit(1))})
    placed = placed.select("conv_id", "at", "id", "words")
    if conversations is not None:
        placed = placed.unionByName(conversations.where("conv_id is not null").select("conv_id").distinct(), allowMissingColumns=True)
    slot = lambda i, value: F.max(F.when(F.col("at") % WIDTH == i, F.col(value)))
    rows = placed.groupBy("conv_id", F.coalesce(F.floor(F.col("at") / WIDTH), F.lit(0)).alias("block")).agg(
        *(slot(i, "id").alias(t) for i, t in enumerate(_TURNS)), *(F.coalesce(slot(i, "words"), F.lit(0)).alias(w) for i, w in enumerate(_WORDS)),
        F.count("at").alias("n_turns"), F.coalesce(F.sum("words"), F.lit(0)).alias("n_words"),
    )
    rows = sorted_blocks(spark, rows, ["conv_id"], ["block"], "conversation-rows")
    earlier = {"before": ("sum", _row_key([F.col(t) for t in _TURNS])), "words_before": ("sum", F.col("n_words"))}
    whole = rows.groupBy("conv_id").agg(F.sum("n_turns").alias("n_turns"), F.sum("n_words").alias("n_words"))
    rows = with_earlier(rows, ["conv_id"], ["block"], earlier).select(
        "conv_id", "block", *_TURNS, *_WORDS, F.col("before").cast("decimal(38,0)").alias("before"), "words_before"
    )
    return stored(rows, "prefix-rows"), stored(whole, "conversations")


def _to_rows(rows: DataFrame, facts: DataFrame) -> DataFrame:
    """``rows`` with the ``facts`` of their conversation, which are repeated for each of its rows first: no key is hot."""
    blocks = F.sequence(F.lit(0).cast("long"), F.greatest(F.lit(0), F.floor((F.col("n_turns") - 1) / WIDTH)))
    return rows.join(facts.withColumn("block", F.explode(blocks)), ["conv_id", "block"])


def _prefixes(rows: DataFrame, measures: str) -> DataFrame:
    """Every node of the tree with ``measures`` of the rows below it; ``depth``, ``key``, ``parent_key`` and ``in_row``, its turns in this row."""
    grouped = rows.sparkSession.sql(
        f"SELECT block, before, {', '.join(_TURNS)}, {WIDTH} - bit_count(grouping_id()) AS in_row, {measures} "
        f"FROM {{rows}} GROUP BY block, before, ROLLUP ({', '.join(_TURNS)})",
        rows=rows,
    )
    size = F.col("in_row")
    # A group whose last turn is NULL holds conversations that ended before; only the first row has the root.
    real = F.when(size == 0, F.col("block") == 0).otherwise(F.array(*_TURNS)[size - 1].isNotNull())
    up_to = lambda n: (F.col("before") + _row_key([F.when(n > i, F.col(t)) for i, t in enumerate(_TURNS)])).cast("decimal(38,0)")
    nodes = grouped.where(real).withColumns({"depth": F.col("block") * WIDTH + size, "key": up_to(size), "parent_key": up_to(size - 1)})
    return nodes.drop("block", "before", *_TURNS)


def _branch_parents(nodes: DataFrame, branches: DataFrame) -> DataFrame:
    """``conv_id`` of each branch with ``parent``, the first conversation of the node that it leaves.

    Node and branches meet by sorting, so a node with any number of branches is shared between tasks.
    """
    both = nodes.where("n_convs > 1").select("key", F.lit(0).alias("kind"), "conv_id").union(
        branches.where("start > 0").select("parent_key", F.lit(1), "conv_id")
    )
    blocks = sorted_blocks(nodes.sparkSession, both, ["key"], ["kind", "conv_id"], "branches")
    found = with_earlier(blocks, ["key"], ["kind", "conv_id"], {"parent": ("max", F.when(F.col("kind") == 0, F.col("conv_id")))})
    return found.where("kind = 1").select("conv_id", "parent")


def _listed_ids(ends: DataFrame) -> DataFrame:
    """SHA-256 of the sorted, comma-joined ids for each ``key``; ids are joined by ranges first, then hashed as a stream."""
    listed = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    parts = ends.groupBy("key", F.floor(F.col("conv_id") / _IDS).alias("range")).agg(listed.alias("ids"))

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, state = None, None
        for batch in batches:
            done = []
            for k, ids in zip(batch["key"], batch["ids"]):
                if k == key:
                    state.update(b",")
                else:
                    if state:
                        done.append((key, state.hexdigest()))
                    key, state = k, hashlib.sha256()
                state.update(ids.encode())
            yield pd.DataFrame(done, columns=["key", "ends_sha256"])
        if state:
            yield pd.DataFrame([(key, state.hexdigest())], columns=["key", "ends_sha256"])

    in_order = parts.repartition("key").sortWithinPartitions("key", "range").select("key", "ids")
    return in_order.mapInPandas(hashed, "key decimal(38,0), ends_sha256 string")


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for every distinct beginning of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Turns are in the order of ``turn``, NULL first and ties in a fixed order;
    NULL roles and texts are empty. ``conversations`` (``conv_id``) may add some without turns. Rows
    without a ``conv_id`` are left out, repeated rows are repeated turns, other columns are ignored. No
    conversations give no rows.

    Returns ``conv_id`` (the smallest id among the node's conversations, which identifies it together
    with ``depth``, its number of turns), ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (nodes
    without children at or below it), ``saved_tokens`` (words that needn't be processed again when everything
    at or below it is shared) and ``ends_sha256`` (of the sorted ids of the conversations that end here).

    Sums over a subtree are sums over the node's conversations: each node counts for the first conversation that passes it.
    """
    ship_package(turns.sparkSession)
    rows, whole = _in_rows(turns, conversations)
    own_words = f"array({', '.join(_WORDS)})"
    first = f"min(struct(conv_id, {own_words} AS words)) AS first, count(*) AS n_convs, max(n_turns) AS longest"
    nodes = _prefixes(_to_rows(rows, whole), first)
    last = F.when(F.col("in_row") > 0, F.try_element_at("first.words", F.col("in_row").cast("int"))).otherwise(0)
    childless = (F.col("longest") == F.col("depth")).cast("int").alias("childless")
    nodes = stored(nodes.select("first.conv_id", "depth", "key", "parent_key", "n_convs", last.alias("words"), childless), "prefixes")

    # A conversation is the first at its nodes from some depth on; there it branches off another's path.
    paths = nodes.groupBy("conv_id").agg(F.min(F.struct("depth", "parent_key")).alias("top"), F.sum("words").alias("own_words"), F.max("childless").alias("leaf"))
    branches = stored(paths.select("conv_id", F.col("top.depth").alias("start"), "top.parent_key", "own_words", "leaf"), "branches")
    parents = _branch_parents(nodes, branches)
    branches = stored(branches.join(parents, "conv_id", "left").drop("parent_key"), "branches-with-parents")
    children = branches.where("start > 0").groupBy(F.col("parent").alias("conv_id"), (F.col("start") - 1).alias("depth")).agg(F.count("*").alias("n_branches"))

    facts = whole.join(branches, "conv_id", "left").fillna(0, ["own_words", "leaf"])
    measures = (
        f"min(struct(conv_id, start, parent, own_words, n_turns, n_words, words_before, {own_words} AS words)) AS first, "
        "count(*) AS n_convs, sum(n_words) AS all_words, sum(own_words) AS all_own_words, sum(leaf) AS n_leaves"
    )
    nodes = _prefixes(_to_rows(rows, facts), measures)
    before = F.when(F.col("depth") == 0, 0).otherwise(
        F.col("first.words_before") + F.aggregate(F.slice("first.words", 1, F.greatest(F.col("in_row") - 1, F.lit(0))), F.lit(0).cast("long"), lambda a, b: a + b)
    )
    distinct = F.col("all_own_words") - F.col("first.own_words") + F.col("first.n_words") - F.col("before_words")
    nodes = nodes.withColumn("before_words", before).select(
        "key", "first.conv_id", F.col("depth").cast("long").alias("depth"),
        F.when(F.col("depth") > F.col("first.start"), F.col("first.conv_id")).otherwise(F.col("first.parent")).alias("parent_conv_id"),
        "n_convs", (F.col("first.n_turns") > F.col("depth")).cast("long").alias("goes_on"), "n_leaves",
        (F.col("all_words") - F.col("n_convs") * F.col("before_words") - distinct).alias("saved_tokens"),
    )
    final_row = F.col("block") == F.greatest(F.lit(0), F.floor((F.col("n_turns") - 1) / WIDTH))
    end_key = (F.col("before") + _row_key([F.col(t) for t in _TURNS])).cast("decimal(38,0)")
    ends = _listed_ids(_to_rows(rows, whole).where(final_row).select(end_key.alias("key"), "conv_id"))
    return nodes.join(children, ["conv_id", "depth"], "left").join(ends, "key", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", (F.col("goes_on") + F.coalesce("n_branches", F.lit(0))).alias("n_children"), "n_leaves",
        "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"),
    )
