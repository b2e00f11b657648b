"""Gradient-boosted trees over binned columns, fitted on rows that stay in their tasks.

A column's values are binned once: numbers at quantiles, categories by level,
missing values always in bin 0. The fit is one Spark job: every task keeps the
bins of its rows, and per level of a tree the tasks exchange sums for each bin, of a
fixed size, from which all of them choose the same splits. The sums pass through files in
the shared work folder, which takes milliseconds. Few rows need one task and no exchange.
"""

from __future__ import annotations

import base64
import itertools
import os
import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark import BarrierTaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from failcast.session import ship_package
from failcast.sources import store

#: Most bins of a numeric column, weight of the pull of leaves towards 0, and least curvature (about four rows at even odds) of a leaf.
BINS, RIDGE, LEAST_WEIGHT = 256, 1.0, 1.0
#: From so many rows on, a node's sums are taken as its parent's less its sibling's where that saves the larger part of the work.
MANY_ROWS = 100_000
#: A node with so many rows is counted for several inputs at once, whose bins taken together have at most so many codes.
JOINED_ROWS, JOINED_CODES = 20_000, 1 << 16
#: Least rows of a task where sums can only pass through Spark's barrier messages, each of which takes a second.
ROWS_WITH_MESSAGES = 5_000_000
#: Rows that are taken through all trees at once.
SCORED_ROWS = 256
NODE_SCHEMA = "tree int, node int, input int, left int, right int, value double, n_rows double, goes_left binary"
INPUT_SCHEMA = "place int, input string, cuts array<double>, levels array<string>"


@dataclass(frozen=True)
class Binning:
    """How the inputs' values become bin numbers: increasing ``cuts`` for numbers, sorted ``levels`` for categories."""

    inputs: tuple[str, ...]
    cuts: dict[str, list[float]]
    levels: dict[str, list[str]]

    @cached_property
    def sizes(self) -> np.ndarray:
        return np.array([len(self.levels[c]) + 1 if c in self.levels else len(self.cuts[c]) + 2 for c in self.inputs])

    @cached_property
    def _numbers(self) -> dict[str, dict[str, int]]:
        return {c: {v: i for i, v in enumerate(levels, 1)} for c, levels in self.levels.items()}

    def bins(self, rows: pd.DataFrame) -> np.ndarray:
        """A bin for each row and input. NULL, NaN and unknown levels are bin 0."""
        out = np.zeros((len(rows), len(self.inputs)), np.int32)
        for i, c in enumerate(self.inputs):
            if c in self.levels:
                out[:, i] = rows[c].map(self._numbers[c]).fillna(0)
            else:
                values = rows[c].to_numpy(dtype=float, na_value=np.nan)
                out[:, i] = np.where(np.isnan(values), 0, np.searchsorted(self.cuts[c], values, side="left") + 1)
        return out


class Trees:
    """Fitted trees as arrays over all nodes: ``input`` (-1 for a leaf), children, ``value`` in log-odds, training rows."""

    def __init__(self, binning: Binning, nodes: pd.DataFrame) -> None:
        self.binning, self.nodes = binning, nodes.sort_values(["tree", "node"], ignore_index=True)
        first = self.nodes.groupby("tree").cumcount().eq(0).to_numpy().nonzero()[0]
        shift = np.repeat(first, np.diff(np.r_[first, len(self.nodes)]))
        self.roots, self.value = first, self.nodes["value"].to_numpy()
        self.input = self.nodes["input"].to_numpy()
        self.left, self.right = (np.where(self.input < 0, np.arange(len(self.nodes)), self.nodes[c] + shift) for c in ("left", "right"))
        masks = [np.unpackbits(np.frombuffer(m, np.uint8), bitorder="little") for m in self.nodes["goes_left"]]
        self.at = np.cumsum([0, *map(len, masks)])[:-1]
        self.masks = np.concatenate([*masks, np.zeros(1, np.uint8)]).astype(bool)

    def goes_left(self, nodes: np.ndarray, bins: np.ndarray) -> np.ndarray:
        return self.masks[np.where(self.input[nodes] < 0, 0, self.at[nodes] + bins)]

    def log_odds(self, bins: np.ndarray) -> np.ndarray:
        # A few rows at a time, so that their places in the trees stay in the processor's cache.
        return np.concatenate([np.zeros(0), *(self._log_odds(bins[i : i + SCORED_ROWS]) for i in range(0, len(bins), SCORED_ROWS))])

    def _log_odds(self, bins: np.ndarray) -> np.ndarray:
        node = np.tile(self.roots, (len(bins), 1))
        rows = np.arange(len(bins))[:, None]
        while (self.input[node] >= 0).any():
            node = np.where(self.goes_left(node, bins[rows, self.input[node]]), self.left[node], self.right[node])
        return self.value[node].sum(axis=1)

    def probabilities(self, rows: pd.DataFrame) -> np.ndarray:
        return 1 / (1 + np.exp(-self.log_odds(self.binning.bins(rows))))

    def probability(self, profiles: DataFrame) -> Column:
        """The probability of label 1 for each row of ``profiles``, which has all inputs."""
        ship_package(profiles.sparkSession)

        @F.pandas_udf("double")
        def score(rows: pd.DataFrame) -> pd.Series:
            return pd.Series(self.probabilities(rows))

        return score(self.inputs_of(profiles))

    def inputs_of(self, profiles: DataFrame) -> Column:
        return F.struct(*(profiles[c].cast("string" if c in self.binning.levels else "double").alias(c) for c in self.binning.inputs))

    def save(self, spark: SparkSession, folder: str) -> None:
        b = self.binning
        inputs = [(i, c, b.cuts.get(c), b.levels.get(c)) for i, c in enumerate(b.inputs)]
        spark.createDataFrame(inputs, INPUT_SCHEMA).coalesce(1).write.parquet(f"{folder}/inputs")
        spark.createDataFrame(self.nodes, NODE_SCHEMA).coalesce(1).write.parquet(f"{folder}/trees")

    @staticmethod
    def load(spark: SparkSession, folder: str) -> "Trees":
        inputs = sorted(spark.read.schema(INPUT_SCHEMA).parquet(f"{folder}/inputs").collect())  # one row per input
        cuts = {r["input"]: r["cuts"] for r in inputs if r["cuts"] is not None}
        levels = {r["input"]: r["levels"] for r in inputs if r["levels"] is not None}
        nodes = spark.read.schema(NODE_SCHEMA).parquet(f"{folder}/trees").toPandas()  # as many rows as the trees have nodes
        return Trees(Binning(tuple(r["input"] for r in inputs), cuts, levels), nodes)


def find_binning(train: DataFrame, inputs: Sequence[str], categorical: Sequence[str], bins: int = BINS) -> tuple[Binning, int]:
    """Quantile cuts, sorted distinct levels and the number of rows of ``train``."""
    shares = F.expr(f"array({', '.join(f'{i / (bins - 1)}D' for i in range(1, bins - 1))})")
    numeric = [c for c in inputs if c not in categorical]
    value = lambda c: F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double"))
    found = train.agg(
        F.count("*").alias("n"), *(F.array_sort(F.collect_set(F.col(c).cast("string"))).alias(c) for c in inputs if c in categorical)
    ).first()
    stacked = train.select(F.explode(F.array(*(F.struct(F.lit(c).alias("input"), value(c).alias("value")) for c in numeric))).alias("x")) if numeric else None
    quantiles = stacked.groupBy("x.input").agg(F.percentile_approx("x.value", shares, 10_000).alias("cuts")).collect() if numeric else []  # one row per input
    cuts = {c: [] for c in numeric} | {r["input"]: sorted(set(r["cuts"] or [])) for r in quantiles}
    return Binning(tuple(inputs), cuts, {c: found[c] for c in inputs if c in categorical}), found["n"]


def _best_split(g: np.ndarray, h: np.ndarray, sizes: np.ndarray, categorical: np.ndarray) -> tuple[int, np.ndarray] | None:
    """The input and the bins that go left at a node's best split; None where no split gains.

    ``g`` and ``h`` hold the node's gradient and curvature in each bin, input
    after input. Numbers split at a cut, with missing values on the better side; levels
    split in the order of their mean gradient.
    """
    starts = np.cumsum(sizes) - sizes
    orders = {}
    total_g, total_h = g[: sizes[0]].sum(), h[: sizes[0]].sum()
    missing = [np.repeat(x[starts], sizes) for x in (g, h)]
    for i in np.flatnonzero(categorical):
        part = slice(starts[i], starts[i] + sizes[i])
        mean = np.where(h[part] > 0, g[part] / np.maximum(h[part], 1e-12), np.inf)
        orders[i] = np.argsort(mean, kind="stable")

    def below(x: np.ndarray) -> np.ndarray:
        if orders:
            x = x.copy()
            for i, order in orders.items():
                x[starts[i] : starts[i] + sizes[i]] = x[starts[i] + order]
        sums = np.cumsum(x)
        return sums - np.repeat(np.r_[0.0, sums[starts[1:] - 1]], sizes)

    with_missing = below(g), below(h)
    strength = lambda a, b: a * a / (b + RIDGE)
    gains = []
    for missing_left in (True, False):
        left_g, left_h = with_missing if missing_left else (s - m for s, m in zip(with_missing, missing))
        right_h = total_h - left_h
        gain = strength(left_g, left_h) + strength(total_g - left_g, right_h) - strength(total_g, total_h)
        valid = (left_h >= LEAST_WEIGHT) & (right_h >= LEAST_WEIGHT)
        gains.append(np.where(valid if missing_left else valid & ~np.repeat(categorical, sizes), gain, 0.0))
    best = np.concatenate(gains)
    at = int(best.argmax())
    if best[at] <= 1e-9:
        return None
    missing_left, at = at < len(g), at % len(g)
    i = int(np.searchsorted(starts, at, side="right")) - 1
    mask = np.zeros(sizes[i], bool)
    chosen = slice(0, at - starts[i] + 1)
    mask[orders[i][chosen] if i in orders else chosen] = True
    if not categorical[i]:
        mask[0] = missing_left
    return i, mask


def _best_splits(sums: np.ndarray, sizes: np.ndarray, categorical: np.ndarray, mine: slice, add: Callable) -> list[tuple[int, np.ndarray] | None]:
    """The best split of each node, found by the task whose nodes ``mine`` selects and told to the others."""
    nodes = range(sums.shape[1])
    splits = {i: _best_split(*sums[:, i], sizes, categorical) for i in nodes[mine]}
    if mine != slice(None):
        told = np.zeros((len(nodes), 1 + sizes.max()))  # the input, from 1 (0: no split), and the bins that go left
        for i, split in splits.items():
            if split is not None:
                told[i, 0] = 1 + split[0]
                told[i, 1 : 1 + len(split[1])] = split[1]
        told = add(told)
        inputs = told[:, 0].astype(int) - 1
        splits = {i: None if c < 0 else (c, told[i, 1 : 1 + sizes[c]].astype(bool)) for i, c in enumerate(inputs.tolist())}
    return [splits[i] for i in nodes]


def _join_inputs(columns: np.ndarray, sizes: np.ndarray) -> list[tuple[list[int], np.ndarray]]:
    """Groups of inputs whose bins taken together have few codes, with the code of each row."""
    groups, n_codes = [], JOINED_CODES
    for i in np.argsort(sizes, kind="stable").tolist():
        n_codes *= int(sizes[i])
        if n_codes > JOINED_CODES:
            groups.append([])
            n_codes = int(sizes[i])
        groups[-1].append(i)
    joined = []
    for inputs in groups:
        codes = columns[inputs[0]]
        if len(inputs) > 1:
            codes = codes.astype(np.min_scalar_type(JOINED_CODES - 1))
            for i in inputs[1:]:
                codes *= codes.dtype.type(sizes[i])
                codes += columns[i].astype(codes.dtype)
        joined.append((inputs, codes))
    return joined


def _sums(columns: np.ndarray, sizes: np.ndarray, rows: np.ndarray, n_in: np.ndarray, g: np.ndarray, h: np.ndarray, joined: Sequence = ()) -> np.ndarray:
    """Gradient and curvature in each node and bin, a few inputs at a time so that little memory is needed beside the bins.

    ``rows`` holds the first node's ``n_in[0]`` rows, then those of the next.
    """
    out = np.zeros((2, len(n_in), int(sizes.sum())))
    starts = np.cumsum(sizes) - sizes
    large = (n_in >= JOINED_ROWS) & bool(joined)
    for i, end in zip(np.flatnonzero(large), np.cumsum(n_in)[large]):
        mine = rows[end - n_in[i] : end]
        everything = len(mine) == columns.shape[1]
        weights = (g, h) if everything else (g[mine], h[mine])
        for inputs, codes in joined:
            keys = (codes if everything else codes[mine]).astype(np.intp)
            shape = sizes[inputs]
            for sums, w in zip(out[:, i], weights):
                table = np.bincount(keys, w, int(shape.prod())).reshape(shape)
                for axis, c in enumerate(inputs):
                    sums[starts[c] : starts[c] + sizes[c]] = table.sum(axis=tuple(a for a in range(len(inputs)) if a != axis))
    node = np.repeat(np.arange(len(n_in)), n_in)
    if large.any():
        small = ~large[node]
        rows, node = rows[small], node[small]
    if len(rows):
        weights = g[rows], h[rows]
        for column, at, size in zip(columns, starts, sizes):
            keys = node * size + column[rows]
            for sums, w in zip(out, weights):
                sums[:, at : at + size] += np.bincount(keys, w, len(n_in) * size).reshape(len(n_in), size)
    return out


def grow_trees(
    bins: np.ndarray, label: np.ndarray, weight: np.ndarray, binning: Binning, trees: int, depth: int, step: float, add: Callable, mine: slice = slice(None)
) -> pd.DataFrame:
    """The nodes of all trees. ``add`` sums an array over all tasks; tree 0 is one leaf, the log-odds of the weighted mean label.

    ``mine`` selects the nodes of a level whose splits this task looks for: all, or a share that no other task has.
    """
    sizes = binning.sizes
    categorical = np.array([c in binning.levels for c in binning.inputs])
    columns = np.ascontiguousarray(bins.T)
    joined = _join_inputs(columns, sizes) if len(label) >= JOINED_ROWS else ()
    positive, total, n_rows = add(np.array([(weight * label).sum(), weight.sum(), len(label)]))
    share = np.clip(positive / total, 1e-6, 1 - 1e-6)
    nodes, counts = [(0, 0, -1, 0, 0, float(np.log(share / (1 - share))), b"")], [np.array([len(label)])]
    score = np.full(len(label), nodes[0][5])
    starts = np.cumsum(sizes) - sizes
    leaf = lambda tree, node, g, h: (tree, node, -1, 0, 0, float(-step * g / (h + RIDGE)), b"")
    for tree in range(1, trees + 1):
        p = 1 / (1 + np.exp(-score))
        g, h = weight * (p - label), weight * p * (1 - p)
        grown, level = [None], [0]
        held = [np.arange(len(label))]  # each node's rows
        sums, rest = None, {}  # rest: nodes that get what their sibling leaves of their parent
        for left_depth in range(depth, 0, -1):
            number = {node: i for i, node in enumerate(level)}
            counted = [node for node in level if node not in rest]
            n_in = np.array([len(held[node]) for node in counted])
            parents, sums = sums, np.empty((2, len(level), int(sizes.sum())))
            sums[:, [number[node] for node in counted]] = add(_sums(columns, sizes, np.concatenate([held[node] for node in counted]), n_in, g, h, joined))
            for node, (parent, sibling) in rest.items():
                left_over = parents[:, parent] - sums[:, number[sibling]]
                sums[:, number[node]] = np.where(left_over[1] > 1e-8, left_over, 0.0)  # rounding leaves a trace in empty bins
            rest = {}
            following = []
            for i, (node, split) in enumerate(zip(level, _best_splits(sums, sizes, categorical, mine, add))):
                total = sums[:, i, : sizes[0]].sum(axis=1)
                if split is None:
                    grown[node] = leaf(tree, node, *total)
                    continue
                column, mask = split
                left, right = len(grown), len(grown) + 1
                grown[node] = (tree, node, column, left, right, 0.0, np.packbits(mask, bitorder="little").tobytes())
                to_left = mask[columns[column][held[node]]]
                held += [held[node][to_left], held[node][~to_left]]
                on_left = sums[:, i, starts[column] : starts[column] + sizes[column]][:, mask].sum(axis=1)
                for child, part in ((left, on_left), (right, total - on_left)):
                    # A node that is too light for two leaves needs no further look.
                    if left_depth > 1 and part[1] >= 2 * LEAST_WEIGHT:
                        grown.append(None)
                        following.append(child)
                    else:
                        grown.append(leaf(tree, child, *part))
                if n_rows >= MANY_ROWS and following[-2:] == [left, right]:
                    heavy, light = (left, right) if 2 * on_left[1] > total[1] else (right, left)
                    rest[heavy] = i, light
            level = following
            if not level:
                break
        for node, rows in zip(grown, held):
            if node[2] < 0:
                score[rows] += node[5]
        nodes += grown
        counts.append(np.array([len(rows) for rows in held]))
    frame = pd.DataFrame(nodes, columns=["tree", "node", "input", "left", "right", "value", "goes_left"])
    return frame.assign(n_rows=add(np.concatenate(counts).astype(float)))


def _sum_by_messages(context: BarrierTaskContext) -> Callable[[np.ndarray], np.ndarray]:
    def add(mine: np.ndarray) -> np.ndarray:
        every = context.allGather(base64.b64encode(mine.astype(float).tobytes()).decode())
        return sum(np.frombuffer(base64.b64decode(m), float) for m in every).reshape(mine.shape)

    return add


def _sum_by_files(folder: str, task: int, tasks: int) -> Callable[[np.ndarray], np.ndarray]:
    """Sums of an array over ``tasks`` tasks that run at once, each of which leaves its part in ``folder`` for the others."""
    steps, made = itertools.count(), []
    os.makedirs(folder, exist_ok=True)

    def add(mine: np.ndarray) -> np.ndarray:
        step, total = next(steps), np.zeros(mine.shape)
        mine.astype(float).tofile(f"{folder}/{task}.part")
        made.append(f"{folder}/{step}-{task}")
        os.rename(f"{folder}/{task}.part", made[-1])
        if len(made) > 2:  # the first was read by all, as they have left their parts of the step after it
            os.remove(made.pop(0))
        for other in range(tasks):
            wait = 0.0005
            while not os.path.exists(f"{folder}/{step}-{other}"):
                time.sleep(wait)
                wait = min(2 * wait, 0.01)
            total += np.fromfile(f"{folder}/{step}-{other}").reshape(mine.shape)
        return total

    return add


def fit_trees(
    train: DataFrame, inputs: Sequence[str], categorical: Sequence[str], weight: Column, trees: int, depth: int, step: float, rows_per_task: int
) -> Trees:
    """Fit to ``train``, whose ``label`` is 0 or 1. The order of the rows doesn't matter; with
    several tasks, sums may differ in their last digits.

    Each task holds about ``rows_per_task`` rows, or more where the cluster runs fewer tasks at once.
    Each level of a tree needs an exchange between tasks. Where the work folder is no mounted one, an exchange
    takes a second, so several tasks pay off only for many more rows.
    """
    spark = train.sparkSession
    ship_package(spark)
    binning, n_rows = find_binning(train, inputs, categorical)
    if store.mounted_path(spark, store.work_root(spark)) is None:
        rows_per_task = max(rows_per_task, ROWS_WITH_MESSAGES)
    tasks = max(1, min(-(-n_rows // rows_per_task), spark.sparkContext.defaultParallelism))
    columns = [F.col(c).cast("string" if c in binning.levels else "double").alias(c) for c in inputs]
    rows = train.select(*columns, F.col("label").cast("double").alias("_label"), weight.cast("double").alias("_weight"))
    key = F.xxhash64(*rows.columns)
    rows = rows.withColumn("_key", key).repartition(tasks, "_key").sortWithinPartitions("_key", "_label")

    small = np.min_scalar_type(int(binning.sizes.max()) - 1)

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [(binning.bins(b).astype(small), b["_label"].to_numpy(), b["_weight"].to_numpy()) for b in batches]
        label, row_weight = (np.concatenate([np.zeros(0), *(p[k] for p in parts)]) for k in (1, 2))
        columns, at = np.empty((len(inputs), len(label)), small), 0
        while parts:  # each part is let go once it is copied
            part = parts.pop()[0]
            at += len(part)
            columns[:, len(label) - at : len(label) - at + len(part)] = part.T
        context = BarrierTaskContext.get() if tasks > 1 else None
        share = slice(None)
        if context is None:
            add = lambda part: part
        elif shared is None:
            add = _sum_by_messages(context)
        else:
            attempt = context.allGather(uuid.uuid4().hex)[0]  # tasks that are run again start in a folder of their own
            add = _sum_by_files(f"{shared}/{attempt}", context.partitionId(), tasks)
            share = slice(context.partitionId(), None, tasks)

        nodes = grow_trees(columns.T, label, row_weight, binning, trees, depth, step, add, share)
        if context is None or context.partitionId() == 0:
            yield nodes[[c.split()[0] for c in NODE_SCHEMA.split(", ")]]

    with store.passing_dir(spark, "sums") as folder:
        shared = store.mounted_path(spark, folder)
        return Trees(binning, rows.mapInPandas(fit, NODE_SCHEMA, barrier=tasks > 1).toPandas())
