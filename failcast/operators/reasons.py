"""How much each input contributes to a job's predicted log-odds: Shapley values along the trees' paths."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from failcast.functions.columns import row_id
from failcast.operators.boosting import Trees
from failcast.session import ship_package


class _Leaves:
    """The leaves of one tree: each with the inputs on its path, and the share of training rows that stay on it at their splits."""

    def __init__(self, trees: Trees, root: int) -> None:
        rows = trees.nodes["n_rows"].to_numpy()
        self.value, self.steps, paths = [], [], []
        todo = [(root, [])]
        while todo:
            node, path = todo.pop()
            if trees.input[node] < 0:
                self.value.append(trees.value[node])
                paths.append(path)
                continue
            for child, left in ((trees.left[node], True), (trees.right[node], False)):
                todo.append((child, [*path, (node, left, rows[child] / rows[node])]))
        width = max((len({trees.input[n] for n, _, _ in p}) for p in paths), default=0)
        self.inputs = np.full((len(paths), width), -1)
        self.share = np.ones((len(paths), width))  # unused places have share 1 and are always followed: they change nothing
        for leaf, path in enumerate(paths):
            places: dict[int, int] = {}
            for node, left, share in path:
                place = places.setdefault(int(trees.input[node]), len(places))
                self.inputs[leaf, place] = trees.input[node]
                self.share[leaf, place] *= share
                self.steps.append((leaf, place, node, left))

    def contributions(self, trees: Trees, bins: np.ndarray) -> np.ndarray:
        """Rows by inputs. The average over all orders is an integral of a polynomial, which few points give exactly.

        What a leaf adds depends only on which of its path's inputs lead a row to it, so each such pattern is worked out once.
        """
        width = self.share.shape[1]
        patterns = (np.arange(2**width)[:, None, None] >> np.arange(width)) & 1
        followed = np.where(self.inputs < 0, 1, patterns)
        points, weights = np.polynomial.legendre.leggauss(width // 2 + 1)
        total = np.zeros(followed.shape)
        for t, w in zip((points + 1) / 2, weights / 2):
            known = t * followed + (1 - t) * self.share
            total += w * known.prod(axis=2, keepdims=True) / known
        total *= (followed - self.share) * np.array(self.value)[None, :, None]

        leaf, place, node, left = np.array(sorted(self.steps)).T
        nodes, at = np.unique(node, return_inverse=True)
        kept = trees.goes_left(nodes, bins[:, trees.input[nodes]])[:, at] == left.astype(bool)
        first = np.flatnonzero(np.r_[True, (leaf[1:] != leaf[:-1]) | (place[1:] != place[:-1])])
        leaf, place = leaf[first], place[first]
        bits = np.logical_and.reduceat(kept, first, axis=1) * (1 << place)
        pattern = np.add.reduceat(bits, np.flatnonzero(np.r_[True, leaf[1:] != leaf[:-1]]), axis=1)

        order = np.argsort(self.inputs[leaf, place], kind="stable")
        leaf, place = leaf[order], place[order]
        used, first = np.unique(self.inputs[leaf, place], return_index=True)
        out = np.zeros(bins.shape)
        out[:, used] = np.add.reduceat(total[pattern[:, leaf], leaf, place], first, axis=1)
        return out


def leaves_of(trees: Trees) -> list[_Leaves]:
    return [_Leaves(trees, r) for r in trees.roots]


def contributions(trees: Trees, bins: np.ndarray, leaves: list[_Leaves] | None = None) -> tuple[float, np.ndarray]:
    """The log-odds with no input known, and what each input adds to it in each row. ``leaves`` are those of all trees, if at hand."""
    leaves = leaves or leaves_of(trees)
    base = sum(float((np.array(x.value) * x.share.prod(axis=1)).sum()) for x in leaves)
    out = np.zeros(bins.shape)
    for x in leaves:
        if x.steps:
            out += x.contributions(trees, bins)
    return base, out


def prediction_reasons(profiles: DataFrame, cluster: str, trees: Trees, rows_together: int = 5_000) -> DataFrame:
    """One row for each of the ``cluster``'s profiles and each input, with its ``contribution`` and the prediction."""
    ship_package(profiles.sparkSession)
    inputs = list(trees.binning.inputs)

    def explain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        leaves = leaves_of(trees)  # the same for all rows of the task
        for batch in batches:
            for at in range(0, len(batch), rows_together):
                part = batch.iloc[at : at + rows_together]
                bins = trees.binning.bins(part)
                base, added = contributions(trees, bins, leaves)
                probability = 1 / (1 + np.exp(-trees.log_odds(bins)))
                n = len(inputs)
                yield pd.DataFrame({
                    "row_id": part["row_id"].repeat(n).to_numpy(), "cluster": cluster, "feature": inputs * len(part),
                    "contribution": added.ravel(), "base": base, "failure_probability": probability.repeat(n),
                })

    rows = profiles.where(F.col("cluster") == cluster).select(row_id().alias("row_id"), trees.inputs_of(profiles).alias("x")).select("row_id", "x.*")
    # A row is small but takes long, so the rows are dealt to all cores, however few files hold them.
    rows = rows.repartition(4 * profiles.sparkSession.sparkContext.defaultParallelism)
    return rows.mapInPandas(explain, "row_id string, cluster string, feature string, contribution double, base double, failure_probability double")
