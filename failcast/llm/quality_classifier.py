"""Text quality scores from a kernel ridge model over document statistics.

Every text is reduced to a few statistics (lengths, character classes,
repetition). Random Fourier features approximate a Gaussian kernel over them.
Each partition adds up its share of the normal equations, so any number of
labelled rows is used without moving them, and the summed system has a fixed
size. Isotonic regression turns the ridge output into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from failcast.llm.tables import stored, text_bytes
from failcast.session import ship_package

STATISTICS = (
    "log_bytes", "log_words", "word_length", "digits", "symbols", "punctuation", "capitals", "non_ascii",
    "white_space", "distinct_words", "distinct_pairs", "repeated_lines", "log_line_length", "byte_entropy",
)
_CLASSES = (b"0123456789", b"#*$%&|<>@^~_=+/\\{}[]", b".,;:!?", bytes(range(65, 91)), bytes(range(128, 256)), b" \t\n\r\x0b\x0c")


def text_statistics(text: bytes) -> list[float]:
    """The values named in :data:`STATISTICS`; all of them are 0 for an empty text."""
    if not text:
        return [0.0] * len(STATISTICS)
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    shares = [counts[list(c)].sum() / len(text) for c in _CLASSES]
    used = counts[counts > 0] / len(text)
    words, lines = text.split(), text.split(b"\n")
    n = max(len(words), 1)
    return [
        np.log1p(len(text)),
        np.log1p(len(words)),
        len(text) * (1 - shares[-1]) / n,
        *shares,
        len(set(words)) / n,
        len(set(zip(words, words[1:]))) / max(n - 1, 1),
        1 - len(set(lines)) / len(lines),
        np.log1p(len(text) / len(lines)),
        float(-(used * np.log2(used)).sum()),
    ]


def statistics_column(docs: DataFrame) -> Column:
    """The statistics of each row's whole text, as an array in the order of :data:`STATISTICS`."""

    @F.pandas_udf("array<double>")
    def statistics(texts: pd.Series) -> pd.Series:
        return texts.map(text_statistics)

    return statistics(text_bytes(docs))


@dataclass(frozen=True)
class QualityModel:
    """A fitted model: feature scaling, random frequencies, ridge weights and the calibration curve."""

    mean: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    curve_x: np.ndarray
    curve_y: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        z = np.clip((statistics - self.mean) / self.scale, -8, 8)
        waves = np.cos(z @ self.frequencies + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([waves, np.ones((len(z), 1))])

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        return self.features(statistics) @ self.weights

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(statistics), self.curve_x, self.curve_y)

    def score_column(self, statistics: Column) -> Column:
        @F.pandas_udf("double")
        def score(values: pd.Series) -> pd.Series:
            return pd.Series(self.score(np.vstack(values)) if len(values) else [], dtype="float64")

        return score(statistics)


def isotonic_curve(x: np.ndarray, positives: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pool neighbours of increasing ``x`` until their share of positives never falls.

    Returns each pool's mean position and share; positives and negatives are
    smoothed by half a row, so no pool claims certainty.
    """
    pools: list[list[float]] = []
    for xi, p, c in zip(x, positives, counts):
        pools.append([xi * c, p, c])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    at, pos, n = np.array(pools).T
    return at / n, (pos + 0.5) / (n + 1)


def fit(labelled: DataFrame, n_features: int = 256, bandwidth: float = 3.0, ridge: float = 1e-4, seed: int = 7) -> QualityModel:
    """Fit a model to ``labelled`` (``statistics``, ``label`` 0 or 1), using all of its rows.

    Rows with a NULL label are left out. Without any labelled row, or with
    one class only, the model gives every text the same score: the smoothed
    share of label 1, or 0.5.
    """
    labelled = labelled.where("label is not null")
    k = len(STATISTICS)
    moments = labelled.agg(
        F.count("*"), *[f(F.col("statistics")[i]) for f in (F.avg, F.stddev_pop) for i in range(k)]
    ).first()
    rng = np.random.default_rng(seed)
    shape = {
        "frequencies": rng.normal(size=(k, n_features)) / bandwidth,
        "phases": rng.uniform(0, 2 * np.pi, n_features),
    }
    if not moments[0]:
        return QualityModel(np.zeros(k), np.ones(k), **shape, weights=np.zeros(n_features + 1), curve_x=np.zeros(1), curve_y=np.full(1, 0.5))
    scale = np.array(moments[1 + k :], dtype=float)
    draft = QualityModel(
        np.array(moments[1 : 1 + k], dtype=float), np.where(scale > 1e-9, scale, 1.0), **shape,
        weights=np.zeros(n_features + 1), curve_x=np.zeros(1), curve_y=np.zeros(1),
    )

    def partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((n_features + 1, n_features + 2))
        for batch in batches:
            if len(batch):
                x = draft.features(np.vstack(batch["statistics"]))
                total += x.T @ np.column_stack([x, batch["label"]])
        yield pd.DataFrame({"line": range(n_features + 1), "sums": list(total)})

    def add(line: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"line": line["line"][:1], "sums": [np.sum(list(line["sums"]), axis=0)]})

    sums = labelled.select("statistics", "label").mapInPandas(partial_sums, "line int, sums array<double>")
    system = sums.groupBy("line").applyInPandas(add, sums.schema).toPandas().sort_values("line")
    matrix = np.vstack(system["sums"])
    gram = matrix[:, :-1] + ridge * moments[0] * np.eye(n_features + 1)
    fitted = QualityModel(**{**draft.__dict__, "weights": np.linalg.solve(gram, matrix[:, -1])})

    # The calibration needs counts for each thousandth of the output only.
    @F.pandas_udf("double")
    def raw(values: pd.Series) -> pd.Series:
        return pd.Series(fitted.raw(np.vstack(values)).clip(-1, 2))

    steps = labelled.groupBy(F.round(raw("statistics"), 3).alias("x")).agg(F.sum("label").alias("p"), F.count("*").alias("n")).toPandas().sort_values("x")
    x, y = isotonic_curve(*(steps[c].to_numpy(dtype=float) for c in ("x", "p", "n")))
    return QualityModel(**{**fitted.__dict__, "curve_x": x, "curve_y": y})


def held_out(doc_id: str) -> Column:
    """True for the third of the ids whose labels are never learnt from; false for NULL."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def statistics_table(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``statistics`` of every document, stored: far narrower than the texts."""
    ship_package(docs.sparkSession)
    return stored(docs.select("doc_id", statistics_column(docs).alias("statistics")), "text-statistics")


def fit_to_labels(table: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit to the labelled documents that aren't held out. A NULL id is never labelled."""
    learnt = labels.where(~held_out("doc_id")).select("doc_id", F.col("quality").alias("label"))
    return fit(stored(table.join(learnt, "doc_id").select("statistics", "label"), "labelled-statistics"))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document: ``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted``.

    NULL and empty texts are scored by their (zero) statistics. Repeated rows
    each get a row; a NULL id counts as not held out. Other columns of
    ``docs`` are ignored.
    """
    table = statistics_table(docs)
    model = fit_to_labels(table, labels)
    scored = table.select("doc_id", held_out("doc_id").alias("held_out"), model.score_column(F.col("statistics")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that score 0.5 or more, with their columns unchanged."""
    model = fit_to_labels(statistics_table(docs), labels)
    return docs.where(model.score_column(statistics_column(docs)) >= 0.5)
