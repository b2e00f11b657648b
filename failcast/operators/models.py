"""One boosted-tree failure classifier per cluster.

Each cluster's model is fitted to its own training rows only (see
:mod:`failcast.operators.boosting`). Missing numbers stay missing; account and
queue are categories with the training levels, and unseen or NULL values count as missing.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from failcast import config
from failcast.functions.columns import row_id
from failcast.operators import boosting, metrics
from failcast.operators.profiles import model_feature_columns
from failcast.session import ship_package

log = logging.getLogger("failcast")

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("cluster", T.StringType()),
        T.StructField("feature_cols", T.ArrayType(T.StringType())),
        T.StructField("categorical_levels", T.MapType(T.StringType(), T.ArrayType(T.StringType()))),
        T.StructField("n_train", T.LongType()),
        T.StructField("n_val", T.LongType()),
        T.StructField("val_auprc", T.DoubleType()),
    ]
)


@dataclass(frozen=True)
class BoostParams:
    """Settings of the boosted trees."""

    trees: int = config.GBT_TREES
    depth: int = config.GBT_DEPTH
    step: float = config.GBT_STEP
    weight_col: str | None = None
    rows_per_task: int = 50_000


def model_input_table(profiles: DataFrame) -> DataFrame:
    """Keys and label, then the model inputs in profile order."""
    features = model_feature_columns()
    guard_model_inputs(features)
    return profiles.select("cluster", "jid", "label", *features)


def guard_model_inputs(features: Sequence[str], banned: Sequence[str] = (*config.BANNED_COLUMNS, "label")) -> None:
    """Fail if an outcome column is among the model inputs (no exemption)."""
    leaked = [c for c in features if c in banned]
    if leaked:
        raise ValueError(f"outcome columns among the model inputs: {leaked}")


def fit_cluster(
    train: DataFrame, features: Sequence[str], categorical: Sequence[str], params: BoostParams
) -> tuple[boosting.Trees, dict[str, list[str]]]:
    """Fit one cluster's trees; returns them and the category levels."""
    guard_model_inputs(features)
    weight = F.col(params.weight_col) if params.weight_col else F.lit(1.0)
    model = boosting.fit_trees(train, features, categorical, weight, params.trees, params.depth, params.step, params.rows_per_task)
    return model, {c: list(v) for c, v in model.binning.levels.items()}


def align_features(profiles: DataFrame, features: Sequence[str], categorical: Sequence[str]) -> DataFrame:
    """Add manifest features missing from ``profiles`` as NULL (with a warning); keep the rest."""
    missing = [c for c in features if c not in profiles.columns]
    if missing:
        log.warning("scoring profiles lack model features %s; they are treated as missing", missing)
    for c in missing:
        profiles = profiles.withColumn(c, F.lit(None).cast("string" if c in categorical else "double"))
    return profiles


def predict(model: boosting.Trees, profiles: DataFrame, features: Sequence[str], categorical: Sequence[str]) -> DataFrame:
    """``profiles`` with ``probability`` of failure in [0, 1]."""
    aligned = align_features(profiles, features, categorical)
    return aligned.select(*profiles.columns, model.probability(aligned).alias("probability"))


@dataclass
class ClusterModel:
    cluster: str
    model: boosting.Trees | None
    features: list[str]
    levels: dict[str, list[str]]
    n_train: int
    n_val: int
    val_auprc: float | None


def train_and_evaluate(
    split: DataFrame,
    clusters: Sequence[str],
    params: BoostParams = BoostParams(),
    features: Sequence[str] | None = None,
    categorical: Sequence[str] = config.CATEGORICAL,
    parallel: bool = True,
) -> list[ClusterModel]:
    """Fit one model per cluster on its train rows and score its validation rows.

    ``split`` holds labelled profiles with ``split`` in (train, val). Clusters
    are fitted concurrently from driver threads; each fit is one Spark job.
    """
    features = list(features or model_feature_columns())
    guard_model_inputs(features)

    def one(cluster: str) -> ClusterModel:
        rows = split.where(F.col("cluster") == cluster)
        train = rows.where(F.col("split") == "train")
        val = rows.where(F.col("split") == "val")
        counts = rows.groupBy("split").count().collect()  # at most two rows
        n = {r["split"]: r["count"] for r in counts}
        n_train, n_val = n.get("train", 0), n.get("val", 0)
        if n_train == 0:
            log.warning("cluster %s has no training rows; no model", cluster)
            return ClusterModel(cluster, None, features, {c: [] for c in categorical}, 0, n_val, None)
        model, levels = fit_cluster(train, features, categorical, params)
        ap = None
        if n_val:
            scored = predict(model, val, features, categorical).select("cluster", "label", F.col("probability").alias("score"))
            one_cluster = split.sparkSession.createDataFrame([(cluster,)], "cluster string")
            ap = metrics.average_precision(scored, one_cluster).collect()[0]["ap"]
        log.info("cluster %s: %d train, %d val rows, validation AP %s", cluster, n_train, n_val, ap)
        return ClusterModel(cluster, model, features, levels, n_train, n_val, ap)

    if parallel and len(clusters) > 1:
        with ThreadPoolExecutor(max_workers=len(clusters)) as pool:
            return list(pool.map(one, clusters))
    return [one(c) for c in clusters]


def manifest_frame(spark: SparkSession, fitted: Sequence[ClusterModel]) -> DataFrame:
    """One manifest row per cluster: feature order, levels, counts and validation score."""
    rows = [(m.cluster, list(m.features), {k: list(v) for k, v in m.levels.items()}, m.n_train, m.n_val, m.val_auprc) for m in fitted]
    return spark.createDataFrame(rows, MANIFEST_SCHEMA)


def save_models(spark: SparkSession, fitted: Sequence[ClusterModel], folder: str) -> None:
    """Save each cluster's model under ``folder/model/<cluster>`` and the manifests as JSON."""
    for m in fitted:
        if m.model is not None:
            m.model.save(spark, f"{folder}/model/{m.cluster}")
    manifest_frame(spark, fitted).coalesce(1).write.mode("errorifexists").json(f"{folder}/manifest")


def load_models(spark: SparkSession, folder: str) -> dict[str, ClusterModel]:
    """Reload the models and manifests written by :func:`save_models`."""
    from failcast.sources import store

    manifests = spark.read.schema(MANIFEST_SCHEMA).json(f"{folder}/manifest").collect()  # one row per cluster
    out = {}
    for r in manifests:
        path = f"{folder}/model/{r['cluster']}"
        model = boosting.Trees.load(spark, path) if store.exists(spark, path) else None
        levels = {k: list(v) for k, v in (r["categorical_levels"] or {}).items()}
        out[r["cluster"]] = ClusterModel(r["cluster"], model, list(r["feature_cols"]), levels, r["n_train"], r["n_val"], r["val_auprc"])
    return out


def score_all(profiles: DataFrame, models: dict[str, ClusterModel], categorical: Sequence[str] = config.CATEGORICAL) -> DataFrame:
    """Every profile with the ``probability`` that its own cluster's model gives it; NULL where the cluster has none.

    The profiles are read once, whatever the number of models.
    """
    usable = {c: m for c, m in models.items() if m.model is not None}
    if not usable:
        return profiles.withColumn("probability", F.lit(None).cast("double"))
    ship_package(profiles.sparkSession)
    features = list(dict.fromkeys(f for m in usable.values() for f in m.features))
    aligned = align_features(profiles, features, categorical)
    trees = {c: m.model for c, m in usable.items()}

    @F.pandas_udf("double")
    def score(cluster: pd.Series, rows: pd.DataFrame) -> pd.Series:
        out = np.full(len(rows), np.nan)
        for name, model in trees.items():
            mine = (cluster == name).to_numpy(dtype=bool)
            if mine.any():
                out[mine] = model.probabilities(rows[mine])
        return pd.Series(out)

    inputs = F.struct(*(aligned[f].cast("string" if f in categorical else "double").alias(f) for f in features))
    return aligned.select(*profiles.columns, score(aligned["cluster"], inputs).alias("probability"))


def score_profiles(
    profiles: DataFrame,
    models: dict[str, ClusterModel],
    categorical: Sequence[str] = config.CATEGORICAL,
) -> DataFrame:
    """Score each profile with its own cluster's model; clusters without a model are skipped."""
    parts = []
    for cluster, m in models.items():
        if m.model is None:
            continue
        rows = profiles.where(F.col("cluster") == cluster)
        scored = predict(m.model, rows, m.features, categorical)
        parts.append(scored.select(row_id().alias("row_id"), "cluster", F.col("probability").alias("failure_probability")))
    if not parts:
        spark = profiles.sparkSession
        return spark.createDataFrame([], "row_id string, cluster string, failure_probability double")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
