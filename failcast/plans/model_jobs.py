"""Jobs that train, evaluate and apply the per-cluster failure models.

They share the stages of one :class:`~failcast.plans.forecast.ForecastRun`
per input folder, so the models are fitted once and every later job reads
them back.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from failcast import config
from failcast.operators import metrics, models, predictions, splits
from failcast.plans import tables
from failcast.plans.forecast import ForecastRun
from failcast.sources import store

log = logging.getLogger("failcast")


def train_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """One manifest row per cluster: features, levels, split sizes, validation AP."""
    return ForecastRun(spark, data_dir).manifest()


def score_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failure probability of every unlabelled profile, from its own cluster's model."""
    return ForecastRun(spark, data_dir).scores().select("row_id", "cluster", "failure_probability")


def complete_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One probability per distinct required id; the checked CSV file is written too."""
    run = ForecastRun(spark, data_dir)
    path = run.prediction_file()
    log.info("predictions written to %s", path)
    return run.predictions().select("row_id", "failure_probability")


def failure_forecast_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole forecast, skipping every stage that a previous run completed."""
    return ForecastRun(spark, data_dir).run()


def validation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each final validation profile's label and predicted probability."""
    run = ForecastRun(spark, data_dir)
    fitted = run.models()
    val = run.split().where(F.col("split") == "val")
    parts = []
    for cluster, m in fitted.items():
        if m.model is None:
            continue
        rows = val.where(F.col("cluster") == cluster)
        parts.append(models.predict(m.model, rows, m.features, config.CATEGORICAL).select("cluster", "jid", "label", "probability"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def model_roundtrip_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each model and manifest to a fresh folder, reload, and compare with the models in memory exactly."""
    run = ForecastRun(spark, data_dir)
    in_memory = {m.cluster: m for m in run.fitted_models()}
    folder = store.fresh_dir(spark, "roundtrip")
    models.save_models(spark, list(in_memory.values()), folder)
    reloaded = models.load_models(spark, folder)
    prof = run.unlabelled_profiles()
    rows = []
    for cluster, m in in_memory.items():
        if m.model is None:
            continue
        r = reloaded[cluster]
        a = models.predict(m.model, prof.where(F.col("cluster") == cluster), m.features, config.CATEGORICAL)
        b = models.predict(r.model, prof.where(F.col("cluster") == cluster), r.features, config.CATEGORICAL)
        joined = a.select("jid", F.col("probability").alias("_a")).join(b.select("jid", F.col("probability").alias("_b")), "jid", "full_outer")
        rows.append(
            joined.agg(
                F.lit(cluster).alias("cluster"),
                F.count(F.lit(1)).alias("n_scored"),
                F.count_if(F.col("_a") == F.col("_b")).alias("n_equal"),
            )
        )
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out.withColumn("all_equal", F.col("n_equal") == F.col("n_scored"))


def class_weighted_training(spark: SparkSession, data_dir: str, params: models.BoostParams | None = None) -> DataFrame:
    """Models with failures weighted by the negative-to-positive ratio of each cluster."""
    run = ForecastRun(spark, data_dir, params=params or models.BoostParams())
    split = run.split()
    train = split.where(F.col("split") == "train")
    counts = train.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n_train"),
        F.count_if(F.col("label") == 1).alias("n_pos"),
        F.count_if(F.col("label") == 0).alias("_n_neg"),
    )
    weights = run.ranges().select("cluster").join(counts, "cluster", "left").select(
        "cluster",
        F.coalesce("n_train", F.lit(0)).cast("long").alias("n_train"),
        F.coalesce("n_pos", F.lit(0)).cast("long").alias("n_pos"),
        F.when(F.col("n_pos") > 0, F.col("_n_neg") / F.col("n_pos")).alias("pos_weight"),
    )
    w_rows = weights.collect()  # one row per cluster
    weighted = split.join(F.broadcast(weights.select("cluster", "pos_weight")), "cluster", "left").withColumn(
        "_w", F.when(F.col("label") == 1, F.col("pos_weight")).otherwise(F.lit(1.0))
    )
    usable = [r["cluster"] for r in w_rows if r["pos_weight"] is not None]
    params = models.BoostParams(**{**run.params.__dict__, "weight_col": "_w"})
    fitted = {m.cluster: m for m in models.train_and_evaluate(weighted, usable, params)}
    out = [(r["cluster"], r["n_train"], r["n_pos"], r["pos_weight"], fitted[r["cluster"]].val_auprc if r["cluster"] in fitted else None) for r in w_rows]
    return spark.createDataFrame(out, "cluster string, n_train long, n_pos long, pos_weight double, val_auprc double")


def window_sweep_evaluation(
    spark: SparkSession, data_dir: str, pcts=config.SWEEP_PCTS, params: models.BoostParams | None = None
) -> DataFrame:
    """Split, train and evaluate at each window percentage; mark the best window per cluster.

    The windows are independent runs; they are fitted concurrently (each fit
    is itself distributed), and each saves its own models and manifests.
    """

    def one(p: float) -> list[tuple]:
        run = ForecastRun(spark, data_dir, pct=p, params=params or models.BoostParams())
        gate = run.split_parts().groupBy("cluster").agg(F.first("source", ignorenulls=True).alias("source"))
        src = {r["cluster"]: r["source"] for r in gate.collect()}  # one row per cluster
        return [
            (float(p), r["cluster"], src.get(r["cluster"], "fallback"), r["n_train"], r["n_val"], r["val_auprc"])
            for r in run.manifest().collect()  # one row per cluster
        ]

    with ThreadPoolExecutor(max_workers=len(pcts)) as pool:
        rows = [row for part in pool.map(one, pcts) for row in part]
    df = spark.createDataFrame(rows, "window_pct double, cluster string, source string, n_train long, n_val long, val_auprc double")
    from pyspark.sql import Window

    w = Window.partitionBy("cluster").orderBy(F.col("val_auprc").desc_nulls_last(), F.col("window_pct").asc())
    best = F.when(F.col("val_auprc").isNotNull() & (F.row_number().over(w) == 1), F.lit(True)).otherwise(F.lit(False))
    return df.withColumn("best", best)


def rolling_backtest(
    spark: SparkSession,
    data_dir: str,
    folds: int = config.BACKTEST_FOLDS,
    days: int = config.BACKTEST_DAYS,
    params: models.BoostParams = models.BoostParams(),
) -> DataFrame:
    """Validation AP in successive past periods, each time trained on what came before: how stable the forecast is."""
    run = ForecastRun(spark, data_dir, params=params)
    parts = run.backtest_parts(folds, days)

    def one(fold: int) -> list[tuple]:
        rows = parts.where(F.col("fold") == fold)
        return [(m.cluster, fold, m.val_auprc) for m in models.train_and_evaluate(rows, run.clusters(), params, run.model_inputs())]

    with ThreadPoolExecutor(max_workers=folds) as pool:
        fitted = spark.createDataFrame([row for part in pool.map(one, range(1, folds + 1)) for row in part], "cluster string, fold int, val_auprc double")
    in_val = F.col("split") == "val"
    sizes = parts.groupBy("cluster", "fold").agg(
        F.count_if(~in_val).alias("n_train"), F.count_if(in_val).alias("n_val"), F.count_if(in_val & (F.col("label") == 1)).alias("n_pos")
    )
    every = splits.backtest_cutoffs(run.ranges(), folds, days).join(sizes, ["cluster", "fold"], "left").join(fitted, ["cluster", "fold"], "left")
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_train", "n_val", "n_pos")]
    return every.select("cluster", "fold", "cutoff", *counts, "val_auprc")


def compare_forecast_settings(
    spark: SparkSession,
    data_dir: str,
    variants: dict[str, dict[str, object]] = config.SETTING_VARIANTS,
    params: models.BoostParams = models.BoostParams(),
) -> DataFrame:
    """The whole forecast under several named settings, and what each yields per cluster.

    ``variants`` maps a name to the fields of ``ForecastSettings`` that it changes; unknown
    fields, signals and aggregates are rejected before anything runs. Each setting's
    models and predictions are kept in a run of their own. Where a cluster has no
    training rows, some ids may lack a probability, so that setting stops at the scores.
    """
    runs = {name: ForecastRun(spark, data_dir, params=params, settings=config.ForecastSettings(**changes)) for name, changes in variants.items()}

    def one(name: str) -> DataFrame:
        run = runs[name]
        run.models()
        rates = run.base_rates().select("cluster", "base_rate")
        run.predictions() if rates.where("base_rate is null").isEmpty() else run.scores()
        prof = run.labelled_profiles()
        gate = splits.validation_gate(prof, run.ranges(), run.settings.min_trusted_val_rows).select("cluster", "source")
        usage = predictions.fallback_usage(tables.required_ids(spark, data_dir), run.unlabelled_profiles(), run.clusters())
        out = gate.join(run.manifest(), "cluster").join(rates, "cluster")
        out = out.join(prof.groupBy("cluster").agg(F.count("*").alias("n_profiles")), "cluster", "left").join(usage, "cluster", "left")
        count = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
        return out.select(
            F.lit(name).alias("setting"), "cluster", count("n_profiles"), F.size("feature_cols").alias("n_features"), "source",
            "n_train", "n_val", "base_rate", count("n_scored"), count("n_fallback"), "val_auprc",
        )

    # Settings that differ in the models only share their profiles and split, which are built once, first.
    shared = {run.root: run for run in runs.values()}
    with ThreadPoolExecutor(max_workers=len(runs)) as pool:
        list(pool.map(lambda run: (run.split_parts(), run.unlabelled_profiles()), shared.values()))
        return reduce(DataFrame.unionByName, pool.map(one, runs))


# Candidate settings of the search: (trees, depth, learning rate).
SEARCH_GRID = ((100, 3, 0.1), (100, 6, 0.1), (config.GBT_TREES, config.GBT_DEPTH, config.GBT_STEP))


def hyperparameter_search(spark: SparkSession, data_dir: str, grid=SEARCH_GRID) -> DataFrame:
    """Validation AP of each candidate setting per cluster, on the time split; best marked.

    Candidates are fitted concurrently; each is a run of its own with saved
    models and manifests, so a repeated search reuses finished candidates.
    """

    def one(candidate) -> list[tuple]:
        trees, depth, step = candidate
        run = ForecastRun(spark, data_dir, params=models.BoostParams(trees=trees, depth=depth, step=step))
        return [
            (r["cluster"], trees, depth, float(step), r["n_train"], r["n_val"], r["val_auprc"])
            for r in run.manifest().collect()  # one row per cluster
        ]

    ForecastRun(spark, data_dir).split_parts()  # shared by all candidates
    with ThreadPoolExecutor(max_workers=len(grid)) as pool:
        rows = [row for part in pool.map(one, grid) for row in part]
    df = spark.createDataFrame(
        rows, "cluster string, trees int, depth int, step double, n_train long, n_val long, val_auprc double"
    )
    from pyspark.sql import Window

    w = Window.partitionBy("cluster").orderBy(F.col("val_auprc").desc_nulls_last(), "trees", "depth", "step")
    best = F.when(F.col("val_auprc").isNotNull() & (F.row_number().over(w) == 1), F.lit(True)).otherwise(F.lit(False))
    return df.withColumn("best", best)


def macro_validation_ap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figure: unweighted mean of the learned per-cluster validation AP."""
    return metrics.macro_average_precision(train_and_evaluate(spark, data_dir).select("cluster", F.col("val_auprc").alias("ap")))
