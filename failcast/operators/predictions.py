"""From required ids and scores to exactly one failure probability per id.

Required ids and scores are joined on the text ``row_id``
(``<cluster>_<jid>``). Per-cluster rates have one row per configured
cluster and are broadcast; the id tables are shuffled on ``row_id``.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from failcast import config
from failcast.functions.columns import cluster_of_row_id, row_id

log = logging.getLogger("failcast")


def distinct_required(required: DataFrame, clusters: Sequence[str] = config.CLUSTERS) -> DataFrame:
    """Distinct required ids with their cluster (NULL for an unknown prefix)."""
    return required.select("row_id").distinct().withColumn("cluster", cluster_of_row_id("row_id", clusters))


def required_by_cluster(required: DataFrame, clusters: Sequence[str] = config.CLUSTERS) -> DataFrame:
    """Required rows and distinct ids per cluster; NULL stands for an unknown prefix."""
    return (
        required.select(cluster_of_row_id("row_id", clusters).alias("cluster"), "row_id")
        .groupBy("cluster")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("row_id").alias("n_ids"))
    )


def with_row_id(profiles: DataFrame) -> DataFrame:
    return profiles.withColumn("row_id", row_id())


def unscored_ids(
    required: DataFrame,
    profiles: DataFrame,
    readings: DataFrame,
    clusters: Sequence[str] = config.CLUSTERS,
) -> DataFrame:
    """Required ids of a known cluster that match no profile, with the reason."""
    ids = distinct_required(required, clusters).where(F.col("cluster").isNotNull())
    scored = with_row_id(profiles).select("row_id")
    missing = ids.join(scored, "row_id", "left_anti")
    seen = readings.select(row_id().alias("row_id")).distinct().withColumn("_seen", F.lit(True))
    return missing.join(seen, "row_id", "left").select(
        "row_id",
        "cluster",
        F.when(F.col("_seen").isNull(), F.lit("no_readings")).otherwise(F.lit("none_in_window")).alias("reason"),
    )


def fallback_predictions(unscored: DataFrame, rates: DataFrame) -> DataFrame:
    """Each unscored id with its cluster's base rate."""
    return unscored.select("row_id", "cluster").join(
        F.broadcast(rates.select("cluster", "base_rate")), "cluster", "left"
    ).select("row_id", "cluster", F.col("base_rate").alias("failure_probability"))


def tiered_fallback_predictions(
    unscored: DataFrame,
    readings: DataFrame,
    rates: DataFrame,
    category_rates: DataFrame,
    broadcast_rates: bool = False,
) -> DataFrame:
    """Each unscored id with the training failure rate of its account, else queue, else cluster.

    Account and queue are known at submission, so they come from all of the
    job's readings, window ignored. Pass ``broadcast_rates=True`` once the
    size of ``category_rates`` (one row per training level) has been checked.
    """
    attrs = readings.groupBy("cluster", "jid").agg(
        F.min("account").alias("account"), F.min("queue").alias("queue")
    ).select(row_id().alias("row_id"), "account", "queue")
    acc = category_rates.where(F.col("column") == "account").select(
        "cluster", F.col("level").alias("account"), F.col("failure_rate").alias("_acc_rate")
    )
    que = category_rates.where(F.col("column") == "queue").select(
        "cluster", F.col("level").alias("queue"), F.col("failure_rate").alias("_que_rate")
    )
    out = (
        unscored.select("row_id", "cluster")
        .join(attrs, "row_id", "left")
        .join(F.broadcast(acc) if broadcast_rates else acc, ["cluster", "account"], "left")
        .join(F.broadcast(que) if broadcast_rates else que, ["cluster", "queue"], "left")
        .join(F.broadcast(rates.select("cluster", "base_rate")), "cluster", "left")
    )
    tier = (
        F.when(F.col("_acc_rate").isNotNull(), F.lit("account"))
        .when(F.col("_que_rate").isNotNull(), F.lit("queue"))
        .otherwise(F.lit("cluster"))
    )
    prob = F.coalesce("_acc_rate", "_que_rate", "base_rate")
    return out.select("row_id", "cluster", "account", "queue", tier.alias("tier"), prob.alias("failure_probability"))


def fallback_usage(required: DataFrame, profiles: DataFrame, clusters: Sequence[str] = config.CLUSTERS) -> DataFrame:
    """Per known cluster: required ids, those a model can score, those needing the base rate."""
    ids = distinct_required(required, clusters).where(F.col("cluster").isNotNull())
    prof_ids = with_row_id(profiles).select("row_id", F.col("cluster").alias("_pc"))
    joined = ids.join(prof_ids.select("row_id", F.lit(True).alias("_has")), "row_id", "left")
    usage = joined.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n_required"), F.count_if(F.col("_has").isNotNull()).alias("n_scored")
    )
    unrequired = (
        prof_ids.join(ids.select("row_id"), "row_id", "left_anti")
        .groupBy(F.col("_pc").alias("cluster"))
        .agg(F.count(F.lit(1)).alias("n_unrequired"))
    )
    return usage.join(unrequired, "cluster", "left").select(
        "cluster",
        "n_required",
        "n_scored",
        (F.col("n_required") - F.col("n_scored")).alias("n_fallback"),
        ((F.col("n_required") - F.col("n_scored")) / F.col("n_required")).alias("fallback_share"),
        F.coalesce("n_unrequired", F.lit(0)).cast("long").alias("n_unrequired"),
    )


def assemble_predictions(
    required: DataFrame,
    scores: DataFrame,
    rates: DataFrame,
    clusters: Sequence[str] = config.CLUSTERS,
) -> DataFrame:
    """One row per distinct required id of a known cluster.

    ``scores`` has ``row_id`` and ``failure_probability``. Of repeated scores
    of an id the smallest counts; scores of ids nobody asked for are dropped by the join. A score
    always beats the cluster's base rate.
    """
    ids = distinct_required(required, clusters).where(F.col("cluster").isNotNull())
    s = scores.groupBy("row_id").agg(F.min("failure_probability").alias("_score"))
    out = ids.join(s, "row_id", "left").join(F.broadcast(rates.select("cluster", "base_rate")), "cluster", "left")
    return out.select(
        "row_id",
        "cluster",
        F.coalesce("_score", "base_rate").alias("failure_probability"),
        F.when(F.col("_score").isNotNull(), F.lit("model")).otherwise(F.lit("fallback")).alias("origin"),
    )


def merge_runs(required: DataFrame, runs: DataFrame, rates: DataFrame, clusters: Sequence[str] = config.CLUSTERS) -> DataFrame:
    """One prediction per required id from repeated scoring runs.

    ``runs`` has one row per ``row_id`` and ``run`` with its
    ``failure_probability``. The first run in code-point order wins, so later
    runs never change a published value; ids without a score get their cluster's base rate.
    """
    first = runs.groupBy("row_id").agg(
        F.min(F.struct("run", "failure_probability")).getField("failure_probability").alias("failure_probability"),
        F.count(F.lit(1)).alias("n_scores"),
    )
    merged = assemble_predictions(required, first, rates, clusters).select("row_id", "failure_probability")
    return merged.join(first.select("row_id", "n_scores"), "row_id", "left").select(
        "row_id", "failure_probability", F.coalesce("n_scores", F.lit(0)).cast("long").alias("n_scores")
    )


def coverage_check(required: DataFrame, predictions: DataFrame, clusters: Sequence[str] = config.CLUSTERS) -> DataFrame:
    """Per cluster of the required ids: missing ids, extra ids and row-count agreement."""
    req = required.select("row_id").distinct().withColumn("_req", F.lit(True))
    pred = predictions.groupBy("row_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.count(F.col("failure_probability")).alias("_probs")
    )
    both = req.join(pred, "row_id", "full_outer").withColumn("cluster", cluster_of_row_id("row_id", clusters))
    req_flag = F.col("_req").isNotNull()
    has_prob = F.coalesce(F.col("_probs"), F.lit(0)) > 0
    per = both.groupBy("cluster").agg(
        F.count_if(req_flag).alias("n_required"),
        F.count_if(has_prob).alias("n_predicted"),
        F.count_if(req_flag & ~has_prob).alias("n_missing"),
        F.count_if(~req_flag & F.col("_rows").isNotNull()).alias("n_extra"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("n_rows"),
    )
    ok = (F.col("n_missing") == 0) & (F.col("n_extra") == 0) & (F.col("n_rows") == F.col("n_required"))
    return per.withColumn("ok", ok)


def require_full_coverage(check_rows: Sequence) -> None:
    """Raise unless every cluster row of a coverage check is ok (rows: one per cluster)."""
    bad = [r for r in check_rows if not r["ok"]]
    if bad:
        detail = ", ".join(
            f"{r['cluster']}: missing {r['n_missing']}, extra {r['n_extra']}, rows {r['n_rows']}/{r['n_required']}" for r in bad
        )
        raise RuntimeError(f"predictions do not cover the required ids exactly ({detail})")


def report_usage(pred_rows: Sequence) -> None:
    for r in pred_rows:
        log.info("cluster %s: %d scored by a model, %d by the base rate", r["cluster"], r["n_model"], r["n_fallback"])
