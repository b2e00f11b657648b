"""Time-respecting training and validation split, per cluster.

Every profile gets one part: ``no_start`` (NULL start), ``train`` or ``val``
(the final split), ``discarded`` (official validation rows dropped when a
cluster falls back to a tail holdout) or ``unassigned`` (outside both
ranges). Range ends are dates compared as midnight timestamps, so a job
starting at 00:00:01 on the last training day is outside training.

The per-cluster decisions (trusted official validation or fallback) are
aggregates with one row per cluster, broadcast back onto the profiles; the
split-range table itself has one row per configured cluster and never grows.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from failcast import config

log = logging.getLogger("failcast")

PARTS = ("no_start", "train", "val", "discarded", "unassigned")


def check_ranges(range_rows: Sequence) -> None:
    """Reject split ranges whose training and validation ranges overlap or are reversed."""
    for r in range_rows:
        if r["train_start"] > r["train_end"] or r["val_start"] > r["val_end"]:
            raise ValueError(f"cluster {r['cluster']}: a range ends before it starts")
        if r["train_start"] <= r["val_end"] and r["val_start"] <= r["train_end"]:
            raise ValueError(f"cluster {r['cluster']}: training and validation ranges overlap")


def _midnight(c: str) -> F.Column:
    return F.to_timestamp_ntz(F.col(c))


def _range_flags(profiles: DataFrame, ranges: DataFrame) -> DataFrame:
    r = ranges.select(
        "cluster",
        _midnight("train_start").alias("_ts"),
        _midnight("train_end").alias("_te"),
        _midnight("val_start").alias("_vs"),
        _midnight("val_end").alias("_ve"),
    )
    st = F.col("start_time")
    return (
        profiles.join(F.broadcast(r), "cluster", "left")
        .withColumn("_in_train", F.coalesce(st.between(F.col("_ts"), F.col("_te")), F.lit(False)))
        .withColumn("_in_val", F.coalesce(st.between(F.col("_vs"), F.col("_ve")), F.lit(False)))
    )


def validation_gate(
    profiles: DataFrame,
    ranges: DataFrame,
    min_rows: int = config.MIN_TRUSTED_VAL_ROWS,
) -> DataFrame:
    """Per configured cluster: official validation size, classes, and the source to use."""
    flagged = _range_flags(profiles.where(F.col("start_time").isNotNull()).select("cluster", "start_time", "label"), ranges)
    counts = flagged.groupBy("cluster").agg(
        F.count_if(F.col("_in_val")).alias("n_official_val"),
        F.size(F.collect_set(F.when(F.col("_in_val"), F.col("label")))).alias("n_classes"),
    )
    gate = ranges.select("cluster").join(counts, "cluster", "left").select(
        "cluster",
        F.coalesce(F.col("n_official_val"), F.lit(0)).cast("long").alias("n_official_val"),
        F.coalesce(F.col("n_classes"), F.lit(0)).cast("int").alias("n_classes"),
    )
    trusted = (F.col("n_official_val") >= min_rows) & (F.col("n_classes") == 2)
    return gate.withColumn("source", F.when(trusted, F.lit("official")).otherwise(F.lit("fallback")))


def assign_parts(
    profiles: DataFrame,
    ranges: DataFrame,
    min_rows: int = config.MIN_TRUSTED_VAL_ROWS,
    holdout_days: int = config.HOLDOUT_DAYS,
) -> DataFrame:
    """Every profile with its ``part`` and its cluster's validation ``source``."""
    gate = validation_gate(profiles, ranges, min_rows).select("cluster", "source")
    flagged = _range_flags(profiles, ranges).join(F.broadcast(gate), "cluster", "left")
    cutoff = F.col("_te") - F.make_dt_interval(F.lit(holdout_days))
    official = F.col("source") == F.lit("official")
    part = (
        F.when(F.col("start_time").isNull(), F.lit("no_start"))
        .when(F.col("_in_train") & official, F.lit("train"))
        .when(F.col("_in_train") & (F.col("start_time") > cutoff), F.lit("val"))
        .when(F.col("_in_train"), F.lit("train"))
        .when(F.col("_in_val") & official, F.lit("val"))
        .when(F.col("_in_val"), F.lit("discarded"))
        .otherwise(F.lit("unassigned"))
    )
    return flagged.withColumn("part", part).drop("_ts", "_te", "_vs", "_ve", "_in_train", "_in_val")


def time_split(
    profiles: DataFrame,
    ranges: DataFrame,
    min_rows: int = config.MIN_TRUSTED_VAL_ROWS,
    holdout_days: int = config.HOLDOUT_DAYS,
) -> DataFrame:
    """Profiles that end in the final train or val set, with ``split`` and ``source``."""
    parts = assign_parts(profiles, ranges, min_rows, holdout_days)
    return parts.where(F.col("part").isin("train", "val")).withColumnRenamed("part", "split")


def backtest_cutoffs(ranges: DataFrame, folds: int = config.BACKTEST_FOLDS, days: int = config.BACKTEST_DAYS) -> DataFrame:
    """The ``cutoff`` of every cluster and ``fold``: fold k stops training k periods before the training range ends."""
    numbered = ranges.select("cluster", "train_start", "train_end", F.explode(F.sequence(F.lit(1), F.lit(folds))).alias("fold"))
    return numbered.withColumn("cutoff", _midnight("train_end") - F.make_dt_interval(F.col("fold") * days))


def backtest_parts(
    profiles: DataFrame, ranges: DataFrame, folds: int = config.BACKTEST_FOLDS, days: int = config.BACKTEST_DAYS
) -> DataFrame:
    """Each profile of the training range once for every ``fold`` it belongs to, with its ``split``.

    A fold trains on the jobs that start up to its cutoff and validates on those of the
    ``days`` days after it; later jobs play no part in it.
    """
    cutoffs = backtest_cutoffs(ranges, folds, days)
    start = F.col("start_time")
    rows = profiles.join(F.broadcast(cutoffs), "cluster").where(start.between(_midnight("train_start"), _midnight("train_end")))
    rows = rows.where(start <= F.col("cutoff") + F.make_dt_interval(F.lit(days)))
    split = F.when(start <= F.col("cutoff"), F.lit("train")).otherwise(F.lit("val"))
    return rows.select(*profiles.columns, "fold", split.alias("split"))


def split_summary(parts: DataFrame) -> DataFrame:
    """Rows, failures and failure rate per cluster and part."""
    return parts.groupBy("cluster", "part").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("label") == 1).alias("n_pos"),
    ).withColumn("pos_rate", F.col("n_pos") / F.col("n_rows"))


def validation_health(split: DataFrame, ranges: DataFrame) -> DataFrame:
    """Per configured cluster: final validation size, failures, and whether AP is defined."""
    counts = split.where(F.col("split") == "val").groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n_val"), F.count_if(F.col("label") == 1).alias("n_val_pos")
    )
    out = ranges.select("cluster").join(counts, "cluster", "left").select(
        "cluster",
        F.coalesce("n_val", F.lit(0)).cast("long").alias("n_val"),
        F.coalesce("n_val_pos", F.lit(0)).cast("long").alias("n_val_pos"),
    )
    status = (
        F.when(F.col("n_val") == 0, F.lit("empty"))
        .when((F.col("n_val_pos") == 0) | (F.col("n_val_pos") == F.col("n_val")), F.lit("single_class"))
        .otherwise(F.lit("ok"))
    )
    return out.withColumn("status", status)


def warn_health(health_rows: Sequence) -> None:
    """Log the clusters whose final validation set cannot yield an average precision."""
    for r in health_rows:
        if r["status"] != "ok":
            log.warning("cluster %s: final validation set is %s (%d rows, %d failures)", r["cluster"], r["status"], r["n_val"], r["n_val_pos"])


def base_rate(split: DataFrame, ranges: DataFrame) -> DataFrame:
    """Fallback failure probability per configured cluster: mean label of its final train rows."""
    counts = split.where(F.col("split") == "train").groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n_train"), F.count_if(F.col("label") == 1).alias("n_pos")
    )
    out = ranges.select("cluster").join(counts, "cluster", "left").select(
        "cluster",
        F.coalesce("n_train", F.lit(0)).cast("long").alias("n_train"),
        F.coalesce("n_pos", F.lit(0)).cast("long").alias("n_pos"),
    )
    return out.withColumn(
        "base_rate", F.when(F.col("n_train") > 0, F.col("n_pos") / F.col("n_train")).otherwise(F.lit(None).cast("double"))
    )
