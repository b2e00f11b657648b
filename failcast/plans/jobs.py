"""Jobs over a folder of input tables, one per report or stage.

Each job takes a Spark session and the folder of input tables and returns a
DataFrame. Jobs that store their result (profiles, readings) publish it
atomically under the session's work folder and return the stored table.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from failcast import config
from failcast.functions.columns import row_id, standin_score
from failcast.operators import audits, categories, correlation, drift, history, metrics, models, predictions, profiles, splits
from failcast.plans import tables
from failcast.sources import store
from failcast.sources.telemetry import scan_parquet_tree, with_cluster

log = logging.getLogger("failcast")


# ---------------------------------------------------------------- ingestion


def ingest_telemetry_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled readings tagged with their cluster, stored partitioned by cluster."""
    readings = tables.labelled_readings(spark, data_dir)
    path = store.fresh_dir(spark, "readings")
    store.publish(spark, readings, path, partition_by=("cluster",))
    return spark.read.parquet(path).select(*readings.columns)


def early_window_readings(spark: SparkSession, data_dir: str, pct: float = config.WINDOW_PCT) -> DataFrame:
    """Labelled readings inside each job's early window, stored partitioned by cluster."""
    readings = tables.labelled_readings(spark, data_dir)
    inside = profiles.early_window_readings(readings, pct)
    path = store.fresh_dir(spark, "window-readings")
    store.publish(spark, inside, path, partition_by=("cluster",))
    return spark.read.parquet(path).select(*readings.columns)


def compact_readings(spark: SparkSession, tree: str, rows_per_file: int = 500_000) -> DataFrame:
    """A tree of small hourly files as a few large ones, by cluster and month, each reading once."""
    readings = with_cluster(scan_parquet_tree(spark, tree))
    by_month = readings.withColumn("month", F.trunc(F.to_date("time"), "month"))
    sizes = by_month.groupBy(F.col("cluster").alias("_cluster"), F.col("month").alias("_month")).agg(F.ceil(F.count("*") / rows_per_file).alias("_files"))
    same_month = F.col("cluster").eqNullSafe(F.col("_cluster")) & F.col("month").eqNullSafe(F.col("_month"))
    sized = by_month.join(F.broadcast(sizes), same_month)  # one size per cluster and month
    # Copies agree in job, time and host, so one shuffle brings together both the copies of a reading and the rows of a file.
    dealt = sized.withColumn("_file", F.pmod(F.xxhash64("jid", "time", "host"), "_files")).drop("_cluster", "_month", "_files")
    unique = audits.unique_readings(dealt.repartition("cluster", "month", "_file")).drop("_file")
    path = store.fresh_dir(spark, "compact-readings")
    store.publish(spark, unique, path, partition_by=("cluster", "month"))
    return spark.read.parquet(path).select(*(c for c in readings.columns if c != "source_file"), "source_file", "n_copies")


# ----------------------------------------------------------------- profiles


def build_labelled_profiles(spark: SparkSession, data_dir: str, pct: float = config.WINDOW_PCT) -> DataFrame:
    return profiles.labelled_profiles(tables.labelled_readings(spark, data_dir), pct)


def build_unlabelled_profiles(spark: SparkSession, data_dir: str, pct: float = config.WINDOW_PCT) -> DataFrame:
    return profiles.unlabelled_profiles(tables.scoring_readings(spark, data_dir), pct)


def report_label_counts(prof: DataFrame) -> list:
    """Log and return per-cluster profile and label counts (one row per cluster)."""
    rows = label_balance_of(prof).collect()
    for r in rows:
        log.info("cluster %s: %d labelled profiles, %d failed, %d completed", r["cluster"], r["n_rows"], r["n_pos"], r["n_neg"])
    return rows


def labelled_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled profiles, stored partitioned by cluster, with per-cluster counts logged."""
    prof = build_labelled_profiles(spark, data_dir)
    path = store.fresh_dir(spark, "labelled-profiles")
    store.publish(spark, prof, path, partition_by=("cluster",))
    stored = spark.read.parquet(path).select(*prof.columns)
    report_label_counts(stored)
    return stored


def unlabelled_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring profiles, stored partitioned by cluster."""
    prof = build_unlabelled_profiles(spark, data_dir)
    path = store.fresh_dir(spark, "unlabelled-profiles")
    store.publish(spark, prof, path, partition_by=("cluster",))
    return spark.read.parquet(path).select(*prof.columns)


def window_sweep_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.window_sweep_profiles(tables.labelled_readings(spark, data_dir))


def cancelled_as_negative_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.cancelled_as_negative_profiles(tables.labelled_readings(spark, data_dir))


def signal_grid_long(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.signal_grid_long(tables.labelled_readings(spark, data_dir))


def signal_last(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.signal_last(tables.scoring_readings(spark, data_dir))


def signal_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.signal_slope(tables.scoring_readings(spark, data_dir))


def job_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.job_window_counts(tables.labelled_readings(spark, data_dir))


def approx_hosts_in_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.approx_hosts_in_window(tables.scoring_readings(spark, data_dir))


def job_deadlines(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.job_deadlines(tables.labelled_readings(spark, data_dir))


def job_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.job_attributes(tables.labelled_readings(spark, data_dir))


def queue_wait_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.queue_wait_times(tables.labelled_readings(spark, data_dir))


# ------------------------------------------------------------------- audits


def key_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.key_spans(tables.labelled_readings(spark, data_dir))


def key_reuse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key-reuse summary per cluster; unsafe clusters are logged, nothing stops."""
    audit = audits.key_reuse_audit(tables.labelled_readings(spark, data_dir))
    rows = audit.collect()  # one row per cluster
    audits.warn_unsafe_keys(rows)
    return spark.createDataFrame(rows, audit.schema)


def job_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.job_outcomes(tables.labelled_readings(spark, data_dir))


def outcome_state_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.outcome_state_counts(tables.labelled_readings(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.late_arrival_report(tables.labelled_readings(spark, data_dir))


def source_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.source_file_inventory(tables.labelled_readings(spark, data_dir))


def duplicate_reading_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.duplicate_reading_report(tables.labelled_readings(spark, data_dir))


def window_edge_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.window_edge_report(tables.labelled_readings(spark, data_dir))


def shared_jid_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.shared_jid_report(tables.labelled_readings(spark, data_dir))


def sparse_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    readings = tables.labelled_readings(spark, data_dir)
    kept = profiles.kept_labelled_readings(profiles.early_window_readings(readings))
    prof = profiles.labelled_profiles(readings)
    return audits.sparse_profile_report(kept, prof)


def host_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.host_failure_report(tables.labelled_readings(spark, data_dir))


def user_failure_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.user_failure_history(spark, tables.labelled_readings(spark, data_dir), tables.scoring_readings(spark, data_dir))


# ------------------------------------------------------ label statistics


def label_balance_of(prof: DataFrame) -> DataFrame:
    return prof.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("label") == 1).alias("n_pos"),
        F.count_if(F.col("label") == 0).alias("n_neg"),
    ).withColumn("pos_rate", F.col("n_pos") / F.col("n_rows"))


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_balance_of(build_labelled_profiles(spark, data_dir))


def feature_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return correlation.feature_coverage(build_labelled_profiles(spark, data_dir))


def correlation_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full correlation ranking (every eligible feature), stored and returned."""
    ranking = correlation.correlation_study(build_labelled_profiles(spark, data_dir))
    return tables.materialize(spark, ranking, "correlation-ranking")


def top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return correlation.top_features(correlation_study(spark, data_dir))


def watch_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return correlation.watch_list(correlation_study(spark, data_dir))


def model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled profiles projected onto the model inputs, keys and label in front."""
    return models.model_input_table(build_labelled_profiles(spark, data_dir))


# ------------------------------------------------------------------- splits


def split_parts(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Every labelled profile with its split part, stored once for the later steps.

    Where ``columns`` are given, only these, the cluster, start and label are computed and kept.
    """
    ranges = tables.split_ranges(spark, data_dir)
    splits.check_ranges(ranges.collect())  # one row per cluster
    prof = build_labelled_profiles(spark, data_dir)
    if columns:
        prof = prof.select(*dict.fromkeys(["cluster", "start_time", "label", *columns]))
    return splits.assign_parts(tables.materialize(spark, prof, "labelled-profiles"), ranges)


def final_split(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    parts = split_parts(spark, data_dir, *columns)
    return parts.where(F.col("part").isin("train", "val")).withColumnRenamed("part", "split")


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final train and validation rows, with missing-start and outside-range counts logged."""
    parts = tables.materialize(spark, split_parts(spark, data_dir), "split-parts")
    summary = splits.split_summary(parts).collect()  # clusters x parts rows
    for r in summary:
        if r["part"] in ("no_start", "unassigned"):
            log.info("cluster %s: %d profiles %s", r["cluster"], r["n_rows"], r["part"])
    split = parts.where(F.col("part").isin("train", "val")).withColumnRenamed("part", "split")
    ranges = tables.split_ranges(spark, data_dir)
    splits.warn_health(splits.validation_health(split, ranges).collect())  # one row per cluster
    profile_cols = profiles.profile_columns(True)
    for name in ("train", "val"):
        rows = split.where(F.col("split") == name).select(*profile_cols, "source")
        store.publish(spark, rows, store.fresh_dir(spark, f"split-{name}"), partition_by=("cluster",))
    return split.select("cluster", "jid", "split", "source", "start_time", "label")


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.split_summary(split_parts(spark, data_dir, "label"))


def validation_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.validation_gate(build_labelled_profiles(spark, data_dir), tables.split_ranges(spark, data_dir))


def validation_health(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.validation_health(final_split(spark, data_dir, "label"), tables.split_ranges(spark, data_dir))


def base_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.base_rate(final_split(spark, data_dir, "label"), tables.split_ranges(spark, data_dir))


def train_rows(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return final_split(spark, data_dir, *columns).where(F.col("split") == "train")


def category_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return categories.category_levels(train_rows(spark, data_dir, "account", "queue"))


def category_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return categories.category_failure_rates(train_rows(spark, data_dir, "account", "queue"))


def _train_and_levels(spark: SparkSession, data_dir: str):
    """Stored training rows, stored levels, and whether the levels are small enough to broadcast."""
    train = tables.materialize(spark, train_rows(spark, data_dir, "account", "queue"), "train-rows")
    levels, small = tables.bounded(spark, categories.category_levels(train), "levels")
    return train, levels, small


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    _, levels, small = _train_and_levels(spark, data_dir)
    return categories.encode_categories(build_unlabelled_profiles(spark, data_dir), levels, broadcast_levels=small)


def frequency_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    train, _, small = _train_and_levels(spark, data_dir)
    return categories.frequency_encoding(build_unlabelled_profiles(spark, data_dir), train, broadcast_levels=small)


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift of every model input between the final training rows and the jobs to be scored."""
    return drift.feature_drift(
        spark,
        train_rows(spark, data_dir),
        build_unlabelled_profiles(spark, data_dir),
        tables.split_ranges(spark, data_dir),
        profiles.model_feature_columns(),
    )


# ------------------------------------------------------------------ metrics


def _standin_val_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    split = final_split(spark, data_dir, "n_rows_in_window", "ncores")
    return split.where(F.col("split") == "val").select("cluster", "label", standin_score().alias("score"))


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation average precision of the stand-in score, per cluster."""
    return metrics.average_precision(_standin_val_scores(spark, data_dir), tables.split_ranges(spark, data_dir))


def binned_average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.binned_average_precision(_standin_val_scores(spark, data_dir), tables.split_ranges(spark, data_dir))


def macro_average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.macro_average_precision(average_precision(spark, data_dir))


# -------------------------------------------------------------- predictions


def required_by_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    return predictions.required_by_cluster(tables.required_ids(spark, data_dir))


def unscored_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    readings = tables.scoring_readings(spark, data_dir)
    prof = profiles.unlabelled_profiles(readings)
    return predictions.unscored_ids(tables.required_ids(spark, data_dir), prof, readings)


def fallback_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return predictions.fallback_predictions(unscored_ids(spark, data_dir), base_rate(spark, data_dir))


def tiered_fallback_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    train = tables.materialize(spark, train_rows(spark, data_dir, "account", "queue"), "train-rows")
    rates = splits.base_rate(train.withColumn("split", F.lit("train")), tables.split_ranges(spark, data_dir))
    level_rates, small = tables.bounded(spark, categories.category_failure_rates(train), "level-rates")
    return predictions.tiered_fallback_predictions(
        unscored_ids(spark, data_dir),
        tables.scoring_readings(spark, data_dir),
        rates,
        level_rates,
        broadcast_rates=small,
    )


def fallback_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return predictions.fallback_usage(tables.required_ids(spark, data_dir), build_unlabelled_profiles(spark, data_dir))


def standin_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Required ids assembled with the stand-in score in place of a model."""
    prof = build_unlabelled_profiles(spark, data_dir)
    scores = predictions.with_row_id(prof).select("row_id", standin_score().alias("failure_probability"))
    return predictions.assemble_predictions(tables.required_ids(spark, data_dir), scores, base_rate(spark, data_dir))


def assemble_with_standin_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stand-in assembly, checked for exact coverage, then written as one headed CSV file."""
    preds = tables.materialize(spark, standin_predictions(spark, data_dir), "standin-predictions")
    check = predictions.coverage_check(tables.required_ids(spark, data_dir), preds).collect()  # one row per cluster
    predictions.require_full_coverage(check)
    path = store.fresh_dir(spark, "standin-predictions-csv") + ".csv"
    store.write_single_csv(spark, preds.select("row_id", "failure_probability"), path)
    return preds.select("row_id", "failure_probability")


def merge_scoring_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stand-in scores of every delivered file, merged into one prediction per required id and one CSV file."""
    inside = profiles.early_window_readings(tables.scoring_readings(spark, data_dir))
    runs = (
        inside.groupBy("cluster", "jid", F.col("source_file").alias("run"))
        .agg(F.count(F.lit(1)).alias("n_rows_in_window"), F.min("ncores").alias("ncores"))
        .select(row_id().alias("row_id"), "run", standin_score().alias("failure_probability"))
    )
    merged = predictions.merge_runs(tables.required_ids(spark, data_dir), runs, base_rate(spark, data_dir))
    merged = tables.materialize(spark, merged, "merged-runs")
    store.write_single_csv(spark, merged.select("row_id", "failure_probability"), store.fresh_dir(spark, "merged-runs-csv") + ".csv")
    return merged


def coverage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage of the required ids per cluster; raises if any cluster has missing, extra or repeated ids."""
    check = predictions.coverage_check(tables.required_ids(spark, data_dir), standin_predictions(spark, data_dir))
    check = tables.materialize(spark, check, "coverage-check")
    predictions.require_full_coverage(check.collect())  # one row per cluster
    return check
