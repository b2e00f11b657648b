"""Jobs that look behind the forecast: node load, job lifetimes, profile versions, percentiles, reasons and decisions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from failcast.operators import change_points, decisions, lifetimes, neighbours, quantiles, reasons, shrinkage, similar_jobs, versions
from failcast.plans import jobs, model_jobs, tables
from failcast.plans.forecast import ForecastRun


def node_neighbour_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """What other jobs did on each job's nodes during its early window."""
    return neighbours.node_neighbour_load(tables.labelled_readings(spark, data_dir), tables.scoring_readings(spark, data_dir))


def job_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The separate jobs behind reused ids."""
    return lifetimes.job_runs(tables.labelled_readings(spark, data_dir))


def failure_hazard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk of failing by hour of run time."""
    return lifetimes.failure_hazard(tables.labelled_readings(spark, data_dir))


def profiles_as_known_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of the scoring profiles with the hours in which it was the latest."""
    return versions.profiles_as_known_at(tables.scoring_readings(spark, data_dir))


def signal_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly percentiles of every signal, answered from stored hourly summaries."""
    hourly = tables.materialize(spark, quantiles.hourly_summaries(tables.labelled_readings(spark, data_dir)), "hourly-signal-summaries")
    monthly = quantiles.period_quantiles(hourly, F.trunc(F.to_date("hour"), "month").alias("month"))
    return monthly.select("cluster", "month", "signal", "n", *quantiles.SHARES)


def guaranteed_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts for new jobs with a bounded share of missed failures."""
    run = ForecastRun(spark, data_dir)
    thresholds = decisions.alert_thresholds(model_jobs.validation_scores(spark, data_dir), run.clusters())
    return decisions.guaranteed_alerts(run.scores(), thresholds)


def early_stop_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Node-hours that stopping likely failures at their decision point would have saved on the validation jobs."""
    run = ForecastRun(spark, data_dir)
    return decisions.early_stop_savings(
        model_jobs.validation_scores(spark, data_dir), run.labelled_profiles(), tables.labelled_readings(spark, data_dir), run.ranges()
    )


def prediction_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each input's share in the prediction of every new job."""
    run = ForecastRun(spark, data_dir)
    fitted = {c: m.model for c, m in run.models().items() if m.model is not None}
    return reduce(DataFrame.unionByName, (reasons.prediction_reasons(run.unlabelled_profiles(), c, m) for c, m in fitted.items()))


def signal_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stretches of steady level of every labelled job's signals."""
    return change_points.signal_change_points(tables.labelled_readings(spark, data_dir))


def shrunken_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failure rates of accounts, queues and nodes, those with few jobs drawn towards their peers'."""
    nodes = jobs.host_failure_report(spark, data_dir).select(
        "cluster", F.lit("host").alias("column"), F.col("host").alias("level"), "n_jobs", F.col("n_failed").alias("n_pos")
    )
    counts = jobs.category_failure_rates(spark, data_dir).drop("failure_rate").unionByName(nodes)
    return shrinkage.shrunken_failure_rates(tables.materialize(spark, counts, "failure-counts"))


def similar_past_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten finished jobs that began most like each new job, and how they ended."""
    ends = tables.labelled_readings(spark, data_dir).groupBy("cluster", "jid").agg(F.min("end_time").alias("end_time"))
    past = jobs.build_labelled_profiles(spark, data_dir).join(ends, ["cluster", "jid"])
    past = tables.materialize(spark, past, "past-profiles")
    new = tables.materialize(spark, jobs.build_unlabelled_profiles(spark, data_dir), "new-profiles")
    return similar_jobs.similar_past_jobs(spark, past, new)
