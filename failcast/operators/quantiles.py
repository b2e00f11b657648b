"""Percentiles of the signals for any period, from small summaries of each hour."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from failcast import config

#: Size of a summary: with it, ranks are off by less than 0.4% in 99 of 100 cases, however many summaries are merged.
SKETCH_SIZE = 1000
SHARES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def hourly_summaries(readings: DataFrame, signals: Sequence[str] = config.SIGNALS, size: int = SKETCH_SIZE) -> DataFrame:
    """``cluster``, ``hour``, ``signal`` and a mergeable ``sketch`` of the hour's usable values; hours without any have no row."""
    stacked = readings.select(
        "cluster", F.date_trunc("hour", "time").cast("timestamp_ntz").alias("hour"),
        F.explode(F.array(*(F.struct(F.lit(s).alias("signal"), F.col(s).alias("value")) for s in signals))).alias("s"),
    ).where("hour is not null and s.value is not null and not isnan(s.value)")
    return stacked.groupBy("cluster", "hour", F.col("s.signal").alias("signal")).agg(F.kll_sketch_agg_double("s.value", size).alias("sketch"))


def period_quantiles(summaries: DataFrame, period: Column, size: int = SKETCH_SIZE) -> DataFrame:
    """Number of values and percentiles per cluster, ``period`` (an expression over ``hour``) and signal."""
    merged = summaries.groupBy("cluster", period, "signal").agg(F.kll_merge_agg_double("sketch", size).alias("sketch"))
    quantiles = [F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in SHARES.items()]
    return merged.withColumn("n", F.kll_sketch_get_n_double("sketch")).select("*", *quantiles).drop("sketch")
