"""Jobs built on the typical run time of similar earlier jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from failcast.operators import runtime
from failcast.plans import tables


def typical_runtime(spark: SparkSession, data_dir: str) -> DataFrame:
    return runtime.typical_runtime(tables.labelled_readings(spark, data_dir))


def adaptive_window_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    readings = tables.labelled_readings(spark, data_dir)
    typical = tables.materialize(spark, runtime.typical_runtime(readings), "typical-runtime")
    return runtime.adaptive_window_profiles(readings, typical)
