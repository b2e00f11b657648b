"""Loading the input tables of a forecast from one folder.

A folder holds ``telemetry`` (labelled readings), ``judge_telemetry``
(readings to score), ``required_ids`` and ``split_ranges``, one Parquet
table each. Readings come back with their ``cluster``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from failcast.sources import store
from failcast.sources.telemetry import (
    REQUIRED_IDS_SCHEMA,
    TELEMETRY_SCHEMA,
    UNLABELLED_SCHEMA,
    read_readings,
    read_split_ranges,
    with_cluster,
)


def labelled_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_cluster(read_readings(spark, f"{data_dir}/telemetry.parquet", TELEMETRY_SCHEMA))


def scoring_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_cluster(read_readings(spark, f"{data_dir}/judge_telemetry.parquet", UNLABELLED_SCHEMA))


def required_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(REQUIRED_IDS_SCHEMA).parquet(f"{data_dir}/required_ids.parquet")


def split_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_split_ranges(spark, f"{data_dir}/split_ranges.parquet")


def materialize(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the work folder and read it back.

    Used where one intermediate result feeds several later steps: the
    lineage is cut, each later step reads only the columns it needs, and a
    lost executor does not force the upstream scan to run again.
    """
    path = store.fresh_dir(spark, name)
    store.publish(spark, df, path)
    return spark.read.parquet(path)


def bounded(spark: SparkSession, df: DataFrame, name: str, max_rows: int = 1_000_000) -> tuple[DataFrame, bool]:
    """Store a table that is expected to be small and say whether it may be broadcast.

    The table is written once (so counting it does not recompute its
    inputs) and its row count is checked against ``max_rows``; beyond that
    the caller joins it with a shuffle instead of a broadcast.
    """
    stored = materialize(spark, df, name)
    return stored, stored.count() <= max_rows
