"""Reading telemetry: declared schemas, file-tree scans and cluster tagging."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from failcast import config
from failcast.functions.columns import cluster_of

_TS = T.TimestampNTZType()

# Columns of one labelled reading, in export order.
TELEMETRY_SCHEMA = T.StructType(
    [
        T.StructField("time", _TS),
        T.StructField("submit_time", _TS),
        T.StructField("start_time", _TS),
        T.StructField("end_time", _TS),
        T.StructField("timelimit", T.LongType()),
        T.StructField("nhosts", T.LongType()),
        T.StructField("ncores", T.LongType()),
        T.StructField("account", T.StringType()),
        T.StructField("queue", T.StringType()),
        T.StructField("host", T.StringType()),
        T.StructField("host_list", T.StringType()),
        T.StructField("jid", T.StringType()),
        T.StructField("unit", T.StringType()),
        T.StructField("jobname", T.StringType()),
        T.StructField("exitcode", T.StringType()),
        T.StructField("username", T.StringType()),
        T.StructField("value_cpuuser", T.DoubleType()),
        T.StructField("value_gpu", T.DoubleType()),
        T.StructField("value_memused", T.DoubleType()),
        T.StructField("value_memused_minus_diskcache", T.DoubleType()),
        T.StructField("value_nfs", T.DoubleType()),
        T.StructField("value_block", T.DoubleType()),
        T.StructField("source_file", T.StringType()),
    ]
)

# Unlabelled readings lack the outcome columns.
UNLABELLED_SCHEMA = T.StructType(
    [f for f in TELEMETRY_SCHEMA.fields if f.name not in config.BANNED_COLUMNS]
)

REQUIRED_IDS_SCHEMA = T.StructType(
    [T.StructField("row_id", T.StringType()), T.StructField("failure_probability", T.DoubleType())]
)

SPLIT_RANGES_SCHEMA = T.StructType(
    [
        T.StructField("cluster", T.StringType()),
        T.StructField("file_suffix", T.StringType()),
        T.StructField("train_start", T.DateType()),
        T.StructField("train_end", T.DateType()),
        T.StructField("val_start", T.DateType()),
        T.StructField("val_end", T.DateType()),
    ]
)


def read_readings(spark: SparkSession, path: str, schema: T.StructType = TELEMETRY_SCHEMA) -> DataFrame:
    """Read exported readings with a declared schema: one table, or a tree of hourly files of any depth.

    Rows of a table name their hourly file in ``source_file``; where they
    don't, it is the path of the file they were read from, relative to ``path``.
    """
    files = spark.read.schema(schema).option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").parquet(path)
    return files.withColumn("source_file", F.coalesce("source_file", _relative_path(path))).select(*schema.fieldNames())


def _relative_path(root: str) -> Column:
    """Path below ``root`` of the file that a row was read from."""
    root_path = re.sub(r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?", "", root).rstrip("/") + "/"
    file_path = F.regexp_replace(F.col("_metadata.file_path"), r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?", "")
    below = F.substring(file_path, len(root_path) + 1, 1 << 30)
    return F.when(F.startswith(file_path, F.lit(root_path)), below).otherwise(F.col("_metadata.file_name"))


def scan_parquet_tree(
    spark: SparkSession,
    root: str,
    schema: T.StructType = TELEMETRY_SCHEMA,
) -> DataFrame:
    """Read every ``*.parquet`` file below ``root``, at any depth, as one table.

    ``source_file`` is set to each file's path relative to ``root`` (for
    example ``2017-01/2017-01-12T09_C.parquet``). The schema is declared, so
    no file is opened to infer it, and Spark packs the many small hourly
    files into large read tasks.
    """
    data_schema = T.StructType([f for f in schema.fields if f.name != "source_file"])
    df = (
        spark.read.schema(data_schema)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .parquet(root)
    )
    return df.withColumn("source_file", _relative_path(root)).select(*schema.fieldNames())


def with_cluster(
    readings: DataFrame,
    suffixes: Sequence[tuple[str, str]] = config.CLUSTER_SUFFIXES,
    default: str = config.DEFAULT_CLUSTER,
) -> DataFrame:
    """Add ``cluster`` in front of the reading columns, from ``source_file``."""
    return readings.select(cluster_of("source_file", suffixes, default).alias("cluster"), *readings.columns)


def read_split_ranges(spark: SparkSession, path: str | None = None) -> DataFrame:
    """Split ranges from a table, or the defaults when no path is given."""
    if path is not None:
        return spark.read.schema(SPLIT_RANGES_SCHEMA).parquet(path)
    suffix = dict(config.CLUSTER_SUFFIXES)
    rows = [(c, suffix.get(c), a, b, v, w) for c, a, b, v, w in config.default_split_rows()]
    return spark.createDataFrame(rows, SPLIT_RANGES_SCHEMA)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Headed CSV with a declared schema: no type inference, so codes such as ``007`` stay text."""
    return spark.read.schema(schema).option("header", "true").option("mode", "FAILFAST").csv(path)


def read_required_ids_csv(spark: SparkSession, path: str) -> DataFrame:
    """Required ids delivered as CSV (``row_id`` and a placeholder probability)."""
    return read_csv(spark, path, REQUIRED_IDS_SCHEMA)
