"""Sums and maxima over all earlier rows of a key, exact and without gathering a key in one task.

Rows are sorted into range blocks of bounded size. Each block is swept on its
own; what earlier blocks of the same key add comes from one total per key and
block, so a key that holds most of the rows is still shared between many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from failcast.sources import store

BLOCK = "_block"
_FUNCTIONS = {"sum": F.sum, "max": F.max}


def sorted_blocks(spark: SparkSession, rows: DataFrame, keys: Sequence[str], order: Sequence[str], name: str, blocks: int | None = None) -> DataFrame:
    """Store ``rows`` in range blocks by ``keys`` and ``order``; ``_block`` numbers them in that order.

    There are ``blocks`` of them at most; Spark chooses their number where none is given.

    The table is written because block borders come from a sample: a second evaluation could draw others.
    """
    path = store.fresh_dir(spark, name)
    number = [] if blocks is None else [blocks]
    store.publish(spark, rows.repartitionByRange(*number, *keys, *order).withColumn(BLOCK, F.spark_partition_id()), path)
    return spark.read.parquet(path)


def with_earlier(blocks: DataFrame, keys: Sequence[str], order: Sequence[str], totals: dict[str, tuple[str, Column]]) -> DataFrame:
    """Add to each row the ``sum`` or ``max`` of an expression over the rows before it in its key.

    ``totals`` maps a new column to its function and expression. Keys must not
    be NULL. Without earlier rows a sum is 0 and a maximum NULL.
    """
    before = Window.partitionBy(*keys, BLOCK).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    blocks_before = Window.partitionBy(*keys).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    per_block = blocks.groupBy(*keys, BLOCK).agg(*[_FUNCTIONS[f](c).alias(n) for n, (f, c) in totals.items()])
    carried = per_block.select(
        *keys, BLOCK, *[_FUNCTIONS[f](n).over(blocks_before).alias(f"_carried_{n}") for n, (f, _) in totals.items()]
    )
    swept = blocks.select("*", *[_FUNCTIONS[f](c).over(before).alias(n) for n, (f, c) in totals.items()])

    def combined(name: str, function: str) -> Column:
        here, earlier = F.col(name), F.col(f"_carried_{name}")
        if function == "sum":
            return (F.coalesce(here, F.lit(0)) + F.coalesce(earlier, F.lit(0))).alias(name)
        return F.greatest(here, earlier).alias(name)

    return swept.join(carried, [*keys, BLOCK]).select(
        *blocks.columns, *[combined(n, f) for n, (f, _) in totals.items()]
    )
