"""Small helpers shared by the text operators: storing intermediate tables and row identity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from failcast.sources import store


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the session's shared work folder and return it reread.

    The returned table has no lineage, so a lost executor costs at most the
    reading of a file, and steps that use the table repeatedly don't compute it again.
    """
    spark = df.sparkSession
    path = store.fresh_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def text_bytes(docs: DataFrame, text_col: str = "text") -> Column:
    """The text as UTF-8 bytes, NULL as empty: what the Python steps read."""
    return F.coalesce(docs[text_col].cast("binary"), F.lit(b""))


def text_key(docs: DataFrame) -> Column:
    """A 64-bit hash of the text that, beside ``doc_id``, identifies a document's row."""
    return F.xxhash64(docs["text"])


def match_documents(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Rows of ``docs`` that occur (``left_semi``) or don't occur (``left_anti``) in ``keys``.

    ``keys`` has the columns ``doc_id`` and ``text_key``. NULL ids match NULL ids.
    """
    keys = keys.select(F.col("doc_id").alias("_key_id"), F.col("text_key").alias("_key_text"))
    return docs.join(keys, docs["doc_id"].eqNullSafe(keys["_key_id"]) & (text_key(docs) == keys["_key_text"]), how)


def join_spread(many: DataFrame, one: DataFrame, on: list[str], copies: int = 16) -> DataFrame:
    """Left join of ``many`` with ``one``, which has each key once, where a few keys may have most rows of ``many``.

    The rows of a key are spread over ``copies`` tasks, and ``one`` is repeated for each.
    """
    part = F.pmod(F.xxhash64(*many.columns), F.lit(copies)).cast("int")
    repeated = one.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
    return many.withColumn("_part", part).join(repeated, [*on, "_part"], "left").drop("_part")
