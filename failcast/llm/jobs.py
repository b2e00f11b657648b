"""The text operators applied to the tables of a folder, with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from failcast.llm import (
    collocations, decontamination, fertility, license_scan, packing, pii, ppm, quality_classifier, secret_scan, simhash, token_counts, url_filter,
)
from failcast.llm.tables import read_table


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts per kind and where it lies."""
    return pii.count_personal_data(read_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learnt from the labelled ones that aren't held out."""
    return quality_classifier.score_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts per kind and where they lie."""
    return secret_scan.count_secrets(read_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark passage, exact or edited, with the passage and the match's score."""
    found = decontamination.find_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.drop("text_key")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 4096 tokens."""
    return packing.list_packing(read_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and near-duplicate group."""
    groups = simhash.group_documents(read_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether every document passes the simple rules and suits a public tokenizer's vocabulary."""
    return fertility.judge_documents(read_table(spark, folder, "documents"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Words and tokens of every document."""
    return token_counts.count_tokens(read_table(spark, folder, "documents"))


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document's text is, learnt from those that aren't held out."""
    return ppm.score_documents(read_table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether every page is allowed or blocked, by a rule or through its aliases."""
    return url_filter.judge_pages(read_table(spark, folder, "pages"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's phrases whose words belong together most."""
    return collocations.find_collocations(read_table(spark, folder, "documents"))


def licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document names or quotes."""
    return license_scan.label_licences(read_table(spark, folder, "documents"))
