"""Corpus jobs over a folder of tables.

Each takes ``(spark, folder)``; the folder holds ``documents``, ``labels``, ``benchmark`` and ``pages``
as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchboard.llm import byte_bpe, decontamination, exact_dedup, html_text, licences, repeated_text, simhash, toxicity, url_filter
from switchboard.sources.tables import read_table


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, from a model fitted on two thirds of the labelled ones."""
    return toxicity.score_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def tokenize_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The number of tokens of every document, with digests of its ids and of what they decode to."""
    return byte_bpe.round_trip(read_table(spark, folder, "documents")).drop("ids")


def extract_page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_text(read_table(spark, folder, "pages"))


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark questions that documents hold, reworked ones included."""
    return decontamination.contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def group_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the copy of its text that stays."""
    return exact_dedup.duplicate_groups(read_table(spark, folder, "documents"))


def group_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, its fingerprint and its group of near duplicates."""
    return simhash.near_duplicate_groups(read_table(spark, folder, "documents"))


def scan_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices that documents hold, line by line."""
    return licences.scan(read_table(spark, folder, "documents"))


def remove_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings that a document with a smaller id has, as a digest."""
    cleaned = repeated_text.remove_repeats(read_table(spark, folder, "documents"))
    return cleaned.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def filter_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """For every web page, whether its address is worth reading, and the site rule that says so."""
    return url_filter.judge(read_table(spark, folder, "pages"))
