"""Corpus jobs: each reads the tables in one folder and returns one row per document, page or piece."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.llm import (
    decontamination, html, language, licenses, likelihood, ngram_join, packing, quality, resampling, secrets, toxicity,
    warc,
)
from starmart.sources.tables import read_source


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity."""
    return toxicity.toxicity_report(read_source(spark, folder, "documents"), read_source(spark, folder, "labels"))


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences."""
    return packing.pack_documents(read_source(spark, folder, "documents"))


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Find licence statements in every document."""
    return licenses.license_report(read_source(spark, folder, "documents"))


def join_similar(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose word shingles are nearly the same."""
    return ngram_join.component_report(read_source(spark, folder, "documents"))


def apply_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measure every document and judge it by the threshold table."""
    return quality.quality_report(read_source(spark, folder, "documents"))


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Find credentials in every document."""
    return secrets.secret_report(read_source(spark, folder, "documents"))


def score_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a language model learnt from all of them."""
    return likelihood.likelihood_report(read_source(spark, folder, "documents"))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document."""
    return language.language_report(read_source(spark, folder, "documents"))


def find_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Find benchmark passages in every document."""
    return decontamination.contamination_report(read_source(spark, folder, "documents"),
                                                read_source(spark, folder, "benchmark"))


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every page."""
    return html.page_texts(read_source(spark, folder, "pages"))


def draw_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Draw the tenth of the documents that looks most like the benchmark."""
    return resampling.resample(read_source(spark, folder, "documents"), read_source(spark, folder, "benchmark"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives and report the records read back."""
    return warc.archive_report(read_source(spark, folder, "pages"))
