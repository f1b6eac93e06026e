"""Jobs over stored tables: each takes (spark, data_dir) and returns its whole result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chargeline.llm import (
    bpe,
    fingerprints,
    licenses,
    main_text,
    mixing,
    near_texts,
    near_vectors,
    packing,
    quality,
    source_divergence,
    toxicity,
    warc,
)
from chargeline.llm.tables import read_table
from chargeline.llm.tokens import default_ranks_path


def extract_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_text.main_texts(read_table(spark, data_dir, "pages"))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token pieces and their places in training sequences."""
    return packing.packed_documents(read_table(spark, data_dir, "documents"), default_ranks_path())


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labelled ones."""
    return quality.quality_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from the labelled ones."""
    return toxicity.toxicity_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License names and notices in every document."""
    return licenses.license_report(read_table(spark, data_dir, "documents"))


def encode_bpe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text decoded from them."""
    return bpe.bpe_round_trip(read_table(spark, data_dir, "documents"), default_ranks_path())


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a web archive and report the records read back."""
    return warc.archived_pages(read_table(spark, data_dir, "pages"))


def deduplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicates that every document belongs to."""
    return near_texts.near_duplicates(read_table(spark, data_dir, "documents"))


def deduplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close neighbours and link component of every embedding."""
    return near_vectors.near_vectors(read_table(spark, data_dir, "embeddings"))


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document, from which likenesses can be estimated."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return fingerprints.with_fingerprint(docs, "text", "fingerprint").drop("text")


def compare_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language are apart, and the terms that each prefers."""
    return source_divergence.source_divergence(read_table(spark, data_dir, "documents"))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words to take from every document so that the sources meet their target weights."""
    return mixing.mixed_sources(read_table(spark, data_dir, "documents"))
