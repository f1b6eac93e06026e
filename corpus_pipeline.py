"""From raw documents to packed training sequences, in four stored stages.

Low-quality documents go first, then toxic ones; of near-duplicates one stays;
what is left is tokenized and packed. Every stage is written as Parquet and read
back, so a lost executor costs at most the stage at hand.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeline.llm import near_texts, packing, quality, toxicity
from chargeline.llm.tables import read_table, stored
from chargeline.llm.tokens import default_ranks_path


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects. It learns from the labelled ones among ``docs``."""
    model = quality.train_quality(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(quality.quality_of("text", model) >= quality.THRESHOLD)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity classifier finds toxic. It learns from the labelled ones among ``docs``."""
    model = toxicity.train_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(toxicity.toxicity_of("text", model) < toxicity.THRESHOLD)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates: the one with the smallest doc_id, or any if none has one.

    Rows are told apart by a stored number of their own, so ids may be missing or repeated.
    """
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    classes = near_texts.near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"))
    members = rows.select("_row", "doc_id").join(classes.select(F.col("doc_id").alias("_row"), "class_id"), "_row")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))
    kept = members.groupBy("class_id").agg(first.alias("first")).select("first._row")
    return rows.join(kept, "_row", "left_semi").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and give every piece its place in a training sequence."""
    return packing.packed_documents(docs, default_ranks_path())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents and return what the last one makes."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
