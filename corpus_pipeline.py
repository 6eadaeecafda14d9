"""From raw documents to packed training sequences, one stage after the other.

Every stage reads what the one before it has written, and all but the last return the
columns of the documents.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadweave.llm import near_duplicates, packing, personal_data, quality, repeated_text
from roadweave.llm.stored import stored

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _measured(docs: DataFrame) -> DataFrame:
    """Bring the length column up to date with the texts."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop poor documents, and the lines that many documents of one host share."""
    return _measured(quality.filter_documents(docs))


def near_duplicate_removal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word sequences."""
    return near_duplicates.drop_near_duplicates(docs, percent=80, words=5)


def repeated_text_removal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut long passages that occur more than once."""
    return _measured(repeated_text.remove_repeated_text(docs))


def personal_data_masking(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return _measured(personal_data.mask_documents(docs, personal_data.fit_tagger(docs)))


def sequence_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, cut and placed into training sequences."""
    return packing.pack_documents(docs, packing.tokenizer_file("word_bpe_49k.json"))


STAGES: list[tuple[str, Stage]] = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicate_removal),
    ("repeated_text", repeated_text_removal),
    ("personal_data", personal_data_masking),
    ("packing", sequence_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
