"""Preprocessing pipeline that turns raw documents into token ids for training.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. Every stage except the last preserves the columns
of ``docs``, whatever their names. Texts are never truncated, ids may be null or duplicated, and
empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from platerank.llm.bpe import Vocabulary, round_trip_documents
from platerank.llm.decontamination import drop_contaminated
from platerank.llm.near_duplicates import drop_near_duplicates
from platerank.llm.personal_data import mask_personal_data
from platerank.llm.quality_rules import filter_by_policy
from platerank.llm.tables import read_corpus, materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the default quality policy, including null and empty texts."""
    return filter_by_policy(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each cluster of exact or near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a passage from the ``benchmark`` table. Null texts are kept."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def mask(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. Null texts stay null."""
    masked = mask_personal_data(docs)
    if "n_chars" not in docs.columns:
        return masked
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return masked.withColumn("n_chars", coalesce(length, "n_chars"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, with hashes of the ids and of the decoded text."""
    return round_trip_documents(docs, Vocabulary())


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", mask),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing the output of each."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
