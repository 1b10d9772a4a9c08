"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the directory of the corpus
tables. Every stage except the last preserves its input columns. All stages drop rows with a null
``doc_id`` and return an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from unwide.llm import jobs
from unwide.llm.exact_dedup import exact_duplicates
from unwide.llm.mixing import mix_sources
from unwide.llm.simhash import near_duplicates
from unwide.llm.tables import (
    ScratchSpace,
    filter_documents,
    deduplicate_by_id,
    repeat_documents,
)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a classifier trained on trusted documents. Texts with no words are dropped."""
    predictions = jobs.train_classifier_on_trusted_docs(spark, sf_dir).classify(docs)
    return filter_documents(docs, predictions.filter("kept"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the largest id. Null and empty texts are treated as equal."""
    docs = deduplicate_by_id(docs)
    return filter_documents(docs, exact_duplicates(docs).filter("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the row with the smallest id in each group."""
    docs = deduplicate_by_id(docs)
    return filter_documents(docs, near_duplicates(docs).filter("kept"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight. Each row appears zero to three times with its original id."""
    return repeat_documents(docs, mix_sources(docs, jobs.SOURCE_WEIGHTS))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of every row, including duplicates, into 1,024-token sequences."""
    return jobs.build_packing_manifest(docs)


STAGES = [
    ("quality", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order, materializing each output as Parquet for the next stage to read."""
    scratch = ScratchSpace()
    docs = jobs.load(spark, sf_dir, "documents")
    for _, stage in STAGES:
        stage_input = docs
        docs = scratch.store(stage(spark, docs, sf_dir))
        scratch.release(stage_input)
    return docs
