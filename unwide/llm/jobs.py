"""Predefined corpus jobs. Each takes a SparkSession and the directory of the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unwide.llm import packing
from unwide.llm.exact_dedup import exact_duplicates
from unwide.llm.line_dedup import remove_repeated_chunks
from unwide.llm.mixing import mix_sources
from unwide.llm.neighbors import nearest_neighbors
from unwide.llm.quality import QualityClassifier
from unwide.llm.simhash import near_duplicates
from unwide.llm.style_tree import extract_main_text
from unwide.llm.suffix_dedup import remove_repeated_substrings
from unwide.llm.tables import filter_documents, materialize

# Assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (1, 2, 3)

# Embeddings whose id is a multiple of this are used as nearest neighbor queries.
QUERY_STEP = 50

# DuckDB SQL equivalent of find_exact_duplicates.
EXACT_DUPLICATES_SQL = """
WITH plain AS (
    SELECT doc_id, translate(
        coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS t
    FROM documents
)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id = max(doc_id) OVER copies AS kept, sha256(t) AS text_sha256
FROM plain
WINDOW copies AS (PARTITION BY t)
"""


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from the Parquet file or directory ``<table>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def find_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the copy of its text to keep: the latest (highest id)."""
    return exact_duplicates(load(spark, data_dir, "documents"))


def remove_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate spans of lines from the documents, keeping the first occurrence."""
    return remove_repeated_chunks(load(spark, data_dir, "documents"))


def pack_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the position of each chunk."""
    return build_packing_manifest(load(spark, data_dir, "documents"))


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Chunk and pack ``docs``, replacing each chunk's token ids with a checksum."""
    chunks = packing.chunk_documents(docs).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return packing.pack_chunks(materialize(chunks), packing.pool_count(docs))


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and near-duplicate group."""
    return near_duplicates(load(spark, data_dir, "documents"))


def mix_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's contribution to a reweighted mix the same size as the corpus."""
    return mix_sources(load(spark, data_dir, "documents"), SOURCE_WEIGHTS).drop(
        "budget"
    )


def find_nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each query's five nearest neighbors among all embeddings."""
    embeddings = load(spark, data_dir, "embeddings")
    return nearest_neighbors(
        embeddings, embeddings.filter(F.col("vec_id") % QUERY_STEP == 0), k=5
    )


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity and pass flag, using a model of the trusted documents."""
    return train_classifier_on_trusted_docs(spark, data_dir).classify(
        load(spark, data_dir, "documents")
    )


def train_classifier_on_trusted_docs(
    spark: SparkSession, data_dir: str
) -> QualityClassifier:
    """Train a classifier on documents labeled high quality and not labeled toxic."""
    trusted_labels = load(spark, data_dir, "labels").filter(
        "quality = 1 AND toxic IS DISTINCT FROM 1"
    )
    return QualityClassifier.train(
        filter_documents(load(spark, data_dir, "documents"), trusted_labels)
    )


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(load(spark, data_dir, "pages"))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings of 100+ bytes; return removal stats and each remaining text's hash."""
    return remove_repeated_substrings(load(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("remaining", 256).alias("kept_sha256"),
    )
