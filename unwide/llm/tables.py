"""Intermediate tables and join helpers that avoid shuffling document text where possible."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from unwide.functions.columns import col
from unwide.operators.skew import lookup_join
from unwide.runtime import new_folder, session_settings, shuffle_partition_count

# Maximum estimated uncompressed size of a table to broadcast.
MAX_BROADCAST_BYTES = 32 * 1024 * 1024

_WRITE_CONF = {
    # Upstream shuffle files are no longer needed once a table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Spark's default batch sizes suit small rows. With documents, each batch copy takes tens of MB.
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}


def select_texts(
    docs: DataFrame, id_col: str, text_col: str, *extra_cols: Column
) -> DataFrame:
    """Select ``doc_id``, ``text`` (empty if null) and ``extra_cols``, dropping null ids."""
    return docs.select(
        col(id_col).cast("long").alias("doc_id"),
        F.coalesce(col(text_col).cast("string"), F.lit("")).alias("text"),
        *extra_cols,
    ).filter(F.col("doc_id").isNotNull())


class ScratchSpace:
    """Temporary tables in shared storage, deleted on exit when used as a context manager."""

    def __init__(self) -> None:
        self._made: list[tuple[DataFrame, str]] = []

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_) -> None:
        self.release(*(table for table, _ in self._made))

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to a new Parquet directory and return a DataFrame that reads from it."""
        spark = df.sparkSession
        folder = new_folder(spark, "stage")
        with session_settings(spark, _WRITE_CONF):
            df.write.parquet(folder, compression="zstd")
        table = spark.read.schema(df.schema).parquet(folder)
        self._made.append((table, folder))
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete tables returned by ``store``. They must not be read afterwards."""
        released_ids = {id(table) for table in tables}
        for table, folder in self._made:
            if id(table) in released_ids:
                spark = table.sparkSession
                path = spark._jvm.org.apache.hadoop.fs.Path(folder)
                path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
        self._made = [entry for entry in self._made if id(entry[0]) not in released_ids]


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` without cleaning it up, so lazily evaluated results can still read it."""
    return ScratchSpace().store(df)


def shard_count(spark: SparkSession, items: int, items_per_shard: int) -> int:
    """Return a shard count that uses the whole cluster and respects ``items_per_shard``."""
    return max(shuffle_partition_count(spark), -(-items // items_per_shard))


def total(df: DataFrame, value: Column) -> int:
    """Return the sum of ``value``, or 0 if there are no rows."""
    return df.agg(F.sum(value.cast("long"))).first()[0] or 0


def join_lookup_table(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: str | list[str],
    how: str,
    hot_keys: bool = False,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` on non-null keys to a materialized ``lookup_df`` with one row per key.

    The lookup table is broadcast if its estimated size is at most ``MAX_BROADCAST_BYTES``.
    Otherwise both sides are shuffled, and ``hot_keys`` enables salting of skewed join keys. Pass
    ``keys_from`` to count keys in a table with the same keys that is cheaper to read than ``rows``.
    """
    if (
        total(lookup_df, _estimate_row_bytes(F.struct("*"), lookup_df.schema))
        <= MAX_BROADCAST_BYTES
    ):
        return rows.join(F.broadcast(lookup_df), on, how)
    if hot_keys:
        return lookup_join(rows, lookup_df, on, how, keys_from)
    # Use a shuffle hash join to avoid sorting the large rows.
    return rows.join(lookup_df.hint("shuffle_hash"), on, how)


def _estimate_row_bytes(value: Column, kind: DataType) -> Column:
    """Estimate the size of ``value`` in bytes in Spark's row format."""
    if isinstance(kind, StructType):
        payload_bytes = sum(
            _estimate_row_bytes(value[field.name], field.dataType) for field in kind
        )
    elif isinstance(kind, ArrayType):
        zero = F.lit(0).cast("long")
        payload_bytes = F.aggregate(
            value, zero, lambda acc, x: acc + _estimate_row_bytes(x, kind.elementType)
        )
    elif isinstance(kind, (StringType, BinaryType)):
        payload_bytes = F.octet_length(value).cast("long")
    else:
        return F.lit(8)
    return F.coalesce(payload_bytes, F.lit(0)) + 8


def filter_documents(docs: DataFrame, selected_df: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is in ``selected_df``, keeping all columns."""
    ids = materialize(selected_df.select("doc_id").distinct())
    return join_lookup_table(docs, ids, "doc_id", "left_semi").select(
        *map(col, docs.columns)
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping the text that sorts last. Only duplicates are shuffled."""
    duplicate_ids = materialize(
        docs.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return docs
    row_number_col = _unused_name(docs)
    window = Window.partitionBy("doc_id").orderBy(F.desc("text"))
    deduplicated_docs = (
        join_lookup_table(docs, duplicate_ids, "doc_id", "left_semi")
        .withColumn(row_number_col, F.row_number().over(window))
        .filter(F.col(row_number_col) == 1)
        .drop(row_number_col)
    )
    unique_docs = join_lookup_table(docs, duplicate_ids, "doc_id", "left_anti")
    return unique_docs.union(deduplicated_docs).select(*map(col, docs.columns))


def repeat_documents(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of ``docs`` by the ``copies`` count for its ``doc_id`` in ``plan``."""
    copies_col = _unused_name(docs)
    copy_counts = materialize(
        plan.filter("copies > 0")
        .groupBy("doc_id")
        .agg(F.max("copies").alias(copies_col))
    )
    return (
        join_lookup_table(docs, copy_counts, "doc_id", "inner")
        .withColumn(copies_col, F.explode(F.sequence(F.lit(1), copies_col)))
        .select(*map(col, docs.columns))
    )


def _unused_name(df: DataFrame) -> str:
    return "_" * (1 + max(map(len, df.columns)))
