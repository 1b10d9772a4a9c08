"""Key tracking and deduplication across micro-batches, using Spark's state store.

These jobs accept arbitrarily late data, so there is no watermark and the state retains a count per
key indefinitely. Use the RocksDB state store, as ``build_session`` does.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unwide.functions.columns import col, cols, require_columns
from unwide.model import ColumnNames, names, without
from unwide.operators.stacking import union_all
from unwide.streaming.table_stream import TableStream

RUNNING_COUNT = "__rows_so_far"
IS_NEW = "__is_new"
NEWLY_REPEATED = "__newly_repeated"


def track_keys(
    stream: DataFrame,
    key: Sequence[str],
    path: str,
    carry: Sequence[str] = (),
    **aggs: Column,
) -> TableStream:
    """Return a stream with one row per key in each batch, including the running ``aggs``.

    ``RUNNING_COUNT`` is the key's cumulative row count. ``IS_NEW`` is true if its first row arrived
    in this batch, and ``NEWLY_REPEATED`` if its second row did. This lets reports be updated
    incrementally without reading history. The ``carry`` columns are passed through without being
    stored in state, and must be functionally dependent on the key.

    Each batch contains both its input rows and the running totals for their keys, so the difference
    is the previous count. Unlike ``dropDuplicates``, an aggregation combines rows before the
    shuffle, so a heavily duplicated key does not overload a single task.
    """
    aggs = {RUNNING_COUNT: F.count("*"), **aggs}
    totals = stream.groupBy(*cols(key)).agg(
        *[expr.alias(name) for name, expr in aggs.items()]
    )
    payload = [F.struct(*cols(carry)).alias("__row")] if carry else []
    totals_and_rows = union_all([totals, stream.select(*cols(key), *payload)])

    def aggregate_by_key(batch: DataFrame) -> DataFrame:
        previous_count = F.max(RUNNING_COUNT) - F.count_if(F.isnull(RUNNING_COUNT))
        per_key_df = batch.groupBy(*cols(key)).agg(
            *[
                F.max(col(name)).alias(name)
                for name in without(totals_and_rows.columns, key)
            ],
            (previous_count == 0).alias(IS_NEW),
            ((previous_count <= 1) & (F.max(RUNNING_COUNT) > 1)).alias(NEWLY_REPEATED),
        )
        return per_key_df.select("*", "__row.*").drop("__row") if carry else per_key_df

    return TableStream(totals_and_rows, path).then(aggregate_by_key)


def deduplicate_stream(
    stream: DataFrame, dedup_key: ColumnNames, path: str
) -> TableStream:
    """Deduplicate on ``dedup_key``, emitting one row per key in the first batch containing it."""
    key = names(dedup_key)
    require_columns(stream, key)
    tracked = track_keys(stream, key, path, carry=without(stream.columns, key))
    return tracked.then(
        lambda batch: batch.filter(IS_NEW).select(*cols(stream.columns))
    )
