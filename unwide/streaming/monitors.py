"""Streaming jobs that maintain reports on keys and dependencies.

Spark's state store holds the per-key detail. Each micro-batch updates the report from only the keys
it contains, so its cost doesn't grow with the stream's history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from unwide.functions.columns import col, cols, has_null, require_columns
from unwide.model import FD, MVD, ColumnNames, names, to_singleton_fds
from unwide.operators.fds import group_labels, stack_fds
from unwide.operators.stacking import RULE, stack_digests, union_all
from unwide.sources.batch_table import UpsertSpec
from unwide.streaming.arrivals import (
    IS_NEW,
    NEWLY_REPEATED,
    RUNNING_COUNT,
    deduplicate_stream,
    track_keys,
)
from unwide.streaming.table_stream import TableStream


def monitor_fds(
    stream: DataFrame, fds: Sequence[FD], time_column: str, path: str
) -> TableStream:
    """Maintain a ``violations`` table of determinant values with multiple dependent values.

    ``broken_at`` is the earliest event time of the second distinct value. Late data can move it
    earlier, so each stored row keeps its two earliest values, even before there is a violation.
    """
    fds = to_singleton_fds(fds)
    stacked_df, lhs, (value_column,) = stack_fds(stream, fds, keep=[time_column])
    occurrence = F.struct("since", F.col(value_column).alias("value")).alias("sighting")
    group_key = ("dependency", "determinant_value")

    def merge_updates(updates: DataFrame) -> DataFrame:
        first = F.get("sightings", 0)
        conflicts = F.filter(
            "sightings", lambda other: ~other["value"].eqNullSafe(first["value"])
        )
        return (
            updates.groupBy(*group_key)
            .agg(
                F.sum("n_values").alias("n_values"),
                F.sort_array(F.flatten(F.collect_list("earliest"))).alias("sightings"),
            )
            .withColumn("earliest", F.concat(F.array(first), F.slice(conflicts, 1, 1)))
            .withColumn("broken_at", F.get("earliest", 1)["since"])
            .drop("sightings")
        )

    def compute_updates(batch: DataFrame) -> DataFrame:
        new_value_counts = batch.groupBy(*group_key).agg(
            F.count_if(IS_NEW).alias("n_values")
        )
        # Spark also applies this top-2 limit before the shuffle, which limits skew from hot keys.
        window_spec = Window.partitionBy(*group_key).orderBy("sighting")
        earliest_df = (
            batch.withColumn("place", F.row_number().over(window_spec))
            .filter(F.col("place") <= 2)
            .select(*group_key, F.array("sighting").alias("earliest"))
        )
        return merge_updates(union_all([new_value_counts, earliest_df]))

    def filter_violations(groups: DataFrame) -> DataFrame:
        return groups.filter(F.col("n_values") > 1).drop("earliest")

    return (
        track_keys(
            stacked_df, [RULE, *lhs, value_column], path, since=F.min(col(time_column))
        )
        .then(lambda batch: batch.select(*group_labels(fds, lhs), occurrence, IS_NEW))
        .feed(
            "violations",
            compute_updates,
            UpsertSpec(group_key, merge_updates),
            filter_violations,
        )
    )


def monitor_mvd(stream: DataFrame, mvd: MVD, path: str) -> TableStream:
    """Maintain a ``verdicts`` table showing whether decomposing on ``mvd`` is lossless.

    For each determinant value, ``n_left`` counts distinct combinations of the dependent columns,
    ``n_right`` those of the remaining columns, and ``n_pairs`` the distinct rows. ``holds`` is true
    while ``missing_pairs``, the number of spurious rows a rejoin would produce, is 0.
    """
    require_columns(stream, mvd.columns)
    split = mvd.within(stream.columns)
    column_sets = {
        "n_left": split.left,
        "n_right": split.right,
        "n_pairs": split.left + split.right,
    }
    stacked_df = stack_digests(stream, list(column_sets.values()), keep=mvd.lhs).rows
    missing_pairs = F.col("n_left") * F.col("n_right") - F.col("n_pairs")

    def merge_updates(updates: DataFrame) -> DataFrame:
        totals = updates.groupBy(*cols(mvd.lhs)).agg(
            *[F.sum(name).alias(name) for name in column_sets]
        )
        return totals.withColumns(
            {"missing_pairs": missing_pairs, "holds": missing_pairs == 0}
        )

    def compute_updates(batch: DataFrame) -> DataFrame:
        increments = {
            name: (F.col(RULE) == rule).cast("int")
            for rule, name in enumerate(column_sets)
        }
        return merge_updates(batch.withColumns(increments))

    return (
        deduplicate_stream(stacked_df, stacked_df.columns, path)
        .then(lambda batch: batch.select(RULE, *cols(mvd.lhs)))
        .feed("verdicts", compute_updates, UpsertSpec(mvd.lhs, merge_updates))
    )


def monitor_daily_key(
    stream: DataFrame, key: ColumnNames, time_column: str, path: str
) -> TableStream:
    """Maintain ``daily_report``, counting rows, keys, duplicate keys and null-key rows per ``day``.

    Rows are grouped by event date, however late they arrive. Rows with a null event time are
    excluded.
    """
    key = names(key)
    require_columns(stream, key, [time_column])
    dated_df = stream.filter(col(time_column).isNotNull()).withColumns(
        {"__day": col(time_column).cast("date"), "__null_key": has_null(key)}
    )
    # Rule 0 tracks each key per day; rule 1 tracks the daily totals.
    stacked_df, digest_columns, _ = stack_digests(
        dated_df, [key, ()], keep=["__day", "__null_key"]
    )
    is_key = F.col(RULE) == 0

    def compute_updates(batch: DataFrame) -> DataFrame:
        return batch.groupBy(F.col("__day").alias("day")).agg(
            F.max(RUNNING_COUNT).alias("n_rows"),
            F.count_if(is_key & F.col(IS_NEW)).alias("n_keys"),
            F.count_if(is_key & F.col(NEWLY_REPEATED)).alias("duplicate_keys"),
            F.max("null_keys").alias("null_key_rows"),
        )

    def merge_updates(updates: DataFrame) -> DataFrame:
        # Row counts are already running totals; key counts are increments.
        return updates.groupBy("day").agg(
            F.max("n_rows").alias("n_rows"),
            F.sum("n_keys").alias("n_keys"),
            F.sum("duplicate_keys").alias("duplicate_keys"),
            F.max("null_key_rows").alias("null_key_rows"),
        )

    return (
        track_keys(
            stacked_df,
            [RULE, "__day", *digest_columns],
            path,
            null_keys=F.count_if("__null_key"),
        )
        .then(lambda batch: batch.drop(*digest_columns))
        .feed("daily_report", compute_updates, UpsertSpec(("day",), merge_updates))
    )
