"""History tables (SCD Type 2) for entity attributes that change over time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from unwide.functions.columns import col, cols, has_null, require_columns
from unwide.model import ColumnNames, names


def value_history(
    df: DataFrame, entity_key: ColumnNames, column: str, time_column: str
) -> DataFrame:
    """Return one row per run, an interval in which an entity's ``column`` value is unchanged.

    A run spans ``valid_from`` (inclusive) to ``valid_to`` (exclusive, null for the latest run).
    Rows with a null in any of the given columns are excluded. If an entity has multiple values at
    the same timestamp, the maximum is used.

    A window partitioned only by entity would send all rows of a skewed entity to one task. Instead,
    the data is range-partitioned evenly, runs are computed within each partition, and only the
    first and last run of each partition are grouped for merging.
    """
    entity_key = names(entity_key)
    require_columns(df, entity_key, [column, time_column])
    entity_cols = cols(entity_key)
    events_df = (
        df.filter(~has_null([*entity_key, column, time_column]))
        .groupBy(*entity_cols, col(time_column).alias("valid_from"))
        .agg(F.max(col(column)).alias("__value"))
        .repartitionByRange(*entity_cols, "valid_from")
        .withColumn("__range", F.spark_partition_id())
    )
    return _merge_adjacent_runs(
        _runs_within_ranges(events_df, entity_cols), entity_cols
    ).withColumnRenamed("__value", column)


def _runs_within_ranges(
    events_df: DataFrame, entity_cols: Sequence[Column]
) -> DataFrame:
    """Compute the runs for each entity and range partition.

    The first run has a null ``__before`` and the last has a null ``valid_to``.
    """
    range_window = Window.partitionBy(*entity_cols, "__range").orderBy("valid_from")
    return (
        events_df.withColumn("__before", F.lag("__value").over(range_window))
        .filter(~F.col("__before").eqNullSafe(F.col("__value")))
        .withColumn("valid_to", F.lead("valid_from").over(range_window))
    )


def _merge_adjacent_runs(
    runs_df: DataFrame, entity_cols: Sequence[Column]
) -> DataFrame:
    """Close each partition's last run, merging it with the next run if their values match."""
    is_first_run = F.col("__before").isNull()
    # Interior runs are already final, so each gets its own window partition.
    interior_run_key = F.when(
        ~is_first_run & F.col("valid_to").isNotNull(), F.col("valid_from")
    )
    boundary_window = Window.partitionBy(*entity_cols, "__alone").orderBy("valid_from")
    matches_previous = (
        F.lag("__value").over(boundary_window).eqNullSafe(F.col("__value"))
    )
    return (
        runs_df.withColumn("__alone", interior_run_key)
        .withColumn("__starts", ~(is_first_run & matches_previous))
        .withColumn(
            "__until",
            F.coalesce("valid_to", F.lead("valid_from").over(boundary_window)),
        )
        .withColumn("__run", F.count_if("__starts").over(boundary_window))
        .groupBy(*entity_cols, "__alone", "__run", "__value")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max_by("__until", "valid_from").alias("valid_to"),
        )
        .drop("__alone", "__run")
    )
