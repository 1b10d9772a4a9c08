"""Validate multivalued dependencies (MVDs) against data and compute the rows they imply."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unwide.functions.columns import (
    COUNT_DECIMAL_TYPE,
    col,
    cols,
    has_null,
    require_columns,
)
from unwide.model import (
    MVD,
    ColumnNames,
    Split,
    intersect_columns,
    label,
    names,
    without,
)
from unwide.operators.clustering import stack_clustered
from unwide.operators.compare import spurious_rows
from unwide.operators.components import label_connected_components
from unwide.operators.project import project_distinct
from unwide.operators.skew import lookup_join, many_to_many_join, null_safe_join
from unwide.operators.stacking import RULE, build_rule_report, union_all
from unwide.operators.surrogates import add_surrogate_key
from unwide.runtime import ensure_parallelism, stage_to_disk, compute_summary

_COUNT_COLUMNS = ("n_left", "n_right", "n_rows")


def split_counts(df: DataFrame, splits: Sequence[Split]) -> DataFrame:
    """Compute rejoin statistics for each two-way split, keyed by ``RULE``, without running a join.

    A join key with ``y`` left and ``z`` right combinations produces ``y * z`` rows, so it is a
    violation if it has fewer distinct rows than that. A split that omits columns is evaluated on
    the table's projection.
    """
    stacked_parts = stack_clustered(
        df,
        [split.shared for split in splits for _ in _COUNT_COLUMNS],
        [
            side
            for split in splits
            for side in (split.left, split.right, split.left + split.right)
        ],
    )
    n_spurious = F.col("n_left").cast(COUNT_DECIMAL_TYPE) * F.col("n_right") - F.col(
        "n_rows"
    )
    group_counts = union_all(
        rows.distinct()
        .groupBy(
            (F.col(RULE) / len(_COUNT_COLUMNS)).cast("int").alias("split"), *join_keys
        )
        .agg(
            *[
                F.count_if(F.col(RULE) % len(_COUNT_COLUMNS) == i).alias(n)
                for i, n in enumerate(_COUNT_COLUMNS)
            ]
        )
        for rows, join_keys, _ in stacked_parts
    )
    counts = group_counts.groupBy(F.col("split").alias(RULE)).agg(
        F.sum("n_rows").alias("n_rows"),
        F.count("*").alias("n_groups"),
        F.count_if(n_spurious > 0).alias("violating_groups"),
        F.sum(n_spurious).alias("spurious_rows"),
    )
    return compute_summary(df, counts)


def spurious_counts(df: DataFrame, splits: Sequence[Split]) -> dict[Split, int]:
    """Count the spurious rows each two-way split would produce, using a single job."""
    if not splits:
        return {}
    counts = {
        row[RULE]: int(row.spurious_rows) for row in split_counts(df, splits).collect()
    }
    return {split: counts.get(rule_id, 0) for rule_id, split in enumerate(splits)}


def validate_mvds(df: DataFrame, mvds: Sequence[MVD]) -> DataFrame:
    """Count each MVD's violating determinant values and the spurious rows a split would produce."""
    require_columns(df, *[mvd.columns for mvd in mvds])
    return build_rule_report(
        split_counts(df, [mvd.within(df.columns) for mvd in mvds]).drop("n_rows"),
        determinant=[label(mvd.lhs) for mvd in mvds],
        dependent=[label(mvd.rhs) for mvd in mvds],
    ).withColumn("holds", F.col("violating_groups") == 0)


def value_sets(
    df: DataFrame, lhs: ColumnNames, column: str, values_per_row: int | None = None
) -> DataFrame:
    """Return the sorted ``value_set`` of ``column`` and its ``n_values`` for each ``lhs`` value.

    Nulls sort first. Values are deduplicated across the cluster before they are collected, so a
    task holds no more than the row it returns. If that is still too large, ``values_per_row``
    splits each set into ordered chunks of at most that many values, numbered from 1 in ``part``.
    """
    keys, value = names(lhs), col(column)
    pairs = project_distinct(df, [*keys, column])
    if values_per_row is not None:
        flagged = pairs.withColumn("__known", value.isNotNull())
        numbered = add_surrogate_key(flagged, [*keys, "__known"], "__place")
        offsets = numbered.groupBy(*cols(keys)).agg(F.min("__place").alias("__first"))
        part = F.expr(f"1 + (__place - __first) div {values_per_row:d}")
        pairs = lookup_join(numbered, offsets, keys).withColumn("part", part)
        keys = (*keys, "part")
    # collect_list drops nulls, so wrap each value in a struct to preserve them.
    values = F.sort_array(F.collect_list(F.struct(value.alias("value"))))["value"]
    return pairs.groupBy(*cols(keys)).agg(
        values.alias("value_set"), F.count("*").alias("n_values")
    )


def mvd_missing_rows(df: DataFrame, mvd: MVD) -> DataFrame:
    """Return the rows ``df`` is missing for ``mvd`` to hold. ``validate_mvds`` counts them."""
    require_columns(df, mvd.columns)
    return spurious_rows(df, [mvd.columns, without(df.columns, mvd.dependents)])


def complete_under_mvds(df: DataFrame, first: MVD, second: MVD) -> DataFrame:
    """Return the smallest superset of ``df`` in which ``a ->> y`` and ``b ->> y`` both hold.

    ``df`` is projected to those columns and rows with nulls are dropped; ``added`` flags new rows.
    Values of ``y`` propagate transitively through shared ``a`` and ``b`` values, so instead of
    iterating to a fixed point, each ``(a, b)`` pair is joined to all the values in its connected
    component.
    """
    keys = first.lhs + second.lhs
    dependents = first.rhs
    if len(keys) != 2 or names(keys + dependents) != keys + second.rhs:
        raise ValueError(
            "expected two different single determinants with the same dependents"
        )
    columns = intersect_columns(df.columns, keys + dependents)
    require_columns(df, keys, dependents)
    existing = stage_to_disk(project_distinct(df, columns).filter(~has_null(columns)))
    components = stage_to_disk(
        label_connected_components(
            existing, member=keys[1], through=keys[0], group="__group"
        )
    )
    implied = many_to_many_join(
        ensure_parallelism(project_distinct(components, ("__group", *keys))),
        project_distinct(components, ("__group", *dependents)),
        "__group",
    )
    flagged = null_safe_join(
        implied, existing.withColumn("__known", F.lit(True)), columns, "left"
    )
    return flagged.select(*cols(columns), F.col("__known").isNull().alias("added"))
