"""Clean a table so that its dependencies hold and it can be decomposed."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unwide.functions.columns import col, cols, has_null, require_columns
from unwide.model import FD, intersect_columns, to_singleton_fds
from unwide.operators.components import label_connected_components
from unwide.operators.project import project_distinct
from unwide.operators.skew import lookup_join, null_safe_join
from unwide.runtime import parallel_map, stage_to_disk


def repair_by_majority(df: DataFrame, fd: FD) -> DataFrame:
    """Set the dependent to its most frequent non-null value for each determinant value.

    Ties resolve to the smallest value. ``fd`` must have one dependent. Every row is returned, with
    its previous value in ``old_<dependent>`` and a ``changed`` flag.
    """
    require_columns(df, fd.columns)
    if len(fd.dependents) != 1:
        raise ValueError("repair one dependent at a time")
    (dependent,) = fd.dependents
    sort_key = F.struct(
        (-F.col("__votes")).alias("rank"), col(dependent).alias("value")
    )
    modes = (
        df.filter(col(dependent).isNotNull())
        .groupBy(*cols(fd.columns))
        .agg(F.count("*").alias("__votes"))
        .groupBy(*cols(fd.lhs))
        .agg(F.min(sort_key)["value"].alias(dependent))
    )
    old_column = f"old_{dependent}"
    repaired = lookup_join(
        df.withColumnRenamed(dependent, old_column), stage_to_disk(modes), fd.lhs
    )
    changed = ~col(old_column).eqNullSafe(col(dependent))
    return repaired.select(*cols([*df.columns, old_column]), changed.alias("changed"))


def fill_nulls(df: DataFrame, fds: Sequence[FD]) -> DataFrame:
    """Fill nulls whose values are implied by the dependencies, and count them in ``n_filled``.

    A rule fills the nulls in rows that share a non-null determinant value if those rows have
    exactly one distinct dependent value. Rules are applied round-robin, each seeing earlier fills,
    until they reach a fixed point.

    Rows that match on the rules' columns get the same fills, so the loop runs over the distinct
    combinations of those columns and rewrites only those with null dependents. Complete
    combinations are aggregated once per rule, and each rule reprocesses only what has changed since
    it last ran. The full table is joined once, at the end.
    """
    require_columns(df, *[fd.columns for fd in fds])
    rules = to_singleton_fds(fds)
    if not rules:
        return df.withColumn("n_filled", F.lit(0))
    fd_columns = intersect_columns(
        df.columns, [name for fd in rules for name in fd.columns]
    )
    distinct_df = stage_to_disk(project_distinct(df, fd_columns))
    has_null_rhs = has_null(name for fd in rules for name in fd.rhs)
    incomplete = distinct_df.filter(has_null_rhs).withColumn(
        "__original", F.struct(*cols(fd_columns))
    )
    incomplete = incomplete.withColumn("__changed_in", F.lit(0))
    complete = distinct_df.filter(~has_null_rhs)
    rule_ranges = parallel_map(
        df.sparkSession, lambda fd: stage_to_disk(_value_ranges(complete, fd)), rules
    )

    n_converged = 0
    for iteration, (fd, complete_ranges) in enumerate(cycle(zip(rules, rule_ranges))):
        changed = incomplete.filter(F.col("__changed_in") > iteration - len(rules))
        fill_values = stage_to_disk(
            _infer_fill_values(incomplete, changed, complete_ranges, fd)
        )
        if not fill_values.isEmpty():
            fills = col(fd.rhs[0]).isNull() & F.isnotnull("__forced")
            updates = {
                fd.rhs[0]: F.coalesce(col(fd.rhs[0]), "__forced"),
                "__changed_in": F.when(fills, iteration).otherwise(
                    F.col("__changed_in")
                ),
            }
            filled = (
                lookup_join(incomplete, fill_values, fd.lhs)
                .withColumns(updates)
                .drop("__forced")
            )
            incomplete, n_converged = stage_to_disk(filled), 0
        # A rule has nothing more to fill until another rule has filled something.
        n_converged += 1
        if n_converged == len(rules):
            break

    fills = incomplete.select(
        "__original.*", F.struct(*cols(fd_columns)).alias("__final")
    )
    final_values = {
        name: F.coalesce(col(name), F.col("__final")[name]) for name in fd_columns
    }
    was_filled = [
        col(name).isNull() & value.isNotNull() for name, value in final_values.items()
    ]
    n_filled = sum(flag.cast("int") for flag in was_filled)
    return (
        lookup_join(df, fills, fd_columns)
        .withColumns({**final_values, "n_filled": n_filled})
        .drop("__final")
    )


def _value_ranges(df: DataFrame, fd: FD) -> DataFrame:
    """Return the dependent's min, max and null flag for each non-null determinant value."""
    value = col(fd.rhs[0])
    return (
        df.filter(~has_null(fd.lhs))
        .groupBy(*cols(fd.lhs))
        .agg(
            F.min(value).alias("__least"),
            F.max(value).alias("__greatest"),
            F.bool_or(value.isNull()).alias("__missing"),
        )
    )


def _infer_fill_values(
    incomplete: DataFrame, changed: DataFrame, complete_ranges: DataFrame, fd: FD
) -> DataFrame:
    """Return fill values for ``changed`` determinants with a null and one distinct dependent."""
    changed_keys = changed.select(*cols(fd.lhs)).distinct()
    ranges = null_safe_join(
        _value_ranges(incomplete, fd).union(complete_ranges),
        changed_keys,
        fd.lhs,
        "left_semi",
    )
    is_fillable = (F.min("__least") == F.max("__greatest")) & F.bool_or("__missing")
    fill_values = ranges.groupBy(*cols(fd.lhs)).agg(
        F.when(is_fillable, F.min("__least")).alias("__forced")
    )
    return fill_values.filter(F.isnotnull("__forced"))


def unify_aliases(df: DataFrame, name: str, identifier: str) -> DataFrame:
    """Group ``name`` values into entities, linked transitively by shared ``identifier`` values.

    Returns one row per non-null name, with its entity's smallest name as ``canonical``, and the
    entity's ``n_names`` and ``n_identifiers``.
    """
    pairs = stage_to_disk(
        project_distinct(df, [name, identifier]).filter(col(name).isNotNull())
    )
    components = stage_to_disk(
        label_connected_components(
            pairs, member=name, through=identifier, group="__entity"
        )
    )
    entities = components.groupBy("__entity").agg(
        F.min(col(name)).alias("canonical"),
        F.count_distinct(col(name)).alias("n_names"),
        F.count_distinct(col(identifier)).alias("n_identifiers"),
    )
    aliases = project_distinct(components, [name, "__entity"])
    return lookup_join(aliases, entities, "__entity").drop("__entity")
