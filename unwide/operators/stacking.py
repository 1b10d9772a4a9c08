"""Group by many column sets in one scan and one shuffle.

Most dependency checks are counts over several column sets of one table. Stacking explodes each row
into one narrow row per *rule*, so that a single ``groupBy`` evaluates all the rules. It works like
grouping sets without their 64-column limit, and the shuffled rows stay narrow regardless of the
table's width.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unwide.functions.columns import col, cols, literal_at, quoted, require_columns
from unwide.functions.digests import DIGEST_HALVES, cell_hashes
from unwide.functions.text import to_lossless_string
from unwide.model import Columns, intersect_columns, names
from unwide.runtime import ensure_parallelism

RULE = "__rule"

_MIN_RULES_TO_REPARTITION = 8
_MAX_OUTLIERS = 8


class Stacked(NamedTuple):
    """Stacked rows, with the names of the columns that hold each side of a rule."""

    rows: DataFrame
    lhs: list[str]
    rhs: list[str]


def stack_digests(
    df: DataFrame,
    lhs_sets: Sequence[Columns],
    rhs_sets: Sequence[Columns] = (),
    keep: Sequence[str] = (),
    rule_ids_column: str | None = None,
    allow_repartition: bool = True,
) -> Stacked:
    """Return one row per input row and rule, with each side hashed to a digest.

    Rule ``i`` pairs ``lhs_sets[i]`` with ``rhs_sets[i]``. ``RULE`` holds the zero-based rule ID,
    and ``keep`` columns pass through. ``rule_ids_column`` optionally names an array column that
    limits which rules apply to each row. If ``allow_repartition`` is false, the input partitioning
    is preserved. A side's digest is independent of the other rules.
    """
    passthrough = [*keep, rule_ids_column] if rule_ids_column else keep
    source, rule_columns = _select_needed_columns(
        df, lhs_sets, rhs_sets, passthrough, allow_repartition
    )
    wide_sets = _find_wide_sets([*lhs_sets, *rhs_sets])
    hash_arrays = [f"__half{half}" for half in DIGEST_HALVES]
    for half, array in zip(DIGEST_HALVES, hash_arrays):
        source = source.withColumn(array, F.array(*cell_hashes(df, rule_columns, half)))
        if wide_sets:
            hashes = [
                _hash_sql(f"{array}[{rule_columns.index(name)}]" for name in columns)
                for columns in wide_sets
            ]
            source = source.withColumn(
                array, F.expr(f"{array} || array({', '.join(hashes)})")
            )

    def build_digest_sql(column_sets: Sequence[Columns]) -> list[str]:
        prehashed = [
            [columns] if columns in wide_sets else () for columns in column_sets
        ]
        narrow_sets = [
            () if columns in wide_sets else columns for columns in column_sets
        ]

        def build_half_sql(array: str) -> str:
            narrow_hash = _hash_sql(_rule_cells_sql(array, rule_columns, narrow_sets))
            return f"coalesce({', '.join([*_rule_cells_sql(array, [*rule_columns, *wide_sets], prehashed), narrow_hash])})"

        return [build_half_sql(array) for array in hash_arrays]

    rhs_sql = build_digest_sql(rhs_sets) if rhs_sets else []
    rule_id = (
        F.explode(col(rule_ids_column))
        if rule_ids_column
        else _explode_rule_ids(len(lhs_sets))
    )
    return _stack(source, rule_id, build_digest_sql(lhs_sets), rhs_sql, keep)


def _find_wide_sets(column_sets: Sequence[Columns]) -> list[Columns]:
    """Return the few outlier column sets that are wider than all the others.

    Every rule performs as many cell lookups as the widest one, so outliers are prehashed once per
    row and then looked up as single cells.
    """
    sets_by_width = sorted(dict.fromkeys(column_sets), key=len, reverse=True)
    width_threshold = max([2, *map(len, sets_by_width[_MAX_OUTLIERS:])])
    return [columns for columns in sets_by_width if len(columns) > width_threshold]


def _hash_sql(expressions: Iterable[str]) -> str:
    return f"xxhash64({', '.join(['0', *expressions])})"


def stack_values(
    df: DataFrame,
    lhs_sets: Sequence[Columns],
    rhs_sets: Sequence[Columns] = (),
    keep: Sequence[str] = (),
) -> Stacked:
    """Stack rows like ``stack_digests``, but keep the values for use in reports.

    Each side holds its values as lossless strings, null-padded to the width of the widest rule.
    """
    source, rule_columns = _select_needed_columns(df, lhs_sets, rhs_sets, keep)
    strings = F.array(
        *[
            to_lossless_string(col(name), df.schema[name].dataType)
            for name in rule_columns
        ]
    )
    lhs, rhs = (
        _rule_cells_sql("__texts", rule_columns, column_sets)
        for column_sets in (lhs_sets, rhs_sets)
    )
    return _stack(
        source.withColumn("__texts", strings),
        _explode_rule_ids(len(lhs_sets)),
        lhs,
        rhs,
        keep,
    )


def _select_needed_columns(
    df: DataFrame,
    lhs_sets: Sequence[Columns],
    rhs_sets: Sequence[Columns],
    keep: Sequence[str],
    allow_repartition: bool = True,
) -> tuple[DataFrame, Columns]:
    require_columns(df, *lhs_sets, *rhs_sets, keep)
    rule_columns = intersect_columns(
        df.columns, [name for columns in (*lhs_sets, *rhs_sets) for name in columns]
    )
    source = df.select(*cols(names([*rule_columns, *keep])))
    should_repartition = (
        allow_repartition
        and len(lhs_sets) >= _MIN_RULES_TO_REPARTITION
        and not df.isStreaming
    )
    return ensure_parallelism(source) if should_repartition else source, rule_columns


def _rule_cells_sql(
    array: str, array_keys: Sequence, column_sets: Sequence[Sequence]
) -> list[str]:
    """Build a SQL lookup for each cell position of the current rule, null beyond the rule's width.

    The cells are looked up through constant arrays, so the generated code doesn't grow with the
    number of rules.
    """
    lookups = []
    for i in range(max(map(len, column_sets), default=0)):
        indices = ",".join(
            str(array_keys.index(s[i]) if i < len(s) else -1) for s in column_sets
        )
        lookups.append(f"get({array}, get(array({indices}), {RULE}))")
    return lookups


def _stack(
    source: DataFrame,
    rule_id: Column,
    lhs_sql: Sequence[str],
    rhs_sql: Sequence[str],
    keep: Sequence[str],
) -> Stacked:
    lhs = {f"__lhs{i}": sql for i, sql in enumerate(lhs_sql)}
    rhs = {f"__rhs{i}": sql for i, sql in enumerate(rhs_sql)}
    side_exprs = [f"{sql} AS {name}" for name, sql in (lhs | rhs).items()]
    rows = source.withColumn(RULE, rule_id).selectExpr(
        RULE, *side_exprs, *map(quoted, keep)
    )
    return Stacked(rows, list(lhs), list(rhs))


def _explode_rule_ids(n_rules: int) -> Column:
    return F.expr(f"explode(slice(sequence(0, {n_rules}), 1, {n_rules}))")


def format_side(side_columns: Sequence[str], column_sets: Sequence[Columns]) -> Column:
    """Format one side of a stacked row as a single value, or a JSON array if it has several."""
    if len(side_columns) == 1:
        return F.col(side_columns[0])
    width = literal_at([len(columns) for columns in column_sets], RULE)
    json_array = F.to_json(F.slice(F.array(*side_columns), F.lit(1), width))
    return F.when(width == 1, F.col(side_columns[0])).otherwise(json_array)


def build_rule_report(counts: DataFrame, **labels: Sequence) -> DataFrame:
    """Build a report with a row for every rule from at most one row of counts per rule.

    Each keyword argument lists one constant per rule and adds a leading column. Counts default to
    0 for rules without a row, for example on an empty table.
    """
    metrics = [field for field in counts.schema if field.name != RULE]
    n_rules = len(next(iter(labels.values())))
    rule_counts = F.try_element_at("__counts", RULE)
    return (
        _aggregate_to_map(counts, F.struct(*[field.name for field in metrics]))
        .withColumn(RULE, _explode_rule_ids(n_rules))
        .select(
            *[literal_at(values, RULE).alias(name) for name, values in labels.items()],
            *[
                F.coalesce(rule_counts[m.name], F.lit(0).cast(m.dataType)).alias(m.name)
                for m in metrics
            ],
        )
    )


def _aggregate_to_map(counts: DataFrame, value: Column | str) -> DataFrame:
    """Aggregate to a one-row map of rule ID to value, sized by the rules rather than the data."""
    return counts.agg(
        F.map_from_entries(F.collect_list(F.struct(RULE, value))).alias("__counts")
    )


def pivot_set_counts(
    counts: DataFrame, set_ids: Mapping[str, Sequence[int]]
) -> DataFrame:
    """Pivot a ``count`` per column set ID into one row per rule.

    Each entry in ``set_ids`` lists one set ID per rule and becomes a column alongside ``RULE``.
    """
    return (
        _aggregate_to_map(counts, "count")
        .withColumn(RULE, _explode_rule_ids(len(next(iter(set_ids.values())))))
        .select(
            RULE,
            *[
                F.zeroifnull(
                    F.try_element_at("__counts", literal_at(ids, RULE).cast("int"))
                ).alias(name)
                for name, ids in set_ids.items()
            ],
        )
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def labeled_union(label_column: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Apply ``union_all`` with a leading ``label_column`` that identifies each row's source."""
    return union_all(
        df.select(F.lit(source).alias(label_column), "*") for source, df in dfs.items()
    )


def combine_summaries(summaries: Iterable[DataFrame]) -> DataFrame:
    """Combine the columns of several one-row summaries into one row."""
    rows = union_all(summaries)
    return rows.agg(*[F.max(name).alias(name) for name in rows.columns])
