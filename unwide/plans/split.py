"""Split a table on a single dependency, for designing a schema step by step.

``key`` is the table's declared key and defaults to all columns. If the data violates the
dependency, a split raises ``DependencyViolation``, or returns the table unsplit when
``on_violation="skip"``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unwide.functions.columns import COUNT_DECIMAL_TYPE, cols, require_columns
from unwide.inference import group_by_determinant
from unwide.model import (
    FD,
    JD,
    MVD,
    ColumnNames,
    Decomposition,
    Finding,
    ForeignKey,
    Relation,
    intersect_columns,
    apply_policy,
    names,
    to_singleton_fds,
    table_names,
)
from unwide.operators.project import project_distinct
from unwide.operators.skew import lookup_join
from unwide.plans import design
from unwide.plans.evidence import TableStatistics
from unwide.runtime import stage_to_disk

EXCEPTIONS_TABLE = "exceptions_table"


def _source_table_spec(
    df: DataFrame, dependency: FD | MVD | JD, key: ColumnNames | None
) -> design.TableSpec:
    key = names(df.columns if key is None else key)
    require_columns(df, dependency.columns, key)
    return design.TableSpec(tuple(df.columns), intersect_columns(df.columns, key))


def _decompose_with_policy(
    df: DataFrame,
    source_spec: design.TableSpec,
    split_specs: list[design.TableSpec],
    finding: Finding,
    policy: str,
) -> Decomposition:
    apply_policy([finding], policy)
    specs = design.drop_subsumed_tables(split_specs) if finding.holds else [source_spec]
    return Decomposition(
        design.build_tables(TableStatistics(df).rows_of, specs), df, (finding,)
    )


def split_on_fd(
    df: DataFrame, fd: FD, key: ColumnNames | None = None, on_violation: str = "raise"
) -> Decomposition:
    """Move the dependents of ``fd`` to a separate table."""
    source_spec = _source_table_spec(df, fd, key)
    split_specs = design.split_by_fd(source_spec, fd)
    return _decompose_with_policy(
        df, source_spec, split_specs, TableStatistics(df).test_fd(fd), on_violation
    )


def split_on_mvd(
    df: DataFrame, mvd: MVD, key: ColumnNames | None = None, on_violation: str = "raise"
) -> Decomposition:
    """Split the dependents of ``mvd`` from the remaining columns."""
    source_spec = _source_table_spec(df, mvd, key)
    split_specs = design.split_by_mvd(source_spec, mvd)
    return _decompose_with_policy(
        df, source_spec, split_specs, TableStatistics(df).test_mvd(mvd), on_violation
    )


def split_on_jd(
    df: DataFrame, jd: JD, key: ColumnNames | None = None, on_violation: str = "raise"
) -> Decomposition:
    """Split ``df`` into one table per component of ``jd``."""
    source_spec = _source_table_spec(df, jd, key)
    if set(jd.columns) != set(df.columns):
        raise ValueError(f"the components of {jd} must cover {df.columns}")
    split_specs = design.split_by_jd(source_spec, jd)
    return _decompose_with_policy(
        df, source_spec, split_specs, TableStatistics(df).test_jd(jd), on_violation
    )


def split_with_exceptions(
    df: DataFrame, dependency: FD | MVD, key: ColumnNames | None = None
) -> Decomposition:
    """Split on ``dependency``, routing rows with violating determinant values to an exceptions table.

    Joining the first two tables and unioning ``exceptions_table`` reconstructs the input. The lookup
    contains only the violating determinant values, so it is small if the dependency nearly holds.
    """
    source_spec = _source_table_spec(df, dependency, key)

    def count_distinct(columns: Sequence[str]):
        return F.count_distinct(F.struct(*cols(columns)))

    if isinstance(dependency, FD):
        split_specs = design.split_by_fd(source_spec, dependency)
        is_violation = count_distinct(dependency.dependents) > 1
    else:
        split_specs = design.split_by_mvd(source_spec, dependency)
        split = dependency.within(df.columns)
        cross_product_size = count_distinct(split.left).cast(
            COUNT_DECIMAL_TYPE
        ) * count_distinct(split.right)
        is_violation = cross_product_size > count_distinct(split.left + split.right)

    flagged_df = df.groupBy(*cols(dependency.lhs)).agg(is_violation.alias("__breaks"))
    violating_keys_df = stage_to_disk(flagged_df.filter("__breaks").drop("__breaks"))
    valid_df = lookup_join(df, violating_keys_df, dependency.lhs, "left_anti")
    tables = design.build_tables(TableStatistics(valid_df).rows_of, split_specs)
    exceptions_df = lookup_join(
        df, violating_keys_df, dependency.lhs, "left_semi"
    ).distinct()
    return Decomposition(
        {**tables, EXCEPTIONS_TABLE: Relation(exceptions_df, source_spec.columns)}
    )


def extract_entities(
    df: DataFrame, fds: Sequence[FD], fk_suffix: str = "_fk"
) -> Decomposition:
    """Extract one table per determinant and its dependents, without validating the dependencies.

    A dependent that is itself a determinant gets ``fk_suffix`` and a foreign key to that table.
    """
    entities = group_by_determinant(fds)
    table_name_by_key = dict(
        zip([fd.lhs for fd in entities], table_names(fd.lhs for fd in entities))
    )
    tables = {}
    for fd in entities:
        fk_renames = {
            name: name + fk_suffix
            for name in fd.dependents
            if (name,) in table_name_by_key
        }
        tables[table_name_by_key[fd.lhs]] = Relation(
            project_distinct(df, fd.columns).withColumnsRenamed(fk_renames),
            fd.lhs,
            tuple(
                ForeignKey((new,), table_name_by_key[(old,)], (old,))
                for old, new in fk_renames.items()
            ),
        )
    return Decomposition(tables)


def extract_validated_entities(
    df: DataFrame, fds: Sequence[FD], fk_suffix: str = "_fk"
) -> Decomposition:
    """Run ``extract_entities`` with only the dependencies that hold, so every key is unique."""
    require_columns(df, *[fd.columns for fd in fds])
    stats = TableStatistics(df)
    singleton_fds = to_singleton_fds(fds)
    stats.measure(columns for fd in singleton_fds for columns in (fd.lhs, fd.columns))
    findings = tuple(map(stats.test_fd, singleton_fds))
    valid_fds = [fd for fd, finding in zip(singleton_fds, findings) if finding.holds]
    entities = extract_entities(
        df, [*(FD(fd.lhs, fd.lhs) for fd in fds), *valid_fds], fk_suffix
    )
    return Decomposition(entities.tables, findings=findings)
