"""Schema design: select the columns and keys of the tables for each normal form.

Tables are only decomposed on dependencies that hold in the data, so every design is lossless. The
declared key provides the name and primary key of the remaining table, but no split relies on it, so
a key violation never drops rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from unwide import inference
from unwide.model import (
    FD,
    JD,
    MVD,
    Columns,
    ForeignKey,
    Relation,
    intersect_columns,
    table_names,
    without,
)
from unwide.plans.evidence import TableStatistics


class TableSpec(NamedTuple):
    """The columns and key of a planned table, both in source column order."""

    columns: Columns
    key: Columns

    def part(self, columns: Iterable[str], key: Iterable[str]) -> TableSpec:
        """Project onto ``columns`` with the given ``key``, ignoring columns that are not present."""
        projected_columns = intersect_columns(self.columns, columns)
        return TableSpec(projected_columns, intersect_columns(projected_columns, key))

    def has(self, columns: Iterable[str]) -> bool:
        """Return whether the table contains all of ``columns``."""
        return not without(columns, self.columns)


def split_by_fd(table: TableSpec, fd: FD) -> list[TableSpec]:
    """Split into a table of the determinant and its dependents, and one without the dependents.

    If the second table loses key columns, the determinant replaces them in its key.
    """
    key = (
        table.key + fd.lhs if intersect_columns(table.key, fd.dependents) else table.key
    )
    return [
        table.part(fd.columns, fd.lhs),
        table.part(without(table.columns, fd.dependents), key),
    ]


def split_by_mvd(table: TableSpec, mvd: MVD) -> list[TableSpec]:
    """Split the dependents from the remaining columns, keeping the determinant in both tables."""
    split = mvd.within(table.columns)
    return [
        table.part(mvd.lhs + side, mvd.lhs + table.key)
        for side in (split.left, split.right)
    ]


def split_by_jd(table: TableSpec, jd: JD) -> list[TableSpec]:
    """Return one table per component, keyed by the original key if present, else by all columns."""
    return [
        table.part(c, c if without(table.key, c) else table.key) for c in jd.components
    ]


def decompose_to_2nf(table: TableSpec, fds: Sequence[FD]) -> list[TableSpec]:
    """Remove partial dependencies by moving their non-prime columns to one table per determinant."""
    entities: list[TableSpec] = []
    for fd in inference.group_by_determinant(
        inference.partial_dependencies(*table, fds)
    ):
        if remaining_dependents := intersect_columns(fd.rhs, table.columns):
            entity, table = split_by_fd(table, FD(fd.lhs, remaining_dependents))
            entities.append(entity)
    return [*entities, table]


def synthesize_3nf(table: TableSpec, fds: Sequence[FD]) -> list[TableSpec]:
    """Return one table per determinant of a minimal cover (Bernstein, 1976), plus a key table.

    The key table also retains every column that cannot be recovered from the other tables.
    """
    cover = inference.minimal_cover(fds)
    cover = inference.group_by_determinant(
        fd for fd in cover if set(fd.lhs) != set(table.key)
    )
    remaining_columns = inference.remove_extraneous_columns(
        table.columns, table.columns, cover, keep=table.key
    )
    entities = [table.part(fd.columns, fd.lhs) for fd in cover]
    return drop_subsumed_tables([TableSpec(remaining_columns, table.key), *entities])


def decompose_to_bcnf(
    table: TableSpec,
    fds: Sequence[FD],
    stats: TableStatistics,
    declared_only: bool = False,
) -> list[TableSpec]:
    """Recursively split on the first non-unique determinant and its closure until none remain.

    Declared determinants are tried first, followed by those derived by projecting the dependencies
    onto the current table, unless ``declared_only`` is set.
    """

    def find_split(spec: TableSpec) -> list[TableSpec] | None:
        projected_fds = (
            () if declared_only else inference.project_fds(fds, spec.columns)
        )
        for fd in (*fds, *projected_fds):
            dependents = without(
                intersect_columns(spec.columns, inference.closure(fd.lhs, fds)), fd.lhs
            )
            if spec.has(fd.lhs) and dependents and stats.repeats(fd.lhs, spec.columns):
                return split_by_fd(spec, FD(fd.lhs, dependents))
        return None

    return _split_repeatedly([table], find_split)


def testable_mvds(table: TableSpec, mvds: Iterable[MVD]) -> list[MVD]:
    """Return the multivalued dependencies that apply to ``table`` and are non-trivial on it."""
    return [
        mvd
        for mvd in mvds
        if table.has(mvd.lhs) and not mvd.within(table.columns).trivial
    ]


def decompose_to_4nf(
    tables: Sequence[TableSpec], mvds: Sequence[MVD], stats: TableStatistics
) -> list[TableSpec]:
    """Recursively split each table on the first MVD that holds and has a non-unique determinant."""

    def find_split(spec: TableSpec) -> list[TableSpec] | None:
        candidates = testable_mvds(spec, mvds)
        stats.measure_splits(mvd.within(spec.columns) for mvd in candidates)
        for mvd in candidates:
            holds = stats.test_mvd(mvd, spec.columns).holds
            if holds and stats.repeats(mvd.lhs, spec.columns):
                return split_by_mvd(spec, mvd)
        return None

    return _split_repeatedly(tables, find_split)


def decompose_to_5nf(
    tables: Sequence[TableSpec],
    fds: Sequence[FD],
    jds: Sequence[JD],
    stats: TableStatistics,
) -> list[TableSpec]:
    """Split each table on the first join dependency that holds but is not implied by its keys.

    A declared dependency is tested on every table it covers. An all-key table is also tested with
    ``JD.omitting_each``, which determines whether it is in fifth normal form.
    """

    def find_split(spec: TableSpec) -> list[TableSpec] | None:
        candidates = [
            projected_jd
            for jd in jds
            if (projected_jd := _project_jd(jd, spec.columns))
        ]
        if len(spec.key) == len(spec.columns) > 2 and stats.count(spec.columns) > 1:
            candidates.append(JD.omitting_each(spec.columns))
        keys = inference.candidate_keys(*spec, inference.project_fds(fds, spec.columns))
        for jd in candidates:
            if not inference.implied_by_keys(jd, keys) and stats.test_jd(jd).holds:
                return split_by_jd(spec, jd)
        return None

    return drop_subsumed_tables(_split_repeatedly(tables, find_split))


def _project_jd(jd: JD, columns: Columns) -> JD | None:
    """Project ``jd`` onto ``columns``, if it covers them and at least two components remain."""
    projections = [
        projection
        for component in jd.components
        if (projection := intersect_columns(component, columns))
    ]
    return (
        JD(projections)
        if len(projections) > 1 and not without(columns, jd.columns)
        else None
    )


def _split_repeatedly(
    tables: Sequence[TableSpec],
    find_split: Callable[[TableSpec], list[TableSpec] | None],
) -> list[TableSpec]:
    decomposed = []
    for table in tables:
        subtables = find_split(table)
        decomposed += _split_repeatedly(subtables, find_split) if subtables else [table]
    return _deduplicate_by_columns(decomposed)


def _deduplicate_by_columns(tables: Iterable[TableSpec]) -> list[TableSpec]:
    tables_by_columns: dict[Columns, TableSpec] = {}
    for table in tables:
        tables_by_columns.setdefault(table.columns, table)
    return list(tables_by_columns.values())


def drop_subsumed_tables(tables: Sequence[TableSpec]) -> list[TableSpec]:
    """Drop tables whose columns are a subset of another table's columns."""
    unique_tables = _deduplicate_by_columns(tables)
    return [
        t
        for t in unique_tables
        if not any(other is not t and other.has(t.columns) for other in unique_tables)
    ]


def build_tables(
    select_columns: Callable[[Columns], DataFrame],
    specs: Sequence[TableSpec],
    keys: Sequence[Columns] = (),
) -> dict[str, Relation]:
    """Build a deduplicated table per spec, with foreign keys to tables whose full key it contains.

    ``keys`` are unique keys of the source table, and therefore of every table that contains them.
    """
    named_specs = list(zip(table_names(spec.key for spec in specs), specs))
    tables = {}
    for i, (name, spec) in enumerate(named_specs):
        # If two tables contain each other's keys, only the later one gets a foreign key. This
        # avoids a cycle, so there is a valid load order.
        foreign_keys = tuple(
            ForeignKey(parent.key, parent_name, parent.key)
            for j, (parent_name, parent) in enumerate(named_specs)
            if spec.has(parent.key) and (j < i or not parent.has(spec.key))
        )
        unique_keys = tuple(key for key in keys if spec.has(key) and key != spec.key)
        tables[name] = Relation(
            select_columns(spec.columns).distinct(), spec.key, foreign_keys, unique_keys
        )
    return tables
