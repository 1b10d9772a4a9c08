"""Discover lossless decompositions: multivalued (two-way) and join (three-way) dependencies."""

from __future__ import annotations

from collections.abc import Container, Iterator, Sequence
from itertools import chain, combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unwide.discovery import screening_fraction
from unwide.discovery.functional import column_subsets, discover_fds
from unwide.functions.columns import cols, require_columns
from unwide.inference import closure, remove_extraneous_columns
from unwide.model import JD, Columns, Split, intersect_columns, label, without
from unwide.operators.mvds import spurious_counts
from unwide.operators.project import sample_whole_groups
from unwide.plans.evidence import TableStatistics
from unwide.runtime import parallel_map, report_frame, run_concurrently

SCREENING_ROWS = 3_000


def _screening_sample(df: DataFrame) -> DataFrame:
    """Sample whole groups by the highest-cardinality column, or return ``df`` if it is small.

    Filtering on one column commutes with projection and join, so a split that is lossless for the
    full table is also lossless for this sample. Row-level sampling would not guarantee that.
    """
    distinct_count_exprs = [
        F.approx_count_distinct(column, 0.2) for column in cols(df.columns)
    ]
    n_rows, *cardinalities = df.agg(F.count("*"), *distinct_count_exprs).first()
    fraction = screening_fraction(n_rows, SCREENING_ROWS)
    if fraction > 0.5:
        return df
    return sample_whole_groups(
        df, df.columns[cardinalities.index(max(cardinalities))], fraction
    )


def _filter_lossless_splits(df: DataFrame, splits: Sequence[Split]) -> list[Split]:
    return [
        split
        for split, n_spurious in spurious_counts(df, splits).items()
        if n_spurious == 0
    ]


def _enumerate_bipartitions(
    determinant: Columns, blocks: Sequence[Columns], order: Sequence[str]
) -> Iterator[Split]:
    """Yield each split of ``blocks`` into two non-empty sides, with the first block on the left."""
    all_columns = intersect_columns(order, chain(*blocks))
    for size in range(1, len(blocks)):
        for right_blocks in combinations(blocks[1:], size):
            right = intersect_columns(order, chain(*right_blocks))
            yield Split(determinant, without(all_columns, right), right)


def _group_inseparable_columns(
    determinant: Columns, columns: Columns, separable: Container[Split]
) -> list[Columns]:
    """Group ``columns`` into blocks so that any pair not in ``separable`` shares a block."""
    blocks = [(name,) for name in columns]
    for a, b in combinations(columns, 2):
        if Split(determinant, (a,), (b,)) not in separable:
            to_merge = [block for block in blocks if a in block or b in block]
            blocks = [
                *(block for block in blocks if block not in to_merge),
                tuple(chain(*to_merge)),
            ]
    return blocks


def discover_mvds(df: DataFrame, max_size: int = 2) -> DataFrame:
    """Find all lossless two-way splits on a determinant of up to ``max_size`` columns.

    Columns in the determinant's closure can go on either side, so only the undetermined columns
    need testing. Pairs of those that are not independent in a sample must stay on the same side,
    which leaves few candidates to validate on the full table. ``functional`` flags the splits
    implied by a functional dependency.
    """
    require_columns(df)
    columns = df.columns
    fds, sample_df = run_concurrently(
        df.sparkSession,
        lambda: discover_fds(df, max_size=max_size),
        lambda: _screening_sample(df),
    )
    determinants = column_subsets(columns, min(max_size, len(columns) - 2))
    undetermined = {x: without(columns, closure(x, fds)) for x in determinants}
    # Determinants with the same closure group the rows identically, so test only one of them.
    representatives = {undetermined[x]: x for x in reversed(determinants)}
    determinants_to_test = representatives.values()

    pair_splits = [
        Split(x, (a,), (b,))
        for x in determinants_to_test
        for a, b in combinations(undetermined[x], 2)
    ]
    separable = set(_filter_lossless_splits(sample_df, pair_splits))
    candidates = [
        s
        for x in determinants_to_test
        for s in _enumerate_bipartitions(
            x, _group_inseparable_columns(x, undetermined[x], separable), columns
        )
    ]
    lossless_sides = {
        (s.shared, side)
        for s in _filter_lossless_splits(df, candidates)
        for side in (s.left, s.right)
    }

    rows = []
    for x in determinants:
        for split in _enumerate_bipartitions(
            x, [(name,) for name in without(columns, x)], columns
        ):
            undetermined_left = intersect_columns(split.left, undetermined[x])
            is_functional = undetermined_left in ((), undetermined[x])
            if (
                is_functional
                or (representatives[undetermined[x]], undetermined_left)
                in lossless_sides
            ):
                rows.append(
                    (label(x), label(split.left), label(split.right), is_functional)
                )
    schema = (
        "determinant string, left_side string, right_side string, functional boolean"
    )
    return report_frame(df.sparkSession, rows, schema)


def discover_jds(df: DataFrame, keep_determined: bool = False) -> DataFrame:
    """Find lossless decompositions into three non-redundant components of two or more columns.

    A three-way decomposition is lossless if and only if each component is lossless against the
    union of the other two, and the *core* (the columns shared by multiple components) also rejoins
    losslessly. The first checks are two-way splits, which one job evaluates for all candidates. The
    last requires a join, but only if the core is cyclic.

    The number of candidates grows sevenfold with each column. Functionally determined columns
    belong in separate tables anyway, so they are dropped first unless ``keep_determined`` is set.
    """
    require_columns(df)
    columns = tuple(df.columns)
    if not keep_determined:
        columns = remove_extraneous_columns(columns, columns, discover_fds(df))
        df = df.select(*cols(columns))

    subsets = [
        subset
        for subset in column_subsets(columns, len(columns) - 1)
        if len(subset) > 1
    ]
    binary_splits = [
        _canonical_binary_split(a, b)
        for a, b in combinations(subsets, 2)
        if not without(columns, a + b)
    ]
    sample_df = _screening_sample(df)
    lossless_splits = set(
        _filter_lossless_splits(
            df,
            (
                binary_splits
                if sample_df is df
                else _filter_lossless_splits(sample_df, binary_splits)
            ),
        )
    )
    cores = {
        components: _cyclic_core(components)
        for components in combinations(subsets, 3)
        if not without(columns, chain(*components))
        and all(
            split.trivial or split in lossless_splits
            for split in _one_vs_rest_splits(components)
        )
        and not any(
            _canonical_binary_split(a, b) in lossless_splits
            for a, b in combinations(components, 2)
        )
    }

    cyclic_cores = list(set(cores.values()) - {None})
    stats = TableStatistics(df)
    stats.measure([*chain(*cores), *(core.columns for core in cyclic_cores)])
    jd_results = dict(
        zip(cyclic_cores, parallel_map(df.sparkSession, stats.test_jd, cyclic_cores))
    )
    rows = [
        (";".join(sorted(map(label, components))), sum(map(stats.count, components)))
        for components, core in cores.items()
        if core is None or jd_results[core].holds
    ]
    return report_frame(df.sparkSession, rows, "components string, stored_rows bigint")


def _canonical_binary_split(a: Columns, b: Columns) -> Split:
    """Return the split into ``a`` and ``b`` in canonical form, regardless of argument order."""
    a, b = sorted(set(a)), sorted(set(b))
    return Split(intersect_columns(a, b), *sorted([without(a, b), without(b, a)]))


def _one_vs_rest_splits(components: Sequence[Columns]) -> list[Split]:
    a, b, c = components
    return [
        _canonical_binary_split(a, b + c),
        _canonical_binary_split(b, a + c),
        _canonical_binary_split(c, a + b),
    ]


def _cyclic_core(components: Sequence[Columns]) -> JD | None:
    """Project ``components`` onto their shared columns, or return None if one contains them all."""
    core = sorted(split.shared for split in _one_vs_rest_splits(components))
    return (
        JD(core)
        if all(without(chain(*core), component) for component in core)
        else None
    )
