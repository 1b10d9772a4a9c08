"""Table statistics for schema design, computed in batched Spark jobs and cached."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from unwide.functions.columns import cols
from unwide.model import FD, JD, MVD, Columns, Finding, Split, intersect_columns, label
from unwide.operators.clustering import distinct_counts
from unwide.operators.join_counts import join_size
from unwide.operators.mvds import spurious_counts


class TableStatistics:
    """Cached distinct counts and dependency checks for one flat table.

    A distinct count is the same in every projection that contains its columns. All tables in a
    decomposition are therefore evaluated against the source, without computing intermediate tables.
    """

    def __init__(self, df: DataFrame):
        self.df = df
        self.columns: Columns = tuple(df.columns)
        self._counts: dict[frozenset[str], int] = {}
        self._split_excess: dict[Split, int] = {}
        self._join_sizes: dict[frozenset[frozenset[str]], int] = {}

    def numbered(self, df: DataFrame, key: str) -> TableStatistics:
        """Carry the cached counts over to ``df``: this table's distinct rows plus a surrogate ``key``."""
        keyed_stats = TableStatistics(df)
        n_rows = self.count(self.columns)
        keyed_stats._counts = self._counts | {
            frozenset([key]): n_rows,
            frozenset(df.columns): n_rows,
        }
        return keyed_stats

    def rows_of(self, columns: Sequence[str]) -> DataFrame:
        """Select ``columns`` without deduplicating."""
        return self.df.select(*cols(columns))

    def _count(self, column_sets: Sequence[Columns]) -> list[int]:
        return [
            row.n for row in sorted(distinct_counts(self.df, n=column_sets).collect())
        ]

    def _count_spurious(self, splits: Sequence[Split]) -> dict[Split, int]:
        return spurious_counts(self.df, splits)

    def measure(self, column_sets: Iterable[Iterable[str]]) -> None:
        """Compute and cache, in a single job, the distinct counts that are not yet known."""
        requested = dict.fromkeys(map(frozenset, column_sets))
        if uncached := [
            columns for columns in requested if self._known_count(columns) is None
        ]:
            self._counts.update(
                zip(
                    uncached,
                    self._count([intersect_columns(self.columns, s) for s in uncached]),
                )
            )

    def measure_splits(self, splits: Iterable[Split]) -> None:
        """Count spurious rows, in a single job, for binary splits whose result is not yet known."""
        if uncached := [
            split
            for split in dict.fromkeys(splits)
            if self._known_excess(split) is None
        ]:
            self._split_excess.update(self._count_spurious(uncached))

    def _known_count(self, columns: frozenset[str]) -> int | None:
        # Distinct counts are monotonic: if a subset and a superset have the same count, so does
        # every column set between them.
        cached_counts = self._counts.copy().items()
        subset_counts = {n for other, n in cached_counts if other <= columns}
        return next(
            (
                n
                for other, n in cached_counts
                if other >= columns and n in subset_counts
            ),
            None,
        )

    def _known_excess(self, split: Split) -> int | None:
        # A lossless split stays lossless when columns are dropped from either side.
        implied_lossless = any(
            n_spurious == 0
            and cached_split.shared == split.shared
            and set(split.left) <= set(cached_split.left)
            and set(split.right) <= set(cached_split.right)
            for cached_split, n_spurious in self._split_excess.items()
        )
        return 0 if split.trivial or implied_lossless else self._split_excess.get(split)

    def count(self, columns: Sequence[str]) -> int:
        """Return the number of distinct value combinations of ``columns``."""
        self.measure([columns])
        return self._known_count(frozenset(columns))

    def repeats(self, determinant: Columns, table_columns: Columns) -> bool:
        """Return whether ``determinant`` is non-unique in the projection onto ``table_columns``."""
        n_values = self.count(determinant)
        # The count of any column subset is a lower bound on the row count, which usually suffices.
        if any(
            n > n_values and columns.issubset(table_columns)
            for columns, n in self._counts.items()
        ):
            return True
        return self.count(table_columns) > n_values

    def test_key(self, key: Columns) -> Finding:
        """Check whether ``key`` uniquely identifies the table's distinct rows."""
        self.measure([key, self.columns])
        return Finding("key", label(key), self.count(self.columns) - self.count(key))

    def test_fd(self, fd: FD) -> Finding:
        """Check whether ``fd`` holds."""
        self.measure([fd.lhs, fd.columns])
        return Finding("fd", str(fd), self.count(fd.columns) - self.count(fd.lhs))

    def test_mvd(self, mvd: MVD, table_columns: Columns | None = None) -> Finding:
        """Check whether ``mvd`` holds in the projection onto ``table_columns`` (default: all)."""
        split = mvd.within(table_columns or self.columns)
        self.measure_splits([split])
        return Finding("mvd", str(mvd), self._known_excess(split))

    def test_jd(self, jd: JD) -> Finding:
        """Check whether ``jd`` holds in the projection onto its columns."""
        cache_key = frozenset(map(frozenset, jd.components))
        if cache_key not in self._join_sizes:
            projections = [self.rows_of(component) for component in jd.components]
            self._join_sizes[cache_key] = int(
                join_size(projections).first().joined_rows
            )
        return Finding(
            "jd", str(jd), self._join_sizes[cache_key] - self.count(jd.columns)
        )
