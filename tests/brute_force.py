"""Brute-force reference implementations over lists of tuples, used to verify the operators."""

import random
from collections import Counter, defaultdict
from itertools import combinations


def row_multiset(rows):
    """Convert an iterable of rows or a DataFrame to a multiset for order-independent comparison."""

    def normalize(value):
        if isinstance(value, (list, tuple)):
            return tuple(map(normalize, value))
        return round(value, 9) if isinstance(value, float) else value

    return Counter(map(normalize, rows.collect() if hasattr(rows, "collect") else rows))


def subsets(columns, min_size, max_size):
    return [
        s for size in range(min_size, max_size + 1) for s in combinations(columns, size)
    ]


def random_rows(seed, n_rows, domain_sizes):
    """Generate rows of small random integers, with 0 replaced by null."""
    rng = random.Random(seed)
    return [
        tuple(rng.randrange(size) or None for size in domain_sizes)
        for _ in range(n_rows)
    ]


def int_schema(columns):
    return ", ".join(f"{name} int" for name in columns)


class Table:
    def __init__(self, columns, rows):
        self.columns = tuple(columns)
        self.rows = [tuple(row) for row in rows]

    @classmethod
    def of(cls, df):
        return cls(df.columns, df.collect())

    def cells(self, columns):
        indices = [self.columns.index(name) for name in columns]
        return [tuple(row[i] for i in indices) for row in self.rows]

    def project(self, columns):
        return Table(columns, set(self.cells(columns)))

    def count(self, columns):
        return len(set(self.cells(columns)))

    def determines(self, lhs, rhs):
        return self.count(lhs) == self.count([*lhs, *rhs])

    def rows_to_remove(self, lhs, dependent):
        groups = defaultdict(Counter)
        for *group_key, value in self.cells([*lhs, dependent]):
            groups[tuple(group_key)][value] += 1
        return len(self.rows) - sum(max(counts.values()) for counts in groups.values())

    def join(self, other):
        join_cols = [name for name in other.columns if name in self.columns]
        extra_cols = [name for name in other.columns if name not in join_cols]
        lookup = defaultdict(list)
        for key, values in zip(other.cells(join_cols), other.cells(extra_cols)):
            lookup[key].append(values)
        keyed_rows = zip(self.rows, self.cells(join_cols))
        joined = [row + values for row, key in keyed_rows for values in lookup[key]]
        return Table([*self.columns, *extra_cols], joined)

    def rejoined(self, components):
        return join_all([self.project(component) for component in components])

    def is_lossless(self, components):
        covers_all = {name for component in components for name in component} == set(
            self.columns
        )
        return covers_all and self.same_set(self.rejoined(components))

    def same_set(self, other):
        return set(other.cells(self.columns)) == set(self.rows)

    def minimal(self, predicate, max_size):
        """Return the minimal non-empty column sets that satisfy ``predicate``."""
        candidates = [s for s in subsets(self.columns, 1, max_size) if predicate(s)]
        return [
            s
            for s in candidates
            if not any(set(other) < set(s) for other in candidates)
        ]

    def three_way_splits(self):
        """Return ``(components, stored_rows)`` for each lossless triple with no lossless pair."""
        column_sets = subsets(self.columns, 2, len(self.columns))
        lossless_pairs = {
            pair for pair in combinations(column_sets, 2) if self.is_lossless(pair)
        }
        return [
            (";".join(sorted(map(",".join, triple))), sum(map(self.count, triple)))
            for triple in combinations(column_sets, 3)
            if lossless_pairs.isdisjoint(combinations(triple, 2))
            and self.is_lossless(triple)
        ]


def join_all(tables):
    joined, *others = tables
    for other in others:
        joined = joined.join(other)
    return joined


def is_lossless_decomposition(decomposition, df):
    """Check that the natural join of the decomposed tables equals the distinct rows of ``df``."""
    joined = join_all([Table.of(frame) for frame in decomposition.frames.values()])
    return row_multiset(joined.cells(df.columns)) == row_multiset(df.distinct())
