"""Test dependency discovery against brute force, including with very small screening samples."""

import pytest

import unwide
from tests.brute_force import Table, row_multiset, int_schema, random_rows, subsets
from tests.samples import ENROLLMENT_ROWS, ENROLLMENT_SCHEMA, TRIANGLE_ROWS
from unwide import FD
from unwide.discovery import lossless
from unwide.operators.fds import rows_to_remove


def to_dataframe(table, reference):
    return table(int_schema(reference.columns), reference.rows)


def table_with_known_fds():
    """Build a table with FDs on one, two and three columns, including one violated by a single row."""
    rows = [
        (
            a,
            b,
            c,
            (a or 0) % 3,
            ((a or 0) + (b or 0)) % 4,
            ((a or 1) * (b or 2) + (c or 0)) % 5,
        )
        for a, b, c in random_rows(0, 150, [6, 5, 4])
    ]
    return Table("abcdef", [*rows, (1, 99, 1, 2, 0, 0)])


@pytest.mark.parametrize(
    "rows",
    [
        [(*row, d) for row in TRIANGLE_ROWS for d in (row[0], None)],
        [
            (a, b, c, d)
            for a, b in [(1, 1), (2, 2)]
            for c, d in [(1, 1), (1, None), (2, 2)]
        ],
        [],
    ],
    ids=["triangle with a tail", "two independent halves", "empty"],
)
def test_three_way_decompositions_match_brute_force(table, monkeypatch, rows):
    monkeypatch.setattr(lossless, "SCREENING_ROWS", 3)
    reference = Table("abcd", rows)
    result = unwide.discover_jds(to_dataframe(table, reference), keep_determined=True)
    assert row_multiset(result) == row_multiset(reference.three_way_splits())


def test_jd_discovery_excludes_functionally_determined_columns(table):
    base_table = Table("abc", TRIANGLE_ROWS)
    wide_table = Table("abcdefghi", [row * 3 for row in TRIANGLE_ROWS])
    assert (
        row_multiset(unwide.discover_jds(to_dataframe(table, wide_table)))
        == row_multiset(base_table.three_way_splits())
        != row_multiset([])
    )
    assert unwide.discover_jds(table(ENROLLMENT_SCHEMA, ENROLLMENT_ROWS)).isEmpty()


def test_foreign_keys_require_matching_types_and_90_percent_inclusion(table):
    parents = table(
        "id bigint, text string", [(i, str(i)) for i in range(9)] + [(None, "0")] * 2
    )
    children = table(
        "near bigint, far bigint", [(i, i + 2) for i in range(10)] + [(0, None)]
    )
    result = unwide.discover_foreign_keys({"parents": parents, "children": children})
    assert row_multiset(result) == row_multiset(
        [
            ("children.near", "parents.id", 10, 9, True),
            ("parents.id", "children.near", 9, 9, False),
        ]
    )


def test_relationships_and_fd_errors_match_brute_force_on_skewed_data(
    table, as_if_large
):
    reference = Table("abc", random_rows(4, 60, [40, 3, 12]) + [(1, 1, 1)] * 30)
    expected = []
    for a, b in subsets(reference.columns, 2, 2):
        pairs = reference.project([a, b])
        max_fanouts = [
            max(row_multiset(pairs.cells([column])).values()) for column in (a, b)
        ]
        expected.append((a, b, len(pairs.rows), *max_fanouts))
    result = unwide.classify_relationships(to_dataframe(table, reference)).drop(
        "relationship"
    )
    assert row_multiset(result) == row_multiset(expected)
    fds = [
        FD(x, y)
        for x in subsets(reference.columns, 1, 2)
        for y in reference.columns
        if y not in x
    ]
    expected_errors = {fd: reference.rows_to_remove(fd.lhs, *fd.rhs) for fd in fds}
    assert rows_to_remove(to_dataframe(table, reference), fds) == expected_errors
