"""Test surrogate keys, data repair and value history against brute-force implementations."""

import random
from itertools import groupby

import pytest

import unwide
from tests.brute_force import row_multiset, random_rows
from tests.samples import ABC
from unwide import FD, MVD, ForeignKey
from unwide.operators.keys import superseded_rows
from unwide.workflows.upkeep import REKEYED_TABLE, SurrogateKeyRegistry, rekey_and_store


def nulls_last_key(row):
    return [(value is None, value or 0) for value in row]


@pytest.mark.parametrize("n_partitions", [1, 5])
def test_surrogate_keys_follow_sort_order_across_partitions(
    table, as_if_large, n_partitions
):
    rows = random_rows(0, 400, [7, 9, 5])
    keyed_df = unwide.add_surrogate_key(
        table(ABC, rows).repartition(n_partitions), "b", "id"
    )
    sorted_rows = sorted(rows, key=lambda row: nulls_last_key((row[1], *row)))
    assert row_multiset(keyed_df) == row_multiset(
        [(i, *row) for i, row in enumerate(sorted_rows, start=1)]
    )


def test_add_surrogate_key_handles_empty_table(table):
    assert unwide.add_surrogate_key(table(ABC, []), "a", "id").isEmpty()


def test_junction_table_includes_shared_column_once(table):
    junction = unwide.junction_table(
        table(ABC, [(1, 2, 3), (1, 2, 4)]), ["a", ("a", "b")], "id"
    )
    assert row_multiset(junction.df) == row_multiset([(1, 1, 2)])
    assert junction.foreign_keys[1] == ForeignKey(
        ("a_fk", "b_fk"), "a_b_table", ("a", "b")
    )


def test_surrogate_keys_are_stable_across_incremental_loads(table, tmp_path):
    initial_df = table("code string", [("m",), ("k",), (None,), ("k",)])
    incoming_df = table(
        "code string, day int", [("z", 1), ("k", 1), ("a", 2), ("z", 2), (None, 2)]
    )
    for batch_df in (incoming_df.filter("day = 1"), incoming_df, incoming_df):
        registry = SurrogateKeyRegistry(initial_df, "code", "id", str(tmp_path))
        registry.extend(batch_df, order_by="day")
    expected = [(1, "k", False), (2, "m", False), (3, "z", True), (4, "a", True)]
    assert row_multiset(registry.read()) == row_multiset(expected)


def test_lookup_tables_restore_natural_keys_after_rekeying(
    table, as_if_large, tmp_path
):
    rows = [(a and a * 10, b and b * 7, c) for a, b, c in random_rows(1, 50, [4, 6, 2])]
    tables = rekey_and_store(
        table(ABC, rows), {"a": "a_key", "b": "b_key"}, str(tmp_path)
    ).read()
    a_lookup, b_lookup = (
        dict(tables[name].df.collect()) for name in ("a_key_table", "b_key_table")
    )
    restored_rows = [
        (a_lookup.get(a), b_lookup.get(b), c)
        for a, b, c in tables[REKEYED_TABLE].df.collect()
    ]
    assert row_multiset(restored_rows) == row_multiset(set(rows))


def test_latest_per_key_keeps_entire_row_and_supersedes_others(table):
    df = table(ABC, [(1, None, 9), (1, 5, 1), (1, 5, None), (1, 5, 1), (2, None, None)])
    latest_df = unwide.latest_per_key(df, "a", order_by="b")
    assert row_multiset(latest_df) == row_multiset(
        [(1, 5, 1, 4, 3), (2, None, None, 1, 1)]
    )
    assert row_multiset(superseded_rows(df, latest_df, "a")) == row_multiset(
        [(1, None, 9), (1, 5, None)]
    )


def test_majority_repair_ignores_nulls_and_breaks_ties_by_lowest_value(
    table, as_if_large
):
    rows = [(1, None)] * 5 + [
        (1, 8),
        (1, 7),
        (None, 3),
        (None, 4),
        (None, 4),
        (2, None),
    ]
    repaired_df = unwide.repair_by_majority(table("a int, b int", rows), FD("a", "b"))
    mode_by_key = {1: 7, None: 4, 2: None}
    assert row_multiset(repaired_df) == row_multiset(
        [(a, mode_by_key[a], b, b != mode_by_key[a]) for a, b in rows]
    )


def test_fill_nulls_matches_iterative_fill_on_chained_dependencies(table):
    chain = [(50, 100, None)]
    chain += [(None, 100 + i + step, 200 + i) for i in range(3) for step in (0, 1)]
    rng = random.Random(5)
    noise = [
        tuple(rng.choice([None, rng.randrange(25)]) for _ in "abc") for _ in range(60)
    ]
    rows = chain + noise + noise[:5]

    filled = [list(row) for row in rows]
    for lhs, rhs in [(0, 1), (1, 0), (2, 0)] * len(rows):
        for row in filled:
            candidates = {other[rhs] for other in filled if other[lhs] == row[lhs]} - {
                None
            }
            if row[lhs] is not None and len(candidates) == 1:
                (row[rhs],) = candidates
    expected = [
        (*new, old.count(None) - new.count(None)) for old, new in zip(rows, filled)
    ]
    assert expected[len(chain) - 1] == (50, 103, 202, 1)
    fds = [FD("a", "b"), FD("b", "a"), FD("c", "a")]
    assert row_multiset(unwide.fill_nulls(table(ABC, rows), fds)) == row_multiset(
        expected
    )


def test_unify_aliases_resolves_long_chain_and_star_components(table):
    chain = [(f"n{i:03}", f"e{i + step}") for i in range(300) for step in (0, 1)]
    star = [(f"h{i:03}", "office") for i in range(200)]
    rows_with_nulls = [("solo", None), ("other", None), (None, "office"), (None, "e1")]
    df = table("name string, address string", chain + star + rows_with_nulls)
    expected = {(name, "n000", 300, 301) for name, _ in chain}
    expected |= {(name, "h000", 200, 1) for name, _ in star}
    expected |= {("solo", "solo", 1, 0), ("other", "other", 1, 0)}
    assert row_multiset(unwide.unify_aliases(df, "name", "address")) == row_multiset(
        expected
    )


def test_mvd_completion_matches_fixed_point_iteration(table, as_if_large):
    rows = random_rows(2, 30, [20, 20, 12])
    non_null_rows = {row for row in rows if None not in row}
    closure = set(non_null_rows)
    for _ in non_null_rows:
        closure |= {
            (a, b, c) for a, b, _ in closure for x, y, c in closure if a == x or b == y
        }
    result_df = unwide.complete_under_mvds(
        table(ABC, rows), MVD("a", "c"), MVD("b", "c")
    )
    assert row_multiset(result_df) == row_multiset(
        [(*row, row not in non_null_rows) for row in closure]
    )


@pytest.mark.parametrize("change_rate", [0.0, 0.01, 0.5])
def test_value_history_merges_hot_key_intervals_across_partitions(
    table, as_if_large, change_rate
):
    rng, value, rows = random.Random(3), 1, random_rows(4, 80, [9, 3, 12])
    for ts in range(600):
        value = 3 - value if rng.random() < change_rate else value
        rows.append((4, value, ts))

    value_by_entity_ts, expected = {}, []
    for entity, value, ts in (row for row in rows if None not in row):
        value_by_entity_ts[entity, ts] = max(
            value, value_by_entity_ts.get((entity, ts), 0)
        )
    for entity, entity_keys in groupby(
        sorted(value_by_entity_ts), key=lambda entity_ts: entity_ts[0]
    ):
        starts = [
            (value, next(run)[1])
            for value, run in groupby(entity_keys, key=value_by_entity_ts.get)
        ]
        ends = [ts for _, ts in starts[1:]] + [None]
        expected += [(entity, *start, end) for start, end in zip(starts, ends)]
    assert row_multiset(
        unwide.value_history(table(ABC, rows), "a", "b", "c")
    ) == row_multiset(expected)
