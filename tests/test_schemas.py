"""Tests for incremental loads into stored schemas."""

import unwide
from tests.brute_force import row_multiset, int_schema, is_lossless_decomposition
from unwide import FD, Declarations

SCHEMA = int_schema("kabc")
TRANSITIVE_DECLARATIONS = Declarations("k", [FD("a", "b"), FD("b", "c")])
EXISTING_ROWS = [(1, 1, 1, 1), (2, 1, 1, 1), (3, 2, 1, 1), (4, 3, None, None)]


def snapshot_store(store):
    return {
        name: (df.columns, row_multiset(df)) for name, df in store.read().frames.items()
    }


def test_fd_violation_reverts_decomposition_regardless_of_batching(
    spark, table, tmp_path
):
    def add_rows(store, rows, dir_name):
        return unwide.add_rows_to_schema(
            store, table(SCHEMA, rows), str(tmp_path / dir_name)
        )

    c_violation = (5, 2, 1, 9)
    b_violation = (6, 1, 7, 7)
    initial_store = unwide.normalize_and_store(
        table(SCHEMA, EXISTING_ROWS), TRANSITIVE_DECLARATIONS, 3, tmp_path / "first"
    )
    updated_store = add_rows(initial_store, [c_violation, (8, None, 1, 1)], "second")
    columns_by_table = {
        name: columns for name, (columns, _) in snapshot_store(updated_store).items()
    }
    assert columns_by_table == {"a_table": ["a", "b"], "k_table": ["k", "a", "c"]}
    assert is_lossless_decomposition(
        updated_store.read(), table(SCHEMA, [*EXISTING_ROWS, c_violation])
    )
    report = unwide.read_report(updated_store)
    assert [d["claim"] for d in report["declarations"] if not d["holds"]] == ["b -> c"]
    assert row_multiset(
        spark.read.parquet(f"{tmp_path}/second/quarantine")
    ) == row_multiset([(8, None, 1, 1)])

    incremental_store = add_rows(updated_store, [c_violation, b_violation], "third")
    assert snapshot_store(incremental_store) == snapshot_store(
        add_rows(initial_store, [c_violation, b_violation], "at once")
    )
    assert is_lossless_decomposition(
        incremental_store.read(),
        table(SCHEMA, [*EXISTING_ROWS, c_violation, b_violation]),
    )
