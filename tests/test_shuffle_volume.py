"""Large tables must not be shuffled once per rule or leave shuffle files from completed passes."""

import json
from contextlib import contextmanager
from itertools import combinations, product
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

import unwide
from tests.brute_force import Table, row_multiset, int_schema, random_rows
from tests.conftest import settings
from tests.executed_plans import event_log
from unwide import FD, MVD, Declarations, runtime
from unwide.model import Decomposition, Relation
from unwide.operators import clustering, codes, profile
from unwide.operators.fds import rows_to_remove
from unwide.operators.join_counts import join_size_with_duplicates
from unwide.operators.merge import MergeTarget
from unwide.operators.skew import join_and_union
from unwide.plans.evidence import TableStatistics
from unwide.sources import batch_table
from unwide.sources.table_store import TableStore
from unwide.workflows.audit import audit_dependency_lines
from unwide.workflows.normalization import verify_store

N = 3_000
WIDE_TABLE = Table(
    "abcdef", [(i // 2, i, 3 * i, i // 2 + 7, i % 1_499, -i) for i in range(N)]
)


@pytest.fixture
def wide(spark, table):
    """Yield ``WIDE_TABLE`` as a DataFrame with automatic broadcast joins disabled."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield table(int_schema(WIDE_TABLE.columns), WIDE_TABLE.rows)


@pytest.fixture
def wide_in_files(spark, wide, tmp_path, monkeypatch):
    """Yield ``wide`` from ten files that each fill a short split but all fit in a default one."""
    wide.coalesce(1).write.option("maxRecordsPerFile", N // 10).parquet(
        str(tmp_path / "wide")
    )
    max_file_bytes = max(
        path.stat().st_size for path in (tmp_path / "wide").glob("*.parquet")
    )
    monkeypatch.setattr(runtime, "SHORT_SPLIT_BYTES", max_file_bytes, raising=False)
    overrides = {
        "spark.sql.files.openCostInBytes": "0",
        "spark.sql.files.minPartitionNum": "1",
    }
    for name, value in overrides.items():
        spark.conf.set(name, value)
    yield spark.read.parquet(str(tmp_path / "wide"))
    for name in overrides:
        spark.conf.unset(name)


@pytest.fixture
def shuffled(spark, tmp_path_factory):
    """Return a context manager measuring shuffle ``rows``, ``bytes`` and maximum rows per task."""

    @contextmanager
    def measure_shuffle():
        log_dir = tmp_path_factory.mktemp("events")
        metrics = SimpleNamespace()
        with event_log(spark, log_dir):
            yield metrics
        with (log_dir / "events").open(encoding="utf-8") as log:
            tasks = [
                json.loads(line)["Task Metrics"]
                for line in log
                if '"Task Metrics"' in line
            ]
        writes = [task["Shuffle Write Metrics"] for task in tasks]
        metrics.rows = sum(write["Shuffle Records Written"] for write in writes)
        metrics.bytes = sum(write["Shuffle Bytes Written"] for write in writes)
        metrics.most_sent = max(write["Shuffle Records Written"] for write in writes)
        metrics.most_read = max(
            task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks
        )

    return measure_shuffle


def list_shuffle_files(spark):
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    paths = disk_manager.getAllFiles().mkString("\n").splitlines()
    return {path for path in paths if path.endswith(".data")}


def shuffle_bytes_since(spark, baseline_files):
    return sum(
        spark._jvm.java.io.File(path).length()
        for path in list_shuffle_files(spark) - baseline_files
    )


def test_approximate_fds_shuffle_each_row_once_across_ranges(wide, shuffled):
    fds = [FD(("a", x), y) for x in "bcde" for y in "ef" if x != y]
    with shuffled() as metrics:
        lower_counts = rows_to_remove(wide, [FD("b", "a"), *fds], (0.0, 0.3))
        upper_counts = rows_to_remove(wide, fds, (0.3, 1.0))
    assert all(
        lower_counts[fd] + upper_counts[fd]
        == WIDE_TABLE.rows_to_remove(fd.lhs, *fd.rhs)
        for fd in fds
    )
    assert metrics.rows < 2 * N


def test_audit_shuffles_each_row_once_per_dependency_type(wide, table, shuffled):
    dependencies = ["a -> d", "a -> b", "a, b -> c", "a ->> d", "a ->> b"]
    schema = "line_id bigint, relation_name string, line_text string"
    lines_df = table(
        schema, [(i, "t", dependency) for i, dependency in enumerate(dependencies)]
    )
    with shuffled() as metrics:
        results = sorted(audit_dependency_lines(lines_df, {"t": wide}).collect())
    assert [row.violating_groups for row in results] == [0, N // 2, 0, 0, N // 2]
    assert metrics.rows < 3 * N


def test_mvd_validation_shuffles_remaining_columns_once_as_hash(wide, shuffled):
    text_df = wide.selectExpr("*", "sha2(string(b), 512) AS g")
    with shuffled() as metrics:
        results = unwide.validate_mvds(
            text_df, [MVD("a", "b"), MVD("a", "d")]
        ).collect()
    assert row_multiset(results) == row_multiset(
        [("a", "b", N // 2, N // 2, N, False), ("a", "d", N // 2, 0, 0, True)]
    )
    assert metrics.rows < 2 * N and metrics.bytes < 64 * N


def test_existing_and_new_rows_are_revalidated_in_one_shuffle(wide, table, shuffled):
    new_df = table(int_schema(WIDE_TABLE.columns), [(0, 1, 3, 99, 1, -1)])
    stats = TableStatistics(wide.union(new_df))
    fds = [FD("b", name) for name in "acdef"]
    with shuffled() as metrics:
        stats.measure([("b",), *(fd.columns for fd in fds)])
    assert [fd for fd in fds if not stats.test_fd(fd).holds] == [FD("b", "d")]
    assert metrics.rows < 2 * N


def test_merge_shuffles_stored_rows_once(spark, wide, shuffled, tmp_path, monkeypatch):
    monkeypatch.setattr(batch_table, "BUCKET_BYTES", 30_000)
    monkeypatch.setattr(batch_table, "SLICE_BYTES", 10_000, raising=False)
    target = MergeTarget(("b",), ("c",))
    initial_df = target.from_snapshot(
        wide.selectExpr("b", "c", "DATE '2020-01-01' AS at"), "at"
    )
    changes_df = wide.filter("b < 9").selectExpr(
        "b", "-1 AS c", "DATE '2021-01-01' AS at"
    )
    upsert_spec = batch_table.UpsertSpec(target.key, target.winners)
    merged_table = batch_table.MergedTable(
        spark, tmp_path, initial_df.schema, upsert_spec, target.live_rows
    )
    merged_table.append(initial_df)
    with shuffled() as metrics:
        merged_table.append(target.from_snapshot(changes_df, "at"))
    assert row_multiset(merged_table.read()) == row_multiset(
        (i, -1 if i < 9 else 3 * i) for i in range(N)
    )
    assert metrics.rows < 1.5 * N


def test_fd_validation_bounds_rows_per_task(wide, shuffled, monkeypatch):
    monkeypatch.setattr(clustering, "STACKED_ROWS_PER_TASK", 500)
    with shuffled() as metrics:
        results = unwide.validate_fds(wide, [FD("a", list("bcdef"))]).collect()
    assert {r.dependent: r.rows_to_remove for r in results} == {
        name: WIDE_TABLE.rows_to_remove("a", name) for name in "bcdef"
    }
    assert metrics.most_read * len(results) < 3 * 500


def test_mvd_validation_bounds_shuffle_writes_per_task(wide_in_files, shuffled):
    conf = wide_in_files.sparkSession.conf
    conf_key = "spark.sql.files.maxPartitionBytes"
    original_value = conf.get(conf_key)
    with shuffled() as metrics:
        results = unwide.validate_mvds(
            wide_in_files, [MVD("a", "b"), MVD("b", "d")]
        ).collect()
    assert row_multiset(results) == row_multiset(
        [("a", "b", N // 2, N // 2, N, False), ("b", "d", N, 0, 0, True)]
    )
    assert metrics.most_sent < N // 2
    assert conf.get(conf_key) == original_value


def test_fd_validation_bounds_shuffle_writes_per_task(wide_in_files, shuffled):
    fds = [FD("a", "b"), FD("e", "d")]
    expected = {fd: WIDE_TABLE.rows_to_remove(fd.lhs, *fd.rhs) for fd in fds}
    with shuffled() as metrics:
        results = unwide.validate_fds(wide_in_files, fds).collect()
        assert rows_to_remove(wide_in_files, fds) == expected
    assert {
        FD(r.determinant, r.dependent): r.rows_to_remove for r in results
    } == expected
    assert metrics.most_sent < N // 2


def test_entity_cardinality_is_computed_on_deduplicated_rows(wide, shuffled):
    stats = TableStatistics(
        wide.selectExpr("nullif(b % 10, 3) AS a", "b % 5 AS b", "b % 4 AS c")
    )
    with shuffled() as metrics:
        stats.measure(["a", "ab", "ac"])
    assert [stats.count(columns) for columns in ("a", "ab", "ac")] == [10, 10, 20]
    assert metrics.rows < N // 4


@pytest.mark.parametrize(
    "shapes", [("ab", "ac", "bd"), ("ab", "bc", "ac")], ids=["star", "cycle"]
)
def test_join_size_with_duplicates_counts_every_match(table, as_if_large, shapes):
    table_rows = [
        [*random_rows(i, 7, [5, 4]), *[(None, None)] * 2] for i in range(len(shapes))
    ]
    expected_count = sum(
        len({cell for columns, row in zip(shapes, rows) for cell in zip(columns, row)})
        == len(set("".join(shapes)))
        for rows in product(*table_rows)
    )
    dfs = [
        table(int_schema(columns), rows) for columns, rows in zip(shapes, table_rows)
    ]
    assert join_size_with_duplicates(dfs).first().joined_rows == expected_count


def test_rejoin_counts_duplicate_stored_rows_once(spark, table, tmp_path):
    df = table(int_schema("ab"), [(1, 1), (1, 1), (2, None)])
    decomposition = Decomposition({"t": Relation(df, ("a",))}, df)
    store = TableStore(spark, tmp_path)
    store.write(decomposition)
    assert verify_store(store, decomposition)["rejoin"]["joined_rows"] == 2


def test_classify_relationships_bounds_shuffle_bytes_and_task_size(
    table, shuffled, monkeypatch
):
    reference = Table(
        "abcdefghijkl",
        random_rows(0, N, [2_000, 500, 40, 30, 20, 15, 12, 9, 8, 7, 6, 5]),
    )
    expected = []
    for a, b in combinations(reference.columns, 2):
        pairs = reference.project([a, b])
        max_fanouts = [
            max(row_multiset(pairs.cells([column])).values()) for column in (a, b)
        ]
        expected.append((a, b, len(pairs.rows), *max_fanouts))
    df = table(int_schema(reference.columns), reference.rows)
    with shuffled() as metrics:
        assert row_multiset(
            unwide.classify_relationships(df).drop("relationship")
        ) == row_multiset(expected)
    assert metrics.bytes < 500 * N

    monkeypatch.setattr(profile, "PAIRS_PER_TASK", 2 * N)
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with settings(df.sparkSession, no_coalesce_conf), shuffled() as metrics:
        assert row_multiset(
            unwide.classify_relationships(df).drop("relationship")
        ) == row_multiset(expected)
    assert metrics.most_read < 1.2 * N


@pytest.mark.parametrize(
    "variety", [1, 300, 10**12], ids=["too low", "right", "too high"]
)
def test_encoding_is_collision_free_for_any_cardinality_estimate(table, variety):
    df = table(
        "a string, b int", [(None, None), *((str(i), i % 7) for i in range(299))] * 2
    )
    encoded_df, columns, bit_widths = codes.encode(df, ["a", "b"], [variety, variety])
    packer = codes.BitPacker(bit_widths)
    packed_df = encoded_df.select(packer.pack(columns, F.lit(2)))
    unpacked = [
        tuple(row[0]) for row in packed_df.select(packer.unpack(F.lit(2))).collect()
    ]
    assert row_multiset(unpacked) == row_multiset(encoded_df)
    assert [len(set(values)) for values in (unpacked, *zip(*unpacked))] == [300, 300, 8]


def test_denormalizing_column_shuffles_main_table_once(wide, table, shuffled, tmp_path):
    df = wide.selectExpr(
        "b AS k", "b % 50 AS a", "b % 5 AS c", "sha2(string(b), 512) AS note"
    )
    initial_store = unwide.normalize_and_store(
        df, Declarations("k", [FD("a", "c")]), 3, tmp_path / "old"
    )
    new_df = table("k int, a int, c int, note string", [df.first(), (N, 1, 99, "new")])
    with shuffled() as baseline:
        df.distinct().collect()
    with shuffled() as metrics:
        migrated_store = unwide.add_rows_to_schema(
            initial_store, new_df, str(tmp_path / "new")
        )
    assert row_multiset(migrated_store.read()["k_table"].df) == row_multiset(
        df.union(new_df).distinct()
    )
    assert metrics.bytes < 1.5 * baseline.bytes


def test_join_and_union_deduplicates_with_skewed_and_null_keys(table, as_if_large):
    lookup = {1: "x", None: None, 2: "y"}
    existing_rows = [(k, a) for k in (None, *range(20)) for a in (1, None, 3)]
    joined_rows = [(k, a, lookup[a]) for k, a in existing_rows if a in lookup]
    new_rows = [*joined_rows[::3], (5, 1, "z"), (5, 1, None), (7, 9, "w")] * 2
    existing_df = table("k int, a int", existing_rows)
    new_df = table("k int, a bigint, c string", new_rows)
    result_df = join_and_union(
        existing_df, table("a int, c string", lookup.items()), "a", new_df, existing_df
    )
    assert row_multiset(result_df) == row_multiset({*joined_rows, *new_rows})
