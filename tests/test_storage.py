"""Tests for table storage: restarts, DDL, verification and scratch data locations."""

from datetime import datetime
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import duckdb
import pytest
from pyspark.sql import functions as F

import unwide
from tests import samples
from tests.brute_force import row_multiset, is_lossless_decomposition
from tests.samples import ABC
from unwide import Link, TableStore, runtime
from unwide.model import Declarations, Decomposition, Relation, VerificationFailed
from unwide.operators.merge import MergeTarget
from unwide.sources import batch_table
from unwide.sources.batch_table import BatchTable, UpsertSpec, MergedTable
from unwide.sources.outputs import write_outputs
from unwide.workflows.normalization import verify_store
from unwide.workflows.upkeep import OrphanCascade, merge_changes

DECLARATIONS = Declarations(samples.ENROLLMENT_KEY, samples.ENROLLMENT_FDS)


@pytest.fixture(scope="module")
def enrollment(table):
    return table(samples.ENROLLMENT_SCHEMA, samples.ENROLLMENT_ROWS)


def get_file_mtimes(path):
    return {
        file: file.stat().st_mtime_ns
        for file in Path(path).rglob("*")
        if file.is_file()
    }


def inject_failure(df):
    return df.filter(F.raise_error("stopped").isNull())


def test_normalize_and_store_writes_tables_matching_generated_ddl(enrollment, tmp_path):
    store = unwide.normalize_and_store(
        enrollment, DECLARATIONS, 3, tmp_path, report_highest_form=True
    )
    report = unwide.read_report(store)
    assert [d["claim"] for d in report["declarations"] if not d["holds"]] == [
        "course -> professor"
    ]
    assert (report["already_met"], report["input"]["highest_form"]) == (False, "1NF")
    assert report["rejoin"] == {
        "missing_table_rows": 0,
        "extra_table_rows": 0,
        "input_rows": 7,
        "joined_rows": 7,
    }
    assert [foreign_key["holds"] for foreign_key in report["foreign_keys"]] == [
        True
    ] * 3

    conn = duckdb.connect()
    conn.execute((tmp_path / "schema.sql").read_text())
    for name in sorted(report["tables"], key=len):
        conn.execute(f"INSERT INTO {name} FROM '{tmp_path / name}/*.parquet'")
    with pytest.raises(duckdb.ConstraintException):
        conn.execute("DELETE FROM professor_table")

    mtimes_before = get_file_mtimes(tmp_path)
    unwide.normalize_and_store(
        enrollment, DECLARATIONS, 3, tmp_path, report_highest_form=True
    )
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_ddl_warns_about_duplicate_and_null_keys(table, tmp_path):
    df = table('`_my/"id"` int, note string', [(1, "x" * 300), (1, ""), (None, "")])
    unwide.normalize_and_store(df, Declarations('_my/"id"'), 1, tmp_path)
    ddl = (tmp_path / "schema.sql").read_text()
    assert "1 stored row(s) repeat a key" in ddl
    assert "1 stored row(s) have a null" in ddl
    assert '"note" TEXT' in ddl
    duckdb.connect().execute(ddl)


def test_verification_detects_spurious_and_missing_rows(spark, table, tmp_path):
    df = table(ABC, [(1, 1, 1), (1, 2, 2)])

    def decompose(source_df):
        return {
            name: Relation(source_df.select(*name), tuple(name))
            for name in ("ab", "ac")
        }

    decomposition = Decomposition(decompose(df), df)
    failure_cases = {
        "'input_rows': 2, 'joined_rows': 4": df,
        "'missing_table_rows': 2": df.filter("b = 1"),
        "'extra_table_rows': 2, 'input_rows': 2, 'joined_rows': 2": df.withColumn(
            "a", df.b
        ),
    }
    for i, (expected_error, written_df) in enumerate(failure_cases.items()):
        store = TableStore(spark, tmp_path / str(i))
        store.write(decompose(written_df))
        with pytest.raises(VerificationFailed, match=expected_error):
            verify_store(store, decomposition)


def test_write_outputs_is_idempotent_and_ignores_partial_writes(table, tmp_path):
    df = table(ABC, [(1, 2, 3)])
    table(ABC, [(9, 9, 9)]).write.parquet(str(tmp_path / "log"))
    assert row_multiset(write_outputs(tmp_path, {"log": df})["log"]) == row_multiset(df)
    assert row_multiset(
        write_outputs(tmp_path, {"log": inject_failure(df)})["log"]
    ) == row_multiset(df)


@pytest.mark.parametrize("format", ["csv", "orc", "json"])
def test_non_parquet_formats_round_trip(spark, enrollment, tmp_path, format):
    decomposition = unwide.split_on_fd(
        enrollment, samples.ENROLLMENT_FDS[0], samples.ENROLLMENT_KEY
    )
    manifest_df = unwide.write_tables(decomposition, tmp_path, format).select(
        "key_list", "n_rows"
    )
    assert row_multiset(manifest_df) == row_multiset(
        [("student_id", 5), ("student_id,course", 7)]
    )
    assert is_lossless_decomposition(TableStore(spark, tmp_path).read(), enrollment)


def test_restart_keeps_committed_tables_and_ignores_partial_writes(
    spark, table, tmp_path
):
    df = table(ABC, [(1, 2, 3)])
    store = TableStore(spark, tmp_path)
    tables = {"done": Relation(df, ("a",)), "cut_short": Relation(df, ("b",))}
    with pytest.raises(Exception, match="stopped"):
        store.write(
            {**tables, "cut_short": Relation(inject_failure(df.repartition(2)), ("b",))}
        )
    table(ABC, [(9, 9, 9)]).write.parquet(str(tmp_path / "cut_short"), mode="append")
    assert list(store.read()) == ["done"]

    mtimes_before = get_file_mtimes(tmp_path)
    assert store.write(tables) == ["cut_short"]
    assert store.write(tables) == []
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()
    assert row_multiset(store.read()["cut_short"].df) == row_multiset(df)
    with pytest.raises(FileExistsError):
        store.write({"done": Relation(df.drop("c"), ("a",))})


def test_batch_appends_are_idempotent_and_compaction_preserves_rows(
    spark, table, as_if_large, tmp_path
):
    batch_df = table("k int, n bigint", [(1, 1)])

    def sum_by_key(df):
        return df.groupBy("k").agg(F.sum("n").alias("n"))

    counts = BatchTable(
        spark, tmp_path, batch_df.schema, UpsertSpec(("k",), sum_by_key)
    )
    assert counts.read().isEmpty()
    applied = [counts.append(batch_df, batch_id) for batch_id in (0, 0, 1, 2, 1, 3)]
    assert applied == [True, False, True, True, False, True]
    assert list(tmp_path.glob("*-snapshot"))
    assert row_multiset(counts.read()) == row_multiset([(1, 4)])


def test_many_small_batches_are_compacted(spark, table, tmp_path, monkeypatch):
    monkeypatch.setattr(batch_table, "MAX_LIVE_FOLDERS", 2)
    base_df = spark.range(3, 5_000).toDF("k")
    keys = BatchTable(spark, tmp_path, base_df.schema, UpsertSpec(("k",)))
    for batch_df in (base_df, table("k bigint", [(1,)]), table("k bigint", [(2,)])):
        keys.append(batch_df)
    assert all("-snapshot/" in file for file in keys.read().inputFiles())
    assert keys.read().count() == 4_999


def test_merge_rewrites_only_affected_buckets_and_reads_without_shuffle(
    spark, as_if_large, tmp_path, monkeypatch
):
    monkeypatch.setattr(batch_table, "BUCKET_BYTES", 4_000)

    def make_batch(n):
        return spark.range(n).selectExpr("id AS k", "1L AS n").coalesce(1)

    upsert_spec = UpsertSpec(
        ("k",), lambda df: df.groupBy("k").agg(F.sum("n").alias("n"))
    )
    counts = MergedTable(spark, tmp_path, make_batch(0).schema, upsert_spec)
    assert counts.read().isEmpty()
    assert [counts.append(make_batch(n), f"of{n}") for n in (0, 2, 3_000, 2)] == [
        True
    ] * 3 + [False]
    monkeypatch.undo()
    files_before = set(counts.read().inputFiles())
    counts.append(make_batch(1))
    assert len(files_before - set(counts.read().inputFiles())) == 1 < len(files_before)
    assert (
        "Exchange" not in counts.read()._jdf.queryExecution().executedPlan().toString()
    )
    assert row_multiset(counts.export()) == row_multiset(
        [(0, 3), (1, 2), *((k, 1) for k in range(2, 3_000))]
    )


def test_write_tables_rejects_resume_with_different_input(table, tmp_path):
    def write(rows):
        tables = Decomposition({"t": Relation(table(ABC, rows), ("a",))})
        return unwide.write_tables(tables, tmp_path)

    assert row_multiset(write([(1, 2, 3), (4, 5, 6)])) == row_multiset(
        write([(4, 5, 6), (1, 2, 3)])
    )
    with pytest.raises(FileExistsError, match="other input"):
        write([(1, 2, 6), (4, 5, 3)])


def test_resumed_merge_matches_uninterrupted_merge(spark, table, tmp_path):
    days = [datetime(2026, 1, n) for n in range(1, 5)]
    snapshot_df = table(
        "k int, v int, at timestamp_ntz", [(1, 1, days[3]), (2, 2, None), (3, 3, None)]
    )
    cdc_schema = "change_id bigint, op string, changed_at timestamp_ntz, k int, v int"
    first_batch = table(
        cdc_schema, [(1, "delete", days[2], 2, None), (2, "ping", days[2], 3, None)]
    )
    late_batch = table(
        cdc_schema, [(3, "upsert", days[1], 2, 20), (4, "upsert", days[0], 1, None)] * 2
    )
    targets = {"kv": MergeTarget(("k",), ("v",), takes_deletes=True)}

    with pytest.raises(Exception, match="stopped"):
        merge_changes(
            inject_failure(snapshot_df), "at", [first_batch], targets, tmp_path
        )
    for batches in ([first_batch], [late_batch], [first_batch, late_batch, late_batch]):
        merged_tables = merge_changes(snapshot_df, "at", batches, targets, tmp_path)
    assert row_multiset(merged_tables["kv"].read()) == row_multiset([(1, None), (3, 3)])
    assert spark.read.parquet(f"{tmp_path}/quarantine/*-batch-*").count() == 1


def test_orphan_cascade_accounts_for_every_row(table, as_if_large, tmp_path):
    cascade = OrphanCascade(tmp_path)
    root_df = table("a int", [(1,), (1,)])
    middle_df = table("a int, b int", [(1, 10), (2, 20), (None, 30)])
    valid_df = cascade.sift("middle", middle_df, no_root=Link("a", root_df))
    leaf_df = table("parent int", [(10,), (30,), (None,)] + [(20,)] * 9)
    cascade.sift("leaves", leaf_df, no_middle=Link("parent", valid_df, "b"))
    assert {row[:2]: row.n_rows for row in cascade.outcomes().collect()} == {
        ("middle", "kept"): 2,
        ("middle", "no_root"): 1,
        ("leaves", "kept"): 3,
        ("leaves", "no_middle"): 9,
    }


def test_scratch_data_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(runtime.CHECKPOINT_SETTING)
    assert all(
        checkpoint_dir in file
        for file in runtime.stage_to_disk(spark.range(3)).inputFiles()
    )
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_scratch_space_deletes_only_its_own_staged_files(spark):
    previously_staged_df = runtime.stage_to_disk(spark.range(3))
    with runtime.scratch_space(spark):
        files = runtime.stage_to_disk(spark.range(3)).inputFiles()
    assert files and not any(Path(urlparse(file).path).exists() for file in files)
    assert previously_staged_df.count() == 3


def test_cluster_requires_shared_checkpoint_dir():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=runtime.CHECKPOINT_SETTING):
        runtime.shared_folder(mock_spark)
