"""Streaming results must match a single batch run, regardless of micro-batching and crashes."""

import os
import random

import duckdb
import pyarrow
import pyarrow.parquet
import pytest
from pyspark.errors import StreamingQueryException

from tests.brute_force import row_multiset
from unwide import FD
from unwide.jobs import all_jobs, get_reference_sql, registrar
from unwide.sources.files import Folder
from unwide.streaming.gates import enforce_fd
from unwide.streaming.monitors import monitor_daily_key, monitor_fds
from unwide.streaming.table_stream import TableStream, read_parquet_stream

SOURCES = {
    "stream_csv_to_1nf": "export_lines",
    "stream_daily_key_check": "enrollments",
    "stream_enforce_fd": "enrollment_changes",
    "stream_fd_monitor": "enrollment_changes",
    "stream_mvd_monitor": "enrollments",
    "stream_orphan_check": "enrollment_changes",
    "stream_upsert_tables": "enrollment_changes",
}


def make_micro_batches(job_name, rows):
    """Split rows into three batches, out of order and with duplicates where the job allows it."""
    if job_name == "stream_enforce_fd":
        rows.sort(key=lambda row: (row["arrived_at"], row["change_id"]))
    else:
        random.Random(0).shuffle(rows)
    batch_size = len(rows) // 3
    duplicates = [] if job_name == "stream_csv_to_1nf" else rows[:batch_size:3]
    return (
        rows[:batch_size],
        rows[batch_size : 2 * batch_size] + duplicates,
        rows[2 * batch_size :] + duplicates,
    )


def crash_before_tables_commit(patch):
    def failing_publish(*_):
        raise OSError("crashed")

    patch.setattr(Folder, "publish", failing_publish)


def crash_after_tables_commit(patch):
    original_apply = TableStream._apply

    def apply_and_crash(*args):
        original_apply(*args)
        raise OSError("crashed")

    patch.setattr(TableStream, "_apply", apply_and_crash)


@pytest.mark.parametrize("name", SOURCES)
def test_stream_matches_reference_sql_after_redelivery_and_crashes(
    spark, small_tables, tmp_path, name
):
    job = all_jobs()[name]
    source = SOURCES[name]
    conn = duckdb.connect()
    input_dir = tmp_path / "data" / f"{source}.parquet"
    out_dir = str(tmp_path / "out")
    input_dir.mkdir(parents=True)
    for static_table in set(registrar.SCHEMAS) - {source}:
        (input_dir.parent / f"{static_table}.parquet").symlink_to(
            f"{small_tables}/{static_table}.parquet"
        )
        conn.read_parquet(f"{small_tables}/{static_table}.parquet").create(static_table)

    source_table = pyarrow.parquet.read_table(f"{small_tables}/{source}.parquet")
    crash_injectors = [crash_before_tables_commit, crash_after_tables_commit, None]
    for i, (rows, inject_crash) in enumerate(
        zip(make_micro_batches(name, source_table.to_pylist()), crash_injectors)
    ):
        batch = pyarrow.Table.from_pylist(rows, source_table.schema)
        pyarrow.parquet.write_table(batch, input_dir / f"{i}.parquet")
        backdated_mtime = 1_700_000_000 - i * 365 * 24 * 3600
        os.utime(input_dir / f"{i}.parquet", (backdated_mtime,) * 2)
        if inject_crash:
            with pytest.MonkeyPatch.context() as patch:
                inject_crash(patch)
                with pytest.raises(StreamingQueryException, match="crashed"):
                    job(spark, str(input_dir.parent), out_dir)
        result_df = job(spark, str(input_dir.parent), out_dir)

    conn.read_parquet(f"{input_dir}/*.parquet").create(source)
    assert row_multiset(result_df) == row_multiset(
        conn.sql(get_reference_sql(name)).fetchall()
    )


def create_file_stream(spark, table, input_dir, schema, batches):
    for rows in batches:
        table(schema, rows).coalesce(1).write.parquet(str(input_dir), mode="append")
    return read_parquet_stream(spark, str(input_dir), schema, max_bytes=1)


def test_late_row_backdates_violation_timestamp(spark, table, tmp_path):
    batches = [
        [(1, 7, 50)],
        [(1, 7, 10), (1, 8, 60), (1, None, 70)],
        [(1, None, 20), (2, 7, 5)],
    ]
    stream = create_file_stream(
        spark, table, tmp_path / "in", "a int, b int, at int", batches
    )
    monitor = monitor_fds(stream, [FD("a", "b")], "at", str(tmp_path / "out")).drain()
    assert row_multiset(monitor.read("violations")) == row_multiset(
        [("a -> b", "1", 3, 20)]
    )


def test_duplicate_key_is_counted_once_across_batches(spark, table, tmp_path):
    keys = [[1, 2, 2, 3, 4], [1, 2, 3, 3, 3], [1, None, None]]
    batches = [[(key, "2024-05-01") for key in batch] for batch in keys]
    stream = create_file_stream(
        spark, table, tmp_path / "in", "k int, at string", batches
    )
    monitor = monitor_daily_key(stream, "k", "at", str(tmp_path / "out")).drain()
    assert row_multiset(monitor.read("daily_report").drop("day")) == row_multiset(
        [(13, 5, 4, 2)]
    )


def test_enforce_fd_keeps_only_row_ids_and_counts_in_state_store(
    spark, table, tmp_path
):
    batches = [
        [(1, 7, "x"), (1, 7, "x"), (2, 7, "y")],
        [(2, 7, "y"), (3, 7, "x"), (4, 7, "z")],
    ]
    stream = create_file_stream(
        spark, table, tmp_path / "in", "id int, a int, b string", batches
    )
    validator = enforce_fd(
        stream, "id", FD("a", "b"), "id", str(tmp_path / "out")
    ).drain()
    assert row_multiset(
        validator.read("quarantine").select("id", "expected")
    ) == row_multiset([(2, "x"), (4, "x")])
    state_df = spark.read.load(str(tmp_path / "out" / "_checkpoint"), "statestore")
    assert state_df.select("key.*", "value.*").columns == ["id", "count"]
