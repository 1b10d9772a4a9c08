"""Streaming jobs. Each processes all available files, stops, and returns its stored output.

Rerunning a job with the same ``out_dir`` resumes from its checkpoint and processes only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unwide.jobs import registrar
from unwide.jobs.registrar import CORE_COLUMNS, load, load_stream
from unwide.model import FD, MVD
from unwide.operators.foreign_keys import Link
from unwide.operators.merge import ChangeFeed
from unwide.operators.project import to_long_form
from unwide.operators.stacking import union_all
from unwide.runtime import new_folder
from unwide.streaming import gates, loaders, monitors


def _load_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return ChangeFeed().upserts(load_stream(spark, data_dir, "enrollment_changes"))


def stream_csv_to_1nf(
    spark: SparkSession, data_dir: str, out_dir: str = ""
) -> DataFrame:
    """Flatten the CSV exports into a 1NF table as they arrive."""
    stream = loaders.flatten_csv_stream(
        load_stream(spark, data_dir, "export_lines"),
        registrar.EXPORT_LAYOUT,
        registrar.EXPORT_MULTIVALUED_COLUMNS,
        out_dir or new_folder(spark, "csv-stream"),
    )
    flattened = stream.drain().read("flat")
    return flattened.select(
        "file_id", "line_no", "course_position", "classroom_position", *CORE_COLUMNS
    )


def stream_upsert_tables(
    spark: SparkSession, data_dir: str, out_dir: str = ""
) -> DataFrame:
    """Merge changes into four normalized tables, handling late, duplicate and out-of-order rows."""
    changes = load_stream(spark, data_dir, "enrollment_changes")
    out_dir = out_dir or new_folder(spark, "upsert-stream")
    stream = loaders.upsert_stream(changes, registrar.MERGE_TARGETS, out_dir).drain()
    tables = {name: stream.read(name) for name in registrar.MERGE_TARGETS}
    return to_long_form(tables, changes.select(*CORE_COLUMNS).schema)


def stream_fd_monitor(
    spark: SparkSession, data_dir: str, out_dir: str = ""
) -> DataFrame:
    """Report FD violations in the change feed for last names, course end dates and emails."""
    monitored_fds = [
        FD("student_id", "last_name"),
        FD("course", "course_end"),
        registrar.PROFESSOR_EMAIL_FD,
    ]
    out_dir = out_dir or new_folder(spark, "fd-monitor")
    stream = monitors.monitor_fds(
        _load_upsert_stream(spark, data_dir), monitored_fds, "changed_at", out_dir
    )
    return stream.drain().read("violations")


def stream_mvd_monitor(
    spark: SparkSession, data_dir: str, out_dir: str = ""
) -> DataFrame:
    """Track whether ``course ->> professor`` holds for each course's teaching assignments."""
    teaching = load_stream(spark, data_dir, "enrollments").select(
        *registrar.TEACHING_COLUMNS
    )
    out_dir = out_dir or new_folder(spark, "mvd-monitor")
    stream = monitors.monitor_mvd(teaching, MVD("course", "professor"), out_dir)
    results = stream.drain().read("verdicts")
    return results.withColumnsRenamed(
        {"n_left": "n_professors", "n_right": "n_classrooms"}
    )


def stream_daily_key_check(
    spark: SparkSession, data_dir: str, out_dir: str = ""
) -> DataFrame:
    """Validate the enrollments key within each day of ``recorded_at``."""
    stream = monitors.monitor_daily_key(
        load_stream(spark, data_dir, "enrollments"),
        registrar.ENROLLMENTS.key,
        "recorded_at",
        out_dir or new_folder(spark, "key-monitor"),
    )
    return stream.drain().read("daily_report").withColumnRenamed("day", "recorded_on")


def stream_orphan_check(
    spark: SparkSession, data_dir: str, out_dir: str = ""
) -> DataFrame:
    """Quarantine upserts with an unknown student, course or professor, and list those values."""
    foreign_keys = {
        "student_id": Link("student_id", load(spark, data_dir, "student_profiles")),
        "course": Link("course", load(spark, data_dir, "course_listings")),
        "professor": Link("professor", load(spark, data_dir, "faculty")),
    }
    out_dir = out_dir or new_folder(spark, "orphan-gate")
    stream = gates.quarantine_stream_orphans(
        _load_upsert_stream(spark, data_dir), "change_id", foreign_keys, out_dir
    )
    orphans = (
        stream.drain()
        .read("quarantine")
        .withColumn("column_name", F.explode("broken_links"))
    )
    value_exprs = [
        F.when(F.col("column_name") == name, F.col(name).cast("string"))
        for name in foreign_keys
    ]
    return orphans.select(
        "change_id", "column_name", F.coalesce(*value_exprs).alias("missing_value")
    )


def stream_enforce_fd(
    spark: SparkSession, data_dir: str, out_dir: str = ""
) -> DataFrame:
    """Quarantine upserts whose email differs from the first one stored for that professor."""
    stream = gates.enforce_fd(
        _load_upsert_stream(spark, data_dir),
        "change_id",
        registrar.PROFESSOR_EMAIL_FD,
        order_by=["arrived_at", "change_id"],
        path=out_dir or new_folder(spark, "fd-gate"),
    ).drain()
    return union_all([stream.read("accepted"), stream.read("quarantine")]).selectExpr(
        "change_id",
        "professor",
        "professor_email",
        "verdict",
        "expected AS expected_email",
    )
