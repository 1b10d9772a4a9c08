"""Schemas, declared keys and dependencies, and loaders for the registrar tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from unwide.model import FD, JD, MVD, Declarations
from unwide.operators.merge import MergeTarget
from unwide.runtime import task_slots
from unwide.sources.csv import CsvLayout
from unwide.streaming.table_stream import read_parquet_stream

CORE_SCHEMA = (
    "student_id bigint, first_name string, last_name string, course string, professor string, "
    "professor_email string, course_start date, course_end date, classroom string"
)

SCHEMAS = {
    "enrollments": (
        f"{CORE_SCHEMA}, building string, major string, grade string, remarks string, "
        "recorded_at timestamp_ntz"
    ),
    "enrollment_changes": (
        "change_id bigint, op string, changed_at timestamp_ntz, arrived_at timestamp_ntz, "
        + CORE_SCHEMA
    ),
    "export_lines": "file_id bigint, line_no bigint, line_text string",
    "course_listings": (
        "course string, title string, professors string, classrooms string, textbooks string, "
        "summary string, credits string, seats string, fee string, ledger_code string, "
        "barcode string, approved_on string, edited_at string"
    ),
    "teaching_plans": "course string, professor string, classroom string, textbook string",
    "teaching_rights": "professor string, course string, campus string",
    "tutoring": (
        "student_id bigint, subject string, tutor string, weekly_minutes int, "
        "tutor_office string, division string"
    ),
    "faculty": (
        "staff_id bigint, professor string, professor_email string, dept string, college string, "
        "dean string, hired_on date"
    ),
    "student_profiles": (
        "student_id bigint, address struct<street string, city string, postal_code string>, "
        "clubs array<string>, guardians array<struct<surname string, kinship string>>, "
        "scores map<string, int>, aid_json string"
    ),
    "reviewed_cells": "cell_id bigint, cell_text string, is_list boolean, held_out boolean",
    "dependency_lines": "line_id bigint, relation_name string, line_text string",
}

# Columns shared by enrollments, the CSV exports and the change feed.
CORE_COLUMNS = tuple(field.split()[0] for field in CORE_SCHEMA.split(", "))

# All enrollment columns except the free-text remarks and the recorded_at timestamp.
FACT_COLUMNS = (*CORE_COLUMNS, "building", "major", "grade")

# Columns that describe a teaching assignment and a student's attendance.
TEACHING_COLUMNS = ("course", "professor", "classroom")
ATTENDANCE_COLUMNS = ("student_id", *TEACHING_COLUMNS)

ENROLLMENTS = Declarations(
    key=("student_id", "course"),
    fds=(
        FD("student_id", ["first_name", "last_name"]),
        FD("course", ["course_start", "course_end", "professor"]),
        FD("professor", "professor_email"),
    ),
)
ENROLLMENT_MVDS = (
    MVD("course", "professor"),
    MVD("course", "classroom"),
    MVD("student_id", "course"),
    MVD("student_id", "professor"),
)

# Individual FDs that several jobs monitor because routine data entry often violates them.
STUDENT_MAJOR_FD = FD("student_id", "major")
COURSE_PROFESSOR_FD = FD("course", "professor")
PROFESSOR_EMAIL_FD = FD("professor", "professor_email")
CLASSROOM_BUILDING_FD = FD("classroom", "building")

COURSE_LISTINGS = Declarations(
    key="course", multivalued=("professors", "classrooms", "textbooks")
)
FACULTY = Declarations(
    key="staff_id", fds=(FD("dept", "college"), FD("college", "dean"))
)
TUTORING = Declarations(
    key=("student_id", "subject"),
    fds=(FD("subject", "division"), FD("tutor", ["subject", "tutor_office"])),
)
TUTORING_WITH_THREE_KEYS = Declarations(
    key=("student_id", "tutor"),
    other_keys=(("student_id", "subject"), ("student_id", "division")),
    fds=(FD("tutor", ["subject", "tutor_office"]), FD("subject", "division")),
)
TEACHING_PLANS = Declarations(
    key=("course", "professor", "classroom", "textbook"),
    mvds=(MVD("course", "professor"), MVD("course", "classroom")),
)
TEACHING_RIGHTS = Declarations(
    key=("professor", "course", "campus"),
    jds=(JD.omitting_each(["professor", "course", "campus"]),),
)

EXPORT_LAYOUT = CsvLayout(
    CORE_COLUMNS, identifiers=("student_id",), dates=("course_start", "course_end")
)
EXPORT_MULTIVALUED_COLUMNS = ("course", "classroom")

MERGE_TARGETS = {
    "student_id_table": MergeTarget(("student_id",), ("first_name", "last_name")),
    "course_table": MergeTarget(("course",), ("course_start", "course_end")),
    "professor_table": MergeTarget(("professor",), ("professor_email",)),
    "student_id_course_table": MergeTarget(
        ("student_id", "course"), ("professor", "classroom"), takes_deletes=True
    ),
}

# Maximum input bytes per core in each streaming micro-batch.
BATCH_BYTES_PER_CORE = 256 * 1024 * 1024


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from the Parquet file or directory ``<table_name>.parquet``."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def load_all(
    spark: SparkSession, data_dir: str, *table_names: str
) -> dict[str, DataFrame]:
    """Read the given tables into a dict keyed by table name."""
    return {name: load(spark, data_dir, name) for name in table_names}


def load_core_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``CORE_COLUMNS`` of enrollments."""
    return load(spark, data_dir, "enrollments").select(*CORE_COLUMNS)


def load_stream(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Stream a table's files, oldest first, splitting a large backlog across micro-batches."""
    max_bytes = task_slots(spark) * BATCH_BYTES_PER_CORE
    return read_parquet_stream(
        spark, f"{data_dir}/{table_name}.parquet", SCHEMAS[table_name], max_bytes
    )
