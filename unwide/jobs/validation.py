"""Jobs that validate declared keys and dependencies and report violations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unwide.jobs import registrar
from unwide.jobs.registrar import (
    CLASSROOM_BUILDING_FD,
    STUDENT_MAJOR_FD,
    COURSE_PROFESSOR_FD,
    load,
    load_all,
)
from unwide.model import FD, MVD
from unwide.operators import fds, keys, mvds
from unwide.operators.foreign_keys import Link, count_orphans
from unwide.operators.stacking import labeled_union, union_all
from unwide.workflows.audit import audit_dependency_lines


def check_superkeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether candidate column sets uniquely identify rows in three tables."""
    candidates = {
        "enrollments": [
            "student_id",
            "course",
            ("student_id", "course"),
            ("student_id", "course", "recorded_at"),
        ],
        "faculty": ["staff_id", "professor"],
        "export_lines": [("file_id", "line_no")],
    }
    return labeled_union(
        "relation_name",
        {
            n: keys.check_superkeys(load(spark, data_dir, n), column_sets)
            for n, column_sets in candidates.items()
        },
    )


def validate_fds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute violation metrics for each functional dependency declared on enrollments."""
    declared_fds = [
        *registrar.ENROLLMENTS.fds,
        STUDENT_MAJOR_FD,
        CLASSROOM_BUILDING_FD,
        FD(registrar.ENROLLMENTS.key, ["classroom", "grade"]),
    ]
    return fds.validate_fds(load(spark, data_dir, "enrollments"), declared_fds)


def list_fd_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List enrollments that violate ``course -> professor`` or ``classroom -> building``."""
    enrollments = load(spark, data_dir, "enrollments").select(
        *registrar.ATTENDANCE_COLUMNS, "building"
    )
    return fds.fd_violations(enrollments, [COURSE_PROFESSOR_FD, CLASSROOM_BUILDING_FD])


def explain_fd_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify FD violations as missing values, spelling differences or true conflicts."""
    enrollments = load(spark, data_dir, "enrollments")
    return fds.explain_violations(
        enrollments, [CLASSROOM_BUILDING_FD, STUDENT_MAJOR_FD, COURSE_PROFESSOR_FD]
    )


def track_fd_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the students, courses and classrooms that start violating their FD in each month."""
    enrollments = load(spark, data_dir, "enrollments")
    return fds.fd_drift(
        enrollments,
        [STUDENT_MAJOR_FD, COURSE_PROFESSOR_FD, CLASSROOM_BUILDING_FD],
        "recorded_at",
    )


def find_conditional_fds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the start dates, buildings and majors for which two otherwise violated FDs hold."""
    return fds.conditional_fds(
        load(spark, data_dir, "enrollments"),
        [COURSE_PROFESSOR_FD, FD("professor", "classroom")],
        conditions=["course_start", "building", "major"],
    )


def check_cross_table_fd(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the courses whose professors belong to more than one department."""
    violations = fds.cross_table_violations(
        load(spark, data_dir, "enrollments").select("course", "professor"),
        load(spark, data_dir, "faculty").select("professor", "dept"),
        FD("course", "dept"),
    )
    return violations.withColumnsRenamed(
        {"n_links": "n_professors", "value_set": "depts"}
    )


def validate_mvds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the spurious rows that decomposing on each declared MVD would produce."""
    plan_mvds = [
        MVD("course", "professor"),
        MVD("course", ["classroom", "textbook"]),
        MVD(["course", "professor"], "classroom"),
        MVD("professor", "textbook"),
    ]
    enrollments = registrar.load_core_enrollments(spark, data_dir)
    return labeled_union(
        "relation_name",
        {
            "enrollments": mvds.validate_mvds(enrollments, registrar.ENROLLMENT_MVDS),
            "teaching_plans": mvds.validate_mvds(
                load(spark, data_dir, "teaching_plans"), plan_mvds
            ),
        },
    )


def collect_value_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each course's professors and classrooms, and each student's courses and professors."""
    enrollments = load(spark, data_dir, "enrollments")

    def collect_dependent_values(determinant: str, dependent: str) -> DataFrame:
        return mvds.value_sets(enrollments, determinant, dependent).select(
            F.lit(determinant).alias("determinant"),
            F.lit(dependent).alias("dependent"),
            F.col(determinant).cast("string").alias("determinant_value"),
            "value_set",
            "n_values",
        )

    return union_all(
        collect_dependent_values(*mvd.columns) for mvd in registrar.ENROLLMENT_MVDS
    )


def collect_value_sets_in_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each course's students in chunks of up to 100 per row, without truncation."""
    enrollments = load(spark, data_dir, "enrollments")
    return mvds.value_sets(enrollments, "course", "student_id", values_per_row=100)


def list_mvd_missing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the missing enrollment rows required to satisfy ``course ->> professor``."""
    attendance = load(spark, data_dir, "enrollments").select(
        *registrar.ATTENDANCE_COLUMNS
    )
    return mvds.mvd_missing_rows(attendance, MVD("course", "professor"))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned rows for the five foreign keys declared on the registrar tables."""
    enrollments = load(spark, data_dir, "enrollments")
    faculty = load(spark, data_dir, "faculty")
    rights = load(spark, data_dir, "teaching_rights")
    fk_checks = {
        "student": (
            enrollments,
            Link("student_id", load(spark, data_dir, "student_profiles")),
        ),
        "course": (
            enrollments,
            Link("course", load(spark, data_dir, "course_listings")),
        ),
        "professor": (enrollments, Link("professor", faculty)),
        "tutor": (
            load(spark, data_dir, "tutoring"),
            Link("tutor", faculty, "professor"),
        ),
        "right": (enrollments, Link(("course", "professor"), rights)),
    }
    return labeled_union(
        "link", {name: count_orphans(*args) for name, args in fk_checks.items()}
    )


def audit_dependency_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a validation result for each line of the data owners' dependency files."""
    tables = load_all(
        spark,
        data_dir,
        "enrollments",
        "faculty",
        "tutoring",
        "teaching_plans",
        "teaching_rights",
    )
    return audit_dependency_lines(load(spark, data_dir, "dependency_lines"), tables)
