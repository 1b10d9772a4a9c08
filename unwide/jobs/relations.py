"""Jobs that project, join and compare tables using set semantics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from unwide.jobs import registrar
from unwide.jobs.registrar import CORE_COLUMNS, TEACHING_COLUMNS, load, load_all
from unwide.model import JD, without
from unwide.operators import compare, joins, project
from unwide.operators.stacking import labeled_union


def project_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct combinations of course, professor, classroom and building."""
    enrollments = load(spark, data_dir, "enrollments")
    return project.project_distinct(enrollments, [*TEACHING_COLUMNS, "building"])


def natural_join_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join enrollments that match a teaching plan to their course's title and credits."""
    projections = {
        "enrollments": registrar.ATTENDANCE_COLUMNS,
        "teaching_plans": TEACHING_COLUMNS,
        "course_listings": ("course", "title", "credits"),
    }
    return joins.natural_join(
        [
            project.project_distinct(load(spark, data_dir, n), columns)
            for n, columns in projections.items()
        ]
    )


def check_lossless_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lost and spurious rows for five candidate decompositions of enrollments."""
    enrollments = registrar.load_core_enrollments(spark, data_dir)
    faculty_emails = load(spark, data_dir, "faculty").select(
        "professor", "professor_email"
    )
    student_columns = ("student_id", "first_name", "last_name")
    splits = {
        "by_student": [student_columns, without(CORE_COLUMNS, student_columns[1:])],
        "by_course": [("course", "professor"), without(CORE_COLUMNS, ["professor"])],
        "by_room": [
            (*student_columns, "classroom"),
            without(CORE_COLUMNS, student_columns),
        ],
        "disjoint": [student_columns, without(CORE_COLUMNS, student_columns)],
        "by_faculty": [faculty_emails, without(CORE_COLUMNS, ["professor_email"])],
    }
    return labeled_union(
        "split_name",
        {
            name: compare.check_lossless(enrollments, components)
            for name, components in splits.items()
        },
    )


def check_independence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether plans, rights or major-grade pairs are a cross join of two projections."""
    tables = load_all(spark, data_dir, "teaching_plans", "teaching_rights")
    tables["enrollments"] = load(spark, data_dir, "enrollments").select(
        "major", "grade"
    )
    reports = {name: compare.check_independence(df) for name, df in tables.items()}
    return labeled_union("relation_name", reports)


def compare_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symmetric difference of observed and planned teaching assignments."""
    table_names = ("enrollments", "teaching_plans")
    observed, planned = (
        load(spark, data_dir, name).select(*TEACHING_COLUMNS) for name in table_names
    )
    return compare.compare_relations(observed, planned, table_names)


def list_jd_spurious_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List spurious rows from joining the pairwise projections of student, course and professor."""
    triples = load(spark, data_dir, "enrollments").select(
        "student_id", "course", "professor"
    )
    return compare.spurious_rows(triples, JD.omitting_each(triples.columns).components)
