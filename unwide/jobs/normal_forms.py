"""Jobs that check tables against normal forms and report violations."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from unwide.jobs import registrar
from unwide.jobs.registrar import (
    ENROLLMENTS,
    FACULTY,
    TUTORING,
    load_core_enrollments,
    load,
)
from unwide.model import FD, JD, MVD
from unwide.operators import checks
from unwide.operators.stacking import labeled_union
from unwide.runtime import parallel_map
from unwide.sources.outputs import run_folder, write_outputs


def check_1nf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nested, multivalued and mixed-type columns in student profiles and course listings."""
    profiles = load(spark, data_dir, "student_profiles")
    listings = load(spark, data_dir, "course_listings")
    return labeled_union(
        "relation_name",
        {
            "student_profiles": checks.check_1nf(profiles, json_columns="aid_json"),
            "course_listings": checks.check_1nf(
                listings, registrar.COURSE_LISTINGS.multivalued
            ),
        },
    )


def check_2nf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find partial key dependencies in enrollments and tutoring."""
    enrollments = load_core_enrollments(spark, data_dir)
    tutoring = load(spark, data_dir, "tutoring")
    return labeled_union(
        "relation_name",
        {
            "enrollments": checks.check_2nf(
                enrollments, ENROLLMENTS.key, ENROLLMENTS.fds
            ),
            "tutoring": checks.check_2nf(tutoring, TUTORING.key, TUTORING.fds),
        },
    )


def check_3nf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transitive dependencies in enrollments, faculty and tutoring."""
    enrollment_fds = [
        registrar.PROFESSOR_EMAIL_FD,
        FD(["course", "classroom"], "professor"),
    ]
    faculty_fds = [FD("staff_id", "dept"), *FACULTY.fds]
    cases = {
        "enrollments": (
            load_core_enrollments(spark, data_dir),
            ENROLLMENTS.key,
            enrollment_fds,
        ),
        "faculty": (load(spark, data_dir, "faculty"), FACULTY.key, faculty_fds),
        "tutoring": (load(spark, data_dir, "tutoring"), TUTORING.key, TUTORING.fds),
    }
    return labeled_union(
        "relation_name", {n: checks.check_3nf(*case) for n, case in cases.items()}
    )


def check_bcnf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check tutoring and three candidate projections for Boyce-Codd normal form (BCNF)."""
    tutoring = load(spark, data_dir, "tutoring")
    fds = [
        FD(TUTORING.key, "tutor"),
        FD(["student_id", "tutor"], "weekly_minutes"),
        *TUTORING.fds,
    ]
    tables = {
        "whole": tutoring,
        "assignments": tutoring.select("student_id", "subject", "tutor"),
        "tutors": tutoring.select("subject", "tutor", "tutor_office", "division"),
        "lessons": tutoring.select("student_id", "tutor", "weekly_minutes"),
    }
    return labeled_union(
        "table_name", {n: checks.check_bcnf(df, fds) for n, df in tables.items()}
    )


def check_4nf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check planned and observed teaching for multivalued dependencies that violate 4NF."""
    plans = load(spark, data_dir, "teaching_plans")
    mvds = [*registrar.TEACHING_PLANS.mvds, MVD("professor", "classroom")]
    tables = {
        "planned": plans,
        "staffing": plans.select("course", "professor"),
        "observed": load(spark, data_dir, "enrollments").select(
            *registrar.TEACHING_COLUMNS
        ),
    }
    return labeled_union(
        "table_name", {n: checks.check_4nf(df, mvds) for n, df in tables.items()}
    )


def check_5nf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check four tables for 5NF, each against one three-way join dependency."""
    plan_components = [
        ("course", column) for column in ("professor", "classroom", "textbook")
    ]
    faculty_components = [
        ("staff_id", "professor", "professor_email"),
        ("staff_id", "dept", "college", "dean"),
        ("staff_id", "hired_on"),
    ]
    cases = {
        "teaching_rights": (
            registrar.TEACHING_RIGHTS.key,
            registrar.TEACHING_RIGHTS.jds[0],
        ),
        "enrollments": (
            registrar.TEACHING_COLUMNS,
            JD.omitting_each(registrar.TEACHING_COLUMNS),
        ),
        "teaching_plans": (registrar.TEACHING_PLANS.key, JD(plan_components)),
        "faculty": (FACULTY.key, JD(faculty_components)),
    }

    def check_table(name: str) -> DataFrame:
        key, jd = cases[name]
        df = load(spark, data_dir, name).select(*jd.columns)
        return checks.check_5nf(df, [key], [jd]).drop("components")

    return labeled_union(
        "relation_name", dict(zip(cases, parallel_map(spark, check_table, cases)))
    )


def report_highest_normal_form(
    spark: SparkSession, data_dir: str, out_dir: str = ""
) -> DataFrame:
    """Report the highest normal form satisfied by each of six tables.

    The written report also includes the violations that block the next normal form.
    """
    lesson_columns = ("student_id", "subject", "tutor", "weekly_minutes")
    cases = {
        "course_listings": (["*"], registrar.COURSE_LISTINGS),
        "enrollments": (registrar.CORE_COLUMNS, ENROLLMENTS),
        "faculty": (["*"], FACULTY),
        "tutoring": (lesson_columns, replace(TUTORING, fds=[FD("tutor", "subject")])),
        "teaching_plans": (["*"], registrar.TEACHING_PLANS),
        "teaching_rights": (["*"], registrar.TEACHING_RIGHTS),
    }
    tables = registrar.load_all(spark, data_dir, *cases)
    out_dir = run_folder(out_dir, "forms", *tables.values())

    def check_table(name: str) -> DataFrame:
        columns, declarations = cases[name]
        df = tables[name].select(*columns)
        return checks.highest_normal_form(df, **vars(declarations), declared_only=True)

    report = labeled_union(
        "relation_name", dict(zip(cases, parallel_map(spark, check_table, cases)))
    )
    outputs = write_outputs(out_dir, {"highest_forms": report})
    return outputs["highest_forms"].drop("blocked_by")
