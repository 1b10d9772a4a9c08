"""Jobs for key generation, data cleaning and incremental updates of a normalized schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unwide.functions.columns import has_null
from unwide.jobs import registrar
from unwide.jobs.registrar import ENROLLMENTS, load, load_all
from unwide.model import FD, MVD
from unwide.operators import keys, mvds, repair, surrogates
from unwide.operators.foreign_keys import Link
from unwide.operators.history import value_history
from unwide.operators.merge import ChangeFeed
from unwide.operators.project import to_long_form
from unwide.operators.stacking import union_all
from unwide.runtime import parallel_map, new_folder
from unwide.sources.outputs import run_folder, write_outputs
from unwide.workflows import upkeep
from unwide.workflows.normalization import normalize_and_store
from unwide.workflows.schemas import add_rows_to_schema, store_entities_and_junction


def add_surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each student a surrogate key, ordered by earliest ``recorded_at``."""
    students = (
        load(spark, data_dir, "enrollments")
        .groupBy("student_id", "first_name", "last_name")
        .agg(F.min("recorded_at").alias("first_recorded_at"))
    )
    return surrogates.add_surrogate_key(students, "first_recorded_at", "student_key")


def build_junction_table(
    spark: SparkSession, data_dir: str, out_dir: str = ""
) -> DataFrame:
    """Write student, course and professor tables, plus a junction table with a surrogate key."""
    enrollments = registrar.load_core_enrollments(spark, data_dir)
    out_dir = run_folder(out_dir, "junction", enrollments)
    store = store_entities_and_junction(
        enrollments, ENROLLMENTS.fds, out_dir, links_only=True
    )
    return store.read()["junction_id_table"].df


def rekey_with_surrogates(
    spark: SparkSession, data_dir: str, out_dir: str = ""
) -> DataFrame:
    """Replace four natural keys in enrollments with surrogate keys and write the lookup tables."""
    key_names = {
        "student_id": "student_key",
        "course": "course_key",
        "professor": "professor_key",
        "classroom": "classroom_key",
    }
    grades = load(spark, data_dir, "enrollments").select(*key_names, "grade")
    store = upkeep.rekey_and_store(
        grades, key_names, run_folder(out_dir, "rekeyed", grades)
    )
    return store.read()[upkeep.REKEYED_TABLE].df


def extend_surrogate_keys(
    spark: SparkSession, data_dir: str, out_dir: str = ""
) -> DataFrame:
    """Assign surrogate keys to enrollments once, then extend them to new change feed keys."""
    enrollments = load(spark, data_dir, "enrollments")
    out_dir = run_folder(out_dir, "link-keys", enrollments)
    registry = upkeep.SurrogateKeyRegistry(
        enrollments, ENROLLMENTS.key, "link_key", f"{out_dir}/link_keys"
    )
    upserts = ChangeFeed().upserts(load(spark, data_dir, "enrollment_changes"))
    registry.extend(upserts, order_by=["arrived_at", "change_id"])
    return registry.read()


def merge_changes_into_tables(
    spark: SparkSession, data_dir: str, out_dir: str = ""
) -> DataFrame:
    """Build four normalized tables from enrollments, merge in the change feed and return them."""
    enrollments = load(spark, data_dir, "enrollments")
    tables = upkeep.merge_changes(
        enrollments,
        "recorded_at",
        [load(spark, data_dir, "enrollment_changes")],
        registrar.MERGE_TARGETS,
        out_dir or new_folder(spark, "merged"),
    )
    output_schema = enrollments.select(*registrar.CORE_COLUMNS).schema
    exported_dfs = parallel_map(spark, lambda table: table.export(), tables.values())
    return to_long_form(dict(zip(tables, exported_dfs)), output_schema)


def migrate_schema_for_new_rows(
    spark: SparkSession, data_dir: str, out_dir: str = ""
) -> DataFrame:
    """Write normalized enrollments, then add upserts, reverting any decompositions they violate."""
    enrollments = registrar.load_core_enrollments(spark, data_dir)
    upserts = ChangeFeed().upserts(load(spark, data_dir, "enrollment_changes"))
    out_dir = run_folder(out_dir, "migrated", enrollments, upserts)
    initial_store = normalize_and_store(
        enrollments, ENROLLMENTS, 3, f"{out_dir}/first", split_unique=True
    )
    migrated_store = add_rows_to_schema(initial_store, upserts, f"{out_dir}/migrated")
    return to_long_form(migrated_store.read().frames, enrollments.schema)


def resolve_key_conflicts(
    spark: SparkSession, data_dir: str, out_dir: str = ""
) -> DataFrame:
    """Deduplicate enrollments, keeping the latest record per student and course.

    Rows with a null key are quarantined, and superseded rows are written separately.
    """
    enrollments = load(spark, data_dir, "enrollments")
    has_null_key = has_null(ENROLLMENTS.key)
    out_dir = run_folder(out_dir, "resolved", enrollments)
    latest = keys.latest_per_key(
        enrollments.filter(~has_null_key), ENROLLMENTS.key, "recorded_at"
    )
    outputs = write_outputs(
        out_dir, {"resolved": latest, "quarantine": enrollments.filter(has_null_key)}
    )
    superseded = keys.superseded_rows(enrollments, outputs["resolved"], ENROLLMENTS.key)
    write_outputs(out_dir, {"superseded": superseded})
    return outputs["resolved"]


def repair_fd_by_majority(
    spark: SparkSession, data_dir: str, out_dir: str = ""
) -> DataFrame:
    """Assign each classroom its most frequent building, and write the result and a change log."""
    enrollments = load(spark, data_dir, "enrollments")
    repaired = repair.repair_by_majority(enrollments, registrar.CLASSROOM_BUILDING_FD)
    audit_columns = ["student_id", "course", "classroom", "old_building", "building"]
    changes = repaired.filter("changed").select(*audit_columns, "recorded_at")
    out_dir = run_folder(out_dir, "repaired", enrollments)
    outputs = write_outputs(out_dir, {"repaired": repaired, "changed_cells": changes})
    return outputs["repaired"].select(*audit_columns, "changed")


def fill_nulls_by_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null professors and emails in the change feed where FDs determine their values."""
    upserts = ChangeFeed().upserts(load(spark, data_dir, "enrollment_changes"))
    changes = upserts.select(
        "change_id", "course", "professor", "professor_email"
    ).distinct()
    fds = [
        registrar.PROFESSOR_EMAIL_FD,
        FD("professor_email", "professor"),
        registrar.COURSE_PROFESSOR_FD,
    ]
    return repair.fill_nulls(changes, fds)


def unify_entity_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map professor name variants that share an email to a canonical name, across three tables."""
    tables = load_all(spark, data_dir, "enrollments", "enrollment_changes", "faculty")
    name_email_pairs = union_all(
        df.select("professor", "professor_email") for df in tables.values()
    )
    return repair.unify_aliases(
        name_email_pairs, "professor", "professor_email"
    ).withColumnsRenamed(
        {"canonical": "canonical_professor", "n_identifiers": "n_emails"}
    )


def complete_under_mvds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the teaching rows implied by ``course ->> classroom`` and ``professor ->> classroom``."""
    course_mvd = MVD("course", "classroom")
    professor_mvd = MVD("professor", "classroom")
    return mvds.complete_under_mvds(
        load(spark, data_dir, "enrollments"), course_mvd, professor_mvd
    )


def build_value_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history of each student's major as validity intervals from enrollment records."""
    return value_history(
        load(spark, data_dir, "enrollments"), "student_id", "major", "recorded_at"
    )


def remove_orphans_cascading(
    spark: SparkSession, data_dir: str, out_dir: str = ""
) -> DataFrame:
    """Quarantine orphaned rows, cascading from teaching plans to enrollments to tutoring."""
    child_tables = "teaching_plans", "enrollments", "tutoring"
    tables = load_all(
        spark, data_dir, *child_tables, "faculty", "course_listings", "student_profiles"
    )
    cascade = upkeep.OrphanCascade(run_folder(out_dir, "orphans", *tables.values()))
    faculty = tables["faculty"]
    valid_plans = cascade.sift(
        "teaching_plans",
        tables["teaching_plans"],
        no_course=Link("course", tables["course_listings"]),
        no_professor=Link("professor", faculty),
    )
    valid_enrollments = cascade.sift(
        "enrollments",
        tables["enrollments"],
        no_student=Link("student_id", tables["student_profiles"]),
        no_plan=Link(("course", "professor"), valid_plans),
    )
    cascade.sift(
        "tutoring",
        tables["tutoring"],
        no_professor=Link("tutor", faculty, "professor"),
        no_enrollment=Link("student_id", valid_enrollments),
    )
    return cascade.outcomes()
