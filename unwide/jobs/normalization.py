"""Jobs that decompose a table, write the resulting tables and return the output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unwide.jobs import registrar
from unwide.jobs.registrar import (
    ENROLLMENTS,
    TUTORING,
    load_core_enrollments,
    load,
    load_all,
)
from unwide.learning.genuine import infer_declarations
from unwide.model import FD, MVD, Declarations, Decomposition, Relation, label
from unwide.operators.keys import check_superkey
from unwide.operators.project import to_long_form
from unwide.operators.stacking import labeled_union
from unwide.plans import split
from unwide.plans.design import TableSpec, build_tables
from unwide.plans.evidence import TableStatistics
from unwide.runtime import parallel_map
from unwide.sources import dependency_files
from unwide.sources.outputs import run_folder, write_outputs
from unwide.sources.table_store import TableStore
from unwide.workflows.normalization import normalize_and_store
from unwide.workflows.schemas import store_entities_and_junction


def _normalize_and_read_back(
    df: DataFrame, declarations: Declarations, target_form: str, out_dir: str
) -> DataFrame:
    out_dir = run_folder(out_dir, target_form, df)
    return to_long_form(
        normalize_and_store(df, declarations, target_form, out_dir).read().frames,
        df.schema,
    )


def _store_and_read_back(
    template_df: DataFrame, tables: Decomposition, out_dir: str
) -> DataFrame:
    store = TableStore(
        template_df.sparkSession, run_folder(out_dir, "split", template_df)
    )
    store.write(tables)
    return to_long_form(store.read().frames, template_df.schema)


def normalize_to_2nf(
    spark: SparkSession, data_dir: str, out_dir: str = ""
) -> DataFrame:
    """Normalize enrollments to 2NF by removing partial dependencies on student or course."""
    return _normalize_and_read_back(
        load_core_enrollments(spark, data_dir), ENROLLMENTS, "2NF", out_dir
    )


def normalize_to_3nf(
    spark: SparkSession, data_dir: str, out_dir: str = ""
) -> DataFrame:
    """Normalize enrollments to 3NF, producing student, course, professor and junction tables."""
    return _normalize_and_read_back(
        load_core_enrollments(spark, data_dir), ENROLLMENTS, "3NF", out_dir
    )


def normalize_to_bcnf(
    spark: SparkSession, data_dir: str, out_dir: str = ""
) -> DataFrame:
    """Decompose tutoring, whose candidate keys overlap, until every determinant is a superkey."""
    return _normalize_and_read_back(
        load(spark, data_dir, "tutoring"), TUTORING, "BCNF", out_dir
    )


def normalize_with_candidate_keys(
    spark: SparkSession,
    data_dir: str,
    out_dir: str = "",
    report_highest_form: bool = False,
) -> DataFrame:
    """Normalize tutoring to 3NF, preserving whichever of its three declared keys are valid."""
    tutoring = load(spark, data_dir, "tutoring")
    store = normalize_and_store(
        tutoring,
        registrar.TUTORING_WITH_THREE_KEYS,
        "3NF",
        run_folder(out_dir, "several-keys", tutoring),
        report_highest_form=report_highest_form,
    )
    return to_long_form(store.read().frames, tutoring.schema)


def normalize_to_4nf(
    spark: SparkSession, data_dir: str, out_dir: str = ""
) -> DataFrame:
    """Normalize teaching plans to 4NF, separating a course's professors, rooms and textbooks."""
    plans = load(spark, data_dir, "teaching_plans")
    return _normalize_and_read_back(plans, registrar.TEACHING_PLANS, "4NF", out_dir)


def normalize_to_5nf(
    spark: SparkSession, data_dir: str, out_dir: str = ""
) -> DataFrame:
    """Normalize teaching rights to 5NF, trying a lossless two-way split before a three-way one."""
    declarations = registrar.TEACHING_RIGHTS.plus([MVD("course", "professor")])
    return _normalize_and_read_back(
        load(spark, data_dir, "teaching_rights"), declarations, "5NF", out_dir
    )


def normalize_lists_to_4nf(
    spark: SparkSession, data_dir: str, out_dir: str = ""
) -> DataFrame:
    """Normalize course listings, including three comma-separated columns, to 4NF in one run."""
    list_columns = ("professor", "classroom", "textbook")
    listings = (
        load(spark, data_dir, "course_listings")
        .select("course", "title", *registrar.COURSE_LISTINGS.multivalued)
        .toDF("course", "title", *list_columns)
    )
    declarations = Declarations(
        "course",
        [FD("course", "title")],
        registrar.TEACHING_PLANS.mvds,
        multivalued=list_columns,
    )
    return _normalize_and_read_back(listings, declarations, "4NF", out_dir)


def normalize_by_dependency_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str = "",
    report_highest_form: bool = False,
) -> DataFrame:
    """Normalize three tables to BCNF using their dependency files, and list the output tables."""
    keys = {
        "enrollments": ENROLLMENTS.key,
        "faculty": registrar.FACULTY.key,
        "tutoring": TUTORING.key,
    }
    tables = load_all(spark, data_dir, *keys)
    lines = load(spark, data_dir, "dependency_lines")
    out_dir = run_folder(out_dir, "by-files", lines, *tables.values())
    schemas = {name: df.columns for name, df in tables.items()}
    parsed = dependency_files.parse_dependency_lines(lines, schemas)
    write_outputs(out_dir, {"ignored_lines": dependency_files.ignored_lines(parsed)})
    dependencies = dependency_files.declared_dependencies(parsed)

    def normalize_table(name: str) -> DataFrame:
        declarations = Declarations(keys[name]).plus(dependencies.get(name, ()))
        options = {"report_highest_form": report_highest_form, "declared_only": True}
        store = normalize_and_store(
            tables[name], declarations, "BCNF", f"{out_dir}/{name}", **options
        )
        return store.manifest().select("column_list", "n_rows")

    return labeled_union(
        "relation_name", dict(zip(tables, parallel_map(spark, normalize_table, tables)))
    )


def normalize_without_declarations(
    spark: SparkSession, data_dir: str, out_dir: str = ""
) -> DataFrame:
    """Infer a 3NF schema from the data, write its tables and return its catalog.

    The inferred dependencies are written alongside the tables for the data owner to review.
    """
    enrollments = load(spark, data_dir, "enrollments")
    out_dir = run_folder(out_dir, "inferred", enrollments)
    stats, declarations = infer_declarations(enrollments)
    store = normalize_and_store(stats.df, declarations, "3NF", out_dir, evidence=stats)
    dependency_files.write_dependency_file(
        store.folder, "dependencies.txt", declarations.fds
    )
    return store.catalog()


def write_tables_with_restart(
    spark: SparkSession, data_dir: str, out_dir: str = ""
) -> DataFrame:
    """Write two of five tables, resume to write the rest, and return row and key counts."""
    table_specs = [
        TableSpec(("student_id", "first_name", "last_name"), ("student_id",)),
        TableSpec(("course", "course_start", "course_end"), ("course",)),
        TableSpec(("professor", "professor_email"), ("professor",)),
        TableSpec(("classroom", "building"), ("classroom",)),
        TableSpec((*registrar.ATTENDANCE_COLUMNS, "grade"), ENROLLMENTS.key),
    ]
    enrollments = load(spark, data_dir, "enrollments")
    tables = build_tables(TableStatistics(enrollments).rows_of, table_specs)
    out_dir = run_folder(out_dir, "restart", enrollments)
    TableStore(spark, out_dir).write(tables, max_tables=2)
    resumed_store = TableStore(spark, out_dir)
    resumed_store.write(tables)

    def count_rows_and_keys(relation: Relation) -> DataFrame:
        return check_superkey(relation.df, relation.key).select(
            F.lit(label(relation.df.columns)).alias("column_list"),
            F.lit(label(relation.key)).alias("key_list"),
            "n_rows",
            F.col("n_groups").alias("n_keys"),
        )

    return labeled_union(
        "table_name",
        {name: count_rows_and_keys(t) for name, t in resumed_store.read().items()},
    )


def extract_entities(
    spark: SparkSession, data_dir: str, out_dir: str = ""
) -> DataFrame:
    """Write one table per declared determinant, with its key and foreign keys in the manifest."""
    enrollments = load_core_enrollments(spark, data_dir)
    student_columns = ("student_id", "first_name", "last_name")
    course_exprs = ("course", "course_start", "course_end", "professor AS professor_fk")
    template_df = enrollments.selectExpr(
        *student_columns, *course_exprs, "professor", "professor_email"
    )
    return _store_and_read_back(
        template_df, split.extract_entities(enrollments, ENROLLMENTS.fds), out_dir
    )


def build_entity_junction_schema(
    spark: SparkSession, data_dir: str, out_dir: str = ""
) -> DataFrame:
    """Write student, course, professor and junction tables that satisfy all key constraints."""
    enrollments = load_core_enrollments(spark, data_dir)
    out_dir = run_folder(out_dir, "entities", enrollments)
    tables = store_entities_and_junction(enrollments, ENROLLMENTS.fds, out_dir).read()
    fk_columns = [
        F.col(name).alias(f"{name}_fk") for fd in ENROLLMENTS.fds for name in fd.lhs
    ]
    template_df = enrollments.select(
        F.lit(None).cast("bigint").alias("junction_id"), *fk_columns, "*"
    )
    return to_long_form(tables.frames, template_df.schema)


def split_on_fd_with_exceptions(
    spark: SparkSession, data_dir: str, out_dir: str = ""
) -> DataFrame:
    """Extract a course-to-professor table for courses that have exactly one professor."""
    attendance = load(spark, data_dir, "enrollments").select(
        *registrar.ATTENDANCE_COLUMNS
    )
    tables = split.split_with_exceptions(
        attendance, registrar.COURSE_PROFESSOR_FD, ENROLLMENTS.key
    )
    return _store_and_read_back(attendance, tables, out_dir)


def split_on_mvd_with_exceptions(
    spark: SparkSession, data_dir: str, out_dir: str = ""
) -> DataFrame:
    """Separate professors from classrooms for courses where ``course ->> professor`` holds."""
    teaching = load(spark, data_dir, "enrollments").select(*registrar.TEACHING_COLUMNS)
    tables = split.split_with_exceptions(teaching, MVD("course", "professor"))
    return _store_and_read_back(teaching, tables, out_dir)


def split_on_fd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose tutoring on ``tutor -> tutor_office``, unless the FD is violated."""
    tutoring = load(spark, data_dir, "tutoring")
    office_fd = FD("tutor", "tutor_office")
    tables = split.split_on_fd(tutoring, office_fd, TUTORING.key, on_violation="skip")
    return to_long_form(tables.frames, tutoring.schema)


def split_on_mvd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose teaching plans on ``course ->> textbook``, unless the MVD is violated."""
    plans = load(spark, data_dir, "teaching_plans")
    tables = split.split_on_mvd(plans, MVD("course", "textbook"), on_violation="skip")
    return to_long_form(tables.frames, plans.schema)


def split_on_jd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose teaching rights into three two-column tables, unless the JD is violated."""
    rights = load(spark, data_dir, "teaching_rights")
    tables = split.split_on_jd(
        rights, registrar.TEACHING_RIGHTS.jds[0], on_violation="skip"
    )
    return to_long_form(tables.frames, rights.schema)
