"""Jobs that profile undocumented data for dependencies, redundancy and size."""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType

from unwide.discovery import functional, lossless
from unwide.jobs import registrar
from unwide.jobs.registrar import ATTENDANCE_COLUMNS, FACT_COLUMNS, load, load_all
from unwide.learning.genuine import rank_dependencies
from unwide.learning.list_cells import ListClassifier, accuracy
from unwide.model import FD, without
from unwide.operators import estimates, foreign_keys, profile, project
from unwide.operators.stacking import labeled_union
from unwide.runtime import parallel_map, new_folder, ensure_parallelism
from unwide.sources import dependency_files
from unwide.sources.batch_table import BatchTable
from unwide.sources.files import Folder
from unwide.sources.outputs import write_once


def _search_tables(
    spark: SparkSession,
    search_fn: Callable[[DataFrame], DataFrame],
    tables: dict[str, DataFrame],
) -> DataFrame:
    results = parallel_map(spark, search_fn, tables.values())
    return labeled_union("relation_name", dict(zip(tables, results)))


def find_candidate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate keys of up to three columns in four tables."""
    tables = load_all(spark, data_dir, "tutoring", "faculty", "teaching_rights")
    tables["enrollments"] = registrar.load_core_enrollments(spark, data_dir)
    return _search_tables(spark, functional.find_candidate_keys, tables)


def discover_minimal_fds(
    spark: SparkSession, data_dir: str, out_dir: str = ""
) -> DataFrame:
    """Find minimal functional dependencies in enrollments and write them to a dependency file."""
    search = functional.FunctionalSearch(
        load(spark, data_dir, "enrollments"), FACT_COLUMNS, 3
    )
    fds = search.fds()
    folder = Folder(spark, out_dir or new_folder(spark, "discovered"))
    dependency_files.write_dependency_file(folder, "dependencies.txt", fds)
    return search.describe(fds)


def discover_near_fds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find approximate functional dependencies violated by at most 5% of enrollment rows."""
    columns = without(
        FACT_COLUMNS, ["first_name", "last_name", "professor_email", "course_end"]
    )
    return functional.discover_near_fds(load(spark, data_dir, "enrollments"), columns)


def discover_mvds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lossless two-way splits of teaching plans, teaching rights and tutoring."""
    tables = load_all(spark, data_dir, "teaching_plans", "teaching_rights", "tutoring")
    return _search_tables(spark, lossless.discover_mvds, tables)


def discover_join_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find three-way join dependencies with no redundant component in teaching plans and rights."""
    tables = load_all(spark, data_dir, "teaching_plans", "teaching_rights")
    return _search_tables(
        spark, partial(lossless.discover_jds, keep_determined=True), tables
    )


def discover_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer candidate foreign keys between five tables from their string and ID column values."""
    tables = load_all(
        spark,
        data_dir,
        "enrollments",
        "tutoring",
        "faculty",
        "teaching_plans",
        "teaching_rights",
    )
    return foreign_keys.discover_foreign_keys(tables, types=(StringType, LongType))


def classify_column_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every pair of enrollment columns as one-to-one, one-to-many or many-to-many."""
    return profile.classify_relationships(
        load(spark, data_dir, "enrollments"), FACT_COLUMNS
    )


def measure_redundancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure savings from splitting students, courses, professors and rooms out of enrollments."""
    fds = [
        FD("student_id", ["first_name", "last_name"]),
        FD("course", ["course_start", "course_end"]),
        registrar.PROFESSOR_EMAIL_FD,
        registrar.CLASSROOM_BUILDING_FD,
    ]
    return profile.measure_redundancy(load(spark, data_dir, "enrollments"), fds)


def approx_key_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen every enrollment column and pair of columns for possible keys."""
    column_sets = functional.column_subsets(FACT_COLUMNS, 2)
    return estimates.screen_keys(load(spark, data_dir, "enrollments"), column_sets)


def approx_fd_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the functional dependency error for each ordered pair of enrollment columns."""
    return estimates.estimate_fd_errors(
        load(spark, data_dir, "enrollments"), FACT_COLUMNS
    )


def approx_join_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the sizes of four joins without running them."""
    joins = {
        "plans": ("enrollments", "teaching_plans", "course"),
        "rights": ("enrollments", "teaching_rights", "professor"),
        "tutoring": ("enrollments", "tutoring", "student_id"),
        "campus": ("teaching_rights", "teaching_rights", "campus"),
    }
    sizes = {
        name: estimates.estimate_join_size(
            load(spark, data_dir, left), load(spark, data_dir, right), join_key
        )
        for name, (left, right, join_key) in joins.items()
    }
    return labeled_union("join_name", sizes)


def approx_entity_growth(
    spark: SparkSession, data_dir: str, out_dir: str = "", batch_id: int = 0
) -> DataFrame:
    """Store a sketch per table key and month, and estimate table growth from the sketches alone.

    For an incremental load, run it on only the new enrollments, with the same ``out_dir`` and the
    next ``batch_id``.
    """
    keys = ["student_id", "course", "professor", registrar.ENROLLMENTS.key]
    sketches = estimates.monthly_sketches(
        load(spark, data_dir, "enrollments"), keys, "recorded_at"
    )
    path = f"{out_dir or new_folder(spark, 'growth')}/monthly_sketches"
    sketch_table = BatchTable(spark, path, sketches.schema)
    sketch_table.append(sketches, batch_id)
    return estimates.entity_growth(sketch_table.read())


def find_heavy_determinants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the students, courses, professors and rooms with at least 1% of all enrollments."""
    heavy_hitters = estimates.heavy_values(
        load(spark, data_dir, "enrollments"), ATTENDANCE_COLUMNS
    )
    return heavy_hitters.withColumnsRenamed(
        {"value": "determinant_value", "n_rows": "approx_rows"}
    )


def sample_whole_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all enrollments for a 10% sample of students."""
    return project.sample_whole_groups(
        load(spark, data_dir, "enrollments"), "student_id", 0.1
    )


def learn_list_or_text(
    spark: SparkSession, data_dir: str, out_dir: str = ""
) -> DataFrame:
    """Train a classifier to tell comma-separated lists from text, and score all reviewed cells.

    The model is saved to ``model`` and its holdout accuracy to ``accuracy.json``. Later runs with
    the same ``out_dir`` reuse the saved model instead of retraining.
    """
    folder = Folder(spark, out_dir or new_folder(spark, "list-model"))
    cells = ensure_parallelism(load(spark, data_dir, "reviewed_cells"))

    def train_and_save(path: str) -> None:
        ListClassifier.train(cells.filter("NOT held_out"), "cell_text", "is_list").save(
            path
        )

    predictions = ListClassifier.load(
        write_once(folder, "model", train_and_save)
    ).score(cells, "cell_text")
    if not folder.exists("accuracy.json"):
        holdout_metrics = accuracy(predictions.filter("held_out"), "is_list").first()
        folder.publish("accuracy.json", json.dumps(holdout_metrics.asDict()) + "\n")
    return predictions.select("cell_id", "list_score", "predicted_list")


def learn_genuine_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the keys and dependencies discovered in three tables by similarity to declared ones."""
    tables = load_all(spark, data_dir, "enrollments", "faculty", "tutoring")
    parsed_lines = dependency_files.parse_dependency_lines(
        load(spark, data_dir, "dependency_lines"),
        {name: df.columns for name, df in tables.items()},
    )
    declared_fds = {
        name: [dependency for dependency in dependencies if isinstance(dependency, FD)]
        for name, dependencies in dependency_files.declared_dependencies(
            parsed_lines
        ).items()
    }
    return rank_dependencies(tables, declared_fds)
