"""Jobs that ingest CSV text and nested records into flat, typed tables."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unwide.jobs import registrar
from unwide.jobs.registrar import EXPORT_LAYOUT, load, load_all
from unwide.operators import flatten
from unwide.operators.profile import profile_types, typed_value_counts
from unwide.operators.project import stringify
from unwide.operators.stacking import labeled_union, union_all
from unwide.runtime import ensure_parallelism
from unwide.sources.csv import OK, STATUS, read_written_csv, write_csv
from unwide.sources.files import Folder
from unwide.sources.outputs import run_folder, write_once, write_outputs
from unwide.sources.table_store import TableStore
from unwide.workflows.normalization import normalize_csv_lines
from unwide.workflows.schemas import load_csv

_LISTING_MULTIVALUED_COLUMNS = registrar.COURSE_LISTINGS.multivalued


def normalize_csv_to_1nf(
    spark: SparkSession, data_dir: str, out_dir: str = ""
) -> DataFrame:
    """Detect and explode multivalued columns in the raw exports and return the stored 1NF table."""
    lines = load(spark, data_dir, "export_lines")
    store = normalize_csv_lines(
        lines,
        EXPORT_LAYOUT,
        registrar.ENROLLMENTS,
        "1NF",
        run_folder(out_dir, "csv-1nf", lines),
        detect_lists=True,
    )
    (flat_df,) = store.read().frames.values()
    return flat_df


def csv_to_sql_schema(
    spark: SparkSession, data_dir: str, out_dir: str = ""
) -> DataFrame:
    """Normalize the raw exports to 3NF, store the tables and return their catalog."""
    lines = load(spark, data_dir, "export_lines")
    store = normalize_csv_lines(
        lines,
        EXPORT_LAYOUT,
        replace(
            registrar.ENROLLMENTS, multivalued=registrar.EXPORT_MULTIVALUED_COLUMNS
        ),
        "3NF",
        run_folder(out_dir, "csv-3nf", lines),
        split_unique=True,
    )
    return store.catalog()


def load_csv_typed(spark: SparkSession, data_dir: str, out_dir: str = "") -> DataFrame:
    """Load valid export lines as a typed table, quarantine the rest and return per-line status."""
    lines = load(spark, data_dir, "export_lines")
    parsed_lines = EXPORT_LAYOUT.parse(ensure_parallelism(lines), typed=True)
    outputs = write_outputs(
        run_folder(out_dir, "csv-typed", lines),
        {
            "accepted": EXPORT_LAYOUT.accepted(
                parsed_lines, keep=["file_id", "line_no"]
            ),
            "quarantine": EXPORT_LAYOUT.rejected(parsed_lines),
        },
    )
    status_df = union_all(
        [outputs["accepted"].withColumn(STATUS, F.lit(OK)), outputs["quarantine"]]
    )
    return status_df.selectExpr(
        "file_id", "line_no", f"{STATUS} AS status", *EXPORT_LAYOUT.columns
    )


def read_csv_files_back(
    spark: SparkSession, data_dir: str, out_dir: str = ""
) -> DataFrame:
    """Write enrollments as CSV with headers and read them back. The round trip must be lossless."""
    enrollments = load(spark, data_dir, "enrollments")
    folder = Folder(spark, run_folder(out_dir, "csv-export", enrollments))
    csv_path = write_once(
        folder,
        "enrollments",
        lambda path: write_csv(ensure_parallelism(enrollments), path),
    )
    return read_written_csv(spark, csv_path, enrollments.schema)


def load_csv_inferred(
    spark: SparkSession, data_dir: str, out_dir: str = ""
) -> DataFrame:
    """Export course listings as CSV, reload with schema inference and count the typed values."""
    listings = load(spark, data_dir, "course_listings")
    folder = Folder(spark, run_folder(out_dir, "csv-inferred", listings))
    csv_path = write_once(
        folder, "export", lambda path: write_csv(ensure_parallelism(listings), path)
    )
    return typed_value_counts(load_csv(spark, csv_path, folder.child("loaded")))


def profile_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a SQL type for each column of the string-only course listings table."""
    return profile_types(load(spark, data_dir, "course_listings"))


def stringify_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert all enrollment columns to strings, replacing null with ``nan``."""
    return stringify(load(spark, data_dir, "enrollments"), null_text="nan")


def detect_multivalued_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values containing commas in each string column of course listings and enrollments."""
    tables = load_all(spark, data_dir, "course_listings", "enrollments")
    reports = {name: flatten.detect_multivalued(df) for name, df in tables.items()}
    return labeled_union("relation_name", reports)


def split_multivalued_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the three comma-separated course listing columns into arrays of trimmed items."""
    listings = load(spark, data_dir, "course_listings").select(
        "course", *_LISTING_MULTIVALUED_COLUMNS
    )
    return flatten.split_multivalued(listings, _LISTING_MULTIVALUED_COLUMNS)


def flatten_nested_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each student profile to one row per combination of club, guardian and exam."""
    flat_df = flatten.to_1nf(load(spark, data_dir, "student_profiles").drop("aid_json"))
    return flat_df.toDF(
        "student_id",
        "street",
        "city",
        "postal_code",
        "club",
        "surname",
        "kinship",
        "exam",
        "mark",
    )


def forecast_flatten_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast flattened row counts for course listings and student profiles, grouped by fanout."""
    multivalued_columns = {
        "course_listings": _LISTING_MULTIVALUED_COLUMNS,
        "student_profiles": (),
    }
    return labeled_union(
        "relation_name",
        {
            name: flatten.forecast_growth(load(spark, data_dir, name), columns)
            for name, columns in multivalued_columns.items()
        },
    )


def lists_to_child_tables(
    spark: SparkSession, data_dir: str, out_dir: str = ""
) -> DataFrame:
    """Store course listings as a parent table plus one child table per multivalued column.

    Return the union of the child tables.
    """
    listings = load(spark, data_dir, "course_listings")
    store = TableStore(spark, run_folder(out_dir, "child-tables", listings))
    store.write(
        flatten.to_child_tables(listings, "course", _LISTING_MULTIVALUED_COLUMNS)
    )
    tables = store.read().frames
    return labeled_union(
        "list_column",
        {name: tables[f"{name}_table"] for name in _LISTING_MULTIVALUED_COLUMNS},
    )
