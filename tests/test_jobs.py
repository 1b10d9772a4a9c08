"""Test every job against an independent reference result on three dataset variants."""

import json
import math
import re
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import pytest

from tests import datasets
from tests.brute_force import Table, row_multiset, is_lossless_decomposition, subsets
from tests.executed_plans import event_log, plan_nodes
from unwide import FD, TableStore, check_3nf
from unwide.jobs import all_jobs, registrar

JOBS = all_jobs()

# Output schema contract (column names and types) for each job.
_RESULT_COLUMNS_TEXT = Path(__file__).with_name("result_columns.txt").read_text()
RESULT_COLUMNS = dict(line.split(": ") for line in _RESULT_COLUMNS_TEXT.splitlines())

TESTED_WITHOUT_SQL = {
    "approx_entity_growth",
    "approx_fd_error",
    "approx_join_size",
    "approx_key_screening",
    "discover_join_dependencies",
    "learn_genuine_dependencies",
    "learn_list_or_text",
    "normalize_by_dependency_files",
    "normalize_without_declarations",
    "sample_whole_groups",
}

DATASETS = {
    "given": lambda source_dir, _: source_dir,
    "messy": datasets.write_messy,
    "odd": datasets.write_odd,
}


@pytest.fixture(scope="module", params=DATASETS)
def data_dir(request, small_tables, tmp_path_factory):
    return DATASETS[request.param](small_tables, tmp_path_factory.mktemp(request.param))


@pytest.fixture(scope="module")
def runs(request, spark, data_dir, tmp_path_factory):
    """Run the selected jobs concurrently to save time and return their futures by job name.

    Each future holds the job's DataFrame, its rows, and the node types in all its executed plans.
    """
    nodes_by_job = defaultdict(set)
    log_dir = tmp_path_factory.mktemp("events")

    def run_job(name):
        spark.sparkContext.setJobDescription(name)
        result_df = JOBS[name](spark, data_dir)
        return result_df, result_df.collect(), nodes_by_job[name]

    tests = [test for test in request.session.items if "runs" in test.fixturenames]
    selected_jobs = {test.callspec.params["name"] for test in tests}
    with event_log(spark, log_dir), ThreadPoolExecutor(4) as pool:
        futures = {name: pool.submit(run_job, name) for name in sorted(selected_jobs)}
    # Spark overrides micro-batch job descriptions, so attribute their plans to every streaming job.
    streaming_jobs = [name for name in selected_jobs if name.startswith("stream_")]
    for description, node in plan_nodes(log_dir):
        for name in [description] if description in JOBS else streaming_jobs:
            nodes_by_job[name].add(node)
    return futures


@pytest.fixture(scope="module")
def duck(data_dir):
    connection = duckdb.connect()
    for name in registrar.SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create(name)
    return connection


def rows_of(duck, name):
    return Table(duck.table(name).columns, duck.table(name).fetchall())


def has_expected_columns(name, result_df):
    actual_schema = ", ".join(map(" ".join, result_df.dtypes))
    return actual_schema == RESULT_COLUMNS.get(name, actual_schema)


def collect_job_rows(name, *args):
    result_df = JOBS[name](*args)
    assert has_expected_columns(name, result_df)
    return result_df.collect()


def close(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_dependency_files_produce_bcnf_decomposition(spark, data_dir, duck, tmp_path):
    def decompose_bcnf(wide, columns, fds):
        for lhs, _ in fds:
            closure = set(lhs)
            for _ in wide.columns:
                closure |= {
                    name for determinant, name in fds if closure >= set(determinant)
                }
            dependents = [name for name in columns if name in closure - set(lhs)]
            if (
                dependents
                and set(lhs) <= set(columns)
                and wide.count(lhs) < wide.count(columns)
            ):
                extracted = [name for name in columns if name in closure]
                remaining = [name for name in columns if name not in dependents]
                return decompose_bcnf(wide, extracted, fds) | decompose_bcnf(
                    wide, remaining, fds
                )
        return {(",".join(columns), wide.count(columns))}

    expected = []
    for name in ("enrollments", "faculty", "tutoring"):
        wide, fds = rows_of(duck, name), []
        for _, relation, text in sorted(rows_of(duck, "dependency_lines").rows):
            sides = [
                [column.strip() for column in side.split(",")]
                for side in text.split("->")
            ]
            if (
                relation == name
                and len(sides) == 2
                and set(sum(sides, [])) <= set(wide.columns)
            ):
                fds += [
                    (sides[0], rhs)
                    for rhs in sides[1]
                    if wide.determines(sides[0], [rhs])
                ]
        expected += [
            (name, *table) for table in decompose_bcnf(wide, wide.columns, fds)
        ]

    result = collect_job_rows(
        "normalize_by_dependency_files", spark, data_dir, str(tmp_path)
    )
    assert row_multiset(result) == row_multiset(expected)
    ignored_df = spark.read.parquet(str(tmp_path / "ignored_lines"))
    assert {"blank", "malformed", "unknown_column"} <= {
        row.status for row in ignored_df.collect()
    }


def test_join_dependencies_match_exhaustive_search(spark, data_dir, duck):
    expected = [
        (name, *split)
        for name in ("teaching_plans", "teaching_rights")
        for split in rows_of(duck, name).three_way_splits()
    ]
    assert row_multiset(
        collect_job_rows("discover_join_dependencies", spark, data_dir)
    ) == row_multiset(expected)


@pytest.mark.parametrize("dataset", ["given", "messy"])
def test_inferred_schema_contains_entity_tables(spark, small_tables, tmp_path, dataset):
    data_dir = DATASETS[dataset](small_tables, tmp_path)
    catalog = JOBS["normalize_without_declarations"](
        spark, data_dir, str(tmp_path)
    ).collect()
    table_columns = {(row.table_name, row.column_name) for row in catalog}
    assert {
        ("student_id_table", "first_name"),
        ("course_table", "course_start"),
    } <= table_columns
    assert ("professor_table", "professor_email") in table_columns
    stored_tables = TableStore(spark, tmp_path).read()
    assert is_lossless_decomposition(
        stored_tables, registrar.load(spark, data_dir, "enrollments")
    )
    assert "student_id -> first_name" in (tmp_path / "dependencies.txt").read_text()


def test_inferred_schema_is_in_3nf_with_usable_keys(spark, small_tables, tmp_path):
    data_dir = str(Path(small_tables).with_name("sf0.01"))
    JOBS["normalize_without_declarations"](spark, data_dir, str(tmp_path))
    lines = (tmp_path / "dependencies.txt").read_text().splitlines()
    inferred_fds = [
        FD(*(side.split(", ") for side in line.split(" -> "))) for line in lines
    ]
    assert FD(["student_id", "course"], "professor") in inferred_fds
    store = TableStore(spark, tmp_path)
    for entry, table in zip(store.entries().values(), store.read().values()):
        table_fds = [
            fd for fd in inferred_fds if set(fd.columns) <= set(table.df.columns)
        ]
        assert check_3nf(table.df, table.key, table_fds).filter("violates").isEmpty()
        assert "remarks" not in table.key
        assert entry.n_keys == entry.n_rows > 20 * entry.null_key_rows


def test_key_screening_is_within_five_percent(spark, data_dir, duck):
    wide = rows_of(duck, "enrollments")
    screening_rows = collect_job_rows("approx_key_screening", spark, data_dir)
    report = {row.column_list: row for row in screening_rows}
    assert len(report) == 78
    for columns in subsets(registrar.FACT_COLUMNS, 1, 2):
        row = report[",".join(columns)]
        assert row.n_rows == len(wide.rows)
        assert close(row.approx_distinct, wide.count(columns))
        assert row.maybe_key == (10 * row.approx_distinct >= 9 * row.n_rows)


def test_fd_errors_are_within_two_percentage_points(spark, data_dir, duck):
    wide = rows_of(duck, "enrollments")
    report = collect_job_rows("approx_fd_error", spark, data_dir)
    assert (
        len({(row.determinant, row.dependent) for row in report}) == len(report) == 132
    )
    for row in report:
        exact = wide.rows_to_remove([row.determinant], row.dependent) / len(wide.rows)
        assert row.approx_error == pytest.approx(exact, abs=0.02 if exact else 0)


def test_join_size_estimates_match_actual_row_counts(spark, data_dir, duck):
    joins = {
        "plans": ("enrollments", "teaching_plans", "course"),
        "rights": ("enrollments", "teaching_rights", "professor"),
        "tutoring": ("enrollments", "tutoring", "student_id"),
        "campus": ("teaching_rights", "teaching_rights", "campus"),
    }
    expected = []
    for name, (*sides, join_key) in joins.items():
        left, right = (
            Table([join_key], rows_of(duck, side).cells([join_key])) for side in sides
        )
        expected.append(
            (name, len(left.rows), len(right.rows), len(left.join(right).rows))
        )
    assert row_multiset(
        collect_job_rows("approx_join_size", spark, data_dir)
    ) == row_multiset(expected)


def test_entity_growth_is_within_five_percent(spark, data_dir, duck):
    wide = rows_of(duck, "enrollments")
    month_rows = [(row[-1].date().replace(day=1), row) for row in wide.rows if row[-1]]
    report = collect_job_rows("approx_entity_growth", spark, data_dir)
    assert len(report) == 4 * len({month for month, _ in month_rows})
    for row in report:
        key = row.key_list.split(",")
        monthly = Table(
            wide.columns, [r for month, r in month_rows if month == row.month_start]
        )
        cumulative = Table(
            wide.columns, [r for month, r in month_rows if month <= row.month_start]
        )
        assert row.n_rows == len(monthly.rows)
        assert close(row.approx_in_month, monthly.count(key))
        assert close(row.approx_so_far, cumulative.count(key))


def test_sample_keeps_all_rows_for_ten_percent_of_students(spark, data_dir, duck):
    wide = rows_of(duck, "enrollments")
    sample = collect_job_rows("sample_whole_groups", spark, data_dir)
    sampled_ids = {row.student_id for row in sample}
    n_students = wide.count(["student_id"])
    assert row_multiset(sample) == row_multiset(
        [row for row in wide.rows if row[0] in sampled_ids]
    )
    assert abs(len(sampled_ids) - n_students / 10) <= 1.5 * math.sqrt(n_students)


def test_list_classifier_beats_majority_baseline_on_held_out_cells(
    spark, small_tables, tmp_path
):
    data_dir = str(Path(small_tables).with_name("sf0.01"))
    cells_df = registrar.load(spark, data_dir, "reviewed_cells")
    scores_df = JOBS["learn_list_or_text"](spark, data_dir, str(tmp_path))
    assert has_expected_columns("learn_list_or_text", scores_df)
    scored = cells_df.join(scores_df, "cell_id").collect()
    assert len(scored) == cells_df.count()
    assert all((row.list_score is None) == (row.cell_text is None) for row in scored)
    assert len({(r.cell_text, r.list_score) for r in scored}) == len(
        {r.cell_text for r in scored}
    )

    held_out_rows = [
        r for r in scored if r.held_out and None not in (r.cell_text, r.is_list)
    ]
    n_errors = sum(r.predicted_list != r.is_list for r in held_out_rows)
    n_lists = sum(r.is_list for r in held_out_rows)
    assert n_errors <= min(n_lists, len(held_out_rows) - n_lists) / 4
    assert json.loads((tmp_path / "accuracy.json").read_text())["n_errors"] == n_errors


def test_declared_fds_outrank_spurious_fds_in_held_out_tables(spark, small_tables):
    ranked = JOBS["learn_genuine_dependencies"](spark, small_tables).collect()
    assert sorted(row.rank for row in ranked) == list(range(1, len(ranked) + 1))
    declared = [row.genuine_score for row in ranked if row.declared]
    spurious = [row.genuine_score for row in ranked if not row.declared]
    assert (
        sum(a > b for a in declared for b in spurious)
        >= 0.8 * len(declared) * len(spurious)
        > 0
    )
