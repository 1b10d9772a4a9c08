"""Tests for the artifacts that jobs write to their output directories."""

import inspect
import json

import pytest

from tests.brute_force import row_multiset
from unwide import TableStore, check_foreign_keys
from unwide.jobs import all_jobs, registrar
from unwide.learning.list_cells import ListClassifier
from unwide.runtime import parallel_map


@pytest.fixture
def run(spark, small_tables, tmp_path):
    return lambda name, **options: all_jobs()[name](
        spark, small_tables, str(tmp_path), **options
    )


@pytest.fixture
def stored(spark, tmp_path):
    return lambda name: spark.read.parquet(str(tmp_path / name))


@pytest.fixture
def given(spark, small_tables):
    return lambda name: registrar.load(spark, small_tables, name)


def test_job_reruns_are_idempotent_and_do_not_rewrite_files(
    spark, small_tables, tmp_path
):
    def run_and_snapshot(name):
        rows = row_multiset(all_jobs()[name](spark, small_tables, str(tmp_path / name)))
        return rows, {
            file: file.stat().st_mtime_ns for file in (tmp_path / name).rglob("part-*")
        }

    writer_jobs = [
        n
        for n, job in all_jobs().items()
        if "out_dir" in inspect.signature(job).parameters
    ]
    idempotent = parallel_map(
        spark,
        lambda name: run_and_snapshot(name) == run_and_snapshot(name),
        writer_jobs,
    )
    assert dict(zip(writer_jobs, idempotent)) == dict.fromkeys(writer_jobs, True)


def test_rejected_lines_are_quarantined_with_raw_text(run, stored, given):
    rejected_df = (
        run("load_csv_typed")
        .filter("status != 'ok'")
        .select("file_id", "line_no", "status")
    )
    expected_df = given("export_lines").join(rejected_df, ["file_id", "line_no"])
    assert (
        row_multiset(stored("quarantine"))
        == row_multiset(expected_df)
        != row_multiset([])
    )


def test_1nf_primary_key_includes_exploded_columns(run, stored, tmp_path):
    run("normalize_csv_to_1nf")
    ddl = (tmp_path / "schema.sql").read_text()
    assert 'PRIMARY KEY ("student_id", "course", "classroom")' in ddl
    assert json.loads((tmp_path / "report.json").read_text())["already_met"] is False
    assert not stored("quarantine").isEmpty()


def test_bcnf_report_lists_unpreserved_dependency(run, tmp_path):
    run("normalize_to_bcnf")
    report = json.loads((tmp_path / "report.json").read_text())
    assert "student_id, subject -> tutor" in report["unpreserved"]


def test_every_enrollment_is_retained_superseded_or_quarantined(run, stored, given):
    retained_df = run("resolve_key_conflicts").drop("n_rows", "n_versions")
    excluded_df = stored("superseded").union(stored("quarantine")).distinct()
    assert row_multiset(retained_df) + row_multiset(excluded_df) == row_multiset(
        given("enrollments").distinct()
    )


def test_repair_log_matches_changed_cells(run, stored):
    changed_df = run("repair_fd_by_majority").filter("changed").drop("changed")
    assert (
        row_multiset(stored("changed_cells").drop("recorded_at"))
        == row_multiset(changed_df)
        != row_multiset([])
    )


@pytest.mark.parametrize(
    "job", ["build_junction_table", "build_entity_junction_schema"]
)
def test_junction_foreign_keys_reference_stored_entities(spark, run, tmp_path, job):
    run(job)
    tables = TableStore(spark, tmp_path).read()
    assert list(map(str, tables["junction_id_table"].foreign_keys)) == [
        f"({name}_fk) -> {name}_table({name})"
        for name in ("student_id", "course", "professor")
    ]
    assert {row.orphan_rows for row in check_foreign_keys(tables).collect()} == {0}
    assert (tmp_path / "schema.sql").read_text().count("CREATE TABLE") == 4


@pytest.fixture
def half_of(given, tmp_path_factory):
    """Return a function that copies both enrollment tables to a new directory, halving one."""

    def write_inputs(sampled_table):
        input_dir = tmp_path_factory.mktemp("half")
        for name in ("enrollments", "enrollment_changes"):
            df = given(name).filter(
                "hash(student_id) > 0" if name == sampled_table else "true"
            )
            df.write.parquet(f"{input_dir}/{name}.parquet")
        return str(input_dir)

    return write_inputs


def test_incremental_merge_matches_full_run(
    spark, run, half_of, small_tables, tmp_path
):
    merge = all_jobs()["merge_changes_into_tables"]
    partial_result = row_multiset(
        merge(spark, half_of("enrollment_changes"), str(tmp_path))
    )
    assert (
        row_multiset(run("merge_changes_into_tables"))
        == row_multiset(merge(spark, small_tables))
        != partial_result
    )


@pytest.mark.parametrize("job", ["repair_fd_by_majority", "extract_entities"])
def test_reusing_output_dir_with_different_input_raises(
    spark, run, half_of, tmp_path, job
):
    all_jobs()[job](spark, half_of("enrollments"), str(tmp_path))
    with pytest.raises(FileExistsError, match="other input"):
        run(job)


def test_parent_table_excludes_only_multivalued_columns(run, stored, given):
    run("lists_to_child_tables")
    scalar_df = given("course_listings").drop(*registrar.COURSE_LISTINGS.multivalued)
    assert row_multiset(stored("parent_table")) == row_multiset(scalar_df.distinct())


def test_growth_summaries_count_each_batch_exactly_once(run):
    def ingest_and_count(batch_id):
        return sum(
            row.n_rows
            for row in run("approx_entity_growth", delivery=batch_id).collect()
        )

    batch_size = ingest_and_count(0)
    assert [ingest_and_count(0), ingest_and_count(1), ingest_and_count(1)] == [
        batch_size,
        2 * batch_size,
        2 * batch_size,
    ]


def test_rerun_scores_with_saved_model(run, monkeypatch):
    initial_scores = row_multiset(run("learn_list_or_text"))
    monkeypatch.delattr(ListClassifier, "train")
    assert row_multiset(run("learn_list_or_text")) == initial_scores


def test_held_out_labels_do_not_leak_into_scores(spark, run, given, tmp_path):
    cells_df = given("reviewed_cells")
    flipped_df = cells_df.withColumn("is_list", cells_df.is_list != cells_df.held_out)
    flipped_df.write.parquet(f"{tmp_path}/flipped/reviewed_cells.parquet")
    rescored_df = all_jobs()["learn_list_or_text"](spark, f"{tmp_path}/flipped")
    assert row_multiset(rescored_df) == row_multiset(run("learn_list_or_text"))
