"""Test the CLI on a handwritten CSV export with a malformed header and CRLF line endings."""

import pytest

from tests.samples import ENROLLMENT_ROWS
from unwide.cli import main

COLUMNS = "Id,First,Last,Course,Teacher,Email,Start,End,Room"


@pytest.fixture
def export(spark, tmp_path):
    """Write a CSV export and its dependency file, and return the CLI arguments to load them."""
    lines = [
        COLUMNS,
        "No,Name,Name,,,,,,",
        *[",".join(map(str, row)) for row in ENROLLMENT_ROWS],
    ]
    (tmp_path / "export.csv").write_bytes("\r\n".join(lines).encode())
    rules = [
        "Id -> First, Last",
        "Course -> Start, End, Teacher",
        "",
        "Teacher -> Email",
    ]
    (tmp_path / "rules.txt").write_bytes(
        "\r\n".join([*rules, "Id ->> Room", "Id -> Age"]).encode()
    )
    table_args = [
        str(tmp_path / "export.csv"),
        "--columns",
        COLUMNS,
        "--identifiers",
        "Id",
    ]
    return [*table_args, "--dependencies", str(tmp_path / "rules.txt")]


def test_normalize_prints_ddl_and_warns_about_skipped_input(export, tmp_path, capsys):
    options = [
        "--key",
        "Id, Course",
        "--target",
        "B",
        "--output",
        str(tmp_path / "out"),
    ]
    assert (
        main(["normalize", *export, *options, "--highest-form", "--infer-types"]) == 0
    )
    stdout, stderr = capsys.readouterr()
    assert stdout.count("CREATE TABLE") == 4
    assert '"Id" INT' in stdout and '"Start" DATE' in stdout
    assert 'FOREIGN KEY ("Teacher") REFERENCES "Teacher_table" ("Teacher")' in stdout
    assert "Highest normal form of the input: 1NF" in stdout
    assert "1 damaged line" in stderr
    assert "ignored (unknown_column): Id -> Age" in stderr


def test_strict_mode_fails_on_violated_dependency(export, tmp_path, capsys):
    options = [
        "--key",
        "Id,Course",
        "--target",
        "3",
        "--output",
        str(tmp_path / "out"),
        "--strict",
    ]
    assert main(["normalize", *export, *options]) == 1
    assert "Course -> Teacher is broken" in capsys.readouterr().err


def test_audit_prints_status_per_dependency(export, capsys):
    assert main(["audit", *export]) == 1
    stdout = capsys.readouterr().out
    assert (stdout.count(",holds,"), stdout.count(",broken,")) == (2, 2)


def test_reports_for_long_dependency_files_are_not_truncated(export, tmp_path, capsys):
    (tmp_path / "rules.txt").write_text("Id -> Age\n" * 250 + "Course -> Teacher\n")
    assert main(["audit", *export]) == 1
    report_lines = capsys.readouterr().out.splitlines()[1:]
    assert (len(report_lines), report_lines[-1]) == (
        251,
        "251,Course -> Teacher,fd,broken,1",
    )
    assert (
        main(["highest-form", *export, "--key", "Id,Course", "--key", "Id,Room"]) == 0
    )
    assert capsys.readouterr().err.count("ignored (unknown_column)") == 250


def test_rejects_header_with_reordered_columns(spark, tmp_path, capsys):
    (tmp_path / "in.csv").write_text("b,a\r\n1,2\r\n")
    assert main(["discover", str(tmp_path), "--columns", "a,b"]) == 1
    assert "['b', 'a']" in capsys.readouterr().err


def test_highest_form_and_discover_read_plain_csv(spark, tmp_path, capsys):
    (tmp_path / "in.csv").write_text('id,tags,code\n1,"a,b",7\n2,"a,b",007\n')
    assert main(["highest-form", str(tmp_path), "--key", "id", "--detect-lists"]) == 0
    assert main(["discover", str(tmp_path)]) == 0
    assert capsys.readouterr().out.splitlines() == [
        "Highest normal form of the input: UNF (blocked by: tags)",
        "id -> tags, code",
        "code -> id, tags",
    ]


def test_job_writes_result_to_output_path(spark, small_tables, tmp_path):
    assert (
        main(
            ["job", "check_superkeys", small_tables, "--output", str(tmp_path / "out")]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 7


def test_job_writes_result_alongside_output_tables(spark, small_tables, tmp_path):
    assert (
        main(["job", "extract_entities", small_tables, "--output", str(tmp_path)]) == 0
    )
    n_written = spark.read.parquet(f"{tmp_path}/*_table").count()
    assert spark.read.parquet(str(tmp_path / "result")).count() == n_written > 200
