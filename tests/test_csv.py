"""Test CSV reading and writing. All malformed lines are synthetic."""

import csv
import io
import random
from datetime import date, datetime

import pytest

import unwide
from tests.brute_force import row_multiset
from tests.conftest import settings
from unwide import CsvLayout

EDGE_CASE_FRAGMENTS = [
    '"',
    ",",
    "\\",
    "\r",
    "\n",
    " ",
    "\t",
    "#",
    "\0",
    "'",
    "é",
    "\N{BOM}",
    "NULL",
    "nan",
]
LINES_SCHEMA = "line_no bigint, line_text string"


def random_edge_case_text(rng):
    return (
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(5)))
        if rng.random() < 0.9
        else None
    )


def test_round_trip_preserves_values(spark, table, tmp_path):
    rng = random.Random(0)
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 1)
    rows = [
        (random_edge_case_text(rng), timestamp, random_edge_case_text(rng))
        for _ in range(3000)
    ]
    rows += [(None, None, None)] * 2
    df = table("a string, at timestamp_ntz, b string", rows)
    unwide.write_csv(df, str(tmp_path / "out"))
    assert row_multiset(
        unwide.read_written_csv(spark, str(tmp_path / "out"), df.schema)
    ) == row_multiset(rows)


def test_single_column_round_trip_preserves_null_rows(spark, table, tmp_path):
    df = table("a string", [(None,), ("",), ("x",), (None,)])
    unwide.write_csv(df, str(tmp_path / "out"))
    assert row_multiset(
        unwide.read_written_csv(spark, str(tmp_path / "out"), df.schema)
    ) == row_multiset(df)


@pytest.mark.parametrize("read", [unwide.read_csv, unwide.read_written_csv])
def test_rejects_header_that_does_not_match_schema(spark, tmp_path, read):
    (tmp_path / "swapped.csv").write_text("b,a\n1,2\n")
    with pytest.raises(Exception, match="header does not conform"):
        read(spark, str(tmp_path), "a int, b int").collect()


def test_infers_schema_for_external_files(spark, tmp_path):
    (tmp_path / "in.csv").write_bytes(b'id,note\r\n1,"say ""hi"", C:\\"\r\n2,\r\n')
    assert row_multiset(unwide.read_csv(spark, str(tmp_path))) == row_multiset(
        [(1, 'say "hi", C:\\'), (2, None)]
    )


def test_large_file_is_partitioned_and_parsed_once(spark, tmp_path):
    file = tmp_path / "in.csv"
    file.write_text(
        "id,code,day\n" + "".join(f'{i},"0{i}",1/2/2024\n' for i in range(900))
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        loaded_df = unwide.read_csv(spark, str(file))
    assert len(loaded_df.inputFiles()) > 3 and str(file) not in str(
        loaded_df.inputFiles()
    )
    assert row_multiset(loaded_df) == row_multiset(
        [(i, f"0{i}", date(2024, 1, 2)) for i in range(900)]
    )


@pytest.mark.parametrize(
    "breaks", ["\r\n", ""], ids=["without line breaks", "with line breaks"]
)
def test_load_without_schema_preserves_text(spark, table, tmp_path, breaks):
    rng = random.Random(2)
    texts = [
        text
        for _ in range(2000)
        if not set(text := random_edge_case_text(rng) or "") & set(breaks)
    ]
    rows = [*zip(texts, reversed(texts)), ("a", "b"), (None, None)]
    unwide.write_csv(table("a string, b string", rows), str(tmp_path / "csv"))
    loaded_df = unwide.load_csv(spark, str(tmp_path / "csv"), str(tmp_path / "out"))
    assert row_multiset(loaded_df) == row_multiset(
        [(a or None, b or None) for a, b in rows]
    )


def test_parses_lines_from_stdlib_csv_writer(table):
    rng = random.Random(1)
    records = [[random_edge_case_text(rng) for _ in "abc"] for _ in range(1000)] + [
        ['"' * 50_000, "", "x"]
    ]

    def to_csv_line(record):
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        csv.writer(buffer, quoting=quoting).writerow(record)
        return buffer.getvalue()[: rng.choice([-1, -2])]

    layout = CsvLayout(("a", "b", "c"))
    parsed_df = layout.parse(
        table(LINES_SCHEMA, enumerate(map(to_csv_line, records), start=2))
    )
    assert row_multiset(layout.accepted(parsed_df)) == row_multiset(
        [[f or None for f in record] for record in records]
    )


def test_invalid_lines_get_first_matching_status(table):
    expected_statuses = {
        "007,x,1/2/2024\r": "ok",
        '"8","",""': "ok",
        "": "malformed",
        "1,x": "malformed",
        "1,x,,": "malformed",
        '1,"x,': "malformed",
        '1,x"y,': "malformed",
        '1,"x"y,': "malformed",
        "1,x,\r\r": "malformed",
        "1,x,\n": "malformed",
        ",x,never": "bad_id",
        "-1,x,": "bad_id",
        f"{'9' * 19},x,": "bad_id",
        "1,x,2/30/2024": "bad_date",
    }
    layout = CsvLayout(("id", "name", "day"), identifiers=("id",), dates=("day",))
    parsed_df = layout.parse(
        table(LINES_SCHEMA, enumerate(["1,header,", *expected_statuses], start=1)),
        typed=True,
    )
    assert (
        dict(parsed_df.select("line_text", "line_status").collect())
        == expected_statuses
    )
    assert row_multiset(layout.accepted(parsed_df)) == row_multiset(
        [(7, "x", date(2024, 1, 2)), (8, None, None)]
    )


def test_lines_are_numbered_per_file_across_splits(spark, tmp_path):
    for name, n_lines in (("a.txt", 900), ("b.txt", 7)):
        (tmp_path / name).write_bytes(
            b"".join(b"%d\r\n" % (i + 1) for i in range(n_lines))
        )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        lines = unwide.read_lines(spark, str(tmp_path)).collect()
    assert len(lines) == 907
    assert all(line.line_text == f"{line.line_no}\r" for line in lines)
