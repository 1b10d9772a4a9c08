"""Dirty and edge-case variants of the registrar tables. All injected values are synthetic."""

import random
from datetime import date, datetime

import pyarrow
import pyarrow.parquet

from unwide.jobs import registrar

# Nulls in these columns violate some of the declared dependencies while the others still hold.
CORRUPTED_COLUMNS = {
    "enrollments": ["last_name", "course_end", "classroom", "major", "recorded_at"],
    "course_listings": ["course", "professors", "credits"],
    "teaching_plans": ["textbook"],
    "teaching_rights": ["course", "campus"],
    "tutoring": ["subject"],
    "faculty": ["professor", "dept"],
    "student_profiles": ["address", "clubs"],
}
TABLES_WITH_DUPLICATES = {*CORRUPTED_COLUMNS, "enrollment_changes"} - {
    "faculty",
    "student_profiles",
}

# The first two strings sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_VALUES = {
    "string": [
        "\N{REPLACEMENT CHARACTER}",
        "\N{GRINNING FACE}",
        "",
        'A, "b" ',
        'a,"b"',
        None,
    ],
    "int64": [-5, 0, 2**63 - 1, None],
    "int32": [1, None],
    "date32[day]": [date(1, 1, 1), date(1582, 10, 10), None],
    "timestamp[us]": [
        datetime(1969, 12, 31, 23, 59, 59, 999990),
        datetime(2024, 4, 1),
        None,
    ],
}
EDGE_CASE_CSV_FIELDS = [
    "",
    '""',
    "x",
    '"a, b"',
    '" ,\xa0y"',
    '"q""q"',
    "1/2/2024",
    "02/29/2023",
]
EDGE_CASE_DEPENDENCIES = [
    "dept -> dept",
    "dept, dept ->> dept, dean",
    "\xa0",
    "dept ->>> dean",
    "dean,->dept",
]
PRESERVED_COLUMNS = {"change_id", "op", "changed_at", "arrived_at", "staff_id"}


def _transform_tables(source_dir, folder, transform):
    """Apply ``transform(name, schema, rows)`` to each table and write it as three Parquet files."""
    for name in registrar.SCHEMAS:
        source = pyarrow.parquet.read_table(f"{source_dir}/{name}.parquet")
        rows = transform(name, source.schema, source.to_pylist())
        (folder / f"{name}.parquet").mkdir()
        for i in range(3):
            part = pyarrow.Table.from_pylist(rows[i::3], source.schema)
            pyarrow.parquet.write_table(
                part, folder / f"{name}.parquet" / f"part-{i}.parquet"
            )
    return str(folder)


def write_messy(source_dir, folder):
    """Write shuffled tables with extra nulls and one row duplicated to a third of the table."""
    rng = random.Random(7)

    def corrupt_rows(name, _, rows):
        for column in CORRUPTED_COLUMNS.get(name, []):
            for row in rng.sample(rows, 2 + len(rows) // 30):
                row[column] = None
        if name in TABLES_WITH_DUPLICATES:
            rows += [rng.choice(rows)] * (len(rows) // 2)
        return rng.sample(rows, len(rows))

    return _transform_tables(source_dir, folder, corrupt_rows)


def write_odd(source_dir, folder):
    """Write small tables sampled from a few edge-case values, so ties and matches are common."""
    rng = random.Random(11)

    def inject_edge_cases(name, schema, rows):
        if name == "dependency_lines":
            lines = enumerate(EDGE_CASE_DEPENDENCIES, start=100)
            return rows + [
                dict(zip(schema.names, (i, "faculty", text))) for i, text in lines
            ]
        rows = rows[:24]
        for row in rows:
            if name == "export_lines":
                fields = [
                    rng.choice(["1", '"02"', "x"]),
                    *rng.choices(EDGE_CASE_CSV_FIELDS, k=8),
                ]
                row["line_text"] = ",".join(fields)
            elif name not in ("student_profiles", "reviewed_cells"):
                preserved = PRESERVED_COLUMNS | (
                    {"student_id"} if name == "tutoring" else set()
                )
                to_replace = [field for field in schema if field.name not in preserved]
                row.update(
                    {
                        f.name: rng.choice(EDGE_CASE_VALUES[str(f.type)])
                        for f in to_replace
                    }
                )
        if name == "enrollment_changes":
            # Redelivered events with the same change_id must have identical payloads.
            changes_by_id = {row["change_id"]: row for row in rows}
            return [changes_by_id[row["change_id"]] for row in rows]
        return rows

    return _transform_tables(source_dir, folder, inject_edge_cases)
