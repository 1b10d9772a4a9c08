"""End-to-end workflows that normalize a table, write and verify the result, and generate DDL."""

from __future__ import annotations

import json
import logging
from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType

from unwide.functions.columns import cols, columns_of_type
from unwide.functions.digests import digest
from unwide.model import (
    Declarations,
    Decomposition,
    Finding,
    NormalForm,
    VerificationFailed,
)
from unwide.operators.checks import highest_normal_form
from unwide.operators.compare import compare_relations
from unwide.operators.flatten import multivalued_columns
from unwide.operators.foreign_keys import check_foreign_keys
from unwide.operators.join_counts import join_size, join_size_with_duplicates
from unwide.operators.stacking import union_all
from unwide.plans.evidence import TableStatistics
from unwide.plans.normalize import normalize
from unwide.runtime import ensure_parallelism, stage_to_disk, run_concurrently
from unwide.sources.csv import CsvLayout
from unwide.sources.ddl import create_schema
from unwide.sources.outputs import write_outputs
from unwide.sources.table_store import TableStore

SCHEMA_FILE = "schema.sql"
REPORT_FILE = "report.json"

# Up to this many integer or date columns compress to a smaller size than their digest.
_MAX_PLAIN_COLUMNS = 3

log = logging.getLogger(__name__)


def normalize_and_store(
    df: DataFrame,
    declared: Declarations,
    target: NormalForm | int | str,
    path: str,
    format: str = "parquet",
    on_violation: str = "skip",
    report_highest_form: bool = False,
    **options,
) -> TableStore:
    """Normalize ``df`` and write its tables, ``schema.sql`` and ``report.json`` under ``path``.

    The report records which declarations the data violates, which dependencies no single table
    preserves, whether the input already met the target normal form, and the results of reading back
    and verifying the stored tables. It is written last, so it also marks the run as complete. To
    resume an interrupted run, call this again with the same arguments. Extra ``options`` are passed
    to ``normalize``.
    """
    target = NormalForm.parse(target)
    result = normalize(
        df, target, **vars(declared), on_violation=on_violation, **options
    )
    store = TableStore(df.sparkSession, path)
    store.write(result, format)
    report = {
        "target": target.label,
        "already_met": result.already_met,
        "unpreserved": [str(fd) for fd in result.unpreserved],
        **verify_store(store, result),
    }
    if report_highest_form:
        report["input"] = highest_normal_form(df, **vars(declared)).first().asDict()
    return publish_schema(store, result.findings, report)


def publish_schema(
    store: TableStore, findings: Iterable[Finding], report: dict
) -> TableStore:
    """Log violated declarations and write ``schema.sql`` and ``report.json`` to complete a run."""
    declarations = []
    for finding in findings:
        declarations.append(finding.as_dict())
        if not finding.holds:
            log.warning("%s", finding)
    store.folder.publish(SCHEMA_FILE, create_schema(store.entries()))
    report_json = json.dumps({"declarations": declarations, **report}, indent=2)
    store.folder.publish(REPORT_FILE, report_json + "\n")
    return store


def check_stored_keys(store: TableStore) -> dict:
    """Return primary key statistics and foreign key check results for the stored tables."""
    fk_results = check_foreign_keys(store.read()).collect()
    return {
        "tables": {
            name: {
                "n_rows": e.n_rows,
                "n_keys": e.n_keys,
                "null_key_rows": e.null_key_rows,
            }
            for name, e in store.entries().items()
        },
        "foreign_keys": [row.asDict() for row in sorted(fk_results)],
    }


def verify_store(store: TableStore, plan: Decomposition) -> dict:
    """Run ``check_stored_keys`` and verify the tables' join is lossless without materializing it.

    If every table equals its projection of the input, their join contains every input row. If the
    row counts also match, the join has no spurious rows. Key violations come from the source data
    and are only reported. Raises ``VerificationFailed`` if the join does not match the input.
    """
    entries = store.entries()
    stored = store.read().frames
    largest_first = [
        stored[name] for name in sorted(entries, key=lambda n: -entries[n].n_rows)
    ]

    def get_expected_rows(name: str) -> DataFrame:
        table = plan[name].df
        return plan.rows_of(tuple(table.columns)) if plan.rows_of else table

    diff_counts, joined_rows, input_rows, key_report = run_concurrently(
        store.spark,
        lambda: _count_differences(
            (get_expected_rows(name), df) for name, df in stored.items()
        ),
        lambda: int(join_size_with_duplicates(largest_first).first().joined_rows),
        lambda: plan.source_rows
        or TableStatistics(plan.source).count(plan.source.columns),
        lambda: check_stored_keys(store),
    )
    if any(diff_counts.values()) or joined_rows != input_rows:
        # Duplicates can only inflate the count, so recount without them only if a check fails.
        joined_rows = int(join_size(largest_first).first().joined_rows)
    rejoin_stats = {**diff_counts, "input_rows": input_rows, "joined_rows": joined_rows}
    if any(diff_counts.values()) or joined_rows != input_rows:
        raise VerificationFailed(
            f"the tables in {store.folder.path} don't rejoin: {rejoin_stats}"
        )
    return {"rejoin": rejoin_stats, **key_report}


def _count_differences(pairs: Iterable[tuple[DataFrame, DataFrame]]) -> dict[str, int]:
    """Count the missing and extra rows across all (expected, actual) table pairs."""
    sides = ("missing_table_rows", "extra_table_rows")

    def compare_pair(pair: tuple[DataFrame, DataFrame]) -> DataFrame:
        columns = pair[0].columns
        plain_columns = columns_of_type(pair[0], IntegralType, DateType)
        skip_digest = len(plain_columns) == len(columns) <= _MAX_PLAIN_COLUMNS
        projections = [
            df.select(cols(columns) if skip_digest else digest(df, columns))
            for df in pair
        ]
        aliases = [f"cell{i}" for i in range(len(projections[0].columns))]
        return compare_relations(
            *[df.toDF(*aliases) for df in projections], sides
        ).select("side")

    diff_df = union_all(map(compare_pair, pairs))
    return (
        diff_df.agg(*[F.count_if(F.col("side") == s).alias(s) for s in sides])
        .first()
        .asDict()
    )


def read_report(store: TableStore) -> dict:
    """Read the report written by ``normalize_and_store``."""
    return json.loads(store.folder.read_text(REPORT_FILE))


def normalize_csv_lines(
    lines: DataFrame,
    layout: CsvLayout,
    declared: Declarations,
    target: NormalForm | int | str,
    path: str,
    detect_lists: bool = False,
    **options,
) -> TableStore:
    """Run ``normalize_and_store`` on raw CSV lines, writing invalid lines to ``quarantine``.

    With ``detect_lists``, a column containing a comma in any valid line is treated as multivalued.
    """
    parsed = stage_to_disk(layout.parse(ensure_parallelism(lines)))
    valid_df = layout.accepted(parsed)
    write_outputs(path, {"quarantine": layout.rejected(parsed)})
    if detect_lists:
        declared = replace(declared, multivalued=multivalued_columns(valid_df))
    return normalize_and_store(valid_df, declared, target, path, **options)
