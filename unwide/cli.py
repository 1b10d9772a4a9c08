"""The command line: normalize, classify, audit or explore any table, or run a ready-made job."""

from __future__ import annotations

import argparse
import csv
import inspect
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from unwide.discovery.functional import discover_fds
from unwide.inference import group_by_determinant
from unwide.jobs import all_jobs
from unwide.model import JD, Columns, Declarations, NormalForm
from unwide.operators.checks import highest_normal_form
from unwide.operators.flatten import multivalued_columns, to_1nf
from unwide.operators.profile import cast_to_profiled_types
from unwide.runtime import scratch_space, stage_to_disk
from unwide.session import build_session
from unwide.sources import dependency_files
from unwide.sources.csv import CsvLayout, read_csv
from unwide.sources.files import Folder
from unwide.sources.lines import read_lines
from unwide.sources.outputs import claim_folder, write_outputs
from unwide.workflows.audit import audit_dependency_lines
from unwide.workflows.normalization import SCHEMA_FILE, normalize_and_store, read_report

_FORMATS = ("csv", "parquet", "orc", "json")
_RELATION = "input"


def _parse_column_list(text: str) -> Columns:
    return tuple(name.strip() for name in text.split(","))


def _parse_join_dependency(text: str) -> JD:
    return JD(map(_parse_column_list, text.split(";")))


def _build_parser() -> argparse.ArgumentParser:
    input_parser = argparse.ArgumentParser(add_help=False)
    input_parser.add_argument("input", help="file or folder with the table")
    input_parser.add_argument("--input-format", choices=_FORMATS, default="csv")
    input_parser.add_argument(
        "--columns",
        type=_parse_column_list,
        help="read CSV line by line under these names, and set damaged lines aside",
    )
    input_parser.add_argument(
        "--identifiers",
        type=_parse_column_list,
        default=(),
        help="--columns that must be digits",
    )
    input_parser.add_argument(
        "--infer-types",
        action="store_true",
        help="convert text that is all numbers or all dates",
    )

    dependency_parser = argparse.ArgumentParser(add_help=False)
    dependency_parser.add_argument(
        "--dependencies",
        nargs="+",
        default=[],
        help="files of lines like 'A, B -> C' or 'A ->> B'",
    )

    declaration_parser = argparse.ArgumentParser(
        add_help=False, parents=[dependency_parser]
    )
    declaration_parser.add_argument(
        "--key",
        type=_parse_column_list,
        action="append",
        required=True,
        help="once per candidate key",
    )
    declaration_parser.add_argument(
        "--jd",
        type=_parse_join_dependency,
        action="append",
        default=[],
        help="such as 'a,b;b,c;a,c'",
    )
    list_options = declaration_parser.add_mutually_exclusive_group()
    list_options.add_argument(
        "--lists", type=_parse_column_list, default=(), help="columns with comma lists"
    )
    list_options.add_argument(
        "--detect-lists", action="store_true", help="take any comma for a list"
    )

    parser = argparse.ArgumentParser(prog="unwide", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, parents=parents, help=handler.__doc__)
        subparser.set_defaults(run=handler)
        return subparser

    normalize_parser = add_command(
        "normalize", _normalize, input_parser, declaration_parser
    )
    normalize_parser.add_argument(
        "--target", type=NormalForm.parse, required=True, help="1 to 5, or B"
    )
    normalize_parser.add_argument(
        "--output", required=True, help="folder for the tables and the report"
    )
    normalize_parser.add_argument(
        "--output-format", choices=_FORMATS, default="parquet"
    )
    normalize_parser.add_argument(
        "--strict", action="store_true", help="fail on a broken dependency"
    )
    normalize_parser.add_argument(
        "--highest-form", action="store_true", help="also classify the input"
    )

    add_command("highest-form", _report_highest_form, input_parser, declaration_parser)
    add_command("audit", _audit, input_parser, dependency_parser)
    add_command("discover", _discover, input_parser).add_argument(
        "--max-size", type=int
    )

    job_parser = add_command("job", _run_job)
    job_parser.add_argument(
        "name", choices=sorted(all_jobs()), metavar="name", help="%(choices)s"
    )
    job_parser.add_argument("data_dir", help="folder with the registrar's tables")
    job_parser.add_argument(
        "--output", help="folder for what the job stores, and for its result"
    )
    return parser


def _warn(message: str) -> None:
    print(message, file=sys.stderr)


def _print_rows(df: DataFrame) -> None:
    """Write all rows to standard output as CSV, fetching one partition at a time."""
    writer = csv.writer(sys.stdout, lineterminator="\n")
    writer.writerow(df.columns)
    writer.writerows(df.toLocalIterator())


def _read_table(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    df = _read_input(spark, args)
    return cast_to_profiled_types(df) if args.infer_types else df


def _read_input(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.input_format != "csv":
        df = spark.read.load(args.input, args.input_format)
    elif args.columns:
        return _read_malformed_csv(spark, args)
    else:
        df = read_csv(spark, args.input, as_text=True)
    if "output" in args:
        claim_folder(args.output, df)
    return df


def _read_malformed_csv(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    layout = CsvLayout(args.columns, args.identifiers)
    lines_df = read_lines(spark, args.input)
    layout.require_header_order(lines_df)
    parsed_df = layout.parse(lines_df)
    rejected_df = layout.rejected(parsed_df)
    if "output" in args:
        claim_folder(args.output, lines_df.drop("file_name"))
        rejected_df = write_outputs(args.output, {"quarantine": rejected_df})[
            "quarantine"
        ]
    if n_rejected := rejected_df.count():
        _warn(f"left out {n_rejected} damaged line(s)")
    return layout.accepted(parsed_df)


def _read_declarations(df: DataFrame, args: argparse.Namespace) -> Declarations:
    list_columns = multivalued_columns(df) if args.detect_lists else args.lists
    declarations = Declarations(
        args.key[0], jds=args.jd, multivalued=list_columns, other_keys=args.key[1:]
    )
    if not args.dependencies:
        return declarations
    lines_df = dependency_files.read_dependency_files(
        df.sparkSession, args.dependencies, _RELATION
    )
    parsed_df = dependency_files.parse_dependency_lines(
        lines_df, {_RELATION: to_1nf(df).columns}
    )
    ignored_df = dependency_files.ignored_lines(parsed_df).filter("status != 'blank'")
    if "output" in args:
        write_outputs(args.output, {"ignored_lines": ignored_df})
    for line in ignored_df.orderBy("line_id").toLocalIterator():
        _warn(f"ignored ({line.status}): {line.line_text.strip()}")
    return declarations.plus(
        dependency_files.declared_dependencies(parsed_df).get(_RELATION, ())
    )


def _format_normal_form_summary(result: dict) -> str:
    reason = (
        f" (blocked by: {'; '.join(result['blocked_by'])})"
        if result["blocked_by"]
        else ""
    )
    return f"Highest normal form of the input: {result['highest_form']}{reason}"


def _normalize(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store the table in a normal form and print its CREATE TABLE statements."""
    df = _read_table(spark, args)
    store = normalize_and_store(
        df,
        _read_declarations(df, args),
        args.target,
        args.output,
        args.output_format,
        on_violation="raise" if args.strict else "skip",
        report_highest_form=args.highest_form,
    )
    print(store.folder.read_text(SCHEMA_FILE))
    report = read_report(store)
    if report["already_met"]:
        print(f"-- The input was already in {report['target']}.")
    if args.highest_form:
        print(f"-- {_format_normal_form_summary(report['input'])}")


def _report_highest_form(spark: SparkSession, args: argparse.Namespace) -> None:
    """Tell the highest normal form that the table meets."""
    df = _read_table(spark, args)
    result_df = highest_normal_form(df, **vars(_read_declarations(df, args)))
    print(_format_normal_form_summary(result_df.first().asDict()))


def _audit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Check each line of the dependency files against the table, and fail if one is broken."""
    if not args.dependencies:
        raise ValueError("name the files to audit with --dependencies")
    lines_df = dependency_files.read_dependency_files(
        spark, args.dependencies, _RELATION
    )
    audit_df = audit_dependency_lines(lines_df, {_RELATION: _read_table(spark, args)})
    report_df = stage_to_disk(lines_df.drop("relation_name").join(audit_df, "line_id"))
    _print_rows(report_df.orderBy("line_id"))
    if n_violated := report_df.filter("status = 'broken'").count():
        raise ValueError(f"the data breaks {n_violated} line(s)")


def _discover(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the minimal functional dependencies of the table, as a dependency file."""
    for fd in group_by_determinant(
        discover_fds(_read_table(spark, args), max_size=args.max_size)
    ):
        print(fd)


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one of the registrar's jobs, and store or print its whole result."""
    job = all_jobs()[args.name]
    uses_out_dir = args.output and "out_dir" in inspect.signature(job).parameters
    result_df = (
        job(spark, args.data_dir, args.output)
        if uses_out_dir
        else job(spark, args.data_dir)
    )
    if not args.output:
        _print_rows(result_df)
        return
    folder = Folder(spark, args.output)
    path = folder.child(folder.unused_name("result")) if uses_out_dir else args.output
    result_df.write.parquet(path)
    print(f"The result is in {path}")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    try:
        with scratch_space(spark := build_session()):
            args.run(spark, args)
    except (ValueError, FileExistsError) as exc:
        _warn(f"error: {exc}")
        return 1
    return 0
