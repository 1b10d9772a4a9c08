"""CSV I/O: lossless table round trips and line-by-line parsing of exports with malformed records."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from unwide.functions.columns import all_of, any_of, col, cols, require_columns
from unwide.functions.csv_records import unquote_field, parse_record_fields
from unwide.functions.text import EXACT_TIME_FORMATS
from unwide.functions.values import is_identifier, parse_month_day_year
from unwide.model import Columns, without
from unwide.operators.profile import cast_to_profiled_types
from unwide.runtime import stage_to_disk

STATUS = "line_status"
OK = "ok"

# RFC 4180 escapes quotes by doubling. By default Spark uses a backslash and drops a NUL before a quote.
_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "encoding": "UTF-8",
}

# Quoted line breaks make a file unsplittable. Each file is read by a single task, so cap its size.
ROWS_PER_FILE = 1_000_000

_PADDING = StructField("__padding", StringType())


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | str | None = None,
    as_text: bool = False,
    multi_line: bool | None = None,
) -> DataFrame:
    """Read arbitrary CSV files with a header row, parsing them once. Empty fields become null.

    With ``schema``, a header mismatch or a value that is invalid for its type fails the job. Without
    it, each column is cast to the first type that fits all its values losslessly, as in
    ``profile_types``, unless ``as_text`` is set to keep the raw strings.

    Large files are split across tasks unless quoted fields contain line breaks, which requires one
    task per file. ``multi_line`` specifies whether they do; by default a quick scan detects it.
    """
    if multi_line is None:
        has_unbalanced_quotes = F.regexp_count("value", F.lit('"')) % 2 == 1
        multi_line = not spark.read.text(path).filter(has_unbalanced_quotes).isEmpty()
    reader = spark.read.options(**_DIALECT, mode="FAILFAST", enforceSchema=False)
    parsed_df = stage_to_disk(reader.csv(path, schema=schema, multiLine=multi_line))
    return (
        parsed_df
        if as_text or schema is not None
        else cast_to_profiled_types(parsed_df)
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new folder as CSV with headers, for a round trip via ``read_written_csv``.

    Nulls are written as empty fields and empty strings as ``""``. A single-column table is padded
    with an empty column, since its nulls would otherwise be blank lines, which readers skip.
    """
    if len(df.columns) == 1:
        df = df.withColumn(_PADDING.name, F.lit(None).cast(_PADDING.dataType))
    df.write.options(
        **_DIALECT, **EXACT_TIME_FORMATS, maxRecordsPerFile=ROWS_PER_FILE
    ).csv(
        path,
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_written_csv(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the output of ``write_csv``. A header that doesn't match ``schema`` fails the job."""
    fields = (StructType.fromDDL(schema) if isinstance(schema, str) else schema).fields
    # Spark reads an unquoted empty field as nullValue. A unique sentinel keeps "" from becoming null.
    df = spark.read.options(**_DIALECT, **EXACT_TIME_FORMATS).csv(
        path,
        schema=StructType(fields if len(fields) > 1 else [*fields, _PADDING]),
        multiLine=True,
        lineSep="\n",
        nullValue=uuid.uuid4().hex,
        mode="FAILFAST",
        enforceSchema=False,
    )
    return df.drop(_PADDING.name)


@dataclass(frozen=True)
class CsvLayout:
    """The column layout of a CSV export. Identifiers must be digits; dates use ``M/d/yyyy``.

    ``lines_df`` is a batch or streaming DataFrame with ``line_no`` (1-based within each file) and
    ``line_text``. Any other columns, such as the file name, are passed through.
    """

    columns: Columns
    identifiers: Columns = ()
    dates: Columns = ()

    def require_header_order(self, lines_df: DataFrame) -> None:
        """Raise if a header has the expected columns out of order. Other mismatches are not checked."""
        text = F.regexp_replace("line_text", "^\ufeff", "")
        fields = parse_record_fields(text, len(self.columns))
        header = F.transform(fields, lambda field: F.trim(unquote_field(field))).alias(
            "header"
        )
        expected = F.lit(list(self.columns))
        has_same_names = F.sort_array("header") == F.sort_array(expected)
        is_reordered = has_same_names & (F.col("header") != expected)
        if (
            mismatch := lines_df.filter(F.col("line_no") == 1)
            .select(header)
            .filter(is_reordered)
            .first()
        ):
            raise ValueError(
                f"a header lists the columns as {mismatch.header}, not as {self.columns}"
            )

    def parse(self, lines_df: DataFrame, typed: bool = False) -> DataFrame:
        """Parse each non-header line, adding a ``line_status`` and, if it is ``ok``, the field values.

        The status is the first match among ``malformed``, ``bad_id``, ``bad_date`` and ``ok``.
        Unless ``typed`` is set, fields remain strings and dates are not validated.
        """
        require_columns(lines_df, ["line_no", "line_text"])
        date_columns = self.dates if typed else ()
        # Using explode instead of a plain projection stops Spark from reparsing the line per field.
        record = F.explode(
            F.array(parse_record_fields(F.col("line_text"), len(self.columns)))
        )
        fields_df = (
            lines_df.filter(F.col("line_no") != 1)
            .withColumn("__record", record)
            .withColumns(
                {
                    n: unquote_field(F.get("__record", i))
                    for i, n in enumerate(self.columns)
                }
            )
        )
        has_invalid_date = any_of(
            text.isNotNull() & parse_month_day_year(text).isNull()
            for text in cols(date_columns)
        )
        status = (
            F.when(F.col("__record").isNull(), "malformed")
            .when(~all_of(map(is_identifier, cols(self.identifiers))), "bad_id")
            .when(has_invalid_date, "bad_date")
            .otherwise(OK)
        )
        field_exprs = {name: col(name) for name in self.columns}
        field_exprs |= {
            name: col(name).try_cast("bigint") for name in self.identifiers if typed
        }
        field_exprs |= {name: parse_month_day_year(col(name)) for name in date_columns}
        return fields_df.withColumn(STATUS, status).select(
            *cols(lines_df.columns),
            STATUS,
            *[
                F.when(F.col(STATUS) == OK, expr).alias(name)
                for name, expr in field_exprs.items()
            ],
        )

    def accepted(self, parsed_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Return the valid lines, selecting any ``keep`` columns followed by the parsed fields."""
        return parsed_df.filter(F.col(STATUS) == OK).select(
            *cols([*keep, *self.columns])
        )

    def rejected(self, parsed_df: DataFrame) -> DataFrame:
        """Return the invalid lines with their raw text and status."""
        rejected_df = parsed_df.filter(F.col(STATUS) != OK)
        return rejected_df.select(*cols(without(parsed_df.columns, self.columns)))
