"""Streaming data quality checks that accept valid rows and quarantine the rest.

Redelivered rows are validated only once. They are identified by their ``dedup_key`` columns, which
are the only input columns kept in the stream's state.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unwide.functions.columns import col, cols, has_null, require_columns
from unwide.model import FD, ColumnNames, names
from unwide.operators.foreign_keys import Link, flag_foreign_key_violations
from unwide.operators.skew import lookup_join
from unwide.sources.batch_table import BatchTable, UpsertSpec
from unwide.streaming.arrivals import deduplicate_stream
from unwide.streaming.table_stream import TableStream


def quarantine_stream_orphans(
    stream: DataFrame,
    dedup_key: ColumnNames,
    foreign_keys: Mapping[str, Link],
    path: str,
) -> TableStream:
    """Append rows satisfying all ``foreign_keys`` to ``accepted`` and the rest to ``quarantine``.

    Quarantined rows list the foreign keys they violate in ``broken_links``.
    """
    is_valid = F.size("broken_links") == 0
    return (
        deduplicate_stream(stream, dedup_key, path)
        .then(
            lambda batch: flag_foreign_key_violations(
                batch, foreign_keys, "broken_links"
            )
        )
        .feed(
            "accepted",
            lambda flagged_df: flagged_df.filter(is_valid).drop("broken_links"),
        )
        .feed("quarantine", lambda flagged_df: flagged_df.filter(~is_valid))
    )


def enforce_fd(
    stream: DataFrame, dedup_key: ColumnNames, fd: FD, order_by: ColumnNames, path: str
) -> TableStream:
    """Reject rows whose dependent value differs from the first one seen for their determinant.

    Batches must arrive in ``order_by`` order; rows within a batch may be unordered. Each row gets a
    ``verdict``. Rows marked ``accepted`` or ``unchecked`` (a null on either side of ``fd``) go to
    the ``accepted`` table. Rows marked ``rejected`` go to ``quarantine`` with the ``expected``
    value. The first-seen values are stored in the ``fixed_values`` table.
    """
    require_columns(stream, fd.columns, names(order_by))
    if len(fd.dependents) != 1:
        raise ValueError("enforce one dependent at a time")
    dependent = col(fd.dependents[0])
    is_checkable = ~has_null(fd.columns)
    schema = stream.select(*cols(fd.lhs), dependent.alias("expected")).schema
    expected_table = BatchTable(stream.sparkSession, f"{path}/fixed_values", schema)

    def join_stored_values(batch: DataFrame) -> DataFrame:
        return lookup_join(
            batch,
            expected_table.read().withColumnRenamed("expected", "__stored"),
            fd.lhs,
        )

    def get_new_expected_values(batch: DataFrame) -> DataFrame:
        earliest = F.min(F.struct(*cols(names(order_by)), dependent.alias("__value")))[
            "__value"
        ]
        unmatched_df = batch.filter(is_checkable & F.isnull("__stored"))
        return unmatched_df.groupBy(*cols(fd.lhs)).agg(earliest.alias("expected"))

    def validate_rows(batch: DataFrame) -> DataFrame:
        expected = F.coalesce("__stored", "expected")
        violates_fd = is_checkable & (dependent != expected)
        verdict = (
            F.when(~is_checkable, "unchecked")
            .when(violates_fd, "rejected")
            .otherwise("accepted")
        )
        return lookup_join(batch, get_new_expected_values(batch), fd.lhs).select(
            *cols(stream.columns),
            verdict.alias("verdict"),
            F.when(violates_fd, expected).alias("expected"),
        )

    is_rejected = F.col("verdict") == "rejected"
    return (
        deduplicate_stream(stream, dedup_key, path)
        .then(join_stored_values)
        .feed("fixed_values", get_new_expected_values, UpsertSpec(fd.lhs))
        .feed(
            "accepted",
            lambda batch: validate_rows(batch).filter(~is_rejected).drop("expected"),
        )
        .feed("quarantine", lambda batch: validate_rows(batch).filter(is_rejected))
    )
