"""Streaming jobs that load normalized tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from unwide.model import ColumnNames, without
from unwide.operators.flatten import explode_with_positions
from unwide.operators.merge import ChangeFeed, MergeTarget
from unwide.sources.batch_table import UpsertSpec, MergedTable
from unwide.sources.csv import CsvLayout
from unwide.streaming.table_stream import TableStream


def flatten_csv_stream(
    lines: DataFrame, layout: CsvLayout, multivalued: ColumnNames, path: str
) -> TableStream:
    """Append exploded rows from valid CSV lines to ``flat`` and invalid lines to ``quarantine``."""
    metadata_columns = without(lines.columns, ["line_text"])
    return (
        TableStream(layout.parse(lines), path)
        .feed(
            "flat",
            lambda parsed: explode_with_positions(
                layout.accepted(parsed, metadata_columns), multivalued
            ),
        )
        .feed("quarantine", layout.rejected)
    )


def upsert_stream(
    changes: DataFrame,
    targets: Mapping[str, MergeTarget],
    path: str,
    feed: ChangeFeed = ChangeFeed(),
) -> TableStream:
    """Upsert changes into each target table, sending unknown operations to ``quarantine``.

    Each key's rank is stored in the tables themselves, so the stream is stateless.
    """
    stream = TableStream(changes, path)
    for name, target in targets.items():
        to_records = partial(target.from_changes, feed=feed)
        stream.feed(
            name,
            to_records,
            UpsertSpec(target.key, target.winners),
            target.live_rows,
            MergedTable,
        )
    return stream.feed(
        "quarantine", feed.rejects, view=lambda rejected_df: rejected_df.distinct()
    )
