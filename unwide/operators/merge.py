"""Apply upserts and deletes from a denormalized change feed to normalized tables.

Every record is stored with its ordering columns, and deletes are stored as tombstones. A merge just
keeps the latest record per key, so it tolerates late, duplicate and out-of-order changes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unwide.functions.columns import col, cols, has_null, require_columns
from unwide.model import Columns, without

_ORDERING_COLUMNS = ("__from_feed", "__at", "__sequence")
_DELETED = "__deleted"


@dataclass(frozen=True)
class ChangeFeed:
    """Metadata column names and operation values of a change data capture (CDC) feed."""

    change_id: str = "change_id"
    op: str = "op"
    changed_at: str = "changed_at"
    arrived_at: str = "arrived_at"
    upsert: str = "upsert"
    delete: str = "delete"

    def upserts(self, changes_df: DataFrame) -> DataFrame:
        """Return the changes that insert or update a row."""
        return changes_df.filter(col(self.op) == self.upsert)

    def rejects(self, changes_df: DataFrame) -> DataFrame:
        """Return the changes with a null or unknown operation."""
        return changes_df.filter(
            col(self.op).isNull() | ~col(self.op).isin(self.upsert, self.delete)
        )


@dataclass(frozen=True)
class MergeTarget:
    """A normalized target table populated from denormalized rows.

    Deletes are opt-in because deleting a relationship usually should not delete its entities.
    """

    key: Columns
    columns: Columns
    takes_deletes: bool = False

    def from_snapshot(self, df: DataFrame, time_column: str) -> DataFrame:
        """Return the latest snapshot record per key. Change feed records always take precedence."""
        require_columns(df, [time_column])
        return self._records(df, False, col(time_column), F.lit(None), F.lit(False))

    def from_changes(self, changes_df: DataFrame, feed: ChangeFeed) -> DataFrame:
        """Return the latest record per key in a change batch, by timestamp and then change ID."""
        require_columns(changes_df, [feed.op, feed.changed_at, feed.change_id])
        ops = [feed.upsert, feed.delete] if self.takes_deletes else [feed.upsert]
        filtered_df = changes_df.filter(col(feed.op).isin(ops))
        is_deleted = col(feed.op) == feed.delete
        return self._records(
            filtered_df, True, col(feed.changed_at), col(feed.change_id), is_deleted
        )

    def _records(
        self,
        df: DataFrame,
        from_feed: bool,
        timestamp: Column,
        sequence: Column,
        is_deleted: Column,
    ) -> DataFrame:
        require_columns(df, self.key, self.columns)
        ordering_exprs = (
            F.lit(from_feed),
            timestamp.cast("timestamp_ntz"),
            sequence.cast("bigint"),
        )
        records_df = df.filter(~has_null(self.key)).select(
            *cols(self.key + self.columns),
            *[
                expr.alias(name)
                for name, expr in zip(_ORDERING_COLUMNS, ordering_exprs)
            ],
            is_deleted.alias(_DELETED),
        )
        return self.winners(records_df)

    def winners(self, records_df: DataFrame) -> DataFrame:
        """Return the latest full record per key, breaking ties by the highest column values.

        Extra columns are added to the grouping key, so input already partitioned by one of them is
        not shuffled.
        """
        ordering_cols = (*_ORDERING_COLUMNS, *self.columns, _DELETED)
        group_cols = cols(
            self.key + without(records_df.columns, self.key + ordering_cols)
        )
        latest_record = F.max(F.struct(*cols(ordering_cols))).alias("__best")
        return (
            records_df.groupBy(*group_cols)
            .agg(latest_record)
            .select(*group_cols, "__best.*")
        )

    def live_rows(self, latest_df: DataFrame) -> DataFrame:
        """Return the user-facing table, excluding tombstones and metadata columns."""
        return latest_df.filter(~F.col(_DELETED)).select(*cols(self.key + self.columns))
