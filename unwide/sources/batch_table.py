"""Parquet tables that are updated incrementally, with each batch applied exactly once."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from unwide.functions.columns import cols, fingerprint
from unwide.model import Columns
from unwide.operators.skew import null_safe_join
from unwide.runtime import estimated_bytes, fits_broadcast, stage_to_disk
from unwide.sources.files import Folder
from unwide.sources.outputs import write_once

Transform = Callable[[DataFrame], DataFrame]

# A keyed table is compacted before a read would have to merge more folders than this.
MAX_LIVE_FOLDERS = 16

# Target bucket size. A MergedTable increases its bucket count to stay below it.
BUCKET_BYTES = 128 * 1024 * 1024

# Approximate size of the bucket slice merged by one task. It expands about 10x when decoded to sort.
SLICE_BYTES = 8 * 1024 * 1024

_COMMITS = "_commits"
_BUCKET, _SLICE = "__bucket", "__slice"
_DIGITS = 12


@dataclass(frozen=True)
class UpsertSpec:
    """The merge key and merge function for upserts. Each batch must have one row per ``key``.

    ``combine`` reduces a key's rows from multiple batches to one row. It may be omitted if keys
    never repeat. Any column outside the table's schema is derived from the key, and including it in
    the grouping avoids a shuffle.
    """

    key: Columns
    combine: Transform | None = None

    def updated(self, base_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        """Return the result of upserting ``updates_df`` into ``base_df``."""
        if not self.combine:
            return base_df.unionByName(updates_df)
        if not fits_broadcast(updates_df):
            return self.combine(base_df.unionByName(updates_df))
        # The updates are small enough to broadcast, so unmatched rows need no shuffle.
        matched_df = null_safe_join(base_df, updates_df, self.key, "left_semi")
        unmatched_df = null_safe_join(base_df, updates_df, self.key, "left_anti")
        return unmatched_df.unionByName(
            self.combine(matched_df.unionByName(updates_df))
        )


class BatchTable:
    """A merge-on-read table that writes each batch to its own folder and commits it with a marker.

    Replayed batches are skipped, and partially written batches are never read. Write cost is
    proportional to batch size: batches are merged on read, and compacted into a new snapshot once
    there are too many or their total size reaches that of the last snapshot. Concurrent writers are
    not supported.

    Args:
        schema: The schema of the stored rows.
        keyed: The upsert specification. If omitted, the table is append-only.
        view: A transform applied to the merged rows on read, e.g. to filter out deleted keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keyed: UpsertSpec | None = None,
        view: Transform | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema
        self.keyed = keyed
        self.view = view
        self._committed: list[str] = []

    def _commits(self) -> list[str]:
        # Commit markers are append-only, so their count shows whether the cached list is stale.
        if self.folder.count_entries(_COMMITS) != len(self._committed):
            self._committed = self.folder.entries(_COMMITS)
        return self._committed

    def _live_folders(self) -> list[str]:
        """Return the latest snapshot and subsequent batches, or all batches if there is no snapshot."""
        commits = self._commits()
        snapshot_indices = [i for i, name in enumerate(commits) if "-snapshot" in name]
        return commits[max(snapshot_indices, default=0) :]

    def next_batch(self) -> int:
        """Return the batch number after the last committed one, or 0 if there are no commits."""
        commits = self._commits()
        return int(commits[-1][:_DIGITS]) + 1 if commits else 0

    def append(self, rows: DataFrame, batch_id: int | str | None = None) -> bool:
        """Apply a batch idempotently and return whether it was new.

        ``batch_id`` is either a monotonically increasing number or an alphanumeric name.
        """
        batch_number, suffix = self.next_batch(), "batch"
        if isinstance(batch_id, str):
            suffix = f"batch-{batch_id}"
            if any(
                name.partition(".")[0][_DIGITS + 1 :] == suffix
                for name in self._commits()
            ):
                return False
        elif batch_id is not None:
            if batch_id < batch_number:
                return False
            batch_number = batch_id
        self._store(
            rows, self.folder.unused_name(f"{batch_number:0{_DIGITS}d}-{suffix}")
        )
        return True

    def _store(self, rows: DataFrame, name: str) -> None:
        rows.write.parquet(self.folder.child(name))
        self._commit(name)
        if self.keyed and len(live_folders := self._live_folders()) > 1:
            base_size, *delta_sizes = map(self.folder.size, live_folders)
            if sum(delta_sizes) >= base_size or len(live_folders) > MAX_LIVE_FOLDERS:
                snapshot = self.folder.unused_name(f"{name[:_DIGITS]}-snapshot")
                self._current_rows().write.parquet(self.folder.child(snapshot))
                self._commit(snapshot)

    def _commit(self, name: str, metadata: str = "") -> None:
        self.folder.publish(f"{_COMMITS}/{name}", metadata)
        self._committed.append(name)

    def _load(self, folders: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *map(self.folder.child, folders)
        )

    def _current_rows(self) -> DataFrame:
        live_folders = self._live_folders()
        if not self.keyed or len(live_folders) < 2:
            return self._load(live_folders)
        return self.keyed.updated(
            self._load(live_folders[:1]), self._load(live_folders[1:])
        )

    def read(self) -> DataFrame:
        """Read the table as of its last committed batch."""
        return self.view(self._current_rows()) if self.view else self._current_rows()

    def export(self) -> DataFrame:
        """Export the result of ``read`` as plain Parquet to ``<last batch>-plain`` and read it back."""
        df = self.read()
        name = f"{self.next_batch() - 1:0{_DIGITS}d}-plain"
        path = write_once(self.folder, name, df.write.parquet)
        return self.spark.read.schema(df.schema).parquet(path)


class MergedTable(BatchTable):
    """A copy-on-write keyed table that merges each batch on write, so reads are plain scans.

    Rows are bucketed by key hash. A batch rewrites only the affected buckets, and its commit marker
    lists the current folder of every bucket.
    """

    def _buckets(self) -> list[str | None]:
        commits = self._commits()
        return (
            json.loads(self.folder.read_text(f"{_COMMITS}/{commits[-1]}"))
            if commits
            else []
        )

    def _current_rows(self) -> DataFrame:
        return self._load([folder for folder in self._buckets() if folder])

    def _bucket_of(self, n_buckets: int) -> Column:
        return F.pmod(fingerprint(cols(self.keyed.key)), F.lit(n_buckets))

    def _merged(
        self, base_df: DataFrame, rows: DataFrame, n_buckets: int, n_rewritten: int
    ) -> DataFrame:
        """Merge the rows of the ``n_rewritten`` buckets being rewritten, one task per bucket slice."""
        if n_buckets == 1 and not self._commits():
            return rows
        if n_buckets == 1 and fits_broadcast(rows):
            return self.keyed.updated(base_df, rows)
        n_rewritten = max(n_rewritten, 1)
        slices_per_bucket = 1 + (estimated_bytes(base_df) + estimated_bytes(rows)) // (
            n_rewritten * SLICE_BYTES
        )
        n_slices = n_buckets * slices_per_bucket

        def repartition_by_slice(df: DataFrame) -> DataFrame:
            with_slice_df = df.withColumn(_SLICE, self._bucket_of(n_slices).cast("int"))
            return with_slice_df.repartitionById(n_slices, F.col(_SLICE))

        union_df = base_df.unionByName(rows)
        if not (self.keyed.combine and self._commits()):
            return repartition_by_slice(union_df).drop(_SLICE)
        merged_df = self.keyed.combine(repartition_by_slice(union_df))
        # A combine function that groups only by the key adds its own shuffle, so repartition after it.
        if _SLICE not in merged_df.columns:
            merged_df = repartition_by_slice(self.keyed.combine(union_df))
        return merged_df.drop(_SLICE)

    def _store(self, rows: DataFrame, name: str) -> None:
        rows, buckets, base_df = (
            stage_to_disk(rows),
            self._buckets(),
            self._current_rows(),
        )
        min_buckets = (
            1 + (estimated_bytes(base_df) + estimated_bytes(rows)) // BUCKET_BYTES
        )
        if min_buckets > len(buckets):
            buckets = [None] * (1 << (min_buckets - 1).bit_length())
        else:
            affected_buckets = set(
                rows.agg(F.collect_set(self._bucket_of(len(buckets)))).first()[0]
            )
            base_df = self._load([buckets[i] for i in affected_buckets if buckets[i]])
            buckets = [
                None if i in affected_buckets else folder
                for i, folder in enumerate(buckets)
            ]
        merged_df = self._merged(base_df, rows, len(buckets), buckets.count(None))
        merged_df = merged_df.withColumn(_BUCKET, self._bucket_of(len(buckets)))
        merged_df.write.parquet(self.folder.child(name), partitionBy=_BUCKET)
        for entry in self.folder.entries(name):
            if entry.startswith(_BUCKET):
                buckets[int(entry.partition("=")[2])] = f"{name}/{entry}"
        self._commit(name, json.dumps(buckets))
