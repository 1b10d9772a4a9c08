"""Workflows that prepare stored tables for loading into a database and keep them up to date."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unwide.functions.columns import cols
from unwide.functions.digests import table_digest
from unwide.model import ColumnNames, ForeignKey, Relation, VerificationFailed, names
from unwide.operators.foreign_keys import (
    Link,
    check_foreign_keys,
    flag_foreign_key_violations,
)
from unwide.operators.merge import ChangeFeed, MergeTarget
from unwide.operators.stacking import labeled_union
from unwide.operators.surrogates import build_key_lookup, new_surrogate_keys, rekey
from unwide.runtime import parallel_map, run_concurrently
from unwide.sources.batch_table import BatchTable, UpsertSpec, MergedTable
from unwide.sources.outputs import claim_folder, write_outputs
from unwide.sources.table_store import TableStore

REKEYED_TABLE = "rekeyed_table"


def merge_changes(
    snapshot: DataFrame,
    time_column: str,
    batches: Sequence[DataFrame],
    targets: Mapping[str, MergeTarget],
    path: str,
    feed: ChangeFeed = ChangeFeed(),
) -> dict[str, MergedTable]:
    """Load the ``targets`` from a wide ``snapshot``, then merge each batch of changes into them.

    Changes with an unknown operation are written to ``quarantine``. Batches are identified by a
    content digest, so rerunning the same call resumes an interrupted run, and later calls apply
    only new batches. The snapshot must not change between calls.
    """
    spark = snapshot.sparkSession
    _, *batch_ids = run_concurrently(
        spark,
        lambda: claim_folder(path, snapshot),
        *(partial(table_digest, batch) for batch in batches),
    )

    def merge_into_target(name: str) -> MergedTable:
        target = targets[name]
        initial_df = target.from_snapshot(snapshot, time_column)
        spec = UpsertSpec(target.key, target.winners)
        table = MergedTable(
            spark, f"{path}/{name}", initial_df.schema, spec, target.live_rows
        )
        table.append(initial_df, 0)
        for batch_id, batch in zip(batch_ids, batches):
            table.append(target.from_changes(batch, feed), batch_id)
        return table

    def quarantine_rejects() -> None:
        for batch_id, batch in zip(batch_ids, batches):
            quarantine = BatchTable(spark, f"{path}/quarantine", batch.schema)
            quarantine.append(feed.rejects(batch).subtract(quarantine.read()), batch_id)

    merge_tasks = (partial(merge_into_target, name) for name in targets)
    return dict(zip(targets, run_concurrently(spark, *merge_tasks, quarantine_rejects)))


def rekey_and_store(
    df: DataFrame, key_names: Mapping[str, str], path: str
) -> TableStore:
    """Replace columns of ``df`` with surrogate keys, deduplicate, and write ``rekeyed_table``.

    ``key_names`` maps each column to replace to the name of its integer surrogate key. The lookup
    table ``<key name>_table`` maps keys back to their original values, and every stored key is
    validated against it.
    """
    store = TableStore(df.sparkSession, path)
    fks = {
        name: ForeignKey((key,), f"{key}_table", (key,))
        for name, key in key_names.items()
    }

    def write_lookup(column: str) -> None:
        lookup_df = build_key_lookup(df, column, key_names[column])
        store.write({fks[column].parent: Relation(lookup_df, fks[column].columns)})

    existing = store.entries()
    parallel_map(
        store.spark, write_lookup, [c for c in fks if fks[c].parent not in existing]
    )
    lookups = store.read()
    rekeyed_df = rekey(
        df, {column: lookups[fk.parent].df for column, fk in fks.items()}
    )
    table = Relation(
        rekeyed_df.distinct(), names(rekeyed_df.columns), tuple(fks.values())
    )
    store.write({REKEYED_TABLE: table})

    violations = (
        check_foreign_keys(store.read())
        .filter("orphan_rows > null_orphan_rows")
        .collect()
    )
    if violations:
        raise VerificationFailed(
            f"keys are missing from their lookup tables: {violations}"
        )
    return store


class SurrogateKeyRegistry:
    """A persistent, append-only table of surrogate keys, so that keys are never reassigned.

    On first use it is seeded from ``initial`` using ``build_key_lookup``. Keys added later are
    flagged ``is_new``. Only one run may extend it at a time.
    """

    def __init__(
        self, initial: DataFrame, natural_key: ColumnNames, name: str, path: str
    ):
        key = F.lit(None).cast("bigint").alias(name)
        schema = initial.select(
            key, *cols(names(natural_key)), F.lit(False).alias("is_new")
        ).schema
        self._table = BatchTable(initial.sparkSession, path, schema)
        if self._table.next_batch() == 0:
            self._append(build_key_lookup(initial, natural_key, name), is_new=False)

    def _append(self, keys_df: DataFrame, is_new: bool) -> None:
        self._table.append(keys_df.withColumn("is_new", F.lit(is_new)))

    def extend(self, incoming_df: DataFrame, order_by: ColumnNames) -> None:
        """Assign the next surrogate keys to unregistered natural keys in ``incoming_df``."""
        new_keys_df = new_surrogate_keys(
            self.read().drop("is_new"), incoming_df, order_by
        )
        if not new_keys_df.isEmpty():
            self._append(new_keys_df, is_new=True)

    def read(self) -> DataFrame:
        """Return all keys assigned so far."""
        return self._table.read()


class OrphanCascade:
    """Quarantines orphan rows table by table, parents first, so that removals cascade."""

    def __init__(self, path: str):
        self.path = path
        self._outcomes: dict[str, DataFrame] = {}

    def sift(self, name: str, df: DataFrame, **links: Link) -> DataFrame:
        """Write ``df`` partitioned by outcome and return the valid rows for checking child tables.

        A row's ``outcome`` is the first foreign key in ``links`` that it violates, or ``kept``. All
        ``outcome=<outcome>`` partitions are written in a single pass, so the joins run only once.
        """
        flagged = flag_foreign_key_violations(df, links, "outcome")
        labeled = flagged.withColumn(
            "outcome", F.coalesce(F.get("outcome", 0), F.lit("kept"))
        )
        stored = write_outputs(self.path, {name: labeled}, partition_by="outcome")[name]
        self._outcomes[name] = stored.select("outcome")
        return stored.filter(F.col("outcome") == "kept").drop("outcome")

    def outcomes(self) -> DataFrame:
        """Return the stored row count (``n_rows``) per table and outcome."""
        outcomes_df = labeled_union("relation_name", self._outcomes)
        return outcomes_df.groupBy("relation_name", "outcome").agg(
            F.count("*").alias("n_rows")
        )
