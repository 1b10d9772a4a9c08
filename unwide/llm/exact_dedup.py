"""Exact deduplication using a sharded cuckoo filter index that supports inserts and deletes."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from unwide.functions.columns import col
from unwide.llm.cuckoo import CuckooFilter
from unwide.llm.tables import join_lookup_table, shard_count, materialize, select_texts
from unwide.runtime import report_frame

# Each task holds one shard in memory: 8 bytes per stored digest, plus 2 to 4 for the filter.
DOCUMENTS_PER_SHARD = 2_000_000

# Documents are inserted in this many rounds, each pre-aggregated by digest before the shuffle. A
# shard therefore receives at most one row per digest per round, however many duplicates there are.
INSERT_ROUNDS = 16

_STORED, _DELETED = -1, -2
_FILTERS_SCHEMA = "shard long, slots binary, hits array<long>"
_KEYS_SCHEMA = "doc_id long, digest long, text_sha256 string"
_CONTENT_SCHEMA = "doc_id long, text string"


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents whose texts are identical after ASCII lowercasing.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the group's largest id),
    ``group_size``, ``kept`` and ``text_sha256`` of the lowercased text. Null and empty texts form
    one group, and texts are compared in full regardless of length. Duplicate rows each count toward
    ``group_size`` and all get the same result. Rows with a null id are dropped.
    """
    index = DigestIndex.empty(docs.sparkSession, expected_documents=docs.count())
    return index.insert(docs, id_col, text_col).duplicates()


@dataclass(frozen=True)
class DigestIndex:
    """Immutable index of a corpus. Each update returns a new index and leaves this one valid.

    ``filters`` holds one cuckoo filter per digest shard, along with the digests that hit the filter
    on insert. ``keys`` holds each document's digest, and ``content`` its text. Only texts whose
    digest hit a filter are ever shuffled.
    """

    shards: int
    filters: DataFrame
    keys: DataFrame
    content: DataFrame

    @classmethod
    def empty(cls, spark: SparkSession, expected_documents: int = 0) -> DigestIndex:
        """Create an empty index sized for ``expected_documents``. It grows as needed."""
        n_shards = shard_count(spark, expected_documents, DOCUMENTS_PER_SHARD)
        return cls(
            n_shards,
            *(
                report_frame(spark, [], ddl)
                for ddl in (_FILTERS_SCHEMA, _KEYS_SCHEMA, _CONTENT_SCHEMA)
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> DigestIndex:
        """Load an index written by ``save``."""
        schemas = {
            "filters": _FILTERS_SCHEMA,
            "keys": _KEYS_SCHEMA,
            "content": _CONTENT_SCHEMA,
        }
        tables = (
            spark.read.schema(ddl).parquet(f"{path}/{name}")
            for name, ddl in schemas.items()
        )
        return cls(spark.read.parquet(f"{path}/layout").first().shards, *tables)

    def save(self, path: str) -> None:
        """Save the index to a new directory, writing the layout last so partial saves can't load."""
        for name in ("filters", "keys", "content"):
            getattr(self, name).write.parquet(f"{path}/{name}")
        layout = report_frame(self.keys.sparkSession, [(self.shards,)], "shards long")
        layout.write.parquet(f"{path}/layout")

    def insert(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DigestIndex:
        """Insert documents. A filter that overflows is rebuilt larger from its shard's digests.

        If the index exceeds twice its target capacity, it is resharded from its stored keys, which
        keeps per-task memory bounded as the corpus grows.
        """
        texts = select_texts(docs, id_col, text_col)
        keys = materialize(_with_digests(texts).drop("text"))
        index, all_keys = self, self.keys.union(keys)
        if (n_docs := all_keys.count()) > 2 * self.shards * DOCUMENTS_PER_SHARD:
            index = self.empty(docs.sparkSession, n_docs)
            keys = all_keys
        insert_round = F.pmod(F.xxhash64("doc_id"), F.lit(INSERT_ROUNDS)).alias("wave")
        changes = (
            keys.groupBy("digest", insert_round)
            .count()
            .union(_to_filter_changes(index.keys, _STORED))
        )
        filters = materialize(
            index._per_shard(changes, _apply_changes, _FILTERS_SCHEMA)
        )
        return DigestIndex(index.shards, filters, all_keys, self.content.union(texts))

    def delete(self, ids: DataFrame, id_col: str = "doc_id") -> DigestIndex:
        """Delete documents. A digest is removed from its filter once no document references it."""
        ids = materialize(
            ids.select(col(id_col).cast("long").alias("doc_id")).distinct()
        )
        keys = materialize(join_lookup_table(self.keys, ids, "doc_id", "left_anti"))
        deletions = _to_filter_changes(self.keys, _DELETED).subtract(
            _to_filter_changes(keys, _DELETED)
        )
        return replace(
            self,
            filters=materialize(
                self._per_shard(deletions, _apply_changes, _FILTERS_SCHEMA)
            ),
            keys=keys,
            content=join_lookup_table(self.content, ids, "doc_id", "left_anti"),
        )

    def duplicates(self) -> DataFrame:
        """Return each indexed document's duplicate group, in the schema of ``exact_duplicates``."""
        hits = self.filters.select(F.explode("hits").alias("digest"))
        groups = materialize(self._content_groups(hits).drop("digest", "text"))
        keep_id = F.coalesce("keep_id", "doc_id")
        return join_lookup_table(
            self.keys, groups, "text_sha256", "left", hot_keys=True
        ).select(
            "doc_id",
            keep_id.alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
            (keep_id == F.col("doc_id")).alias("kept"),
            "text_sha256",
        )

    def matches(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return ``doc_id`` and the matching ``keep_id`` for ``docs`` whose text is in the index."""
        texts = select_texts(docs, id_col, text_col)
        keys = materialize(_with_digests(texts).drop("text"))
        hits = materialize(
            self._per_shard(
                keys.select("digest").distinct(), _probe_filter, "digest long"
            )
        )
        groups = materialize(
            self._content_groups(hits).select("digest", "text", "keep_id")
        )
        candidates = _fetch_candidate_texts(hits, keys, texts)
        verified = join_lookup_table(
            candidates, groups, ["digest", "text"], "inner", hot_keys=True
        )
        return verified.select("doc_id", "keep_id")

    def _content_groups(self, hits: DataFrame) -> DataFrame:
        """Group the documents whose digest is in ``hits`` by digest and exact lowercased text."""
        return (
            _fetch_candidate_texts(hits, self.keys, self.content)
            .groupBy("digest", "text_sha256", "text")
            .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        )

    def _per_shard(self, digests: DataFrame, func: Callable, schema: str) -> DataFrame:
        sharded = digests.withColumn("shard", F.pmod("digest", F.lit(self.shards)))
        cogrouped = sharded.groupBy("shard").cogroup(self.filters.groupBy("shard"))
        return cogrouped.applyInArrow(func, schema)


def _with_digests(texts: DataFrame) -> DataFrame:
    ascii_lower_udf = F.arrow_udf(lambda text: pc.ascii_lower(text), "string")
    return (
        texts.withColumn("text", ascii_lower_udf("text"))
        .withColumn("text_sha256", F.sha2("text", 256))
        .select(
            "doc_id",
            _digest(F.col("text_sha256")).alias("digest"),
            "text_sha256",
            "text",
        )
    )


def _digest(sha256: Column) -> Column:
    return F.xxhash64(sha256)


def _to_filter_changes(keys: DataFrame, change_type: int) -> DataFrame:
    return keys.select(
        "digest", F.lit(change_type).alias("wave"), F.lit(1).alias("count")
    ).distinct()


def _fetch_candidate_texts(
    hits: DataFrame, keys: DataFrame, content: DataFrame
) -> DataFrame:
    candidates = join_lookup_table(keys, hits, "digest", "left_semi", hot_keys=True)
    ids = materialize(candidates.select("doc_id").distinct())
    return _with_digests(join_lookup_table(content, ids, "doc_id", "left_semi"))


def _apply_changes(key, changes, state):
    """Apply deletes and then each insert round to a shard, and return its new ``filters`` row."""
    cuckoo = (
        CuckooFilter.from_bytes(state["slots"][0].as_py())
        if len(state)
        else CuckooFilter()
    )
    changes = changes.sort_by("digest")
    digests, rounds, counts = (
        changes[name].to_numpy() for name in ("digest", "wave", "count")
    )
    stored = digests[rounds == _STORED]
    deleted = digests[rounds == _DELETED]
    cuckoo.delete(deleted)
    hits = [np.setdiff1d(pc.list_flatten(state["hits"]).to_numpy(), deleted)]
    for insert_round in np.unique(rounds[rounds >= 0]):
        incoming = digests[rounds == insert_round]
        is_hit = cuckoo.contains(incoming)
        hits.append(incoming[is_hit | (counts[rounds == insert_round] > 1)])
        # A false positive needs its own fingerprint, or deleting the colliding key would remove it.
        is_hit[is_hit] = np.isin(incoming[is_hit], stored)
        stored = np.concatenate([stored, incoming[~is_hit]])
        if not cuckoo.insert(incoming[~is_hit]):
            cuckoo = cuckoo.resized(stored)
    hits = pa.array([np.unique(np.concatenate(hits))], pa.list_(pa.int64()))
    return pa.table(
        {"shard": [key[0].as_py()], "slots": [cuckoo.to_bytes()], "hits": hits}
    )


def _probe_filter(asked, state):
    """Return the queried digests that hit a shard's filter, including any false positives."""
    digests = asked["digest"].to_numpy()
    cuckoo = (
        CuckooFilter.from_bytes(state["slots"][0].as_py())
        if len(state)
        else CuckooFilter()
    )
    return pa.table({"digest": digests[cuckoo.contains(digests)]})
