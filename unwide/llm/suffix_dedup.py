"""Exact substring deduplication using the maximal repeats of a distributed suffix array.

The suffix array is sparse: it only includes positions where a long maximal repeat can start. Spark
range-partitions and sorts the suffixes, each task scans its partition for longest common prefix
(LCP) intervals, and a second, much smaller scan merges the intervals that cross partitions. This
distributes the work for a passage across tasks, however many duplicates it has.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unwide.llm.arrays import (
    SLICE_BYTES,
    Batches,
    arrow_schema,
    rows_to_batch,
    split_batches_by_bytes,
)
from unwide.llm.interval_tree import MIXED_LEFT_CONTEXT, LcpInterval, scan_lcp_intervals
from unwide.llm.repeat_starts import merge_spans, find_repeat_starts
from unwide.llm.tables import (
    ScratchSpace,
    join_lookup_table,
    deduplicate_by_id,
    session_settings,
    materialize,
    select_texts,
)
from unwide.runtime import shuffle_partition_count, ensure_parallelism

# Maximum suffix array rows per scan, which bounds the number of members in an interval.
ROWS_PER_SCAN = 100_000

# Range partition boundaries are sampled from long suffixes, so use a smaller sample than usual.
_RANGE_SAMPLING_CONF = {
    "spark.sql.execution.rangeExchange.sampleSizePerPartition": "20"
}

_SUFFIX_SCHEMA = "prefix binary, left int, doc_id long, starts array<int>, size long"
_INTERVAL_SCHEMA = (
    "group_id long, length long, left int, size long, first struct<doc_id long, start int>, "
    "members array<struct<doc_id long, start int>>, children array<long>, prefix binary"
)


def remove_repeated_substrings(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_length: int = 100,
    section_starts: int | None = 4,
) -> DataFrame:
    """Remove every byte covered by a ``min_length``-byte substring that also occurs earlier.

    Texts are UTF-8, and earlier means a smaller id or a smaller offset in the same text. Matches
    may overlap but never cross documents. ``section_starts`` bounds the work, as described in
    ``maximal_repeats``, and doesn't affect this result.

    Returns one row per id with ``doc_id``, ``n_bytes``, ``n_removed``, the removed ``spans``, the
    ``remaining`` bytes, and their decoded ``text``, with partial characters replaced by U+FFFD.
    Null texts are treated as empty, and texts are never truncated. For duplicate ids, the text
    that sorts last is used. Rows with a null id are dropped.
    """
    texts = _as_bytes(docs, id_col, text_col)
    with ScratchSpace() as scratch:
        duplicate_spans = (
            _build_interval_tree(texts, min_length, section_starts, scratch)
            .filter(F.col("left") == MIXED_LEFT_CONTEXT)
            .select(
                "length",
                F.inline(F.filter("members", lambda member: member != F.col("first"))),
            )
            .select(
                "doc_id", F.col("start").cast("long"), F.expr("start + length AS end")
            )
        )
        spans = materialize(merge_spans(duplicate_spans))

    def slice_text(start: Column, end: Column) -> Column:
        size = (end - start).cast("int")
        return F.substring("data", (start + 1).cast("int"), size).cast("string")

    n_bytes = F.octet_length("data").cast("long")
    segments = F.zip_with(
        F.array_prepend("spans.end", 0),
        F.array_append("spans.start", n_bytes),
        slice_text,
    )
    return (
        join_lookup_table(texts, spans, "doc_id", "left")
        .withColumn("spans", F.coalesce("spans", F.array()))
        .select(
            "doc_id",
            n_bytes.alias("n_bytes"),
            "spans",
            F.array_join(segments, "").alias("rest"),
        )
        .select(
            "doc_id",
            "n_bytes",
            (F.col("n_bytes") - F.octet_length("rest")).alias("n_removed"),
            "spans",
            F.col("rest").cast("binary").alias("remaining"),
            F.make_valid_utf8("rest").alias("text"),
        )
    )


def maximal_repeats(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_length: int = 100,
    section_starts: int | None = 4,
) -> DataFrame:
    """Find all occurrences of maximal (non-extendable) repeats of at least ``min_length`` bytes.

    Returns ``group_id``, ``length``, ``n_occurrences``, ``doc_id`` and ``start``. Periodic text
    has quadratically many occurrences, so texts are split into sections after every
    ``section_starts`` repeat start positions. A repeat that crosses a section boundary is reported
    as overlapping parts. Pass None to disable splitting. Nulls and duplicate ids are handled as in
    ``remove_repeated_substrings``.
    """
    with ScratchSpace() as scratch:
        texts = _as_bytes(docs, id_col, text_col)
        tree = _build_interval_tree(texts, min_length, section_starts, scratch)
        groups = tree.filter(F.isnull("prefix") & (F.col("left") == MIXED_LEFT_CONTEXT))
        members = tree.select(F.col("group_id").alias("inner"), F.inline("members"))
        return materialize(
            groups.select("group_id", "length", F.col("size").alias("n_occurrences"))
            .join(_expand_subtrees(tree, scratch), "group_id")
            .join(members, "inner")
            .drop("inner")
            .distinct()
        )


def _as_bytes(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    texts = ensure_parallelism(deduplicate_by_id(select_texts(docs, id_col, text_col)))
    return texts.select("doc_id", F.col("text").cast("binary").alias("data"))


def _build_interval_tree(
    texts: DataFrame, min_length: int, section_starts: int | None, scratch: ScratchSpace
) -> DataFrame:
    """Return one ``_INTERVAL_SCHEMA`` row per LCP interval, plus partial ones with a ``prefix``."""
    if min_length < 1 or section_starts is not None and section_starts < 1:
        raise ValueError(
            "a repeat has at least one byte, and a section at least one start"
        )
    spark = texts.sparkSession
    starts = find_repeat_starts(texts, min_length, scratch)
    # Near-duplicates have a repeat start at almost every word, so the offset lists need a shuffle
    # join. Filter out texts with no starts first.
    candidate_texts = join_lookup_table(
        texts, starts.select("doc_id"), "doc_id", "left_semi"
    )
    texts_with_starts = candidate_texts.join(starts.hint("shuffle_hash"), "doc_id")
    suffixes = _extract_suffixes(texts_with_starts, min_length, section_starts)
    # Only suffixes with the same first window need to be adjacent, and hashes compare faster.
    window_hash = F.xxhash64(F.substring("prefix", 1, min_length))
    sort_cols = ["window", "prefix", "doc_id"]
    suffix_array = suffixes.withColumn("window", window_hash).repartitionByRange(
        shuffle_partition_count(spark), *sort_cols
    )
    with session_settings(spark, _RANGE_SAMPLING_CONF):
        local_intervals = scratch.store(
            _scan_intervals(
                suffix_array.sortWithinPartitions(*sort_cols), min_length, False
            )
        )
    partial_intervals = local_intervals.filter(F.isnotnull("prefix")).select(
        "prefix", "left", "first.doc_id", F.array("first.start").alias("starts"), "size"
    )
    partial_intervals = (
        partial_intervals.withColumn("window", window_hash)
        .repartition("window")
        .sortWithinPartitions(*sort_cols)
    )
    return local_intervals.union(
        scratch.store(_scan_intervals(partial_intervals, min_length, True))
    )


def _extract_suffixes(
    texts: DataFrame, min_length: int, section_starts: int | None
) -> DataFrame:
    """Extract the section's suffix at each start offset, grouping equal suffixes per document."""
    schema = arrow_schema(_SUFFIX_SCHEMA)

    def generate_suffixes(batches: Batches) -> Batches:
        starts_by_suffix = defaultdict(list)
        buffered_bytes = 0
        for batch in split_batches_by_bytes(batches, "data"):
            for doc_id, data, starts in zip(
                *(column.to_pylist() for column in batch.columns)
            ):
                step = section_starts or len(starts)
                for i, start in enumerate(starts):
                    next_section = i - i % step + step
                    end = (
                        starts[next_section] + min_length - 1
                        if next_section < len(starts)
                        else None
                    )
                    is_section_start = start == 0 or i and i % step == 0
                    suffix = data[start:end]
                    starts_by_suffix[
                        suffix,
                        MIXED_LEFT_CONTEXT if is_section_start else data[start - 1],
                        doc_id,
                    ].append(start)
                    buffered_bytes += len(suffix)
                    if buffered_bytes > 2 * SLICE_BYTES:
                        yield to_batch(starts_by_suffix)
                        starts_by_suffix = defaultdict(list)
                        buffered_bytes = 0
        yield to_batch(starts_by_suffix)

    def to_batch(starts_by_suffix: dict):
        return rows_to_batch(
            [(*key, starts, len(starts)) for key, starts in starts_by_suffix.items()],
            schema,
        )

    return texts.select("doc_id", "data", "starts").mapInArrow(
        generate_suffixes, _SUFFIX_SCHEMA
    )


def _scan_intervals(suffix_array: DataFrame, min_length: int, whole: bool) -> DataFrame:
    schema = arrow_schema(_INTERVAL_SCHEMA)
    rows_per_scan = None if whole else ROWS_PER_SCAN

    def iter_suffixes(batches: Batches) -> Iterator[LcpInterval]:
        for batch in split_batches_by_bytes(batches, "prefix"):
            for prefix, left, doc_id, starts, size in zip(
                *(c.to_pylist() for c in batch.columns)
            ):
                yield LcpInterval(
                    prefix, left, [(doc_id, start) for start in starts], size
                )

    def to_row(interval: LcpInterval) -> tuple:
        summary = (
            interval.id(),
            len(interval.prefix),
            interval.left,
            interval.size,
            min(interval.members),
        )
        return (
            *summary,
            interval.members,
            interval.children,
            interval.prefix if interval.partial else None,
        )

    def scan_partition(batches: Batches) -> Batches:
        suffixes = iter_suffixes(batches)
        for first in suffixes:
            rows = map(
                to_row,
                scan_lcp_intervals(
                    islice(chain([first], suffixes), rows_per_scan), min_length, whole
                ),
            )
            while chunk := list(islice(rows, 2_000)):
                yield rows_to_batch(chunk, schema)

    return suffix_array.drop("window").mapInArrow(scan_partition, _INTERVAL_SCHEMA)


def _expand_subtrees(tree: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Pair each ``group_id`` with itself and every descendant (``inner``) using path doubling."""
    descendant = F.explode(F.array_append("children", F.col("group_id"))).alias("inner")
    pairs = scratch.store(tree.select("group_id", descendant).distinct())
    previous_count = 0
    while (pair_count := pairs.count()) > previous_count:
        expanded = pairs.toDF("group_id", "via").join(pairs.toDF("via", "inner"), "via")
        pairs = scratch.store(expanded.drop("via").distinct())
        previous_count = pair_count
    return pairs
