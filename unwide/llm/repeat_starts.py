"""Find all candidate start positions of long maximal repeats, so only those suffixes are sorted.

A maximal repeat starts with a left-diverse window of ``length`` bytes: one whose occurrences are
preceded by different bytes. Checking every window would shuffle many times the corpus size, so a
winnowing prefilter runs first (Schleimer, Wilkerson and Aiken, 2003). Each window's anchor is its
minimum-hash substring, and equal windows have equal anchors. If all occurrences of an anchor share
the same left context, none of its windows starts a repeat. This prunes both unique text and the
interior of duplicated spans.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from unwide.llm.arrays import (
    Batches,
    coalesce_batches,
    run_starts,
    mix_hash64,
    to_bytes_and_offsets,
)
from unwide.llm.packets import (
    PACKETS,
    partition_by_shard,
    keys_from_hashes,
    pack,
    unpack,
)
from unwide.llm.tables import ScratchSpace, join_lookup_table, shard_count, total

# Each task holds one shard's distinct keys in memory, at about 60 bytes each.
KEYS_PER_SHARD = 2_000_000

# Windows are hashed in tiles that fit in the CPU cache.
_TILE = 1 << 15
_OCCURRENCE_SCHEMA = "key long, left long, doc_id long, start long, end long"
_OCCURRENCE_BATCH_SIZE = 500_000
_ODD_MULTIPLIER = 0x9E3779B97F4A7C15


def find_repeat_starts(
    texts: DataFrame, length: int, scratch: ScratchSpace
) -> DataFrame:
    """Return ``doc_id`` and sorted candidate ``starts`` for a table of ``doc_id`` and ``data``.

    If one occurrence of a window is included, all are. Hash collisions only add false positives.
    """
    anchor_length = (length + 2) // 3
    n_anchors = 2 * total(texts, F.octet_length("data")) // (length - anchor_length + 2)
    with ScratchSpace() as local_scratch:
        emit_anchors = partial(
            _emit_anchor_occurrences, length=length, anchor=anchor_length
        )
        candidate_spans = local_scratch.store(
            merge_spans(
                _filter_left_diverse(texts, emit_anchors, n_anchors, local_scratch)
            )
        )
        excerpts = local_scratch.store(
            _extract_excerpts(
                join_lookup_table(texts, candidate_spans, "doc_id", "inner"), length
            )
        )
        n_windows = total(excerpts, F.octet_length("data") - length + 1)
        starts = _filter_left_diverse(
            excerpts,
            partial(_emit_window_occurrences, length=length),
            n_windows,
            local_scratch,
        )
        sorted_starts = F.sort_array(F.collect_list(F.col("start").cast("int")))
        return scratch.store(
            starts.groupBy("doc_id").agg(sorted_starts.alias("starts"))
        )


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ``start``/``end`` ranges into sorted ``spans`` per ``doc_id``."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_span_start = F.when(
        F.coalesce(prev_max_end < F.col("start"), F.lit(True)), F.col("start")
    )
    return (
        spans.select("doc_id", "start", "end", new_span_start.alias("opening"))
        .select("doc_id", F.max("opening").over(doc_window).alias("start"), "end")
        .groupBy("doc_id", "start")
        .agg(F.max("end").alias("end"))
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )


def _filter_left_diverse(
    texts: DataFrame,
    emit_occurrences: Callable[[Batches], Batches],
    n_keys: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return occurrences whose key has more than one distinct ``left`` value across ``texts``."""
    n_shards = shard_count(texts.sparkSession, n_keys, KEYS_PER_SHARD)

    def emit_packets(batches: Batches) -> Batches:
        for batch in coalesce_batches(
            emit_occurrences(batches), _OCCURRENCE_BATCH_SIZE
        ):
            yield pack(
                0,
                n_shards,
                *_min_max_left_per_key(
                    [[batch[c].to_numpy() for c in ("key", "left")]]
                ),
            )

    packets = partition_by_shard(texts.mapInArrow(emit_packets, PACKETS), n_shards)
    keys = scratch.store(packets.mapInArrow(_find_left_diverse_keys, "key long"))
    return join_lookup_table(
        texts.mapInArrow(emit_occurrences, _OCCURRENCE_SCHEMA),
        keys,
        "key",
        "left_semi",
        hot_keys=True,
    )


def _min_max_left_per_key(parts: list) -> np.ndarray:
    """Reduce (key, left) arrays to each key's minimum ``left``, plus its maximum if different."""
    keys, contexts = np.concatenate(parts, axis=1)
    order = np.argsort(keys)
    keys, contexts = keys[order], contexts[order]
    starts = run_starts(keys)
    min_left = np.minimum.reduceat(contexts, starts)
    max_left = np.maximum.reduceat(contexts, starts)
    keys = keys[starts]
    is_diverse = min_left != max_left
    return np.concatenate(
        [[keys, min_left], [keys[is_diverse], max_left[is_diverse]]], axis=1
    )


def _find_left_diverse_keys(batches: Batches) -> Batches:
    buffer, n_unmerged = [], 0
    for _, records in unpack(batches):
        buffer.append(records)
        n_unmerged += records.shape[1]
        if n_unmerged > KEYS_PER_SHARD:
            buffer = [_min_max_left_per_key(buffer)]
            n_unmerged = 0
    if buffer:
        keys = np.sort(_min_max_left_per_key(buffer)[0])
        yield pa.record_batch({"key": keys[1:][keys[1:] == keys[:-1]]})


def _emit_anchor_occurrences(batches: Batches, length: int, anchor: int) -> Batches:
    """Yield each anchor occurrence with its left context hash and the range of windows it anchors."""
    substrings_per_window = length - anchor + 1
    context_words = -(-substrings_per_window // 8)
    position_bits = (_TILE + length).bit_length()
    for batch in batches:
        data, bounds = to_bytes_and_offsets(batch["data"])
        doc_ids = batch["doc_id"].to_numpy()
        words = _sliding_uint64_view(data)
        for offset, tile in _iter_tiles(data, length):
            hashes = _substring_hashes(tile, anchor)
            sort_keys = hashes >> position_bits << position_bits | np.arange(
                len(hashes), dtype=np.uint64
            )
            minimizers = _widen_windows(sort_keys, 1, substrings_per_window, np.minimum)
            first_window = run_starts(minimizers)
            position = (minimizers[first_window] & (2**position_bits - 1)).astype(
                np.int64
            )
            # Rehash to avoid shard skew, since anchors are selected for their low hash values.
            keys = keys_from_hashes(mix_hash64(hashes[position]))
            position = position + offset

            row = np.searchsorted(bounds, position, side="right") - 1
            doc_start = bounds[row]
            start = np.maximum(first_window + offset, doc_start)
            end = np.append(first_window[1:], len(minimizers)) + offset
            end = np.minimum(end, bounds[row + 1] - length + 1)

            # Anchors near the start of a document get a unique left context.
            left = mix_hash64(
                mix_hash64(doc_ids[row]) + (position - doc_start).astype(np.uint64)
            )
            interior_indices = np.flatnonzero(position - doc_start >= 8 * context_words)
            context_hash = np.zeros(len(interior_indices), np.uint64)
            context_end = position[interior_indices]
            for word_offset in range(1, context_words + 1):
                context_hash = mix_hash64(
                    context_hash ^ words[context_end - 8 * word_offset]
                )
            left[interior_indices] = context_hash
            yield _build_occurrence_batch(
                start < end,
                keys,
                left,
                doc_ids[row],
                start - doc_start,
                end - doc_start,
            )


def _extract_excerpts(texts: DataFrame, length: int) -> DataFrame:
    """Extract the bytes covered by each span of windows, plus the preceding byte if there is one."""

    def extract_excerpt(span):
        offset = F.greatest(span["start"] - 1, F.lit(0))
        size = span["end"] - offset + length - 1
        data = F.substring("data", (offset + 1).cast("int"), size.cast("int"))
        return F.struct(span["start"].alias("start"), data.alias("data"))

    return texts.select("doc_id", F.inline(F.transform("spans", extract_excerpt)))


def _emit_window_occurrences(batches: Batches, length: int) -> Batches:
    """Yield every window occurrence in each excerpt, with the preceding byte as its left context."""
    for batch in batches:
        data, bounds = to_bytes_and_offsets(batch["data"])
        doc_ids = batch["doc_id"].to_numpy()
        span_starts = batch["start"].to_numpy()
        for offset, tile in _iter_tiles(data, length):
            keys = keys_from_hashes(_substring_hashes(tile, length))
            position = np.arange(offset, offset + len(keys))
            row = np.searchsorted(bounds, position, side="right") - 1
            start = position - bounds[row] + np.maximum(span_starts[row] - 1, 0)
            in_bounds = (start >= span_starts[row]) & (
                position + length <= bounds[row + 1]
            )
            left = data[position - 1].astype(np.uint64)
            left[start == 0] = mix_hash64(doc_ids[row[start == 0]]) | 256
            yield _build_occurrence_batch(
                in_bounds, keys, left, doc_ids[row], start, start + 1
            )


def _build_occurrence_batch(mask: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    names = ["key", "left", "doc_id", "start", "end"]
    return pa.record_batch(
        [column[mask].view(np.int64) for column in columns], names=names
    )


def _iter_tiles(data: np.ndarray, length: int) -> Iterator[tuple[int, np.ndarray]]:
    for offset in range(0, len(data) - length + 1, _TILE):
        yield offset, data[offset : offset + _TILE + length - 1]


def _sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    return np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,))


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of ``length`` bytes."""

    def mix_bits(values: np.ndarray) -> np.ndarray:
        return (values ^ (values >> 29)) * _ODD_MULTIPLIER

    words, word_size = (_sliding_uint64_view(data), 8) if length >= 8 else (data, 1)
    return mix_bits(
        _widen_windows(
            words.astype(np.uint64), word_size, length, lambda a, b: mix_bits(a) + b
        )
    )


def _widen_windows(
    values: np.ndarray, current_width: int, width: int, combine: Callable
) -> np.ndarray:
    """Extend sliding window aggregates from ``current_width`` to ``width`` by repeated doubling."""
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width = current_width + step
    return values
