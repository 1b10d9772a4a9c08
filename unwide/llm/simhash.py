"""Near-duplicate detection with SimHash, bucketing fingerprints by anchor point.

The anchors are the codewords of a covering code (Afrati, Das Sarma, Menestrina, Parameswaran and
Ullman, 2012). Each fingerprint has a home anchor within the covering radius and is replicated to
all anchors within that radius plus the distance threshold, so it appears in the home bucket of
each of its near duplicates.

Over all 64 bits, that would require thousands of replicas per fingerprint. Instead, the bits are
split into just enough blocks that near duplicates differ by at most one bit in some block, and each
block is covered by a Hamming code, which has radius 1. A 3-bit threshold gives two blocks with
2**26 anchors each and a replication factor of 32. There are no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from unwide.llm.arrays import (
    Batches,
    slices_within_budget,
    to_byte_strings,
    concat_ranges,
    run_starts,
    split_batches_by_bytes,
)
from unwide.llm.components import (
    EDGES_SCHEMA,
    component_labels,
    relabel,
    build_star_edges,
)
from unwide.llm.tables import ScratchSpace, join_lookup_table, materialize, select_texts
from unwide.runtime import ensure_parallelism

SHINGLE_SEED = 42

# An anchor with more fingerprints than this is salted into stripes, and each pair of stripes is
# compared in its own task. Hot anchors are detected by sampling one in CROWD_SAMPLING fingerprints,
# which affects load balancing but never the result.
STRIPE_ROWS = 1_024
CROWD_SAMPLING = 32

_PAIR_BATCH_SIZE = 500_000
_SHINGLE_BATCH_SIZE = 60_000


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within ``max_distance`` bits.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hex digits), ``component_id``
    (the component's smallest id) and ``kept``, which is true for that document. Texts are never
    truncated. Null, empty and blank texts have fingerprint zero and are matched like any other.
    Duplicate rows get the same result, and rows with a null id are dropped.
    """
    if shingle_words < 1 or not 0 <= max_distance <= 17:
        raise ValueError(
            "shingles take at least one word, and distances go from 0 to 17 bits"
        )

    def compute_fingerprints(batches: Batches) -> Batches:
        for batch in split_batches_by_bytes(batches, "text"):
            bits = [
                fingerprint(text, shingle_words)
                for text in to_byte_strings(batch["text"])
            ]
            signed_bits = np.array(bits, np.uint64).view(np.int64)
            yield pa.record_batch({"doc_id": batch["doc_id"], "bits": signed_bits})

    texts = ensure_parallelism(select_texts(docs, id_col, text_col))
    fingerprints = materialize(
        texts.mapInArrow(compute_fingerprints, "doc_id long, bits long")
    )
    with ScratchSpace() as scratch:
        distinct_fingerprints = scratch.store(
            fingerprints.groupBy("bits").agg(
                F.min("doc_id").alias("first"), F.count("*").alias("n")
            )
        )
        labels = component_labels(
            find_near_duplicate_edges(distinct_fingerprints, max_distance, scratch),
            scratch,
        )
        members = scratch.store(
            relabel(
                distinct_fingerprints.selectExpr("*", "bits AS label"), "label", labels
            )
        )
        duplicate_groups = scratch.store(
            members.groupBy("label")
            .agg(F.min("first").alias("smallest"), F.sum("n").alias("size"))
            .filter("size > 1")
        )
        component_lookup = join_lookup_table(
            members, duplicate_groups, "label", "inner", hot_keys=True
        )
        component_lookup = materialize(component_lookup.select("bits", "smallest"))

    component_id = F.coalesce("smallest", "doc_id")
    return join_lookup_table(
        fingerprints, component_lookup, "bits", "left", hot_keys=True
    ).select(
        "doc_id",
        F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        component_id.alias("component_id"),
        (component_id == F.col("doc_id")).alias("kept"),
    )


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute a text's SimHash: the bits set in over half of its word shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``shingle_words`` words is treated as a single shingle.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little")


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, scratch: ScratchSpace
) -> DataFrame:
    """Return edges (``a``, ``b``) between distinct ``bits`` that span each near-duplicate component.

    Each task reduces its matching pairs to star graphs, so dense clusters don't produce quadratic
    output. Its input rows are fully sorted, so a retried task emits the same edges.
    """
    sample = fingerprints.filter(F.pmod(F.xxhash64("bits"), F.lit(CROWD_SAMPLING)) == 0)
    hot_anchors = scratch.store(
        assign_anchors(sample, max_distance)
        .groupBy("anchor")
        .agg(F.ceil(F.count("*") * CROWD_SAMPLING / STRIPE_ROWS).alias("stripes"))
        .filter("stripes > 1")
    )
    assignments = join_lookup_table(
        assign_anchors(fingerprints, max_distance),
        hot_anchors,
        "anchor",
        "left",
        hot_keys=True,
    )
    n_stripes = F.coalesce("stripes", F.lit(1))
    salt = F.pmod(F.hash("bits"), n_stripes)
    other_salt = F.col("other")
    bucket_id = F.xxhash64(
        "anchor", F.least(salt, other_salt), F.greatest(salt, other_salt)
    )

    def find_partition_edges(batches: Batches) -> Batches:
        for bucket_ids, bits, is_home_anchor in _align_batches_to_buckets(batches):
            yield from _compare_within_buckets(
                bucket_ids, bits, is_home_anchor, max_distance
            )

    return (
        assignments.withColumn("other", F.explode(F.sequence(F.lit(0), n_stripes - 1)))
        .select(bucket_id.alias("cell"), "bits", "at_home")
        .repartition("cell")
        .sortWithinPartitions("cell", "bits", "at_home")
        .mapInArrow(find_partition_edges, EDGES_SCHEMA)
    )


def assign_anchors(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return ``bits``, ``anchor`` and ``at_home`` for each anchor within 2 bits of each block."""
    n_blocks = max_distance // 2 + 1
    block_width = 64 // n_blocks
    n_parity_bits = (block_width + 1).bit_length() - 1
    code_length = 2**n_parity_bits - 1
    words = [
        F.shiftrightunsigned("bits", block * block_width).bitwiseAND(2**code_length - 1)
        for block in range(n_blocks)
    ]
    masks_by_syndrome = F.from_json(
        F.lit(str(_flips_to_codewords(code_length))), "array<array<long>>"
    )
    flip_masks = F.get(masks_by_syndrome, _syndrome(F.col("word"), n_parity_bits))
    anchor = F.xxhash64("block", F.col("word").bitwiseXOR(F.col("flip")))
    return (
        fingerprints.select(
            "bits", F.posexplode(F.array(*words)).alias("block", "word")
        )
        .select("*", F.posexplode(flip_masks).alias("nearness", "flip"))
        .select(
            "bits", anchor.alias("anchor"), (F.col("nearness") == 0).alias("at_home")
        )
    )


def _syndrome(word: Column, n_parity_bits: int) -> Column:
    """Compute the Hamming syndrome: the XOR of the 1-based set bit positions, 0 for a codeword."""

    def compute_parity(parity_bit: int) -> Column:
        mask = sum(
            1 << (pos - 1)
            for pos in range(1, 2**n_parity_bits)
            if pos >> parity_bit & 1
        )
        return F.bit_count(word.bitwiseAND(mask)) % 2

    return sum(
        compute_parity(parity_bit) * 2**parity_bit
        for parity_bit in range(n_parity_bits)
    )


def _flips_to_codewords(length: int) -> list[list[int]]:
    """Return each syndrome's XOR masks of at most two bits that yield a codeword, nearest first."""
    bit_masks = [0, *(1 << pos for pos in range(length))]
    return [
        [
            bit_masks[i] | bit_masks[i ^ syndrome]
            for i in range(length + 1)
            if i < i ^ syndrome
        ]
        or [0]
        for syndrome in range(length + 1)
    ]


def _align_batches_to_buckets(batches: Batches) -> Iterator[list[np.ndarray]]:
    """Yield column arrays split only at bucket boundaries.

    The input must be sorted by its first column, the bucket id.
    """
    carryover = []
    for batch in filter(len, batches):
        columns = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        if carryover:
            columns = [np.concatenate(pair) for pair in zip(carryover, columns)]
        last_bucket_start = np.searchsorted(columns[0], columns[0][-1])
        carryover = [column[last_bucket_start:] for column in columns]
        yield [column[:last_bucket_start] for column in columns]
    if carryover:
        yield carryover


def _compare_within_buckets(
    bucket_ids: np.ndarray,
    bits: np.ndarray,
    is_home_anchor: np.ndarray,
    max_distance: int,
) -> Batches:
    """Compare each fingerprint at its home anchor with the rest of its bucket and yield star edges."""
    starts = run_starts(bucket_ids)
    sizes = np.diff(starts, append=len(bucket_ids))
    bucket_start = np.repeat(starts, sizes)
    bucket_size = np.repeat(sizes, sizes)
    probe_rows = np.flatnonzero(is_home_anchor & (bucket_size > 1))
    for batch_slice in slices_within_budget(bucket_size[probe_rows], _PAIR_BATCH_SIZE):
        rows = probe_rows[batch_slice]
        a = np.repeat(bits[rows], bucket_size[rows])
        b = bits[concat_ranges(bucket_start[rows], bucket_size[rows])]
        is_match = (np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance) & (
            a != b
        )
        if is_match.any():
            yield build_star_edges(a[is_match], b[is_match])
