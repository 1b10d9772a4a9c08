"""An interpolated modified Kneser-Ney language model (Chen and Goodman, 1998) as a Spark table.

With interpolation, p(w | context) = discounted estimate + backoff(context) * p(w | shorter context).
In log space this decomposes into a sum with one term per known n-gram: its contribution to the log
probability of its last word, plus its log backoff as the context of the next word. The model stores
that single weight per n-gram, so a text's log likelihood is computed with a join and a sum.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from unwide.functions.columns import col
from unwide.llm.arrays import (
    Batches,
    to_byte_strings,
    coalesce_batches,
    concat_ranges,
    run_starts,
    mix_hash64,
    split_batches_by_bytes,
)
from unwide.llm.packets import (
    KEY_MASK,
    PACKETS,
    partition_by_shard,
    keys_from_hashes,
    pack,
    unpack,
)
from unwide.llm.tables import (
    ScratchSpace,
    join_lookup_table,
    shard_count,
    materialize,
    select_texts,
)
from unwide.runtime import ensure_parallelism

# Open vocabulary: the lowest order is uniform over the known words plus this many unknown words.
UNKNOWN_VOCAB_SIZE = 10**8

# Discounts for counts of 1, 2 and 3+, used when there is too little data to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Weights are quantized to multiples of 1 / WEIGHT_SCALE so that sums are order-independent.
WEIGHT_SCALE = 4096

# The most frequent n-grams would be hot keys, so up to this many are broadcast (6 bytes each).
MAX_COMMON_NGRAMS = 1_500_000

# The remaining (rare) n-grams are sharded. Each task holds one shard in memory.
NGRAMS_PER_SHARD = 4_000_000

# Key bits beyond those needed to enumerate the rare n-grams. This keeps the chance that an unknown
# n-gram collides with a known one below 1 in 65,000.
SPARE_KEY_BITS = 16

# The boundary markers contain a space, so no real word can equal them.
_START = xxh64_intdigest(b" start")
_END = xxh64_intdigest(b" end")
_ROTATION_BITS = 23
_WEIGHTS, _LOOKUPS, _TALLIES = range(3)
_PARTIAL_SCORE_COLUMNS = ["doc_id", "weight", "words", "tokens"]
_RECORDS_PER_BATCH = 500_000


@dataclass(frozen=True)
class KneserNeyModel:
    """An n-gram model that stores hashed keys and weights in ``common`` and ``rare`` packets.

    Text is tokenized on ASCII whitespace, preserving case and punctuation. Each consecutive repeat
    of a word is a distinct token based on its position in the run. Otherwise the model would score
    a highly repetitive text as being as likely as the few words it repeats.
    """

    order: int
    unknown_log_probability: float
    common: Broadcast
    rare: DataFrame
    shards: int
    rare_key_mask: int

    @classmethod
    def train(
        cls, docs: DataFrame, order: int, text_col: str = "text"
    ) -> KneserNeyModel:
        """Train a model on all n-grams up to ``order``. Texts without words are ignored."""
        if order < 1:
            raise ValueError("the order of a model is at least 1")
        with ScratchSpace() as scratch:
            counts = [scratch.store(_count_ngrams(docs, text_col, order))]
            for length in range(order - 1, 0, -1):
                # Lower orders use continuation counts: the number of distinct preceding words.
                counts.insert(
                    0, scratch.store(counts[0].groupBy(*_ngram_columns(length)).count())
                )
            lower, unknown_prob = _build_unigram_level(counts[0])
            level_weights = []
            for length, level_counts in enumerate(counts[1:], start=2):
                lower = scratch.store(lower)
                level, backoffs = _build_ngram_level(
                    level_counts, lower, length, scratch
                )
                terms_by_key = (
                    _to_log_weights(lower, _ngram_columns(length - 1))
                    .union(backoffs)
                    .groupBy("key")
                )
                level_weights.append(
                    terms_by_key.agg(
                        *(F.sum(name).alias(name) for name in ("weight", "count"))
                    )
                )
                lower = level
            ngrams = reduce(
                DataFrame.union,
                level_weights,
                _to_log_weights(lower, _ngram_columns(order)),
            )
            quantized_weight = F.rint(F.col("weight") * WEIGHT_SCALE).cast("int")
            ngrams = scratch.store(ngrams.withColumn("weight", quantized_weight))
            scratch.release(*counts)
            return cls._packed(order, math.log(unknown_prob), ngrams)

    @classmethod
    def _packed(
        cls, order: int, unknown_log_prob: float, ngrams: DataFrame
    ) -> KneserNeyModel:
        is_common, n_rare = _common_ngram_filter(ngrams)
        shards = shard_count(ngrams.sparkSession, n_rare, NGRAMS_PER_SHARD)
        key_bits = max(n_rare.bit_length() + SPARE_KEY_BITS, 40)
        mask = KEY_MASK & (-1 << max(64 - key_bits, 0))
        common = (
            _build_weight_packets(ngrams.where(is_common), 1, KEY_MASK)
            .toArrow()
            .to_batches()
        )
        rare = materialize(
            _build_weight_packets(ngrams.where(~is_common), shards, mask)
        )
        common = ngrams.sparkSession.sparkContext.broadcast(common)
        return cls(order, unknown_log_prob, common, rare, shards, mask)

    def perplexities(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return ``doc_id``, ``n_words`` and ``perplexity`` over each text's words and end marker.

        Common n-grams are looked up map-side in the broadcast table. The rest are shuffled to the
        model shard that holds their key. Rows that share an id are scored together. Perplexity is
        null for a text without words.
        """
        order = self.order
        common = self.common
        shards = self.shards
        mask = self.rare_key_mask

        def emit_lookups(batches: Batches) -> Batches:
            common_index = None
            for batch in split_batches_by_bytes(batches, "text"):
                if common_index is None:
                    keys, weights = _merge_weights_by_key(
                        [records for _, records in unpack(common.value)]
                    )
                    common_index = pd.Index(keys)
                yield from _build_lookup_packets(
                    batch, order, shards, mask, common_index, weights
                )

        def resolve_lookups(batches: Batches) -> Batches:
            for batch in _sum_scores_by_document(batches):
                ids, *sums = (column.to_numpy() for column in batch.columns)
                yield pack(_TALLIES, shards, _doc_shard_key(ids), ids, *sums)

        lookups = ensure_parallelism(select_texts(docs, id_col, text_col)).mapInArrow(
            emit_lookups, PACKETS
        )
        mean_weight = F.try_divide(F.sum("weight"), F.sum("tokens")) / WEIGHT_SCALE
        partial_scores = partition_by_shard(
            self.rare.union(lookups), shards
        ).mapInArrow(resolve_lookups, PACKETS)
        return (
            partition_by_shard(partial_scores, shards)
            .mapInArrow(
                _sum_scores_by_document,
                ", ".join(f"{name} long" for name in _PARTIAL_SCORE_COLUMNS),
            )
            .groupBy("doc_id")
            .agg(
                F.sum("words").alias("n_words"),
                F.exp(-self.unknown_log_probability - mean_weight).alias("perplexity"),
            )
        )


def _common_ngram_filter(ngrams: DataFrame) -> tuple[Column, int]:
    """Return a filter for up to ``MAX_COMMON_NGRAMS`` top n-grams, and the number it excludes."""
    frequency_bucket = F.floor(8 * F.log2("count"))
    histogram = sorted(ngrams.groupBy(frequency_bucket).agg(F.count("*")).collect())
    n_common = sum(size for _, size in histogram)
    n_rare = 0
    max_rare_bucket = -1
    for bucket, size in histogram:
        if n_common > MAX_COMMON_NGRAMS:
            n_common = n_common - size
            n_rare = n_rare + size
            max_rare_bucket = bucket
    return frequency_bucket > max_rare_bucket, n_rare


def _build_weight_packets(ngrams: DataFrame, shards: int, mask: int) -> DataFrame:
    def pack_weights(batches: Batches) -> Batches:
        for batch in coalesce_batches(batches, _RECORDS_PER_BATCH):
            yield pack(
                _WEIGHTS,
                shards,
                batch["key"].to_numpy() & mask,
                batch["weight"].to_numpy(),
            )

    return ngrams.select("key", "weight").mapInArrow(pack_weights, PACKETS)


def _ngram_columns(length: int) -> list[str]:
    """Return an n-gram's column names, numbered by offset from its last word."""
    return [f"w{offset}" for offset in reversed(range(length))]


def _count_ngrams(docs: DataFrame, text_col: str, order: int) -> DataFrame:
    ngram_cols = _ngram_columns(order)

    def extract_ngrams(batches: Batches) -> Batches:
        for batch in split_batches_by_bytes(batches, "text"):
            tokens, _, positions, _ = _tokenize(batch["text"], order)
            ends = np.flatnonzero(positions >= order - 1)
            columns = [
                tokens[ends - offset].view(np.int64)
                for offset in reversed(range(order))
            ]
            yield pa.record_batch(columns, names=ngram_cols)

    texts = docs.select(F.coalesce(col(text_col), F.lit("")).alias("text"))
    schema = ", ".join(f"{name} long" for name in ngram_cols)
    return texts.mapInArrow(extract_ngrams, schema).groupBy(*ngram_cols).count()


def _estimate_discount(counts: DataFrame) -> Column:
    """Estimate the discount for each count from the number of n-grams with counts 1 to 4."""
    count = F.col("count")
    n = (0, *counts.agg(*(F.count_if(count == k) for k in (1, 2, 3, 4))).first())
    discounts = FALLBACK_DISCOUNTS
    if all(n[1:]):
        y = n[1] / (n[1] + 2 * n[2])
        estimates = [k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3)]
        discounts = estimates if min(estimates) > 0 else discounts
    return (
        F.when(count == 1, discounts[0])
        .when(count == 2, discounts[1])
        .otherwise(discounts[2])
    )


def _build_unigram_level(counts: DataFrame) -> tuple[DataFrame, float]:
    """Return the unigrams with ``gain`` and ``probability``, and the unknown-word probability."""
    discount = _estimate_discount(counts)
    vocab_size, total_count, total_discount = counts.agg(
        F.count("*"), F.sum("count"), F.sum(discount)
    ).first()
    uniform_prob = 1 / (vocab_size + UNKNOWN_VOCAB_SIZE)
    constants = {
        "whole": F.lit(total_count or 1),
        "spared": F.lit(total_discount or 1.0),
        "lower": F.lit(uniform_prob),
    }
    unknown_prob = (
        uniform_prob * total_discount / total_count if vocab_size else uniform_prob
    )
    return (
        _interpolate_probabilities(counts.withColumns(constants), discount, 1),
        unknown_prob,
    )


def _build_ngram_level(
    counts: DataFrame, lower: DataFrame, length: int, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame]:
    """Return one order's n-grams with ``gain`` and ``probability``, and context log backoffs."""
    discount = _estimate_discount(counts)
    context_cols = _ngram_columns(length)[:-1]
    suffix_cols = _ngram_columns(length - 1)
    context_totals = scratch.store(
        counts.groupBy(*context_cols).agg(
            F.sum("count").alias("whole"), F.sum(discount).alias("spared")
        )
    )
    lower_probs = lower.select(*suffix_cols, F.col("probability").alias("lower"))
    joined = join_lookup_table(
        counts, context_totals, context_cols, "inner", hot_keys=True
    )
    joined = join_lookup_table(
        joined, lower_probs, suffix_cols, "inner", hot_keys=True, keys_from=counts
    )
    backoffs = context_totals.selectExpr(
        "*", "spared / whole AS gain", "whole AS count"
    )
    return _interpolate_probabilities(joined, discount, length), _to_log_weights(
        backoffs, context_cols
    )


def _interpolate_probabilities(
    ngrams: DataFrame, discount: Column, length: int
) -> DataFrame:
    """Compute the interpolated ``probability`` and ``gain``, its ratio to the backoff estimate."""
    backoff_mass = F.col("spared") * F.col("lower")
    mass = F.col("count") - discount + backoff_mass
    gain = mass / backoff_mass
    probability = mass / F.col("whole")
    return ngrams.select(
        *_ngram_columns(length),
        "count",
        gain.alias("gain"),
        probability.alias("probability"),
    )


def _to_log_weights(ngrams: DataFrame, ngram_cols: list[str]) -> DataFrame:
    def combine_hashes(prefix_hash: Column, word_hash: Column) -> Column:
        wrapped_bits = F.shiftrightunsigned(prefix_hash, 64 - _ROTATION_BITS)
        return (
            F.shiftleft(prefix_hash, _ROTATION_BITS)
            .bitwiseOR(wrapped_bits)
            .bitwiseXOR(word_hash)
        )

    key = reduce(combine_hashes, map(F.col, ngram_cols)).bitwiseAND(KEY_MASK)
    return ngrams.select(key.alias("key"), F.log("gain").alias("weight"), "count")


def _tokenize(texts: pa.Array, order: int) -> tuple[np.ndarray, ...]:
    """Return word hashes, padding each text with ``order - 1`` start markers and an end marker.

    Also returns each token's row index and position within the row, and each row's word count.
    """
    split_texts = pc.ascii_split_whitespace(texts)
    words = split_texts.flatten().dictionary_encode()
    hashes = np.fromiter(
        map(xxh64_intdigest, to_byte_strings(words.dictionary)), np.uint64
    )
    hashes = hashes[words.indices.to_numpy()]
    is_nonempty = hashes != xxh64_intdigest(b"")
    hashes = hashes[is_nonempty]
    word_rows = pc.list_parent_indices(split_texts).to_numpy()[is_nonempty]

    run_lengths = np.diff(
        run_starts(hashes + word_rows.astype(np.uint64)), append=len(hashes)
    )
    hashes ^= mix_hash64(concat_ranges(np.zeros_like(run_lengths), run_lengths))

    n_words = np.bincount(word_rows, minlength=len(texts))
    sizes = np.where(n_words > 0, n_words + order, 0)
    ends = np.cumsum(sizes)
    tokens = np.full(ends[-1], _START, np.uint64)
    tokens[concat_ranges(ends - 1 - n_words, n_words)] = hashes
    tokens[ends[sizes > 0] - 1] = _END
    token_rows = np.repeat(np.arange(len(texts)), sizes)
    positions = concat_ranges(np.zeros_like(sizes), sizes)
    return tokens, token_rows, positions, n_words


def _build_lookup_packets(
    batch: pa.RecordBatch,
    order: int,
    shards: int,
    mask: int,
    common_index: pd.Index,
    weights: np.ndarray,
) -> Batches:
    """Yield lookup packets for a batch's rare n-grams and partial scores for its common ones."""
    ids = batch["doc_id"].to_numpy()
    tokens, token_rows, positions, n_words = _tokenize(batch["text"], order)
    weight_sums = np.zeros(len(ids))
    rare_keys = []
    rare_rows = []
    hashes = np.zeros_like(tokens)
    for length in range(1, order + 1):
        prefix_hashes = np.roll(hashes, 1)
        hashes = (
            prefix_hashes << _ROTATION_BITS | prefix_hashes >> (64 - _ROTATION_BITS)
        ) ^ tokens
        # The last start marker is never predicted, but it is the context of the first word.
        is_scored = positions >= max(length - 1, order - 2)
        keys = keys_from_hashes(hashes[is_scored])
        rows = token_rows[is_scored]
        indices = common_index.get_indexer(keys)
        is_common = indices >= 0
        weight_sums += np.bincount(
            rows[is_common], weights[indices[is_common]], len(ids)
        )
        rare_keys.append(keys[~is_common] & mask)
        rare_rows.append(rows[~is_common])
    yield pack(
        _LOOKUPS, shards, np.concatenate(rare_keys), ids[np.concatenate(rare_rows)]
    )
    n_tokens = n_words + (n_words > 0)
    yield pack(
        _TALLIES, shards, _doc_shard_key(ids), ids, weight_sums, n_words, n_tokens
    )


def _doc_shard_key(ids: np.ndarray) -> np.ndarray:
    """Return the shard key for each document's scores. Nearby ids share a key to pack compactly."""
    return keys_from_hashes(mix_hash64(ids >> 8))


def _join_shard_weights(batches: Batches) -> Batches:
    """Join one shard's lookups with its weights, yielding ``_PARTIAL_SCORE_COLUMNS`` batches."""
    weight_packets, keys, weights = [], None, None
    for kind, records in unpack(batches):
        if kind == _WEIGHTS:
            weight_packets.append(records)
            continue
        if keys is None:
            (keys, weights), weight_packets = (
                _merge_weights_by_key(weight_packets),
                None,
            )
        if kind == _TALLIES:
            yield pa.record_batch(list(records[1:]), names=_PARTIAL_SCORE_COLUMNS)
        elif len(keys):
            indices = np.minimum(np.searchsorted(keys, records[0]), len(keys) - 1)
            is_match = keys[indices] == records[0]
            zeros = np.zeros(np.count_nonzero(is_match), np.int64)
            yield pa.record_batch(
                [records[1][is_match], weights[indices[is_match]], zeros, zeros],
                names=_PARTIAL_SCORE_COLUMNS,
            )


def _merge_weights_by_key(
    weight_packets: list[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Merge packets into sorted, deduplicated keys and their weights."""
    keys, weights = np.concatenate(
        [np.empty((2, 0), np.int64), *weight_packets], axis=1
    )
    keys, first_indices = np.unique(keys, return_index=True)
    return keys, weights[first_indices]


def _sum_scores_by_document(batches: Batches) -> Batches:
    """Sum the output of ``_join_shard_weights`` by document within each coalesced batch."""
    for partial_scores in coalesce_batches(
        _join_shard_weights(batches), _RECORDS_PER_BATCH
    ):
        scores_by_doc = partial_scores.group_by("doc_id", use_threads=False)
        sums = scores_by_doc.aggregate(
            [(name, "sum") for name in _PARTIAL_SCORE_COLUMNS[1:]]
        )
        yield from sums.rename_columns(
            _PARTIAL_SCORE_COLUMNS
        ).combine_chunks().to_batches()
