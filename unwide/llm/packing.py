"""Best-fit decreasing packing of documents into training sequences (Ding et al., 2024)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unwide.functions.columns import col
from unwide.llm.arrays import (
    Batches,
    concat_ranges,
    split_batches_by_bytes,
    to_bytes_and_offsets,
)
from unwide.llm.tables import select_texts
from unwide.llm.tokens import ID_TYPE, Encoder, broadcast_tokenizer
from unwide.runtime import ensure_parallelism

# Each pool is packed independently. Larger pools need slightly less padding but take longer.
DOCUMENTS_PER_POOL = 20_000


def pack_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = 1024,
    end_id: int = 0,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most ``capacity`` tokens.

    Returns one row per chunk, with the columns of ``chunk_documents`` and ``pack_chunks``. Only
    documents longer than a sequence are split. Null or empty text becomes the single token
    ``end_id``. Duplicate rows are packed once per occurrence, and rows with a null id are dropped.
    """
    chunks = chunk_documents(docs, id_col, text_col, capacity, end_id, tokenizer_file)
    return pack_chunks(chunks, pool_count(docs), capacity)


def pool_count(docs: DataFrame) -> int:
    """Return the number of pools to partition the chunks of ``docs`` into."""
    return max(1, -(-docs.count() // DOCUMENTS_PER_POOL))


def chunk_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = 1024,
    end_id: int = 0,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into full chunks and a remainder.

    Returns ``doc_id``, ``start`` (the chunk's token offset in the document), ``length``, ``ids``
    (as little-endian unsigned 32-bit integers) and ``doc_tokens``.
    """
    if capacity < 1:
        raise ValueError("a sequence holds at least one token")
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    def tokenize_and_chunk(batches: Batches) -> Batches:
        encoder = None
        for batch in split_batches_by_bytes(batches, "text"):
            encoder = encoder or Encoder(tokenizer_broadcast.value)
            token_ids, bounds = encoder.encode(batch["text"])
            token_ids = np.insert(token_ids, bounds[1:], end_id)
            doc_lengths = np.diff(bounds) + 1
            chunk_counts = -(-doc_lengths // capacity)
            doc_tokens = np.repeat(doc_lengths, chunk_counts)
            start = concat_ranges(np.zeros_like(chunk_counts), chunk_counts) * capacity
            length = np.minimum(doc_tokens - start, capacity)
            offsets = np.append(0, np.cumsum(length)) * ID_TYPE.itemsize
            buffers = [None, pa.py_buffer(offsets), pa.py_buffer(token_ids)]
            token_bytes = pa.Array.from_buffers(pa.large_binary(), len(length), buffers)
            yield pa.record_batch(
                {
                    "doc_id": np.repeat(batch["doc_id"].to_numpy(), chunk_counts),
                    "start": start,
                    "length": length,
                    "ids": token_bytes.cast(pa.binary()),
                    "doc_tokens": doc_tokens,
                }
            )

    schema = "doc_id long, start long, length long, ids binary, doc_tokens long"
    return ensure_parallelism(select_texts(docs, id_col, text_col)).mapInArrow(
        tokenize_and_chunk, schema
    )


def pack_chunks(chunks: DataFrame, n_pools: int, capacity: int = 1024) -> DataFrame:
    """Add a ``sequence_id`` and an ``offset`` to rows with ``doc_id``, ``start`` and ``length``.

    Chunks are hash-partitioned into pools. Spark sorts each pool by descending length, and a
    streaming pass assigns each chunk to the best-fitting open sequence. The other columns break
    ties, so the result doesn't depend on how the input is partitioned.
    """
    chunks = chunks.drop("pool", "sequence_id", "offset")
    input_cols = chunks.columns
    sort_keys = ["pool", F.desc("length"), F.xxhash64("doc_id"), *map(col, input_cols)]
    pool_expr = F.pmod(F.xxhash64("doc_id", "start"), F.lit(n_pools)).cast("int")

    def assign_sequences(batches: Batches) -> Batches:
        current_pool = packer = None
        for batch in batches:
            assignments = []
            for pool_id, length in zip(
                batch["pool"].to_pylist(), batch["length"].to_pylist()
            ):
                if pool_id != current_pool:
                    current_pool = pool_id
                    packer = OpenWindows(capacity)
                bin_id, offset = packer.place(length)
                assignments.append((bin_id * n_pools + pool_id, offset))
            sequence_ids, offsets = np.array(assignments, np.int64).reshape(-1, 2).T
            output_batch = batch.select(input_cols).append_column(
                "sequence_id", pa.array(sequence_ids)
            )
            yield output_batch.append_column("offset", pa.array(offsets))

    added_cols = {name: F.lit(None).cast("long") for name in ("sequence_id", "offset")}
    return (
        chunks.withColumn("pool", pool_expr)
        .repartitionById(n_pools, "pool")
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(assign_sequences, chunks.withColumns(added_cols).schema)
    )


def assemble_sequences(
    packed_chunks: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Assemble the output of ``pack_documents`` into one row per training sequence.

    Returns ``sequence_id``, ``input_ids``, and the chunks' ``doc_ids`` and ``lengths`` in order,
    from which attention masks can be derived. A sequence is padded to ``capacity`` unless its
    length is a power of two.
    """

    def pad_sequences(token_bytes):
        data, bounds = to_bytes_and_offsets(token_bytes)
        sizes = np.diff(bounds) // ID_TYPE.itemsize
        offsets = np.append(
            0, np.cumsum(np.where(sizes & (sizes - 1), capacity, sizes))
        )
        token_ids = np.full(offsets[-1], pad_id, np.int32)
        token_ids[concat_ranges(offsets[:-1], sizes)] = data.view(ID_TYPE)
        return pa.ListArray.from_arrays(offsets, token_ids)

    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            F.arrow_udf(pad_sequences, "array<int>")(concatenated_ids).alias(
                "input_ids"
            ),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


class OpenWindows:
    """A best-fit bin packer that indexes open bins by free space using a max segment tree."""

    def __init__(self, capacity: int) -> None:
        self._capacity = capacity
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._with_room: list[list[int]] = [[] for _ in range(capacity)]
        self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a chunk to the best-fitting bin and return the bin id and the offset within it."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"a piece of {length} tokens fits no window of {self._capacity}"
            )
        if self._largest[1] < length:
            bin_id, free_space = self._opened, self._capacity
            self._opened += 1
        else:
            free_space = self._tightest(length)
            bin_id = self._with_room[free_space].pop()
            self._refresh(free_space)
        if free_space > length:
            self._with_room[free_space - length].append(bin_id)
            self._refresh(free_space - length)
        return bin_id, self._capacity - free_space

    def _tightest(self, length: int) -> int:
        node = 1
        while node < self._leaves:
            node = 2 * node if self._largest[2 * node] >= length else 2 * node + 1
        return node - self._leaves

    def _refresh(self, free_space: int) -> None:
        node = self._leaves + free_space
        value = free_space if self._with_room[free_space] else 0
        while node and self._largest[node] != value:
            self._largest[node] = value
            node, value = node // 2, max(value, self._largest[node ^ 1])
