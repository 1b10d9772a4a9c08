"""Compact serialization for shuffling large numbers of small records with hashed keys.

An n-gram or sampled substring takes about 20 bytes as a shuffle row, several times the size of its
text. Instead, each task sorts a batch of records by key and sends each shard its key range as one
compressed row. Delta-encoding the sorted keys reduces a record to about 5 bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from unwide.llm.arrays import Batches, run_starts

PACKETS = "shard int, kind int, size int, payload binary"

# Keys are the upper 48 bits of a hash.
KEY_MASK = -1 << 16

_WORD = np.dtype("<i8")


def keys_from_hashes(hashes: np.ndarray) -> np.ndarray:
    """Convert 64-bit hashes to signed integer keys."""
    return hashes.view(np.int64) & KEY_MASK


def pack(
    kind: int, n_shards: int, keys: np.ndarray, *values: np.ndarray
) -> pa.RecordBatch:
    """Serialize integer records into ``PACKETS`` rows, one per non-empty shard."""
    order = np.argsort(keys)
    records = np.stack(
        [column[order].astype(_WORD, copy=False) for column in (keys, *values)]
    )
    shard_ids = ((records[0] >> 32) + 2**31) * n_shards >> 32
    starts = run_starts(shard_ids)
    sizes = np.diff(starts, append=len(keys))
    compressor = zstandard.ZstdCompressor(level=1)
    payloads = [
        _compress_records(records[:, i : i + n], compressor)
        for i, n in zip(starts, sizes)
    ]
    return pa.record_batch(
        {
            "shard": shard_ids[starts].astype(np.int32),
            "kind": np.full(len(starts), kind, np.int32),
            "size": sizes.astype(np.int32),
            "payload": pa.array(payloads, pa.binary()),
        }
    )


def partition_by_shard(packets: DataFrame, n_shards: int) -> DataFrame:
    """Repartition packets into one partition per shard, each sorted by ``kind``."""
    return packets.repartitionById(n_shards, "shard").sortWithinPartitions("kind")


def unpack(batches: Batches) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each packet's kind and records: a row of sorted keys, then a row per value column."""
    decompressor = zstandard.ZstdDecompressor()
    for batch in batches:
        for kind, size, payload in zip(batch["kind"], batch["size"], batch["payload"]):
            data = np.frombuffer(decompressor.decompress(payload.as_py()), np.uint8)
            byte_planes = data.reshape(-1, _WORD.itemsize, size.as_py())
            records = byte_planes.transpose(0, 2, 1).copy().view(_WORD)[:, :, 0]
            np.cumsum(records[0], out=records[0])
            yield kind.as_py(), records


def _compress_records(
    records: np.ndarray, compressor: zstandard.ZstdCompressor
) -> bytes:
    """Delta-encode the keys, then compress each column's byte planes as separate zstd blocks."""
    records = records.copy()
    records[0, 1:] = np.diff(records[0])
    byte_planes = (
        records.view(np.uint8)
        .reshape(len(records), -1, _WORD.itemsize)
        .transpose(0, 2, 1)
    )
    stream = compressor.compressobj(size=records.nbytes)
    blocks = [
        stream.compress(plane.tobytes())
        + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for column in byte_planes
        for plane in column
    ]
    return b"".join(blocks) + stream.flush()
