"""Small NumPy and Arrow helpers for the code that runs inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Batches = Iterator[pa.RecordBatch]

# Working arrays take some tens of bytes per byte of text, so texts are handled this much at a time.
SLICE_BYTES = 2 * 1024 * 1024


def arrow_schema(columns: str) -> pa.Schema:
    """The Arrow form of a DDL schema. Call it where the session is, not inside a task."""
    return to_arrow_schema(StructType.fromDDL(columns))


def rows_to_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Tuples as a batch."""
    columns = zip(*rows) if rows else [[]] * len(schema)
    arrays = [
        pa.array(values, field.type)
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)


def slices_within_budget(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Consecutive slices that cost at most ``budget`` each, or hold a single item."""
    spent = np.cumsum(costs, dtype=np.int64)
    start = 0
    while start < len(costs):
        limit = spent[start] - costs[start] + budget
        stop = max(start + 1, int(np.searchsorted(spent, limit, side="right")))
        yield slice(start, stop)
        start = stop


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, budget: int = SLICE_BYTES
) -> Batches:
    """The same rows in batches with about ``budget`` bytes of ``column``. No row is cut."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy()
        # A batch that is only a little over the budget isn't worth a tiny second slice.
        whole = sizes.sum() < 1.5 * budget
        for rows in slices_within_budget(sizes, 2 * budget if whole else budget):
            yield batch[rows]


def coalesce_batches(batches: Batches, rows: int) -> Iterator[pa.Table]:
    """Small batches joined into tables of about ``rows`` rows."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch)
        if size >= rows:
            yield pa.Table.from_batches(held)
            held, size = [], 0
    if size:
        yield pa.Table.from_batches(held)


def to_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and the offsets of their starts and of the last end."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_byte_strings(texts: pa.Array) -> list[bytes]:
    """Each text as UTF-8."""
    return texts.cast(pa.large_binary()).to_pylist()


def run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal neighbors begins."""
    changes = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=changes[1:])
    return np.flatnonzero(changes)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each start and length, end to end."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(lengths.sum())


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of 64-bit values, unsigned."""
    # The shifts and multipliers of the SplitMix64 finalizer.
    x = values.astype(np.uint64)
    x = (x ^ (x >> 30)) * 0xBF58476D1CE4E5B9
    x = (x ^ (x >> 27)) * 0x94D049BB133111EB
    return x ^ (x >> 31)
