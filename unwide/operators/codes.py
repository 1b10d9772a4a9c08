"""Compact integer encoding of column values, for counts that shuffle each value many times.

A value's code is a short hash, its *slot*. The few values that collide on a slot are stored in a
collision list and disambiguated by their position in it. Codes are therefore equal if and only if
the digests are, take about a quarter of the space, and are assigned without shuffling the rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unwide.functions.columns import literal_at
from unwide.functions.digests import DIGEST_HALVES, cell_hashes
from unwide.runtime import stage_to_disk

# A column with n distinct values gets n * n / SHARING_VALUES slots, so about this many values
# collide regardless of n. The collision lists are broadcast.
SHARING_VALUES = 20_000

_MAX_SLOTS = 2**59
_WORD_BITS = 63


class EncodedTable(NamedTuple):
    """A table's encoded rows, with the name and bit width of each code column."""

    rows: DataFrame
    codes: list[str]
    bits: list[int]


def encode(
    df: DataFrame, columns: Sequence[str], cardinalities: Sequence[int]
) -> EncodedTable:
    """Encode ``columns`` as integer codes, sized from their estimated ``cardinalities``."""
    n_slots = [
        min(max(1, n, n * n // SHARING_VALUES), _MAX_SLOTS) for n in cardinalities
    ]
    code_cols = [f"code{i}" for i in range(len(columns))]
    digests = zip(
        code_cols, *[cell_hashes(df, columns, half) for half in DIGEST_HALVES]
    )
    rows = df.select(
        [
            F.struct(a.alias("a"), b.alias("b")).alias(code_col)
            for code_col, a, b in digests
        ]
    )
    collisions = stage_to_disk(
        rows.select(F.posexplode(F.array(*code_cols)).alias("position", "digest"))
        .select("position", "digest.*")
        .distinct()
        .groupBy("position", F.pmod("a", literal_at(n_slots, "position")).alias("slot"))
        .agg(F.sort_array(F.collect_list(F.struct("a", "b"))).alias("sharers"))
        .filter(F.size("sharers") > 1)
    )
    max_slot_sizes = dict(
        collisions.groupBy("position").agg(F.max(F.size("sharers"))).collect()
    )
    for i, code_col in enumerate(code_cols):
        code = F.pmod(F.col(code_col)["a"], F.lit(n_slots[i]))
        if i in max_slot_sizes:
            column_collisions = collisions.filter(F.col("position") == i).drop(
                "position"
            )
            rows = rows.join(
                F.broadcast(column_collisions), code == F.col("slot"), "left"
            )
            code += n_slots[i] * F.zeroifnull(
                F.array_position("sharers", F.col(code_col)) - 1
            )
        rows = rows.withColumn(code_col, code).select(code_cols)
    bits = [
        (n * max_slot_sizes.get(i, 1) - 1).bit_length() for i, n in enumerate(n_slots)
    ]
    return EncodedTable(rows, code_cols, bits)


class BitPacker:
    """Packs codes with the bit widths in ``bits`` into the bigint columns named in ``words``."""

    def __init__(self, bits: Sequence[int]):
        self._fields, word_index, offset = [], 0, 0
        for width in bits:
            if offset + width > _WORD_BITS:
                word_index, offset = word_index + 1, 0
            self._fields.append((f"word{word_index}", offset, 2**width - 1))
            offset += width
        self.words = [f"word{i}" for i in range(word_index + 1)]

    def pack(self, code_cols: Sequence[str], n_codes: Column) -> list[Column]:
        """Pack the first ``n_codes`` of ``code_cols`` into words, leaving the remaining bits zero."""
        words = dict.fromkeys(self.words, F.lit(0))
        for i, (code_col, (word, shift, _)) in enumerate(
            zip(code_cols, self._fields, strict=True)
        ):
            field = F.when(n_codes > i, F.shiftleft(code_col, shift)).otherwise(0)
            words[word] = words[word].bitwiseOR(field)
        return [value.alias(word) for word, value in words.items()]

    def unpack(self, n_codes: Column) -> Column:
        """Unpack the first ``n_codes`` codes into an array."""
        codes = [
            F.shiftright(word, shift).bitwiseAND(mask)
            for word, shift, mask in self._fields
        ]
        return F.slice(F.array(*codes), F.lit(1), n_codes)
