"""Format conversations with typed content parts as training text with a loss mask."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from unwide.functions.columns import col
from unwide.llm.arrays import (
    SLICE_BYTES,
    Batches,
    arrow_schema,
    rows_to_batch,
    split_batches_by_bytes,
)
from unwide.llm.chat_template import (
    AttachmentTokenCosts,
    TurnFlattener,
    parse_turns,
    unescape,
)
from unwide.llm.tables import join_lookup_table, materialize
from unwide.llm.tokens import Encoder, broadcast_tokenizer

PARTS_TYPE = (
    "array<struct<type string, text string, uri string, width int, height int, seconds double, "
    "pages int>>"
)

_FORMATTED_SCHEMA = (
    "conv_id long, segment long, piece int, whole boolean, text string, n_turns long, "
    "n_tokens long, loss_spans array<struct<start long, end long>>, "
    "attachments array<struct<kind string, uri string, offset long, tokens long>>"
)
_DIGESTS_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long, n_tokens long, n_attachments long"
)
_MARKERS_PER_TURN = 3
_LAST_SEGMENT = 2**63 - 1
_ROWS_PER_BATCH = 1_000


def format_conversations(
    turns: DataFrame,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    content_col: str = "text",
    loss_roles: Iterable[str] = ("assistant",),
    token_costs: AttachmentTokenCosts = AttachmentTokenCosts(),
    segment_turns: int = 256,
    piece_chars: int = 1_000_000,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Apply the chat template to each conversation. Content is a string or a ``PARTS_TYPE`` array.

    Returns ``conv_id``, ``segment``, ``piece``, ``whole``, ``text``, ``n_turns``, ``n_tokens``
    (including attachment tokens and one per marker), ``loss_spans`` (the code point ranges of
    ``text`` written by ``loss_roles``) and ``attachments``. A conversation usually fits in one row,
    in which case ``whole`` is true. To bound task and row size, a new segment starts every
    ``segment_turns`` turn numbers, and a new piece starts when the next turn would take the text
    past ``piece_chars``. Concatenating ``text`` in segment and piece order reconstructs the
    conversation. Turns are never split.

    Turns are ordered by number (nulls last), then by role and content. Duplicate rows produce
    duplicate turns. A null role or content is treated as empty. Rows with a null conversation id
    are dropped.
    """
    if segment_turns < 1:
        raise ValueError("a segment takes at least one turn")
    tokenizer_broadcast = broadcast_tokenizer(turns.sparkSession, tokenizer_file)
    schema, loss_roles = arrow_schema(_FORMATTED_SCHEMA), frozenset(loss_roles)

    def format_partition(batches: Batches) -> Batches:
        rows, n_chars = [], 0
        for key, group in groupby(
            _flatten_turns(batches, token_costs, tokenizer_broadcast), itemgetter(0)
        ):
            conv_id, segment, is_split = key
            pieces = chain(_pieces(group, loss_roles, piece_chars), [None])
            for piece_index, (piece, next_piece) in enumerate(pairwise(pieces)):
                is_whole = not is_split and piece_index == 0 and next_piece is None
                rows.append((conv_id, segment, piece_index, is_whole, *piece))
                n_chars += len(piece[0])
                if n_chars > SLICE_BYTES:
                    yield rows_to_batch(rows, schema)
                    rows, n_chars = [], 0
        yield rows_to_batch(rows, schema)

    normalized_df = turns.select(
        col(conv_col).cast("long").alias("conv_id"),
        col(turn_col).cast("long").alias("turn"),
        F.make_valid_utf8(col(role_col).cast("string")).alias("role"),
        _content_to_parts(turns, content_col).alias("parts"),
    )
    segment = F.coalesce(F.expr(f"turn div {segment_turns:d}"), F.lit(_LAST_SEGMENT))
    segmented_df = normalized_df.filter(F.col("conv_id").isNotNull()).withColumn(
        "segment", segment
    )
    split_flags_df = segmented_df.groupBy("conv_id").agg(
        (F.min("segment") < F.max("segment")).alias("split")
    )
    return (
        join_lookup_table(
            segmented_df,
            materialize(split_flags_df.filter("split")),
            "conv_id",
            "left",
            hot_keys=True,
        )
        .repartition("conv_id", "segment")
        .sortWithinPartitions(
            "conv_id", "segment", F.asc_nulls_last("turn"), "role", "parts"
        )
        .mapInArrow(format_partition, _FORMATTED_SCHEMA)
    )


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Compute checksums and counts to audit ``format_conversations`` output against its source.

    Returns one row per conversation with ``n_turns``; ``turns_sha256`` over each role and text,
    each followed by a line feed; ``loss_chars`` and ``loss_sha256`` over the unescaped text in the
    loss spans; and ``formatted_chars``, ``n_tokens`` and ``n_attachments``. Single-row
    conversations are hashed without a shuffle. SHA-256 is sequential, so the pieces of a split
    conversation are streamed in order through one task, which holds only a few in memory at a time.
    """
    intermediate_ddl = f"{_FORMATTED_SCHEMA}, digest struct<{_DIGESTS_SCHEMA}>"
    schema = arrow_schema(_DIGESTS_SCHEMA)
    intermediate_schema = arrow_schema(intermediate_ddl)

    def hash_whole_conversations(batches: Batches) -> Batches:
        for batch in split_batches_by_bytes(batches, "text"):
            rows = [
                {"digest": _digest(row["conv_id"], [row])} if row["whole"] else row
                for row in batch.to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(rows, intermediate_schema)

    def hash_split_conversations(batches: Batches) -> Batches:
        pieces = (
            row
            for batch in split_batches_by_bytes(batches, "text")
            for row in batch.to_pylist()
        )
        digests = (_digest(*group) for group in groupby(pieces, itemgetter("conv_id")))
        while rows := list(islice(digests, _ROWS_PER_BATCH)):
            yield rows_to_batch(rows, schema)

    intermediate_df = materialize(
        formatted.mapInArrow(hash_whole_conversations, intermediate_ddl)
    )
    whole_digests_df = intermediate_df.filter(F.isnotnull("digest")).select("digest.*")
    split_df = (
        intermediate_df.filter(F.isnull("digest")).drop("digest").repartition("conv_id")
    )
    sorted_df = split_df.sortWithinPartitions("conv_id", "segment", "piece")
    return whole_digests_df.union(
        sorted_df.mapInArrow(hash_split_conversations, _DIGESTS_SCHEMA)
    )


def _content_to_parts(turns: DataFrame, content_col: str) -> Column:
    content = col(content_col)
    if isinstance(turns.select(content).schema[0].dataType, ArrayType):
        return content
    text = F.make_valid_utf8(content.cast("string"))
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text")))


def _flatten_turns(
    batches: Batches, token_costs: AttachmentTokenCosts, tokenizer_broadcast
) -> Iterator[tuple]:
    """Yield the segment key, role, flattened turn and token count for each row."""
    encoder = None
    for batch in batches:
        encoder = encoder or Encoder(tokenizer_broadcast.value)
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            rows = batch.slice(start, _ROWS_PER_BATCH).to_pylist()
            turns = [
                TurnFlattener(row["role"], row["parts"], token_costs) for row in rows
            ]
            runs = [run for turn in turns for run in (turn.role, *turn.runs)]
            _, token_offsets = encoder.encode(pa.array(runs, pa.large_string()))
            token_counts = np.diff(
                token_offsets[np.cumsum([0, *(1 + len(turn.runs) for turn in turns)])]
            )
            for row, turn, n_text_tokens in zip(rows, turns, token_counts.tolist()):
                n_tokens = (
                    n_text_tokens
                    + _MARKERS_PER_TURN
                    + sum(attachment[-1] for attachment in turn.attachments)
                )
                yield (row["conv_id"], row["segment"], row["split"]), row[
                    "role"
                ], turn, n_tokens


def _pieces(
    segment: Iterable[tuple], loss_roles: frozenset, piece_chars: int
) -> Iterator[tuple]:
    """Concatenate a segment's turns into pieces, rebasing loss span and attachment offsets."""
    texts, spans, attachments, length, n_tokens = [], [], [], 0, 0
    for _, role, turn, turn_tokens in segment:
        if texts and length + len(turn.text) > piece_chars:
            yield "".join(texts), len(texts), n_tokens, spans, attachments
            texts, spans, attachments, length, n_tokens = [], [], [], 0, 0
        if role in loss_roles:
            spans += [(length + start, length + end) for start, end in turn.spans]
        attachments += [
            (kind, uri, length + offset, tokens)
            for kind, uri, offset, tokens in turn.attachments
        ]
        texts.append(turn.text)
        length, n_tokens = length + len(turn.text), n_tokens + turn_tokens
    yield "".join(texts), len(texts), n_tokens, spans, attachments


def _digest(conv_id: int, pieces: Iterable[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = n_tokens = n_attachments = 0
    for piece in pieces:
        for role, text in parse_turns(piece["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in piece["loss_spans"]:
            loss_text = unescape(piece["text"][span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
        formatted_chars += len(piece["text"])
        n_tokens += piece["n_tokens"]
        n_attachments += len(piece["attachments"])
    checksum_fields = turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest()
    return conv_id, n_turns, *checksum_fields, formatted_chars, n_tokens, n_attachments
