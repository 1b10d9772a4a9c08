"""Batch tokenization that encodes each distinct word only once."""

from __future__ import annotations

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from unwide.llm.arrays import to_bytes_and_offsets

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ID_TYPE = np.dtype("<u4")

# Each cached word uses about 150 bytes of task memory.
MAX_CACHED_WORDS = 500_000

# In UTF-8, every non-ASCII whitespace character has one of these as its second-to-last byte.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a tokenizer file's JSON, by default ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    return spark.sparkContext.broadcast(file.read_text(encoding="utf-8"))


class Encoder:
    """Produces the same token ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    A byte-level tokenizer never merges across the start of a whitespace run, so texts can be split
    there into words whose token ids are cached. Other tokenizers receive the full texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[bytes, bytes] = {}
        self._by_word = _splits_at_spaces(json.loads(tokenizer_json))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and their offsets (each text's start, plus the end)."""
        data, text_offsets = to_bytes_and_offsets(texts)
        boundaries = (
            _word_starts(data) if self._by_word else np.zeros(len(data) + 1, bool)
        )
        boundaries[text_offsets] = True
        boundaries = np.flatnonzero(boundaries)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        ).dictionary_encode()
        ids, id_offsets = to_bytes_and_offsets(
            self._ids_of(words.dictionary).take(words.indices)
        )
        return (
            ids.view(ID_TYPE),
            id_offsets[np.searchsorted(boundaries, text_offsets)] // ID_TYPE.itemsize,
        )

    def _ids_of(self, distinct_words: pa.Array) -> pa.Array:
        words = distinct_words.to_numpy(zero_copy_only=False).tolist()
        ids = list(map(self._known.get, words))
        cache_misses = [i for i, packed_ids in enumerate(ids) if packed_ids is None]
        should_cache = self._by_word and len(self._known) < MAX_CACHED_WORDS
        for i, packed_ids in zip(
            cache_misses, self._tokenize([words[i] for i in cache_misses]), strict=True
        ):
            ids[i] = packed_ids
            if should_cache and len(packed_ids) <= 64:
                self._known[words[i]] = packed_ids
        return pa.array(ids, pa.large_binary())

    def _tokenize(self, words: list[bytes], batch_size: int = 2_000) -> list[bytes]:
        """Return each word's packed token ids. Batching is far cheaper than one call per word."""
        packed = []
        for batch_start in range(0, len(words), batch_size):
            batch = [
                word.decode(errors="replace")
                for word in words[batch_start : batch_start + batch_size]
            ]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids = np.array(encoding.ids, ID_TYPE).tobytes()
            offsets = (
                np.searchsorted(encoding.word_ids, np.arange(len(batch) + 1))
                * ID_TYPE.itemsize
            )
            offsets = offsets.tolist()
            packed += [ids[start:end] for start, end in zip(offsets, offsets[1:])]
        return packed


def _splits_at_spaces(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token["rstrip"] or token["content"].split() != [token["content"]]
            for token in config.get("added_tokens", ())
        )
    )


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces and line feeds that are guaranteed to follow non-whitespace."""
    space_offsets = np.flatnonzero((data[2:] == 0x20) | (data[2:] == 0x0A)) + 2
    previous_bytes = data[space_offsets - 1]
    is_boundary = previous_bytes > 0x20
    non_ascii = np.flatnonzero(previous_bytes >= 0x80)
    is_boundary[non_ascii] = ~np.isin(
        data[space_offsets[non_ascii] - 2], _WIDE_SPACE_BYTES
    )
    starts = np.zeros(len(data) + 1, bool)
    starts[space_offsets] = is_boundary
    return starts
