"""Tests for tokenization, best-fit packing, and reconstructing documents from packed sequences."""

import os
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.conftest import EDGE_CASE_ROWS, prose
from unwide.llm.packing import (
    OpenWindows,
    assemble_sequences,
    chunk_documents,
    pack_documents,
    pack_chunks,
)
from unwide.llm.tokens import DEFAULT_TOKENIZER, Encoder

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\r",
    "\x1c",
    "\x85",
    "\xa0",
    " ",
    "　",
    " ",
    "'s",
]
EDGE_CASE_FRAGMENTS += [
    "'",
    "a",
    "word",
    "é",
    "à",
    "42",
    "!",
    "\U0001f600",
    "\x00",
    "<|endoftext|>",
]


@cache
def tokenizers(name=DEFAULT_TOKENIZER):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    return Tokenizer.from_str(tokenizer_json), Encoder(tokenizer_json)


def reference_token_ids(text, name=DEFAULT_TOKENIZER):
    return tokenizers(name)[0].encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
@settings(deadline=None, max_examples=200)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(name, texts):
    ids, bounds = tokenizers(name)[1].encode(pa.array(["skipped", *texts])[1:])
    actual = [ids[start:end].tolist() for start, end in zip(bounds, bounds[1:])]
    assert actual == [reference_token_ids(text, name) for text in texts]


@given(st.lists(st.integers(1, 20)))
def test_segment_tree_finds_best_fit_window(lengths):
    windows, used = OpenWindows(20), defaultdict(int)
    for length in lengths:
        best_fit_offset = max((n for n in used.values() if n + length <= 20), default=0)
        window, offset = windows.place(length)
        assert offset == used[window] == best_fit_offset
        used[window] += length


def test_sequences_contain_every_token_once_with_little_padding(corpus):
    texts = [prose(seed, seed % 90) for seed in range(300)]
    packed = pack_documents(corpus(texts), capacity=100).cache()
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed, 100, -1).collect()
    }
    rebuilt = defaultdict(list)
    for chunk in packed.orderBy("doc_id", "start").collect():
        assert chunk.start % 100 == 0
        ids = sequences[chunk.sequence_id].input_ids
        rebuilt[chunk.doc_id] += ids[chunk.offset : chunk.offset + chunk.length]
    packed.unpersist()
    assert rebuilt == {
        i: [*reference_token_ids(text), 0] for i, text in enumerate(texts)
    }
    for row in sequences.values():
        size = sum(row.lengths)
        assert row.input_ids[size:] == [-1] * (
            0 if size.bit_count() == 1 else 100 - size
        )
    assert sum(map(len, rebuilt.values())) > 0.97 * 100 * len(sequences)


def test_packing_is_contiguous_and_independent_of_input_partitioning(corpus):
    chunks = chunk_documents(
        corpus([prose(seed % 40, seed % 30) for seed in range(200)]), capacity=32
    )
    packed = sorted(pack_chunks(chunks, 3, 32).collect())
    assert packed == sorted(pack_chunks(chunks.repartition(5), 3, 32).collect())
    end_offsets = defaultdict(int)
    for chunk in sorted(packed, key=lambda chunk: chunk.offset):
        assert chunk.offset == end_offsets[chunk.sequence_id] <= 32 - chunk.length
        end_offsets[chunk.sequence_id] += chunk.length


def test_edge_case_rows(odd_docs, no_docs):
    actual = Counter(
        (row.doc_id, row.start, *np.frombuffer(row.ids, "<u4").tolist())
        for row in pack_documents(odd_docs).collect()
    )
    documents = [
        (row[0], [*reference_token_ids(row[1]), 0])
        for row in EDGE_CASE_ROWS
        if row[0] is not None
    ]
    assert actual == Counter(
        (doc_id, start, *ids[start : start + 1024])
        for doc_id, ids in documents
        for start in range(0, len(ids), 1024)
    )
    assert assemble_sequences(pack_documents(no_docs)).collect() == []
