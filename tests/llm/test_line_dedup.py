"""Tests for multi-line deduplication against a pure Python reference implementation."""

import random
from collections import Counter
from itertools import accumulate, pairwise, product

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tests.llm.conftest import LONG_TEXT, collect_by_id
from unwide.llm import line_dedup
from unwide.llm.line_dedup import remove_repeated_chunks

PASSAGE = [f"shared line {i}" for i in range(30)]


def reference_chunks(text):
    lines = text.split("\n") if text else []
    hashes = [0, *(xxh64_intdigest(line.encode(), 42) for line in lines)]
    rolling = [
        ((a << 1 | a >> 63) % 2**64 ^ b) ^ 2**63 for a, b in zip(hashes, hashes[1:])
    ]
    inner = range(1, len(lines) - 2)
    bounds = [
        0,
        *(i + 1 for i in inner if rolling[i - 1] > rolling[i] <= rolling[i + 1]),
        len(lines),
    ]
    return [
        "\n".join(lines[start:end]) for start, end in zip(bounds, bounds[1:]) if end
    ]


def reference_line_spans(text):
    """Return (line numbers, text) for every chunk and every pair of adjacent lines."""
    lines = text.split("\n") if text else []
    bounds = accumulate(
        (chunk.count("\n") + 1 for chunk in reference_chunks(text)), initial=0
    )
    spans = {*pairwise(bounds), *((i, i + 2) for i in range(len(lines) - 1))}
    return [
        (range(start, end), "\n".join(lines[start:end])) for start, end in sorted(spans)
    ]


def reference_line_dedup(texts, keep_first=True):
    span_counts = Counter(
        span for text in texts for _, span in reference_line_spans(text)
    )
    seen, result = set(), {}
    for doc_id, text in enumerate(texts):
        removed = set()
        for line_numbers, span in reference_line_spans(text):
            is_duplicate = span in seen if keep_first else span_counts[span] > 1
            if is_duplicate and "\n" in span and span.strip():
                removed.update(line_numbers)
            seen.add(span)
        lines = text.split("\n") if text else []
        result[doc_id] = "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
    return result


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    unique_lines = [
        [f"own {doc} {line}" for line in range(doc % 7)] for doc in range(30)
    ]
    with_passage = ["\n".join(lines + PASSAGE + lines[::-1]) for lines in unique_lines]
    short_texts = [
        "\n".join(rng.choices(["a", "b", "", "c\r"], k=n % 12)) for n in range(40)
    ]
    return with_passage + short_texts


@pytest.mark.parametrize("keep_first", [True, False])
def test_matches_reference(corpus, texts, keep_first):
    result = remove_repeated_chunks(corpus(texts), keep_first=keep_first)
    assert collect_by_id(result, "text") == reference_line_dedup(texts, keep_first)


def test_hash_collisions_do_not_remove_distinct_chunks(
    corpus, texts, monkeypatch, shuffled_joins
):
    monkeypatch.setattr(line_dedup, "_chunk_hash", lambda body: F.length(body) % 2)
    assert collect_by_id(
        remove_repeated_chunks(corpus(texts)), "text"
    ) == reference_line_dedup(texts)


def test_removes_duplicate_passage_at_any_offset(corpus, texts):
    removed = collect_by_id(remove_repeated_chunks(corpus(texts[:30])), "removed_lines")
    assert removed.pop(0) == 0
    assert min(removed.values()) >= len(PASSAGE) - 10


@pytest.mark.parametrize("min_lines", [2, 3])
def test_fully_removes_short_duplicate_passages_in_any_context(corpus, min_lines):
    texts, expected = [], {}
    for length, copy in product(range(1, 7), range(12)):
        passage = [f"line {i} of {length}" for i in range(length)]
        before = [f"before {length} {copy} {i}" for i in range(copy % 4)]
        after = [f"after {length} {copy} {i}" for i in range(copy % 3)]
        text = "\n".join(before + passage + after)
        should_remove = copy > 0 and length >= min_lines
        expected[len(texts)] = (
            ("\n".join(before + after), length) if should_remove else (text, 0)
        )
        texts.append(text)
    result = remove_repeated_chunks(corpus(texts), min_lines=min_lines)
    assert collect_by_id(result, "text", "removed_lines") == expected


def test_removed_chunks_counts_only_fully_removed_chunks(corpus):
    result = remove_repeated_chunks(corpus(["a\nb", "a\nb\nc", "a\nb\nc"]))
    actual = collect_by_id(result, "text", "n_chunks", "removed_chunks")
    assert actual == {0: ("a\nb", 1, 0), 1: ("c", 1, 0), 2: ("", 1, 1)}


def test_edge_case_rows(odd_docs, no_docs, table):
    result = remove_repeated_chunks(odd_docs)
    assert result.count() == 8
    actual = collect_by_id(result, "text", "n_lines", "removed_chunks")
    assert [actual[i] for i in (3, 4, 5)] == [("", 0, 0), ("", 0, 0), (" \t\n ", 2, 0)]
    assert actual[2**63 - 1][0] == LONG_TEXT
    assert remove_repeated_chunks(no_docs).collect() == []

    duplicate_docs = table(
        "doc_id long, text string", [(1, "a\nb"), (1, "a\nb"), (1, "c\nd"), (2, "a\nb")]
    )
    rows = sorted(row[:2] for row in remove_repeated_chunks(duplicate_docs).collect())
    assert rows == [(1, "a\nb"), (1, "a\nb"), (1, "c\nd"), (2, "")]
