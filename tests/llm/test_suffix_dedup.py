"""Test maximal repeat detection and substring deduplication against brute force."""

import random
from collections import defaultdict

import pytest

from tests.llm.conftest import LONG_TEXT, collect_by_id, prose
from unwide.llm import repeat_starts, suffix_dedup
from unwide.llm.suffix_dedup import maximal_repeats, remove_repeated_substrings


def reference_substring_dedup(texts, length):
    """Return the remaining bytes and the number of removed spans for each document."""
    seen, result = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removal_mask[start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
        remaining = bytes(
            byte for byte, removed in zip(data, removal_mask) if not removed
        )
        result[doc_id] = remaining, (b"\0" + removal_mask).count(b"\0\1")
    return result


def collect_dedup_results(result):
    rows_by_id = collect_by_id(result, "remaining", "spans", "n_bytes", "n_removed")
    assert all(
        len(remaining) == n_bytes - n_removed
        for remaining, _, n_bytes, n_removed in rows_by_id.values()
    )
    return {
        doc_id: (bytes(remaining), len(spans))
        for doc_id, (remaining, spans, *_) in rows_by_id.items()
    }


def reference_maximal_repeats(texts, length):
    occurrences_by_substring = defaultdict(set)
    for doc_id, text in enumerate(texts):
        for start in range(len(text)):
            for end in range(start + length, len(text) + 1):
                occurrences_by_substring[text[start:end]].add((doc_id, start))

    def has_distinct_neighbors(occurrences, offset):
        neighbors = {
            texts[d][s + offset] if 0 <= s + offset < len(texts[d]) else d
            for d, s in occurrences
        }
        return len(neighbors) > 1

    return sorted(
        (len(repeat), sorted(occurrences))
        for repeat, occurrences in occurrences_by_substring.items()
        if has_distinct_neighbors(occurrences, -1)
        and has_distinct_neighbors(occurrences, len(repeat))
    )


def random_two_letter_texts(seed):
    rng = random.Random(seed)
    texts = ["".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(40)]
    return [*texts, texts[0], texts[1][3:], "a" * 50, "ab" * 30]


def test_deduplicates_copies_shared_passages_and_periodic_texts(
    corpus, monkeypatch, shuffled_joins
):
    monkeypatch.setattr(repeat_starts, "_TILE", 700)
    monkeypatch.setattr(repeat_starts, "KEYS_PER_SHARD", 2_000)
    passage = prose(0, 80)
    texts = [
        f"{prose(seed, seed)} {passage[seed % 9 :]} {prose(-seed, 40)}"
        for seed in range(60)
    ]
    texts += [texts[5], texts[7][:300] + "é" + texts[7][300:], "é" * 400, "abc " * 200]
    texts += [f"<{passage[:size]}>" for size in (99, 100, 101)] + [
        passage[:50],
        passage[50:140],
    ]
    result = remove_repeated_substrings(corpus(texts))
    assert collect_dedup_results(result) == reference_substring_dedup(
        dict(enumerate(texts)), 100
    )


@pytest.mark.parametrize(("length", "section_starts"), [(1, 4), (9, 1), (11, 3)])
def test_result_is_independent_of_section_and_scan_size(
    corpus, monkeypatch, length, section_starts
):
    monkeypatch.setattr(suffix_dedup, "ROWS_PER_SCAN", 5)
    texts = random_two_letter_texts(length)
    result = remove_repeated_substrings(
        corpus(texts), min_length=length, section_starts=section_starts
    )
    assert collect_dedup_results(result) == reference_substring_dedup(
        dict(enumerate(texts)), length
    )


def test_finds_all_occurrences_of_maximal_repeats(corpus, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "ROWS_PER_SCAN", 7)
    texts = random_two_letter_texts(0)
    groups = defaultdict(list)
    for row in maximal_repeats(
        corpus(texts), min_length=6, section_starts=None
    ).collect():
        groups[row.group_id, row.length, row.n_occurrences].append(
            (row.doc_id, row.start)
        )
    assert all(len(occurrences) == size for (_, _, size), occurrences in groups.items())
    actual = sorted(
        (length, sorted(occurrences)) for (_, length, _), occurrences in groups.items()
    )
    assert actual == reference_maximal_repeats(texts, 6)


def test_handles_edge_case_rows(odd_docs, no_docs, table):
    duplicate_df = table("doc_id long, text string", [(9, LONG_TEXT[1_000:])])
    actual = collect_dedup_results(
        remove_repeated_substrings(odd_docs.unionByName(duplicate_df, True))
    )
    assert len(actual) == 8
    assert (actual[1], actual[3]) == ((b"The same text", 0), (b"", 0))
    assert actual[9] == (LONG_TEXT[1_000:].encode(), 0)
    assert actual[2**63 - 1] == (LONG_TEXT[:1_000].encode(), 1)
    assert remove_repeated_substrings(no_docs).collect() == []
