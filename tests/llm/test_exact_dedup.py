"""Tests for the cuckoo filter, the digest index, and exact-duplicate grouping."""

import hashlib

import numpy as np
from pyspark.sql import functions as F

from tests.llm.conftest import LONG_TEXT, collect_by_id
from unwide.llm import exact_dedup
from unwide.llm.cuckoo import CuckooFilter
from unwide.llm.exact_dedup import DigestIndex, exact_duplicates


def test_filter_has_no_false_negatives_and_few_false_positives():
    keys = np.arange(60_000)
    cuckoo = CuckooFilter(2**14)
    assert cuckoo.insert(keys)
    assert CuckooFilter.from_bytes(cuckoo.to_bytes()).contains(keys).all()
    assert cuckoo.contains(keys + len(keys)).mean() < 0.001


def test_delete_frees_slots_and_preserves_colliding_keys():
    keys = np.arange(200_000)
    cuckoo = CuckooFilter().resized(keys)
    cuckoo.delete(keys[::2])
    assert np.count_nonzero(cuckoo.slots) == len(keys) // 2
    assert cuckoo.contains(keys[1::2]).all()
    cuckoo.delete(keys[1::2])
    assert not cuckoo.slots.any()


def test_full_filter_reports_overflow():
    assert not CuckooFilter(4).insert(np.arange(17))


def test_groups_match_brute_force_with_hot_key(corpus, shuffled_joins):
    texts = (
        ["Hot"] * 40
        + ["hOT", "É", "é", "a b", "a  b"]
        + [f"t{i % 50}" for i in range(70)]
    )
    normalized = [text.encode().lower() for text in texts]
    expected = {
        i: (
            keep_id,
            normalized.count(text),
            keep_id == i,
            hashlib.sha256(text).hexdigest(),
        )
        for i, text in enumerate(normalized)
        for keep_id in [max(j for j, other in enumerate(normalized) if other == text)]
    }
    result = exact_duplicates(corpus(texts))
    assert (
        collect_by_id(result, "keep_id", "group_size", "kept", "text_sha256")
        == expected
    )


def test_digest_collisions_are_resolved_by_comparing_bytes(corpus, monkeypatch):
    monkeypatch.setattr(
        exact_dedup, "_digest", lambda sha256: F.length(sha256).cast("long")
    )
    assert collect_by_id(exact_duplicates(corpus(["a", "b", "A"])), "keep_id") == {
        0: 2,
        1: 1,
        2: 2,
    }


def test_index_supports_resize_delete_and_reload(spark, corpus, table, tmp_path):
    small_index = DigestIndex.empty(spark).insert(corpus(["one", "One", "two"]))
    new_rows = [(100 + i, f"text {i}") for i in range(400 * small_index.shards)]
    resized_index = small_index.insert(
        table("doc_id long, text string", [*new_rows, (50, "TWO")])
    )
    min_filter_bytes = resized_index.filters.agg(F.min(F.length("slots"))).first()[0]
    assert min_filter_bytes > len(CuckooFilter().to_bytes())

    resized_index.delete(table("doc_id long", [(1,), (100,), (-5,), (None,)])).save(
        str(tmp_path)
    )
    index = DigestIndex.load(spark, str(tmp_path))
    slots = [
        CuckooFilter.from_bytes(row.slots).slots for row in index.filters.collect()
    ]
    assert sum(map(np.count_nonzero, slots)) == len(new_rows) + 1
    query_docs = corpus(["ONE", "two", "text 0", "text 1", "new"])
    assert collect_by_id(index.matches(query_docs), "keep_id") == {0: 0, 1: 50, 3: 101}
    assert collect_by_id(index.duplicates().filter("group_size > 1"), "keep_id") == {
        2: 50,
        50: 50,
    }


def test_edge_case_rows(odd_docs, no_docs):
    result = exact_duplicates(odd_docs)
    assert result.count() == 8
    groups = collect_by_id(result, "keep_id", "group_size")
    assert [groups[i] for i in (1, 2, 3, 4, 5)] == [
        (2, 3),
        (2, 3),
        (4, 2),
        (4, 2),
        (5, 1),
    ]
    assert (
        collect_by_id(result, "text_sha256")[2**63 - 1]
        == hashlib.sha256(LONG_TEXT.encode()).hexdigest()
    )
    assert exact_duplicates(no_docs).collect() == []


def test_index_reshards_when_over_capacity(spark, corpus, monkeypatch):
    monkeypatch.setattr(exact_dedup, "DOCUMENTS_PER_SHARD", 4)
    empty = DigestIndex.empty(spark)
    half = 5 * empty.shards
    docs = corpus([f"text {i % half}" for i in range(2 * half)])
    small = empty.insert(docs.filter(docs.doc_id < half))
    resharded = small.insert(docs.filter(docs.doc_id >= half))
    assert empty.shards == small.shards < resharded.shards
    assert collect_by_id(resharded.duplicates(), "keep_id") == {
        i: half + i % half for i in range(2 * half)
    }
    assert collect_by_id(resharded.matches(corpus(["TEXT 1", "other"])), "keep_id") == {
        0: half + 1
    }
