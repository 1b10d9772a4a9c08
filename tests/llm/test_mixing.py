"""Tests for source mixing: per-source targets, sampling thresholds and nested budgets."""

from collections import defaultdict

import pytest
from xxhash import xxh64_intdigest

from tests.llm.conftest import collect_by_id
from unwide.llm import mixing
from unwide.llm.mixing import mix_sources

SOURCES = ["Z"] * 600 + ["a"] * 200 + ["b"] * 30 + ["é"] * 100 + [None] * 70
ROWS = [(i, "word\t" * (i % 17), source) for i, source in enumerate(SOURCES)]


@pytest.fixture(scope="module")
def docs(table):
    return table("doc_id long, text string, source string", ROWS)


def reference_targets(sizes, weights, budget):
    targets, uncapped_weights = {}, dict(weights)
    while True:
        scale = (budget - sum(targets.values())) / sum(uncapped_weights.values())
        capped = [
            s for s in uncapped_weights if scale * uncapped_weights[s] > 3 * sizes[s]
        ]
        if not capped:
            return targets | {
                source: scale * weight for source, weight in uncapped_weights.items()
            }
        for source in capped:
            targets[source] = 3 * sizes[source]
            del uncapped_weights[source]


def group_by_source(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row.source].append(row)
    return groups


def hash_order(row):
    return xxh64_intdigest(
        row.doc_id.to_bytes(8, "little"), xxh64_intdigest(bytes(4), 42)
    )


def test_matches_filling_each_target_in_hash_order(docs, monkeypatch, shuffled_joins):
    monkeypatch.setattr(mixing, "BUCKET_BITS", 6)
    groups = group_by_source(mix_sources(docs, (1, 2, 3)).collect())
    sizes = {
        source: sum(row.doc_id % 17 for row in rows) for source, rows in groups.items()
    }
    weights = {"Z": 1, "a": 2, "b": 3, "é": 1, None: 2}
    targets = reference_targets(sizes, weights, sum(sizes.values()))
    assert targets["b"] == 3 * sizes["b"] and targets["Z"] < sizes["Z"]
    for source, rows in groups.items():
        epochs, remaining = divmod(targets[source], sizes[source])
        for row in sorted(rows, key=hash_order):
            assert (row.size, row.source_size) == (row.doc_id % 17, sizes[source])
            assert row.target == pytest.approx(targets[source])
            assert row.taken == (epochs + (2 * remaining >= row.size)) * row.size
            remaining -= row.size


def test_smaller_budget_samples_are_subsets_of_larger_ones(docs):
    budgets = (0.0, 0.1, 0.5, 9.0)
    rows = mix_sources(docs, {"Z": 1, "a": 1, None: 0.5}, budgets).collect()
    copies = {(row.doc_id, row.budget): row.copies for row in rows}
    for doc_id, _, source in ROWS:
        copy_counts = [copies[doc_id, budget] for budget in budgets]
        assert copy_counts == sorted(copy_counts)
        assert (copy_counts[0], copy_counts[-1]) == (
            0,
            0 if source in ("b", "é") else 3,
        )


def test_edge_case_rows(odd_docs, no_docs):
    result = mix_sources(odd_docs, (1, 2, 3))
    assert result.count() == 8
    actual = collect_by_id(result, "size", "source_size", "target", "taken")
    assert actual[1] == actual[2] == (3, 9, 27.0, 9)
    assert actual[3] == actual[5] == (0, 0, 0.0, 0)
    assert actual[2**63 - 1] == (40_000, 40_000, 40_013 - 27 - 12, 40_000)
    assert mix_sources(no_docs, (1,)).collect() == []
