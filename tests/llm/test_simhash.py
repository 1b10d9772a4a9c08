"""Test SimHash fingerprints, anchor-based matching and connected components against brute force."""

import random
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from tests.conftest import settings
from tests.llm.conftest import LONG_TEXT, collect_by_id, prose
from unwide.llm import components, simhash
from unwide.llm.simhash import fingerprint, near_duplicates, find_near_duplicate_edges
from unwide.llm.tables import ScratchSpace


def reference_fingerprint(text):
    words = text.encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_component_labels(vertices, edges):
    component_by_vertex = {vertex: {vertex} for vertex in vertices}
    for a, b in edges:
        if component_by_vertex[a] is not component_by_vertex[b]:
            merged = component_by_vertex[a] | component_by_vertex[b]
            component_by_vertex.update(dict.fromkeys(merged, merged))
    return {vertex: min(members) for vertex, members in component_by_vertex.items()}


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


@given(st.text(" \t\n\x0b\x0c\r\x1c\xa0abABÉ"))
def test_fingerprint_matches_reference(text):
    assert fingerprint(text.encode()) == reference_fingerprint(text)


@pytest.mark.parametrize("max_distance", [1, 3, 6])
def test_anchor_edges_yield_same_components_as_brute_force(
    table, monkeypatch, max_distance
):
    monkeypatch.setattr(simhash, "STRIPE_ROWS", 40)
    monkeypatch.setattr(simhash, "CROWD_SAMPLING", 2)
    rng = random.Random(max_distance)

    def flip_bits(center, n_flips):
        return (
            center ^ sum(1 << bit for bit in rng.sample(range(64), n_flips))
        ) - 2**63

    centers = [rng.getrandbits(64) for _ in range(300)]
    boundary_cases = {
        flip_bits(c, n_flips)
        for c in centers
        for n_flips in (0, max_distance, max_distance + 1)
    }
    dense_cluster = {
        flip_bits(centers[0], rng.randint(1, max_distance + 1)) for _ in range(200)
    }
    fingerprints = sorted(boundary_cases | dense_cluster)
    with ScratchSpace() as scratch:
        edges = find_near_duplicate_edges(
            table("bits long", zip(fingerprints)), max_distance, scratch
        ).collect()
    expected = [
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= max_distance
    ]
    assert reference_component_labels(
        fingerprints, edges
    ) == reference_component_labels(fingerprints, expected)


def test_edges_are_independent_of_row_order(table, monkeypatch):
    monkeypatch.setattr(simhash, "STRIPE_ROWS", 10**6)
    # The upper 32 bits are identical, so one bucket has more pairs than fit in a comparison batch.
    fingerprints = random.Random(0).sample(range(2**18), 1_000)
    with ScratchSpace() as scratch:
        forward_edges, reverse_edges = (
            sorted(
                find_near_duplicate_edges(
                    table("bits long", zip(ordering)), 3, scratch
                ).collect()
            )
            for ordering in (fingerprints, fingerprints[::-1])
        )
    assert forward_edges == reverse_edges != []


def test_components_are_merged_across_partitions(spark, table):
    rng = random.Random(0)
    edges = [(i, i + 1) for i in range(200)] + [(300, 301 + i) for i in range(100)]
    edges += [(rng.randrange(500, 900), rng.randrange(500, 900)) for _ in range(200)]
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with settings(spark, no_coalesce_conf), ScratchSpace() as scratch:
        labels = components.component_labels(
            table("a long, b long", edges), scratch
        ).collect()
    label_by_vertex = {vertex: vertex for vertex in range(900)} | dict(labels)
    assert label_by_vertex == reference_component_labels(label_by_vertex, edges)


def test_near_duplicate_groups_match_brute_force(corpus, shuffled_joins):
    texts = [f"{prose(seed % 12, 250)} {prose(seed, seed % 5)}" for seed in range(120)]
    fingerprints = [reference_fingerprint(text) for text in texts]
    edges = [
        (i, j)
        for i, j in combinations(range(120), 2)
        if hamming_distance(fingerprints[i], fingerprints[j]) <= 3
    ]
    labels = reference_component_labels(range(120), edges)
    assert 12 <= len(set(labels.values())) < len(set(fingerprints))
    expected = {
        i: (f"{fingerprints[i]:016x}", labels[i], labels[i] == i) for i in labels
    }
    assert (
        collect_by_id(
            near_duplicates(corpus(texts)), "fingerprint", "component_id", "kept"
        )
        == expected
    )


def test_handles_edge_case_rows(odd_docs, no_docs):
    result = near_duplicates(odd_docs)
    assert result.count() == 8
    actual = collect_by_id(result, "fingerprint", "component_id")
    assert actual[3] == actual[4] == actual[5] == ("0" * 16, 3)
    assert actual[2][1] == 1
    assert actual[2**63 - 1] == (f"{reference_fingerprint(LONG_TEXT):016x}", 2**63 - 1)
    assert near_duplicates(no_docs).collect() == []
