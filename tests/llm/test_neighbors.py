"""Tests for Hilbert keys and approximate nearest neighbor search, checked against brute force."""

from itertools import product

import numpy as np
import pytest

from unwide.llm import neighbors
from unwide.llm.hilbert import hilbert_keys
from unwide.llm.neighbors import nearest_neighbors

SCHEMA = "vec_id long, embedding array<double>"


@pytest.mark.parametrize(("axes", "bits"), [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=axes)))
    keys = [key.tobytes() for key in hilbert_keys(cells, bits)]
    assert len(set(keys)) == len(cells)
    path = cells[sorted(range(len(keys)), key=keys.__getitem__)]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_recall_generalizes_beyond_probe_queries(table, monkeypatch):
    monkeypatch.setattr(neighbors, "SEGMENT_ROWS", 1_000)
    monkeypatch.setattr(neighbors, "SLICE_QUERIES", 60)
    rng = np.random.default_rng(0)
    vectors = 2 + rng.normal(size=(40, 32))[rng.integers(40, size=4_000)]
    vectors += 0.4 * rng.normal(size=vectors.shape)
    df = table(SCHEMA, list(enumerate(vectors.tolist())))
    actual = nearest_neighbors(
        df, df.filter("vec_id % 10 = 0"), probe_queries=100
    ).collect()

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T - 9 * np.eye(len(unit_vectors))
    expected = {
        (q, v) for q in range(0, 4_000, 10) for v in np.argsort(-cosines[q])[:5]
    }
    assert len(actual) == len(expected)
    assert len(expected & {(row.query_id, row.vec_id) for row in actual}) >= 0.9 * len(
        expected
    )
    assert all(
        abs(row.score - cosines[row.query_id, row.vec_id]) < 1e-12 for row in actual
    )
    assert actual[0].window < 40


def test_multi_pass_search_matches_single_pass(table, monkeypatch):
    df = table(
        SCHEMA, list(enumerate(np.random.default_rng(2).normal(size=(600, 8)).tolist()))
    )

    def search():
        queries = df.filter("vec_id % 10 = 0")
        return sorted(nearest_neighbors(df, queries, curves=3, recall=0.7).collect())

    single_pass_result = search()
    monkeypatch.setattr(neighbors, "COMPONENTS_PER_PASS", 0)
    assert search() == single_pass_result


def test_duplicate_vectors_break_ties_by_smallest_id(table):
    rng = np.random.default_rng(1)
    rows = [
        (i, [1.0, 2.0, 3.0] if i % 3 else rng.normal(size=3).tolist())
        for i in range(900)
    ]
    rows = table(SCHEMA, rows)
    result = nearest_neighbors(rows, rows.filter("vec_id IN (2, 700)"), k=3, curves=4)
    ranked = [
        (row.query_id, row.vec_id)
        for row in result.orderBy("query_id", "rank").collect()
    ]
    assert ranked == [(2, 1), (2, 4), (2, 5), (700, 1), (700, 2), (700, 4)]


def test_edge_case_rows(table):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        (1, [1e300, 0.0]),
        (1, [1e300, 0.0]),
        (2, [1e-300, 1e-300]),
        (3, [-2.0]),
        (None, [1.0]),
    ]
    rows += enumerate(invalid, start=10)
    df = table(
        f"{SCHEMA}, id string, vector string",
        [(*row, "clash", "clash") for row in rows],
    )
    actual = sorted(row[:4] for row in nearest_neighbors(df, df, curves=2).collect())
    cos_45 = pytest.approx(0.5**0.5)
    cos_135 = pytest.approx(-(0.5**0.5))
    assert actual[:3] == [(1, 1, 2, cos_45), (1, 2, 3, -1.0), (2, 1, 1, cos_45)]
    assert actual[3:] == [(2, 2, 3, cos_135), (3, 1, 2, cos_135), (3, 2, 1, -1.0)]
    single_id_df = df.filter("vec_id = 1")
    assert nearest_neighbors(single_id_df, single_id_df, curves=2).collect() == []
    assert nearest_neighbors(table(SCHEMA, []), df).collect() == []
