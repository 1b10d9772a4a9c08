"""Tests for dependency inference and data-independent schema design."""

from unittest.mock import Mock

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.brute_force import subsets
from unwide import FD, JD, MVD, Declarations, NormalForm, inference
from unwide.inference import closure
from unwide.model import table_names
from unwide.plans import design

COLUMNS = tuple("abcde")
fd_sides = st.lists(st.sampled_from(COLUMNS), min_size=1, max_size=3, unique=True)
fd_lists = st.lists(st.builds(FD, fd_sides, fd_sides), max_size=5)
deterministic_settings = settings(derandomize=True, deadline=None, database=None)


def brute_force_candidate_keys(columns, fds):
    superkeys = [s for s in subsets(columns, 1, 5) if closure(s, fds) >= set(columns)]
    return [
        key
        for key in superkeys
        if not any(set(other) < set(key) for other in superkeys)
    ]


def has_lossless_join_order(start_spec, specs, fds):
    """Return whether successive joins, each on a superkey of the added table, cover all columns."""
    joined_columns = set(start_spec.columns)
    for spec in specs * len(specs):
        if closure(joined_columns & set(spec.columns), fds) >= set(spec.columns):
            joined_columns |= set(spec.columns)
    return joined_columns == set(COLUMNS)


@deterministic_settings
@given(fd_lists)
def test_minimal_cover_is_equivalent_and_irreducible(fds):
    cover = inference.minimal_cover(fds)
    assert all(closure(s, cover) == closure(s, fds) for s in subsets(COLUMNS, 1, 5))
    for fd in cover:
        assert fd.rhs[0] not in closure(
            fd.lhs, [other for other in cover if other != fd]
        )
        assert all(
            fd.rhs[0] not in closure(set(fd.lhs) - {name}, cover) for name in fd.lhs
        )


@deterministic_settings
@given(fd_lists, fd_sides)
def test_candidate_keys_match_brute_force(fds, key):
    actual = inference.candidate_keys(COLUMNS, tuple(key), fds)
    assert sorted(actual) == sorted(
        brute_force_candidate_keys(COLUMNS, [*fds, FD(key, COLUMNS)])
    )


@deterministic_settings
@given(fd_lists)
def test_3nf_synthesis_is_lossless_dependency_preserving_and_in_3nf(fds):
    specs = design.synthesize_3nf(
        design.TableSpec(COLUMNS, brute_force_candidate_keys(COLUMNS, fds)[0]), fds
    )
    assert any(has_lossless_join_order(spec, specs, fds) for spec in specs)
    assert all(
        inference.is_preserved(fd, [s.columns for s in specs], fds) for fd in fds
    )
    for columns, key in specs:
        assert closure(key, fds) >= set(columns)
        prime = set(inference.prime_columns(brute_force_candidate_keys(columns, fds)))
        for lhs in subsets(columns, 1, 5):
            implied = closure(lhs, fds) & set(columns)
            assert implied == set(columns) or implied <= prime | set(lhs)


@deterministic_settings
@given(fd_lists)
def test_2nf_decomposition_is_lossless_and_removes_partial_dependencies(fds):
    specs = design.decompose_to_2nf(
        design.TableSpec(COLUMNS, brute_force_candidate_keys(COLUMNS, fds)[0]), fds
    )
    assert any(has_lossless_join_order(spec, specs, fds) for spec in specs)
    for columns, _ in specs:
        keys = brute_force_candidate_keys(columns, fds)
        non_prime = set(columns) - set(inference.prime_columns(keys))
        partial_keys = [
            subset for key in keys for subset in subsets(key, 1, len(key) - 1)
        ]
        assert not any(closure(subset, fds) & non_prime for subset in partial_keys)


@deterministic_settings
@given(fd_lists, fd_sides)
def test_project_fds_preserves_closures_over_remaining_columns(fds, dropped_columns):
    remaining = [name for name in COLUMNS if name not in dropped_columns]
    projected_fds = inference.project_fds(fds, remaining)
    assert all(
        closure(s, projected_fds) == closure(s, fds) & set(remaining)
        for s in subsets(remaining, 1, 5)
    )


@deterministic_settings
@given(fd_lists)
@example([FD("a", "b"), FD(["b", "c"], "d")])
def test_bcnf_decomposition_leaves_only_superkey_determinants(fds):
    evidence = Mock(repeats=lambda lhs, columns: not closure(lhs, fds) >= set(columns))
    source_spec = design.TableSpec(COLUMNS, brute_force_candidate_keys(COLUMNS, fds)[0])
    for columns, key in design.decompose_to_bcnf(source_spec, fds, evidence):
        assert closure(key, fds) >= set(columns)
        for lhs in subsets(columns, 1, 5):
            assert closure(lhs, fds) & set(columns) in (set(lhs), set(columns))


def test_keys_imply_join_dependency_only_if_they_connect_all_components():
    chain_jd = JD([("a", "b"), ("b", "c"), ("a", "d")])
    assert inference.implied_by_keys(chain_jd, [("a",), ("b",)])
    assert not inference.implied_by_keys(chain_jd, [("a",)])
    assert inference.implied_by_keys(JD([("a", "b"), "a"]), [])


def test_colliding_table_names_get_numeric_suffix():
    names = table_names([("a", "b"), ("a_b",), ("a", "c")])
    assert names == ["a_b_table", "a_b_table_2", "a_c_table"]


@pytest.mark.parametrize(
    "text, label", [(1, "1NF"), ("3", "3NF"), ("b", "BCNF"), (4, "4NF"), ("5nf", "5NF")]
)
def test_normal_form_parse_accepts_aliases(text, label):
    assert NormalForm.parse(text).label == label


@pytest.mark.parametrize(
    "build", [lambda: NormalForm.parse(6), lambda: FD([], "a"), lambda: JD("a")]
)
def test_invalid_declarations_raise_value_error(build):
    with pytest.raises(ValueError):
        build()


def test_declarations_group_added_dependencies_by_type():
    declarations = Declarations("a", [FD("a", "b")]).plus([MVD("a", "b"), FD("b", "c")])
    assert declarations.fds == [FD("a", "b"), FD("b", "c")]
    assert declarations.mvds == [MVD("a", "b")]
