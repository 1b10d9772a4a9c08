"""Dependency inference. These helpers operate on column names only and never read data."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import combinations, product

from unwide.model import (
    FD,
    JD,
    Columns,
    intersect_columns,
    names,
    to_singleton_fds,
    without,
)


def closure(columns: Iterable[str], fds: Sequence[FD]) -> set[str]:
    """Return all columns that ``columns`` determine under ``fds``, directly or transitively."""
    determined = set(columns)
    while (
        new_columns := {
            name for fd in fds if determined.issuperset(fd.lhs) for name in fd.rhs
        }
        - determined
    ):
        determined |= new_columns
    return determined


def remove_extraneous_columns(
    columns: Columns, targets: Iterable[str], fds: Sequence[FD], keep: Columns = ()
) -> Columns:
    """Drop columns, in reverse order, that aren't in ``keep`` or needed to determine ``targets``."""
    for name in reversed(without(columns, keep)):
        remaining = without(columns, [name])
        if closure(remaining, fds).issuperset(targets):
            columns = remaining
    return columns


def minimal_cover(fds: Sequence[FD]) -> list[FD]:
    """Return equivalent FDs with one dependent each and no extraneous columns or redundant FDs."""
    cover = to_singleton_fds(
        FD(remove_extraneous_columns(f.lhs, f.rhs, fds), f.rhs)
        for f in to_singleton_fds(fds)
    )
    for fd in reversed(cover.copy()):
        other_fds = [other for other in cover if other != fd]
        if closure(fd.lhs, other_fds).issuperset(fd.rhs):
            cover = other_fds
    return cover


def project_fds(fds: Sequence[FD], columns: Sequence[str]) -> list[FD]:
    """Project ``fds`` onto ``columns``, eliminating the other columns one by one by resolution.

    For example, eliminating ``b`` from ``a -> b`` and ``b, c -> d`` gives ``a, c -> d``
    (Gottlob, 1987).
    """
    projected = to_singleton_fds(fds)
    for eliminated in without(
        names(name for fd in fds for name in fd.columns), columns
    ):
        resolvents = [
            FD(upstream.lhs + without(downstream.lhs, [eliminated]), downstream.rhs)
            for upstream, downstream in product(projected, projected)
            if eliminated in upstream.rhs and eliminated in downstream.lhs
        ]
        projected = to_singleton_fds(
            [fd for fd in projected if eliminated not in fd.columns] + resolvents
        )
        projected = minimal_cover(projected) if resolvents else projected
    return projected


def group_by_determinant(fds: Iterable[FD]) -> list[FD]:
    """Merge FDs that share a determinant into a single FD with all of their dependents."""
    merged: dict[frozenset[str], FD] = {}
    for fd in fds:
        existing = merged.get(frozenset(fd.lhs), fd)
        merged[frozenset(fd.lhs)] = FD(existing.lhs, existing.rhs + fd.rhs)
    return list(merged.values())


def candidate_keys(
    columns: Sequence[str], key: Columns, fds: Sequence[FD]
) -> list[Columns]:
    """Return all candidate keys implied by ``key`` and ``fds`` (Lucchesi and Osborn, 1978)."""
    all_fds = [*fds, FD(key, columns)]
    keys = [
        remove_extraneous_columns(intersect_columns(columns, key), columns, all_fds)
    ]
    for current_key in keys:
        for fd in all_fds:
            superkey = intersect_columns(columns, fd.lhs + without(current_key, fd.rhs))
            if all(without(existing_key, superkey) for existing_key in keys):
                keys.append(remove_extraneous_columns(superkey, columns, all_fds))
    return keys


def prime_columns(keys: Iterable[Columns]) -> Columns:
    """Return the columns that belong to at least one key."""
    return names(name for key in keys for name in key)


def partial_dependencies(
    columns: Sequence[str], key: Columns, fds: Sequence[FD]
) -> list[FD]:
    """Return all minimal FDs from a proper subset of a candidate key to a non-prime column."""
    keys = candidate_keys(columns, key, fds)
    non_prime = without(columns, prime_columns(keys))
    key_subsets = {
        subset: None
        for k in keys
        for n in range(1, len(k))
        for subset in combinations(k, n)
    }
    return [
        FD(subset, name)
        for subset in sorted(key_subsets, key=len)
        for name in intersect_columns(non_prime, closure(subset, fds))
        if remove_extraneous_columns(subset, [name], fds) == subset
    ]


def is_preserved(fd: FD, tables: Sequence[Columns], fds: Sequence[FD]) -> bool:
    """Check whether enforcing ``fds`` within each individual table also enforces ``fd``."""
    determined = set(fd.lhs)
    while (
        new_columns := {
            n
            for t in tables
            for n in intersect_columns(
                t, closure(intersect_columns(t, determined), fds)
            )
        }
        - determined
    ):
        determined |= new_columns
    return determined.issuperset(fd.rhs)


def implied_by_keys(jd: JD, keys: Sequence[Columns]) -> bool:
    """Check whether merging components that share a key yields the full table (Fagin, 1979)."""
    components = [set(component) for component in jd.components]
    while True:
        for a, b in combinations(components, 2):
            if any((a & b).issuperset(key) for key in keys):
                components = [
                    a | b,
                    *[
                        other
                        for other in components
                        if other is not a and other is not b
                    ],
                ]
                break
        else:
            return set(jd.columns) in components
