"""Dependencies, normal forms and the tables that a decomposition produces."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from enum import IntEnum
from typing import ClassVar

from pyspark.sql import DataFrame

Columns = tuple[str, ...]
ColumnNames = str | Iterable[str]


def names(columns: ColumnNames) -> Columns:
    """Convert one or more column names to a deduplicated tuple."""
    return (columns,) if isinstance(columns, str) else tuple(dict.fromkeys(columns))


def intersect_columns(columns: Iterable[str], included: Iterable[str]) -> Columns:
    """Return the ``columns`` that are in ``included``, preserving their order."""
    included = set(included)
    return tuple(name for name in columns if name in included)


def without(columns: Iterable[str], excluded: Iterable[str]) -> Columns:
    """Return the ``columns`` that are not in ``excluded``, preserving their order."""
    excluded = set(excluded)
    return tuple(name for name in columns if name not in excluded)


def label(columns: Iterable[str]) -> str:
    """Format column names as a comma-separated string for reports."""
    return ",".join(columns)


def table_names(keys: Iterable[Columns]) -> list[str]:
    """Name each table ``<key columns>_table``, adding a numeric suffix on collisions."""
    name_counts: Counter[str] = Counter()
    unique_names = []
    for key in keys:
        name = "_".join(key) + "_table"
        name_counts[name] += 1
        unique_names.append(
            name if name_counts[name] == 1 else f"{name}_{name_counts[name]}"
        )
    return unique_names


@dataclass(frozen=True, init=False)
class _ArrowDependency:
    lhs: Columns
    rhs: Columns
    symbol: ClassVar[str]

    def __init__(self, lhs: ColumnNames, rhs: ColumnNames):
        object.__setattr__(self, "lhs", names(lhs))
        object.__setattr__(self, "rhs", names(rhs))
        if not self.lhs or not self.rhs:
            raise ValueError("a dependency needs at least one column on each side")

    @property
    def columns(self) -> Columns:
        """All columns referenced by the dependency."""
        return names(self.lhs + self.rhs)

    @property
    def dependents(self) -> Columns:
        """The ``rhs`` columns that are not in ``lhs``."""
        return without(self.rhs, self.lhs)

    def __str__(self) -> str:
        return f"{', '.join(self.lhs)} {self.symbol} {', '.join(self.rhs)}"


class FD(_ArrowDependency):
    """Functional dependency: rows that agree on ``lhs`` agree on ``rhs``."""

    symbol = "->"


class MVD(_ArrowDependency):
    """Multivalued dependency: per ``lhs`` value, ``rhs`` is independent of the other columns."""

    symbol = "->>"

    def within(self, columns: Iterable[str]) -> Split:
        """Return the binary decomposition this dependency implies for a table with ``columns``."""
        non_lhs_cols = without(columns, self.lhs)
        return Split(
            self.lhs,
            intersect_columns(non_lhs_cols, self.rhs),
            without(non_lhs_cols, self.rhs),
        )


@dataclass(frozen=True)
class Split:
    """A binary decomposition into the tables ``shared + left`` and ``shared + right``."""

    shared: Columns
    left: Columns
    right: Columns

    @property
    def columns(self) -> Columns:
        """All columns across both tables."""
        return self.shared + self.left + self.right

    @property
    def trivial(self) -> bool:
        """Whether one of the two tables has all the columns."""
        return not self.left or not self.right


@dataclass(frozen=True, init=False)
class JD:
    """Join dependency: the table equals the natural join of its projections on ``components``."""

    components: tuple[Columns, ...]

    def __init__(self, components: Iterable[ColumnNames]):
        object.__setattr__(
            self, "components", tuple(names(component) for component in components)
        )
        if len(self.components) < 2 or not all(self.components):
            raise ValueError(
                "a join dependency needs at least two non-empty components"
            )

    @classmethod
    def omitting_each(cls, columns: Iterable[str]) -> JD:
        """Build the JD whose components each omit one column. Every non-trivial JD implies it."""
        columns = tuple(columns)
        return cls(without(columns, [omitted]) for omitted in reversed(columns))

    @property
    def columns(self) -> Columns:
        """All columns referenced by the dependency."""
        return names(name for component in self.components for name in component)

    def __str__(self) -> str:
        return ";".join(label(component) for component in self.components)


def to_singleton_fds(fds: Iterable[FD]) -> list[FD]:
    """Split FDs so each has one dependent column, dropping trivial and duplicate FDs."""
    return list(dict.fromkeys(FD(fd.lhs, name) for fd in fds for name in fd.dependents))


@dataclass(frozen=True)
class Declarations:
    """User-declared constraints on a table. See ``normalize`` for the meaning of each field."""

    key: ColumnNames
    fds: Sequence[FD] = ()
    mvds: Sequence[MVD] = ()
    jds: Sequence[JD] = ()
    multivalued: ColumnNames = ()
    other_keys: Sequence[ColumnNames] = ()

    def plus(self, dependencies: Sequence[FD | MVD | JD]) -> Declarations:
        """Return a copy with the given FDs, MVDs and JDs appended."""
        combined = [*self.fds, *self.mvds, *self.jds, *dependencies]
        fds, mvds, jds = (
            [d for d in combined if isinstance(d, kind)] for kind in (FD, MVD, JD)
        )
        return replace(self, fds=fds, mvds=mvds, jds=jds)


class NormalForm(IntEnum):
    """Normal forms, ordered from weakest to strongest. Each implies the preceding ones."""

    UNNORMALIZED = 0
    FIRST = 1
    SECOND = 2
    THIRD = 3
    BOYCE_CODD = 4
    FOURTH = 5
    FIFTH = 6

    @property
    def label(self) -> str:
        """The standard abbreviation of the normal form."""
        return ("UNF", "1NF", "2NF", "3NF", "BCNF", "4NF", "5NF")[self]

    @classmethod
    def parse(cls, target: NormalForm | int | str) -> NormalForm:
        """Parse a target given as 1, 2, 3, B, 4 or 5, or as an abbreviation such as ``3NF``."""
        if isinstance(target, cls):
            return target
        for form in list(cls)[1:]:
            if str(target).strip().upper() in (form.label, form.label[0]):
                return form
        raise ValueError(f"unknown normal form {target!r}; choose 1, 2, 3, B, 4 or 5")


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key whose ``columns`` reference ``parent_columns`` in the ``parent`` table."""

    columns: Columns
    parent: str
    parent_columns: Columns

    def __str__(self) -> str:
        return f"({label(self.columns)}) -> {self.parent}({label(self.parent_columns)})"


@dataclass(frozen=True)
class Relation:
    """A table with its declared key, foreign keys and additional ``unique`` constraints."""

    df: DataFrame
    key: Columns
    foreign_keys: tuple[ForeignKey, ...] = ()
    unique: tuple[Columns, ...] = ()


@dataclass(frozen=True)
class Finding:
    """The result of validating one declared constraint against the data.

    ``kind`` is ``key``, ``fd``, ``mvd`` or ``jd``. For a key or an FD, ``excess`` counts the value
    combinations beyond one per determinant value. Otherwise, it counts the spurious rows that
    decomposing and rejoining the table would produce.
    """

    kind: str
    claim: str
    excess: int

    @property
    def holds(self) -> bool:
        """Whether the data satisfies the constraint."""
        return self.excess == 0

    def as_dict(self) -> dict:
        """Serialize the finding to a dict for reports."""
        return {**vars(self), "holds": self.holds}

    def __str__(self) -> str:
        unit = (
            "extra value combinations"
            if self.kind in ("key", "fd")
            else "spurious rows"
        )
        status = "holds" if self.holds else f"is broken ({unit}: {self.excess})"
        return f"{self.kind} {self.claim} {status}"


class DependencyViolation(ValueError):
    """Raised when the data violates declared constraints that a decomposition relies on."""

    def __init__(self, findings: Iterable[Finding]):
        self.findings = tuple(findings)
        super().__init__("; ".join(map(str, self.findings)))


class VerificationFailed(RuntimeError):
    """Raised when written tables fail read-back verification."""


def validate_policy(on_violation: str) -> None:
    """Raise ``ValueError`` if ``on_violation`` is not a supported policy."""
    if on_violation not in ("raise", "skip"):
        raise ValueError("on_violation must be 'raise' or 'skip'")


def apply_policy(findings: Iterable[Finding], on_violation: str) -> None:
    """Raise ``DependencyViolation`` for any violated constraints, unless the policy is ``skip``."""
    validate_policy(on_violation)
    violations = [finding for finding in findings if not finding.holds]
    if violations and on_violation == "raise":
        raise DependencyViolation(violations)


@dataclass(frozen=True, eq=False)
class Decomposition(Mapping[str, Relation]):
    """A mapping of table names to relations, with metadata about the decomposition.

    Attributes:
        source: The denormalized table that their natural join reconstructs, if any.
        findings: The validation result for each declared constraint.
        unpreserved: The dependencies that can only be enforced across tables.
        already_met: Whether the input already satisfied the target normal form.
        source_rows: The distinct row count of ``source``, if computed.
        rows_of: Returns the rows of the table with the given columns, before deduplication.
    """

    tables: dict[str, Relation]
    source: DataFrame | None = field(default=None, repr=False)
    findings: tuple[Finding, ...] = ()
    unpreserved: tuple[FD, ...] = ()
    already_met: bool = False
    source_rows: int | None = None
    rows_of: Callable[[Columns], DataFrame] | None = field(
        default=None, repr=False, compare=False
    )

    def __getitem__(self, name: str) -> Relation:
        return self.tables[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self.tables)

    def __len__(self) -> int:
        return len(self.tables)

    @property
    def frames(self) -> dict[str, DataFrame]:
        """The DataFrame of each table, keyed by table name."""
        return {name: relation.df for name, relation in self.items()}

    @property
    def broken(self) -> list[Finding]:
        """The findings for constraints that the data violates."""
        return [finding for finding in self.findings if not finding.holds]
