"""Normal-form checks.

Each check tests only its own normal form and returns one row per column or dependency, with a
``violates`` flag and the supporting counts. Checks for 2NF and above run on the table's distinct
rows, and a declared dependency counts only if it holds in the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, VariantType

from unwide import inference
from unwide.functions.columns import (
    NESTED_TYPES,
    col,
    columns_of_type,
    literal_at,
    require_columns,
)
from unwide.functions.values import JSON_KINDS, json_kind
from unwide.model import (
    FD,
    JD,
    MVD,
    ColumnNames,
    NormalForm,
    label,
    names,
    to_singleton_fds,
    without,
)
from unwide.operators.clustering import distinct_counts
from unwide.operators.compare import check_lossless
from unwide.operators.mvds import split_counts
from unwide.operators.stacking import RULE, build_rule_report, union_all
from unwide.runtime import parallel_map, report_frame


def check_1nf(
    df: DataFrame,
    multivalued: ColumnNames = (),
    json_columns: ColumnNames = (),
    sep: str = ",",
) -> DataFrame:
    """Count the non-atomic values in each column and flag columns with mixed types.

    Arrays, maps and structs are never atomic. Strings are atomic unless the column is listed in
    ``multivalued`` and the value contains ``sep``. Variant columns and ``json_columns`` are checked
    by the JSON type of each value, and are the only columns that can have mixed types.
    """
    multivalued_cols = names(multivalued)
    json_cols = names(json_columns)
    require_columns(df, multivalued_cols, json_cols)

    def classify_values(field: StructField) -> Column:
        value = col(field.name)
        if isinstance(field.dataType, NESTED_TYPES):
            return F.when(value.isNotNull(), "array")
        if isinstance(field.dataType, VariantType):
            return json_kind(F.to_json(value))
        if field.name in json_cols:
            return json_kind(value)
        return F.when(
            value.contains(sep) if field.name in multivalued_cols else F.lit(False),
            "array",
        )

    kind_bitmask = F.bit_or(F.expr("shiftleft(1, kind_number)"))
    counts = (
        df.select(
            F.posexplode(F.array(*map(classify_values, df.schema))).alias(RULE, "kind")
        )
        .withColumn(
            "kind_number", F.array_position(F.lit(list(JSON_KINDS)), F.col("kind"))
        )
        .groupBy(RULE)
        .agg(
            F.count_if(F.col("kind").isin("array", "object")).alias("non_atomic_cells"),
            (F.bit_count(kind_bitmask) > 1).alias("mixed_types"),
        )
    )
    report = build_rule_report(counts, column_name=df.columns)
    return report.withColumn(
        "violates", (F.col("non_atomic_cells") > 0) | F.col("mixed_types")
    )


def _measure_redundancy(
    df: DataFrame, fds: Sequence[FD], **literal_columns: Sequence
) -> DataFrame:
    """Report whether each dependency holds and how many distinct rows repeat a determinant value."""
    counts = distinct_counts(
        df,
        n_rows=[df.columns] * len(fds),
        n_groups=[fd.lhs for fd in fds],
        n_pairs=[fd.columns for fd in fds],
    )
    return counts.select(
        literal_at([label(fd.lhs) for fd in fds], RULE)
        .cast("string")
        .alias("determinant"),
        literal_at([label(fd.rhs) for fd in fds], RULE)
        .cast("string")
        .alias("dependent"),
        (F.col("n_groups") == F.col("n_pairs")).alias("holds"),
        (F.col("n_rows") - F.col("n_groups")).alias("redundant_rows"),
        *[
            literal_at(values, RULE).alias(name)
            for name, values in literal_columns.items()
        ],
    )


def _causes_redundancy() -> Column:
    return F.col("holds") & (F.col("redundant_rows") > 0)


def check_2nf(df: DataFrame, key: ColumnNames, fds: Sequence[FD]) -> DataFrame:
    """Check each non-prime column that, according to ``fds``, depends on part of a candidate key."""
    require_columns(df, names(key), *[fd.columns for fd in fds])
    partial_fds = inference.partial_dependencies(df.columns, names(key), fds)
    return _measure_redundancy(df, partial_fds).withColumn(
        "violates", _causes_redundancy()
    )


def check_3nf(df: DataFrame, key: ColumnNames, fds: Sequence[FD]) -> DataFrame:
    """Find dependencies from a non-unique determinant to a non-prime column."""
    require_columns(df, names(key), *[fd.columns for fd in fds])
    prime_cols = inference.prime_columns(
        inference.candidate_keys(df.columns, names(key), fds)
    )
    fds = to_singleton_fds(fds)
    report = _measure_redundancy(
        df, fds, dependent_is_prime=[fd.rhs[0] in prime_cols for fd in fds]
    )
    return report.withColumn(
        "violates", _causes_redundancy() & ~F.col("dependent_is_prime")
    )


def check_bcnf(df: DataFrame, fds: Sequence[FD]) -> DataFrame:
    """Find dependencies whose determinant is not a superkey.

    Dependencies that reference columns missing from ``df`` are skipped, so those declared for a
    wide table can be reused to check its decomposed tables.
    """
    applicable_fds = [
        fd for fd in to_singleton_fds(fds) if not without(fd.columns, df.columns)
    ]
    return _measure_redundancy(df, applicable_fds).withColumns(
        {"is_superkey": F.col("redundant_rows") == 0, "violates": _causes_redundancy()}
    )


def check_4nf(df: DataFrame, mvds: Sequence[MVD]) -> DataFrame:
    """Find non-trivial multivalued dependencies whose determinant is not a superkey.

    Dependencies that reference columns missing from ``df`` are skipped.
    """
    applicable_mvds = [mvd for mvd in mvds if not without(mvd.columns, df.columns)]
    splits = [mvd.within(df.columns) for mvd in applicable_mvds]
    report = build_rule_report(
        split_counts(df, splits),
        determinant=[label(mvd.lhs) for mvd in applicable_mvds],
        dependent=[label(mvd.rhs) for mvd in applicable_mvds],
        trivial=[split.trivial for split in splits],
    )
    holds = F.col("violating_groups") == 0
    is_superkey = F.col("n_rows") == F.col("n_groups")
    return report.select(
        "determinant",
        "dependent",
        "trivial",
        holds.alias("holds"),
        is_superkey.alias("is_superkey"),
        (holds & ~F.col("trivial") & ~is_superkey).alias("violates"),
    )


def check_5nf(
    df: DataFrame, keys: Sequence[ColumnNames], jds: Sequence[JD] = ()
) -> DataFrame:
    """Find join dependencies that hold but are not implied by ``keys``.

    If ``jds`` is empty, tests ``JD.omitting_each``, which is conclusive for a table whose only key
    is all of its columns. For other tables the result covers only the dependencies tested.
    """
    keys = [names(key) for key in keys]
    require_columns(df, *keys)
    default_jd = (
        JD.omitting_each(df.columns) if len(df.columns) > 1 else JD([df.columns] * 2)
    )

    def evaluate_jd(jd: JD) -> DataFrame:
        holds = F.col("spurious_rows") == 0
        is_implied = F.lit(inference.implied_by_keys(jd, keys))
        return check_lossless(df, jd.components).select(
            F.lit(str(jd)).alias("components"),
            "n_rows",
            "spurious_rows",
            holds.alias("holds"),
            is_implied.alias("implied_by_keys"),
            (holds & ~is_implied & (F.col("n_rows") > 1)).alias("violates"),
        )

    return union_all(parallel_map(df.sparkSession, evaluate_jd, jds or [default_jd]))


def highest_normal_form(
    df: DataFrame,
    key: ColumnNames,
    fds: Sequence[FD] = (),
    mvds: Sequence[MVD] = (),
    jds: Sequence[JD] = (),
    multivalued: ColumnNames = (),
    declared_only: bool = False,
    other_keys: Sequence[ColumnNames] = (),
) -> DataFrame:
    """Return one row with ``n_rows`` (the distinct row count), ``highest_form`` and ``blocked_by``.

    The highest form is one below the lowest form violated by a column or declared dependency, and
    ``blocked_by`` lists the violations at that level. Unless ``declared_only`` is set, a table
    keyed by all of its columns is checked with ``check_5nf`` even if no ``jds`` are given.

    Prime columns are inferred from the keys and the ``fds`` that hold. If several keys are
    declared, only those that hold are used, falling back to the first if none does.
    """
    declared_keys = [names(columns) for columns in (key, *other_keys)]
    require_columns(df, *declared_keys, *[d.columns for d in (*fds, *mvds, *jds)])
    key_fds = [FD(columns, df.columns) for columns in declared_keys if other_keys]
    fds = to_singleton_fds(fds)
    candidate_fds = [*fds, *key_fds, FD(df.columns, df.columns)]
    counts = distinct_counts(
        df,
        n_groups=[fd.lhs for fd in candidate_fds],
        n_pairs=[fd.columns for fd in candidate_fds],
    )
    counts = dict(zip(candidate_fds, sorted(counts.collect())))
    n_rows = counts[candidate_fds[-1]].n_groups
    valid_fds = [
        fd for fd in candidate_fds if counts[fd].n_groups == counts[fd].n_pairs
    ]
    primary_key = next((fd.lhs for fd in key_fds if fd in valid_fds), declared_keys[0])
    keys = inference.candidate_keys(df.columns, primary_key, valid_fds)

    violating_fds = [
        fd for fd in fds if fd in valid_fds and counts[fd].n_groups < n_rows
    ]
    violations = [
        (n_rows, _lowest_violated_form(fd, keys).value, _format_fd(fd))
        for fd in violating_fds
    ]
    # Add a sentinel row one level past the last form, so a table with no violations reports 5NF.
    violations.append((n_rows, len(NormalForm), None))
    reports = [
        report_frame(
            df.sparkSession, violations, "n_rows bigint, level int, culprit string"
        )
    ]
    if names(multivalued) or columns_of_type(df, *NESTED_TYPES, VariantType):
        reports.append(
            _label_violations(
                check_1nf(df, multivalued), NormalForm.FIRST, F.col("column_name")
            )
        )
    if mvds:
        mvd_label = F.concat_ws(f" {MVD.symbol} ", "determinant", "dependent")
        reports.append(
            _label_violations(check_4nf(df, mvds), NormalForm.FOURTH, mvd_label)
        )
    if jds or (len(keys[0]) == len(df.columns) > 1 and not declared_only):
        reports.append(
            _label_violations(
                check_5nf(df, keys, jds), NormalForm.FIFTH, F.col("components")
            )
        )

    summary = union_all(reports).agg(
        F.max("n_rows").alias("n_rows"),
        F.min("level").alias("lowest"),
        F.sort_array(F.collect_list(F.struct("level", "culprit"))).alias("found"),
    )
    blocked_by = F.filter(
        "found", lambda violation: violation["level"] == F.col("lowest")
    )["culprit"]
    return summary.select(
        "n_rows",
        literal_at([form.label for form in NormalForm], F.col("lowest") - 1).alias(
            "highest_form"
        ),
        F.array_compact(blocked_by).alias("blocked_by"),
    )


def _label_violations(
    report: DataFrame, form: NormalForm, violation_label: Column
) -> DataFrame:
    violations = report.filter("violates")
    return violations.select(
        F.lit(form.value).alias("level"), violation_label.alias("culprit")
    )


def _format_fd(fd: FD) -> str:
    return f"{label(fd.lhs)} {FD.symbol} {label(fd.rhs)}"


def _lowest_violated_form(fd: FD, keys: Sequence[Sequence[str]]) -> NormalForm:
    """Return the lowest form ``fd`` violates, assuming it holds and its determinant is not unique."""
    if not without(fd.rhs, inference.prime_columns(keys)):
        return NormalForm.BOYCE_CODD
    return (
        NormalForm.SECOND
        if any(set(fd.lhs) < set(key) for key in keys)
        else NormalForm.THIRD
    )
