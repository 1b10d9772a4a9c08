"""Validate each line of a dependency file against the table it describes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unwide.model import FD, MVD
from unwide.operators.fds import fd_counts
from unwide.operators.mvds import split_counts
from unwide.operators.stacking import RULE, build_rule_report, union_all
from unwide.sources.dependency_files import (
    USABLE,
    declared_dependencies,
    parse_dependency_lines,
)


def audit_dependency_lines(
    lines: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the ``kind``, ``status`` and ``violating_groups`` for each ``line_id``.

    A usable line has status ``holds`` or ``broken``; other statuses come from
    ``parse_dependency_lines``. A dependency declared on several lines is checked once, and all
    dependencies of the same kind on the same table share a scan.
    """
    parsed = parse_dependency_lines(
        lines, {name: df.columns for name, df in tables.items()}
    )
    reports = []
    for relation, declared in declared_dependencies(parsed).items():
        df = tables[relation]
        if fds := [dep for dep in declared if isinstance(dep, FD)]:
            reports.append(
                _label_dependency_counts(fd_counts(df, fds), relation, "fd", fds)
            )
        if mvds := [dep for dep in declared if isinstance(dep, MVD)]:
            counts = split_counts(df, [mvd.within(df.columns) for mvd in mvds])
            reports.append(_label_dependency_counts(counts, relation, "mvd", mvds))

    if reports:
        audited_df = parsed.withColumns(
            {side: F.array_distinct(side) for side in ("lhs", "rhs")}
        ).join(union_all(reports), ["relation_name", "kind", "lhs", "rhs"], "left")
    else:
        audited_df = parsed.withColumn("violating_groups", F.lit(None).cast("bigint"))
    status = (
        F.when(F.col("status") != USABLE, F.col("status"))
        .when(F.col("violating_groups") > 0, "broken")
        .otherwise("holds")
    )
    return audited_df.select(
        "line_id", "kind", status.alias("status"), "violating_groups"
    )


def _label_dependency_counts(
    counts: DataFrame, relation: str, kind: str, dependencies: list[FD] | list[MVD]
) -> DataFrame:
    return build_rule_report(
        counts.select(RULE, "violating_groups"),
        relation_name=[relation] * len(dependencies),
        kind=[kind] * len(dependencies),
        lhs=[list(dep.lhs) for dep in dependencies],
        rhs=[list(dep.rhs) for dep in dependencies],
    )
