"""Audit wide tables and decompose them into normalized tables with Spark.

This module exports the batch operators. See ``unwide.streaming`` for the streaming operators,
``unwide.learning`` for the models and ``unwide.jobs`` for complete examples.
"""

from unwide.discovery.lossless import discover_jds, discover_mvds
from unwide.model import (
    FD,
    JD,
    MVD,
    Declarations,
    Decomposition,
    DependencyViolation,
    ForeignKey,
    NormalForm,
    Relation,
    VerificationFailed,
)
from unwide.operators.checks import (
    check_1nf,
    check_2nf,
    check_3nf,
    check_4nf,
    check_5nf,
    check_bcnf,
    highest_normal_form,
)
from unwide.operators.compare import (
    check_independence,
    check_lossless,
    compare_relations,
    spurious_rows,
)
from unwide.operators.estimates import (
    entity_growth,
    estimate_fd_errors,
    estimate_join_size,
    heavy_values,
    monthly_sketches,
    screen_keys,
)
from unwide.operators.fds import (
    conditional_fds,
    cross_table_violations,
    explain_violations,
    fd_drift,
    fd_violations,
    validate_fds,
)
from unwide.operators.flatten import (
    detect_multivalued,
    forecast_growth,
    split_multivalued,
    to_1nf,
    to_child_tables,
)
from unwide.operators.foreign_keys import (
    Link,
    check_foreign_keys,
    count_orphans,
    discover_foreign_keys,
)
from unwide.operators.history import value_history
from unwide.operators.join_counts import join_size
from unwide.operators.joins import natural_join
from unwide.operators.keys import check_superkey, check_superkeys, latest_per_key
from unwide.operators.mvds import (
    complete_under_mvds,
    mvd_missing_rows,
    validate_mvds,
    value_sets,
)
from unwide.operators.profile import (
    cast_to_profiled_types,
    classify_relationships,
    measure_redundancy,
    profile_types,
)
from unwide.operators.project import project_distinct, sample_whole_groups, stringify
from unwide.operators.repair import fill_nulls, repair_by_majority, unify_aliases
from unwide.operators.surrogates import add_surrogate_key, junction_table
from unwide.plans.split import (
    extract_entities,
    split_on_fd,
    split_on_jd,
    split_on_mvd,
    split_with_exceptions,
)
from unwide.runtime import scratch_space
from unwide.sources.csv import CsvLayout, read_csv, read_written_csv, write_csv
from unwide.sources.lines import read_lines
from unwide.sources.table_store import TableStore, write_tables
from unwide.workflows.audit import audit_dependency_lines
from unwide.workflows.normalization import (
    normalize_and_store,
    normalize_csv_lines,
    read_report,
)
from unwide.workflows.schemas import (
    add_rows_to_schema,
    load_csv,
    store_entities_and_junction,
)

__all__ = [
    "CsvLayout",
    "Declarations",
    "Decomposition",
    "DependencyViolation",
    "FD",
    "ForeignKey",
    "JD",
    "Link",
    "MVD",
    "NormalForm",
    "Relation",
    "TableStore",
    "VerificationFailed",
    "add_rows_to_schema",
    "add_surrogate_key",
    "audit_dependency_lines",
    "cast_to_profiled_types",
    "check_1nf",
    "check_2nf",
    "check_3nf",
    "check_4nf",
    "check_5nf",
    "check_bcnf",
    "check_foreign_keys",
    "check_independence",
    "check_lossless",
    "check_superkey",
    "check_superkeys",
    "classify_relationships",
    "compare_relations",
    "complete_under_mvds",
    "conditional_fds",
    "count_orphans",
    "cross_table_violations",
    "detect_multivalued",
    "discover_foreign_keys",
    "discover_jds",
    "discover_mvds",
    "entity_growth",
    "estimate_fd_errors",
    "estimate_join_size",
    "explain_violations",
    "extract_entities",
    "fd_drift",
    "fd_violations",
    "fill_nulls",
    "forecast_growth",
    "heavy_values",
    "highest_normal_form",
    "join_size",
    "junction_table",
    "latest_per_key",
    "load_csv",
    "measure_redundancy",
    "monthly_sketches",
    "mvd_missing_rows",
    "natural_join",
    "normalize_and_store",
    "normalize_csv_lines",
    "profile_types",
    "project_distinct",
    "read_csv",
    "read_lines",
    "read_report",
    "read_written_csv",
    "repair_by_majority",
    "sample_whole_groups",
    "scratch_space",
    "screen_keys",
    "split_multivalued",
    "split_on_fd",
    "split_on_jd",
    "split_on_mvd",
    "split_with_exceptions",
    "spurious_rows",
    "store_entities_and_junction",
    "stringify",
    "to_1nf",
    "to_child_tables",
    "unify_aliases",
    "validate_fds",
    "validate_mvds",
    "value_history",
    "value_sets",
    "write_csv",
    "write_tables",
]
