"""Workflows that store a table in a predefined schema layout or migrate a stored schema."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from unwide.functions.columns import cols, has_null, require_columns
from unwide.model import (
    FD,
    Columns,
    Finding,
    Relation,
    VerificationFailed,
    intersect_columns,
    names,
    without,
)
from unwide.operators.joins import natural_join, shared_columns
from unwide.operators.skew import join_and_union
from unwide.operators.surrogates import junction_table
from unwide.plans.design import TableSpec, build_tables
from unwide.plans.evidence import TableStatistics
from unwide.plans.split import extract_validated_entities
from unwide.runtime import estimated_bytes, fits_broadcast, parallel_map
from unwide.sources.csv import read_csv
from unwide.sources.outputs import claim_folder, write_outputs
from unwide.sources.table_store import TableStore
from unwide.workflows.normalization import check_stored_keys, publish_schema


def load_csv(spark: SparkSession, files: str | list[str], path: str) -> DataFrame:
    """Load CSV files with headers into the ``typed`` table, inferring types, and read it back."""
    records = read_csv(spark, files)
    return write_outputs(claim_folder(path, records), {"typed": records})["typed"]


def store_entities_and_junction(
    df: DataFrame,
    fds: Sequence[FD],
    path: str,
    key: str = "junction_id",
    links_only: bool = False,
) -> TableStore:
    """Write one entity table per determinant, a junction table, ``schema.sql`` and ``report.json``.

    Each entity keeps the columns whose dependencies hold in the data. The junction ``<key>_table``
    has a foreign key to each entity plus all remaining columns, so joining on those keys reproduces
    the distinct rows of ``df``. With ``links_only``, the remaining columns are omitted.
    """
    entities = extract_validated_entities(df, fds)
    entity_columns = [
        name for entity in entities.frames.values() for name in entity.columns
    ]
    attributes = () if links_only else without(df.columns, entity_columns)
    junction = junction_table(
        df, [e.key for e in entities.values()], key, attributes=attributes
    )
    store = TableStore(df.sparkSession, path)
    store.write({**entities, f"{key}_table": junction})
    return publish_schema(store, entities.findings, _require_valid_keys(store))


def add_rows_to_schema(current: TableStore, new_df: DataFrame, path: str) -> TableStore:
    """Merge the denormalized ``new_df`` with ``current`` and write the result under ``path``.

    ``current`` must have one main table and entity tables reachable from it through foreign keys.
    It is not modified, and no existing value is replaced. If the new rows give an entity a
    conflicting value, that column moves back to the main table and ``report.json`` records the
    violated dependency. Rows containing nulls go to ``quarantine``.
    """
    tables = dict(current.read())
    parents = {fk.parent for table in tables.values() for fk in table.foreign_keys}
    if len(roots := without(tables, parents)) != 1:
        raise ValueError(f"{current.folder.path} has no single main table")
    main, entities = tables.pop(roots[0]), tables
    stored_columns = names(
        name for t in (main, *entities.values()) for name in t.df.columns
    )
    require_columns(new_df, stored_columns)
    write_outputs(path, {"quarantine": new_df.filter(has_null(stored_columns))})
    new_df = new_df.filter(~has_null(stored_columns))

    def union_new_rows(existing_df: DataFrame, columns: Columns) -> DataFrame:
        return existing_df.select(*cols(columns)).union(new_df.select(*cols(columns)))

    def revalidate_fds(entity: Relation) -> dict[str, Finding]:
        stats = TableStatistics(union_new_rows(entity.df, entity.df.columns))
        fds = {
            name: FD(entity.key, name)
            for name in without(entity.df.columns, entity.key)
        }
        stats.measure([entity.key, *(fd.columns for fd in fds.values())])
        return {name: stats.test_fd(fd) for name, fd in fds.items()}

    findings = dict(
        zip(entities, parallel_map(current.spark, revalidate_fds, entities.values()))
    )
    moved_columns = [
        name
        for by_column in findings.values()
        for name, f in by_column.items()
        if not f.holds
    ]
    sources = {}
    for name, entity in entities.items():
        if retained_columns := [
            column for column, finding in findings[name].items() if finding.holds
        ]:
            spec = TableSpec(
                intersect_columns(new_df.columns, [*entity.key, *retained_columns]),
                entity.key,
            )
            sources[spec] = union_new_rows(entity.df, spec.columns)
    main_spec = TableSpec(
        intersect_columns(new_df.columns, [*main.df.columns, *moved_columns]), main.key
    )
    lookup_dfs = _find_source_entities(main, entities, moved_columns)
    sources[main_spec] = _denormalize_and_union(
        main.df, lookup_dfs, new_df.select(*cols(main_spec.columns))
    )

    migrated = build_tables(
        {spec.columns: df for spec, df in sources.items()}.get, list(sources)
    )
    *_, main_name = migrated
    # The main table is already deduplicated.
    migrated[main_name] = replace(migrated[main_name], df=sources[main_spec])
    store = TableStore(current.spark, path)
    store.write(migrated)
    report = {"moved_back": moved_columns, **_require_valid_keys(store, unique=False)}
    return publish_schema(
        store,
        [f for by_column in findings.values() for f in by_column.values()],
        report,
    )


def _find_source_entities(
    main: Relation, entities: Mapping[str, Relation], columns: Sequence[str]
) -> list[DataFrame]:
    """Return the entity tables containing ``columns``, plus any needed to join them to ``main``."""
    required_columns = list(without(columns, main.df.columns))
    found = {}
    for column in required_columns:
        for name, entity in entities.items():
            if name not in found and column in without(entity.df.columns, entity.key):
                found[name] = entity.df
                required_columns += without(entity.key, main.df.columns)
    return list(found.values())


def _denormalize_and_union(
    main_df: DataFrame, lookup_dfs: Sequence[DataFrame], new_df: DataFrame
) -> DataFrame:
    """Join ``main_df`` to ``lookup_dfs``, union the result with ``new_df`` and deduplicate.

    The largest lookup table that no other join depends on is joined last, and its shuffle also
    removes the duplicates.
    """

    def select_output_columns(df: DataFrame) -> DataFrame:
        return df.select(*cols(intersect_columns(new_df.columns, df.columns)))

    def get_other_lookups(excluded_df: DataFrame | None) -> list[DataFrame]:
        return [other for other in lookup_dfs if other is not excluded_df]

    direct_lookups = [
        df
        for df in lookup_dfs
        if not without(shared_columns(df, *get_other_lookups(df)), main_df.columns)
    ]
    last_lookup = max(
        (df for df in direct_lookups if not fits_broadcast(df)),
        key=estimated_bytes,
        default=None,
    )
    joined_df = select_output_columns(
        natural_join([main_df, *get_other_lookups(last_lookup)])
    )
    if last_lookup is None:
        return joined_df.union(new_df).distinct()
    join_key = shared_columns(last_lookup, main_df)
    keys_df = main_df.select(*cols(join_key)).union(new_df.select(*cols(join_key)))
    return join_and_union(
        joined_df, select_output_columns(last_lookup), join_key, new_df, keys_df
    )


def _require_valid_keys(store: TableStore, unique: bool = True) -> dict:
    """Run ``check_stored_keys``, raising on orphan rows and, if ``unique``, on duplicate keys."""
    key_report = check_stored_keys(store)
    violations = [
        fk["foreign_key"] for fk in key_report["foreign_keys"] if not fk["holds"]
    ]
    violations += [
        n
        for n, t in key_report["tables"].items()
        if unique and t["n_keys"] < t["n_rows"]
    ]
    if violations:
        raise VerificationFailed(
            f"keys in {store.folder.path} don't hold: {violations}"
        )
    return key_report
