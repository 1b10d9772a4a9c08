"""Resumable storage for a decomposition, with one folder per table and a manifest.

A table is committed only once its entry is in ``_manifest``, which happens after its data has been
written and read back. Nothing is ever overwritten: if an interrupted run left partial output, the
next run writes to a new sibling folder, and the entry records which folder to read.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass, replace
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from unwide.functions.columns import cols, columns_of_type, has_null, max_or_zero
from unwide.functions.sql_types import sql_type
from unwide.model import Columns, Decomposition, ForeignKey, Relation, label
from unwide.operators.stacking import combine_summaries
from unwide.runtime import parallel_map, report_frame
from unwide.sources.csv import read_written_csv, write_csv
from unwide.sources.files import Folder
from unwide.sources.outputs import claim_folder

_MANIFEST = "_manifest"


@dataclass(frozen=True)
class TableEntry:
    """Manifest entry for one committed table."""

    name: str
    folder: str
    format: str
    schema: str
    key: Columns
    foreign_keys: tuple[ForeignKey, ...]
    sql_types: dict[str, str]
    n_rows: int
    n_keys: int
    null_key_rows: int
    unique: tuple[Columns, ...] = ()

    def to_json(self) -> str:
        """Serialize the entry to JSON."""
        return json.dumps(asdict(self), indent=2)

    @classmethod
    def from_json(cls, text: str) -> TableEntry:
        """Deserialize an entry produced by ``to_json``."""
        entry = cls(**json.loads(text))
        foreign_keys = tuple(
            ForeignKey(tuple(fk["columns"]), fk["parent"], tuple(fk["parent_columns"]))
            for fk in entry.foreign_keys
        )
        unique = tuple(map(tuple, entry.unique))
        return replace(
            entry, key=tuple(entry.key), foreign_keys=foreign_keys, unique=unique
        )

    def describes(self, relation: Relation) -> bool:
        """Return whether the stored table has the same columns and keys as ``relation``."""
        stored = list(self.sql_types), self.key, self.foreign_keys, self.unique
        return stored == (
            relation.df.columns,
            relation.key,
            relation.foreign_keys,
            relation.unique,
        )


class TableStore:
    """Reads and writes the tables of one decomposition under a single path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    def entries(self) -> dict[str, TableEntry]:
        """Return the manifest entries of the committed tables, keyed by table name."""
        texts = (
            self.folder.read_text(f"{_MANIFEST}/{n}")
            for n in self.folder.entries(_MANIFEST)
        )
        return {entry.name: entry for entry in map(TableEntry.from_json, texts)}

    def write(
        self,
        tables: Mapping[str, Relation],
        format: str = "parquet",
        max_tables: int | None = None,
    ) -> list[str]:
        """Write up to ``max_tables`` uncommitted tables and return their names."""
        committed = self.entries()
        for name, entry in committed.items():
            if name in tables and not entry.describes(tables[name]):
                raise FileExistsError(
                    f"{self.folder.path} already holds a different {name}"
                )
        pending = [name for name in tables if name not in committed][:max_tables]
        parallel_map(
            self.spark,
            lambda name: self._write_one(name, tables[name], format),
            pending,
        )
        return pending

    def _write_one(self, name: str, relation: Relation, format: str) -> None:
        # Table names come from column names, which may contain slashes or glob characters.
        file_name = quote(name, safe="")
        folder = self.folder.unused_name(file_name)
        if format == "csv":
            write_csv(relation.df, self.folder.child(folder))
        else:
            relation.df.write.format(format).save(self.folder.child(folder))
        schema = relation.df.schema.toNullable().toDDL()
        stats = _compute_table_stats(self._load(folder, format, schema), relation.key)
        keys = relation.key, relation.foreign_keys
        entry = TableEntry(
            name, folder, format, schema, *keys, **stats, unique=relation.unique
        )
        self.folder.publish(f"{_MANIFEST}/{file_name}.json", entry.to_json())

    def _load(self, folder: str, format: str, schema: StructType | str) -> DataFrame:
        if format == "csv":
            return read_written_csv(self.spark, self.folder.child(folder), schema)
        return self.spark.read.load(self.folder.child(folder), format, schema)

    def read(self) -> Decomposition:
        """Read the committed tables from storage."""
        return Decomposition(
            {
                name: Relation(
                    self._load(e.folder, e.format, e.schema), e.key, e.foreign_keys
                )
                for name, e in self.entries().items()
            }
        )

    def manifest(self) -> DataFrame:
        """Return one row per committed table, with its columns, keys and counts."""
        rows = [
            (
                entry.name,
                label(entry.sql_types),
                label(entry.key),
                [str(fk) for fk in entry.foreign_keys],
                entry.n_rows,
                entry.n_keys,
            )
            for entry in self.entries().values()
        ]
        return report_frame(
            self.spark,
            rows,
            "table_name string, column_list string, key_list string, foreign_keys array<string>, "
            "n_rows bigint, n_keys bigint",
        )

    def catalog(self) -> DataFrame:
        """Return one row per column of each committed table.

        ``refers_to`` names the parent table if the column is a single-column foreign key.
        """
        rows = []
        for entry in self.entries().values():
            parents = {fk.columns: fk.parent for fk in entry.foreign_keys}
            rows += [
                (
                    entry.name,
                    name,
                    name in entry.key,
                    parents.get((name,)),
                    entry.n_rows,
                    data_type,
                )
                for name, data_type in entry.sql_types.items()
            ]
        return report_frame(
            self.spark,
            rows,
            "table_name string, column_name string, in_key boolean, refers_to string, "
            "n_rows bigint, sql_type string",
        )


def _compute_table_stats(df: DataFrame, key: Columns) -> dict:
    """Compute a table's counts and SQL types in one job that shuffles only the key columns."""
    string_columns = columns_of_type(df, StringType)
    length_aggs = [
        max_or_zero(F.length(c)).alias(f"length{i}")
        for i, c in enumerate(cols(string_columns))
    ]
    key_stats = (
        df.groupBy(*cols(key))
        .agg(F.count("*").alias("__rows"))
        .agg(F.count("*").alias("keys"))
    )
    row_stats = df.agg(
        F.count("*").alias("rows"),
        F.count_if(has_null(key)).alias("nulls"),
        *length_aggs,
    )
    n_keys, n_rows, null_key_rows, *lengths = combine_summaries(
        [key_stats, row_stats]
    ).first()
    max_lengths = dict(zip(string_columns, lengths))
    return {
        "sql_types": {
            f.name: sql_type(f.dataType, max_lengths.get(f.name)) for f in df.schema
        },
        "n_rows": n_rows,
        "n_keys": n_keys,
        "null_key_rows": null_key_rows,
    }


def write_tables(
    decomposition: Decomposition, path: str, format: str = "parquet"
) -> DataFrame:
    """Write each table to its own folder, resuming any interrupted run, and return the manifest.

    Raises ``FileExistsError`` if ``path`` was already claimed for different data.
    """
    claim_folder(path, *decomposition.frames.values())
    store = TableStore(next(iter(decomposition.values())).df.sparkSession, path)
    store.write(decomposition, format)
    return store.manifest()
