"""Prebuilt jobs for a university registrar dataset that also demonstrate each operator.

Every job takes a SparkSession and the input table directory, and returns a DataFrame. Jobs that
write output also take ``out_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. The ``sql`` directory contains DuckDB reference queries for most jobs,
which the tests compare against.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module
from importlib.resources import files

from pyspark.sql import DataFrame

_JOB_MODULES = (
    "ingestion",
    "normalization",
    "normal_forms",
    "validation",
    "relations",
    "maintenance",
    "exploration",
    "streams",
)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all job functions, keyed by name."""
    return {
        name: function
        for module in (
            import_module(f"{__package__}.{module_name}")
            for module_name in _JOB_MODULES
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_reference_sql(job_name: str) -> str:
    """Return a job's DuckDB reference query, which reads views named after the input tables.

    The queries use ``count(DISTINCT [x])`` where null must count as a distinct value.
    """
    return (files(__package__) / "sql" / f"{job_name}.sql").read_text(encoding="utf-8")
