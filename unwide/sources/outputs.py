"""Output folders tied to a specific input, and idempotent writes of unkeyed results."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame

from unwide.functions.digests import table_digest
from unwide.runtime import parallel_map, new_folder
from unwide.sources.files import Folder

_FINISHED = "_finished"
_INPUTS = "_inputs"


def claim_folder(path: str, *inputs: DataFrame) -> str:
    """Record a fingerprint of ``inputs`` in the output folder and return the folder's path.

    A resumed run skips completed outputs, which is only correct if the input is unchanged. Raises
    ``FileExistsError`` if the folder was already claimed for different input.
    """
    folder = Folder(inputs[0].sparkSession, path)
    fingerprint = "".join(
        f"{digest}\n" for digest in parallel_map(folder.spark, table_digest, inputs)
    )
    if folder.exists(_INPUTS) and folder.read_text(_INPUTS) != fingerprint:
        raise FileExistsError(
            f"{folder.path} holds the results of other input; use a new folder"
        )
    folder.publish(_INPUTS, fingerprint)
    return folder.path


def run_folder(out_dir: str, purpose: str, *inputs: DataFrame) -> str:
    """Return ``out_dir`` claimed for ``inputs``, or a new non-resumable folder if it is unset."""
    if out_dir:
        return claim_folder(out_dir, *inputs)
    return new_folder(inputs[0].sparkSession, purpose)


def write_once(folder: Folder, name: str, write_fn: Callable[[str], None]) -> str:
    """Write a new subfolder with ``write_fn``, unless already completed, and return its path.

    A marker file in ``_finished`` records the subfolder once the write completes. If an interrupted
    run left partial output, the next run writes to a new sibling folder.
    """
    marker = f"{_FINISHED}/{name}"
    if not folder.exists(marker):
        target = folder.unused_name(name)
        write_fn(folder.child(target))
        folder.publish(marker, target)
    return folder.child(folder.read_text(marker))


def write_outputs(
    path: str, outputs: Mapping[str, DataFrame], partition_by: str | None = None
) -> dict[str, DataFrame]:
    """Write each output as Parquet under ``path`` using ``write_once``, and read it back."""
    folder = Folder(next(iter(outputs.values())).sparkSession, path)

    def write_and_reload(name: str) -> DataFrame:
        df = outputs[name]
        output_path = write_once(
            folder, name, partial(df.write.parquet, partitionBy=partition_by)
        )
        return folder.spark.read.schema(df.schema).parquet(output_path)

    return dict(zip(outputs, parallel_map(folder.spark, write_and_reload, outputs)))
