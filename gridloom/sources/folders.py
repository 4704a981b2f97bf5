"""Overwrite folders of Spark part files so that jobs can be rerun safely."""

from __future__ import annotations

import uuid
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from gridloom.operators.tasks import map_rows
from gridloom.storage import (
    to_absolute_uri,
    exists,
    list_names,
    move_file,
    scratch_folder,
    write_file,
)

_SUCCESS_MARKER = "_SUCCESS"


def _move_parts(spark: SparkSession, source: str, target: str) -> None:
    """Move part files and their checksums on the executors, since a move on an object store is a copy."""
    part_names = [
        name for name in list_names(source) if name.lstrip(".").startswith("part-")
    ]

    def move_part(part):
        if not exists(f"{target}/{part.name}") or exists(f"{source}/{part.name}"):
            move_file(f"{source}/{part.name}", f"{target}/{part.name}")
        return ()

    if part_names:
        map_rows(
            spark.createDataFrame(pa.table({"name": part_names})),
            [],
            move_part,
            "moved boolean",
        ).collect()


def replace_parts(
    spark: SparkSession, destination: str, write_fn: Callable[[str], None]
) -> None:
    """Replace the destination's part files with those that ``write_fn(folder)`` writes to a new folder.

    If the destination exists, new parts are staged in a hidden folder and then moved in, with ``_SUCCESS`` written last.
    Existing parts are first backed up to a hidden ``_earlier-*`` folder, so output from two runs is never mixed.
    """
    destination = to_absolute_uri(destination)
    if not exists(destination):
        write_fn(destination)
    else:
        backup_folder = f"{destination}/_earlier-{uuid.uuid4().hex[:12]}"
        with scratch_folder(destination, "_draft") as staging_folder:
            write_fn(staging_folder)
            if exists(f"{destination}/{_SUCCESS_MARKER}"):
                move_file(
                    f"{destination}/{_SUCCESS_MARKER}",
                    f"{backup_folder}/{_SUCCESS_MARKER}",
                )
            _move_parts(spark, destination, backup_folder)
            _move_parts(spark, staging_folder, destination)
    write_file(f"{destination}/{_SUCCESS_MARKER}", [])


def write_parquet(df: DataFrame, destination: str) -> None:
    """Write a plain Parquet table, replacing any previous output at the destination."""
    replace_parts(df.sparkSession, destination, df.write.parquet)
