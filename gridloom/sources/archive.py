"""Archives that pack many files into one folder of Hadoop SequenceFiles, keyed by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridloom.sources.folders import replace_parts
from gridloom.storage import to_absolute_uri


def write_archive(files: DataFrame, destination: str, max_partitions: int) -> None:
    """Write ``name`` and ``content`` rows to at most ``max_partitions`` part files, overwriting previous output.

    Duplicate names are allowed.
    """

    def write_sequence_files(folder: str) -> None:
        if not files.isEmpty():
            records = files.select("name", "content").coalesce(max_partitions).rdd
            records.map(
                lambda row: (row.name, bytearray(row.content))
            ).saveAsSequenceFile(folder)

    replace_parts(files.sparkSession, destination, write_sequence_files)


def read_archive(spark: SparkSession, location: str) -> DataFrame:
    """Read an archive into a DataFrame of ``path`` and ``content``, using each record's name as its ``path``."""
    records = spark.sparkContext.sequenceFile(to_absolute_uri(location))
    return spark.createDataFrame(records, "path string, content binary")
