"""Read folders of files as rows of ``path``, ``modified_at`` and ``content``.

When ``content`` is null, tasks open the path directly and read only the byte ranges they need,
so a file of any size can be split across many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from gridloom.functions.paths import (
    base_name,
    has_tiff_extension,
    output_stem,
    time_from_path,
    parse_uri,
)
from gridloom.session import apply_defaults, estimate_task_count
from gridloom.sources.listing import list_files
from gridloom.storage import read_file

_FILE_OPEN_COST_BYTES = 128 << 10


def null_content_column() -> Column:
    return F.lit(None).cast("binary").alias("content")


def _read_content_column(path: Column) -> Column:
    @F.arrow_udf("binary")
    def read_files(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for paths in batches:
            yield from (
                pa.array([path and read_file(path)], pa.binary())
                for path in paths.to_pylist()
            )

    return read_files(path).alias("content")


def read_folder(
    spark: SparkSession,
    location: str,
    files_per_split: int | None = None,
    inline_bytes: int | None = None,
) -> DataFrame:
    """Return a row, including ``n_bytes``, for each file under a folder, URI or glob such as ``s3a://bucket/prefix*``.

    Empty files and names starting with ``.`` or ``_`` are included; only internal job files are excluded.
    Partitions hold about ``files_per_split`` paths each, or are sized by total bytes if it is unset. Reads are lazy, so
    files dropped by a later filter or join are never opened. ``content`` is populated for files up to ``inline_bytes``.
    """
    if files_per_split is not None and files_per_split < 1:
        raise ValueError("a split holds at least one file")
    listing_df, n_files, n_bytes = list_files(apply_defaults(spark), location)
    n_partitions_by_size = estimate_task_count(
        spark, n_bytes + n_files * _FILE_OPEN_COST_BYTES
    )
    listing_df = listing_df.repartition(
        (
            max(1, -(-n_files // files_per_split))
            if files_per_split
            else n_partitions_by_size
        ),
        "path",
    )
    if inline_bytes is None:
        return listing_df.select("*", null_content_column())
    return listing_df.select(
        "*",
        _read_content_column(F.when(F.col("n_bytes") <= inline_bytes, F.col("path"))),
    )


def create_file_stream_reader(spark: SparkSession, schema: str) -> DataStreamReader:
    """Create a stream reader that accepts files of any age. By default Spark skips files a week older than the newest."""
    return spark.readStream.schema(schema).option("maxFileAge", "36500d")


def filter_by_suffix(files: DataFrame, suffix: str) -> DataFrame:
    """Keep files whose path ends with the suffix (case-sensitive). An empty suffix matches all files."""
    return files.filter(F.col("path").endswith(suffix))


def build_inventory(files: DataFrame, suffix: str) -> DataFrame:
    """Return each file's location, size and output ``stem``, and whether it matches the suffix."""
    path = F.col("path")
    return files.select(
        "path",
        *(component.alias(name) for name, component in parse_uri(path).items()),
        base_name(path).alias("base_name"),
        (
            "n_bytes"
            if "n_bytes" in files.columns
            else F.length("content").cast("bigint").alias("n_bytes")
        ),
        path.endswith(suffix).alias("selected"),
        output_stem(path).alias("stem"),
    )


def compute_time_range(files: DataFrame) -> DataFrame:
    """Return one row with the TIFF files' min and max timestamps and dated and undated counts. Only paths are read."""
    timestamps_df = files.filter(has_tiff_extension(F.col("path"))).select(
        time_from_path(F.col("path")).alias("ts")
    )
    return timestamps_df.agg(
        F.min("ts").alias("min_ts"),
        F.max("ts").alias("max_ts"),
        F.count("ts").alias("n_rasters"),
        F.count_if(F.col("ts").isNull()).alias("n_undated"),
    )
