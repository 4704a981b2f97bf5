"""Batch jobs that reproject or chunk collections of GeoTIFF files."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.formats.geotiff import RasterProfile
from gridloom.functions.columns import with_pushdown_barrier, first_failed_check
from gridloom.functions.crs import LON_LAT, SUPPORTED_CODES, US_ALBERS, WEB_MERCATOR
from gridloom.functions.kernels import get_kernel_radius
from gridloom.functions.paths import base_name, fingerprint, output_stem, unique_name
from gridloom.operators.conversions import override_nodata
from gridloom.operators.layouts import (
    clip_to_world,
    extent_aggregates,
    warp_target_grid,
)
from gridloom.operators.pieces import (
    ENCODED_PIECE_SCHEMA,
    encode_piece,
    map_pieces,
    read_pieces,
    split_into_squares,
)
from gridloom.operators.rasters import RasterSet
from gridloom.operators.warp import warp_to_encoded_pieces
from gridloom.session import materialize, materialize_with_metrics, get_shared_folder
from gridloom.sources.archive import write_archive
from gridloom.sources.files import filter_by_suffix
from gridloom.sources.images import encode_geotiffs, write_geotiffs
from gridloom.sources.scan import IS_READABLE, Scan, scan_rasters
from gridloom.storage import scratch_folder


@dataclass(frozen=True)
class ConversionResult:
    """Result of a conversion job: the source validation results (``scan``) and the output rasters (``wrote``)."""

    scan: Scan
    wrote: RasterSet

    @classmethod
    def of(
        cls, scan: Scan, pending_writes: DataFrame, destination: str, stage: str
    ) -> ConversionResult:
        """Write the files, and quarantine the sources that were rejected or whose output is too large."""
        extent_aggs = extent_aggregates("if(path IS NULL, NULL, grid)")
        files, metrics = materialize_with_metrics(
            pending_writes, n_oversized="count_if(path IS NULL)", **extent_aggs
        )
        scan = (
            scan.with_oversized(files.filter("path IS NULL"))
            if metrics["n_oversized"]
            else scan
        )
        scan.quarantine(destination, stage)
        return cls(scan, RasterSet(files.filter("path IS NOT NULL"), metrics))

    @property
    def n_written(self) -> int:
        return self.wrote.count

    def report(self) -> DataFrame:
        return self.scan.with_rejected(self.wrote.rows)


def _write_warped(
    scan: Scan, destination: str, file_name: Column, method: str, zero_fill: bool
) -> ConversionResult:
    def warp_and_write(rasters: DataFrame, is_large: bool) -> DataFrame:
        return write_geotiffs(
            warp_to_encoded_pieces(
                rasters, is_large, ["source", "name"], method, zero_fill
            ),
            is_large,
            destination,
        )

    return ConversionResult.of(
        scan,
        scan.accepted.with_columns(name=file_name).by_size(warp_and_write),
        destination,
        "reproject",
    )


def reproject_rainfall(
    files: DataFrame,
    destination: str,
    data_name: str = "",
    epsg: int = WEB_MERCATOR,
    extension: str = "tif",
) -> ConversionResult:
    """Clip dated lon/lat files to the Web Mercator bounds and reproject them with nearest-neighbour resampling.

    Output names contain the date and a hash of the source path, since one day may be delivered as multiple files.
    """
    stem = output_stem(F.col("path"), data_name)
    target_grid = with_pushdown_barrier(
        warp_target_grid(clip_to_world(F.col("grid")), epsg)
    )
    reject_reason = first_failed_check(
        no_date=stem.isNotNull(),
        unreadable=IS_READABLE,
        bad_crs=f"grid.epsg = {LON_LAT}",
        outside="target IS NOT NULL",
    )
    scan = scan_rasters(
        filter_by_suffix(files, extension),
        reject_reason,
        lambda rasters: rasters.withColumn("target", target_grid),
    )
    file_name = F.concat(stem, F.lit("-"), fingerprint(F.col("path")), F.lit(".tif"))
    return _write_warped(scan, destination, file_name, "nearest", zero_fill=False)


def _scan_for_warp(
    files: DataFrame,
    epsg: int,
    method: str,
    nodata: float | None,
    systems: Sequence[int],
) -> Scan:
    get_kernel_radius(method)
    target_grid = with_pushdown_barrier(warp_target_grid(F.col("grid"), epsg))
    is_supported_crs = f"grid.epsg IN ({', '.join(str(int(code)) for code in systems)})"
    reject_reason = first_failed_check(
        unreadable=IS_READABLE, bad_crs=is_supported_crs, outside="target IS NOT NULL"
    )
    return scan_rasters(
        files,
        reject_reason,
        lambda rasters: override_nodata(rasters, nodata).withColumn(
            "target", target_grid
        ),
    )


def reproject_files(
    files: DataFrame,
    destination: str,
    epsg: int,
    method: str = "nearest",
    nodata: float | None = None,
) -> ConversionResult:
    """Reproject files from any supported CRS to ``epsg``, deriving each output name from the source path."""
    file_name = F.concat(unique_name(F.col("path")), F.lit(".tif"))
    scan = _scan_for_warp(files, epsg, method, nodata, SUPPORTED_CODES)
    return _write_warped(scan, destination, file_name, method, zero_fill=False)


def reproject_to_archive(
    files: DataFrame,
    destination: str,
    epsg: int = US_ALBERS,
    partitions: int = 250,
    method: str = "nearest",
    nodata: float | None = None,
    systems: Sequence[int] = SUPPORTED_CODES,
) -> DataFrame:
    """Reproject the files whose EPSG code is in ``systems``, and write them to an archive keyed by base name.

    ``nodata`` overrides the files' own NoData values. ``partitions`` limits the number of archive part files but
    not the number of reprojection tasks. Returns one row per source with its ``status``.
    """

    def warp_and_encode(rasters: DataFrame, is_large: bool) -> DataFrame:
        return encode_geotiffs(
            warp_to_encoded_pieces(
                rasters, is_large, ["source"], method, zero_fill=True
            ),
            is_large,
        )

    scan = _scan_for_warp(files, epsg, method, nodata, systems)
    spark = files.sparkSession
    encoded = scan.accepted.by_size(warp_and_encode).withColumn(
        "oversized", F.isnull("content")
    )
    with scratch_folder(get_shared_folder(spark), "reprojected") as staging_dir:
        encoded.write.parquet(staging_dir)
        staged = spark.read.schema(encoded.schema).parquet(staging_dir)
        records = staged.filter("NOT oversized").withColumn(
            "name", base_name(F.col("source"))
        )
        write_archive(records, destination, partitions)
        results, metrics = materialize_with_metrics(
            staged.drop("content"), n_oversized="count_if(oversized)"
        )
    scan = (
        scan.with_oversized(results.filter("oversized"))
        if metrics["n_oversized"]
        else scan
    )
    scan.quarantine(destination, "reproject")
    return scan.with_rejected(results.filter("NOT oversized").drop("oversized"))


def chunk_files(files: DataFrame, destination: str, side: int = 1024) -> DataFrame:
    """Split each readable file into chunks of at most ``side`` x ``side`` cells.

    Cell values are unchanged, and each source gets its own output folder.
    """
    if side < 1:
        raise ValueError("a piece is at least one cell wide")

    def split_raster(raster):
        return read_pieces(raster, split_into_squares(raster, side))

    def encode_chunk(raster, piece):
        source_profile = RasterProfile.of(raster)
        chunk_profile = source_profile._replace(
            grid=source_profile.grid.part(piece.box)
        )
        col = piece.box.x0 // side
        row = piece.box.y0 // side
        yield f"{raster.folder}/{col}_{row}.tif", col, row, *encode_piece(
            chunk_profile, chunk_profile.grid.box, piece.cells
        )

    def write_chunks(rasters: DataFrame, is_large: bool) -> DataFrame:
        chunk_schema = (
            f"name string, chunk_col int, chunk_row int, {ENCODED_PIECE_SCHEMA}"
        )
        return write_geotiffs(
            map_pieces(
                rasters, is_large, split_raster, ["source"], encode_chunk, chunk_schema
            ),
            False,
            destination,
        )

    scan = scan_rasters(files)
    scan.quarantine(destination, "chunk")
    return materialize(
        scan.accepted.with_columns(folder=unique_name(F.col("path"))).by_size(
            write_chunks
        )
    )
