"""Column expressions that parse URI parts, dates and tile addresses from file paths, and build output names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date formats in rainfall file names: YYYYMMDD after the product name, or YYYY.MM.DD.
PRODUCT = "3IMERG"
PRODUCT_DATE_PATTERN = r"3IMERG\.([0-9]{8})"
DOTTED_DATE_PATTERN = r"([0-9]{4}\.[0-9]{2}\.[0-9]{2})"

_URI_PATTERN = r"(?s)\A(.*?)://([^/]*)/?(.*)\z"
_TILE_PATH_PATTERN = r"/([0-9]+)/([0-9]+)/([0-9]+)\.tif\z"
MAX_ZOOM = 30


def _first_match(text: Column, pattern: str) -> Column:
    return F.nullif(F.regexp_extract(text, pattern, 1), F.lit(""))


def base_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def parse_uri(path: Column) -> dict[str, Column]:
    """Split a URI into undecoded ``scheme``, ``bucket`` and ``object_key``. Without ``://``, the whole path is the key."""
    scheme, bucket, key = (
        F.when(path.contains("://"), F.regexp_extract(path, _URI_PATTERN, group))
        for group in (1, 2, 3)
    )
    return {"scheme": scheme, "bucket": bucket, "object_key": key.otherwise(path)}


def has_tiff_extension(path: Column) -> Column:
    return path.rlike(r"(?i)\.tiff?\z")


def time_from_path(path: Column, pattern: str = PRODUCT_DATE_PATTERN) -> Column:
    """Return noon on the first YYYYMMDD date the pattern captures, or null if the date is missing or invalid."""
    date_str = _first_match(path, pattern)
    timestamp_str = F.regexp_replace(
        date_str, r"(.{4})(.{2})(.{2})", "$1-$2-$3 12:00:00"
    )
    return F.when(~date_str.startswith("0000"), timestamp_str.try_cast("timestamp_ntz"))


def output_stem(path: Column, data_name: str = "") -> Column:
    """Build the standard stem ``[data_name-]3IMERG.YYYYMMDD`` from the date in the base name, or null if it has none."""
    file_name = base_name(path)
    date_str = F.coalesce(
        _first_match(file_name, PRODUCT_DATE_PATTERN),
        F.translate(_first_match(file_name, DOTTED_DATE_PATTERN), ".", ""),
    )
    return F.concat(
        F.lit(f"{data_name}-{PRODUCT}." if data_name else f"{PRODUCT}."), date_str
    )


def fingerprint(path: Column) -> Column:
    """Return a deterministic 128-bit hash of the path, so that outputs of different sources do not collide."""
    return F.substring(F.sha2(path, 256), 1, 32)


def unique_name(path: Column) -> Column:
    """Build a short, portable file name for a source: a readable slug followed by the path's fingerprint."""
    slug = F.regexp_replace(
        F.regexp_replace(base_name(path), r"(?i)\.tiff?\z", ""), "[^A-Za-z0-9]+", "-"
    )
    return F.concat_ws("-", F.substring(slug, 1, 80), fingerprint(path))


def tile_address(path: Column) -> Column:
    """Parse ``zoom``, ``tile_col`` and ``tile_row`` from a ``/zoom/x/y.tif`` suffix; null if missing or out of range."""
    zoom, col, row = (
        F.regexp_extract(path, _TILE_PATH_PATTERN, group).try_cast("int")
        for group in (1, 2, 3)
    )
    is_valid = (zoom <= MAX_ZOOM) & (col < F.pow(2.0, zoom)) & (row < F.pow(2.0, zoom))
    return F.when(
        is_valid,
        F.struct(zoom.alias("zoom"), col.alias("tile_col"), row.alias("tile_row")),
    )


def tile_name(suffix: str) -> Column:
    """Build ``zoom/x/y.suffix`` from the ``zoom``, ``tile_col`` and ``tile_row`` columns."""
    return F.concat(
        F.concat_ws("/", "zoom", "tile_col", "tile_row"), F.lit(f".{suffix}")
    )
