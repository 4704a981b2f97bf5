import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridloom.formats.geotiff import (
    CORRUPT_CELLS_ERROR,
    GeoTiffReader,
    RasterProfile,
    UnreadableGeoTiffError,
    compress_segments,
    iter_geotiff_chunks,
)
from gridloom.formats.png import compress_strip, iter_png_chunks
from gridloom.functions.cell_types import CELL_TYPES, decode_cells, encode_cells
from gridloom.functions.colors import VEGETATION_RAMP
from gridloom.grid import Box, Grid
from tests.support.images import decode_png, decode_tiff, encode_tiff
from tests.support.made_up import make_random_raster

STORAGE_OPTIONS = [
    {},
    {"order": ">", "deflate": False},
    {"planar": True, "strip_rows": 1},
    {"tile": 16},
    {"tile": 32, "planar": True, "order": ">"},
    {"strip_rows": 2**32 - 1},
]


def open_geotiff(content):
    return GeoTiffReader(pa.BufferReader(content))


def encode_geotiff(profile, cells, block_size=256):
    boxes = [box for *_, box in profile.grid.box.split(block_size)]
    segments_per_block = (
        compress_segments(profile, box, cells[box.within(profile.grid.box)])
        for box in reversed(boxes)
    )
    segments = [
        segment for block_segments in segments_per_block for segment in block_segments
    ]
    return b"".join(
        iter_geotiff_chunks(profile, segments, sum(len(data) for _, data in segments))
    )


@pytest.mark.parametrize("storage", STORAGE_OPTIONS)
@pytest.mark.parametrize("cell_type", CELL_TYPES)
def test_windowed_reads_support_every_storage_layout(cell_type, storage):
    raster = make_random_raster(
        (3, 37, 45),
        cell_type,
        nodata=0,
        epsg=4326,
        xmin=-3.5,
        ymax=8.0,
        cell_w=0.5,
        cell_h=0.25,
        xml="<a>é</a>",
    )
    reader = open_geotiff(encode_tiff(raster, **storage))
    assert reader.profile == RasterProfile(
        Grid(4326, -3.5, 8.0, 0.5, 0.25, 45, 37), 3, cell_type, 0, "<a>é</a>"
    )
    full_window = reader.profile.grid.box
    for window in (full_window, Box(15, 30, 45, 37), Box(3, 2, 4, 20), Box(0, 0, 0, 0)):
        np.testing.assert_array_equal(
            reader.read(window), raster.stored[window.within(full_window)], strict=True
        )


@pytest.mark.parametrize(
    ("changed", "defect"),
    [
        ({259: (3, [5])}, "unsupported compression"),
        ({317: (3, [2])}, "unsupported compression"),
        ({33550: None}, "not georeferenced"),
        ({33922: None}, "not georeferenced"),
        ({34735: None}, "not georeferenced"),
        ({33550: (12, [0, 1, 0])}, "not georeferenced"),
        ({34735: (3, [1, 1, 0, 1, 1024, 0, 1, 1])}, "no EPSG code"),
        ({258: (3, [16])}, "unsupported cell type"),
        ({256: (4, [0])}, "no cells"),
        ({257: (4, [2**30])}, "segments missing"),
        ({256: (4, [2**30])}, "cut short"),
        ({273: None}, "malformed directory"),
    ],
)
def test_invalid_tags_raise_descriptive_errors(changed, defect):
    with pytest.raises(UnreadableGeoTiffError, match=defect):
        open_geotiff(encode_tiff(make_random_raster((1, 9, 9)), changed=changed))


def test_file_truncated_at_any_offset_is_unreadable():
    raster = make_random_raster((2, 9, 9))
    gridloom_tiff = encode_geotiff(
        RasterProfile(Grid(3857, 0, 0, 1, 1, 9, 9), 2, "float32", -1.5), raster.stored
    )
    for content in (encode_tiff(raster), gridloom_tiff):
        for length in range(len(content)):
            with pytest.raises(UnreadableGeoTiffError):
                open_geotiff(content[:length])


def test_verify_detects_corrupt_cell_data():
    # Deliberately corrupt the cell data.
    reader = open_geotiff(encode_tiff(make_random_raster((1, 9, 9)))[:-6] + b"broken")
    with pytest.raises(UnreadableGeoTiffError, match=CORRUPT_CELLS_ERROR):
        reader.verify()


@settings(max_examples=1500, deadline=None, derandomize=True)
@given(
    st.sampled_from(STORAGE_OPTIONS),
    st.lists(
        st.tuples(st.integers(0, 330), st.integers(0, 255)), min_size=1, max_size=3
    ),
)
def test_fuzzed_header_is_rejected_or_fully_readable(storage, mutations):
    content = bytearray(
        encode_tiff(make_random_raster((2, 20, 20), nodata=0), **storage)
    )
    for offset, value in mutations:
        content[offset] = value
    try:
        reader = open_geotiff(content)
        reader.verify()
    except UnreadableGeoTiffError:
        return
    reader.read(reader.profile.grid.box)


@pytest.mark.parametrize("shape", [(1, 1, 1), (2, 33, 70), (1, 300, 600)])
@pytest.mark.parametrize("cell_type", CELL_TYPES)
def test_geotiff_assembled_from_segments_is_readable_by_reference_decoder(
    cell_type, shape
):
    cells = make_random_raster(shape, cell_type, nodata=7).stored
    profile = RasterProfile(
        Grid(5070, 10.0, 20.0, 2.0, 3.0, shape[2], shape[1]),
        shape[0],
        cell_type,
        7.0,
        "<a>ü</a>",
    )
    content = encode_geotiff(profile, cells)
    raster = decode_tiff(content)
    np.testing.assert_array_equal(raster.stored, cells, strict=True)
    assert (raster.epsg, raster.xmin, raster.ymax, raster.nodata, raster.xml) == (
        5070,
        10,
        20,
        7,
        "<a>ü</a>",
    )
    assert open_geotiff(content).profile == profile


def read_with_java(spark, content):
    jvm = spark.sparkContext._jvm
    return jvm.javax.imageio.ImageIO.read(
        jvm.java.io.ByteArrayInputStream(bytearray(content))
    )


def test_written_geotiff_is_readable_by_java_imageio(spark):
    cells = make_random_raster((2, 70, 130), "uint16").stored
    cells[:, :64, :128] = 9
    image = read_with_java(
        spark,
        encode_geotiff(
            RasterProfile(Grid(3857, 0, 0, 1, 1, 130, 70), 2, "uint16", 9), cells
        ),
    ).getRaster()
    for band, y, x in [(0, 0, 0), (1, 5, 100), (0, 69, 129), (1, 66, 3)]:
        assert image.getSample(x, y, band) == cells[band, y, x]


def test_png_strips_concatenate_into_one_image(spark):
    palette = VEGETATION_RAMP.palette
    palette_indices = np.random.default_rng(0).integers(0, len(palette), (700, 301))
    content = b"".join(
        iter_png_chunks(
            301, 700, palette, map(compress_strip, np.split(palette_indices, [1, 400]))
        )
    )
    np.testing.assert_array_equal(
        decode_png(content), np.array(palette)[palette_indices]
    )
    rgba = palette[palette_indices[699, 300]]
    assert read_with_java(spark, content).getRGB(300, 699) % 2**32 == int(
        rgba[6:] + rgba[:6], 16
    )


@pytest.mark.parametrize(
    ("cell_type", "nodata", "stored", "expected"),
    [
        ("float32", -9999.9, [-9999.9, math.nan, 0], [math.nan, math.nan, 0]),
        ("float64", None, [-9999, math.nan], [-9999, math.nan]),
        ("uint8", -9999, [241, 0], [241, 0]),
        ("uint16", math.nan, [0, 65535], [0, 65535]),
        ("uint32", 0, [0, 2**32 - 1], [math.nan, 2**32 - 1]),
    ],
)
def test_decode_cells_interprets_nodata_in_cell_type(
    cell_type, nodata, stored, expected
):
    np.testing.assert_array_equal(
        decode_cells(np.array(stored, cell_type), nodata),
        np.array(expected, float),
        strict=True,
    )


def test_encode_cells_rounds_half_away_from_zero_and_avoids_nodata_collisions():
    assert encode_cells(
        np.array([-2.5, 2.5, 1e9, math.nan]), "int16", -32768
    ).tolist() == [-3, 3, 32767, -32768]
    assert encode_cells(np.array([-4.0, 0.2, math.nan]), "uint8", 0).tolist() == [
        1,
        1,
        0,
    ]
