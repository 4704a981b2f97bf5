"""Raster grids, tile layouts and bounding boxes in cell coordinates.

``x`` increases eastwards and ``y`` southwards, in cells from a grid's top-left corner. The coordinate methods
use only arithmetic operators, so they accept numbers, NumPy arrays and Spark columns.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridloom.functions.crs import is_geographic

GRID_FIELDS = {
    "epsg": "int",
    "xmin": "double",
    "ymax": "double",
    "cell_w": "double",
    "cell_h": "double",
    "width": "bigint",
    "height": "bigint",
}
GRID_TYPE = f"struct<{', '.join(f'{name}: {data_type}' for name, data_type in GRID_FIELDS.items())}>"
TILE_KEY = ("tile_col", "tile_row")
SPACE_TIME_KEY = ("ts", *TILE_KEY)


class Box(NamedTuple):
    """A half-open bounding box of the cells with ``x0 <= x < x1`` and ``y0 <= y < y1``."""

    x0: int
    y0: int
    x1: int
    y1: int

    @classmethod
    def at(cls, x0: int, y0: int, shape: tuple[int, ...]) -> Box:
        """Return the box covered by an array of the given shape with its top-left cell at ``x0, y0``."""
        return cls(x0, y0, x0 + shape[-1], y0 + shape[-2])

    @classmethod
    def of_tile(cls, col: int, row: int, tile_size: int) -> Box:
        return cls(
            col * tile_size,
            row * tile_size,
            (col + 1) * tile_size,
            (row + 1) * tile_size,
        )

    @classmethod
    def enclosing(cls, boxes: Iterable[Box]) -> Box:
        x0, y0, x1, y1 = zip(*boxes)
        return cls(min(x0), min(y0), max(x1), max(y1))

    @property
    def shape(self) -> tuple[int, int]:
        return self.y1 - self.y0, self.x1 - self.x0

    @property
    def n_cells(self) -> int:
        return (self.y1 - self.y0) * (self.x1 - self.x0)

    @property
    def is_empty(self) -> bool:
        return self.x1 <= self.x0 or self.y1 <= self.y0

    def relative_to(self, outer: Box) -> Box:
        """Return this box in coordinates relative to the top-left corner of ``outer``."""
        return Box.at(self.x0 - outer.x0, self.y0 - outer.y0, self.shape)

    def grow(self, margin: int) -> Box:
        return Box(
            self.x0 - margin, self.y0 - margin, self.x1 + margin, self.y1 + margin
        )

    def clip(self, other: Box) -> Box:
        return Box(
            max(self.x0, other.x0),
            max(self.y0, other.y0),
            min(self.x1, other.x1),
            min(self.y1, other.y1),
        )

    def within(self, outer: Box) -> tuple:
        """Return the slices that select this box from an array covering ``outer``."""
        return (
            ...,
            slice(self.y0 - outer.y0, self.y1 - outer.y0),
            slice(self.x0 - outer.x0, self.x1 - outer.x0),
        )

    def split(self, tile_size: int) -> Iterator[tuple[int, int, Box]]:
        """Yield ``(col, row, intersection)`` for each tile that overlaps this box."""
        if self.is_empty:
            return
        for row in range(self.y0 // tile_size, (self.y1 - 1) // tile_size + 1):
            for col in range(self.x0 // tile_size, (self.x1 - 1) // tile_size + 1):
                yield col, row, self.clip(Box.of_tile(col, row, tile_size))


@dataclass(frozen=True)
class Grid:
    """A north-up raster grid. It is unbounded on all sides if ``width`` and ``height`` are None."""

    epsg: int | None
    xmin: float
    ymax: float
    cell_w: float
    cell_h: float
    width: int | None = None
    height: int | None = None

    @property
    def box(self) -> Box:
        return Box(0, 0, self.width, self.height)

    @property
    def extent(self) -> tuple:
        """The bounds as ``(west, south, east, north)``."""
        return self.xmin, self.edge_y(self.height), self.edge_x(self.width), self.ymax

    @property
    def is_geographic(self) -> bool:
        return is_geographic(self.epsg)

    def part(self, box: Box) -> Grid:
        """Return the subgrid covering ``box``."""
        height, width = box.shape
        return Grid(
            self.epsg,
            self.edge_x(box.x0),
            self.edge_y(box.y0),
            self.cell_w,
            self.cell_h,
            width,
            height,
        )

    def clip(self, box: Box) -> Box:
        return box if self.width is None else box.clip(self.box)

    def edge_x(self, x):
        """Return the map coordinate of the west edge of cell column ``x``."""
        return self.xmin + x * self.cell_w

    def edge_y(self, y):
        """Return the map coordinate of the north edge of cell row ``y``."""
        return self.ymax - y * self.cell_h

    def centre_x(self, x):
        return self.edge_x(x + 0.5)

    def centre_y(self, y):
        return self.edge_y(y + 0.5)

    def x_at(self, map_x):
        """Convert a map coordinate to a fractional cell coordinate, whose floor is the cell column."""
        return (map_x - self.xmin) / self.cell_w

    def y_at(self, map_y):
        """Convert a map coordinate to a fractional cell coordinate, whose floor is the cell row."""
        return (self.ymax - map_y) / self.cell_h

    def as_struct(self) -> dict:
        """Return this grid as a dict matching the schema of a ``grid`` column."""
        return {name: getattr(self, name) for name in GRID_FIELDS}

    def as_column(self) -> Column:
        """Return this grid as a ``grid`` struct column. Its fields may be literals or columns."""
        return F.struct(
            *(
                F.lit(getattr(self, name)).cast(data_type).alias(name)
                for name, data_type in GRID_FIELDS.items()
            )
        )

    @staticmethod
    def of_columns(prefix: str = "") -> Grid:
        """Return a grid whose fields reference the columns of the same names, for DataFrames with a grid per row."""
        return Grid(*(F.col(prefix + name) for name in GRID_FIELDS))


@dataclass(frozen=True)
class Layout(Grid):
    """A grid divided into square tiles. Each tile stores its cells in one row-major array."""

    tile_size: int = 512

    @property
    def tile_cells(self) -> int:
        return self.tile_size * self.tile_size

    def coarsened(self, factor: int) -> Layout:
        """Return this layout downsampled by ``factor`` along each axis, with the same origin and tile size."""
        width, height = (
            None if dim is None else -(-dim // factor)
            for dim in (self.width, self.height)
        )
        return replace(
            self,
            cell_w=self.cell_w * factor,
            cell_h=self.cell_h * factor,
            width=width,
            height=height,
        )

    def tile_of(self, cell_coord: Column) -> Column:
        """Return the tile column or row containing an integer or fractional cell coordinate."""
        return F.floor(cell_coord / self.tile_size).cast("int")

    def index_of(self, x: Column, y: Column) -> Column:
        """Return the index of a cell in its tile's array."""
        size = F.lit(self.tile_size)
        return (F.pmod(y, size) * size + F.pmod(x, size)).cast("int")

    def cell_of(self, index_col: str) -> tuple[Column, Column]:
        """Return the ``x`` and ``y`` cell coordinates for the tile array index in ``index_col``."""
        size = self.tile_size
        return (
            F.expr(f"bigint(tile_col) * {size} + {index_col} % {size}").alias("x"),
            F.expr(f"bigint(tile_row) * {size} + {index_col} div {size}").alias("y"),
        )

    def tile_extent(
        self, col_min: Column, row_min: Column, col_max: Column, row_max: Column
    ) -> dict[str, Column]:
        """Return the bounds of an inclusive range of tiles, in map units."""
        size = F.lit(self.tile_size).cast("bigint")
        return {
            "xmin": self.edge_x(col_min * size),
            "ymin": self.edge_y((row_max + 1) * size),
            "xmax": self.edge_x((col_max + 1) * size),
            "ymax": self.edge_y(row_min * size),
        }
