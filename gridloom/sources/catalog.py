"""A catalog of tiled spatiotemporal layers, each identified by name and zoom and described by stored attributes.

Tiles are partitioned by year and Z-ordered by column, row and day, so spatial and temporal filters can skip
most files and row groups.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridloom.functions.columns import to_aliased_columns
from gridloom.functions.times import z_order_sort_keys, day_index
from gridloom.grid import GRID_TYPE, SPACE_TIME_KEY, Grid, Layout
from gridloom.operators.packed import is_packed, pack_tiles, unpack_tiles
from gridloom.operators.tasks import map_rows
from gridloom.operators.tiles import TileBounds
from gridloom.session import cached
from gridloom.sources.tables import StoredTable, build_manifest_entry, publish_manifest
from gridloom.storage import to_absolute_uri, list_names

_ATTRIBUTES_SCHEMA = (
    f"name string, zoom int, grid {GRID_TYPE}, tile_size int, cell_type string, n_tiles bigint, "
    "col_min int, row_min int, col_max int, row_max int, ts_min string, ts_max string"
)
_CELLS_PER_ROW_GROUP = 1 << 22


class UnknownLayerError(LookupError):
    """Raised when the catalog has no layer with the given name and zoom."""


@dataclass(frozen=True)
class LayerAttributes:
    """Layer metadata, available without reading any tiles. Timestamps are ``YYYY-MM-DD hh:mm:ss`` strings."""

    name: str
    zoom: int
    layout: Layout
    cell_type: str
    n_tiles: int = 0
    bounds: TileBounds = TileBounds(None, None, None, None)
    ts_min: str | None = None
    ts_max: str | None = None

    @staticmethod
    def measures(count_expr: str = "count(*)") -> dict[str, str]:
        """Return the SQL aggregate expressions for the tile metrics that :meth:`including` expects."""
        return {
            "n_tiles": count_expr,
            **TileBounds.measures(),
            "ts_min": "string(min(ts))",
            "ts_max": "string(max(ts))",
        }

    @classmethod
    def from_properties(cls, properties: Mapping) -> LayerAttributes:
        scalar_fields = {
            key: properties[key]
            for key in ("name", "zoom", "cell_type", "n_tiles", "ts_min", "ts_max")
        }
        layout = Layout(**properties["grid"], tile_size=properties["tile_size"])
        return cls(layout=layout, bounds=TileBounds.of(properties), **scalar_fields)

    @property
    def bounded_layout(self) -> Layout:
        """The layout, limited to the last stored tile column and row if it is unbounded."""
        if self.layout.width is not None:
            return self.layout
        width, height = (
            self.layout.tile_size * (max(max_index or 0, 0) + 1)
            for max_index in self.bounds[2:]
        )
        return replace(self.layout, width=width, height=height)

    def as_properties(self) -> dict:
        scalar_fields = {
            key: value
            for key, value in vars(self).items()
            if key not in ("layout", "bounds")
        }
        return {
            **scalar_fields,
            "grid": self.layout.as_struct(),
            "tile_size": self.layout.tile_size,
            **self.bounds._asdict(),
        }

    def including(self, metrics: Mapping) -> LayerAttributes:
        """Return a copy of the attributes updated with the metrics of newly added tiles."""
        merged = {**self.as_properties(), "n_tiles": self.n_tiles + metrics["n_tiles"]}
        for key in (*TileBounds._fields, "ts_min", "ts_max"):
            non_null_values = [
                value for value in (merged[key], metrics[key]) if value is not None
            ]
            merged[key] = (min if key.endswith("min") else max)(
                non_null_values, default=None
            )
        return self.from_properties(merged)


def _safe_folder_name(layer_name: str) -> str:
    """Return the layer name if it is filesystem-safe, otherwise a sanitized name with a hash suffix."""
    sanitized = re.sub(r"[^A-Za-z0-9_-]", "", layer_name).lstrip("_")[:100]
    return (
        layer_name
        if sanitized == layer_name != ""
        else f"{sanitized}+{hashlib.sha256(layer_name.encode()).hexdigest()[:32]}"
    )


def _sort_by_z_order(tiles: DataFrame, in_blocks: bool = False) -> DataFrame:
    year, z_index = z_order_sort_keys()
    indexed_df = tiles.withColumns(
        {"year": year, "day_index": day_index("ts"), "z_index": z_index}
    )
    sort_cols = [
        *(["zoom"] if "zoom" in tiles.columns else []),
        "year",
        "z_index",
        "ts",
    ]
    return (
        indexed_df if in_blocks else indexed_df.repartitionByRange(*sort_cols)
    ).sortWithinPartitions(*sort_cols)


class Catalog:
    """A collection of layers stored under one folder or URI."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = to_absolute_uri(location)

    def folder_of(self, name: str) -> str:
        """Return the folder that holds a layer's zoom levels and job metadata."""
        return f"{self.location}/{_safe_folder_name(name)}"

    def _table(self, name: str, zoom: int) -> StoredTable:
        return StoredTable(
            self.spark,
            self.folder_of(name),
            f"zoom-{zoom}",
            SPACE_TIME_KEY,
            _sort_by_z_order,
            ["year"],
        )

    def _writer(self, layer: LayerAttributes) -> StoredTable:
        # Cap the row group size: readers decode up to a row group at a time, which is gigabytes for well-compressed tiles.
        options = {
            "parquet.block.row.count.limit": max(
                1, _CELLS_PER_ROW_GROUP // layer.layout.tile_cells
            ),
            "parquet.page.size.row.check.min": 1,
            "compression": "zstd",
        }
        return replace(self._table(layer.name, layer.zoom), options=options)

    def has(self, name: str, zoom: int = 0) -> bool:
        return self._table(name, zoom).exists()

    def attributes(self, name: str, zoom: int = 0) -> LayerAttributes:
        if not self.has(name, zoom):
            raise UnknownLayerError(
                f"{self.location} has no layer {name!r} at zoom {zoom}"
            )
        return LayerAttributes.from_properties(self._table(name, zoom).properties())

    def layers(self) -> DataFrame:
        """Return one row of attributes per layer, including the spatial extent of its tile bounds."""
        reader = self.spark.read.schema(f"properties struct<{_ATTRIBUTES_SCHEMA}>")
        folders = (f"{self.location}/{name}" for name in list_names(self.location))
        has_layers = any(
            re.fullmatch(r"zoom-[0-9]+\.json", name)
            for folder in folders
            for name in list_names(folder)
        )
        attributes_df = reader.json(
            [f"{self.location}/*/zoom-*.json"] if has_layers else []
        ).select("properties.*")
        layout = Layout(**vars(Grid.of_columns("grid.")), tile_size=F.col("tile_size"))
        timestamp_cols = {
            name: F.col(name).cast("timestamp_ntz") for name in ("ts_min", "ts_max")
        }
        return attributes_df.withColumns(
            {**timestamp_cols, **layout.tile_extent(*map(F.col, TileBounds._fields))}
        )

    def read_stored(self, name: str, zoom: int = 0) -> DataFrame:
        """Read a layer's rows as stored, including ``year``, ``day_index`` and ``z_index``.

        Tiles may be packed. Whole-layer, point and zonal statistics and all fold aggregations accept packed tiles
        and run faster on them.
        """
        self.attributes(name, zoom)
        return self._table(name, zoom).read()

    def read(self, name: str, zoom: int = 0) -> DataFrame:
        """Read a layer's tiles unpacked, with all cell values in ``v``."""
        return unpack_tiles(self.read_stored(name, zoom))

    def create(
        self,
        name: str,
        schema: StructType,
        layout: Layout,
        cell_type: str,
        zoom: int = 0,
    ) -> None:
        """Create an empty layer."""
        layer = LayerAttributes(name, zoom, layout, cell_type)
        self._table(name, zoom).commit(
            build_manifest_entry("", schema, 0), layer.as_properties()
        )

    def write(
        self,
        name: str,
        tiles: DataFrame,
        layout: Layout,
        cell_type: str,
        zoom: int = 0,
        in_blocks: bool = False,
    ) -> LayerAttributes:
        """Write a layer, overwriting any existing layer with the same name and zoom.

        Range partitioning samples the tiles before sorting, so cache them if they are expensive to compute. Set
        ``in_blocks`` to skip sampling and shuffling for tiles already partitioned into Z-order blocks, as mosaics are.
        """
        layer = LayerAttributes(name, zoom, layout, cell_type)
        table = replace(
            self._writer(layer), arrange=partial(_sort_by_z_order, in_blocks=in_blocks)
        )
        part, metrics = table.stage(tiles, LayerAttributes.measures())
        layer = layer.including(metrics)
        table.commit(part, layer.as_properties())
        return layer

    def write_zooms(
        self, name: str, tiles: DataFrame, layouts: Mapping[int, Layout], cell_type: str
    ) -> DataFrame:
        """Write each ``zoom`` level as a separate layer in a single pass, and return all tiles as stored."""
        layers = [
            LayerAttributes(name, zoom, layout, cell_type)
            for zoom, layout in layouts.items()
        ]
        table = replace(
            self._writer(layers[0]), name="zooms", partition_by=["zoom", "year"]
        )
        staged_part, _ = table.stage(tiles)
        stored_df = table.read_part(staged_part)
        metrics_by_zoom = {
            row.zoom: row
            for row in stored_df.groupBy("zoom")
            .agg(*to_aliased_columns(LayerAttributes.measures()))
            .collect()
        }
        schema = stored_df.drop("zoom").schema
        for layer in layers:
            layer = (
                layer.including(metrics_by_zoom[layer.zoom])
                if layer.zoom in metrics_by_zoom
                else layer
            )
            part = build_manifest_entry(
                f"{staged_part['folder']}/zoom={layer.zoom}", schema, layer.n_tiles
            )
            self._table(name, layer.zoom).commit(part, layer.as_properties())
        return stored_df

    def upsert(self, name: str, tiles: DataFrame, zoom: int = 0) -> LayerAttributes:
        """Upsert whole tiles, rewriting only the affected files. The ``is_new`` column flags inserts."""
        layer = self.attributes(name, zoom)
        table = self._writer(layer)
        if is_packed(table.columns()) and not is_packed(tiles.columns):
            tiles = pack_tiles(tiles)
        with cached(tiles):
            part, metrics = table.stage(
                tiles, LayerAttributes.measures("count_if(is_new)"), drop=["is_new"]
            )
        layer = layer.including(metrics)
        table.merge(part, layer.as_properties())
        return layer

    def compact(self, name: str, zoom: int = 0) -> None:
        """Rewrite a layer as one part, merging the small files from upserts and dereferencing superseded ones."""
        layer = self.attributes(name, zoom)
        self.write(
            name, self.read_stored(name, zoom), layer.layout, layer.cell_type, zoom
        )

    def unused_folders(self, name: str, zoom: int = 0) -> list[str]:
        return self._table(name, zoom).unused_folders()

    def register(
        self,
        name: str,
        source: str,
        layout: Layout,
        cell_type: str,
        split_by: str | None = None,
    ) -> int:
        """Register a Parquet table of tiles as a layer without copying it, and return the number of layers registered.

        With ``split_by``, each distinct value of that column becomes a layer named ``name`` followed by the value.
        """
        source, location = to_absolute_uri(source), self.location
        tiles = self.spark.read.parquet(source)
        schema = tiles.schema
        split_cols = [split_by] if split_by else []
        keys_df = (
            tiles.select(
                F.concat(F.lit(name), *split_cols).alias("name"), *SPACE_TIME_KEY
            )
            .dropna()
            .distinct()
        )

        def register_layer(row):
            layer = LayerAttributes(row.name, 0, layout, cell_type).including(
                row._asdict()
            )
            part = build_manifest_entry(
                source,
                schema,
                row.n_tiles,
                {column: row.name[len(name) :] for column in split_cols},
            )
            publish_manifest(
                f"{location}/{_safe_folder_name(row.name)}",
                "zoom-0",
                [part],
                layer.as_properties(),
            )
            yield (row.n_tiles,)

        metrics_df = keys_df.groupBy("name").agg(
            *to_aliased_columns(LayerAttributes.measures())
        )
        return map_rows(metrics_df, [], register_layer, "n_tiles bigint").count()
