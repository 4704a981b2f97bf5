"""Test every query that can be expressed in SQL against DuckDB results on the same tables."""

import pytest

from gridloom.queries import (
    files,
    files_sql,
    layers,
    layers_sql,
    places,
    places_sql,
    regridding,
    regridding_sql,
    streams,
    streams_sql,
    vegetation,
    vegetation_sql,
)
from tests.support.frames import assert_matches_sql

SQL_BY_QUERY = {
    files.file_inventory: files_sql.FILE_INVENTORY,
    files.find_time_range: files_sql.TIME_RANGE,
    regridding.convert_cell_type: regridding_sql.CONVERTED_CELLS,
    regridding.set_nodata: regridding_sql.NODATA_OVERRIDE,
    regridding.floating_layout: regridding_sql.FLOATING_LAYOUTS,
    regridding.zoomed_layout: regridding_sql.ZOOMED_LAYOUTS,
    regridding.retile_mosaic: regridding_sql.RETILED_MOSAIC,
    layers.total_max: layers_sql.TOTAL_MAX,
    layers.total_mean: layers_sql.TOTAL_MEAN,
    layers.data_cells: layers_sql.DATA_CELLS,
    layers.tile_min_max: layers_sql.TILE_MIN_MAX,
    layers.monthly_composite: layers_sql.MONTHLY_COMPOSITE,
    layers.cell_yearly_summary: layers_sql.CELL_YEARLY_SUMMARY,
    layers.max_five_day_rainfall: layers_sql.MAX_FIVE_DAY_RAINFALL,
    layers.longest_dry_spell: layers_sql.LONGEST_DRY_SPELL,
    layers.coverage_gaps: layers_sql.COVERAGE_GAPS,
    layers.rainfall_trend: layers_sql.RAINFALL_TREND,
    layers.approx_monthly_quantiles: layers_sql.MONTHLY_QUANTILES,
    layers.combine_layers: layers_sql.LAYER_DIFFERENCE,
    layers.write_layer_zorder: layers_sql.Z_ORDERED_TILES,
    layers.read_layer_metadata: layers_sql.LAYER_METADATA,
    layers.export_layer_geotiffs: layers_sql.EXPORTED_BLOCKS,
    layers.upsert_rain_updates: layers_sql.CORRECTED_TILES,
    layers.refresh_monthly_composite: layers_sql.REFRESHED_MONTHS,
    layers.rainfall_pyramid: layers_sql.RAINFALL_OVERVIEWS,
    places.locate_points: places_sql.LOCATED_POINTS,
    places.filter_point_tiles: places_sql.TILES_AT_POINTS,
    places.point_series: places_sql.POINT_SERIES,
    places.point_monthly_max: places_sql.POINT_MONTHLY_MAX,
    places.point_monthly_mean: places_sql.POINT_MONTHLY_MEAN,
    places.point_rain_events: places_sql.POINT_RAIN_EVENTS,
    places.clip_zone_maps: places_sql.YEARLY_ZONE_MAPS,
    places.load_zones: places_sql.ZONE_ENVELOPES,
    places.zone_cells: places_sql.ZONE_CELLS,
    places.filter_bounds_and_time: places_sql.TILES_NEAR_ZONES,
    places.zonal_max: places_sql.ZONAL_MAX,
    places.zonal_mean: places_sql.ZONAL_MEAN,
    places.zonal_mean_year: places_sql.ZONAL_YEARLY_MEAN,
    places.zonal_monthly_max: places_sql.ZONAL_MONTHLY_MAX,
    places.zonal_monthly_mean: places_sql.ZONAL_MONTHLY_MEAN,
    places.zonal_monthly_anomaly: places_sql.ZONAL_MONTHLY_ANOMALY,
    places.zonal_daily_summary: places_sql.ZONAL_DAILY_SUMMARY,
    places.zonal_wettest_days: places_sql.ZONAL_WETTEST_DAYS,
    places.zonal_rain_volume: places_sql.ZONAL_RAIN_VOLUME,
    places.approx_zonal_percentiles: places_sql.ZONAL_PERCENTILES,
    vegetation.stack_bands: vegetation_sql.STACKED_BANDS,
    vegetation.mask_clouds: vegetation_sql.MASKED_BANDS,
    vegetation.ndvi_cells: vegetation_sql.NDVI_CELLS,
    vegetation.map_bands: vegetation_sql.SOIL_ADJUSTED_INDEX,
    vegetation.greenest_composite: vegetation_sql.GREENEST_COMPOSITE,
    vegetation.ndvi_change: vegetation_sql.NDVI_CHANGE,
    vegetation.zonal_ndvi_series: vegetation_sql.ZONAL_NDVI_SERIES,
    vegetation.ndvi_rain_regression: vegetation_sql.NDVI_RAIN_REGRESSION,
    streams.stream_layer_upserts: streams_sql.CURRENT_TILES,
    streams.stream_zonal_monthly_mean: streams_sql.CURRENT_ZONE_SERIES,
    streams.stream_point_monthly_stats: streams_sql.CURRENT_POINT_SERIES,
    streams.stream_scene_ndvi: streams_sql.VEGETATION_REPORTS,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), SQL_BY_QUERY[query], data_dir)
