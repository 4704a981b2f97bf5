"""DuckDB SQL for the expected output of the streaming queries after all input has been processed."""

from gridloom.queries.layers_sql import LATEST_UPDATES
from gridloom.queries.places_sql import POINT_MONTHS, ZONAL_MONTHS
from gridloom.queries.vegetation_sql import OBSERVATIONS

CURRENT_TILES = LATEST_UPDATES

CURRENT_ZONE_SERIES = ZONAL_MONTHS

CURRENT_POINT_SERIES = f"SELECT * EXCLUDE (strict_max) FROM ({POINT_MONTHS.format(tiles=f'({LATEST_UPDATES})')})"

VEGETATION_REPORTS = f"""
    WITH {OBSERVATIONS}
    SELECT ts, tile_col, tile_row, CAST(count(*) FILTER (cloudy) AS INT) AS n_cloudy,
           CAST(count(ndvi) AS INT) AS n_ndvi, avg(ndvi) AS mean_ndvi
    FROM cells GROUP BY ALL
"""
