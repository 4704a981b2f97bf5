"""DuckDB SQL for the imagery queries, computed with one row per cell."""

from gridloom.queries.layers_sql import RAIN_CELLS
from gridloom.queries.places_sql import ZONE_CELL_CTES

STACKED_BANDS = """
    SELECT ts, tile_col, tile_row, any_value(v) FILTER (band = 'B4') AS red, any_value(v) FILTER (band = 'B5') AS nir,
           any_value(v) FILTER (band = 'BQA') AS qa
    FROM band_tiles WHERE band IN ('B4', 'B5', 'BQA') GROUP BY ALL
"""

OBSERVATIONS = f"""
    pairs AS (
        SELECT ts, tile_col, tile_row, i, complete, red, nir, coalesce(qa & 40960 <> 0, false) AS cloudy,
               16 * CAST(tile_col AS BIGINT) + i % 16 AS x, 16 * CAST(tile_row AS BIGINT) + i // 16 AS y
        FROM (
            SELECT ts, tile_col, tile_row, qa IS NOT NULL AS complete,
                   unnest(range(256)) AS i, unnest(red) AS red, unnest(nir) AS nir, unnest(qa) AS qa
            FROM ({STACKED_BANDS}) WHERE red IS NOT NULL AND nir IS NOT NULL
        )
    ), cells AS (
        SELECT *, CASE WHEN NOT cloudy THEN (nir - red) / nullif(nir + red, 0) END AS ndvi FROM pairs WHERE complete
    )
"""

MASKED_BANDS = f"""
    WITH {OBSERVATIONS}
    SELECT ts, tile_col, tile_row, list(CASE WHEN NOT cloudy THEN red END ORDER BY i) AS red,
           list(CASE WHEN NOT cloudy THEN nir END ORDER BY i) AS nir, CAST(count(*) FILTER (cloudy) AS INT) AS n_masked
    FROM cells GROUP BY ALL
"""

NDVI_CELLS = f"""
    WITH {OBSERVATIONS}
    SELECT ts, x, y, ndvi,
           CASE WHEN ndvi <= 0 THEN 'ffffe5ff' WHEN ndvi <= 1e-1 THEN 'f7fcb9ff' WHEN ndvi <= 2e-1 THEN 'd9f0a3ff'
                WHEN ndvi <= 3e-1 THEN 'addd8eff' WHEN ndvi <= 4e-1 THEN '78c679ff' WHEN ndvi <= 5e-1 THEN '41ab5dff'
                WHEN ndvi <= 6e-1 THEN '238443ff' WHEN ndvi <= 7e-1 THEN '006837ff' WHEN ndvi <= 1 THEN '004529ff'
                ELSE '00000000' END AS rgba
    FROM cells
"""

SOIL_ADJUSTED_INDEX = f"WITH {OBSERVATIONS} SELECT ts, x, y, 15e-1 * (nir - red) / (nir + red + 5000) AS v FROM pairs"

GREENEST_COMPOSITE = f"""
    WITH {OBSERVATIONS}
    SELECT CAST(year(ts) AS INT) AS year, x, y, count(*) OVER (PARTITION BY year(ts), x, y) AS n_passes,
           ts, red, nir, ndvi
    FROM cells WHERE ndvi IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY year(ts), x, y ORDER BY ndvi DESC, ts) = 1
"""

NDVI_CHANGE = f"""
    WITH {OBSERVATIONS}
    SELECT x, y, min(ts) AS first_ts, max(ts) AS last_ts, arg_min(ndvi, ts) AS first_ndvi,
           arg_max(ndvi, ts) AS last_ndvi, last_ndvi - first_ndvi AS delta
    FROM cells WHERE ndvi IS NOT NULL GROUP BY x, y HAVING count(*) > 1
"""

ZONAL_NDVI_SERIES = f"""
    WITH {OBSERVATIONS}, {ZONE_CELL_CTES.format(cell=250)}, means AS (
        SELECT CAST(date_trunc('month', ts) AS DATE) AS month, x, y, avg(ndvi) AS ndvi
        FROM cells WHERE ndvi IS NOT NULL GROUP BY ALL
    )
    SELECT zone_id, month, count(*) AS n_cells, avg(ndvi) AS mean_ndvi FROM means JOIN inside USING (x, y) GROUP BY ALL
"""

NDVI_RAIN_REGRESSION = f"""
    WITH {OBSERVATIONS}, rain AS ({RAIN_CELLS.format(tiles="rain_tiles")}), samples AS (
        SELECT rain.tile_col, rain.tile_row, cells.ts, cells.x, cells.y, ndvi, CAST(sum(v) AS DOUBLE) / count(v) AS wet
        FROM cells JOIN rain ON rain.x = cells.x // 4 AND rain.y = cells.y // 4
        WHERE ndvi IS NOT NULL AND v IS NOT NULL AND CAST(cells.ts AS DATE) - CAST(rain.ts AS DATE) BETWEEN 0 AND 29
        GROUP BY ALL
    )
    SELECT tile_col, tile_row, count(*) AS n_pairs,
           regr_slope(ndvi, wet) AS slope, regr_intercept(ndvi, wet) AS intercept
    FROM samples GROUP BY ALL HAVING count(DISTINCT wet) > 1
"""
