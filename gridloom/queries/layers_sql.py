"""Cell-level DuckDB reference SQL for the whole-layer queries."""

RAIN_CELLS = """
    SELECT ts, CAST(date_trunc('month', ts) AS DATE) AS month, tile_col, tile_row,
           16 * CAST(tile_col AS BIGINT) + i % 16 AS x, 16 * CAST(tile_row AS BIGINT) + i // 16 AS y, v
    FROM (SELECT ts, tile_col, tile_row, unnest(range(256)) AS i, unnest(v) AS v FROM {tiles})
"""
CELLS = f"cells AS ({RAIN_CELLS.format(tiles='rain_tiles')})"

LATEST_UPDATES = """
    SELECT ts, tile_col, tile_row, update_id, received_at, v
    FROM rain_updates
    WHERE ts IS NOT NULL AND tile_col BETWEEN 0 AND 2499 AND tile_row BETWEEN 0 AND 2499 AND len(v) = 256
      AND len(list_filter(v, lambda cell: cell < 0 OR cell > 65535)) = 0
    QUALIFY row_number() OVER (PARTITION BY ts, tile_col, tile_row ORDER BY received_at DESC, update_id DESC) = 1
"""

TOTAL_MAX = f"WITH {CELLS} SELECT max(v) AS max_v FROM cells"

TOTAL_MEAN = f"WITH {CELLS} SELECT count(v) AS n_data, CAST(sum(v) AS BIGINT) AS sum_v, avg(v) AS mean_v FROM cells"

DATA_CELLS = f"""
    WITH {CELLS}
    SELECT ts, x, y, -2e7 + 1e3 * (x + 5e-1) AS map_x, 2e7 - 1e3 * (y + 5e-1) AS map_y, v
    FROM cells WHERE v IS NOT NULL
"""

TILE_MIN_MAX = """
    SELECT ts, tile_col, tile_row, -2e7 + 16e3 * tile_col AS xmin, 2e7 - 16e3 * (tile_row + 1) AS ymin,
           -2e7 + 16e3 * (tile_col + 1) AS xmax, 2e7 - 16e3 * tile_row AS ymax,
           CAST(list_count(v) AS INT) AS n_data, list_min(v) AS min_v, list_max(v) AS max_v
    FROM rain_tiles
"""

MONTHLY_COMPOSITE = f"WITH {CELLS} SELECT month, x, y, count(v) AS n_days, avg(v) AS mean_v FROM cells GROUP BY ALL"

CELL_YEARLY_SUMMARY = f"""
    WITH {CELLS}
    SELECT CAST(year(ts) AS INT) AS year, x, y, count(*) AS n_days, CAST(sum(v) AS BIGINT) AS total_v,
           count(*) FILTER (v >= 10) AS wet_days, stddev_pop(v) AS stddev_v
    FROM cells WHERE v IS NOT NULL GROUP BY ALL
"""

MAX_FIVE_DAY_RAINFALL = f"""
    WITH {CELLS}, windows AS (
        SELECT x, y, CAST(sum(v) OVER five AS BIGINT) AS total_v, CAST(ts AS DATE) AS first_day
        FROM cells
        WINDOW five AS (PARTITION BY x, y ORDER BY ts RANGE BETWEEN CURRENT ROW AND INTERVAL 4 DAY FOLLOWING)
        QUALIFY count(v) OVER five = 5
    )
    SELECT *, count(*) OVER (PARTITION BY x, y) AS n_windows FROM windows
    QUALIFY row_number() OVER (PARTITION BY x, y ORDER BY total_v DESC, first_day) = 1
"""

LONGEST_DRY_SPELL = f"""
    WITH {CELLS}, dry AS (
        SELECT x, y, CAST(ts AS DATE) AS day,
               CAST(ts AS DATE) - CAST(row_number() OVER (PARTITION BY x, y ORDER BY ts) AS INT) AS spell
        FROM cells WHERE v < 10
    ), spells AS (SELECT x, y, CAST(count(*) AS INT) AS n_days, min(day) AS first_day FROM dry GROUP BY x, y, spell)
    SELECT *, count(*) OVER (PARTITION BY x, y) AS n_spells FROM spells
    QUALIFY row_number() OVER (PARTITION BY x, y ORDER BY n_days DESC, first_day) = 1
"""

COVERAGE_GAPS = """
    WITH calendar AS (
        SELECT tile_col, tile_row, unnest(generate_series(min(ts), max(ts), INTERVAL 1 DAY)) AS ts
        FROM rain_tiles GROUP BY tile_col, tile_row
    ), lacking AS (
        SELECT tile_col, tile_row, CAST(ts AS DATE) AS day, v,
               CAST(ts AS DATE) - CAST(row_number() OVER (PARTITION BY tile_col, tile_row ORDER BY ts) AS INT) AS run
        FROM calendar LEFT JOIN rain_tiles USING (tile_col, tile_row, ts)
        WHERE coalesce(list_count(v), 0) = 0
    )
    SELECT tile_col, tile_row, min(day) AS first_day, max(day) AS last_day,
           CAST(count(*) AS INT) AS n_days, CAST(count(v) AS INT) AS n_empty
    FROM lacking GROUP BY tile_col, tile_row, run
"""

RAINFALL_TREND = f"""
    WITH {CELLS}, means AS (
        SELECT x, y, date_diff('month', DATE '2012-01-01', month) AS t, avg(v) AS v
        FROM cells WHERE v IS NOT NULL GROUP BY ALL
    )
    SELECT x, y, CAST(count(*) AS INT) AS n_months, regr_slope(v, t) AS slope, regr_intercept(v, t) AS intercept
    FROM means GROUP BY x, y HAVING count(*) >= 3
"""

MONTHLY_QUANTILES = f"""
    WITH {CELLS}
    SELECT month, unnest([50, 90, 99]) AS pct, count(*) AS n_wet, unnest(quantile_disc(v, [0.5, 0.9, 0.99])) AS v
    FROM cells WHERE v > 0 GROUP BY month
"""

LAYER_DIFFERENCE = f"""
    SELECT ts, tile_col, tile_row,
           CASE WHEN kept.v IS NULL THEN 'update' WHEN sent.v IS NULL THEN 'stored' ELSE 'both' END AS presence,
           CASE WHEN presence = 'both' THEN list_transform(sent.v, lambda cell, i: cell - kept.v[i]) END AS diff
    FROM rain_tiles AS kept FULL JOIN ({LATEST_UPDATES}) AS sent USING (ts, tile_col, tile_row)
"""

Z_ORDERED_TILES = """
    SELECT ts, tile_col, tile_row, day_index,
           CAST(list_sum(list_transform(range(21), lambda i: (
               (tile_col >> i) % 2 + (tile_row >> i) % 2 * 2 + ((day_index + 1048576) >> i) % 2 * 4
           ) * (CAST(1 AS BIGINT) << (3 * i)))) AS BIGINT) AS z_index, v
    FROM (SELECT *, CAST(CAST(ts AS DATE) - DATE '2000-01-01' AS INT) AS day_index FROM rain_tiles)
"""

LAYER_METADATA = """
    WITH tiles AS (
        SELECT 'rainfall' AS name, 1e3 AS cell_size, ts, tile_col, tile_row FROM rain_tiles
        UNION SELECT 'band_' || band, 25e1, ts, tile_col, tile_row FROM band_tiles
    )
    SELECT name, 0 AS zoom, 3857 AS epsg, 16 AS tile_size, 'uint16' AS cell_type, cell_size, count(*) AS n_tiles,
           min(tile_col) AS col_min, max(tile_col) AS col_max, min(tile_row) AS row_min, max(tile_row) AS row_max,
           min(ts) AS ts_min, max(ts) AS ts_max,
           -2e7 + 16 * cell_size * col_min AS xmin, 2e7 - 16 * cell_size * (row_max + 1) AS ymin,
           -2e7 + 16 * cell_size * (col_max + 1) AS xmax, 2e7 - 16 * cell_size * row_min AS ymax
    FROM tiles GROUP BY name, cell_size
"""

EXPORTED_BLOCKS = """
    SELECT ts, tile_col // 32 AS block_col, tile_row // 32 AS block_row,
           strftime(ts, '3IMERG.%Y%m%d-%H%M%S-c') || block_col || '-r' || block_row || '.tif' AS name,
           -2e7 + 16e3 * min(tile_col) AS xmin, 2e7 - 16e3 * min(tile_row) AS ymax,
           16 * (max(tile_col) - min(tile_col) + 1) AS width, 16 * (max(tile_row) - min(tile_row) + 1) AS height,
           CAST(sum(list_count(v)) AS BIGINT) AS n_data, CAST(coalesce(sum(list_sum(v)), 0) AS BIGINT) AS sum_v
    FROM rain_tiles GROUP BY ts, block_col, block_row
"""

CORRECTED_TILES = f"""
    SELECT ts, tile_col, tile_row,
           CASE WHEN sent.v IS NULL THEN 'kept' WHEN kept.v IS NULL THEN 'inserted' ELSE 'replaced' END AS action,
           update_id, coalesce(sent.v, kept.v) AS v
    FROM rain_tiles AS kept FULL JOIN ({LATEST_UPDATES}) AS sent USING (ts, tile_col, tile_row)
"""

REFRESHED_MONTHS = f"""
    WITH {CELLS}, corrected AS ({RAIN_CELLS.format(tiles=f"({CORRECTED_TILES})")}),
    touched AS (SELECT CAST(date_trunc('month', ts) AS DATE) AS month, tile_col, tile_row FROM ({LATEST_UPDATES})),
    later AS (
        SELECT month, x, y, count(v) AS n_days, avg(v) AS mean_v
        FROM corrected SEMI JOIN touched USING (month, tile_col, tile_row) GROUP BY ALL
    ), earlier AS (SELECT month, x, y, avg(v) AS old_mean_v FROM cells GROUP BY ALL)
    SELECT * FROM later LEFT JOIN earlier USING (month, x, y)
"""

RAINFALL_OVERVIEWS = f"""
    WITH {CELLS}, coarse AS (
        SELECT CAST(level AS INT) AS level, ts, x >> level AS x, y >> level AS y, avg(v) AS v
        FROM (SELECT *, unnest(range(1, 13)) AS level FROM cells) GROUP BY 1, 2, 3, 4
    )
    SELECT level, ts, CAST(x // 16 AS INT) AS tile_col, CAST(y // 16 AS INT) AS tile_row,
           CAST(count(v) AS INT) AS n_data, avg(v) AS mean_v, max(v) AS max_v
    FROM coarse GROUP BY ALL
"""
