"""DuckDB SQL for the point and polygon queries. Point-in-polygon tests use ray casting from each cell centre."""

from gridloom.queries.layers_sql import CELLS, RAIN_CELLS

_MERCATOR = """
    6378137 * radians(lon) AS map_x,
    6378137 * ln(tan(pi() / 4 + radians(least(greatest(lat, -850511287798e-10), 850511287798e-10)) / 2)) AS map_y
"""

LOCATED_POINTS = f"""
    WITH valid_points AS (
        SELECT DISTINCT point_id, {_MERCATOR}, floor((map_x + 2e7) / 1e3) AS x, floor((2e7 - map_y) / 1e3) AS y
        FROM query_points WHERE lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90
    ), on_grid AS (
        SELECT point_id, CAST(x AS BIGINT) AS x, CAST(y AS BIGINT) AS y FROM valid_points
        WHERE x BETWEEN 0 AND 39999 AND y BETWEEN 0 AND 39999
    )
    SELECT point_id, map_x IS NOT NULL AS valid, map_x, map_y, on_grid.x, on_grid.y,
           CAST(on_grid.x // 16 AS INT) AS tile_col, CAST(on_grid.y // 16 AS INT) AS tile_row
    FROM (SELECT DISTINCT point_id FROM query_points)
    LEFT JOIN valid_points USING (point_id) LEFT JOIN on_grid USING (point_id)
"""

TILES_AT_POINTS = (
    f"SELECT * FROM rain_tiles SEMI JOIN ({LOCATED_POINTS}) USING (tile_col, tile_row)"
)

POINT_SERIES = f"WITH {CELLS} SELECT point_id, ts, v FROM cells JOIN ({LOCATED_POINTS}) USING (x, y)"

POINT_MONTHS = f"""
    SELECT point_id, month, count(v) AS n_days, max(v) AS max_v, avg(v) AS mean_v,
           CASE WHEN bool_and(v IS NOT NULL) THEN max(v) END AS strict_max
    FROM ({RAIN_CELLS}) JOIN ({LOCATED_POINTS}) USING (x, y) GROUP BY point_id, month
"""

POINT_MONTHLY_MAX = f"SELECT point_id, month, max_v, strict_max FROM ({POINT_MONTHS.format(tiles='rain_tiles')})"

POINT_MONTHLY_MEAN = f"SELECT point_id, month, n_days, mean_v FROM ({POINT_MONTHS.format(tiles='rain_tiles')})"

POINT_RAIN_EVENTS = f"""
    WITH days AS MATERIALIZED (SELECT point_id, CAST(ts AS DATE) AS day, v FROM ({POINT_SERIES})),
    wet AS (
        SELECT *, day - CAST(row_number() OVER (PARTITION BY point_id ORDER BY day) AS INT) AS event
        FROM days WHERE v >= 10
    ), events AS (
        SELECT point_id, min(day) AS first_day, CAST(count(*) AS INT) AS n_days, CAST(sum(v) AS BIGINT) AS total_v,
               max(v) AS peak_v, first(day ORDER BY v DESC, day) AS peak_day
        FROM wet GROUP BY point_id, event
    )
    SELECT events.*, coalesce(before.v < 10 AND after.v < 10, false) AS complete FROM events
    LEFT JOIN days AS before ON before.point_id = events.point_id AND before.day = first_day - 1
    LEFT JOIN days AS after ON after.point_id = events.point_id AND after.day = first_day + n_days
"""

_VERTICES = f"""
    documents AS MATERIALIZED (SELECT DISTINCT zone_id, geojson FROM query_zones WHERE json_valid(geojson)),
    polygons AS (
        SELECT zone_id, TRY_CAST(json_extract(geojson, '$.coordinates') AS DOUBLE[][][]) AS rings FROM documents
        WHERE json_extract_string(geojson, '$.type') = 'Polygon'
          AND NOT regexp_matches(CAST(json_extract(geojson, '$.coordinates') AS VARCHAR), '["a-df-zA-DF-Z]')
    ),
    valid_polygons AS (
        SELECT * FROM polygons
        WHERE len(rings) > 0
          AND len(rings) = len(list_filter(rings, lambda ring: len(ring) >= 4 AND ring[1][1:2] = ring[-1][1:2]))
          AND len(flatten(rings)) = len(list_filter(flatten(rings), lambda p: abs(p[1]) <= 180 AND abs(p[2]) <= 90))
    ),
    vertices AS (
        SELECT zone_id, ring_no, place, pair[1] AS lon, pair[2] AS lat, {_MERCATOR}
        FROM (
            SELECT zone_id, ring_no, unnest(range(len(ring))) AS place, unnest(ring) AS pair
            FROM (SELECT zone_id, unnest(range(len(rings))) AS ring_no, unnest(rings) AS ring FROM valid_polygons)
        )
    )
"""

ZONE_ENVELOPES = f"""
    WITH {_VERTICES}, envelopes AS (
        SELECT zone_id, CAST(count(DISTINCT ring_no) AS INT) AS n_rings, CAST(count(*) AS INT) AS n_positions,
               min(map_x) AS xmin, min(map_y) AS ymin, max(map_x) AS xmax, max(map_y) AS ymax,
               CAST(floor((xmin + 2e7) / 16e3) AS INT) AS col_min, CAST(floor((2e7 - ymax) / 16e3) AS INT) AS row_min,
               CAST(floor((xmax + 2e7) / 16e3) AS INT) AS col_max, CAST(floor((2e7 - ymin) / 16e3) AS INT) AS row_max
        FROM vertices GROUP BY zone_id
    )
    SELECT zone_id, n_rings IS NOT NULL AS valid, envelopes.* EXCLUDE (zone_id)
    FROM (SELECT DISTINCT zone_id FROM query_zones) LEFT JOIN envelopes USING (zone_id)
"""

# Requires a relation named `cells` with x and y columns. Fill the `cell` placeholder with its cell size.
ZONE_CELL_CTES = f"""
    {_VERTICES}, edges AS (
        SELECT zone_id, map_x AS x1, map_y AS y1, lead(map_x) OVER ring AS x2, lead(map_y) OVER ring AS y2,
               min(map_x) OVER (PARTITION BY zone_id) AS west, max(map_x) OVER (PARTITION BY zone_id) AS east
        FROM vertices WINDOW ring AS (PARTITION BY zone_id, ring_no ORDER BY place)
    ), crossings AS (
        SELECT zone_id, west, east, y, x1 + (centre - y1) * (x2 - x1) / (y2 - y1) AS crossing
        FROM edges JOIN (SELECT DISTINCT y, 2e7 - {{cell}} * (y + 5e-1) AS centre FROM cells)
          ON y2 IS NOT NULL AND centre >= least(y1, y2) AND centre < greatest(y1, y2)
    ), inside AS (
        SELECT zone_id, x, y
        FROM crossings JOIN (SELECT DISTINCT x, y, -2e7 + {{cell}} * (x + 5e-1) AS centre FROM cells) USING (y)
        WHERE centre BETWEEN west AND east AND centre < crossing
        GROUP BY ALL HAVING count(*) % 2 = 1
    )
"""
_ZONE_VALUES = f"WITH {CELLS}, {ZONE_CELL_CTES.format(cell=1000)}, zone_values AS (FROM inside JOIN cells USING (x, y))"

ZONE_CELLS = f"{_ZONE_VALUES} SELECT * FROM inside"

TILES_NEAR_ZONES = f"""
    SELECT zone_id, ts, tile_col, tile_row, CAST(list_count(v) AS INT) AS n_data
    FROM rain_tiles JOIN ({ZONE_ENVELOPES})
      ON tile_col BETWEEN col_min AND col_max AND tile_row BETWEEN row_min AND row_max
    WHERE ts BETWEEN '2012-01-01 12:00:00' AND '2012-12-31 12:00:00'
"""

ZONAL_MAX = (
    f"{_ZONE_VALUES} SELECT zone_id, max(v) AS max_v FROM zone_values GROUP BY ALL"
)

ZONAL_MEAN = f"{_ZONE_VALUES} SELECT zone_id, count(v) AS n_data, avg(v) AS mean_v FROM zone_values GROUP BY ALL"

ZONAL_YEARLY_MEAN = f"""
    {_ZONE_VALUES}
    SELECT zone_id, CAST(year(ts) AS INT) AS year, count(v) AS n_data, avg(v) AS mean_v,
           avg(v) FILTER (strftime(ts, '%m-%d') < '12-31') AS mean_to_dec30
    FROM zone_values GROUP BY ALL
"""

ZONAL_MONTHS = f"""
    {_ZONE_VALUES}
    SELECT zone_id, month, count(v) AS n_cells, avg(v) AS mean_v, max(v) AS max_v
    FROM (SELECT zone_id, month, x, y, avg(v) AS v FROM zone_values GROUP BY ALL) GROUP BY ALL
"""

ZONAL_MONTHLY_MAX = f"SELECT zone_id, month, max_v FROM ({ZONAL_MONTHS})"

ZONAL_MONTHLY_MEAN = f"SELECT zone_id, month, n_cells, mean_v FROM ({ZONAL_MONTHS})"

ZONAL_MONTHLY_ANOMALY = f"""
    SELECT zone_id, month, mean_v, avg(mean_v) OVER same_month AS normal_v,
           CAST(count(*) OVER same_month AS INT) AS n_years, 100 * mean_v / nullif(normal_v, 0) AS percent_of_normal
    FROM ({ZONAL_MONTHS}) WHERE n_cells > 0 WINDOW same_month AS (PARTITION BY zone_id, month(month))
"""

ZONAL_DAILY_SUMMARY = f"""
    {_ZONE_VALUES}
    SELECT zone_id, ts, count(*) AS n_cells, count(v) AS n_data, min(v) AS min_v, max(v) AS max_v,
           CAST(sum(v) AS DOUBLE) / count(v) AS mean_v
    FROM zone_values GROUP BY ALL
"""

ZONAL_WETTEST_DAYS = f"""
    SELECT zone_id, CAST(row_number() OVER (PARTITION BY zone_id ORDER BY mean_v DESC, ts) AS INT) AS place,
           ts, n_data, mean_v
    FROM ({ZONAL_DAILY_SUMMARY}) WHERE n_data > 0 QUALIFY place <= 3
"""

ZONAL_RAIN_VOLUME = f"""
    {_ZONE_VALUES}
    SELECT zone_id, month, sum(v / 1e4 * area) AS volume_m3, sum(v / 1e1 * area) / sum(area) AS mean_mm
    FROM (SELECT *, 1e6 / cosh((2e7 - 1e3 * (y + 5e-1)) / 6378137) ** 2 AS area FROM zone_values WHERE v IS NOT NULL)
    GROUP BY ALL
"""

ZONAL_PERCENTILES = f"""
    {_ZONE_VALUES}
    SELECT zone_id, count(*) AS n_data, quantile_disc(v, 0.5) AS p50, quantile_disc(v, 0.95) AS p95
    FROM zone_values WHERE v IS NOT NULL GROUP BY ALL
"""

YEARLY_ZONE_MAPS = f"""
    WITH {CELLS}, {ZONE_CELL_CTES.format(cell=1000)}, means AS (
        SELECT zone_id, CAST(year(ts) AS INT) AS year, x, y, avg(v) AS v
        FROM cells JOIN inside USING (x, y) WHERE v IS NOT NULL GROUP BY ALL
    ), placed AS (
        SELECT *, min(x) OVER map AS west, min(y) OVER map AS north
        FROM means WINDOW map AS (PARTITION BY zone_id, year)
    )
    SELECT zone_id, year, zone_id || '/' || year || '.tif' AS name, -2e7 + 1e3 * west AS xmin,
           2e7 - 1e3 * north AS ymax, CAST(max(x) - west + 1 AS INT) AS width,
           CAST(max(y) - north + 1 AS INT) AS height, count(*) AS n_data, sum(v) AS sum_v,
           sum((x - west) * v) AS sum_xv, sum((y - north) * v) AS sum_yv
    FROM placed GROUP BY zone_id, year, west, north
"""
