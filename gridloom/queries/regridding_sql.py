"""DuckDB SQL for the source raster queries that do not require reprojection."""

_SHEET_CELLS = """
    sheet_cells AS (
        SELECT raster_id, i, i % width AS x, i // width AS y, raw,
               CASE WHEN NOT isnan(raw) AND raw IS DISTINCT FROM nodata THEN raw END AS v
        FROM (SELECT raster_id, width, nodata, unnest(range(len(v))) AS i, unnest(v) AS raw FROM source_rasters)
    )
"""

CONVERTED_CELLS = f"""
    WITH {_SHEET_CELLS}, attempts AS (
        SELECT raster_id, i, v AS original, unnest(['uint8', 'int16', 'uint16', 'int32', 'uint32']) AS target_type,
               unnest([0, -32768, 0, -2147483648, 0]) AS low,
               unnest([255, 32767, 65535, 2147483647, 4294967295]) AS high
        FROM sheet_cells
    )
    SELECT raster_id, target_type, list(kept ORDER BY i) AS v, count(original) - count(kept) AS n_lost,
           count(*) FILTER (kept <> original) AS n_changed
    FROM (SELECT *, CASE WHEN trunc(original) BETWEEN low AND high THEN CAST(trunc(original) AS BIGINT) END AS kept
          FROM attempts)
    GROUP BY ALL
"""

NODATA_OVERRIDE = f"""
    WITH {_SHEET_CELLS}
    SELECT raster_id, count(v) AS n_data_declared, coalesce(sum(v), 0) AS sum_declared,
           count(other) AS n_data_override, coalesce(sum(other), 0) AS sum_override
    FROM (SELECT *, CASE WHEN NOT isnan(raw) THEN nullif(raw, -9999) END AS other FROM sheet_cells) GROUP BY ALL
"""

_EXTENTS = """
    extents AS (
        SELECT data_name, epsg, count(*) AS n_rasters, min(xmin) AS xmin, min(ymax - height * cell_h) AS ymin,
               max(xmin + width * cell_w) AS xmax, max(ymax) AS ymax, min(cell_w) AS cell_w, min(cell_h) AS cell_h,
               list(DISTINCT cell_type) AS present
        FROM source_rasters WHERE epsg IS NOT NULL GROUP BY ALL
    )
"""

FLOATING_LAYOUTS = f"""
    WITH {_EXTENTS}
    SELECT data_name, epsg, tile_size, n_rasters, xmin, ymin, xmax, ymax, cell_w, cell_h,
           CAST(ceil(round((xmax - xmin) / cell_w, 6)) AS BIGINT) AS n_cols,
           CAST(ceil(round((ymax - ymin) / cell_h, 6)) AS BIGINT) AS n_rows,
           CAST(ceil(n_cols / tile_size) AS INT) AS layout_cols, CAST(ceil(n_rows / tile_size) AS INT) AS layout_rows,
           list_filter(
               ['uint8', 'int16', 'uint16', 'int32', 'uint32', 'float32', 'float64'], lambda name: name IN present
           )[-1] AS cell_type
    FROM (SELECT *, unnest([512, 1024]) AS tile_size FROM extents)
"""

ZOOMED_LAYOUTS = f"""
    WITH {_EXTENTS}
    SELECT data_name, n_rasters, CAST(zoom AS INT) AS zoom, 2 * edge / 256 / 2 ** zoom AS cell_size,
           CAST(floor((edge + xmin) / cell_size / 256) AS INT) AS col_min,
           CAST(floor((edge - ymax) / cell_size / 256) AS INT) AS row_min,
           CAST(ceil((edge + xmax) / cell_size / 256) - 1 AS INT) AS col_max,
           CAST(ceil((edge - ymin) / cell_size / 256) - 1 AS INT) AS row_max
    FROM (SELECT *, pi() * 6378137 AS edge, unnest(range(32)) AS zoom FROM extents WHERE epsg = 3857)
    WHERE cell_size <= cell_w * (1 + 1e-9)
    QUALIFY row_number() OVER (PARTITION BY data_name ORDER BY zoom) = 1
"""

RETILED_MOSAIC = f"""
    WITH {_SHEET_CELLS}, {_EXTENTS}, placed AS (
        SELECT data_name, epsg, raster_id, width, height,
               (own.xmin - layer.xmin) / layer.cell_w AS west, own.cell_w / layer.cell_w AS across,
               (layer.ymax - own.ymax) / layer.cell_h AS north, own.cell_h / layer.cell_h AS down
        FROM source_rasters AS own JOIN extents AS layer USING (data_name, epsg)
    ), spanned AS (
        SELECT *, unnest(range(CAST(ceil(west - 5e-1) AS BIGINT),
                               CAST(ceil(west + width * across - 5e-1) AS BIGINT))) AS x
        FROM placed
    ), covered AS (
        SELECT *, unnest(range(CAST(ceil(north - 5e-1) AS BIGINT),
                               CAST(ceil(north + height * down - 5e-1) AS BIGINT))) AS y
        FROM spanned
    ), taps AS (
        SELECT data_name, epsg, raster_id, x, y, (x + 5e-1 - west) / across AS u, (y + 5e-1 - north) / down AS w,
               floor(u - 5e-1) + unnest([0, 1, 0, 1]) AS tap_x, floor(w - 5e-1) + unnest([0, 0, 1, 1]) AS tap_y
        FROM covered
    ), sampled AS (
        SELECT data_name, epsg, taps.raster_id, taps.x, taps.y,
               CASE WHEN bool_or(v IS NOT NULL AND tap_x = floor(u) AND tap_y = floor(w))
                    THEN weighted_avg(v, (1 - abs(u - tap_x - 5e-1)) * (1 - abs(w - tap_y - 5e-1))) END AS v
        FROM taps LEFT JOIN sheet_cells AS cell ON (cell.raster_id, cell.x, cell.y) = (taps.raster_id, tap_x, tap_y)
        GROUP BY ALL
    )
    SELECT data_name, epsg, x, y, CAST(x // 512 AS INT) AS tile_col, CAST(y // 512 AS INT) AS tile_row,
           min(raster_id) FILTER (v IS NOT NULL) AS raster_id, arg_min(v, raster_id) AS v
    FROM sampled GROUP BY ALL
"""
