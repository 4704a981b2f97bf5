"""DuckDB reference SQL for the file queries that need only paths and sizes."""

FILE_INVENTORY = r"""
    WITH located AS (
        SELECT path, octet_length(content) AS n_bytes, nullif(strpos(path, '://'), 0) AS mark,
               substr(path, mark + 3) AS rest, string_split(path, '/')[-1] AS base_name
        FROM raw_rain_files
    )
    SELECT path, left(path, mark - 1) AS scheme, string_split(rest, '/')[1] AS bucket,
           coalesce(substr(rest, length(bucket) + 2), path) AS object_key, base_name, n_bytes,
           ends_with(path, 'tif') AS selected,
           coalesce(
               nullif(regexp_extract(base_name, '3IMERG\.[0-9]{8}'), ''),
               '3IMERG.' || replace(nullif(regexp_extract(base_name, '[0-9]{4}\.[0-9]{2}\.[0-9]{2}'), ''), '.', '')
           ) AS stem
    FROM located
"""

TIME_RANGE = r"""
    SELECT min(ts) AS min_ts, max(ts) AS max_ts, count(ts) AS n_rasters, count(*) - count(ts) AS n_undated
    FROM (
        SELECT try_strptime(regexp_extract(path, '3IMERG\.([0-9]{8})', 1), '%Y%m%d') + INTERVAL 12 HOUR AS ts
        FROM rain_files WHERE lower(path) LIKE '%.tif' OR lower(path) LIKE '%.tiff'
    )
"""
