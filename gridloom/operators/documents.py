"""Serialise statistics and time series to JSON documents for charts and dashboards."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'",
}


def _to_json_document(model: str, data: Column) -> Column:
    return F.to_json(
        F.array(F.struct(F.lit(model).alias("model"), data.alias("data"))),
        _JSON_OPTIONS,
    )


def _format_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as in the JSON documents. Unlike ``date_format``, this ignores the session time zone."""
    return F.btrim(F.to_json(F.array(timestamp), _JSON_OPTIONS), F.lit('["]'))


def build_summary_documents(
    summaries: DataFrame, keys: list[str], model: str, statistics: Mapping[str, str]
) -> DataFrame:
    """Build one ``doc`` per row and statistic: ``[{"model": ..., "data": {statistic: value}}]``.

    ``statistics`` maps each statistic's name to the column that holds it.
    """
    entries = (
        F.struct(
            F.lit(name).alias("statistic"),
            F.col(column).cast("double").alias("value"),
            _to_json_document(model, F.struct(F.col(column).alias(name))).alias("doc"),
        )
        for name, column in statistics.items()
    )
    return summaries.select(*keys, F.inline(F.array(*entries)))


def build_series_documents(
    series: DataFrame,
    key_col: str,
    time_col: str,
    model: str,
    statistics: Mapping[str, str],
) -> DataFrame:
    """Build one ``doc`` per key and statistic: ``[{"model": ..., "data": [{"time": ..., statistic: value}, ...]}]``.

    Entries are sorted by time. Each key has one row per day or month, so the date range bounds the document size.
    """
    timestamp = F.col(time_col).cast("timestamp_ntz")
    entry = F.struct(timestamp.alias("time"), *statistics.values())
    grouped = series.groupBy(F.col(key_col).alias("id")).agg(
        F.sort_array(F.collect_list(entry)).alias("entries"),
        F.count("*").alias("n_entries"),
        _format_timestamp(F.min(timestamp)).alias("first_time"),
        _format_timestamp(F.max(timestamp)).alias("last_time"),
        *(
            F.sum(column).cast("double").alias(f"sum_{name}")
            for name, column in statistics.items()
        ),
    )

    def build_statistic_struct(name: str, column: str) -> Column:
        data = F.arrays_zip(
            F.col("entries.time").alias("time"), F.col(f"entries.{column}").alias(name)
        )
        return F.struct(
            F.lit(name).alias("statistic"),
            "n_entries",
            "first_time",
            "last_time",
            F.col(f"sum_{name}").alias("sum_v"),
            _to_json_document(model, data).alias("doc"),
        )

    return grouped.select(
        "id",
        F.inline(
            F.array(*(build_statistic_struct(*item) for item in statistics.items()))
        ),
    )
