"""Date keys and the space-time Z-order index. Timestamps are naive and independent of the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_DATE = "2000-01-01"
_Z_ORDER_BITS = 21
_BLOCK_CELLS = 1 << 24


def timestamp_literal(value: datetime | str) -> Column:
    return F.lit(str(value)).cast("timestamp_ntz")


def month_start(ts: Column | str) -> Column:
    """Return the first day of the month as a date."""
    return F.trunc(ts, "month")


def day_index(ts: Column | str) -> Column:
    """Return the number of whole days since 2000-01-01."""
    return F.datediff(ts, F.lit(EPOCH_DATE).cast("date"))


def timestamp_to_micros(ts: Column) -> Column:
    """Return microseconds since 2000-01-01. A double represents these exactly within 285 years of that date."""
    return (
        (ts - timestamp_literal(EPOCH_DATE)).cast("decimal(19, 6)") * 1_000_000
    ).cast("bigint")


def micros_to_timestamp(micros: Column) -> Column:
    return timestamp_literal(EPOCH_DATE) + micros.cast("bigint") * F.expr(
        "INTERVAL '0.000001' SECOND"
    )


def _spread_bits(value: Column) -> Column:
    """Move bit ``i`` to bit ``3i`` by parsing the binary representation as octal."""
    return F.conv(
        F.bin(value.cast("bigint").bitwiseAND((1 << _Z_ORDER_BITS) - 1)), 8, 10
    ).cast("bigint")


def z_index(tile_col: Column, tile_row: Column, day: Column) -> Column:
    """Interleave 21 bits each of column, row and day, so that neighbours in space and time sort together.

    The day is offset by 2^20 so that dates before 2000 sort correctly.
    """
    col_bits, row_bits, day_bits = (
        _spread_bits(coord)
        for coord in (tile_col, tile_row, day + (1 << (_Z_ORDER_BITS - 1)))
    )
    return col_bits.bitwiseOR(F.shiftleft(row_bits, 1)).bitwiseOR(
        F.shiftleft(day_bits, 2)
    )


def z_order_sort_keys() -> list[Column]:
    """Return the sort keys used to store a layer's tiles: year, then Z-order index."""
    return [
        F.year("ts"),
        z_index(F.col("tile_col"), F.col("tile_row"), day_index("ts")),
    ]


def z_order_block(tile_cells: int) -> Column:
    """Return the ID of a tile's Z-order block, a compact space-time range that fills a few row groups."""
    return F.shiftright(
        z_order_sort_keys()[1], max(0, (_BLOCK_CELLS // tile_cells).bit_length() - 1)
    )
