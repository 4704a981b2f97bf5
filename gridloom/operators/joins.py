"""Joins that choose their strategy from measured sizes and use salting to handle skewed keys."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.operators.tasks import repartition_by
from gridloom.session import materialize_with_metrics

BROADCAST_BYTES_CONFIG = "spark.gridloom.broadcastBytes"
ROWS_PER_KEY_CONFIG = "spark.gridloom.placesPerKey"
_DEFAULT_BROADCAST_BYTES = 64 << 20
_DEFAULT_ROWS_PER_KEY = 8192
_MIN_SALT_BUCKETS = 8
_ROW_BYTES = 96


def fits_broadcast(df: DataFrame, n_rows: int, payload_bytes: int = 0) -> bool:
    """Return whether ``n_rows`` narrow rows plus ``payload_bytes`` of array data fit the broadcast threshold."""
    threshold = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_CONFIG, str(_DEFAULT_BROADCAST_BYTES))
    )
    return n_rows * _ROW_BYTES + payload_bytes <= threshold


def with_join_hint(df: DataFrame, n_rows: int, payload_bytes: int = 0) -> DataFrame:
    """Hint a broadcast join if the measured size allows, else a sort-merge join, regardless of Spark's estimates."""
    return (
        F.broadcast(df)
        if fits_broadcast(df, n_rows, payload_bytes)
        else df.hint("merge")
    )


class JoinSide(NamedTuple):
    """The fan-out side of a join, such as points or zones, with upper bounds on its size.

    A known ``most_per_key`` can avoid the scan for skewed keys. ``weight`` is the number of points or shapes per row.
    """

    rows: DataFrame
    n_rows: int
    payload_bytes: int = 0
    most_per_key: float = math.inf
    weight: int = 1


def find_skewed_keys(right: JoinSide, on: list[str]) -> tuple[DataFrame, str] | None:
    """Return the join-hinted skewed keys with their salt bucket count ``lanes`` and a range predicate, or None."""
    rows_per_key = right.rows.sparkSession.conf.get(
        ROWS_PER_KEY_CONFIG, str(_DEFAULT_ROWS_PER_KEY)
    )
    threshold = max(1, int(rows_per_key) // right.weight)
    if min(right.n_rows, right.most_per_key) <= threshold:
        return None
    n_buckets = F.ceil(F.count("*") * _MIN_SALT_BUCKETS / threshold).alias("lanes")
    skewed_keys, metrics = materialize_with_metrics(
        right.rows.groupBy(*on).agg(n_buckets).filter(f"lanes > {_MIN_SALT_BUCKETS}"),
        count="count(*)",
        **{f"{key}_{agg}": f"{agg}({key})" for key in on for agg in ("min", "max")},
    )
    predicates = (
        f"{key} >= {metrics[f'{key}_min']} AND {key} <= {metrics[f'{key}_max']}"
        for key in on
    )
    return (
        (with_join_hint(skewed_keys, metrics["count"]), " AND ".join(predicates))
        if metrics["count"]
        else None
    )


def skew_join(
    left: DataFrame,
    right: JoinSide,
    on: Sequence[str],
    project: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Inner join on integer keys, broadcasting ``right`` if it is small enough.

    A skewed key would concentrate its output in the few tasks that hold its left rows. Its right rows are therefore
    salted, and its left rows, but no others, are replicated per salt bucket and shuffled. Drop large columns
    in ``project``, which runs immediately after the join, before Spark would copy them for every match.
    """
    on = list(on)

    def join_unsalted(right_df: DataFrame) -> DataFrame:
        return project(
            left.join(with_join_hint(right_df, right.n_rows, right.payload_bytes), on)
        )

    skew = find_skewed_keys(right, on)
    if skew is None:
        return join_unsalted(right.rows)
    skewed_keys, range_predicate = skew
    replicated = (
        left.filter(range_predicate)
        .join(skewed_keys, on)
        .withColumn("lane", F.expr("explode(sequence(0, lanes - 1))"))
    )
    salted = right.rows.join(skewed_keys, on).withColumn(
        "lane", F.pmod(F.xxhash64(*right.rows.columns), "lanes")
    )
    replicated, salted = (
        repartition_by(side.drop("lanes"), [*on, "lane"])
        for side in (replicated, salted)
    )
    salted_result = project(
        replicated.join(salted.hint("merge"), [*on, "lane"]).drop("lane")
    )
    return join_unsalted(right.rows.join(skewed_keys, on, "left_anti")).unionByName(
        salted_result
    )
