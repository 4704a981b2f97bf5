"""Shared Spark helpers for the text operators: Arrow batching, materialization, broadcasts and salted joins."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from gridloom.session import (
    apply_defaults,
    materialize_columns,
    observe_metrics,
    estimate_task_count,
)

BLOCK_BYTES = 1 << 20
_MIN_ROWS_PER_SALT = 128
_SALTS_PER_TASK = 4
_LOW_FOOTPRINT_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid collisions with operator columns. Null text becomes empty."""
    apply_defaults(docs.sparkSession)
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def unique_column_name(df: DataFrame, name: str) -> str:
    existing = {column.lower() for column in df.columns}
    while name in existing:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Flatten a struct into top-level columns, replacing existing columns with the same names."""
    name = unique_column_name(df, "result")
    df = df.withColumn(name, struct)
    return df.withColumns(
        {field: F.col(name)[field] for field in df.schema[name].dataType.names}
    ).drop(name)


def _rebatch(batches: Iterable, target_bytes: int) -> Iterator[list]:
    pending, pending_bytes = [], 0
    for batch in batches:
        step = max(1, len(batch) * target_bytes // max(1, batch.nbytes))
        for start in range(0, len(batch), step):
            pending.append(batch.slice(start, step))
            pending_bytes += pending[-1].nbytes
            if pending_bytes >= 0.75 * target_bytes:
                yield pending
                pending, pending_bytes = [], 0
    if pending:
        yield pending
    # Python workers are reused across tasks, and the next task may need this memory outside the Arrow pool.
    pa.default_memory_pool().release_unused()


def _to_arrow_array(values, kind: pa.DataType) -> pa.Array:
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)


def _iter_slices(result: pa.Array | pa.RecordBatch) -> Iterator:
    step = max(1, len(result) * BLOCK_BYTES // max(1, result.nbytes))
    return (result.slice(start, step) for start in range(0, len(result), step))


def map_arrow_partitions(
    df: DataFrame, func: Callable, schema: str, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches of about ``block_bytes``. It must yield tuples of columns."""
    apply_defaults(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def run(batches):
        for columns in func(map(pa.concat_batches, _rebatch(batches, block_bytes))):
            yield from _iter_slices(
                pa.record_batch(
                    list(map(_to_arrow_array, columns, arrow_schema.types)),
                    arrow_schema,
                )
            )

    return df.mapInArrow(run, schema)


def map_arrow_batches(
    df: DataFrame, func: Callable, schema: str, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Like :func:`map_arrow_partitions`, but apply ``func`` to each batch independently."""
    return map_arrow_partitions(
        df, lambda blocks: map(func, blocks), schema, block_bytes
    )


def apply_text_udf(
    docs: DataFrame,
    func: Callable,
    return_type: str,
    block_bytes: int = BLOCK_BYTES,
    text: str = "text",
) -> Column:
    """Return a column computed by ``func`` from Arrow arrays of texts. Only the text column leaves the JVM."""
    apply_defaults(docs.sparkSession)
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for block in _rebatch(batches, block_bytes):
            yield from _iter_slices(
                _to_arrow_array(func(pa.concat_arrays(block)), arrow_type)
            )

    # Mark the UDF nondeterministic so the optimizer does not duplicate the call into every filter on its result.
    return F.arrow_udf(run, return_type).asNondeterministic()(text_or_empty(text))


class _PickledByValue:
    def __init__(self, value):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return cloudpickle.loads, (self._pickled,)


def share(spark: SparkSession, value) -> Broadcast:
    """Broadcast a bounded-size object without requiring this package on workers. Each worker deserializes it once."""
    return spark.sparkContext.broadcast(_PickledByValue(value))


def store(df: DataFrame, label: str, **metrics: Column | str) -> tuple[DataFrame, dict]:
    """Materialize a DataFrame to shared storage and return it along with metrics observed during the write."""
    df, observation = observe_metrics(df, {"rows": "count(*)", **metrics})
    return materialize_columns(df, label), observation.get


def materialize_narrow(
    df: DataFrame, label: str, **metrics: Column | str
) -> tuple[DataFrame, dict]:
    """Call :func:`store` with one file per core. For narrow rows, the shuffle is cheaper than one file per task."""
    return store(
        df.repartition(df.sparkSession.sparkContext.defaultParallelism),
        label,
        **metrics,
    )


@contextmanager
def sparing_disk(spark: SparkSession) -> Iterator[None]:
    """Temporarily compress materialized data with zstd and delete shuffle files as soon as each write finishes.

    Otherwise shuffle files from every step accumulate until garbage collection triggers their cleanup.
    """
    previous_conf = {name: spark.conf.get(name, None) for name in _LOW_FOOTPRINT_CONF}
    try:
        for name, value in _LOW_FOOTPRINT_CONF.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_conf.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    salt_by: str,
    how: str = "inner",
    loads: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per key, salting hot keys to handle skew.

    Hot keys share a budget of four salt buckets per task. If a key needs several buckets, its rows are distributed by
    the hash of ``salt_by`` and its lookup row is replicated to each bucket. Only those keys are broadcast, and there
    are never more of them than buckets. ``loads`` optionally supplies precomputed row counts per key as ``load``.
    """
    on = list(on)
    max_salts = _SALTS_PER_TASK * estimate_task_count(df.sparkSession)
    loads = df.groupBy(*on).agg(F.count("*").alias("load")) if loads is None else loads
    hot_keys = loads.where(F.col("load") > _MIN_ROWS_PER_SALT).select(*on, "load")
    hot_keys, metrics = materialize_narrow(hot_keys, "busy-keys", load="sum(load)")
    if not metrics["rows"]:
        return df.join(lookup.hint("merge"), on, how)
    salts_per_key = F.ceil(
        F.col("load") / max(_MIN_ROWS_PER_SALT, metrics["load"] / max_salts)
    )
    salt_counts = F.broadcast(
        hot_keys.select(*on, salts_per_key.alias("lanes")).where("lanes > 1")
    )
    n_salts = F.coalesce("lanes", F.lit(1))
    salted = df.join(salt_counts, on, "left").withColumn(
        "lane", F.pmod(F.xxhash64(salt_by), n_salts)
    )
    replicated = lookup.join(salt_counts, on, "left").withColumn(
        "lane", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return (
        salted.drop("lanes")
        .join(replicated.drop("lanes").hint("merge"), [*on, "lane"], how)
        .drop("lane")
    )


def row_key() -> Column:
    """Return a composite key of id and text hash that distinguishes documents even with duplicate or null ids."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("variant"),
    )


def join_doc_results(
    docs: DataFrame, results: DataFrame, column: str
) -> tuple[DataFrame, str]:
    """Left join ``column`` from ``results``, keyed by ``doc_id`` and ``variant``. Unmatched documents get null.

    Returns the joined DataFrame and the name of the added column, chosen to avoid collisions with existing columns.
    """
    join_key = unique_column_name(docs, "row_key")
    output_name = unique_column_name(docs, column)
    keyed = results.select(
        F.struct("doc_id", "variant").alias(join_key), F.col(column).alias(output_name)
    )
    return (
        docs.withColumn(join_key, row_key())
        .join(keyed, join_key, "left")
        .drop(join_key),
        output_name,
    )


def id_sort_key() -> Column:
    """Return ``doc_id`` as a sort key with nulls last."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1))


def compute_id_boundaries(docs: DataFrame, n_ranges: int) -> list[int]:
    """Return ascending :func:`id_sort_key` values that split ``docs`` into at most ``n_ranges`` balanced ranges."""
    quantiles = F.expr(
        f"array({', '.join(f'{i / n_ranges}D' for i in range(1, n_ranges))})"
    )
    boundaries = (
        docs.select(
            F.percentile_approx(id_sort_key(), quantiles, 1000 + n_ranges)
        ).first()[0]
        if n_ranges > 1
        else None
    )
    return sorted(set(boundaries or []))


def id_array_literal(ids: Sequence[int]) -> Column:
    """Build an array literal from one SQL expression, avoiding a JVM call per element."""
    return F.expr(f"array({', '.join(f'{doc_id}L' for doc_id in ids)})").cast(
        "array<bigint>"
    )


def id_range_index(boundaries: Sequence[int]) -> Column:
    """Find the index of each document's id range by binary search. Boundaries are inclusive lower bounds."""
    steps = F.lit([1 << bit for bit in range(len(boundaries).bit_length(), -1, -1)])
    boundary_array = id_array_literal(boundaries)
    return F.aggregate(
        steps,
        F.lit(0),
        lambda index, step: F.when(
            F.get(boundary_array, index + step - 1) <= id_sort_key(), index + step
        ).otherwise(index),
    )
