"""Incremental line deduplication against an LSM-style index of line hashes, using only DataFrame functions.

Documents arrive in batches. A batch's distinct lines are sort-merge anti-joined with the sorted runs of all earlier
batches, and the remaining lines are written as a new run. Runs are stored as Parquet, bucketed and sorted by hash, so
only the new batch is shuffled, regardless of the size of the index.
"""

from __future__ import annotations

import string
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.llm.frames import (
    join_doc_results,
    select_id_and_text,
    compute_id_boundaries,
    id_sort_key,
    id_range_index,
    row_key,
    salted_join,
    text_or_empty,
)
from gridloom.llm.text import WHITESPACE
from gridloom.session import estimate_task_count, new_work_folder
from gridloom.storage import to_absolute_uri, exists, list_names

MIN_KEY_CHARS = 10
_HASH_COLUMNS = ["hash_high", "hash_low"]


def _split_lines() -> Column:
    return F.split(text_or_empty(), "\n")


def _lowercase_ascii(text: Column) -> Column:
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def hash_lines(docs: DataFrame, min_chars: int = MIN_KEY_CHARS) -> DataFrame:
    """Return ``doc_id``, ``variant``, ``line`` number and a 128-bit hash for each normalized line of ``min_chars`` or more."""
    keyed = select_id_and_text(docs).withColumn("variant", row_key().variant)
    lines = keyed.select(
        "doc_id", "variant", F.posexplode(_split_lines()).alias("line", "key")
    )
    stripped = lines.withColumn(
        "key", F.btrim("key", F.lit(WHITESPACE.decode()))
    ).filter(F.length("key") >= min_chars)
    normalized = stripped.withColumn("key", _lowercase_ascii(F.col("key")))
    hash_cols = (
        F.xxhash64(F.lit(seed), "key").alias(name)
        for seed, name in enumerate(_HASH_COLUMNS)
    )
    return normalized.select("doc_id", "variant", "line", *hash_cols)


class LineIndex:
    """Persistent index of all line hashes seen so far, stored in a directory so that later sessions can resume it.

    A run at level ``k`` covers ``2 ** k`` consecutive batches, and two runs at one level are compacted into one at the
    next. Batch ``n`` is therefore joined with one run per set bit of ``n``, and no manifest is needed. Runs are
    immutable and become visible only once fully written, so an interrupted batch can be retried. Compaction does not
    delete its input runs.
    """

    def __init__(self, spark: SparkSession, location: str, buckets: int | None = None):
        self._spark = spark
        self._location = to_absolute_uri(location)
        self._buckets = buckets or estimate_task_count(spark)

    def deduplicate(
        self, batch_id: int, docs: DataFrame, min_chars: int = MIN_KEY_CHARS
    ) -> DataFrame:
        """Index a batch and deduplicate it like :func:`remove_repeated_lines`. Batch order takes precedence over id."""
        return _drop_lines(docs, self.add(batch_id, hash_lines(docs, min_chars)))

    def add(self, batch_id: int, lines: DataFrame) -> DataFrame:
        """Index the hashed lines of a batch and return the duplicates to drop. Batch ids start at 0."""
        new_hashes = lines.groupBy(*_HASH_COLUMNS).agg(
            F.min(id_sort_key()).alias("owner")
        )
        for run in self.runs_before(batch_id):
            new_hashes = new_hashes.join(run.hint("merge"), _HASH_COLUMNS, "left_anti")
        batch_run = self._find(batch_id, 1)
        if batch_run is None:
            batch_run = self._write(batch_id, 1, new_hashes)
        elif not new_hashes.join(batch_run, new_hashes.columns, "left_anti").isEmpty():
            raise ValueError(
                f"batch {batch_id} of {self._location} was added with other documents"
            )
        return salted_join(lines, batch_run, _HASH_COLUMNS, "doc_id", "left").filter(
            ~F.col("owner").eqNullSafe(id_sort_key())
        )

    def runs_before(self, batch_id: int) -> list[DataFrame]:
        """Return the runs that cover all earlier batches, performing any pending compaction first."""
        run_sizes = (
            1 << level
            for level in range(batch_id.bit_length())
            if batch_id >> level & 1
        )
        return [
            self._compacted(batch_id // (2 * size) * 2 * size, size)
            for size in run_sizes
        ]

    def _compacted(self, first_batch: int, n_batches: int) -> DataFrame:
        run = self._find(first_batch, n_batches)
        if run is not None:
            return run
        if n_batches == 1:
            raise ValueError(
                f"batch {first_batch} has not been added to {self._location}"
            )
        half = n_batches // 2
        return self._write(
            first_batch,
            n_batches,
            self._compacted(first_batch, half).union(
                self._compacted(first_batch + half, half)
            ),
        )

    def _find(self, first_batch: int, n_batches: int) -> DataFrame | None:
        run_dir = self._folder(first_batch, n_batches)
        attempt = next(
            (
                name
                for name in list_names(run_dir)
                if exists(f"{run_dir}/{name}/_SUCCESS")
            ),
            None,
        )
        if attempt is None:
            return None
        keys = ", ".join(_HASH_COLUMNS)
        location = f"{run_dir}/{attempt}".replace("\\", "\\\\").replace("'", "\\'")
        with self._table_name() as table:
            self._spark.sql(
                f"CREATE TABLE {table} (hash_high BIGINT, hash_low BIGINT, owner BIGINT) USING parquet "
                f"CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {int(attempt.split('-')[0])} BUCKETS "
                f"LOCATION '{location}'"
            )
            return self._spark.table(table)

    def _write(self, first_batch: int, n_batches: int, hashes: DataFrame) -> DataFrame:
        location = f"{self._folder(first_batch, n_batches)}/{self._buckets}-buckets-{uuid.uuid4().hex[:12]}"
        writer = (
            hashes.repartition(self._buckets, *_HASH_COLUMNS)
            .write.bucketBy(self._buckets, *_HASH_COLUMNS)
            .sortBy(*_HASH_COLUMNS)
        )
        with self._table_name() as table:
            writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
            writer.saveAsTable(table, "parquet", path=location)
        return self._find(first_batch, n_batches)

    def _folder(self, first_batch: int, n_batches: int) -> str:
        return f"{self._location}/level-{n_batches.bit_length() - 1}/batches-{first_batch}-{first_batch + n_batches - 1}"

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a name for an external table that is dropped on exit. Spark tracks bucketing only in its catalog."""
        table = f"line_run_{uuid.uuid4().hex}"
        try:
            yield table
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table}")


def _drop_lines(docs: DataFrame, duplicate_lines: DataFrame) -> DataFrame:
    dropped_by_doc = duplicate_lines.groupBy("doc_id", "variant").agg(
        F.sort_array(F.collect_set("line")).alias("dropped")
    )
    joined, dropped_col = join_doc_results(docs, dropped_by_doc, "dropped")
    dropped_indices = F.coalesce(F.col(dropped_col), F.array().cast("array<int>"))

    def remove_dropped(lines: Column) -> Column:
        lower_bounds = F.array_prepend(dropped_indices, -1)
        upper_bounds = F.array_append(dropped_indices, F.size(lines))
        return F.flatten(
            F.zip_with(
                lower_bounds,
                upper_bounds,
                lambda low, high: F.slice(lines, low + 2, high - low - 1),
            )
        )

    # The outer transform evaluates the split once; inlined in the lambda, it would be re-evaluated per dropped line.
    cleaned_text = F.array_join(
        F.transform(F.array(_split_lines()), remove_dropped)[0], "\n"
    )
    columns = {
        "text": F.when(F.col(dropped_col).isNull(), F.col("text")).otherwise(
            cleaned_text
        ),
        "n_lines": F.size(_split_lines()).cast("long"),
        "n_dropped": F.size(dropped_indices).cast("long"),
    }
    return joined.withColumns(columns).drop(dropped_col)


def remove_repeated_lines(
    docs: DataFrame, min_chars: int = MIN_KEY_CHARS, n_batches: int = 4
) -> DataFrame:
    """Remove lines that also occur under a smaller ``doc_id``, adding ``n_lines`` (before removal) and ``n_dropped``.

    Lines are compared by a normalized key: the line with surrounding whitespace trimmed and ASCII letters lowercased.
    Lines whose key is shorter than ``min_chars`` are always kept, as are repeats within the first document that has
    the key. The corpus is added to a new :class:`LineIndex` in ascending id ranges; the result does not depend on
    ``n_batches``.

    A null or empty text counts as one empty line and is left unchanged. Rows that share an id are treated as one
    document, as are rows with a null id, which sort last. Other columns pass through, except that existing
    ``n_lines`` and ``n_dropped`` columns are overwritten.
    """
    spark = docs.sparkSession
    work_dir = new_work_folder(spark, "lines")
    boundaries = compute_id_boundaries(docs, n_batches)
    hashed = hash_lines(docs, min_chars).withColumn("batch", id_range_index(boundaries))
    hashed.write.partitionBy("batch").parquet(f"{work_dir}/hashed")
    lines = spark.read.schema(hashed.schema).parquet(f"{work_dir}/hashed")
    index = LineIndex(spark, f"{work_dir}/index")
    duplicates_by_batch = [
        index.add(batch_id, lines.filter(F.col("batch") == batch_id))
        for batch_id in range(len(boundaries) + 1)
    ]
    return _drop_lines(docs, reduce(lambda acc, df: acc.union(df), duplicates_by_batch))
