"""Parquet tables with atomic commits.

Every write goes to a new folder, called a part. A small JSON manifest, swapped in last, lists the table's parts.
Upserts are copy-on-write: only files containing an upserted key are rewritten and marked as replaced, so a read is
always a plain scan. Nothing is ever deleted, so running readers keep their snapshot;
:meth:`StoredTable.unused_folders` lists what a cleanup job may remove. A table supports one writer at a time.
"""

from __future__ import annotations

import json
import re
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridloom.functions.times import month_start
from gridloom.grid import TILE_KEY
from gridloom.operators.joins import with_join_hint
from gridloom.session import observe_metrics
from gridloom.storage import to_absolute_uri, exists, list_names, read_file, write_file

# Identifies a file within its part, even if the table is moved. Filters on it prune files before any are opened.
_FILE_DIGEST = "md5(substring_index(_metadata.file_path, '/', -2))"
_LOCALITY_BITS = {"tile": 5, "id": 16}


def _file_digest_filter(digests: Iterable[str]) -> Column:
    return F.expr(f"_file IN ({', '.join(map(repr, digests))})")


def build_manifest_entry(
    folder: str,
    schema: StructType,
    n_rows: int,
    filters: Mapping[str, str] | None = None,
) -> dict:
    """Build a part's manifest entry. ``filters`` selects the table's rows from a shared folder by column value."""
    return {
        "folder": folder,
        "schema": schema.jsonValue(),
        "n_rows": n_rows,
        "only": dict(filters or {}),
    }


def publish_manifest(
    folder: str, name: str, parts: Sequence[dict], properties: Mapping
) -> None:
    """Write the table's manifest with the given parts. Needs no Spark session, so it can also run inside a task."""
    write_file(
        f"{folder}/{name}.json",
        [json.dumps({"properties": properties, "parts": parts}).encode()],
    )


@dataclass(frozen=True)
class StoredTable:
    """A Parquet table called ``name`` under ``folder``. Upserts replace existing rows with the same ``keys``.

    ``arrange`` is applied before each write to lay out the rows, for example by repartitioning and sorting them.
    """

    spark: SparkSession
    folder: str
    name: str
    keys: Sequence[str] = ()
    arrange: Callable[[DataFrame], DataFrame] = lambda rows: rows
    partition_by: Sequence[str] = ()
    options: Mapping[str, object] = field(default_factory=dict)

    def _locate(self, path: str) -> str:
        return path if ":" in path else f"{to_absolute_uri(self.folder)}/{path}"

    def exists(self) -> bool:
        return exists(self._locate(f"{self.name}.json"))

    def _state(self) -> dict:
        return json.loads(read_file(self._locate(f"{self.name}.json")))

    def properties(self) -> dict:
        """Return the properties recorded by the latest commit."""
        return self._state()["properties"] if self.exists() else {}

    def _parts_with_rows(self) -> list[dict]:
        return (
            [part for part in self._state()["parts"] if part["n_rows"]]
            if self.exists()
            else []
        )

    def has_rows(self) -> bool:
        return bool(self._parts_with_rows())

    def columns(self) -> list[str]:
        return StructType.fromJson(self._state()["parts"][0]["schema"]).names

    def folders(self) -> list[str]:
        return [self._locate(part["folder"]) for part in self._state()["parts"]]

    def _is_own(self, part_folder: str) -> bool:
        return bool(
            re.fullmatch(rf"{re.escape(self.name)}-part=[0-9a-f]+", part_folder)
        )

    def unused_folders(self) -> list[str]:
        """List part folders orphaned by earlier versions and aborted runs. Writes in progress are listed too."""
        return sorted(
            set(map(self._locate, filter(self._is_own, list_names(self.folder))))
            - set(self.folders())
        )

    def _scan_alike(self, parts: Sequence[dict]) -> DataFrame:
        """Scan one part, or several table-owned parts with the same schema, whose folders Spark reads as partitions."""
        first_part = parts[0]
        folders = [self._locate(part["folder"]) for part in parts if part["n_rows"]]
        schema = StructType.fromJson(first_part["schema"])
        column_names = list(schema.names)
        part_col = F.lit(first_part["folder"])
        reader = self.spark.read
        if len(parts) > 1:
            schema = schema.add(f"{self.name}-part", "string")
            reader = reader.option("basePath", to_absolute_uri(self.folder))
            part_col = F.concat(F.lit(f"{self.name}-part="), f"`{self.name}-part`")
        df = reader.schema(schema).parquet(*folders)
        # A shared folder may have duplicate rows across its files, so they get one digest and are replaced together.
        digest_col = F.md5(part_col) if first_part["only"] else F.expr(_FILE_DIGEST)
        df = df.select(
            *column_names, part_col.alias("_part"), digest_col.alias("_file")
        )
        if replaced_digests := [
            digest for part in parts for digest in part.get("replaced", ())
        ]:
            df = df.filter(~_file_digest_filter(replaced_digests))
        for column, value in first_part["only"].items():
            df = df.filter(F.col(column) == value).drop(column)
        return df.dropDuplicates(list(self.keys)) if first_part["only"] else df

    def _scan(self, parts: Sequence[dict]) -> DataFrame:
        """Return the live rows of the given parts, with ``_part`` and ``_file`` columns."""
        part_groups = defaultdict(list)
        for part in parts:
            is_owned = self._is_own(part["folder"])
            part_groups[
                (
                    StructType.fromJson(part["schema"]).simpleString()
                    if is_owned
                    else part["folder"]
                )
            ].append(part)
        scans = map(self._scan_alike, part_groups.values())
        return reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True), scans
        )

    def read_part(self, part: dict) -> DataFrame:
        return self._scan([part]).drop("_part", "_file")

    def read(self) -> DataFrame:
        """Return a snapshot of the table that later writes do not affect."""
        return self._scan(self._state()["parts"]).drop("_part", "_file")

    def stage(
        self,
        rows: DataFrame,
        metric_exprs: Mapping[str, str] | None = None,
        drop: Sequence[str] = (),
    ) -> tuple[dict, dict]:
        """Write an uncommitted part. Return its manifest entry and the metrics observed before ``drop`` is applied."""
        part_folder = f"{self.name}-part={uuid.uuid4().hex[:12]}"
        rows, observation = observe_metrics(
            self.arrange(rows), {"n_rows": "count(*)", **(metric_exprs or {})}
        )
        rows = rows.drop(*drop)
        rows.write.options(**self.options).partitionBy(*self.partition_by).parquet(
            self._locate(part_folder)
        )
        metrics = observation.get
        return (
            build_manifest_entry(part_folder, rows.schema, metrics.pop("n_rows")),
            metrics,
        )

    def _near(self, rows: DataFrame, keys_df: DataFrame) -> tuple[DataFrame, int]:
        """Prune rows to the partitions and key ranges of ``keys_df`` with pushdown filters. Also return the key count."""
        keys_df = (
            keys_df
            if set(self.partition_by) <= set(keys_df.columns)
            else self.arrange(keys_df)
        )
        key_bounds = (
            F.array(F.min(key), F.max(key)).cast("array<string>") for key in self.keys
        )
        partition_values = (
            F.collect_set(F.col(name).cast("string")) for name in self.partition_by
        )
        n_keys, *column_stats = keys_df.agg(
            F.count("*"), *key_bounds, *partition_values
        ).first()
        for i, (name, raw_values) in enumerate(
            zip([*self.keys, *self.partition_by], column_stats)
        ):
            values = [
                F.lit(raw_value).cast(keys_df.schema[name].dataType)
                for raw_value in raw_values
            ]
            if i < len(self.keys):
                rows = rows.filter(F.col(name).between(*values))
            elif name in rows.columns:
                rows = rows.filter(F.col(name).isin(values) | F.isnull(name))
        return rows, n_keys

    def _parts_without(self, keys_df: DataFrame) -> list[dict]:
        """Return the table's parts with the given keys deleted, rewriting only the files that contain them."""
        parts = self._parts_with_rows()
        df = self._scan(parts)
        pruned_df, n_keys = self._near(df, keys_df)
        keys_df = with_join_hint(keys_df.select(*self.keys), n_keys)
        matched_files = defaultdict(list)
        for part_folder, digest in (
            pruned_df.join(keys_df, keys_df.columns, "left_semi")
            .select("_part", "_file")
            .distinct()
            .collect()
        ):
            matched_files[part_folder].append(digest)
        if not matched_files:
            return parts

        affected_df = df.filter(
            _file_digest_filter(
                digest for digests in matched_files.values() for digest in digests
            )
        ).drop("_part", "_file")
        remaining_parts = [
            self.stage(
                affected_df.join(keys_df, keys_df.columns, "left_anti").select(
                    *affected_df.columns
                )
            )[0]
        ]
        for part in parts:
            replaced_digests = [
                *part.get("replaced", ()),
                *matched_files.get(part["folder"], ()),
            ]
            if part["folder"] not in matched_files or not (
                part["only"]
                or len(replaced_digests) == len(self._scan([part]).inputFiles())
            ):
                remaining_parts.insert(-1, {**part, "replaced": replaced_digests})
        return remaining_parts

    def _publish(self, parts: Sequence[dict], properties: Mapping) -> None:
        publish_manifest(
            to_absolute_uri(self.folder),
            self.name,
            [part for part in parts if part["n_rows"]] or parts[-1:],
            properties,
        )

    def commit(self, part: dict, properties: Mapping) -> None:
        """Commit a staged part as the table's entire contents."""
        self._publish([part], properties)

    def merge(
        self, part: dict, properties: Mapping, replacing: DataFrame | None = None
    ) -> None:
        """Commit a staged part, replacing existing rows that match its keys or the wider key set in ``replacing``."""
        if self.has_rows():
            remaining_parts = self._parts_without(
                self.read_part(part) if replacing is None else replacing
            )
            self._publish([*remaining_parts, part], properties)
        else:
            self.commit(part, properties)

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with the given rows and return them as stored."""
        part, _ = self.stage(rows)
        self.commit(part, {})
        return self.read_part(part)

    def append(self, rows: DataFrame) -> None:
        """Append rows. The caller must ensure that their keys are not already in the table."""
        self._publish([*self._parts_with_rows(), self.stage(rows)[0]], {})

    def upsert(self, rows: DataFrame, replacing: DataFrame | None = None) -> DataFrame:
        """Stage and :meth:`merge` rows, which must be unique by key, and return them as stored."""
        part, _ = self.stage(rows)
        self.merge(part, {}, replacing)
        return self.read_part(part)


def open_monthly_table(
    spark: SparkSession, folder: str, name: str, keys: Sequence[str]
) -> StoredTable:
    """Open a table partitioned by ``month`` (derived from ``ts`` if that is a key) and clustered by tile or ID."""
    key_kind, cluster_keys = (
        ("tile", TILE_KEY) if set(TILE_KEY) <= set(keys) else ("id", keys[:1])
    )

    def cluster_rows(rows: DataFrame) -> DataFrame:
        monthly_df = (
            rows.withColumn("month", month_start("ts")) if "ts" in keys else rows
        )
        bucket_cols = [
            F.shiftright(key, _LOCALITY_BITS[key_kind]) for key in cluster_keys
        ]
        return monthly_df.repartition("month", *bucket_cols).sortWithinPartitions(
            "month", *bucket_cols, *cluster_keys
        )

    return StoredTable(spark, folder, name, keys, cluster_rows, ["month"])


def quarantine(
    spark: SparkSession, output: str, stage: str, keys: Sequence[str] = ()
) -> StoredTable:
    """Open the table of records rejected by a job stage, each with a ``reason``. Folder scans skip this table."""
    return StoredTable(
        spark,
        f"{to_absolute_uri(output)}/_quarantine",
        stage,
        keys,
        lambda rows: rows.withColumn("stage", F.lit(stage)),
    )
