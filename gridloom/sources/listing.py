"""Distributed recursive file listing. Unlike Spark's built-in readers, it does not skip empty or hidden files."""

from __future__ import annotations

import re
from collections.abc import Iterator
from fnmatch import fnmatchcase
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.operators.tasks import map_rows, repartition_by
from gridloom.session import materialize_with_metrics
from gridloom.storage import to_absolute_uri, exists, list_entries

# Internal files stored next to job outputs: quarantine reports, progress, duplicates, backups and staging files.
_INTERNAL_NAME_PATTERN = re.compile(
    r"_quarantine|_progress|_duplicates|_(draft|earlier)-[0-9a-f]{12}|\..+\.[0-9]+\.draft"
)
_MAX_FOLDERS_PER_TASK = 64
_ENTRY_SCHEMA = "path string, depth int, is_folder boolean, modified_at timestamp_ntz, n_bytes bigint"


def _split_glob(location: str) -> tuple[str, list[str]]:
    """Split a location into its wildcard-free root folder and one glob pattern per level below it."""
    wildcard = re.search(r"/[^/]*[*?\[{]", location)
    if wildcard is None or exists(location):
        return location, []
    return location[: wildcard.start()], location[wildcard.start() + 1 :].split("/")


def _matches_glob(name: str, pattern: str) -> bool:
    brace_match = re.fullmatch(r"(.*)\{([^{}]*)\}(.*)", pattern, re.DOTALL)
    if brace_match is None:
        return fnmatchcase(name, pattern)
    return any(
        _matches_glob(name, brace_match[1] + option + brace_match[3])
        for option in brace_match[2].split(",")
    )


def list_files(spark: SparkSession, location: str) -> tuple[DataFrame, int, int]:
    """Return each file's ``path``, ``modified_at`` (UTC) and ``n_bytes``, plus the file count and total bytes.

    Each task visits a bounded number of folders and returns the rest, which are repartitioned for the next pass.
    """
    root, patterns = _split_glob(
        re.sub("^file:///", "file:/", to_absolute_uri(location))
    )
    if not exists(root):
        raise FileNotFoundError(root)

    def walk_folder(start_folder) -> Iterator[tuple]:
        stack = [(start_folder.path, start_folder.depth)]
        for _ in range(_MAX_FOLDERS_PER_TASK):
            folder, depth = stack.pop()
            for entry in list_entries(folder):
                name = entry.path.rpartition("/")[2]
                if _INTERNAL_NAME_PATTERN.fullmatch(name) or (
                    depth < len(patterns) and not _matches_glob(name, patterns[depth])
                ):
                    continue
                if entry.is_folder:
                    stack.append((entry.path, depth + 1))
                else:
                    yield entry.path, depth + 1, False, entry.modified_at, entry.n_bytes
            if not stack:
                return
        yield from ((*folder, True, None, None) for folder in stack)

    folders_df = spark.range(1, numPartitions=1).select(F.lit(root), F.lit(0))
    file_dfs = []
    n_files = 0
    n_bytes = 0
    while folders_df is not None:
        entries_df, metrics = materialize_with_metrics(
            map_rows(folders_df.toDF("path", "depth"), [], walk_folder, _ENTRY_SCHEMA),
            n_folders="count_if(is_folder)",
            n_files="count(n_bytes)",
            n_bytes="coalesce(sum(n_bytes), 0)",
        )
        file_dfs.append(
            entries_df.filter("NOT is_folder").select("path", "modified_at", "n_bytes")
        )
        n_files = n_files + metrics["n_files"]
        n_bytes = n_bytes + metrics["n_bytes"]
        unvisited_df = entries_df.filter("is_folder").select("path", "depth")
        folders_df = (
            repartition_by(unvisited_df, ["path"]) if metrics["n_folders"] else None
        )
    return reduce(DataFrame.unionByName, file_dfs), n_files, n_bytes
