"""Direct file access by path or URI, from the driver or from inside a task."""

from __future__ import annotations

import os
import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager, suppress
from datetime import UTC, datetime
from functools import lru_cache
from typing import NamedTuple

from pyarrow import fs
from pyspark import TaskContext

_REMOTE_URI_PATTERN = re.compile(r"([A-Za-z][A-Za-z0-9+.-]*)://([^/]*)(.*)", re.DOTALL)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_STORES_WITHOUT_FOLDERS = ("s3", "gcs")
_BUFFER_BYTES = 1 << 16
_BLOCK_BYTES = 2 << 20
_MAX_CACHED_BLOCKS = 16


class _FileSystemCache(dict):
    """Lazily opened file systems, keyed by root URI. They hold credentials, so the cache is pickled empty for tasks."""

    def __missing__(self, root_uri: str) -> tuple[fs.FileSystem, str]:
        return self.setdefault(root_uri, fs.FileSystem.from_uri(root_uri))

    def __reduce__(self):
        return _FileSystemCache, ()


_filesystem_cache = _FileSystemCache()


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the file system for a URI and the path within it. As in Hadoop, nothing is percent-decoded."""
    match = _REMOTE_URI_PATTERN.fullmatch(uri)
    if not match or match[1] == "file":
        return fs.LocalFileSystem(), os.path.abspath(re.sub(r"^file:(//)?", "", uri))
    filesystem, base_path = _filesystem_cache[
        f"{_ARROW_SCHEMES.get(match[1], match[1])}://{match[2]}/"
    ]
    return filesystem, base_path.rstrip("/") + match[3]


def to_absolute_uri(location: str | os.PathLike) -> str:
    """Return an absolute URI that Spark and every task resolve identically. Plain paths get the ``file:`` scheme."""
    location = os.fspath(location)
    if _REMOTE_URI_PATTERN.match(location) or location.startswith("file:"):
        return location.rstrip("/")
    return f"file:{os.path.abspath(location)}"


def exists(uri: str) -> bool:
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.get_file_info(path).type != fs.FileType.NotFound


class BlockCachedFile(AbstractContextManager):
    """A file reader that fetches and caches large blocks, since each read is a separate request on an object store."""

    def __init__(self, uri: str):
        filesystem, path = _resolve_filesystem(uri)
        self._file = file = filesystem.open_input_file(path)
        self._size = size = file.size()
        self._block = lru_cache(_MAX_CACHED_BLOCKS)(
            lambda start: file.read_at(min(_BLOCK_BYTES, size - start), start)
        )

    def __exit__(self, *_) -> None:
        self._file.close()

    def size(self) -> int:
        return self._size

    def read_at(self, length: int, offset: int) -> bytes:
        block_starts = range(
            offset - offset % _BLOCK_BYTES, offset + length, _BLOCK_BYTES
        )
        return b"".join(
            self._block(start)[max(0, offset - start) : offset + length - start]
            for start in block_starts
        )


def read_file(uri: str) -> bytes:
    filesystem, path = _resolve_filesystem(uri)
    with filesystem.open_input_file(path) as source:
        return source.read()


def write_file(uri: str, chunks: Iterable[bytes]) -> int:
    """Write a file atomically, creating its parent folders, and return the number of bytes written.

    The hidden temporary file is named after the task attempt. Concurrent attempts never share one, a retry
    deletes those left by the same task's failed attempts, and a new run overwrites one left by an aborted run.
    """
    filesystem, path = _resolve_filesystem(uri)
    folder, name = posixpath.split(path)
    task_context = TaskContext.get()
    *stale_paths, temp_path = (
        f"{folder}/.{name}.{attempt}.draft"
        for attempt in range(task_context.attemptNumber() + 1 if task_context else 1)
    )
    for stale_path in stale_paths:
        with suppress(FileNotFoundError):
            filesystem.delete_file(stale_path)
    if filesystem.type_name not in _STORES_WITHOUT_FOLDERS:
        filesystem.create_dir(folder)
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as sink:
        bytes_written = sum(sink.write(chunk) for chunk in chunks)
    filesystem.move(temp_path, path)
    return bytes_written


def move_file(source: str, destination: str) -> None:
    filesystem, path = _resolve_filesystem(destination)
    filesystem.create_dir(posixpath.dirname(path))
    filesystem.move(_resolve_filesystem(source)[1], path)


def list_names(folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if the folder does not exist."""
    filesystem, path = _resolve_filesystem(folder)
    if filesystem.get_file_info(path).type != fs.FileType.Directory:
        return []
    return sorted(
        entry.base_name for entry in filesystem.get_file_info(fs.FileSelector(path))
    )


class DirectoryEntry(NamedTuple):
    path: str
    is_folder: bool
    modified_at: datetime | None
    n_bytes: int | None


def list_entries(uri: str) -> list[DirectoryEntry]:
    """List a folder's entries, or the file itself if ``uri`` is a file. Modification times are in UTC."""

    def to_entry(path: str, info: fs.FileInfo) -> DirectoryEntry:
        return DirectoryEntry(
            path,
            not info.is_file,
            info.mtime and info.mtime.astimezone(UTC).replace(tzinfo=None),
            info.size,
        )

    filesystem, path = _resolve_filesystem(uri)
    path_info = filesystem.get_file_info(path)
    if path_info.is_file:
        return [to_entry(uri, path_info)]
    children = filesystem.get_file_info(fs.FileSelector(path, allow_not_found=True))
    supported_types = fs.FileType.File, fs.FileType.Directory
    return [
        to_entry(f"{uri}/{info.base_name}", info)
        for info in children
        if info.type in supported_types
    ]


@contextmanager
def scratch_folder(parent: str, purpose: str) -> Iterator[str]:
    """Yield a randomly named temporary location under ``parent`` and delete it on exit."""
    location = f"{parent}/{purpose}-{uuid.uuid4().hex[:12]}"
    try:
        yield location
    finally:
        filesystem, path = _resolve_filesystem(location)
        with suppress(OSError):
            filesystem.delete_dir(path)
