"""File operations not covered by the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

import json
import os
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


class FileSystemClient:
    """A client for the Hadoop file system that contains ``location``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def is_mounted(self) -> bool:
        """Whether the file system is mounted by the operating system, such as a local disk or NFS."""
        return self._fs.getUri().getScheme() == "file"

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, which resolves to the same location in every process."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def data_files(self, folder: str) -> tuple[int, int]:
        """Return the count and total size in bytes of the data files directly in ``folder``."""
        statuses = self._fs.globStatus(self._path(f"{folder}/part-*")) or []
        return len(statuses), sum(status.getLen() for status in statuses)

    def find(self, folder: str, pattern: str) -> list[str]:
        """Return the sorted relative paths under ``folder`` that match a glob pattern."""
        depth = pattern.count("/") + 1
        matches = self._fs.globStatus(self._path(f"{folder}/{pattern}")) or []
        return sorted(
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        )

    def expect_only(self, folder: str, prefix: str) -> None:
        """Raise ``ValueError`` if ``folder`` has data that a reader of its ``prefix*`` subdirectories would miss."""
        if unexpected := [
            name
            for name in self.find(folder, "*")
            if not name.startswith((prefix, "_", "."))
        ]:
            raise ValueError(
                f"{folder} is not laid out in folders named {prefix}...: it holds {unexpected[0]}"
            )

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically, or raise ``FileExistsError`` if the path already exists."""
        temp_path = self._path(f"{path.rpartition('/')[0]}/.draft-{uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        try:
            if not (
                self.is_mounted
                and _try_hard_link(
                    temp_path.toUri().getPath(), self._path(path).toUri().getPath()
                )
            ):
                self.move(temp_path.toString(), path)
        finally:
            self._fs.delete(temp_path, False)

    def move(self, source: str, destination: str) -> None:
        """Move a file or directory. The destination must not exist."""
        self._fs.mkdirs(self._path(destination).getParent())
        if self.exists(destination) or not self._fs.rename(
            self._path(source), self._path(destination)
        ):
            error_type = FileExistsError if self.exists(destination) else OSError
            raise error_type(f"cannot move {source} to {destination}")

    def set_modified(self, path: str, mtime_ms: int) -> None:
        self._fs.setTimes(self._path(path), mtime_ms, -1)

    def new_folder(self, parent: str, prefix: str = "") -> OwnedDirectory:
        """Return a handle to a uniquely named directory under ``parent``, without creating it."""
        path = f"{parent}/{prefix}{uuid4().hex}"
        return OwnedDirectory(self._fs, self._path(path), path)


def _try_hard_link(source: str, destination: str) -> bool:
    """Create a hard link, returning False on mounts that do not support them.

    A POSIX rename would silently overwrite a concurrent writer's file, whereas a link fails if it exists.
    """
    try:
        os.link(source, destination)
    except FileExistsError:
        raise
    except OSError:
        return False
    return True


class OwnedDirectory:
    """A directory created by this process. Only these directories can be deleted through the library."""

    def __init__(self, file_system: Any, hadoop_path: Any, path: str) -> None:
        self._fs = file_system
        self._handle = hadoop_path
        self.path = path

    def remove(self, subpath: str = "") -> None:
        """Recursively delete the directory, or only a subpath such as ``/bucket=3``."""
        if subpath and (not subpath.startswith("/") or ".." in subpath.split("/")):
            raise ValueError(f"{subpath!r} is not below {self.path}")
        self._fs.delete(self._handle.suffix(subpath), True)

    def remove_on_exit(self) -> None:
        self._fs.deleteOnExit(self._handle)


class SequentialJsonLog:
    """A log of small JSON files numbered consecutively from 0. If two writers use the same index, one fails."""

    def __init__(self, fs: FileSystemClient, folder: str) -> None:
        self._files, self._folder = fs, folder
        self._last_seen = -1

    def last(self) -> int:
        """Return the highest index, or -1 if empty. Uses exponential search to avoid listing a long log."""
        step = 1
        while step:
            if self._files.exists(self._path(self._last_seen + step)):
                self._last_seen += step
                step *= 2
            else:
                step //= 2
        return self._last_seen

    def read(self, index: int) -> dict[str, Any]:
        return json.loads(self._files.read_text(self._path(index)))

    def write(self, index: int, entry: dict[str, Any]) -> None:
        self._files.create_text(self._path(index), json.dumps(entry))
        self._last_seen = max(self._last_seen, index)

    def _path(self, index: int) -> str:
        return f"{self._folder}/{index:012d}.json"
