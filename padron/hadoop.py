"""Path access through the Hadoop FileSystem API, using the Spark session's mounts and credentials.

This works only on the driver, and is intended for metadata lookups and small files.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timezone

from pyspark.sql import SparkSession


class HadoopPath:
    """A file or folder identified by a fully qualified URI. Glob patterns are not expanded."""

    def __init__(self, spark: SparkSession, uri: str) -> None:
        self._hadoop = spark._jvm.org.apache.hadoop
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = self._hadoop.fs.Path(f"{uri}/")
        self._system = self._path.getFileSystem(self._settings)

    @property
    def full_name(self) -> str:
        """The qualified URI, as it appears in file system listings."""
        return self._system.makeQualified(self._path).toString().rstrip("/")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def file_size(self) -> int | None:
        """Return the size in bytes, or None if this is not a file."""
        status = self.exists() and self._system.getFileStatus(self._path)
        return status.getLen() if status and status.isFile() else None

    def names(self) -> list[str]:
        """Return the names of this folder's direct children, or an empty list if it does not exist."""
        if not self.exists():
            return []
        paths = self._hadoop.fs.FileUtil.stat2Paths(self._system.listStatus(self._path))
        return [path.getName() for path in paths]

    def walk(self, recursive: bool) -> Iterator[tuple[str, datetime, int]]:
        """Yield the relative path, modification time and size of each file in this folder."""
        folders = [("", self._path)]
        for prefix, folder in folders:
            for status in self._system.listStatus(folder):
                path = status.getPath()
                # ViewFS lists its mount points as symlinks.
                status = (
                    self._system.getFileStatus(path) if status.isSymlink() else status
                )
                if status.isFile():
                    modified_at = datetime.fromtimestamp(
                        status.getModificationTime() / 1000, timezone.utc
                    )
                    yield prefix + path.getName(), modified_at, status.getLen()
                elif recursive:
                    folders.append((f"{prefix}{path.getName()}/", path))

    def read(self) -> bytes:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def copy_to(self, target: HadoopPath) -> None:
        self._hadoop.fs.FileUtil.copy(
            self._system,
            self._path,
            target._system,
            target._path,
            False,
            self._settings,
        )

    def remove(self) -> None:
        """Delete this path recursively. Use only for temporary folders created by the current run."""
        self._system.delete(self._path, True)

    def mount_target(self) -> str | None:
        """Resolve a ViewFS path, which need not exist, to its target URI. Return None if it contains mount points."""
        view_path = self._path.toUri().getPath().rstrip("/")
        if any(
            mount.getMountedOnPath().toString().startswith(f"{view_path}/")
            for mount in self._system.getMountPoints()
        ):
            return None
        ancestor, suffix = self._path, ""
        while not self._system.exists(ancestor):
            ancestor, suffix = ancestor.getParent(), f"/{ancestor.getName()}{suffix}"
        return self._system.resolvePath(ancestor).toString().rstrip("/") + suffix
