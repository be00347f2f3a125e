"""File access on the storage that backs Spark's tables, usable from both the driver and the workers.

The driver reads through Hadoop, as Spark's readers do, so inputs can be on any file system that Spark supports.
Python workers cannot access Hadoop and use Arrow instead. All writes also go through Arrow.
"""

from __future__ import annotations

import io
import os
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from urllib.parse import quote

from pyarrow import ArrowException, fs
from pyspark.sql import SparkSession

from padron.hadoop import HadoopPath

_URI = re.compile(
    r"(?P<scheme>[a-zA-Z][\w+.-]+):(?://(?P<host>[^/]*))?(?P<path>/.*|)", re.DOTALL
)

# Maps Hadoop URI schemes to their Arrow equivalents, where they differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


class UnreachableFolderError(OSError):
    """Raised when Arrow cannot access a folder, even though Spark may be able to read it."""


@lru_cache(maxsize=64)
def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, host, path = _URI.fullmatch(uri).groups("")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    try:
        return fs.FileSystem.from_uri(
            f"{_ARROW_SCHEMES.get(scheme, scheme)}://{host}{quote(path)}"
        )
    except (ArrowException, OSError) as error:
        raise UnreachableFolderError(
            f"Arrow cannot open {uri}, so it can hold input only. Put output and checkpoints on a shared mount, "
            f"HDFS, S3 or GCS, or in a part of a mount table that leads to one of them. ({error})"
        ) from error


def _list_folder(filesystem: fs.FileSystem, path: str) -> Iterator[fs.FileInfo]:
    """Yield a folder's entries. Local folders are listed lazily; Arrow lists all others eagerly."""
    if isinstance(filesystem, fs.LocalFileSystem):
        with os.scandir(path) as entries:
            yield from (filesystem.get_file_info(entry.path) for entry in entries)
    else:
        yield from filesystem.get_file_info(fs.FileSelector(path))


def _qualify_uri(spark: SparkSession, path: str) -> str:
    if _URI.fullmatch(path):
        return path.rstrip("/")
    default_fs = spark.conf.get(
        "fs.defaultFS", None
    ) or spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS")
    if default_fs.startswith("file:"):
        return f"file://{os.path.abspath(path)}"
    if not path.startswith("/"):
        raise ValueError(
            f"{path!r} must be an absolute path or a URI when the file system is {default_fs}"
        )
    return default_fs.rstrip("/") + path.rstrip("/")


@dataclass(frozen=True)
class Folder:
    """A folder identified by a fully qualified URI, so that Spark and Python workers resolve the same location.

    ``target`` is the resolved URI of a ViewFS folder. ``spark`` is dropped when the folder is pickled for a worker.
    """

    uri: str
    target: str | None = field(default=None, compare=False, repr=False)
    spark: SparkSession | None = field(default=None, compare=False, repr=False)

    @classmethod
    def at(cls, spark: SparkSession, path: Location) -> Folder:
        """Resolve ``path`` as Spark would, using the cluster's default file system if it has no scheme."""
        if isinstance(path, Folder):
            return path
        uri = _qualify_uri(spark, os.fspath(path))
        if uri.startswith("file:"):
            # Arrow fully covers local paths, and also handles accented names when the JVM's locale is not UTF-8.
            return cls(uri)
        return cls(
            uri,
            (
                HadoopPath(spark, uri).mount_target()
                if uri.startswith("viewfs:")
                else None
            ),
            spark,
        )

    def __reduce__(self) -> tuple:
        return type(self), (self.uri, self.target)

    def __truediv__(self, name: str) -> Folder:
        return Folder(
            f"{self.uri}/{name}", self.target and f"{self.target}/{name}", self.spark
        )

    def _locate(self, name: str) -> tuple[fs.FileSystem, str]:
        filesystem, root = _resolve_filesystem(self.target or self.uri)
        return filesystem, f"{root}/{name}" if name else root

    def _in_hadoop(self, name: str = "") -> HadoopPath:
        return HadoopPath(self.spark, f"{self.uri}/{name}" if name else self.uri)

    def has(self, name: str = "") -> bool:
        """Return whether ``name`` exists in this folder, or whether the folder itself exists if no name is given."""
        if self.spark:
            return self._in_hadoop(name).exists()
        filesystem, path = self._locate(name)
        return filesystem.get_file_info(path).type != fs.FileType.NotFound

    def is_open_to_workers(self) -> bool:
        """Return whether this folder exists and is accessible through Arrow, without Hadoop."""
        try:
            return Folder(self.uri, self.target).has()
        except OSError:
            return False

    def as_file(self) -> tuple[Folder, str, int] | None:
        """Return the parent folder, file name and size if this path is a file, otherwise None."""
        parent, _, name = self.uri.rpartition("/")
        if self.spark:
            size = self._in_hadoop().file_size()
            return None if size is None else (Folder.at(self.spark, parent), name, size)
        filesystem, path = self._locate("")
        info = filesystem.get_file_info(path)
        return (Folder(parent), name, info.size) if info.is_file else None

    def names(self) -> list[str]:
        """Return the names of this folder's direct children, or an empty list if it does not exist."""
        return (
            self._in_hadoop().names()
            if self.spark
            else [name for name, _ in self.walk()]
        )

    def walk(self, recursive: bool = False) -> Iterator[tuple[str, fs.FileInfo]]:
        """Yield each entry's relative path and file info. Safe to call on workers.

        Unlike Spark's listing, this includes empty files and files prefixed with ``_``.
        """
        filesystem, root = self._locate("")
        folders = (
            [root]
            if filesystem.get_file_info(root).type == fs.FileType.Directory
            else []
        )
        while folders:
            for info in _list_folder(filesystem, folders.pop()):
                yield info.path[len(root) + 1 :], info
                if recursive and info.type == fs.FileType.Directory:
                    folders.append(info.path)

    def read(self, name: str) -> bytes:
        if self.spark:
            return self._in_hadoop(name).read()
        filesystem, path = self._locate(name)
        with filesystem.open_input_stream(path, compression=None) as stream:
            return stream.read()

    def read_lines(
        self, name: str, start: int, stop: int, max_line_bytes: int
    ) -> bytes:
        """Read the complete lines that begin in the byte range ``[start, stop)``.

        The last line is truncated once it is known to exceed ``max_line_bytes``.
        """
        filesystem, path = self._locate(name)
        with io.BufferedReader(filesystem.open_input_file(path)) as stream:
            if start:
                stream.seek(start - 1)
                stream.readline(stop - start + 1)
            lines = stream.read(max(stop - stream.tell(), 0))
            return (
                lines
                if not lines or lines.endswith(b"\n")
                else lines + stream.readline(max_line_bytes + 1)
            )

    def publish(self, name: str, content: bytes) -> None:
        """Write to a temporary file and rename it, so that readers never see a partial write.

        Temporary names are unique, so retried or speculative task attempts cannot conflict.
        """
        filesystem, path = self._locate(name)
        parent = path.rpartition("/")[0]
        temp_path = f"{parent}/.{uuid.uuid4().hex}.draft"
        filesystem.create_dir(parent)
        with filesystem.open_output_stream(temp_path, compression=None) as stream:
            stream.write(content)
        filesystem.move(temp_path, path)


Location = str | os.PathLike | Folder
