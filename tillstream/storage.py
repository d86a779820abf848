"""Paths on the cluster's shared storage, for lightweight metadata operations around Spark writes."""

from __future__ import annotations

import json
import re
import uuid
from contextlib import closing
from pathlib import PurePath

from pyspark.sql import SparkSession


class SharedPath:
    """A file or directory on any file system accessible through Spark's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: PathLike):
        self.spark = spark
        unqualified = self._java("org.apache.hadoop.fs.Path")(str(path))
        self._fs = unqualified.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self._path = self._fs.makeQualified(unqualified)
        self._uri = self._path.toString()

    def _java(self, class_name: str):
        return getattr(self.spark.sparkContext._jvm, class_name)

    def __str__(self) -> str:
        return self._uri

    def __repr__(self) -> str:
        return f"SharedPath({self._uri!r})"

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self._uri}/{name}")

    @property
    def name(self) -> str:
        return self._uri.rpartition("/")[2]

    @property
    def parent(self) -> SharedPath:
        return SharedPath(self.spark, self._path.getParent().toString())

    def sibling(self, suffix: str) -> SharedPath:
        """Return the sibling path formed by appending `suffix` to this path's name."""
        return SharedPath(self.spark, self._uri + suffix)

    @property
    def pattern(self) -> str:
        """The path with glob characters escaped, so that Spark readers don't expand them."""
        return re.sub(r"([\\*?\[\]{}])", r"\\\1", self._uri)

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def set_time(self, epoch_ms: int) -> None:
        """Set the file's modification time."""
        self._fs.setTimes(self._path, epoch_ms, -1)

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def names(self, hidden: bool = False) -> list[str]:
        """Return the sorted names of visible entries, or of hidden entries if `hidden` is set.

        Returns an empty list if the directory doesn't exist.
        """
        if not self.exists():
            return []
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._fs.listStatus(self._path)
        )
        # Fetch the whole listing in one JVM call instead of several per entry.
        listing = (
            self._java("scala.collection.immutable.ArraySeq")
            .unsafeWrapArray(paths)
            .mkString("\n")
        )
        names = (path.rpartition("/")[2] for path in listing.split("\n") if path)
        return sorted(name for name in names if name.startswith((".", "_")) == hidden)

    def read_bytes(self) -> bytes:
        with closing(self._fs.open(self._path)) as stream:
            return bytes(stream.readAllBytes())

    def read_json(self):
        return json.loads(self.read_bytes())

    def write_json(self, content) -> None:
        """Create a JSON file atomically, so that a crash never leaves it partially written."""
        temp_path = self.parent / f".{self.name}.{uuid.uuid4().hex}"
        with closing(self._fs.create(temp_path._path, False)) as stream:
            stream.write(json.dumps(content).encode())
        temp_path.rename(self)

    def rename(self, target: SharedPath) -> None:
        """Move this file or directory to a path that doesn't exist yet."""
        if target.exists():
            raise FileExistsError(str(target))
        self._fs.mkdirs(target._path.getParent())
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not rename {self} to {target}")

    def copy(self, target: SharedPath) -> None:
        """Copy this file to a path that doesn't exist yet. Intended for small files."""
        delete_source = overwrite = False
        self._java("org.apache.hadoop.fs.FileUtil").copy(
            self._fs,
            self._path,
            target._fs,
            target._path,
            delete_source,
            overwrite,
            self._fs.getConf(),
        )


class ManagedFolder(SharedPath):
    """A new, uniquely named directory. Only data in managed directories is ever deleted."""

    def __init__(self, spark: SparkSession, parent: PathLike, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")

    def discard(self) -> None:
        """Delete the directory and all its contents."""
        self._remove(self)

    def discard_partition(self, column: str, value: int) -> None:
        """Delete the `column=value` partition of the table stored in this directory."""
        self._remove(self / f"{column}={value:d}")

    def _remove(self, path: SharedPath) -> None:
        if path.exists() and not self._fs.delete(path._path, True):
            raise OSError(f"could not remove {path}")


PathLike = str | PurePath | SharedPath
