"""File operations that DataFrame readers and writers don't provide, for any file system Spark supports."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def literal_path(path: str) -> str:
    """Escape glob characters in ``path`` so that Spark's readers treat it literally."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)


def relative_path(uri: Column, base_dir: str) -> Column:
    """Convert a file URI to a path relative to ``base_dir``, which must be absolute."""
    without_scheme_and_host = F.regexp_replace(uri, r"\A[^/]*(//[^/]*)?", "")
    path = F.url_decode(F.replace(without_scheme_and_host, F.lit("+"), F.lit("%2B")))
    return F.substr(path, F.lit(len(base_dir.rstrip("/")) + 2))


class FileSystemClient:
    """A wrapper around the Hadoop FileSystem API that uses the Spark session's configuration."""

    def __init__(self, spark: SparkSession):
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._as_sequence = spark._jvm.scala.Predef.genericWrapArray
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()
        self._own_folders: set[str] = set()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def is_file(self, path: str) -> bool:
        """Return whether ``path`` is a file."""
        fs, hadoop_path = self._resolve(path)
        return fs.isFile(hadoop_path)

    def is_folder(self, path: str) -> bool:
        """Return whether ``path`` is a directory."""
        return self.exists(path) and not self.is_file(path)

    def qualified(self, path: str) -> str:
        """Return ``path`` as an absolute path, without scheme or authority."""
        fs, hadoop_path = self._resolve(path)
        return fs.makeQualified(hadoop_path).toUri().getPath()

    def names(self, directory: str, prefix: str = "") -> list[str]:
        """Return the sorted names in ``directory`` that start with ``prefix``, or an empty list if it doesn't exist."""
        fs, hadoop_path = self._resolve(directory)
        if not fs.exists(hadoop_path):
            return []
        # Concatenate the paths in the JVM to avoid several Py4J calls per entry.
        paths = self._as_sequence(
            self._hadoop.FileUtil.stat2Paths(fs.listStatus(hadoop_path))
        ).mkString("\0")
        names = (path.rpartition("/")[2] for path in paths.split("\0") if path)
        return sorted(name for name in names if name.startswith(prefix))

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they don't exist."""
        fs, hadoop_path = self._resolve(path)
        if not fs.mkdirs(hadoop_path):
            raise OSError(f"could not create {path}")

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, which must not exist."""
        fs, hadoop_path = self._resolve(source)
        if not fs.rename(hadoop_path, self._hadoop.Path(target)):
            raise OSError(f"could not move {source} to {target}")

    def copy_file(self, source: str, target: str) -> None:
        """Copy the file ``source`` to ``target``."""
        self._hadoop.FileUtil.copy(
            *self._resolve(source), *self._resolve(target), False, self._configuration
        )

    def write_text(self, path: str, text: str) -> None:
        """Write a small UTF-8 file."""
        fs, hadoop_path = self._resolve(path)
        with closing(fs.create(hadoop_path)) as stream:
            stream.write(text.encode())

    def publish_text(self, path: str, text: str) -> None:
        """Atomically write a small UTF-8 file, unless it already exists."""
        if not self.exists(path):
            temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
            self.write_text(temp_path, text)
            self.move(temp_path, path)

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file."""
        fs, hadoop_path = self._resolve(path)
        with closing(fs.open(hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def claim(self, directory: str) -> None:
        """Mark ``directory`` as owned by this client if it doesn't exist yet. Call this before writing to it."""
        if not self.exists(directory):
            self._own_folders.add(directory)

    def remove_if_own(self, directory: str) -> bool:
        """Delete ``directory`` and return True if this client owns it. Directories from other runs are never deleted."""
        if directory not in self._own_folders:
            return False
        fs, hadoop_path = self._resolve(directory)
        fs.delete(hadoop_path, True)
        self._own_folders.remove(directory)
        return True

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Create a uniquely named directory under ``parent`` and delete only that directory on exit."""
        temp_dir = f"{parent}/scratch-{uuid.uuid4().hex}"
        self.claim(temp_dir)
        self.make_folder(temp_dir)
        try:
            yield temp_dir
        finally:
            self.remove_if_own(temp_dir)

    def _resolve(self, path: str) -> tuple[JavaObject, JavaObject]:
        hadoop_path = self._hadoop.Path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path
