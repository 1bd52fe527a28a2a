"""File system helpers that work with any storage backend the cluster is configured for."""

from __future__ import annotations

import re
from contextlib import closing

from py4j.protocol import Py4JJavaError
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


def arrow_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow file system and path for tasks: mounted disks, HDFS, S3, GCS or Azure."""
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


class HadoopPath:
    """A fully qualified path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._java_path = self._jvm.org.apache.hadoop.fs.Path
        raw_path = self._java_path(str(path))
        self._fs = raw_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(raw_path)
        self._text = self._path.toString()

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, child: str) -> HadoopPath:
        return self._sibling(self._java_path(f"{self._text}/{child}"))

    @property
    def name(self) -> str:
        return self._text.rpartition("/")[2]

    @property
    def parent(self) -> HadoopPath:
        return self._sibling(self._path.getParent())

    @property
    def uri(self) -> str:
        return self._path.toUri().toASCIIString()

    @property
    def pattern(self) -> str:
        """This path with glob characters escaped, because Spark readers treat every path as a glob pattern."""
        return re.sub(r"([\\*?\[\]{}])", r"\\\1", self._text)

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def children(self) -> list[HadoopPath]:
        """List this directory's entries, or return an empty list if it does not exist."""
        entries = self._fs.listStatus(self._path) if self.exists() else []
        return [self._sibling(entry.getPath()) for entry in entries]

    def touch(self) -> None:
        """Create an empty marker file at this path, along with any missing parent directories."""
        self._fs.createNewFile(self._path)

    def size(self) -> int:
        """Return the total size in bytes of all files under this path, recursively."""
        return self._fs.getContentSummary(self._path).getLength()

    def write_text(self, text: str) -> None:
        """Write ``text`` to this file, overwriting any existing content. Intended for small files."""
        with closing(self._fs.create(self._path, True)) as stream:
            stream.write(text.encode())

    def read_text(self) -> str:
        """Return this file's text, or an empty string if it does not exist. Intended for small files."""
        try:
            with closing(self._fs.open(self._path)) as stream:
                return bytes(stream.readAllBytes()).decode()
        except Py4JJavaError:
            if self.exists():
                raise
            return ""

    def can_concat(self) -> bool:
        """Return whether the file system supports native concatenation, as HDFS does by relinking blocks."""
        return self._fs.hasPathCapability(self._path, "fs.capability.paths.concat")

    def concat(self, sources: list[HadoopPath]) -> None:
        """Natively concatenate ``sources`` into this new file. They must be in its directory and may be deleted."""
        non_empty_sources = [source._path for source in sources if source.size()]
        java_paths = self._jvm.java.lang.reflect.Array.newInstance(
            self._path.getClass(), len(non_empty_sources)
        )
        for index, path in enumerate(non_empty_sources):
            java_paths[index] = path
        self.touch()
        if non_empty_sources:
            self._fs.concat(self._path, java_paths)

    def _sibling(self, java_path: object) -> HadoopPath:
        """Wrap another path on the same file system, reusing the existing file system handle."""
        other = HadoopPath.__new__(HadoopPath)
        vars(other).update(vars(self), _path=java_path, _text=java_path.toString())
        return other
