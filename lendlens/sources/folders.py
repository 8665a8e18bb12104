"""Directory operations and atomic publishing on any file system that Spark can access.

This module never deletes data. Output is staged next to its destination and renamed into place, so
the file system must support atomic directory renames, as HDFS and POSIX file systems do.
"""

import copy
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SUCCESS_MARKER = "_SUCCESS"
_OUTPUT_FILE_PREFIXES = ("part-", "_", ".part-", "._")


class Folder:
    """A path wrapper for the Hadoop FileSystem calls that DataFrame readers and writers lack."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        hadoop_path = self._jvm.org.apache.hadoop.fs.Path(path)
        self._files = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._path = self._files.makeQualified(hadoop_path)

    @property
    def path(self) -> str:
        """The fully qualified path, including the scheme."""
        return self._path.toString()

    def child(self, name: str) -> "Folder":
        """Resolve ``name`` relative to this directory."""
        child = copy.copy(self)
        child._path = self._path.suffix(f"/{name}")
        return child

    def hidden_sibling(self, purpose: str) -> "Folder":
        """Return a unique sibling path, prefixed with ``_`` so readers of the parent skip it."""
        return self.child(f"../_{self._path.getName()}.{purpose}-{uuid.uuid4().hex}")

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory doesn't exist."""
        if not self.exists():
            return []
        # Join the paths in the JVM: a Py4J call per entry is slow when there are many versions.
        entries = self._files.listStatus(self._path)
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(entries)
        listing = self._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
        return sorted(path.rpartition("/")[2] for path in listing.splitlines())

    def holds_only_output(self) -> bool:
        """Return whether this is a directory containing only Spark part and marker files."""
        is_directory = self._files.getFileStatus(self._path).isDirectory()
        return is_directory and all(
            name.startswith(_OUTPUT_FILE_PREFIXES) for name in self.names()
        )

    def is_finished(self) -> bool:
        """Return whether the directory has a ``_SUCCESS`` marker."""
        return self.child(_SUCCESS_MARKER).exists()

    def mark_finished(self) -> None:
        """Create the ``_SUCCESS`` marker."""
        self._files.createNewFile(self.child(_SUCCESS_MARKER)._path)

    def write_bytes(self, content: bytes) -> None:
        """Write a small file to this path, which must not already exist."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_text(self) -> str:
        """Read the small UTF-8 file at this path."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def rename_to(self, target: "Folder") -> None:
        """Rename this path to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(f"{target.path} already exists")
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not rename {self.path} to {target.path}")


def validate_output_path(spark: SparkSession, path: str, replace: bool = False) -> None:
    """Raise if the path exists, unless ``replace`` is set and it contains only Spark output files.

    Long-running jobs should call this first to fail fast.
    """
    target = Folder(spark, path)
    if target.exists() and not replace:
        raise FileExistsError(f"output {path} already exists")
    if target.exists() and not target.holds_only_output():
        raise FileExistsError(f"{path} is not an earlier output, so it is not replaced")


@contextmanager
def publishing(spark: SparkSession, path: str, replace: bool = False) -> Iterator[str]:
    """Yield a staging path to write to, and rename it to ``path`` once the block succeeds.

    Readers never see partial output. Each run uses a unique staging path, so files left by an
    interrupted run don't block a retry. Replaced output is kept in a hidden sibling directory.
    """
    validate_output_path(spark, path, replace)
    target = Folder(spark, path)
    staging = target.hidden_sibling("staging")
    yield staging.path
    staging.mark_finished()
    if replace and target.exists():
        target.rename_to(target.hidden_sibling("replaced"))
    staging.rename_to(target)
