"""Distribute this library to executors so that their Python workers can import it."""

import io
import threading
import weakref
import zipfile
from collections.abc import Iterator
from importlib import resources
from importlib.resources.abc import Traversable

from pyspark.sql import SparkSession

from lendlens.session import new_scratch_path
from lendlens.sources.folders import Folder

_registered_contexts = weakref.WeakSet()
_lock = threading.Lock()


def distribute_library(spark: SparkSession) -> None:
    """Ship the library's source to all current and future executors, once per application.

    Tasks then import their code instead of unpickling it, so a worker can reuse lookup tables and
    caches across tasks.
    """
    with _lock:
        if spark.sparkContext in _registered_contexts:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for name, source in _iter_source_files(
                resources.files(__package__), __package__
            ):
                archive.writestr(name, source)
        target = Folder(spark, new_scratch_path(spark, "library") + ".zip")
        target.write_bytes(buffer.getvalue())
        spark.sparkContext.addPyFile(target.path)
        _registered_contexts.add(spark.sparkContext)


def _iter_source_files(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
