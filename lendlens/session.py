"""Spark session setup and the shared directory for intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state grows with the number of borrowers and ids, so keep it off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording the call site of every Column operation makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session. On a cluster, all sizing is left to ``spark-submit``."""
    builder = SparkSession.builder.appName("lendlens")
    spark = builder.config(map={**_SESSION_SETTINGS, **(settings or {})}).getOrCreate()
    if _is_local(spark) and spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None) is None:
        spark.conf.set(_SHUFFLE_PARTITIONS_KEY, spark.sparkContext.defaultParallelism)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))


@contextmanager
def shuffling_into(spark: SparkSession, num_partitions: int) -> Iterator[None]:
    """Temporarily override the session's number of shuffle partitions."""
    previous = get_shuffle_partitions(spark)
    spark.conf.set(_SHUFFLE_PARTITIONS_KEY, num_partitions)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_PARTITIONS_KEY, previous)


def create_whole_file_session(spark: SparkSession) -> SparkSession:
    """Clone the session and configure it so that each scan task reads exactly one whole file."""
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    # No file is large enough to be split, and the open cost of one file fills a partition.
    session.conf.set("spark.sql.files.maxPartitionBytes", "1t")
    session.conf.set("spark.sql.files.openCostInBytes", "1t")
    session.conf.unset("spark.sql.files.maxPartitionNum")
    return session


def ensure_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, using it for checkpoints if none is set.

    A cluster must configure it in ``spark.checkpoint.dir``, because node-local files are lost
    when the node fails. Only a local session falls back to a temporary directory.
    """
    context = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    if not shared_dir:
        if not _is_local(spark):
            raise ValueError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="lendlens-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{ensure_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def run_in_parallel(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool, so independent Spark jobs run concurrently.

    The threads inherit the caller's job group, so cancelling that group cancels their jobs too.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
