"""Shared streaming utilities: file sources, query startup and exactly-once publishing."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from lendlens.operators.counting import sum_by
from lendlens.operators.materialize import cached
from lendlens.schema import TABLE_SCHEMAS
from lendlens.session import get_shuffle_partitions, shuffling_into
from lendlens.sources.tables import table_path
from lendlens.sources.versions import VersionStore

# Cap the batch size when processing a backlog, to limit the work lost on interruption.
_MAX_BYTES_PER_BATCH = 512 * 1024**3

# The partition count is sized for the full state, so coalesce small batches to avoid small files.
_MIN_ROWS_PER_FILE = 25_000


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    if files_per_batch:
        return spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return spark.readStream.option("maxBytesPerTrigger", _MAX_BYTES_PER_BATCH)


def stream_lines(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from UTF-8 text files as they arrive in a directory."""
    return (
        _create_stream_reader(spark, files_per_batch)
        .text(path)
        .withColumnRenamed("value", "line")
    )


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream rows from Parquet files as they arrive in a directory, using the given schema."""
    return _create_stream_reader(spark, files_per_batch).schema(schema).parquet(path)


def stream_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Stream the named table. Uses a glob because a file source otherwise rejects a single file."""
    return stream_parquet(
        spark, table_path(tables_dir, f"{{{name}}}"), TABLE_SCHEMAS[name]
    )


@dataclass(frozen=True)
class StreamJob:
    """The root directory and trigger settings of a streaming job.

    Without an ``interval`` such as ``1 minute``, the job processes all available input and stops.
    ``state_partitions`` defaults to the session's shuffle partitions and is fixed on the first
    run. Every batch checkpoints each state partition, so jobs with little state should use few.
    """

    root: str
    interval: str | None = None
    state_partitions: int | None = None

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start a query with its checkpoint location under ``root``."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{self.root}/progress"
        )

    def publish(
        self,
        stream: DataFrame,
        output_mode: str,
        write_batch: Callable[[DataFrame, str], None],
    ) -> StreamingQuery:
        """Start a query that writes one version per batch via ``write_batch(df, staging_dir)``.

        The version number is the batch ID, so a batch replayed after a restart is written once.
        """
        spark = stream.sparkSession
        versions = VersionStore(spark, self.root)

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df):
                # Spark commits state only when a batch is evaluated, so replays must run too.
                n_rows = batch_df.count()
                if not versions.has(batch_id):
                    with versions.adding(batch_id) as staging_dir:
                        write_batch(
                            batch_df.coalesce(1 + n_rows // _MIN_ROWS_PER_FILE),
                            staging_dir,
                        )

        with shuffling_into(
            spark, self.state_partitions or get_shuffle_partitions(spark)
        ):
            return self.start(
                stream.writeStream.outputMode(output_mode).foreachBatch(commit_batch)
            )


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, however late its duplicates arrive. Requires ``update`` mode.

    Streaming ``dropDuplicates`` shuffles every duplicate of a row to one task, whereas aggregation
    combines them before the shuffle. A row is new when its min and max batch timestamps are equal.
    Duplicates can be arbitrarily late, so there is no watermark and state retains every row's key.
    """
    timestamped_df = stream.withColumn("_batch_time", current_timestamp())
    is_new = F.min("_batch_time") == F.max("_batch_time")
    flagged_df = timestamped_df.groupBy(stream.columns).agg(is_new.alias("_is_new"))
    return flagged_df.filter("_is_new").drop("_is_new")


def merge_with_stored_counts(
    counts: DataFrame, keys: list[str], versions: VersionStore, name: str
) -> DataFrame:
    """Add a batch's counts to the latest stored counts, which must have the same schema."""
    if not versions.holds(name):
        return counts
    return sum_by(counts.unionByName(versions.latest(name)), keys)
