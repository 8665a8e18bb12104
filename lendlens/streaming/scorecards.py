"""Monthly scorecard performance metrics, updated as predictions are logged."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, trunc
from pyspark.sql.streaming import StreamingQuery

from lendlens.evaluation.confusion import confusion_counts, with_ratios
from lendlens.evaluation.scorecards import filter_valid_entries
from lendlens.schema import LABEL
from lendlens.sources.versions import VersionStore
from lendlens.streaming.runtime import (
    StreamJob,
    merge_with_stored_counts,
    deduplicate_stream,
)


def start_monthly_metrics(score_log: DataFrame, job: StreamJob) -> StreamingQuery:
    """Maintain a confusion matrix per scorecard and month. Late rows update their scoring month."""
    month = trunc(col("scored_at").cast("date"), "month").alias("score_month")
    predictions = filter_valid_entries(score_log).select(
        "score_id", "scorecard", month, "prediction", LABEL
    )
    keys = ["scorecard", "score_month"]
    versions = VersionStore(score_log.sparkSession, job.root)

    def write_batch(batch_df: DataFrame, staging_dir: str) -> None:
        monthly_counts = merge_with_stored_counts(
            confusion_counts(batch_df, keys), keys, versions, "months"
        )
        monthly_counts.write.parquet(f"{staging_dir}/months")

    return job.publish(deduplicate_stream(predictions), "update", write_batch)


def read_monthly_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Read the monthly confusion matrices, adding precision, recall and accuracy."""
    return with_ratios(VersionStore(spark, root).latest("months")).drop("f1")
