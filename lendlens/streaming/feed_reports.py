"""Streaming reports over the loan book's change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, make_dt_interval, try_divide
from pyspark.sql.streaming import StreamingQuery

from lendlens.book.totals import GradeTotals
from lendlens.operators.lookup import salted_join
from lendlens.sources.versions import VersionStore
from lendlens.streaming.runtime import (
    StreamJob,
    merge_with_stored_counts,
    deduplicate_stream,
)

ON_TIME_HOURS = 24


def start_daily_issues(changes: DataFrame, job: StreamJob) -> StreamingQuery:
    """Count new loans per day and employer type, writing late arrivals to a separate table.

    Lateness is computed from each row's ``changed_at`` and ``received_at``. A watermark would make
    it depend on the arrival order of other rows.
    """
    issues = changes.filter(col("change_type") == "issue").select(
        "change_id", "loan_id", "changed_at", "received_at", "employer_type"
    )
    deadline = col("changed_at") + make_dt_interval(hours=lit(ON_TIME_HOURS))
    is_late = col("received_at") > deadline
    keys = ["issue_day", "employer_type"]
    versions = VersionStore(changes.sparkSession, job.root)

    def write_batch(batch_df: DataFrame, staging_dir: str) -> None:
        counts = (
            batch_df.withColumn("issue_day", col("changed_at").cast("date"))
            .groupBy(keys)
            .agg(count_if(~is_late).alias("n"), count_if(is_late).alias("n_late"))
        )
        merge_with_stored_counts(counts, keys, versions, "issues").write.parquet(
            f"{staging_dir}/issues"
        )
        batch_df.filter(is_late).write.parquet(f"{staging_dir}/late")

    return job.publish(deduplicate_stream(issues), "update", write_batch)


def read_daily_issues(spark: SparkSession, root: str) -> DataFrame:
    """Read the daily counts, adding each employer type's ``share`` of the day's on-time loans."""
    counts = VersionStore(spark, root).latest("issues")
    daily_totals = counts.groupBy("issue_day").agg(F.sum("n").alias("day_total"))
    share = try_divide("n", "day_total").alias("share")
    return salted_join(counts, daily_totals, ["issue_day"]).select(
        *counts.columns, share
    )


def read_late_issues(spark: SparkSession, root: str) -> DataFrame:
    """Read all late-arriving loan issue events. Each appears once."""
    return VersionStore(spark, root).appended("late")


def start_grade_mix(
    changes: DataFrame, job: StreamJob, book_path: str
) -> StreamingQuery:
    """Incrementally update the loan book's grade totals; read them with `read_grade_mix`.

    Applying a batch is idempotent, so replayed batches need no special handling.
    """
    totals = GradeTotals(changes.sparkSession, book_path, job.root)
    totals.open()
    return job.start(
        changes.writeStream.foreachBatch(lambda batch_df, _: totals.refresh(batch_df))
    )
