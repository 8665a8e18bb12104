"""Score new loans as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lendlens.models.scoring import DefaultModel
from lendlens.models.serving import predict_default_risk, train_and_save
from lendlens.sources.folders import Folder
from lendlens.sources.versions import VersionStore
from lendlens.streaming.runtime import StreamJob


def start_scoring(
    new_loans: DataFrame, job: StreamJob, book_path: str
) -> StreamingQuery:
    """Append each incoming loan's score exactly once.

    The first run trains a model on the loan book and saves it. Later runs reuse that model.
    """
    spark = new_loans.sparkSession
    model_path = f"{job.root}/model"
    if not Folder(spark, model_path).is_finished():
        train_and_save(spark.read.parquet(book_path), model_path)
    model = DefaultModel.load(spark, model_path)

    def write_batch(batch_df: DataFrame, staging_dir: str) -> None:
        predict_default_risk(model, batch_df).write.parquet(f"{staging_dir}/scores")

    return job.publish(new_loans, "append", write_batch)


def read_scores(spark: SparkSession, root: str) -> DataFrame:
    """Read the scores from all published batches."""
    return VersionStore(spark, root).appended("scores")
