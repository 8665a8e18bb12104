"""Retrain the default-risk model as loan outcomes arrive, and promote it if test AUC improves."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from lendlens.book.changes import filter_active_records
from lendlens.book.stored import StoredBook
from lendlens.evaluation.curves import exact_auc
from lendlens.features.split import DEFAULT_SPLIT
from lendlens.functions.lending import is_labelled
from lendlens.models.classifiers import build_classifier
from lendlens.models.scoring import DefaultModel
from lendlens.models.training import TrainingSet
from lendlens.operators.materialize import create_local_dataframe
from lendlens.operators.rows import union_all
from lendlens.schema import INPUT_COLUMNS, LABEL
from lendlens.sources.versions import VersionStore
from lendlens.streaming.runtime import StreamJob

_TRAINING_COLUMNS = ("loan_id", LABEL, *INPUT_COLUMNS)
_DECISION_SCHEMA = (
    "version bigint, n_new_outcomes bigint, retrained boolean, n_train bigint, "
    "serving_auc double, candidate_auc double, promoted boolean"
)


class _RetrainingResult(NamedTuple):
    """The latest training set size, plus evaluation results if a candidate was trained."""

    n_train: int
    serving_auc: float | None = None
    candidate_auc: float | None = None
    promoted: bool = False


class ModelRefresh:
    """Retrains on the merged loan book and promotes the candidate only if its test AUC is higher.

    Every batch with a new outcome triggers retraining, so the job's trigger interval controls the
    retraining frequency. Duplicate and superseded changes do not count as new outcomes.

    Both models are evaluated on the same holdout set. The split is keyed on loan ID, so no model
    has trained on those loans. Version 0 uses the initial loan book; version n + 1 follows batch n.
    Each version stores the promotion decision and, if promoted, the model.
    """

    def __init__(self, spark: SparkSession, book_path: str, root: str):
        self._spark, self._root = spark, root
        self._book = StoredBook(spark, book_path, f"{root}/book", _TRAINING_COLUMNS)
        self._versions = VersionStore(spark, root)

    def open(self) -> None:
        """Train the initial model, unless a previous run already did."""
        if not self._versions.has(0):
            self._decide(0, n_new_outcomes=0)

    def take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a batch into the loan book and retrain if it contains new outcomes."""
        if not self._versions.has(batch_id + 1):
            self._decide(batch_id + 1, self._merge(batch_df, batch_id))

    def _merge(self, batch_df: DataFrame, batch_id: int) -> int:
        """Merge a batch and return the number of applied changes that have an outcome.

        The count is committed with the merge so a batch replayed after a crash can recover it.
        """
        merge_plan = self._book.plan(batch_df)
        book_versions = self._book.versions
        if merge_plan.changes_nothing():
            last_commit = (
                book_versions.latest("outcomes").first()
                if book_versions.holds("outcomes")
                else None
            )
            return last_commit.n if last_commit and last_commit.batch == batch_id else 0
        n_outcomes = (
            filter_active_records(merge_plan.winners).filter(is_labelled()).count()
        )
        count_df = create_local_dataframe(
            self._spark, [(batch_id, n_outcomes)], "batch bigint, n bigint"
        )
        self._book.commit(merge_plan, outcomes=count_df)
        return n_outcomes

    def _decide(self, version: int, n_new_outcomes: int) -> None:
        should_retrain = version == 0 or n_new_outcomes > 0
        with self._versions.adding(version) as staging_dir:
            if should_retrain:
                result = self._try_new_model(f"{staging_dir}/model")
            else:
                result = _RetrainingResult(
                    self._versions.latest("decision").first().n_train
                )
            decision = [(version, n_new_outcomes, should_retrain, *result)]
            create_local_dataframe(
                self._spark, decision, _DECISION_SCHEMA
            ).write.parquet(f"{staging_dir}/decision")

    def _try_new_model(self, path: str) -> _RetrainingResult:
        """Train a candidate and save it if it outperforms the serving model or none exists."""
        train_df, test_df = DEFAULT_SPLIT.apply(self._book.read())
        training_set = TrainingSet(train_df)
        if not training_set.has_both_outcomes:
            return _RetrainingResult(training_set.n_rows)
        models = {"candidate": training_set.fit(build_classifier("logistic"))}
        if self._versions.holds("model"):
            models["serving"] = load_serving_model(self._spark, self._root)
        scored_df = union_all(
            model.score(test_df).withColumn("role", lit(role))
            for role, model in models.items()
        )
        auc = dict(
            exact_auc(scored_df, ["role"]).select("role", "auc").dropna().collect()
        )
        promoted = "serving" not in models or auc.get("candidate", 0) > auc.get(
            "serving", 0
        )
        if promoted:
            models["candidate"].save(self._spark, path)
        return _RetrainingResult(
            training_set.n_rows, auc.get("serving"), auc.get("candidate"), promoted
        )


def start_model_refresh(
    changes: DataFrame, job: StreamJob, book_path: str
) -> StreamingQuery:
    """Continuously retrain the default-risk model from the change feed; see `ModelRefresh`."""
    refresh = ModelRefresh(changes.sparkSession, book_path, job.root)
    refresh.open()
    return job.start(changes.writeStream.foreachBatch(refresh.take_in))


def read_decisions(spark: SparkSession, root: str) -> DataFrame:
    """Read one row per version with training details, both AUCs and the promotion decision."""
    return VersionStore(spark, root).appended("decision")


def load_serving_model(spark: SparkSession, root: str) -> DefaultModel:
    """Load the most recently promoted model."""
    return DefaultModel.load(spark, VersionStore(spark, root).latest_path("model"))
