"""Filter toxic documents using a convolutional classifier and per-language thresholds."""

import pickle
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    floor,
    least,
    lit,
    max_by,
    octet_length,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from lendlens.llm import text_cnn
from lendlens.llm.learning import get_consistent_labels, random_order
from lendlens.llm.rows import (
    ROW_KEY_COLUMNS,
    Batches,
    annotate,
    unique_column_name,
    map_batches,
    row_key,
    text_bytes,
)
from lendlens.operators.lookup import filter_by_id
from lendlens.operators.materialize import (
    checkpoint,
    materialize_as_parquet,
    create_local_dataframe,
)
from lendlens.operators.rows import union_all

DEFAULT_THRESHOLD = 0.5

# Candidate thresholds are multiples of 1 / 20.
_LEVELS = 20


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for training and threshold calibration.

    Attributes:
        max_rows, max_bytes: per-label limits on the random training sample, which is loaded into
            a single task.
        steps: the number of training batches.
        calibration_parts: one in this many labels is held out even if the sample is below its
            limits. These and all other unsampled labels are used to calibrate the thresholds.
        min_calibration_rows: the minimum held-out rows of each label per language. Languages with
            fewer use the default threshold.
    """

    max_rows: int = 4000
    max_bytes: int = 16 << 20
    steps: int = 300
    calibration_parts: int = 8
    min_calibration_rows: int = 20

    def calibrates(self) -> Column:
        """Return whether a document is reserved for calibration, regardless of the label count."""
        return pmod(xxhash64("doc_id"), lit(self.calibration_parts)) == 0


def _draw_sample(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> list[tuple]:
    """Sample training documents and return the `ROW_KEY_COLUMNS` values and label of each."""
    shuffled = labels.filter(~config.calibrates()).orderBy(xxhash64("doc_id"), "doc_id")
    sampled_labels = union_all(
        shuffled.filter(col("label") == label).limit(config.max_rows)
        for label in (0, 1)
    )
    doc_sizes = docs.select(
        *row_key(), "doc_id", octet_length(text_bytes()).alias("size")
    )
    labelled = checkpoint(
        doc_sizes.join(broadcast(sampled_labels), "doc_id").distinct()
    )
    sample_rows = []
    for label in (0, 1):
        remaining_bytes = config.max_bytes
        candidates = labelled.filter(col("label") == label).orderBy(random_order())
        for row in candidates.take(config.max_rows):
            if row["size"] <= remaining_bytes:
                remaining_bytes -= row["size"]
                sample_rows.append(
                    (row[ROW_KEY_COLUMNS[0]], row[ROW_KEY_COLUMNS[1]], label)
                )
    return sample_rows


def _fit_network(
    docs: DataFrame, sample_rows: list[tuple], steps: int
) -> text_cnn.TextCnn | None:
    """Train on the documents from `_draw_sample`. Return None if either class has no examples."""
    if len({label for *_, label in sample_rows}) < 2:
        return None
    sample_labels = create_local_dataframe(
        docs.sparkSession, sample_rows, "row_id long, row_digest long, label int"
    )
    texts = docs.select(*row_key(), text_bytes().alias("text"))
    sample = (
        texts.join(broadcast(sample_labels), ROW_KEY_COLUMNS)
        .dropDuplicates(ROW_KEY_COLUMNS)
        .repartition(1)
    )
    network_df = map_batches(sample, partial(_train, steps=steps), "network binary")
    ((pickled,),) = network_df.collect()
    return pickle.loads(pickled)


def _train(batches: Batches, steps: int) -> Batches:
    rows = sorted(tuple(row.values()) for batch in batches for row in batch.to_pylist())
    *_, texts, labels = zip(*rows, strict=True)
    yield pa.record_batch(
        {"network": [pickle.dumps(text_cnn.train(texts, labels, steps))]}
    )


def score_toxicity(docs: DataFrame, network: text_cnn.TextCnn | None) -> DataFrame:
    """Add a ``score`` in [0, 1] based only on the full text, or 0 if ``network`` is None."""
    if network is None:
        return docs.withColumn("score", lit(0.0))
    broadcast_network = docs.sparkSession.sparkContext.broadcast(network)
    return annotate(docs, partial(_scores, network=broadcast_network), "score double")


def _scores(texts: list[bytes], network: Broadcast) -> list[tuple[float]]:
    return list(zip(network.value.scores(texts).tolist(), strict=True))


def language_thresholds(examples: DataFrame, min_rows: int) -> DataFrame:
    """Return the ``threshold`` that maximizes F1 per ``lang``, given ``score`` and ``label``.

    Ties are broken by proximity to the default, then by the higher threshold. Null languages and
    languages with fewer than ``min_rows`` of either label are excluded.
    """
    grouped = examples.filter("lang IS NOT NULL").groupBy(
        "lang", "label", floor(col("score") * _LEVELS).alias("level")
    )
    grid = grouped.count().withColumn(
        "cut", explode(sequence(lit(1), lit(_LEVELS - 1)))
    )

    def count_if(condition: str) -> Column:
        return F.sum(when(expr(condition), col("count")).otherwise(0))

    f1 = try_divide(
        2 * count_if("label = 1 AND level >= cut"),
        count_if("label = 1") + count_if("level >= cut"),
    )
    has_min_rows = least(count_if("label = 0"), count_if("label = 1")) >= min_rows
    metrics = grid.groupBy("lang", "cut").agg(
        f1.alias("f1"), has_min_rows.alias("enough")
    )
    ranking_key = struct("f1", -F.abs(col("cut") - DEFAULT_THRESHOLD * _LEVELS), "cut")
    best_threshold = (max_by("cut", ranking_key) / _LEVELS).alias("threshold")
    return metrics.filter("enough").groupBy("lang").agg(best_threshold)


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier and a table of its rejection ``threshold`` per ``lang``."""

    network: text_cnn.TextCnn | None
    thresholds: DataFrame

    def screen(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the language's ``threshold`` and a ``rejected`` flag to each row.

        Null and empty texts are scored too. Scores at or above the threshold are rejected. Null
        and unknown languages use the default threshold. Spark broadcasts the materialized
        thresholds unless the table is very large, which avoids shuffling the documents.
        """
        lang_col = unique_column_name(docs, "_lang")
        threshold_col = unique_column_name(docs, "_threshold")
        scored = score_toxicity(docs, self.network)
        joined = scored.join(
            self.thresholds.toDF(lang_col, threshold_col),
            col("lang") == col(lang_col),
            "left",
        )
        threshold = coalesce(threshold_col, lit(DEFAULT_THRESHOLD))
        output_columns = {"threshold": threshold, "rejected": col("score") >= threshold}
        return joined.withColumns(output_columns).drop(lang_col, threshold_col)

    def drop_rejected(self, docs: DataFrame) -> DataFrame:
        """Return the documents that `screen` accepts, with their columns unchanged."""
        nested = docs.select("text", "lang", struct("*").alias("row"))
        return self.screen(nested).filter("NOT rejected").select("row.*")


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a toxicity model on documents and their ``(doc_id, toxic)`` labels.

    `language_thresholds` calibrates on all labels not used for training. Null and conflicting
    labels are ignored, and duplicate rows count once. If either class has no examples, no network
    is trained and the model scores every text 0.
    """
    docs, labels = _materialize_labelled_docs(
        docs, get_consistent_labels(labels, "toxic")
    )
    sample_rows = _draw_sample(docs, labels, config)
    network = _fit_network(docs, sample_rows, config.steps)
    train_ids = create_local_dataframe(
        docs.sparkSession, [(doc_id,) for doc_id, *_ in sample_rows], "doc_id long"
    )
    held_out = docs.join(broadcast(train_ids), "doc_id", "left_anti")
    examples = (
        score_toxicity(held_out, network).drop("text").distinct().join(labels, "doc_id")
    )
    thresholds = language_thresholds(examples, config.min_calibration_rows)
    return ToxicityModel(network, materialize_as_parquet(thresholds))


def _materialize_labelled_docs(
    docs: DataFrame, labels: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Materialize the labelled documents and their labels as Parquet.

    Documents are filtered by id only, so training and calibration share one scan of the corpus
    and never score unlabelled text.
    """
    matched_labels = materialize_as_parquet(
        labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    texts = docs.select("doc_id", "text", "lang")
    return (
        materialize_as_parquet(
            filter_by_id(texts, matched_labels.select("doc_id"), keep=True)
        ),
        matched_labels,
    )
