"""Queries that run the corpus operators with production settings on a directory of tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, sha2, size

from lendlens.llm.decontamination import flag_leaks
from lendlens.llm.learning import get_consistent_labels
from lendlens.llm.licenses import scan_licenses
from lendlens.llm.packing import tokenize_and_chunk, pack
from lendlens.llm.quality_classifier import score_quality
from lendlens.llm.quality_rules import apply_rules
from lendlens.llm.sharding import assign_shards
from lendlens.llm.simhash import near_duplicate_groups
from lendlens.llm.substring_dedup import remove_repeats
from lendlens.llm.tokenizing import tokenizer_file
from lendlens.llm.toxicity import ToxicityModel, fit_toxicity
from lendlens.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"


def _fold_id(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds


def is_quality_holdout() -> Column:
    """Flag the 25% of documents whose quality labels are held out from training."""
    return _fold_id(4).eqNullSafe(2)


def is_toxicity_holdout() -> Column:
    """Flag the 20% of documents whose toxicity labels are held out from training."""
    return _fold_id(5).eqNullSafe(0)


def _select_predictions(
    scored: DataFrame, is_holdout: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    extra_cols = scored.drop("doc_id", "score").columns
    return scored.select(
        "doc_id", is_holdout.alias("held_out"), "score", predicted, *extra_cols
    )


def sharded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Assign each document a lookup table slot and one of 256 shards."""
    return assign_shards(read_table(spark, tables, "documents"))


def simhash_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's SimHash and near-duplicate group, linked at Hamming distance <= 2."""
    return near_duplicate_groups(read_table(spark, tables, "documents"))


def packed_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Pack document chunks into 2,048-token sequences and return their positions and checksums."""
    chunks = tokenize_and_chunk(
        read_table(spark, tables, "documents"), tokenizer_file(TOKENIZER)
    )
    return pack(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Return the licenses mentioned in each document and their match positions."""
    scanned = scan_licenses(read_table(spark, tables, "documents"))
    return scanned.select("doc_id", "licenses", "license_matches")


def repeated_substrings(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize each document's duplicate 200-byte substrings and hash the remaining bytes."""
    return remove_repeats(read_table(spark, tables, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
        "spans",
    )


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's contamination flag and the benchmark items it contains."""
    docs, benchmark = (
        read_table(spark, tables, name) for name in ("documents", "benchmark")
    )
    return flag_leaks(docs, benchmark).select("doc_id", "contaminated", "leaks")


def rule_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's rule metrics, smoothed host failure rate and ``kept`` flag."""
    return apply_rules(read_table(spark, tables, "documents"))


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score each document's quality, training on the positive labels outside the holdout set."""
    labels = get_consistent_labels(
        read_table(spark, tables, "labels").filter(~is_quality_holdout()), "quality"
    )
    scored = score_quality(
        read_table(spark, tables, "documents"), labels.filter("label = 1")
    )
    return _select_predictions(scored, is_quality_holdout(), 0.7)


def train_toxicity_model(spark: SparkSession, tables: str) -> ToxicityModel:
    """Train the toxicity model on the labelled documents outside the holdout set."""
    labels = read_table(spark, tables, "labels").filter(~is_toxicity_holdout())
    return fit_toxicity(read_table(spark, tables, "documents"), labels)


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's toxicity score and whether its language's threshold rejects it."""
    screened = train_toxicity_model(spark, tables).screen(
        read_table(spark, tables, "documents")
    )
    scored = screened.select("doc_id", "score", "lang", "threshold", "rejected")
    return _select_predictions(scored, is_toxicity_holdout(), 0.5)
