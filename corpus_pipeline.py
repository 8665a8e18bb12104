"""Five-stage pipeline that converts raw documents into packed training sequences.

    python corpus_pipeline.py TABLES OUTPUT

``TABLES`` is a directory containing the ``documents``, ``labels`` and ``benchmark`` tables. Each
stage consumes the full output of the previous one, and all but the last preserve the input columns.
Every stage accepts null ids and texts, duplicate rows, extra columns and empty tables.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from lendlens.llm.decontamination import drop_leaks
from lendlens.llm.packing import tokenize_and_chunk, pack
from lendlens.llm.queries import TOKENIZER, train_toxicity_model
from lendlens.llm.simhash import drop_near_duplicates
from lendlens.llm.substring_dedup import drop_repeats
from lendlens.llm.tokenizing import tokenizer_file
from lendlens.operators.materialize import materialize_as_parquet
from lendlens.session import build_session
from lendlens.sources.folders import validate_output_path
from lendlens.sources.tables import read_table, write_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above the threshold for their language.

    The classifier is trained on the labelled documents in ``sf_dir``. Nothing is dropped unless
    the labels include both classes. Null text is scored as an empty string.
    """
    return train_toxicity_model(spark, sf_dir).drop_rejected(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each SimHash cluster.

    Null and empty texts form a single cluster. Exact duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs, shingle_words=3, distance=2)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every duplicated 200-byte substring and recompute ``n_chars``.

    Documents left empty are dropped. Null texts and texts under 200 bytes are unchanged.
    """
    return drop_repeats(docs, width=200).withColumn(
        "n_chars", length("text").cast("long")
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts never match."""
    return drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk, with its token ``ids`` and position in a 2,048-token sequence.

    Null or empty text produces a single chunk containing the end-of-document token id.
    """
    packed = pack(tokenize_and_chunk(docs, tokenizer_file(TOKENIZER)))
    return packed.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline and write the packed chunks as Parquet."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="the folder of documents, labels and benchmark")
    parser.add_argument("output", help="the folder to write, which must not exist")
    args = parser.parse_args()
    spark = build_session()
    validate_output_path(spark, args.output)
    write_table(run(spark, args.tables), args.output)


if __name__ == "__main__":
    main()
