"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

from lendlens.operators.materialize import create_local_dataframe

_SYLLABLES = [
    consonant + vowel
    for consonant in "bdfgklmnprst"
    for vowel in ("a", "e", "i", "o", "ü")
]

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "row_id ROW_DIGEST _row_id _measured _found _slot _salt row rest spans start content "
    "fingerprint component score label length host failed slot shard leaks licenses a.b"
).split()


def random_text(seed: int, n_words: int = 60) -> str:
    """Generate ``n_words`` random words, determined by the seed."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(words)


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text[, lang[, source]])`` rows."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    df = create_local_dataframe(
        spark, padded_rows, "doc_id long, text string, lang string, source string"
    )
    return df.withColumn("n_chars", length("text").cast("long")).coalesce(2)


def read_document_rows(spark: SparkSession, tables_dir: str) -> list[tuple]:
    """Collect ``(doc_id, text)`` rows from the documents table in ``tables_dir``."""
    return (
        spark.read.parquet(f"{tables_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add columns with conflicting names, which must not affect an operator's behavior."""
    return docs.withColumns({name: lit("mine") for name in CONFLICTING_COLUMN_NAMES})


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering null or duplicate IDs; null, blank or very long text; and duplicates."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r"),
        (4, "One"),
        (5, "Ünï 文字 😀 x\x00y <|endoftext|> ΟΔΟΣ é"),
        (6, random_text(6)),
        (6, random_text(6)),
        (7, random_text(7)),
        (7, random_text(70)),
        (None, random_text(8)),
        (None, random_text(80)),
        (None, None),
        (-(2**63), random_text(9, 50_000)),
    ]
