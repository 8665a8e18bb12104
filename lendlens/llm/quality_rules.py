"""Rule-based quality filters for individual documents and their source hosts."""

from collections import Counter
from dataclasses import dataclass
from itertools import islice

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    lower,
    nullif,
    regexp_extract,
    trim,
)

from lendlens.llm.rows import ROW_KEY_COLUMNS, annotate, row_key, anti_join_on_row_key
from lendlens.operators.lookup import salted_join
from lendlens.operators.materialize import checkpoint, materialize_as_parquet

_REPEAT_WORDS = 8
_SYMBOLS = b"#*$%&|<>"
# ASCII whitespace and UTF-8 continuation bytes.
_UNCOUNTED_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))

METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# Bounds on the prior strength, as a pseudo-count of documents.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 1000.0


@dataclass(frozen=True)
class RuleThresholds:
    """Thresholds for documents (word count and percentages) and for a host's failure rate."""

    min_words: int = 20
    max_repeat_percent: int = 30
    max_symbol_percent: int = 10
    max_host_failure_rate: float = 0.5

    def base_failed(self) -> Column:
        """Flag documents with too few words, or too many words in repeated n-grams."""
        is_repetitive = 100 * col("n_repeat_words") > self.max_repeat_percent * col(
            "n_words"
        )
        return (col("n_words") < self.min_words) | is_repetitive

    def failed(self) -> Column:
        """Flag documents that fail a base rule or exceed the maximum symbol-to-word ratio."""
        exceeds_symbol_ratio = 100 * col("n_symbols") > self.max_symbol_percent * col(
            "n_words"
        )
        return self.base_failed() | exceeds_symbol_ratio


def measure(text: bytes) -> tuple[int, int, int, int, int]:
    """Compute the `METRIC_COLUMNS` of a UTF-8 text, splitting words on ASCII whitespace.

    The metrics count words, code points in words, ``#*$%&|<>`` symbols, non-blank lines that
    duplicate an earlier line, and words covered by any word 8-gram that occurs more than once.
    """
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text.translate(None, _UNCOUNTED_BYTES)),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    shifted = [islice(words, shift, None) for shift in range(_REPEAT_WORDS)]
    ngrams = list(zip(*shifted, strict=False))
    counts = Counter(ngrams)
    if len(counts) == len(ngrams):
        return 0
    starts = [start for start, ngram in enumerate(ngrams) if counts[ngram] > 1]
    return _REPEAT_WORDS + int(np.minimum(np.diff(starts), _REPEAT_WORDS).sum())


def _measure_texts(texts: list[bytes]) -> list[tuple]:
    return list(map(measure, texts))


def estimate_beta_prior(host_counts: DataFrame) -> tuple[float, float]:
    """Estimate the failure rate prior ``(alpha, beta)`` from per-host ``n_failed`` and ``n_docs``.

    Uses the method of moments for a beta-binomial with unequal group sizes (Kleinman, 1973). The
    more the hosts vary beyond sampling noise, the weaker the prior. Falls back to the strongest
    prior if the hosts are too few or too small to show overdispersion.
    """
    size = col("n_docs").cast("double")
    failures = col("n_failed").cast("double")
    n_hosts, n_docs, n_failed, sum_sq_sizes, weighted_sum_sq_rates = host_counts.agg(
        count("*"),
        F.sum(size),
        F.sum(failures),
        F.sum(size * size),
        F.sum(failures * failures / size),
    ).first()
    mean = n_failed / n_docs if n_hosts else 0.0
    prior_strength = _STRONGEST_PRIOR
    if 0 < mean < 1 and 1 < n_hosts < n_docs:
        chi_squared = (weighted_sum_sq_rates - n_failed * mean) / (mean * (1 - mean))
        correlation = (chi_squared - (n_hosts - 1)) / (
            n_docs - sum_sq_sizes / n_docs - (n_hosts - 1)
        )
        if correlation > 0:
            prior_strength = min(
                max(1 / correlation - 1, _WEAKEST_PRIOR), _STRONGEST_PRIOR
            )
    return mean * prior_strength, (1 - mean) * prior_strength


def evaluate_hosts(
    doc_results: DataFrame, rules: RuleThresholds = RuleThresholds()
) -> DataFrame:
    """Aggregate ``failed`` flags into counts, a smoothed rate and a rejection flag per ``host``.

    The failure rate is the posterior mean under `estimate_beta_prior`, so a small host is not
    rejected over a few bad documents. A host is rejected if its rate exceeds both the threshold
    and the overall rate across hosts. Rows with a null host are excluded.
    """
    aggregations = [count("*").alias("n_docs"), count_if("failed").alias("n_failed")]
    host_counts = checkpoint(
        doc_results.filter("host IS NOT NULL").groupBy("host").agg(*aggregations)
    )
    alpha, beta = estimate_beta_prior(host_counts)
    rate = (col("n_failed") + alpha) / (col("n_docs") + alpha + beta)
    threshold = max(rules.max_host_failure_rate, alpha / (alpha + beta))
    return host_counts.withColumns(
        {"host_failure_rate": rate, "host_rejected": F.round(rate - threshold, 12) > 0}
    )


def extract_host(source: Column) -> Column:
    """Extract the lowercase host from a URL or hostname, without ``www.``; null if absent."""
    pattern = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?([^/:?#]*)"
    return nullif(regexp_extract(lower(trim(source)), pattern, 1), lit(""))


def _evaluate_documents(
    docs: DataFrame, source_col: str, rules: RuleThresholds
) -> DataFrame:
    with_host = docs.select(
        "doc_id", "text", extract_host(col(source_col)).alias("host")
    )
    metrics = annotate(
        with_host, _measure_texts, ", ".join(f"{name} long" for name in METRIC_COLUMNS)
    )
    doc_results = materialize_as_parquet(
        metrics.select(*row_key(), "doc_id", *METRIC_COLUMNS, "host")
    )
    doc_results = doc_results.withColumns(
        {"base_failed": rules.base_failed(), "failed": rules.failed()}
    )
    joined = salted_join(
        doc_results,
        evaluate_hosts(doc_results, rules),
        ["host"],
        spread_by=ROW_KEY_COLUMNS,
    )
    joined = joined.fillna(False, ["host_rejected"])
    return joined.withColumn("kept", ~col("failed") & ~col("host_rejected"))


def apply_rules(
    docs: DataFrame,
    source_col: str = "source",
    rules: RuleThresholds = RuleThresholds(),
) -> DataFrame:
    """Return each row's ``doc_id``, `METRIC_COLUMNS` and rule results.

    ``source_col`` names a column of URLs or hosts. A document is ``kept`` unless it ``failed`` a
    rule or `evaluate_hosts` rejects its host. A value exactly at a threshold passes. A null or
    empty text has no words and so fails. A document without a host skips the host check, and
    duplicate rows are each counted. No text is shuffled.
    """
    result_cols = [
        "base_failed",
        "kept",
        "failed",
        "host",
        "host_failure_rate",
        "host_rejected",
    ]
    return _evaluate_documents(docs, source_col, rules).select(
        "doc_id", *METRIC_COLUMNS, *result_cols
    )


def drop_failures(
    docs: DataFrame,
    source_col: str = "source",
    rules: RuleThresholds = RuleThresholds(),
) -> DataFrame:
    """Drop the documents that `apply_rules` rejects, and any rows with the same id and text."""
    return anti_join_on_row_key(
        docs, _evaluate_documents(docs, source_col, rules).filter("NOT kept")
    )
