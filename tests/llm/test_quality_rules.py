"""Tests for document quality rules and host-level filtering, using synthetic hosts and text."""

import duckdb
import numpy as np
import pytest

from lendlens.llm import queries
from lendlens.llm.quality_rules import (
    apply_rules,
    estimate_beta_prior,
    drop_failures,
    measure,
)
from lendlens.llm.queries_sql import RULE_RESULTS_SQL
from lendlens.operators.materialize import create_local_dataframe
from tests.comparing import assert_rows
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    random_text,
    with_conflicting_columns,
)


def evaluate_rules_in_sql(docs_df) -> list[tuple]:
    connection = duckdb.connect()
    connection.register("documents", docs_df.toArrow())
    return connection.sql(RULE_RESULTS_SQL).fetchall()


@pytest.mark.parametrize(
    "text, expected",
    [
        ("", (0, 0, 0, 0, 0)),
        ("ä😀 x <b>#\x0b|", (3, 9, 4, 0, 0)),
        ("a\n \na\n \na \na\r\na", (5, 5, 0, 2, 0)),
        ("a " * 8, (8, 8, 0, 0, 0)),
        ("a " * 9, (9, 9, 0, 0, 9)),
        ("1 2 3 4 5 6 7 8 9 x 1 2 3 4 5 6 7 8\n9 y", (20, 20, 0, 0, 18)),
    ],
)
def test_metrics_match_hand_computed_values(text, expected):
    assert measure(text.encode()) == expected


def test_recovers_beta_prior_from_simulated_hosts(spark):
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(1, 200, 5000)
    host_stats = zip(
        doc_counts.tolist(),
        rng.binomial(doc_counts, rng.beta(2, 8, 5000)).tolist(),
        strict=True,
    )
    prior = estimate_beta_prior(
        create_local_dataframe(spark, host_stats, "n_docs long, n_failed long")
    )
    assert prior == pytest.approx((2, 8), rel=0.1)


def test_rejects_low_quality_host_only_with_sufficient_sample_size(spark):
    counts_by_source = {
        f"https://site{n}.example/page": (19 - n % 3, 1 + n % 3) for n in range(30)
    }
    counts_by_source |= {
        "http://WWW.Spam.example:80/a": (2, 20),
        "spam.example": (2, 20),
    }
    counts_by_source |= {"tiny.example": (1, 2), None: (1, 30)}
    rows = [
        (len(text), text, "en", source)
        for source, (n_passing, n_failing) in counts_by_source.items()
        for text in [random_text(1)] * n_passing + ["too short"] * n_failing
    ]
    docs_df = make_documents_df(spark, rows)
    result_df = apply_rules(docs_df)
    assert_rows(result_df, evaluate_rules_in_sql(docs_df))
    passing_df = result_df.filter(
        "NOT failed AND NOT coalesce(host LIKE 'site%', false)"
    )
    expected = [("spam.example", False), ("tiny.example", True), (None, True)]
    assert_rows(passing_df.select("host", "kept").distinct(), expected)


def test_values_at_threshold_pass(spark):
    block = random_text(1, 15)
    passing_texts = [
        random_text(2, 20),
        f"{block} {random_text(3, 70)} {block}",
        random_text(4, 20) + "##",
    ]
    failing_texts = [
        random_text(2, 19),
        f"{block} {random_text(3, 69)} {block}",
        random_text(4, 20) + "###",
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, enumerate(passing_texts + failing_texts))
    )
    filtered_df = drop_failures(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert_rows(filtered_df.select("text"), zip(passing_texts))


@pytest.mark.parametrize(
    "rows",
    [[], [(*row, None, "one") for row in make_edge_case_rows()], make_edge_case_rows()],
)
def test_empty_input_and_edge_case_rows_match_reference_sql(spark, rows):
    docs_df = make_documents_df(spark, rows)
    assert_rows(
        apply_rules(with_conflicting_columns(docs_df)), evaluate_rules_in_sql(docs_df)
    )


def test_query_matches_reference_sql(spark, medium_tables, as_if_large):
    docs_df = spark.read.parquet(f"{medium_tables}/documents.parquet")
    assert_rows(
        queries.rule_verdicts(spark, medium_tables), evaluate_rules_in_sql(docs_df)
    )
