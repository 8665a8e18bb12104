"""Tests for positive-unlabelled (PU) learning, using synthetic clean and corrupted text."""

import numpy as np
import pytest

from lendlens.llm import pu_learning, queries
from lendlens.llm.learning import sigmoid
from lendlens.llm.quality_classifier import fit_quality, score_quality
from lendlens.operators.materialize import create_local_dataframe
from tests.comparing import assert_rows, pairwise_auc
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    random_text,
    with_conflicting_columns,
)


def make_point_cluster(seed: int, mean: float, count: int) -> np.ndarray:
    points = np.random.default_rng(seed).normal(mean, 0.5, (count, 3))
    return np.column_stack([points, np.ones(count)])


def make_mixed_quality_rows() -> list[tuple]:
    """Return document rows in which every fourth text is corrupted with symbols."""
    return [
        (i, random_text(i) if i % 4 else random_text(i).replace(" ", " ### "))
        for i in range(100, 700)
    ]


def make_trusted_ids_df(spark):
    return create_local_dataframe(
        spark, [(None,), *zip(range(101, 700, 2)), (101,)], "doc_id long"
    )


@pytest.mark.parametrize("prior", [0.3, 0.8])
def test_learns_prior_and_decision_boundary_without_negative_labels(prior):
    x_pos = make_point_cluster(1, 1, round(4000 * prior))
    x_neg = make_point_cluster(2, -1, round(4000 * (1 - prior)))
    positives = make_point_cluster(3, 1, 1000)
    unlabelled = np.vstack([x_pos, x_neg])
    estimated_prior = pu_learning.estimate_prior(positives, unlabelled)
    assert estimated_prior == pytest.approx(prior, abs=0.03)
    weights = pu_learning.fit(positives, unlabelled, estimated_prior)
    assert (x_pos @ weights > 0).mean() > 0.97 and (x_neg @ weights < 0).mean() > 0.97


def test_negative_class_risk_is_unbiased_and_stays_non_negative():
    x_pos = make_point_cluster(1, 1, 300)
    x_neg = make_point_cluster(2, -1, 100)
    weights = np.array([1.0, -2, 0.5, 0])
    _, (estimated_risk, _) = pu_learning.compute_pu_risks(
        weights, x_pos, np.vstack([x_pos, x_neg]), 0.75
    )
    assert estimated_risk == pytest.approx(0.25 * sigmoid(x_neg @ weights).mean())

    positives, unlabelled = np.random.default_rng(0).normal(size=(2, 20, 200))
    weights = pu_learning.fit(positives, unlabelled, 0.5)
    assert (
        pu_learning.compute_pu_risks(weights, positives, unlabelled, 0.5)[1][0] > -0.05
    )


def test_scores_edge_case_rows_and_is_consistent_across_partitions(spark):
    rows = make_edge_case_rows() + make_mixed_quality_rows()
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    scored_rows = score_quality(
        docs_df, make_trusted_ids_df(spark), part_rows=250
    ).collect()
    assert len(scored_rows) == len(rows) and scored_rows[0].prior == pytest.approx(
        0.75, abs=0.06
    )
    assert all(0 <= row.score <= 1 for row in scored_rows)
    assert [row.score for row in scored_rows if row.doc_id in (1, 2, 3)] == [0, 0, 0]
    assert len({row.score for row in scored_rows if row.doc_id == 6}) == 1
    mixed_quality_rows = [row for row in scored_rows if (row.doc_id or 0) >= 100]
    assert all(
        (row.score >= 0.7) == (row.doc_id % 4 != 0) for row in mixed_quality_rows
    )


def test_model_is_independent_of_partitioning_and_scores_unseen_documents(spark):
    model = fit_quality(
        make_documents_df(spark, make_mixed_quality_rows()), make_trusted_ids_df(spark)
    )
    assert model == fit_quality(
        make_documents_df(spark, make_mixed_quality_rows()).repartition(5),
        make_trusted_ids_df(spark),
    )
    scored_df = model.apply(
        make_documents_df(
            spark, [(1, random_text(1)), (2, random_text(2).replace(" ", " $$$ "))]
        )
    )
    assert_rows(scored_df.selectExpr("doc_id", "score >= 0.7"), [(1, True), (2, False)])


def test_handles_empty_input_and_no_trusted_documents(spark):
    assert_rows(
        score_quality(make_documents_df(spark, []), make_trusted_ids_df(spark)), []
    )
    scored_df = score_quality(
        make_documents_df(spark, [(1, "some words"), (2, None)]),
        make_trusted_ids_df(spark),
    )
    assert_rows(scored_df, [(1, 0.5, None), (2, 0.0, None)])


def test_query_is_accurate_on_held_out_labels(spark, medium_tables):
    labels_df = spark.read.parquet(f"{medium_tables}/labels.parquet")
    held_out_df = (
        queries.quality_scores(spark, medium_tables)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    rows = held_out_df.select("score", "quality", "predicted").collect()
    assert pairwise_auc(row[:2] for row in rows) > 0.97
    assert np.mean([row.predicted == row.quality for row in rows]) > 0.95
