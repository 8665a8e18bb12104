"""Compare every query that has a SQL equivalent with DuckDB's result on the same tables."""

import pytest

from lendlens.plans import (
    book,
    book_sql,
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    loading,
    loading_sql,
    outputs,
    outputs_sql,
    portfolio,
    portfolio_sql,
    reports,
    reports_sql,
    similarity,
    similarity_sql,
    steps,
    steps_sql,
    streams,
    streams_sql,
)
from lendlens.session import run_in_parallel
from tests.comparing import assert_matches_sql
from tests.conftest import LARGE_DATA_SETTINGS

SQL_BY_QUERY = {
    reports.industry_ranking: reports_sql.INDUSTRY_RANKING,
    reports.amount_distribution: reports_sql.AMOUNT_DISTRIBUTION,
    reports.employer_share: reports_sql.EMPLOYER_SHARE,
    reports.borrower_interest: reports_sql.BORROWER_INTEREST,
    reports.tenured_borrowers: reports_sql.TENURED_BORROWERS,
    reports.tenured_status_share: reports_sql.TENURED_STATUS_SHARE,
    reports.report_batch: reports_sql.REPORT_BATCH,
    reports.portfolio_profile: reports_sql.PORTFOLIO_PROFILE,
    reports.employer_counts_sql: reports_sql.EMPLOYER_COUNTS,
    reports.adhoc_loan_sql: reports_sql.DEFAULTS_PER_PURPOSE_AND_TERM,
    reports.file_control_totals_sql: reports_sql.FILE_CONTROL_TOTALS,
    loading.load_positional_lines: loading_sql.LOADED_LINES,
    loading.quarantined_lines: loading_sql.QUARANTINED_LINES,
    loading.load_headered_csv: loading_sql.CSV_LOANS,
    loading.csv_header_check: loading_sql.HEADER_DIFFERENCES,
    loading.load_csv_by_header: loading_sql.LOANS_BY_HEADER,
    loading.infer_csv_schema: loading_sql.INFERRED_TYPES,
    loading.line_defect_report: loading_sql.LINE_DEFECTS,
    loading.reconcile_lines_with_loans: loading_sql.UNRECONCILED_LINES,
    loading.column_completeness: loading_sql.COLUMN_COMPLETENESS,
    loading.numeric_column_summary: loading_sql.NUMERIC_SUMMARY,
    loading.repeated_loan_audit: loading_sql.DUPLICATE_LOANS,
    portfolio.preview_rows: portfolio_sql.FIRST_ROWS,
    portfolio.segment_extract: portfolio_sql.SEGMENT,
    portfolio.default_rate_by_category: portfolio_sql.DEFAULT_RATES,
    portfolio.weight_of_evidence: portfolio_sql.WEIGHT_OF_EVIDENCE,
    portfolio.grade_amount_grid: portfolio_sql.GRADE_AMOUNT_GRID,
    portfolio.industry_employer_subtotals: portfolio_sql.SUBTOTALS,
    portfolio.borrower_interest_totals: portfolio_sql.BORROWER_TOTALS,
    portfolio.top_borrowers_by_industry: portfolio_sql.TOP_BORROWERS,
    portfolio.borrower_loan_history: portfolio_sql.LOAN_HISTORY,
    portfolio.issue_period_trend: portfolio_sql.PERIOD_TREND,
    portfolio.calendar_month_offsets: portfolio_sql.MONTH_OFFSETS,
    portfolio.portfolio_drift: portfolio_sql.DRIFT,
    portfolio.portfolio_cash_flows: portfolio_sql.MONTHLY_CASH_FLOWS,
    portfolio.frequent_borrowers: portfolio_sql.FREQUENT_BORROWERS,
    features.category_indexes: features_sql.CATEGORY_INDEXES,
    features.prepared_loans: features_sql.PREPARED_LOANS,
    features.encode_new_loans: features_sql.ENCODED_NEW_LOANS,
    features.feature_vectors: features_sql.FEATURE_VECTORS,
    features.standardized_features: features_sql.STANDARDIZED_FEATURES,
    features.weighted_train_test_split: features_sql.WEIGHTED_SPLIT,
    features.feature_correlations: features_sql.CORRELATIONS,
    features.best_gini_splits: features_sql.BEST_SPLITS,
    evaluation.confusion_matrix: evaluation_sql.CONFUSION_MATRIX,
    evaluation.classification_metrics: evaluation_sql.CLASSIFICATION_METRICS,
    evaluation.roc_auc: evaluation_sql.ROC_AUC,
    evaluation.roc_curve: evaluation_sql.ROC_CURVE,
    evaluation.scorecard_separation: evaluation_sql.KS_STATISTIC,
    evaluation.cost_optimal_threshold: evaluation_sql.MIN_COST_THRESHOLDS,
    evaluation.score_decile_lift: evaluation_sql.DECILE_LIFT,
    evaluation.score_calibration: evaluation_sql.CALIBRATION,
    evaluation.metrics_by_grade: evaluation_sql.METRICS_BY_GRADE,
    evaluation.scorecard_disagreement: evaluation_sql.DISAGREEMENT,
    similarity.vector_distance: similarity_sql.DISTANCES_TO_FIRST_PROFILE,
    similarity.nearest_profile: similarity_sql.NEAREST_PROFILES,
    similarity.unusable_profiles: similarity_sql.INVALID_PROFILES,
    similarity.profile_neighbours: similarity_sql.PROFILE_NEIGHBOURS,
    similarity.loan_clusters: similarity_sql.CLUSTERS,
    similarity.similar_past_loans: similarity_sql.NEAREST_PAST_LOANS,
    book.merge_loan_changes: book_sql.MERGED_BOOK,
    book.loan_version_history: book_sql.LOAN_VERSIONS,
    book.refresh_industry_counts: book_sql.INDUSTRY_MOVEMENTS,
    book.grade_migration: book_sql.GRADE_TRANSITIONS,
    book.export_loan_files: book_sql.UNCHANGED_BOOK,
    streams.stream_industry_ranking: reports_sql.INDUSTRY_RANKING,
    streams.stream_amount_distribution: streams_sql.AMOUNT_COUNTS,
    streams.stream_borrower_interest: streams_sql.INTEREST_PER_BORROWER,
    streams.stream_tenured_borrowers: reports_sql.TENURED_LINES,
    streams.stream_daily_employer_share: streams_sql.DAILY_ISSUES,
    streams.stream_current_grade_mix: streams_sql.CURRENT_GRADE_MIX,
    streams.stream_scorecard_metrics: streams_sql.MONTHLY_METRICS,
    outputs.saved_interest_records: reports_sql.BORROWER_INTEREST,
    outputs.saved_ranking_lines: outputs_sql.RANKING_LINES,
    outputs.saved_histogram_lines: outputs_sql.HISTOGRAM_LINES,
    outputs.saved_prepared_loans: features_sql.PREPARED_LOANS,
    steps.report_fields: steps_sql.REPORT_FIELDS,
    steps.interest_per_loan: steps_sql.INTEREST_PER_LOAN,
    steps.long_tenures: steps_sql.LONG_TENURES,
    steps.top_grade_defaults: steps_sql.TOP_GRADE_DEFAULTS,
    steps.lowest_band_loans: steps_sql.LOWEST_BAND_LOANS,
    steps.filled_loans: steps_sql.FILLED_LOANS,
    steps.occupation_totals: steps_sql.OCCUPATION_TOTALS,
    steps.occupation_counts: steps_sql.OCCUPATION_COUNTS,
    steps.label_coverage: steps_sql.LABEL_COVERAGE,
    steps.occupation_shares: steps_sql.OCCUPATION_SHARES,
    steps.bucket_counts: steps_sql.BUCKET_COUNTS,
    steps.grade_counts: steps_sql.GRADE_COUNTS,
    steps.band_counts: steps_sql.BAND_COUNTS,
    steps.occupation_ranking: steps_sql.OCCUPATION_RANKING,
    steps.folded_industries: steps_sql.LOWERCASED_INDUSTRIES,
    steps.amount_buckets: steps_sql.AMOUNT_BUCKETS,
    steps.amount_labels: steps_sql.AMOUNT_LABELS,
    steps.tenures: steps_sql.TENURES,
    steps.issue_periods: steps_sql.ISSUE_PERIODS,
    steps.indexed_loans: steps_sql.INDEXED_LOANS,
    steps.one_hot_loans: steps_sql.ONE_HOT_LOANS,
    steps.split_sides: steps_sql.SPLIT_ASSIGNMENTS,
    steps.training_weights: steps_sql.TRAINING_WEIGHTS,
}


@pytest.fixture(scope="module")
def sessions(spark, small_tables, odd_tables, empty_tables):
    """Map each dataset to its own session. The edge-case tables use the large-data settings."""
    large_data_session = spark.newSession()
    for name, value in LARGE_DATA_SETTINGS.items():
        large_data_session.conf.set(name, value)
    return {
        small_tables: spark,
        odd_tables: large_data_session,
        empty_tables: spark.newSession(),
    }


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_sql_on_typical_edge_case_and_empty_tables(
    spark, sessions, query
):
    def compare(tables):
        assert_matches_sql(query(sessions[tables], tables), SQL_BY_QUERY[query], tables)

    run_in_parallel(spark, compare, sessions)
