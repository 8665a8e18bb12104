"""Tests for the loan default models: held-out performance and independent checks of their output."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import expr, spark_partition_id

from lendlens.cli import main
from lendlens.features.encoding import prepare_loans, get_slot_source_columns
from lendlens.features.split import DEFAULT_WEIGHTS
from lendlens.models.classifiers import KINDS, build_classifier
from lendlens.models.reasons import compute_risk_reasons
from lendlens.models.scoring import DefaultModel
from lendlens.models.training import TrainingSet, fit_weighted
from lendlens.plans import features_sql, loading_sql, models
from lendlens.plans.shared_sql import IS_TRAIN, ISSUE_DAY, filled
from lendlens.schema import INPUT_COLUMNS, NUMERIC_INPUTS
from lendlens.sources.tables import read_table, table_path
from tests.comparing import assert_rows, connect_duckdb, pairwise_auc
from tests.samples import (
    HEADER,
    make_df,
    make_loan_line,
    loan,
    write_parquet,
    write_tables,
    write_text,
)

LABELLED_LOANS_SQL = "(SELECT * FROM loans WHERE is_default IN (0, 1))"


def run_sql(tables, sql):
    return connect_duckdb(tables).sql(sql).fetchall()


def get_split_sizes(tables, relation="loans"):
    sql = f"""
        SELECT count(*) FILTER ({IS_TRAIN}), count(*) FILTER (NOT {IS_TRAIN}),
               count(*) FILTER (NOT {IS_TRAIN} AND is_default = 1)
        FROM {relation} WHERE is_default IN (0, 1)"""
    return run_sql(tables, sql)[0]


@pytest.mark.parametrize(
    ("query", "cutoff", "min_auc", "min_recall"),
    [
        (models.logistic_default_scores, 0.5, 0.8, 0.5),
        (models.svm_default_scores, 0, 0.8, 0.5),
        (models.tree_default_scores, 0.5, 0.8, 0.45),
        (models.forest_default_scores, 0.5, 0.8, 0.35),
    ],
)
def test_held_out_scores_meet_min_auc_and_recall(
    spark, medium_tables, query, cutoff, min_auc, min_recall
):
    rows = query(spark, medium_tables).collect()
    held_out_sql = (
        f"SELECT loan_id, is_default FROM {LABELLED_LOANS_SQL} WHERE NOT {IS_TRAIN}"
    )
    assert sorted(row[:2] for row in rows) == sorted(
        run_sql(medium_tables, held_out_sql)
    )
    assert all(prediction == (score > cutoff) for _, _, score, prediction in rows)
    assert pairwise_auc((score, label) for _, label, score, _ in rows) > min_auc
    assert np.mean([row.prediction for row in rows if row.is_default]) > min_recall


def test_forest_is_independent_of_input_partitioning_and_parallelism(
    spark, small_tables, monkeypatch
):
    loans = read_table(spark, small_tables, "loans")

    def fit_and_score(train_df, parallelism):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", parallelism)
        model = TrainingSet(train_df, partitions=3).fit(build_classifier("forest"))
        return model.score(loans).select("loan_id", "score")

    assert_rows(
        fit_and_score(loans.repartition(5), 1000), fit_and_score(loans, 1).collect()
    )


def test_training_set_keeps_duplicates_and_spreads_them_across_partitions(spark):
    duplicates = make_df(spark, [loan(1)]).withColumn(
        "copy", expr("explode(sequence(1, 40500))")
    )
    vectors = TrainingSet(duplicates, partitions=4).vectors
    partition_sizes = [
        n for _, n in vectors.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 40_500 and max(partition_sizes) < 20_000


@pytest.mark.parametrize(
    ("kind", "settings"),
    [
        (
            "logistic",
            {
                "maxIter": 10,
                "regParam": 0.01,
                "elasticNetParam": 0.8,
                "fitIntercept": 1,
            },
        ),
        ("svm", {"maxIter": 100, "regParam": 0}),
        ("tree", {"impurity": "gini", "maxDepth": 5, "maxBins": 32}),
        ("forest", {"numTrees": 50, "impurity": "gini", "maxDepth": 5, "maxBins": 700}),
    ],
)
def test_classifiers_use_documented_hyperparameters(spark, kind, settings):
    assert {
        name: build_classifier(kind).getOrDefault(name) for name in settings
    } == settings


def make_predictive_loan_values(count: int = 400) -> list[dict]:
    """Generate loan values whose risk rises with interest and falls with tenure. f0 is noise."""
    rng = np.random.default_rng(0)
    return [
        {
            "interest": 12 + 3 * rate,
            "work_year": f"{years} years",
            "f0": noise,
            "is_default": int(rate - (years - 5) / 2 + 0.3 * label_noise > 0),
        }
        for (rate, noise, label_noise), years in zip(
            rng.normal(size=(count, 3)).tolist(), rng.integers(2, 9, count), strict=True
        )
    ]


@pytest.mark.parametrize(
    "query",
    [
        models.fitted_logistic,
        models.fitted_svm,
        models.fitted_tree,
        models.fitted_forest,
    ],
)
def test_fitted_model_attributes_known_signal_to_correct_features(
    spark, tmp_path, query
):
    loans = [
        loan(loan_id, **values)
        for loan_id, values in enumerate(make_predictive_loan_values())
    ]
    rows = sorted(query(spark, write_tables(tmp_path, {"loans": loans})).collect())
    assert [row.slot for row in rows] == list(range(38))
    interest = rows[2]
    tenure = rows[7]
    noise = rows[32]
    assert [row.column_name for row in (interest, tenure, noise)] == [
        "interest",
        "work_year",
        "f0",
    ]
    assert all(row.effect == 0 for row in rows if row not in (interest, tenure, noise))
    assert min(interest.effect, abs(tenure.effect)) > 3 * abs(noise.effect)
    if query in (models.fitted_logistic, models.fitted_svm):
        assert tenure.effect < 0
    else:
        assert sum(row.effect for row in rows) == pytest.approx(1)


def test_logistic_fit_uses_sparse_vectors_and_matches_standardized_fit(
    spark, monkeypatch
):
    records = [
        {"industry": "ABCDEFGH"[n % 8], **values}
        for n, values in enumerate(make_predictive_loan_values())
    ]
    training_set = TrainingSet(
        make_df(spark, [loan(n, **values) for n, values in enumerate(records)])
    )
    captured_vectors = []

    def spy_fit_weighted(estimator, vectors, features_col, weights):
        captured_vectors.append(vectors.first()[features_col])
        return fit_weighted(estimator, vectors, features_col, weights)

    monkeypatch.setattr("lendlens.models.training.fit_weighted", spy_fit_weighted)
    fitted = training_set.fit(build_classifier("logistic")).fitted
    assert len(captured_vectors[0].values) <= len(captured_vectors[0]) - 7
    standardized = training_set.scaler.transform(training_set.vectors)
    expected = fit_weighted(
        build_classifier("logistic"), standardized, "scaled", DEFAULT_WEIGHTS
    )
    assert fitted.coefficients.toArray() == pytest.approx(
        expected.coefficients.toArray(), abs=1e-9
    )


def test_parquet_csv_and_prepared_inputs_train_equivalent_models(spark, tmp_path):
    records = [
        {"industry": "AAB"[n % 3], **values}
        for n, values in enumerate(make_predictive_loan_values())
    ]
    parquet_path = write_parquet(
        tmp_path / "book", [loan(n, **values) for n, values in enumerate(records)]
    )
    csv_path = write_text(
        tmp_path / "csv",
        [HEADER, *(make_loan_line(n, **values) for n, values in enumerate(records))],
    )
    assert (
        main(
            [
                "prepare-loans",
                csv_path,
                f"{tmp_path}/prepared",
                "--form",
                "positional-csv",
            ]
        )
        == 0
    )
    scores = []
    for input_format, path in {
        "parquet": parquet_path,
        "csv": csv_path,
        "prepared": f"{tmp_path}/prepared",
    }.items():
        assert (
            main(
                [
                    "train",
                    path,
                    f"{tmp_path}/{input_format}-model",
                    "--form",
                    input_format,
                ]
            )
            == 0
        )
        model = DefaultModel.load(spark, f"{tmp_path}/{input_format}-model")
        scores.append(
            model.score(spark.read.parquet(parquet_path)).select("loan_id", "score")
        )
    for actual in scores[1:]:
        assert_rows(actual, scores[0].collect(), tolerance=1e-6)
    assert (
        main(
            ["train-from-prepared", f"{tmp_path}/prepared", "--output", f"{tmp_path}/o"]
        )
        == 0
    )
    assert (
        pairwise_auc(
            spark.read.parquet(f"{tmp_path}/o")["score", "is_default"].collect()
        )
        > 0.9
    )


def test_train_from_prepared_scores_held_out_loans(spark, medium_tables):
    rows = models.train_from_prepared(spark, medium_tables).collect()
    held_out_sql = f"""
        WITH loans AS (SELECT * FROM ({loading_sql.CSV_LOANS}) WHERE loan_id IS NOT NULL)
        SELECT loan_id, is_default, work_year, issue_date, industry_index
        FROM ({features_sql.PREPARED_LOANS}) WHERE is_default IN (0, 1) AND NOT {IS_TRAIN}"""
    assert Counter(row[:5] for row in rows) == Counter(
        run_sql(medium_tables, held_out_sql)
    )
    assert all(row.prediction == (row.probability > 0.5) for row in rows)
    assert pairwise_auc((row.probability, row.is_default) for row in rows) > 0.78


def test_load_rejects_model_with_different_feature_layout(
    spark, small_tables, tmp_path, monkeypatch
):
    model = TrainingSet(read_table(spark, small_tables, "loans")).fit(
        build_classifier("logistic")
    )
    model.save(spark, f"{tmp_path}/model")
    monkeypatch.setattr("lendlens.features.encoding.INPUT_COLUMNS", INPUT_COLUMNS[::-1])
    with pytest.raises(ValueError, match="train it again"):
        DefaultModel.load(spark, f"{tmp_path}/model")


def test_upweighting_defaults_increases_recall_for_every_model(spark, medium_tables):
    rows = models.class_weighting_comparison(spark, medium_tables).collect()
    recall = {(row.model, row.weighting): row.recall for row in rows}
    assert len(recall) == 12
    assert all(recall[kind, "0.8/0.2"] > recall[kind, "none"] for kind in KINDS)
    for row in rows:
        assert (row.n_train, row.n_test, row.test_defaults) == get_split_sizes(
            medium_tables
        )
        assert row.tp + row.fn == row.test_defaults == row.n_test - row.tn - row.fp
        assert row.auc > 0.8


def test_compare_models_evaluates_all_classifiers_from_csv(
    spark, medium_tables, tmp_path
):
    lines = run_sql(medium_tables, "SELECT line FROM loan_csv_lines")
    csv_path = write_text(tmp_path / "loans.csv", (line for (line,) in lines))
    assert (
        main(
            ["compare-models", csv_path, "--seed", "42", "--output", f"{tmp_path}/out"]
        )
        == 0
    )
    rows = spark.read.parquet(f"{tmp_path}/out").collect()
    assert sorted(row.model for row in rows) == sorted(KINDS)
    split_sizes = get_split_sizes(medium_tables, f"({loading_sql.CSV_LOANS})")
    assert all(row[1:4] == split_sizes and row.auc > 0.75 for row in rows)


def test_saved_model_scores_match_in_memory_model(
    spark, small_tables, odd_tables, tmp_path
):
    loans_path = table_path(small_tables, "loans")
    new_loans_path = table_path(odd_tables, "new_loans")
    assert main(["train", loans_path, f"{tmp_path}/model", "--kind", "tree"]) == 0
    assert (
        main(["score", new_loans_path, f"{tmp_path}/model", f"{tmp_path}/scores"]) == 0
    )
    in_memory_model = TrainingSet(spark.read.parquet(loans_path)).fit(
        build_classifier("tree")
    )
    expected = in_memory_model.score(spark.read.parquet(new_loans_path)).dropna(
        subset="score"
    )
    scores = spark.read.parquet(f"{tmp_path}/scores")
    assert_rows(
        scores, expected.select("loan_id", "user_id", "score", "prediction").collect()
    )
    assert DefaultModel.load(spark, f"{tmp_path}/model").score_name == "probability"


def test_new_loan_scores_are_close_to_converged_model(spark, medium_tables):
    training_set = TrainingSet(read_table(spark, medium_tables, "loans"))
    converged_model = training_set.fit(
        build_classifier("logistic", maxIter=500, tol=1e-9)
    )
    expected = converged_model.score(read_table(spark, medium_tables, "new_loans"))
    actual = models.score_new_loans(spark, medium_tables).select(
        "loan_id", "probability"
    )
    assert_rows(actual, expected.select("loan_id", "score").collect(), tolerance=0.05)


def test_per_grade_models_meet_min_auc_overall_and_within_large_grades(
    spark, large_tables
):
    rows = models.per_grade_models(spark, large_tables).collect()
    large_grades_sql = f"SELECT class FROM {LABELLED_LOANS_SQL} WHERE {IS_TRAIN} GROUP BY 1 HAVING count(*) >= 5000"
    large_grades = run_sql(large_tables, large_grades_sql)
    assert large_grades
    for grades in [tuple("ABCDEFG"), *large_grades]:
        scores_and_labels = [
            (row.probability, row.is_default) for row in rows if row["class"] in grades
        ]
        assert pairwise_auc(scores_and_labels) > 0.75


def test_grid_search_reports_test_auc_only_for_best_params(spark, medium_tables):
    rows = models.logistic_grid_search(spark, medium_tables).collect()
    (best,) = [row for row in rows if row.is_best]
    assert len(rows) == 6 and best.n_train == get_split_sizes(medium_tables)[0]
    assert best.mean_auc == max(row.mean_auc for row in rows) > 0.8
    assert [row.test_auc for row in rows if row.test_auc is not None] == [best.test_auc]
    assert best.test_auc > 0.8


def test_grid_search_falls_back_to_strongest_regularization_without_auc(
    spark, empty_tables
):
    best = models.logistic_grid_search(spark, empty_tables).filter("is_best")
    assert_rows(best, [(0.1, 0.8, 0, None, True, None)])


def test_backtest_trains_on_earlier_years_only(spark, medium_tables):
    yearly_counts_sql = f"SELECT year({ISSUE_DAY}) AS y, count(*) FROM {LABELLED_LOANS_SQL} WHERE y > 0 GROUP BY y"
    counts_by_year = dict(run_sql(medium_tables, yearly_counts_sql))
    rows = sorted(models.out_of_time_backtest(spark, medium_tables).collect())
    assert [row.test_year for row in rows] == sorted(counts_by_year)[-3:]
    for row in rows:
        assert row.n_train == sum(
            n for year, n in counts_by_year.items() if year < row.test_year
        )
        assert row.n_test == counts_by_year[row.test_year] and row.auc > 0.8


def test_importances_sum_to_one_and_rank_best_split_feature_in_top_five(
    spark, medium_tables
):
    rows = (
        models.forest_feature_importance(spark, medium_tables)
        .orderBy("position")
        .collect()
    )
    importance = {row.column_name: row.importance for row in rows}
    assert list(importance) == sorted(
        INPUT_COLUMNS, key=lambda name: (-importance[name], name)
    )
    assert (
        sum(importance.values()) == pytest.approx(1) and importance["policy_code"] == 0
    )
    best_split_sql = (
        f"SELECT arg_max(column_name, gain) FROM ({features_sql.BEST_SPLITS})"
    )
    assert run_sql(medium_tables, best_split_sql)[0][0] in list(importance)[:5]


def test_risk_reasons_are_top_positive_log_odds_contributions(
    spark, small_tables, odd_tables
):
    model = TrainingSet(read_table(spark, small_tables, "loans")).fit(
        build_classifier("logistic")
    )
    applicants = read_table(spark, odd_tables, "new_loans")
    expected = []
    for row in model.with_inputs(applicants).collect():
        contributions = row.scaled.toArray() * model.fitted.coefficients.toArray()
        contribution_by_column = Counter()
        for name, contribution in zip(
            get_slot_source_columns(model.dictionary), contributions, strict=True
        ):
            contribution_by_column[name] += float(contribution)
        top_reasons = enumerate(contribution_by_column.most_common(3), start=1)
        expected += [
            (row.loan_id, position, name, x)
            for position, (name, x) in top_reasons
            if x > 0
        ]
    assert_rows(compute_risk_reasons(model, applicants), expected)


def weighted_impurity(labels):
    defaulted_weight = 0.7 * sum(labels)
    repaid_weight = 0.3 * (len(labels) - sum(labels))
    return 2 * defaulted_weight * repaid_weight / (defaulted_weight + repaid_weight)


@pytest.mark.parametrize("tables", ["medium_tables", "odd_tables"])
def test_traversing_tree_rules_reproduces_node_counts(spark, request, tables):
    tables = request.getfixturevalue(tables)
    rules = {
        row.path: row for row in models.decision_tree_rules(spark, tables).collect()
    }
    vectors_sql = (
        f"SELECT * FROM ({features_sql.FEATURE_VECTORS}) WHERE is_default IN (0, 1)"
    )
    labels_by_path = defaultdict(list)
    scores_and_labels = []
    for _, label, features in run_sql(tables, vectors_sql):
        node = rules[""]
        labels_by_path[""].append(label)
        while node.slot is not None:
            node = rules[
                node.path + ("L" if features[node.slot] <= node.threshold else "R")
            ]
            labels_by_path[node.path].append(label)
        scores_and_labels.append((node.defaults / node.n, label))

    assert pairwise_auc(scores_and_labels) > 0.8 and max(map(len, rules)) <= 5
    for path, rule in rules.items():
        assert (rule.n, rule.defaults) == (
            len(labels_by_path[path]),
            sum(labels_by_path[path]),
        )
        assert rule.prediction == (7 * rule.defaults > 3 * (rule.n - rule.defaults))
        if rule.slot is not None:
            child_impurity = sum(
                weighted_impurity(labels_by_path[path + side]) for side in "LR"
            )
            assert child_impurity < weighted_impurity(labels_by_path[path])


@pytest.mark.parametrize("tables", ["medium_tables", "odd_tables"])
def test_logistic_coefficients_minimise_elastic_net_objective(spark, request, tables):
    tables = request.getfixturevalue(tables)
    rows = {
        row.term: row for row in models.logistic_coefficients(spark, tables).collect()
    }
    inputs_sql = f"SELECT is_default, {', '.join(map(filled, NUMERIC_INPUTS))} FROM {LABELLED_LOANS_SQL}"
    data = np.array(run_sql(tables, inputs_sql))
    y, x = data[:, 0], data[:, 1:]
    x = (x - x.mean(axis=0)) / np.where(
        np.ptp(x, axis=0) > 0, x.std(axis=0, ddof=1), np.inf
    )
    weight = np.where(y == 1, 0.7, 0.3) / np.where(y == 1, 0.7, 0.3).sum()
    beta = np.array([rows[name].coefficient for name in NUMERIC_INPUTS])
    margin = x @ beta + rows["intercept"].coefficient

    objective = (
        weight @ (np.logaddexp(0, margin) - y * margin) + 0.008 * abs(beta).sum()
    )
    assert rows["intercept"].objective == pytest.approx(
        objective + 0.001 * beta @ beta, rel=1e-9
    )
    residual = weight * (1 / (1 + np.exp(-margin)) - y)
    gradient = x.T @ residual + 0.002 * beta
    kkt_violations = np.where(
        beta == 0, abs(gradient) - 0.008, abs(gradient + 0.008 * np.sign(beta))
    )
    assert max(abs(residual.sum()), *kkt_violations) < 1e-5
    assert len(rows) == 32 and rows["policy_code"].coefficient == 0


@pytest.mark.parametrize(
    ("query", "n_rows"),
    [
        (models.logistic_default_scores, 0),
        (models.per_grade_models, 0),
        (models.out_of_time_backtest, 0),
        (models.decision_tree_rules, 0),
        (models.logistic_coefficients, 0),
        (models.fitted_svm, 0),
        (models.default_model_comparison, 4),
        (models.forest_feature_importance, 38),
    ],
)
def test_model_queries_handle_empty_input(spark, empty_tables, query, n_rows):
    assert len(query(spark, empty_tables).collect()) == n_rows
