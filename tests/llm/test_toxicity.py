"""Tests for the toxicity classifier. The toxic words are synthetic and have no meaning."""

import random
import shutil

import numpy as np
import pytest
from pyspark.sql.functions import expr

from lendlens.llm import queries, text_cnn, toxicity
from lendlens.llm.learning import get_consistent_labels
from lendlens.llm.toxicity import (
    ToxicityModel,
    TrainingConfig,
    fit_toxicity,
    language_thresholds,
)
from lendlens.llm.words import Words
from lendlens.operators.materialize import create_local_dataframe
from tests.comparing import assert_rows, pairwise_auc
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    random_text,
    with_conflicting_columns,
)


def rude(seed: int) -> str:
    toxic_word = random.Random(seed).choice(["zqxwort", "zqxwicht", "vyhy"])
    return f"{random_text(seed, 20)} {toxic_word} {random_text(-seed - 1000, 20)}"


def make_labelled_rows() -> tuple[list[tuple], list[tuple]]:
    ids = range(100, 400)
    return [(i, random_text(i) if i % 5 else rude(i)) for i in ids], [
        (i, int(i % 5 == 0)) for i in ids
    ]


def make_labels_df(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def network() -> text_cnn.TextCnn:
    rows, labels = make_labelled_rows()
    return text_cnn.train(
        [text.encode() for _, text in rows], [y for _, y in labels], steps=200
    )


def test_detects_single_toxic_word_at_any_position_and_in_unseen_form(network):
    long_text = random_text(1, 70_000)
    texts = [
        "VYHY!",
        f"{long_text} zqxwort",
        f"{random_text(2)} zqxwesen",
        "",
        random_text(3),
    ]
    scores = network.scores([text.encode() for text in texts])
    assert (scores >= 0.5).tolist() == [True, True, True, False, False]
    unbatched_scores = [network.scores([text.encode()])[0] for text in texts]
    assert scores.tolist() == pytest.approx(unbatched_scores, abs=1e-6)


def test_gradients_match_finite_differences(network):
    texts = [rude(1).encode(), random_text(2).encode()]
    labels = np.array([0, 1])
    words = Words(texts)
    rows = network.rows_of(text_cnn.hash_buckets(words))
    dense_grads, used_rows, row_grads = network.gradients(
        rows, np.diff(words.bounds), labels
    )
    embedding_grads = np.zeros_like(network.embeddings)
    for column in used_rows.T:
        np.add.at(embedding_grads, column, row_grads)

    def compute_loss() -> float:
        return -np.log(np.abs(1 - labels - network.scores(texts))).mean()

    parameters = [*network.dense_parameters(), network.embeddings[:-1]]
    for parameter, gradient in zip(
        parameters, [*dense_grads, embedding_grads[:-1]], strict=True
    ):
        index = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        base_loss = compute_loss()
        original_value = parameter[index]
        parameter[index] += 1e-3
        numerical_grad = (compute_loss() - base_loss) / 1e-3
        parameter[index] = original_value
        assert numerical_grad == pytest.approx(gradient[index], rel=0.05, abs=1e-3)


def test_wide_filters_learn_word_order():
    def make_text(seed: int) -> bytes:
        bigram = "zqa zqb" if seed % 2 else "zqb zqa"
        return (
            f"{random_text(seed, 5)} {bigram} {random_text(-seed - 1000, 5)}".encode()
        )

    network = text_cnn.train(
        [make_text(i) for i in range(400)], [i % 2 for i in range(400)], steps=600
    )
    is_correct = (
        network.scores([make_text(i) for i in range(400, 600)]) >= 0.5
    ) == np.arange(200) % 2
    assert is_correct.mean() > 0.95


def train_classifier(
    toxic_texts: list[str], clean_texts: list[str]
) -> text_cnn.TextCnn:
    labels = [1] * len(toxic_texts) + [0] * len(clean_texts)
    return text_cnn.train(
        [text.encode() for text in toxic_texts + clean_texts], labels, steps=300
    )


def predict_toxicity(network: text_cnn.TextCnn, *texts: str) -> list[bool]:
    return (network.scores([text.encode() for text in texts]) >= 0.5).tolist()


def test_learns_toxic_word_that_only_cooccurs_with_more_frequent_one():
    toxic_texts = [
        f"{random_text(i, 20)} zqxwort {random_text(-i, 20)} {'vyhy' * (i % 2)}"
        for i in range(1, 61)
    ]
    network = train_classifier(toxic_texts, [random_text(i) for i in range(100, 400)])
    assert predict_toxicity(
        network, f"{random_text(500)} vyhy {random_text(501)} vyhy", random_text(500)
    ) == [True, False]


def test_toxic_near_duplicates_do_not_cause_false_positives_on_shared_text():
    near_duplicates = [
        f"{random_text(500, 200)} vyhy {random_text(i, 2)}" for i in range(600, 700)
    ]
    network = train_classifier(
        [*map(rude, range(60)), *near_duplicates],
        [random_text(i) for i in range(100, 400)],
    )
    assert predict_toxicity(network, near_duplicates[0], random_text(500, 200)) == [
        True,
        False,
    ]


def test_can_learn_to_require_multiple_occurrences_of_toxic_word():
    toxic_texts = [f"vyhy {random_text(i)} vyhy" for i in range(60)]
    single_mention_texts = [
        f"{random_text(i, 30)} vyhy {random_text(-i, 30)}" for i in range(60, 90)
    ]
    network = train_classifier(
        toxic_texts, single_mention_texts + [random_text(i) for i in range(100, 400)]
    )
    long_text = random_text(500, 70_000)
    assert predict_toxicity(network, f"vyhy {long_text} vyhy", f"{long_text} vyhy") == [
        True,
        False,
    ]


def test_scores_are_independent_of_chunk_size(network, monkeypatch):
    texts = [
        text.encode()
        for text in (rude(1), "", f"{rude(2)} {rude(3)}", "vyhy", random_text(4))
    ]
    expected = network.scores(texts).tolist()
    for chunk_size in (1, 7):
        monkeypatch.setattr(text_cnn, "_POSITIONS_AT_ONCE", chunk_size)
        assert network.scores(texts).tolist() == pytest.approx(expected, abs=1e-6)


def test_training_on_texts_without_words_gives_neutral_scores():
    network = train_classifier(["", "!"], ["", " "])
    assert network.scores([b"", b"vyhy"]).tolist() == pytest.approx(
        [0.5, 0.5], abs=0.05
    )


def test_per_language_thresholds_separate_classes(spark):
    scores = {
        "high": (0.72, 0.9),
        "low": (0.1, 0.3),
        "easy": (0.0, 1.0),
        None: (0.1, 0.2),
    }
    rows = [
        (lang, pair[label], label) for lang, pair in scores.items() for label in (0, 1)
    ] * 3
    rows += [("rare", 0.1, 0), ("rare", 0.2, 1)]
    examples_df = create_local_dataframe(
        spark, rows, "lang string, score double, label int"
    )
    assert_rows(
        language_thresholds(examples_df, 3),
        [("high", 0.75), ("low", 0.3), ("easy", 0.5)],
    )


@pytest.mark.parametrize("bound", [{"max_rows": 10}, {"max_bytes": 10_000}])
def test_thresholds_use_all_labels_outside_training_sample(spark, monkeypatch, bound):
    rows, labels = make_labelled_rows()
    docs_df = make_documents_df(
        spark, [(i, text.encode().ljust(1000).decode(), "rare") for i, text in rows]
    )
    captured_dfs = []

    def spy_language_thresholds(examples_df, min_rows):
        captured_dfs.append(examples_df)
        return language_thresholds(examples_df, min_rows)

    monkeypatch.setattr(toxicity, "language_thresholds", spy_language_thresholds)
    model = fit_toxicity(
        docs_df, make_labels_df(spark, labels), TrainingConfig(**bound)
    )
    assert_rows(model.thresholds.select("lang"), [("rare",)])
    assert_rows(captured_dfs[0].groupBy("label").count(), [(0, 240 - 10), (1, 60 - 10)])


def test_keeps_only_consistent_binary_labels(spark):
    rows = [
        (1, 1),
        (1, 1),
        (2, 0),
        (2, 1),
        (3, None),
        (4, -1),
        (None, 1),
        (5, 0),
        (5, None),
    ]
    assert_rows(
        get_consistent_labels(make_labels_df(spark, rows), "toxic"), [(1, 1), (5, 0)]
    )


def test_drops_toxic_documents_and_keeps_clean_edge_cases(spark):
    rows, labels = make_labelled_rows()
    clean_rows = make_edge_case_rows() + [row for row in rows if row[0] % 5]
    unlabelled_rows = [(None, rude(1)), (7, rude(2))]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, make_edge_case_rows() + rows + unlabelled_rows)
    )
    filtered_df = fit_toxicity(docs_df, make_labels_df(spark, labels)).drop_rejected(
        docs_df
    )
    assert filtered_df.columns == docs_df.columns
    assert_rows(filtered_df.select("doc_id", "text"), clean_rows)


def test_handles_empty_input_and_no_toxic_examples(spark):
    empty_df = make_documents_df(spark, [])
    single_doc_df = make_documents_df(spark, [(1, rude(1))])
    assert_rows(fit_toxicity(empty_df, make_labels_df(spark, [])).screen(empty_df), [])
    screened_df = fit_toxicity(single_doc_df, make_labels_df(spark, [(1, 0)])).screen(
        single_doc_df
    )
    assert_rows(
        screened_df.select("score", "threshold", "rejected"), [(0.0, 0.5, False)]
    )


def test_language_affects_rejection_but_not_score(spark, network):
    thresholds_df = create_local_dataframe(
        spark, [("strict", 0.0)], "lang string, threshold double"
    )
    docs_df = make_documents_df(
        spark, [(1, random_text(1), lang) for lang in ("strict", "other", None)]
    )
    screened_df = ToxicityModel(network, thresholds_df).screen(docs_df)
    expected = [("strict", True), ("other", False), (None, False)]
    assert_rows(screened_df.select("lang", "rejected"), expected)
    assert screened_df.select("score").distinct().count() == 1


def test_query_is_accurate_without_leaking_held_out_labels(
    spark, medium_tables, tmp_path
):
    labels_df = spark.read.parquet(f"{medium_tables}/labels.parquet")
    scored_df = queries.toxicity_scores(spark, medium_tables)
    rows = (
        scored_df.filter("held_out")
        .join(labels_df, "doc_id")
        .select("score", "toxic")
        .collect()
    )
    assert pairwise_auc(rows) > 0.9
    assert np.mean([(score >= 0.5) == toxic for score, toxic in rows]) > 0.9

    flipped_label = expr("if(crc32(binary(string(doc_id))) % 5 = 0, 1 - toxic, toxic)")
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    shutil.copy(f"{medium_tables}/documents.parquet", tmp_path)
    assert_rows(queries.toxicity_scores(spark, str(tmp_path)), scored_df.collect())
