"""Tests for benchmark decontamination, using synthetic questions."""

import re

from lendlens.llm import decontamination, queries
from lendlens.llm.decontamination import drop_leaks, flag_leaks
from lendlens.operators.materialize import create_local_dataframe
from tests.comparing import assert_rows
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    random_text,
    with_conflicting_columns,
)

# The passages between the name placeholders are too short to count as leaks on their own.
QUESTION_TEMPLATE = (
    "{a} walks along the river for {n} {u} and then meets {b}, who has cycled {m} {u} to get "
    "there. If {c} goes back the same {k} {u} alone, how far has {b} come before {c} stops?"
)
DEFAULT_QUESTION_PARAMS = {
    "a": "Tom",
    "b": "Ann",
    "c": "Tom",
    "n": "5",
    "m": "12",
    "k": "5",
    "u": "miles",
}


def format_question(**overrides: str) -> str:
    return QUESTION_TEMPLATE.format(**{**DEFAULT_QUESTION_PARAMS, **overrides})


def make_benchmark_df(spark, rows):
    return create_local_dataframe(spark, rows, "item_id long, text string").coalesce(1)


def test_flags_question_variants_only_when_slots_are_consistent(spark):
    overrides = {
        "a": "Maria Lopez",
        "c": "Maria Lopez",
        "b": "Wei",
        "n": "1,500.5",
        "k": "1,500.5",
    }
    texts_and_verbatim = [
        (format_question(), [True]),
        (format_question().upper().replace(" ", "!!\n"), [True]),
        ("Problem: " + format_question(**overrides, m="nine", u="km"), [False]),
        (format_question(n="7", k="7", m="3").lower(), [False]),
        (format_question(a="Sam", b="Lee", c="Sam", n="7", k="7"), [False]),
        (format_question(a="Sam", b="Lee", c="Sam", n="7", k="8"), []),
        (format_question(a="Sam", b="Lee", c="Kim", u="km"), []),
        (format_question(a="Sam", b="Sam", c="Sam", u="km"), []),
        ("Tom walks along the river for 5 miles and then sleeps.", []),
    ]
    rows = [
        (i, f"{random_text(i)} {text} {random_text(i)}")
        for i, (text, _) in enumerate(texts_and_verbatim)
    ]
    flagged_df = flag_leaks(
        make_documents_df(spark, rows),
        make_benchmark_df(spark, [(1, format_question())]),
    )
    expected = [
        (i, bool(verbatim_flags), verbatim_flags)
        for i, (_, verbatim_flags) in enumerate(texts_and_verbatim)
    ]
    assert_rows(flagged_df.select("doc_id", "contaminated", "leaks.verbatim"), expected)


def numbers(start: int, count: int) -> str:
    return ", ".join(map(str, range(start, start + count)))


def test_flags_variants_with_many_names_numbers_and_units(spark):
    race_template = "{} drove {} miles in {} hours and {} drove {} miles in {} hours. Who drove faster?"
    items = [
        (1, race_template.format("Tom", 120, 3, "Ann", 90, 2)),
        (2, "Tom paid Ann 5 dollars, Bob paid Eve 7 dollars, Joe paid Liz 9 dollars."),
        (3, "Convert 120 miles to km."),
        (None, f"Find the mean of {numbers(1, 30)}."),
        (5, numbers(1, 14)),
        (6, f"{numbers(1, 5)} and 9"),
    ]
    texts_and_leaks = [
        (race_template.format("Sam", 150, 4, "Lee", 80, 5), [1], [18]),
        (race_template.format("Sam", 150, 4, "Sam", 80, 5), [], []),
        (
            "Sam paid Lee 2 euros, Kim paid Max 3 euros, Wei paid Ida 4 euros.",
            [2],
            [15],
        ),
        ("Sam paid Lee 2 euros, Kim paid Max 3 yen, Wei paid Ida 4 euros.", [], []),
        ("Convert 7 pounds to kg.", [3], [5]),
        (f"Find the mean of {numbers(101, 30)}.", [None], [34]),
        (f"{numbers(101, 40)} and 200", [], []),
    ]
    rows = [
        (i, f"{random_text(i)} {text} {random_text(i)}")
        for i, (text, *_) in enumerate(texts_and_leaks)
    ]
    flagged_df = flag_leaks(
        make_documents_df(spark, rows), make_benchmark_df(spark, items)
    )
    expected = [(i, *leaks) for i, (_, *leaks) in enumerate(texts_and_leaks)]
    assert_rows(
        flagged_df.select("doc_id", "leaks.item_id", "leaks.matched_words"), expected
    )


def test_numeric_sequences_do_not_join_to_every_benchmark_item(spark, monkeypatch):
    benchmark_df = make_benchmark_df(
        spark, [(i, f"{random_text(i, 6)} {numbers(i, 20)}") for i in range(20)]
    )
    check_slots = decontamination._consistent_passages
    joined_item_ids = set()

    def record_joined_items(joined_df):
        joined_item_ids.update(
            item_id for (item_id,) in joined_df.select("item_id").collect()
        )
        return check_slots(joined_df)

    monkeypatch.setattr(decontamination, "_consistent_passages", record_joined_items)
    docs_df = make_documents_df(
        spark, [(1, numbers(100, 500)), (2, f"{random_text(7, 6)} {numbers(100, 500)}")]
    )
    flagged_df = flag_leaks(docs_df, benchmark_df)
    assert_rows(
        flagged_df.select("doc_id", "leaks.matched_words"), [(1, []), (2, [26])]
    )
    assert joined_item_ids == {7}


def test_handles_edge_case_rows_partial_matches_and_short_items(spark):
    words = random_text(100, 40).split()
    equation = "12 + 34 * 56 - 78 / 90 + 11 - 3 + 4 = ?"
    items = [
        (1, random_text(100, 40)),
        (1, random_text(100, 40)),
        (None, random_text(8)),
        (2, None),
        (3, ""),
    ]
    items += [(4, "why is the deep sea blue"), (5, "One"), (6, equation)]
    rows = make_edge_case_rows() + [
        (20, f"{random_text(1, 60_000)} {' '.join(words[5:18])}"),
        (21, " ".join(words[5:17])),
        (22, f"So why is the deep sea blue? {equation}"),
        (22, f"So why is the deep sea blue? {equation}"),
        (23, "1 2 3 4 5 6 7 8 9 10 11 12"),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    items = make_benchmark_df(spark, items)
    flagged_df = flag_leaks(docs_df, items).select(
        "doc_id", "leaks.item_id", "leaks.matched_words"
    )
    expected_leaks = [
        (None, [None], [60]),
        (20, [1], [13]),
        (22, [4, 6], [6, 8]),
        (22, [4, 6], [6, 8]),
    ]
    clean_rows = [
        row for row in rows if row[0] not in (20, 22) and row[1] != random_text(8)
    ]
    assert_rows(
        flagged_df, expected_leaks + [(doc_id, [], []) for doc_id, _ in clean_rows]
    )
    clean_df = drop_leaks(docs_df, items)
    assert clean_df.columns == docs_df.columns
    assert_rows(clean_df.select("doc_id", "text"), clean_rows)


def test_boilerplate_phrase_does_not_cause_join_explosion(
    spark, monkeypatch, as_if_large
):
    phrase = "choose the best of the {} answers that are listed below"
    questions = [random_text(seed, 20) for seed in range(1000, 1050)]
    benchmark_df = make_benchmark_df(
        spark, enumerate(f"{phrase.format(4)} {text}" for text in questions)
    )
    check_slots = decontamination._consistent_passages
    joined_row_counts = []

    def record_row_count(joined_df):
        joined_row_counts.append(joined_df.count())
        return check_slots(joined_df)

    monkeypatch.setattr(decontamination, "_consistent_passages", record_row_count)
    for n_docs in (10, 500):
        clean_rows = [
            (i, f"{random_text(i, i)} now {phrase.format(i)} here")
            for i in range(n_docs)
        ]
        contaminated_rows = [
            (-i, f"{random_text(i, i)} now {phrase.format(i)} {questions[7]}")
            for i, _ in clean_rows
        ]
        clean_df = drop_leaks(
            make_documents_df(spark, clean_rows + contaminated_rows), benchmark_df
        )
        assert_rows(clean_df.select("doc_id", "text"), clean_rows)
    assert joined_row_counts[0] == joined_row_counts[1]


def test_handles_empty_inputs(spark):
    assert_rows(
        flag_leaks(
            make_documents_df(spark, []),
            make_benchmark_df(spark, [(1, format_question())]),
        ),
        [],
    )
    flagged_df = flag_leaks(
        make_documents_df(spark, [(1, format_question())]), make_benchmark_df(spark, [])
    )
    assert_rows(flagged_df.select("doc_id", "contaminated"), [(1, False)])


def test_query_finds_items_with_13_gram_overlap(spark, medium_tables):
    def read_ngrams(table: str) -> dict[int, set]:
        rows = spark.read.parquet(f"{medium_tables}/{table}.parquet").collect()
        words_by_id = {row[0]: re.findall(r"\w+", row.text.lower()) for row in rows}
        return {
            key: {tuple(w[i : i + 13]) for i in range(len(w) - 12)}
            for key, w in words_by_id.items()
        }

    ngrams_by_item = read_ngrams("benchmark")
    expected = [
        (
            doc_id,
            [
                item_id
                for item_id in sorted(ngrams_by_item)
                if ngrams_by_item[item_id] & doc_ngrams
            ],
        )
        for doc_id, doc_ngrams in read_ngrams("documents").items()
    ]
    assert any(item_ids for _, item_ids in expected)
    flagged_df = queries.benchmark_leaks(spark, medium_tables)
    assert_rows(flagged_df.select("doc_id", "leaks.item_id"), expected)
