"""Tests for the corpus pipeline, using synthetic documents that exercise every stage."""

import pytest

import corpus_pipeline
from lendlens.operators.materialize import (
    materialize_as_parquet,
    create_local_dataframe,
)
from tests.comparing import assert_rows
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from tests.llm.test_packing import get_contiguous_bin_loads, reference_chunks
from tests.llm.test_toxicity import make_labels_df, make_labelled_rows

PASSAGE = random_text(1000, 55)
ITEM = random_text(1001, 25)


@pytest.fixture
def tables(spark, tmp_path) -> str:
    make_labels_df(spark, make_labelled_rows()[1]).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    benchmark_df = create_local_dataframe(
        spark, [(1, ITEM)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_removes_only_expected_content(spark, tables):
    labelled_rows, _ = make_labelled_rows()
    near_duplicate_rows = [
        (20, random_text(20, 3000)),
        (21, random_text(20, 3000) + " end"),
    ]
    shared_passage_rows = [
        (30, f"{random_text(30)}<{PASSAGE}>"),
        (31, f"[{PASSAGE}]{random_text(31)}"),
    ]
    contaminated_row = (40, f"{random_text(40)} {ITEM}")
    rows = [
        *make_edge_case_rows(),
        *labelled_rows,
        *near_duplicate_rows,
        *shared_passage_rows,
        contaminated_row,
    ]
    blank_rows = [(2, ""), (3, " \t\n\x0b\x0c\r"), (None, None)]
    expected_changes = [
        ([row for row in labelled_rows if row[0] % 5 == 0], []),
        ([near_duplicate_rows[1], (6, random_text(6)), *blank_rows], []),
        (
            shared_passage_rows,
            [(30, f"{random_text(30)}<>"), (31, f"[]{random_text(31)}")],
        ),
        ([contaminated_row], []),
    ]

    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    docs_df.write.parquet(f"{tables}/documents.parquet")
    *filter_stages, (_, pack_sequences) = corpus_pipeline.STAGES
    for (_, stage), (removed_rows, added_rows) in zip(
        filter_stages, expected_changes, strict=True
    ):
        result_df = materialize_as_parquet(stage(spark, docs_df, tables))
        assert result_df.dtypes == docs_df.dtypes
        for row in removed_rows:
            rows.remove(row)
        docs_df, rows = result_df, rows + added_rows
        expected = [(*row, None if row[1] is None else len(row[1])) for row in rows]
        assert_rows(docs_df.select("doc_id", "text", "n_chars"), expected)

    packed_df = materialize_as_parquet(pack_sequences(spark, docs_df, tables))
    chunks_df = packed_df.select("doc_id", "piece", "start", "length", "ids")
    assert_rows(chunks_df, reference_chunks(rows, 2048))
    assert (
        max(
            get_contiguous_bin_loads(
                packed_df.select("sequence_id", "offset", "length").collect()
            )
        )
        == 2048
    )


def test_handles_empty_corpus(spark, tables):
    make_documents_df(spark, []).write.parquet(f"{tables}/documents.parquet")
    assert_rows(corpus_pipeline.run(spark, tables), [])
