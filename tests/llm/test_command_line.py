"""Tests for the corpus operators' command-line interface."""

import pytest

from lendlens.llm.__main__ import main
from tests.comparing import assert_rows
from tests.llm.corpus import make_documents_df


def test_writes_output_and_refuses_to_overwrite(spark, tmp_path):
    make_documents_df(spark, [(1, "All rights reserved.")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    args = ["document-licenses", str(tmp_path), f"{tmp_path}/out"]
    main(args)
    actual = spark.read.parquet(f"{tmp_path}/out").select("doc_id", "licenses")
    assert_rows(actual, [(1, ["LicenseRef-All-Rights-Reserved"])])
    with pytest.raises(FileExistsError):
        main(args)


def test_token_counts_indexes_token_files(spark, tmp_path):
    (tmp_path / "tokens.bin").write_bytes(bytes([5, 6, 0, 7]))
    paths = [f"{tmp_path}/tokens.bin", f"{tmp_path}/out"]
    main(["token-counts", *paths, "--separator", "0", "--id-bytes", "1"])
    assert_rows(
        spark.read.parquet(paths[1]).drop("file"), [(0, 0, 2, True), (1, 3, 1, False)]
    )
