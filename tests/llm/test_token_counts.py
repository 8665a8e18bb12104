"""Tests for separator-based token counting against a sequential reference scan."""

import numpy as np
import pytest

from lendlens.llm.token_counts import count_tokens
from tests.comparing import assert_rows

SEPARATOR = 256


def reference_counts(path: str, ids: list[int]) -> list[tuple]:
    rows, start = [], 0
    for position, token in enumerate(ids):
        if token == SEPARATOR:
            rows.append((path, len(rows), start, position - start, True))
            start = position + 1
    if start < len(ids):
        rows.append((path, len(rows), start, len(ids) - start, False))
    return rows


@pytest.mark.parametrize("id_bytes, block_tokens", [(2, 1), (4, 7), (2, 1 << 22)])
def test_counts_document_tokens_across_block_boundaries(
    spark, tmp_path, id_bytes, block_tokens
):
    files = {
        "mixed.bin": np.random.default_rng(0)
        .choice([0, 1, 1, 9, SEPARATOR], 200)
        .tolist(),
        "long.bin": [5, SEPARATOR] + [5] * 2100 + [SEPARATOR, 5, SEPARATOR],
        "empty documents 100%.bin": [SEPARATOR] * 3,
        "unterminated.bin": [1, 2, 3],
        "empty.bin": [],
    }
    expected = []
    for name, ids in files.items():
        (tmp_path / name).write_bytes(np.array(ids, f"<u{id_bytes}").tobytes() + b"\0")
        expected += reference_counts(f"file:{tmp_path / name}", ids)
    assert_rows(
        count_tokens(spark, str(tmp_path), SEPARATOR, id_bytes, block_tokens), expected
    )


def test_handles_empty_directory_and_rejects_out_of_range_separator(spark, tmp_path):
    assert_rows(count_tokens(spark, str(tmp_path), SEPARATOR), [])
    with pytest.raises(ValueError):
        count_tokens(spark, str(tmp_path), separator=1 << 16)
