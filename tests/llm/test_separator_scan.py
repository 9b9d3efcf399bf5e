"""Test the block-wise separator scan against a sequential scan of each file."""

import numpy as np
import pytest

from filinglens.llm import separator_scan
from filinglens.llm.separator_scan import compute_document_lengths
from tests.build import frame
from tests.compare import collect_sorted

# Chosen to catch misaligned reads: off by one byte, adjacent tokens 256 and 1 would decode as this separator,
# as would 1 and 256 with the opposite byte order.
SEPARATOR_TOKEN_ID = 257
TOKEN_FILES = {
    "empty.bin": [],
    "only_separators.bin": [SEPARATOR_TOKEN_ID] * 9,
    "no_separator.bin": [256, 1] * 20,
    "long_document.bin": [5] * 63 + [SEPARATOR_TOKEN_ID, 6, SEPARATOR_TOKEN_ID],
    "random.bin": np.random.default_rng(1)
    .choice([1, 256, 9, 0, SEPARATOR_TOKEN_ID], 500)
    .tolist(),
}


def reference_split_documents(file_name: str) -> list[tuple]:
    ids, rows, start = TOKEN_FILES[file_name], [], 0
    for end, token in enumerate(ids, 1):
        if token == SEPARATOR_TOKEN_ID or end == len(ids):
            rows.append(
                (file_name, len(rows), start, end - start, token == SEPARATOR_TOKEN_ID)
            )
            start = end
    return rows


def names(spark, *file_names):
    return frame(
        spark,
        "file_name string, block string",
        [(name, "clashes") for name in file_names],
    )


@pytest.mark.parametrize(("dtype", "block_tokens"), [("<u2", 8), ("<u4", 1000)])
def test_merges_documents_across_blocks_and_block_groups(
    spark, tmp_path, monkeypatch, dtype, block_tokens
):
    monkeypatch.setattr(separator_scan, "BLOCKS_PER_STRETCH", 3)
    for name, ids in TOKEN_FILES.items():
        np.array(ids, dtype).tofile(tmp_path / name)
    lengths_df = compute_document_lengths(
        names(spark, *TOKEN_FILES, "random.bin", None),
        str(tmp_path),
        SEPARATOR_TOKEN_ID,
        dtype,
        block_tokens,
    )
    assert collect_sorted(lengths_df) == sorted(
        document for name in TOKEN_FILES for document in reference_split_documents(name)
    )


def test_empty_input_returns_no_documents_and_truncated_file_raises(spark, tmp_path):
    assert compute_document_lengths(
        names(spark), str(tmp_path), SEPARATOR_TOKEN_ID
    ).isEmpty()
    (tmp_path / "cut.bin").write_bytes(b"abc")
    with pytest.raises(Exception, match="whole ids"):
        compute_document_lengths(
            names(spark, "cut.bin"), str(tmp_path), SEPARATOR_TOKEN_ID
        )
