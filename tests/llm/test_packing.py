"""Tests for best-fit packing against a linear search, and for packed sequences against the reference tokenizer."""

import math
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from filinglens.llm.packing import (
    assemble_sequences,
    pack_best_fit,
    tokenize_into_pieces,
    pack_pieces,
)
from filinglens.llm.queries import WORD_TOKENIZER_FILE, best_fit_packing
from filinglens.llm.tokenizing import resolve_tokenizer_path
from tests.build import frame
from tests.compare import collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    reference_token_ids,
    generate_text,
    load_sample_texts,
)


def assemble_contiguous_sequences(pieces: list, capacity: int) -> dict[int, list]:
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sum(
            previous.length for previous in sequences[piece.sequence_id]
        )
        assert piece.offset + piece.length <= capacity
        sequences[piece.sequence_id].append(piece)
    return sequences


@settings(deadline=None, database=None)
@given(st.data(), st.integers(1, 33))
def test_best_fit_tree_search_matches_linear_search(data, capacity):
    lengths = data.draw(st.lists(st.integers(1, capacity), max_size=60))
    remaining_capacity = {}
    for length, sequence_id, offset in zip(lengths, *pack_best_fit(lengths, capacity)):
        best_fit = min(
            (
                remaining
                for remaining in remaining_capacity.values()
                if remaining >= length
            ),
            default=capacity,
        )
        assert (
            remaining_capacity.get(sequence_id, capacity)
            == best_fit
            == capacity - offset
        )
        remaining_capacity[sequence_id] = best_fit - length


@pytest.mark.parametrize("length", [0, 9, None])
def test_rejects_invalid_piece_length(length):
    with pytest.raises(ValueError, match="cannot be packed"):
        pack_best_fit([length], 8)


def test_sample_pieces_match_reference_tokenizer_and_pack_near_optimally(spark, sample):
    texts = load_sample_texts(sample)
    expected = [
        (
            doc_id,
            start // 2048,
            start,
            len(piece),
            zlib.crc32(np.array(piece, "<u4").tobytes()),
        )
        for doc_id, ids in zip(texts, reference_token_ids(list(texts.values()), 0))
        for start in range(0, len(ids), 2048)
        for piece in [ids[start : start + 2048]]
    ]
    result_df = best_fit_packing(spark, sample)
    assert result_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    pieces = result_df.collect()
    assert sorted(piece[:5] for piece in pieces) == sorted(expected)
    assert len(assemble_contiguous_sequences(pieces, 2048)) <= 1.01 * math.ceil(
        sum(piece.length for piece in pieces) / 2048
    )


def test_sequences_preserve_all_tokens_of_edge_case_null_and_duplicate_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        generate_text(1, 500),
        generate_text(1, 500),
    ]
    rows = [(None if i < 3 else min(i, 12), text, -1) for i, text in enumerate(texts)]
    docs_df = frame(spark, "doc_id bigint, text string, length int", rows)
    packed_df = pack_pieces(
        tokenize_into_pieces(
            docs_df, resolve_tokenizer_path(WORD_TOKENIZER_FILE), 0, capacity=64
        ),
        capacity=64,
    )
    tokens_by_sequence = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in assemble_sequences(packed_df).collect()
    }
    pieces = packed_df.collect()
    assert tokens_by_sequence.keys() == assemble_contiguous_sequences(pieces, 64).keys()
    actual = [
        tokens_by_sequence[piece.sequence_id][
            piece.offset : piece.offset + piece.length
        ]
        for piece in pieces
    ]
    assert sorted(actual) == sorted(
        ids[start : start + 64]
        for ids in reference_token_ids(texts, 0)
        for start in range(0, len(ids), 64)
    )


def test_grouped_packing_is_near_optimal_and_independent_of_row_order(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, min(1 + int(rng.expovariate(0.03)), 100), -1, "x")
        for doc_id in range(6000)
    ]

    def pack(pieces: list):
        return pack_pieces(
            frame(
                spark, "doc_id bigint, length bigint, offset int, row string", pieces
            ),
            100,
            1000,
        )

    packed_df = pack(rows)
    assert (
        len(assemble_contiguous_sequences(packed_df.collect(), 100))
        <= 1.01 * sum(row[1] for row in rows) / 100
    )
    assert collect_sorted(packed_df) == collect_sorted(pack(rows[::-1]))


def test_empty_input_produces_empty_output(spark):
    docs_df = frame(spark, "doc_id bigint, text string", [])
    assert pack_pieces(
        tokenize_into_pieces(docs_df, resolve_tokenizer_path(WORD_TOKENIZER_FILE), 0)
    ).isEmpty()
