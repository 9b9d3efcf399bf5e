"""Test unigram encoding against a reference Viterbi implementation and SentencePiece, and check lossless round trips."""

import random
import struct

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from filinglens.llm.piece_model import (
    build_double_array_trie,
    read_piece_model,
    zipf_log_scores,
)
from filinglens.llm.queries import PIECE_MODEL_FILE
from filinglens.llm.tokenizing import resolve_tokenizer_path
from filinglens.llm.unigram import UnigramCodec, decode_documents, encode_documents
from tests.build import frame
from tests.compare import collect_sorted
from tests.llm.corpus import documents, load_sample_texts, with_edge_case_texts


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=resolve_tokenizer_path(PIECE_MODEL_FILE)
    )


@pytest.fixture(scope="module")
def codec():
    return UnigramCodec(read_piece_model(resolve_tokenizer_path(PIECE_MODEL_FILE)))


def encode_protobuf_field(field_number: int, payload: bytes) -> bytes:
    return bytes([field_number << 3 | 2, len(payload)]) + payload


def make_unigram_model(byte_fallback: bool, remove_extra_whitespaces: bool) -> bytes:
    """Return a serialised unigram model with synthetic pieces and scores, including a piece that spans two words."""
    rng = random.Random(1)
    piece_texts = [
        "▁",
        "a",
        "b",
        "é",
        "ab",
        "ba",
        "▁a",
        "▁ab",
        "aba",
        "bb",
        "▁▁",
        "éa",
        "cb",
        "b▁a",
    ]
    pieces = [
        ("<unk>", 0, 2),
        ("<s>", 0, 3),
        *((text, -rng.randint(64, 640) / 64, 1) for text in piece_texts),
    ]
    pieces += [(f"<0x{byte:02X}>", 0, 6) for byte in range(256) if byte_fallback]
    entries = [
        encode_protobuf_field(1, text.encode())
        + struct.pack("<BfBB", 21, score, 24, piece_type)
        for text, score, piece_type in pieces
    ]
    trainer_spec = bytes([0x98, 0x02, byte_fallback])
    normalizer_spec = bytes([32, remove_extra_whitespaces])
    return (
        b"".join(encode_protobuf_field(1, entry) for entry in entries)
        + encode_protobuf_field(2, trainer_spec)
        + encode_protobuf_field(3, normalizer_spec)
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.binary(min_size=1, max_size=4), unique=True),
    st.lists(st.binary(max_size=4)),
)
def test_trie_contains_exactly_the_inserted_keys(keys, probe_keys):
    index_by_key = {key: index for index, key in enumerate(keys)}
    base, check, value = build_double_array_trie(index_by_key)

    def look_up(key: bytes) -> int:
        state = 0
        for byte in key:
            if check[base[state] + byte] != state:
                return -1
            state = base[state] + byte
        return value[state]

    assert [look_up(key) for key in keys + probe_keys] == [
        index_by_key.get(key, -1) for key in keys + probe_keys
    ]


@pytest.mark.parametrize("byte_fallback", [True, False])
@pytest.mark.parametrize("tidy_spaces", [True, False])
def test_unigram_encode_and_decode_match_sentencepiece(
    tmp_path, byte_fallback, tidy_spaces
):
    (tmp_path / "tiny.model").write_bytes(
        make_unigram_model(byte_fallback, tidy_spaces)
    )
    processor = sentencepiece.SentencePieceProcessor(
        model_file=str(tmp_path / "tiny.model")
    )
    codec = UnigramCodec(read_piece_model(str(tmp_path / "tiny.model")))
    rng = random.Random(2)
    texts = [
        "".join(rng.choices("aabb  éc🙂", k=rng.randint(0, 20))) for _ in range(500)
    ]
    encoded = codec.encode(pa.array(texts))
    assert encoded.to_pylist() == processor.encode(texts)
    assert codec.decode(encoded).to_pylist() == [
        processor.decode(ids) for ids in encoded.to_pylist()
    ]


def test_zipf_log_scores_converts_ranks_to_log_probabilities():
    probabilities = np.exp(zipf_log_scores(np.array([-7.0, -2.0, -1e9, -1e9])))
    assert probabilities == pytest.approx([3 / 13, 6 / 13, 2 / 13, 2 / 13], rel=1e-4)


def test_unigram_encoding_with_bpe_model_approximates_bpe_on_english(library, codec):
    text = (
        "The committee published additional information about the government's environmental programme yesterday, "
        "although several independent researchers questioned whether the measurements were sufficiently reliable "
        "to support conclusions about temperature, population growth and international development."
    )
    assert len(codec.encode(pa.array([text]))[0]) == pytest.approx(
        len(library.encode(text)), rel=0.05
    )
    word_encodings = zip(
        codec.encode(pa.array(text.split())).to_pylist(), library.encode(text.split())
    )
    assert (
        np.mean([unigram_ids == bpe_ids for unigram_ids, bpe_ids in word_encodings])
        > 0.9
    )


@pytest.mark.parametrize("raw_scores", [True, False])
def test_per_word_encoding_matches_full_text_viterbi(library, small_sample, raw_scores):
    codec = UnigramCodec(
        read_piece_model(resolve_tokenizer_path(PIECE_MODEL_FILE), raw_scores)
    )
    piece_ids = {
        library.id_to_piece(i): i
        for i in range(3, len(library))
        if not library.is_byte(i)
    }
    model_scores = np.array(
        [library.get_score(piece_id) for piece_id in piece_ids.values()]
    )
    scores = dict(
        zip(
            piece_ids.values(),
            model_scores if raw_scores else zipf_log_scores(model_scores),
        )
    )
    unknown_score = min(scores.values()) - 10

    def reference_viterbi(text: str) -> list[int]:
        normalized = "▁" + text.replace(" ", "▁")
        best_paths = [(0.0, [])]
        for end in range(1, len(normalized) + 1):
            matches = [
                (start, piece_ids[normalized[start:end]])
                for start in range(max(end - 16, 0), end)
                if normalized[start:end] in piece_ids
            ]
            candidates = [
                (
                    best_paths[start][0] + scores[piece_id],
                    [*best_paths[start][1], piece_id],
                )
                for start, piece_id in matches
            ]
            byte_fallback_ids = [
                library.piece_to_id(f"<0x{byte:02X}>")
                for byte in normalized[end - 1].encode()
            ]
            candidates.append(
                (
                    best_paths[-1][0] + unknown_score,
                    best_paths[-1][1] + byte_fallback_ids,
                )
            )
            best_paths.append(max(candidates, key=lambda candidate: candidate[0]))
        return best_paths[-1][1]

    texts = [
        text for text in load_sample_texts(small_sample).values() if len(text) < 900
    ] + ["  a\n\n 𝔘 b   c  "]
    assert codec.encode(pa.array(texts)).to_pylist() == [
        reference_viterbi(text) for text in texts
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.text() | st.text(" ▁a\n"), min_size=1))
def test_arbitrary_text_round_trips(codec, texts):
    assert codec.decode(codec.encode(pa.array(texts))).to_pylist() == texts


def test_corpus_round_trips_on_spark(spark, library, small_sample):
    texts = with_edge_case_texts(load_sample_texts(small_sample), "ab" * 100_000)
    model_path = resolve_tokenizer_path(PIECE_MODEL_FILE)
    encoded_df = encode_documents(documents(spark, texts), model_path, verify=True)
    assert collect_sorted(decode_documents(encoded_df, model_path)) == sorted(
        (doc_id, text or "") for doc_id, text in texts.items()
    )
    for row in encoded_df.collect():
        assert row.round_trip and library.decode(row.ids) == (texts[row.doc_id] or "")
        assert (row.n_tokens, row.n_byte_tokens) == (
            len(row.ids),
            sum(map(library.is_byte, row.ids)),
        )


def test_handles_invalid_ids_null_and_duplicate_rows_column_collisions_and_empty_input(
    spark, library
):
    model_path = resolve_tokenizer_path(PIECE_MODEL_FILE)
    word_id = library.piece_to_id("▁a")
    lead_byte_id = library.piece_to_id("<0xC3>")
    rows = [
        (None, None),
        (1, [1, word_id, word_id, 2]),
        (2, [word_id, lead_byte_id]),
        (3, [word_id, None, -1, 10**12]),
    ]
    decoded_df = decode_documents(
        frame(spark, "doc_id bigint, ids array<bigint>, text int", rows), model_path
    )
    assert collect_sorted(decoded_df) == [
        (None, ""),
        (1, "a a"),
        (2, "a�"),
        (3, "a ⁇  ⁇  ⁇ "),
    ]
    schema = "doc_id bigint, text string, ids int"
    assert (
        collect_sorted(
            encode_documents(frame(spark, schema, [(None, "a")] * 2), model_path)
        )
        == [(None, [word_id], 1, 0)] * 2
    )
    assert encode_documents(frame(spark, schema, []), model_path).isEmpty()
