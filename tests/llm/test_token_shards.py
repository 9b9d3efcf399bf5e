"""Test wavelet-matrix shards against uncompressed arrays of the same tokens."""

import itertools
import zlib

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from filinglens.llm.queries import WORD_TOKENIZER_FILE, wavelet_shards
from filinglens.llm.token_shards import write_shards
from filinglens.llm.tokenizing import resolve_tokenizer_path
from filinglens.llm.wavelet import ShardReader, encode_shard
from tests.build import frame
from tests.compare import collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    generate_text,
    load_sample_texts,
)


def encode_shard_bytes(ids: np.ndarray, **options) -> bytes:
    return b"".join(encode_shard(ids, pa.array([5]), np.array([len(ids)]), **options))


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 9) | st.just(70_000), min_size=1, max_size=80),
    st.sampled_from([8, 16, 64]),
)
def test_access_rank_and_select_match_uncompressed_array(tokens, block_bits):
    ids = np.array(tokens, np.uint32)
    reader = ShardReader(
        pa.BufferReader(encode_shard_bytes(ids, block_bits=block_bits))
    )
    assert (
        reader.tokens().tolist()
        == reader.access(np.arange(len(ids))).tolist()
        == tokens
    )
    for token in {*tokens, 11}:
        assert reader.count(token) == tokens.count(token)
        assert (
            reader.occurrences(token).tolist() == np.flatnonzero(ids == token).tolist()
        )


@pytest.mark.parametrize("n_distinct", [255, 256, 257, 65_536, 65_537])
def test_round_trips_alphabet_sizes_at_integer_width_boundaries(n_distinct):
    ids = np.random.default_rng(1).permutation(n_distinct).astype(np.uint32)
    assert np.array_equal(
        ShardReader(pa.BufferReader(encode_shard_bytes(ids))).tokens(), ids
    )


def test_shard_is_smaller_than_raw_ids_and_count_reads_few_bytes():
    ids = (np.random.default_rng(1).zipf(1.2, 2_000_000) % 50_000).astype(np.uint32)
    shard_bytes = encode_shard_bytes(ids)
    read_sizes = []

    class ReadTrackingFile:
        def read_at(self, size: int, offset: int) -> bytes:
            read_sizes.append(size)
            return shard_bytes[offset : offset + size]

    assert len(shard_bytes) < 1.3 * len(ids)
    assert ShardReader(ReadTrackingFile()).count(17) == np.count_nonzero(ids == 17)
    assert sum(read_sizes) < len(shard_bytes) / 8


def test_corrupt_block_raises_instead_of_returning_wrong_tokens():
    # Deliberately corrupt the shard by flipping one bit.
    shard_bytes = bytearray(
        encode_shard_bytes(np.arange(1000, dtype=np.uint32) * 7 % 101)
    )
    shard_bytes[-10] ^= 1
    with pytest.raises(zstandard.ZstdError):
        ShardReader(pa.BufferReader(shard_bytes)).tokens()


def test_sample_round_trips_in_doc_id_order(spark, small_sample):
    texts = dict(sorted(load_sample_texts(small_sample).items()))
    encoded = reference_token_ids(list(texts.values()), 1)
    start_offsets = itertools.accumulate(map(len, encoded), initial=0)
    checksums = [zlib.crc32(np.array(ids, "<u4").tobytes()) for ids in encoded]
    assert collect_sorted(wavelet_shards(spark, small_sample)) == list(
        zip(texts, start_offsets, map(len, encoded), checksums)
    )


def test_lookups_across_shards_handle_edge_case_null_and_duplicate_rows(
    spark, tmp_path
):
    texts = [*EDGE_CASE_TEXTS, *(generate_text(seed, 40) for seed in range(40))]
    rows = [(None, "no id"), (-7, "twice"), (-7, "twice"), *enumerate(texts)]
    docs_df = frame(spark, "doc_id bigint, text string, size string", rows[::-1])
    shards = write_shards(
        docs_df,
        str(tmp_path),
        resolve_tokenizer_path(WORD_TOKENIZER_FILE),
        1,
        shard_tokens=150,
    )
    encoded = reference_token_ids([text for _, text in rows], 1)
    token_entries = [
        (token, doc_id, offset)
        for (doc_id, _), ids in zip(rows, encoded)
        for offset, token in enumerate(ids)
    ]

    assert len(list(tmp_path.glob("*.wm"))) == shards.manifest.count() > 16
    stored_rows = collect_sorted(shards.documents(), "start", "doc_id", "ids")
    assert [
        (doc_id, np.frombuffer(ids, "<u4").tolist()) for _, doc_id, ids in stored_rows
    ] == [(doc_id, ids) for (doc_id, _), ids in zip(rows, encoded)]
    common_token = encoded[-1][0]
    expected_occurrences = [
        (position, *entry[1:])
        for position, entry in enumerate(token_entries)
        if entry[0] == common_token
    ]
    assert collect_sorted(shards.occurrences(common_token)) == expected_occurrences
    assert collect_sorted(shards.counts([common_token, 49_000])) == [
        (common_token, len(expected_occurrences)),
        (49_000, 0),
    ]
    positions_df = spark.range(-2, len(token_entries) + 2).toDF("position")
    assert collect_sorted(shards.tokens_at(positions_df)) == [
        (position, entry[0]) for position, entry in enumerate(token_entries)
    ]
    with pytest.raises(FileExistsError):
        write_shards(
            docs_df, str(tmp_path), resolve_tokenizer_path(WORD_TOKENIZER_FILE), 1
        )


def test_skewed_duplicate_rows_are_written_by_multiple_tasks(spark, tmp_path, request):
    coalesce_conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce_conf_key, "false")
    request.addfinalizer(lambda: spark.conf.unset(coalesce_conf_key))
    docs_df = spark.range(0, 4000, numPartitions=32).selectExpr(
        "id % 2 * id AS doc_id", "'the same text' AS text"
    )
    shards = write_shards(
        docs_df, str(tmp_path), resolve_tokenizer_path(WORD_TOKENIZER_FILE), 1
    )
    assert max(collect_sorted(shards.manifest, "n_docs")) < (1000,)
    doc_ids, (ids,) = [0] * 2000 + list(range(1, 4000, 2)), reference_token_ids(
        ["the same text"], 1
    )
    assert collect_sorted(shards.documents(), "start", "doc_id") == list(
        zip(itertools.count(0, len(ids)), doc_ids)
    )


def test_write_shards_handles_empty_input(spark, tmp_path):
    assert (
        write_shards(
            documents(spark, []),
            str(tmp_path),
            resolve_tokenizer_path(WORD_TOKENIZER_FILE),
            1,
        )
        .documents()
        .isEmpty()
    )
