"""Tests for word splitting, fingerprints, corpus-wide aggregations, prefix scans and the word cache."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from filinglens.llm import chunks as chunking
from filinglens.llm import staging
from filinglens.llm.arrays import from_binary, offsets_to_row_indices, slice_by_bytes
from filinglens.llm.chunks import (
    ChunkedCorpus,
    count_document_frequencies,
    build_postings,
)
from filinglens.llm.prefix_scan import exclusive_prefix_scan
from filinglens.llm.tokenizing import (
    BroadcastTokenizer,
    WordCache,
    resolve_tokenizer_path,
)
from filinglens.llm.words import RollingHash, WordSpans
from tests.build import frame
from tests.compare import collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    generate_text,
    make_documents_df,
    split_words,
)

TEXTS_STRATEGY = st.lists(st.none() | st.text("abAé\x00 \n ", max_size=40), max_size=6)


@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY, st.booleans())
def test_ngram_fingerprints_match_iff_ngrams_are_equal(texts, fold_case):
    words = WordSpans(pa.array(["sliced off", *texts], pa.string())[1:], fold_case)
    expected = [split_words(text, fold_case) for text in texts]
    assert words.counts.tolist() == [len(doc_words) for doc_words in expected]
    bigrams = [
        bigram for doc_words in expected for bigram in zip(doc_words, doc_words[1:])
    ]
    fingerprints = (
        RollingHash(words.hashes())
        .of(np.flatnonzero(words.remaining() >= 2), 2)
        .tolist()
    )
    assert (
        len(set(bigrams))
        == len(set(fingerprints))
        == len(set(zip(bigrams, fingerprints, strict=True)))
    )


def test_long_word_hashes_depend_on_every_character():
    variants = [
        "a" * position + "b" + "a" * (40 - position) for position in range(41)
    ] + ["a" * n for n in range(1, 42)]
    assert len(set(WordSpans(pa.array(variants), fold_case=False).hashes())) == len(
        variants
    )


def test_slice_by_bytes_covers_every_row_once():
    texts = pa.array(["a" * 9, None, "b" * 30, "", "c", "d" * 10])
    batches = [texts[row_slice].to_pylist() for row_slice in slice_by_bytes(texts, 10)]
    assert batches == [["a" * 9, None, "b" * 30], ["", "c"], ["d" * 10]]
    assert list(slice_by_bytes(texts[:0], 10)) == []
    assert from_binary(pa.chunked_array([], pa.binary()))[1].tolist() == [0]


@pytest.mark.parametrize("max_fan_out", [chunking.MAX_FAN_OUT, 4])
def test_every_chunk_receives_corpus_wide_document_frequencies(
    spark, monkeypatch, max_fan_out
):
    monkeypatch.setattr(chunking, "MAX_FAN_OUT", max_fan_out)
    texts = [f"common {generate_text(seed, 30)}" for seed in range(60)] + [None, ""]

    def hash_words(docs: pa.Table):
        words = WordSpans(docs["text"], fold_case=False)
        return words.hashes(), offsets_to_row_indices(words.offsets)

    def sum_frequency_levels(docs: pa.Table, levels: np.ndarray) -> pa.Table:
        _, doc_indices, ranks = build_postings(*hash_words(docs))
        return pa.table(
            {
                "doc_id": docs["doc_id"],
                "total": np.bincount(doc_indices, levels[ranks], len(docs)).astype(
                    float
                ),
            }
        )

    corpus = ChunkedCorpus(documents(spark, texts), chunk_bytes=1000)
    responses = corpus.ask_frequencies(
        lambda docs: count_document_frequencies(*hash_words(docs))
    )
    doc_frequencies = Counter(word for text in texts for word in set(split_words(text)))
    expected = [
        sum(
            round(4 * np.log2(doc_frequencies[word])) for word in set(split_words(text))
        )
        for text in texts
    ]
    assert collect_sorted(
        corpus.map(sum_frequency_levels, "doc_id bigint, total double", responses)
    ) == list(enumerate(expected))


def test_relays_pre_aggregate_hot_fingerprint_before_final_bucket(spark, monkeypatch):
    monkeypatch.setattr(chunking, "MAX_FAN_OUT", 16)
    n_docs, n_chunks = 2000, 100
    corpus = ChunkedCorpus(
        documents(spark, [""] * n_docs),
        chunk_bytes=n_docs * chunking.ROW_OVERHEAD_BYTES // n_chunks,
    )

    def max_group_size(sizes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return np.maximum(
            np.maximum.reduceat(sizes, starts), np.diff(starts, append=len(sizes))
        )

    responses = corpus.ask(
        lambda _: (np.array([2**63], np.uint64), np.ones(1)),
        np.dtype(np.int64),
        max_group_size,
    )
    result_df = corpus.map(
        lambda _, response: pa.table({"n": response.view(np.int64)}),
        "n bigint",
        responses,
    )
    assert collect_sorted(result_df) == [(10,)] * n_chunks


def test_heavily_duplicated_doc_id_does_not_skew_its_chunk(spark, monkeypatch):
    hot_key_rows = [(0, None), (0, "é"), *((0, f"version {i}") for i in range(998))]
    corpus = ChunkedCorpus(
        make_documents_df(
            spark, hot_key_rows + [(doc_id, "text") for doc_id in range(1, 2001)]
        ),
        chunk_bytes=8000,
    )
    deduplicated_df = corpus.map(
        lambda docs: docs.drop_columns("chunk"),
        "doc_id bigint, text string, n_rows bigint",
    )
    assert collect_sorted(deduplicated_df) == [
        (0, "é", 1000),
        *((doc_id, "text", 1) for doc_id in range(1, 2001)),
    ]
    monkeypatch.setattr(chunking, "_documents", lambda shuffled_rows: shuffled_rows)
    assert max(
        collect_sorted(
            corpus.map(
                lambda shuffled_rows: pa.table({"n": [len(shuffled_rows)]}), "n bigint"
            )
        )
    ) < (200,)


def test_prefix_scan_accumulates_across_blocks_and_resets_per_key(spark):
    rows = [
        ("a", 0, 0, 2, 7),
        ("a", 0, 1, 3, 0),
        ("a", 2, 0, 5, 4),
        ("a", 2, 1, 1, 9),
        ("b", 2, 0, 8, 1),
    ]
    df = frame(spark, "key string, stretch int, place int, n bigint, top bigint", rows)
    result_df = exclusive_prefix_scan(
        df, ["key"], "stretch", "place", n="sum", top="max"
    )
    assert [row[-2:] for row in collect_sorted(result_df)] == [
        (0, 0),
        (2, 7),
        (5, 7),
        (10, 7),
        (0, 0),
    ]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_broadcast_tokenizer_matches_reference_whether_or_not_whitespace_is_dropped(
    spark, name
):
    tokenizer = BroadcastTokenizer(spark, resolve_tokenizer_path(name))
    for texts in (
        [*EDGE_CASE_TEXTS, generate_text(1, 300)],
        [generate_text(1, 400), "the divider \x01 of words"],
    ):
        ids, offsets = tokenizer.encode(pa.array(texts), end_id=7)
        assert [
            doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])
        ] == reference_token_ids(texts, 7, name)


@pytest.mark.parametrize("special", ["", "<|endoftext|>", "<|EndOfText|>"])
def test_case_and_punctuation_fast_paths_preserve_token_ids(spark, special):
    characters = "aJIHsT.,!;'1_- \n\x1c\xa0Ééß×Σ\u030c\u0307\u0331\u037e\u2000<=\u0338"
    rng = random.Random(1)
    fragments = [*characters, "'S", special]
    texts = ["".join(rng.choices(fragments, k=12)) for _ in range(3000)]
    ids, offsets = BroadcastTokenizer(
        spark, resolve_tokenizer_path("word_bpe_49k.json")
    ).encode(pa.array(texts), end_id=7)
    assert [
        doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])
    ] == reference_token_ids(texts, 7)


def test_full_cache_retains_most_frequent_words():
    cache_misses = []

    def encode_as_lengths(words: pa.Array) -> pa.Array:
        cache_misses.extend(words.to_pylist())
        return pa.array(
            [[len(word)] for word in words.to_pylist()], pa.list_(pa.int32())
        )

    cache = WordCache(encode_as_lengths, capacity=1)
    for _ in range(2):
        ids, offsets = cache.encode(pa.array(["rare", "of", "of"]), np.array([0, 1, 3]))
        assert (ids.tolist(), offsets.tolist()) == ([4, 2, 2], [0, 1, 3])
    assert cache_misses == [b"rare", b"of", b"rare"]


def test_broadcasts_only_when_item_count_is_within_threshold(spark):
    def get_join_plan(n_items: int) -> str:
        joined_df = spark.range(9).join(
            staging.broadcast_if_small(spark.range(3), n_items), "id"
        )
        return joined_df._jdf.queryExecution().executedPlan().toString()

    assert "BroadcastHashJoin" in get_join_plan(staging.MAX_BROADCAST_ITEMS)
    assert "SortMergeJoin" in get_join_plan(staging.MAX_BROADCAST_ITEMS + 1)
