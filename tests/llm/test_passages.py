"""Tests for chaining and alignment against quadratic references, and for removal of every exact duplicate passage."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from filinglens.llm import chunks, staging
from filinglens.llm.chaining import align_chain, chain_matches
from filinglens.llm.passages import remove_passages, find_repeated_passages
from filinglens.llm.queries import passage_dedup
from tests.build import frame
from tests.compare import collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    generate_words,
    generate_text,
    load_sample_texts,
    split_words,
)


def edit_distance(source: list, target: list) -> int:
    row = list(range(len(target) + 1))
    for i, source_word in enumerate(source, 1):
        previous_row, row = row, [i]
        for j, target_word in enumerate(target):
            row.append(
                min(
                    previous_row[j] + (source_word != target_word),
                    previous_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def assert_sound_and_complete(texts: dict[int, str], results: list) -> None:
    """Assert that all exact 50-word duplicates are removed, every removal is a real match, and nothing else changes."""
    words_by_doc = {
        doc_id: split_words(text, fold_case=True) for doc_id, text in texts.items()
    }
    seen_hashes = set()
    assert sorted(row.doc_id for row in results) == sorted(texts)
    for row in sorted(results):
        doc_words = words_by_doc[row.doc_id]
        window_hashes = [
            hash(tuple(doc_words[i : i + 50])) for i in range(len(doc_words) - 49)
        ]
        removed_positions = {
            position
            for passage in row.passages
            for position in range(passage.start, passage.end)
        }
        assert all(
            i in removed_positions and i + 49 in removed_positions
            for i, window_hash in enumerate(window_hashes)
            if window_hash in seen_hashes
        )
        seen_hashes.update(window_hashes)
        assert split_words(row.text) == [
            word
            for i, word in enumerate(split_words(texts[row.doc_id]))
            if i not in removed_positions
        ]
        assert row.passages or row.text == texts[row.doc_id]
        for (
            start,
            end,
            source_doc_id,
            source_start,
            source_end,
            n_edits,
        ) in row.passages:
            assert source_doc_id < row.doc_id and end - start >= max(50, 5 * n_edits)
            assert (
                end - start > 400
                or edit_distance(
                    doc_words[start:end],
                    words_by_doc[source_doc_id][source_start:source_end],
                )
                <= n_edits
            )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 60), st.integers(0, 60), st.integers(1, 9)),
        min_size=1,
        unique=True,
    )
)
def test_first_chain_is_optimal_and_each_match_is_in_exactly_one_chain(matches):
    def gap_penalty(earlier: tuple, later: tuple) -> float:
        gaps = [later[axis] - earlier[axis] - earlier[2] for axis in (0, 1)]
        return 0.25 * sum(gaps) if min(gaps) >= 0 else float("inf")

    best_scores = {}
    for match in sorted(matches):
        best_scores[match] = match[2] + max(
            [
                0,
                *(
                    score - gap_penalty(earlier, match)
                    for earlier, score in best_scores.items()
                ),
            ]
        )
    first_chain, *other_chains = chain_matches(
        sorted(matches), gap_cost=0.25, max_gap=100, max_overlap=0
    )
    assert sum(length for *_, length in first_chain) - sum(
        map(gap_penalty, first_chain, first_chain[1:])
    ) == max(best_scores.values())
    assert sorted(sum(other_chains, first_chain)) == sorted(matches)


@settings(deadline=None, database=None)
@given(*[st.lists(st.sampled_from("abc"), max_size=8)] * 2)
def test_gap_cost_between_matches_equals_edit_distance(doc_gap, source_gap):
    prefix = list(range(50))
    suffix = list(range(50, 100))
    chain = [(0, 0, 50), (50 + len(doc_gap), 50 + len(source_gap), 50)]
    alignments = list(
        align_chain(
            prefix + doc_gap + suffix,
            prefix + source_gap + suffix,
            chain,
            edit_cost=5,
            reach=20,
        )
    )
    assert alignments == [
        (
            0,
            100 + len(doc_gap),
            0,
            100 + len(source_gap),
            edit_distance(doc_gap, source_gap),
        )
    ]


def test_alignment_rejects_false_positive_match():
    assert (
        list(
            align_chain(
                list(range(60)), list(range(1, 61)), [(0, 0, 60)], edit_cost=5, reach=20
            )
        )
        == []
    )


def test_removes_only_duplicate_passages_from_sample(spark, sample):
    results = passage_dedup(spark, sample).collect()
    assert_sound_and_complete(load_sample_texts(sample), results)
    assert 0.05 < sum(row.n_passages > 0 for row in results) / len(results) < 0.4


def test_relayed_shuffle_finds_same_passages_as_direct_shuffle(
    spark, small_sample, monkeypatch
):
    docs_df = spark.read.parquet(f"{small_sample}/documents.parquet")
    expected = collect_sorted(find_repeated_passages(docs_df, chunk_bytes=20_000))
    monkeypatch.setattr(chunks, "MAX_FAN_OUT", 4)
    assert (
        collect_sorted(find_repeated_passages(docs_df, chunk_bytes=20_000))
        == expected
        != []
    )


def test_removes_exact_fuzzy_fragmented_and_periodic_passages(spark):
    passage = generate_text(1, 120)
    fragmented_words = generate_words(2, 60)
    rng = random.Random(1)
    fuzzy_words = replace_words(passage, range(10, 120, 17)).split()
    fuzzy_words[35:37], fuzzy_words[70:70] = [], ["two", "more"]
    texts = [
        f"{generate_text(10, 30)} {passage} {generate_text(11, 30)}",
        f"{generate_text(12, 20)}\n{passage.upper()}\n{generate_text(13, 5)}",
        f"{generate_text(14, 25)} {' '.join(fuzzy_words)} {generate_text(15, 25)}",
        " ".join(passage.split()[:49]),
        " ".join(passage.split()[:50]),
        # Every short seed of the fragmented passage first occurs in one of two documents below the minimum passage length.
        " ".join(fragmented_words[:40]),
        " ".join(fragmented_words[20:]),
        f"{generate_text(16, 9)} {' '.join(fragmented_words)}",
        f"{' '.join(fragmented_words)} {generate_text(17, 9)}",
        f"{generate_text(3, 70)} {generate_text(3, 70)}",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "again " * 3000,
        "tick tock " * 90,
        "tock tick " * 700,
        generate_text(4, 30_000),
        replace_words(generate_text(4, 30_000), range(0, 30_000, 40)),
        *(
            " ".join(
                rng.choices([generate_text(5, 9), generate_text(6, 21), "x"], k=12)
            )
            for _ in range(30)
        ),
    ]
    docs_df = documents(spark, texts)
    passages_df = find_repeated_passages(docs_df, chunk_bytes=40_000)
    results = sorted(remove_passages(docs_df, passages_df, report="passages").collect())
    assert_sound_and_complete(dict(enumerate(texts)), results)
    assert [[tuple(passage) for passage in row.passages] for row in results[:10]] == [
        [],
        [(20, 140, 0, 30, 150, 0)],
        [(25, 145, 0, 30, 150, 11)],
        [],
        [(0, 50, 0, 30, 80, 0)],
        [],
        [],
        [],
        [(0, 60, 7, 9, 69, 0)],
        [],
    ]
    assert results[1].text == f"{generate_text(12, 20)}\n{generate_text(13, 5)}"


def test_finds_fuzzy_passage_when_most_of_it_first_occurs_in_third_document(spark):
    shared_prefix = generate_text(1, 45)
    passage = f"{shared_prefix} {generate_text(2, 15)}"
    passages_df = find_repeated_passages(
        documents(spark, [shared_prefix, passage, replace_words(passage, [30])])
    )
    assert collect_sorted(
        passages_df, "doc_id", "source_doc_id", "start", "end", "n_edits"
    ) == [(2, 1, 0, 60, 1)]


def test_finds_fuzzy_passage_when_all_short_seeds_first_occur_elsewhere(spark):
    words = generate_words(1, 60)
    fragments = [" ".join(words[start : start + 18]) for start in range(0, 43, 6)]
    passage = " ".join(words)
    passages_df = find_repeated_passages(
        documents(spark, [*fragments, passage, replace_words(passage, [30])])
    )
    assert collect_sorted(
        passages_df, "doc_id", "source_doc_id", "start", "end", "n_edits"
    ) == [(9, 8, 0, 60, 1)]


def test_finds_passages_with_every_sixth_seventh_or_eighth_word_changed(spark):
    steps = (6, 7, 8)
    near_duplicates = [
        replace_words(generate_text(step, 60), range(5, 55, step)) for step in steps
    ]
    passages_df = find_repeated_passages(
        documents(
            spark, [*(generate_text(step, 60) for step in steps), *near_duplicates]
        )
    )
    assert collect_sorted(passages_df, "doc_id", "source_doc_id", "start", "end") == [
        (3, 0, 0, 60),
        (4, 1, 0, 60),
        (5, 2, 0, 60),
    ]


@pytest.mark.parametrize("broadcast_items", [0, 100])
def test_handles_null_and_duplicate_ids_and_column_name_collisions_with_and_without_broadcast(
    spark, monkeypatch, broadcast_items
):
    monkeypatch.setattr(staging, "MAX_BROADCAST_ITEMS", broadcast_items)
    text = generate_text(1, 60)
    rows = [
        (None, text, 1),
        (1, text, 2),
        (2, f"z {text}", 3),
        (2, f"z {text}", 4),
        (2, "a", 5),
    ]
    rows += [(3, text, 6), (4, "", 7)]
    docs_df = frame(
        spark, "doc_id bigint, text string, found int, row int, `text_hash.x` int", rows
    )
    deduplicated_df = remove_passages(
        docs_df, find_repeated_passages(docs_df), drop_emptied=True
    )
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted(deduplicated_df, "found", "text") == [
        (1, text),
        (2, text),
        (3, "z "),
        (4, "z "),
        (5, "a"),
        (7, ""),
    ]


def test_empty_input_produces_empty_output(spark):
    docs_df = documents(spark, [])
    assert remove_passages(docs_df, find_repeated_passages(docs_df)).isEmpty()
