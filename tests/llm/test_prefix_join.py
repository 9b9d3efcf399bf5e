"""Test the grouped prefix join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction

import duckdb
import pytest

from filinglens.llm import chunks, prefix_join
from filinglens.llm.prefix_join import find_jaccard_components
from filinglens.llm.queries import jaccard_classes, read_sql_definition
from tests.build import frame
from tests.compare import assert_tables_equal, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    generate_words,
    generate_text,
    split_words,
)


def brute_force_similarity_join(texts: list, width: int, threshold: str) -> list[tuple]:
    """Return the ID, shingle set size, connected component ID and link count of each document."""
    shingle_sets = []
    for text in texts:
        words = split_words(text, fold_case=True)
        shingle_sets.append(
            {
                tuple(words[start : start + width])
                for start in range(max(len(words) - width, 0) + 1)
                if words
            }
        )

    def is_similar(left: set, right: set) -> bool:
        return bool(left) and len(left & right) >= Fraction(threshold) * len(
            left | right
        )

    neighbours = [
        [
            j
            for j, right in enumerate(shingle_sets)
            if i != j and is_similar(left, right)
        ]
        for i, left in enumerate(shingle_sets)
    ]
    components = {}
    for root in range(len(shingle_sets)):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in components:
                components[node] = root
                stack += neighbours[node]
    return [
        (i, len(shingle_sets[i]), components[i], len(neighbours[i]))
        for i in range(len(shingle_sets))
    ]


def make_adversarial_corpus() -> list:
    """Return a shuffled corpus of hard cases for the similarity join.

    Includes clusters near the threshold, a chain of overlapping texts, duplicates, a tiny vocabulary and edge cases.
    """
    rng = random.Random(1)
    words = generate_words(3, 200)
    texts = [
        replace_words(generate_text(seed, 80), rng.sample(range(80), rng.randint(0, 3)))
        for seed in (1, 2)
        for _ in range(60)
    ]
    texts += [" ".join(words[start : start + 60]) for start in range(0, 90, 2)]
    texts += [" ".join(words[100 : 100 + n]) for n in range(1, 30)]
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 14))) for _ in range(80)]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(4, 50),
        generate_text(4, 50).upper().replace(" ", "\n"),
        "É",
        "é",
    ]
    texts += [
        generate_text(5, 20_000),
        replace_words(generate_text(5, 20_000), range(0, 20_000, 500)),
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("width", "threshold", "block_sets"), [(3, "0.9", 8), (5, "0.8", 1024)]
)
def test_components_match_brute_force(spark, width, threshold, block_sets):
    texts = make_adversarial_corpus()
    components_df = find_jaccard_components(
        documents(spark, texts), width, float(threshold), block_sets=block_sets
    )
    assert collect_sorted(components_df.drop("n_rows")) == [
        row[:3] for row in brute_force_similarity_join(texts, width, threshold)
    ]


@pytest.mark.parametrize("max_fan_out", [chunks.MAX_FAN_OUT, 4])
def test_link_counts_match_brute_force_regardless_of_fan_out_limit(
    spark, monkeypatch, max_fan_out
):
    monkeypatch.setattr(chunks, "MAX_FAN_OUT", max_fan_out)
    texts = make_adversarial_corpus()
    components_df = find_jaccard_components(
        documents(spark, texts),
        3,
        0.8,
        count_links=True,
        block_sets=8,
        chunk_bytes=30_000,
    )
    assert collect_sorted(components_df.drop("n_rows")) == brute_force_similarity_join(
        texts, 3, "0.8"
    )


def test_large_near_duplicate_cluster_avoids_pairwise_block_comparison(
    spark, monkeypatch
):
    original_verify = prefix_join._verify
    verified_row_counts = []
    monkeypatch.setattr(
        prefix_join,
        "_verify",
        lambda df, *args: verified_row_counts.append(df.count())
        or original_verify(df, *args),
    )
    texts = [f"{generate_text(1, 150)} serial-{index}" for index in range(2000)]
    components_df = find_jaccard_components(documents(spark, texts), block_sets=64)
    assert collect_sorted(components_df.select("component_id").distinct()) == [(0,)]
    assert sum(verified_row_counts) < 1.1 * len(texts)


def test_jaccard_classes_match_sql_definition_on_sample(spark, small_sample):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{small_sample}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(
            read_sql_definition("jaccard_classes")
        ).to_arrow_table()
    assert_tables_equal(jaccard_classes(spark, small_sample), expected)


def test_handles_null_and_duplicate_ids_column_collisions_and_empty_input(spark):
    schema = "doc_id bigint, text string, chunk string, component_id int"
    rows = [
        (None, "b c"),
        (1, "a"),
        (1, "b c"),
        (1, None),
        (-(2**63), "B C"),
        (2**63 - 1, "a"),
    ]
    assert collect_sorted(find_jaccard_components(frame(spark, schema, rows))) == [
        (-(2**63), 1, -(2**63), 1),
        (1, 1, -(2**63), 3),
        (2**63 - 1, 1, 2**63 - 1, 1),
    ]
    assert find_jaccard_components(frame(spark, schema, [])).isEmpty()
