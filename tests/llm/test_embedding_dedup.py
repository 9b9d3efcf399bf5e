"""Tests for binary quantization and its error bounds, and for similarity links against exact all-pairs cosines."""

import math

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from filinglens.llm import embedding_dedup
from filinglens.llm.embedding_dedup import (
    EmbeddingDedupSettings,
    quantize_to_binary,
    find_embedding_components,
    estimate_cosines,
    compute_estimate_lower_bounds,
    generate_random_rotation,
)
from filinglens.llm.queries import embedding_classes, read_sql_definition
from tests.build import arrow, frame
from tests.compare import assert_tables_equal, collect_sorted

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def reference_embedding_classes(table):
    with duckdb.connect() as connection:
        connection.register("embeddings", table)
        return connection.sql(read_sql_definition("embedding_classes")).to_arrow_table()


def generate_clustered_vectors(n_vectors: int, n_clusters: int) -> np.ndarray:
    """Generate clustered vectors with a within-cluster cosine similarity of about 0.93."""
    rng = np.random.default_rng(1)
    centroids = rng.standard_normal((n_clusters, 48))
    return centroids[
        rng.integers(n_clusters, size=n_vectors)
    ] + 0.27 * rng.standard_normal((n_vectors, 48))


def generate_near_duplicates(
    n_vectors: int, noise: float | np.ndarray, tilt: float = 0.0
) -> list:
    """Generate noisy copies of a fixed centroid, shifted by `tilt` along a second direction."""
    centroid, tilt_direction = np.random.default_rng(2).standard_normal((2, 48))
    return (
        centroid
        + tilt * tilt_direction
        + noise * np.random.default_rng(n_vectors).standard_normal((n_vectors, 48))
    ).tolist()


@pytest.fixture
def tiled(monkeypatch):
    """Record the number of dense clusters (`crowd`) and of rows sent to tiles for each `_tiles` call."""
    original_tiles = embedding_dedup._tiles
    call_stats = []

    def spy_tiles(codes, settings):
        dense_clusters_df = (
            codes.filter("crowd > 0").select("space", "crowd").distinct()
        )
        tiles_df = original_tiles(codes, settings)
        call_stats.append((dense_clusters_df.count(), tiles_df.count()))
        return tiles_df

    monkeypatch.setattr(embedding_dedup, "_tiles", spy_tiles)
    return call_stats


def test_cosine_estimates_are_unbiased_and_within_bounds():
    pair = np.zeros((2, 64))
    pair[0, 0], pair[1, :2] = 1, (0.93, math.sqrt(1 - 0.93**2))
    estimates = []
    for seed in range(1000):
        rotated = pair @ generate_random_rotation(64, seed)
        codes, factors = quantize_to_binary(rotated)
        estimates.append(estimate_cosines(codes[:1], factors[:1], rotated[1:])[0, 0])
        assert (
            estimates[-1]
            >= compute_estimate_lower_bounds(factors, 64, EmbeddingDedupSettings())[0]
        )
    assert np.mean(estimates) == pytest.approx(0.93, abs=0.004)


def test_lower_bounds_prune_unrelated_pairs():
    vectors = np.random.default_rng(1).standard_normal((1000, 64))
    rotated = (
        vectors
        / np.linalg.norm(vectors, axis=1, keepdims=True)
        @ generate_random_rotation(64, 0)
    )
    codes, factors = quantize_to_binary(rotated)
    is_candidate = (
        estimate_cosines(codes, factors, rotated)
        >= compute_estimate_lower_bounds(factors, 64, EmbeddingDedupSettings())[:, None]
    )
    assert is_candidate.diagonal().all() and is_candidate.sum() < 1020


def test_matches_reference_with_sliced_cells_duplicates_and_invalid_vectors(spark):
    vectors = generate_clustered_vectors(500, 6).tolist()
    vectors += [vectors[0]] * 40 + [[2 * x for x in vectors[0]]] * 2
    vectors += [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, 2.0],
        [3.0],
        [4.0],
    ] * 4
    labels = [None if i % 25 == 24 else i % 2 for i in range(len(vectors))]
    table = arrow(
        SCHEMA, [(1000 - i, *row) for i, row in enumerate(zip(vectors, labels))]
    )
    assert_tables_equal(
        find_embedding_components(
            spark.createDataFrame(table), EmbeddingDedupSettings(slice_rows=60)
        ),
        reference_embedding_classes(table),
    )


def test_multiple_hash_tables_reach_target_recall_without_double_counting_links(
    spark, monkeypatch
):
    monkeypatch.setattr(embedding_dedup, "ESTIMATES_PER_COPY", 16)
    table = arrow(
        SCHEMA,
        [
            (vec_id, vector, 0)
            for vec_id, vector in enumerate(
                generate_clustered_vectors(1500, 250).tolist()
            )
        ],
    )
    actual_links = np.array(
        collect_sorted(
            find_embedding_components(spark.createDataFrame(table)), "vec_id", "n_links"
        )
    )[:, 1]
    exact_links = (
        reference_embedding_classes(table).sort_by("vec_id")["n_links"].to_numpy()
    )
    assert (actual_links <= exact_links).all()
    assert actual_links.sum() >= 0.998 * exact_links.sum() > 1000


def test_matches_reference_with_adjacent_dense_clusters_and_border_points(spark, tiled):
    vectors = (
        generate_near_duplicates(300, 0.05)
        + generate_near_duplicates(200, 0.05, tilt=0.45)
        + generate_near_duplicates(150, 0.05, tilt=2)
    )
    vectors += (
        generate_near_duplicates(100, np.linspace(0.1, 0.5, 100)[:, None])
        + generate_clustered_vectors(100, 6).tolist()
        + vectors[:2] * 20
    )
    table = arrow(
        SCHEMA, [(2000 - i, vector, i % 2) for i, vector in enumerate(vectors)]
    )
    assert_tables_equal(
        find_embedding_components(
            spark.createDataFrame(table), EmbeddingDedupSettings(slice_rows=40)
        ),
        reference_embedding_classes(table),
    )
    assert tiled[0][0] == 6


@pytest.mark.parametrize(
    ("estimates_per_copy", "most_sent"), [(2048, 6000), (64, 40_000)]
)
def test_counts_dense_cluster_links_without_cross_joining_slices(
    spark, monkeypatch, tiled, estimates_per_copy, most_sent
):
    monkeypatch.setattr(embedding_dedup, "ESTIMATES_PER_COPY", estimates_per_copy)
    vectors = generate_near_duplicates(3000, 0.1) + np.eye(48)[:20].tolist()
    df = frame(
        spark, SCHEMA, [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors)]
    )
    actual = collect_sorted(
        find_embedding_components(df, EmbeddingDedupSettings(slice_rows=30)),
        "vec_id",
        "n_links",
        "component_id",
    )
    assert actual == [
        (vec_id, 2999, 0) if vec_id < 3000 else (vec_id, 0, vec_id)
        for vec_id in range(len(vectors))
    ]
    # Cross-joining the cluster's 100 slices would shuffle 300,000 rows for a single hash table.
    assert tiled[0][1] < most_sent


def test_extreme_norms_do_not_cause_false_dense_cluster_membership(spark):
    vectors = generate_near_duplicates(60, 0.01)
    member = np.array(vectors[0])
    non_member = np.eye(48)[0]
    vectors += [
        (scale * vector).tolist()
        for vector in (member, non_member)
        for scale in (1e-300, 1e300)
    ]
    df = frame(
        spark,
        "vec_id bigint, embedding array<double>, label int",
        [(*row, 0) for row in enumerate(vectors)],
    )
    actual = collect_sorted(
        find_embedding_components(df, EmbeddingDedupSettings(slice_rows=20)),
        "vec_id",
        "n_links",
        "component_id",
    )
    assert actual == [
        *((vec_id, 61, 0) for vec_id in range(62)),
        (62, 1, 62),
        (63, 1, 62),
    ]


def test_sample_matches_sql_definition(spark, sample):
    assert_tables_equal(
        embedding_classes(spark, sample),
        reference_embedding_classes(pq.read_table(f"{sample}/embeddings.parquet")),
    )


def test_handles_null_and_duplicate_ids_extreme_values_column_name_collisions_and_empty_input(
    spark,
):
    schema = (
        "vec_id bigint, embedding array<double>, label string, node int, vector int"
    )
    rows = [
        (None, [1, 1], "a"),
        (1, [1e300, 1e300], "a"),
        (2, [1e-300, 1e-300], "a"),
        (2, [1, 1], None),
    ]
    assert collect_sorted(
        find_embedding_components(frame(spark, schema, rows * 2))
    ) == [(1, 1, 1, True), (2, 1, 1, False)]
    assert find_embedding_components(frame(spark, schema, [])).isEmpty()
