"""Near-duplicate embedding detection using randomly rotated binary codes (RaBitQ; Gao and Long, 2024).

Each unit vector is randomly rotated and quantized to the signs of its coordinates, plus a correction
factor: the inner product of that code with the vector. The code's inner product with another vector,
divided by the factor, is an unbiased estimate of their cosine similarity with a known error bound. Pairs
whose upper bound reaches the threshold are verified exactly, so no link is ever below the threshold.

Exact duplicates are removed first. Each label's vectors are then bucketed into cells by random-projection
locality-sensitive hashing (LSH) with several independent tables. The numbers of bits and tables minimize
cost for the same target recall at every size; a small label uses a single cell. Oversized cells are split
into slices, and each pair of slices (a tile) is compared in a task of bounded size that returns only a
spanning forest and link counts.

Near duplicates numerous enough to fill a slice are not compared pairwise. Vectors within half the threshold
angle of a centroid form a dense cluster (the `crowd` column). They are all linked by the triangle inequality,
so they are only compared with vectors outside the cluster.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filinglens.llm.arrays import Batches, from_binary, to_binary, to_list_array
from filinglens.llm.components import union_components, find_connected_components
from filinglens.llm.staging import checkpoint_to_parquet
from filinglens.operators.keyed import deduplicate_by_key, lookup_join

# Approximate cost of shuffling a vector to one more LSH table, measured in cosine estimates.
ESTIMATES_PER_COPY = 2048
MAX_CELL_BITS = 30
# Approximate number of vectors sampled per label to find its largest dense clusters. Missing one only costs time.
DENSE_CLUSTER_SAMPLE_SIZE = 2048
MAX_DENSE_CLUSTERS = 16

_BATCH_ROWS = 256
_BATCH_ELEMENTS = 2**18
_IS_VALID_VECTOR_SQL = "exists(vector, x -> x != 0) AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
_DOT_PRODUCT_SQL = "aggregate(zip_with(vector, {}, (x, y) -> double(x) * y), 0D, (total, term) -> total + term)"
_CODES_SCHEMA = (
    "space bigint, n_vectors bigint, vec_id bigint, copies bigint, vector {}, "
    "code binary, factor double, cells array<int>"
)
_CELL_KEY = ("space", "table", "cell")


@dataclass(frozen=True)
class EmbeddingDedupSettings:
    """Settings for embedding deduplication.

    `recall` is the minimum probability that a pair exactly at the threshold shares a cell; it is higher
    for more similar pairs. An estimate violates its error bound with probability below exp(-confidence^2 / 2).
    """

    threshold: float = 0.93
    confidence: float = 6.0
    recall: float = 0.999
    slice_rows: int = 4096
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.threshold < 1 and 0 < self.recall < 1):
            raise ValueError("the threshold and the recall must lie between 0 and 1")

    def n_tables(self, bits: int) -> int:
        """Return the number of LSH tables needed to reach the target recall with `bits` sign bits per table."""
        collision_probability = (1 - math.acos(self.threshold) / math.pi) ** bits
        return (
            math.ceil(math.log1p(-self.recall) / math.log1p(-collision_probability))
            if bits
            else 1
        )


def find_embedding_components(
    embeddings: DataFrame, settings: EmbeddingDedupSettings = EmbeddingDedupSettings()
) -> DataFrame:
    """Link rows with the same `label` whose `embedding` cosine similarity is at least the threshold.

    Returns one row per `vec_id` with `n_links` (the number of directly linked vectors), `component_id`
    (the smallest id in its connected component) and `kept` (true for that smallest id). A vector has
    no links if its label is null, or if it is null, all zeros or has a null or non-finite element.
    Vectors of different lengths are never linked. Rows with a null id are dropped; rows with the same
    id are deduplicated, keeping the greatest label and breaking ties by the greatest embedding.
    """
    rows = embeddings.selectExpr(
        "bigint(vec_id) AS vec_id", "label", "embedding AS vector"
    ).dropna(subset="vec_id")
    # Identify exact duplicates by a 128-bit digest so that only distinct vectors are processed downstream.
    hashes_sql = "array(xxhash64(1, label, vector), xxhash64(2, vector, label))"
    digest_sql = f"IF(label IS NOT NULL AND {_IS_VALID_VECTOR_SQL}, {hashes_sql}, NULL) AS digest"
    rows = checkpoint_to_parquet(
        deduplicate_by_key(rows, ["vec_id"], ["label DESC", "vector DESC"]).selectExpr(
            "*", digest_sql
        ),
        "vectors",
    )
    valid_rows = rows.dropna(subset="digest")
    digest_counts = valid_rows.groupBy("digest").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies")
    )
    distinct_vectors = valid_rows.join(
        digest_counts.selectExpr("node AS vec_id", "copies"), "vec_id"
    )
    codes = _assign_dense_clusters(
        checkpoint_to_parquet(_encode(distinct_vectors, settings), "vector-codes"),
        settings,
    )
    forest = checkpoint_to_parquet(
        _link_within_tiles(codes, settings).unionByName(_link_dense_clusters(codes)),
        "vector-links",
    )

    components = find_connected_components(
        forest.selectExpr("node AS src", "root AS dst")
    )
    linked_nodes = (
        forest.groupBy("node")
        .agg(F.sum("n_links").alias("n_links"))
        .join(components, "node")
    )
    return lookup_join(
        lookup_join(rows.select("vec_id", "digest"), digest_counts, ["digest"]),
        linked_nodes,
        ["node"],
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) + coalesce(copies - 1, 0) AS n_links",
        "coalesce(component_id, node, vec_id) AS component_id",
        "coalesce(component_id, node, vec_id) = vec_id AS kept",
    )


def generate_random_rotation(dimensions: int, seed: int) -> np.ndarray:
    """Return a uniformly sampled orthogonal matrix."""
    q, r = np.linalg.qr(
        np.random.default_rng([seed, 0]).standard_normal((dimensions, dimensions))
    )
    return q * np.sign(r.diagonal())


def quantize_to_binary(rotated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed sign bits and correction factors of rotated unit vectors."""
    return np.packbits(rotated >= 0, axis=1), np.abs(rotated).sum(axis=1) / math.sqrt(
        rotated.shape[1]
    )


def estimate_cosines(
    codes: np.ndarray, factors: np.ndarray, rotated: np.ndarray
) -> np.ndarray:
    """Return unbiased cosine estimates, with one row per code and one column per rotated vector."""
    dimensions = rotated.shape[1]
    signs = np.unpackbits(codes, axis=1, count=dimensions) * 2.0 - 1
    return (signs / (factors[:, None] * math.sqrt(dimensions))).astype(
        np.float32
    ) @ rotated.T


def compute_estimate_lower_bounds(
    factors: np.ndarray, dimensions: int, settings: EmbeddingDedupSettings
) -> np.ndarray:
    """Return a lower bound on each code's estimate for a pair at the threshold, allowing for rounding error."""
    std_error = np.sqrt(
        np.maximum(factors**-2 - 1, 0)
        * (1 - settings.threshold**2)
        / max(dimensions - 1, 1)
    )
    return settings.threshold - settings.confidence * std_error - 1e-4


def _choose_cell_bits(n_vectors: Column, settings: EmbeddingDedupSettings) -> Column:
    def build_cost_struct(bits: int) -> Column:
        cost = settings.n_tables(bits) * (ESTIMATES_PER_COPY + n_vectors / 2**bits)
        return F.struct(cost.alias("cost"), F.lit(bits).alias("bits"))

    return F.least(*map(build_cost_struct, range(MAX_CELL_BITS + 1)))["bits"]


def _encode(distinct_vectors: DataFrame, settings: EmbeddingDedupSettings) -> DataFrame:
    """Compute each vector's code, factor and `cells` (one per table). A `space` is a (label, vector length) group."""
    rotate = _VectorRotator(settings.seed)

    def encode_batches(batches: Batches) -> Batches:
        for batch in batches:
            for dimensions, bits in set(
                zip(batch["dimensions"].to_pylist(), batch["bits"].to_pylist())
            ):
                rows = batch.filter(
                    pc.and_(
                        pc.equal(batch["dimensions"], dimensions),
                        pc.equal(batch["bits"], bits),
                    )
                )
                rotated = rotate(_to_scaled_doubles(rows["vector"]))
                codes, factors = quantize_to_binary(rotated)
                hyperplane_rng = np.random.default_rng([settings.seed, 1])
                cells = [
                    (rotated @ hyperplane_rng.standard_normal((dimensions, bits)) > 0)
                    @ (1 << np.arange(bits, dtype=np.int32))
                    for _ in range(settings.n_tables(bits))
                ]
                row_offsets = np.arange(len(rows) + 1)
                yield pa.record_batch(
                    {
                        name: rows[name]
                        for name in ("space", "n_vectors", "vec_id", "copies", "vector")
                    }
                    | {
                        "code": to_binary(codes.ravel(), row_offsets * codes.shape[1]),
                        "factor": factors,
                    }
                    | {
                        "cells": to_list_array(
                            np.column_stack(cells).ravel(), row_offsets * len(cells)
                        )
                    }
                )

    with_dimensions = distinct_vectors.withColumn("dimensions", F.size("vector"))
    spaces = with_dimensions.groupBy("label", "dimensions").agg(
        F.min("vec_id").alias("space"),
        F.count("*").alias("n_vectors"),
        _choose_cell_bits(F.count("*"), settings).alias("bits"),
    )
    schema = _CODES_SCHEMA.format(
        distinct_vectors.schema["vector"].dataType.simpleString()
    )
    return (
        lookup_join(with_dimensions, spaces, ["label", "dimensions"])
        .drop("label", "digest")
        .mapInArrow(encode_batches, schema)
    )


def _assign_dense_clusters(
    codes: DataFrame, settings: EmbeddingDedupSettings
) -> DataFrame:
    """Add `crowd`, the dense cluster id: the 1-based index of the first nearby centroid in the space, or 0 if none."""
    # The cosine of half the threshold angle, with a margin for rounding error.
    min_cosine = math.sqrt((1 + settings.threshold) / 2) + 1e-9

    def find_centroids(sample: pa.Table) -> pa.Table:
        vectors = _to_scaled_doubles(sample.sort_by("vec_id")["vector"])
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        min_cluster_size = max(
            2, settings.slice_rows * len(sample) / sample["n_vectors"][0].as_py()
        )
        adjacency = vectors @ vectors.T >= settings.threshold
        centroids = []
        for _ in range(MAX_DENSE_CLUSTERS):
            neighbours = np.flatnonzero(adjacency[adjacency.sum(axis=1).argmax()])
            if len(neighbours) < min_cluster_size:
                break
            centroid = vectors[neighbours].sum(axis=0)
            centroid /= np.linalg.norm(centroid)
            if (
                np.count_nonzero(vectors[neighbours] @ centroid >= min_cosine)
                >= min_cluster_size
            ):
                centroids.append(centroid.tolist())
            adjacency[:, neighbours] = False
        centroid_array = pa.array([centroids or None], pa.list_(pa.list_(pa.float64())))
        return pa.table({"space": sample["space"][:1], "centres": centroid_array})

    sample_filter = f"n_vectors > {settings.slice_rows} AND pmod(xxhash64(space, vec_id), n_vectors) < {DENSE_CLUSTER_SAMPLE_SIZE}"
    samples = (
        codes.filter(sample_filter)
        .select("space", "n_vectors", "vec_id", "vector")
        .groupBy("space")
    )
    centroids = samples.applyInArrow(
        find_centroids, "space bigint, centres array<array<double>>"
    ).dropna()
    membership_sql = f"transform(centres, centre -> {_DOT_PRODUCT_SQL.format('centre')} >= {min_cosine}D * norm)"
    # Vectors whose squared elements could overflow or underflow a double are not assigned to a cluster.
    return (
        lookup_join(codes, checkpoint_to_parquet(centroids, "crowd-centres"), ["space"])
        .selectExpr(
            "*",
            f"IF(centres IS NULL, NULL, sqrt({_DOT_PRODUCT_SQL.format('vector')})) AS norm",
        )
        .selectExpr(
            "*",
            f"IF(norm BETWEEN 1e-100 AND 1e100, array_position({membership_sql}, true), 0) AS crowd",
        )
        .drop("n_vectors", "centres", "norm")
    )


def _link_dense_clusters(codes: DataFrame) -> DataFrame:
    """Return each dense cluster `node` with the cluster's smallest id as `root` and `n_links` to the other members."""
    members = codes.filter("crowd > 0").select("space", "crowd", "vec_id", "copies")
    clusters = members.groupBy("space", "crowd").agg(
        F.min("vec_id").alias("root"), F.sum("copies").alias("total")
    )
    links = lookup_join(members, clusters, ["space", "crowd"])
    return links.selectExpr(
        "vec_id AS node", "root", "total - copies AS n_links"
    ).filter("n_links > 0")


def _link_within_tiles(codes: DataFrame, settings: EmbeddingDedupSettings) -> DataFrame:
    """Return, per tile, each linked `node` with its `n_links` and the smallest node in its component as `root`."""
    rotate = _VectorRotator(settings.seed)
    schema = "node bigint, root bigint, n_links bigint"
    tiles = _tiles(codes, settings).groupBy(*_CELL_KEY, "first", "second")
    return tiles.applyInArrow(lambda tile: _join_tile(tile, rotate, settings), schema)


def _tiles(codes: DataFrame, settings: EmbeddingDedupSettings) -> DataFrame:
    """Replicate each vector once per slice in each of its cells, skipping the slices of its own dense cluster."""
    entries = codes.selectExpr("*", "posexplode(cells) AS (table, cell)")
    # Within a cell, each dense cluster and the unclustered remainder get `n_own` slices, numbered from `low`.
    cell_window = Window.partitionBy(*_CELL_KEY)
    n_group_slices = F.col("n_own")
    slice_ranges = entries.groupBy(*_CELL_KEY, "crowd").agg(
        F.ceil(F.count("*") / settings.slice_rows).alias("n_own")
    )
    slice_ranges = slice_ranges.withColumns(
        {
            "n_slices": F.sum(n_group_slices).over(cell_window),
            "low": F.sum(n_group_slices).over(cell_window.orderBy("crowd"))
            - n_group_slices,
        }
    )
    return (
        lookup_join(entries, slice_ranges.filter("n_slices > 1"), [*_CELL_KEY, "crowd"])
        .fillna({"n_slices": 1, "n_own": 1, "low": 0})
        .selectExpr(
            "*",
            "low + pmod(xxhash64(vec_id), n_own) AS slice",
            "IF(crowd > 0, n_own, 0) AS n_skipped",
        )
        .filter("n_slices > n_skipped")
        .selectExpr("*", "explode(sequence(0L, n_slices - n_skipped - 1)) AS turn")
        .selectExpr("*", "IF(turn < low, turn, turn + n_skipped) AS other")
        .selectExpr(
            *entries.columns,
            "slice",
            "least(slice, other) AS first",
            "greatest(slice, other) AS second",
        )
        .drop("crowd")
    )


class _VectorRotator:
    """Normalizes and rotates vectors. Each task caches one seeded rotation matrix per vector length."""

    def __init__(self, seed: int):
        self._seed, self._matrices = seed, {}

    def __call__(self, vectors: np.ndarray) -> np.ndarray:
        dimensions = vectors.shape[1]
        if dimensions not in self._matrices:
            self._matrices[dimensions] = generate_random_rotation(
                dimensions, self._seed
            )
        return (
            vectors
            / np.linalg.norm(vectors, axis=1, keepdims=True)
            @ self._matrices[dimensions]
        )


def _to_scaled_doubles(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert to float64 rows, each scaled by a power of two to keep squares in range without changing cosines."""
    rows = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    return np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])


def _join_tile(
    tile: pa.Table, rotate: _VectorRotator, settings: EmbeddingDedupSettings
) -> pa.Table:
    tile = tile.sort_by("vec_id")
    ids, copies, factors, slices = (
        tile[name].to_numpy() for name in ("vec_id", "copies", "factor", "slice")
    )
    vectors = _to_scaled_doubles(tile["vector"])
    codes = from_binary(tile["code"])[0].reshape(len(tile), -1)
    table_idx, left_slice, right_slice = (
        tile[name][0].as_py() for name in ("table", "first", "second")
    )
    earlier_cells = (
        pc.list_flatten(tile["cells"]).to_numpy().reshape(len(tile), -1).T[:table_idx]
    )
    norms = np.linalg.norm(vectors, axis=1)
    lower_bounds = compute_estimate_lower_bounds(factors, vectors.shape[1], settings)

    roots = np.arange(len(tile))
    n_links = np.zeros(len(tile), np.int64)
    left_rows = np.flatnonzero(slices == left_slice)
    right_rows = np.flatnonzero(slices == right_slice)
    right_rotated = rotate(vectors[right_rows]).astype(np.float32)
    for batch_rows in np.split(
        left_rows, range(_BATCH_ROWS, len(left_rows), _BATCH_ROWS)
    ):
        left, right = np.nonzero(
            estimate_cosines(codes[batch_rows], factors[batch_rows], right_rotated)
            >= lower_bounds[batch_rows, None]
        )
        left, right = batch_rows[left], right_rows[right]
        # Count each pair only once, in the first table where both vectors share a cell.
        is_new = (left < right) | (left_slice != right_slice)
        for cells in earlier_cells:
            is_new &= cells[left] != cells[right]
        left, right = left[is_new], right[is_new]
        is_linked = (
            _compute_inner_products(vectors, left, right) / (norms[left] * norms[right])
            >= settings.threshold
        )
        left, right = left[is_linked], right[is_linked]
        np.add.at(n_links, left, copies[right])
        np.add.at(n_links, right, copies[left])
        roots = union_components(roots, left, right)
    return pa.table({"node": ids, "root": ids[roots], "n_links": n_links}).filter(
        n_links > 0
    )


def _compute_inner_products(
    vectors: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    products = np.empty(len(left))
    batch_size = max(1, _BATCH_ELEMENTS // vectors.shape[1])
    for start in range(0, len(left), batch_size):
        batch = slice(start, start + batch_size)
        products[batch] = np.einsum(
            "ij,ij->i", vectors[left[batch]], vectors[right[batch]]
        )
    return products
