"""Connected components and PageRank over a table of edges from `src` to `dst`.

No step collects a node's neighbours into a single task: they are either partially aggregated or joined
with the skew-tolerant `lookup_join`, so even a node with a third of all edges is not a bottleneck.
"""

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinglens.operators.keyed import lookup_join
from filinglens.scratch import materialize, new_scratch_path, materialize_to_parquet

# Number of PageRank iterations between checkpoints, and the relative error at which it has converged.
STEPS_PER_CHECKPOINT = 10
CONVERGENCE_TOLERANCE = 4e-10
# Relative changes below this are floating-point noise, which never decays on high-degree nodes.
NOISE_THRESHOLD = 1e-12


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node` and `component` for every node with an edge. A component's id is one of its node ids.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each node is merged into the
    lowest-hash node that it is known to be connected to. This shrinks any graph by a constant
    factor in expectation, so even a long chain takes a logarithmic number of passes.
    """
    scratch_dir = new_scratch_path(edges.sparkSession, "components")
    label_mappings = []
    for level in itertools.count():
        hashed_edges = edges.selectExpr(
            "src", "dst", f"xxhash64(src, {level})", f"xxhash64(dst, {level})"
        )
        representatives = (
            _find_local_representatives(hashed_edges)
            .groupBy("node")
            .agg(F.expr("min_by(choice, hash) AS component"))
        )
        label_mapping = materialize_to_parquet(
            representatives, f"{scratch_dir}/mergers-{level}"
        )
        label_mappings.append(label_mapping)
        contracted_edges = _relabel(
            _relabel(edges, "src", label_mapping), "dst", label_mapping
        ).filter("src != dst")
        canonical_edges = contracted_edges.selectExpr(
            "least(src, dst) AS src", "greatest(src, dst) AS dst"
        )
        edges = materialize_to_parquet(
            canonical_edges.distinct(), f"{scratch_dir}/links-{level}"
        )
        if edges.isEmpty():
            break
    components = label_mappings.pop()
    for label_mapping in reversed(label_mappings):
        components = _relabel(label_mapping, "component", components)
    return components


def _find_local_representatives(hashed_edges: DataFrame) -> DataFrame:
    """Return each node's representative (`choice`): the connected node with the lowest `hash` in its edge batch."""

    def find_batch_representatives(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            src, dst, src_hash, dst_hash = (
                column.to_numpy() for column in batch.columns
            )
            endpoints = np.column_stack(
                [np.concatenate([src_hash, dst_hash]), np.concatenate([src, dst])]
            )
            nodes, node_indices = np.unique(endpoints, axis=0, return_inverse=True)
            src_idx, dst_idx = node_indices.reshape(2, -1)
            root = np.arange(len(nodes))
            while (root[src_idx] != root[dst_idx]).any():
                np.minimum.at(
                    root,
                    np.maximum(root[src_idx], root[dst_idx]),
                    np.minimum(root[src_idx], root[dst_idx]),
                )
                while (root != root[root]).any():
                    root = root[root]
            yield pa.record_batch(
                {"node": nodes[:, 1], "choice": nodes[root, 1], "hash": nodes[root, 0]}
            )

    return hashed_edges.mapInArrow(
        find_batch_representatives, "node bigint, choice bigint, hash bigint"
    )


def _relabel(df: DataFrame, column: str, label_mapping: DataFrame) -> DataFrame:
    joined = lookup_join(
        df,
        label_mapping.selectExpr(f"node AS {column}", "component AS _merged"),
        [column],
    )
    return joined.withColumn(column, F.coalesce("_merged", column)).drop("_merged")


def page_rank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute the PageRank `score` of every `node`, given distinct edges without self-loops. Scores sum to one.

    Dangling nodes distribute their score uniformly, as teleportation does, so both only scale the
    solution of x = 1 + damping * inflow(x). The relative error of each entry of an estimate is bounded
    by the largest change from one more iteration, which provides the stopping criterion.
    """
    edge_weights = edges.groupBy("src").agg((damping / F.count("*")).alias("share"))
    # A zero-weight self-loop keeps each node in the result and carries its earlier estimates forward.
    self_loops = nodes.selectExpr("node AS src", "node AS dst", "0D AS share")
    weighted_edges = materialize_to_parquet(
        lookup_join(edges, edge_weights, ["src"]).unionByName(self_loops),
        new_scratch_path(nodes.sparkSession, "flows"),
    )
    estimates = nodes.selectExpr("node", "1D AS x0")
    max_iterations = math.ceil(math.log(CONVERGENCE_TOLERANCE / 2**64, damping))
    for _ in range(0, max_iterations, STEPS_PER_CHECKPOINT):
        for step in range(STEPS_PER_CHECKPOINT):
            estimates = _run_power_iteration(weighted_edges, estimates, step)
        estimates, error = _extrapolate_scores(materialize(estimates))
        if error <= CONVERGENCE_TOLERANCE:
            break
    return estimates.select(
        "node", (F.col("x0") / estimates.agg(F.sum("x0")).scalar()).alias("score")
    )


def _run_power_iteration(
    weighted_edges: DataFrame, estimates: DataFrame, step: int
) -> DataFrame:
    """Run one power iteration, appending the next estimate to the columns `x0` through `x<step>`.

    Forces a sort-merge join, since a broadcast would collect all nodes on the driver at every iteration.
    """
    return (
        lookup_join(
            weighted_edges,
            estimates.withColumnRenamed("node", "src").hint("merge"),
            ["src"],
            "inner",
        )
        .groupBy(F.expr("dst AS node"))
        .agg(
            *(
                F.expr(f"max(IF(src = dst, x{prev_step}, NULL)) AS x{prev_step}")
                for prev_step in range(step + 1)
            ),
            F.expr(f"1 + sum(share * x{step}) AS x{step + 1}"),
        )
    )


def _extrapolate_scores(estimates: DataFrame) -> tuple[DataFrame, float]:
    """Extrapolate the next `x0` from a series of estimates and return it with a bound on its relative error.

    Reduced rank extrapolation weights the estimates to minimise their combined residual, which more
    than halves the number of iterations. The last estimate is kept if it is better, so convergence
    is never slower than with plain power iteration.
    """
    estimate_columns = [f"x{step + 1}" for step in range(STEPS_PER_CHECKPOINT)]
    delta_exprs = [f"(x{step + 1} - x{step})" for step in range(STEPS_PER_CHECKPOINT)]
    candidate_weights = [
        np.eye(len(delta_exprs))[-1],
        *_solve_extrapolation_weights(estimates, delta_exprs),
    ]
    residual_exprs = [
        f"abs({_weighted_sum_sql(weights, delta_exprs)})"
        for weights in candidate_weights
    ]
    residual_norms = estimates.selectExpr(
        *(
            f"array(coalesce(sum({residual}), 0), coalesce(max({residual} - {NOISE_THRESHOLD}D * {estimate_columns[-1]}), 0))"
            for residual in residual_exprs
        )
    ).first()
    (_, error), best_weights = min(
        zip(residual_norms, candidate_weights), key=lambda candidate: candidate[0]
    )
    return (
        estimates.selectExpr(
            "node", f"{_weighted_sum_sql(best_weights, estimate_columns)} AS x0"
        ),
        error,
    )


def _solve_extrapolation_weights(df: DataFrame, terms: list[str]) -> list[np.ndarray]:
    """Solve for weights that sum to one and minimise the L2 norm of the terms' weighted sum.

    Returns a list holding the weight vector, or an empty list if any term is zero in every row.
    """
    n = len(terms)
    upper_indices = np.triu_indices(n)
    gram_matrix = np.zeros((n, n))
    dot_product_exprs = [
        f"coalesce(sum({terms[i]} * {terms[j]}), 0)" for i, j in zip(*upper_indices)
    ]
    gram_matrix[upper_indices] = gram_matrix.T[upper_indices] = df.selectExpr(
        *dot_product_exprs
    ).first()
    if not gram_matrix.diagonal().all():
        return []
    scale = gram_matrix.diagonal() ** -0.5
    weights = scale * np.linalg.solve(
        gram_matrix * np.outer(scale, scale) + NOISE_THRESHOLD * np.eye(n), scale
    )
    return [weights / weights.sum()]


def _weighted_sum_sql(weights: np.ndarray, terms: list[str]) -> str:
    return " + ".join(f"{weight}D * {term}" for weight, term in zip(weights, terms))
