"""Test connected components, PageRank and nearest neighbours against brute-force results."""

import random

import numpy as np
import pytest

from filinglens.operators import graph
from filinglens.operators.graph import connected_components
from filinglens.operators.neighbours import find_nearest_neighbours
from filinglens.operators.peer_network import compute_peer_centrality
from filinglens.plans import network
from tests.build import frame
from tests.compare import run_sql_definition, collect_sorted

EDGES_SCHEMA = "src bigint, dst bigint"


@pytest.mark.parametrize("links_per_batch", [8, 10_000])
def test_connected_components_of_chain_star_and_pair(spark, links_per_batch):
    spark = spark.newSession()
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", links_per_batch)
    chain = random.Random(1).sample(range(60), 60)
    star = list(range(100, 400))
    pair = [-7, 2**62]
    edges = [
        *zip(chain, chain[1:]),
        *((star[-1], leaf) for leaf in star),
        tuple(pair),
        tuple(reversed(pair)),
    ]
    nodes_by_component: dict[int, list[int]] = {}
    for node, component in collect_sorted(
        connected_components(frame(spark, EDGES_SCHEMA, edges)), "node", "component"
    ):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(nodes_by_component.values()) == [pair, sorted(chain), star]


def assert_solves_page_rank(result, edges: list[tuple[int, int]]) -> None:
    ciks, actual_in_degrees, actual_out_degrees, scores = zip(*collect_sorted(result))
    n = len(ciks)
    src, dst = np.array([[ciks.index(node) for node in edge] for edge in edges]).T
    out_degrees = np.bincount(src, minlength=n)
    transition_matrix = np.tile((out_degrees == 0) / n, (n, 1))
    transition_matrix[dst, src] = 1 / out_degrees[src]
    assert list(actual_in_degrees) == np.bincount(dst, minlength=n).tolist()
    assert list(actual_out_degrees) == out_degrees.tolist()
    assert scores == pytest.approx(
        np.linalg.solve(np.eye(n) - 0.85 * transition_matrix, np.full(n, 0.15 / n)),
        rel=1e-9,
        abs=0,
    )


def test_centrality_matches_exact_solution_with_hub_cycles_and_dangling_nodes(spark):
    rng = random.Random(2)
    edges = {
        (rng.randrange(40), rng.choice([0, rng.randrange(50)])) for _ in range(150)
    }
    edges = sorted(
        {(src, dst) for src, dst in edges if src != dst}
        | {(1, 50), (50, 51), (51, 52), (52, 50)}
    )
    result = compute_peer_centrality(
        frame(spark, EDGES_SCHEMA, edges), spark.range(60).toDF("cik")
    )
    assert result.count() == 60
    assert_solves_page_rank(result, edges)


def test_centrality_handles_edge_case_requests(spark, odd):
    edges = [
        (edge["src"], edge["dst"])
        for edge in run_sql_definition("peer_edges", odd).to_pylist()
    ]
    assert_solves_page_rank(network.peer_centrality(spark, odd), edges)


def test_centrality_is_uniform_without_edges(spark):
    result = compute_peer_centrality(
        frame(spark, EDGES_SCHEMA, []), spark.range(4).toDF("cik")
    )
    assert collect_sorted(result) == [(cik, 0, 0, 0.25) for cik in range(4)]


def test_page_rank_iterations_do_not_broadcast(spark, monkeypatch):
    plans = []
    original_materialize = graph.materialize

    def spy_materialize(df):
        result = original_materialize(df)
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return result

    monkeypatch.setattr(graph, "materialize", spy_materialize)
    edges = [(0, 1), (0, 2), (1, 2)]
    assert_solves_page_rank(
        compute_peer_centrality(
            frame(spark, EDGES_SCHEMA, edges), spark.range(4).toDF("cik")
        ),
        edges,
    )
    assert plans and not any("Broadcast" in plan for plan in plans)


def make_skewed_points() -> list[tuple[float, float]]:
    rng = random.Random(3)
    gaussian_points = [(rng.gauss(8, 1), rng.gauss(1, 2)) for _ in range(300)]
    dense_cluster = [(7 + rng.random() * 1e-11, -10.0) for _ in range(40)]
    return [
        *gaussian_points,
        *dense_cluster,
        *[(8.0, 0.0)] * 200,
        *[(9.5, 10.0)] * 3,
        (-320.0, 10.0),
        (308.0, -10.0),
    ]


@pytest.mark.parametrize(
    "places",
    [make_skewed_points(), [(1.0, 1.0), (1.0, 1.0), (-300.0, 4.0)]],
    ids=["many", "few"],
)
def test_nearest_neighbours_are_exact(spark, places):
    expected = []
    for point_id, (x, y) in enumerate(places):
        neighbours = sorted(
            (np.hypot(x - u, y - v), other_id)
            for other_id, (u, v) in enumerate(places)
            if other_id != point_id
        )
        expected += [
            (point_id, rank, other_id, pytest.approx(distance))
            for rank, (distance, other_id) in enumerate(neighbours[:5], start=1)
        ]
    points_df = frame(
        spark,
        "id bigint, x double, y double",
        [(point_id, *coords) for point_id, coords in enumerate(places)],
    )
    assert collect_sorted(find_nearest_neighbours(points_df, 5)) == expected
