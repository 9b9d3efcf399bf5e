"""Build and analyse the directed company graph defined by analysts' peer lists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinglens.operators.companies import get_ticker_owners
from filinglens.operators.graph import connected_components, page_rank
from filinglens.operators.keyed import lookup_join
from filinglens.operators.requests import explode_peer_sets
from filinglens.scratch import materialize


def peer_edges(requests: DataFrame, companies: DataFrame) -> DataFrame:
    """Return the distinct edges from a target company (`src`) to each other company listed as its peer (`dst`)."""
    owners = get_ticker_owners(companies)
    ticker_pairs = (
        explode_peer_sets(requests)
        .filter("ticker != target")
        .select("target", "ticker")
        .distinct()
    )
    pairs_with_src = lookup_join(
        ticker_pairs,
        owners.selectExpr("ticker AS target", "cik AS src"),
        ["target"],
        "inner",
    )
    return lookup_join(
        pairs_with_src, owners.selectExpr("ticker", "cik AS dst"), ["ticker"], "inner"
    ).select("src", "dst")


def find_peer_groups(edges: DataFrame, companies: DataFrame) -> DataFrame:
    """Group companies into connected components over mutual edges, using the smallest CIK as the group ID."""
    pair_counts = edges.groupBy(
        F.expr("least(src, dst) AS src"), F.expr("greatest(src, dst) AS dst")
    ).count()
    mutual_edges = materialize(pair_counts.filter("count = 2").drop("count"))
    components = materialize(connected_components(mutual_edges))
    groups = components.groupBy("component").agg(
        F.min("node").alias("smallest"), F.count("*").alias("size")
    )
    degrees = (
        mutual_edges.selectExpr("explode(array(src, dst)) AS cik")
        .groupBy("cik")
        .count()
    )
    return (
        companies.join(
            lookup_join(components, groups, ["component"]).withColumnRenamed(
                "node", "cik"
            ),
            "cik",
            "left",
        )
        .join(degrees, "cik", "left")
        .selectExpr(
            "cik",
            "coalesce(smallest, cik) AS group_id",
            "coalesce(size, 1) AS group_size",
            "coalesce(count, 0) AS n_links",
        )
    )


def compute_peer_centrality(edges: DataFrame, companies: DataFrame) -> DataFrame:
    """Compute each company's PageRank as a benchmark peer, in-degree (`n_named_by`) and out-degree (`n_names`)."""
    edges = materialize(edges)
    degrees = (
        edges.selectExpr("stack(2, dst, true, src, false) AS (cik, is_named)")
        .groupBy("cik")
        .agg(
            F.expr("count_if(is_named) AS n_named_by"),
            F.expr("count_if(NOT is_named) AS n_names"),
        )
    )
    scores = page_rank(companies.selectExpr("cik AS node"), edges).withColumnRenamed(
        "node", "cik"
    )
    return (
        scores.join(degrees, "cik", "left")
        .select("cik", "n_named_by", "n_names", "score")
        .fillna(0)
    )
