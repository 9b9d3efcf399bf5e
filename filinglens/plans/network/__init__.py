"""Graph queries on analyst-selected peers."""

from pyspark.sql import DataFrame, SparkSession

from filinglens.operators import peer_network
from filinglens.operators.requests import with_targets
from filinglens.storage.inputs import Inputs


def peer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the peer graph: companies linked as peers directly or transitively."""
    inputs = Inputs(spark, data_dir)
    return peer_network.find_peer_groups(_load_peer_edges(inputs), inputs.companies)


def peer_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's centrality in the peer graph, as a measure of its importance as a benchmark."""
    inputs = Inputs(spark, data_dir)
    return peer_network.compute_peer_centrality(
        _load_peer_edges(inputs), inputs.companies
    )


def _load_peer_edges(inputs: Inputs) -> DataFrame:
    return peer_network.peer_edges(with_targets(inputs.pack_requests), inputs.companies)
