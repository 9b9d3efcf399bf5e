"""Queries for companies and their tickers."""

from pyspark.sql import DataFrame, SparkSession

from filinglens.jobs import sync
from filinglens.operators import companies, requests
from filinglens.scratch import materialize_to_parquet
from filinglens.sources.directories import parse_directory_entries
from filinglens.storage.inputs import Inputs
from filinglens.storage.versions import new_version


def read_ticker_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and validate the entries of all ticker directory pages, in document order."""
    return parse_directory_entries(Inputs(spark, data_dir).directories)


def sync_tickers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the directory pages into the company table and return the outcome for each company."""
    inputs = Inputs(spark, data_dir)
    return sync.sync_tickers(inputs.warehouse(warehouse_dir), inputs.directories)


def ticker_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickers claimed by multiple companies, and the company each is assigned to after a sync."""
    inputs = Inputs(spark, data_dir)
    return companies.find_ticker_conflicts(
        inputs.companies, parse_directory_entries(inputs.directories)
    )


def ticker_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the version history of each company's tickers and names, which a sync would overwrite."""
    history = companies.ticker_history(read_ticker_directory(spark, data_dir))
    with new_version(spark, out_dir, "ticker_history") as version_dir:
        return materialize_to_parquet(history, version_dir)


def resolve_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every ticker in the ingest requests to catch typos before loading any data."""
    inputs = Inputs(spark, data_dir)
    return companies.resolve_tickers(
        requests.count_ticker_mentions(inputs.ingest_requests), inputs.companies
    )


def resolve_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target and peers of every pack request, in order, each with its matching company, if any."""
    inputs = Inputs(spark, data_dir)
    members = requests.explode_peer_sets(requests.with_targets(inputs.pack_requests))
    return companies.resolve_tickers(
        members.select("request_id", "peer_pos", "ticker"), inputs.companies
    )
