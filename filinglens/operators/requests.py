"""Transformations for analyst pack requests (a target and its peers) and ingest requests (tickers to load)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinglens.functions.text import parse_ticker_list
from filinglens.operators.companies import resolve_tickers, get_ticker_owners
from filinglens.operators.keyed import deduplicate_by_key, lookup_join
from filinglens.scratch import materialize

LATEST_REQUEST_ORDER = ("requested_at DESC", "request_id DESC")


def with_targets(pack_requests: DataFrame) -> DataFrame:
    """Uppercase the requested ticker as `target`, producing the `requests` input that the other functions expect."""
    return pack_requests.selectExpr(
        "request_id", "requested_at", "upper(target_ticker) AS target", "peers"
    )


def latest_requests(requests: DataFrame) -> DataFrame:
    """Return the latest request for each target, which is the one used to build its pack."""
    return deduplicate_by_key(requests, ["target"], LATEST_REQUEST_ORDER)


def filter_known_targets(requests: DataFrame, companies: DataFrame) -> DataFrame:
    """Return the requests whose target matches a company ticker."""
    return lookup_join(
        requests, companies.selectExpr("ticker AS target"), ["target"], "left_semi"
    )


def unknown_targets(requests: DataFrame, companies: DataFrame) -> DataFrame:
    """Return the requests whose target does not match any company ticker."""
    return lookup_join(
        requests, companies.selectExpr("ticker AS target"), ["target"], "left_anti"
    )


def get_target_companies(requests: DataFrame, companies: DataFrame) -> DataFrame:
    """Return one row with `target` and `cik` for each requested company."""
    owners = get_ticker_owners(companies).selectExpr("ticker AS target", "cik")
    return owners.join(requests.select("target").distinct(), "target", "left_semi")


def explode_peer_sets(requests: DataFrame) -> DataFrame:
    """Return one row per request member: the target at `peer_pos` 0, then its peers. Duplicates are kept."""
    members = F.array_prepend(parse_ticker_list(F.col("peers")), F.col("target"))
    return requests.select("*", F.posexplode(members).alias("peer_pos", "ticker")).drop(
        "peers"
    )


def resolve_members(requests: DataFrame, companies: DataFrame) -> DataFrame:
    """Add `cik` to the `explode_peer_sets` rows, materialized because both the facts and comps lookups use them."""
    members = resolve_tickers(
        explode_peer_sets(requests), companies.select("cik", "ticker")
    )
    return materialize(members.drop("is_known"))


def count_ticker_mentions(ingest_requests: DataFrame) -> DataFrame:
    """Count the occurrences of each ticker across the `tickers` lists."""
    tickers = ingest_requests.select(
        F.explode(parse_ticker_list(F.col("tickers"))).alias("ticker")
    )
    return tickers.groupBy("ticker").agg(F.count("*").alias("n_mentions"))
