"""Queries for quotes and trading comparables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from filinglens.jobs import exports
from filinglens.operators import comps
from filinglens.operators.requests import resolve_members
from filinglens.plans.shared import (
    load_comps,
    load_member_kpis,
    load_listed_figures,
    load_valid_requests,
)
from filinglens.sources.mappings import DEFAULT_MAPPING, LineMapping
from filinglens.storage.inputs import Inputs
from filinglens.storage.versions import new_version


def normalize_quotes(
    spark: SparkSession, data_dir: str, *, quote_source: str = "on"
) -> DataFrame:
    """Normalize raw vendor responses to one typed quote per fetch."""
    return comps.deduplicate_quotes(Inputs(spark, data_dir, quote_source).quotes)


def comps_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    mapping: LineMapping = DEFAULT_MAPPING,
    quote_source: str = "on",
    fallback_source: str | None = None,
) -> DataFrame:
    """Write the comps for every request: price, enterprise value and multiples of the target and its peers."""
    inputs = Inputs(spark, data_dir, quote_source, fallback_source)
    with new_version(spark, out_dir, "comps") as version_dir:
        return exports.export_comps(
            load_comps(load_valid_requests(inputs), inputs, mapping), version_dir
        )


def comps_by_source(
    spark: SparkSession,
    data_dir: str,
    *,
    mapping: LineMapping = DEFAULT_MAPPING,
    sources: Sequence[str] = ("on", "off"),
) -> DataFrame:
    """Compute comps for every combination of quote source and fallback source, with the origin of each figure."""
    inputs = Inputs(spark, data_dir)
    quotes_by_source = {
        name.strip().lower(): inputs.quotes_from(name, comps.latest_quotes)
        for name in sources
    }
    members = resolve_members(load_valid_requests(inputs), inputs.companies)
    metrics = comps.compute_metrics_by_source(
        members, load_member_kpis(members, inputs, mapping), quotes_by_source
    )
    return metrics.select(
        "quote_source",
        "fallback_source",
        *comps.COMPS_COLUMNS,
        "revenue_origin",
        "ebitda_origin",
    )


def comps_display(
    spark: SparkSession, data_dir: str, *, mapping: LineMapping = DEFAULT_MAPPING
) -> DataFrame:
    """Return the comps for every request, rounded to three decimal places for dashboards."""
    inputs = Inputs(spark, data_dir)
    return comps.comps_display(
        load_comps(load_valid_requests(inputs), inputs, mapping)
    ).select(*comps.COMPS_COLUMNS)


def incomplete_comps(
    spark: SparkSession, data_dir: str, *, mapping: LineMapping = DEFAULT_MAPPING
) -> DataFrame:
    """Find peer set members with missing revenue or EBITDA before a pack is written."""
    inputs = Inputs(spark, data_dir)
    incomplete = comps.find_incomplete_comps(
        load_comps(load_valid_requests(inputs), inputs, mapping)
    )
    return incomplete.select(
        "request_id", "peer_pos", "ticker", "missing_revenue", "missing_ebitda"
    )


def universe_multiples(
    spark: SparkSession, data_dir: str, *, mapping: LineMapping = DEFAULT_MAPPING
) -> DataFrame:
    """Return a screening table with the price, enterprise value and multiples of every listed company."""
    return load_listed_figures(Inputs(spark, data_dir), mapping).select(
        "cik", "ticker", *comps.METRIC_COLUMNS
    )


def peer_valuation(
    spark: SparkSession, data_dir: str, *, mapping: LineMapping = DEFAULT_MAPPING
) -> DataFrame:
    """Compute the implied valuation of each request's target from its peers' multiples."""
    inputs = Inputs(spark, data_dir)
    return comps.compute_peer_valuation(
        load_comps(load_valid_requests(inputs), inputs, mapping)
    )
