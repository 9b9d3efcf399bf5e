"""Streaming jobs that refresh comps as new filings, quotes or requests arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from filinglens.operators.companies import resolve_tickers
from filinglens.operators.comps import (
    LATEST_QUOTE_ORDER,
    company_figures,
    comps_table,
    latest_quotes,
    compute_ticker_metrics,
)
from filinglens.operators.keyed import Wanted, lookup_join
from filinglens.operators.kpis import company_kpis, build_kpi_lines
from filinglens.operators.requests import (
    LATEST_REQUEST_ORDER,
    filter_known_targets,
    latest_requests,
    unknown_targets,
    with_targets,
)
from filinglens.scratch import materialize
from filinglens.sources.mappings import DEFAULT_MAPPING, LineMapping
from filinglens.sources.quotes import parse_quote_snapshots
from filinglens.storage.warehouse import Warehouse
from filinglens.streaming.facts import merge_documents
from filinglens.streaming.runner import start


def stream_refresh_comps(
    warehouse: Warehouse,
    documents: DataFrame,
    snapshots: DataFrame,
    pack_requests: DataFrame,
    mapping: LineMapping = DEFAULT_MAPPING,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally update the fact store, `kpis`, `latest_quotes` and `comps` for a static set of requests.

    Documents and quotes share one query so that each table has a single writer. The first micro-batch
    builds all KPIs and comps; later ones rewrite only the affected companies and tickers.
    """
    requests = with_targets(pack_requests)

    def process_batch(batch_df: DataFrame) -> None:
        # Use all filers in the batch, not only those with new facts, so that a replayed batch still refreshes them.
        filers = merge_documents(warehouse, batch_df.filter("delivery_id IS NOT NULL"))
        if not (filers.is_empty and warehouse.kpis.exists()):
            _refresh_kpis(warehouse, filers, mapping)
        new_quotes = materialize(
            latest_quotes(
                parse_quote_snapshots(batch_df.filter("quote_id IS NOT NULL"))
            )
        )
        warehouse.latest_quotes.merge(new_quotes, LATEST_QUOTE_ORDER)
        if warehouse.comps.exists():
            _refresh_comps(warehouse, filers, new_quotes)
        else:
            _build_comps(warehouse, requests)

    stream_df = documents.unionByName(snapshots, allowMissingColumns=True)
    return start(warehouse, "refresh_comps", stream_df, process_batch, every)


def _refresh_kpis(warehouse: Warehouse, filers: Wanted, mapping: LineMapping) -> None:
    facts = warehouse.all_facts()
    if warehouse.kpis.exists():
        kpis = company_kpis(build_kpi_lines(filers.prune(facts), mapping))
        warehouse.kpis.upsert(filers.values.join(kpis, "cik", "left"))
    else:
        warehouse.kpis.replace(company_kpis(build_kpi_lines(facts, mapping)))


def _build_comps(warehouse: Warehouse, requests: DataFrame) -> None:
    companies = warehouse.companies.read()
    metrics = compute_ticker_metrics(
        companies, warehouse.kpis.read(), warehouse.latest_quotes.read()
    )
    warehouse.comps.replace(
        comps_table(
            filter_known_targets(requests, companies), metrics
        ).sortWithinPartitions("ticker")
    )


def _refresh_comps(warehouse: Warehouse, filers: Wanted, new_quotes: DataFrame) -> None:
    """Recompute metrics for the affected tickers only and upsert their rows in `comps`."""
    companies = warehouse.companies.read()
    affected_tickers = Wanted.among(
        filers.only(companies).select("ticker").union(new_quotes.select("ticker")),
        "ticker",
    )
    resolved_df = materialize(
        resolve_tickers(affected_tickers.values, affected_tickers.prune(companies))
    )
    kpis = Wanted(resolved_df).prune(warehouse.kpis.read())
    quotes = affected_tickers.prune(warehouse.latest_quotes.read())
    comps_keys = affected_tickers.prune(warehouse.comps.read()).select(
        "request_id", "peer_pos", "ticker"
    )
    warehouse.comps.upsert(
        lookup_join(
            comps_keys, company_figures(resolved_df, kpis, quotes), ["ticker"], "inner"
        )
    )


def stream_pack_requests(
    warehouse: Warehouse,
    pack_requests: DataFrame,
    quotes: DataFrame,
    mapping: LineMapping = DEFAULT_MAPPING,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally update `target_comps` for each target's latest request and record `unknown_targets`.

    Metrics are computed once, when the stream starts. The latest requests are stored in a table because
    in a stateful query Spark would not split the skewed join on a peer that appears in most requests.
    """
    companies = warehouse.companies.read()
    kpis = company_kpis(build_kpi_lines(warehouse.all_facts(), mapping))
    metrics = materialize(compute_ticker_metrics(companies, kpis, quotes))

    def process_batch(batch_df: DataFrame) -> None:
        new_requests = materialize(latest_requests(batch_df))
        warehouse.latest_requests.merge(new_requests, LATEST_REQUEST_ORDER)
        requests = materialize(warehouse.latest_requests.matching(new_requests))
        warehouse.unknown_targets.upsert(unknown_targets(requests, companies))
        warehouse.target_comps.upsert(
            comps_table(filter_known_targets(requests, companies), metrics)
        )

    return start(
        warehouse, "pack_requests", with_targets(pack_requests), process_batch, every
    )
