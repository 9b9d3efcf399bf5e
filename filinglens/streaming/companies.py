"""Streaming sync of companies from ticker directory pages."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from filinglens.operators.companies import (
    LATEST_CLAIM_ORDER,
    settle_tickers,
    ticker_claims,
    with_upsert_outcome,
)
from filinglens.operators.keyed import Wanted
from filinglens.scratch import materialize
from filinglens.sources.directories import parse_directory_entries
from filinglens.storage.warehouse import Warehouse
from filinglens.streaming.runner import start


def stream_sync_tickers(
    warehouse: Warehouse, pages: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Incrementally update `companies`, ordering entries by fetch time rather than arrival time.

    Each micro-batch resolves ownership only for the tickers it contains and those its filers previously held.
    """

    def process_batch(batch_df: DataFrame) -> None:
        entries = materialize(batch_df.filter("is_valid"))
        existing_df = warehouse.companies.read()
        filers = Wanted.among(entries).only(existing_df)
        tickers = Wanted.among(
            entries.select("ticker").union(filers.select("ticker")), "ticker"
        )
        warehouse.ticker_claims.merge(
            ticker_claims(tickers.only(existing_df), entries), LATEST_CLAIM_ORDER
        )
        resolved_df = materialize(
            settle_tickers(tickers.only(warehouse.ticker_claims.read()))
        )
        changed_df = with_upsert_outcome(
            resolved_df, Wanted(resolved_df).prune(existing_df)
        ).filter("outcome != 'unchanged'")
        warehouse.companies.upsert(changed_df)

    return start(
        warehouse, "sync_tickers", parse_directory_entries(pages), process_batch, every
    )
