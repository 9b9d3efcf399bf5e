"""Sync the company table with the ticker directory."""

from pyspark.sql import DataFrame

from filinglens.operators.companies import upsert_companies
from filinglens.sources.directories import parse_directory_entries
from filinglens.storage.warehouse import Warehouse


def sync_tickers(warehouse: Warehouse, pages_df: DataFrame) -> DataFrame:
    """Upsert valid directory entries into the company table and return every company with its `outcome`.

    The entries, and the ticker claims they override, are also upserted into `ticker_claims`, so that a
    later streaming run resumes from this sync's state.
    """
    synced_df = upsert_companies(
        warehouse.companies.read(), parse_directory_entries(pages_df)
    )
    written_df = warehouse.companies.replace(synced_df, "outcome", "claim")
    claim_updates_df = written_df.filter(
        "claim.entry_pos IS NOT NULL OR NOT claim.ticker <=> ticker"
    )
    warehouse.ticker_claims.upsert(claim_updates_df.select("claim.*"))
    return written_df.drop("claim")
