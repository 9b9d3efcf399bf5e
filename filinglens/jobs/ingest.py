"""Ingest company documents into the fact store and compact the store."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinglens.operators.companies import resolve_tickers
from filinglens.operators.facts import (
    NATURAL_KEY,
    dedup_facts,
    find_new_facts,
    with_fact_ids,
)
from filinglens.operators.keyed import Wanted, lookup_join
from filinglens.operators.requests import count_ticker_mentions
from filinglens.scratch import materialize, new_scratch_path, materialize_to_parquet
from filinglens.session import run_concurrently
from filinglens.sources.documents import (
    filter_valid_observations,
    flatten_documents,
    filter_rejected_observations,
)
from filinglens.storage.warehouse import Warehouse


@dataclass(frozen=True)
class IngestResult:
    """All observations parsed from the documents, and the new facts appended to the store."""

    observations: DataFrame
    added: DataFrame


def validate_documents(warehouse: Warehouse, documents_df: DataFrame) -> DataFrame:
    """Parse the documents once, quarantine invalid observations, and return both valid and invalid ones."""
    flattened_df = flatten_documents(
        documents_df.select("delivery_id", "cik", "fetched_at", "payload")
    )
    observations_df = materialize_to_parquet(
        flattened_df, new_scratch_path(warehouse.spark, "observations")
    )
    warehouse.quarantine.upsert(filter_rejected_observations(observations_df))
    return observations_df


def ingest_documents(
    warehouse: Warehouse, documents_df: DataFrame, company_filter: Wanted | None = None
) -> IngestResult:
    """Append valid facts that are not yet in the store, optionally restricted by `company_filter`.

    Existing facts are never modified.
    """
    observations_df, existing_df, max_fact_id = run_concurrently(
        warehouse.spark,
        lambda: validate_documents(
            warehouse,
            company_filter.only(documents_df) if company_filter else documents_df,
        ),
        lambda: (company_filter or Wanted.among(documents_df)).prune(
            warehouse.all_facts()
        ),
        warehouse.highest_fact_id,
    )
    new_facts_df = with_fact_ids(
        find_new_facts(filter_valid_observations(observations_df), existing_df),
        max_fact_id,
    )
    return IngestResult(
        observations_df,
        warehouse.facts.append(new_facts_df, approve=warehouse.reserve_fact_ids),
    )


def ingest_universe(
    warehouse: Warehouse, ticker_lists_df: DataFrame, documents_df: DataFrame
) -> DataFrame:
    """Ingest documents for the companies in the comma-separated `tickers` column and return a per-ticker summary."""
    tickers_df = materialize(
        resolve_tickers(
            count_ticker_mentions(ticker_lists_df), warehouse.companies.read()
        )
    )
    company_filter = Wanted(tickers_df)
    result = ingest_documents(warehouse, documents_df, company_filter)
    observation_counts_df = result.observations.groupBy("cik").agg(
        F.expr("count(*) AS n_observations"), F.expr("count(reason) AS n_rejected")
    )
    added_counts_df = result.added.groupBy("cik").agg(F.expr("count(*) AS n_added"))
    delivered_df = (
        company_filter.prune(documents_df)
        .selectExpr("cik", "true AS is_delivered")
        .distinct()
    )
    return lookup_join(
        tickers_df,
        delivered_df.join(observation_counts_df, "cik", "left").join(
            added_counts_df, "cik", "left"
        ),
        ["cik"],
    ).selectExpr(
        "ticker",
        "n_mentions",
        "cik",
        "CASE WHEN is_delivered THEN 'ingested' WHEN is_known THEN 'no_document' ELSE 'unknown_ticker' END AS status",
        *(
            f"coalesce({column}, 0) AS {column}"
            for column in ("n_observations", "n_rejected", "n_added")
        ),
    )


def compact_facts(warehouse: Warehouse) -> DataFrame:
    """Rewrite the store deduplicated by natural key, and return the remaining rows with their `n_copies`.

    Each file is sorted by tag and CIK, so scans that filter on a few tags can skip most of the data.
    """
    tag_first_key = ["tag", *(column for column in NATURAL_KEY if column != "tag")]
    compacted_df = dedup_facts(
        warehouse.facts.read(), tag_first_key
    ).sortWithinPartitions("tag", "cik")
    return warehouse.facts.replace(compacted_df, "n_copies")
