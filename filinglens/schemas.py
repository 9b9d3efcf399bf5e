"""Spark DDL schemas for the input tables and their JSON payloads."""

from pyspark.sql import DataFrame, SparkSession

FACTS = (
    "fact_id bigint, cik bigint, taxonomy string, tag string, unit string, period_start date, "
    "period_end date, fy int, fp string, form string, filed date, accn string, frame string, val double"
)
COMPANIES = "cik bigint, ticker string, company_name string"
FACT_DOCUMENTS = (
    "delivery_id bigint, cik bigint, fetched_at timestamp_ntz, payload string"
)
TICKER_DIRECTORIES = "directory_id bigint, fetched_at timestamp_ntz, payload string"
QUOTE_SNAPSHOTS = (
    "quote_id bigint, ticker string, fetched_at timestamp_ntz, "
    "fast_info map<string, string>, info map<string, string>"
)
QUOTES = (
    "quote_id bigint, ticker string, fetched_at timestamp_ntz, price double, market_cap double, "
    "currency string, ev double, ttm_revenue double, ttm_ebitda double"
)
PACK_REQUESTS = (
    "request_id bigint, requested_at timestamp_ntz, target_ticker string, peers string"
)
INGEST_REQUESTS = "ingest_id bigint, requested_at timestamp_ntz, tickers string"
MAPPING_FILES = (
    "mapping_name string, unit_priority array<string>, "
    "line_defs array<struct<line_name: string, refs: array<struct<taxonomy: string, tag: string>>>>"
)
LBO_SCENARIOS = (
    "scenario string, entry_multiple double, leverage double, interest_rate double, hold_years int, "
    "exit_multiple double, ebitda_cagr double, paydown double"
)
TAG_REVIEWS = (
    "review_id bigint, taxonomy string, tag string, reviewer string, verdict string"
)

INPUT_TABLES = {
    "facts": FACTS,
    "companies": COMPANIES,
    "fact_documents": FACT_DOCUMENTS,
    "ticker_directories": TICKER_DIRECTORIES,
    "quote_snapshots": QUOTE_SNAPSHOTS,
    "pack_requests": PACK_REQUESTS,
    "ingest_requests": INGEST_REQUESTS,
    "mapping_files": MAPPING_FILES,
    "lbo_scenarios": LBO_SCENARIOS,
    "tag_reviews": TAG_REVIEWS,
}

# JSON leaf fields are read as strings and cast later, so a malformed value only invalidates its own row.
DIRECTORY_JSON = "map<string, struct<cik_str: string, ticker: string, title: string>>"
OBSERVATION_JSON = (
    "struct<start: string, end: string, val: string, accn: string, fy: string, fp: string, "
    "form: string, filed: string, frame: string>"
)
DOCUMENT_JSON = f"struct<facts: map<string, map<string, struct<units: map<string, array<{OBSERVATION_JSON}>>>>>>"


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame. `limit(0)` lets the optimizer recognize it as empty."""
    return spark.createDataFrame([], schema).limit(0)
