"""Maintain the company table and track current and historical ticker ownership.

A claim is a record that associates a filer with a ticker and name. Stored rows and directory entries
are both claims; stored rows are treated as older than any entry.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinglens.operators.keyed import deduplicate_by_key, lookup_join
from filinglens.operators.ordered import with_previous
from filinglens.scratch import materialize

CLAIM_ORDER_COLUMNS = ("fetched_at", "directory_id", "entry_pos")
LATEST_CLAIM_ORDER = tuple(f"{column} DESC" for column in CLAIM_ORDER_COLUMNS)


def ticker_claims(companies: DataFrame, entries: DataFrame) -> DataFrame:
    """Union the stored companies with the valid directory entries."""
    valid_entries = entries.filter("is_valid").drop("is_valid")
    return companies.select("cik", "ticker", "company_name").unionByName(
        valid_entries, allowMissingColumns=True
    )


def settle_tickers(last_claims: DataFrame) -> DataFrame:
    """Build companies from each filer's latest `claim`. A ticker goes to its latest claimant; others get null."""
    owners = deduplicate_by_key(
        last_claims, ["ticker"], [*LATEST_CLAIM_ORDER, "cik"]
    ).select("cik", "ticker")
    claims = last_claims.selectExpr("cik", "company_name", "struct(*) AS claim")
    return claims.join(owners, "cik", "left").select(
        "cik", "ticker", "company_name", "claim"
    )


def with_upsert_outcome(upserted: DataFrame, existing: DataFrame) -> DataFrame:
    """Add `outcome`: whether each company is inserted, updated or unchanged relative to the existing table."""
    previous_values = existing.selectExpr(
        "cik", "struct(ticker, company_name) AS before"
    )
    return upserted.join(previous_values, "cik", "left").selectExpr(
        *upserted.columns,
        """CASE WHEN before IS NULL THEN 'inserted'
                WHEN before <=> struct(ticker, company_name) THEN 'unchanged'
                ELSE 'updated' END AS outcome""",
    )


def upsert_companies(companies: DataFrame, entries: DataFrame) -> DataFrame:
    """Upsert directory entries into the company table, adding `claim` and `outcome`. Rows are never deleted."""
    last_claims = deduplicate_by_key(
        ticker_claims(companies, entries), ["cik"], LATEST_CLAIM_ORDER
    )
    return with_upsert_outcome(settle_tickers(last_claims), companies)


def find_ticker_conflicts(companies: DataFrame, entries: DataFrame) -> DataFrame:
    """Return tickers that have been claimed by multiple filers, along with the final owner of each."""
    claims = ticker_claims(companies, entries).drop("company_name")
    cik_ticker_pairs = deduplicate_by_key(claims, ["cik", "ticker"], LATEST_CLAIM_ORDER)
    last_claims = deduplicate_by_key(cik_ticker_pairs, ["cik"], LATEST_CLAIM_ORDER)
    owners = deduplicate_by_key(last_claims, ["ticker"], [*LATEST_CLAIM_ORDER, "cik"])
    return (
        cik_ticker_pairs.groupBy("ticker")
        .agg(
            F.count("*").alias("n_ciks"),
            F.sort_array(F.collect_list("cik")).alias("ciks"),
        )
        .filter("ticker IS NOT NULL AND n_ciks > 1")
        .join(owners.selectExpr("ticker", "cik AS holder_cik"), "ticker", "left")
    )


def ticker_history(entries: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per interval in which a filer's ticker and name are unchanged."""
    latest_entries = deduplicate_by_key(
        entries.filter("is_valid"), ["cik", "fetched_at"], LATEST_CLAIM_ORDER
    )
    states = materialize(
        latest_entries.selectExpr(
            "cik", "fetched_at", "struct(ticker, company_name) AS state"
        )
    )
    with_starts = with_previous(states, ["cik"], ["fetched_at"], "state").selectExpr(
        "cik",
        "fetched_at",
        "state",
        "IF(state <=> previous_state, NULL, fetched_at) AS start",
    )
    # Each entry counts toward its own interval and, if it starts that interval, closes the previous one.
    interval_events = with_previous(
        with_starts, ["cik"], ["fetched_at"], "start"
    ).selectExpr(
        "cik",
        """stack(2,
            coalesce(start, previous_start), NULL, state,
            previous_start, start, NULL
        ) AS (valid_from, valid_to, state)""",
    )
    return (
        interval_events.filter("valid_from IS NOT NULL")
        .groupBy("cik", "valid_from")
        .agg(
            F.max("valid_to").alias("valid_to"),
            F.max("state").alias("state"),
            F.count("state").alias("n"),
        )
        .selectExpr("cik", "valid_from", "valid_to", "state.*", "n AS n_sightings")
    )


def get_ticker_owners(companies: DataFrame) -> DataFrame:
    """Return one company per ticker, keeping the lowest CIK if a ticker is duplicated."""
    return deduplicate_by_key(
        companies.filter("ticker IS NOT NULL"), ["ticker"], ["cik"]
    )


def get_company_by_ticker(companies: DataFrame, ticker: str) -> DataFrame:
    """Look up a company by `ticker`, given in any letter case. Returns at most one row."""
    return get_ticker_owners(companies.filter(F.col("ticker") == ticker.upper()))


def resolve_tickers(df: DataFrame, companies: DataFrame) -> DataFrame:
    """Add the `cik` and `company_name` for each row's `ticker`, and an `is_known` flag."""
    return lookup_join(df, get_ticker_owners(companies), ["ticker"]).selectExpr(
        "*", "cik IS NOT NULL AS is_known"
    )
