"""Point-in-time statements, KPIs and multiples without look-ahead bias.

A fact becomes available on its filing date, so facts without one are excluded from point-in-time values.
"""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinglens.operators.companies import get_ticker_owners
from filinglens.operators.comps import deduplicate_quotes, latest_quotes, with_multiples
from filinglens.operators.keyed import deduplicate_by_key, lookup_join
from filinglens.operators.kpis import (
    KPI_COLUMNS,
    KPI_LINES,
    TRAILING_QUARTERS,
    build_kpi_aggregates,
)
from filinglens.operators.ordered import as_of_join
from filinglens.operators.requests import explode_peer_sets
from filinglens.operators.statements import (
    BALANCE_LINES,
    BEST_CANDIDATE_ORDER,
    LINE_KEY,
    get_period_forms,
    build_line_candidates,
    filter_periodic_facts,
)
from filinglens.sources.mappings import DEFAULT_MAPPING, LineMapping

_PARTITION_BY_LINE = f"PARTITION BY {', '.join(LINE_KEY)}"
_QUOTE_STRUCT = "struct(quote_id, price, market_cap, ttm_revenue, ttm_ebitda)"


def statements_as_of(candidates: DataFrame, as_of_date: datetime.date) -> DataFrame:
    """Return the statement lines as of a date, each with its `current_val` and an `is_revised` flag."""
    flagged = candidates.withColumn(
        "was_known", (F.col("filed") <= as_of_date).eqNullSafe(True)
    )
    best_candidates = deduplicate_by_key(
        flagged, [*LINE_KEY, "was_known"], BEST_CANDIDATE_ORDER
    )
    current_val_sql = f"first(val) OVER ({_PARTITION_BY_LINE} ORDER BY {', '.join(BEST_CANDIDATE_ORDER)}) AS current_val"
    return (
        best_candidates.selectExpr("*", current_val_sql)
        .filter("was_known")
        .selectExpr("*", "val != current_val AS is_revised")
    )


def line_versions(candidates: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each statement value; `valid_to` is exclusive.

    Candidates are deduplicated to the best one per filing date before windowing. A candidate supersedes
    the previous one unless a higher-priority tag was filed earlier, and starts a new version only if
    the value changes.
    """
    filing_date_window = f"OVER ({_PARTITION_BY_LINE} ORDER BY filed)"
    return (
        deduplicate_by_key(
            candidates.filter("filed IS NOT NULL"),
            [*LINE_KEY, "filed"],
            BEST_CANDIDATE_ORDER,
        )
        .selectExpr(
            *LINE_KEY,
            "filed",
            "val",
            f"tag_rank = min(tag_rank) {filing_date_window} AS takes_over",
        )
        .filter("takes_over")
        .selectExpr("*", f"val <=> lag(val) {filing_date_window} AS is_repeat")
        .filter("NOT is_repeat")
        .selectExpr(
            *LINE_KEY,
            "filed AS valid_from",
            f"lead(filed) {filing_date_window} AS valid_to",
            "val",
        )
    )


def kpi_history(facts: DataFrame, mapping: LineMapping = DEFAULT_MAPPING) -> DataFrame:
    """Compute each company's KPIs as of every date on which it filed quarterly figures.

    A value is valid from its filing date until it is restated or displaced by newer quarters. It is
    exploded only over the filing dates in that interval, so each date sums at most four values per line.
    """
    quarterly_forms = get_period_forms("Q")
    # The join below implies that `cik` is not null. Filtering explicitly lets both branches reuse one scan.
    filing_dates = (
        build_line_candidates(
            facts.filter("cik IS NOT NULL AND filed IS NOT NULL"),
            mapping,
            quarterly_forms,
        )
        .groupBy("cik")
        .agg(F.collect_set("filed").alias("days"))
    )
    versions = line_versions(
        build_line_candidates(facts, mapping.only(KPI_LINES), quarterly_forms)
    )
    active_values = (
        _with_displacement_date(versions.repartition("cik"))
        .selectExpr(
            "cik",
            "line_name",
            "val",
            "valid_from",
            "least(valid_to, displaced_on) AS valid_to",
        )
        .filter("(valid_from < valid_to) IS NOT FALSE")
        .join(filing_dates, "cik")
        .selectExpr(
            "cik",
            "line_name",
            "val",
            "explode(filter(days, day -> day >= valid_from AND (day < valid_to) IS NOT FALSE)) AS known_on",
        )
    )
    date_spine = filing_dates.selectExpr("cik", "explode_outer(days) AS known_on")
    return (
        active_values.unionByName(date_spine, allowMissingColumns=True)
        .groupBy("cik", "known_on")
        .agg(*build_kpi_aggregates())
    )


def _with_displacement_date(versions: DataFrame) -> DataFrame:
    """Add `displaced_on`: the first date on which one later balance, or four later flow values, had been filed.

    Scanning from newest to oldest, n later periods are available on the earliest date on which some later
    period and n - 1 periods after it have all been filed. This takes one running minimum per n.
    """
    later_periods_window = "OVER (PARTITION BY cik, line_name ORDER BY period_end DESC RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    df = versions.selectExpr("*", f"min(valid_from) {later_periods_window} AS later_1")
    for n in range(2, TRAILING_QUARTERS + 1):
        all_filed_date = (
            f"IF(later_{n - 1} IS NULL, NULL, greatest(valid_from, later_{n - 1}))"
        )
        df = df.selectExpr(
            "*", f"min({all_filed_date}) {later_periods_window} AS later_{n}"
        )
    is_balance = F.col("line_name").isin(*BALANCE_LINES)
    displaced_on = F.when(is_balance, F.col("later_1")).otherwise(
        F.col(f"later_{TRAILING_QUARTERS}")
    )
    return df.select(*versions.columns, displaced_on.alias("displaced_on"))


def compute_multiples_history(
    quotes: DataFrame, companies: DataFrame, history: DataFrame
) -> DataFrame:
    """Compute multiples for every quote of a listed company, using `kpi_history` as of the quote date."""
    company_quotes = lookup_join(
        deduplicate_quotes(quotes),
        get_ticker_owners(companies).select("ticker", "cik"),
        ["ticker"],
        "inner",
    )
    quote_rows = company_quotes.selectExpr(
        "quote_id", "cik", "fetched_at", f"{_QUOTE_STRUCT} AS quote"
    )
    quotes_with_kpis = as_of_join(
        quote_rows, _to_kpi_events(history), "cik", "fetched_at"
    )
    return with_multiples(quotes_with_kpis).select("*", "kpis.known_on")


def comps_as_requested(
    requests: DataFrame, companies: DataFrame, history: DataFrame, quotes: DataFrame
) -> DataFrame:
    """Compute each request's comps from the quotes and `kpi_history` as of the request time."""
    owners = get_ticker_owners(companies).select("cik", "ticker")
    kpi_events = _to_kpi_events(history).join(owners, "cik").drop("cik")
    events = _to_quote_events(quotes).unionByName(kpi_events, allowMissingColumns=True)
    members_as_of_request = as_of_join(
        explode_peer_sets(requests), events, "ticker", "requested_at"
    )
    return with_multiples(members_as_of_request).select(
        "*", "quote.quote_id", "kpis.known_on"
    )


def find_stale_packs(
    requests: DataFrame, companies: DataFrame, facts: DataFrame, quotes: DataFrame
) -> DataFrame:
    """Count each request's distinct members that have filed a report or changed price since it was made."""
    last_filings = (
        filter_periodic_facts(facts)
        .groupBy("cik")
        .agg(F.max("filed").alias("last_filed"))
    )
    current_state = (
        get_ticker_owners(companies)
        .join(last_filings, "cik")
        .join(latest_quotes(quotes), "ticker", "full")
    )
    members = explode_peer_sets(requests).drop("peer_pos").distinct()
    members_as_of_request = as_of_join(
        members, _to_quote_events(quotes), "ticker", "requested_at"
    )
    return (
        lookup_join(
            members_as_of_request,
            current_state.select("ticker", "last_filed", "price"),
            ["ticker"],
        )
        .groupBy("target", "request_id")
        .agg(
            F.expr("count(*) AS n_members"),
            F.expr("count_if(last_filed > date(requested_at)) AS n_refiled"),
            F.expr("count_if(NOT price <=> quote.price) AS n_repriced"),
        )
        .selectExpr("*", "n_refiled + n_repriced > 0 AS is_stale")
    )


def _to_quote_events(quotes: DataFrame) -> DataFrame:
    return quotes.selectExpr(
        "ticker",
        "fetched_at AS since",
        "quote_id AS event_id",
        f"{_QUOTE_STRUCT} AS quote",
    )


def _to_kpi_events(history: DataFrame) -> DataFrame:
    kpi_struct = f"struct(known_on, {', '.join(KPI_COLUMNS)}) AS kpis"
    return history.selectExpr(
        "cik", "CAST(known_on AS timestamp_ntz) AS since", "0L AS event_id", kpi_struct
    )
