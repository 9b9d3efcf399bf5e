"""Trading comparables: valuation multiples from market values and trailing financials.

KPIs and quotes are computed once per ticker and then joined to the members of all requests, so
a frequently requested ticker costs no more than any other.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinglens.functions.valuation import enterprise_value
from filinglens.operators.companies import get_ticker_owners
from filinglens.operators.keyed import deduplicate_by_key, lookup_join
from filinglens.operators.requests import explode_peer_sets

METRIC_COLUMNS = (
    "price",
    "market_cap",
    "ev",
    "ttm_revenue",
    "ttm_ebitda",
    "ev_revenue",
    "ev_ebitda",
)
COMPS_COLUMNS = ("request_id", "peer_pos", "ticker", *METRIC_COLUMNS)
LATEST_QUOTE_ORDER = ("fetched_at DESC", "quote_id DESC")


def deduplicate_quotes(quotes: DataFrame) -> DataFrame:
    """Return one row per fetch. Rows that share a `quote_id` are exact duplicates."""
    return quotes.distinct()


def latest_quotes(quotes: DataFrame) -> DataFrame:
    """Return the latest quote for each ticker, even if that fetch failed. Nulls are never forward-filled."""
    return deduplicate_by_key(quotes, ["ticker"], LATEST_QUOTE_ORDER)


def with_fundamentals_from(quotes: DataFrame, fallback_quotes: DataFrame) -> DataFrame:
    """Return the latest quotes, with the fallback revenue and EBITDA taken from `fallback_quotes`."""
    fundamental_columns = ["ttm_revenue", "ttm_ebitda"]
    fundamentals = latest_quotes(fallback_quotes).select("ticker", *fundamental_columns)
    return (
        latest_quotes(quotes)
        .drop(*fundamental_columns)
        .join(fundamentals, "ticker", "full")
    )


def daily_prices(priced_quotes: DataFrame) -> DataFrame:
    """Aggregate deduplicated quotes into daily open, high, low and close (OHLC) prices per ticker."""
    return (
        priced_quotes.groupBy("ticker", "quote_date")
        .agg(
            F.expr("min_by(price, struct(fetched_at, quote_id)) AS open_price"),
            F.expr("max(price) AS high_price"),
            F.expr("min(price) AS low_price"),
            F.expr("max_by(price, struct(fetched_at, quote_id)) AS close_price"),
            F.expr("count(*) AS n_quotes"),
        )
        .selectExpr("*", "close_price / open_price AS day_move")
    )


def with_multiples(df: DataFrame, vendor_fallback: bool = True) -> DataFrame:
    """Add the `METRIC_COLUMNS` to rows that have a `quote` and a `kpis` struct, either of which may be null.

    With `vendor_fallback`, trailing revenue and EBITDA each fall back to the vendor's value when missing;
    enterprise value never does. Negative multiples are kept, and currencies are not converted.
    """
    ttm_template = (
        "coalesce(kpis.{0}, quote.{0}) AS {0}" if vendor_fallback else "kpis.{0}"
    )
    ev = enterprise_value(
        F.col("quote.market_cap"), F.col("kpis.total_debt"), F.col("kpis.cash")
    )
    return df.select("*", "quote.price", "quote.market_cap", ev.alias("ev")).selectExpr(
        "*",
        ttm_template.format("ttm_revenue"),
        ttm_template.format("ttm_ebitda"),
        "try_divide(ev, ttm_revenue) AS ev_revenue",
        "try_divide(ev, ttm_ebitda) AS ev_ebitda",
    )


def compute_ticker_metrics(
    companies: DataFrame,
    kpis: DataFrame,
    quotes: DataFrame,
    vendor_fallback: bool = True,
) -> DataFrame:
    """Compute current metrics for every ticker that belongs to a company or has a quote."""
    return with_multiples(
        _join_kpis_and_quotes(get_ticker_owners(companies), kpis, quotes, "full"),
        vendor_fallback,
    )


def company_figures(
    companies: DataFrame,
    kpis: DataFrame,
    quotes: DataFrame,
    vendor_fallback: bool = True,
) -> DataFrame:
    """Compute current metrics for every company, including those without facts or quotes."""
    return with_multiples(
        _join_kpis_and_quotes(companies, kpis, quotes, "left"), vendor_fallback
    )


def compute_member_metrics(
    members: DataFrame, kpis: DataFrame, quotes: DataFrame, vendor_fallback: bool = True
) -> DataFrame:
    """Add current metrics to rows that already have a `ticker` and its `cik`. Tickers may repeat in `members`.

    `quotes` must have one row per ticker, as returned by `latest_quotes`.
    """
    with_kpis = lookup_join(members, _to_kpis_struct(kpis), ["cik"])
    return with_multiples(
        lookup_join(with_kpis, _to_quote_struct(quotes), ["ticker"]), vendor_fallback
    )


def _join_kpis_and_quotes(
    companies: DataFrame, kpis: DataFrame, quotes: DataFrame, how: str
) -> DataFrame:
    with_kpis = companies.select("cik", "ticker").join(
        _to_kpis_struct(kpis), "cik", "left"
    )
    return with_kpis.join(_to_quote_struct(latest_quotes(quotes)), "ticker", how)


def _to_kpis_struct(kpis: DataFrame) -> DataFrame:
    return kpis.selectExpr("cik", "struct(* EXCEPT (cik)) AS kpis")


def _to_quote_struct(quotes: DataFrame) -> DataFrame:
    return quotes.selectExpr("ticker", "struct(* EXCEPT (ticker)) AS quote")


def comps_table(requests: DataFrame, ticker_metrics: DataFrame) -> DataFrame:
    """Join each request's members to the output of `compute_ticker_metrics`. Unmatched peers are kept."""
    return lookup_join(explode_peer_sets(requests), ticker_metrics, ["ticker"])


def compute_metrics_by_source(
    members: DataFrame, kpis: DataFrame, sources: Mapping[str, DataFrame]
) -> DataFrame:
    """Compute member metrics for every combination of `quote_source` and `fallback_source` in `sources`.

    `revenue_origin` and `ebitda_origin` record where each value came from: 'filings', 'vendor' or 'missing'.
    """
    joined = lookup_join(members, _to_kpis_struct(kpis), ["cik"])
    source_structs = []
    for index, (name, quotes) in enumerate(sources.items()):
        joined = lookup_join(
            joined,
            _to_quote_struct(quotes).withColumnRenamed("quote", f"quote_{index}"),
            ["ticker"],
        )
        source_structs.append(
            F.struct(F.lit(name).alias("name"), F.col(f"quote_{index}").alias("quote"))
        )
    source_pairs = (
        joined.select(
            "*", F.inline(F.array(*source_structs)).alias("quote_source", "market")
        )
        .select(
            "*", F.inline(F.array(*source_structs)).alias("fallback_source", "fallback")
        )
        .selectExpr(
            "*",
            "struct(market.price, market.market_cap, fallback.ttm_revenue, fallback.ttm_ebitda) AS quote",
        )
    )
    origin_template = "nvl2(kpis.ttm_{0}, 'filings', nvl2(ttm_{0}, 'vendor', 'missing')) AS {0}_origin"
    return with_multiples(source_pairs).selectExpr(
        "*", origin_template.format("revenue"), origin_template.format("ebitda")
    )


def find_incomplete_comps(comps: DataFrame) -> DataFrame:
    """Return rows whose revenue or EBITDA is missing from both the filings and the vendor data."""
    flagged = comps.selectExpr(
        "*",
        "ttm_revenue IS NULL AS missing_revenue",
        "ttm_ebitda IS NULL AS missing_ebitda",
    )
    return flagged.filter("missing_revenue OR missing_ebitda")


def comps_display(comps: DataFrame) -> DataFrame:
    """Round the metric columns to three decimal places, using half-even rounding."""
    return comps.withColumns({metric: F.bround(metric, 3) for metric in METRIC_COLUMNS})


def compute_peer_valuation(comps: DataFrame) -> DataFrame:
    """Compute quartiles over distinct peers, and the EV implied by the median, per request and multiple."""
    members = comps.filter("peer_pos = 0 OR ticker != target").selectExpr(
        "request_id",
        "ticker",
        "peer_pos = 0 AS is_target",
        "ev_revenue",
        "ttm_revenue",
        "ev_ebitda",
        "ttm_ebitda",
    )
    multiples = members.distinct().selectExpr(
        "request_id",
        "is_target",
        """stack(2,
            'ev_revenue', ev_revenue, ttm_revenue,
            'ev_ebitda', ev_ebitda, ttm_ebitda
        ) AS (metric, multiple, base)""",
    )
    peer_filter = "FILTER (WHERE NOT is_target AND multiple > 0)"
    return (
        multiples.groupBy("request_id", "metric")
        .agg(
            F.expr(f"count(*) {peer_filter} AS n_peers"),
            F.expr(
                f"percentile(multiple, array(0.25, 0.5, 0.75)) {peer_filter} AS quartiles"
            ),
            F.expr("max(multiple) FILTER (WHERE is_target) AS target_multiple"),
            F.expr("max(base) FILTER (WHERE is_target AND base > 0) AS target_base"),
        )
        .selectExpr(
            "request_id",
            "metric",
            "n_peers",
            "quartiles[0] AS lower_quartile",
            "quartiles[1] AS median_multiple",
            "quartiles[2] AS upper_quartile",
            "target_multiple",
            "quartiles[1] * target_base AS implied_ev",
        )
    )
