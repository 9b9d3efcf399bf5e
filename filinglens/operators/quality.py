"""Data quality checks for company financials."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinglens.operators.comps import latest_quotes
from filinglens.operators.keyed import deduplicate_by_key
from filinglens.operators.kpis import (
    KPI_FLOW_LINES,
    TRAILING_QUARTERS,
    build_kpi_lineage,
    get_last_n_observations,
)
from filinglens.operators.quarters import DAYS_PER_QUARTER, MAX_QUARTER_DAYS
from filinglens.operators.statements import (
    get_period_forms,
    build_line_candidates,
    statement_lines,
    filter_finite_facts,
)
from filinglens.sources.mappings import DEFAULT_MAPPING, LineMapping

# A scale outlier differs from its series median by more than this factor. Shorter series are not checked.
SCALE_OUTLIER_FACTOR = 100
MIN_SERIES_LENGTH = 4

# Lines that can legitimately be negative. All other standard lines are filed as positive amounts.
SIGNED_LINES = ("operating_income", "net_income", "income_tax")

# Cover-page tags in the dei taxonomy that report shares outstanding.
SHARE_COUNT_TAGS = ("EntityCommonStockSharesOutstanding", "EntitySharesInIssue")


def check_ttm_quality(
    facts: DataFrame, mapping: LineMapping = DEFAULT_MAPPING
) -> DataFrame:
    """For each company with KPIs, flag incomplete, cumulative, misaligned or stale inputs."""

    def period_ends_sql(line_name: str) -> str:
        return f"nullif(sort_array(collect_list(period_end) FILTER (WHERE line_name = '{line_name}')), array())"

    def latest_period_end_sql(line_name: str) -> str:
        return f"max(period_end) FILTER (WHERE line_name = '{line_name}')"

    is_flow_line = f"line_name IN {KPI_FLOW_LINES}"
    recent_lines = get_last_n_observations(
        statement_lines(facts, mapping, get_period_forms("Q"))
    )
    quarterly_checks = recent_lines.groupBy("cik").agg(
        F.expr(
            f"count_if({is_flow_line}) < {len(KPI_FLOW_LINES) * TRAILING_QUARTERS} AS too_few"
        ),
        F.expr(
            f"count_if({is_flow_line} AND datediff(period_end, period_start) > {MAX_QUARTER_DAYS}) > 0"
        ).alias("has_cumulative"),
        F.expr(
            f"({period_ends_sql('operating_income')} != {period_ends_sql('da')}) IS TRUE AS ebitda_dates_differ"
        ),
        F.expr(
            f"({latest_period_end_sql('cash')} != {latest_period_end_sql('total_debt')}) IS TRUE AS balance_dates_differ"
        ),
        F.expr(f"{period_ends_sql('revenue')} AS revenue_dates"),
        F.expr("max(period_end) AS last_quarter"),
    )
    latest_year_ends = (
        build_line_candidates(facts, mapping, get_period_forms("FY"))
        .groupBy("cik")
        .agg(F.max("period_end").alias("last_year"))
    )
    return quarterly_checks.join(latest_year_ends, "cik", "left").selectExpr(
        "* EXCEPT (revenue_dates, last_quarter, last_year)",
        "(last_year > last_quarter) IS TRUE AS annual_is_newer",
        "datediff(array_max(revenue_dates), array_min(revenue_dates)) AS revenue_span_days",
    )


def reconcile_with_vendor(company_metrics: DataFrame) -> DataFrame:
    """Compare revenue, EBITDA and enterprise value with vendor values, returning three rows per input row."""
    unpivoted = company_metrics.selectExpr(
        "cik",
        """stack(3,
            'ttm_revenue', kpis.ttm_revenue, quote.ttm_revenue,
            'ttm_ebitda', kpis.ttm_ebitda, quote.ttm_ebitda,
            'ev', ev, quote.ev
        ) AS (metric, own_val, vendor_val)""",
    )
    return unpivoted.selectExpr(
        "*",
        """CASE WHEN own_val IS NOT NULL AND vendor_val IS NOT NULL THEN 'both'
                WHEN own_val IS NOT NULL THEN 'own_only'
                WHEN vendor_val IS NOT NULL THEN 'vendor_only'
                ELSE 'neither' END AS availability""",
        "try_divide(own_val - vendor_val, abs(vendor_val)) AS relative_gap",
    )


def find_currency_mismatches(
    companies: DataFrame, lines: DataFrame, quotes: DataFrame
) -> DataFrame:
    """Return companies whose KPIs mix units or use a different currency from their latest quote."""
    units = (
        build_kpi_lineage(lines)
        .groupBy("cik")
        .agg(F.sort_array(F.collect_set("unit")).alias("units"))
    )
    currencies = latest_quotes(quotes).selectExpr(
        "ticker", "nullif(upper(currency), '') AS quote_currency"
    )
    problem_sql = """CASE WHEN size(units) > 1 THEN 'mixed_units'
                      WHEN units[0] != quote_currency THEN 'quote_differs' END AS problem"""
    return (
        companies.join(units, "cik")
        .join(currencies, "ticker", "left")
        .selectExpr("cik", "ticker", "quote_currency", "units", problem_sql)
        .filter("problem IS NOT NULL")
    )


def find_scale_outliers(lines: DataFrame) -> DataFrame:
    """Return statement values with a likely scale error, relative to the company's median for that line."""
    series_window = "OVER (PARTITION BY cik, period_type, line_name, unit)"
    return (
        lines.filter("val != 0")
        .selectExpr(
            "*",
            f"percentile(abs(val), 0.5) {series_window} AS median_abs",
            f"count(*) {series_window} AS n",
        )
        .filter(f"n >= {MIN_SERIES_LENGTH}")
        .filter(
            f"abs(val) > median_abs * {SCALE_OUTLIER_FACTOR} OR abs(val) < median_abs / {SCALE_OUTLIER_FACTOR}"
        )
        .selectExpr("* EXCEPT (n)", "abs(val) / median_abs AS times_median")
    )


def find_sign_outliers(lines: DataFrame) -> DataFrame:
    """Return negative values on lines that should be positive and that the company mostly files as positive.

    A company that always files a line as negative uses a different sign convention and is not flagged.
    """
    series_window = "OVER (PARTITION BY cik, period_type, line_name)"
    return (
        lines.filter(~F.col("line_name").isin(*SIGNED_LINES))
        .selectExpr(
            "*",
            f"count_if(val > 0) {series_window} AS n_positive",
            f"count_if(val < 0) {series_window} AS n_negative",
        )
        .filter("val < 0 AND n_positive > n_negative")
    )


def find_missing_quarters(candidates: DataFrame) -> DataFrame:
    """Find period gaps for companies that report quarterly. Gaps make trailing sums span more than a year."""
    partition_by_company = "PARTITION BY cik"
    return (
        candidates.groupBy("cik", "period_end")
        .agg(F.expr("any(period_type = 'Q') AS is_quarter"))
        .selectExpr(
            "cik",
            f"lag(period_end) OVER ({partition_by_company} ORDER BY period_end) AS last_before",
            "period_end AS first_after",
            f"any(is_quarter) OVER ({partition_by_company}) AS reports_quarterly",
        )
        .selectExpr(
            "*",
            f"int(round(datediff(first_after, last_before) / {DAYS_PER_QUARTER}D)) - 1 AS n_missing",
        )
        .filter("reports_quarterly AND n_missing > 0")
        .drop("reports_quarterly")
    )


def check_market_cap(
    companies: DataFrame,
    facts: DataFrame,
    quotes: DataFrame,
    share_tags: Sequence[str] = SHARE_COUNT_TAGS,
) -> DataFrame:
    """Compare the vendor's market cap with price times the share count from the latest cover page.

    A large discrepancy suggests a second share class, a stock split or a stale count, and affects every multiple.
    """
    share_facts = filter_finite_facts(facts).filter(F.col("tag").isin(*share_tags))
    cover_page_facts = share_facts.filter(
        "taxonomy = 'dei' AND unit = 'shares' AND val > 0"
    )
    latest_share_counts = deduplicate_by_key(
        cover_page_facts, ["cik"], ["period_end DESC", "filed DESC", "fact_id"]
    )
    return (
        companies.join(
            latest_share_counts.selectExpr(
                "cik", "period_end AS shares_date", "val AS shares"
            ),
            "cik",
        )
        .join(latest_quotes(quotes).filter("price > 0"), "ticker")
        .selectExpr(
            "cik",
            "ticker",
            "shares_date",
            "shares",
            "price * shares AS own_market_cap",
            "market_cap AS vendor_market_cap",
            "market_cap / own_market_cap - 1 AS relative_gap",
        )
    )
