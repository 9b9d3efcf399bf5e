"""Discrete quarterly values, trailing twelve-month totals and calendarized annual statements."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinglens.operators.keyed import deduplicate_by_key
from filinglens.operators.kpis import (
    KPI_FLOW_LINES,
    TRAILING_QUARTERS,
    build_kpi_aggregates,
)
from filinglens.operators.statements import (
    BALANCE_LINES,
    BEST_CANDIDATE_ORDER,
    get_period_forms,
    build_line_candidates,
    statement_lines,
)
from filinglens.sources.mappings import DEFAULT_MAPPING, LineMapping

# Accepted quarter length in days; covers fiscal quarters of 12 to 14 weeks.
MIN_QUARTER_DAYS = 80
MAX_QUARTER_DAYS = 100
DAYS_PER_QUARTER = 365.25 / 4
# Accepted year length in days; covers 52- and 53-week fiscal years.
MIN_YEAR_DAYS = 350
MAX_YEAR_DAYS = 380

# Relative tolerance between reported and derived values, since filings round to thousands or millions.
ROUNDING_TOLERANCE = 0.01

_QUARTER_LENGTH_PREDICATE = f"BETWEEN {MIN_QUARTER_DAYS} AND {MAX_QUARTER_DAYS}"


def derive_discrete_quarters(
    facts: DataFrame, mapping: LineMapping = DEFAULT_MAPPING, unit: str = "USD"
) -> DataFrame:
    """Return each flow line's three-month values in the given unit, including fourth quarters.

    `basis` is 'reported' if the quarter was filed directly. Otherwise it is 'derived': the difference
    between two cumulative values with the same start date and end dates one quarter apart.
    """
    return _compute_reported_and_derived_quarters(facts, mapping, unit).selectExpr(
        "* EXCEPT (reported, derived)",
        "coalesce(reported, derived) AS val",
        "IF(reported IS NULL, 'derived', 'reported') AS basis",
    )


def find_quarter_mismatches(
    facts: DataFrame, mapping: LineMapping = DEFAULT_MAPPING, unit: str = "USD"
) -> DataFrame:
    """Return quarters whose reported and derived values disagree, indicating a partial restatement or filing error."""
    return (
        _compute_reported_and_derived_quarters(facts, mapping, unit)
        .filter(
            f"abs(reported - derived) > {ROUNDING_TOLERANCE}D * greatest(abs(reported), abs(derived))"
        )
        .selectExpr("*", "reported - derived AS difference")
    )


def _compute_reported_and_derived_quarters(
    facts: DataFrame, mapping: LineMapping, unit: str
) -> DataFrame:
    """Compute the `reported` and `derived` quarterly values per line and period end; one of them may be null."""
    duration_facts = facts.filter(
        (F.col("unit") == unit) & F.col("period_start").isNotNull()
    )
    candidates = build_line_candidates(duration_facts, _select_flow_lines(mapping))
    prior_quarter_window = (
        "OVER (PARTITION BY cik, line_name, period_start ORDER BY period_end "
        f"RANGE BETWEEN {MAX_QUARTER_DAYS} PRECEDING AND {MIN_QUARTER_DAYS} PRECEDING)"
    )
    return (
        deduplicate_by_key(
            candidates,
            ["cik", "period_end", "period_start", "line_name"],
            BEST_CANDIDATE_ORDER,
        )
        .repartition("cik", "line_name")
        .selectExpr(
            "*",
            f"IF(datediff(period_end, period_start) {_QUARTER_LENGTH_PREDICATE}, val, NULL) AS reported",
            f"val - last(val) {prior_quarter_window} AS derived",
        )
        .filter("coalesce(reported, derived) IS NOT NULL")
        .groupBy("cik", "line_name", "period_end")
        .agg(
            F.expr(
                "max_by(reported, period_start) FILTER (WHERE reported IS NOT NULL) AS reported"
            ),
            F.expr(
                "max_by(derived, period_start) FILTER (WHERE derived IS NOT NULL) AS derived"
            ),
        )
    )


def compute_calendar_ttm(quarters: DataFrame) -> DataFrame:
    """Sum revenue and EBITDA over four consecutive quarters from `derive_discrete_quarters`, skipping partial years."""
    window_spec = "PARTITION BY cik, line_name ORDER BY period_end"
    n_preceding = TRAILING_QUARTERS - 1
    return (
        quarters.filter(F.col("line_name").isin(*KPI_FLOW_LINES))
        .selectExpr(
            "*",
            f"datediff(period_end, lag(period_end) OVER ({window_spec})) {_QUARTER_LENGTH_PREDICATE} AS follows_on",
        )
        .selectExpr(
            "cik",
            "line_name",
            "period_end",
            f"sum(val) OVER ({window_spec} ROWS {n_preceding} PRECEDING) AS val",
            f"count_if(follows_on) OVER ({window_spec} ROWS {n_preceding - 1} PRECEDING) = {n_preceding} AS is_full_year",
        )
        .filter("is_full_year")
        .groupBy("cik", "period_end")
        .agg(*build_kpi_aggregates())
        .drop(*BALANCE_LINES)
    )


def calendarized_statements(
    facts: DataFrame, mapping: LineMapping = DEFAULT_MAPPING
) -> DataFrame:
    """Prorate annual flow values by day and sum them per calendar year and unit.

    When fiscal years overlap, the one that ends last takes precedence, so each is truncated where a
    later one starts. Gaps are not filled: `n_days` and `is_complete` report each year's coverage.
    """
    later_years_window = (
        "OVER (PARTITION BY cik, line_name, unit ORDER BY period_end DESC "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    year_start = "make_date(calendar_year, 1, 1)"
    year_end = "make_date(calendar_year, 12, 31)"
    return (
        statement_lines(facts, _select_flow_lines(mapping), get_period_forms("FY"))
        .selectExpr("*", "datediff(period_end, period_start) AS span")
        .filter(f"span BETWEEN {MIN_YEAR_DAYS} AND {MAX_YEAR_DAYS}")
        .selectExpr(
            "*",
            f"least(period_end, min(period_start) {later_years_window} - 1) AS counts_until",
        )
        .filter("counts_until >= period_start")
        .selectExpr(
            "*",
            "explode(sequence(year(period_start), year(counts_until))) AS calendar_year",
        )
        .selectExpr(
            "*",
            f"datediff(least(counts_until, {year_end}), greatest(period_start, {year_start})) + 1 AS days",
        )
        .groupBy("cik", "line_name", "unit", "calendar_year")
        .agg(
            F.expr("sum(val * (days / (span + 1))) AS val"),
            F.expr("int(sum(days)) AS n_days"),
        )
        .selectExpr("*", f"n_days = dayofyear({year_end}) AS is_complete")
    )


def _select_flow_lines(mapping: LineMapping) -> LineMapping:
    return mapping.only(
        line for line in mapping.line_names if line not in BALANCE_LINES
    )
