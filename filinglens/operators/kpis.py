"""Trailing-twelve-month (TTM) figures and latest balances from quarterly statement lines.

A line's TTM value is the sum of its four latest quarterly values, selected by row count rather than by date.
Fourth quarters, which appear in annual reports, are therefore missed. `quality.check_ttm_quality` shows
where that matters, and `quarters.compute_calendar_ttm` is the calendar-based alternative.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filinglens.operators.statements import (
    BALANCE_LINES,
    get_period_forms,
    statement_lines,
)
from filinglens.sources.mappings import DEFAULT_MAPPING, LineMapping

TRAILING_QUARTERS = 4

KPI_COLUMNS = ("ttm_revenue", "ttm_ebitda", "cash", "total_debt")
EBITDA_LINES = ("operating_income", "da")
KPI_FLOW_LINES = ("revenue", *EBITDA_LINES)
KPI_LINES = (*KPI_FLOW_LINES, *BALANCE_LINES)


def build_kpi_lines(
    facts: DataFrame, mapping: LineMapping = DEFAULT_MAPPING, also: Sequence[str] = ()
) -> DataFrame:
    """Build the statement lines needed for the KPIs, plus those in `also`, scanning only their tags and forms."""
    return statement_lines(
        facts, mapping.only([*KPI_LINES, *also]), get_period_forms("Q")
    )


def get_last_n_observations(lines: DataFrame, n: int = TRAILING_QUARTERS) -> DataFrame:
    """Return the `n` latest quarterly values of each line, with `recency` 0 for the latest.

    The result is partitioned by company, so aggregating it per company needs no further shuffle.
    """
    recency_expr = "row_number() OVER (PARTITION BY cik, line_name ORDER BY period_end DESC) - 1 AS recency"
    return (
        lines.filter("period_type = 'Q'")
        .repartition("cik")
        .selectExpr("*", recency_expr)
        .filter(f"recency < {n}")
    )


def get_current_values(lines: DataFrame) -> DataFrame:
    """Return the latest four quarterly values of each flow line and the latest value of each balance line."""
    return get_last_n_observations(lines).filter(
        F.expr("recency = 0") | ~F.col("line_name").isin(*BALANCE_LINES)
    )


def line_total_sql(line_name: str) -> str:
    """Return SQL that sums a standard line's values in a group. A missing line yields null, not zero."""
    return f"sum(val) FILTER (WHERE line_name = '{line_name}')"


def build_kpi_aggregates() -> list[Column]:
    """Return the aggregate expressions that compute the KPIs from the output of `get_current_values`."""
    return [
        F.expr(f"{line_total_sql('revenue')} AS ttm_revenue"),
        F.expr(
            f"{line_total_sql('operating_income')} + {line_total_sql('da')} AS ttm_ebitda"
        ),
        *(
            F.expr(f"{line_total_sql(line_name)} AS {line_name}")
            for line_name in BALANCE_LINES
        ),
    ]


def company_kpis(lines: DataFrame) -> DataFrame:
    """Compute the KPIs of each company with a quarterly line, along with the number of values in each TTM sum."""
    count_columns = [
        F.expr(f"count_if(line_name = '{line_name}') AS n_{line_name}")
        for line_name in KPI_FLOW_LINES
    ]
    return (
        get_current_values(lines)
        .groupBy("cik")
        .agg(*build_kpi_aggregates(), *count_columns)
    )


def build_kpi_lineage(lines: DataFrame) -> DataFrame:
    """Return the statement values behind each KPI, labelled with the `kpi` they contribute to."""
    return get_current_values(
        lines.filter(F.col("line_name").isin(*KPI_LINES))
    ).selectExpr(
        "*",
        """CASE WHEN line_name = 'revenue' THEN 'ttm_revenue'
                WHEN line_name IN ('operating_income', 'da') THEN 'ttm_ebitda'
                ELSE line_name END AS kpi""",
    )


def compute_rolling_ttm(lines: DataFrame) -> DataFrame:
    """Compute the rolling TTM sum of every flow line at every quarter, using the latest restated values."""
    ttm_window = f"OVER (PARTITION BY cik, line_name ORDER BY period_end ROWS {TRAILING_QUARTERS - 1} PRECEDING)"
    return lines.filter(
        F.expr("period_type = 'Q'") & ~F.col("line_name").isin(*BALANCE_LINES)
    ).selectExpr(
        "cik",
        "line_name",
        "period_end",
        f"sum(val) {ttm_window} AS ttm_val",
        f"count(*) {ttm_window} AS n_values",
        f"min(period_end) {ttm_window} AS first_period_end",
    )
