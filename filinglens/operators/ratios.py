"""Metrics derived from financial statements: debt components, annual ratios and projections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinglens.functions.valuation import clamp, zero_if_null
from filinglens.operators.keyed import deduplicate_by_key
from filinglens.operators.statements import (
    get_period_forms,
    latest_per_end,
    map_facts_to_lines,
    pivot_lines,
    statement_lines,
)
from filinglens.sources.mappings import DEFAULT_MAPPING, LineMapping

# Accepted number of days between consecutive fiscal year ends; covers 52- and 53-week years.
MIN_YEAR_DAYS = 350
MAX_YEAR_DAYS = 380

RATIOS = {
    "revenue_growth": "IF(prior_revenue > 0, revenue / prior_revenue - 1, NULL)",
    "gross_margin": "try_divide(revenue - cogs, revenue)",
    "ebitda_margin": "try_divide(ebitda, revenue)",
    "net_margin": "try_divide(net_income, revenue)",
    "capex_share": "try_divide(capex, revenue)",
    "net_debt_ebitda": "try_divide(coalesce(total_debt, 0) - coalesce(cash, 0), ebitda)",
    "interest_cover": "try_divide(ebitda, interest_expense)",
}

# Cap the growth rate so that an outlier year does not compound into an extreme projection.
MAX_PROJECTED_GROWTH = 0.5
PROJECTED_LINES = ("revenue", "ebitda", "income_tax", "capex")


def summed_debt(facts: DataFrame) -> DataFrame:
    """Sum current and noncurrent debt and compare it with `total_debt`, which uses only the first matching tag.

    The two current debt tags overlap, so they are never added together. Components whose unit differs
    from the line's are excluded.
    """
    period_key = ["cik", "period_type", "period_end"]

    def tag_value_sql(tag: str) -> str:
        return f"max(val) FILTER (WHERE tag = '{tag}')"

    return (
        map_facts_to_lines(latest_per_end(facts), DEFAULT_MAPPING.only(["total_debt"]))
        .selectExpr(
            "*",
            f"first(unit) OVER (PARTITION BY {', '.join(period_key)} ORDER BY tag_rank) AS line_unit",
        )
        .filter("unit = line_unit")
        .groupBy(*period_key, "unit")
        .agg(
            F.expr("min_by(val, tag_rank) AS mapped_debt"),
            F.expr(
                f"coalesce({tag_value_sql('DebtCurrent')}, {tag_value_sql('LongTermDebtCurrent')}) AS current_debt"
            ),
            F.expr(f"{tag_value_sql('LongTermDebtNoncurrent')} AS noncurrent_debt"),
        )
        .selectExpr(
            "*",
            "coalesce(current_debt, 0) + coalesce(noncurrent_debt, 0) AS summed_debt",
            "summed_debt - mapped_debt AS left_out",
        )
    )


def compute_annual_ratios(
    facts: DataFrame, mapping: LineMapping = DEFAULT_MAPPING
) -> DataFrame:
    """Return the standard annual statements with `ebitda` and the `RATIOS` columns added."""
    lines = statement_lines(facts, mapping, get_period_forms("FY"))
    prior_year_window = (
        "OVER (PARTITION BY cik ORDER BY period_end "
        f"RANGE BETWEEN {MAX_YEAR_DAYS} PRECEDING AND {MIN_YEAR_DAYS} PRECEDING)"
    )
    return (
        pivot_lines(lines, DEFAULT_MAPPING.line_names)
        .selectExpr(
            "*",
            "operating_income + da AS ebitda",
            f"last(revenue) {prior_year_window} AS prior_revenue",
        )
        .selectExpr("*", *(f"{formula} AS {name}" for name, formula in RATIOS.items()))
    )


def get_latest_annual_ratios(ratios: DataFrame) -> DataFrame:
    """Return each company's latest row from `compute_annual_ratios`."""
    return deduplicate_by_key(ratios, ["cik"], ["period_end DESC"])


def project_financials(ratios: DataFrame, years: int = 5) -> DataFrame:
    """Project each company's latest year with positive revenue at its capped growth rate, holding margins constant."""
    growth = clamp(zero_if_null(F.col("revenue_growth")), MAX_PROJECTED_GROWTH)
    return (
        get_latest_annual_ratios(ratios.filter("revenue > 0"))
        .select(
            "*",
            growth.alias("growth"),
            F.explode(F.lit(list(range(1, years + 1)))).alias("year_no"),
        )
        .selectExpr(
            "cik",
            "year_no",
            "period_end AS base_period_end",
            "growth",
            *(
                f"{line} * pow(1 + growth, year_no) AS {line}"
                for line in PROJECTED_LINES
            ),
        )
    )
