"""Estimation of a company's fair EV/Revenue multiple from its margin and growth."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinglens.models.regression import fit_least_squares
from filinglens.operators.ratios import get_latest_annual_ratios
from filinglens.scratch import materialize


def estimate_fair_multiples(
    financials_df: DataFrame, ratios_df: DataFrame
) -> DataFrame:
    """Regress log EV/Revenue on margin and growth, and compare each company's multiple with the fitted one.

    Companies whose margin or growth exceeds 100% in absolute value are excluded as data errors.
    """
    companies_df = materialize(
        financials_df.filter("ttm_revenue > 0 AND ev_revenue > 0")
        .join(
            get_latest_annual_ratios(ratios_df).selectExpr(
                "cik", "revenue_growth AS growth"
            ),
            "cik",
        )
        .selectExpr(
            "cik",
            "try_divide(ttm_ebitda, ttm_revenue) AS margin",
            "growth",
            "ev_revenue",
        )
        .filter("abs(margin) <= 1 AND abs(growth) <= 1")
    )
    fitted_log_multiple = fit_least_squares(
        companies_df, ["margin", "growth"], "ln(ev_revenue)"
    )
    scored_df = companies_df.withColumn("fair_multiple", F.exp(fitted_log_multiple))
    return scored_df.selectExpr("*", "ev_revenue / fair_multiple AS market_to_fair")
