"""Forecast quarterly revenue from each company's trend and seasonality.

The model uses log revenue, so companies of all sizes share the same few coefficients: the
strength of reversion to trend, and the weights of past growth and seasonality.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinglens.functions.valuation import clamp
from filinglens.models.regression import fit_least_squares
from filinglens.operators.quarters import DAYS_PER_QUARTER
from filinglens.scratch import materialize

# Minimum number of quarters required for a forecast. Shorter series are still used for training.
MIN_QUARTERS = 6

# Both limits are in log space. Values this far from the company's median are ignored as filing errors.
# Quarter-over-quarter changes this large are excluded from training, and predicted changes are clamped.
OUTLIER_THRESHOLD = 2.0
MAX_LEVEL_CHANGE = 0.7

FEATURES = ("drift", "above_year", "above_trend", "season", "last_season")


def forecast_revenue(quarters: DataFrame) -> DataFrame:
    """Hold out each company's latest revenue from `derive_discrete_quarters` and predict it from the rest."""
    company_window = "PARTITION BY cik ORDER BY period_end"
    revenues = quarters.filter("line_name = 'revenue' AND val > 0").selectExpr(
        "cik",
        "period_end",
        "val AS actual_revenue",
        f"lag(val) OVER ({company_window}) AS previous_revenue",
        f"lead(period_end) OVER ({company_window}) IS NULL AS is_held_out",
        f"row_number() OVER ({company_window}) >= {MIN_QUARTERS} AS has_history",
        f"int(round(datediff(period_end, min(period_end) OVER ({company_window})) / {DAYS_PER_QUARTER}D)) AS quarter",
    )
    examples = materialize(_with_features(_with_levels(revenues)))
    training = examples.filter(f"abs(level - last_level) < {MAX_LEVEL_CHANGE}")
    log_change = fit_least_squares(training, FEATURES, "level - last_level")
    predicted = F.coalesce(
        F.exp(F.col("last_level") + clamp(log_change, MAX_LEVEL_CHANGE)),
        "previous_revenue",
    )
    return examples.filter("is_held_out AND has_history").select(
        "cik",
        "period_end",
        "actual_revenue",
        "previous_revenue",
        predicted.alias("predicted_revenue"),
    )


def _with_levels(revenues: DataFrame) -> DataFrame:
    """Add `level` (log revenue), the model's only revenue input. It is null for held-out rows and outliers."""
    return revenues.selectExpr(
        "*", "IF(is_held_out, NULL, ln(actual_revenue)) AS level"
    ).withColumn(
        "level",
        F.expr(
            f"IF(abs(level - median(level) OVER (PARTITION BY cik)) < {OUTLIER_THRESHOLD}, level, NULL)"
        ),
    )


def _with_features(levels: DataFrame) -> DataFrame:
    """Add `last_level` and the `FEATURES`, using earlier quarters only. Null features are filled with zero."""

    def lookback_window(n_quarters: int | str, partition_by: str = "cik") -> str:
        return f"OVER (PARTITION BY {partition_by} ORDER BY quarter RANGE BETWEEN {n_quarters} PRECEDING AND 1 PRECEDING)"

    def extrapolate_level(window: str) -> str:
        """Return SQL that extrapolates the window's mean level to this quarter at the company's growth rate."""
        return f"avg(level) {window} + growth * (quarter - avg(seen_in) {window})"

    history_window = lookback_window("UNBOUNDED")
    season_partition = "cik, pmod(quarter, 4)"
    return (
        levels.selectExpr(
            "*",
            "IF(level IS NULL, NULL, quarter) AS seen_in",
            f"(level - avg(level) {lookback_window(4, season_partition)}) / 4 AS pace",
        )
        .selectExpr("*", f"coalesce(avg(pace) {history_window}, 0) AS growth")
        .selectExpr(
            "*",
            f"{extrapolate_level(lookback_window(4))} AS year_level",
            f"{extrapolate_level(history_window)} AS trend_level",
            f"{extrapolate_level(lookback_window('UNBOUNDED', season_partition))} AS season_level",
        )
        .selectExpr(
            "*",
            f"last(level, true) {history_window} AS last_level",
            f"growth * (quarter - max(seen_in) {history_window}) AS drift",
            "season_level - trend_level AS season",
            f"last(IF(level IS NULL, NULL, season_level - trend_level), true) {history_window} AS last_season",
        )
        .selectExpr(
            "*",
            "last_level + drift - year_level AS above_year",
            "last_level + drift - trend_level AS above_trend",
        )
        .fillna(0.0, list(FEATURES))
    )
