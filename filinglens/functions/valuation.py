"""Valuation arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def zero_if_null(amount: Column) -> Column:
    """Return the amount, or zero if it is null."""
    return F.coalesce(amount, F.lit(0.0))


def enterprise_value(market_cap: Column, debt: Column, cash: Column) -> Column:
    """Compute market cap plus debt minus cash. The result is null only if market cap is null."""
    return market_cap + zero_if_null(debt) - zero_if_null(cash)


def equity_value(ev: Column, debt: Column, cash: Column) -> Column:
    """Compute enterprise value minus debt plus cash, treating null debt or cash as zero."""
    return ev - zero_if_null(debt) + zero_if_null(cash)


def apply_compound_growth(amount: Column, annual_rate: Column, years: Column) -> Column:
    """Compound the amount at `annual_rate`, which may be negative, over `years`."""
    return amount * F.pow(1 + annual_rate, years)


def annualized_return(multiple: Column, years: Column) -> Column:
    """Compute the annualized return implied by an investment `multiple` over `years`, or null if undefined."""
    return F.when(multiple >= 0, F.pow(multiple, F.try_divide(F.lit(1.0), years)) - 1)


def clamp(number: Column, limit: float) -> Column:
    """Clamp the number to the range [-limit, limit], preserving nulls."""
    return F.when(number > limit, limit).when(number < -limit, -limit).otherwise(number)
