"""Enterprise value ranges for a target under each valuation method, as shown in a "football field" chart."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinglens.functions.valuation import apply_compound_growth
from filinglens.operators import dcf, lbo
from filinglens.operators.comps import compute_peer_valuation
from filinglens.scratch import materialize

# A buyout fund's required annual returns, and the discount rate offsets, for the low, mid and high estimates.
HURDLE_RATES = {"low_ev": 0.25, "mid_ev": 0.20, "high_ev": 0.15}
WACC_SHIFTS = {"low_ev": 0.01, "mid_ev": 0.0, "high_ev": -0.01}


def compute_valuation_ranges(
    comps: DataFrame,
    assumptions: dcf.DcfAssumptions = dcf.DEFAULT_DCF,
    buyout_inputs: lbo.BuyoutInputs = lbo.DEFAULT_BUYOUT,
) -> DataFrame:
    """Return low, mid and high enterprise values and the `upside` over market, per request and applicable method.

    The comps' `kpis` must come from `dcf.compute_base_cash_flows`. The range spans the quartiles for peer
    multiples, the discount rates for DCF, and the prices that earn each hurdle rate for an LBO.
    A value is null if its discount rate does not exceed terminal growth, and LBOs with negative exit equity
    are excluded, so the values in a row are always in ascending order.
    """
    comps = materialize(comps)
    targets = comps.filter("peer_pos = 0")
    valuations = [
        _value_by_peer_multiples(comps),
        _value_by_dcf(targets, assumptions),
        _value_by_lbo(targets, buyout_inputs),
    ]
    return (
        targets.selectExpr("target", "request_id", "ev AS market_ev")
        .join(reduce(DataFrame.unionByName, valuations), "request_id")
        .selectExpr(
            "target",
            "request_id",
            "method",
            *HURDLE_RATES,
            "market_ev",
            "IF(market_ev > 0, mid_ev / market_ev - 1, NULL) AS upside",
        )
    )


def _value_by_peer_multiples(comps: DataFrame) -> DataFrame:
    peer_valuations = compute_peer_valuation(comps).filter("implied_ev IS NOT NULL")
    return peer_valuations.selectExpr(
        "request_id",
        "metric AS method",
        "implied_ev * lower_quartile / median_multiple AS low_ev",
        "implied_ev AS mid_ev",
        "implied_ev * upper_quartile / median_multiple AS high_ev",
    )


def _value_by_dcf(targets: DataFrame, assumptions: dcf.DcfAssumptions) -> DataFrame:
    ev_exprs = [
        f"kpis.base_cash_flow * {assumptions.value_multiple(f'{round(assumptions.wacc + shift, 12)}D')} AS {name}"
        for name, shift in WACC_SHIFTS.items()
    ]
    return targets.filter("kpis.base_cash_flow > 0").selectExpr(
        "request_id", "'dcf' AS method", *ev_exprs
    )


def _value_by_lbo(targets: DataFrame, buyout_inputs: lbo.BuyoutInputs) -> DataFrame:
    deals = lbo.with_lbo_exit(
        lbo.with_lbo_entry(
            lbo.with_lbo_inputs(
                lbo.get_buyout_targets(targets).filter("ebitda > 0"), buyout_inputs
            )
        )
    )
    price_columns = [
        (
            F.col("entry_debt")
            + apply_compound_growth(
                F.col("exit_equity"), F.lit(rate), -F.col("hold_years")
            )
        ).alias(name)
        for name, rate in HURDLE_RATES.items()
    ]
    viable_deals = deals.filter("exit_equity >= 0 AND hold_years >= 0")
    return viable_deals.select(
        "request_id", F.lit("buyout").alias("method"), *price_columns
    )
