"""Two-stage discounted cash flow (DCF) valuation: a forecast period followed by a terminal perpetuity."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinglens.functions.valuation import equity_value
from filinglens.operators.kpis import (
    get_current_values,
    build_kpi_aggregates,
    line_total_sql,
)

# Statement lines subtracted from EBITDA to get the base cash flow.
OUTFLOW_LINES = ("capex", "income_tax")

# The axes of the sensitivity table, in basis points.
WACC_GRID_BPS = (800, 900, 1000, 1100, 1200)
TERMINAL_GROWTH_GRID_BPS = (200, 250, 300, 350, 400)

# Enough iterations to converge to double precision.
BISECTION_STEPS = 56


@dataclass(frozen=True)
class DcfAssumptions:
    """Annual rates as fractions. Cash flow grows at `growth` for `years` and then at `terminal_growth`."""

    wacc: float = 0.10
    terminal_growth: float = 0.03
    growth: float = 0.06
    years: int = 5

    def __post_init__(self):
        if self.wacc <= self.terminal_growth:
            raise ValueError("the discount rate must exceed the terminal growth rate")
        if self.years < 1 or min(self.growth, self.terminal_growth) <= -1:
            raise ValueError(
                "at least one year is needed, and growth rates must exceed -1"
            )

    def value_multiple(self, wacc: str) -> str:
        """Return SQL for the enterprise value per unit of cash flow, given `wacc` as a SQL expression."""
        return f"({self.flows_multiple(wacc)} + {self.terminal_multiple(wacc, f'{self.terminal_growth}D')})"

    def flows_multiple(self, wacc: str) -> str:
        """Return SQL for the present value of the forecast period per unit of cash flow."""
        return " + ".join(
            self._discounted_growth(wacc, year) for year in range(1, self.years + 1)
        )

    def terminal_multiple(self, wacc: str, terminal_growth: str) -> str:
        """Return SQL for the discounted terminal value per unit of cash flow; null unless `wacc` > `terminal_growth`."""
        final_year_pv = self._discounted_growth(wacc, self.years)
        return f"try_divide({final_year_pv} * (1 + {terminal_growth}), greatest(({wacc}) - ({terminal_growth}), 0))"

    def _discounted_growth(self, wacc: str, year: int) -> str:
        return f"pow({1 + self.growth}D / (1 + {wacc}), {year})"


DEFAULT_DCF = DcfAssumptions()


def compute_base_cash_flows(lines: DataFrame) -> DataFrame:
    """Compute each company's KPIs and `base_cash_flow`: trailing EBITDA less capex and tax, or null without EBITDA."""
    outflows = " + ".join(
        f"coalesce({line_total_sql(line)}, 0)" for line in OUTFLOW_LINES
    )
    totals = (
        get_current_values(lines)
        .groupBy("cik")
        .agg(*build_kpi_aggregates(), F.expr(f"{outflows} AS outflows"))
    )
    return totals.selectExpr("*", "ttm_ebitda - outflows AS base_cash_flow")


def compute_dcf_valuation(
    cash_flows: DataFrame, assumptions: DcfAssumptions = DEFAULT_DCF
) -> DataFrame:
    """Compute present values, their sum `dcf_ev`, and `equity_value` after net debt, for rows with a cash flow."""
    return _discount_cash_flows(
        cash_flows,
        assumptions,
        f"{assumptions.wacc}D",
        f"{assumptions.terminal_growth}D",
    )


def dcf_sensitivity(
    cash_flows: DataFrame,
    assumptions: DcfAssumptions = DEFAULT_DCF,
    wacc_grid_bps: Sequence[int] = WACC_GRID_BPS,
    growth_grid_bps: Sequence[int] = TERMINAL_GROWTH_GRID_BPS,
) -> DataFrame:
    """Value each row at every WACC and terminal growth pair, and compare the equity value with its `market_cap`."""
    grid = cash_flows.withColumn("wacc_bp", F.explode(F.lit(list(wacc_grid_bps))))
    grid = grid.withColumn("growth_bp", F.explode(F.lit(list(growth_grid_bps))))
    valuations = _discount_cash_flows(
        grid, assumptions, "wacc_bp / 10000", "growth_bp / 10000"
    )
    return valuations.selectExpr(
        "*", "IF(market_cap > 0, equity_value / market_cap, NULL) AS value_to_market"
    )


def solve_implied_discount_rate(
    cash_flows: DataFrame, assumptions: DcfAssumptions = DEFAULT_DCF
) -> DataFrame:
    """Solve for the `implied_wacc` at which the DCF value equals `ev`, for rows with a positive cash flow and `ev`.

    The value decreases as the rate rises, so each row is solved by bisection. The bracket always contains
    the root: value times the rate's excess over terminal growth is a weighted mean of the annual cash flows
    net of terminal growth, and so lies between the first and the last of them.
    """
    min_rate = f"{assumptions.terminal_growth}D"
    first_flow = 1 + assumptions.growth
    last_flow = first_flow * (first_flow / (1 + assumptions.terminal_growth)) ** (
        assumptions.years - 1
    )
    low, high = (
        f"{min_rate} + {flow}D * (base_cash_flow / ev)"
        for flow in sorted((first_flow, last_flow))
    )
    midpoint = "(rates[0] + rates[1]) / 2"
    multiple = assumptions.value_multiple(midpoint)
    return cash_flows.filter("base_cash_flow > 0 AND ev > 0").selectExpr(
        "*",
        f"""aggregate(
            sequence(1, {BISECTION_STEPS}),
            array({low}, {high}),
            (rates, step) -> IF({multiple} < ev / base_cash_flow,
                                array(rates[0], {midpoint}),
                                array({midpoint}, rates[1])),
            rates -> {midpoint}
        ) AS implied_wacc""",
    )


def _discount_cash_flows(
    cash_flows: DataFrame, assumptions: DcfAssumptions, wacc: str, terminal_growth: str
) -> DataFrame:
    valuations = cash_flows.filter("base_cash_flow IS NOT NULL").selectExpr(
        "*",
        f"base_cash_flow * ({assumptions.flows_multiple(wacc)}) AS pv_flows",
        f"base_cash_flow * {assumptions.terminal_multiple(wacc, terminal_growth)} AS pv_terminal",
        "pv_flows + pv_terminal AS dcf_ev",
    )
    return valuations.withColumn(
        "equity_value",
        equity_value(F.col("dcf_ev"), F.col("total_debt"), F.col("cash")),
    )
