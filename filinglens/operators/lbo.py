"""A basic leveraged buyout (LBO) model: enter at a multiple, pay down a fraction of the debt each year, and exit.

Inputs are columns, so the same plan handles a single set of inputs or a table of scenarios. A null
input or a non-finite result propagates as null only to the results that depend on it.
"""

from dataclasses import asdict, dataclass, fields

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filinglens.functions.parsing import finite_or_null
from filinglens.functions.valuation import annualized_return, apply_compound_growth


@dataclass(frozen=True)
class BuyoutInputs:
    """Deal terms. Multiples and leverage are relative to EBITDA; rates are annual fractions.

    Interest appears in the debt schedule but does not affect the returns.
    """

    entry_multiple: float = 10.0
    leverage: float = 5.0
    interest_rate: float = 0.085
    hold_years: int = 5
    exit_multiple: float = 10.0
    ebitda_cagr: float = 0.06
    paydown: float = 0.10


DEFAULT_BUYOUT = BuyoutInputs()

INPUT_COLUMNS = tuple(field.name for field in fields(BuyoutInputs))
ENTRY_COLUMNS = ("entry_ev", "entry_debt", "entry_equity")
EXIT_COLUMNS = ("exit_ebitda", "exit_ev", "exit_debt", "exit_equity")
RESULT_COLUMNS = (*ENTRY_COLUMNS, *EXIT_COLUMNS, "moic", "irr")


def get_buyout_targets(comps: DataFrame) -> DataFrame:
    """Return each request's target with its TTM `ebitda`, including the vendor fallback."""
    return comps.filter("peer_pos = 0").selectExpr(
        "request_id", "target", "ttm_ebitda AS ebitda"
    )


def with_lbo_inputs(
    targets: DataFrame, inputs: BuyoutInputs = DEFAULT_BUYOUT
) -> DataFrame:
    """Add one set of inputs as columns to rows with an `ebitda`. Use `keyed.cross_join_settings` for multiple sets."""
    return targets.withColumns(
        {name: F.lit(value) for name, value in asdict(inputs).items()}
    )


def with_lbo_entry(deals: DataFrame, price: Column | None = None) -> DataFrame:
    """Add the entry enterprise value, debt and equity. `price` defaults to EBITDA times the entry multiple."""
    price = F.expr("ebitda * entry_multiple") if price is None else price
    with_ev_and_debt = _with_finite_columns(
        deals, entry_ev=price, entry_debt=F.expr("ebitda * leverage")
    )
    return _with_finite_columns(
        with_ev_and_debt, entry_equity=F.expr("entry_ev - entry_debt")
    )


def with_lbo_exit(deals: DataFrame) -> DataFrame:
    """Add the EBITDA, remaining debt, enterprise value and equity at exit."""
    hold_years = F.col("hold_years")
    with_ebitda_and_debt = _with_finite_columns(
        deals,
        exit_ebitda=apply_compound_growth(
            F.col("ebitda"), F.col("ebitda_cagr"), hold_years
        ),
        exit_debt=apply_compound_growth(
            F.col("entry_debt"), -F.col("paydown"), hold_years
        ),
    )
    with_exit_ev = _with_finite_columns(
        with_ebitda_and_debt, exit_ev=F.expr("exit_ebitda * exit_multiple")
    )
    return _with_finite_columns(with_exit_ev, exit_equity=F.expr("exit_ev - exit_debt"))


def with_lbo_returns(deals: DataFrame) -> DataFrame:
    """Add the multiple on invested capital (`moic`) and the internal rate of return (`irr`)."""
    with_moic = _with_finite_columns(
        deals, moic=F.try_divide("exit_equity", "entry_equity")
    )
    return _with_finite_columns(
        with_moic, irr=annualized_return(F.col("moic"), F.col("hold_years"))
    )


def lbo_model(deals: DataFrame, price: Column | None = None) -> DataFrame:
    """Add all `RESULT_COLUMNS` to rows with an `ebitda` and the `INPUT_COLUMNS`."""
    return with_lbo_returns(with_lbo_exit(with_lbo_entry(deals, price)))


def build_debt_schedule(deals: DataFrame) -> DataFrame:
    """Return one row per deal and holding year with EBITDA, debt, interest and the interest coverage ratio."""
    year = F.col("year_no")
    deal_years = deals.filter("hold_years > 0").selectExpr(
        "*", "explode(sequence(1, hold_years)) AS year_no"
    )
    with_opening_debt = _with_finite_columns(
        deal_years,
        year_ebitda=apply_compound_growth(F.col("ebitda"), F.col("ebitda_cagr"), year),
        opening_debt=apply_compound_growth(
            F.expr("ebitda * leverage"), -F.col("paydown"), year - 1
        ),
    )
    with_closing_debt = _with_finite_columns(
        with_opening_debt,
        closing_debt=F.expr("opening_debt * (1 - paydown)"),
        interest=F.expr("opening_debt * interest_rate"),
    )
    return _with_finite_columns(
        with_closing_debt, interest_cover=F.try_divide("year_ebitda", "interest")
    )


def screen_lbo_candidates(
    company_metrics: DataFrame, top_n: int = 25, inputs: BuyoutInputs = DEFAULT_BUYOUT
) -> DataFrame:
    """Return the companies with the highest returns if bought at market value, among deals that require equity.

    With fixed inputs the return depends only on the entry multiple, so only the lowest multiples are modelled.
    """
    candidates = (
        company_metrics.filter(
            (F.col("ttm_ebitda") > 0)
            & (F.col("ev") > inputs.leverage * F.col("ttm_ebitda"))
        )
        .selectExpr("cik", "ticker", "ev", "ev_ebitda", "ttm_ebitda AS ebitda")
        .orderBy("ev_ebitda", "cik")
        .limit(top_n)
        .selectExpr("*", "row_number() OVER (ORDER BY ev_ebitda, cik) AS screen_rank")
    )
    return lbo_model(with_lbo_inputs(candidates, inputs), price=F.col("ev"))


def _with_finite_columns(deals: DataFrame, **columns: Column) -> DataFrame:
    return deals.withColumns(
        {name: finite_or_null(column) for name, column in columns.items()}
    )
