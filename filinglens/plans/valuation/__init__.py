"""Leveraged buyout (LBO) models, financial projections and discounted cash flow (DCF) valuations."""

from pyspark.sql import DataFrame, SparkSession

from filinglens.operators import comps, dcf, football_field, kpis, lbo, ratios, requests
from filinglens.operators.companies import resolve_tickers
from filinglens.operators.keyed import cross_join_settings
from filinglens.plans.shared import (
    current_requests,
    load_member_facts,
    load_member_figures,
    load_listed_figures,
)
from filinglens.scratch import materialize
from filinglens.sources.mappings import DEFAULT_MAPPING, LineMapping
from filinglens.storage.inputs import Inputs


def lbo_model(
    spark: SparkSession,
    data_dir: str,
    *,
    mapping: LineMapping = DEFAULT_MAPPING,
    buyout: lbo.BuyoutInputs = lbo.DEFAULT_BUYOUT,
) -> DataFrame:
    """Compute LBO entry values, exit values and returns for each request's target."""
    inputs = Inputs(spark, data_dir)
    requested_targets = requests.with_targets(inputs.pack_requests).selectExpr(
        "request_id", "target", "target AS ticker"
    )
    resolved = resolve_tickers(
        requested_targets, inputs.companies.select("cik", "ticker")
    )
    metrics = load_member_figures(
        lambda: materialize(resolved.filter("is_known")),
        inputs,
        mapping.only(kpis.EBITDA_LINES),
    )
    targets = metrics.selectExpr("request_id", "target", "ttm_ebitda AS ebitda")
    return lbo.lbo_model(lbo.with_lbo_inputs(targets, buyout)).select(
        *targets.columns, *lbo.RESULT_COLUMNS
    )


def lbo_scenario_grid(
    spark: SparkSession, data_dir: str, *, mapping: LineMapping = DEFAULT_MAPPING
) -> DataFrame:
    """Run the LBO model for every company with a non-null EBITDA under each user-defined scenario."""
    inputs = Inputs(spark, data_dir)
    company_ebitda = (
        load_listed_figures(inputs, mapping)
        .selectExpr("cik", "ttm_ebitda AS ebitda")
        .filter("ebitda IS NOT NULL")
    )
    deals = cross_join_settings(company_ebitda, inputs.scenarios)
    return lbo.lbo_model(deals).select("cik", "scenario", "ebitda", *lbo.RESULT_COLUMNS)


def lbo_debt_schedule(
    spark: SparkSession, data_dir: str, *, mapping: LineMapping = DEFAULT_MAPPING
) -> DataFrame:
    """Compute annual LBO debt, interest and interest coverage per scenario for targets with positive EBITDA."""
    inputs = Inputs(spark, data_dir)
    targets = requests.get_target_companies(
        requests.with_targets(inputs.pack_requests), inputs.companies
    )
    positive_ebitda = (
        load_listed_figures(inputs, mapping)
        .selectExpr("cik", "ttm_ebitda AS ebitda")
        .filter("ebitda > 0")
    )
    return lbo.build_debt_schedule(
        cross_join_settings(targets.join(positive_ebitda, "cik"), inputs.scenarios)
    ).select(
        "target",
        "scenario",
        "year_no",
        "year_ebitda",
        "opening_debt",
        "closing_debt",
        "interest",
        "interest_cover",
    )


def lbo_screen(
    spark: SparkSession,
    data_dir: str,
    *,
    mapping: LineMapping = DEFAULT_MAPPING,
    buyout: lbo.BuyoutInputs = lbo.DEFAULT_BUYOUT,
    top: int = 25,
) -> DataFrame:
    """Return the top LBO candidates at current market values."""
    return lbo.screen_lbo_candidates(
        load_listed_figures(Inputs(spark, data_dir), mapping), top, buyout
    ).select(
        "cik",
        "screen_rank",
        "ticker",
        "ev_ebitda",
        "entry_equity",
        "exit_equity",
        "moic",
        "irr",
    )


def driver_projections(
    spark: SparkSession, data_dir: str, *, mapping: LineMapping = DEFAULT_MAPPING
) -> DataFrame:
    """Project five years of revenue, EBITDA, tax and capex per company."""
    return ratios.project_financials(
        ratios.compute_annual_ratios(Inputs(spark, data_dir).facts, mapping)
    )


def dcf_valuation(
    spark: SparkSession,
    data_dir: str,
    *,
    mapping: LineMapping = DEFAULT_MAPPING,
    assumptions: dcf.DcfAssumptions = dcf.DEFAULT_DCF,
) -> DataFrame:
    """Compute the DCF valuation of every company with a non-null EBITDA."""
    valuations = dcf.compute_dcf_valuation(
        _build_cash_flows(Inputs(spark, data_dir).facts, mapping), assumptions
    )
    return valuations.select(
        "cik", "base_cash_flow", "pv_flows", "pv_terminal", "dcf_ev", "equity_value"
    )


def dcf_sensitivity(
    spark: SparkSession,
    data_dir: str,
    *,
    mapping: LineMapping = DEFAULT_MAPPING,
    assumptions: dcf.DcfAssumptions = dcf.DEFAULT_DCF,
) -> DataFrame:
    """Compare each listed company's DCF value with its market value over a grid of WACC and growth rates."""
    grid = dcf.dcf_sensitivity(
        _load_listed_cash_flows(Inputs(spark, data_dir), mapping), assumptions
    )
    return grid.select(
        "cik", "wacc_bp", "growth_bp", "dcf_ev", "equity_value", "value_to_market"
    )


def implied_discount_rate(
    spark: SparkSession,
    data_dir: str,
    *,
    mapping: LineMapping = DEFAULT_MAPPING,
    assumptions: dcf.DcfAssumptions = dcf.DEFAULT_DCF,
) -> DataFrame:
    """Solve for the discount rate implied by each company's market enterprise value."""
    implied_rates = dcf.solve_implied_discount_rate(
        _load_listed_cash_flows(Inputs(spark, data_dir), mapping), assumptions
    )
    return implied_rates.select("cik", "base_cash_flow", "ev", "implied_wacc")


def valuation_ranges(
    spark: SparkSession,
    data_dir: str,
    *,
    mapping: LineMapping = DEFAULT_MAPPING,
    assumptions: dcf.DcfAssumptions = dcf.DEFAULT_DCF,
    buyout: lbo.BuyoutInputs = lbo.DEFAULT_BUYOUT,
) -> DataFrame:
    """Compare each target's peer multiple, DCF and LBO valuation ranges with its market value."""
    inputs = Inputs(spark, data_dir)
    members = requests.resolve_members(current_requests(inputs), inputs.companies)
    metrics = comps.compute_member_metrics(
        members,
        _build_cash_flows(load_member_facts(members, inputs), mapping),
        inputs.current_quotes(),
    )
    return football_field.compute_valuation_ranges(metrics, assumptions, buyout)


def _build_cash_flows(facts: DataFrame, mapping: LineMapping) -> DataFrame:
    return dcf.compute_base_cash_flows(
        kpis.build_kpi_lines(facts, mapping, also=dcf.OUTFLOW_LINES)
    )


def _load_listed_cash_flows(inputs: Inputs, mapping: LineMapping) -> DataFrame:
    metrics = comps.company_figures(
        inputs.companies,
        _build_cash_flows(inputs.facts, mapping),
        inputs.current_quotes(),
    )
    return metrics.select("cik", "kpis.*", "market_cap", "ev")
