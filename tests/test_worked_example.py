"""Test the main queries against hand-calculated results."""

import json

import pytest

from filinglens import schemas
from filinglens.operators import comps, kpis, statements
from filinglens.operators.companies import get_company_by_ticker
from filinglens.plans.comps import comps_table
from filinglens.plans.facts import latest_fact_for_period
from filinglens.plans.kpis import company_kpis
from filinglens.plans.packs import pack_json, pack_report_lines
from filinglens.plans.statements import statement_history
from filinglens.plans.valuation import lbo_model
from filinglens.sources.mappings import LineMapping
from filinglens.storage.inputs import Inputs
from tests.build import day, frame
from tests.compare import collect_sorted


def test_revenue_history_prefers_higher_priority_tag_then_latest_filing(spark, example):
    history_df = statement_history(spark, example).filter("cik = 1")
    assert collect_sorted(
        history_df, "period_type", "period_end", "revenue", "cash", "cogs"
    ) == [
        ("FY", day("2023-12-31"), 470, 70, None),
        ("Q", day("2022-09-30"), 90, None, None),
        ("Q", day("2023-03-31"), 105, None, None),
        ("Q", day("2023-06-30"), 110, None, None),
        ("Q", day("2023-09-30"), 120, 40, None),
        ("Q", day("2024-03-31"), 130, None, None),
    ]


def test_history_with_custom_mapping_is_partitioned_by_period_type(
    spark, example, tmp_path
):
    sales_tags = (("us-gaap", "SalesRevenueNet"), ("us-gaap", "Revenues"))
    mapping = LineMapping({"chiffre d'aff.": sales_tags, "unused": ()})
    history_df = statement_history(
        spark, example, str(tmp_path / "out"), mapping=mapping
    )
    assert history_df.columns == [
        "cik",
        "period_type",
        "period_end",
        "chiffre d'aff.",
        "unused",
    ]
    assert (1, "Q", day("2023-06-30"), 888, None) in collect_sorted(history_df)
    assert {path.name for path in (tmp_path / "out").glob("*/period_type=*")} == {
        "period_type=FY",
        "period_type=Q",
    }


def test_latest_fact_for_period_ranks_null_filing_date_first(spark, example):
    latest_df = latest_fact_for_period(spark, example)
    assert collect_sorted(
        latest_df.filter("cik = 1 AND tag = 'Revenues' AND period_end = '2024-03-31'"),
        "val",
    ) == [(777,)]


def test_kpis(spark, example):
    assert collect_sorted(company_kpis(spark, example)) == [
        (1, 465, 50, 40, 10, 4, 2, 1),
        (2, 0, None, None, None, 1, 1, 0),
    ]


def test_comps_table_and_csv_export(spark, example, tmp_path):
    assert collect_sorted(comps_table(spark, example, str(tmp_path / "out"))) == [
        (1, 0, "AAA", 12, 960, 930, 465, 50, 2, 18.6),
        (1, 1, "BBB", 5, 500, 500, 0, -25, None, -20),
        (1, 2, "CCC", 7, None, None, 310, None, None, None),
        (1, 3, "ZZZ", None, None, None, None, None, None, None),
        (1, 4, "AAA", 12, 960, 930, 465, 50, 2, 18.6),
    ]
    lines = max(
        (path.read_text() for path in (tmp_path / "out").glob("*/*.csv")), key=len
    ).splitlines()
    assert lines[0] == ",".join(comps.COMPS_COLUMNS)
    assert lines[3:5] == ["1,2,CCC,7.0,,,310.0,,,", "1,3,ZZZ,,,,,,,"]


def test_comps_without_market_data_keep_reported_financials(spark, example):
    comps_df = comps_table(spark, example, quote_source="off")
    assert collect_sorted(comps_df)[:2] == [
        (1, 0, "AAA", None, None, None, 465, 50, None, None),
        (1, 1, "BBB", None, None, None, 0, None, None, None),
    ]


def test_vendor_fallback_can_be_disabled(spark, example):
    inputs = Inputs(spark, example)
    kpis_df = kpis.company_kpis(kpis.build_kpi_lines(inputs.facts))
    figures_df = comps.company_figures(
        inputs.companies, kpis_df, inputs.quotes, vendor_fallback=False
    )
    assert collect_sorted(figures_df, "ticker", "ttm_revenue", "ttm_ebitda") == [
        ("AAA", 465, 50),
        ("BBB", 0, None),
        ("CCC", None, None),
    ]


def test_fallback_fundamentals_and_prices_can_use_different_sources(spark, example):
    inputs = Inputs(spark, example)
    fundamentals_df = frame(
        spark,
        schemas.QUOTES,
        [{"ticker": "BBB", "price": 99, "ttm_revenue": 7, "ttm_ebitda": 8}],
    )
    quotes_df = comps.with_fundamentals_from(inputs.quotes, fundamentals_df)
    figures_df = comps.company_figures(
        inputs.companies,
        kpis.company_kpis(kpis.build_kpi_lines(inputs.facts)),
        quotes_df,
    )
    assert collect_sorted(
        figures_df, "ticker", "price", "ttm_revenue", "ttm_ebitda"
    ) == [
        ("AAA", 12, 465, 50),
        ("BBB", 5, 0, 8),
        ("CCC", 7, None, None),
    ]


def test_lbo_model(spark, example):
    [(request_id, target, *results)] = collect_sorted(lbo_model(spark, example))
    assert (request_id, target) == (1, "AAA")
    expected = [
        50,
        500,
        250,
        250,
        66.911279,
        669.112789,
        147.6225,
        521.490289,
        2.085961,
        0.158407,
    ]
    assert results == pytest.approx(expected, abs=1e-6)


def test_pack_json(spark, example, tmp_path):
    [pack] = pack_json(spark, example, str(tmp_path)).collect()
    assert (
        next(tmp_path.glob("*/pack-AAA.json")).read_text(encoding="utf-8")
        == pack.pack_text
    )
    content = json.loads(pack.pack_text)
    assert content["kpis"] == {
        "ttm_revenue": 465,
        "ttm_ebitda": 50,
        "cash": 40,
        "total_debt": 10,
    }
    assert content["comps"][1] == {
        "ticker": "BBB",
        "price": 5,
        "market_cap": 500,
        "ev": 500,
        "ttm_revenue": 0,
        "ttm_ebitda": -25,
        "EV/Revenue": None,
        "EV/EBITDA": -20,
    }


def test_pack_report_lines(spark, example, tmp_path):
    expected = [
        "Analyst Pack: AAA",
        "ttm_revenue: 465.0",
        "ttm_ebitda: 50.0",
        "cash: 40.0",
        "total_debt: 10.0",
        "Trading Comps",
        "ticker | price | market_cap | ev | ttm_revenue | ttm_ebitda | EV/Revenue | EV/EBITDA",
        "AAA | 12.0 | 960.0 | 930.0 | 465.0 | 50.0 | 2.0 | 18.6",
        "BBB | 5.0 | 500.0 | 500.0 | 0.0 | -25.0 | nan | -20.0",
        "CCC | 7.0 | nan | nan | 310.0 | nan | nan | nan",
        "ZZZ | nan | nan | nan | nan | nan | nan | nan",
        "AAA | 12.0 | 960.0 | 930.0 | 465.0 | 50.0 | 2.0 | 18.6",
    ]
    assert collect_sorted(
        pack_report_lines(spark, example, str(tmp_path)), "line_no", "line_text"
    ) == list(enumerate(expected))
    assert next(tmp_path.glob("*/pack-AAA.txt")).read_text().splitlines() == expected


def test_ticker_lookup_is_case_insensitive(spark, example):
    companies_df = Inputs(spark, example).companies
    assert collect_sorted(get_company_by_ticker(companies_df, "bBb")) == [
        (2, "BBB", "Beta Corp")
    ]
    assert get_company_by_ticker(companies_df, "ZZZ").isEmpty()


def test_unknown_period_type_raises_value_error():
    with pytest.raises(ValueError, match="period type"):
        statements.get_period_forms("H1")
