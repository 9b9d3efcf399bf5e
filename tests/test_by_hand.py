"""Test valuations, fiscal calendars and quality checks against hand-calculated values, including date boundaries."""

import datetime

import pytest
from pytest import approx

from filinglens.operators import dcf
from filinglens.operators.lbo import BuyoutInputs
from filinglens.plans import (
    comps,
    facts,
    history,
    kpis,
    learning,
    mappings,
    quality,
    statements,
    valuation,
)
from tests.build import (
    day,
    make_fact,
    frame,
    parse_timestamp,
    assign_fact_ids,
    write_inputs,
)
from tests.compare import collect_sorted
from tests.worked_example import CASH_TAG

NOON_TIMESTAMP = parse_timestamp("2024-06-03T12:00")
EARNINGS = "OperatingIncomeLoss"
DEPRECIATION = "DepreciationAndAmortization"


def make_company_rows(*tickers: str) -> list[tuple]:
    return [
        (cik, ticker, f"{ticker} Inc") for cik, ticker in enumerate(tickers, start=1)
    ]


def quote(
    quote_id: int,
    ticker: str,
    price: float,
    market_cap: float,
    timestamp=NOON_TIMESTAMP,
    **info: float,
) -> tuple:
    fast_info = {"last_price": str(price), "market_cap": str(market_cap)}
    return (
        quote_id,
        ticker,
        timestamp,
        fast_info,
        {key: str(value) for key, value in info.items()},
    )


def after(start: str, days: int) -> str:
    return str(day(start) + datetime.timedelta(days))


@pytest.fixture(scope="module")
def market(spark, tmp_path_factory):
    """Write inputs where AAA has revenue 400, EBITDA 130, cash flow 100, net debt 30 and enterprise value 1,300."""
    financials = {
        "Revenues": 400,
        EARNINGS: 110,
        DEPRECIATION: 20,
        "IncomeTaxExpenseBenefit": 18,
        CASH_TAG: 20,
    }
    financials |= {"PaymentsToAcquireProductiveAssets": 12, "DebtCurrent": 50}
    peers = {
        "P1": (400, 100),
        "P2": (600, 100),
        "P3": (1000, 100),
        "P4": (2000, 100),
        "LOSS": (800, -5),
    }
    return write_inputs(
        tmp_path_factory.mktemp("market"),
        companies=make_company_rows("AAA"),
        facts=assign_fact_ids(
            [
                make_fact("2024-03-31", value, tag=tag)
                for tag, value in financials.items()
            ]
        ),
        quote_snapshots=[
            quote(0, "AAA", 10, 1270),
            *(
                quote(cap, ticker, 1, cap, totalRevenue=200, ebitda=ebitda)
                for ticker, (cap, ebitda) in peers.items()
            ),
        ],
        pack_requests=[(1, NOON_TIMESTAMP, "AAA", "P4,P1,P2,P2,AAA,P3,LOSS,NOBODY")],
        lbo_scenarios=[
            ("halving", 8, 4, 0.1, 2, 8, 0.1, 0.5),
            ("at once", 8, 1, 0.1, 2, 8, 0, 1),
        ],
    )


def test_dcf_valuation(spark, market):
    # Cash flows of 106, 112.36, 119.10, 126.25 and 133.82 have present values of 96.36, 92.86, 89.48, 86.23 and 83.09.
    # The discounted terminal value is 83.09 * 1.03 / 0.07.
    expected = (1, 100, 448.03, 1222.66, 1670.69, 1640.69)
    assert collect_sorted(valuation.dcf_valuation(spark, market)) == [
        approx(expected, abs=0.01)
    ]


def test_dcf_sensitivity_table(spark, market):
    # With a one-year forecast and zero growth, enterprise value is 100 / (wacc - g), where g is terminal growth.
    sensitivity_df = valuation.dcf_sensitivity(
        spark, market, assumptions=dcf.DcfAssumptions(growth=0, years=1)
    )
    cells = {
        (wacc, growth): values
        for _, wacc, growth, *values in collect_sorted(sensitivity_df)
    }
    assert len(cells) == 25
    assert cells[800, 400] == approx([2500, 2470, 2470 / 1270])
    assert cells[1200, 200] == approx([1000, 970, 970 / 1270])


def test_dcf_is_null_unless_wacc_exceeds_terminal_growth(spark):
    cash_flows_df = frame(
        spark,
        "base_cash_flow double, total_debt double, cash double, market_cap double",
        [(100, 0, 0, 1)],
    )
    sensitivity_df = dcf.dcf_sensitivity(
        cash_flows_df, dcf.DcfAssumptions(growth=0, years=1), [200, 300, 400], [300]
    )
    assert collect_sorted(sensitivity_df, "wacc_bp", "dcf_ev") == [
        (200, None),
        (300, None),
        (400, approx(10_000)),
    ]


def test_implied_discount_rate(spark, market):
    # With equal forecast and terminal growth rates, 1300 = 103 / (wacc - 0.03).
    result = valuation.implied_discount_rate(
        spark, market, assumptions=dcf.DcfAssumptions(growth=0.03)
    )
    assert collect_sorted(result) == [approx((1, 100, 1300, 0.03 + 103 / 1300))]


def test_lbo_debt_schedule(spark, market):
    assert collect_sorted(valuation.lbo_debt_schedule(spark, market)) == [
        approx(("AAA", "at once", 1, 130, 130, 0, 13, 10)),
        approx(("AAA", "at once", 2, 130, 0, 0, 0, None)),
        approx(("AAA", "halving", 1, 143, 520, 260, 52, 2.75)),
        approx(("AAA", "halving", 2, 157.3, 260, 130, 26, 6.05)),
    ]


def test_peer_valuation_deduplicates_peers_and_excludes_non_positive_multiples(
    spark, market
):
    # The EBITDA multiples are 4, 6, 10 and 20; the revenue multiples are 2, 3, 4, 5 and 10.
    assert collect_sorted(comps.peer_valuation(spark, market)) == [
        (1, "ev_ebitda", 4, 5.5, 8, 12.5, 10, 1040),
        (1, "ev_revenue", 5, 3, 4, 5, 3.25, 1600),
    ]


def test_valuation_ranges_are_ascending_or_null(spark, market):
    def get_ranges_by_method(wacc: float, exit_multiple: float) -> dict:
        assumptions = dcf.DcfAssumptions(wacc=wacc, growth=0, years=1)
        buyout = BuyoutInputs(
            hold_years=1, ebitda_cagr=0.0, paydown=0.0, exit_multiple=exit_multiple
        )
        ranges_df = valuation.valuation_ranges(
            spark, market, assumptions=assumptions, buyout=buyout
        )
        return {
            method: values
            for method, *values in collect_sorted(
                ranges_df, "method", "low_ev", "mid_ev", "high_ev", "upside"
            )
        }

    # The buyout has debt of 650 and exit equity of 650 after one year.
    assert get_ranges_by_method(0.08, 10.0) == {
        "buyout": approx(
            [650 + 650 / 1.25, 650 + 650 / 1.2, 650 + 650 / 1.15, -1 / 12]
        ),
        "dcf": approx([100 / 0.06, 2000, 2500, 7 / 13]),
        "ev_ebitda": approx([715, 1040, 1625, -0.2]),
        "ev_revenue": approx([1200, 1600, 2000, 3 / 13]),
    }
    extreme_ranges = get_ranges_by_method(0.035, 4.0)
    assert extreme_ranges["dcf"][:3] == approx([100 / 0.015, 20_000, None])
    assert "buyout" not in extreme_ranges


def test_reported_and_derived_quarters_span_80_to_100_days(spark, tmp_path):
    start = "2023-01-01"
    fact_rows = [
        make_fact(after(start, days), 1, start=start, cik=days)
        for days in (79, 80, 100, 101)
    ]
    fact_rows += [
        make_fact(after(start, days), val, start=start)
        for days, val in [(90, 10), (170, 25), (270, 20), (371, 99)]
    ]
    fact_rows += [make_fact(after(start, 170), 14, start=after(start, 85))]
    fact_rows += [make_fact("2022-03-31", 5, start="2022-01-01", unit="EUR")]
    data_dir = write_inputs(tmp_path, facts=assign_fact_ids(fact_rows))
    assert collect_sorted(
        statements.discrete_quarters(spark, data_dir),
        "cik",
        "period_end",
        "val",
        "basis",
    ) == [
        (1, day("2023-04-01"), 10, "reported"),
        (1, day("2023-06-20"), 14, "reported"),
        (1, day("2023-09-28"), -5, "derived"),
        (80, day("2023-03-22"), 1, "reported"),
        (100, day("2023-04-11"), 1, "reported"),
    ]
    mismatches = collect_sorted(
        quality.quarter_mismatches(spark, data_dir),
        "period_end",
        "reported",
        "derived",
        "difference",
    )
    assert mismatches == [(day("2023-06-20"), 14, 15, -1)]


def test_calendar_ttm_requires_four_consecutive_quarters(spark, tmp_path):
    # The gaps between period ends are 80, 100, 90, 90 and 101 days.
    period_ends = [after("2023-01-31", days) for days in (0, 80, 180, 270, 360, 461)]
    fact_rows = [
        make_fact(end, 2**index, start=after(end, -85))
        for index, end in enumerate(period_ends)
    ]
    fact_rows += [
        make_fact(end, 10, start=after(end, -85), tag=EARNINGS) for end in period_ends
    ]
    fact_rows += [
        make_fact(end, 1, start=after(end, -85), tag=DEPRECIATION)
        for end in period_ends[1:]
    ]
    result = kpis.calendar_ttm(
        spark, write_inputs(tmp_path, facts=assign_fact_ids(fact_rows))
    )
    assert collect_sorted(result) == [
        (1, day(period_ends[3]), 15, None),
        (1, day(period_ends[4]), 30, 44),
    ]


def test_fiscal_years_are_prorated_across_calendar_years(spark, tmp_path):
    fiscal_years = [
        (1, "2022-07-01", "2023-06-30", 365),
        (1, "2023-06-21", "2024-06-20", 732),
        *(
            (days, "2021-01-01", after("2021-01-01", days), -1 - days)
            for days in (349, 350, 380, 381)
        ),
    ]
    fact_rows = [
        make_fact(end, val, start=start, cik=cik, form="10-K")
        for cik, start, end, val in fiscal_years
    ]
    result = statements.calendarized_statements(
        spark, write_inputs(tmp_path, facts=assign_fact_ids(fact_rows))
    )
    assert collect_sorted(
        result, "cik", "calendar_year", "val", "n_days", "is_complete"
    ) == [
        (1, 2022, approx(184), 184, False),
        (1, 2023, approx(171 + 2 * 194), 365, True),
        (1, 2024, approx(2 * 172), 172, False),
        (350, 2021, approx(-351), 351, False),
        (380, 2021, approx(-365), 365, True),
        (380, 2022, approx(-16), 16, False),
    ]


def test_point_in_time_queries_use_filing_date_and_quote_timestamp(spark, tmp_path):
    fact_rows = [
        make_fact("2023-03-31", 100, filed="2023-05-01"),
        make_fact("2023-06-30", 110, filed="2023-08-01"),
        make_fact("2023-03-31", 90, filed="2023-08-02"),
        make_fact("2023-03-31", 7, filed="2023-09-01", tag="SalesRevenueNet"),
        make_fact("2023-09-30", 999, filed=None),
    ]
    timestamps = [
        "2023-04-30T23:59:59",
        "2023-08-01T00:00:00",
        "2023-08-02T11:59:59",
        "2023-08-02T12:00:00",
    ]
    data_dir = write_inputs(
        tmp_path,
        companies=make_company_rows("AAA"),
        facts=assign_fact_ids(fact_rows),
        quote_snapshots=[
            quote(1, "AAA", 1, 420, parse_timestamp(timestamps[1])),
            quote(2, "AAA", 2, 600, parse_timestamp(timestamps[3])),
        ],
        pack_requests=[
            (request_id, parse_timestamp(timestamp), "AAA", None)
            for request_id, timestamp in enumerate(timestamps)
        ],
    )
    expected_history = [
        (day("2023-05-01"), 100),
        (day("2023-08-01"), 210),
        (day("2023-08-02"), 200),
        (day("2023-09-01"), 200),
    ]
    assert (
        collect_sorted(history.kpi_history(spark, data_dir), "known_on", "ttm_revenue")
        == expected_history
    )
    assert collect_sorted(
        history.comps_as_requested(spark, data_dir),
        "request_id",
        "quote_id",
        "known_on",
        "ev_revenue",
    ) == [
        (0, None, None, None),
        (1, 1, day("2023-08-01"), 2),
        (2, 1, day("2023-08-02"), 2.1),
        (3, 2, day("2023-08-02"), 3),
    ]


def test_backtest_ranks_monthly_closes_and_requires_consecutive_months_for_returns(
    spark, tmp_path
):
    january = parse_timestamp("2024-01-31T23:59:59")
    february = parse_timestamp("2024-02-01")
    april = parse_timestamp("2024-04-01")
    quotes = [
        quote(rank, ticker, 10, 100 * rank, january, ebitda=100)
        for rank, ticker in enumerate("ABCDEF", 1)
    ]
    quotes += [
        quote(10, "A", 99, 9999, parse_timestamp("2024-01-15"), ebitda=1),
        quote(11, "B", 0, 9999, january, ebitda=1),
    ]
    quotes += [
        quote(12, "A", 30, 100, february, ebitda=-1),
        quote(13, "F", 10, 700, february, ebitda=100),
    ]
    quotes += [quote(14, "F", 50, 800, april, ebitda=100)]
    data_dir = write_inputs(
        tmp_path, companies=make_company_rows(*"ABCDEF"), quote_snapshots=quotes
    )
    assert collect_sorted(history.multiples_backtest(spark, data_dir)) == [
        (day("2024-01-01"), 1, 2, 1, 1.5, 3, 1.5),
        *(
            (day("2024-01-01"), quintile, 1, 0, quintile + 1, None, None)
            for quintile in (2, 3, 4)
        ),
        (day("2024-01-01"), 5, 1, 1, 6, 1, 0.5),
        (day("2024-02-01"), 1, 1, 0, 7, None, None),
        (day("2024-04-01"), 1, 1, 0, 8, None, None),
    ]


def test_units_are_selected_by_priority_and_tags_are_aligned_by_unit(spark, tmp_path):
    units_by_cik = {
        1: ["EUR", "EUR", "USD"],
        2: ["JPY", "EUR"],
        3: ["shares", "USD/shares", "CHF"],
    }
    fact_rows = [
        make_fact("2024-03-31", 10, cik=cik, unit=unit)
        for cik, units in units_by_cik.items()
        for unit in units
    ]
    fact_rows += [
        make_fact("2024-03-31", 11, cik=cik, tag="SalesRevenueNet") for cik in (1, 2)
    ]
    data_dir = write_inputs(tmp_path, facts=assign_fact_ids(fact_rows))
    assert collect_sorted(
        facts.best_unit(spark, data_dir).filter("tag = 'Revenues'"),
        "cik",
        "units",
        "best_unit",
    ) == [
        (1, ["EUR", "USD"], "USD"),
        (2, ["EUR", "JPY"], "EUR"),
        (3, ["CHF", "USD/shares", "shares"], "USD/shares"),
    ]
    assert collect_sorted(
        mappings.align_tag_candidates(spark, data_dir),
        "cik",
        "unit",
        "first_val",
        "second_val",
        "disagree",
    ) == [
        (1, "USD", 10, 11, True),
        (2, "EUR", 10, None, False),
        (2, "USD", None, 11, False),
        (3, "USD/shares", 10, None, False),
    ]


def test_sign_outlier_missing_quarter_and_market_cap_checks(spark, tmp_path):
    period_ends = ["2022-03-31", "2022-06-30", "2022-09-30", "2023-06-30", "2023-09-30"]
    fact_rows = [
        make_fact(end, val, tag=tag)
        for end, val in zip(period_ends, (5, 6, -7, 8, 9))
        for tag in ("Revenues", EARNINGS)
    ]
    share_count_fields = {
        "taxonomy": "dei",
        "unit": "shares",
        "tag": "EntityCommonStockSharesOutstanding",
    }
    fact_rows += [
        make_fact("2023-06-30", 90, **share_count_fields),
        make_fact("2023-09-30", 100, **share_count_fields),
    ]
    fact_rows += [
        make_fact(
            "2023-12-31",
            5000,
            **share_count_fields | {"tag": "PreferredSharesAuthorized"},
        )
    ]
    quotes = [quote(1, "A", 8, 1000)]
    data_dir = write_inputs(
        tmp_path,
        facts=assign_fact_ids(fact_rows),
        companies=make_company_rows("A"),
        quote_snapshots=quotes,
    )
    outliers = collect_sorted(
        quality.sign_outliers(spark, data_dir),
        "line_name",
        "val",
        "n_positive",
        "n_negative",
    )
    assert outliers == [("revenue", -7, 4, 1)]
    gaps = collect_sorted(
        quality.missing_quarters(spark, data_dir),
        "last_before",
        "first_after",
        "n_missing",
    )
    assert gaps == [(day("2022-09-30"), day("2023-06-30"), 2)]
    assert collect_sorted(quality.market_cap_check(spark, data_dir)) == [
        (1, "A", day("2023-09-30"), 100, 800, 1000, 0.25)
    ]


def test_tag_review_consensus_requires_strict_majority(spark, tmp_path):
    verdicts_by_tag = {
        "Revenues": ["revenue", " REVENUE", "none"],
        "Turnover": ["revenue", None, "", "ask the filer"],
        "Split": ["cash", "none"],
        "Rebates": ["none"],
    }
    votes = [
        (tag, verdict)
        for tag, verdicts in verdicts_by_tag.items()
        for verdict in verdicts
    ]
    reviews = [
        (review_id, "us-gaap", tag, f"analyst {review_id}", verdict)
        for review_id, (tag, verdict) in enumerate(votes)
    ]
    assert collect_sorted(
        learning.tag_review_consensus(
            spark, write_inputs(tmp_path, tag_reviews=reviews)
        ).drop("taxonomy")
    ) == [
        ("Rebates", 1, "none", False),
        ("Revenues", 3, "revenue", False),
        ("Split", 2, None, False),
        ("Turnover", 1, "revenue", True),
    ]
