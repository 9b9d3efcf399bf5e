"""Test data for three fictional companies, small enough to calculate the expected results by hand."""

from pathlib import Path

from tests.build import (
    make_directory_json,
    document,
    make_fact,
    parse_timestamp,
    assign_fact_ids,
    make_observation,
    write_inputs,
)

CASH_TAG = "CashAndCashEquivalentsAtCarryingValue"

COMPANIES = [(1, "AAA", "Alpha Inc"), (2, "BBB", "Beta Corp"), (3, "CCC", "Gamma SA")]

FACTS = [
    make_fact(
        "2022-09-30", 90, filed="2022-11-01", accn="a0"
    ),  # fifth-latest quarter, outside the TTM window
    make_fact(
        "2023-03-31", 100, filed="2023-05-01", accn="a1"
    ),  # restated by the next row
    make_fact("2023-03-31", 105, accn="a5"),
    make_fact("2023-06-30", 110, filed="2023-08-01", accn="a2"),
    make_fact(
        "2023-06-30", 999, filed="2023-09-01", accn="a6", form="10-Q/A"
    ),  # amendments are ignored
    make_fact(
        "2023-06-30", 888, accn="a5", tag="SalesRevenueNet"
    ),  # newer, but a lower-priority tag
    make_fact("2023-09-30", None, filed="2023-11-01", accn="a3"),
    make_fact(
        "2023-09-30", 120, filed="2023-11-01", accn="a3", tag="SalesRevenueNet"
    ),  # fallback for the null above
    make_fact("2023-12-31", 470, filed="2024-02-15", accn="a4", form="10-K"),
    make_fact("2024-03-31", 130, accn="a5"),
    make_fact(
        "2024-03-31", 777, filed=None, accn="a9"
    ),  # null filing date ranks last in statement history
    make_fact(
        "2023-09-30", 20, filed="2023-11-01", accn="a3", tag="OperatingIncomeLoss"
    ),
    make_fact("2024-03-31", 25, accn="a5", tag="OperatingIncomeLoss"),
    make_fact(
        "2023-06-30",
        5,
        filed="2023-08-01",
        accn="a2",
        tag="DepreciationAndAmortization",
    ),
    make_fact("2023-09-30", 40, filed="2023-11-01", accn="a3", tag=CASH_TAG),
    make_fact(
        "2023-12-31", 70, filed="2024-02-15", accn="a4", tag=CASH_TAG, form="10-K"
    ),  # newer, but annual
    make_fact("2024-03-31", 10, accn="a5", tag="DebtCurrent"),
    make_fact(
        "2024-03-31", 200, accn="a5", tag="LongTermDebtNoncurrent"
    ),  # not summed with DebtCurrent
    make_fact(
        "2024-03-31", 0, cik=2, accn="b1"
    ),  # zero does not trigger the vendor fallback
    make_fact(
        "2024-03-31", -30, cik=2, accn="b1", tag="OperatingIncomeLoss"
    ),  # no EBITDA without depreciation
    make_fact(
        "2023-12-31", 300, cik=3, accn="c1", form="20-F"
    ),  # no KPIs without quarterly reports
]

FETCHED_AT = parse_timestamp("2024-06-03T16:00")
QUOTES = [
    (
        1,
        "AAA",
        FETCHED_AT,
        {"last_price": "12", "market_cap": "960", "currency": "USD"},
        {"enterpriseValue": "5000", "totalRevenue": "1", "ebitda": "1"},
    ),
    (
        2,
        "bbb",
        FETCHED_AT,
        {"lastPrice": "5", "marketCap": "500", "currency": "EUR"},
        {"enterpriseValue": "600", "totalRevenue": "80", "ebitda": "-25"},
    ),
    (
        3,
        "CCC",
        FETCHED_AT,
        {"last_price": "7", "currency": "USD"},
        {"enterpriseValue": "1234", "totalRevenue": "310"},
    ),
]

# A new quarter for the target and for one peer, visible only to jobs that ingest fact documents.
NEW_QUARTER = {"end": "2024-06-30", "filed": "2024-08-01"}
DOCUMENTS = [
    (
        1,
        1,
        FETCHED_AT,
        document(
            make_observation(val=140, accn="a7", **NEW_QUARTER),
            make_observation(val="n/a"),
        ),
    ),
    (2, 2, FETCHED_AT, document(make_observation(val=55, accn="b2", **NEW_QUARTER))),
]


def write(output_dir: Path) -> str:
    return write_inputs(
        output_dir,
        companies=COMPANIES,
        facts=assign_fact_ids(FACTS),
        quote_snapshots=QUOTES,
        fact_documents=DOCUMENTS,
        ticker_directories=[
            (
                1,
                FETCHED_AT,
                make_directory_json((3, "ccd", "Gamma SA"), (4, "DDD", "Delta Ltd")),
            )
        ],
        pack_requests=[
            (1, FETCHED_AT, "aaa", "BBB, ccc,,ZZZ,AAA"),
            (2, FETCHED_AT, "NOPE", "AAA"),
        ],
        ingest_requests=[(1, FETCHED_AT, "aaa, CCC,zzz,AAA")],
    )
