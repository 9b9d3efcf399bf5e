"""Test pack documents and reports against a plain Python reference implementation."""

import json
from decimal import ROUND_HALF_EVEN, Decimal
from pathlib import Path
from urllib.parse import unquote_plus

import pytest

from filinglens.operators.kpis import KPI_COLUMNS
from filinglens.plans.packs import pack_json, pack_report_lines
from filinglens.storage.versions import get_current_version
from tests.compare import run_sql_definition, collect_sorted

COMPS_HEADER = [
    "ticker",
    "price",
    "market_cap",
    "ev",
    "ttm_revenue",
    "ttm_ebitda",
    "EV/Revenue",
    "EV/EBITDA",
]


def expected_packs(data_dir: str) -> dict[str, dict]:
    kpis_by_cik = {
        row["cik"]: row
        for row in run_sql_definition("company_kpis", data_dir).to_pylist()
    }
    comps = sorted(
        tuple(row.values())
        for row in run_sql_definition("comps_table", data_dir).to_pylist()
    )
    return {
        request["target"]: {
            "ticker": request["target"],
            "kpis": {
                kpi: kpis_by_cik.get(request["cik"], {}).get(kpi) for kpi in KPI_COLUMNS
            },
            "comps": [
                dict(zip(COMPS_HEADER, row[2:]))
                for row in comps
                if row[0] == request["request_id"]
            ],
        }
        for request in run_sql_definition("current_requests", data_dir).to_pylist()
        if request["cik"] is not None
    }


def format_number(number: float | None) -> str:
    if number is None:
        return "nan"
    whole, fraction = (
        f"{Decimal(repr(number)).quantize(Decimal('0.001'), ROUND_HALF_EVEN) + 0:f}".split(
            "."
        )
    )
    return f"{whole}.{fraction.rstrip('0') or '0'}"


@pytest.fixture(params=["odd", "sample"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_writes_one_strict_json_document_per_target(spark, data_dir, tmp_path):
    expected = expected_packs(data_dir)
    for pack in pack_json(spark, data_dir, str(tmp_path)).collect():
        assert (
            json.loads(pack.pack_text, parse_constant=pytest.fail)
            == expected[pack.target]
        )
        assert {kpi: pack[kpi] for kpi in KPI_COLUMNS} == expected[pack.target]["kpis"]
        assert pack.comps_tickers == [
            member["ticker"] for member in expected[pack.target]["comps"]
        ]
    version_dir = Path(get_current_version(spark, str(tmp_path)))
    paths_by_target = {
        unquote_plus(path.stem.removeprefix("pack-")): path
        for path in version_dir.iterdir()
    }
    assert {
        target: json.loads(path.read_bytes())
        for target, path in paths_by_target.items()
    } == expected


def test_builds_report_lines_for_each_target(spark, data_dir):
    expected = []
    for target, pack in expected_packs(data_dir).items():
        lines = [f"Analyst Pack: {target}"]
        lines += [
            f"{kpi}: {format_number(value)}"
            for kpi, value in pack["kpis"].items()
            if value is not None
        ]
        lines += ["Trading Comps", " | ".join(COMPS_HEADER)]
        lines += [
            " | ".join(
                [
                    row["ticker"],
                    *(format_number(row[name]) for name in COMPS_HEADER[1:]),
                ]
            )
            for row in pack["comps"]
        ]
        expected += [
            (target, line_number, line) for line_number, line in enumerate(lines)
        ]
    assert collect_sorted(pack_report_lines(spark, data_dir)) == sorted(expected)
