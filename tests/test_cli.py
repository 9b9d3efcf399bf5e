"""End-to-end CLI tests, from downloaded files to pack verification."""

import json
from pathlib import Path

import pytest

from filinglens.cli import main
from filinglens.plans.catalog import all_queries
from tests import worked_example
from tests.build import make_directory_json, document, make_observation
from tests.compare import collect_sorted


def test_builds_pack_from_downloaded_files_only(spark, tmp_path, capsys):
    (tmp_path / "tickers.json").write_text(
        make_directory_json((1, "AAA", "Alpha Inc"), (2, "BBB", "Beta Corp"))
    )
    (tmp_path / "mapping.yml").write_text(
        "lines: {revenue: [{taxonomy: us-gaap, tag: Sales}], 'misc., net': []}"
    )
    (tmp_path / "landing").mkdir()
    for cik in (1, 2):
        (tmp_path / "landing" / f"CIK{cik:010d}.json").write_text(
            document(make_observation(val=100 * cik), tag="Sales")
        )

    def run_cli(*command: str) -> int:
        path_options = {
            "data": "data",
            "pages": "tickers.json",
            "landing": "landing",
            "mapping": "mapping.yml",
        }
        return main(
            [
                *command,
                *(
                    f"--{option}={tmp_path / name}"
                    for option, name in path_options.items()
                ),
            ]
        )

    assert run_cli("sync-tickers") == 0
    assert run_cli("ingest", "bbb,zzz") == 0
    assert "unknown_ticker" in capsys.readouterr().out
    assert (
        run_cli(
            "build-pack",
            "aaa",
            "nope",
            "--peers=BBB",
            "--quotes=off",
            "--hold-years=3",
            "--wacc=0.09",
        )
        == 1
    )
    [pack_path] = (tmp_path / "data" / "warehouse").rglob("data.json")
    assert [
        comp["ttm_revenue"] for comp in json.loads(pack_path.read_text())["comps"]
    ] == [100, 200]
    assert (
        'revenue,"misc., net"\n2024-03-31,100.0,\n'
        in pack_path.with_name("history_quarterly.csv").read_text()
    )
    assert "hold_years,3.0" in pack_path.with_name("buyout.csv").read_text()
    assert "WACC,0.09" in pack_path.with_name("assumptions.csv").read_text()

    # Verification fails because no source provides EBITDA.
    assert run_cli("verify") == 1
    assert "FAIL" in capsys.readouterr().out

    assert run_cli("compact") == 0
    assert run_cli("query", "company_kpis", f"--out={tmp_path / 'kpis'}") == 0
    assert collect_sorted(
        spark.read.parquet(str(tmp_path / "kpis")), "cik", "ttm_revenue"
    ) == [(1, 100), (2, 200)]


def test_queries_include_stream_ingested_facts(spark, tmp_path, capsys):
    data_option = f"--data={worked_example.write(tmp_path)}"
    (tmp_path / "landing" / "monday").mkdir(parents=True)
    (tmp_path / "landing" / "monday" / "CIK0000000001.json").write_text(
        worked_example.DOCUMENTS[0][-1]
    )
    assert (
        main(
            ["stream", "ingest-facts", data_option, f"--landing={tmp_path / 'landing'}"]
        )
        == 0
    )
    assert main(["query", "company_kpis", data_option]) == 0
    assert "|500.0 " in capsys.readouterr().out


def test_rejects_unsupported_query_option(spark, example):
    with pytest.raises(SystemExit, match="quote_source"):
        main(["query", "best_unit", f"--data={example}", "--quotes=off"])


def test_every_query_is_documented():
    query_docs = (
        Path(__file__)
        .parents[1]
        .joinpath("docs", "queries.md")
        .read_text(encoding="utf-8")
    )
    assert [name for name in all_queries() if f"`{name}`" not in query_docs] == []


def test_rejects_unknown_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "company_kips", "--data=anywhere"])
    assert "company_kpis" in capsys.readouterr().err
