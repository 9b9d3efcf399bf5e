"""Test export reruns against the same destination, and quote source selection."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from filinglens.cli import main
from filinglens.plans import streams
from filinglens.plans.comps import comps_by_source, comps_table, universe_multiples
from filinglens.plans.packs import pack_json, refresh_exports
from filinglens.sources.quotes import QUOTE_SOURCE_CONF_KEY
from filinglens.storage.versions import get_current_version, new_version
from filinglens.storage.warehouse import Warehouse
from tests import worked_example
from tests.build import arrow, parse_timestamp
from tests.compare import collect_sorted
from tests.interruption import stopped_before_commit

NEW_YEAR_TIMESTAMP = parse_timestamp("2025-01-01T00:00")


def write_updated_quote(data_dir: str) -> None:
    updated_quote = (
        9,
        "AAA",
        NEW_YEAR_TIMESTAMP,
        {"last_price": "13", "market_cap": "1030"},
        {},
    )
    pq.write_table(
        arrow("quote_snapshots", [*worked_example.QUOTES, updated_quote]),
        f"{data_dir}/quote_snapshots.parquet",
    )


def list_current_files(spark, destination: Path) -> dict[tuple[str, str], Path]:
    folders = collect_sorted(
        Warehouse(spark, str(destination)).packs.read().filter("folder IS NOT NULL"),
        "target",
        "folder",
    )
    return {
        (target, path.name): path
        for target, folder in folders
        for path in (destination / folder).iterdir()
    }


def read_current_files(spark, destination: Path) -> dict[tuple[str, str], bytes]:
    return {
        key: path.read_bytes()
        for key, path in list_current_files(spark, destination).items()
    }


def test_export_rerun_reflects_price_change_and_retains_previous_version(
    spark, tmp_path
):
    data_dir = worked_example.write(tmp_path / "data")
    output_dir = str(tmp_path / "out")
    pack_json(spark, data_dir, output_dir)
    previous_version = get_current_version(spark, output_dir)
    write_updated_quote(data_dir)
    pack_json(spark, data_dir, output_dir)
    versions = previous_version, get_current_version(spark, output_dir)
    documents = [
        json.loads(Path(folder, "pack-AAA.json").read_text()) for folder in versions
    ]
    assert [document["comps"][0]["price"] for document in documents] == [12, 13]


def test_failed_export_does_not_become_current_version(spark, tmp_path):
    with pytest.raises(InterruptedError), new_version(spark, str(tmp_path), "anything"):
        raise InterruptedError
    assert get_current_version(spark, str(tmp_path)) is None


def test_refresh_reports_changes_survives_interruption_and_repairs_corrupt_files(
    spark, tmp_path
):
    data_dir = worked_example.write(tmp_path / "data")
    output_dir = tmp_path / "out"
    baseline_dir = tmp_path / "fresh"
    write_updated_quote(data_dir)
    requests = [
        (1, parse_timestamp("2024-12-31T23:59:59"), "AAA", "BBB,AAA"),
        (2, NEW_YEAR_TIMESTAMP, "AAA", "CCC"),
    ]
    pq.write_table(
        arrow("pack_requests", requests), f"{data_dir}/pack_requests.parquet"
    )
    assert collect_sorted(refresh_exports(spark, data_dir, str(output_dir))) == [
        ("AAA", "AAA", "kept", 12, 13, 50, 50, 18.6, 20),
        ("AAA", "BBB", "dropped", 5, None, -25, None, -20, None),
        ("AAA", "CCC", "added", None, 7, None, None, None, None),
    ]
    assert main(["refresh", f"--data={data_dir}", f"--out={baseline_dir}"]) == 0
    expected = read_current_files(spark, baseline_dir)
    assert read_current_files(spark, output_dir) == expected

    with stopped_before_commit("packs"):
        refresh_exports(
            spark, data_dir, str(output_dir), first_run_before=None, quote_source="off"
        )
    assert read_current_files(spark, output_dir) == expected
    list_current_files(spark, output_dir)["AAA", "report.txt"].write_text(
        "damaged on purpose"
    )
    assert (
        collect_sorted(
            refresh_exports(spark, data_dir, str(output_dir), first_run_before=None),
            "membership",
        )
        == [("kept",)] * 2
    )
    assert read_current_files(spark, output_dir) == expected


def test_quote_and_fallback_sources_are_toggled_independently(spark, example):
    beta_df = comps_by_source(spark, example).filter("ticker = 'BBB'")
    assert collect_sorted(
        beta_df,
        "quote_source",
        "fallback_source",
        "ev",
        "ttm_ebitda",
        "revenue_origin",
        "ebitda_origin",
    ) == [
        ("off", "off", None, None, "filings", "missing"),
        ("off", "on", None, -25, "filings", "vendor"),
        ("on", "off", 500, None, "filings", "missing"),
        ("on", "on", 500, -25, "filings", "vendor"),
    ]


def test_fallback_supports_csv_and_session_config_overrides_both_sources(
    spark, tmp_path
):
    data_dir = worked_example.write(tmp_path)
    session = spark.newSession()
    (tmp_path / "quote_snapshots.csv").write_text("ticker,price,ttm_ebitda\nBBB,6,40\n")

    def collect_beta_rows(df) -> list[tuple]:
        return collect_sorted(
            df.filter("ticker = 'BBB'").select("price", "ttm_ebitda").distinct()
        )

    assert collect_beta_rows(
        comps_table(session, data_dir, fallback_source=" Csv")
    ) == [(5, 40)]
    session.conf.set(QUOTE_SOURCE_CONF_KEY, "csv")
    assert collect_beta_rows(
        comps_table(session, data_dir, quote_source="off", fallback_source="on")
    ) == [(6, 40)]
    assert (
        collect_beta_rows(comps_by_source(session, data_dir))
        == collect_beta_rows(universe_multiples(session, data_dir))
        == [(6, 40)]
    )


@pytest.mark.parametrize(
    "name", ["stream_latest_quotes", "stream_daily_prices", "stream_refresh_comps"]
)
def test_quote_stream_rejects_disabled_source(spark, example, tmp_path, name):
    with pytest.raises(ValueError, match="not off"):
        command = name.removeprefix("stream_").replace("_", "-")
        main(
            [
                "stream",
                command,
                f"--data={example}",
                f"--warehouse={tmp_path}",
                "--quotes=off",
            ]
        )
    session = spark.newSession()
    session.conf.set(QUOTE_SOURCE_CONF_KEY, "OFF")
    with pytest.raises(ValueError, match="not off"):
        getattr(streams, name)(session, example)
