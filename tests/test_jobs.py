"""Test batch job outputs, idempotency and recovery after interruption."""

import csv
import json
from pathlib import Path

import pytest

from filinglens.jobs import ingest, packs, sync
from filinglens.plans.packs import batch_packs, build_pack
from filinglens.storage.inputs import Inputs
from filinglens.storage.warehouse import Warehouse
from tests.build import (
    make_directory_json,
    document,
    make_fact,
    frame,
    parse_timestamp,
    make_observation,
    write_inputs,
)
from tests.compare import assert_tables_equal, run_sql_definition, collect_sorted
from tests.interruption import stopped_before_commit

NOON_TIMESTAMP = parse_timestamp("2024-06-03T12:00")


def get_published_dirs(warehouse: Warehouse) -> dict[str, Path]:
    folders = collect_sorted(
        warehouse.packs.read().filter("folder IS NOT NULL"), "target", "folder"
    )
    return {target: Path(warehouse.root, folder) for target, folder in folders}


def read_csv_rows(path: Path) -> list[list[str]]:
    with path.open(encoding="utf-8", newline="") as file:
        return list(csv.reader(file))


def test_initial_sync_keeps_last_ticker_assignment_and_is_idempotent(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    directory_json = make_directory_json(
        (1, "aaa", "Alpha"),
        (2, "BBA", "Beta"),
        (2, "BBB", "Beta"),
        (9, "AAA", "Newcomer"),
    )
    directories_df = frame(
        spark, "ticker_directories", [(1, NOON_TIMESTAMP, directory_json)]
    )
    companies = [(1, None, "Alpha"), (2, "BBB", "Beta"), (9, "AAA", "Newcomer")]
    for outcome in ("inserted", "unchanged"):
        assert collect_sorted(sync.sync_tickers(warehouse, directories_df)) == [
            (*company, outcome) for company in companies
        ]
        assert collect_sorted(warehouse.companies.read()) == companies


def test_retrying_interrupted_ingest_writes_each_fact_exactly_once(
    spark, odd, tmp_path
):
    inputs = Inputs(spark, odd)
    warehouse = inputs.warehouse(str(tmp_path))
    with stopped_before_commit("facts"):
        ingest.ingest_documents(warehouse, inputs.documents)
    n_new = run_sql_definition("ingest_company_facts", odd).num_rows
    assert ingest.ingest_documents(warehouse, inputs.documents).added.count() == n_new
    assert ingest.ingest_documents(warehouse, inputs.documents).added.isEmpty()
    facts_df = warehouse.all_facts()
    assert (
        facts_df.count()
        == facts_df.select("fact_id").distinct().count()
        == inputs.facts.count() + n_new
    )
    assert_tables_equal(
        warehouse.quarantine.read().drop("raw"),
        run_sql_definition("rejected_facts", odd),
    )


def test_ingest_never_overwrites_stored_facts_and_keeps_distinct_durations(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    initial_payload = document(make_observation(start="2024-01-01", val=1))
    late_arriving_payload = document(
        make_observation(start="2024-01-01", val=2),
        make_observation(start="2023-10-01", val=3),
    )
    for delivery in [
        (2, 1, NOON_TIMESTAMP, initial_payload),
        (1, 1, parse_timestamp("2024-01-01"), late_arriving_payload),
    ]:
        ingest.ingest_documents(warehouse, frame(spark, "fact_documents", [delivery]))
    assert collect_sorted(warehouse.all_facts(), "val") == [(1,), (3,)]


def test_fact_ids_increase_and_noop_ingest_does_not_commit(spark, tmp_path):
    def make_seeded_warehouse(max_fact_id: int) -> Warehouse:
        seed_dir = write_inputs(
            tmp_path / str(max_fact_id),
            facts=[make_fact("2020-03-31", 1, fact_id=max_fact_id)],
        )
        return Warehouse(spark, f"{seed_dir}/warehouse", seed_dir)

    warehouse = make_seeded_warehouse(500)
    documents_df = frame(
        spark, "fact_documents", [(1, 1, NOON_TIMESTAMP, document(make_observation()))]
    )
    [added_fact] = ingest.ingest_documents(warehouse, documents_df).added.collect()
    assert 500 < added_fact.fact_id == warehouse.highest_fact_id()
    ingest.ingest_documents(warehouse, documents_df)
    assert len(list(Path(warehouse.facts.path, "_commits").glob("0*"))) == 1
    with pytest.raises(Exception, match="no fact ids are left"):
        ingest.ingest_documents(make_seeded_warehouse(2**63 - 1), documents_df)


def test_compaction_preserves_all_columns_and_is_idempotent(
    spark, small_sample, tmp_path
):
    inputs = Inputs(spark, small_sample)
    warehouse = inputs.warehouse(str(tmp_path))
    retained_ids_df = ingest.compact_facts(warehouse).select("fact_id")
    assert_tables_equal(
        warehouse.all_facts().select(*inputs.facts.columns),
        inputs.facts.join(retained_ids_df, "fact_id"),
    )
    assert collect_sorted(
        ingest.compact_facts(warehouse).select("n_copies").distinct()
    ) == [(1,)]


def test_build_writes_complete_pack_and_rerun_replaces_or_unpublishes_it(
    spark, example, tmp_path
):
    inputs = Inputs(spark, example)
    warehouse = inputs.warehouse(str(tmp_path))

    def run_build(*requests: tuple):
        requests_df = frame(
            spark,
            "pack_requests",
            [
                (request_id, NOON_TIMESTAMP, *request)
                for request_id, request in enumerate(requests)
            ],
        )
        return collect_sorted(
            packs.build_packs(warehouse, requests_df, inputs.documents, inputs.quotes),
            "target",
            "status",
            "n_added",
        )

    outcomes = run_build(("aaa", "BBB,CCC"), ("CCC", None), ("NOPE", "AAA"))
    assert outcomes == [
        ("AAA", "built", 1),
        ("CCC", "built", 0),
        ("NOPE", "unknown_ticker", None),
    ]
    pack_dir = get_published_dirs(warehouse)["AAA"]
    # The target's new quarter is included, but the peer's document is not ingested.
    assert [row[4] for row in read_csv_rows(pack_dir / "comps.csv")] == [
        "ttm_revenue",
        "500.0",
        "0.0",
        "310.0",
    ]
    assert [row[:3] for row in read_csv_rows(pack_dir / "history_annual.csv")] == [
        ["period_end", "revenue", "cogs"],
        ["2023-12-31", "470.0", ""],
    ]
    assert [
        float(row[1]) for row in read_csv_rows(pack_dir / "history_quarterly.csv")[1:]
    ] == [90, 105, 110, 120, 130, 140]
    assert (
        len(
            read_csv_rows(
                get_published_dirs(warehouse)["CCC"] / "history_quarterly.csv"
            )
        )
        == 1
    )
    assert read_csv_rows(pack_dir / "assumptions.csv")[1:] == [
        ["AAA", "WACC", "0.1"],
        ["AAA", "Terminal_Growth", "0.03"],
    ]
    buyout = {item: value for _, item, value in read_csv_rows(pack_dir / "buyout.csv")}
    assert (buyout["ebitda"], buyout["interest_rate"], buyout["entry_equity"]) == (
        "50.0",
        "0.085",
        "250.0",
    )
    assert (
        (pack_dir / "report.txt")
        .read_text()
        .startswith("Analyst Pack: AAA\nttm_revenue: 500.0\n")
    )

    sync.sync_tickers(warehouse, inputs.directories)
    assert run_build(("AAA", ""), ("CCC", "")) == [
        ("AAA", "built", 0),
        ("CCC", "unknown_ticker", None),
    ]
    [pack_dir] = get_published_dirs(warehouse).values()
    assert [
        comp["ticker"]
        for comp in json.loads((pack_dir / "data.json").read_text())["comps"]
    ] == ["AAA"]

    assert packs.verify_packs(
        packs.list_published_documents(warehouse), warehouse.root
    ).passed
    # Intentionally truncated JSON.
    (pack_dir / "data.json").write_text('{"ticker": "AAA", "comps": [')
    verification = packs.verify_packs(
        packs.list_published_documents(warehouse), warehouse.root
    )
    assert not verification.passed
    assert collect_sorted(verification.missing) == [("AAA",)]

    assert run_build(("AAA", "")) == [("AAA", "built", 0)]
    assert packs.verify_packs(
        packs.list_published_documents(warehouse), warehouse.root
    ).passed


def test_write_failure_for_one_target_does_not_block_others(spark, example, tmp_path):
    inputs = Inputs(spark, example)
    warehouse = inputs.warehouse(str(tmp_path))
    (tmp_path / "pack_files").mkdir()
    (tmp_path / "pack_files" / "pack-BBB").write_text(
        "a file where the folder should go"
    )
    requests_df = frame(
        spark,
        "pack_requests",
        [(1, NOON_TIMESTAMP, "AAA", None), (2, NOON_TIMESTAMP, "BBB", None)],
    )
    outcomes_df = packs.build_packs(
        warehouse, requests_df, inputs.documents, inputs.quotes
    )
    assert collect_sorted(outcomes_df, "target", "status") == [
        ("AAA", "built"),
        ("BBB", "failed"),
    ]
    assert list(get_published_dirs(warehouse)) == ["AAA"]


def test_failed_write_keeps_last_published_pack_and_returns_target_row(
    spark, example, tmp_path
):
    scratch_warehouse, warehouse = (
        Warehouse(spark, str(tmp_path / name)) for name in ("trial", "real")
    )
    build_pack(spark, example, scratch_warehouse.root, quote_source="off")
    build_pack(spark, example, warehouse.root)
    published_dirs = get_published_dirs(warehouse)
    published_dirs["AAA"].with_name(
        get_published_dirs(scratch_warehouse)["AAA"].name
    ).write_text("a file where the next folder should go")
    assert collect_sorted(
        build_pack(spark, example, warehouse.root, quote_source="off"), "target", "ev"
    ) == [("AAA", None)]
    assert ("AAA", "failed") in collect_sorted(
        warehouse.packs.read(), "target", "status"
    )
    assert get_published_dirs(warehouse) == published_dirs


def test_interrupted_batch_publishes_nothing_and_retry_creates_no_duplicates(
    spark, example, tmp_path
):
    warehouse = Inputs(spark, example).warehouse(str(tmp_path))
    with stopped_before_commit("packs"):
        batch_packs(spark, example, warehouse.root)
    assert get_published_dirs(warehouse) == {}
    assert_tables_equal(
        batch_packs(spark, example, warehouse.root),
        run_sql_definition("batch_packs", example),
    )
    [pack_dir] = tmp_path.glob("pack_files/*/*")
    assert get_published_dirs(warehouse) == {"AAA": pack_dir}
    assert len(list(pack_dir.iterdir())) == 7
