"""Test that streams converge to the batch result regardless of batching, ordering, replays and restarts."""

import random
import shutil
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from filinglens import schemas
from filinglens.jobs.sync import sync_tickers
from filinglens.plans import streams
from filinglens.sources.files import FileSystemPath
from filinglens.storage.inputs import Inputs
from filinglens.storage.warehouse import Warehouse
from filinglens.streaming import companies, comps
from filinglens.streaming.facts import stream_statement_lines
from tests import worked_example
from tests.build import (
    arrow,
    make_directory_json,
    make_fact,
    parse_timestamp,
    write_inputs,
)
from tests.compare import assert_tables_equal, run_sql_definition, collect_sorted

# Stream name -> (streaming input tables, table that each micro-batch commits last).
STREAMS = {
    "stream_refresh_comps": (["fact_documents", "quote_snapshots"], "comps"),
    "stream_ingest_facts": (["fact_documents"], "streamed_facts"),
    "stream_pack_requests": (["pack_requests"], "target_comps"),
    "stream_restatement_alerts": (["facts"], "series_ends"),
    "stream_sync_tickers": (["ticker_directories"], "companies"),
    "stream_statement_lines": (["facts"], "statement_lines"),
    "stream_daily_prices": (["quote_snapshots"], "daily_prices"),
    "stream_latest_quotes": (["quote_snapshots"], "latest_quotes"),
}


class StreamHarness:
    """Run a stream against a copy of a data folder, delivering its streaming inputs one file at a time."""

    def __init__(self, spark, name: str, source_dir: str, folder: Path):
        self.spark = spark
        self.name = name
        self.folder = folder
        shutil.copytree(
            source_dir,
            folder / "data",
            ignore=lambda *_: [f"{table}.parquet" for table in STREAMS[name][0]],
        )
        for table in STREAMS[name][0]:
            (folder / "data" / f"{table}.parquet").mkdir()

    def deliver(self, table: str, arrow_table) -> None:
        input_dir = self.folder / "data" / f"{table}.parquet"
        pq.write_table(
            arrow_table, input_dir / f"{len(list(input_dir.iterdir()))}.parquet"
        )

    def run(self):
        return getattr(streams, self.name)(
            self.spark, str(self.folder / "data"), str(self.folder / "state")
        )


@pytest.fixture(scope="module")
def troubled_runs(spark, odd, tmp_path_factory):
    """Run all streams concurrently with shuffled, overlapping input and an injected commit failure.

    Returns a future of the output table for each stream name.
    """
    failing_paths = set()
    original_touch = FileSystemPath.touch

    def touch_or_fail(path: FileSystemPath) -> None:
        if any(table_path in path.uri() for table_path in failing_paths.copy()):
            raise InterruptedError("stopped by the test")
        original_touch(path)

    def run_with_faults(name: str, folder: Path):
        input_tables, last_committed_table = STREAMS[name]
        harness = StreamHarness(spark, name, odd, folder)

        def deliver_slice(table: str, start: float, stop: float) -> None:
            source = pq.read_table(f"{odd}/{table}.parquet")
            indices = random.Random(1).sample(range(len(source)), len(source))
            harness.deliver(
                table,
                source.take(
                    indices[int(start * len(source)) : int(stop * len(source))]
                ),
            )

        deliver_slice(input_tables[0], 0, 0.4)
        harness.run()
        for table in input_tables:
            deliver_slice(table, 0.3, 1)
        failing_paths.add(f"{folder}/state/{last_committed_table}/")
        with pytest.raises(Exception, match="stopped by the test"):
            harness.run()
        failing_paths.remove(f"{folder}/state/{last_committed_table}/")
        deliver_slice(input_tables[-1], 0, 0.5)
        return harness.run().toArrow()

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        patch.setattr(FileSystemPath, "touch", touch_or_fail)
        return {
            name: pool.submit(run_with_faults, name, tmp_path_factory.mktemp(name))
            for name in STREAMS
        }


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_batch_result_after_replays_and_failure(
    troubled_runs, odd, name
):
    assert_tables_equal(troubled_runs[name].result(), run_sql_definition(name, odd))


def test_restatement_alert_is_raised_updated_and_retracted(spark, example, tmp_path):
    harness = StreamHarness(spark, "stream_restatement_alerts", example, tmp_path)

    def ingest_and_get_alerts(*versions: tuple):
        harness.deliver(
            "facts",
            arrow(
                "facts",
                [
                    make_fact("2023-03-31", val, filed=filed, fact_id=val)
                    for filed, val in versions
                ],
            ),
        )
        return collect_sorted(harness.run(), "first_val", "last_val")

    assert ingest_and_get_alerts(("2023-06-01", 100), ("2023-07-01", 105)) == [
        (100, 105)
    ]
    assert ingest_and_get_alerts(("2023-05-01", 90)) == [(90, 105)]
    assert ingest_and_get_alerts(("2023-08-01", 90)) == []


def test_company_regains_ticker_when_conflicting_company_changes_ticker(
    spark, example, tmp_path
):
    harness = StreamHarness(spark, "stream_sync_tickers", example, tmp_path)

    def sync_and_get_tickers(directory_id: int, ticker: str):
        directory = (
            directory_id,
            parse_timestamp(f"2024-01-0{directory_id}"),
            make_directory_json((2, ticker, "Beta Corp")),
        )
        harness.deliver("ticker_directories", arrow("ticker_directories", [directory]))
        return [ticker for _, ticker in collect_sorted(harness.run(), "cik", "ticker")]

    assert sync_and_get_tickers(1, "AAA") == [None, "AAA", "CCC"]
    assert sync_and_get_tickers(2, "NEW") == ["AAA", "NEW", "CCC"]


@pytest.mark.parametrize("batch_day", ["2023-12-31", "2024-01-02"])
def test_stream_resumes_after_batch_sync_and_resolves_only_affected_tickers(
    spark, example, tmp_path, monkeypatch, batch_day
):
    harness = StreamHarness(spark, "stream_sync_tickers", example, tmp_path)

    def make_directory(directory_id: int, day: str, *entries: tuple):
        return arrow(
            "ticker_directories",
            [(directory_id, parse_timestamp(day), make_directory_json(*entries))],
        )

    harness.deliver(
        "ticker_directories",
        make_directory(1, "2024-01-01", (2, "BBB", "Beta"), (3, "CCC", "Gamma")),
    )
    harness.run()
    ticker_changes = make_directory(
        2, batch_day, (2, "NEW", "Beta"), (4, "CCC", "Delta")
    )
    sync_tickers(
        Inputs(spark, example).warehouse(str(tmp_path / "state")),
        spark.createDataFrame(ticker_changes),
    )

    resolved_ciks = []
    original_settle = companies.settle_tickers
    monkeypatch.setattr(
        companies,
        "settle_tickers",
        lambda df: resolved_ciks.extend(collect_sorted(df, "cik"))
        or original_settle(df),
    )
    harness.deliver(
        "ticker_directories",
        make_directory(3, "2023-01-01", (5, "BBB", "Epsilon"), (6, "CCC", "Zeta")),
    )
    assert dict(collect_sorted(harness.run(), "cik", "ticker")) == {
        1: "AAA",
        2: "NEW",
        3: None,
        4: "CCC",
        5: "BBB",
        6: None,
    }
    assert resolved_ciks == [(3,), (4,), (5,), (6,)]


def test_incremental_batches_read_and_recompute_only_affected_companies(
    spark, example, tmp_path, monkeypatch
):
    harness = StreamHarness(spark, "stream_refresh_comps", example, tmp_path)
    # Partition by CIK so that any scan without a CIK filter hits the file corrupted below.
    seed_dir = tmp_path / "facts_by_filer"
    pq.write_to_dataset(
        pq.read_table(f"{example}/facts.parquet"), seed_dir, partition_cols=["cik"]
    )
    facts_df = spark.read.schema(schemas.FACTS).parquet(str(seed_dir))
    original_seed = Warehouse._seed
    monkeypatch.setattr(
        Warehouse,
        "_seed",
        lambda self, table: (
            facts_df if table == "facts" else original_seed(self, table)
        ),
    )
    harness.deliver(
        "fact_documents", arrow("fact_documents", worked_example.DOCUMENTS[:1])
    )
    harness.run()

    input_row_counts = []
    original_figures = comps.company_figures
    monkeypatch.setattr(
        comps,
        "company_figures",
        lambda *dfs: input_row_counts.append([df.count() for df in dfs])
        or original_figures(*dfs),
    )
    next(seed_dir.glob("cik=1/*")).write_text("corrupted on purpose")
    harness.deliver(
        "fact_documents", arrow("fact_documents", worked_example.DOCUMENTS[1:])
    )
    harness.run()
    harness.deliver(
        "quote_snapshots", arrow("quote_snapshots", worked_example.QUOTES[:1])
    )
    assert collect_sorted(harness.run(), "peer_pos", "price", "ttm_revenue")[:2] == [
        (0, 12, 500),
        (1, None, 55),
    ]
    assert input_row_counts == [[1, 1, 0], [1, 1, 1]]


def test_newer_request_replaces_all_comps_and_unknown_targets_are_recorded(
    spark, example, tmp_path
):
    harness = StreamHarness(spark, "stream_pack_requests", example, tmp_path)

    def submit_and_get_tickers(*requests: tuple):
        request_rows = [
            (request_id, parse_timestamp(f"2024-01-0{request_id}"), *fields)
            for request_id, *fields in requests
        ]
        harness.deliver("pack_requests", arrow("pack_requests", request_rows))
        return [
            ticker for _, ticker in collect_sorted(harness.run(), "peer_pos", "ticker")
        ]

    assert submit_and_get_tickers((2, "AAA", "BBB,CCC"), (3, "nope", "AAA")) == [
        "AAA",
        "BBB",
        "CCC",
    ]
    assert submit_and_get_tickers((4, "aaa", "CCC"), (1, "AAA", "X,Y,Z")) == [
        "AAA",
        "CCC",
    ]
    warehouse = Inputs(spark, example).warehouse(str(tmp_path / "state"))
    assert collect_sorted(warehouse.unknown_targets.read()) == [("NOPE", 3)]


def test_stream_with_trigger_interval_stays_active(spark, tmp_path):
    harness = StreamHarness(
        spark, "stream_statement_lines", write_inputs(tmp_path / "empty"), tmp_path
    )
    inputs = Inputs(spark, str(tmp_path / "data"))
    warehouse = inputs.warehouse(str(tmp_path / "state"))
    for version in (1, 2):
        harness.deliver(
            "facts",
            arrow(
                "facts",
                [
                    make_fact(
                        "2023-03-31",
                        version,
                        filed=f"2023-05-0{version}",
                        fact_id=version,
                    )
                ],
            ),
        )
    query = stream_statement_lines(
        warehouse, inputs.stream("facts", files_per_batch=1), every="1 second"
    )
    try:
        query.processAllAvailable()
        assert query.isActive
        assert collect_sorted(warehouse.statement_lines.read(), "val") == [(2,)]
    finally:
        query.stop()
