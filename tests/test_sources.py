"""Test quote sources, mapping files, downloaded files and the scratch directory."""

import json
import os
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from filinglens.jobs.exports import export_raw_documents
from filinglens.operators.comps import latest_quotes
from filinglens.scratch import new_scratch_path, get_scratch_root
from filinglens.sources.directories import parse_directory_entries, read_directory_files
from filinglens.sources.documents import flatten_documents, read_document_files
from filinglens.sources.files import read_files, write_files
from filinglens.sources.mappings import LineMapping
from filinglens.sources.quotes import read_quotes
from tests.build import (
    arrow,
    make_directory_json,
    document,
    frame,
    parse_timestamp,
    make_observation,
)
from tests.compare import collect_sorted

NOON_TIMESTAMP = parse_timestamp("2024-06-03T12:00")


def test_invalid_observation_gets_first_rejection_reason_without_affecting_others(
    spark,
):
    # Intentionally malformed input.
    payload = document(
        make_observation(),
        make_observation(end="", val="abc"),
        make_observation(filed="2024-13-01", val="abc"),
        make_observation(val="abc", form="x" * 17),
        make_observation(form="x" * 17),
        make_observation(val=None, start=""),
    )
    flattened_df = flatten_documents(
        frame(spark, "fact_documents", [(1, 1, NOON_TIMESTAMP, payload)])
    )
    assert collect_sorted(flattened_df, "obs_pos", "reason", "raw.val") == [
        (0, None, None),
        (1, "missing_end", "abc"),
        (2, "bad_date", "abc"),
        (3, "bad_number", "abc"),
        (4, "too_long", "100"),
        (5, None, None),
    ]


@pytest.mark.parametrize(
    "junk", [',"x":1', ",{}", '],"x":[{}', '],"x":[]}}', "}", "]", " x"]
)
def test_document_with_trailing_content_is_unreadable(spark, junk):
    documents_df = frame(
        spark,
        "fact_documents",
        [(1, 1, NOON_TIMESTAMP, document(make_observation()) + junk)],
    )
    assert collect_sorted(
        flatten_documents(documents_df, keep_empty=True), "is_readable", "obs_pos"
    ) == [(False, None)]


def test_nested_schema_mismatch_does_not_affect_rest_of_document(spark):
    # Intentionally malformed input.
    units = {
        "EUR": 7,
        "USD": [
            make_observation(val=1.5),
            5,
            [make_observation()],
            None,
            make_observation(val=2),
        ],
    }
    payload = json.dumps(
        {
            "facts": {
                "dei": [],
                "us-gaap": {"Broken": "text", "Revenues": {"units": units}},
            }
        }
    )
    flattened_df = flatten_documents(
        frame(spark, "fact_documents", [(1, 1, NOON_TIMESTAMP, payload)])
    )
    invalid_rows = [(position, None, "missing_end") for position in (1, 2, 3)]
    assert collect_sorted(flattened_df, "obs_pos", "val", "reason") == [
        (0, 1.5, None),
        *invalid_rows,
        (4, 2, None),
    ]


def test_empty_document_files_are_discovered_recursively(spark, tmp_path):
    for cik, (subdir, payload) in enumerate(
        [(".", ""), ("a", ""), ("a/deep", ""), ("b", "{}"), ("b", "")]
    ):
        (tmp_path / subdir).mkdir(exist_ok=True)
        (tmp_path / subdir / f"CIK{cik:010d}.json").write_text(payload)
    payloads = dict(
        collect_sorted(read_document_files(spark, str(tmp_path)), "cik", "payload")
    )
    assert payloads == {0: "", 1: "", 2: "", 3: "{}", 4: ""}


def test_exported_documents_round_trip(spark, tmp_path):
    payloads = {1: '{"entityName": "Société"}\r\n', 2: "", 3: "<html>\nbusy</html>"}
    deliveries = [
        (cik, cik, NOON_TIMESTAMP, payload) for cik, payload in payloads.items()
    ]
    deliveries += [(0, 1, NOON_TIMESTAMP, "{}"), (9, 1, NOON_TIMESTAMP, None)]
    landing_dir = tmp_path / "landing zone"
    export_raw_documents(frame(spark, "fact_documents", deliveries), str(landing_dir))
    (landing_dir / "notes.txt").write_text("not a document")
    assert (landing_dir / "CIK0000000001.json").read_bytes() == payloads[1].encode()
    assert (
        dict(
            collect_sorted(
                read_document_files(spark, str(landing_dir)), "cik", "payload"
            )
        )
        == payloads
    )


def test_ticker_directory_uses_file_mtime_as_fetched_at(spark, tmp_path):
    path = tmp_path / "tickers.json"
    path.write_text(make_directory_json((1, "aaa", "Alpha Inc")))
    os.utime(path, (0, 86_400))
    entries_df = parse_directory_entries(read_directory_files(spark, str(path)))
    assert collect_sorted(entries_df, "fetched_at", "cik", "ticker") == [
        (parse_timestamp("1970-01-02"), 1, "AAA")
    ]


def test_write_error_raises_by_default_and_is_reported_with_keep_going(spark, tmp_path):
    files_df = frame(
        spark, "file_name string, text string", [("fine/a.txt", "é"), ("x" * 300, "b")]
    )
    with pytest.raises(Exception, match="name too long"):
        write_files(files_df, str(tmp_path / "strict"))
    output_dir = str(tmp_path / "lenient")
    assert collect_sorted(
        write_files(files_df, output_dir, keep_going=True).filter("error IS NULL"),
        "file_name",
    ) == [("fine/a.txt",)]
    file_names_df = frame(
        spark, "file_name string", [("fine/a.txt",), ("fine/gone.txt",), (None,)]
    )
    assert collect_sorted(read_files(file_names_df, output_dir)) == [
        (None, None),
        ("fine/a.txt", "é"),
        ("fine/gone.txt", None),
    ]


def test_existing_files_are_never_overwritten(spark, tmp_path):
    for name in ("same.txt", "other.txt"):
        (tmp_path / name).write_text("old")
    files_df = frame(
        spark,
        "file_name string, text string",
        [("same.txt", "old"), ("other.txt", "new")],
    )
    report_df = write_files(files_df, str(tmp_path), keep_going=True)
    assert collect_sorted(
        report_df.filter("error LIKE '%other content'"), "file_name"
    ) == [("other.txt",)]
    assert [path.read_text() for path in tmp_path.iterdir()] == ["old", "old"]


def test_reads_quotes_from_json_and_csv(spark, tmp_path):
    raw_quote = {
        "quote_id": 1,
        "ticker": "aaa",
        "fetched_at": "2024-06-03T12:00:00",
        "fast_info": {"lastPrice": 9.5},
    }
    (tmp_path / "quotes.json").write_text(json.dumps(raw_quote))
    (tmp_path / "quotes.csv").write_text(
        "quote_id,ticker,fetched_at,price,market_cap,currency,ev,ttm_revenue,ttm_ebitda\n"
        "1,aaa,2024-06-03T12:00:00,9.5,,,,,\n"
    )
    for source in ("json", "csv"):
        quotes_df = read_quotes(spark, source, str(tmp_path / f"quotes.{source}"))
        assert collect_sorted(quotes_df) == [
            (1, "AAA", NOON_TIMESTAMP, 9.5, None, None, None, None, None)
        ]


def test_disabled_missing_or_corrupt_quote_source_returns_no_quotes(spark, tmp_path):
    (tmp_path / "corrupt.parquet").write_text("corrupted on purpose")
    assert read_quotes(spark, " Off ").isEmpty()
    assert read_quotes(spark, "parquet", str(tmp_path / "missing.parquet")).isEmpty()
    assert read_quotes(spark, "parquet", str(tmp_path / "corrupt.parquet")).isEmpty()


@pytest.mark.parametrize(
    ("source", "share_left"),
    [("parquet", 0.8), ("parquet", 0), ("json", 0.8), ("csv", 0.8)],
)
def test_truncated_latest_file_returns_no_quotes_instead_of_stale_quotes(
    spark, tmp_path, caplog, source, share_left
):
    for quote_id, price in enumerate(("12", "99")):
        path = tmp_path / f"{quote_id}.{source}"
        raw_quote = {
            "quote_id": quote_id,
            "ticker": "AAA",
            "fetched_at": NOON_TIMESTAMP,
            "fast_info": {"lastPrice": price},
        }
        if source == "parquet":
            pq.write_table(arrow("quote_snapshots", [raw_quote]), path)
        elif source == "json":
            path.write_text(
                json.dumps(raw_quote | {"fetched_at": NOON_TIMESTAMP.isoformat()})
            )
        else:
            path.write_text(
                f"quote_id,ticker,fetched_at,price\n{quote_id},AAA,{NOON_TIMESTAMP},{price}\n"
            )
    assert collect_sorted(
        read_quotes(spark, source, str(tmp_path), latest_quotes), "price"
    ) == [(99,)]
    # Intentionally truncate the latest file.
    path.write_bytes(path.read_bytes()[: int(share_left * path.stat().st_size)])
    assert read_quotes(spark, source, str(tmp_path), latest_quotes).isEmpty()
    assert "continuing without quotes" in caplog.text


def test_csv_columns_are_matched_by_header_and_invalid_numbers_become_null(
    spark, tmp_path
):
    (tmp_path / "quotes.csv").write_text(
        'Market_Cap,note, price,ticker\n960,x,12,aaa\nNaN,,Inf,b\n"1,250",,1e999,c\n'
    )
    quotes_df = read_quotes(spark, " CSV ", str(tmp_path / "quotes.csv"))
    assert collect_sorted(quotes_df, "ticker", "price", "market_cap") == [
        ("AAA", 12, 960),
        ("B", None, None),
        ("C", None, None),
    ]


def test_errors_unrelated_to_quote_source_propagate(spark, example):
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        read_quotes(
            spark,
            "on",
            f"{example}/quote_snapshots.parquet",
            lambda df: df.filter("quote_id / 0 > 0"),
        )


def test_unknown_quote_source_raises(spark):
    with pytest.raises(ValueError, match="unknown quote source"):
        read_quotes(spark, "parqet", "anywhere")


def test_mapping_file_preserves_order(tmp_path):
    path = tmp_path / "mapping.yml"
    path.write_text(
        "lines:\n  sales:\n    - {taxonomy: x, tag: B}\n    - {taxonomy: y, tag: A}\n  backlog:\n"
    )
    assert LineMapping.from_file(path) == LineMapping(
        {"sales": (("x", "B"), ("y", "A")), "backlog": ()}, ("USD",)
    )
    path.write_text('{"unit_priority": [], "lines": {"sales": []}}')
    assert LineMapping.from_file(path).unit_priority == ()


def test_example_mapping_loads():
    mapping = LineMapping.from_file(
        Path(__file__).parents[1] / "examples" / "mapping.yml"
    )
    assert mapping.tags_by_line["revenue"][0] == ("ifrs-full", "Revenue")


@pytest.mark.parametrize(
    "content",
    [
        "",
        "lines: [a]",
        "lines: {a: [{tag: B}]}",
        "{lines: {a: []}, unit_priority: USD}",
    ],
)
def test_malformed_mapping_file_raises(tmp_path, content):
    (tmp_path / "mapping.yml").write_text(content)
    with pytest.raises(ValueError, match="mapping.yml"):
        LineMapping.from_file(tmp_path / "mapping.yml")


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in new_scratch_path(spark, "anything")


def test_cluster_without_checkpoint_dir_raises():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=stub_context, conf={}))
