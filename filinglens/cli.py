"""Run the jobs, streams and queries from a shell or a scheduler."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinglens.jobs import ingest, packs, sync
from filinglens.operators.lbo import DEFAULT_BUYOUT, INPUT_COLUMNS, BuyoutInputs
from filinglens.operators.packs import DEFAULT_ASSUMPTIONS
from filinglens.plans.catalog import all_queries
from filinglens.session import get_session
from filinglens.sources.directories import read_directory_files
from filinglens.sources.documents import read_document_files
from filinglens.sources.mappings import DEFAULT_MAPPING, LineMapping
from filinglens.sources.quotes import FILE_SOURCES, QUOTE_SOURCE_CONF_KEY
from filinglens.storage.inputs import Inputs
from filinglens.storage.warehouse import Warehouse
from filinglens.streaming import companies, comps, facts, quotes

CommandHandler = Callable[[argparse.Namespace, Inputs, Warehouse], bool]

STREAM_NAMES = (
    "ingest-facts",
    "statement-lines",
    "restatement-alerts",
    "sync-tickers",
    "latest-quotes",
    "daily-prices",
    "refresh-comps",
    "pack-requests",
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code: 0 on success, 1 if it reports a failure."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("filinglens").setLevel(logging.INFO)
    inputs = Inputs(get_session(), args.data, args.quotes, args.fallback)
    succeeded = args.run(
        args, inputs, inputs.warehouse(args.warehouse or inputs.own_warehouse)
    )
    return 0 if succeeded else 1


def _run_sync_tickers(
    args: argparse.Namespace, inputs: Inputs, warehouse: Warehouse
) -> bool:
    """Merge the ticker directory into the company table."""
    _show_result(
        sync.sync_tickers(warehouse, _load_directory_pages(args, inputs))
        .groupBy("outcome")
        .count(),
        args,
    )
    return True


def _run_ingest(args: argparse.Namespace, inputs: Inputs, warehouse: Warehouse) -> bool:
    """Load documents into the fact store, optionally filtered by ticker."""
    documents_df = _documents(args, inputs)
    if args.tickers:
        ticker_lists_df = inputs.spark.createDataFrame(
            [(tickers,) for tickers in args.tickers], "tickers string"
        )
        _show_result(
            ingest.ingest_universe(warehouse, ticker_lists_df, documents_df), args
        )
    elif args.requested:
        _show_result(
            ingest.ingest_universe(warehouse, inputs.ingest_requests, documents_df),
            args,
        )
    else:
        print(
            f"{ingest.ingest_documents(warehouse, documents_df).added.count()} facts added"
        )
    return True


def _run_compact(
    args: argparse.Namespace, inputs: Inputs, warehouse: Warehouse
) -> bool:
    """Deduplicate and rewrite the fact store, then list the superseded paths."""
    _show_result(
        ingest.compact_facts(warehouse).selectExpr(
            "sum(n_copies) AS before", "count(*) AS after"
        ),
        args,
    )
    for path in warehouse.facts.superseded():
        print(f"superseded: {path}")
    return True


def _run_build_pack(
    args: argparse.Namespace, inputs: Inputs, warehouse: Warehouse
) -> bool:
    """Refresh the targets' facts and publish their packs. Fails unless every pack was built."""
    requests_df = _load_pack_requests(args, inputs)
    documents_df = _documents(args, inputs)
    outcomes_df = packs.build_packs(
        warehouse,
        requests_df,
        documents_df,
        inputs.current_quotes(),
        _build_pack_settings(args),
    )
    _show_outcomes(outcomes_df, warehouse, args)
    return outcomes_df.filter("status != 'built'").isEmpty()


def _run_batch(args: argparse.Namespace, inputs: Inputs, warehouse: Warehouse) -> bool:
    """Sync the tickers, then publish all packs, continuing if a target fails."""
    outcomes_df = packs.batch_packs(
        warehouse,
        _load_directory_pages(args, inputs),
        _load_pack_requests(args, inputs),
        _documents(args, inputs),
        inputs.current_quotes(),
        _build_pack_settings(args),
    )
    _show_outcomes(outcomes_df, warehouse, args)
    return True


def _run_refresh(
    args: argparse.Namespace, inputs: Inputs, warehouse: Warehouse
) -> bool:
    """Republish all requested packs from the stored facts and show what changed. Fails if a pack was not written."""
    tables = (
        inputs.pack_requests,
        warehouse.companies.read(),
        warehouse.all_facts(),
        inputs.current_quotes(),
    )
    destination = Warehouse(inputs.spark, args.out) if args.out else warehouse
    changes_df = packs.republish_packs(destination, *tables, _build_pack_settings(args))
    metrics_changed = "NOT (old_price <=> new_price AND old_ttm_ebitda <=> new_ttm_ebitda AND old_ev_ebitda <=> new_ev_ebitda)"
    _show_result(changes_df.filter(f"membership != 'kept' OR {metrics_changed}"), args)
    return destination.packs.read().filter("status = 'failed'").isEmpty()


def _verify(args: argparse.Namespace, inputs: Inputs, warehouse: Warehouse) -> bool:
    """Check that every published pack has a document whose comps all have revenue and EBITDA."""
    result = packs.verify_packs(
        packs.list_published_documents(warehouse), warehouse.root
    )
    if result.n_missing:
        _show_result(result.missing, args)
    if result.n_incomplete:
        _show_result(result.incomplete, args)
    print("PASS" if result.passed else "FAIL")
    return result.passed


def _run_stream(args: argparse.Namespace, inputs: Inputs, warehouse: Warehouse) -> bool:
    """Process new input files, either once or on a trigger interval."""

    def read_stream(table_name: str) -> DataFrame:
        if table_name == "fact_documents" and args.landing:
            return read_document_files(inputs.spark, args.landing, as_stream=True)
        if table_name == "ticker_directories" and args.pages:
            return read_directory_files(inputs.spark, args.pages, as_stream=True)
        return inputs.stream(table_name, args.files_per_batch)

    match args.name:
        case "ingest-facts":
            query = facts.stream_ingest_facts(
                warehouse, read_stream("fact_documents"), args.every
            )
        case "statement-lines":
            query = facts.stream_statement_lines(
                warehouse, read_stream("facts"), args.mapping, args.every
            )
        case "restatement-alerts":
            query = facts.stream_restatement_alerts(
                warehouse, read_stream("facts"), args.every
            )
        case "sync-tickers":
            query = companies.stream_sync_tickers(
                warehouse, read_stream("ticker_directories"), args.every
            )
        case "latest-quotes":
            query = quotes.stream_latest_quotes(
                warehouse, read_stream("quote_snapshots"), args.every
            )
        case "daily-prices":
            query = quotes.stream_daily_prices(
                warehouse, read_stream("quote_snapshots"), args.every
            )
        case "refresh-comps":
            input_streams = read_stream("fact_documents"), read_stream(
                "quote_snapshots"
            )
            query = comps.stream_refresh_comps(
                warehouse,
                *input_streams,
                inputs.pack_requests,
                args.mapping,
                args.every,
            )
        case "pack-requests":
            requests_df = read_stream("pack_requests")
            query = comps.stream_pack_requests(
                warehouse,
                requests_df,
                inputs.current_quotes(),
                args.mapping,
                args.every,
            )
    query.awaitTermination()
    return True


def _run_query(args: argparse.Namespace, inputs: Inputs, warehouse: Warehouse) -> bool:
    """Show or save the result of a predefined query."""
    query = all_queries()[args.name]
    options = {
        "mapping": (args.mapping, DEFAULT_MAPPING),
        "quote_source": (args.quotes, "on"),
        "fallback_source": (args.fallback, None),
        "warehouse_dir": (args.warehouse, None),
    }
    overrides = {
        name: value for name, (value, default) in options.items() if value != default
    }
    if unsupported := overrides.keys() - inspect.signature(query).parameters.keys():
        raise SystemExit(
            f"{args.name} has no choice of {', '.join(sorted(unsupported))}"
        )
    result_df = query(inputs.spark, inputs.folder, **overrides)
    if args.out:
        result_df.write.save(args.out, format=args.format, header=True)
    else:
        _show_result(result_df, args)
    return True


def _load_directory_pages(args: argparse.Namespace, inputs: Inputs) -> DataFrame:
    return (
        read_directory_files(inputs.spark, args.pages)
        if args.pages
        else inputs.directories
    )


def _documents(args: argparse.Namespace, inputs: Inputs) -> DataFrame:
    return (
        read_document_files(inputs.spark, args.landing)
        if args.landing
        else inputs.documents
    )


def _load_pack_requests(args: argparse.Namespace, inputs: Inputs) -> DataFrame:
    if not args.targets:
        return inputs.pack_requests
    rows = [
        (request_id, target, args.peers)
        for request_id, target in enumerate(args.targets, start=1)
    ]
    requests_df = inputs.spark.createDataFrame(
        rows, "request_id bigint, target_ticker string, peers string"
    )
    return requests_df.withColumn("requested_at", F.localtimestamp())


def _build_pack_settings(args: argparse.Namespace) -> packs.PackSettings:
    buyout = BuyoutInputs(**{name: getattr(args, name) for name in INPUT_COLUMNS})
    assumptions = {name: getattr(args, name.lower()) for name in DEFAULT_ASSUMPTIONS}
    return packs.PackSettings(args.mapping, buyout, assumptions, args.vendor_fallback)


def _show_result(result_df: DataFrame, args: argparse.Namespace) -> None:
    result_df.show(args.show, truncate=False)


def _show_outcomes(
    outcomes_df: DataFrame, warehouse: Warehouse, args: argparse.Namespace
) -> None:
    folder = F.concat(F.lit(f"{warehouse.root}/"), "folder").alias("folder")
    failures_first_df = outcomes_df.orderBy(F.col("status") == "built", "target")
    _show_result(failures_first_df.select("target", "status", folder, "error"), args)


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--data", required=True, help="folder with the input tables")
    common.add_argument(
        "--warehouse", help="folder for the maintained tables (default: DATA/warehouse)"
    )
    common.add_argument(
        "--landing",
        help="folder of CIK##########.json files, in place of fact_documents",
    )
    common.add_argument(
        "--pages", help="ticker directory JSON files, in place of ticker_directories"
    )
    common.add_argument(
        "--mapping",
        type=LineMapping.from_file,
        default=DEFAULT_MAPPING,
        help="YAML mapping file",
    )
    source_kwargs = {
        "type": lambda name: name.strip().lower(),
        "choices": ("on", *FILE_SOURCES, "off"),
    }
    common.add_argument(
        "--quotes",
        **source_kwargs,
        default="on",
        help=f"source of quotes, unless {QUOTE_SOURCE_CONF_KEY} is set",
    )
    common.add_argument(
        "--fallback",
        **source_kwargs,
        help="source of missing revenue and EBITDA (default: that of quotes)",
    )
    common.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="how many rows to print"
    )

    parser = argparse.ArgumentParser(prog="filinglens", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: CommandHandler) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=[common], help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("sync-tickers", _run_sync_tickers)
    ingest_parser = add_command("ingest", _run_ingest)
    ingest_parser.add_argument(
        "tickers", nargs="*", help="tickers or comma-separated lists of them"
    )
    ingest_parser.add_argument(
        "--requested", action="store_true", help="take the tickers from ingest_requests"
    )
    add_command("compact", _run_compact)
    build_parsers = add_command("build-pack", _run_build_pack), add_command(
        "batch", _run_batch
    )
    for pack_parser in build_parsers:
        pack_parser.add_argument(
            "targets",
            nargs="*",
            help="target tickers (default: those in pack_requests)",
        )
        pack_parser.add_argument(
            "--peers", default="", help="comma-separated peers of the given targets"
        )
    refresh_parser = add_command("refresh", _run_refresh)
    refresh_parser.add_argument(
        "--out", help="where the packs are published (default: the warehouse)"
    )
    for pack_parser in (*build_parsers, refresh_parser):
        pack_parser.add_argument(
            "--vendor-fallback", action=argparse.BooleanOptionalAction, default=True
        )
        for name, default in (asdict(DEFAULT_BUYOUT) | DEFAULT_ASSUMPTIONS).items():
            option = "--" + name.lower().replace("_", "-")
            pack_parser.add_argument(
                option, type=type(default), default=default, help="default: %(default)s"
            )
    add_command("verify", _verify)
    stream_parser = add_command("stream", _run_stream)
    stream_parser.add_argument("name", choices=STREAM_NAMES)
    stream_parser.add_argument(
        "--every", help="keep running at an interval such as '5 minutes'"
    )
    stream_parser.add_argument("--files-per-batch", type=int)
    query_parser = add_command("query", _run_query)
    query_parser.add_argument(
        "name",
        choices=sorted(all_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    query_parser.add_argument("--out", help="new folder to write the result to")
    query_parser.add_argument(
        "--format", choices=("parquet", "csv", "json", "orc"), default="parquet"
    )
    return parser
