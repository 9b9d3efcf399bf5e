"""Streaming jobs over the input tables. Each processes data new to its warehouse and returns its output table."""

from pyspark.sql import DataFrame, SparkSession

from filinglens.operators.comps import METRIC_COLUMNS
from filinglens.operators.statements import LINE_COLUMNS
from filinglens.sources.documents import OBSERVATION_COLUMNS
from filinglens.storage.inputs import Inputs
from filinglens.storage.warehouse import Warehouse
from filinglens.streaming import companies, comps, facts, quotes


def stream_ingest_facts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Ingest incoming documents and return the facts that the stream has added to the store."""
    inputs, warehouse = _open_inputs_and_warehouse(spark, data_dir, warehouse_dir)
    facts.stream_ingest_facts(
        warehouse, inputs.stream("fact_documents")
    ).awaitTermination()
    return warehouse.streamed_facts.read().select(*OBSERVATION_COLUMNS)


def stream_statement_lines(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Incrementally update the statement lines from incoming facts."""
    inputs, warehouse = _open_inputs_and_warehouse(spark, data_dir, warehouse_dir)
    facts.stream_statement_lines(warehouse, inputs.stream("facts")).awaitTermination()
    return warehouse.statement_lines.read().select(*LINE_COLUMNS)


def stream_restatement_alerts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Incrementally update alerts for incoming facts whose latest value differs from the first one reported."""
    inputs, warehouse = _open_inputs_and_warehouse(spark, data_dir, warehouse_dir)
    facts.stream_restatement_alerts(
        warehouse, inputs.stream("facts")
    ).awaitTermination()
    return warehouse.restatement_alerts.read()


def stream_sync_tickers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Incrementally update the company table from incoming ticker directory pages."""
    inputs, warehouse = _open_inputs_and_warehouse(spark, data_dir, warehouse_dir)
    companies.stream_sync_tickers(
        warehouse, inputs.stream("ticker_directories")
    ).awaitTermination()
    return warehouse.companies.read()


def stream_latest_quotes(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Incrementally update each ticker's latest quote from incoming quote snapshots."""
    inputs, warehouse = _open_inputs_and_warehouse(spark, data_dir, warehouse_dir)
    quotes.stream_latest_quotes(
        warehouse, inputs.stream("quote_snapshots")
    ).awaitTermination()
    return warehouse.latest_quotes.read().selectExpr("ticker", "* EXCEPT (ticker)")


def stream_daily_prices(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Incrementally update each ticker's daily price range and change from incoming quote snapshots."""
    inputs, warehouse = _open_inputs_and_warehouse(spark, data_dir, warehouse_dir)
    quotes.stream_daily_prices(
        warehouse, inputs.stream("quote_snapshots")
    ).awaitTermination()
    return warehouse.daily_prices.read()


def stream_refresh_comps(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Incrementally update the comps for every request from incoming documents and quotes."""
    inputs, warehouse = _open_inputs_and_warehouse(spark, data_dir, warehouse_dir)
    documents = inputs.stream("fact_documents")
    snapshots = inputs.stream("quote_snapshots")
    comps.stream_refresh_comps(
        warehouse, documents, snapshots, inputs.pack_requests
    ).awaitTermination()
    return warehouse.comps.read()


def stream_pack_requests(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Incrementally update the comps for each target's latest request as new requests arrive."""
    inputs, warehouse = _open_inputs_and_warehouse(spark, data_dir, warehouse_dir)
    comps.stream_pack_requests(
        warehouse, inputs.stream("pack_requests"), inputs.current_quotes()
    ).awaitTermination()
    return warehouse.target_comps.read().select(
        "target", "peer_pos", "request_id", "ticker", *METRIC_COLUMNS
    )


def _open_inputs_and_warehouse(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None
) -> tuple[Inputs, Warehouse]:
    inputs = Inputs(spark, data_dir)
    return inputs, inputs.warehouse(warehouse_dir)
