"""Queries for auditing delivered company documents and ingesting them into the fact store."""

from pyspark.sql import DataFrame, SparkSession

from filinglens.jobs import exports, ingest
from filinglens.operators import deliveries
from filinglens.sources.documents import (
    OBSERVATION_COLUMNS,
    flatten_documents,
    read_listed_documents,
    filter_rejected_observations,
)
from filinglens.storage.inputs import Inputs
from filinglens.storage.versions import new_version


def flatten_company_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten documents to one typed row per observation, including invalid and duplicate ones."""
    return flatten_documents(Inputs(spark, data_dir).documents).select(
        *OBSERVATION_COLUMNS
    )


def rejected_facts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert rejected observations into the quarantine table and return its rows with rejection reasons."""
    inputs = Inputs(spark, data_dir)
    quarantine = inputs.warehouse(warehouse_dir).quarantine
    quarantine.upsert(filter_rejected_observations(flatten_documents(inputs.documents)))
    return quarantine.read().drop("raw")


def ingest_company_facts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load all delivered documents into the fact store and return the newly inserted facts."""
    inputs = Inputs(spark, data_dir)
    ingest_result = ingest.ingest_documents(
        inputs.warehouse(warehouse_dir), inputs.documents
    )
    return ingest_result.added.select(*OBSERVATION_COLUMNS)


def ingest_universe(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the documents for the tickers in the ingest requests and return the outcome for each ticker."""
    inputs = Inputs(spark, data_dir)
    return ingest.ingest_universe(
        inputs.warehouse(warehouse_dir), inputs.ingest_requests, inputs.documents
    )


def read_company_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each company's latest document to the landing directory, then summarize each file."""
    with new_version(spark, out_dir, "landing") as version_dir:
        manifest = exports.export_raw_documents(
            Inputs(spark, data_dir).documents, version_dir
        )
    return deliveries.summarize_documents(read_listed_documents(manifest, version_dir))


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the parse status and data quality of each delivery."""
    return deliveries.delivery_audit(Inputs(spark, data_dir).documents)


def delivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each delivery against the company's previous one to find added, dropped and silently revised facts."""
    return deliveries.delivery_changes(Inputs(spark, data_dir).documents)


def fetch_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's document name and freshness, for planning the next download."""
    inputs = Inputs(spark, data_dir)
    return deliveries.build_fetch_manifest(
        inputs.companies, inputs.documents, inputs.facts
    )
