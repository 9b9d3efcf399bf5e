"""Queries for building analyst packs and exporting their individual files."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filinglens.jobs import exports
from filinglens.jobs import packs as jobs
from filinglens.operators import packs, requests, statements
from filinglens.operators.keyed import Wanted
from filinglens.operators.kpis import KPI_COLUMNS
from filinglens.plans.shared import load_comps, current_requests
from filinglens.scratch import materialize, new_scratch_path
from filinglens.sources.files import read_files
from filinglens.sources.mappings import DEFAULT_MAPPING, LineMapping
from filinglens.storage.inputs import Inputs
from filinglens.storage.versions import new_version
from filinglens.storage.warehouse import Warehouse


def build_pack(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    mapping: LineMapping = DEFAULT_MAPPING,
    quote_source: str = "on",
    fallback_source: str | None = None,
) -> DataFrame:
    """Refresh every requested target's facts, publish its pack, and return key metrics for each resolved target."""
    inputs = Inputs(spark, data_dir, quote_source, fallback_source)
    warehouse = inputs.warehouse(warehouse_dir)
    settings = jobs.PackSettings(mapping)
    outcomes = jobs.build_packs(
        warehouse,
        inputs.pack_requests,
        inputs.documents,
        inputs.current_quotes(),
        settings,
    )
    count_columns = ("n_added", "n_annual", "n_quarterly")
    valuation_columns = (
        "n_comps",
        "ev",
        "ev_revenue",
        "ev_ebitda",
        "exit_equity",
        "irr",
    )
    return outcomes.filter("cik IS NOT NULL").select(
        "target", "cik", "request_id", *count_columns, *KPI_COLUMNS, *valuation_columns
    )


def batch_packs(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    mapping: LineMapping = DEFAULT_MAPPING,
    quote_source: str = "on",
    fallback_source: str | None = None,
) -> DataFrame:
    """Sync the tickers, publish all packs, and return the status of each target."""
    inputs = Inputs(spark, data_dir, quote_source, fallback_source)
    outcomes = jobs.batch_packs(
        inputs.warehouse(warehouse_dir),
        inputs.directories,
        inputs.pack_requests,
        inputs.documents,
        inputs.current_quotes(),
        jobs.PackSettings(mapping),
    )
    return outcomes.select(
        "target", "request_id", "status", "cik", "n_comps", "n_incomplete", "ev_ebitda"
    )


def refresh_exports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first_run_before: datetime.date | None = datetime.date(2025, 1, 1),
    mapping: LineMapping = DEFAULT_MAPPING,
    quote_source: str = "on",
    fallback_source: str | None = None,
) -> DataFrame:
    """Publish all packs from data before a cutoff date, republish with current data, and report the changes.

    If `first_run_before` is None, the current packs are compared with the destination's existing contents.
    """
    inputs = Inputs(spark, data_dir, quote_source, fallback_source)
    destination = Warehouse(spark, out_dir or new_scratch_path(spark, "exports"))
    settings = jobs.PackSettings(mapping)

    def publish(cutoff: datetime.date | None) -> DataFrame:
        pack_requests = inputs.pack_requests
        facts = inputs.facts
        if cutoff:
            pack_requests = pack_requests.filter(F.to_date("requested_at") < cutoff)
            facts = facts.filter(F.col("filed") < cutoff)
        quotes = inputs.current_quotes(cutoff)
        return jobs.republish_packs(
            destination, pack_requests, inputs.companies, facts, quotes, settings
        )

    if first_run_before:
        publish(first_run_before)
    return publish(None)


def verify_packs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    mapping: LineMapping = DEFAULT_MAPPING,
) -> DataFrame:
    """Write the pack documents, verify that one exists per resolved target, and return their incomplete comps."""
    inputs = Inputs(spark, data_dir)
    with new_version(spark, out_dir, "documents") as version_dir:
        exports.export_pack_documents(
            _build_current_packs(inputs, mapping), version_dir
        )
    expected_files = _load_target_companies(inputs).select(
        "target", exports.build_pack_name(".json").alias("file_name")
    )
    return jobs.verify_packs(expected_files, version_dir).incomplete


def pack_json(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    mapping: LineMapping = DEFAULT_MAPPING,
) -> DataFrame:
    """Write one JSON document per target with its KPIs and comps."""
    current_packs = materialize(_build_current_packs(Inputs(spark, data_dir), mapping))
    with new_version(spark, out_dir, "documents") as version_dir:
        exports.export_pack_documents(current_packs, version_dir)
    tickers = F.col("comps.ticker").alias("comps_tickers")
    pack_text = packs.render_pack_document().alias("pack_text")
    return current_packs.select("target", "request_id", "kpis.*", tickers, pack_text)


def pack_report_lines(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    mapping: LineMapping = DEFAULT_MAPPING,
) -> DataFrame:
    """Write one text report per target and return one row per report line."""
    current_packs = materialize(_build_current_packs(Inputs(spark, data_dir), mapping))
    with new_version(spark, out_dir, "reports") as version_dir:
        exports.export_reports(current_packs, version_dir)
    return packs.explode_report_lines(current_packs)


def export_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    mapping: LineMapping = DEFAULT_MAPPING,
) -> DataFrame:
    """Write each target's annual and quarterly history as CSV files and return their parsed contents."""
    inputs = Inputs(spark, data_dir)
    targets = materialize(_load_target_companies(inputs))
    history = statements.statement_history(Wanted(targets).prune(inputs.facts), mapping)
    with new_version(spark, out_dir, "history") as version_dir:
        manifest = exports.export_history(
            history, targets, mapping.line_names, version_dir
        )
    csv_files = read_files(manifest, version_dir).select(
        "target", "period_type", "text"
    )
    return packs.parse_history_csv(csv_files, mapping.line_names)


def assumptions_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the valuation assumptions in each target's pack."""
    return packs.summarize_assumptions(_load_target_companies(Inputs(spark, data_dir)))


def _load_target_companies(inputs: Inputs) -> DataFrame:
    return requests.get_target_companies(
        requests.with_targets(inputs.pack_requests), inputs.companies
    )


def _build_current_packs(inputs: Inputs, mapping: LineMapping) -> DataFrame:
    return packs.assemble_packs(load_comps(current_requests(inputs), inputs, mapping))
