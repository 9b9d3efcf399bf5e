"""Restatement and point-in-time queries."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from filinglens.operators import backtest, point_in_time, restatements, statements
from filinglens.operators.comps import COMPS_COLUMNS, METRIC_COLUMNS
from filinglens.plans.shared import current_requests, load_valid_requests
from filinglens.scratch import materialize_to_parquet
from filinglens.sources.mappings import DEFAULT_MAPPING, LineMapping
from filinglens.storage.inputs import Inputs
from filinglens.storage.versions import new_version


def restatement_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every change in a reported value between consecutive filings."""
    change_columns = (
        "prior_fact_id",
        "prior_val",
        "val_change",
        "relative_change",
        "days_between",
    )
    log = restatements.restatement_log(Inputs(spark, data_dir).facts)
    return log.select(
        "fact_id", *restatements.SERIES_KEY, "filed", "accn", "val", *change_columns
    )


def amendment_impact(
    spark: SparkSession, data_dir: str, *, mapping: LineMapping = DEFAULT_MAPPING
) -> DataFrame:
    """Return the statement values that would change if amended filings were included."""
    return restatements.amendment_impact(Inputs(spark, data_dir).facts, mapping)


def statements_as_of(
    spark: SparkSession,
    data_dir: str,
    *,
    day: datetime.date = datetime.date(2023, 6, 30),
    mapping: LineMapping = DEFAULT_MAPPING,
) -> DataFrame:
    """Return the statement values as of `day`, alongside their current values."""
    snapshot = point_in_time.statements_as_of(
        statements.build_line_candidates(Inputs(spark, data_dir).facts, mapping), day
    )
    return snapshot.select(
        *statements.LINE_KEY, "val", "tag", "unit", "filed", "current_val", "is_revised"
    )


def line_validity_intervals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    mapping: LineMapping = DEFAULT_MAPPING,
) -> DataFrame:
    """Write every version of each statement value with its validity interval."""
    versions = point_in_time.line_versions(
        statements.build_line_candidates(Inputs(spark, data_dir).facts, mapping)
    )
    with new_version(spark, out_dir, "line_versions") as version_dir:
        return materialize_to_parquet(versions, version_dir)


def kpi_history(
    spark: SparkSession, data_dir: str, *, mapping: LineMapping = DEFAULT_MAPPING
) -> DataFrame:
    """Return each company's KPIs as of each of its quarterly filing dates."""
    return point_in_time.kpi_history(Inputs(spark, data_dir).facts, mapping)


def multiples_history(
    spark: SparkSession, data_dir: str, *, mapping: LineMapping = DEFAULT_MAPPING
) -> DataFrame:
    """Compute enterprise value and multiples for every quote, using the filings available on the quote date."""
    inputs = Inputs(spark, data_dir)
    history = point_in_time.kpi_history(inputs.facts, mapping)
    multiples = point_in_time.compute_multiples_history(
        inputs.quotes, inputs.companies, history
    )
    return multiples.select(
        "quote_id", "cik", "fetched_at", "known_on", *METRIC_COLUMNS
    ).drop("price")


def multiples_backtest(
    spark: SparkSession, data_dir: str, *, mapping: LineMapping = DEFAULT_MAPPING
) -> DataFrame:
    """Compute one-month forward returns for each month's point-in-time EV/EBITDA quintiles."""
    inputs = Inputs(spark, data_dir)
    monthly_closes = backtest.get_monthly_closes(inputs.quotes)
    history = point_in_time.kpi_history(inputs.facts, mapping)
    return backtest.compute_quintile_returns(
        point_in_time.compute_multiples_history(
            monthly_closes, inputs.companies, history
        )
    )


def comps_as_requested(
    spark: SparkSession, data_dir: str, *, mapping: LineMapping = DEFAULT_MAPPING
) -> DataFrame:
    """Return each request's comps as of the time it was made."""
    inputs = Inputs(spark, data_dir)
    history = point_in_time.kpi_history(inputs.facts, mapping)
    comps = point_in_time.comps_as_requested(
        load_valid_requests(inputs), inputs.companies, history, inputs.quotes
    )
    return comps.select(*COMPS_COLUMNS, "quote_id", "known_on")


def stale_packs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find packs that need rebuilding because a member has a new filing or price change since the request."""
    inputs = Inputs(spark, data_dir)
    return point_in_time.find_stale_packs(
        current_requests(inputs), inputs.companies, inputs.facts, inputs.quotes
    )
