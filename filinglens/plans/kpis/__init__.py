"""Queries for trailing-twelve-month (TTM) figures and latest balances."""

from pyspark.sql import DataFrame, SparkSession

from filinglens.operators import kpis, quarters, statements
from filinglens.sources.mappings import DEFAULT_MAPPING, LineMapping
from filinglens.storage.inputs import Inputs


def company_kpis(
    spark: SparkSession, data_dir: str, *, mapping: LineMapping = DEFAULT_MAPPING
) -> DataFrame:
    """Compute TTM revenue and EBITDA, and the latest cash and debt, for every company that files quarterly."""
    return kpis.company_kpis(_load_quarterly_lines(spark, data_dir, mapping))


def kpi_lineage(
    spark: SparkSession, data_dir: str, *, mapping: LineMapping = DEFAULT_MAPPING
) -> DataFrame:
    """Return the source facts and filings for every KPI."""
    source_columns = (
        "period_start",
        "period_end",
        "val",
        "tag",
        "unit",
        "filed",
        "accn",
        "fact_id",
    )
    lineage = kpis.build_kpi_lineage(
        kpis.build_kpi_lines(Inputs(spark, data_dir).facts, mapping)
    )
    return lineage.select("cik", "line_name", "recency", "kpi", *source_columns)


def rolling_ttm(
    spark: SparkSession, data_dir: str, *, mapping: LineMapping = DEFAULT_MAPPING
) -> DataFrame:
    """Compute the rolling TTM sum of every flow line at each quarter."""
    return kpis.compute_rolling_ttm(_load_quarterly_lines(spark, data_dir, mapping))


def calendar_ttm(
    spark: SparkSession, data_dir: str, *, mapping: LineMapping = DEFAULT_MAPPING
) -> DataFrame:
    """Compute revenue and EBITDA over four contiguous quarters at each quarter end."""
    facts = Inputs(spark, data_dir).facts
    return quarters.compute_calendar_ttm(
        quarters.derive_discrete_quarters(facts, mapping.only(kpis.KPI_FLOW_LINES))
    )


def _load_quarterly_lines(
    spark: SparkSession, data_dir: str, mapping: LineMapping
) -> DataFrame:
    return statements.statement_lines(
        Inputs(spark, data_dir).facts, mapping, statements.get_period_forms("Q")
    )
