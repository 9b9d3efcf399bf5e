"""Standardized financial statements and derived metrics, using the default or a custom mapping."""

from pyspark.sql import DataFrame, SparkSession

from filinglens.operators import benchmarks, quarters, ratios, statements
from filinglens.scratch import materialize_to_parquet
from filinglens.sources.mappings import DEFAULT_MAPPING, LineMapping
from filinglens.storage.inputs import Inputs
from filinglens.storage.versions import new_version


def line_candidates(
    spark: SparkSession, data_dir: str, *, mapping: LineMapping = DEFAULT_MAPPING
) -> DataFrame:
    """Return all candidate facts for each statement value, for auditing which one was selected."""
    candidates = statements.build_line_candidates(
        Inputs(spark, data_dir).facts, mapping
    )
    return candidates.select(*statements.LINE_COLUMNS, "form", "tag_rank")


def statement_lines(
    spark: SparkSession, data_dir: str, *, mapping: LineMapping = DEFAULT_MAPPING
) -> DataFrame:
    """Return one value per company, line and period, along with its source fact."""
    return statements.statement_lines(Inputs(spark, data_dir).facts, mapping).select(
        *statements.LINE_COLUMNS
    )


def statement_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    mapping: LineMapping = DEFAULT_MAPPING
) -> DataFrame:
    """Write every company's annual and quarterly statements, with one column per line."""
    history = statements.sort_history(
        statements.statement_history(Inputs(spark, data_dir).facts, mapping)
    )
    with new_version(spark, out_dir, "statement_history") as version_dir:
        return materialize_to_parquet(history, version_dir, partition_by="period_type")


def calendarized_statements(
    spark: SparkSession, data_dir: str, *, mapping: LineMapping = DEFAULT_MAPPING
) -> DataFrame:
    """Convert annual flows to calendar years so peers with different fiscal years are comparable."""
    return quarters.calendarized_statements(Inputs(spark, data_dir).facts, mapping)


def discrete_quarters(
    spark: SparkSession, data_dir: str, *, mapping: LineMapping = DEFAULT_MAPPING
) -> DataFrame:
    """Return discrete three-month values, derived from year-to-date and annual figures where needed."""
    return quarters.derive_discrete_quarters(Inputs(spark, data_dir).facts, mapping)


def summed_debt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the debt components and report how much the `total_debt` line omits."""
    return ratios.summed_debt(Inputs(spark, data_dir).facts)


def annual_ratios(
    spark: SparkSession, data_dir: str, *, mapping: LineMapping = DEFAULT_MAPPING
) -> DataFrame:
    """Compute growth, margins and credit ratios per company and fiscal year."""
    ratios_df = ratios.compute_annual_ratios(Inputs(spark, data_dir).facts, mapping)
    return ratios_df.select("cik", "period_end", *ratios.RATIOS)


def annual_rankings(
    spark: SparkSession, data_dir: str, *, mapping: LineMapping = DEFAULT_MAPPING
) -> DataFrame:
    """Rank companies by revenue within each year."""
    facts = Inputs(spark, data_dir).facts
    revenues = statements.statement_lines(
        facts, mapping.only(["revenue"]), statements.get_period_forms("FY")
    )
    return benchmarks.annual_rankings(revenues)


def approx_line_quantiles(
    spark: SparkSession, data_dir: str, *, mapping: LineMapping = DEFAULT_MAPPING
) -> DataFrame:
    """Compute approximate deciles and medians per line and year across all companies."""
    return benchmarks.approx_line_quantiles(
        statement_lines(spark, data_dir, mapping=mapping)
    )
