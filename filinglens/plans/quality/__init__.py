"""Data quality checks on the financial data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from filinglens.operators import kpis, quality, quarters, statements
from filinglens.plans.shared import load_listed_figures
from filinglens.sources.mappings import DEFAULT_MAPPING, LineMapping
from filinglens.storage.inputs import Inputs


def ttm_quality(
    spark: SparkSession, data_dir: str, *, mapping: LineMapping = DEFAULT_MAPPING
) -> DataFrame:
    """Flag TTM KPIs computed from incomplete, cumulative, mismatched or stale values."""
    return quality.check_ttm_quality(Inputs(spark, data_dir).facts, mapping)


def vendor_reconciliation(
    spark: SparkSession, data_dir: str, *, mapping: LineMapping = DEFAULT_MAPPING
) -> DataFrame:
    """Reconcile revenue, EBITDA and enterprise value from filings with vendor data."""
    return quality.reconcile_with_vendor(
        load_listed_figures(Inputs(spark, data_dir), mapping)
    )


def currency_mismatches(
    spark: SparkSession, data_dir: str, *, mapping: LineMapping = DEFAULT_MAPPING
) -> DataFrame:
    """Find companies whose valuation multiples would mix currencies."""
    inputs = Inputs(spark, data_dir)
    return quality.find_currency_mismatches(
        inputs.companies,
        kpis.build_kpi_lines(inputs.facts, mapping),
        inputs.current_quotes(),
    )


def scale_outliers(
    spark: SparkSession, data_dir: str, *, mapping: LineMapping = DEFAULT_MAPPING
) -> DataFrame:
    """Find statement values that appear to have been filed at the wrong scale."""
    outliers = quality.find_scale_outliers(
        statements.statement_lines(Inputs(spark, data_dir).facts, mapping)
    )
    return outliers.select(
        *statements.LINE_KEY, "unit", "fact_id", "val", "median_abs", "times_median"
    )


def sign_outliers(
    spark: SparkSession, data_dir: str, *, mapping: LineMapping = DEFAULT_MAPPING
) -> DataFrame:
    """Find statement values that appear to have been filed with the wrong sign."""
    outliers = quality.find_sign_outliers(
        statements.statement_lines(Inputs(spark, data_dir).facts, mapping)
    )
    return outliers.select(
        *statements.LINE_KEY, "fact_id", "val", "n_positive", "n_negative"
    )


def missing_quarters(
    spark: SparkSession, data_dir: str, *, mapping: LineMapping = DEFAULT_MAPPING
) -> DataFrame:
    """Find gaps in quarterly filers' statements so they can be backfilled or accounted for."""
    return quality.find_missing_quarters(
        statements.build_line_candidates(Inputs(spark, data_dir).facts, mapping)
    )


def quarter_mismatches(
    spark: SparkSession, data_dir: str, *, mapping: LineMapping = DEFAULT_MAPPING
) -> DataFrame:
    """Find three-month values that do not reconcile with the year-to-date figures."""
    return quarters.find_quarter_mismatches(Inputs(spark, data_dir).facts, mapping)


def market_cap_check(
    spark: SparkSession,
    data_dir: str,
    *,
    share_tags: Sequence[str] = quality.SHARE_COUNT_TAGS
) -> DataFrame:
    """Compare the vendor's market cap with price times the filed share count."""
    inputs = Inputs(spark, data_dir)
    return quality.check_market_cap(
        inputs.companies, inputs.facts, inputs.current_quotes(), share_tags
    )
