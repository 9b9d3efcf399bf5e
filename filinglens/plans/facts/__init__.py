"""Queries on the raw fact store, before any mapping is applied."""

from pyspark.sql import DataFrame, SparkSession

from filinglens.jobs import ingest
from filinglens.operators import benchmarks, facts, requests, statements
from filinglens.storage.inputs import Inputs


def dedup_facts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Deduplicate the fact store by natural key, with the original row count per key in `n_copies`."""
    compacted = ingest.compact_facts(Inputs(spark, data_dir).warehouse(warehouse_dir))
    return compacted.select(
        "fact_id", *facts.NATURAL_KEY, "form", "filed", "val", "n_copies"
    )


def facts_for_tag(
    spark: SparkSession,
    data_dir: str,
    *,
    taxonomy: str = "us-gaap",
    tag: str = "Revenues"
) -> DataFrame:
    """Return every stored version of a tag for all requested targets."""
    inputs = Inputs(spark, data_dir)
    targets = requests.get_target_companies(
        requests.with_targets(inputs.pack_requests), inputs.companies
    )
    return facts.facts_for_tag(inputs.facts, targets, taxonomy, tag).select(
        "fact_id",
        "target",
        "cik",
        "unit",
        "period_start",
        "period_end",
        "form",
        "filed",
        "accn",
        "val",
    )


def latest_per_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest filed value per tag and period end, with the total number of versions."""
    key_columns = ("cik", "period_type", "taxonomy", "tag", "period_end")
    latest = statements.get_latest_per_end_with_counts(Inputs(spark, data_dir).facts)
    return latest.select(
        *key_columns, "val", "unit", "form", "filed", "accn", "fact_id", "n_versions"
    )


def latest_fact_for_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stored version of every fact per unit, including null values."""
    key_columns = ("cik", "period_type", "taxonomy", "tag", "unit", "period_end")
    latest = facts.latest_fact_for_period(Inputs(spark, data_dir).facts)
    return latest.select(
        *key_columns, "fact_id", "period_start", "form", "filed", "accn", "val"
    )


def list_period_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each company's annual and quarterly period ends, ranked from newest to oldest."""
    return facts.list_period_ends(Inputs(spark, data_dir).facts)


def best_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reported units and the preferred unit for each company and tag."""
    return facts.best_unit(Inputs(spark, data_dir).facts)


def fact_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find facts that would be lost to key collisions if the natural key excluded `period_start`."""
    return facts.find_fact_key_collisions(Inputs(spark, data_dir).facts)


def filing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the contents and filing lag of each filing in the store."""
    return facts.filing_summary(Inputs(spark, data_dir).facts)


def approx_tag_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of the companies and filings that use each tag."""
    return benchmarks.approx_tag_usage(Inputs(spark, data_dir).facts)
