"""Queries for user-defined mappings and audits of the default mapping."""

from pyspark.sql import DataFrame, SparkSession

from filinglens.operators import mapping_audit
from filinglens.sources.mappings import (
    DEFAULT_MAPPING,
    LineMapping,
    explode_mapping_rules,
)
from filinglens.storage.inputs import Inputs


def mapping_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user-defined mappings as ranked rules, with the number of facts each rule matches."""
    inputs = Inputs(spark, data_dir)
    return mapping_audit.count_facts_per_rule(
        explode_mapping_rules(inputs.mapping_files), inputs.facts
    )


def custom_statement_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build statement lines for all user-defined mappings in a single query."""
    inputs = Inputs(spark, data_dir)
    return mapping_audit.custom_statement_lines(
        inputs.facts, explode_mapping_rules(inputs.mapping_files)
    ).select(
        "mapping_name",
        "cik",
        "period_type",
        "line_name",
        "period_end",
        "val",
        "taxonomy",
        "tag",
        "unit",
        "fact_id",
    )


def mapping_change_impact(
    spark: SparkSession, data_dir: str, *, mapping: LineMapping = DEFAULT_MAPPING
) -> DataFrame:
    """Compute the per-line impact of replacing the current mapping with each user-defined mapping."""
    inputs = Inputs(spark, data_dir)
    return mapping_audit.compute_mapping_change_impact(
        inputs.facts, explode_mapping_rules(inputs.mapping_files), mapping
    )


def mapping_coverage(
    spark: SparkSession, data_dir: str, *, mapping: LineMapping = DEFAULT_MAPPING
) -> DataFrame:
    """Compute the mapping's statement coverage per line and year."""
    return mapping_audit.compute_mapping_coverage(
        Inputs(spark, data_dir).facts, mapping
    )


def align_tag_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values of each default line's top three tags as separate columns."""
    return mapping_audit.align_tag_candidates(Inputs(spark, data_dir).facts).selectExpr(
        "* EXCEPT (vals, disagree)",
        "vals[0] AS first_val",
        "vals[1] AS second_val",
        "vals[2] AS third_val",
        "disagree",
    )


def unmapped_tags(
    spark: SparkSession, data_dir: str, *, mapping: LineMapping = DEFAULT_MAPPING
) -> DataFrame:
    """Return the tags that are not in the mapping, ranked by usage."""
    return mapping_audit.unmapped_tags(Inputs(spark, data_dir).facts, mapping)


def tag_synonyms(
    spark: SparkSession, data_dir: str, *, mapping: LineMapping = DEFAULT_MAPPING
) -> DataFrame:
    """Find unmapped tags whose values match a statement line, as candidates to add to the mapping."""
    return mapping_audit.find_tag_synonyms(Inputs(spark, data_dir).facts, mapping)
