"""Recommendations and predictions from models trained on the filings."""

from pyspark.sql import DataFrame, SparkSession

from filinglens.models import fair_multiple, similarity, tag_classifier
from filinglens.models import restatement_risk as risk
from filinglens.models import revenue_forecast as forecast
from filinglens.operators import kpis, quarters, ratios, reviews
from filinglens.plans.shared import load_listed_figures
from filinglens.sources.mappings import (
    DEFAULT_MAPPING,
    LineMapping,
    explode_mapping_rules,
)
from filinglens.storage.inputs import Inputs


def similar_companies(
    spark: SparkSession, data_dir: str, *, mapping: LineMapping = DEFAULT_MAPPING
) -> DataFrame:
    """Suggest each company's five nearest neighbors by size and profitability as peers."""
    return similarity.find_similar_companies(
        _load_company_points(spark, data_dir, mapping)
    )


def company_clusters(
    spark: SparkSession, data_dir: str, *, mapping: LineMapping = DEFAULT_MAPPING
) -> DataFrame:
    """Group companies into eight clusters by size and profitability, for use as default peer sets."""
    return similarity.cluster_companies(_load_company_points(spark, data_dir, mapping))


def fair_multiple_model(
    spark: SparkSession, data_dir: str, *, mapping: LineMapping = DEFAULT_MAPPING
) -> DataFrame:
    """Compare each company's revenue multiple with the multiple predicted from its margin and growth."""
    inputs = Inputs(spark, data_dir)
    return fair_multiple.estimate_fair_multiples(
        load_listed_figures(inputs, mapping),
        ratios.compute_annual_ratios(inputs.facts, mapping),
    )


def revenue_forecast(
    spark: SparkSession, data_dir: str, *, mapping: LineMapping = DEFAULT_MAPPING
) -> DataFrame:
    """Return an out-of-sample forecast of each company's latest quarterly revenue, alongside the actual value."""
    facts = Inputs(spark, data_dir).facts
    return forecast.forecast_revenue(
        quarters.derive_discrete_quarters(facts, mapping.only(["revenue"]))
    )


def restatement_risk(
    spark: SparkSession, data_dir: str, *, year: int = 2023
) -> DataFrame:
    """Predict the restatement probability of each report filed in `year`, training on earlier years."""
    return risk.predict_restatement_risk(Inputs(spark, data_dir).facts, year)


def tag_line_classifier(
    spark: SparkSession, data_dir: str, *, mapping: LineMapping = DEFAULT_MAPPING
) -> DataFrame:
    """Predict the statement line, if any, for each tag that is not in any mapping."""
    inputs = Inputs(spark, data_dir)
    return tag_classifier.suggest_lines(
        inputs.facts, explode_mapping_rules(inputs.mapping_files), mapping
    )


def tag_classifier_holdout(
    spark: SparkSession, data_dir: str, *, mapping: LineMapping = DEFAULT_MAPPING
) -> DataFrame:
    """Evaluate the tag classifier with leave-one-out cross-validation on the mapped tags."""
    inputs = Inputs(spark, data_dir)
    return tag_classifier.evaluate_leave_one_out(
        inputs.facts, explode_mapping_rules(inputs.mapping_files), mapping
    )


def tag_review_consensus(
    spark: SparkSession, data_dir: str, *, mapping: LineMapping = DEFAULT_MAPPING
) -> DataFrame:
    """Return the analysts' majority vote for each reviewed tag, and whether it contradicts the mapping."""
    return reviews.compute_review_consensus(
        Inputs(spark, data_dir).read("tag_reviews"), mapping
    )


def _load_company_points(
    spark: SparkSession, data_dir: str, mapping: LineMapping
) -> DataFrame:
    lines = kpis.build_kpi_lines(
        Inputs(spark, data_dir).facts, mapping.only(kpis.KPI_FLOW_LINES)
    )
    return similarity.build_company_features(kpis.company_kpis(lines))
