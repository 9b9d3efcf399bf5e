"""Predict which filings are likely to be restated by a later filing.

Features are point-in-time: they use only the facts available on the filing date and the
company's restatement history up to that date.
"""

import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinglens.operators.keyed import lookup_join
from filinglens.operators.restatements import find_restated_filings
from filinglens.operators.statements import PERIOD_FORMS, filter_periodic_facts
from filinglens.scratch import materialize

# The SEC's most lenient deadlines for domestic filers, in days after the period end.
QUARTERLY_DEADLINE_DAYS = 45
ANNUAL_DEADLINE_DAYS = 90

FEATURES = {
    "record_odds": "ln(record / (1 - record))",
    "is_late": f"double(lag_days > IF(is_quarterly, {QUARTERLY_DEADLINE_DAYS}, {ANNUAL_DEADLINE_DAYS}))",
    "is_annual": "double(NOT is_quarterly)",
    "has_comparatives": "double(spans_periods)",
    "size": "ln(n_facts)",
}


def predict_restatement_risk(facts: DataFrame, year: int) -> DataFrame:
    """Train on reports filed before `year` and score each report filed in `year` with a `risk` from 0 to 1."""
    filings = materialize(_build_filing_features(facts).filter(F.year("filed") <= year))
    is_training = F.col("filed") < datetime.date(year, 1, 1)
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        filings
    )
    training = vectors.filter(is_training).selectExpr(
        "features", "double(was_restated) AS label"
    )
    if training.select("label").distinct().count() == 2:
        model = LogisticRegression(regParam=0.01, tol=1e-4).fit(training)
        scored = model.transform(vectors).withColumn(
            "risk", vector_to_array(F.col("probability"))[1]
        )
    else:
        scored = filings.withColumn("risk", F.col("record"))
    return scored.filter(~is_training).select(
        "cik", "accn", "filed", "was_restated", "risk"
    )


def _build_filing_features(facts: DataFrame) -> DataFrame:
    """Return annual and quarterly reports with the `was_restated` label and the `FEATURES` columns."""
    fact_counts = materialize(
        find_restated_filings(facts)
        .groupBy("cik", "accn", "filed", "form", "restates")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("min(period_end) AS first_end"),
            F.expr("max(period_end) AS last_end"),
        )
    )
    restated = (
        fact_counts.filter("restates IS NOT NULL")
        .groupBy("cik", F.col("restates").alias("accn"))
        .agg(F.min("filed").alias("restated_on"))
    )
    filings = materialize(
        _get_filings_as_published(fact_counts).join(restated, ["cik", "accn"], "left")
    )
    return lookup_join(
        filter_periodic_facts(filings),
        _compute_restatement_rates(filings),
        ["cik", "filed"],
    ).selectExpr(
        "*",
        "restated_on IS NOT NULL AS was_restated",
        *(f"{formula} AS {name}" for name, formula in FEATURES.items()),
    )


def _get_filings_as_published(fact_counts: DataFrame) -> DataFrame:
    """Return each dated filing with its form and its fact statistics as of its earliest filing date."""
    is_quarterly = F.col("form").isin(*PERIOD_FORMS["Q"]).eqNullSafe(True)
    return (
        fact_counts.filter("accn IS NOT NULL")
        .groupBy("cik", "accn", "filed", "form")
        .agg(
            F.expr("sum(n) AS n_facts"),
            F.expr("datediff(filed, max(last_end)) AS lag_days"),
            F.expr("min(first_end) < max(last_end) AS spans_periods"),
        )
        .withColumn(
            "part",
            F.struct(
                "n_facts",
                "lag_days",
                "spans_periods",
                is_quarterly.alias("is_quarterly"),
            ),
        )
        .groupBy("cik", "accn")
        .agg(
            F.expr("min(form) AS form"),
            F.expr("min(filed) AS filed"),
            F.expr("max(struct(-unix_date(filed), part)).part AS first_day"),
        )
        .filter("filed IS NOT NULL")
        .select("cik", "accn", "form", "filed", "first_day.*")
    )


def _compute_restatement_rates(filings: DataFrame) -> DataFrame:
    """Compute `record` per company and date: the smoothed share of earlier filings restated as of that date."""
    cumulative_window = "OVER (PARTITION BY cik ORDER BY filed)"
    rate_sql = f"(sum(restated) {cumulative_window} + 0.5D) / (sum(published) {cumulative_window} - published + 2)"
    return (
        filings.selectExpr(
            "cik",
            "stack(2, filed, false, restated_on, true) AS (filed, is_restatement)",
        )
        .filter("filed IS NOT NULL")
        .groupBy("cik", "filed")
        .agg(
            F.expr("count_if(is_restatement) AS restated"),
            F.expr("count_if(NOT is_restatement) AS published"),
        )
        .selectExpr("cik", "filed", f"{rate_sql} AS record")
    )
