"""Rankings and summary statistics across all companies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinglens.operators.keyed import lookup_join
from filinglens.operators.ordered import with_count_above
from filinglens.scratch import materialize

# HLL sketches with 2^14 registers have a standard error of about 0.8%, so 5% is six standard errors.
SKETCH_SIZE_LOG2 = 14
# The rank error of an approximate quantile is at most the group size divided by this value.
QUANTILE_ACCURACY = 1_000


def annual_rankings(lines: DataFrame, unit: str = "USD") -> DataFrame:
    """Rank companies by annual revenue per calendar year, with revenue share and year-over-year rank change."""
    revenues = materialize(
        lines.filter(
            F.expr("period_type = 'FY' AND line_name = 'revenue' AND val > 0")
            & (F.col("unit") == unit)
        )
        .groupBy(F.year("period_end").alias("end_year"), "cik")
        .agg(F.max_by("val", "period_end").alias("revenue"))
    )
    ranked = with_count_above(revenues, ["end_year"], "revenue")
    totals = revenues.groupBy("end_year").agg(
        F.count("*").alias("n"), F.sum("revenue").alias("total")
    )
    prior_year_window = "OVER (PARTITION BY cik ORDER BY end_year RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)"
    # Safe to broadcast: there is only one row per calendar year.
    return lookup_join(ranked, F.broadcast(totals), ["end_year"]).selectExpr(
        "end_year",
        "cik",
        "revenue",
        "n_above + 1 AS revenue_rank",
        "(n - n_above) / n AS revenue_percentile",
        "revenue / total AS revenue_share",
        f"max(n_above) {prior_year_window} - n_above AS places_gained",
    )


def approx_line_quantiles(lines: DataFrame, unit: str = "USD") -> DataFrame:
    """Compute the approximate 10th, 50th and 90th percentiles per line, period type and year."""
    return (
        lines.filter(F.col("unit") == unit)
        .groupBy("period_type", "line_name", F.year("period_end").alias("end_year"))
        .agg(
            F.count("*").alias("n_values"),
            F.percentile_approx("val", [0.1, 0.5, 0.9], QUANTILE_ACCURACY).alias("p"),
        )
        .selectExpr("* EXCEPT (p)", "p[0] AS p10", "p[1] AS p50", "p[2] AS p90")
    )


def approx_tag_usage(facts: DataFrame) -> DataFrame:
    """Count facts and estimate distinct companies and filings per tag. Only sketches are shuffled."""
    return facts.groupBy("taxonomy", "tag").agg(
        F.count("*").alias("n_facts"),
        F.hll_sketch_estimate(F.hll_sketch_agg("cik", SKETCH_SIZE_LOG2)).alias(
            "approx_companies"
        ),
        # Hash the accession number first, because the HLL sketch ignores empty strings.
        F.hll_sketch_estimate(
            F.hll_sketch_agg(
                F.expr("IF(accn IS NULL, NULL, xxhash64(accn))"), SKETCH_SIZE_LOG2
            )
        ).alias("approx_filings"),
    )
