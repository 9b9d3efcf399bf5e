"""Fact store operations: new-fact detection, deduplication, and queries that need no line mapping."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinglens.operators.keyed import Wanted, deduplicate_by_key
from filinglens.operators.statements import PERIOD_FORMS, Forms, filter_periodic_facts
from filinglens.scratch import materialize
from filinglens.sources.mappings import STANDARD_UNITS

# The key includes the period start; otherwise a filing's three-month and year-to-date figures would collide.
NATURAL_KEY = ("cik", "taxonomy", "tag", "unit", "period_start", "period_end", "accn")
FIRST_DELIVERY_ORDER = ("fetched_at", "delivery_id", "obs_pos")


def find_new_facts(
    observations: DataFrame, stored_facts: DataFrame, key: Sequence[str] = NATURAL_KEY
) -> DataFrame:
    """Return the first observation of each key that is not already in the store.

    Stored keys are unioned with the observations and always rank first. This takes one shuffle, where
    deduplication followed by an anti-join would take two, and handles any number of duplicates on either side.
    """
    candidates = observations.selectExpr("*", "true AS _is_new").unionByName(
        stored_facts.selectExpr(*key, "false AS _is_new"), allowMissingColumns=True
    )
    return (
        deduplicate_by_key(candidates, key, ["_is_new", *FIRST_DELIVERY_ORDER])
        .filter("_is_new")
        .drop("_is_new")
    )


def with_fact_ids(new_facts: DataFrame, max_fact_id: int) -> DataFrame:
    """Assign new facts unique ids above `max_fact_id`. The ids have gaps, so tasks need not coordinate."""
    next_id = F.try_add(F.lit(max_fact_id), F.monotonically_increasing_id() + 1)
    overflow_error = F.raise_error(
        f"no fact ids are left above {max_fact_id}; renumber the store"
    )
    return new_facts.withColumn("fact_id", F.coalesce(next_id, overflow_error))


def dedup_facts(facts: DataFrame, key: Sequence[str] = NATURAL_KEY) -> DataFrame:
    """Keep the row with the smallest `fact_id` per key and add `n_copies`, the key's original row count."""
    value_columns = [
        column for column in facts.columns if column not in (*key, "fact_id")
    ]
    return (
        facts.groupBy(*key)
        .agg(
            F.min(F.struct("fact_id", *value_columns)).alias("kept"),
            F.count("*").alias("n_copies"),
        )
        .select(
            *(
                column if column in key else f"kept.{column}"
                for column in facts.columns
            ),
            "n_copies",
        )
    )


def facts_for_tag(
    facts: DataFrame, companies: DataFrame, taxonomy: str, tag: str
) -> DataFrame:
    """Return every stored version of one tag for the given companies, joined with the company columns."""
    tag_facts = facts.filter((F.col("taxonomy") == taxonomy) & (F.col("tag") == tag))
    companies = materialize(companies)
    return Wanted(companies).attach(tag_facts, companies)


def latest_fact_for_period(facts: DataFrame, forms: Forms = PERIOD_FORMS) -> DataFrame:
    """Return the latest version of each fact per unit, even if its value is null.

    Unlike in statements, a version with a null filing date or accession number is treated as the latest.
    """
    return deduplicate_by_key(
        filter_periodic_facts(facts, forms),
        ["cik", "period_end", "period_type", "taxonomy", "tag", "unit"],
        [
            "filed DESC NULLS FIRST",
            "accn DESC NULLS FIRST",
            "period_start DESC",
            "fact_id",
        ],
    )


def list_period_ends(facts: DataFrame, forms: Forms = PERIOD_FORMS) -> DataFrame:
    """Return each company's annual and quarterly period ends, with `recency` 0 for the latest."""
    period_ends = (
        filter_periodic_facts(facts, forms)
        .select("cik", "period_type", "period_end")
        .distinct()
    )
    return period_ends.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY cik, period_type ORDER BY period_end DESC) - 1 AS recency",
    )


def best_unit(
    facts: DataFrame, unit_priority: Sequence[str] = STANDARD_UNITS
) -> DataFrame:
    """List the units per company and tag, and pick the best by priority, falling back to sort order."""
    preferred_units = F.array_intersect(F.lit(list(unit_priority)), "units")
    return (
        facts.select("cik", "taxonomy", "tag", "unit")
        .distinct()
        .groupBy("cik", "taxonomy", "tag")
        .agg(F.sort_array(F.collect_list("unit")).alias("units"))
        .withColumn("best_unit", F.concat(preferred_units, "units")[0])
    )


def find_fact_key_collisions(facts: DataFrame) -> DataFrame:
    """Find facts in a filing whose keys differ at most in period start, and report their range of durations."""
    # Collisions are rare, so nearly every fact is shuffled and shuffle size matters. Rows enter the shuffle
    # sorted by these columns and compress best with the low-cardinality columns first.
    key = ("tag", "taxonomy", "unit", "cik", "period_end", "accn")
    return (
        facts.filter("accn IS NOT NULL")
        .selectExpr("*", "datediff(period_end, period_start) AS days")
        .groupBy(*key)
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("any(days IS NULL) AS has_null_start"),
            F.expr("collect_set(days) AS durations"),
        )
        .filter("n_rows > 1")
        .selectExpr(
            *(column for column in NATURAL_KEY if column != "period_start"),
            "n_rows",
            "size(durations) + IF(has_null_start, 1L, 0L) AS n_starts",
            "array_min(durations) AS shortest_days",
            "array_max(durations) AS longest_days",
        )
    )


def filing_summary(facts: DataFrame) -> DataFrame:
    """Return one row per filing with its form, dates, filing lag, and counts of facts, tags and comparatives."""
    filing_key = ["cik", "accn"]
    period_key = ["period_end", "form"]
    tag_key = ["taxonomy", "tag"]
    # Group by form at first instead of aggregating it, so the single pass over all facts stays a hash aggregation.
    return (
        facts.filter("accn IS NOT NULL")
        .groupingSets(
            [filing_key + period_key, filing_key + tag_key],
            *filing_key,
            *period_key,
            *tag_key,
        )
        .agg(
            F.expr("min(filed) AS filed"),
            F.expr("count(*) AS n"),
            F.expr("grouping(tag) = 0 AS is_tag"),
        )
        .repartition(*filing_key)
        .groupBy(*filing_key, "period_end")
        .agg(
            F.expr("min(form) AS form"),
            F.expr("min(filed) AS filed"),
            F.expr("sum(IF(is_tag, 0, n)) AS n"),
            F.expr("count_if(is_tag) AS n_tags"),
        )
        .groupBy(*filing_key)
        .agg(
            F.expr("min(form) AS form"),
            F.expr("min(filed) AS filed"),
            F.expr("max(period_end) AS period_end"),
            F.expr("datediff(min(filed), max(period_end)) AS lag_days"),
            F.expr("sum(n) AS n_facts"),
            F.expr("sum(n_tags) AS n_tags"),
            F.expr("sum(n) - max_by(n, period_end) AS n_comparatives"),
        )
    )
