"""Mapping maintenance: applying custom mappings, and auditing for conflicting values and coverage gaps."""

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinglens.operators import keyed
from filinglens.operators.keyed import deduplicate_by_key, lookup_join
from filinglens.operators.ordered import with_count_above
from filinglens.operators.statements import (
    BEST_CANDIDATE_ORDER,
    LINE_KEY,
    latest_per_end,
    get_latest_per_unit,
    build_line_candidates,
    map_facts_to_lines,
    filter_periodic_facts,
    statement_lines,
    filter_unmapped_facts,
    filter_finite_facts,
    with_unit_rank,
)
from filinglens.scratch import materialize
from filinglens.sources.mappings import DEFAULT_MAPPING, LineMapping

# Largest join fan-out that a scan task has room to sort. Each fact is repeated once per rule that matches its tag.
MAX_RULES_PER_TAG = 3

_PERIOD_KEY = ("cik", "period_type", "period_end")


def count_facts_per_rule(rules: DataFrame, facts: DataFrame) -> DataFrame:
    """Add `n_facts`, the number of stored facts with each rule's tag. Zero means that no company reports the tag."""
    counts = facts.groupBy("taxonomy", "tag").agg(F.count("*").alias("n_facts"))
    return lookup_join(rules, counts, ["taxonomy", "tag"]).fillna({"n_facts": 0})


def custom_statement_lines(facts: DataFrame, rules: DataFrame) -> DataFrame:
    """Build statement lines for every mapping in a rules table, in a single pass over the facts.

    A small rules table is broadcast and its tags are pushed down to the scan; a larger one uses a shuffle join.
    If many broadcast rules share a tag, the facts are first deduplicated and repartitioned in proportion to the
    fan-out, so that each task resolves its periods for all mappings without another shuffle.
    """
    tags = [
        rule.tag for rule in rules.select("tag").take(keyed.MAX_BROADCAST_SETTINGS + 1)
    ]
    max_fanout = 1
    if len(tags) <= keyed.MAX_BROADCAST_SETTINGS:
        facts, rules = facts.filter(F.col("tag").isin(sorted(set(tags)))), F.broadcast(
            rules
        )
        max_fanout = max(Counter(tags).values(), default=1)
    if max_fanout > MAX_RULES_PER_TAG:
        fact_versions = get_latest_per_unit(facts).repartition(
            max(facts.rdd.getNumPartitions(), 1) * max_fanout, *_PERIOD_KEY
        )
    else:
        fact_versions = filter_periodic_facts(filter_finite_facts(facts))
    mapped_facts = lookup_join(fact_versions, rules, ["taxonomy", "tag"], "inner")
    candidates = with_unit_rank(mapped_facts, F.col("unit_priority"))
    return deduplicate_by_key(
        candidates, [*LINE_KEY, "mapping_name"], ["line_order", *BEST_CANDIDATE_ORDER]
    )


def compute_mapping_change_impact(
    facts: DataFrame, rules: DataFrame, current_mapping: LineMapping = DEFAULT_MAPPING
) -> DataFrame:
    """Count the gained, lost, changed and unchanged values per mapping and line, relative to the current mapping."""
    redefined_lines = rules.select("mapping_name", "line_name").distinct()
    current_lines = lookup_join(
        statement_lines(facts, current_mapping), redefined_lines, ["line_name"], "inner"
    )
    proposed_lines = custom_statement_lines(facts, rules)
    join_key = [*LINE_KEY, "mapping_name"]
    change_conditions = {
        "n_gained": "old IS NULL",
        "n_lost": "new IS NULL",
        "n_changed": "new != old",
        "n_same": "new = old",
    }
    counts = (
        proposed_lines.selectExpr(*join_key, "val AS new")
        .join(current_lines.selectExpr(*join_key, "val AS old"), join_key, "full")
        .groupBy("mapping_name", "line_name", "cik")
        .agg(
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in change_conditions.items()
            )
        )
        .groupBy("mapping_name", "line_name")
        .agg(
            *(F.sum(name).alias(name) for name in change_conditions),
            F.expr("count_if(n_gained + n_lost + n_changed > 0) AS n_companies"),
        )
    )
    return redefined_lines.join(counts, ["mapping_name", "line_name"], "left").fillna(0)


def compute_mapping_coverage(
    facts: DataFrame, mapping: LineMapping = DEFAULT_MAPPING
) -> DataFrame:
    """Count, per period type, year and line, the statements that the mapping populates and those using a fallback tag."""
    group_columns = ["period_type", "end_year"]
    company_years = (
        build_line_candidates(facts, mapping)
        .groupBy(*LINE_KEY)
        .agg(F.expr("min(tag_rank) > 0 AS is_fallback"))
        .groupBy("cik", "period_type", F.year("period_end").alias("end_year"))
        .agg(
            F.expr("size(collect_set(period_end)) AS periods"),
            F.expr("collect_list(struct(line_name, is_fallback)) AS cells"),
        )
    )
    return (
        company_years.withColumn("line_name", F.explode(F.lit(mapping.line_names)))
        .withColumn(
            "cells", F.expr("filter(cells, cell -> cell.line_name = line_name)")
        )
        .groupBy(*group_columns, "line_name")
        .agg(
            F.expr("sum(periods) AS n_periods"),
            F.expr("sum(size(cells)) AS n_filled"),
            F.expr("sum(size(cells)) / sum(periods) AS coverage"),
            F.expr("sum(size(array_remove(cells.is_fallback, false))) AS n_fallback"),
            F.expr("count_if(size(cells) = 0) AS n_companies_missing"),
        )
    )


def align_tag_candidates(
    facts: DataFrame, mapping: LineMapping = DEFAULT_MAPPING
) -> DataFrame:
    """Collect the latest value of each of a line's tags into `vals`, in priority order, per line, period and unit.

    `disagree` flags the rows where tag priority masks a conflicting value.
    """
    n_ranks = max(map(len, mapping.tags_by_line.values()))
    values_by_rank_sql = ", ".join(
        f"max(val) FILTER (WHERE tag_rank = {rank})" for rank in range(n_ranks)
    )
    return (
        map_facts_to_lines(latest_per_end(facts, mapping.unit_priority), mapping)
        .groupBy(*LINE_KEY, "unit")
        .agg(
            F.expr(f"array({values_by_rank_sql}) AS vals"),
            F.expr("min(val) != max(val) AS disagree"),
        )
    )


def unmapped_tags(
    facts: DataFrame, mapping: LineMapping = DEFAULT_MAPPING
) -> DataFrame:
    """Return the tags that the mapping does not cover, ranked by the number of companies that use them.

    A tag that is common among companies without a revenue line is probably their revenue tag.
    """
    companies_with_revenue = build_line_candidates(
        facts, mapping.only(["revenue"])
    ).selectExpr("cik", "true AS has_revenue")
    usage_by_company = (
        filter_periodic_facts(
            filter_finite_facts(filter_unmapped_facts(facts, mapping))
        )
        .groupBy("taxonomy", "tag", "cik")
        .agg(
            F.expr("count(DISTINCT period_type, period_end) AS n"),
            F.expr("max(period_end) AS period_end"),
        )
    )
    usage_by_tag = materialize(
        lookup_join(usage_by_company, companies_with_revenue.distinct(), ["cik"])
        .groupBy("taxonomy", "tag")
        .agg(
            F.expr("sum(n) AS n_values"),
            F.expr("count(*) AS n_companies"),
            F.expr("count_if(has_revenue IS NULL) AS n_without_revenue"),
            F.expr("max(period_end) AS last_period_end"),
        )
    )
    ranked_tags = with_count_above(usage_by_tag, [], "n_companies")
    return ranked_tags.selectExpr(
        "* EXCEPT (n_above)", "int(n_above + 1) AS usage_rank"
    )


def find_tag_synonyms(
    facts: DataFrame, mapping: LineMapping = DEFAULT_MAPPING
) -> DataFrame:
    """Find unmapped tags whose values exactly match a statement line, and report their match rate.

    A period has one value per line, so the join fan-out is bounded by the number of lines in the mapping.
    """
    join_key = ["cik", "period_type", "period_end", "unit"]
    lines = (
        statement_lines(facts, mapping)
        .filter("val != 0")
        .selectExpr(*join_key, "line_name", "val AS line_val")
    )
    unmapped_facts = latest_per_end(
        filter_unmapped_facts(facts, mapping), mapping.unit_priority
    )
    return (
        unmapped_facts.join(lines, join_key)
        .groupBy("line_name", "taxonomy", "tag", "cik")
        .agg(F.expr("count(*) AS pairs"), F.expr("count_if(val = line_val) AS equal"))
        .groupBy("line_name", "taxonomy", "tag")
        .agg(
            F.expr("sum(pairs) AS n_pairs"),
            F.expr("sum(equal) AS n_equal"),
            F.expr("count_if(equal > 0) AS n_companies"),
            F.expr("sum(equal) / sum(pairs) AS equal_share"),
        )
        .filter("n_equal > 0")
    )
