"""Transform raw facts into standardized financial statements.

Facts are labelled with their period type and line in the scan stage, then deduplicated to one fact
per line and period in a single shuffle. This limits each company to one row per line and calendar
day regardless of filing volume, which keeps downstream per-company window partitions bounded.
"""

import json
from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filinglens.functions.text import reverse_sort_key
from filinglens.operators.keyed import deduplicate_by_key
from filinglens.sources.mappings import DEFAULT_MAPPING, STANDARD_UNITS, LineMapping

Forms = Mapping[str, Sequence[str]]

# Annual and quarterly report forms. A fact's period type is determined by its form, not its duration.
PERIOD_FORMS: Forms = {"FY": ("10-K", "20-F", "40-F"), "Q": ("10-Q",)}

LINE_KEY = ("cik", "period_type", "line_name", "period_end")
LINE_COLUMNS = (
    *LINE_KEY,
    "val",
    "tag",
    "unit",
    "period_start",
    "filed",
    "accn",
    "fact_id",
)

# Point-in-time balance lines. All other lines are flows over a period.
BALANCE_LINES = ("cash", "total_debt")

# Order versions of a tag by latest filing. The remaining columns break ties deterministically,
# preferring the shorter duration when a filing has both a three-month and a year-to-date figure.
LATEST_VERSION_ORDER = (
    "coalesce(filed, DATE '1900-01-01') DESC",
    "unit_rank NULLS LAST",
    "accn DESC",
    "period_start DESC",
    "unit",
    "val",
    "fact_id",
)
# When ranking candidates for a line, tag priority takes precedence over filing date.
BEST_CANDIDATE_ORDER = ("tag_rank", *LATEST_VERSION_ORDER)

_TAG_KEY = ("cik", "period_end", "period_type", "taxonomy", "tag")
_MAPPED_LINES_SCHEMA = "array<struct<line_name: string, tag_rank: int>>"


def get_period_forms(period_type: str) -> Forms:
    """Return the forms for a single period type, 'FY' or 'Q'."""
    if period_type not in PERIOD_FORMS:
        raise ValueError(
            f"unknown period type {period_type!r}; choose from {', '.join(PERIOD_FORMS)}"
        )
    return {period_type: PERIOD_FORMS[period_type]}


def with_amendments(forms: Forms = PERIOD_FORMS) -> Forms:
    """Return the given forms plus their amended (`/A`) variants."""
    return {
        period: (*names, *(f"{name}/A" for name in names))
        for period, names in forms.items()
    }


def filter_periodic_facts(facts: DataFrame, forms: Forms = PERIOD_FORMS) -> DataFrame:
    """Keep facts filed on one of the given forms and add `period_type`."""
    form = F.col("form")
    period_type = F.coalesce(
        *(F.when(form.isin(*names), period) for period, names in forms.items())
    )
    return facts.filter(form.isin(*chain(*forms.values()))).withColumn(
        "period_type", period_type
    )


def filter_finite_facts(facts: DataFrame) -> DataFrame:
    """Keep facts whose value is a finite number."""
    return facts.filter("abs(val) < double('inf')")


def with_unit_rank(facts: DataFrame, unit_priority: Column) -> DataFrame:
    """Add `unit_rank`: the unit's 1-based position in `unit_priority`, or null if it is not listed."""
    return facts.withColumn(
        "unit_rank", F.nullifzero(F.array_position(unit_priority, F.col("unit")))
    )


def lookup_mapped_lines(mapping: LineMapping) -> Column:
    """Return the array of (`line_name`, `tag_rank`) structs for a row's taxonomy and tag, or null if unmapped."""
    lines_by_taxonomy: dict[str, dict[str, list[dict]]] = {}
    for line, tags in mapping.tags_by_line.items():
        for rank, (taxonomy, tag) in enumerate(tags):
            lines_by_taxonomy.setdefault(taxonomy, {}).setdefault(tag, []).append(
                {"line_name": line, "tag_rank": rank}
            )
    # Use parallel arrays instead of a map: Spark cannot reuse a shuffle whose plan contains a map literal.
    lines = F.lit(None).cast(_MAPPED_LINES_SCHEMA)
    for taxonomy, lines_by_tag in lines_by_taxonomy.items():
        position = F.array_position(
            _typed_literal(list(lines_by_tag), "array<string>"), F.col("tag")
        ).cast("int")
        matched_lines = F.get(
            _typed_literal(
                list(lines_by_tag.values()), f"array<{_MAPPED_LINES_SCHEMA}>"
            ),
            position - 1,
        )
        lines = F.when(F.col("taxonomy") == taxonomy, matched_lines).otherwise(lines)
    return lines


def map_facts_to_lines(
    facts: DataFrame, mapping: LineMapping = DEFAULT_MAPPING
) -> DataFrame:
    """Explode facts to one row per fact and mapped line. The tag filter is pushed down to the scan."""
    tags = sorted({tag for tags in mapping.tags_by_line.values() for _, tag in tags})
    return facts.filter(F.col("tag").isin(tags)).select(
        "*", F.inline(lookup_mapped_lines(mapping))
    )


def filter_unmapped_facts(
    facts: DataFrame, mapping: LineMapping = DEFAULT_MAPPING
) -> DataFrame:
    """Keep facts that do not map to any line."""
    return facts.filter(lookup_mapped_lines(mapping).isNull())


def build_line_candidates(
    facts: DataFrame,
    mapping: LineMapping = DEFAULT_MAPPING,
    forms: Forms = PERIOD_FORMS,
) -> DataFrame:
    """Return the candidate facts for each line and period, with the ranks used by `BEST_CANDIDATE_ORDER`."""
    mapped_facts = map_facts_to_lines(
        filter_periodic_facts(filter_finite_facts(facts), forms), mapping
    )
    return with_unit_rank(
        mapped_facts, _typed_literal(mapping.unit_priority, "array<string>")
    )


def statement_lines(
    facts: DataFrame,
    mapping: LineMapping = DEFAULT_MAPPING,
    forms: Forms = PERIOD_FORMS,
) -> DataFrame:
    """Select the top-ranked fact per company, line and period, keeping all columns. Values are not summed."""
    return deduplicate_by_key(
        build_line_candidates(facts, mapping, forms), LINE_KEY, BEST_CANDIDATE_ORDER
    )


def pivot_lines(lines: DataFrame, line_names: Sequence[str]) -> DataFrame:
    """Pivot lines into columns, one row per company and period, partitioned by company. Missing values stay null."""
    line, val = F.col("line_name"), F.col("val")
    pivot_columns = [
        F.max(F.when(line == name, val)).alias(name) for name in line_names
    ]
    return (
        lines.repartition("cik")
        .groupBy("cik", "period_type", "period_end")
        .agg(*pivot_columns)
    )


def statement_history(
    facts: DataFrame,
    mapping: LineMapping = DEFAULT_MAPPING,
    forms: Forms = PERIOD_FORMS,
) -> DataFrame:
    """Build standardized annual and quarterly statements for every company, with one column per mapped line."""
    return pivot_lines(statement_lines(facts, mapping, forms), mapping.line_names)


def sort_history(history: DataFrame) -> DataFrame:
    """Sort a `statement_history` within partitions for writing, by period type, company and period end."""
    return history.sortWithinPartitions("period_type", "cik", "period_end")


def latest_per_end(
    facts: DataFrame,
    unit_priority: Sequence[str] = STANDARD_UNITS,
    forms: Forms = PERIOD_FORMS,
) -> DataFrame:
    """Return the latest version per tag and period end, including unmapped tags."""
    return deduplicate_by_key(
        _rank_versions_by_unit(facts, unit_priority, forms),
        _TAG_KEY,
        LATEST_VERSION_ORDER,
    )


def get_latest_per_unit(facts: DataFrame, forms: Forms = PERIOD_FORMS) -> DataFrame:
    """Return the latest version per tag, period end and unit, covering every fact that any mapping could select."""
    return deduplicate_by_key(
        _rank_versions_by_unit(facts, (), forms),
        [*_TAG_KEY, "unit"],
        LATEST_VERSION_ORDER,
    ).drop("unit_rank")


def get_latest_per_end_with_counts(
    facts: DataFrame,
    unit_priority: Sequence[str] = STANDARD_UNITS,
    forms: Forms = PERIOD_FORMS,
) -> DataFrame:
    """Return `latest_per_end` with an `n_versions` count per key, using one scan and one shuffle.

    A single aggregation counts the versions and selects the latest as the max of a struct that sorts in
    reverse `LATEST_VERSION_ORDER`. Partial aggregation means each task shuffles only one row per key.
    """
    version_sort_key = F.struct(
        F.expr("coalesce(filed, DATE '1900-01-01') AS filed"),
        F.expr("-unit_rank AS minus_unit_rank"),
        "accn",
        "period_start",
        F.when(F.col("unit_rank").isNull(), reverse_sort_key(F.col("unit"))).alias(
            "unranked_unit"
        ),
        F.expr("-val AS minus_val"),
        F.expr("~fact_id AS inverted_id"),
        "form",
        F.expr("filed IS NOT NULL AS has_filed"),
        "unit",
    )
    # Rows enter the shuffle sorted by these columns, and compress best with frequently repeated values first.
    group_key = ("tag", "taxonomy", "period_type", "period_end", "cik")
    return (
        _rank_versions_by_unit(facts, unit_priority, forms)
        .groupBy(*group_key)
        .agg(F.count("*").alias("n_versions"), F.max(version_sort_key).alias("newest"))
        .selectExpr(
            *_TAG_KEY,
            "newest.unit",
            "-newest.minus_unit_rank AS unit_rank",
            "newest.accn",
            "newest.period_start",
            "-newest.minus_val AS val",
            "~newest.inverted_id AS fact_id",
            "newest.form",
            "IF(newest.has_filed, newest.filed, NULL) AS filed",
            "n_versions",
        )
    )


def _rank_versions_by_unit(
    facts: DataFrame, unit_priority: Sequence[str], forms: Forms
) -> DataFrame:
    return with_unit_rank(
        filter_periodic_facts(filter_finite_facts(facts), forms),
        _typed_literal(unit_priority, "array<string>"),
    )


def _typed_literal(value: object, schema: str) -> Column:
    """Convert a nested Python value to a single literal with the given schema."""
    return F.from_json(F.lit(json.dumps(value)), schema)
