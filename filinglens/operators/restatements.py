"""Detect restatements: facts that were later reported with a different value."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinglens.operators.keyed import deduplicate_by_key
from filinglens.operators.ordered import with_previous
from filinglens.operators.statements import (
    BEST_CANDIDATE_ORDER,
    LINE_KEY,
    build_line_candidates,
    filter_finite_facts,
    with_amendments,
)
from filinglens.sources.mappings import DEFAULT_MAPPING, LineMapping

# A series contains every reported version of one fact across all filings.
SERIES_KEY = ("cik", "taxonomy", "tag", "unit", "period_start", "period_end")
FILING_ORDER = ("filed", "accn", "fact_id")


def filter_dated_versions(facts: DataFrame) -> DataFrame:
    """Return facts with a finite value and a filing date, regardless of form or tag."""
    return (
        filter_finite_facts(facts)
        .filter("filed IS NOT NULL")
        .select(*SERIES_KEY, *FILING_ORDER, "val")
    )


def restatement_log(facts: DataFrame) -> DataFrame:
    """Return facts whose value differs from the previous version, with the prior value and the change."""
    # Wrap the accession number in a struct so that a null is carried forward rather than skipped.
    versions = filter_dated_versions(facts).withColumn("filing", F.struct("accn"))
    return (
        with_previous(
            versions, SERIES_KEY, FILING_ORDER, "fact_id", "filing", "filed", "val"
        )
        .filter("val != previous_val")
        .selectExpr(
            *SERIES_KEY,
            *FILING_ORDER,
            "val",
            "previous_fact_id AS prior_fact_id",
            "previous_filing.accn AS prior_accn",
            "previous_val AS prior_val",
            "val - prior_val AS val_change",
            "try_divide(val_change, abs(prior_val)) AS relative_change",
            "datediff(filed, previous_filed) AS days_between",
        )
    )


def find_restated_filings(facts: DataFrame) -> DataFrame:
    """Return each fact's filing and `period_end`, with the earlier-dated filing it restates in `restates`.

    Facts without a finite value or a filing date are kept with a null `restates`, so that a single
    pass can both summarize all filings and identify the restated ones.
    """
    versions = facts.selectExpr(
        *SERIES_KEY,
        *FILING_ORDER,
        "form",
        "IF(abs(val) < double('inf') AND filed IS NOT NULL, struct(accn, filed, val), NULL) AS version",
    )
    is_restatement = (
        "version.val != previous_version.val AND filed > previous_version.filed"
    )
    return with_previous(versions, SERIES_KEY, FILING_ORDER, "version").selectExpr(
        "cik",
        "accn",
        "filed",
        "form",
        "period_end",
        f"IF({is_restatement}, previous_version.accn, NULL) AS restates",
    )


def merge_series_endpoints(
    existing_endpoints: DataFrame, versions: DataFrame
) -> DataFrame:
    """Merge new rows from `filter_dated_versions` into the `first` and `last` version of each series.

    `was_restated` indicates whether the first and last values differed before the merge.
    """
    version_struct = f"struct({', '.join(FILING_ORDER)}, val)"
    new_endpoints = versions.selectExpr(
        *SERIES_KEY, f"{version_struct} AS first", f"{version_struct} AS last"
    )
    return (
        new_endpoints.unionByName(existing_endpoints)
        .groupBy(*SERIES_KEY)
        .agg(
            F.expr("min(first) AS first"),
            F.expr("max(last) AS last"),
            F.expr("any(first.val != last.val) AS was_restated"),
        )
    )


def amendment_impact(
    facts: DataFrame, mapping: LineMapping = DEFAULT_MAPPING
) -> DataFrame:
    """Return amended facts that would change or fill a statement value if amendments were included.

    `amended_val` is the value from the amendment and `val` is the current value, if any.
    """
    candidates = build_line_candidates(facts, mapping, with_amendments()).selectExpr(
        "*", "form LIKE '%/A' AS amends"
    )
    best_candidates = deduplicate_by_key(
        candidates, [*LINE_KEY, "amends"], BEST_CANDIDATE_ORDER
    )
    rank_window = f"OVER (PARTITION BY {', '.join(LINE_KEY)} ORDER BY {', '.join(BEST_CANDIDATE_ORDER)})"
    return (
        best_candidates.selectExpr(
            "*",
            f"row_number() {rank_window} AS place",
            f"lead(val) {rank_window} AS standing",
        )
        .filter("amends AND place = 1 AND NOT val <=> standing")
        .selectExpr(
            *LINE_KEY, "standing AS val", "val AS amended_val", "form", "filed", "accn"
        )
    )
