"""Test fact version counts and latest-version selection. All facts are synthetic."""

import math
from itertools import combinations

import pytest

from filinglens.operators.statements import (
    get_latest_per_end_with_counts,
    latest_per_end,
)
from filinglens.sources.mappings import STANDARD_UNITS
from tests.build import make_fact, frame, assign_fact_ids
from tests.compare import collect_sorted
from tests.test_scale import physical_plan

PERIOD_END = "2024-03-31"


def test_versions_are_partially_aggregated_before_single_shuffle(spark):
    plan = physical_plan(
        get_latest_per_end_with_counts(
            frame(
                spark,
                "facts",
                assign_fact_ids([make_fact(PERIOD_END, 1), make_fact(PERIOD_END, 2)]),
            )
        )
    )
    assert plan.count("Exchange ") == 1
    assert "partial_max" in plan.split("Exchange ")[1]


@pytest.mark.parametrize("unit_priority", [STANDARD_UNITS, ("EURO", "shares"), ()])
def test_selects_same_version_with_and_without_counts_for_all_pairs(
    spark, unit_priority
):
    units = [
        "USD",
        "USD/shares",
        "shares",
        "EUR",
        "EURO",
        "EUR\0",
        "eur",
        "€",
        "\uffff",
        "\U0001f4b6",
        "",
        None,
    ]
    field_overrides = [
        {},
        *({"filed": filed} for filed in (None, "1900-01-01", "1899-12-31")),
        *({"accn": accn} for accn in (None, "a2")),
        *({"start": start} for start in ("2023-10-01", "2024-01-01")),
    ]
    versions = [
        make_fact(PERIOD_END, val, unit=unit, **fields)
        for unit in units
        for fields in field_overrides
        for val in (1, -1)
    ]
    paired_rows = [
        version | {"cik": cik}
        for cik, pair in enumerate(combinations(versions, 2))
        for version in pair
    ]
    facts_df = frame(spark, "facts", assign_fact_ids(paired_rows))
    actual_df = get_latest_per_end_with_counts(facts_df, unit_priority)
    expected_df = latest_per_end(facts_df, unit_priority).selectExpr(
        "*", "2 AS n_versions"
    )
    assert collect_sorted(actual_df) == collect_sorted(expected_df, *actual_df.columns)


def test_counts_include_null_keys_and_duplicate_ids_but_exclude_invalid_facts(spark):
    valid_rows = [
        make_fact(PERIOD_END, 1),
        make_fact(PERIOD_END, 2, unit="EUR"),
        make_fact(None, 3, cik=None, taxonomy=None, tag=None),
    ]
    invalid_rows = [
        make_fact(PERIOD_END, None),
        make_fact(PERIOD_END, math.nan),
        make_fact(PERIOD_END, -math.inf),
        make_fact(PERIOD_END, 0, form=None),
    ]
    latest_df = get_latest_per_end_with_counts(
        frame(spark, "facts", assign_fact_ids(valid_rows + invalid_rows) * 2)
    )
    assert collect_sorted(latest_df, "cik", "val", "fact_id", "n_versions") == [
        (None, 3, 3, 2),
        (1, 1, 1, 4),
    ]
    assert (
        collect_sorted(get_latest_per_end_with_counts(frame(spark, "facts", []))) == []
    )


def test_selected_version_preserves_stored_values(spark):
    tied_rows = [
        make_fact(PERIOD_END, 0.0, fact_id=None),
        make_fact(PERIOD_END, 0.0, fact_id=2**63 - 1),
        make_fact(PERIOD_END, -0.0, fact_id=-(2**63)),
    ]
    latest_row = get_latest_per_end_with_counts(
        frame(spark, "facts", tied_rows)
    ).first()
    assert (str(latest_row.val), latest_row.fact_id) == ("-0.0", -(2**63))
