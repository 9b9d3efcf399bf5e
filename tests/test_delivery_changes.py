"""Test shuffle behaviour and edge cases of delivery diffs. All documents, including malformed ones, are synthetic."""

import re

import pytest
from pyspark.sql import DataFrame

from filinglens.operators import deliveries, ordered
from filinglens.scratch import materialize
from tests.build import document, frame, parse_timestamp, make_observation
from tests.compare import collect_sorted
from tests.test_scale import physical_plan


def make_delivery(
    delivery_id: int | None, cik: int | None, day: int | None, *observations: tuple
) -> tuple:
    """Build a document row fetched on the given day in June, with one observation per (accession number, value) pair."""
    payload = document(
        *(make_observation(accn=accn, val=val) for accn, val in observations)
    )
    return delivery_id, cik, day and parse_timestamp(f"2024-06-{day:02}"), payload


DELIVERY_HISTORIES = [
    make_delivery(9, 1, 1, ("a", 1), ("a", 2), ("b", 1), (None, None), ("c", None)),
    make_delivery(2, 1, 2, ("a", 1), ("a", 3), (None, None), ("c", 0)),
    (3, 1, parse_timestamp("2024-06-03"), None),
    (4, 1, parse_timestamp("2024-06-04"), '{"facts": {'),
    make_delivery(5, 1, 5, ("a", "no number")),
    make_delivery(6, 1, 6, ("a", 3), ("b", 1)),
    make_delivery(7, 1, 6, ("d", 1)),
    make_delivery(10, None, 1, ("a", 1)),
    make_delivery(11, None, None, ("a", 1), ("b", 1)),
    make_delivery(12, 2, 1),
]
EXPECTED_CHANGES = [
    (2, 1, 9, 0, 1, 1, 2),
    (6, 1, 2, 1, 2, 1, 0),
    (7, 1, 6, 1, 2, 0, 0),
    (9, 1, None, 4, 0, 0, 0),
    (10, None, 11, 0, 1, 0, 1),
    (11, None, None, 2, 0, 0, 0),
]


def run_delivery_changes(spark, documents: list[tuple]) -> DataFrame:
    return deliveries.delivery_changes(frame(spark, "fact_documents", documents))


@pytest.fixture
def materialized(monkeypatch) -> list[DataFrame]:
    """Capture the intermediate DataFrames that `delivery_changes` materializes."""
    captured_dfs = []

    def spy_materialize(df: DataFrame) -> DataFrame:
        captured_dfs.append(df)
        return materialize(df)

    monkeypatch.setattr(deliveries, "materialize", spy_materialize)
    return captured_dfs


@pytest.mark.parametrize("n_copies", [1, 2])
def test_facts_are_shuffled_once_and_never_materialized(spark, materialized, n_copies):
    result = run_delivery_changes(spark, DELIVERY_HISTORIES * n_copies)
    plans = "".join(map(physical_plan, (*materialized, result)))
    assert len(re.findall(r"Exchange hashpartitioning\(.*accn", plans)) == 1
    assert len(re.findall(r"Sort \[.*accn", plans)) == 1
    assert not any("accn" in df.columns for df in materialized)


def test_only_skewed_companies_use_pairwise_comparison(
    spark, materialized, monkeypatch
):
    monkeypatch.setattr(ordered, "CROWDED_ROWS", 3)
    assert (
        collect_sorted(run_delivery_changes(spark, DELIVERY_HISTORIES))
        == EXPECTED_CHANGES
    )
    (pairwise_facts_df,) = (df for df in materialized if "accn" in df.columns)
    assert set(collect_sorted(pairwise_facts_df, "cik")) == {(1,)}


@pytest.mark.parametrize("n_copies", [1, 2])
def test_handles_gaps_duplicates_nulls_and_empty_deliveries(spark, n_copies):
    assert (
        collect_sorted(run_delivery_changes(spark, DELIVERY_HISTORIES * n_copies))
        == EXPECTED_CHANGES
    )


def test_empty_input_returns_no_changes(spark):
    assert collect_sorted(run_delivery_changes(spark, [])) == []


def test_duplicate_delivery_id_combines_facts_from_all_its_documents(spark):
    documents = [
        make_delivery(1, 1, 1, ("a", 1)),
        make_delivery(2, 1, 2, ("b", 1)),
        make_delivery(1, 1, 3, ("b", 1)),
    ]
    assert collect_sorted(run_delivery_changes(spark, documents)) == [
        (1, 1, None, 2, 0, 0, 0),
        (1, 1, 2, 1, 0, 0, 1),
        (2, 1, 1, 0, 1, 0, 1),
    ]


def test_null_delivery_id_contributes_no_facts_and_is_never_a_predecessor(spark):
    documents = [
        make_delivery(1, 1, 1, ("a", 1)),
        make_delivery(None, 1, 2, ("a", 2)),
        make_delivery(3, 1, 3, ("a", 1)),
    ]
    expected = [
        (None, 1, 1, 0, 1, 0, 0),
        (1, 1, None, 1, 0, 0, 0),
        (3, 1, 1, 0, 0, 0, 1),
    ]
    assert collect_sorted(run_delivery_changes(spark, documents)) == expected
