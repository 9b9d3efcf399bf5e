"""Test detection of facts sharing a period end within a filing, and its shuffle cost. All facts are synthetic."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinglens.operators.facts import find_fact_key_collisions
from tests.build import make_fact, frame, assign_fact_ids
from tests.compare import collect_sorted

PERIOD_END = "2024-06-30"


@pytest.fixture(scope="module")
def filings(spark) -> DataFrame:
    """Generate 12 quarterly filings of 20 tags for each of 200 companies, in two partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    return session.range(0, 48_000, 1, 2).selectExpr(
        "id DIV 240 AS cik",
        "'us-gaap' AS taxonomy",
        "md5(string(id DIV 12 % 20)) AS tag",
        "'USD' AS unit",
        "add_months(DATE '2020-01-01', int(id % 12 * 3)) AS period_start",
        "add_months(period_start, 3) - 1 AS period_end",
        "format_string('%010d-24-%06d', cik, id % 12) AS accn",
    )


def sum_shuffle_metric(df: DataFrame, metric_name: str) -> int:
    """Execute the query and sum a metric over its shuffle exchanges. The plan must not contain joins."""
    df.collect()
    node = df._jdf.queryExecution().executedPlan()
    total = 0
    while node.children().nonEmpty():
        if node.nodeName() == "Exchange":
            total += node.metrics().apply(metric_name).value()
        node = node.children().head()
    return total


def test_shuffles_fewer_bytes_than_collect_set_grouped_by_natural_key(filings):
    durations = F.expr("collect_set(datediff(period_end, period_start))")
    baseline_df = filings.groupBy(
        "cik", "taxonomy", "tag", "unit", "period_end", "accn"
    ).agg(F.count("*"), durations)
    metric_name = "shuffleBytesWritten"
    assert sum_shuffle_metric(
        find_fact_key_collisions(filings), metric_name
    ) < sum_shuffle_metric(baseline_df, metric_name)


def test_hot_key_is_pre_aggregated_to_one_row_per_task(filings):
    hot_key = {
        "cik": F.lit(1),
        "tag": F.lit("Revenues"),
        "accn": F.lit("a1"),
        "period_end": F.lit(PERIOD_END).cast("date"),
    }
    collisions_df = find_fact_key_collisions(filings.withColumns(hot_key))
    assert sum_shuffle_metric(collisions_df, "shuffleRecordsWritten") == 2
    assert collect_sorted(collisions_df, "n_rows", "n_starts") == [(48_000, 12)]


def test_handles_null_period_starts_null_keys_and_duplicate_ids(spark):
    unique_id_rows = [
        *(
            make_fact(PERIOD_END, None, start=start)
            for start in ("2024-04-01", "2024-04-01", "2024-07-01", None, None)
        ),
        make_fact(PERIOD_END, 1, accn="alone"),
        make_fact(PERIOD_END, 1, accn="alone", unit="usd"),
    ]
    rows_to_duplicate = [
        make_fact(PERIOD_END, 1, accn="instant", fact_id=1),
        make_fact(
            None,
            1,
            start="2024-04-01",
            accn="keyless",
            cik=None,
            taxonomy=None,
            tag=None,
            unit=None,
        ),
        make_fact(PERIOD_END, 1, accn=None),
    ]
    collisions_df = find_fact_key_collisions(
        frame(spark, "facts", assign_fact_ids(unique_id_rows) + rows_to_duplicate * 2)
    )
    assert collect_sorted(
        collisions_df, "accn", "n_rows", "n_starts", "shortest_days", "longest_days"
    ) == [
        ("a1", 5, 3, -1, 90),
        ("instant", 2, 1, None, None),
        ("keyless", 2, 1, None, None),
    ]
    assert collect_sorted(find_fact_key_collisions(frame(spark, "facts", []))) == []
