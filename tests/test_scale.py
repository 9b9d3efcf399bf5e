"""Use small inputs to test the query plan properties needed for large, skewed tables."""

import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinglens.operators import keyed, ordered
from filinglens.plans.catalog import all_queries
from filinglens.sources.files import spread
from filinglens.storage.inputs import Inputs
from filinglens.storage.tables import KeyedTable
from tests.build import parse_timestamp, write_inputs
from tests.compare import assert_tables_equal

QUERIES = all_queries()

# Queries that switch strategy when a key is skewed or a table is too large for an IN filter or a broadcast join.
SIZE_DEPENDENT_QUERIES = [
    "build_pack",
    "ingest_universe",
    "comps_as_requested",
    "ticker_history",
    "delivery_changes",
    "restatement_log",
    "annual_rankings",
    "unmapped_tags",
    "custom_statement_lines",
    "lbo_scenario_grid",
    "facts_for_tag",
    "multiples_backtest",
    "stream_sync_tickers",
]


def physical_plan(result: DataFrame, after_running: bool = False) -> str:
    if after_running:
        result.collect()
    return (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture(scope="module")
def large(spark):
    """Return a session that simulates large tables: no auto-broadcast, no coalescing and low skew thresholds."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", 2)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    session.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    return session


@pytest.fixture(scope="module")
def results_beyond_all_limits(large, odd):
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        patch.setattr(ordered, "CROWDED_ROWS", 3)
        patch.setattr(keyed, "MAX_LISTED_COMPANIES", 2)
        patch.setattr(keyed, "MAX_BROADCAST_COMPANIES", 2)
        patch.setattr(keyed, "MAX_BROADCAST_SETTINGS", 2)
        return {
            name: pool.submit(lambda query: query(large, odd).toArrow(), QUERIES[name])
            for name in SIZE_DEPENDENT_QUERIES
        }


@pytest.mark.parametrize(
    ("n_wanted", "means"),
    [(2, "In(cik"), (4, "BroadcastHashJoin"), (6, "SortMergeJoin")],
)
def test_company_filter_uses_cheapest_safe_strategy(
    large, odd, monkeypatch, n_wanted, means
):
    monkeypatch.setattr(keyed, "MAX_LISTED_COMPANIES", 2)
    monkeypatch.setattr(keyed, "MAX_BROADCAST_COMPANIES", 4)
    facts_df = Inputs(large, odd).facts
    filtered_df = keyed.Wanted.among(large.range(1, n_wanted + 1).toDF("cik")).only(
        facts_df
    )
    assert means in physical_plan(filtered_df)
    assert_tables_equal(filtered_df, facts_df.filter(f"cik <= {n_wanted}"))


def test_only_small_inputs_are_repartitioned_to_default_parallelism(large):
    assert (
        spread(large.range(0, 100, 1, 1)).rdd.getNumPartitions()
        == large.sparkContext.defaultParallelism
    )
    assert "Exchange" not in physical_plan(spread(large.range(10**12)))


def make_skewed_df(spark) -> DataFrame:
    """Create a DataFrame in which a third of the rows have key 0."""
    ids_df = spark.range(0, 450_000, 1, 8)
    return ids_df.selectExpr(
        "IF(pmod(id, 3) = 0, 0, id DIV 10) AS key", "xxhash64(id) AS position"
    )


def test_skewed_window_partition_is_split_across_tasks(large):
    result = ordered.with_previous(
        make_skewed_df(large), ["key"], ["position"], "position"
    )
    partition_counts = (
        result.filter("key = 0")
        .groupBy(F.spark_partition_id())
        .agg(F.count("previous_position").alias("n"))
    )
    assert partition_counts.agg(F.max("n") / F.sum("n")).first()[0] < 0.25
    expected = make_skewed_df(large).selectExpr(
        "*", "lag(position) OVER (PARTITION BY key ORDER BY position)"
    )
    assert expected.exceptAll(result).isEmpty()


def test_skew_join_applies_between_aggregations_on_join_key(large):
    key_counts = make_skewed_df(large).groupBy("key").count()
    result = (
        keyed.lookup_join(make_skewed_df(large), key_counts, ["key"])
        .groupBy("key")
        .agg(F.max("position"), F.max("count"))
    )
    assert "skew=true" in physical_plan(
        result.filter("`max(count)` > 100"), after_running=True
    )


def test_statement_lines_push_down_filters_and_deduplicate_before_single_shuffle(
    large, small_sample
):
    plan = physical_plan(QUERIES["statement_lines"](large, small_sample))
    _, before_shuffle = plan.split("Exchange ")
    assert re.search(r"WindowGroupLimit .* Partial", before_shuffle)
    pushed_filters, read_schema = re.search(
        r"PushedFilters: (.*), ReadSchema: (.*)", plan
    ).groups()
    assert "In(tag" in pushed_filters and "In(form" in pushed_filters
    assert "frame" not in read_schema


@pytest.mark.parametrize(
    ("name", "n_scans"),
    [
        ("comps_display", 1),
        ("dcf_sensitivity", 1),
        ("align_tag_candidates", 1),
        ("amendment_impact", 1),
        ("latest_per_end", 1),
        ("filing_summary", 1),
        ("calendarized_statements", 1),
        ("comps_by_source", 1),
        ("kpi_history", 2),
    ],
)
def test_plan_avoids_extra_fact_scans_python_udfs_and_cross_joins(
    large, small_sample, name, n_scans
):
    plan = physical_plan(QUERIES[name](large, small_sample), after_running=True)
    assert plan.count("/facts.parquet") == n_scans
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


def test_small_request_set_pushes_cik_filter_down_to_facts_scan(large, example):
    def get_pushed_filters(name: str) -> str:
        return re.search(
            r"/facts.parquet.*PushedFilters: (.*)",
            physical_plan(QUERIES[name](large, example)),
        )[1]

    assert "In(cik, [1,2,3])" in get_pushed_filters("comps_display")
    assert "EqualTo(cik,1)" in get_pushed_filters("lbo_model")
    assert "Revenues" not in get_pushed_filters("lbo_model")


def test_facts_for_tag_avoids_shuffle_for_small_target_set(large, small_sample):
    assert "Exchange hashpartitioning" not in physical_plan(
        QUERIES["facts_for_tag"](large, small_sample)
    )


def test_micro_batch_uses_skew_join_for_hot_peer_ticker(large, tmp_path, monkeypatch):
    plans, original_upsert = {}, KeyedTable.upsert

    def spy_upsert(table: KeyedTable, df: DataFrame, **kwargs):
        plans[Path(table.path).name] = physical_plan(df, after_running=True)
        return original_upsert(table, df, **kwargs)

    monkeypatch.setattr(KeyedTable, "upsert", spy_upsert)
    companies = [(cik, f"T{cik}", "Some Inc") for cik in range(20_000)]
    requests = [
        (cik, parse_timestamp("2024-01-01"), ticker, f"HOT,{ticker}")
        for cik, ticker, _ in companies
    ]
    QUERIES["stream_pack_requests"](
        large, write_inputs(tmp_path, companies=companies, pack_requests=requests)
    )
    assert "skew=true" in plans["target_comps"]


@pytest.mark.parametrize(
    "name", ["flatten_company_facts", "delivery_audit", "read_ticker_directory"]
)
def test_payload_is_parsed_once(large, small_sample, name):
    assert (
        len(
            re.findall(
                r"concat\(\{\"sealed\":",
                physical_plan(QUERIES[name](large, small_sample)),
            )
        )
        == 1
    )
