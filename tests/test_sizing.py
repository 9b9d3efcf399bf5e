"""Test that task count, rather than task size, grows with table size. All test data is synthetic."""

from pathlib import Path

import pytest
from pyspark import TaskContext

from filinglens.plans.catalog import all_queries
from filinglens.storage.inputs import Inputs
from tests.build import (
    document,
    make_fact,
    parse_timestamp,
    assign_fact_ids,
    make_observation,
    write_inputs,
)
from tests.compare import assert_tables_equal, run_sql_definition

TASK_BYTES_KEY = "spark.filinglens.taskBytes"

# Pairs of query name and the input table that the query sorts or aggregates.
HEAVY_QUERIES = [
    ("stream_restatement_alerts", "facts"),
    ("dedup_facts", "facts"),
    ("latest_per_end", "facts"),
    ("latest_fact_for_period", "facts"),
    ("delivery_changes", "fact_documents"),
    ("build_pack", "facts"),
    ("custom_statement_lines", "facts"),
    ("statement_lines", "facts"),
    ("statements_as_of", "facts"),
    ("stream_statement_lines", "facts"),
    ("align_tag_candidates", "facts"),
]


@pytest.fixture(scope="module")
def filings(spark, tmp_path_factory):
    # Few facts share a key, so the shuffle is about as large as the table even after map-side deduplication.
    facts = [
        make_fact("2022-03-31", n, cik=n % 1400, filed="2022-05-01", accn=f"a{n}")
        for n in range(1500)
    ]
    payloads = [
        document(*(make_observation(accn=f"a{k}", val=n * k) for k in range(5)))
        for n in range(200)
    ]
    return write_inputs(
        tmp_path_factory.mktemp("filings"),
        facts=assign_fact_ids(facts),
        fact_documents=[
            (n, n % 100, parse_timestamp("2024-06-01"), payload)
            for n, payload in enumerate(payloads)
        ],
        companies=[(cik, f"T{cik}", "Some Inc") for cik in range(20)],
        pack_requests=[
            (cik, parse_timestamp("2024-07-01"), f"T{cik}", "T1,T2")
            for cik in range(20)
        ],
        mapping_files=[("own", ["USD"], [("revenue", [("us-gaap", "Revenues")])])],
    )


@pytest.mark.parametrize(("name", "table"), HEAVY_QUERIES)
def test_scan_and_shuffle_parallelism_scale_with_table_size(
    spark, filings, name, table
):
    session = spark.newSession()
    sc = spark.sparkContext
    n_tasks = 2 * max(sc.defaultParallelism, 8)
    session.conf.set(
        TASK_BYTES_KEY, Path(filings, f"{table}.parquet").stat().st_size // n_tasks
    )
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", 1)
    tracker = sc.statusTracker()

    def get_next_stage_id() -> int:
        return (
            sc.parallelize([0], 1)
            .map(lambda _: TaskContext.get().stageId())
            .collect()[0]
        )

    first_stage_id = get_next_stage_id()
    result = all_queries()[name](session, filings).toArrow()
    stages = filter(
        None, map(tracker.getStageInfo, range(first_stage_id, get_next_stage_id()))
    )
    assert sum(stage.numCompletedTasks >= n_tasks for stage in stages) >= 2
    assert result.num_rows > 0
    assert_tables_equal(result, run_sql_definition(name, filings))


def test_session_conf_is_unchanged_for_small_tables_or_stricter_settings(
    spark, filings
):
    stricter_conf = {
        TASK_BYTES_KEY: "4k",
        "spark.sql.files.maxPartitionBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.shuffle.partitions": "1000",
    }
    for overrides in ({}, stricter_conf):
        session = spark.newSession()
        for key, value in overrides.items():
            session.conf.set(key, value)
        conf_before = session.conf.getAll
        Inputs(session, filings).stream("facts")
        assert session.conf.getAll == conf_before
