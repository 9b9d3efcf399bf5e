"""Test that sorts stay balanced across tasks for any Parquet row group layout. All test data is synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filinglens.operators import keyed
from filinglens.plans.catalog import all_queries
from filinglens.storage.inputs import Inputs
from filinglens.storage.sizing import TASK_BYTES_CONF_KEY
from tests.build import (
    arrow,
    document,
    make_fact,
    parse_timestamp,
    assign_fact_ids,
    make_observation,
    write_inputs,
)
from tests.compare import assert_tables_equal, run_sql_definition

QUERIES = all_queries()
FACTS = assign_fact_ids(
    [
        make_fact(
            f"{1980 + n % 41}-03-31",
            n,
            cik=n % 10,
            filed=f"{2022 + n % 3}-05-01",
            accn=f"a{n}",
            unit=unit,
        )
        for n, unit in enumerate(
            ["USD", "USD", "EUR", "USD", "CAD", "USD", "EUR"] * 200
        )
    ]
)

SORTING_QUERIES = [
    "latest_fact_for_period",
    "build_pack",
    "custom_statement_lines",
    "statement_lines",
    "statements_as_of",
    "align_tag_candidates",
    "stream_statement_lines",
]


@pytest.fixture(scope="module")
def one_row_group(spark, tmp_path_factory):
    return write_inputs(
        tmp_path_factory.mktemp("one_row_group"),
        facts=FACTS,
        fact_documents=[
            (cik, cik, parse_timestamp("2024-06-01"), document(make_observation()))
            for cik in range(10)
        ],
        companies=[(cik, f"T{cik}", "Some Inc") for cik in range(10)],
        pack_requests=[
            (cik, parse_timestamp("2024-07-01"), f"T{cik}", "T1,T2")
            for cik in range(10)
        ],
        mapping_files=[("own", ["USD"], [("revenue", [("us-gaap", "Revenues")])])],
    )


@pytest.fixture
def sorted_per_task(monkeypatch) -> list[int]:
    """Return a list that records the row count of each input partition whenever `top_per_key` is called."""
    partition_sizes = []
    original_top_per_key = keyed.top_per_key

    def spy_top_per_key(df: DataFrame, *args):
        partition_sizes.extend(
            size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
        )
        return original_top_per_key(df, *args)

    monkeypatch.setattr(keyed, "top_per_key", spy_top_per_key)
    return partition_sizes


def make_four_task_session(spark: SparkSession, path: Path) -> SparkSession:
    """Create a session whose target task size is a quarter of the given file."""
    session = spark.newSession()
    session.conf.set(TASK_BYTES_CONF_KEY, path.stat().st_size // 4)
    session.conf.set("spark.filinglens.taskRows", len(FACTS) // 4)
    return session


@pytest.mark.parametrize("name", SORTING_QUERIES)
def test_large_row_group_is_sorted_by_multiple_tasks(
    spark, one_row_group, sorted_per_task, name
):
    session = make_four_task_session(spark, Path(one_row_group, "facts.parquet"))
    assert_tables_equal(
        QUERIES[name](session, one_row_group), run_sql_definition(name, one_row_group)
    )
    assert max(sorted_per_task) < len(FACTS) / 3


def test_mixed_row_group_layouts_read_each_row_once_and_keep_filter_pushdown(
    spark, tmp_path
):
    facts_dir = tmp_path / "facts.parquet"
    facts_table = arrow("facts", FACTS)
    facts_dir.mkdir()
    pq.write_table(facts_table, facts_dir / "coarse.parquet")
    pq.write_table(facts_table, facts_dir / "fine.parquet", row_group_size=100)
    pq.write_table(facts_table[:3], facts_dir / "small.parquet")
    pq.write_table(facts_table[:0], facts_dir / "empty.parquet")
    facts_df = Inputs(
        make_four_task_session(spark, facts_dir / "coarse.parquet"), str(tmp_path)
    ).facts
    assert_tables_equal(facts_df, pq.read_table(facts_dir))
    assert (
        facts_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < len(FACTS) / 3
    )
    plan = (
        facts_df.filter("cik = 7")
        .select("val")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("EqualTo(cik,7)") == plan.count("FileScan") and "accn" not in plan


def test_partition_size_does_not_grow_with_mapping_count(
    spark, tmp_path, sorted_per_task
):
    unit_priorities = [["USD"], ["EUR", "USD"], ["CAD"], []] * 3
    lines = [("revenue", [("us-gaap", "Revenues")])]
    # Give all facts the same (null) filing date so that each mapping's unit priority breaks the tie.
    facts = [fact | {"filed": None} for fact in FACTS]
    mappings = [(f"own{n}", units, lines) for n, units in enumerate(unit_priorities)]
    input_dir = write_inputs(tmp_path, facts=facts, mapping_files=mappings)
    assert_tables_equal(
        QUERIES["custom_statement_lines"](spark, input_dir),
        run_sql_definition("custom_statement_lines", input_dir),
    )
    assert max(sorted_per_task) <= len(facts)


def test_stream_resumes_when_row_group_splitting_turns_on_or_off(
    spark, tmp_path, sorted_per_task
):
    input_dir = str(tmp_path / "inputs")
    warehouse_dir = str(tmp_path / "warehouse")
    facts_dir = Path(input_dir, "facts.parquet")
    facts_table = arrow("facts", FACTS)
    facts_dir.mkdir(parents=True)
    for name, batch in {
        "first": facts_table[:20],
        "large": facts_table[20:-20],
        "last": facts_table[-20:],
    }.items():
        pq.write_table(batch, facts_dir / f"{name}.parquet")
        session = (
            make_four_task_session(spark, facts_dir / "large.parquet")
            if name == "large"
            else spark
        )
        assert_tables_equal(
            QUERIES["stream_statement_lines"](session, input_dir, warehouse_dir),
            run_sql_definition("statement_lines", input_dir),
        )
    assert max(sorted_per_task) < len(FACTS) / 3
