"""Tests that results are unchanged after repeated worker failures that lose all shuffle files."""

import threading
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark import SparkContext

import corpus_pipeline
from filinglens.llm import queries
from tests.compare import assert_tables_equal

JOBS_BETWEEN_WORKER_FAILURES = 3


def lose_workers(context: SparkContext, done: threading.Event) -> int:
    """Simulate losing the only worker every few jobs until `done` is set, and return the number of failures."""
    scala_context = context._jsc.sc()
    n_failures = 0
    next_failure_job_id = 0
    host = scala_context.env().blockManager().blockManagerId().host()
    while not done.wait(0.01):
        if (
            job_id := max(context.statusTracker().getActiveJobsIds(), default=-1)
        ) >= next_failure_job_id:
            scala_context.dagScheduler().workerRemoved(
                "worker", host, "lost for the test"
            )
            n_failures = n_failures + 1
            next_failure_job_id = job_id + JOBS_BETWEEN_WORKER_FAILURES
    return n_failures


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.wavelet_shards,
        queries.page_languages,
        queries.embedding_classes,
    ],
)
def test_recomputing_lost_shuffle_files_gives_same_result(spark, small_sample, query):
    expected = query(spark, small_sample).toArrow()
    done = threading.Event()
    with ThreadPoolExecutor(1) as pool:
        failure_count_future = pool.submit(lose_workers, spark.sparkContext, done)
        try:
            actual = query(spark, small_sample).toArrow()
        finally:
            done.set()
    assert failure_count_future.result() > 1 and expected.num_rows > 0
    assert_tables_equal(actual, expected)
