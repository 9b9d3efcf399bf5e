"""SparkSession setup tuned for these jobs. The jobs also run on any other session."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Tables can be heavily skewed toward one filer or ticker, so splitting skewed partitions is worth a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A document can be several megabytes, and a scan holds a full batch of rows in memory.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(extra_conf: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession. `extra_conf` extends and overrides `DEFAULT_SPARK_CONF`."""
    return (
        SparkSession.builder.appName("filinglens")
        .config(map={**DEFAULT_SPARK_CONF, **(extra_conf or {})})
        .getOrCreate()
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run independent steps in threads so their Spark jobs overlap, and return the results in order."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
