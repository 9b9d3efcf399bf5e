"""Partition tuning that keeps task sizes bounded as tables grow.

Spark sizes tasks by compressed bytes: up to 128 MB per file split or 64 MB per shuffle partition, with a fixed
partition count. Facts and documents expand to about 40x their on-disk size when a task sorts or groups them.
"""

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filinglens.sources.files import FileSystemPath

TASK_BYTES_CONF_KEY = "spark.filinglens.taskBytes"
DEFAULT_TASK_BYTES = "16m"
TASK_ROWS_CONF_KEY = "spark.filinglens.taskRows"
DEFAULT_TASK_ROWS = "2000000"
# Approximate ratio of shuffle size to Parquet file size for facts.
SHUFFLE_EXPANSION_FACTOR = 4
# Approximate number of contiguous row ranges per slice. Keeps adjacent versions co-located before a shuffle.
RUNS_PER_SLICE = 16

_PARTITION_BYTES_CONF_KEYS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
_INITIAL_PARTITIONS_CONF_KEY = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)


def configure_task_sizes(spark: SparkSession, *paths: str) -> None:
    """Make the session scan and shuffle the tables at these paths in tasks of `spark.filinglens.taskBytes`.

    Spark reads these settings only when a result is computed, so they stay in the session. They are only
    ever tightened, and not at all for tables that fit one task. Adaptive execution merges the partitions
    of smaller shuffles again.
    """
    task_bytes = _get_task_bytes(spark)
    tables = (FileSystemPath(spark, path) for path in paths)
    n_partitions = math.ceil(
        SHUFFLE_EXPANSION_FACTOR
        * sum(table.size() for table in tables if table.exists())
        / task_bytes
    )
    if n_partitions <= 1:
        return
    for conf_key in _PARTITION_BYTES_CONF_KEYS:
        if _parse_byte_size(spark, spark.conf.get(conf_key)) > task_bytes:
            spark.conf.set(conf_key, task_bytes)
    if n_partitions > int(
        spark.conf.get(_INITIAL_PARTITIONS_CONF_KEY, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    ):
        spark.conf.set(_INITIAL_PARTITIONS_CONF_KEY, n_partitions)


def split_large_row_groups(df: DataFrame, path: str) -> DataFrame:
    """Split large row groups across tasks. `df` must be a plain scan of the Parquet table at `path`.

    Spark assigns a whole row group to one task regardless of the split size. When that is at least twice the
    target task size, large files are scanned once per slice and each scan filters to its own rows. Unlike a
    shuffle, whose writer would buffer the row group, this needs no extra memory or disk.
    """
    spark = df.sparkSession
    table = FileSystemPath(spark, path)
    task_bytes = _get_task_bytes(spark)
    if not table.exists() or table.size() < 2 * task_bytes:
        return df
    is_large = F.col("_metadata.file_size") >= 2 * task_bytes
    n_slices, task_rows = (
        spark.read.schema(df.schema)
        .parquet(path)
        .filter(is_large)
        .groupBy(
            "_metadata.file_path", "_metadata.file_size", "_metadata.file_block_start"
        )
        .count()
        .groupBy("file_path", "file_size")
        .agg(
            F.expr("max(count) AS fullest"),
            F.expr(f"sum(count) / file_size * {task_bytes} AS task_rows"),
        )
        .selectExpr(
            "floor(max(fullest / greatest(task_rows, 1)))", "floor(min(task_rows))"
        )
        .first()
    )
    if n_slices is None or n_slices < 2:
        return df
    slice_id = F.expr(
        f"_metadata.row_index DIV {max(task_rows // RUNS_PER_SLICE, 1)} % {n_slices}"
    )
    tagged_df = df.withColumns({"_is_large": is_large, "_turn": slice_id})
    slices = (tagged_df.filter(f"_is_large AND _turn = {i}") for i in range(n_slices))
    return reduce(DataFrame.union, slices, tagged_df.filter("NOT _is_large")).drop(
        "_is_large", "_turn"
    )


def split_large_partitions(batch_df: DataFrame, *key_columns: str) -> DataFrame:
    """A stream's batch, with any partition of more than `spark.filinglens.taskRows` shared among tasks by key.

    Slicing the stream itself would change its number of sources, which a checkpoint does not allow.
    """
    task_rows = int(
        batch_df.sparkSession.conf.get(TASK_ROWS_CONF_KEY, DEFAULT_TASK_ROWS)
    )
    max_partition_rows = (
        batch_df.groupBy(F.spark_partition_id())
        .count()
        .selectExpr("coalesce(max(count), 0)")
        .first()[0]
    )
    n_slices = math.ceil(max_partition_rows / task_rows)
    if n_slices < 2:
        return batch_df
    slice_id = F.pmod(F.xxhash64(*key_columns), F.lit(n_slices))
    return reduce(
        DataFrame.union, (batch_df.filter(slice_id == i) for i in range(n_slices))
    )


def _get_task_bytes(spark: SparkSession) -> int:
    return _parse_byte_size(
        spark, spark.conf.get(TASK_BYTES_CONF_KEY, DEFAULT_TASK_BYTES)
    )


def _parse_byte_size(spark: SparkSession, size: str) -> int:
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(size)
