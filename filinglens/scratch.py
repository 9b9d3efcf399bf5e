"""Working space in the shared folder that the session names in `spark.checkpoint.dir`.

Intermediate results go there, not to executors' disks, so that they outlive a lost executor.
"""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from filinglens.functions.text import quoted


def get_scratch_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local mode falls back to a temp directory if it is unset."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that every executor can reach"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="filinglens-")
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame, computing it once and truncating its lineage."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def materialize_to_parquet(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write the DataFrame to a new Parquet directory and read it back."""
    rows.write.parquet(path, partitionBy=partition_by)
    return (
        rows.sparkSession.read.schema(rows.schema)
        .parquet(path)
        .select(*map(quoted, rows.columns))
    )
