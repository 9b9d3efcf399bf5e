"""Staging of intermediate tables and files in storage shared by all executors."""

import posixpath
import uuid
from collections.abc import Iterable

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filinglens.scratch import new_scratch_path
from filinglens.sources.files import FileSystemPath

# Broadcast tables of up to this many ids or short entries (about 100 MB) to avoid shuffling document text.
MAX_BROADCAST_ITEMS = 2_000_000

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_to_parquet(
    df: DataFrame, prefix: str, within: str | None = None
) -> DataFrame:
    """Compute the rows once, as Parquet below `spark.checkpoint.dir`, and continue from there.

    The table outlives any executor, so Spark is told that it may release the shuffles behind it.
    One that is needed only for a while goes `within` a `temporary_folder`.
    """
    spark = df.sparkSession
    path = (
        f"{within}/{prefix}-{uuid.uuid4().hex}"
        if within
        else new_scratch_path(spark, prefix)
    )
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, n_items: int) -> DataFrame:
    """Hint a broadcast join if `n_items` is at most `MAX_BROADCAST_ITEMS`, and a sort-merge join otherwise."""
    return F.broadcast(df) if n_items <= MAX_BROADCAST_ITEMS else df.hint("merge")


class SharedFolder:
    """A directory that tasks read and write directly through the Arrow filesystem API."""

    def __init__(self, uri: str):
        self._uri = uri

    def open(self, name: str) -> pa.NativeFile:
        filesystem, root = arrow_fs.FileSystem.from_uri(self._uri)
        return filesystem.open_input_file(posixpath.join(root, name))

    def write(self, name: str, chunks: Iterable[bytes]) -> None:
        """Write to a temporary file and rename it, so a failed or retried task never exposes a partial file."""
        filesystem, root = arrow_fs.FileSystem.from_uri(self._uri)
        temp_path = posixpath.join(root, f".{uuid.uuid4().hex}.draft")
        with filesystem.open_output_stream(temp_path) as stream:
            stream.writelines(chunks)
        filesystem.move(temp_path, posixpath.join(root, name))


def resolve_shared_folder(
    spark: SparkSession, path: str, create: bool = False
) -> SharedFolder:
    """Resolve a path as Spark does and return its `SharedFolder`, optionally creating the directory."""
    location = FileSystemPath(spark, path)
    if create:
        location.make_folder()
    return SharedFolder(location.uri())
