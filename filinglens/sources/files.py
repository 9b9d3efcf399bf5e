"""Read and write individually named text files on the executors.

Spark's writers generate their own file names, but users and downstream programs expect one file
per company with a predictable name. Tasks access the files through PyArrow file systems. The task
functions are self-contained, so this package does not need to be installed on the executors.
"""

import itertools
import posixpath
import re
import time
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filinglens.scratch import materialize, new_scratch_path

Batches = Iterator[pa.RecordBatch]

# Spark's default minimum split size for a scan task.
MIN_SCAN_SPLIT_BYTES = 4 * 2**20

# Per-task limits on concurrent file system requests and on files read per batch.
PARALLEL_REQUESTS = 8
FILES_PER_BATCH = 64
# Backoff delays for retrying a directory write after an I/O error.
RETRY_DELAYS_SECONDS = (0.1, 1.0)

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


class FileSystemPath:
    """A path accessed through the Hadoop file system that Spark is configured to use for it."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return the names of the directory's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        ]

    def size(self) -> int:
        """Return the total size in bytes of all files at or under the path."""
        return self._files.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def touch(self) -> None:
        """Create an empty file, failing if it already exists."""
        self._files.create(self._path, False).close()

    def uri(self) -> str:
        """Return a resolved, Arrow-compatible URI, since Arrow is unaware of Spark's default file system and mounts."""
        qualified_path = (
            self._files.resolvePath(self._path)
            if self.exists()
            else self._files.makeQualified(self._path)
        )
        return re.sub(r"\As3[an]:", "s3:", qualified_path.toUri().toASCIIString())


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Create a temporary directory in the shared scratch space and delete it recursively on exit."""
    temp_dir = new_scratch_path(spark, "temporary")
    fs_path = FileSystemPath(spark, temp_dir)
    fs_path.make_folder()
    try:
        yield temp_dir
    finally:
        fs_path._files.delete(fs_path._path, True)


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small but expensive-to-process input across all cores. Large or streaming inputs are unchanged."""
    if df.isStreaming:
        return df
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    # Use the optimizer's size estimate, since counting partitions would execute any shuffle in the plan.
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        df.repartition(num_cores)
        if estimated_bytes < num_cores * MIN_SCAN_SPLIT_BYTES
        else df
    )


def write_files(files: DataFrame, base_dir: str, keep_going: bool = False) -> DataFrame:
    """Write each row's `text` as UTF-8 to `file_name` under `base_dir` and return the rows without `text`.

    Each file is written to a temp path and renamed, so a retried task never exposes a partial file. An
    existing file is never overwritten, and is an error unless its content is identical. Errors fail the
    task so Spark can retry it, unless `keep_going` is set, which records them in the `error` column instead.
    """
    store_cls = _make_connector_class(files.sparkSession, base_dir)

    def write_partition(batches: Batches) -> Batches:
        store = store_cls()

        def write_file(name: str, text: pa.Scalar) -> str | None:
            try:
                if not store.exists(name):
                    store.create(name, text.as_buffer())
                elif store.read(name) != text.as_buffer().to_pybytes():
                    raise FileExistsError(f"{name} exists with other content")
            except OSError as error:
                if not keep_going:
                    raise
                return str(error)
            return None

        with ThreadPoolExecutor(PARALLEL_REQUESTS) as pool:
            for batch in batches:
                errors = list(
                    pool.map(write_file, batch["file_name"].to_pylist(), batch["text"])
                )
                yield batch.drop_columns("text").append_column(
                    "error", pa.array(errors, batch["text"].type)
                )

    output_template = files.drop("text").withColumn("error", F.lit(None).cast("string"))
    return materialize(files.mapInArrow(write_partition, output_template.schema))


def write_folders(bundles: DataFrame, base_dir: str) -> DataFrame:
    """Lazily write each row's `files`, a map of file name to text, to its `folder` under `base_dir`.

    If the directory is partially written, only the missing files are added. If any file has conflicting
    content, the directory is left unchanged and the first non-conflicting one of `folder.1`, `folder.2`, etc.
    is used. Return the rows without `files`, with the `folder` used, or the `error` if all retries failed.
    """
    store_cls = _make_connector_class(bundles.sparkSession, base_dir)

    def write_partition(batches: Batches) -> Batches:
        store = store_cls()

        def try_write_missing_files(folder: str, files: dict[str, bytes]) -> bool:
            existing_names = store.names(folder)
            if any(
                store.read(f"{folder}/{name}") != files[name]
                for name in existing_names & files.keys()
            ):
                return False
            for name in files.keys() - existing_names:
                store.create(f"{folder}/{name}", files[name])
            return True

        def write_bundle(target_dir: str, texts: pa.Scalar) -> dict[str, str]:
            files = {name: text.encode() for name, text in texts.as_py()}
            for delay in (*RETRY_DELAYS_SECONDS, 0):
                try:
                    candidates = itertools.chain(
                        [target_dir],
                        (f"{target_dir}.{suffix}" for suffix in itertools.count(1)),
                    )
                    return {
                        "folder": next(
                            folder
                            for folder in candidates
                            if try_write_missing_files(folder, files)
                        )
                    }
                except OSError as error:
                    failure = {"error": str(error)}
                    time.sleep(delay)
            return failure

        with ThreadPoolExecutor(PARALLEL_REQUESTS) as pool:
            for batch in batches:
                results = list(
                    pool.map(write_bundle, batch["folder"].to_pylist(), batch["files"])
                )
                output_batch = batch.drop_columns(["folder", "files"])
                for name in ("folder", "error"):
                    column = pa.array(
                        [result.get(name) for result in results], batch["folder"].type
                    )
                    output_batch = output_batch.append_column(name, column)
                yield output_batch

    output_template = bundles.drop("folder", "files").selectExpr(
        "*", "string(NULL) AS folder", "string(NULL) AS error"
    )
    return bundles.mapInArrow(write_partition, output_template.schema)


def read_files(files: DataFrame, base_dir: str) -> DataFrame:
    """Add a `text` column with the content of each row's `file_name` under `base_dir`, or null if it is missing.

    File names come from the DataFrame, which avoids listing a directory of millions of files.
    """
    store_cls = _make_connector_class(files.sparkSession, base_dir, create=False)

    def read_partition(batches: Batches) -> Batches:
        store = store_cls()

        def read_text(name: str | None) -> str | None:
            content = store.read(name) if name else None
            return (
                None if content is None else content.decode("utf-8", errors="replace")
            )

        with ThreadPoolExecutor(PARALLEL_REQUESTS) as pool:
            for batch in batches:
                for offset in range(0, len(batch), FILES_PER_BATCH):
                    chunk = batch.slice(offset, FILES_PER_BATCH)
                    texts = list(pool.map(read_text, chunk["file_name"].to_pylist()))
                    yield chunk.append_column(
                        "text", pa.array(texts, chunk["file_name"].type)
                    )

    return files.mapInArrow(
        read_partition, files.withColumn("text", F.lit(None).cast("string")).schema
    )


def _make_connector_class(
    spark: SparkSession, base_dir: str, create: bool = True
) -> type:
    """Return a class for accessing files under `base_dir`. It is defined locally so it is serialized with the task."""
    fs_path = FileSystemPath(spark, base_dir)
    if create:
        fs_path.make_folder()
    uri = fs_path.uri()

    class FileStore:
        def __init__(self):
            self._system, self._root = arrow_fs.FileSystem.from_uri(uri)
            self._made = {self._root}

        def exists(self, name: str) -> bool:
            return self._system.get_file_info(posixpath.join(self._root, name)).is_file

        def names(self, subdir: str) -> set[str]:
            selector = arrow_fs.FileSelector(
                posixpath.join(self._root, subdir), allow_not_found=True
            )
            return {entry.base_name for entry in self._system.get_file_info(selector)}

        def read(self, name: str) -> bytes | None:
            try:
                with self._system.open_input_stream(
                    posixpath.join(self._root, name), compression=None
                ) as stream:
                    return stream.read()
            except FileNotFoundError:
                return None

        def create(self, name: str, content: bytes | pa.Buffer) -> None:
            path = posixpath.join(self._root, name)
            parent = posixpath.dirname(path)
            if parent not in self._made:
                self._system.create_dir(parent)
                self._made.add(parent)
            temp_path = posixpath.join(parent, f".{uuid.uuid4().hex}.part")
            with self._system.open_output_stream(temp_path) as stream:
                stream.write(content)
            self._system.move(temp_path, path)

    return FileStore


def read_downloads(
    spark: SparkSession, path: str, as_stream: bool = False
) -> DataFrame:
    """Read each file at or under `path` as one row of `download_id`, `file_name`, `fetched_at` and `payload`.

    `fetched_at` is the file's modification time, and downloading it again produces a new ID. Streaming reads
    skip empty files and process each path only once, so a repeat download must go in a new subdirectory.
    """
    reader = spark.readStream if as_stream else spark.read
    files = (
        reader.load(path, "binaryFile", BINARY_FILE_SCHEMA, recursiveFileLookup=True)
        .filter("length > 0")
        .selectExpr(
            "_metadata.file_name",
            "modificationTime AS modified",
            "string(content) AS payload",
        )
    )
    if not as_stream:
        files = files.unionByName(_list_empty_files(spark, path))
    return files.selectExpr(
        "xxhash64(file_name, modified) AS download_id",
        "file_name",
        "timestampadd(MICROSECOND, unix_micros(modified), TIMESTAMP_NTZ '1970-01-01') AS fetched_at",
        "payload",
    )


def _list_empty_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """List zero-byte files, which Spark's readers skip, so that empty downloads are still reported.

    The tree is traversed breadth-first, with each level's directories distributed across tasks.
    """
    uri = FileSystemPath(spark, base_dir).uri()
    schema = "path string, file_name string, millis bigint, is_folder boolean"

    def list_directories(batches: Batches) -> Batches:
        filesystem, root = arrow_fs.FileSystem.from_uri(uri)
        for path in (
            path or root for batch in batches for path in batch["path"].to_pylist()
        ):
            if filesystem.get_file_info(path).is_file:
                continue
            children = [
                (
                    entry.path,
                    entry.base_name,
                    (entry.mtime_ns or 0) // 1_000_000,
                    not entry.is_file,
                )
                for entry in filesystem.get_file_info(arrow_fs.FileSelector(path))
                if not (entry.is_file and entry.size)
                and not entry.base_name.startswith((".", "_"))
            ]
            if children:
                yield pa.record_batch(
                    dict(
                        zip(
                            ("path", "file_name", "millis", "is_folder"), zip(*children)
                        )
                    )
                )

    entries = level = spark.createDataFrame([(None, None, None, True)], schema)
    while not (directories := level.filter("is_folder")).isEmpty():
        level = materialize(
            directories.repartition(spark.sparkContext.defaultParallelism).mapInArrow(
                list_directories, schema
            )
        )
        entries = entries.unionByName(level)
    empty_files = entries.filter("NOT is_folder")
    return empty_files.selectExpr(
        "file_name", "timestamp_millis(millis) AS modified", "'' AS payload"
    )
