"""Storage for a tokenized corpus as a directory of self-indexing wavelet-matrix shards.

Each shard supports bulk document reads, random access by position, and counting and locating any
token; see `wavelet` for the file format. The `manifest` Parquet table is written last and lists each
shard's `file_name`, `n_docs`, `n_tokens` and `start` (the total token count of all preceding shards).
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from filinglens.llm.arrays import Batches, split_text_batches, to_binary
from filinglens.llm.prefix_scan import exclusive_prefix_scan
from filinglens.llm.staging import resolve_shared_folder, checkpoint_to_parquet
from filinglens.llm.tokenizing import BATCH_BYTES, BroadcastTokenizer
from filinglens.llm.wavelet import ShardReader, encode_shard
from filinglens.operators.keyed import lookup_join
from filinglens.sources.files import FileSystemPath

SHARD_TOKENS = 2**21
SHARDS_PER_TASK = 4

_DocumentBatch = tuple[np.ndarray, pa.Array, np.ndarray]


def write_shards(
    docs_df: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> "TokenShards":
    """Tokenize each `text`, append `end_id`, and write shards in `doc_id` order to a new or empty directory.

    A shard is closed at the first document boundary at or after `shard_tokens`. Null or empty text
    encodes to just `end_id`. Rows are not deduplicated: null ids sort first, and rows with the same id
    are ordered by a hash of their text.
    """
    spark = docs_df.sparkSession
    if FileSystemPath(spark, folder).names():
        raise FileExistsError(f"{folder} is not empty")
    shard_dir = resolve_shared_folder(spark, folder, create=True)
    tokenizer = BroadcastTokenizer(spark, tokenizer_path)

    def encode(batches: Batches) -> Iterator[_DocumentBatch]:
        for batch in split_text_batches(batches, BATCH_BYTES):
            ids, offsets = tokenizer.encode(batch["text"], end_id)
            yield ids, batch["doc_id"], np.diff(offsets)

    def write_partition(batches: Batches) -> Batches:
        partition_id = TaskContext.get().partitionId()
        for shard_index, (ids, doc_ids, lengths) in enumerate(
            _group_into_shards(encode(batches), shard_tokens)
        ):
            name = f"shard-{partition_id:06d}-{shard_index:05d}.wm"
            shard_dir.write(name, encode_shard(ids, doc_ids, lengths))
            entry = {
                "part": partition_id,
                "number": shard_index,
                "file_name": name,
                "n_docs": len(lengths),
                "n_tokens": len(ids),
            }
            yield pa.RecordBatch.from_pylist([entry])

    # Avoid skewed range partitions: the text hash splits null or hot ids, and the source partition id
    # splits heavily duplicated rows.
    sort_keys = ["doc_id", "text_hash", "origin"]
    shards_df = (
        docs_df.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")
        .selectExpr(
            "*", "xxhash64(text) AS text_hash", "spark_partition_id() AS origin"
        )
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
        .mapInArrow(
            write_partition,
            "part bigint, number bigint, file_name string, n_docs bigint, n_tokens bigint",
        )
    )
    manifest_df = exclusive_prefix_scan(
        checkpoint_to_parquet(shards_df, "shard-list"),
        [],
        "part",
        "number",
        n_tokens="sum",
    )
    manifest_df = manifest_df.selectExpr(
        "file_name", "n_docs", "n_tokens", "n_tokens_before AS start"
    )
    manifest_df.write.parquet(f"{folder}/manifest")
    return TokenShards(spark, folder)


class TokenShards:
    """Reader for the output of `write_shards`. Positions are token offsets from the start of the corpus."""

    def __init__(self, spark: SparkSession, folder: str):
        self.manifest = spark.read.parquet(f"{folder}/manifest")
        self._files = resolve_shared_folder(spark, folder)

    def documents(self) -> DataFrame:
        """Return each document's `doc_id`, `start` position, `n_tokens` and `ids` (little-endian uint32)."""

        def read_documents(shard: ShardReader, start: int) -> dict:
            return {
                "doc_id": shard.doc_ids,
                "start": start + shard.offsets[:-1],
                "n_tokens": np.diff(shard.offsets),
                "ids": to_binary(shard.tokens(), shard.offsets),
            }

        return self._map_shards(
            read_documents, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        )

    def counts(self, tokens: Sequence[int]) -> DataFrame:
        """Return `n_occurrences` for each `token`, using two rank queries per shard and bit plane.

        The result is empty if there are no shards.
        """
        tokens = np.unique(np.array(tokens, np.int64))

        def count_tokens(shard: ShardReader, _: int) -> dict:
            return {
                "token": tokens,
                "n": np.array([shard.count(token) for token in tokens], np.int64),
            }

        shard_counts_df = self._map_shards(count_tokens, "token bigint, n bigint")
        return shard_counts_df.groupBy("token").sum("n").toDF("token", "n_occurrences")

    def occurrences(self, token: int) -> DataFrame:
        """Return the corpus `position`, `doc_id` and in-document `offset` of each occurrence of the token."""

        def find_occurrences(shard: ShardReader, start: int) -> dict:
            hits = shard.occurrences(token)
            doc_idx = np.searchsorted(shard.offsets, hits, "right") - 1
            return {
                "position": start + hits,
                "doc_id": shard.doc_ids.take(doc_idx),
                "offset": hits - shard.offsets[doc_idx],
            }

        return self._map_shards(
            find_occurrences, "position bigint, doc_id bigint, offset bigint"
        )

    def tokens_at(self, positions_df: DataFrame) -> DataFrame:
        """Look up the `token` at each row's `position`. Null and out-of-range positions are dropped."""
        shard_dir = self._files

        def lookup_tokens(batches: Batches) -> Batches:
            for batch in batches:
                for name in batch["file_name"].unique():
                    rows = batch.filter(pc.equal(batch["file_name"], name))
                    with shard_dir.open(name.as_py()) as file:
                        tokens = ShardReader(file).access(
                            rows["position"].to_numpy() - rows["start"].to_numpy()
                        )
                    yield pa.record_batch(
                        {"position": rows["position"], "token": tokens.astype(np.int64)}
                    )

        regions_expr = f"sequence(start DIV {SHARD_TOKENS}, (start + n_tokens - 1) DIV {SHARD_TOKENS})"
        shards_df = self.manifest.selectExpr("*", f"explode({regions_expr}) AS region")
        queries_df = positions_df.selectExpr(
            "bigint(position) AS position", f"position DIV {SHARD_TOKENS} AS region"
        )
        return (
            lookup_join(queries_df, shards_df, ["region"], "inner")
            .filter("position >= start AND position < start + n_tokens")
            .select("position", "file_name", "start")
            .sortWithinPartitions("position")
            .mapInArrow(lookup_tokens, "position bigint, token bigint")
        )

    def _map_shards(
        self, func: Callable[[ShardReader, int], dict], schema: str
    ) -> DataFrame:
        shard_dir = self._files

        def process_partition(batches: Batches) -> Batches:
            for batch in batches:
                for entry in batch.to_pylist():
                    with shard_dir.open(entry["file_name"]) as file:
                        yield pa.record_batch(func(ShardReader(file), entry["start"]))

        parallelism = self.manifest.sparkSession.sparkContext.defaultParallelism
        n_tasks = max(parallelism, self.manifest.count() // SHARDS_PER_TASK)
        return self.manifest.repartition(n_tasks).mapInArrow(process_partition, schema)


def _group_into_shards(
    batches: Iterable[_DocumentBatch], shard_tokens: int
) -> Iterator[_DocumentBatch]:
    """Regroup batches of token ids, document ids and lengths into shards."""
    pending, remaining = [], shard_tokens
    for ids, doc_ids, lengths in batches:
        while len(lengths):
            n_docs = int(np.searchsorted(np.cumsum(lengths), remaining)) + 1
            n_tokens = int(lengths[:n_docs].sum())
            pending.append((ids[:n_tokens], doc_ids[:n_docs], lengths[:n_docs]))
            ids = ids[n_tokens:]
            doc_ids = doc_ids[n_docs:]
            lengths = lengths[n_docs:]
            remaining = remaining - n_tokens
            if remaining <= 0:
                yield _concat_document_batches(pending)
                pending, remaining = [], shard_tokens
    if pending:
        yield _concat_document_batches(pending)


def _concat_document_batches(batches: list[_DocumentBatch]) -> _DocumentBatch:
    ids, doc_ids, lengths = zip(*batches)
    return np.concatenate(ids), pa.concat_arrays(doc_ids), np.concatenate(lengths)
