"""Corpus-wide fingerprint lookups, such as document frequency.

Documents are hash-partitioned by id into chunks of a few megabytes, and fingerprints are
range-partitioned into the same number of buckets. Each chunk sends each bucket one request packet of
distinct fingerprints and receives a response packet in the same order. This limits skew: even a
fingerprint found in a third of all documents reaches its bucket only once per chunk. As long as
packets are large, each fingerprint costs about five bytes of shuffle.

Packets shrink as the chunk count grows, so above `MAX_FAN_OUT` chunks they are routed through relays.
With n chunks and buckets, each relay serves sqrt(n) of each and pre-aggregates the records it forwards.
At 100 TB a packet then still holds about a hundred fingerprints, and the most frequent fingerprint
reaches its bucket 5,000 times. Relaying does not change the results.

Within a bucket, fingerprints are identified by 32 bits, so about one in 5,000 collides with another
and shares its result. Callers only use results to rank or generate candidates, which they then verify.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinglens.llm.arrays import mark_group_starts, from_binary, to_binary

CHUNK_BYTES = 4 * 2**20
# Added to each row's text size so that empty texts also count toward the chunk size.
ROW_OVERHEAD_BYTES = 64
# At this many buckets, a chunk's packets hold only about ten fingerprints each.
MAX_FAN_OUT = 2**16

_REQUEST_SCHEMA = "receiver int, sender int, cells binary, records binary"
_RESPONSE_SCHEMA = "receiver int, sender int, answers binary"

# Distinct fingerprints in ascending order, and the chunk's record for each.
LookupRequest = tuple[np.ndarray, np.ndarray]
# Reduces grouped records to one record per group, given the start offset of each group.
MergeFunction = Callable[[np.ndarray, np.ndarray], np.ndarray]


class ChunkedCorpus:
    """A corpus of `doc_id` and `text`, partitioned into a number of chunks that scales with its size.

    Rows with a null id are dropped. Rows with the same id are deduplicated, keeping the maximum text.
    If any id has enough duplicates to fill a chunk, deduplication happens before texts are shuffled.
    All steps of a query reuse a single shuffle of the texts into chunks.
    """

    def __init__(self, docs: DataFrame, chunk_bytes: int = CHUNK_BYTES):
        docs = docs.selectExpr(
            "bigint(doc_id) AS doc_id", "string(text) AS text"
        ).filter("doc_id IS NOT NULL")
        docs, total_bytes = _collapse_skewed_ids(docs, chunk_bytes)
        self._count = max(
            math.ceil(total_bytes / chunk_bytes),
            docs.sparkSession.sparkContext.defaultParallelism,
        )
        self._chunks = docs.selectExpr(
            f"int(pmod(xxhash64(doc_id), {self._count})) AS chunk", "*"
        ).groupBy("chunk")

    def map(
        self, func: Callable[..., pa.Table], schema: str, *responses: DataFrame
    ) -> DataFrame:
        """Apply `func(docs, *answers)` to each chunk and return the resulting rows.

        `docs` has `doc_id`, `text` and `n_rows`, sorted by id. Each element of `answers` holds the
        chunk's bytes from the corresponding DataFrame in `responses`, in request order.
        """
        if not responses:
            return self._chunks.applyInArrow(
                lambda rows: func(_documents(rows)), schema
            )
        tagged_responses = responses[0].withColumn("question", F.lit(0))
        for request_id, response in enumerate(responses[1:], 1):
            tagged_responses = tagged_responses.unionByName(
                response.withColumn("question", F.lit(request_id))
            )
        request_ids = range(len(responses))

        def apply_with_answers(rows: pa.Table, packets: pa.Table) -> pa.Table:
            packets = packets.sort_by("sender")
            answers = [
                packets["answers"].filter(pc.equal(packets["question"], request_id))
                for request_id in request_ids
            ]
            return func(
                _documents(rows), *(from_binary(column)[0] for column in answers)
            )

        return self._chunks.cogroup(tagged_responses.groupBy("receiver")).applyInArrow(
            apply_with_answers, schema
        )

    def ask(
        self,
        build_request: Callable[..., LookupRequest],
        record_dtype: np.dtype,
        merge: MergeFunction,
        *responses: DataFrame,
        finish: Callable[[np.ndarray], np.ndarray] = np.asarray,
    ) -> DataFrame:
        """Look up each chunk's `build_request(docs, *answers)` and return responses for `map` or another `ask`.

        Records from all chunks are merged per fingerprint, and `finish` converts the merged records
        into answers. `merge` must be commutative and associative, as it may be reapplied to its own output.
        """
        cell_width = np.uint64(2**32 // self._count + 1)
        use_relays = self._count > MAX_FAN_OUT
        relay_fan_out = math.isqrt(self._count - 1) + 1

        def send_requests(docs: pa.Table, *answers: np.ndarray) -> pa.Table:
            fingerprints, records = build_request(docs, *answers)
            chunk_id = docs["chunk"][0].as_py()
            cells = fingerprints // cell_width
            records = records.astype(record_dtype, copy=False)
            if use_relays:
                return _packets(
                    chunk_id,
                    chunk_id // relay_fan_out * relay_fan_out
                    + _get_bucket_ids(cells) // relay_fan_out,
                    cells,
                    records,
                )
            return _partition_by_bucket(chunk_id, cells, records)

        def relay_requests(packets: pa.Table) -> pa.Table:
            received = _ReceivedPackets(packets, np.uint64)
            return _partition_by_bucket(
                packets["receiver"][0].as_py(),
                received.distinct_cells(),
                received.merged(record_dtype, merge),
            )

        def handle_requests(packets: pa.Table) -> pa.Table:
            received = _ReceivedPackets(packets, np.uint32)
            return received.replies(finish(received.merged(record_dtype, merge)))

        def relay_responses(packets: pa.Table, response_packets: pa.Table) -> pa.Table:
            received, (answers, _) = _ReceivedPackets(packets, np.uint64), from_binary(
                response_packets.sort_by("sender")["answers"]
            )
            return received.replies(
                answers.view((np.void, len(answers) // len(received.distinct_cells())))
            )

        requests = self.map(send_requests, _REQUEST_SCHEMA, *responses).groupBy(
            "receiver"
        )
        if not use_relays:
            return requests.applyInArrow(handle_requests, _RESPONSE_SCHEMA)
        bucket_responses = (
            requests.applyInArrow(relay_requests, _REQUEST_SCHEMA)
            .groupBy("receiver")
            .applyInArrow(handle_requests, _RESPONSE_SCHEMA)
        )
        return requests.cogroup(bucket_responses.groupBy("receiver")).applyInArrow(
            relay_responses, _RESPONSE_SCHEMA
        )

    def ask_frequencies(
        self, build_request: Callable[[pa.Table], LookupRequest]
    ) -> DataFrame:
        """Sum per-chunk document counts. Each answer is one byte, round(4 * log2(total)), so 0 means one document."""
        return self.ask(
            build_request,
            np.dtype(np.uint32),
            _sum_counts,
            finish=_quantize_frequencies,
        )


class _ReceivedPackets:
    """The packets received by one bucket or relay, with their entries grouped by cell."""

    def __init__(self, packets: pa.Table, cell_dtype: type):
        self._packets = packets
        self._cells, self._cuts = from_binary(packets["cells"], cell_dtype)
        if cell_dtype is np.uint32:
            # Sorting cells packed with their indices is several times faster than argsort.
            indices = np.arange(len(self._cells), dtype=np.uint64)
            sorted_keys = np.sort(
                self._cells.astype(np.uint64) << np.uint64(32) | indices
            )
            self._order = sorted_keys.astype(np.uint32)
            self._is_first = mark_group_starts(sorted_keys >> np.uint64(32))
        else:
            self._order = np.argsort(self._cells)
            self._is_first = mark_group_starts(self._cells[self._order])

    def distinct_cells(self) -> np.ndarray:
        return self._cells[self._order[self._is_first]]

    def merged(self, record_dtype: np.dtype, merge: MergeFunction) -> np.ndarray:
        """Return one merged record per distinct cell."""
        records, _ = from_binary(self._packets["records"], record_dtype)
        return merge(records[self._order], np.flatnonzero(self._is_first))

    def replies(self, answers: np.ndarray) -> pa.Table:
        """Build a response packet for each sender, in request order, from one answer per distinct cell."""
        group_ids = np.empty(len(self._cells), np.int64)
        group_ids[self._order] = np.cumsum(self._is_first) - 1
        routing_columns = {
            "receiver": self._packets["sender"],
            "sender": self._packets["receiver"],
        }
        return pa.table(
            routing_columns | {"answers": to_binary(answers[group_ids], self._cuts)}
        )


def build_postings(
    fingerprints: np.ndarray, doc_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct fingerprints and the distinct (document, fingerprint rank) pairs as two arrays."""
    distinct, ranks = np.unique(fingerprints, return_inverse=True)
    pairs = np.sort(doc_indices << 32 | ranks)
    pairs = pairs[mark_group_starts(pairs)]
    return distinct, pairs >> 32, pairs & 0xFFFFFFFF


def count_document_frequencies(
    fingerprints: np.ndarray, doc_indices: np.ndarray
) -> LookupRequest:
    """Return the distinct fingerprints and the number of documents containing each."""
    distinct, _, ranks = build_postings(fingerprints, doc_indices)
    return distinct, np.bincount(ranks)


def _sum_counts(counts: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.minimum(
        np.add.reduceat(counts, starts, dtype=np.int64), 2**32 - 1
    ).astype(np.uint32)


def _quantize_frequencies(totals: np.ndarray) -> np.ndarray:
    return np.rint(4 * np.log2(totals)).astype(np.uint8)


def _get_bucket_ids(cells: np.ndarray) -> np.ndarray:
    """Extract the bucket id from each cell's high 32 bits. The low 32 bits are the key within that bucket."""
    return (cells >> np.uint64(32)).astype(np.int32)


def _partition_by_bucket(
    sender: int, cells: np.ndarray, records: np.ndarray
) -> pa.Table:
    return _packets(sender, _get_bucket_ids(cells), cells.astype(np.uint32), records)


def _packets(
    sender: int, receivers: np.ndarray, cells: np.ndarray, records: np.ndarray
) -> pa.Table:
    """Build one packet row for each run of consecutive entries with the same receiver."""
    offsets = np.append(np.flatnonzero(mark_group_starts(receivers)), len(cells))
    routing_columns = {
        "receiver": receivers[offsets[:-1]],
        "sender": np.full(len(offsets) - 1, sender, np.int32),
    }
    return pa.table(
        routing_columns
        | {"cells": to_binary(cells, offsets), "records": to_binary(records, offsets)}
    )


def _collapse_skewed_ids(docs: DataFrame, chunk_bytes: int) -> tuple[DataFrame, int]:
    """Deduplicate by id if any id has more than `chunk_bytes` of duplicates.

    Returns the rows, each representing `n_rows` input rows, and an upper bound on their size in bytes.
    """
    row_bytes = F.expr(f"coalesce(octet_length(text), 0) + {ROW_OVERHEAD_BYTES}L")
    bytes_by_id = docs.groupBy("doc_id").agg(
        F.sum(row_bytes).alias("total"), F.max(row_bytes).alias("largest")
    )
    sizes = bytes_by_id.selectExpr(
        "sum(total)", "sum(largest)", "max(total - largest)"
    ).first()
    total_bytes, deduplicated_bytes, max_duplicate_bytes = (size or 0 for size in sizes)
    if max_duplicate_bytes <= chunk_bytes:
        return docs.selectExpr("*", "1L AS n_rows"), total_bytes
    return (
        docs.groupBy("doc_id").agg(
            F.max("text").alias("text"), F.count("*").alias("n_rows")
        ),
        deduplicated_bytes,
    )


def _documents(rows: pa.Table) -> pa.Table:
    """Deduplicate rows by id, in an order that is deterministic across tasks and retries."""
    order = pc.sort_indices(
        rows, [("doc_id", "ascending"), ("text", "descending")]
    ).to_numpy()
    group_starts = np.flatnonzero(mark_group_starts(rows["doc_id"].to_numpy()[order]))
    n_rows = np.add.reduceat(rows["n_rows"].to_numpy()[order], group_starts)
    return (
        rows.drop_columns("n_rows")
        .take(order[group_starts])
        .append_column("n_rows", pa.array(n_rows))
    )
