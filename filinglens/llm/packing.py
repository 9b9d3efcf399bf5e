"""Best-fit packing of documents into training sequences (Ding et al., 2024).

Only documents longer than a sequence are split. Pieces are packed best-fit decreasing: longest
first, each into the open sequence with the least remaining capacity that fits it. A segment tree
over the remaining capacities finds that sequence in logarithmic time. Pieces are hash-partitioned
into groups of bounded size, which are packed independently using only the piece lengths; each group
has the same length distribution as the corpus.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinglens.functions.text import quoted
from filinglens.llm.arrays import (
    Batches,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    split_text_batches,
    to_binary,
)
from filinglens.llm.staging import checkpoint_to_parquet
from filinglens.llm.tokenizing import BroadcastTokenizer

SEQUENCE_TOKENS = 2048
PIECES_PER_GROUP = 200_000
# Packing runs last in a pipeline, when executor heaps are full, so trade some tokenization speed for half the memory.
BATCH_BYTES = 5 * 2**20
WORD_CACHE_SIZE = 300_000


def tokenize_into_pieces(
    docs_df: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenize each `text`, append `eos_id`, and split into pieces of `capacity` tokens; the last may be shorter.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length` and `ids`
    (little-endian uint32). A null or empty text yields only `eos_id`. Every row is treated as a
    document, even if its id is null or duplicated.
    """
    tokenizer = BroadcastTokenizer(
        docs_df.sparkSession, tokenizer_path, cached=WORD_CACHE_SIZE
    )

    def tokenize_and_split(batches: Batches) -> Batches:
        for batch in split_text_batches(batches, BATCH_BYTES):
            token_ids, offsets = tokenizer.encode(batch["text"], eos_id)
            pa.default_memory_pool().release_unused()
            n_pieces = -(-np.diff(offsets) // capacity)
            doc_idx = offsets_to_row_indices(lengths_to_offsets(n_pieces))
            piece_idx = concat_ranges(np.zeros_like(n_pieces), n_pieces)
            piece_offsets = np.append(
                offsets[doc_idx] + piece_idx * capacity, len(token_ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * capacity,
                    "length": np.diff(piece_offsets),
                    "ids": to_binary(token_ids, piece_offsets),
                }
            )

    texts_df = docs_df.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")
    return texts_df.mapInArrow(
        tokenize_and_split,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack_pieces(
    pieces_df: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    pieces_per_group: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` in that sequence, overwriting columns with those names.

    Requires a `doc_id` and a `length` from 1 to `capacity`; other columns are passed through. Ties in
    length are broken by ascending id, so assignments are independent of row order if ids are unique.
    """
    pieces_df = pieces_df.drop("sequence_id", "offset")
    nested_df = pieces_df.select(
        F.monotonically_increasing_id().alias("row"), F.struct("*").alias("piece")
    )
    indexed_df = checkpoint_to_parquet(nested_df, "pieces")
    n_groups = max(1, math.ceil(indexed_df.count() / pieces_per_group))

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by(
            [("length", "descending"), ("doc_id", "ascending"), ("row", "ascending")]
        )
        bin_ids, offsets = pack_best_fit(group["length"].to_pylist(), capacity)
        sequence_ids = np.array(bin_ids) * n_groups + group["group"][0].as_py()
        return pa.table(
            {"row": group["row"], "sequence_id": sequence_ids, "offset": offsets}
        )

    # Salt each id with its row number within the task to spread null or skewed ids across all groups.
    salt_expr = (
        "row_number() OVER (PARTITION BY doc_id, shiftright(row, 33) ORDER BY row)"
    )
    assignments_df = (
        indexed_df.select("row", "piece.doc_id", "piece.length")
        .selectExpr("*", f"pmod(xxhash64(doc_id, {salt_expr}), {n_groups}) AS group")
        .groupBy("group")
        .applyInArrow(pack_group, "row bigint, sequence_id bigint, offset bigint")
    )
    passthrough_cols = [f"piece.{quoted(column)}" for column in pieces_df.columns]
    return indexed_df.join(assignments_df, "row").select(
        *passthrough_cols, "sequence_id", "offset"
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per sequence: `sequence_id`, `ids` and the pieces' start `offsets`."""
    return packed_df.groupBy("sequence_id").agg(
        F.expr("listagg(ids) WITHIN GROUP (ORDER BY offset) AS ids"),
        F.sort_array(F.collect_list("offset")).alias("offsets"),
    )


def pack_best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item, in the given order, to its best-fit bin. Return the items' bin ids and offsets."""
    bin_ids, offsets, n_bins = [], [], 0
    open_bins = _OpenBins(capacity)
    for length in lengths:
        if length is None or not 0 < length <= capacity:
            raise ValueError(
                f"a piece of length {length} cannot be packed into {capacity} tokens"
            )
        bin_id, remaining = open_bins.take_tightest(length) or (n_bins, capacity)
        n_bins = max(n_bins, bin_id + 1)
        bin_ids.append(bin_id)
        offsets.append(capacity - remaining)
        if remaining > length:
            open_bins.add(bin_id, remaining - length)
    return bin_ids, offsets


class _OpenBins:
    """Bins indexed by remaining capacity in a max segment tree. Leaf r holds r if some bin has capacity r left."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._bins = [[] for _ in range(capacity)]

    def add(self, bin_id: int, remaining: int) -> None:
        self._bins[remaining].append(bin_id)
        self._set(remaining, remaining)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for `length` and return its id and remaining capacity, or None if no bin fits."""
        tree, node = self._tree, 1
        if tree[node] < length:
            return None
        while node < self._leaves:
            node = 2 * node + (tree[2 * node] < length)
        remaining = tree[node]
        bin_id = self._bins[remaining].pop()
        if not self._bins[remaining]:
            self._set(remaining, 0)
        return bin_id, remaining

    def _set(self, leaf: int, value: int) -> None:
        tree, node = self._tree, self._leaves + leaf
        while node and tree[node] != value:
            tree[node] = value
            value = max(value, tree[node ^ 1])
            node //= 2
