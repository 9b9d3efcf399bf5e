"""Per-document token counts from flat, unindexed token files.

Each file contains only fixed-width token ids, with a separator id after each document. Files are split
into fixed-size blocks, which tasks read independently and search with one vectorised comparison. A
prefix scan over the blocks then gives the start offset and index of each block's first document.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from filinglens.llm.arrays import Batches, to_list_array
from filinglens.llm.prefix_scan import exclusive_prefix_scan
from filinglens.llm.staging import resolve_shared_folder, checkpoint_to_parquet

BLOCK_TOKENS = 2**22
BLOCKS_PER_TASK = 8
BLOCKS_PER_STRETCH = 1024


def compute_document_lengths(
    files: DataFrame,
    folder: str,
    separator: int,
    dtype: str = "<u2",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return one row per document in the files listed in the `file_name` column, relative to `folder`.

    The output has `file_name`, `document` (zero-based index within the file), `start` (token offset in
    the file), `n_tokens` (including the separator) and `terminated`, which is false for trailing tokens
    with no final separator. An empty file has no documents. Null file names are skipped and repeated
    ones are deduplicated. A missing file, or one truncated partway through an id, raises an error.
    """
    spark = files.sparkSession
    shared_folder = resolve_shared_folder(spark, folder)
    bytes_per_token = np.dtype(dtype).itemsize

    def add_file_sizes(batches: Batches) -> Batches:
        for batch in batches:
            sizes = []
            for name in batch["file_name"].to_pylist():
                with shared_folder.open(name) as file:
                    if file.size() % bytes_per_token:
                        raise ValueError(
                            f"{name} does not hold whole ids of {bytes_per_token} bytes"
                        )
                    sizes.append(file.size() // bytes_per_token)
            yield batch.append_column("size", pa.array(sizes, pa.int64()))

    def find_separators(batches: Batches) -> Batches:
        for batch in batches:
            for name, size, block in zip(
                *(column.to_pylist() for column in batch.columns)
            ):
                block_start = block * block_tokens
                with shared_folder.open(name) as file:
                    ids = np.frombuffer(
                        file.read_at(
                            min(block_tokens, size - block_start) * bytes_per_token,
                            block_start * bytes_per_token,
                        ),
                        dtype,
                    )
                ends = block_start + 1 + np.flatnonzero(ids == separator)
                is_unterminated = bool(
                    block_start + len(ids) == size and ids[-1] != separator
                )
                ends = np.append(ends, size) if is_unterminated else ends
                yield pa.record_batch(
                    {
                        "file_name": [name],
                        "block": [block],
                        "ends": to_list_array(ends, [0, len(ends)]),
                        "n_ends": [len(ends)],
                        "last_end": [ends.max(initial=0)],
                        "cut_off": [is_unterminated],
                    }
                )

    parallelism = spark.sparkContext.defaultParallelism
    file_names = files.select("file_name").dropna().distinct().repartition(parallelism)
    file_sizes = checkpoint_to_parquet(
        file_names.mapInArrow(add_file_sizes, "file_name string, size bigint").filter(
            "size > 0"
        ),
        "token-files",
    )
    blocks = file_sizes.selectExpr(
        "*", f"explode(sequence(0L, (size - 1) DIV {block_tokens})) AS block"
    )
    n_tasks = max(parallelism, math.ceil(blocks.count() / BLOCKS_PER_TASK))
    schema = "file_name string, block bigint, ends array<bigint>, n_ends bigint, last_end bigint, cut_off boolean"
    return _merge_block_boundaries(
        checkpoint_to_parquet(
            blocks.repartition(n_tasks).mapInArrow(find_separators, schema),
            "separators",
        )
    )


def _merge_block_boundaries(blocks: DataFrame) -> DataFrame:
    summaries = blocks.selectExpr(
        "* EXCEPT (ends, cut_off)", f"block DIV {BLOCKS_PER_STRETCH} AS stretch"
    )
    block_offsets = exclusive_prefix_scan(
        summaries, ["file_name"], "stretch", "block", n_ends="sum", last_end="max"
    )
    return (
        blocks.join(block_offsets.drop("n_ends", "last_end"), ["file_name", "block"])
        .selectExpr(
            "*", "slice(array_prepend(ends, last_end_before), 1, int(n_ends)) AS starts"
        )
        .selectExpr("*", "posexplode(arrays_zip(starts, ends)) AS (place, bounds)")
        .selectExpr(
            "file_name",
            "n_ends_before + place AS document",
            "bounds.starts AS start",
            "bounds.ends - bounds.starts AS n_tokens",
            "NOT (cut_off AND place = n_ends - 1) AS terminated",
        )
    )
