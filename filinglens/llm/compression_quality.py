"""Text quality filtering based on compression ratio bands.

The compression ratio of prose depends on its length and little else. A much lower ratio indicates
repetitive text; a much higher one indicates encoded data or noise. The zstandard ratio is computed
over the whole document, to detect long-range repetition, and over fixed-size chunks, to detect
low-quality sections that the rest of the document would average out.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filinglens.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    slice_by_bytes,
)
from filinglens.llm.words import WHITE_SPACE, RollingHash, WordSpans

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3
MAX_LABELS = 20_000

_NON_WORD_BYTES = WHITE_SPACE + bytes(range(0x80, 0xC0))
_SLICE_BYTES = 2**19
_SIZES_PER_DOUBLING = 64
_REPORT_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "base_failed boolean, kept boolean, reason string, in_bands boolean, ratio double, n_chunks bigint, "
    "n_outlying_chunks bigint"
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. Each entry in `bands` is (size in bytes, minimum ratio, maximum ratio).

    Limits are interpolated over log size and are constant outside the listed range. Chunks are checked
    against the band for `chunk_bytes`, and up to `max_outlying_share` of them may fall outside it.
    """

    bands: tuple[tuple[int, float, float], ...] = (
        (64, 0.55, 1.30),
        (256, 0.38, 0.88),
        (1024, 0.28, 0.75),
        (4096, 0.22, 0.70),
        (16384, 0.18, 0.66),
        (65536, 0.15, 0.64),
    )
    level: int = 3
    chunk_bytes: int = 1024
    max_outlying_share: float = 0.3
    min_words: int = 50
    max_repeat_percent: int = 50

    def band(self, sizes: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum and maximum ratio allowed at each size."""
        band_sizes, *limits = np.transpose(self.bands)
        return tuple(
            np.interp(np.log(np.maximum(sizes, 1)), np.log(band_sizes), limit)
            for limit in limits
        )


def build_quality_report(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return `doc_id` and the `assess_quality` fields for every row, including duplicates and null ids. No shuffle."""
    return docs.select(
        "doc_id", assess_quality(F.col("text"), rules).alias("report")
    ).select("doc_id", "report.*")


def assess_quality(text: Column, rules: QualityRules = QualityRules()) -> Column:
    """Return a struct of quality metrics and filter results. Null is treated as empty text, which is too short.

    - `n_words`, `word_chars`: number of words, split on ASCII whitespace, and their total code points.
    - `n_symbols`: number of characters that are in `SYMBOLS`.
    - `n_dup_lines`: number of non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: number of words covered by word trigrams that occur more than once in the text.
    - `base_failed`: whether the text has too few words or too many repeated words.
    - `ratio`: compressed size divided by uncompressed size; null for empty text.
    - `n_chunks`, `n_outlying_chunks`: total and out-of-band chunk counts. Chunks are evenly spaced over
      the whole text and overlap if necessary. A text shorter than one chunk has none.
    - `in_bands`: whether the text passes the compression checks, regardless of the other rules.
    - `kept`, `reason`: whether the text passes all checks and, if not, the first one it fails.
    """

    def assess_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _assess_batch(texts[row_slice], rules)
                for row_slice in slice_by_bytes(texts, _SLICE_BYTES)
            ]
        )

    return F.arrow_udf(assess_texts, _REPORT_SCHEMA)(text.cast("string"))


def fit_bands(
    docs: DataFrame,
    labels: DataFrame,
    rules: QualityRules = QualityRules(),
    margin: float = 0.03,
    min_sizes: int = 24,
    max_labels: int = MAX_LABELS,
) -> QualityRules:
    """Return `rules` with the bands tightened around good documents wherever that excludes bad ones.

    `labels` has `doc_id` and `quality` (1 for good, 0 for bad). At most `max_labels` ids are sampled by hash, and
    only texts that pass `rules` are used. Null labels are ignored; an id with both labels counts as good.

    Texts are bucketed by log2 size. In each bucket, a limit moves to `margin` beyond the most extreme good text
    if a bad text falls outside the new limit. Good texts must cover at least `min_sizes` of the bucket's 64 size
    steps, so duplicates of one text cannot set a limit. All other limits are unchanged, and bad texts mislabelled
    as good only leave the bands wider.
    """
    doc_labels = (
        labels.select("doc_id", "quality")
        .dropna()
        .groupBy("doc_id")
        .agg(F.expr("max(quality) > 0 AS good"))
    )
    sample = doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labels)
    labelled_docs = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    log_size = F.log2(F.octet_length("text")).alias("power")
    report = assess_quality(F.col("text"), rules).alias("report")
    agg_exprs = (
        f"count(DISTINCT floor(power * {_SIZES_PER_DOUBLING}))",
        "min(report.ratio)",
        "max(report.ratio)",
    )
    grouped = labelled_docs.select("good", log_size, report).groupBy(
        F.expr("int(round(power))"), "good", "report.kept"
    )
    bucket_stats = {
        (bucket, is_good): stats
        for bucket, is_good, is_kept, *stats in grouped.agg(
            *map(F.expr, agg_exprs)
        ).collect()
        if is_kept
    }

    fitted_limits = {}
    for (bucket, is_good), (n_sizes, min_good, max_good) in bucket_stats.items():
        if is_good and n_sizes >= min_sizes and (bucket, False) in bucket_stats:
            (_, min_bad, max_bad), (low, high) = bucket_stats[
                bucket, False
            ], rules.band(2**bucket)
            min_good = max(min_good * (1 - margin), low)
            max_good = min(max_good * (1 + margin), high)
            limits = min_good if min_bad < min_good else low, (
                max_good if max_bad > max_good else high
            )
            if limits != (low, high):
                fitted_limits[2**bucket] = limits
    # Pin the limits of adjacent buckets so that interpolation does not tighten sizes without supporting labels.
    sizes = {size for size, _, _ in rules.bands} | {
        neighbour for size in fitted_limits for neighbour in (size // 2, size, 2 * size)
    }
    bands = (
        (size, *map(float, fitted_limits.get(size) or rules.band(size)))
        for size in sorted(sizes)
    )
    return replace(rules, bands=tuple(bands))


def _assess_batch(texts: pa.Array, rules: QualityRules) -> pa.StructArray:
    contents = texts.cast(pa.binary()).fill_null(b"").to_pylist()
    words = WordSpans(texts, fold_case=False)
    n_repeat_words = _count_repeat_words(words)
    compress = zstandard.ZstdCompressor(level=rules.level).compress

    sizes = np.array([len(content) for content in contents])
    ratios = np.array([len(compress(content)) for content in contents]) / np.maximum(
        sizes, 1
    )
    min_ratios, max_ratios = rules.band(sizes)

    chunk_bytes = rules.chunk_bytes
    compressed_sizes = [
        [
            len(compress(text[start : start + chunk_bytes]))
            for start in _get_chunk_starts(len(text), chunk_bytes)
        ]
        for text in contents
    ]
    n_chunks = np.array([len(chunk_sizes) for chunk_sizes in compressed_sizes])
    chunk_ratios = np.concatenate(compressed_sizes) / chunk_bytes
    is_outlier = chunk_ratios != np.clip(chunk_ratios, *rules.band(chunk_bytes))
    n_outliers = np.diff(lengths_to_offsets(is_outlier)[lengths_to_offsets(n_chunks)])

    failures = {
        "too_short": words.counts < rules.min_words,
        "repeated_words": 100 * n_repeat_words
        > rules.max_repeat_percent * words.counts,
        "repetitive": ratios < min_ratios,
        "incompressible": ratios > max_ratios,
        "outlying_chunks": n_outliers > rules.max_outlying_share * n_chunks,
    }
    reasons = np.select(list(failures.values()), list(failures), "")
    report = {
        "n_words": words.counts,
        "word_chars": [
            len(content.translate(None, _NON_WORD_BYTES)) for content in contents
        ],
        "n_symbols": sizes
        - [len(content.translate(None, SYMBOLS)) for content in contents],
        "n_dup_lines": [_count_duplicate_lines(content) for content in contents],
        "n_repeat_words": n_repeat_words,
        "base_failed": failures["too_short"] | failures["repeated_words"],
        "kept": reasons == "",
        "reason": pa.array(reasons, pa.string(), mask=reasons == ""),
        "in_bands": ~(
            failures["repetitive"]
            | failures["incompressible"]
            | failures["outlying_chunks"]
        ),
        "ratio": pa.array(ratios, mask=sizes == 0),
        "n_chunks": n_chunks,
        "n_outlying_chunks": n_outliers,
    }
    return pa.record_batch(report).to_struct_array()


def _get_chunk_starts(text_bytes: int, chunk_bytes: int) -> list[int]:
    n_chunks = math.ceil(text_bytes / chunk_bytes) if text_bytes >= chunk_bytes else 0
    return [
        (text_bytes - chunk_bytes) * i // max(n_chunks - 1, 1) for i in range(n_chunks)
    ]


def _count_duplicate_lines(content: bytes) -> int:
    lines = [line for line in content.split(b"\n") if line.strip(WHITE_SPACE)]
    return len(lines) - len(set(lines))


def _count_repeat_words(words: WordSpans) -> np.ndarray:
    window_starts = np.flatnonzero(words.remaining() >= REPEAT_WINDOW)
    # Add the row index to the hash so that identical windows in different texts are not counted as repeats.
    window_hashes = RollingHash(words.hashes()).of(
        window_starts, REPEAT_WINDOW
    ) + offsets_to_row_indices(words.offsets)[window_starts].view(np.uint64)
    _, window_ids, occurrences = np.unique(
        window_hashes, return_inverse=True, return_counts=True
    )
    repeated_starts = window_starts[occurrences[window_ids] > 1]
    is_repeated = np.zeros(len(words.starts), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[repeated_starts + offset] = True
    return np.diff(lengths_to_offsets(is_repeated)[words.offsets])
