"""Column expressions that locate and replace text spans, in time linear in the text length.

Positions are 0-based code point offsets, and a span's `end` is exclusive.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from filinglens.functions.parsing import evaluate_once

CONTEXT_CHARS = 40

# Appending copies the whole array and substring scans from the start of the string, so both operate on blocks.
_SCAN_BLOCK_SIZE = 128
_TEXT_BLOCK_SIZE = 2048


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the exclusive prefix scan of an integer array under `combine`, starting from 0."""

    def scan(items: Column, initial: Column) -> Column:
        def append_next(acc: Column, item: Column) -> Column:
            return F.concat(acc, F.array(combine(F.element_at(acc, -1), item)))

        prefixes = F.aggregate(items, F.array(initial), append_next)
        return F.slice(prefixes, 1, F.size(items))

    def scan_blocks(blocks: Column) -> Column:
        totals = F.transform(
            blocks,
            lambda block: F.aggregate(
                block, F.lit(0), lambda acc, item: combine(acc, item)
            ),
        )
        return F.flatten(
            F.zip_with(
                blocks, evaluate_once(totals, lambda items: scan(items, F.lit(0))), scan
            )
        )

    def split_into_blocks(items: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(items) + 1, F.lit(_SCAN_BLOCK_SIZE))
        return F.transform(
            starts, lambda start: F.slice(items, start, _SCAN_BLOCK_SIZE)
        )

    return evaluate_once(evaluate_once(values, split_into_blocks), scan_blocks)


def find_matches(text: Column, pattern: str) -> Column:
    """Return a struct of the leftmost non-overlapping `matches` and the `gaps` around them.

    The pattern must never match the empty string.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), 0)
    return F.struct(matches.alias("matches"), F.split(text, pattern).alias("gaps"))


def locate_matches(match_result: Column) -> Column:
    """Convert a `find_matches` result to spans with `start`, `end`, `value` and `before`/`after` context."""
    matches = match_result["matches"]
    gaps = match_result["gaps"]

    def build_span(prev_end: Column, index: Column) -> Column:
        start = prev_end + F.length(gaps[index])
        return F.struct(
            start.alias("start"),
            (start + F.length(matches[index])).alias("end"),
            matches[index].alias("value"),
            F.right(gaps[index], F.lit(CONTEXT_CHARS)).alias("before"),
            F.left(gaps[index + 1], F.lit(CONTEXT_CHARS)).alias("after"),
        )

    segment_lengths = F.transform(
        matches, lambda match, index: F.length(gaps[index]) + F.length(match)
    )
    return F.transform(
        running(segment_lengths, lambda acc, length: acc + length), build_span
    )


def sweep_spans(spans: Column, func: Callable[[Column, Column], Column]) -> Column:
    """Apply `func(span, max_end)` to spans sorted by start, where `max_end` is the maximum end of earlier spans."""
    return F.zip_with(spans, running(spans["end"], F.greatest), func)


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span in the text with a placeholder for its `kind`, such as '[EMAIL]'.

    Spans must be sorted by start. Overlapping spans are merged into one placeholder.
    """

    def build_masked_text(blocks: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            first_block = (start / _TEXT_BLOCK_SIZE).cast("int")
            length = end - start
            covering_blocks = F.slice(
                blocks, first_block + 1, (length / _TEXT_BLOCK_SIZE).cast("int") + 2
            )
            return F.substring(
                F.array_join(covering_blocks, ""), start % _TEXT_BLOCK_SIZE + 1, length
            )

        def mask_span(span: Column, max_end: Column) -> Column:
            segment = F.concat(
                slice_text(max_end, span["start"]),
                F.lit("["),
                F.upper(span["kind"]),
                F.lit("]"),
            )
            return F.when(span["start"] >= max_end, segment)

        return F.concat(
            F.array_join(sweep_spans(spans, mask_span), ""),
            F.substr(text, F.array_max(spans["end"]) + 1),
        )

    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_TEXT_BLOCK_SIZE}}}+"), 0)
    return F.when(
        F.size(spans) > 0, evaluate_once(blocks, build_masked_text)
    ).otherwise(text)
