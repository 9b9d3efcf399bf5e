"""Two-level prefix scan (running aggregates) over ordered rows, so no single task processes all rows of a key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filinglens.operators.keyed import lookup_join

_AGGREGATES = {
    "sum": (F.sum, lambda left, right: left + right),
    "max": (F.max, F.greatest),
}


def exclusive_prefix_scan(
    df: DataFrame,
    key: Sequence[str],
    segment_col: str,
    order_col: str,
    **aggregates: str,
) -> DataFrame:
    """Add `<column>_before` for each keyword argument: the column's 'sum' or 'max' over the key's preceding rows.

    Values must be non-negative, and the first row gets 0. Rows are ordered by `segment_col`, then by
    `order_col`. Segments are scanned independently, and one summary row per segment propagates the totals.
    """
    row_window = (
        Window.partitionBy(*key, segment_col)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    segment_window = (
        Window.partitionBy(*key)
        .orderBy(segment_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    total_exprs = []
    offset_exprs = []
    output_exprs = {}
    for column, agg_name in aggregates.items():
        aggregate, combine = _AGGREGATES[agg_name]
        output_col = f"{column}_before"
        total_exprs.append(aggregate(column).alias(column))
        offset_exprs.append(
            F.coalesce(aggregate(column).over(segment_window), F.lit(0)).alias(
                output_col
            )
        )
        output_exprs[output_col] = combine(
            F.col(output_col), F.coalesce(aggregate(column).over(row_window), F.lit(0))
        )
    segment_offsets = (
        df.groupBy(*key, segment_col)
        .agg(*total_exprs)
        .select(*key, segment_col, *offset_exprs)
    )
    return lookup_join(df, segment_offsets, [*key, segment_col]).withColumns(
        output_exprs
    )
