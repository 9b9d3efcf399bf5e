"""Skew-tolerant running aggregates and as-of joins over ordered groups.

A window function processes each group in a single task. That is fine when the calendar bounds the
group size, but not for a ticker's quotes or a fact's duplicates. These functions first count rows to
detect skew. Skewed groups are range-partitioned into slices, each processed by its own task, and one
summary row per slice carries the running aggregate over to the next. The result is exact.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filinglens.operators.keyed import lookup_join
from filinglens.scratch import materialize

# Rows are counted per hash bucket to bound the size of the collected result. A bucket is skewed if it
# has more than CROWDED_ROWS rows and more than SKEW_FACTOR times its share under a uniform distribution.
COUNT_BUCKETS = 65_536
CROWDED_ROWS = 100_000
SKEW_FACTOR = 4


@dataclass(frozen=True)
class _RunningAggregate:
    """SQL templates for a running aggregate: the window function, the per-slice aggregate and the merge step."""

    running: str
    whole_slice: str
    combined: str


_LAST_NON_NULL = _RunningAggregate(
    running="last({column}, true)",
    whole_slice="max_by({column}, struct({order})) FILTER (WHERE {column} IS NOT NULL)",
    combined="coalesce({within}, {handed_on})",
)
_SUM = _RunningAggregate(
    running="sum({column})",
    whole_slice="sum({column})",
    combined="coalesce({within} + {handed_on}, {within}, {handed_on})",
)


def with_previous(
    df: DataFrame, key: Sequence[str], order: Sequence[str], *columns: str
) -> DataFrame:
    """Add `previous_<column>`: the last non-null value in the group's preceding rows, by ascending `order`.

    The input is scanned more than once, so materialize it first if it is expensive to compute.
    """
    return _aggregate_preceding_rows(df, key, order, columns, _LAST_NON_NULL)


def as_of_join(
    df: DataFrame, events: DataFrame, key: str, time_column: str
) -> DataFrame:
    """Join each row to the latest event values for its key at or before `time_column`.

    `events` must contain the key, the effective time `since`, and an `event_id` that breaks timestamp
    ties (highest wins). Every other column is looked up independently, ignoring nulls, so a single
    pass can handle several event types.
    """
    value_columns = [
        column for column in events.columns if column not in (key, "since", "event_id")
    ]
    # Use a row hash as a tiebreaker so that rows with the same timestamp can be split across slices.
    query_rows = df.selectExpr(
        "*", f"{time_column} AS since", "true AS _asks", "xxhash64(*) AS event_id"
    )
    timeline = materialize(
        query_rows.unionByName(
            events.selectExpr("*", "false AS _asks"), allowMissingColumns=True
        )
    )
    forward_filled = with_previous(
        timeline, [key], ["since", "_asks", "event_id"], *value_columns
    ).filter("_asks")
    return forward_filled.selectExpr(
        *df.columns, *(f"previous_{column} AS {column}" for column in value_columns)
    )


def with_count_above(df: DataFrame, key: Sequence[str], value_column: str) -> DataFrame:
    """Add `n_above`: the number of rows in the group with a greater value, i.e. the descending rank minus one.

    The input is scanned more than once, so materialize it first if it is expensive to compute.
    """
    value_counts = (
        df.groupBy(*key, value_column)
        .count()
        .selectExpr("*", "0 AS _all", f"-{value_column} AS _descending")
    )
    running_counts = _aggregate_preceding_rows(
        value_counts, key or ["_all"], ["_descending"], ["count"], _SUM
    )
    return lookup_join(
        df,
        running_counts.selectExpr(
            *key, value_column, "coalesce(previous_count, 0) AS n_above"
        ),
        [*key, value_column],
    )


def with_position(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add `position`: the zero-based row number within the group, by ascending `order`, which must have no ties.

    The input is scanned more than once, so materialize it first if it is expensive to compute.
    """
    running_counts = _aggregate_preceding_rows(
        df.selectExpr("*", "1L AS _one"), key, order, ["_one"], _SUM
    )
    return running_counts.selectExpr(
        *df.columns, "coalesce(previous__one, 0) AS position"
    )


def _aggregate_preceding_rows(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    aggregate: _RunningAggregate,
) -> DataFrame:
    def build_window_exprs(
        prefix: str, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> list[str]:
        window = (
            f"PARTITION BY {', '.join(partition_by)} ORDER BY {', '.join(order_by)} "
            "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        )
        return [
            f"{aggregate.running.format(column=name)} OVER ({window}) AS {prefix}{name}"
            for name in columns
        ]

    is_skewed = build_skewed_key_condition(df, key)
    if is_skewed is None:
        return df.selectExpr("*", *build_window_exprs("previous_", key, order))

    # Range boundaries are sampled, so materialize to give both passes below the same partitioning.
    slices = materialize(
        df.filter(is_skewed)
        .repartitionByRange(*key, *order)
        .withColumn("_slice", F.spark_partition_id())
    )
    slice_aggs = [
        F.expr(aggregate.whole_slice.format(column=name, order=", ".join(order))).alias(
            name
        )
        for name in columns
    ]
    continuation_flag = f"row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY _slice) > 1 AS _continues"
    # At most one group spans each slice boundary, so this has fewer rows than there are slices.
    carryover = (
        slices.groupBy(*key, "_slice")
        .agg(*slice_aggs)
        .selectExpr(
            *key,
            "_slice",
            continuation_flag,
            *build_window_exprs("_handed_", key, ["_slice"]),
        )
        .filter("_continues")
    )
    partitioned_by_slice = slices.repartitionById(
        slices.rdd.getNumPartitions(), F.col("_slice")
    )
    partial_results = partitioned_by_slice.selectExpr(
        "*", *build_window_exprs("_within_", [*key, "_slice"], order)
    )
    merge_exprs = [
        f"{aggregate.combined.format(within=f'_within_{name}', handed_on=f'_handed_{name}')} AS previous_{name}"
        for name in columns
    ]
    return (
        lookup_join(partial_results, F.broadcast(carryover), [*key, "_slice"])
        .selectExpr(*df.columns, *merge_exprs)
        .unionByName(
            df.filter(~is_skewed).selectExpr(
                "*", *build_window_exprs("previous_", key, order)
            )
        )
    )


def build_skewed_key_condition(df: DataFrame, key: Sequence[str]) -> Column | None:
    """Return a predicate matching all rows whose key hashes to a skewed bucket, or None if there is no skew."""
    bucket_sql = f"pmod(xxhash64({', '.join(key)}), {COUNT_BUCKETS})"
    large_bucket_counts = dict(
        df.groupBy(F.expr(bucket_sql))
        .count()
        .filter(f"count > {CROWDED_ROWS}")
        .collect()
    )
    skew_threshold = SKEW_FACTOR * sum(large_bucket_counts.values()) / COUNT_BUCKETS
    skewed_buckets = [
        str(bucket_id)
        for bucket_id, row_count in large_bucket_counts.items()
        if row_count > skew_threshold
    ]
    return (
        F.expr(f"{bucket_sql} IN ({', '.join(skewed_buckets)})")
        if skewed_buckets
        else None
    )
