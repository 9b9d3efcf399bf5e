"""Skew-tolerant helpers for deduplicating, joining and filtering by key."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filinglens.functions.text import quoted
from filinglens.scratch import materialize

# Maximum number of company ids to push down to the scan as an IN filter, and to broadcast as bare keys.
MAX_LISTED_COMPANIES = 1_000
MAX_BROADCAST_COMPANIES = 4_000_000
# The same limits apply to tickers, provided that none exceeds this length.
MAX_FILTER_VALUE_LENGTH = 32
# Maximum number of rows to broadcast from a settings table, such as mapping rules or scenarios.
MAX_BROADCAST_SETTINGS = 10_000


def top_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], n: int, place: str
) -> DataFrame:
    """Return the top `n` rows per key, with their 1-based row number in the column named by `place`.

    `order` holds SQL sort expressions such as 'filed DESC'. Spark plans a partial limit before the shuffle,
    so each task sends at most `n` rows per key, regardless of how many versions or duplicates it reads.
    """
    window = f"PARTITION BY {', '.join(key)} ORDER BY {', '.join(order)}"
    return rows.selectExpr("*", f"row_number() OVER ({window}) AS {place}").filter(
        f"{place} <= {n}"
    )


def deduplicate_by_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Keep the first row per key according to the sort expressions in `order`."""
    return top_per_key(rows, key, order, 1, "_place").drop("_place")


def lookup_join(
    rows: DataFrame, lookup_table: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join possibly skewed rows to a lookup table with few rows per key, using null-safe equality.

    Spark broadcasts the lookup table if it measures it to be small, and otherwise splits the skewed
    partitions. It can only split a join that shares no shuffle with adjacent operators. Null-safe
    join keys guarantee this because they are hashed differently from plain keys.
    """
    aliases = {column: f"_lookup_{column}" for column in key}
    join_condition = F.expr(
        " AND ".join(f"{column} <=> {alias}" for column, alias in aliases.items())
    )
    return rows.join(
        lookup_table.withColumnsRenamed(aliases), join_condition, how
    ).drop(*aliases.values())


class Wanted:
    """A reusable filter on one column's values, sized once to choose an IN filter, broadcast join or shuffle join.

    Every join re-evaluates `rows`, so it should be cheap to compute and contain no duplicate values.
    """

    def __init__(self, rows: DataFrame, column: str = "cik"):
        self.column = column
        self.values = rows.select(column).dropna()
        bounded_values = self.values.selectExpr(
            f"IF(length({column}) <= {MAX_FILTER_VALUE_LENGTH}, {column}, NULL)"
        )
        collected_values = bounded_values.limit(MAX_BROADCAST_COMPANIES + 1).toArrow()[
            0
        ]
        self.is_empty = len(collected_values) == 0
        self._fits = (
            len(collected_values) <= MAX_BROADCAST_COMPANIES
            and not collected_values.null_count
        )
        self._listed = (
            collected_values.to_pylist()
            if self._fits and len(collected_values) <= MAX_LISTED_COMPANIES
            else None
        )

    @classmethod
    def among(cls, rows: DataFrame, column: str = "cik") -> "Wanted":
        """Build a filter from rows that may contain duplicate values or be expensive to compute."""
        return cls(materialize(rows.select(column).distinct()), column)

    def only(self, rows: DataFrame) -> DataFrame:
        """Return exactly the rows that match a filter value."""
        return (
            self.prune(rows)
            if self._fits
            else lookup_join(rows, self.values, [self.column], "left_semi")
        )

    def prune(self, rows: DataFrame, keep: Column | None = None) -> DataFrame:
        """Keep the rows that match a filter value or satisfy `keep`, or all rows if filtering would need a shuffle."""
        if self._listed is not None:
            return rows.filter(
                self._is_listed() if keep is None else self._is_listed() | keep
            )
        if not self._fits:
            return rows
        if keep is None:
            return rows.join(F.broadcast(self.values), self.column, "left_semi").select(
                *map(quoted, rows.columns)
            )
        flagged_rows = rows.join(
            F.broadcast(self.values.withColumn("_is_wanted", F.lit(True))),
            self.column,
            "left",
        )
        return flagged_rows.filter(F.col("_is_wanted") | keep).select(
            *map(quoted, rows.columns)
        )

    def attach(self, rows: DataFrame, lookup_table: DataFrame) -> DataFrame:
        """Inner join the matching rows to `lookup_table`, which must have one narrow row per filter value."""
        return lookup_join(
            self.prune(rows),
            F.broadcast(lookup_table) if self._fits else lookup_table,
            [self.column],
            "inner",
        )

    def _is_listed(self) -> Column:
        # Pass integers to Spark as one SQL string, which is much faster than one call per literal.
        if self._listed and isinstance(self._listed[0], int):
            return F.expr(
                f"{self.column} IN ({', '.join(f'{value}L' for value in self._listed)})"
            )
        return F.col(self.column).isin(self._listed)


def cross_join_settings(rows: DataFrame, settings: DataFrame) -> DataFrame:
    """Cross join rows with a settings table, such as a list of scenarios.

    The settings are collected into buckets of bounded size, attached to the rows as arrays and exploded
    locally. A single bucket, the usual case, is broadcast; multiple buckets are joined with a shuffle.
    """
    n_buckets = math.ceil(settings.count() / MAX_BROADCAST_SETTINGS)
    settings_array = F.collect_list(F.struct(*settings.columns)).alias("_settings")
    if n_buckets <= 1:
        rows_with_settings = rows.withColumn(
            "_settings", settings.agg(settings_array).scalar()
        )
    else:
        buckets = settings.groupBy(
            F.pmod(F.hash(*settings.columns), F.lit(n_buckets)).alias("_pack")
        ).agg(settings_array)
        replicated_rows = rows.selectExpr(
            "*", f"explode(sequence(0, {n_buckets - 1})) AS _pack"
        )
        rows_with_settings = lookup_join(replicated_rows, buckets, ["_pack"], "inner")
    return rows_with_settings.select(*rows.columns, F.inline("_settings"))
