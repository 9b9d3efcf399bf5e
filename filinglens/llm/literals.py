"""Embed small fitted tables in a query plan as literals."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def double_array_literal(values: Iterable) -> Column:
    """Convert nested sequences of finite numbers to a nested array literal of doubles."""

    def to_sql(item) -> str:
        return (
            f"array({', '.join(map(to_sql, item))})"
            if isinstance(item, Iterable)
            else f"{float(item)!r}D"
        )

    return F.expr(to_sql(values))
