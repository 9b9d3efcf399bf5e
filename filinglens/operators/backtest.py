"""Monthly backtest of whether low-multiple companies outperform, without look-ahead bias."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinglens.operators.comps import LATEST_QUOTE_ORDER
from filinglens.operators.keyed import deduplicate_by_key, lookup_join
from filinglens.operators.ordered import with_position
from filinglens.scratch import materialize

N_QUANTILES = 5

_MONTH_SQL = "trunc(date(fetched_at), 'month')"


def get_monthly_closes(quotes: DataFrame) -> DataFrame:
    """Return the latest quote with a positive price for each ticker and calendar month."""
    priced_quotes = quotes.filter("price > 0").withColumn(
        "month_start", F.expr(_MONTH_SQL)
    )
    return deduplicate_by_key(
        priced_quotes, ["ticker", "month_start"], LATEST_QUOTE_ORDER
    ).drop("month_start")


def compute_quintile_returns(closes: DataFrame) -> DataFrame:
    """Compute next-month gross returns per month and EV/EBITDA quintile.

    `closes` is the output of `compute_multiples_history` for monthly closes. Only companies with a
    positive enterprise value and EBITDA are included. Quintile medians are derived from the ranks,
    which avoids shuffling a whole month into a single task.
    """
    next_month_window = "OVER (PARTITION BY cik ORDER BY month_no RANGE BETWEEN 1 FOLLOWING AND 1 FOLLOWING)"
    constituents = materialize(
        closes.selectExpr(
            "*",
            f"{_MONTH_SQL} AS month_start",
            "12 * year(fetched_at) + month(fetched_at) AS month_no",
        )
        .selectExpr("*", f"max(price) {next_month_window} / price AS gross_return")
        .filter("ev > 0 AND ttm_ebitda > 0")
        .select("month_start", "cik", "ev_ebitda", "gross_return")
    )
    ranked = with_position(constituents, ["month_start"], ["ev_ebitda", "cik"])
    start_pos, end_pos = (
        f"({bucket} * n + {N_QUANTILES - 1}) DIV {N_QUANTILES}"
        for bucket in ("(quintile - 1)", "quintile")
    )
    month_window = "OVER (PARTITION BY month_start)"
    return (
        lookup_join(
            ranked,
            constituents.groupBy("month_start").agg(F.count("*").alias("n")),
            ["month_start"],
        )
        .selectExpr("*", f"int({N_QUANTILES} * position DIV n + 1) AS quintile")
        .selectExpr(
            "*",
            f"abs(2 * position + 1 - ({start_pos}) - ({end_pos})) <= 1 AS is_middle",
        )
        .groupBy("month_start", "quintile")
        .agg(
            F.expr("count(*) AS n_companies"),
            F.expr("count(gross_return) AS n_returns"),
            F.expr("avg(ev_ebitda) FILTER (WHERE is_middle) AS median_multiple"),
            F.expr("sum(gross_return) AS total"),
        )
        .selectExpr("*", "try_divide(total, n_returns) AS mean_gross_return")
        .selectExpr(
            "*",
            f"try_divide(sum(total) {month_window}, sum(n_returns) {month_window}) AS market",
        )
        .selectExpr(
            "* EXCEPT (total, market)",
            "try_divide(mean_gross_return, market) AS relative_return",
        )
    )
