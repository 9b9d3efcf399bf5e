"""Streaming jobs that derive each ticker's latest quote and daily price range from raw vendor responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from filinglens.operators.comps import daily_prices
from filinglens.operators.keyed import lookup_join
from filinglens.scratch import materialize
from filinglens.sources.quotes import parse_quote_snapshots
from filinglens.storage.warehouse import Warehouse
from filinglens.streaming.runner import start


def stream_latest_quotes(
    warehouse: Warehouse, snapshots: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Incrementally update `latest_quotes`. Spark's state store holds only the latest quote per ticker."""
    quotes = parse_quote_snapshots(snapshots)
    latest_quote = F.max_by(
        F.struct(*quotes.columns), F.struct("fetched_at", "quote_id")
    )
    latest_df = (
        quotes.groupBy("ticker").agg(latest_quote.alias("quote")).select("quote.*")
    )
    return start(
        warehouse, "latest_quotes", latest_df, warehouse.latest_quotes.upsert, every
    )


def stream_daily_prices(
    warehouse: Warehouse, snapshots: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Incrementally update `daily_prices`, re-aggregating only the ticker and date pairs in each micro-batch."""
    priced_df = (
        parse_quote_snapshots(snapshots)
        .filter("price > 0")
        .withColumn("quote_date", F.to_date("fetched_at"))
    )

    def process_batch(batch_df: DataFrame) -> None:
        new_quotes = materialize(batch_df.distinct())
        warehouse.priced_quotes.upsert(new_quotes)
        affected_keys = new_quotes.select(*warehouse.daily_prices.key).distinct()
        recent_quotes = warehouse.priced_quotes.read().filter(
            F.col("quote_date") >= new_quotes.agg(F.min("quote_date")).scalar()
        )
        warehouse.daily_prices.upsert(
            daily_prices(
                lookup_join(
                    recent_quotes, affected_keys, affected_keys.columns, "left_semi"
                )
            )
        )

    return start(
        warehouse,
        "daily_prices",
        priced_df.select(*warehouse.priced_quotes.columns),
        process_batch,
        every,
    )
