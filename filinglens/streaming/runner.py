"""Helper for starting checkpointed streaming queries that write to a warehouse."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from filinglens.storage.warehouse import Warehouse


def start(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], object],
    every: str | None,
) -> StreamingQuery:
    """Start a query that calls `process_batch` on each micro-batch, resuming from the warehouse checkpoint `name`.

    The query stops after processing all available data, unless `every` sets a trigger interval such as '5 minutes'.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(lambda batch_df, _: process_batch(batch_df))
        .option("checkpointLocation", f"{warehouse.root}/checkpoints/{name}")
        .trigger(**trigger)
        .start()
    )
