"""Start streams that write to warehouse tables with exactly-once semantics.

After a failure, Spark retries the unfinished batch with the same batch id. Each batch therefore writes under a label
derived from that id, so a retry overwrites the earlier attempt, and excludes that label when reading state. Batch ids
restart from 0 if the checkpoint is lost, so the label also includes the query id that Spark stores in the checkpoint.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.sources.warehouse import Warehouse


def get_stream_prefix(label: str) -> str:
    """Return the label prefix shared by all batches of a stream."""
    return label.rpartition("-")[0]


def start_stream(
    stream_df: DataFrame,
    name: str,
    warehouse: Warehouse,
    write_batch: Callable[[DataFrame, str], object],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``write_batch(batch_df, label)`` for each micro-batch, resuming from the checkpoint for ``name``.

    With a trigger ``interval`` such as ``"1 minute"``, the stream keeps polling. Otherwise it processes the available
    data and stops.
    """

    def write_labelled_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = warehouse.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        write_batch(batch_df, f"{name}-{query_id}-{batch_id}")

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", warehouse.path(f"stream_progress/{name}"))
        .foreachBatch(write_labelled_batch)
        .trigger(**trigger)
        .start()
    )
