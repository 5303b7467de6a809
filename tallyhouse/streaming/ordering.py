"""Helpers for streams that require records in ``ingest_seq`` order across batches."""

import itertools
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.errors import OutOfOrderError
from tallyhouse.operators.constraints import TableSpec
from tallyhouse.scratch import get_scratch_root, create_small_df
from tallyhouse.sources.filesystem import temporary_folder
from tallyhouse.sources.tables import Table
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.runner import start_stream, get_stream_prefix

# A Parquet row group cannot be split across tasks, so a few large files would leave most cores idle during a batch.
RECORDS_PER_FILE = 125_000


def start_ordered_stream(
    records: DataFrame,
    name: str,
    warehouse: Warehouse,
    write_batch: Callable[[DataFrame, str], object],
    interval: str | None = None,
) -> StreamingQuery:
    """Like :func:`start_stream`, but an out-of-order batch fails before writing anything."""
    position = warehouse.table(
        TableSpec(f"{name}_position", {"stream": "string", "last_seq": "bigint"})
    )

    def write_in_order(batch_df: DataFrame, label: str) -> None:
        _advance_position(position, batch_df, label)
        write_batch(batch_df, label)

    return start_stream(records, name, warehouse, write_in_order, interval)


def _advance_position(position: Table, batch_df: DataFrame, label: str) -> None:
    """Validate the batch's order and record its highest ``ingest_seq``.

    A retried batch that already passed finds only its own entry, which is excluded, so it is not checked again.
    """
    min_seq, max_seq = batch_df.agg(F.min("ingest_seq"), F.max("ingest_seq")).first()
    if min_seq is None:
        return
    previous = position.read_or_empty(without=label).first()
    if (
        previous
        and previous.stream == get_stream_prefix(label)
        and min_seq <= previous.last_seq
    ):
        raise OutOfOrderError(
            f"a batch starts at ingest_seq {min_seq}, but the stream has reached {previous.last_seq}"
        )
    position.replace(
        create_small_df(
            position.spark, [(get_stream_prefix(label), max_seq)], position.spec.schema
        ),
        label,
    )


def replay_records(
    records: DataFrame,
    start: Callable[[DataFrame, Warehouse], StreamingQuery],
    warehouse: Warehouse,
    arrivals: int = 3,
) -> None:
    """Replay stored, unordered ``records`` through a stream in up to ``arrivals`` ascending ``ingest_seq`` ranges.

    The ranges have roughly equal row counts. The stream processes and checkpoints each range before the next.
    """
    spark = records.sparkSession
    seq_col = col("ingest_seq")
    probabilities = [i / arrivals for i in range(1, arrivals)]
    boundaries = sorted(
        set(map(int, records.approxQuantile("ingest_seq", probabilities, 0.01)))
    )
    lower_bound_filters = [
        lit(True),
        *(seq_col > boundary for boundary in boundaries),
        lit(False),
    ]
    with temporary_folder(spark, get_scratch_root(spark)) as landing_dir:
        for above_lower_bound, above_upper_bound in itertools.pairwise(
            lower_bound_filters
        ):
            range_df = records.filter(above_lower_bound & ~above_upper_bound)
            range_df.write.option("maxRecordsPerFile", RECORDS_PER_FILE).mode(
                "append"
            ).parquet(landing_dir)
            start(
                spark.readStream.schema(records.schema).parquet(landing_dir), warehouse
            ).awaitTermination()
