"""Running totals and ranks over groups that are too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    spark_partition_id,
    struct,
)

from tallyhouse.scratch import materialize


def add_running_totals(
    df: DataFrame,
    order_by: Sequence[Column],
    totals: Mapping[str, Column],
    group: Sequence[str] = (),
) -> DataFrame:
    """Add a column for each entry in ``totals`` with the cumulative sum of its non-null values within the group.

    ``order_by`` must be unique within a group. Summing 1 gives a row number.

    A plain window would sort each group in a single task. Instead, rows are evenly range-partitioned and each partition
    is summed independently. A group that spans partitions is then offset by its total from the preceding ones.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*group, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    # Structs compare null fields as equal, so null group keys need no special handling.
    partitioned_df = partitioned_df.withColumn(
        "_group", struct(*group) if group else lit(0)
    )

    preceding_window = (
        Window.partitionBy("_group")
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned_df.groupBy("_slice", "_group")
        .agg(*[F.sum(value).alias(name) for name, value in totals.items()])
        .withColumn(
            "_carried",
            struct(
                *[F.sum(name).over(preceding_window).alias(name) for name in totals]
            ),
        )
        .withColumn("_continues", count("*").over(preceding_window) > 0)
        .filter("_continues")
        .select("_slice", "_group", "_carried")
    )
    running_window = (
        Window.partitionBy("_slice", "_group")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = [
        (
            F.sum(value).over(running_window) + coalesce(col("_carried")[name], lit(0))
        ).alias(name)
        for name, value in totals.items()
    ]
    # Only a partition's first group can continue from an earlier one, so at most one row per partition is broadcast.
    return partitioned_df.join(broadcast(offsets), ["_slice", "_group"], "left").select(
        *df.columns, *running_totals
    )
