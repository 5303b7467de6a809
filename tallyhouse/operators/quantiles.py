"""Compute exact order statistics without sorting or collecting the rows.

Spark's exact ``percentile`` merges every distinct value in one task, and a global rank sorts all rows. This module
instead counts values into a histogram of bounded size. Only buckets that contain a target position are split again,
until that position falls on a bucket's minimum or maximum. Each pass is a scan with a map-side combine, and
narrows a bucket by a factor of 4096, so billions of values take three or four passes. Ties need no extra passes: a
bucket of equal values is resolved immediately.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, col, expr, lit, posexplode

from tallyhouse.scratch import create_small_df

# The first histogram is logarithmic, so it needs no bounds: values up to 1e16 fill fewer than 5,000 buckets per sign.
_BUCKETS_PER_LOG_UNIT = 128
_BUCKETS_PER_SPLIT = 4096


@dataclass
class Distribution:
    """A column's value count and its values at selected zero-based positions in ascending order."""

    size: int
    at: dict[int, float] = field(default_factory=dict)


class _Bucket(NamedTuple):
    """A histogram bucket of a series, covering values ``low`` to ``high`` at sorted positions ``first`` to ``last``."""

    series: int
    low: float
    high: float
    first: int
    last: int


def compute_order_statistics(
    df: DataFrame,
    columns: Sequence[str],
    positions_fn: Callable[[int], Iterable[int]],
    group: str | None = None,
) -> dict[tuple[int, str], Distribution]:
    """Find the values at the sorted positions ``positions_fn(n)`` of several finite numeric columns, ignoring nulls.

    ``df`` is scanned a few times, so it should be a table or a materialised result. ``group`` names a column of
    zero-based indices for a small, fixed set of groups; without it, all rows are in group 0. The result has one entry
    per group and column that has values.
    """
    values = (
        df.select(
            (col(group) if group else lit(0)).alias("group_no"),
            posexplode(array(*[col(name).cast("double") for name in columns])).alias(
                "column_no", "value"
            ),
        )
        .where("value IS NOT NULL")
        .selectExpr(f"group_no * {len(columns)} + column_no AS series", "value")
    )
    stats: dict[int, Distribution] = {}
    searches: list[tuple[int, _Bucket]] = []
    log_bucket = expr(
        f"floor(signum(value) * log1p(abs(value)) * {_BUCKETS_PER_LOG_UNIT})"
    )
    for series, histogram in _build_histograms(values, "series", log_bucket).items():
        stats[series] = Distribution(int(histogram["size"].sum()))
        searches += [
            (position, _find_bucket(histogram, series, 0, position))
            for position in set(positions_fn(stats[series].size))
        ]

    while searches:
        unresolved = []
        for position, bucket in searches:
            if position == bucket.first or bucket.low == bucket.high:
                stats[bucket.series].at[position] = bucket.low
            elif position == bucket.last:
                stats[bucket.series].at[position] = bucket.high
            else:
                unresolved.append((position, bucket))
        searches = _refine_buckets(values, unresolved) if unresolved else []
    return {
        (series // len(columns), columns[series % len(columns)]): result
        for series, result in stats.items()
    }


def _refine_buckets(
    values: DataFrame, searches: list[tuple[int, _Bucket]]
) -> list[tuple[int, _Bucket]]:
    """Split every search's bucket in one pass and keep the sub-bucket that contains its target position."""
    bounds = create_small_df(
        values.sparkSession,
        [
            (search_id, bucket.series, bucket.low, bucket.high)
            for search_id, (_, bucket) in enumerate(searches)
        ],
        "search int, series int, low double, high double",
    )
    in_range_df = values.join(broadcast(bounds), "series").where(
        "value BETWEEN low AND high"
    )
    histograms = _build_histograms(
        in_range_df,
        "search",
        expr(f"floor((value - low) / (high - low) * {_BUCKETS_PER_SPLIT})"),
    )
    return [
        (
            position,
            _find_bucket(histograms[search_id], bucket.series, bucket.first, position),
        )
        for search_id, (position, bucket) in enumerate(searches)
    ]


def _build_histograms(
    values: DataFrame, group_column: str, bucket: Column
) -> dict[int, pd.DataFrame]:
    """Return the count, minimum and maximum of each non-empty bucket in ascending order, per ``group_column`` value."""
    bucket_stats = values.groupBy(group_column, bucket.alias("bucket")).agg(
        expr("count(*) AS size"),
        expr("min(value) AS smallest"),
        expr("max(value) AS largest"),
    )
    buckets = bucket_stats.toArrow().to_pandas().sort_values("bucket")
    return {int(key): histogram for key, histogram in buckets.groupby(group_column)}


def _find_bucket(
    histogram: pd.DataFrame, series: int, start: int, position: int
) -> _Bucket:
    """Return the bucket containing ``position`` in a histogram whose smallest value is at position ``start``."""
    end_offsets = start + histogram["size"].to_numpy().cumsum()
    index = int(np.searchsorted(end_offsets, position, side="right"))
    end = int(end_offsets[index])
    size = int(histogram["size"].iat[index])
    low = float(histogram["smallest"].iat[index])
    high = float(histogram["largest"].iat[index])
    if not np.isfinite(high - low):
        raise ValueError("order statistics need finite values")
    return _Bucket(series, low, high, end - size, end - 1)


def get_cut_positions(size: int, bins: int) -> list[int]:
    """Return the sorted positions of the ``bins - 1`` cut points among ``size`` values.

    A cut point is the value at or just below the interpolated quantile. No value lies between the two, so both
    produce exactly the same bins, and no floating-point interpolation is needed.
    """
    return [step * (size - 1) // bins for step in range(1, bins)]


def get_cut_points(distribution: Distribution, bins: int) -> list[float]:
    """Return the cut points of a distribution computed for the positions from :func:`get_cut_positions`."""
    return [
        distribution.at[position]
        for position in get_cut_positions(distribution.size, bins)
    ]
