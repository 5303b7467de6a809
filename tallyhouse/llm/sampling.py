"""Size-limited stratified sampling of labelled rows for training classifiers."""

from typing import Any, NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, create_map, lit, pmod, row_number, xxhash64

from tallyhouse.scratch import materialize

_HASH_BUCKETS = 2**40
# Oversample so that a label whose rows are mostly duplicates still fills its quota after deduplication.
_OVERSAMPLING_FACTOR = 4


class LabelledSample(NamedTuple):
    """The sampled ``rows``, with a 1-based ``rank`` within each label, and each label's row count in the full input."""

    rows: DataFrame
    totals: dict[Any, int]


def stratified_sample(df: DataFrame, key_col: str, sample_size: int) -> LabelledSample:
    """Sample at most ``sample_size`` distinct (``label``, ``key_col``) pairs, with an equal quota for each label.

    Rows are selected by a hash of ``key_col``, so the sample is independent of row order and partitioning. They are
    filtered during the scan, so no task receives more than a few times a label's quota. Null labels are dropped.
    Raises ``ValueError`` if there are more labels than ``sample_size``.
    """
    sample_df = df.filter(col("label").isNotNull()).select("label", key_col)
    totals = dict(sample_df.groupBy("label").count().take(sample_size + 1))
    if len(totals) > sample_size:
        raise ValueError(f"a sample of {sample_size} rows cannot hold every label")
    quota = sample_size // max(1, len(totals))
    cutoffs = [
        (label, min(1.0, _OVERSAMPLING_FACTOR * quota / total) * _HASH_BUCKETS)
        for label, total in totals.items()
    ]
    bucket = pmod(xxhash64(key_col), lit(_HASH_BUCKETS))
    if cutoffs:
        sample_df = sample_df.filter(
            bucket
            < create_map(*[lit(value) for pair in cutoffs for value in pair])[
                col("label")
            ]
        )
    rank = row_number().over(Window.partitionBy("label").orderBy(bucket, key_col))
    return LabelledSample(
        materialize(
            sample_df.distinct().withColumn("rank", rank).filter(col("rank") <= quota)
        ),
        totals,
    )
