"""Aggregations that accept a small, known error or a second scan in exchange for a much smaller shuffle."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    coalesce,
    col,
    count,
    date_add,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from tallyhouse.domain import MONEY_TYPE
from tallyhouse.functions.numbers import is_large_amount
from tallyhouse.operators import rfm
from tallyhouse.operators.joins import lookup_join
from tallyhouse.scratch import materialize

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14
# Hash buckets per potential heavy hitter, so the average bucket count is 1/16 of the heavy-hitter threshold.
_BUCKETS_PER_HEAVY_HITTER = 16
# Amounts below this limit have at most 15 significant digits, so they round-trip through a double.
_EXACT_DOUBLE_LIMIT = Decimal(10**13)


def _distinct_sketch(col_name: str) -> Column:
    """Build a mergeable HLL sketch of the non-null values, hashed first because the sketch ignores empty strings."""
    return hll_sketch_agg(when(isnotnull(col_name), xxhash64(col_name)), _REGISTER_BITS)


def amount_quantiles(transactions: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate p50, p90 and p99 of the absolute amount per type and category, within ``1 / accuracy`` rank error.

    Each estimate is an actual amount from its group. The sketch uses doubles, which lose precision on very large
    amounts, so those are recovered with a lookup. Parquet predicate pushdown lets it skip the smaller amounts.
    """
    keys = ["transaction_type", "merchant_category"]
    abs_amount = F.abs("amount")
    percentiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    sketch = percentile_approx(
        abs_amount.cast("double"), list(percentiles.values()), accuracy
    ).alias("estimates")
    aggs = count("*").alias("row_count"), sketch, F.max(abs_amount).alias("max_amount")
    stats = materialize(transactions.groupBy(*keys).agg(*aggs))
    estimates = {
        name: get("estimates", index) for index, name in enumerate(percentiles)
    }
    amounts = {
        name: estimate.try_cast(MONEY_TYPE) for name, estimate in estimates.items()
    }

    inexact = stats.filter(array_max("estimates") >= _EXACT_DOUBLE_LIMIT).select(
        *keys, "estimates"
    )
    if not inexact.isEmpty():
        large_txns = lookup_join(
            transactions.filter(is_large_amount("amount", _EXACT_DOUBLE_LIMIT)),
            inexact,
            keys,
            "transaction_id",
        )
        exact_aggs = [
            F.min(when(abs_amount.cast("double") == value, abs_amount)).alias(name)
            for name, value in estimates.items()
        ]
        stats = lookup_join(
            stats,
            materialize(large_txns.groupBy(*keys).agg(*exact_aggs)),
            keys,
            "row_count",
            "left",
        )
        amounts = {name: coalesce(name, amount) for name, amount in amounts.items()}
    return stats.withColumns(amounts).select(
        *keys, "row_count", *percentiles, "max_amount"
    )


def active_accounts(
    transactions: DataFrame, periods: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate distinct active accounts over trailing windows of ``periods`` days, for each day with activity.

    One sketch is built per day, and the longer windows merge the daily sketches.
    """
    daily_sketches = (
        rfm.filter_completed(transactions)
        .groupBy("transaction_date")
        .agg(
            count("*").alias("day_rows"), _distinct_sketch("account_id").alias("sketch")
        )
    )
    age = col("age")
    estimates = [
        hll_sketch_estimate(hll_union_agg(when(age < period, col("sketch")))).alias(
            f"active_{period}d"
        )
        for period in periods
    ]
    return (
        daily_sketches.withColumn(
            "age", explode(sequence(lit(0), lit(max(periods) - 1)))
        )
        .groupBy(date_add("transaction_date", age).alias("transaction_date"))
        .agg(F.max(when(age == 0, col("day_rows"))).alias("row_count"), *estimates)
        .filter("row_count IS NOT NULL")
    )


def estimate_column_cardinality(
    records: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return each column's non-null and approximate distinct counts, per delivery and overall (null delivery id)."""
    summaries = [
        struct(
            lit(name).alias("column_name"),
            count(name).alias("filled"),
            _distinct_sketch(name).alias("sketch"),
        )
        for name in columns
    ]
    return (
        records.groupBy("delivery_id")
        .agg(array(*summaries).alias("summaries"))
        .select("delivery_id", inline("summaries"))
        .groupingSets(
            [["delivery_id", "column_name"], ["column_name"]],
            "delivery_id",
            "column_name",
        )
        .agg(
            F.sum("filled").alias("non_null_rows"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_estimate"),
        )
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], one_in: int = 5_000, min_rows: int = 5
) -> DataFrame:
    """Find values of string ``columns`` that occur in at least ``1 / one_in`` of rows and at least ``min_rows`` times.

    Counting every value would shuffle almost all of a high-cardinality column, so rows are first counted per hash
    bucket. A heavy hitter's bucket always meets the threshold, so the other buckets can be pruned with no false
    negatives (the coarse-count filter of Fang et al., "Computing Iceberg Queries Efficiently", 1998).
    """
    total_rows = df.count()
    meets_threshold = col("count") >= max(min_rows, total_rows / one_in)
    values = (
        df.unpivot([], list(columns), "column_name", "key_value")
        .filter("key_value IS NOT NULL")
        .withColumn(
            "bucket",
            pmod(
                F.hash("column_name", "key_value"),
                lit(len(columns) * one_in * _BUCKETS_PER_HEAVY_HITTER),
            ),
        )
    )
    # At most ``one_in`` buckets per column can meet the threshold, which bounds the broadcast size.
    candidate_buckets = (
        values.groupBy("bucket").count().filter(meets_threshold).select("bucket")
    )
    return (
        values.join(broadcast(candidate_buckets), "bucket", "left_semi")
        .groupBy("column_name", "key_value")
        .count()
        .filter(meets_threshold)
        .withColumnRenamed("count", "estimated_rows")
        .withColumn("total_rows", lit(total_rows).cast("bigint"))
    )


def sample_rejects(
    rejects: DataFrame, per_reason: int = 100, seed: int = 0
) -> DataFrame:
    """Return a uniform sample of up to ``per_reason`` rejects for each reason, with that reason's total row count.

    Rows are ranked by a hash of ``ingest_seq``, so the sample is deterministic regardless of partitioning. For sample
    sizes up to 1,000, Spark pushes down the limit so each task shuffles only its top ``per_reason`` rows per reason.
    """
    rejects = materialize(rejects)
    window = Window.partitionBy("rejection_reason").orderBy(
        xxhash64(lit(seed), "ingest_seq"), "ingest_seq"
    )
    sample = rejects.withColumn("place", row_number().over(window)).filter(
        col("place") <= per_reason
    )
    reason_counts = rejects.groupBy("rejection_reason").agg(
        count("*").alias("reason_rows")
    )
    return sample.join(reason_counts, "rejection_reason").select(
        *rejects.columns, "reason_rows"
    )
