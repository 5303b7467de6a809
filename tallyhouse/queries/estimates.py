"""Approximate queries with known error bounds, for portfolios where exact results are too expensive."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.domain import TRANSACTION_FIELDS
from tallyhouse.operators import cleaning, rfm, sketches
from tallyhouse.queries.shared import read_raw_feed, stored_transactions


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM scores and segments from exact metrics and approximate tertiles (rank error at most 0.1%)."""
    return rfm.score_accounts_approx(stored_transactions(spark, data_dir)).select(
        *rfm.SCORE_COLUMNS
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount quantiles per transaction type and merchant category to evaluate the reporting threshold."""
    return sketches.amount_quantiles(stored_transactions(spark, data_dir))


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active accounts for each day."""
    return sketches.active_accounts(stored_transactions(spark, data_dir))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each raw feed column, per delivery and overall."""
    return sketches.estimate_column_cardinality(
        read_raw_feed(spark, data_dir), TRANSACTION_FIELDS
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter account and transaction ids in the raw feed, such as clearing accounts and resent records."""
    return sketches.find_heavy_hitters(
        read_raw_feed(spark, data_dir), ["account_id", "transaction_id"]
    )


APPROX_HEAVY_KEYS_SQL = """
SELECT column_name, key_value, count(*) AS estimated_rows, total_rows
FROM (SELECT account_id, transaction_id, count(*) OVER () AS total_rows FROM raw_transactions)
     UNPIVOT (key_value FOR column_name IN (account_id, transaction_id))
GROUP BY column_name, key_value, total_rows HAVING count(*) >= greatest(5, total_rows / 5000)"""


def reject_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of 100 rejected records per reason for manual review."""
    return sketches.sample_rejects(
        cleaning.get_deduplicated_rejects(read_raw_feed(spark, data_dir))
    )
