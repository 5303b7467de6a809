"""Models trained on the stored transactions. Predictive models are evaluated on the last month of the period."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models import clusters, jobs, next_month, outliers
from tallyhouse.queries.shared import create_warehouse


def rfm_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into four k-means clusters by recency, frequency and monetary value."""
    return jobs.rfm_clusters(create_warehouse(spark, data_dir, "transactions"))


def behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into six clusters by the merchant categories they transact in."""
    return clusters.behaviour_clusters(
        create_warehouse(spark, data_dir, "transactions")
    )


def adaptive_flag_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a large-amount threshold per merchant category, for comparison with the fixed threshold."""
    return jobs.flag_thresholds(create_warehouse(spark, data_dir, "transactions"))


def transaction_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each transaction's anomaly score relative to its account and mark unflagged outliers for review."""
    return outliers.score_anomalies(
        create_warehouse(spark, data_dir, "transactions", "customers")
    )


def churn_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's predicted churn probability and actual outcome for the last month."""
    return jobs.churn_backtest(
        create_warehouse(spark, data_dir, "transactions", "customers")
    )


def next_month_spend_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's predicted and actual spend for the last month, along with the prior month's spend."""
    return jobs.spend_backtest(
        create_warehouse(spark, data_dir, "transactions", "customers")
    )


def next_month_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each account's churn probability and spend for the month after the period ends."""
    return next_month.forecast_next_month(
        create_warehouse(spark, data_dir, "transactions", "customers")
    )


def merchant_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the merchant category of transactions that are missing one or fall in the last month."""
    return jobs.merchant_categories(create_warehouse(spark, data_dir, "transactions"))


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each account's probability of still being active and its discounted spend over the next year."""
    return jobs.lifetime_values(
        create_warehouse(spark, data_dir, "transactions", "customers")
    )
