"""Business reports on the current segments."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import segment_reports
from tallyhouse.plans.campaigns import export_campaign_lists
from tallyhouse.queries import sql
from tallyhouse.queries.shared import (
    create_warehouse,
    stored_customers,
    score_stored_transactions,
)


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the main business report: account count, average score and average spend per segment."""
    return segment_reports.segment_summary(score_stored_transactions(spark, data_dir))


SEGMENT_SUMMARY_SQL = f"""
WITH {sql.SCORE_CTES}
SELECT segment, count(*) AS customers, {sql.round_half_up("avg(rfm_total)", 2)} AS avg_rfm,
       {sql.round_half_up("avg(monetary_avg)", 2)} AS avg_spend
FROM scores GROUP BY ALL ORDER BY avg_rfm DESC, segment"""


def segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accounts in each segment, largest segment first."""
    return segment_reports.segment_counts(score_stored_transactions(spark, data_dir))


SEGMENT_COUNTS_SQL = f"""
WITH {sql.SCORE_CTES} SELECT segment, count(*) AS count FROM scores GROUP BY ALL ORDER BY count DESC, segment"""


def segment_avg_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unrounded average total score and account count per segment."""
    return segment_reports.compute_segment_average_score(
        score_stored_transactions(spark, data_dir)
    )


SEGMENT_AVG_SCORE_SQL = f"""
WITH {sql.SCORE_CTES}
SELECT segment, avg(rfm_total) AS avg_score, count(*) AS count
FROM scores GROUP BY ALL ORDER BY avg_score DESC, segment"""


def rfm_total_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the total score distribution and dormant account count as a check before publishing."""
    return segment_reports.total_summary(score_stored_transactions(spark, data_dir))


RFM_TOTAL_SUMMARY_SQL = f"""
WITH {sql.SCORE_CTES}
SELECT count(*) AS accounts, count(*) FILTER (segment = 'DORMANT') AS dormant_accounts,
       avg(rfm_total) AS mean_total, stddev_samp(rfm_total) AS std_total, min(rfm_total) AS min_total,
       quantile_cont(rfm_total, 0.25) AS q1, quantile_cont(rfm_total, 0.5) AS median,
       quantile_cont(rfm_total, 0.75) AS q3, max(rfm_total) AS max_total
FROM scores"""


def dormant_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dormant accounts."""
    return segment_reports.portfolio_summary(
        score_stored_transactions(spark, data_dir)
    ).selectExpr("dormant AS dormant_accounts")


DORMANT_COUNT_SQL = f"WITH {sql.SCORE_CTES} SELECT count(*) AS dormant_accounts FROM scores WHERE segment = 'DORMANT'"


def top_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five accounts by total score."""
    return segment_reports.top_accounts(score_stored_transactions(spark, data_dir))


TOP_ACCOUNTS_SQL = f"""
WITH {sql.SCORE_CTES}
SELECT row_number() OVER (ORDER BY rfm_total DESC, account_id)::INT AS place, account_id, rfm_total, segment
FROM scores QUALIFY place <= 5 ORDER BY place"""


def high_value_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers in the high-value segment."""
    return segment_reports.high_value_customers(
        score_stored_transactions(spark, data_dir), stored_customers(spark, data_dir)
    )


HIGH_VALUE_CUSTOMERS_SQL = f"""
WITH {sql.SCORE_CTES}
SELECT account_id, full_name, province, account_type, rfm_total, segment
FROM scores JOIN stored_customers USING (account_id) WHERE segment = 'HIGH_VALUE' ORDER BY rfm_total DESC, account_id"""


def high_value_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profiles and RFM metrics of high-value customers for retention offers."""
    return segment_reports.high_value_profiles(
        score_stored_transactions(spark, data_dir), stored_customers(spark, data_dir)
    )


HIGH_VALUE_PROFILES_SQL = f"""
WITH {sql.SCORE_CTES}
SELECT account_id, full_name, province, account_type, recency_days, frequency,
       ((total_spend * 200)::HUGEINT + frequency) // (2 * frequency) / 100 AS avg_spend, rfm_total
FROM scores JOIN stored_customers USING (account_id) WHERE segment = 'HIGH_VALUE' ORDER BY rfm_total DESC, account_id"""


def at_risk_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return at-risk customers active in the last 60 days, the priority targets for re-engagement."""
    return segment_reports.at_risk_recent(
        score_stored_transactions(spark, data_dir), stored_customers(spark, data_dir)
    )


AT_RISK_RECENT_SQL = f"""
WITH {sql.SCORE_CTES}
SELECT account_id, full_name, province, recency_days, frequency, rfm_total
FROM scores JOIN stored_customers USING (account_id)
WHERE segment = 'AT_RISK' AND recency_days <= 60 ORDER BY recency_days, account_id"""


def province_segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accounts by province and segment."""
    return segment_reports.province_segment_counts(
        score_stored_transactions(spark, data_dir), stored_customers(spark, data_dir)
    )


PROVINCE_SEGMENT_COUNTS_SQL = f"""
WITH {sql.SCORE_CTES}
SELECT province, segment, count(*) AS count
FROM scores JOIN stored_customers USING (account_id) GROUP BY ALL ORDER BY province, count DESC, segment"""


def account_type_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the segment report and at-risk alert by account type (chequing, savings, business)."""
    return segment_reports.account_type_drilldown(
        score_stored_transactions(spark, data_dir), stored_customers(spark, data_dir)
    )


ACCOUNT_TYPE_DRILLDOWN_SQL = f"""
WITH {sql.SCORE_CTES}
SELECT account_type, segment, count(*) AS customers,
       {sql.round_half_up("100 * customers / sum(customers) OVER kind", 1)} AS pct,
       {sql.round_half_up("avg(monetary_avg)", 2)} AS avg_spend, {sql.round_half_up("avg(frequency)", 1)} AS avg_freq,
       100 * sum(if(segment = 'AT_RISK', customers, 0)) OVER kind > 40 * sum(customers) OVER kind AS alert
FROM scores JOIN stored_customers USING (account_id)
GROUP BY account_type, segment WINDOW kind AS (PARTITION BY account_type)"""


def campaign_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a ranked contact list for each campaign and province as CSV, then read the lists back."""
    warehouse = create_warehouse(spark, data_dir, "transactions", "customers")
    return export_campaign_lists(warehouse, warehouse.path("campaign_lists"))


CAMPAIGN_LISTS_SQL = f"""
WITH {sql.SCORE_CTES}
SELECT account_id, full_name, province,
       CASE segment WHEN 'HIGH_VALUE' THEN 'RETAIN' WHEN 'NEW_CUSTOMER' THEN 'NURTURE'
                    WHEN 'AT_RISK' THEN 'RE_ENGAGE' ELSE 'WIN_BACK' END AS campaign,
       total_spend,
       row_number() OVER (PARTITION BY province, segment ORDER BY total_spend DESC, account_id) AS call_order
FROM scores JOIN stored_customers USING (account_id)"""
