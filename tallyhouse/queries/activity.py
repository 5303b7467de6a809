"""Reports on the stored transactions: verification, compliance and engagement."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import activity
from tallyhouse.queries import sql
from tallyhouse.queries.shared import PERIOD, stored_customers, stored_transactions
from tallyhouse.rules import DEFAULT_RULES

_COMPLETED = "(SELECT * FROM stored_transactions WHERE status = 'COMPLETED')"


def loaded_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored transactions."""
    return stored_transactions(spark, data_dir).selectExpr("count(*) AS total")


LOADED_ROW_COUNT_SQL = "SELECT count(*) AS total FROM stored_transactions"


def counts_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored and flagged rows per transaction type, along with the overall total."""
    return activity.counts_by_type(stored_transactions(spark, data_dir))


COUNTS_BY_TYPE_SQL = """
SELECT transaction_type, count(*) AS count, count(*) FILTER (abs(amount) >= 5000) AS flagged,
       (SELECT count(*) FROM stored_transactions) AS total_rows
FROM stored_transactions GROUP BY transaction_type"""


def flagged_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the large transactions flagged for compliance review."""
    return activity.flagged_transactions(stored_transactions(spark, data_dir))


FLAGGED_TRANSACTIONS_SQL = """
SELECT transaction_id, account_id, amount, transaction_date FROM stored_transactions WHERE abs(amount) >= 5000"""


def flagged_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate flagged transactions by segment and province."""
    return activity.flagged_by_segment(
        stored_transactions(spark, data_dir), stored_customers(spark, data_dir)
    )


FLAGGED_BY_SEGMENT_SQL = f"""
WITH {sql.SCORE_CTES}
SELECT coalesce(segment, 'UNSCORED') AS segment, coalesce(province, 'UNKNOWN') AS province, count(*) AS row_count,
       count(*) FILTER (abs(amount) >= 5000) AS flagged_rows,
       count(DISTINCT account_id) FILTER (abs(amount) >= 5000) AS flagged_accounts,
       coalesce(sum(abs(amount)) FILTER (abs(amount) >= 5000), 0)::DECIMAL(28, 2) AS flagged_amount
FROM stored_transactions LEFT JOIN scores USING (account_id) LEFT JOIN stored_customers USING (account_id)
GROUP BY ALL"""


def split_amount_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect possible structuring: same-day transactions below the reporting threshold that together reach it."""
    return activity.split_amount_alerts(stored_transactions(spark, data_dir))


SPLIT_AMOUNT_ALERTS_SQL = f"""
SELECT account_id, transaction_date, if(amount > 0, 'IN', 'OUT') AS direction, count(*) AS row_count,
       sum(abs(amount))::DECIMAL(28, 2) AS total_amount, max(abs(amount)) AS largest_amount
FROM {_COMPLETED} WHERE amount <> 0 AND abs(amount) < 5000 GROUP BY ALL HAVING total_amount >= 5000"""


def duplicate_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find charges posted more than once under different ids, as candidates for a refund."""
    return activity.duplicate_charges(stored_transactions(spark, data_dir))


DUPLICATE_CHARGES_SQL = f"""
SELECT account_id, transaction_date, transaction_type, merchant_category, amount, count(*) AS charges,
       (max(amount) - sum(amount))::DECIMAL(28, 2) AS excess_amount
FROM {_COMPLETED} WHERE amount < 0 GROUP BY ALL HAVING charges > 1"""


def unscored_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers excluded from segmentation because they have no completed transactions."""
    return activity.unscored_customers(
        stored_transactions(spark, data_dir), stored_customers(spark, data_dir)
    )


UNSCORED_CUSTOMERS_SQL = f"""
SELECT account_id, province, account_type, customer_since, count(transaction_id) AS other_rows,
       max(transaction_date) AS last_attempt
FROM stored_customers LEFT JOIN stored_transactions USING (account_id)
WHERE account_id NOT IN (SELECT account_id FROM {_COMPLETED}) GROUP BY ALL"""


def activity_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an activity cube over province, account type and month to support interactive filters."""
    return activity.activity_cube(
        stored_transactions(spark, data_dir), stored_customers(spark, data_dir)
    )


ACTIVITY_CUBE_SQL = f"""
SELECT province, account_type, date_trunc('month', transaction_date)::DATE AS month_start, count(*) AS row_count,
       count(DISTINCT account_id) AS active_accounts, sum(abs(amount))::DECIMAL(28, 2) AS total_spend,
       sum(amount)::DECIMAL(28, 2) AS net_amount, count(*) FILTER (abs(amount) >= 5000) AS flagged
FROM {_COMPLETED} JOIN stored_customers USING (account_id)
GROUP BY CUBE (province, account_type, month_start) HAVING row_count > 0"""


def spend_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank accounts by spend, with the cumulative percentage of accounts and of spend at each rank."""
    return activity.spend_concentration(stored_transactions(spark, data_dir))


SPEND_CONCENTRATION_SQL = f"""
WITH {sql.SCORE_CTES}
SELECT account_id, total_spend, rank() OVER biggest AS spend_rank, 100 * cume_dist() OVER biggest AS accounts_pct,
       100 * (sum(total_spend) OVER biggest)::DOUBLE / nullif(sum(total_spend) OVER (), 0) AS spend_pct
FROM metrics WINDOW biggest AS (ORDER BY total_spend DESC)"""


def segment_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each segment's spend by merchant category, for offer targeting."""
    return activity.segment_category_mix(stored_transactions(spark, data_dir))


SEGMENT_CATEGORY_MIX_SQL = f"""
WITH {sql.SCORE_CTES},
mix AS (
    SELECT segment, merchant_category, count(*) AS row_count, count(DISTINCT account_id) AS accounts,
           sum(abs(amount))::DECIMAL(28, 2) AS total_spend
    FROM {_COMPLETED} JOIN scores USING (account_id) GROUP BY ALL)
SELECT *, 100 * total_spend::DOUBLE / nullif(sum(total_spend) OVER (PARTITION BY segment), 0) AS segment_pct,
       segment_pct / 100 * sum(total_spend) OVER () / nullif(sum(total_spend) OVER (PARTITION BY merchant_category), 0)
           AS lift
FROM mix"""


def cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of each monthly signup cohort that was active in each month of the period."""
    month_bounds = [day.replace(day=1) for day in PERIOD]
    return activity.compute_cohort_activity(
        stored_transactions(spark, data_dir),
        stored_customers(spark, data_dir),
        *month_bounds,
    )


COHORT_ACTIVITY_SQL = f"""
SELECT date_trunc('month', customer_since)::DATE AS cohort_month, activity_month,
       count(DISTINCT c.account_id) AS cohort_size, count(DISTINCT t.account_id) AS active_accounts,
       coalesce(sum(abs(amount)), 0)::DECIMAL(28, 2) AS total_spend, 100 * active_accounts / cohort_size AS active_pct
FROM stored_customers c
JOIN (SELECT make_date(2024, month, 1) AS activity_month FROM range(1, 7) numbers(month))
    ON customer_since <= last_day(activity_month)
LEFT JOIN {_COMPLETED} t ON t.account_id = c.account_id AND date_trunc('month', transaction_date) = activity_month
GROUP BY cohort_month, activity_month"""


def inactivity_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each account's inactivity gaps of more than 60 days, and whether activity resumed."""
    return activity.inactivity_spells(
        stored_transactions(spark, data_dir), DEFAULT_RULES.as_of
    )


INACTIVITY_SPELLS_SQL = f"""
WITH active AS (SELECT DISTINCT account_id, transaction_date AS day FROM {_COMPLETED} WHERE day <= DATE '2024-06-30')
SELECT a.account_id, a.day AS last_active, min(b.day) AS returned_on,
       (coalesce(returned_on, DATE '2024-06-30') - a.day)::INT AS gap_days
FROM active a LEFT JOIN active b ON b.account_id = a.account_id AND b.day > a.day
GROUP BY a.account_id, a.day HAVING gap_days > 60"""


def account_daily_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's daily net flow, running total and rolling 30-day activity."""
    return activity.daily_flow(stored_transactions(spark, data_dir))


ACCOUNT_DAILY_FLOW_SQL = f"""
SELECT account_id, transaction_date, count(*) AS row_count, sum(amount)::DECIMAL(28, 2) AS net_amount,
       (sum(sum(amount)) OVER (PARTITION BY account_id ORDER BY transaction_date))::DECIMAL(28, 2) AS running_net,
       (sum(count(*)) OVER recent)::BIGINT AS rows_30d, (sum(sum(abs(amount))) OVER recent)::DECIMAL(28, 2) AS spend_30d
FROM {_COMPLETED} GROUP BY account_id, transaction_date
WINDOW recent AS (PARTITION BY account_id ORDER BY transaction_date RANGE INTERVAL 29 DAYS PRECEDING)"""
