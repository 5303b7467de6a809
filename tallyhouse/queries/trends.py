"""Score and segment trends over the reporting period."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import history
from tallyhouse.plans import rescoring
from tallyhouse.queries import sql
from tallyhouse.queries.shared import PERIOD, create_warehouse, stored_transactions

_SUNDAYS = "SELECT DATE '2024-01-07' + 7 * week::INT AS as_of_date FROM range(26) numbers(week)"
_MONTH_ENDS = "SELECT last_day(make_date(2024, month, 1)) AS as_of_date FROM range(1, 7) numbers(month)"


def weekly_rescore_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a score snapshot for each Sunday in the reporting period and return the score history."""
    warehouse = create_warehouse(spark, data_dir, "transactions")
    rescoring.rescore_weeks(warehouse, *PERIOD)
    return rescoring.score_history(warehouse).read()


WEEKLY_RESCORE_JOB_SQL = f"WITH {sql.build_score_ctes(days=_SUNDAYS)} SELECT as_of_date, {sql.SCORE_FIELDS} FROM scores"


def segment_drift_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the at-risk share week over week and alert on a relative drop of over 10% in the high-value share."""
    snapshots = history.compute_score_snapshots(
        stored_transactions(spark, data_dir), history.list_sundays(*PERIOD)
    )
    return history.segment_drift(snapshots)


SEGMENT_DRIFT_ALERT_SQL = f"""
WITH {sql.build_score_ctes(days=_SUNDAYS)},
weekly AS (
    SELECT as_of_date, count(*) AS accounts, count(*) FILTER (segment = 'HIGH_VALUE') AS high_value,
           count(*) FILTER (segment = 'AT_RISK') AS at_risk
    FROM scores GROUP BY ALL)
SELECT w.as_of_date, w.accounts, 100 * w.high_value / w.accounts AS high_value_pct,
       100 * w.at_risk / w.accounts AS at_risk_pct, at_risk_pct - 100 * p.at_risk / p.accounts AS at_risk_change,
       coalesce(10 * w.high_value * p.accounts < 9 * p.high_value * w.accounts, false) AS drift_alert,
       100 * w.at_risk > 40 * w.accounts AS at_risk_alert
FROM weekly w LEFT JOIN weekly p ON p.as_of_date = w.as_of_date - 7"""


def segment_migration_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the segment migration matrix between consecutive month-end snapshots."""
    month_ends = history.list_month_ends(*PERIOD)
    return history.compute_segment_migration(
        history.compute_score_snapshots(
            stored_transactions(spark, data_dir), month_ends
        ),
        month_ends[0],
    )


SEGMENT_MIGRATION_MATRIX_SQL = f"""
WITH {sql.build_score_ctes(days=_MONTH_ENDS)},
moves AS (
    SELECT s.as_of_date, coalesce(p.segment, 'UNSCORED') AS from_segment, s.segment AS to_segment, count(*) AS accounts
    FROM scores s LEFT JOIN scores p ON p.account_id = s.account_id AND last_day(p.as_of_date + 1) = s.as_of_date
    WHERE s.as_of_date > DATE '2024-01-31' GROUP BY ALL)
SELECT *, 100 * accounts / sum(accounts) OVER (PARTITION BY as_of_date, from_segment) AS pct FROM moves"""


def segment_mix_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the segment mix up to twelve months ahead from historical transition probabilities."""
    month_ends = history.list_month_ends(*PERIOD)
    return history.forecast_segment_mix(
        history.compute_score_snapshots(
            stored_transactions(spark, data_dir), month_ends
        ),
        month_ends[-1],
    )


SEGMENT_MIX_FORECAST_SQL = f"""
WITH RECURSIVE
migration AS MATERIALIZED ({SEGMENT_MIGRATION_MATRIX_SQL}),
segments AS (SELECT unnest(['HIGH_VALUE', 'NEW_CUSTOMER', 'AT_RISK', 'DORMANT']) AS segment),
chances AS MATERIALIZED (
    SELECT segment, coalesce(to_segment, segment) AS next_segment,
           coalesce(accounts / sum(accounts) OVER (PARTITION BY segment), 1) AS chance
    FROM segments LEFT JOIN migration ON from_segment = segment),
forecast AS (
    SELECT 0 AS months_ahead, segment, coalesce(sum(accounts), 0)::DOUBLE AS expected_accounts
    FROM segments LEFT JOIN migration ON to_segment = segment AND as_of_date = DATE '2024-06-30' GROUP BY segment
    UNION ALL
    SELECT months_ahead + 1, next_segment, sum(expected_accounts * chance)
    FROM forecast JOIN chances USING (segment) WHERE months_ahead < 12 GROUP BY ALL)
SELECT * FROM forecast"""


def segment_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the February to April month-end segments against inactivity and lost spend over the next 60 days."""
    return history.backtest_segments(
        stored_transactions(spark, data_dir), history.list_month_ends(*PERIOD)[1:4]
    )


SEGMENT_BACKTEST_SQL = f"""
WITH {sql.build_score_ctes(days=f"{_MONTH_ENDS} WHERE month BETWEEN 2 AND 4")},
outcomes AS (
    SELECT as_of_date, segment, s.account_id,
           count(*) FILTER (transaction_date - as_of_date BETWEEN 1 AND 60) = 0 AS is_silent,
           coalesce(sum(abs(amount)) FILTER (as_of_date - transaction_date BETWEEN 0 AND 59), 0) AS earlier,
           coalesce(sum(abs(amount)) FILTER (transaction_date - as_of_date BETWEEN 1 AND 60), 0) AS later
    FROM scores s JOIN stored_transactions t ON t.account_id = s.account_id AND status = 'COMPLETED' GROUP BY ALL)
SELECT as_of_date, segment, count(*) AS accounts, count(*) FILTER (is_silent) AS silent_accounts,
       100 * silent_accounts / accounts AS silent_pct, sum(earlier)::DECIMAL(28, 2) AS spend_before,
       sum(later)::DECIMAL(28, 2) AS spend_after, sum(if(is_silent, earlier, 0))::DECIMAL(28, 2) AS lost_spend
FROM outcomes GROUP BY as_of_date, segment"""
