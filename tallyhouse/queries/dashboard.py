"""Dashboard chart datasets and the jobs that publish them."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import segment_reports
from tallyhouse.plans.dashboard import (
    flatten_dashboard_metrics,
    read_dashboard,
    run_dashboard,
)
from tallyhouse.plans.end_to_end import DASHBOARD_FOLDER, run_all
from tallyhouse.queries import sql
from tallyhouse.queries.shared import (
    customers_as_csv,
    feed_as_csv,
    create_warehouse,
    stored_customers,
    score_stored_transactions,
)


def segment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's account count and portfolio share for the risk distribution chart."""
    return segment_reports.segment_share(score_stored_transactions(spark, data_dir))


SEGMENT_SHARE_SQL = f"""
WITH {sql.SCORE_CTES}
SELECT segment, count(*) AS count, {sql.round_half_up("100 * count(*) / sum(count(*)) OVER ()", 1)} AS pct
FROM scores GROUP BY segment ORDER BY count DESC, segment"""


def segment_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's average transaction amount and frequency for the spend chart."""
    return segment_reports.segment_spend(score_stored_transactions(spark, data_dir))


SEGMENT_SPEND_SQL = f"""
WITH {sql.SCORE_CTES}
SELECT segment, {sql.round_half_up("avg(monetary_avg)", 2)} AS avg_spend, {sql.round_half_up("avg(frequency)", 1)} AS avg_freq
FROM scores GROUP BY ALL ORDER BY avg_spend DESC, segment"""


def portfolio_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize portfolio health in a single row, with an alert when over 40% of accounts are at risk."""
    return segment_reports.portfolio_summary(score_stored_transactions(spark, data_dir))


PORTFOLIO_SUMMARY_SQL = f"""
WITH {sql.SCORE_CTES}
SELECT count(*) AS total, count(*) FILTER (segment = 'HIGH_VALUE') AS high_value,
       count(*) FILTER (segment = 'AT_RISK') AS at_risk, count(*) FILTER (segment = 'DORMANT') AS dormant,
       {sql.round_half_up("avg(monetary_avg)", 2)} AS avg_spend,
       {sql.round_half_up("100 * at_risk / nullif(total, 0)", 1)} AS at_risk_pct,
       100 * at_risk > 40 * total AS alert
FROM scores"""


def at_risk_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the at-risk percentage and alert flag, for a monitoring system to poll."""
    return portfolio_summary(spark, data_dir).select("at_risk_pct", "alert")


AT_RISK_ALERT_SQL = f"SELECT at_risk_pct, alert FROM ({PORTFOLIO_SUMMARY_SQL})"


def province_segment_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accounts per province, pivoted by segment."""
    return segment_reports.province_segment_pivot(
        score_stored_transactions(spark, data_dir), stored_customers(spark, data_dir)
    )


PROVINCE_SEGMENT_PIVOT_SQL = f"""
WITH {sql.SCORE_CTES}
PIVOT (SELECT province, lower(segment) AS segment FROM scores JOIN stored_customers USING (account_id))
ON segment IN ('high_value', 'new_customer', 'at_risk', 'dormant') USING count(*) GROUP BY province"""


def province_segment_cumulative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's lower and upper bounds in the stacked bar chart by province."""
    return segment_reports.build_province_segment_stack(
        score_stored_transactions(spark, data_dir), stored_customers(spark, data_dir)
    )


PROVINCE_SEGMENT_CUMULATIVE_SQL = f"""
WITH {sql.SCORE_CTES},
stack(segment, stack_order) AS (VALUES ('HIGH_VALUE', 1), ('NEW_CUSTOMER', 2), ('AT_RISK', 3), ('DORMANT', 4)),
placed AS (
    SELECT province, stack_order AS place
    FROM scores JOIN stored_customers USING (account_id) JOIN stack USING (segment))
SELECT province, segment, stack_order, count(*) FILTER (place = stack_order) AS count,
       count(*) FILTER (place < stack_order) AS bar_bottom, count(*) FILTER (place <= stack_order) AS bar_top
FROM placed, stack GROUP BY ALL"""


def rfm_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return account counts per total RFM score and the portfolio mean for the score distribution chart."""
    return segment_reports.total_histogram(score_stored_transactions(spark, data_dir))


RFM_HISTOGRAM_SQL = f"""
WITH {sql.SCORE_CTES}
SELECT bar::INT AS rfm_total, count(account_id) AS accounts, (SELECT avg(rfm_total) FROM scores) AS mean_total
FROM range(3, 10) bars(bar) LEFT JOIN scores ON rfm_total = bar GROUP BY bar"""


def recency_frequency_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one point per account for the recency vs. frequency scatter plot."""
    return segment_reports.get_recency_frequency_points(
        score_stored_transactions(spark, data_dir)
    )


RECENCY_FREQUENCY_POINTS_SQL = f"""
WITH {sql.SCORE_CTES} SELECT account_id, recency_days, frequency, monetary_avg, segment FROM scores"""


def recency_frequency_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the recency vs. frequency plot into weighted points so it scales to millions of accounts."""
    return segment_reports.compute_recency_frequency_density(
        score_stored_transactions(spark, data_dir)
    )


RECENCY_FREQUENCY_DENSITY_SQL = f"""
WITH {sql.SCORE_CTES}
SELECT segment, recency_days, frequency, count(*) AS accounts, avg(monetary_avg) AS avg_spend
FROM scores GROUP BY ALL"""


def risk_dashboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the scores, publish all dashboard datasets from them, and return the published metrics."""
    warehouse = create_warehouse(spark, data_dir, "customers")
    warehouse.scores.replace(score_stored_transactions(spark, data_dir))
    output_dir = warehouse.path(DASHBOARD_FOLDER)
    run_dashboard(warehouse.scores, warehouse.customers, output_dir)
    return flatten_dashboard_metrics(read_dashboard(spark, output_dir))


RISK_DASHBOARD_JOB_SQL = f"""
WITH shares AS ({SEGMENT_SHARE_SQL}), spend AS ({SEGMENT_SPEND_SQL}), bars AS ({RFM_HISTOGRAM_SQL}),
     health AS ({PORTFOLIO_SUMMARY_SQL}), {sql.SCORE_CTES}
SELECT 'segments' AS panel, segment, 'count' AS label, count::DOUBLE AS value FROM shares
UNION ALL SELECT 'segments', segment, 'pct', pct FROM shares
UNION ALL SELECT 'spend', segment, 'avg_spend', avg_spend FROM spend
UNION ALL SELECT 'spend', segment, 'avg_freq', avg_freq FROM spend
UNION ALL SELECT 'province', segment, province, count(*)
          FROM scores JOIN stored_customers USING (account_id) GROUP BY segment, province
UNION ALL SELECT 'histogram', 'ALL', rfm_total::VARCHAR, accounts FROM bars
UNION ALL SELECT 'histogram', 'ALL', 'mean', avg(rfm_total) FROM scores
UNION ALL SELECT 'summary', 'ALL', 'total', total FROM health
UNION ALL SELECT 'summary', 'ALL', 'avg_spend', avg_spend FROM health
UNION ALL SELECT 'summary', 'ALL', 'alert', alert::INT FROM health"""


def raw_to_dashboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the load, segmentation and dashboard jobs from the raw CSV files and return a per-segment overview."""
    warehouse = create_warehouse(spark, data_dir)
    with feed_as_csv(spark, data_dir) as feed, customers_as_csv(
        spark, data_dir
    ) as customer_file:
        run_all(feed, customer_file, warehouse)
    return segment_reports.build_segment_overview(
        warehouse.scores.read(), warehouse.customers.read()
    )


RAW_TO_DASHBOARD_JOB_SQL = f"""
WITH {sql.build_file_load_ctes()}, {sql.VALID_CUSTOMERS_CTES}, {sql.build_score_ctes("loaded")}
SELECT segment, count(*) AS customers, count(full_name) AS with_profile, sum(frequency)::BIGINT AS completed_rows,
       {sql.round_half_up("100 * customers / sum(customers) OVER ()", 1)} AS pct,
       {sql.round_half_up("avg(rfm_total)", 2)} AS avg_rfm, {sql.round_half_up("avg(monetary_avg)", 2)} AS avg_spend,
       100 * sum(if(segment = 'AT_RISK', customers, 0)) OVER () > 40 * sum(customers) OVER () AS alert
FROM scores LEFT JOIN valid_customers USING (account_id) GROUP BY segment"""
