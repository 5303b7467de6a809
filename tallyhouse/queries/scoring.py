"""RFM metrics, scores and segments computed from stored transactions, and the jobs that refresh them."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import rfm
from tallyhouse.plans.account_totals import refresh_totals
from tallyhouse.plans.backfill import append_feed
from tallyhouse.plans.rescoring import publish_segment_changes
from tallyhouse.plans.segmentation import refresh_scores, run_segmentation
from tallyhouse.queries import sql
from tallyhouse.queries.shared import (
    customers_as_csv,
    compare_all_rule_sets,
    create_warehouse,
    read_raw_feed,
    score_stored_transactions,
    stored_transactions,
)


def completed_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scoring input: the account, date and amount of each completed stored transaction."""
    return rfm.filter_completed(stored_transactions(spark, data_dir)).select(
        "account_id", "transaction_date", "amount"
    )


COMPLETED_TRANSACTIONS_SQL = """
SELECT account_id, transaction_date, amount FROM stored_transactions WHERE status = 'COMPLETED'"""


def rfm_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's recency, frequency and average absolute transaction amount."""
    return rfm.compute_account_metrics(stored_transactions(spark, data_dir)).select(
        "account_id", "last_date", *rfm.METRICS
    )


RFM_METRICS_SQL = f"WITH {sql.SCORE_CTES} SELECT account_id, last_date, recency_days, frequency, monetary_avg FROM metrics"


def rfm_tertile_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each metric's exact tertile edges and the account count per bin."""
    return rfm.compute_tertile_edges(rfm_metrics(spark, data_dir).select(*rfm.METRICS))


RFM_TERTILE_EDGES_SQL = f"""
WITH {sql.SCORE_CTES},
measures AS (
    FROM (SELECT COLUMNS('recency_days|frequency|monetary_avg')::DOUBLE FROM metrics)
    UNPIVOT (value FOR metric IN (COLUMNS(*)))),
sorted_values AS (SELECT metric, list(value ORDER BY value) AS v, count(*) - 1 AS n FROM measures GROUP BY ALL),
edges AS (
    SELECT metric, [v[k * n // 3 + 1] + coalesce(v[k * n // 3 + 2] - v[k * n // 3 + 1], 0) * (k * n % 3) / 3
                    FOR k IN [1, 2]] AS edge
    FROM sorted_values)
SELECT metric, min(value) AS min_value, edge[1] AS lower_edge, edge[2] AS upper_edge, max(value) AS max_value,
       count(*) FILTER (value <= edge[1]) AS low_accounts,
       count(*) FILTER (value > edge[1] AND value <= edge[2]) AS middle_accounts,
       count(*) FILTER (value > edge[2]) AS high_accounts
FROM measures JOIN edges USING (metric) GROUP BY ALL"""


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's RFM metrics, tertile scores and total score."""
    return (
        score_stored_transactions(spark, data_dir)
        .select(*rfm.SCORE_COLUMNS)
        .drop("segment")
    )


RFM_SCORES_SQL = f"WITH {sql.SCORE_CTES} SELECT * EXCLUDE (segment) FROM (SELECT {sql.SCORE_FIELDS} FROM scores)"


def assign_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's segment with the recency and total scores that determine it."""
    return score_stored_transactions(spark, data_dir).select(
        "account_id", "r_score", "rfm_total", "segment"
    )


ASSIGN_SEGMENTS_SQL = (
    f"WITH {sql.SCORE_CTES} SELECT account_id, r_score, rfm_total, segment FROM scores"
)


def configured_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the segment mix and at-risk alert for each configured rule set."""
    metrics = rfm_metrics(spark, data_dir).select(*rfm.METRICS)
    return compare_all_rule_sets(
        spark, data_dir, partial(rfm.compare_scoring_rules, metrics)
    )


CONFIGURED_SEGMENTS_SQL = f"""
WITH {sql.SCORE_CTES},
ranked AS (
    SELECT other_accounts, [rank() OVER (ORDER BY recency_days), rank() OVER (ORDER BY frequency),
                            rank() OVER (ORDER BY monetary_avg)] AS ranks
    FROM metrics),
bins AS (
    SELECT *, [1 + len([k FOR k IN range(1, score_bins) IF place - 1 > k * other_accounts // score_bins])
               FOR place IN ranks] AS b
    FROM ranked, rule_sets),
segments AS (
    SELECT rule_set_id, alert_pct, score_bins + 1 - b[1] + b[2] + b[3] AS total,
           CASE WHEN total >= high_value_min THEN 'HIGH_VALUE'
                WHEN total >= new_customer_min AND b[1] = 1 THEN 'NEW_CUSTOMER'
                WHEN total >= at_risk_min THEN 'AT_RISK'
                ELSE 'DORMANT' END AS segment
    FROM bins)
SELECT rule_set_id, segment, count(*) AS customers, 100 * customers / sum(customers) OVER same AS pct,
       avg(total) AS avg_total,
       100 * sum(if(segment = 'AT_RISK', customers, 0)) OVER same > alert_pct * sum(customers) OVER same AS alert
FROM segments GROUP BY rule_set_id, alert_pct, segment WINDOW same AS (PARTITION BY rule_set_id)"""


def replace_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the score table with recomputed, validated scores and read them back."""
    return refresh_scores(create_warehouse(spark, data_dir, "transactions")).select(
        *rfm.SCORE_COLUMNS
    )


REPLACE_RFM_SCORES_SQL = f"WITH {sql.SCORE_CTES} SELECT {sql.SCORE_FIELDS} FROM scores"


def customer_segmentation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all accounts, overwrite the customer and score tables, and return the score table."""
    warehouse = create_warehouse(spark, data_dir, "transactions")
    with customers_as_csv(spark, data_dir) as customers_path:
        run_segmentation(customers_path, warehouse)
    return warehouse.scores.read()


CUSTOMER_SEGMENTATION_JOB_SQL = REPLACE_RFM_SCORES_SQL


def segment_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score accounts before and after backfilling the feed, and return those whose segment changed."""
    warehouse = create_warehouse(spark, data_dir, "transactions")
    refresh_scores(warehouse)
    append_feed(read_raw_feed(spark, data_dir), warehouse)
    return publish_segment_changes(warehouse).drop("changed_at")


SEGMENT_CHANGE_FEED_SQL = f"""
WITH {sql.APPENDED_CTES},
earlier AS (WITH {sql.SCORE_CTES} FROM scores),
later AS (WITH {sql.build_score_ctes("appended")} FROM scores),
added AS (SELECT account_id, count(*) FILTER (is_new AND status = 'COMPLETED') AS new_rows FROM appended GROUP BY ALL)
SELECT account_id, earlier.segment AS old_segment, later.segment AS new_segment,
       earlier.rfm_total AS old_total, later.rfm_total AS new_total, new_rows
FROM later JOIN added USING (account_id) LEFT JOIN earlier USING (account_id)
WHERE earlier.segment IS DISTINCT FROM later.segment"""


def incremental_rfm_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate stored transactions per account, incrementally merge new feed records, and return the totals."""
    warehouse = create_warehouse(spark, data_dir, "transactions")
    refresh_totals(warehouse)
    append_feed(read_raw_feed(spark, data_dir), warehouse)
    return rfm.add_rfm_metrics(refresh_totals(warehouse), warehouse.rules.as_of).select(
        "account_id",
        "last_date",
        "frequency",
        "total_spend",
        "monetary_avg",
        "recency_days",
        "merge_action",
    )


INCREMENTAL_RFM_MERGE_SQL = f"""
WITH {sql.APPENDED_CTES}
SELECT account_id, max(transaction_date) AS last_date, count(*) AS frequency,
       sum(abs(amount))::DECIMAL(28, 2) AS total_spend, avg(abs(amount)) AS monetary_avg,
       (DATE '2024-06-30' - last_date)::INT AS recency_days,
       CASE WHEN bool_and(is_new) THEN 'INSERTED' WHEN bool_or(is_new) THEN 'UPDATED' ELSE 'UNCHANGED' END
           AS merge_action
FROM appended WHERE status = 'COMPLETED' GROUP BY account_id"""
