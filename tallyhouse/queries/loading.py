"""Load jobs that run on the input tables. Each job reads back and returns its output.

Load timestamps and run ids are nondeterministic, so the reference SQL omits those columns.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from tallyhouse.domain import TRANSACTION_FIELDS
from tallyhouse.operators.activity import build_account_overview
from tallyhouse.plans import backfill, customer_load, publishing
from tallyhouse.plans.audit import read_run_audit, generate_run_id
from tallyhouse.plans.segmentation import refresh_scores
from tallyhouse.plans.transaction_etl import LEDGER, run_transaction_etl
from tallyhouse.queries import sql
from tallyhouse.queries.shared import (
    customers_as_csv,
    feed_as_csv,
    create_warehouse,
    read_raw_feed,
)
from tallyhouse.sources.csv_files import read_customer_file
from tallyhouse.sources.feeds import TableFeed
from tallyhouse.sources.inputs import read_input


def transaction_etl_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV feed into an empty warehouse, atomically per file, and return the transactions."""
    warehouse = create_warehouse(spark, data_dir)
    with feed_as_csv(spark, data_dir) as feed:
        run_transaction_etl(feed, warehouse)
    return warehouse.transactions.read().select(
        *TRANSACTION_FIELDS, "is_flagged", "loaded_at"
    )


TRANSACTION_ETL_JOB_SQL = (
    f"WITH {sql.build_file_load_ctes()} SELECT {sql.FIELDS}, is_flagged FROM loaded"
)


def etl_restart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load half the backlog into the stored transactions, restart to load the rest, and return the ledger."""
    warehouse = create_warehouse(spark, data_dir, "transactions")
    deliveries = read_input(spark, data_dir, "deliveries")
    feed = TableFeed(read_raw_feed(spark, data_dir), deliveries)
    run_transaction_etl(feed, warehouse, max_files=deliveries.count() // 2)
    run_transaction_etl(feed, warehouse)
    ledger = warehouse.table(LEDGER).read_or_empty()
    return ledger.select(
        "delivery_id",
        "outcome",
        "rows_read",
        "duplicates",
        "rejected",
        "clean",
        "inserted",
    )


ETL_RESTART_JOB_SQL = f"""
WITH {sql.build_file_load_ctes("SELECT transaction_id FROM stored_transactions")},
files AS (SELECT delivery_id FROM deliveries UNION SELECT delivery_id FROM raw_transactions)
SELECT delivery_id,
       CASE WHEN count(copies) = 0 THEN 'EMPTY'
            WHEN bool_or(is_clean AND NOT is_loadable) THEN 'REFUSED'
            ELSE 'LOADED' END AS outcome,
       coalesce(sum(copies), 0)::BIGINT AS rows_read,
       coalesce(sum(copies - 1), 0)::BIGINT AS duplicates,
       count(rejection_reason) AS rejected,
       count(*) FILTER (is_clean) AS clean,
       (SELECT count(*) FROM loaded WHERE loaded.delivery_id = files.delivery_id) AS inserted
FROM files LEFT JOIN file_rows USING (delivery_id) GROUP BY delivery_id"""


def append_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the entire feed into the stored transactions (insert-only) and return the full table."""
    warehouse = create_warehouse(spark, data_dir, "transactions")
    backfill.append_feed(read_raw_feed(spark, data_dir), warehouse)
    is_new = isnotnull("ingest_seq").alias("is_new")
    return warehouse.transactions.read().select(
        *TRANSACTION_FIELDS, "is_flagged", is_new
    )


APPEND_TRANSACTIONS_SQL = f"""
WITH {sql.APPENDED_CTES} SELECT {sql.FIELDS}, (abs(amount) >= 5000)::INT AS is_flagged, is_new FROM appended"""


def status_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the stored transactions, updating the status on a match, and return the full table."""
    merged = backfill.upsert_statuses(
        read_raw_feed(spark, data_dir),
        create_warehouse(spark, data_dir, "transactions"),
    )
    return merged.select(*TRANSACTION_FIELDS, "merge_action")


STATUS_UPSERT_SQL = f"""
WITH {sql.VALIDATED_CTES},
delivered AS (
    SELECT {sql.CLEANED_FIELDS}, arg_max(status, ingest_seq) OVER (PARTITION BY transaction_id) AS latest
    FROM judged WHERE is_loadable QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingest_seq) = 1)
SELECT s.* EXCLUDE (loaded_at) REPLACE (coalesce(latest, s.status) AS status),
       if(latest <> s.status, 'UPDATED', 'UNCHANGED') AS merge_action
FROM stored_transactions s LEFT JOIN delivered d ON s.transaction_id = d.transaction_id
UNION ALL
SELECT * EXCLUDE (status), 'INSERTED' FROM delivered ANTI JOIN stored_transactions USING (transaction_id)"""


def write_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each rejected record's raw values and rejection reason to CSV and return the written rows."""
    return backfill.write_rejects(
        read_raw_feed(spark, data_dir), create_warehouse(spark, data_dir)
    )


WRITE_REJECTS_SQL = f"WITH {sql.VALIDATED_CTES} SELECT {sql.FIELDS}, rejection_reason FROM kept WHERE NOT is_clean"


def run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the feed and refresh the scores under one run id, and return that run's audit metrics."""
    warehouse = create_warehouse(spark, data_dir, "transactions")
    run_id = generate_run_id()
    backfill.append_feed(read_raw_feed(spark, data_dir), warehouse, run_id)
    refresh_scores(warehouse, run_id)
    return read_run_audit(warehouse, run_id)


RUN_AUDIT_SQL = f"""
WITH {sql.APPENDED_CTES}
SELECT 'extract' AS stage, 'rows_read' AS metric, count(*) AS value FROM raw_transactions
UNION ALL SELECT 'transform', 'duplicates_removed', count(*) FROM judged ANTI JOIN kept USING (ingest_seq)
UNION ALL SELECT 'transform', reason, count(ingest_seq)
          FROM unnest(['invalid_transaction_type', 'unparseable_date', 'null_amount']) reasons(reason)
          LEFT JOIN kept ON rejection_reason = reason GROUP BY reason
UNION ALL SELECT 'transform', 'clean', count(*) FROM kept WHERE is_clean
UNION ALL SELECT 'transform', 'flagged', count(*) FROM kept WHERE is_clean AND is_flagged = 1
UNION ALL SELECT 'load', 'unloadable', count(*) FROM kept WHERE is_clean AND NOT is_loadable
UNION ALL SELECT 'load', 'already_stored', count(*)
          FROM kept SEMI JOIN stored_transactions USING (transaction_id) WHERE is_loadable
UNION ALL SELECT 'load', 'inserted', count(*) FROM appended WHERE is_new
UNION ALL SELECT 'load', 'total_rows', count(*) FROM appended
UNION ALL SELECT 'score', 'completed_rows', count(*) FROM appended WHERE status = 'COMPLETED'
UNION ALL SELECT 'score', 'accounts_scored', count(DISTINCT account_id) FROM appended WHERE status = 'COMPLETED'"""


def load_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the customers table with the valid rows of the customer CSV and return the table."""
    warehouse = create_warehouse(spark, data_dir, "customers")
    with customers_as_csv(spark, data_dir) as customer_file:
        customer_load.replace_customers(
            read_customer_file(spark, customer_file), warehouse
        )
    return warehouse.customers.read()


LOAD_CUSTOMERS_SQL = f"WITH {sql.VALID_CUSTOMERS_CTES} SELECT * FROM valid_customers"


def customer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the customer file into the customers table without deleting any account, and return the table."""
    warehouse = create_warehouse(spark, data_dir, "customers")
    return customer_load.upsert_customers(
        read_input(spark, data_dir, "raw_customers"), warehouse
    )


CUSTOMER_UPSERT_SQL = f"""
WITH {sql.VALID_CUSTOMERS_CTES}
SELECT v.*,
       CASE WHEN s.account_id IS NULL THEN 'INSERTED' WHEN v = s THEN 'UNCHANGED' ELSE 'UPDATED' END AS merge_action
FROM valid_customers v LEFT JOIN stored_customers s ON v.account_id = s.account_id
UNION ALL
SELECT *, 'KEPT' FROM stored_customers ANTI JOIN valid_customers USING (account_id)"""


def apply_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert only the business columns of the stored transactions and return the table with defaults applied."""
    table = create_warehouse(spark, data_dir).transactions
    table.create_if_absent()
    table.append(
        read_input(spark, data_dir, "stored_transactions").select(*TRANSACTION_FIELDS)
    )
    return table.read().select(*TRANSACTION_FIELDS, "is_flagged", "loaded_at")


APPLY_DEFAULTS_SQL = f"SELECT {sql.FIELDS}, 0 AS is_flagged FROM stored_transactions"


def ensure_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the main tables if they do not exist and return the row count of each."""
    tables = create_warehouse(
        spark, data_dir, "transactions", "customers"
    ).create_tables()
    row_counts = [
        table.read().selectExpr(
            f"'{table.spec.name}' AS table_name", "count(*) AS row_count"
        )
        for table in tables
    ]
    return reduce(DataFrame.unionByName, row_counts)


ENSURE_TABLES_SQL = """
SELECT 'transactions' AS table_name, count(*) AS row_count FROM stored_transactions
UNION ALL SELECT 'customers', count(*) FROM stored_customers
UNION ALL SELECT 'rfm_scores', 0"""


def publish_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored tables, load the raw data and republish; return an account overview of the Parquet output."""
    warehouse = create_warehouse(spark, data_dir, "transactions", "customers")
    output_dir = warehouse.path("published")
    customers = read_input(spark, data_dir, "raw_customers")
    publishing.publish_tables(warehouse, output_dir)
    publishing.load_and_publish(
        read_raw_feed(spark, data_dir), customers, warehouse, output_dir
    )
    published_dfs = [
        spark.read.parquet(f"{output_dir}/{name}")
        for name in ("transactions", "customers", "rfm_scores")
    ]
    return build_account_overview(*published_dfs)


PUBLISH_TABLES_JOB_SQL = f"""
WITH {sql.APPENDED_CTES}, {sql.VALID_CUSTOMERS_CTES}, {sql.build_score_ctes("appended")}
SELECT account_id, province, account_type, rfm_total, segment, count(transaction_id) AS row_count,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS net_amount, count(*) FILTER (abs(amount) >= 5000) AS flagged_rows,
       max(transaction_date) AS last_date
FROM appended FULL JOIN valid_customers USING (account_id) FULL JOIN scores USING (account_id) GROUP BY ALL"""
