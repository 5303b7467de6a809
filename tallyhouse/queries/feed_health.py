"""Monitoring queries for the raw feed and the agency inbox."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.domain import TRANSACTION_FIELDS
from tallyhouse.operators import feed_health
from tallyhouse.plans import inbox_intake
from tallyhouse.plans.transaction_etl import LEDGER, run_transaction_etl
from tallyhouse.queries import sql
from tallyhouse.queries.shared import (
    create_warehouse,
    read_raw_feed,
    stored_customers,
    stored_transactions,
)
from tallyhouse.sources.feeds import LineFeed
from tallyhouse.sources.inputs import read_input

_EXPECTED_NAMES = str(list(TRANSACTION_FIELDS))
_CSV_FIELD = '"(?:[^"]|"")*"|[^",]*'

# ``headers``: each file's column names. ``data_lines``: the other non-empty lines, with null fields if malformed.
_INBOX = rf"""
numbered AS (SELECT *, line_seq = min(line_seq) OVER (PARTITION BY file_name) AS is_header FROM inbox_lines),
split_lines AS (
    SELECT line_seq, file_name, is_header,
           regexp_replace(if(is_header, regexp_replace(line_text, '^\x{{FEFF}}', ''), line_text), '\r$', '') AS text,
           CASE WHEN (text || ',') SIMILAR TO '(({_CSV_FIELD}),)*' THEN
               [if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
                FOR field IN regexp_extract_all(text || ',', '({_CSV_FIELD}),', 1)] END AS fields
    FROM numbered),
headers AS (SELECT file_name, coalesce(fields, []) AS names FROM split_lines WHERE is_header),
data_lines AS (
    SELECT line_seq, file_name, names, CASE WHEN len(fields) <= len(names) THEN fields END AS fields
    FROM split_lines JOIN headers USING (file_name) WHERE NOT is_header AND text <> '')"""


def _field_sql(name: str) -> str:
    value_expr = f"fields[list_position(names, '{name}')]"
    return f"CASE WHEN {value_expr} NOT IN {sql.NULL_TOKENS} THEN {value_expr} END"


def _differing_fields_sql(left: str, right: str) -> str:
    diff_exprs = [
        f"if({left}.{name} IS DISTINCT FROM {right}.{name}, '{name}', NULL)"
        for name in TRANSACTION_FIELDS[1:]
    ]
    return f"concat_ws(',', {', '.join(diff_exprs)})"


def read_transactions_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read inbox files with a valid header, numbering records in line order and flagging malformed ones."""
    lines = read_input(spark, data_dir, "inbox_lines")
    return inbox_intake.read_inbox(lines, create_warehouse(spark, data_dir)).drop(
        "malformed_text"
    )


READ_TRANSACTIONS_CSV_SQL = f"""
WITH {_INBOX}
SELECT line_seq, file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_seq) AS record_no,
       {", ".join(f"{_field_sql(name)} AS {name}" for name in TRANSACTION_FIELDS)}, fields IS NULL AS is_malformed
FROM data_lines WHERE list_sort(names) = list_sort({_EXPECTED_NAMES})"""


def inbox_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the inbox records, append them to the stored transactions, and return the newly inserted rows."""
    warehouse = create_warehouse(spark, data_dir, "transactions")
    inbox_intake.load_inbox(read_input(spark, data_dir, "inbox_lines"), warehouse)
    return (
        warehouse.transactions.read()
        .filter("ingest_seq IS NOT NULL")
        .select(*TRANSACTION_FIELDS, "is_flagged")
    )


INBOX_LOAD_JOB_SQL = f"""
WITH raw_transactions AS (
    SELECT *, row_number() OVER (ORDER BY file_name, line_seq) AS ingest_seq, NULL::TIMESTAMPTZ AS received_at
    FROM ({READ_TRANSACTIONS_CSV_SQL}) WHERE NOT is_malformed),
{sql.APPENDED_CTES}
SELECT {sql.FIELDS}, (abs(amount) >= 5000)::INT AS is_flagged FROM appended WHERE is_new"""


def guarded_csv_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load inbox files in name order, skipping malformed files entirely, and return a ledger of line counts."""
    warehouse = create_warehouse(spark, data_dir)
    run_transaction_etl(
        LineFeed(read_input(spark, data_dir, "inbox_lines"), warehouse), warehouse
    )
    detail_columns = (
        "malformed",
        "duplicates",
        "rejected",
        "clean",
        "first_malformed_seq",
        "inserted",
    )
    ledger = warehouse.table(LEDGER).read_or_empty()
    return ledger.selectExpr(
        "file_name", "outcome", "rows_read AS data_lines", *detail_columns
    )


GUARDED_CSV_LOAD_JOB_SQL = f"""
WITH records AS ({READ_TRANSACTIONS_CSV_SQL}), {_INBOX},
raw_transactions AS (
    SELECT *, line_seq AS ingest_seq, NULL::TIMESTAMPTZ AS received_at FROM records WHERE NOT is_malformed),
{sql.VALIDATED_CTES},
file_rows AS (
    SELECT * FROM judged QUALIFY row_number() OVER (PARTITION BY file_name, transaction_id ORDER BY line_seq) = 1),
files AS (
    SELECT h.file_name, list_sort(h.names) = list_sort({_EXPECTED_NAMES}) AS fits, count(line_seq) AS data_lines,
           count(line_seq) - count(fields) AS malformed, count(fields) - count(is_clean) AS duplicates,
           count(rejection_reason) AS rejected, count(*) FILTER (is_clean) AS clean,
           min(line_seq) FILTER (fields IS NULL) AS first_malformed_seq,
           bool_or(is_clean AND NOT is_loadable) AS refused
    FROM headers h LEFT JOIN data_lines d ON d.file_name = h.file_name LEFT JOIN file_rows USING (line_seq)
    GROUP BY ALL),
outcomes AS (
    SELECT *, CASE WHEN NOT fits THEN 'BAD_HEADER' WHEN data_lines = 0 THEN 'EMPTY' WHEN malformed > 0 THEN 'DAMAGED'
                   WHEN refused THEN 'REFUSED' ELSE 'LOADED' END AS outcome
    FROM files),
loaded AS (
    SELECT min(file_name) AS file_name FROM file_rows JOIN outcomes USING (file_name)
    WHERE is_clean AND outcome = 'LOADED' GROUP BY transaction_id)
SELECT file_name, outcome, data_lines, if(fits, malformed, NULL) AS malformed, if(fits, duplicates, NULL) AS duplicates,
       if(fits, rejected, NULL) AS rejected, if(fits, clean, NULL) AS clean,
       if(fits, first_malformed_seq, NULL) AS first_malformed_seq,
       (SELECT count(*) FROM loaded WHERE loaded.file_name = outcomes.file_name) AS inserted
FROM outcomes"""


def schema_drift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each inbox file's column names and amount values for drift from the transaction schema."""
    return inbox_intake.check_schema_drift(
        read_input(spark, data_dir, "inbox_lines"), create_warehouse(spark, data_dir)
    )


SCHEMA_DRIFT_CHECK_SQL = f"""
WITH {_INBOX},
files AS (
    SELECT file_name, names, count(line_seq) AS data_lines, count(line_seq) - count(fields) AS malformed_lines,
           count(*) FILTER ({_field_sql("amount")} NOT SIMILAR TO {sql.NUMBER_PATTERN}) AS text_amounts
    FROM headers LEFT JOIN data_lines USING (file_name, names) GROUP BY ALL),
compared AS (
    SELECT *, [name FOR name IN {_EXPECTED_NAMES} IF NOT list_contains(names, name)] AS missing,
           [name FOR name, place IN names
            IF NOT list_contains({_EXPECTED_NAMES}, name) OR list_position(names, name) < place] AS unexpected
    FROM files)
SELECT file_name, coalesce(array_to_string(missing, ','), '') AS missing_columns,
       coalesce(array_to_string(unexpected, ','), '') AS unexpected_columns, data_lines, malformed_lines, text_amounts,
       CASE WHEN len(missing) + len(unexpected) > 0 THEN 'NAME_DRIFT'
            WHEN data_lines = 0 THEN 'EMPTY'
            WHEN text_amounts > 0 THEN 'TYPE_DRIFT'
            ELSE 'OK' END AS verdict
FROM compared"""


def volume_drop_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each delivery's row count with its source system's previous delivery and alert on drops over 5%."""
    row_counts = feed_health.count_rows_per_delivery(
        read_raw_feed(spark, data_dir), read_input(spark, data_dir, "deliveries")
    )
    return feed_health.detect_volume_drops(row_counts)


VOLUME_DROP_ALERT_SQL = """
WITH sizes AS (
    SELECT delivery_id, source_system, count(ingest_seq) AS row_count,
           lag(row_count) OVER (PARTITION BY source_system ORDER BY delivery_id) AS previous_count
    FROM deliveries LEFT JOIN raw_transactions USING (delivery_id) GROUP BY delivery_id, source_system)
SELECT *, 100 * (row_count - previous_count) / nullif(previous_count, 0) AS change_pct,
       coalesce(row_count < 0.95 * previous_count, false) AS alert
FROM sizes"""


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival lag per source system, to determine when a period is complete enough to score."""
    return feed_health.compute_arrival_lags(
        read_raw_feed(spark, data_dir), read_input(spark, data_dir, "deliveries")
    )


LATE_ARRIVAL_REPORT_SQL = f"""
WITH {sql.VALIDATED_CTES},
lags AS (
    SELECT coalesce(source_system, 'UNKNOWN') AS source_system, (arrival_date - parsed_date)::INT AS lag_days,
           count(*) AS row_count
    FROM kept LEFT JOIN deliveries USING (delivery_id) WHERE is_clean GROUP BY ALL)
SELECT *, 100 * sum(row_count) OVER (PARTITION BY source_system ORDER BY lag_days)
              / sum(row_count) OVER (PARTITION BY source_system) AS cumulative_pct
FROM lags"""


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile redelivered transactions with their stored rows, which an insert-only load would not update."""
    return feed_health.reconcile_with_stored(
        read_raw_feed(spark, data_dir), stored_transactions(spark, data_dir)
    )


LOAD_RECONCILIATION_SQL = f"""
WITH {sql.VALIDATED_CTES}
SELECT transaction_id, {_differing_fields_sql("d", "s")} = '' AS is_identical, {_differing_fields_sql("d", "s")} AS differing_columns,
       s.status AS stored_status, d.status AS delivered_status,
       (d.amount::DECIMAL(19, 2) - s.amount)::DECIMAL(19, 2) AS amount_difference
FROM (SELECT {sql.CLEANED_FIELDS} FROM kept WHERE is_clean) d JOIN stored_transactions s USING (transaction_id)"""


def conflicting_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dropped duplicates whose values differ from the retained record."""
    return feed_health.conflicting_duplicates(read_raw_feed(spark, data_dir))


CONFLICTING_DUPLICATES_SQL = f"""
WITH {sql.VALIDATED_CTES}
SELECT r.ingest_seq, r.delivery_id, transaction_id, k.ingest_seq AS kept_seq,
       {_differing_fields_sql("r", "k")} AS differing_columns, r.delivery_id = k.delivery_id AS same_delivery
FROM raw_transactions r JOIN kept k USING (transaction_id) WHERE differing_columns <> ''"""


def reject_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clean rows to replay for rejected transactions that a later record corrected."""
    return feed_health.recoverable_rejects(read_raw_feed(spark, data_dir))


REJECT_RECOVERY_SQL = f"""
WITH {sql.VALIDATED_CTES},
first_clean AS (
    SELECT {sql.CLEANED_FIELDS}, is_flagged, ingest_seq FROM judged WHERE is_clean
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingest_seq) = 1)
SELECT c.* EXCLUDE (ingest_seq), k.ingest_seq AS rejected_seq, k.rejection_reason, c.ingest_seq AS recovered_seq
FROM first_clean c JOIN kept k USING (transaction_id) WHERE NOT k.is_clean"""


def refusal_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which deliveries the nightly load would refuse and why, so they can be corrected at the source."""
    return feed_health.summarize_refusal_reasons(read_raw_feed(spark, data_dir))


REFUSAL_CAUSES_SQL = f"""
WITH {sql.build_file_load_ctes()}
SELECT delivery_id,
       CASE WHEN transaction_id IS NULL THEN 'null_transaction_id'
            WHEN account_id IS NULL THEN 'null_account_id'
            ELSE 'invalid_status' END AS refusal_reason,
       count(*) AS row_count, min(ingest_seq) AS first_seq
FROM file_rows WHERE is_clean AND NOT is_loadable GROUP BY ALL"""


def misspelt_account_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw account ids that match a customer only after normalizing case and trimming whitespace."""
    return feed_health.find_unnormalized_account_ids(
        read_raw_feed(spark, data_dir), stored_customers(spark, data_dir)
    )


MISSPELT_ACCOUNT_IDS_SQL = f"""
SELECT account_id, {sql.upper_and_strip("account_id")} AS likely_account_id, count(*) AS row_count
FROM raw_transactions ANTI JOIN stored_customers USING (account_id)
WHERE likely_account_id IN (SELECT account_id FROM stored_customers) GROUP BY ALL"""
