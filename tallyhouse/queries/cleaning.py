"""Queries for the individual cleaning steps and the full cleaning pipeline on the raw feed."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.domain import TRANSACTION_FIELDS
from tallyhouse.operators import cleaning
from tallyhouse.operators.dedup import deduplicate_with_counts
from tallyhouse.queries import sql
from tallyhouse.queries.shared import compare_all_rule_sets, read_raw_feed


def dedup_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by transaction id, keeping the first ingested record (valid or not) and a count of its copies."""
    return deduplicate_with_counts(
        read_raw_feed(spark, data_dir).select(
            "ingest_seq", "delivery_id", *TRANSACTION_FIELDS
        )
    )


DEDUP_TRANSACTIONS_SQL = f"""
SELECT ingest_seq, delivery_id, {sql.FIELDS}, count(*) OVER (PARTITION BY transaction_id) AS copies
FROM raw_transactions QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingest_seq) = 1"""


def normalize_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's raw and normalized (uppercased and trimmed) transaction type."""
    return cleaning.normalize_transaction_types(read_raw_feed(spark, data_dir))


NORMALIZE_TYPE_SQL = f"""
WITH {sql.VALIDATED_CTES} SELECT ingest_seq, transaction_type AS raw_type, parsed_type AS transaction_type FROM judged"""


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's parsed date, the matched format, and whether the day/month order is ambiguous."""
    return cleaning.parse_transaction_dates(read_raw_feed(spark, data_dir))


PARSE_DATES_SQL = f"""
WITH {sql.VALIDATED_CTES}
SELECT ingest_seq, parsed_date,
       CASE parsed_date WHEN ymd THEN 'YMD' WHEN dmy THEN 'DMY' WHEN mdy THEN 'MDY' END AS matched_format,
       coalesce(dmy <> mdy, false) AS is_ambiguous
FROM judged"""


def flag_large(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse amounts and flag those that meet the reporting threshold; both columns are null if parsing fails."""
    return cleaning.parse_and_flag_amounts(read_raw_feed(spark, data_dir))


FLAG_LARGE_SQL = f"WITH {sql.VALIDATED_CTES} SELECT ingest_seq, parsed_amount AS amount, is_flagged FROM judged"


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop duplicates and rejects, and return the remaining rows with typed columns and the large-amount flag."""
    return cleaning.get_clean_rows(
        cleaning.deduplicate_and_validate(read_raw_feed(spark, data_dir)), "ingest_seq"
    )


CLEAN_TRANSACTIONS_SQL = f"""
WITH {sql.VALIDATED_CTES} SELECT ingest_seq, {sql.CLEANED_FIELDS}, is_flagged FROM kept WHERE is_clean"""


def rejected_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rejected record's raw values and the first validation rule it fails."""
    return cleaning.get_deduplicated_rejects(read_raw_feed(spark, data_dir))


REJECTED_TRANSACTIONS_SQL = f"""
WITH {sql.VALIDATED_CTES} SELECT ingest_seq, {sql.FIELDS}, rejection_reason FROM kept WHERE NOT is_clean"""


def reject_invalid_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records rejected for a missing or unknown transaction type."""
    return rejected_transactions(spark, data_dir).filter(
        "rejection_reason = 'invalid_transaction_type'"
    )


REJECT_INVALID_TYPE_SQL = (
    f"{REJECTED_TRANSACTIONS_SQL} AND rejection_reason = 'invalid_transaction_type'"
)


def reject_bad_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records with a valid type that are rejected for an unparseable date."""
    return rejected_transactions(spark, data_dir).filter(
        "rejection_reason = 'unparseable_date'"
    )


REJECT_BAD_DATE_SQL = (
    f"{REJECTED_TRANSACTIONS_SQL} AND rejection_reason = 'unparseable_date'"
)


def reject_null_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records with a valid type and date that are rejected for a missing or unparseable amount."""
    return rejected_transactions(spark, data_dir).filter(
        "rejection_reason = 'null_amount'"
    )


REJECT_NULL_AMOUNT_SQL = (
    f"{REJECTED_TRANSACTIONS_SQL} AND rejection_reason = 'null_amount'"
)


def rejects_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected records by rejection reason."""
    return cleaning.count_rejects_by_reason(read_raw_feed(spark, data_dir))


REJECTS_BY_REASON_SQL = f"""
WITH {sql.VALIDATED_CTES} SELECT rejection_reason, count(*) AS count FROM kept WHERE NOT is_clean GROUP BY ALL"""


def cleaning_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the data quality report for a cleaning run, accounting for every input row."""
    return cleaning.build_quality_report(read_raw_feed(spark, data_dir))


CLEANING_COUNTS_SQL = f"""
WITH {sql.VALIDATED_CTES}
SELECT (SELECT count(*) FROM raw_transactions) AS input_rows,
       (SELECT count(*) FROM raw_transactions) - count(*) AS duplicate_rows,
       count(*) FILTER (NOT is_clean) AS rejected_rows,
       count(*) FILTER (is_clean) AS clean_rows,
       count(*) FILTER (is_clean AND is_flagged = 1) AS flagged_rows,
       count(*) FILTER (is_clean AND is_flagged = 0) AS unflagged_rows,
       min(parsed_date) FILTER (is_clean) AS min_date,
       max(parsed_date) FILTER (is_clean) AS max_date
FROM kept"""


def flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clean rows with and without the large-amount flag."""
    return cleaning.count_by_flag(read_raw_feed(spark, data_dir))


FLAG_COUNTS_SQL = f"WITH {sql.VALIDATED_CTES} SELECT is_flagged, count(*) AS count FROM kept WHERE is_clean GROUP BY ALL"


def date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest transaction dates among the clean rows."""
    return cleaning_counts(spark, data_dir).select("min_date", "max_date")


DATE_RANGE_SQL = f"""
WITH {sql.VALIDATED_CTES} SELECT min(parsed_date) AS min_date, max(parsed_date) AS max_date FROM kept WHERE is_clean"""


def configured_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare rejected, clean and flagged row counts across the configured rule sets."""
    return compare_all_rule_sets(
        spark,
        data_dir,
        partial(cleaning.compare_cleaning_rules, read_raw_feed(spark, data_dir)),
    )


CONFIGURED_CLEANING_SQL = f"""
WITH {sql.VALIDATED_CTES},
verdicts AS (
    SELECT rule_set_id,
           CASE WHEN ingest_seq IS NULL THEN NULL
                WHEN NOT coalesce(list_contains(allowed_types, parsed_type), false) THEN 'type'
                WHEN parsed_date IS NULL THEN 'date'
                WHEN parsed_amount IS NULL THEN 'amount'
                ELSE 'clean' END AS verdict,
           abs(parsed_amount) >= flag_threshold AS is_large,
           if(month_first, coalesce(ymd, mdy, dmy), parsed_date) > arrival_date AS is_future
    FROM rule_sets LEFT JOIN kept ON true)
SELECT rule_set_id,
       count(*) FILTER (verdict = 'type') AS invalid_type,
       count(*) FILTER (verdict = 'date') AS bad_date,
       count(*) FILTER (verdict = 'amount') AS bad_amount,
       count(*) FILTER (verdict = 'clean') AS clean_rows,
       count(*) FILTER (verdict = 'clean' AND is_large) AS flagged_rows,
       count(*) FILTER (verdict = 'clean' AND is_future) AS future_rows
FROM verdicts GROUP BY ALL"""
