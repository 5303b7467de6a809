"""Data profiling of the raw inputs and constraint checks against their target tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.domain import TRANSACTION_FIELDS
from tallyhouse.operators import activity, constraints, profiling
from tallyhouse.queries import sql
from tallyhouse.queries.shared import (
    read_raw_feed,
    stored_customers,
    stored_transactions,
)
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.warehouse import CUSTOMERS, build_transactions_spec

Report = Callable[[DataFrame, constraints.TableSpec], DataFrame]


def _report_on_raw_inputs(
    spark: SparkSession, data_dir: str, report: Report
) -> DataFrame:
    """Run ``report`` on each raw input with its target table spec and union the results, tagged by ``table_name``."""
    transactions_report = report(
        read_raw_feed(spark, data_dir).select(*TRANSACTION_FIELDS),
        build_transactions_spec(),
    )
    customers_report = report(read_input(spark, data_dir, "raw_customers"), CUSTOMERS)
    return transactions_report.select(
        lit("raw_transactions").alias("table_name"), "*"
    ).unionByName(customers_report.withColumn("table_name", lit("raw_customers")))


# ``cells``: both raw inputs unpivoted to one row per value. ``layout``: their columns, listed even for empty inputs.
_CELLS = f"""
cells AS (
    SELECT 'raw_transactions' AS table_name, *, true AS is_cell
    FROM (SELECT {sql.FIELDS} FROM raw_transactions) UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_customers', *, true FROM raw_customers UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))),
layout AS (
    SELECT 'raw_transactions' AS table_name, 7 AS column_count, unnest(split('{sql.FIELDS}', ', ')) AS column_name
    UNION ALL
    SELECT 'raw_customers', 6,
           unnest(['account_id', 'full_name', 'age', 'province', 'customer_since', 'account_type']))"""


def profile_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the shape, missing values and inferred column types of the raw transactions and customers."""
    return _report_on_raw_inputs(
        spark, data_dir, lambda df, _: profiling.profile_columns(df, df.columns)
    )


PROFILE_RAW_COLUMNS_SQL = f"""
WITH {_CELLS}
SELECT table_name, column_name, count(is_cell) AS row_count, column_count,
       count(is_cell) FILTER (text IS NULL OR text IN {sql.NULL_TOKENS}) AS missing_count,
       count(*) FILTER (text SIMILAR TO {sql.NUMBER_PATTERN}) AS numeric_count,
       CASE WHEN missing_count = row_count THEN 'empty'
            WHEN missing_count + count(*) FILTER (text SIMILAR TO ' *[+-]?[0-9]+ *') = row_count THEN 'integer'
            WHEN missing_count + numeric_count = row_count THEN 'decimal'
            ELSE 'text' END AS inferred_type
FROM layout LEFT JOIN cells USING (table_name, column_name) GROUP BY table_name, column_name, column_count"""


def profile_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, column count and inferred column types of the raw feed."""
    profile = profiling.profile_columns(
        read_raw_feed(spark, data_dir), TRANSACTION_FIELDS
    )
    return profile.select("column_name", "row_count", "column_count", "inferred_type")


PROFILE_SHAPE_SQL = f"""
SELECT column_name, row_count, column_count, inferred_type
FROM ({PROFILE_RAW_COLUMNS_SQL}) WHERE table_name = 'raw_transactions'"""


def profile_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each column of the raw feed."""
    null_counts = constraints.count_null_violations(
        read_raw_feed(spark, data_dir), TRANSACTION_FIELDS
    )
    return null_counts.selectExpr("column_name", "violations AS null_count")


PROFILE_NULLS_SQL = f"""
WITH {_CELLS}
SELECT column_name, count(is_cell) - count(text) AS null_count
FROM layout LEFT JOIN cells USING (table_name, column_name) WHERE table_name = 'raw_transactions' GROUP BY ALL"""


def distinct_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw transaction type with its normalized value, validity and row count."""
    return profiling.profile_transaction_types(read_raw_feed(spark, data_dir))


DISTINCT_TYPES_SQL = f"""
WITH {sql.VALIDATED_CTES}
SELECT transaction_type AS raw_type, parsed_type AS normalized_type,
       rejection_reason IS DISTINCT FROM 'invalid_transaction_type' AS is_valid, count(*) AS row_count
FROM judged GROUP BY ALL"""


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each required column of the raw transactions and customers."""
    return _report_on_raw_inputs(
        spark,
        data_dir,
        lambda df, spec: constraints.count_null_violations(df, spec.not_null),
    )


CHECK_NOT_NULL_SQL = f"""
WITH {_CELLS}
SELECT table_name, column_name, count(is_cell) AS rows_checked, count(is_cell) - count(text) AS violations,
       violations = 0 AS passed
FROM layout LEFT JOIN cells USING (table_name, column_name)
WHERE column_name <> 'merchant_category' GROUP BY table_name, column_name"""


def check_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transaction types, statuses and account types outside the allowed values, before normalization."""
    return _report_on_raw_inputs(
        spark,
        data_dir,
        lambda df, spec: constraints.find_domain_violations(df, spec.domains),
    )


CHECK_DOMAINS_SQL = f"""
WITH {_CELLS}
SELECT table_name, column_name, text AS bad_value, count(*) AS violations FROM cells
WHERE CASE column_name WHEN 'transaction_type' THEN text NOT IN ('DEBIT', 'CREDIT', 'TRANSFER', 'FEE')
                       WHEN 'status' THEN text NOT IN ('COMPLETED', 'PENDING', 'FAILED', 'REVERSED')
                       WHEN 'account_type' THEN text NOT IN ('CHEQUING', 'SAVINGS', 'BUSINESS') END
GROUP BY ALL"""


def check_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw customer ages that are not integers or are out of range."""
    return constraints.find_range_violations(
        read_input(spark, data_dir, "raw_customers"), "age", *CUSTOMERS.ranges["age"]
    )


CHECK_RANGES_SQL = """
SELECT age AS bad_value,
       CASE WHEN age NOT SIMILAR TO '-?[0-9]+' THEN 'NOT_INTEGER'
            WHEN TRY_CAST(age AS DOUBLE) < 18 THEN 'BELOW'
            WHEN TRY_CAST(age AS DOUBLE) > 100 THEN 'ABOVE' END AS problem,
       count(*) AS violations, count(DISTINCT account_id) AS accounts
FROM raw_customers WHERE problem IS NOT NULL GROUP BY ALL"""


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate and null primary keys in the raw inputs, distinguishing exact duplicates from conflicts."""
    return _report_on_raw_inputs(
        spark, data_dir, lambda df, spec: constraints.find_key_violations(df, *spec.key)
    )


CHECK_PRIMARY_KEY_SQL = f"""
SELECT 'raw_transactions' AS table_name, transaction_id AS key_value, count(*) AS row_count,
       count(DISTINCT [{sql.FIELDS}]) AS versions
FROM raw_transactions GROUP BY transaction_id HAVING count(*) > 1 OR transaction_id IS NULL
UNION ALL
SELECT 'raw_customers', account_id, count(*), count(DISTINCT [full_name, age, province, customer_since, account_type])
FROM raw_customers GROUP BY account_id HAVING count(*) > 1 OR account_id IS NULL"""


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find scored accounts with no customer profile and flag those present in the next customer file."""
    return activity.find_accounts_without_profile(
        stored_transactions(spark, data_dir),
        stored_customers(spark, data_dir),
        read_input(spark, data_dir, "raw_customers"),
    )


CHECK_FOREIGN_KEY_SQL = """
SELECT account_id, count(*) AS frequency, max(transaction_date) AS last_date,
       EXISTS (FROM raw_customers r WHERE r.account_id = t.account_id) AS in_next_file
FROM stored_transactions t ANTI JOIN stored_customers USING (account_id)
WHERE status = 'COMPLETED' GROUP BY account_id"""
