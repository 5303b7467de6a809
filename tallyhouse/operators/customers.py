"""Validation of the customer file. Values are checked as delivered, without trimming or case normalization."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnotnull, isnull, struct, when

from tallyhouse.domain import ACCOUNT_TYPES, AGE_RANGE, CUSTOMER_FIELDS
from tallyhouse.functions.dates import iso_date
from tallyhouse.functions.text import is_one_of
from tallyhouse.operators.joins import lookup_join
from tallyhouse.scratch import materialize


def validate_customers(records: DataFrame) -> DataFrame:
    """Return the distinct rows with ``parsed_age``, ``parsed_since`` and ``quarantine_reason`` (null if valid).

    If an account has conflicting rows, all of them are quarantined. A single account id, or the null id, may be heavily
    skewed, so rows are counted with an aggregation rather than a window.
    """
    distinct_rows = materialize(records.select(*CUSTOMER_FIELDS).distinct())
    conflicts = materialize(
        distinct_rows.groupBy("account_id")
        .agg(count("*").alias("versions"))
        .filter("versions > 1")
    )
    reason = (
        when(isnull("account_id"), "null_account_id")
        .when(isnull("full_name"), "null_full_name")
        .when(
            isnull("parsed_age") | ~col("parsed_age").between(*AGE_RANGE), "invalid_age"
        )
        .when(isnull("province"), "null_province")
        .when(isnull("parsed_since"), "invalid_customer_since")
        .when(~is_one_of(col("account_type"), ACCOUNT_TYPES), "invalid_account_type")
        .when(isnotnull("versions"), "conflicting_rows")
    )
    parsed_age = when(col("age").rlike(r"^\d+\z"), col("age").try_cast("int"))
    return (
        lookup_join(
            distinct_rows,
            conflicts,
            ["account_id"],
            row_id=struct(*CUSTOMER_FIELDS),
            how="left",
        )
        .withColumns(
            {"parsed_age": parsed_age, "parsed_since": iso_date(col("customer_since"))}
        )
        .withColumn("quarantine_reason", reason)
    )


def get_valid_customers(validated: DataFrame) -> DataFrame:
    """Return one typed customer profile for each account with a valid row."""
    typed = validated.withColumns(
        {"age": col("parsed_age"), "customer_since": col("parsed_since")}
    )
    return typed.filter("quarantine_reason IS NULL").select(*CUSTOMER_FIELDS)


def get_invalid_customers(validated: DataFrame) -> DataFrame:
    """Return the raw fields and ``quarantine_reason`` of each distinct invalid row."""
    return validated.filter("quarantine_reason IS NOT NULL").select(
        *CUSTOMER_FIELDS, "quarantine_reason"
    )
