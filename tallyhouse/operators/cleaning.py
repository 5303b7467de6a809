"""Cleaning of delivered transactions.

:func:`validate_records` tags each record with its parsed values and the first rule that it fails. Clean rows, rejects
and counts are all derived from that result, so they always reconcile.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count_if,
    element_at,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tallyhouse.domain import REJECTION_REASONS, STATUSES, TRANSACTION_FIELDS
from tallyhouse.functions.dates import (
    day_first_date,
    month_first_date,
    parse_date,
    utc_date,
    parse_year_first_date,
)
from tallyhouse.functions.numbers import is_large_amount, parse_amount
from tallyhouse.functions.text import is_one_of, normalize_type
from tallyhouse.operators.dedup import (
    filter_by_positions,
    deduplicate_by_key,
    get_first_positions,
    deduplicate_columnwise,
)
from tallyhouse.operators.joins import KeyBloomFilter
from tallyhouse.rules import DEFAULT_RULES, Rules
from tallyhouse.scratch import materialize

# Maps each raw field to the column that holds its cleaned value after validation.
_PARSED_COLUMNS = {
    "transaction_date": "parsed_date",
    "amount": "parsed_amount",
    "transaction_type": "parsed_type",
}


def _add_columns_evaluated_once(records: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated once per row.

    Spark inlines a projection's expressions into every downstream filter on them, but not those of a generator.
    """
    for name, expression in columns.items():
        records = records.withColumn(name, explode(array(expression)))
    return records


def _rejection_reason(has_allowed_type: Column) -> Column:
    bad_type, bad_date, bad_amount = REJECTION_REASONS
    return (
        when(~has_allowed_type, bad_type)
        .when(isnull("parsed_date"), bad_date)
        .when(isnull("parsed_amount"), bad_amount)
    )


def _refusal_reason() -> Column:
    """Return the first transactions table constraint that a record violates, or null. Clean records can fail too."""
    return (
        when(isnull("transaction_id"), "null_transaction_id")
        .when(isnull("account_id"), "null_account_id")
        .when(~is_one_of(col("status"), STATUSES), "invalid_status")
    )


def validate_records(records: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Parse and validate delivered records, leaving the raw columns unchanged.

    Adds ``parsed_type``, ``parsed_date``, ``parsed_amount``, ``is_flagged`` and ``rejection_reason``, which names the
    first cleaning rule that the record fails and is null for a clean record.
    """
    parsed = _add_columns_evaluated_once(
        records,
        parsed_amount=parse_amount(col("amount")),
        parsed_type=normalize_type(col("transaction_type")),
        parsed_date=parse_date(col("transaction_date"), rules.month_first),
    )
    is_flagged = is_large_amount("parsed_amount", rules.flag_threshold).cast("int")
    reason = _rejection_reason(is_one_of(col("parsed_type"), rules.allowed_types))
    return parsed.withColumns({"is_flagged": is_flagged, "rejection_reason": reason})


def deduplicate_and_validate(
    records: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Validate the first record of each transaction id. A valid duplicate does not replace an invalid first record."""
    return validate_records(deduplicate_by_key(records), rules)


def cleaned_fields() -> list[Column]:
    """Return the seven transaction fields of a validated record, using the parsed type, date and amount."""
    return [
        col(_PARSED_COLUMNS[name]).alias(name) if name in _PARSED_COLUMNS else col(name)
        for name in TRANSACTION_FIELDS
    ]


def get_clean_rows(validated: DataFrame, *extra_columns: str) -> DataFrame:
    """Return ``extra_columns``, the cleaned fields and ``is_flagged`` for records that pass every cleaning rule."""
    return validated.filter("rejection_reason IS NULL").select(
        *extra_columns, *cleaned_fields(), "is_flagged"
    )


def is_loadable() -> Column:
    """Return whether a validated record is clean and satisfies the transactions table constraints."""
    return isnull("rejection_reason") & isnull(_refusal_reason())


def get_loadable_rows(validated: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the clean rows that satisfy the transactions table constraints."""
    return get_clean_rows(validated.filter(is_loadable()), *extra_columns)


def get_rejected_rows(validated: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the raw fields and ``rejection_reason`` of records that fail a cleaning rule."""
    return validated.filter("rejection_reason IS NOT NULL").select(
        *extra_columns, *TRANSACTION_FIELDS, "rejection_reason"
    )


def get_deduplicated_rejects(
    records: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the records that :func:`deduplicate_and_validate` rejects, with their ``ingest_seq``.

    The payload of clean records is never shuffled. First records are looked up only for ids that may have a reject.
    """
    rejects = materialize(
        get_rejected_rows(validate_records(records, rules), "ingest_seq")
    )
    candidates = KeyBloomFilter(rejects.select("transaction_id")).passing(
        records.select("transaction_id", "ingest_seq")
    )
    return filter_by_positions(rejects, get_first_positions(materialize(candidates)))


def get_deduplicated_validation_results(
    records: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Like :func:`deduplicate_and_validate`, but adds ``is_clean`` and ``copies``. Intended for count-only reports.

    Validation runs before deduplication, so only a few numeric values per id are shuffled and no sort is needed.
    """
    return deduplicate_columnwise(
        validate_records(records, rules).withColumn(
            "is_clean", isnull("rejection_reason")
        ),
        records,
    )


def get_unloadable_rows(validated: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the raw fields and ``refusal_reason`` of clean records that violate a transactions table constraint."""
    clean = validated.filter("rejection_reason IS NULL").withColumn(
        "refusal_reason", _refusal_reason()
    )
    return clean.filter("refusal_reason IS NOT NULL").select(
        *extra_columns, *TRANSACTION_FIELDS, "refusal_reason"
    )


def get_quarantined_rows(validated: DataFrame) -> DataFrame:
    """Return the raw fields and ``quarantine_reason`` of rejected or unloadable records."""
    reason = coalesce("rejection_reason", _refusal_reason()).alias("quarantine_reason")
    return validated.select("ingest_seq", *TRANSACTION_FIELDS, reason).filter(
        "quarantine_reason IS NOT NULL"
    )


def validation_count_aggs() -> list[Column]:
    """Return count aggregates by validation outcome. ``flagged`` and ``unloadable`` are subsets of ``clean``."""
    return [
        expr("count(rejection_reason) AS rejected"),
        *[
            count_if(col("rejection_reason") == reason).alias(reason)
            for reason in REJECTION_REASONS
        ],
        expr("count_if(rejection_reason IS NULL) AS clean"),
        expr("count_if(rejection_reason IS NULL AND is_flagged = 1) AS flagged"),
        count_if(isnull("rejection_reason") & isnotnull(_refusal_reason())).alias(
            "unloadable"
        ),
    ]


def outcome_count_aggs() -> list[Column]:
    """Return aggregates that account for every input row. Requires validated records with a ``copies`` column."""
    return [
        expr("coalesce(sum(copies), 0) AS rows_read"),
        expr("coalesce(sum(copies - 1), 0) AS duplicates"),
        *validation_count_aggs(),
    ]


def build_quality_report(records: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build a one-row summary of a cleaning run: its row counts and the date range of its clean rows."""
    return get_deduplicated_validation_results(records, rules).selectExpr(
        "coalesce(sum(copies), 0) AS input_rows",
        "coalesce(sum(copies - 1), 0) AS duplicate_rows",
        "count_if(NOT is_clean) AS rejected_rows",
        "count_if(is_clean) AS clean_rows",
        "count_if(is_clean AND is_flagged = 1) AS flagged_rows",
        "count_if(is_clean AND is_flagged = 0) AS unflagged_rows",
        "min(parsed_date) FILTER (WHERE is_clean) AS min_date",
        "max(parsed_date) FILTER (WHERE is_clean) AS max_date",
    )


def count_by_flag(records: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count the clean rows for each value of ``is_flagged`` that occurs."""
    return (
        get_deduplicated_validation_results(records, rules)
        .filter("is_clean")
        .groupBy("is_flagged")
        .count()
    )


def count_rejects_by_reason(
    records: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count rejects by reason after deduplication. Reasons are encoded as integers for the shuffle."""
    reasons = lit(list(REJECTION_REASONS))
    encoded = validate_records(records, rules).withColumn(
        "reason_no", array_position(reasons, col("rejection_reason"))
    )
    counts = (
        deduplicate_columnwise(encoded, records)
        .filter("reason_no IS NOT NULL")
        .groupBy("reason_no")
        .count()
    )
    return counts.select(
        element_at(reasons, col("reason_no").cast("int")).alias("rejection_reason"),
        "count",
    )


def normalize_transaction_types(records: DataFrame) -> DataFrame:
    """Return each record's raw and normalized transaction type."""
    raw_type = col("transaction_type")
    return records.select(
        "ingest_seq",
        raw_type.alias("raw_type"),
        normalize_type(raw_type).alias("transaction_type"),
    )


def parse_and_flag_amounts(
    records: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each record's parsed amount and large-amount flag. Both are null if the amount cannot be parsed."""
    amounts = records.select("ingest_seq", parse_amount(col("amount")).alias("amount"))
    return amounts.withColumn(
        "is_flagged", is_large_amount("amount", rules.flag_threshold).cast("int")
    )


def parse_transaction_dates(records: DataFrame) -> DataFrame:
    """Return each record's parsed date, the format that matched, and whether the day/month order is ambiguous."""
    raw_date = col("transaction_date")
    candidates = _add_columns_evaluated_once(
        records,
        ymd=parse_year_first_date(raw_date),
        dmy=day_first_date(raw_date),
        mdy=month_first_date(raw_date),
    )
    return candidates.selectExpr(
        "ingest_seq",
        "coalesce(ymd, dmy, mdy) AS parsed_date",
        """CASE WHEN ymd IS NOT NULL THEN 'YMD'
                WHEN dmy IS NOT NULL THEN 'DMY'
                WHEN mdy IS NOT NULL THEN 'MDY' END AS matched_format""",
        "coalesce(dmy <> mdy, false) AS is_ambiguous",
    )


def compare_cleaning_rules(
    records: DataFrame, rule_sets: Mapping[int, Rules]
) -> DataFrame:
    """Count rejected, clean, flagged and future-dated rows per rule set, reading and parsing the records only once."""
    raw_date = col("transaction_date")
    types = sorted(
        {name for rules in rule_sets.values() for name in rules.allowed_types}
    )
    parsed = _add_columns_evaluated_once(
        records,
        type_no=array_position(
            lit(types).cast("array<string>"), normalize_type(col("transaction_type"))
        )
        - 1,
        parsed_date=parse_date(raw_date),
        month_first_date=month_first_date(raw_date),
        parsed_amount=parse_amount(col("amount")),
        arrival_date=utc_date(col("received_at")),
    )

    def build_outcome_counts(rule_set_id: int, rules: Rules) -> Column:
        reason = _rejection_reason(
            is_one_of(col("type_no"), map(types.index, rules.allowed_types))
        )
        transaction_date = (
            coalesce("month_first_date", "parsed_date")
            if rules.month_first
            else col("parsed_date")
        )
        return struct(
            lit(rule_set_id),
            *[count_if(reason == name) for name in REJECTION_REASONS],
            count_if(reason.isNull()),
            count_if(
                reason.isNull() & is_large_amount("parsed_amount", rules.flag_threshold)
            ),
            count_if(reason.isNull() & (transaction_date > col("arrival_date"))),
        )

    outcomes_schema = """array<struct<rule_set_id bigint, invalid_type bigint, bad_date bigint, bad_amount bigint,
                             clean_rows bigint, flagged_rows bigint, future_rows bigint>>"""
    outcomes = array(
        *[build_outcome_counts(*rule_set) for rule_set in rule_sets.items()]
    ).cast(outcomes_schema)
    return (
        deduplicate_columnwise(parsed, records)
        .agg(outcomes.alias("outcomes"))
        .select(inline("outcomes"))
    )
