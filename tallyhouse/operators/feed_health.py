"""Feed health reports: volume drops, late-arriving data, and records that loading would silently drop."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    expr,
    isnull,
    lag,
    lit,
    min_by,
    struct,
    when,
)

from tallyhouse.domain import (
    DELIVERY_TRANSACTION_KEY,
    TRANSACTION_FIELDS,
    TRANSACTION_KEY,
)
from tallyhouse.functions.dates import utc_date
from tallyhouse.functions.numbers import exceeds_share, percent
from tallyhouse.functions.text import differing_fields, upper_and_strip
from tallyhouse.operators import cleaning
from tallyhouse.operators.constraints import find_orphans
from tallyhouse.operators.dedup import (
    drop_duplicate_records,
    find_duplicate_keys,
    get_first_positions,
    get_dropped_duplicates,
)
from tallyhouse.operators.joins import sparse_lookup_join
from tallyhouse.rules import DEFAULT_RULES, Rules
from tallyhouse.scratch import materialize

_COMPARED_FIELDS = tuple(
    name for name in TRANSACTION_FIELDS if name != "transaction_id"
)


def add_source_system(delivery_stats: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Add ``source_system`` to rows already aggregated per delivery, using UNKNOWN for unlisted deliveries."""
    source_systems = deliveries.select("delivery_id", "source_system")
    return delivery_stats.join(source_systems, "delivery_id", "left").fillna(
        {"source_system": "UNKNOWN"}
    )


def count_rows_per_delivery(records: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return each listed delivery's ``source_system`` and ``row_count``, including duplicates."""
    row_counts = records.groupBy("delivery_id").agg(count("*").alias("row_count"))
    return (
        deliveries.select("delivery_id", "source_system")
        .join(row_counts, "delivery_id", "left")
        .fillna({"row_count": 0})
    )


def detect_volume_drops(row_counts: DataFrame, max_drop_pct: int = 5) -> DataFrame:
    """Compare each delivery's row count with its source's previous one, alerting on a drop above ``max_drop_pct``."""
    current = col("row_count")
    previous = col("previous_count")
    source_window = Window.partitionBy("source_system").orderBy("delivery_id")
    return (
        row_counts.withColumn("previous_count", lag(current).over(source_window))
        .withColumn("change_pct", percent(current - previous, previous))
        .withColumn(
            "alert",
            coalesce(
                exceeds_share(previous - current, previous, max_drop_pct), lit(False)
            ),
        )
    )


def compute_arrival_lags(
    records: DataFrame, deliveries: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count clean rows per source system by days from transaction date to arrival, with a cumulative percentage."""
    clean = cleaning.get_deduplicated_validation_results(records, rules).filter(
        "is_clean"
    )
    lag_days = datediff(utc_date(col("received_at")), "parsed_date").alias("lag_days")
    lag_counts = (
        add_source_system(clean.groupBy("delivery_id", lag_days).count(), deliveries)
        .groupBy("source_system", "lag_days")
        .agg(F.sum("count").alias("row_count"))
    )
    source_window = Window.partitionBy("source_system")
    cumulative_count = F.sum("row_count").over(source_window.orderBy("lag_days"))
    return lag_counts.withColumn(
        "cumulative_pct",
        percent(cumulative_count, F.sum("row_count").over(source_window)),
    )


def reconcile_with_stored(
    records: DataFrame, stored: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare each redelivered clean row with the stored row, which an insert-only load would leave unchanged."""
    stored_values = stored.select(
        "transaction_id", struct(*_COMPARED_FIELDS).alias("stored")
    )
    stored_matches = materialize(
        get_first_positions(records)
        .join(stored_values, "transaction_id")
        .drop("transaction_id")
    )
    redelivered = cleaning.validate_records(
        sparse_lookup_join(
            records, stored_matches, ["ingest_seq"], row_id="ingest_seq"
        ),
        rules,
    )
    pairs = cleaning.get_clean_rows(redelivered, "stored").withColumn(
        "delivered", struct(*_COMPARED_FIELDS)
    )
    differing_columns = differing_fields(
        col("delivered"), col("stored"), _COMPARED_FIELDS
    )
    return pairs.withColumn("differing_columns", differing_columns).selectExpr(
        "transaction_id",
        "differing_columns = '' AS is_identical",
        "differing_columns",
        "stored.status AS stored_status",
        "delivered.status AS delivered_status",
        "delivered.amount - stored.amount AS amount_difference",
    )


def _get_records_with_duplicate_ids(records: DataFrame) -> DataFrame:
    """Return all records whose non-null id occurs more than once, each with the ``first_seq`` of its id."""
    records_with_id = records.filter("transaction_id IS NOT NULL")
    duplicate_keys = find_duplicate_keys(records_with_id)
    return sparse_lookup_join(
        records_with_id,
        duplicate_keys,
        TRANSACTION_KEY,
        row_id="ingest_seq",
        rows_per_key="copies",
    )


def conflicting_duplicates(records: DataFrame) -> DataFrame:
    """Return the dropped duplicates whose raw values differ from the kept record, and the fields that differ."""
    packed = records.select(
        "transaction_id",
        "ingest_seq",
        "delivery_id",
        struct(*_COMPARED_FIELDS).alias("text"),
    )
    return (
        get_dropped_duplicates(packed.filter("transaction_id IS NOT NULL"))
        .filter("text <> first.text")
        .select(
            "ingest_seq",
            "delivery_id",
            "transaction_id",
            col("first.ingest_seq").alias("kept_seq"),
            differing_fields(col("text"), col("first.text"), _COMPARED_FIELDS).alias(
                "differing_columns"
            ),
            expr("delivery_id = first.delivery_id AS same_delivery"),
        )
    )


def recoverable_rejects(records: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the earliest valid duplicate of each id whose first record was rejected, cleaned and ready to replay."""
    clean_seq = when(isnull("rejection_reason"), col("ingest_seq"))
    return (
        cleaning.validate_records(_get_records_with_duplicate_ids(records), rules)
        .groupBy("transaction_id")
        .agg(
            min_by(struct(*cleaning.cleaned_fields(), "is_flagged"), clean_seq).alias(
                "first_clean"
            ),
            F.min("ingest_seq").alias("rejected_seq"),
            min_by("rejection_reason", "ingest_seq").alias("rejection_reason"),
            F.min(clean_seq).alias("recovered_seq"),
        )
        .filter("recovered_seq > rejected_seq")
        .select("first_clean.*", "rejected_seq", "rejection_reason", "recovered_seq")
    )


def summarize_refusal_reasons(
    records: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """For each delivery that would fail the nightly load, return the row count and first ``ingest_seq`` per reason."""
    unloadable = cleaning.get_unloadable_rows(
        cleaning.validate_records(records, rules), "delivery_id", "ingest_seq"
    )
    deduplicated = drop_duplicate_records(
        unloadable,
        find_duplicate_keys(records, DELIVERY_TRANSACTION_KEY),
        DELIVERY_TRANSACTION_KEY,
    )
    return deduplicated.groupBy("delivery_id", "refusal_reason").agg(
        count("*").alias("row_count"), F.min("ingest_seq").alias("first_seq")
    )


def find_unnormalized_account_ids(
    records: DataFrame, customers: DataFrame
) -> DataFrame:
    """Find delivered account ids that match a customer profile only after being upper-cased and stripped.

    Ids are compared exactly everywhere else, so each of these would be scored as a separate account.
    """
    account_counts = records.groupBy("account_id").agg(count("*").alias("row_count"))
    unmatched = find_orphans(account_counts, customers, ["account_id"])
    return (
        unmatched.withColumn("likely_account_id", upper_and_strip(col("account_id")))
        .join(
            customers.selectExpr("account_id AS likely_account_id"),
            "likely_account_id",
            "left_semi",
        )
        .select("account_id", "likely_account_id", "row_count")
    )
