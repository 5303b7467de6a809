"""Upsert incoming rows into stored data, recording each row's outcome in ``merge_action``."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count_if,
    expr,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from tallyhouse.domain import CUSTOMER_FIELDS, TRANSACTION_KEY
from tallyhouse.operators import rfm
from tallyhouse.operators.joins import lookup_join, prefilter_by_batch_keys
from tallyhouse.scratch import materialize


def get_latest_statuses(transactions: DataFrame) -> DataFrame:
    """Deduplicate by transaction id, keeping the earliest record by ``ingest_seq`` with the latest status."""
    detail_columns = [
        name
        for name in transactions.columns
        if name not in ("transaction_id", "status")
    ]
    deduplicated_df = transactions.groupBy("transaction_id").agg(
        min_by(struct(*detail_columns), "ingest_seq").alias("earliest"),
        max_by("status", "ingest_seq").alias("status"),
    )
    return deduplicated_df.select("*", "earliest.*").select(*transactions.columns)


def find_status_changes(stored_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return the rows from :func:`get_latest_statuses` that are INSERTED or UPDATED. Updates keep their stored date.

    Only three columns of ``stored_df`` are read.
    """
    stored_statuses = stored_df.selectExpr(
        "transaction_id", "status AS stored_status", "transaction_date AS stored_date"
    )
    joined_df = incoming_df.join(stored_statuses, "transaction_id", "left")
    dated_df = joined_df.withColumn(
        "transaction_date", coalesce("stored_date", "transaction_date")
    )
    action = "if(stored_status IS NULL, 'INSERTED', 'UPDATED') AS merge_action"
    return dated_df.filter("NOT status <=> stored_status").selectExpr(
        *incoming_df.columns, action
    )


def merge_statuses(stored_df: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert the output of :func:`find_status_changes`, shuffling ``stored_df`` only if updates cannot be broadcast."""
    updates = changes.filter("merge_action = 'UPDATED'").selectExpr(
        "transaction_id", "status AS new_status"
    )
    updated_df = lookup_join(
        stored_df, updates, TRANSACTION_KEY, row_id="transaction_id", how="left"
    ).withColumns(
        {
            "status": coalesce("new_status", "status"),
            "merge_action": expr("if(new_status IS NULL, 'UNCHANGED', 'UPDATED')"),
        }
    )
    return updated_df.drop("new_status").unionByName(
        changes.filter("merge_action = 'INSERTED'")
    )


def merge_profiles(stored_df: DataFrame, valid_df: DataFrame) -> DataFrame:
    """Upsert valid incoming profiles, keeping the stored profile for accounts without one."""
    profile = struct(*CUSTOMER_FIELDS)
    joined_df = stored_df.select("account_id", profile.alias("old")).join(
        valid_df.select("account_id", profile.alias("new")), "account_id", "full"
    )
    merged_df = joined_df.selectExpr(
        "coalesce(new, old) AS profile",
        """CASE WHEN old IS NULL THEN 'INSERTED'
                WHEN new IS NULL THEN 'KEPT'
                WHEN new <> old THEN 'UPDATED'
                ELSE 'UNCHANGED' END AS merge_action""",
    )
    return merged_df.select("profile.*", "merge_action")


def merge_totals(totals: DataFrame, new_transactions: DataFrame) -> DataFrame:
    """Incrementally add uncounted transactions to the per-account totals, without reading older transactions."""
    increments = rfm.account_totals(new_transactions)
    combined_df = totals.select(
        *increments.columns, lit(False).alias("is_new")
    ).unionByName(increments.withColumn("is_new", lit(True)))
    action = (
        when(bool_and("is_new"), "INSERTED")
        .when(bool_or("is_new"), "UPDATED")
        .otherwise("UNCHANGED")
    )
    return combined_df.groupBy("account_id").agg(
        *rfm.combined_total_aggs(), action.alias("merge_action")
    )


def apply_changes_to_totals(
    totals: DataFrame, changes: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Update the per-account totals after a status merge has upserted ``changes`` into ``transactions``.

    Newly completed transactions are added incrementally. Any other update may remove a transaction from the totals
    and invalidate the account's last date, so only those accounts are recomputed. Accounts with no remaining
    completed transactions are dropped.
    """
    possible_reversals = changes.filter(
        "merge_action = 'UPDATED' AND status <> 'COMPLETED'"
    )
    stale_accounts = materialize(possible_reversals.select("account_id").distinct())
    recomputed_df = rfm.account_totals(
        prefilter_by_batch_keys(transactions, stale_accounts, ["account_id"])
    )
    updated_df = recomputed_df.join(
        stale_accounts, "account_id", "left_semi"
    ).withColumn("merge_action", lit("UPDATED"))
    return (
        merge_totals(totals, changes)
        .join(stale_accounts, "account_id", "left_anti")
        .unionByName(updated_df)
    )


def count_merge_actions(merged_df: DataFrame) -> dict[str, int]:
    """Count rows by merge action: ``inserted``, ``updated``, ``unchanged`` and ``kept``."""
    actions = ("INSERTED", "UPDATED", "UNCHANGED", "KEPT")
    counts = [
        count_if(col("merge_action") == action).alias(action.lower())
        for action in actions
    ]
    return merged_df.agg(*counts).first().asDict()
