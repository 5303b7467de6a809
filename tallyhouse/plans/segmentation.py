"""Segmentation job: score every active account and overwrite the customer and score tables."""

import logging
from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count

from tallyhouse.concurrency import run_in_parallel
from tallyhouse.errors import VerificationError
from tallyhouse.operators import segment_reports
from tallyhouse.operators.constraints import TableSpec, find_orphans
from tallyhouse.operators.customers import validate_customers
from tallyhouse.plans.account_totals import compute_scores_from_totals
from tallyhouse.plans.audit import AuditTrail
from tallyhouse.plans.customer_load import replace_with_judged
from tallyhouse.sources.csv_files import read_customer_file
from tallyhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

ORPHANS = TableSpec(
    "scores_without_customer",
    {"account_id": "string", "rfm_total": "int", "segment": "string"},
)


@dataclass(frozen=True)
class ScorePreview:
    """Summary of the new scores, computed before the score table is overwritten."""

    segment_counts: dict[str, int]
    total_summary: dict[str, float | None]
    top_accounts: list[dict]


@dataclass(frozen=True)
class SegmentationReport:
    """A run's score preview and the metrics read back from the tables after the write."""

    run_id: str
    preview: ScorePreview
    average_scores: dict[str, float]
    high_value_customers: int
    scores_without_customer: int


def run_segmentation(
    customer_file: str,
    warehouse: Warehouse,
    as_of: date | None = None,
    require_profiles: bool = False,
    run_id: str | None = None,
) -> SegmentationReport:
    """Score the stored transactions as of a date (default: ``warehouse.rules.as_of``) and load the customer CSV.

    Accounts without a profile are scored and listed in ``scores_without_customer``. With ``require_profiles``, they
    fail the job instead and the existing scores are left unchanged.
    """
    if as_of is not None:
        warehouse = replace(warehouse, rules=replace(warehouse.rules, as_of=as_of))
    with AuditTrail(warehouse, "segmentation", run_id) as audit:
        validated_customers, (scores, preview) = run_in_parallel(
            warehouse.spark,
            lambda: validate_customers(
                read_customer_file(warehouse.spark, customer_file)
            ),
            lambda: _score_and_preview(warehouse),
        )
        log.info("about to store: %s", preview)

        warehouse.create_tables()
        load_customers = partial(replace_with_judged, validated_customers, warehouse)
        if require_profiles:
            warehouse.scores.replace(scores, parents=load_customers())
        else:
            run_in_parallel(
                warehouse.spark,
                load_customers,
                lambda: warehouse.scores.replace(scores),
            )
        return _verify_segmentation(warehouse, preview, audit)


def refresh_scores(warehouse: Warehouse, run_id: str | None = None) -> DataFrame:
    """Recompute scores from the current transactions, overwrite only the score table and return its rows."""
    with AuditTrail(warehouse, "refresh_scores", run_id) as audit:
        stored_scores = warehouse.scores.replace(compute_scores_from_totals(warehouse))
        audit.record("score", **_count_scores(stored_scores))
        return stored_scores


def _score_and_preview(warehouse: Warehouse) -> tuple[DataFrame, ScorePreview]:
    scores = compute_scores_from_totals(warehouse)
    segment_counts, summary, top_accounts = run_in_parallel(
        warehouse.spark,
        scores.groupBy("segment").count().collect,
        segment_reports.total_summary(scores).first,
        segment_reports.top_accounts(scores).collect,
    )
    return scores, ScorePreview(
        dict(segment_counts),
        summary.asDict(),
        [account.asDict() for account in top_accounts],
    )


def _verify_segmentation(
    warehouse: Warehouse, preview: ScorePreview, audit: AuditTrail
) -> SegmentationReport:
    """Read both tables back, record audit metrics, and raise if the segment counts differ from the preview."""
    scores = warehouse.scores.read()
    customers = warehouse.customers.read()
    segment_metrics = (
        scores.join(
            customers.selectExpr("account_id", "true AS has_profile"),
            "account_id",
            "full",
        )
        .groupBy("segment")
        .agg(
            count("*").alias("accounts"),
            count("has_profile").alias("profiles"),
            F.sum("frequency").alias("completed_rows"),
            avg("rfm_total").alias("avg_score"),
        )
    )
    metric_rows, _ = run_in_parallel(
        warehouse.spark,
        segment_metrics.collect,
        lambda: warehouse.table(ORPHANS).replace(
            find_orphans(scores, customers, ["account_id"])
        ),
    )
    segment_rows = [row for row in metric_rows if row.segment]
    segment_counts = {row.segment: row.accounts for row in segment_rows}
    high_value_count = sum(
        row.profiles for row in segment_rows if row.segment == "HIGH_VALUE"
    )
    unmatched_count = sum(row.accounts - row.profiles for row in segment_rows)
    completed_rows = sum(row.completed_rows for row in segment_rows)
    customer_count = sum(row.profiles for row in metric_rows)
    audit.record(
        "score",
        completed_rows=completed_rows,
        accounts_scored=sum(segment_counts.values()),
    )
    audit.record("segments", **segment_counts)
    audit.record(
        "customers",
        loaded=customer_count,
        high_value=high_value_count,
        scores_without_customer=unmatched_count,
    )
    if unmatched_count:
        log.warning(
            "%d scored accounts have no customer profile; see table %s",
            unmatched_count,
            ORPHANS.name,
        )
    if segment_counts != preview.segment_counts:
        raise VerificationError(
            f"the score table holds {segment_counts} instead of {preview.segment_counts}"
        )
    average_scores = {row.segment: row.avg_score for row in segment_rows}
    return SegmentationReport(
        audit.run_id, preview, average_scores, high_value_count, unmatched_count
    )


def _count_scores(scores: DataFrame) -> dict[str, int]:
    counts = scores.selectExpr(
        "coalesce(sum(frequency), 0) AS completed_rows", "count(*) AS accounts_scored"
    )
    return counts.first().asDict()
