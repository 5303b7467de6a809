"""End-to-end pipeline from delivered files to the dashboard."""

from tallyhouse.plans.audit import AuditTrail, generate_run_id
from tallyhouse.plans.dashboard import run_dashboard
from tallyhouse.plans.segmentation import run_segmentation
from tallyhouse.plans.transaction_etl import run_transaction_etl
from tallyhouse.sources.feeds import Feed
from tallyhouse.sources.warehouse import Warehouse

DASHBOARD_FOLDER = "dashboard"


def run_all(feed: Feed, customer_file: str, warehouse: Warehouse) -> str:
    """Run the ETL, segmentation and dashboard jobs, and return the run id they share in the audit table.

    The jobs exchange data only through warehouse tables. A failure stops the downstream jobs. Each job is idempotent,
    so calling this again completes the remaining work.
    """
    run_id = generate_run_id()
    run_transaction_etl(feed, warehouse, run_id=run_id)
    run_segmentation(customer_file, warehouse, run_id=run_id)
    with AuditTrail(warehouse, "dashboard", run_id) as audit:
        output_dir = warehouse.path(DASHBOARD_FOLDER)
        summary = run_dashboard(
            warehouse.scores, warehouse.customers, output_dir, warehouse.rules
        )
        audit.record(
            "dashboard",
            accounts=summary.total,
            at_risk=summary.at_risk,
            alert=int(summary.alert),
        )
    return run_id
