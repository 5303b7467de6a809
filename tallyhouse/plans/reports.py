"""Registry of named, read-only reports over the current warehouse tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyhouse.operators import activity, history, segment_reports, sketches
from tallyhouse.plans.rescoring import score_history
from tallyhouse.sources.warehouse import Warehouse

# Maps each report name to its operator and the names of its inputs, in argument order.
REPORTS: dict[str, tuple[Callable[..., DataFrame], tuple[str, ...]]] = {
    "counts_by_type": (activity.counts_by_type, ("transactions",)),
    "flagged_transactions": (activity.flagged_transactions, ("transactions",)),
    "flagged_by_segment": (
        activity.flagged_by_segment,
        ("transactions", "customers", "rules"),
    ),
    "split_amount_alerts": (activity.split_amount_alerts, ("transactions", "rules")),
    "duplicate_charges": (activity.duplicate_charges, ("transactions",)),
    "segment_summary": (segment_reports.segment_summary, ("scores",)),
    "segment_share": (segment_reports.segment_share, ("scores",)),
    "segment_spend": (segment_reports.segment_spend, ("scores",)),
    "portfolio_summary": (segment_reports.portfolio_summary, ("scores", "rules")),
    "rfm_total_summary": (segment_reports.total_summary, ("scores",)),
    "rfm_histogram": (segment_reports.total_histogram, ("scores", "rules")),
    "top_accounts": (segment_reports.top_accounts, ("scores",)),
    "high_value_profiles": (
        segment_reports.high_value_profiles,
        ("scores", "customers"),
    ),
    "at_risk_recent": (segment_reports.at_risk_recent, ("scores", "customers")),
    "province_segment_counts": (
        segment_reports.province_segment_counts,
        ("scores", "customers"),
    ),
    "province_segment_pivot": (
        segment_reports.province_segment_pivot,
        ("scores", "customers"),
    ),
    "account_type_drilldown": (
        segment_reports.account_type_drilldown,
        ("scores", "customers", "rules"),
    ),
    "segment_drift_alert": (history.segment_drift, ("score_history", "rules")),
    "unscored_customers": (activity.unscored_customers, ("transactions", "customers")),
    "segment_category_mix": (activity.segment_category_mix, ("transactions", "rules")),
    "activity_cube": (activity.activity_cube, ("transactions", "customers", "rules")),
    "spend_concentration": (activity.spend_concentration, ("transactions",)),
    "inactivity_spells": (activity.inactivity_spells, ("transactions", "as_of")),
    "account_daily_flow": (activity.daily_flow, ("transactions",)),
    "approx_active_accounts": (sketches.active_accounts, ("transactions",)),
    "approx_amount_quantiles": (sketches.amount_quantiles, ("transactions",)),
}


def build_report(name: str, warehouse: Warehouse) -> DataFrame:
    """Build the named report. Raises ``FileNotFoundError`` if a required table has not been written yet."""
    input_loaders = {
        "transactions": warehouse.transactions.read,
        "customers": warehouse.customers.read,
        "scores": warehouse.scores.read,
        "score_history": score_history(warehouse).read,
        "rules": lambda: warehouse.rules,
        "as_of": lambda: warehouse.rules.as_of,
    }
    report_fn, input_names = REPORTS[name]
    return report_fn(*[input_loaders[input_name]() for input_name in input_names])
