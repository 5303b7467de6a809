"""Jobs that run each model against a warehouse. Predictive models hold out the last 30 days for evaluation."""

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import DataFrame

from tallyhouse.models import categories, clusters, lifetime_value, next_month, outliers
from tallyhouse.operators import rfm
from tallyhouse.operators.constraints import TableSpec
from tallyhouse.sources.tables import Table
from tallyhouse.sources.warehouse import Warehouse


def _last_training_day(warehouse: Warehouse) -> date:
    return warehouse.rules.as_of - timedelta(days=next_month.PERIOD_DAYS)


def rfm_clusters(warehouse: Warehouse) -> DataFrame:
    """Assign each account to a k-means cluster using its RFM metrics on the as-of date."""
    return clusters.rfm_clusters(
        rfm.compute_account_metrics(warehouse.transactions.read(), warehouse.rules)
    )


def flag_thresholds(warehouse: Warehouse) -> DataFrame:
    """Compute a large-amount threshold for each merchant category."""
    return outliers.adaptive_thresholds(warehouse.transactions.read(), warehouse.rules)


def churn_backtest(warehouse: Warehouse) -> DataFrame:
    """Return predicted and actual churn (inactivity) for the holdout period."""
    return next_month.predict_churn(warehouse, _last_training_day(warehouse))


def spend_backtest(warehouse: Warehouse) -> DataFrame:
    """Return predicted and actual spend for the holdout period."""
    return next_month.predict_spend(warehouse, _last_training_day(warehouse))


def merchant_categories(warehouse: Warehouse) -> DataFrame:
    """Predict the category of each transaction that is unlabelled or falls in the holdout period."""
    return categories.impute_categories(
        warehouse, holdout_from=_last_training_day(warehouse) + timedelta(days=1)
    )


def lifetime_values(warehouse: Warehouse) -> DataFrame:
    """Forecast each account's value for the year after the as-of date."""
    transactions = warehouse.transactions.read()
    customers = warehouse.customers.read()
    return lifetime_value.lifetime_values(
        transactions, customers, warehouse.rules.as_of
    )


MODELS: dict[str, Callable[[Warehouse], DataFrame]] = {
    "rfm_clusters": rfm_clusters,
    "behaviour_clusters": clusters.behaviour_clusters,
    "flag_thresholds": flag_thresholds,
    "anomaly_scores": outliers.score_anomalies,
    "churn_backtest": churn_backtest,
    "spend_backtest": spend_backtest,
    "next_month_outlook": next_month.forecast_next_month,
    "merchant_categories": merchant_categories,
    "lifetime_values": lifetime_values,
}


def run_model(name: str, warehouse: Warehouse) -> Table:
    """Fit the model ``name`` and overwrite the warehouse table of the same name with its output."""
    result = MODELS[name](warehouse)
    table = warehouse.table(TableSpec(name, dict(result.dtypes)))
    table.replace(result)
    return table
