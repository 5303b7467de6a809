"""Predict each account's churn and spend for the 30 days after a cutoff.

Churn uses logistic regression, and spend uses linear regression on log spend. Both are trained on the previous period,
with features as of 30 days before the cutoff and labels from the days that follow. No data after the cutoff leaks into
training, so it can serve as a holdout set. If the history is too short, the models are trained on a shorter period and
their predictions are extrapolated to 30 days.
"""

import logging
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, explode, expr, lit

from tallyhouse.concurrency import run_in_parallel
from tallyhouse.functions.numbers import money_total
from tallyhouse.models.quality import compute_roc_auc, report_model_metrics
from tallyhouse.operators import rfm
from tallyhouse.scratch import materialize
from tallyhouse.sources.versions import VersionedFolder
from tallyhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

PERIOD_DAYS = 30

# The training period is chosen so that this fraction of accounts has at least two periods of history.
_TRAINING_SHARE = 0.25

# Counts and sums are log-transformed so that one very large account does not dominate the fit.
_FEATURES = (
    "log1p(recency_days)",
    "log1p(recent_rows)",
    "log1p(previous_rows)",
    "fee_rows / all_rows",
    "log1p(period_spend)",
    "log1p(all_spend / all_rows)",
    "int(account_type <=> 'BUSINESS')",
    "int(account_type <=> 'SAVINGS')",
)
# Excluded when the history is short, because their meaning would differ between training and scoring.
_LONG_HISTORY_FEATURES = (
    "log1p(earlier_rows)",
    "int(previous_rows > 0)",
    "log1p(rows_per_period)",
    "ln(rows_per_period)",
    "log1p(rows_per_period * recency_days / period)",
    "log1p(all_spend / all_rows * rows_per_period)",
)
_RIDGE = 1e-4
_TOLERANCE = 1e-4


@dataclass(frozen=True)
class _TargetSpec:
    """A model's label and output definition. ``without_history`` is the fallback when there is no training data."""

    name: str
    family: str
    label: str
    column: str
    from_prediction: str
    without_history: str


_CHURN_TARGET = _TargetSpec(
    name="churn_risk",
    family="binomial",
    label="double(rows_next_period = 0)",
    column="churn_probability",
    from_prediction=f"pow(prediction, {PERIOD_DAYS} / period)",
    without_history="0.5",
)
_SPEND_TARGET = _TargetSpec(
    name="spend",
    family="gaussian",
    label="log1p(spend_next_period)",
    column="predicted_spend",
    from_prediction=f"expm1(greatest(prediction, 0)) * {PERIOD_DAYS} / period",
    without_history="previous_spend",
)


def account_snapshots(
    transactions: DataFrame,
    customers: DataFrame,
    cutoffs: list[date],
    period: int = PERIOD_DAYS,
) -> DataFrame:
    """Build point-in-time ``features`` and subsequent outcomes for each cutoff and each account active by then.

    Features and labels use windows of ``period`` days; the reporting columns always use 30 days.
    """

    def sum_spend(days_ago_filter: str) -> Column:
        return money_total(
            expr(f"sum(abs(amount)) FILTER (WHERE days_ago {days_ago_filter})")
        )

    def lookback(days: int) -> str:
        return f"BETWEEN 0 AND {days - 1}"

    def lookahead(days: int) -> str:
        return f"BETWEEN {-days} AND -1"

    up_to_cutoff = ">= 0"
    account_stats = (
        rfm.filter_completed(transactions)
        .withColumn("cutoff", explode(lit(cutoffs)))
        .withColumn("days_ago", datediff("cutoff", "transaction_date"))
        .groupBy("account_id", "cutoff")
        .agg(
            expr(
                f"min(days_ago) FILTER (WHERE days_ago {up_to_cutoff}) AS recency_days"
            ),
            expr("max(days_ago) AS days_known"),
            expr(f"count_if(days_ago {up_to_cutoff}) AS all_rows"),
            expr(
                f"count_if(days_ago {up_to_cutoff} AND transaction_type = 'FEE') AS fee_rows"
            ),
            expr(f"count_if(days_ago {lookback(period // 2)}) AS recent_rows"),
            expr(f"count_if(days_ago {lookback(period)}) AS previous_rows"),
            expr(f"count_if(days_ago - {period} {lookback(period)}) AS earlier_rows"),
            expr(f"count_if(days_ago {lookahead(period)}) AS rows_next_period"),
            expr(f"count_if(days_ago {lookahead(PERIOD_DAYS)}) = 0 AS went_silent"),
            sum_spend(up_to_cutoff).cast("double").alias("all_spend"),
            sum_spend(lookback(period)).alias("period_spend"),
            sum_spend(lookahead(period)).alias("spend_next_period"),
            sum_spend(lookback(PERIOD_DAYS)).alias("previous_spend"),
            sum_spend(lookahead(PERIOD_DAYS)).alias("actual_spend"),
        )
        .filter("all_rows > 0")
        .withColumns(
            {
                "period": lit(period),
                "rows_per_period": expr(f"all_rows / (days_known / {period} + 1)"),
            }
        )
        .join(customers.select("account_id", "account_type"), "account_id", "left")
    )
    feature_exprs = _FEATURES + (
        _LONG_HISTORY_FEATURES if period == PERIOD_DAYS else ()
    )
    features = array_to_vector(expr(f"array({', '.join(feature_exprs)})")).alias(
        "features"
    )
    as_of_cols = (
        "account_id",
        "cutoff",
        "period",
        "days_known",
        "recency_days",
        "previous_spend",
        features,
    )
    return account_stats.select(
        *as_of_cols,
        "rows_next_period",
        "spend_next_period",
        "went_silent",
        "actual_spend",
    )


def predict_churn(warehouse: Warehouse, cutoff: date) -> DataFrame:
    """Return each account's probability of no completed transaction in the next period, with the actual outcome.

    The baselines are ranking by recency alone, and the best constant prediction.
    """
    training_df, scoring_df = _training_and_scoring_snapshots(warehouse, cutoff)
    predictions = _fit_and_predict(
        warehouse, _CHURN_TARGET, training_df, scoring_df
    ).select("account_id", "recency_days", "went_silent", "churn_probability")
    auc_scores, errors = run_in_parallel(
        warehouse.spark,
        lambda: compute_roc_auc(
            predictions,
            "went_silent",
            F.round("churn_probability", 4),
            col("recency_days"),
        ),
        predictions.selectExpr(
            "avg(pow(churn_probability - int(went_silent), 2))",
            "var_pop(int(went_silent))",
        ).first,
    )
    report_model_metrics(
        warehouse,
        _CHURN_TARGET.name,
        area_under_roc=auc_scores,
        mean_squared_error=tuple(errors),
    )
    return predictions


def predict_spend(warehouse: Warehouse, cutoff: date) -> DataFrame:
    """Predict each account's typical spend in the next period, and return it with the actual spend.

    The baseline is the account's spend in the previous period.
    """
    training_df, scoring_df = _training_and_scoring_snapshots(warehouse, cutoff)
    predictions = _fit_and_predict(
        warehouse, _SPEND_TARGET, training_df, scoring_df
    ).select("account_id", "previous_spend", "actual_spend", "predicted_spend")
    errors = predictions.selectExpr(
        *[
            f"sqrt(avg(pow(log1p({column}) - log1p(actual_spend), 2)))"
            for column in ("predicted_spend", "previous_spend")
        ]
    )
    report_model_metrics(
        warehouse, _SPEND_TARGET.name, root_mean_squared_log_error=tuple(errors.first())
    )
    return predictions


def forecast_next_month(warehouse: Warehouse) -> DataFrame:
    """Forecast churn and spend for the period after the warehouse's as-of date, which has no actuals yet."""
    training_df, scoring_df = _training_and_scoring_snapshots(
        warehouse, warehouse.rules.as_of
    )
    for target in (_CHURN_TARGET, _SPEND_TARGET):
        scoring_df = _fit_and_predict(warehouse, target, training_df, scoring_df)
    return scoring_df.select(
        "account_id",
        "recency_days",
        "previous_spend",
        "churn_probability",
        "predicted_spend",
    )


def _training_and_scoring_snapshots(
    warehouse: Warehouse, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    """Return account snapshots for training (one period before ``cutoff``) and scoring (at ``cutoff``)."""

    def build_snapshots(period: int) -> tuple[DataFrame, DataFrame]:
        cutoffs = [cutoff - timedelta(days=period), cutoff]
        snapshots = account_snapshots(
            warehouse.transactions.read(), warehouse.customers.read(), cutoffs, period
        )
        snapshots = materialize(snapshots)
        return snapshots.filter(col("cutoff") < cutoff), snapshots.filter(
            col("cutoff") == cutoff
        )

    training_df, scoring_df = build_snapshots(PERIOD_DAYS)
    (history_days,) = scoring_df.selectExpr(
        f"percentile_disc({1 - _TRAINING_SHARE}) WITHIN GROUP (ORDER BY days_known)"
    ).first()
    if history_days is None or history_days >= 2 * PERIOD_DAYS:
        return training_df, scoring_df
    period = max(1, int(history_days) // 2)
    log.warning(
        "the history before %s is short, so the models learn on periods of %d days",
        cutoff,
        period,
    )
    return build_snapshots(period)


def _fit_and_predict(
    warehouse: Warehouse,
    target: _TargetSpec,
    training_df: DataFrame,
    scoring_df: DataFrame,
) -> DataFrame:
    """Fit a model for ``target``, save it, and add the saved model's prediction to ``scoring_df``."""
    if training_df.isEmpty():
        log.warning(
            "there is no history to learn from, so %s is %s",
            target.column,
            target.without_history,
        )
        return scoring_df.withColumn(
            target.column, expr(target.without_history).cast("double")
        )

    estimator = GeneralizedLinearRegression(
        family=target.family, regParam=_RIDGE, tol=_TOLERANCE
    )
    model = estimator.fit(
        training_df.select("features", expr(target.label).alias("label"))
    )
    model_store = VersionedFolder(
        warehouse.spark, warehouse.path(f"models/{target.name}")
    )
    with model_store.writing() as model_path:
        model.save(model_path)
    predictions = GeneralizedLinearRegressionModel.load(
        model_store.latest_path()
    ).transform(scoring_df)
    return predictions.withColumn(target.column, expr(target.from_prediction)).drop(
        "prediction"
    )
