"""Customer lifetime value (CLV) using a "buy till you die" model.

Each account has active days at its own constant rate until it churns. Churn is unobserved and permanent, and all
accounts share one churn rate. Long inactivity is therefore strong evidence of churn for a high-frequency account, and
weak evidence for a low-frequency one. These are the individual-level assumptions of Schmittlein, Morrison and Colombo,
"Counting Your Customers" (1987). Each account's activity rate and spend are shrunk toward the averages for its account
type, and the churn rate is fitted by maximum-likelihood grid search in a single pass over the accounts.
"""

import math
from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, datediff, expr, lit

from tallyhouse.operators import rfm
from tallyhouse.operators.joins import lookup_join
from tallyhouse.scratch import materialize

# Candidate daily churn rates, for expected lifetimes from one month to thirty years.
_CHURN_RATE_GRID = (1 / np.geomspace(30, 30 * 365, num=32)).tolist()

# Weights of the account-type priors, in equivalent active days of an account's own history.
_PRIOR_ACTIVE_DAYS = 0.5
_PRIOR_SPEND_DAYS = 3


def lifetime_values(
    transactions: DataFrame,
    customers: DataFrame,
    as_of: date,
    horizon_days: int = 365,
    yearly_discount: float = 0.1,
) -> DataFrame:
    """Estimate lifetime value and the probability of still being a customer for each account active by ``as_of``.

    ``expected_active_days`` and ``lifetime_value`` cover the next ``horizon_days``. The value is the account's expected
    total transaction amount, discounted to ``as_of``; multiply it by the bank's margin to get a retention budget.
    """
    accounts = materialize(_account_activity_stats(transactions, customers, as_of))
    churn_rate = _fit_churn_rate(accounts)
    discount_rate = math.log1p(yearly_discount) / 365

    def effective_days(decay_rate: float) -> float:
        return -math.expm1(-decay_rate * horizon_days) / decay_rate

    expected_daily_rate = col("alive_probability") * col("daily_rate")
    return accounts.withColumn(
        "alive_probability",
        expr(
            f"{_alive_and_inactive_probability(churn_rate)} / {_inactivity_probability(churn_rate)}"
        ),
    ).select(
        "account_id",
        "recency_days",
        "active_days",
        "alive_probability",
        (expected_daily_rate * effective_days(churn_rate)).alias(
            "expected_active_days"
        ),
        "spend_per_active_day",
        (
            expected_daily_rate
            * effective_days(churn_rate + discount_rate)
            * col("spend_per_active_day")
        ).alias("lifetime_value"),
    )


def _fit_churn_rate(accounts: DataFrame) -> float:
    """Return the maximum-likelihood daily churn rate on the grid, given each account's activity span and recency."""
    log_likelihoods = accounts.selectExpr(
        *[
            f"coalesce(sum(ln({_inactivity_probability(rate)}) - {rate!r}D * span_days), 0)"
            for rate in _CHURN_RATE_GRID
        ]
    ).first()
    return _CHURN_RATE_GRID[int(np.argmax(tuple(log_likelihoods)))]


def _alive_and_inactive_probability(churn_rate: float) -> str:
    """Return SQL for the probability that an account has neither churned nor transacted since its last active day."""
    return f"exp(-(daily_rate + {churn_rate!r}D) * recency_days)"


def _inactivity_probability(churn_rate: float) -> str:
    """Return SQL for the probability of no activity since an account's last active day, whether or not it churned."""
    return f"(({churn_rate!r}D + daily_rate * {_alive_and_inactive_probability(churn_rate)}) / (daily_rate + {churn_rate!r}D))"


def _account_activity_stats(
    transactions: DataFrame, customers: DataFrame, as_of: date
) -> DataFrame:
    """Compute each account's active days, span, recency, and smoothed ``daily_rate`` and ``spend_per_active_day``."""
    # Trailing inactivity counts toward the observed lifetime only while it is typical: up to three average gaps.
    observed_days = expr(
        "span_days + least(recency_days, 3 * try_divide(span_days, active_days - 1))"
    )
    account_stats = materialize(
        rfm.filter_completed(transactions)
        .filter(col("transaction_date") <= as_of)
        .groupBy("account_id")
        .agg(
            count_distinct("transaction_date").alias("active_days"),
            datediff(F.max("transaction_date"), F.min("transaction_date")).alias(
                "span_days"
            ),
            datediff(lit(as_of), F.max("transaction_date")).alias("recency_days"),
            F.sum(F.abs("amount")).cast("double").alias("spend"),
        )
        .join(customers.select("account_id", "account_type"), "account_id", "left")
        .fillna({"account_type": ""})
        .withColumn("observed_days", observed_days)
    )
    peer_stats = account_stats.groupBy("account_type").agg(
        expr("(sum(observed_days) + 1) / (sum(active_days - 1) + 1) AS peer_gap"),
        expr("avg(spend / active_days) AS peer_spend"),
    )
    return lookup_join(
        account_stats, materialize(peer_stats), ["account_type"], row_id="account_id"
    ).selectExpr(
        "account_id",
        "active_days",
        "span_days",
        "recency_days",
        f"(active_days - 1 + {_PRIOR_ACTIVE_DAYS}) / (observed_days + {_PRIOR_ACTIVE_DAYS} * peer_gap) AS daily_rate",
        f"(spend + {_PRIOR_SPEND_DAYS} * peer_spend) / (active_days + {_PRIOR_SPEND_DAYS}) AS spend_per_active_day",
    )
