"""Per-category and per-account outlier detection for amounts that a flat reporting threshold misses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expm1, expr, lit, when

from tallyhouse.functions.numbers import is_large_amount
from tallyhouse.operators.constraints import TableSpec
from tallyhouse.operators.joins import lookup_join, estimate_size_bytes
from tallyhouse.rules import DEFAULT_RULES, Rules
from tallyhouse.scratch import materialize
from tallyhouse.sources.warehouse import Warehouse

_LOG_AMOUNT_SQL = "log1p(abs(amount))"

# Keeps a value that lies exactly on a limit from being trimmed by floating-point noise.
_EPSILON = 1e-12

# Weight of the peer-group prior, in equivalent transactions of an account's own history.
_PEER_WEIGHT = 5
# Variance floor: even an account that always pays the same amount can vary by about 10% without being anomalous.
_MIN_VARIANCE = 0.01

ACCOUNT_NORMS = TableSpec(
    "account_norms",
    {
        "account_id": "string",
        "transaction_type": "string",
        "category": "string",
        "own_rows": "bigint",
        "own_sum": "double",
        "own_squares": "double",
        "peer_mean": "double",
        "peer_variance": "double",
    },
)


def adaptive_thresholds(
    transactions: DataFrame, rules: Rules = DEFAULT_RULES, max_trims: int = 10
) -> DataFrame:
    """Compute a large-amount threshold per merchant category by iterative sigma clipping.

    An outlier is more than three standard deviations above the mean of the remaining rows, on the scale
    ``ln(1 + |amount|)``. Trimming stops when no outliers remain or after ``max_trims`` iterations. The transactions
    are scanned once and aggregated to counts per distinct amount; each iteration works on those counts.
    """
    amount_counts = materialize(
        transactions.groupBy("merchant_category", F.abs("amount").alias("amount"))
        .count()
        .withColumn("x", expr(_LOG_AMOUNT_SQL))
    )
    initial_stats = amount_counts.groupBy("merchant_category").agg(
        F.sum("count").alias("row_count"),
        F.sum(
            when(
                is_large_amount("amount", rules.flag_threshold), col("count")
            ).otherwise(0)
        ).alias("flat_flagged"),
        expr("sum(count * x) / sum(count) AS mean"),
        F.max("x").alias("ceiling"),
    )
    pending_groups = materialize(initial_stats)
    results = None
    # The set of pending groups only shrinks, so one size estimate is an upper bound for every iteration.
    group_bytes = estimate_size_bytes(pending_groups)
    for iteration in range(max_trims + 1):
        joined = lookup_join(
            amount_counts,
            pending_groups,
            ["merchant_category"],
            row_id="amount",
            lookup_bytes=group_bytes,
        )
        inliers = joined.filter("x <= ceiling")
        limits = materialize(
            _compute_group_limits(inliers, initial_stats.columns)
        ).withColumn("rounds", lit(iteration))
        needs_trim = col("has_outlier") & lit(iteration < max_trims)
        pending_groups = limits.filter(needs_trim).select(*initial_stats.columns)
        finished_groups = limits.filter(~needs_trim)
        results = (
            finished_groups if results is None else results.unionByName(finished_groups)
        )
        if pending_groups.isEmpty():
            break
    return results.selectExpr(
        "merchant_category",
        "row_count",
        "rounds",
        "row_count - kept AS removed_rows",
        "expm1(upper_limit) AS threshold",
        "flat_flagged",
    )


def _compute_group_limits(inliers: DataFrame, group_cols: list[str]) -> DataFrame:
    """Compute each group's upper limit from its remaining amounts, and the ``ceiling`` for the next iteration.

    Moments are centered on the previous mean to avoid catastrophic cancellation in the variance.
    """
    moments = (
        inliers.groupBy(*group_cols)
        .agg(
            expr("sum(count) AS kept"),
            expr("sum(count * (x - mean)) / sum(count) AS shift"),
            expr("sum(count * (x - mean) * (x - mean)) / sum(count) AS square"),
            expr("max(x) AS largest"),
        )
        .withColumn(
            "upper_limit",
            expr("mean + shift + 3 * sqrt(greatest(square - shift * shift, 0))"),
        )
    )
    return moments.selectExpr(
        "merchant_category",
        "row_count",
        "flat_flagged",
        "kept",
        "upper_limit",
        "mean + shift AS mean",
        f"upper_limit + {_EPSILON} AS ceiling",
        f"largest > upper_limit + {_EPSILON} AS has_outlier",
    )


def score_anomalies(warehouse: Warehouse, review_score: float = 3.5) -> DataFrame:
    """Score each transaction by its deviation from the account's typical amount for that type and category.

    ``anomaly_score`` is the absolute z-score on a log scale, relative to ``typical_amount``. Both use leave-one-out
    statistics, so that an outlier cannot skew its own baseline. These are shrunk toward those of accounts of the same
    type, so that a sparse history still gives a usable baseline. ``needs_review`` marks unusually high amounts that
    the flat threshold does not flag.
    """
    key_cols = ["account_id", "transaction_type", "category"]
    transactions = warehouse.transactions.read().withColumns(
        {"category": coalesce("merchant_category", lit("")), "x": expr(_LOG_AMOUNT_SQL)}
    )
    norms = warehouse.table(ACCOUNT_NORMS).replace(
        _account_norms(transactions, warehouse.customers.read(), key_cols)
    )
    weight_sql = f"(own_rows - 1 + {_PEER_WEIGHT})"
    mean_sql = f"(own_sum - x + {_PEER_WEIGHT} * peer_mean) / {weight_sql}"
    mean_square_sql = f"(own_squares - x * x + {_PEER_WEIGHT} * (peer_variance + peer_mean * peer_mean)) / {weight_sql}"
    is_flagged = is_large_amount("amount", warehouse.rules.flag_threshold)
    return (
        lookup_join(transactions, norms, key_cols, row_id="transaction_id")
        .withColumn("mean", expr(mean_sql))
        .withColumn(
            "deviation",
            expr(
                f"(x - mean) / sqrt(greatest({mean_square_sql} - mean * mean, {_MIN_VARIANCE}))"
            ),
        )
        .select(
            "transaction_id",
            "account_id",
            "transaction_date",
            "amount",
            expm1("mean").alias("typical_amount"),
            F.abs("deviation").alias("anomaly_score"),
            is_flagged.cast("int").alias("is_flagged"),
            ((col("deviation") >= review_score) & ~is_flagged).alias("needs_review"),
        )
    )


def _account_norms(
    transactions: DataFrame, customers: DataFrame, key_cols: list[str]
) -> DataFrame:
    account_stats = materialize(
        transactions.groupBy(*key_cols).agg(
            expr("count(*) AS own_rows"),
            expr("sum(x) AS own_sum"),
            expr("sum(x * x) AS own_squares"),
        )
    )
    account_types = customers.select("account_id", "account_type")
    account_stats = lookup_join(
        account_stats, account_types, ["account_id"], row_id="category", how="left"
    ).fillna({"account_type": ""})
    peer_key_cols = ["account_type", "transaction_type", "category"]
    peer_stats = account_stats.groupBy(*peer_key_cols).agg(
        expr("sum(own_sum) / sum(own_rows) AS peer_mean"),
        expr(
            "sum(own_squares) / sum(own_rows) - pow(sum(own_sum) / sum(own_rows), 2) AS peer_variance"
        ),
    )
    return lookup_join(
        account_stats, materialize(peer_stats), peer_key_cols, row_id="account_id"
    )
