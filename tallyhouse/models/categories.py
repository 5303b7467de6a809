"""Impute merchant categories with naive Bayes over two groups of transaction features.

The ``kinds`` table counts categories by transaction *kind*: type, sign and size band. The ``habits`` table counts them
by account, capturing each account's category lift over the overall population. The model is stored as count tables
and applied with joins rather than loaded into memory, so it scales to any number of accounts and categories.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    expr,
    greatest,
    inline,
    isnotnull,
    lit,
    max_by,
    struct,
)

from tallyhouse.concurrency import run_in_parallel
from tallyhouse.models.quality import report_model_metrics
from tallyhouse.operators.joins import lookup_join
from tallyhouse.scratch import materialize
from tallyhouse.sources.versions import VersionedFolder
from tallyhouse.sources.warehouse import Warehouse

_KIND_KEY = ["transaction_type", "size_band"]
_BANDS_PER_LOG_UNIT = 4
# Smooth each account's counts with this many pseudo-observations from the overall category distribution.
_ACCOUNT_PRIOR_ROWS = 20

# ``share`` is the category prior: its fraction of all training rows.
_MODEL_TABLE_SCHEMAS = {
    "kinds": "transaction_type string, size_band int, merchant_category string, in_kind bigint, share double",
    "habits": "account_id string, merchant_category string, in_account bigint, share double",
}


def _with_size_band(transactions: DataFrame) -> DataFrame:
    band_expr = (
        f"int(signum(amount) * ceil(log1p(abs(amount)) * {_BANDS_PER_LOG_UNIT}))"
    )
    return transactions.withColumn("size_band", expr(band_expr))


def fit_category_model(training: DataFrame, model_dir: str) -> None:
    """Compute category counts per kind and per account from labelled transactions and save them to ``model_dir``."""
    banded = _with_size_band(training)
    kind_counts = materialize(
        banded.groupBy(*_KIND_KEY, "merchant_category").agg(expr("count(*) AS in_kind"))
    )
    account_counts = training.groupBy("account_id", "merchant_category").agg(
        expr("count(*) AS in_account")
    )
    total_rows = lit(kind_counts.groupBy().sum("in_kind").first()[0])
    category_totals = kind_counts.groupBy("merchant_category").agg(
        F.sum("in_kind").alias("rows")
    )
    priors = category_totals.withColumn("share", col("rows") / total_rows)

    def write_counts(counts: DataFrame, name: str) -> None:
        with_priors = lookup_join(
            counts,
            priors,
            ["merchant_category"],
            struct(*counts.columns),
            rows_per_key="rows",
        )
        with_priors.drop("rows").write.parquet(f"{model_dir}/{name}")

    run_in_parallel(
        training.sparkSession,
        lambda: write_counts(kind_counts, "kinds"),
        lambda: write_counts(account_counts, "habits"),
    )


def predict_categories(
    spark: SparkSession, model_dir: str, transactions: DataFrame
) -> DataFrame:
    """Add ``predicted_category`` and ``confidence`` using the model in ``model_dir``; both are null if it is empty.

    A category's weight is ``(in_kind + share) * (1 + in_account / (prior rows * share))``. The second factor is 1 for
    categories the account has never used, so the prediction is either a category it has used or the top category for
    the transaction's kind. For a kind unseen in training, the latter is the most frequent category overall.
    """
    kind_counts, account_counts = (
        spark.read.schema(schema).parquet(f"{model_dir}/{name}")
        for name, schema in _MODEL_TABLE_SCHEMAS.items()
    )
    features = _with_size_band(transactions)
    kind_weights = kind_counts.groupBy(*_KIND_KEY).agg(
        expr("max(struct(in_kind + share AS weight, merchant_category)) AS kind_best"),
        expr("sum(in_kind) AS kind_weight"),
    )
    account_weights, (top_prior, top_category) = run_in_parallel(
        spark,
        lambda: materialize(
            _top_account_categories(features, kind_counts, account_counts)
        ),
        kind_counts.selectExpr("max(struct(share, merchant_category)) AS commonest")
        .select("commonest.*")
        .first,
    )
    features = lookup_join(
        features, kind_weights, _KIND_KEY, row_id="transaction_id", how="left"
    )
    features = lookup_join(
        features,
        account_weights,
        ["account_id", *_KIND_KEY],
        row_id="transaction_id",
        how="left",
    )
    fallback = struct(
        lit(top_prior).alias("weight"), lit(top_category).alias("merchant_category")
    )
    prediction = greatest("habit_best", "kind_best", fallback)
    total_weight = expr(
        "1 + coalesce(kind_weight, 0) + coalesce(double(habit_weight), 0)"
    )
    return features.select(
        *transactions.columns,
        prediction["merchant_category"].alias("predicted_category"),
        F.round(prediction["weight"] / total_weight, 9).alias("confidence"),
    )


def _top_account_categories(
    features: DataFrame, kind_counts: DataFrame, account_counts: DataFrame
) -> DataFrame:
    """Return, per account and kind in ``features``, the account's top category and the weight its history adds."""
    # The collected set is bounded by the number of types and size bands, even for high-volume accounts.
    account_kinds = materialize(
        features.groupBy("account_id").agg(
            collect_set(struct(*_KIND_KEY)).alias("kinds")
        )
    )
    candidates = lookup_join(
        account_counts, account_kinds, ["account_id"], row_id="merchant_category"
    ).select("*", inline("kinds"))
    with_counts = lookup_join(
        candidates,
        kind_counts.drop("share"),
        [*_KIND_KEY, "merchant_category"],
        "account_id",
        "left",
    )
    base_weight = coalesce("in_kind", lit(0)) + col("share")
    account_weight = (
        base_weight * col("in_account") / (_ACCOUNT_PRIOR_ROWS * col("share"))
    )
    return with_counts.groupBy("account_id", *_KIND_KEY).agg(
        F.max(
            struct((base_weight + account_weight).alias("weight"), "merchant_category")
        ).alias("habit_best"),
        # Sum as decimals so the result does not depend on row order.
        F.sum(account_weight.cast("decimal(38,12)")).alias("habit_weight"),
    )


def impute_categories(warehouse: Warehouse, holdout_from: date) -> DataFrame:
    """Predict categories for unlabelled rows (MISSING) and evaluation rows from ``holdout_from`` onwards (HOLDOUT).

    Both sets are excluded from training. The baseline predicts the most frequent category for the transaction type.
    """
    transactions = warehouse.transactions.read()
    is_training = isnotnull("merchant_category") & (
        col("transaction_date") < holdout_from
    )
    model_store = VersionedFolder(
        warehouse.spark, warehouse.path("models/merchant_category")
    )
    with model_store.writing() as model_dir:
        fit_category_model(transactions.filter(is_training), model_dir)

    predictions = materialize(
        predict_categories(
            warehouse.spark,
            model_store.latest_path(),
            transactions.filter(~is_training),
        ).selectExpr(
            "transaction_id",
            "if(merchant_category IS NULL, 'MISSING', 'HOLDOUT') AS row_kind",
            "merchant_category AS actual_category",
            "predicted_category",
            "confidence",
            "transaction_type",
        )
    )
    report_model_metrics(
        warehouse,
        "merchant_category",
        accuracy=_compute_accuracies(predictions, transactions.filter(is_training)),
    )
    return predictions.drop("transaction_type")


def _compute_accuracies(
    predictions: DataFrame, training: DataFrame
) -> tuple[float | None, ...]:
    baseline_predictions = (
        training.groupBy("transaction_type", "merchant_category")
        .count()
        .groupBy("transaction_type")
        .agg(
            max_by("merchant_category", struct("count", "merchant_category")).alias(
                "guess"
            )
        )
    )
    holdout_counts = (
        predictions.filter("row_kind = 'HOLDOUT'")
        .groupBy("transaction_type", "actual_category")
        .agg(
            expr("count(*) AS tested"),
            expr("count_if(predicted_category = actual_category) AS hits"),
        )
        .join(baseline_predictions, "transaction_type", "left")
    )
    accuracies = holdout_counts.selectExpr(
        "sum(hits) / sum(tested)",
        "sum(if(guess = actual_category, tested, 0)) / sum(tested)",
    )
    return tuple(accuracies.first())
