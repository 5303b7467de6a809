"""Test the models against brute-force reference implementations, holdout data and synthetic cases."""

from dataclasses import replace
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, trunc, when

from tallyhouse.models import categories, clusters, lifetime_value, next_month, outliers
from tallyhouse.models.quality import MODEL_QUALITY
from tallyhouse.operators import rfm
from tallyhouse.queries.shared import stored_customers, stored_transactions
from tallyhouse.rules import Rules
from tallyhouse.sources.versions import VersionedFolder
from tests.awkward_tables import STORED_TRANSACTIONS
from tests.builders import build_input_df, profile, collect_sorted_rows, stored

CUTOFF = date(2024, 5, 31)
JUNE = date(2024, 6, 1)


@pytest.fixture
def transactions(spark, sample_tables):
    return stored_transactions(spark, sample_tables)


@pytest.fixture(params=["sample", "awkward"])
def any_transactions(request, spark, transactions):
    return (
        transactions
        if request.param == "sample"
        else build_input_df(spark, "stored_transactions", STORED_TRANSACTIONS)
    )


@pytest.fixture
def holding(spark, sample_tables, warehouse):
    """Return a factory for warehouses seeded with the sample customers and the given transactions."""
    customers_df = stored_customers(spark, sample_tables)
    return lambda df: replace(
        warehouse, initial_rows={"transactions": df, "customers": customers_df}
    )


def to_indexed_pandas(df, index_col="account_id"):
    return df.toPandas().set_index(index_col).sort_index()


def area_under_roc(scores, is_positive):
    ranks = pd.Series(scores).rank()
    n_positive = is_positive.sum()
    return (ranks[is_positive].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * (~is_positive).sum()
    )


def read_quality_metric(warehouse, metric):
    return collect_sorted_rows(
        warehouse.table(MODEL_QUALITY).read().where(col("metric") == metric),
        "value",
        "baseline",
    )[0]


def test_rfm_clusters_match_reference_kmeans(any_transactions):
    metrics_df = rfm.compute_account_metrics(any_transactions)
    metrics_pdf = to_indexed_pandas(metrics_df)
    points = np.column_stack(
        [
            metrics_pdf.recency_days,
            np.log1p(metrics_pdf.frequency),
            np.log1p(metrics_pdf.monetary_avg),
        ]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(clusters.INITIAL_CENTROIDS, dtype=float)
    for _ in range(11):
        distances = np.linalg.norm(points[:, None] - centroids, axis=2)
        for cluster_index in set(distances.argmin(axis=1)):
            centroids[cluster_index] = points[
                distances.argmin(axis=1) == cluster_index
            ].mean(axis=0)

    clusters_pdf = to_indexed_pandas(clusters.rfm_clusters(metrics_df))
    assert list(clusters_pdf.cluster_id) == list(distances.argmin(axis=1) + 1)
    assert np.allclose(clusters_pdf.distance, distances.min(axis=1), rtol=0, atol=1e-9)


def test_identical_accounts_are_assigned_to_first_cluster(spark):
    identical_df = build_input_df(
        spark,
        "stored_transactions",
        [stored(account_id, "0.10") for account_id in "ABCDEFG"],
    )
    assert set(
        collect_sorted_rows(
            clusters.rfm_clusters(rfm.compute_account_metrics(identical_df)),
            "cluster_id",
            "distance",
        )
    ) == {(1, 0.0)}


def test_behaviour_clusters_have_low_inertia_and_exact_distances(
    holding, any_transactions
):
    warehouse = holding(any_transactions)
    clusters_pdf = to_indexed_pandas(clusters.behaviour_clusters(warehouse))
    completed_pdf = (
        rfm.filter_completed(any_transactions)
        .select("account_id", "merchant_category")
        .dropna()
        .toPandas()
    )
    vectors = pd.crosstab(
        completed_pdf.account_id, completed_pdf.merchant_category, normalize="index"
    )
    centroids = vectors.groupby(clusters_pdf.cluster_id).mean()

    assert (
        clusters_pdf.row_count.to_dict()
        == completed_pdf.account_id.value_counts().to_dict()
    )
    assert np.allclose(
        clusters_pdf.distance,
        np.linalg.norm(vectors - centroids.loc[clusters_pdf.cluster_id].values, axis=1),
        atol=1e-7,
    )
    assert len(vectors.assign(group=clusters_pdf.cluster_id).drop_duplicates()) == len(
        vectors.drop_duplicates()
    )
    assert set(clusters_pdf.cluster_id) == set(
        range(1, min(6, len(vectors.drop_duplicates())) + 1)
    )
    assert (clusters_pdf.distance**2).sum() <= 0.6 * (
        (vectors - vectors.mean()) ** 2
    ).values.sum()
    for cluster_id, account_count, category, share in (
        warehouse.table(clusters.BEHAVIOUR_PROFILES).read().collect()
    ):
        assert (account_count, share) == pytest.approx(
            (
                (clusters_pdf.cluster_id == cluster_id).sum(),
                centroids.loc[cluster_id, category],
            )
        )


@pytest.mark.parametrize("max_trims", [1, 10])
def test_adaptive_thresholds_match_reference_sigma_clipping(
    any_transactions, max_trims
):
    amounts_by_category = {}
    for category, amount in any_transactions.select(
        "merchant_category", "amount"
    ).collect():
        amounts_by_category.setdefault(category, []).append(abs(float(amount)))
    for row in outliers.adaptive_thresholds(
        any_transactions, max_trims=max_trims
    ).collect():
        amounts = np.array(amounts_by_category.pop(row.merchant_category))
        inliers, trim_count = np.log1p(amounts), 0
        while (
            trim_count < max_trims
            and inliers.min() < inliers.max() > inliers.mean() + 3 * inliers.std()
        ):
            inliers = inliers[inliers <= inliers.mean() + 3 * inliers.std()]
            trim_count = trim_count + 1
        threshold = np.expm1(inliers.mean() + 3 * inliers.std())
        expected = (
            len(amounts),
            trim_count,
            len(amounts) - len(inliers),
            threshold,
            sum(amounts >= 5000),
        )
        assert row[1:] == pytest.approx(expected, 1e-9)
    assert not amounts_by_category


def test_amount_exactly_at_threshold_is_not_trimmed(spark):
    rows = [
        stored("A", amount, merchant_category=str(count))
        for count in (9, 10)
        for amount in [7] * count + [900]
    ]
    thresholds_df = outliers.adaptive_thresholds(
        build_input_df(spark, "stored_transactions", rows)
    )
    assert dict(
        collect_sorted_rows(thresholds_df, "merchant_category", "removed_rows")
    ) == {"9": 0, "10": 1}


def test_churn_model_outperforms_recency_and_constant_baselines(holding, transactions):
    warehouse = holding(transactions)
    churn_pdf = to_indexed_pandas(next_month.predict_churn(warehouse, CUTOFF))
    auc_scores = tuple(
        area_under_roc(churn_pdf[column], churn_pdf.went_silent)
        for column in ("churn_probability", "recency_days")
    )
    assert (
        churn_pdf.churn_probability.between(0, 1).all()
        and auc_scores[0] > auc_scores[1]
    )
    assert (
        (churn_pdf.churn_probability - churn_pdf.went_silent) ** 2
    ).mean() < churn_pdf.went_silent.var(ddof=0)
    assert read_quality_metric(warehouse, "area_under_roc") == pytest.approx(
        auc_scores, abs=1e-3
    )


def test_spend_model_outperforms_previous_month_and_constant_baselines(
    holding, transactions
):
    warehouse = holding(transactions)
    log_spend = np.log1p(
        to_indexed_pandas(next_month.predict_spend(warehouse, CUTOFF)).astype(float)
    )
    rmsle = np.sqrt((log_spend.sub(log_spend.actual_spend, axis=0) ** 2).mean())
    assert (log_spend.predicted_spend >= 0).all()
    assert rmsle.predicted_spend < min(
        0.95 * rmsle.previous_spend, log_spend.actual_spend.std(ddof=0)
    )
    expected = (rmsle.predicted_spend, rmsle.previous_spend)
    assert read_quality_metric(
        warehouse, "root_mean_squared_log_error"
    ) == pytest.approx(expected)


def test_forecast_matches_backtest_with_same_cutoff(holding, any_transactions):
    cutoff_warehouse = holding(
        any_transactions.where(col("transaction_date") <= CUTOFF)
    )
    forecast_pdf = to_indexed_pandas(
        next_month.forecast_next_month(
            replace(cutoff_warehouse, rules=Rules(as_of=CUTOFF))
        )
    )
    for predict in (next_month.predict_churn, next_month.predict_spend):
        predictions = to_indexed_pandas(
            predict(holding(any_transactions), CUTOFF)
        ).iloc[:, -1]
        assert np.allclose(
            forecast_pdf[predictions.name], predictions, rtol=1e-6, atol=1e-9
        )


def test_feature_and_label_windows_have_inclusive_bounds(spark):
    amounts_by_date = {
        "2024-05-01": 1,
        "2024-05-02": 2,
        "2024-05-31": 4,
        "2024-06-01": 8,
        "2024-06-30": 16,
        "2024-07-01": 32,
    }
    rows = [
        stored("A", -amount, transaction_date=date.fromisoformat(day))
        for day, amount in amounts_by_date.items()
    ]
    rows += [
        stored("gone", 5, 90),
        stored("gone", 5, -1),
        stored("gone", 5, 9, status="FAILED"),
        stored("new", 5, 9),
    ]
    snapshots_df = next_month.account_snapshots(
        build_input_df(spark, "stored_transactions", rows),
        build_input_df(spark, "stored_customers", []),
        [CUTOFF],
    )
    assert collect_sorted_rows(
        snapshots_df,
        "account_id",
        "recency_days",
        "previous_spend",
        "actual_spend",
        "went_silent",
    ) == [
        ("A", 0, 6, 24, False),
        ("gone", 60, 0, 0, True),
    ]


@pytest.mark.parametrize(
    "predict", [next_month.predict_churn, next_month.predict_spend]
)
def test_rows_after_cutoff_do_not_leak_into_predictions(holding, transactions, predict):
    full_predictions, cutoff_predictions = (
        to_indexed_pandas(predict(holding(df), CUTOFF)).iloc[:, -1]
        for df in (transactions, transactions.where(col("transaction_date") <= CUTOFF))
    )
    assert np.allclose(full_predictions, cutoff_predictions, rtol=1e-8, atol=1e-10)


@pytest.mark.parametrize(
    "predict", [next_month.predict_churn, next_month.predict_spend]
)
@pytest.mark.parametrize("days_ago", [[40], [100], [100, 40]])
def test_predicts_with_single_account(spark, holding, predict, days_ago):
    transactions_df = build_input_df(
        spark, "stored_transactions", [stored("A", 10, days) for days in days_ago]
    )
    assert 0 <= predict(holding(transactions_df), CUTOFF).first()[-1] < 11


def test_category_imputation_outperforms_mode_by_type_without_label_leakage(
    holding, transactions
):
    warehouse = holding(transactions)
    imputed_pdf = to_indexed_pandas(
        categories.impute_categories(warehouse, JUNE), "transaction_id"
    )
    transactions_pdf = to_indexed_pandas(transactions, "transaction_id")
    train_pdf = transactions_pdf.drop(imputed_pdf.index)
    holdout_pdf = imputed_pdf[imputed_pdf.row_kind == "HOLDOUT"]
    assert (
        train_pdf.merchant_category.notna().all()
        and train_pdf.transaction_date.max() < JUNE
    )
    assert (
        transactions_pdf.transaction_date[holdout_pdf.index] >= JUNE
    ).all() and imputed_pdf.confidence.between(0, 1).all()

    mode_by_type = train_pdf.groupby("transaction_type").merchant_category.agg(
        lambda labels: labels.mode()[0]
    )
    baseline = (
        transactions_pdf.transaction_type[holdout_pdf.index].map(mode_by_type)
        == holdout_pdf.actual_category
    ).mean()
    accuracy = (holdout_pdf.predicted_category == holdout_pdf.actual_category).mean()
    assert accuracy > baseline + 0.03
    assert read_quality_metric(warehouse, "accuracy") == pytest.approx(
        (accuracy, baseline)
    )

    masked_category = when(
        col("transaction_date") < JUNE, col("merchant_category")
    ).otherwise("HIDDEN")
    masked_result_df = categories.impute_categories(
        holding(transactions.withColumn("merchant_category", masked_category)), JUNE
    )
    prediction_cols = ["predicted_category", "confidence"]
    assert to_indexed_pandas(masked_result_df, "transaction_id")[
        prediction_cols
    ].equals(imputed_pdf[prediction_cols])


def test_account_history_disambiguates_similar_categories(spark, holding):
    category_by_account = {"commuter": "FUEL", "cook": "SUPERMARKET"}
    rows = [
        stored(account_id, 50, 60, merchant_category=label)
        for account_id, label in category_by_account.items()
    ] * 5
    rows += [
        stored(account_id, 50, merchant_category=None, transaction_id=account_id)
        for account_id in category_by_account
    ]
    imputed_df = categories.impute_categories(
        holding(build_input_df(spark, "stored_transactions", rows)), JUNE
    )
    assert (
        dict(collect_sorted_rows(imputed_df, "transaction_id", "predicted_category"))
        == category_by_account
    )


def test_imputes_rare_categories_from_account_history_at_high_cardinality(
    spark, holding
):
    rows = [
        stored(f"A{n}", 50, 60, merchant_category=f"C{n}")
        for n in range(500)
        for _ in range(2 + (n < 200) * 3)
    ]
    rows += [
        stored(f"A{n}", 50, merchant_category=None, transaction_id=f"C{n}")
        for n in range(500)
    ]
    imputed_df = categories.impute_categories(
        holding(build_input_df(spark, "stored_transactions", rows)), JUNE
    )
    assert imputed_df.where("predicted_category = transaction_id").count() == 500


def test_behaviour_clusters_separate_accounts_by_rare_categories(spark, holding):
    rows = [stored("busy", merchant_category=f"common-{n}") for n in range(130)] * 60
    rows += [
        stored(f"A{n}", merchant_category=f"rare-{n % 5}")
        for n in range(50)
        for _ in range(5)
    ]
    rows += [stored(f"A{n}", merchant_category=f"common-{n}") for n in range(50)]
    clusters_pdf = to_indexed_pandas(
        clusters.behaviour_clusters(
            holding(build_input_df(spark, "stored_transactions", rows))
        )
    )
    transactions_pdf = pd.DataFrame(rows)
    vectors = pd.crosstab(
        transactions_pdf.account_id,
        transactions_pdf.merchant_category,
        normalize="index",
    )
    assert (clusters_pdf.distance**2).sum() <= 0.1 * (
        (vectors - vectors.mean()) ** 2
    ).values.sum()
    assert len({clusters_pdf.cluster_id[f"A{n}"] for n in range(5)}) == 5


def test_models_trained_on_one_month_are_saved_and_meet_baselines(
    spark, holding, caplog
):
    rng = np.random.default_rng(0)
    rows = []
    for account in range(600):
        amount, churn_days_ago = rng.lognormal(4, 1), (
            rng.integers(31, 60) if account % 2 else 0
        )
        active_days = [
            60,
            *(day for day in range(59, churn_days_ago, -1) if rng.random() < 0.4),
        ]
        rows += [stored(f"A{account}", amount, day) for day in active_days]
    warehouse = holding(build_input_df(spark, "stored_transactions", rows))
    next_month.predict_churn(warehouse, CUTOFF)
    next_month.predict_spend(warehouse, CUTOFF)
    assert "periods of 15 days" in caplog.text
    assert all(
        VersionedFolder(spark, warehouse.path(f"models/{name}")).version()
        for name in ("churn_risk", "spend")
    )
    auc, recency_auc = read_quality_metric(warehouse, "area_under_roc")
    assert auc > recency_auc - 0.01
    for metric in ("mean_squared_error", "root_mean_squared_log_error"):
        error, baseline = read_quality_metric(warehouse, metric)
        assert error < 0.95 * baseline


def test_uses_and_logs_fallback_without_training_history(spark, holding, caplog):
    warehouse = holding(
        build_input_df(spark, "stored_transactions", [stored("A", 10, 30)])
    )
    assert next_month.predict_churn(warehouse, CUTOFF).first().churn_probability == 0.5
    assert "no history to learn from" in caplog.text


def test_anomaly_score_is_relative_to_typical_account_amount(spark, warehouse):
    rng = np.random.default_rng(0)
    typical_amounts = {**{f"modest-{n}": 30 for n in range(20)}, "lavish": 2000}
    rows = [
        stored(account_id, -amount * rng.lognormal(0, 0.3))
        for account_id, amount in typical_amounts.items()
        for _ in range(30)
    ]
    rows += [
        stored("modest-0", -2000, transaction_id="odd"),
        stored("lavish", -2000, transaction_id="usual"),
    ]
    rows += [stored("modest-1", -9000, transaction_id="flagged")]
    initial_rows = {
        "transactions": build_input_df(spark, "stored_transactions", rows),
        "customers": build_input_df(
            spark, "stored_customers", [profile("lavish", account_type="BUSINESS")]
        ),
    }
    scores_pdf = to_indexed_pandas(
        outliers.score_anomalies(replace(warehouse, initial_rows=initial_rows)),
        "transaction_id",
    )
    assert len(scores_pdf) == len(rows) and scores_pdf.anomaly_score["usual"] < 1
    assert list(scores_pdf.anomaly_score.nlargest(2).index) == ["flagged", "odd"]
    assert (
        scores_pdf.needs_review["odd"]
        and not scores_pdf.needs_review["flagged"]
        and scores_pdf.needs_review.mean() < 0.01
    )
    assert scores_pdf.typical_amount["odd"] == pytest.approx(30, rel=0.2)


def test_lifetime_value_predicts_holdout_month(spark, sample_tables, transactions):
    customers_df = stored_customers(spark, sample_tables)
    forecast_pdf = to_indexed_pandas(
        lifetime_value.lifetime_values(
            transactions, customers_df, CUTOFF, 30, yearly_discount=0
        )
    )
    june_by_account = (
        rfm.filter_completed(transactions)
        .where(trunc("transaction_date", "month") == JUNE)
        .groupBy("account_id")
    )
    actual = june_by_account.agg(
        expr("count(DISTINCT transaction_date) AS days"),
        expr("double(sum(abs(amount))) AS spend"),
    )
    actual = to_indexed_pandas(actual).reindex(forecast_pdf.index, fill_value=0)

    assert forecast_pdf.alive_probability.between(0, 1).all()
    assert forecast_pdf.expected_active_days.sum() == pytest.approx(
        actual.days.sum(), rel=0.15
    )
    assert forecast_pdf.lifetime_value.sum() == pytest.approx(
        actual.spend.sum(), rel=0.15
    )
    is_active = actual.days > 0
    assert area_under_roc(
        forecast_pdf.expected_active_days, is_active
    ) > area_under_roc(-forecast_pdf.recency_days, is_active)


def test_inactivity_lowers_alive_probability_more_for_high_frequency_accounts(spark):
    active_days = {
        "daily": range(30, 180),
        "monthly": range(30, 181, 30),
        "current": range(0, 180, 3),
    }
    rows = [
        stored(account_id, 10, days_ago)
        for account_id, days in active_days.items()
        for days_ago in days
    ]
    lifetime_values_df = lifetime_value.lifetime_values(
        build_input_df(spark, "stored_transactions", rows),
        build_input_df(spark, "stored_customers", []),
        date(2024, 6, 30),
    )
    alive_probability = to_indexed_pandas(lifetime_values_df).alive_probability
    assert (
        alive_probability["daily"] < 0.01
        and alive_probability["monthly"] > 0.5
        and alive_probability["current"] == 1
    )
