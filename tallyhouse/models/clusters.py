"""Cluster customers with k-means as an alternative to rule-based segmentation."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    collect_list,
    count,
    from_json,
    lit,
    sort_array,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from tallyhouse.operators import rfm
from tallyhouse.operators.constraints import TableSpec
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ranking import add_running_totals
from tallyhouse.scratch import materialize
from tallyhouse.sources.warehouse import Warehouse

Point = Sequence[float]

# Z-scores of recency, frequency and monetary value: recent high-value, recent low-value, lapsed high-value and lapsed
# low-value. Fixed initial centroids keep cluster IDs stable across runs; MLlib's k-means does not accept them.
INITIAL_CENTROIDS = ((-1, 1, 1), (-1, -1, -1), (1, 1, 1), (1, -1, -1))
_RFM_FEATURES = {
    "r": "double(recency_days)",
    "f": "log1p(frequency)",
    "m": "log1p(monetary_avg)",
}

BEHAVIOUR_PROFILES = TableSpec(
    "behaviour_profiles",
    {
        "cluster_id": "int",
        "accounts": "bigint",
        "merchant_category": "string",
        "mean_share": "double",
    },
)


def rfm_clusters(
    metrics: DataFrame,
    centroids: Sequence[Point] = INITIAL_CENTROIDS,
    max_iterations: int = 10,
) -> DataFrame:
    """Run k-means on standardised RFM metrics and return each account's ``cluster_id`` and centroid ``distance``.

    Each iteration is a single scan that collects one row per centroid. Centroids of empty clusters are left unchanged.
    """
    feature_exprs = [f"{expr} AS {feature}" for feature, expr in _RFM_FEATURES.items()]
    points = _standardize_features(
        materialize(metrics.selectExpr("account_id", *feature_exprs))
    )
    centroids = [tuple(map(float, centroid)) for centroid in centroids]
    for _ in range(max_iterations):
        cluster_means = (
            _assign_nearest_centroid(points, centroids)
            .groupBy("cluster_id")
            .avg(*_RFM_FEATURES)
        )
        means_by_id = {
            cluster_id: tuple(mean) for cluster_id, *mean in cluster_means.collect()
        }
        new_centroids = [
            means_by_id.get(cluster_id, centroid)
            for cluster_id, centroid in enumerate(centroids, start=1)
        ]
        if new_centroids == centroids:
            break
        centroids = new_centroids
    return _assign_nearest_centroid(points, centroids).select(
        "account_id", "cluster_id", "distance"
    )


def _standardize_features(points: DataFrame) -> DataFrame:
    """Convert each feature to a z-score. Constant features become zero."""
    stats = points.selectExpr(
        *[
            f"struct(avg({feature}), if(min({feature}) < max({feature}), stddev_pop({feature}), NULL))"
            for feature in _RFM_FEATURES
        ]
    ).first()
    return points.withColumns(
        {
            feature: (col(feature) - mean) / stddev if stddev else lit(0.0)
            for feature, (mean, stddev) in zip(_RFM_FEATURES, stats, strict=True)
        }
    )


def _assign_nearest_centroid(
    points: DataFrame, centroids: Sequence[Point]
) -> DataFrame:
    """Add the nearest centroid's ``cluster_id`` and the ``distance`` to it, breaking ties by lowest ID."""
    squared_distances = [
        " + ".join(
            f"pow({feature} - {coord!r}D, 2)"
            for feature, coord in zip(_RFM_FEATURES, centroid, strict=True)
        )
        for centroid in centroids
    ]
    return points.selectExpr(
        "*", f"array({', '.join(squared_distances)}) AS squares"
    ).selectExpr(
        "*",
        "int(array_position(squares, array_min(squares))) AS cluster_id",
        "sqrt(array_min(squares)) AS distance",
    )


def behaviour_clusters(
    warehouse: Warehouse, groups: int = 6, seed: int = 0
) -> DataFrame:
    """Cluster accounts by the share of their completed transactions in each merchant category.

    Writes each cluster's size and mean shares, and returns each account's cluster and its distance from the centroid.
    """
    categorised = rfm.filter_completed(warehouse.transactions.read()).filter(
        "merchant_category IS NOT NULL"
    )
    counts = materialize(categorised.groupBy("account_id", "merchant_category").count())
    assignments = _cluster_accounts(counts, groups, seed)
    shares = lookup_join(
        counts, assignments, ["account_id"], row_id="merchant_category"
    )
    shares = materialize(shares.withColumn("share", F.expr("count / row_count")))

    # Both broadcasts below have only one row per cluster.
    cluster_sizes = assignments.groupBy("cluster_id").agg(count("*").alias("accounts"))
    profiles = warehouse.table(BEHAVIOUR_PROFILES).replace(
        shares.groupBy("cluster_id", "merchant_category")
        .agg(F.sum("share").alias("share"))
        .join(broadcast(cluster_sizes), "cluster_id")
        .withColumn("mean_share", F.expr("share / accounts"))
    )
    squared_norms = profiles.groupBy("cluster_id").agg(
        F.expr("sum(mean_share * mean_share) AS all_squares")
    )

    # Each category an account never uses adds the cluster's squared mean share to that account's squared distance.
    return (
        lookup_join(
            shares, profiles, ["cluster_id", "merchant_category"], row_id="account_id"
        )
        .groupBy("account_id", "row_count", "cluster_id")
        .agg(
            F.expr("sum(pow(share - mean_share, 2)) AS gaps"),
            F.expr("sum(mean_share * mean_share) AS used_squares"),
        )
        .join(broadcast(squared_norms), "cluster_id")
        .selectExpr(
            "account_id",
            "row_count",
            "cluster_id",
            "sqrt(gaps + greatest(all_squares - used_squares, 0)) AS distance",
        )
    )


def _cluster_accounts(counts: DataFrame, groups: int, seed: int) -> DataFrame:
    """Run k-means on sparse vectors of category shares and return each account's ``row_count`` and ``cluster_id``."""
    categories = counts.groupBy("merchant_category").agg(count("*").alias("accounts"))
    category_indices = materialize(
        add_running_totals(categories, [asc("merchant_category")], {"place": lit(1)})
    )
    indexed_counts = lookup_join(
        counts,
        category_indices,
        ["merchant_category"],
        row_id="account_id",
        rows_per_key="accounts",
    )
    entries = sort_array(
        collect_list(struct((col("place") - 1).alias("index"), "count"))
    ).alias("entries")
    accounts = indexed_counts.groupBy("account_id").agg(
        F.sum("count").alias("row_count"), entries
    )
    num_features = category_indices.count()
    if not num_features:
        return accounts.selectExpr("account_id", "row_count", "1 AS cluster_id")
    shares = F.expr("transform(entries.count, in_category -> in_category / row_count)")
    features = _sparse_vector(num_features, col("entries.index"), shares).alias(
        "features"
    )
    vectors = materialize(accounts.select("account_id", "row_count", features))
    model = KMeans(k=groups, seed=seed, tol=1e-2).fit(vectors)
    return model.transform(vectors).selectExpr(
        "account_id", "row_count", "prediction + 1 AS cluster_id"
    )


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build an MLlib sparse vector column via a JSON round trip, since Spark has no built-in function for it."""
    fields = (
        lit(0).alias("type"),
        lit(size).alias("size"),
        indices.alias("indices"),
        values.alias("values"),
    )
    vector_json = to_json(struct(struct(*fields).alias("vector")))
    return from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]
