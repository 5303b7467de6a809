"""Candidate blocking and skew handling for the set similarity join.

Sets that share a signature are assigned to the same *cell*, keyed by their smallest set key, the *anchor*. A cell with
more than one block of sets is skewed (the ``crowd`` column), and comparing all its pairs would take quadratic time.
Skew has two causes, which are handled separately:

- Sets that only share a long passage get new signatures from their rarest shingles (prefix filtering). Those shingles
  are specific to each set, so the sets no longer share a cell.
- Near duplicates stay in the same cell but need no comparison. Jaccard distance obeys the triangle inequality, so all
  sets within half the maximum distance of a centroid match one another. They form a *core*, whose edges can be counted
  without enumerating pairs. The centroid of a skewed cell is the set of shingles found in a majority of its members.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    lit,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tallyhouse.llm.execution import checkpoint_and_clean_shuffle
from tallyhouse.operators.joins import lookup_join


def find_anchors(sets: DataFrame) -> DataFrame:
    """Return the sorted ``anchors`` of each ``set_key``'s shared ``signatures``, omitting sets that share none."""
    signatures = sets.select("set_key", explode("signatures").alias("signature"))
    key_ranges = signatures.groupBy("signature").agg(
        F.min("set_key").alias("anchor"), F.max("set_key").alias("last")
    )
    shared_signatures = checkpoint_and_clean_shuffle(
        key_ranges.filter("anchor != last").drop("last")
    )
    anchors = sort_array(collect_set("anchor")).alias("anchors")
    return (
        signatures.join(shared_signatures, "signature").groupBy("set_key").agg(anchors)
    )


def split_skewed_cells(
    members: DataFrame, shingle_sets: DataFrame, threshold: Fraction, max_cell_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return ``members`` with new ``anchors`` and a nullable ``core``, and core edges (``node``, ``peer``, ``links``).

    ``members`` has ``node``, ``set_key`` and ``anchors``; ``shingle_sets`` has ``node``, ``set_key``, ``copies`` and
    ``shingles``. Two similar sets that shared only skewed cells both get new signatures, so they are guaranteed to
    share a cell after the split.
    """
    assignments = members.select("node", explode("anchors").alias("cell"))
    skewed_cells = checkpoint_and_clean_shuffle(
        assignments.groupBy("cell").count().filter(col("count") > max_cell_size)
    )
    if not skewed_cells.count():
        empty_edges = members.limit(0).selectExpr("node", "node AS peer", "0L AS links")
        return members.withColumn("core", lit(None).cast("long")), empty_edges

    largest_cell = F.max(struct("count", "cell"))["cell"].alias("crowd")
    skewed_nodes = checkpoint_and_clean_shuffle(
        assignments.join(skewed_cells, "cell")
        .groupBy("node")
        .agg(largest_cell, collect_list("cell").alias("left"))
    )
    skewed_sets = checkpoint_and_clean_shuffle(
        shingle_sets.join(skewed_nodes.drop("left"), "node")
    )
    new_anchors = find_anchors(
        checkpoint_and_clean_shuffle(_prefix_filter_signatures(skewed_sets, threshold))
    ).withColumnRenamed("anchors", "joined")
    cores = checkpoint_and_clean_shuffle(_find_cores(skewed_sets, threshold))

    remaining_anchors = array_except("anchors", coalesce("left", array()))
    reassigned_members = (
        members.join(skewed_nodes, "node", "left")
        .join(cores.select("node", "core"), "node", "left")
        .join(new_anchors, "set_key", "left")
        .withColumn(
            "anchors",
            sort_array(array_union(remaining_anchors, coalesce("joined", array()))),
        )
    )
    core_totals = checkpoint_and_clean_shuffle(
        cores.groupBy("core").agg(
            F.min("node").alias("peer"), F.sum("copies").alias("rows")
        )
    )
    core_edges = cores.join(core_totals, "core").selectExpr(
        "node", "peer", "rows - copies AS links"
    )
    return (
        checkpoint_and_clean_shuffle(
            reassigned_members.select(*members.columns, "core")
        ),
        core_edges,
    )


def _prefix_filter_signatures(skewed_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each set's k + 1 rarest shingles as ``signatures``, where k is the most a similar set can be missing."""
    shingles = skewed_sets.select(
        "node", "set_key", explode("shingles").alias("shingle")
    )
    shared_counts = checkpoint_and_clean_shuffle(
        shingles.groupBy("shingle").count().filter("count > 1")
    )
    with_counts = shingles.join(shared_counts, "shingle", "left").fillna({"count": 1})
    rarest_first = sort_array(collect_list(struct("count", "shingle")))["shingle"]
    max_missing = expr(
        f"count(*) * {threshold.denominator - threshold.numerator} div {threshold.denominator}"
    )
    return with_counts.groupBy("node", "set_key").agg(
        F.slice(rarest_first, 1, max_missing + 1).alias("signatures")
    )


def _find_cores(skewed_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``node``, ``copies`` and ``core`` for each set close to the centroid of its largest skewed cell."""
    overlap = size(array_intersect("shingles", "centre")).cast("long")
    core_threshold = (1 + threshold) / 2
    is_in_core = (
        overlap * core_threshold.denominator
        >= (size("shingles") + size("centre") - overlap) * core_threshold.numerator
    )
    with_centroids = lookup_join(
        skewed_sets,
        checkpoint_and_clean_shuffle(_compute_centroids(skewed_sets)),
        ["crowd"],
        row_id="node",
        rows_per_key="sets",
    )
    return with_centroids.filter(is_in_core).select(
        "node", "copies", xxhash64("centre").alias("core")
    )


def _compute_centroids(skewed_sets: DataFrame) -> DataFrame:
    """Return each skewed cell's size (``sets``) and centroid (``centre``, at most twice the average set size)."""
    cell_sizes = checkpoint_and_clean_shuffle(
        skewed_sets.groupBy("crowd").agg(count("*").alias("sets"))
    )
    shingle_counts = (
        skewed_sets.select("crowd", explode("shingles").alias("shingle"))
        .groupBy("crowd", "shingle")
        .count()
    )
    majority_shingles = lookup_join(
        shingle_counts, cell_sizes, ["crowd"], row_id="shingle", rows_per_key="sets"
    ).filter("2 * count > sets")
    return majority_shingles.groupBy("crowd", "sets").agg(
        sort_array(collect_list("shingle")).alias("centre")
    )
