"""Find similarity edges between the sets in each cell, using work units of bounded size.

Each cell is partitioned into blocks, and a pair of blocks is a *tile*. Within a tile, DivideSkip searches the inverted
index of one block for sets that overlap sufficiently with each set in the other.

No pair is counted twice: a pair that shares a core or a lower-numbered cell is *already covered* there (tracked in
``settled_in``). A cell's largest group (``party``) of mutually covered sets gets dedicated blocks, and no tiles are
generated between those blocks.
"""

import itertools
import math
from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_prepend,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from tallyhouse.llm.divide_skip import InvertedIndex
from tallyhouse.llm.execution import checkpoint_and_clean_shuffle

_BLOCK_SHINGLES = 400_000


def assign_blocks(members_df: DataFrame, sets_per_block: int) -> DataFrame:
    """Return ``seats`` for each ``node`` to compare: its block in each cell and the number of blocks to pair it with.

    ``members_df`` has the columns ``node``, ``n_shingles``, ``anchors`` (sorted ascending) and a nullable ``core``.
    """
    preceding_cells = F.slice("anchors", 1, col("place"))
    memberships_df = (
        members_df.select("*", posexplode("anchors").alias("place", "cell"))
        .withColumn(
            "settled_in", array_compact(array_prepend(preceding_cells, col("core")))
        )
        .withColumn("party", get("settled_in", 0))
    )
    weight = least(
        greatest("n_shingles", lit(_BLOCK_SHINGLES // sets_per_block)),
        lit(_BLOCK_SHINGLES),
    )
    groups_df = memberships_df.groupBy("cell", "party").agg(
        F.sum(weight).alias("weight")
    )
    largest_group = F.max(when(isnotnull("party"), struct("weight", "party")))
    group_weight = coalesce(largest_group["weight"], lit(0))
    cells_df = groups_df.groupBy("cell").agg(
        largest_group["party"].alias("largest_party"),
        _required_blocks(group_weight).alias("party_blocks"),
        _required_blocks(F.sum("weight") - group_weight).alias("open_blocks"),
    )

    in_largest_group = expr("party = largest_party")
    open_blocks = col("open_blocks")
    group_blocks = col("party_blocks")
    node_hash = xxhash64("node")
    block = when(
        in_largest_group, open_blocks + pmod(node_hash, group_blocks)
    ).otherwise(pmod(node_hash, open_blocks))
    n_paired_blocks = when(in_largest_group, open_blocks).otherwise(
        open_blocks + group_blocks
    )
    assignment = struct(
        "cell", "settled_in", block.alias("block"), n_paired_blocks.alias("faced")
    )
    candidates_df = memberships_df.join(
        checkpoint_and_clean_shuffle(cells_df.filter("open_blocks > 0")), "cell"
    )
    return candidates_df.groupBy("node").agg(collect_list(assignment).alias("seats"))


def _required_blocks(weight: Column) -> Column:
    return ceil(weight / _BLOCK_SHINGLES)


def search_tiles(nodes_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``node``, its edge count (``links``) and smallest connected node (``peer``) per tile, without emitting pairs.

    ``nodes_df`` has the columns ``node``, ``copies``, ``shingles`` and the ``seats`` from :func:`assign_blocks`.
    """
    assignments_df = nodes_df.select("node", "copies", "shingles", inline("seats"))
    paired_df = assignments_df.withColumn(
        "facing", explode(sequence(lit(0), col("faced") - 1))
    )
    tiles_df = paired_df.withColumns(
        {"low": least("block", "facing"), "high": greatest("block", "facing")}
    )
    node_type = nodes_df.schema["node"].dataType.simpleString()

    def search_tile(tile: pa.Table) -> pa.Table:
        return _spanning_forest(tile, threshold)

    return tiles_df.groupBy("cell", "low", "high").applyInArrow(
        search_tile, f"node {node_type}, peer {node_type}, links long"
    )


def _spanning_forest(tile: pa.Table, threshold: Fraction) -> pa.Table:
    tile = tile.append_column(
        "size", pc.list_value_length(tile["shingles"]).cast(pa.int64())
    )
    tile = tile.sort_by([("block", "descending"), ("size", "ascending")])
    nodes, copies = tile["node"].combine_chunks(), tile["copies"].to_numpy()
    node_order = pc.sort_indices(
        nodes, [(field, "ascending") for field in nodes.type.names]
    ).to_numpy()
    component_ids = np.argsort(node_order)
    edge_counts = np.zeros(len(tile), np.int64)
    for query, matches in _iter_tile_edges(tile, threshold):
        edge_counts[query] += copies[matches].sum()
        edge_counts[matches] += copies[query]
        merge_mask = np.zeros(len(tile), bool)
        merge_mask[component_ids[matches]] = merge_mask[component_ids[query]] = True
        component_ids[merge_mask[component_ids]] = merge_mask.argmax()
    nodes = pa.StructArray.from_arrays(nodes.flatten(), nodes.type.names)
    return pa.table(
        {
            "node": nodes,
            "peer": nodes.take(node_order[component_ids]),
            "links": edge_counts,
        }
    ).filter(edge_counts > 0)


def _iter_tile_edges(
    tile: pa.Table, threshold: Fraction
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each of the tile's edges once, by indexing its first block and querying with the sets in its last block."""
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    blocks = tile["block"].to_numpy()
    sizes = tile["size"].to_numpy()
    indexed_sizes = sizes[blocks == high]
    if not len(indexed_sizes):
        return
    shingles = tile["shingles"].combine_chunks()
    values = shingles.values.to_numpy()
    shingle_sets = [
        values[start:stop]
        for start, stop in itertools.pairwise(shingles.offsets.to_pylist())
    ]
    index = InvertedIndex(shingle_sets[: len(indexed_sizes)])
    is_covered = _already_covered_pairs(tile["settled_in"].to_pylist())
    for query in np.flatnonzero(blocks == low).tolist():
        size = int(sizes[query])
        first = (
            query + 1
            if low == high
            else indexed_sizes.searchsorted(math.ceil(size * threshold))
        )
        stop = indexed_sizes.searchsorted(math.floor(size / threshold), "right")
        if is_covered[query, first:stop].all():
            continue
        min_overlap = math.ceil(
            (size + int(sizes[first])) * threshold / (1 + threshold)
        )
        candidates, overlaps = index.search(
            shingle_sets[query], min_overlap, range(first, stop)
        )
        is_similar = (
            overlaps * threshold.denominator
            >= (size + sizes[candidates] - overlaps) * threshold.numerator
        )
        yield query, candidates[is_similar & ~is_covered[query, candidates]]


def _already_covered_pairs(groups_by_row: list[list[int]]) -> np.ndarray:
    """Return a boolean matrix of the tile's row pairs that are already covered by a shared core or lower-numbered cell."""
    rows_by_group = defaultdict(list)
    for row, groups in enumerate(groups_by_row):
        for group in groups:
            rows_by_group[group].append(row)
    is_covered = np.zeros((len(groups_by_row), len(groups_by_row)), bool)
    for rows in rows_by_group.values():
        is_covered[np.ix_(rows, rows)] = True
    return is_covered
