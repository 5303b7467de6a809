"""Exact self-join of documents on the Jaccard similarity of their word shingles.

1. Deduplicate documents with identical shingle sets to one representative, so duplicates add no further work.
2. Group documents into cells by shared signature; similar sets are guaranteed to share one. A group of near duplicates
   lands in few cells regardless of how many signatures it shares, and documents that share none are pruned.
3. Run DivideSkip to find similar pairs within each cell, in bounded tiles that can run on any executor. Skewed cells
   are split first.
4. Merge the resulting spanning forests into connected components. The full list of pairs is never materialized.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, struct, xxhash64

from tallyhouse.llm.cells import find_anchors, split_skewed_cells
from tallyhouse.llm.columns import row_key, valid_utf8_text
from tallyhouse.llm.components import connected_components
from tallyhouse.llm.execution import apply_to_texts, checkpoint_and_clean_shuffle
from tallyhouse.llm.shingle_sets import SKETCH_SCHEMA, Shingling
from tallyhouse.llm.tiles import assign_blocks, search_tiles
from tallyhouse.operators import joins
from tallyhouse.scratch import staged

BLOCK_SETS = 256

_FINGERPRINT_COLUMNS = ["set_key", "set_check"]


def jaccard_join(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    block_sets: int = BLOCK_SETS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for every row of ``docs``.

    Two documents are linked if their sets of ``width``-word shingles have a Jaccard similarity of at least
    ``threshold``, compared using integer arithmetic. ``component_id`` is the smallest id in the connected component,
    and ``n_links`` is the number of other rows linked directly. ``block_sets`` controls the size of each unit of work
    and does not affect the result.

    A text with fewer than ``width`` words has one shingle. A null or wordless text has no shingles and no links. Long
    texts are not truncated. Every row is a separate document, including duplicate ids and duplicate rows. Rows with a
    null id are linked normally; ``component_id`` is null only if every id in the component is null. Other columns are
    ignored, and empty input returns an empty result.
    """
    components = _assign_components(docs, width, threshold, block_sets)
    return components.select(
        "row_key.doc_id",
        "n_shingles",
        col("root.doc_id").alias("component_id"),
        "n_links",
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id in each :func:`jaccard_join` component, with all its columns.

    Rows with the same id and text are deduplicated to one. If the measured size of the keys to drop is small enough to
    broadcast, duplicates are filtered out during the scan; otherwise the corpus is shuffled for the join.
    """
    components = _assign_components(docs, width, threshold, BLOCK_SETS)
    key_counts = components.groupBy(
        "row_key", expr("row_key = root AS is_root")
    ).count()
    duplicate_keys = checkpoint_and_clean_shuffle(
        key_counts.filter("count > 1 OR NOT is_root").drop("count")
    )
    keyed = docs.select(row_key(), struct("*").alias("row"))
    if joins.is_broadcastable(duplicate_keys):
        duplicate_roots = keyed.join(
            broadcast(duplicate_keys.filter("is_root")), "row_key", "left_semi"
        )
        deduplicated = keyed.join(
            broadcast(duplicate_keys), "row_key", "left_anti"
        ).union(duplicate_roots.dropDuplicates(["row_key"]))
    else:
        deduplicated = keyed.dropDuplicates(["row_key"]).join(
            duplicate_keys.filter("NOT is_root"), "row_key", "left_anti"
        )
    return deduplicated.select("row.*")


def _assign_components(
    docs: DataFrame, width: int, threshold: float, block_sets: int
) -> DataFrame:
    """Return ``row_key``, ``n_shingles``, ``n_links`` and ``root`` (the component's smallest key) for every row."""
    if width < 1 or block_sets < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "width and block_sets must be positive, and threshold above 0 and at most 1"
        )
    shingling = Shingling(width, Fraction(threshold).limit_denominator(10**6))
    sketch = apply_to_texts(
        docs.sparkSession, shingling.sketches, valid_utf8_text(), SKETCH_SCHEMA
    )
    with staged(
        docs.select(row_key(), sketch.alias("sketch")).select("row_key", "sketch.*")
    ) as sketches:
        representative_aggs = F.min("row_key").alias("node"), count("*").alias("copies")
        distinct_sets = checkpoint_and_clean_shuffle(
            sketches.filter("n_shingles > 0")
            .groupBy(*_FINGERPRINT_COLUMNS, "n_shingles")
            .agg(*representative_aggs)
        )
        members = checkpoint_and_clean_shuffle(
            distinct_sets.join(find_anchors(sketches), "set_key")
        )
        edges = _build_similarity_edges(members, docs, shingling, block_sets)
        set_components = (
            distinct_sets.join(
                edges.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
            )
            .join(connected_components(edges), "node", "left")
            .selectExpr(
                *_FINGERPRINT_COLUMNS,
                "coalesce(root, node) AS root",
                "coalesce(links, 0) + copies - 1 AS n_links"
            )
        )
        return checkpoint_and_clean_shuffle(
            sketches.join(set_components, _FINGERPRINT_COLUMNS, "left").selectExpr(
                "row_key",
                "n_shingles",
                "coalesce(n_links, 0) AS n_links",
                "coalesce(root, row_key) AS root",
            )
        )


def _build_similarity_edges(
    members: DataFrame, docs: DataFrame, shingling: Shingling, block_sets: int
) -> DataFrame:
    """Return spanning forest edges (``node``, ``peer``) with partial ``links`` counts that sum to each node's total.

    Shingles are recomputed from the members' text, which is cheaper than storing them for the whole corpus. Only
    member texts are shuffled, unless there are too many members to broadcast their hashes.
    """
    node_hash = xxhash64("node").alias("node_hash")
    texts = docs.select(row_key().alias("node"), valid_utf8_text()).select(
        "*", node_hash
    )
    texts = joins.prefilter_by_batch_keys(
        texts, members.select(node_hash), ["node_hash"]
    ).dropDuplicates(["node"])
    shingles = apply_to_texts(
        docs.sparkSession, shingling.sets, col("text"), "array<long>"
    )
    shingled = checkpoint_and_clean_shuffle(
        members.join(texts, "node").select(
            "node", "set_key", "copies", shingles.alias("shingles")
        )
    )
    members, core_edges = split_skewed_cells(
        members, shingled, shingling.threshold, block_sets
    )
    with_blocks = shingled.join(assign_blocks(members, block_sets), "node")
    return checkpoint_and_clean_shuffle(
        search_tiles(with_blocks, shingling.threshold).union(core_edges)
    )
