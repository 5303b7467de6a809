import itertools
import random
import re
from fractions import Fraction

import numpy as np
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.components import connected_components
from tallyhouse.llm.divide_skip import InvertedIndex
from tallyhouse.llm.jaccard_join import drop_near_duplicates, jaccard_join
from tallyhouse.llm.shingle_sets import Shingling
from tallyhouse.llm.tiles import search_tiles
from tallyhouse.operators import joins
from tallyhouse.scratch import create_small_df
from tests.builders import collect_sorted_rows, spark_settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    build_documents_df,
    get_physical_plan,
    prose,
    fetch_sorted_sql_rows,
    with_conflicting_columns,
    split_words,
)


def cluster_by_brute_force(
    texts: list[str | None], width: int, threshold_percent: int
) -> list[tuple]:
    shingle_sets = []
    for text in texts:
        words = [word.encode().lower() for word in split_words(text)]
        shingle_sets.append(
            {
                tuple(words[start : start + width])
                for start in range(max(bool(words), len(words) - width + 1))
            }
        )
    components, degrees = list(range(len(shingle_sets))), [0] * len(shingle_sets)
    for (i, a), (j, b) in itertools.combinations(enumerate(shingle_sets), 2):
        if a and 100 * len(a & b) >= threshold_percent * len(a | b):
            degrees[i], degrees[j] = degrees[i] + 1, degrees[j] + 1
            min_root, max_root = sorted((components[i], components[j]))
            components = [
                min_root if component == max_root else component
                for component in components
            ]
    return list(
        zip(
            range(len(shingle_sets)),
            map(len, shingle_sets),
            components,
            degrees,
            strict=True,
        )
    )


def generate_near_duplicates(seed: int, n_words: int, count: int) -> list[str]:
    """Generate texts by applying small edits to earlier ones, so many pairs fall near any similarity threshold."""
    rng = random.Random(seed)
    variants = [prose(seed, n_words).split()]
    while len(variants) < count:
        words = list(rng.choice(variants))
        start = rng.choice([0, len(words), rng.randrange(len(words))])
        words[start : start + rng.randint(0, 2)] = [
            f"edit{rng.randrange(5)}"
        ] * rng.randint(1, 2)
        variants.append(words)
    return [" ".join(words) for words in variants]


@pytest.mark.parametrize("seed", range(20))
def test_divide_skip_returns_exactly_the_sets_meeting_min_overlap(seed):
    rng = np.random.default_rng(seed)
    frequencies = rng.random(300) ** (seed % 4)
    sets = [np.flatnonzero(rng.random(300) < 0.95 * frequencies) for _ in range(60)]
    index = InvertedIndex(sets[:50])
    for query in sets[40:]:
        overlaps = {
            set_id: len(np.intersect1d(query, sets[set_id])) for set_id in range(5, 45)
        }
        for min_overlap in (
            1,
            int(np.median(list(overlaps.values()))),
            max(overlaps.values()),
            len(query) + 1,
        ):
            actual = dict(
                zip(*index.search(query, min_overlap, range(5, 45)), strict=True)
            )
            assert actual == {
                set_id: overlap
                for set_id, overlap in overlaps.items()
                if overlap >= min_overlap
            }


@pytest.mark.parametrize(
    "threshold", [Fraction(3, 10), Fraction(4, 5), Fraction(17, 20), Fraction(1)]
)
def test_sets_at_the_threshold_always_share_a_signature(threshold):
    rng = np.random.default_rng(0)
    shingling = Shingling(4, threshold)
    for n_shared in [*range(1, 300), 870, 1024, 1025]:
        n_unshared = int(n_shared / threshold) - n_shared
        for n_only_a in {0, n_unshared // 2, n_unshared}:
            hashes = rng.integers(-(2**63), 2**63 - 1, n_shared + n_unshared)
            a = np.sort(hashes[: n_shared + n_only_a])
            b = np.sort(hashes[n_only_a:])
            assert len(np.intersect1d(shingling.signatures(a), shingling.signatures(b)))


def test_connected_components_of_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(40), 40)
    edges = [
        *itertools.pairwise(chain),
        *((199, leaf) for leaf in range(100, 199)),
        (500, 500),
    ]
    roots = collect_sorted_rows(
        connected_components(create_small_df(spark, edges, "node long, peer long"))
    )
    assert roots == [
        *((node, 0) for node in range(1, 40)),
        *((node, 100) for node in range(101, 200)),
    ]


@pytest.mark.parametrize(("width", "percent", "block_sets"), [(4, 85, 256), (5, 80, 9)])
def test_join_matches_brute_force_comparison(spark, width, percent, block_sets):
    near_duplicates = [
        text
        for seed, size in enumerate((8, 30, 66, 130))
        for text in generate_near_duplicates(seed, size, 45)
    ]
    shared_passage_texts = [
        f"{prose(99, 70)} {prose(seed, seed)}" for seed in range(1, 30)
    ]
    numeric_texts = [" ".join(map(str, range(stop))) for stop in (23, 20, 19)]
    long_text = prose(7, 150_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "WORD",
        "É",
        "é",
        *near_duplicates,
        *shared_passage_texts,
        *numeric_texts,
        long_text,
        f"{long_text} end",
    ]
    random.Random(0).shuffle(texts)
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = collect_sorted_rows(
            jaccard_join(
                build_documents_df(spark, texts), width, percent / 100, block_sets
            )
        )
    assert result == cluster_by_brute_force(texts, width, percent)


def test_comparisons_scale_linearly_for_near_duplicates_and_shared_passages(
    spark, monkeypatch
):
    def spy_search_tiles(tile_assignments_df, threshold):
        comparison_counts.append(
            tile_assignments_df.selectExpr("inline(seats)")
            .selectExpr("sum(faced)")
            .first()[0]
        )
        return search_tiles(tile_assignments_df, threshold)

    comparison_counts = []
    words = prose(1, 150).split()
    near_duplicates = [
        " ".join([*words[: n % 150], f"edit{n}", *words[n % 150 + 1 :]])
        for n in range(600)
    ]
    shared_passage_texts = [
        f"{prose(2, 100)} {prose(seed // 2, 25, 'bb')} {seed % 2}"
        for seed in range(600)
    ]
    texts = [
        *near_duplicates,
        *near_duplicates[:50],
        *shared_passage_texts,
        " ".join(words[:134]),
        " ".join(words[:120]),
    ]
    monkeypatch.setattr("tallyhouse.llm.jaccard_join.search_tiles", spy_search_tiles)
    clusters_df = jaccard_join(build_documents_df(spark, texts), 4, 0.85, block_sets=16)
    assert collect_sorted_rows(clusters_df) == cluster_by_brute_force(texts, 4, 85)
    assert comparison_counts[0] < 8 * len(texts)


def test_query_matches_reference_sql(spark, sample_tables):
    expected = fetch_sorted_sql_rows(
        queries.SIMILARITY_CLASSES_SQL, sample_tables, "documents"
    )
    assert (
        collect_sorted_rows(queries.similarity_classes(spark, sample_tables))
        == expected
    )


def test_deduplication_avoids_corpus_shuffle_with_few_duplicates(spark):
    deduplicated_df = drop_near_duplicates(
        build_documents_df(spark, [prose(1), prose(1), prose(1) + " more", prose(2)])
    )
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [0, 3]
    assert not re.search(
        r"\bExchange",
        get_physical_plan(deduplicated_df).partition("== Initial Plan ==")[0],
    )


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_handles_null_and_duplicate_ids(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    texts = [prose(1), prose(1), prose(2), prose(2) + " more", prose(3), None, None]
    docs = with_conflicting_columns(
        build_documents_df(spark, texts, ids=[5, 5, 5, None, None, 8, 9])
    )
    clusters = collect_sorted_rows(
        jaccard_join(docs), "doc_id", "component_id", "n_links"
    )
    assert clusters == [
        (None, None, 0),
        (None, 5, 1),
        (5, 5, 1),
        (5, 5, 1),
        (5, 5, 1),
        (8, 8, 0),
        (9, 9, 0),
    ]
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns and deduplicated_df.count() == 5
    expected = {(None, prose(3)), (5, prose(1)), (5, prose(2)), (8, None), (9, None)}
    assert set(collect_sorted_rows(deduplicated_df, "doc_id", "text")) == expected


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert jaccard_join(build_documents_df(spark, [])).count() == 0
    with pytest.raises(ValueError, match="threshold"):
        jaccard_join(build_documents_df(spark, []), threshold=0)
