import itertools
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallyhouse.llm import queries
from tallyhouse.llm.grouping_ga import Island
from tallyhouse.llm.packing import (
    EvolutionConfig,
    assemble_sequences,
    chunk_documents,
    pack_chunks,
)
from tallyhouse.llm.tables import read_table
from tallyhouse.llm.tokenizing import tokenizer_file
from tallyhouse.scratch import create_small_df
from tests.builders import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    build_documents_df,
    prose,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    return lambda text: np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
    )


def best_fit_decreasing(sizes: list[int], capacity: int) -> int:
    remaining_capacities = []
    for size in sorted(sizes, reverse=True):
        best_fit = min(
            (remaining for remaining in remaining_capacities if remaining >= size),
            default=None,
        )
        if best_fit is None:
            remaining_capacities.append(capacity - size)
        else:
            remaining_capacities[remaining_capacities.index(best_fit)] -= size
    return len(remaining_capacities)


def count_valid_sequences(packed_df, capacity: int) -> int:
    rows = collect_sorted_rows(packed_df, "sequence_id", "offset", "length")
    for _, chunks in itertools.groupby(rows, key=lambda row: row[0]):
        _, offsets, lengths = zip(*chunks, strict=True)
        assert (
            list(offsets) == [0, *itertools.accumulate(lengths[:-1])]
            and sum(lengths) <= capacity
        )
    return len({row[0] for row in rows})


@pytest.mark.parametrize("seed", range(10))
def test_crossover_assigns_every_item_within_bin_capacity(seed):
    rng = np.random.default_rng(seed)
    sizes = rng.integers(1, 101, 1 + 12 * seed)
    island = Island(sizes, 100, rng)
    parent_a, parent_b = island.founders(2)
    assert island.cost(parent_a)[0] == best_fit_decreasing(sizes.tolist(), 100)
    for _ in range(20):
        parent_a, parent_b = island.cross(parent_a, parent_b), parent_a
        assert parent_a.min() >= 0 and np.bincount(parent_a, sizes).max() <= 100


def test_genetic_algorithm_beats_best_fit_decreasing_and_is_deterministic(spark):
    sizes = np.random.default_rng(0).integers(200, 500, 600).tolist()
    chunks_df = create_small_df(spark, enumerate(sizes), "doc_id long, length long")
    packed_df = pack_chunks(chunks_df, 1000)
    assert (
        sum(sizes) / 1000
        <= count_valid_sequences(packed_df, 1000)
        < 0.97 * best_fit_decreasing(sizes, 1000)
    )
    assert collect_sorted_rows(packed_df) == collect_sorted_rows(
        pack_chunks(chunks_df, 1000)
    )


def test_distributes_duplicate_rows_across_pools_and_repacks_remainder_in_extra_pool(
    spark,
):
    packed_df = pack_chunks(
        create_small_df(spark, [(7, 5)] * 600, "doc_id long, length long"),
        10,
        EvolutionConfig(pool_pieces=100),
    )
    pool_sizes = collect_sorted_rows(
        packed_df.groupBy(packed_df.sequence_id.bitwiseAND(-(2**32))).count(), "count"
    )
    assert (
        len(pool_sizes) == 7
        and pool_sizes[-1][0] < 150
        and count_valid_sequences(packed_df, 10) == 300
    )


def test_edge_case_documents_round_trip_through_packing(spark, ids_of):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        "a " * 127,
        prose(1, 20_000),
        "twin",
        "twin",
        "nameless",
    ]
    doc_ids = [*range(len(texts) - 3), 99, 99, None]
    chunks_df = chunk_documents(
        with_conflicting_columns(build_documents_df(spark, texts, doc_ids)),
        queries.packing_encoder(),
        64,
    )
    packed_df = pack_chunks(
        chunks_df.selectExpr("*", "0 AS row", "0 AS number", "'old' AS offset"), 64
    )
    actual = []
    for row in assemble_sequences(packed_df).collect():
        token_ids = np.frombuffer(row.ids, "<u4")
        assert len(token_ids) <= 64
        actual += zip(
            row.doc_ids,
            (chunk.tolist() for chunk in np.split(token_ids, row.offsets[1:])),
            strict=True,
        )
    chunks_per_doc = [itertools.batched(ids_of(text).tolist(), 64) for text in texts]
    expected = [
        (doc_id, list(chunk))
        for doc_id, chunks in zip(doc_ids, chunks_per_doc, strict=True)
        for chunk in chunks
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert (
        pack_chunks(
            chunk_documents(build_documents_df(spark, []), queries.packing_encoder())
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="3 pieces"):
        pack_chunks(
            create_small_df(spark, [(None,), (0,), (10,), (11,)], "length long"), 10
        )


def test_query_preserves_token_ids_with_near_optimal_packing(
    spark, sample_tables, ids_of
):
    expected = []
    for doc_id, text in collect_sorted_rows(
        read_table(spark, sample_tables, "documents"), "doc_id", "text"
    ):
        token_ids = ids_of(text)
        for chunk_index, chunk in enumerate(
            np.split(token_ids, range(4096, len(token_ids), 4096))
        ):
            expected.append(
                (doc_id, chunk_index, 4096 * chunk_index, len(chunk), zlib.crc32(chunk))
            )
    plan_df = queries.packing_plan(spark, sample_tables)
    assert (
        collect_sorted_rows(plan_df, "doc_id", "piece", "start", "length", "ids_crc32")
        == expected
    )
    assert (
        count_valid_sequences(plan_df, 4096)
        < sum(row[3] for row in expected) / 4096 + 2
    )
