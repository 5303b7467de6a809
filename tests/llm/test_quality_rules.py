from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm import quality_rules, queries
from tallyhouse.llm.quality_rules import (
    DEFAULT_RULES,
    Rule,
    fit_label_model,
    apply_quality_rules,
)
from tallyhouse.llm.tables import read_table
from tallyhouse.llm.text_statistics import text_statistics
from tallyhouse.scratch import create_small_df
from tests.builders import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    build_documents_df,
    prose,
    fetch_sorted_sql_rows,
    with_conflicting_columns,
    split_words,
)

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
TEXT_STRATEGY = st.lists(
    st.sampled_from(["a ", "b ", "é#", "\n", "\r\n", "\u00a0"]), max_size=60
).map("".join)


def compute_expected_counts(doc_id: int, text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def assert_counts_are_exact(spark, texts):
    expected = [
        compute_expected_counts(doc_id, text) for doc_id, text in enumerate(texts)
    ]
    assert (
        collect_sorted_rows(
            text_statistics(build_documents_df(spark, texts).coalesce(1)), *BASE_COLUMNS
        )
        == expected
    )


@given(st.lists(TEXT_STRATEGY, min_size=40))
def test_counts_match_reference_implementation(spark, texts):
    assert_counts_are_exact(spark, texts)


def test_counts_are_exact_for_edge_case_and_very_long_texts(spark):
    assert_counts_are_exact(
        spark,
        [
            *EDGE_CASE_TEXTS,
            prose(1, 900_000) + " a b c d e a b c d e",
            "a b c",
            "d e a b c d e",
        ],
    )


def test_base_statistics_match_reference_sql(spark, small_tables):
    result = queries.quality_votes(spark, small_tables)
    assert collect_sorted_rows(
        result, *BASE_COLUMNS, "base_failed"
    ) == fetch_sorted_sql_rows(queries.BASE_STATISTICS_SQL, small_tables, "documents")


def test_base_check_fails_just_outside_thresholds(spark):
    def build_text_with_ten_repeated_words(n_words):
        return (
            "a b c d e " + " ".join(f"w{i}" for i in range(n_words - 10)) + " a b c d e"
        )

    texts = [
        prose(1, 9),
        prose(1, 10),
        build_text_with_ten_repeated_words(49),
        build_text_with_ten_repeated_words(50),
    ]
    scored_df = apply_quality_rules(build_documents_df(spark, texts), min_probability=0)
    assert collect_sorted_rows(scored_df, "doc_id", "base_failed", "kept") == [
        (n, n % 2 == 0, n % 2 == 1) for n in range(4)
    ]


def test_label_model_recovers_rule_accuracies_from_votes_alone(spark):
    rng = np.random.default_rng(0)
    accuracy_on_good = np.array([0.95, 0.9, 0.8, 0.6, 0.99])
    accuracy_on_bad = np.array([0.9, 0.7, 0.95, 0.6, 0.4])
    is_good = rng.random((20_000, 1)) < 0.75
    votes = np.where(
        rng.random((20_000, 5))
        < np.where(is_good, accuracy_on_good, 1 - accuracy_on_bad),
        1,
        -1,
    )
    votes[rng.random(votes.shape) < 0.3] = 0
    schema = "n_words long, " + ", ".join(f"v{n} long" for n in range(5))
    rules = [Rule(f"v{n}", f"v{n}", good=(1, 1), tolerated=(0, 1)) for n in range(5)]
    model = fit_label_model(
        create_small_df(spark, [[1, *row] for row in votes.tolist()], schema), rules
    )
    assert model.good_share == pytest.approx(0.75, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.03)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.03)


def test_document_passes_with_one_negative_vote_but_fails_with_several(spark):
    junk_texts = [
        " ".join(f"{word}###" for word in prose(seed).split()) for seed in range(10)
    ]
    texts = [prose(0, 15), *junk_texts, *(prose(seed) for seed in range(40))]
    short_doc_row, *other_rows = collect_sorted_rows(
        apply_quality_rules(build_documents_df(spark, texts)),
        "doc_id",
        "kept",
        "voted_bad",
    )
    assert short_doc_row == (0, True, "length")
    assert [kept for _, kept, _ in other_rows] == [False] * 10 + [True] * 40


def test_distributed_fit_matches_driver_side_fit_with_many_rules(spark, monkeypatch):
    junk_texts = [
        " ".join(f"{word}###" for word in prose(seed).split()) for seed in range(10)
    ]
    stats_df = text_statistics(
        build_documents_df(
            spark, [*junk_texts, *(prose(seed, 15 + 3 * seed) for seed in range(40))]
        )
    )
    driver_model = fit_label_model(stats_df, DEFAULT_RULES * 2)
    monkeypatch.setattr(quality_rules, "COLLECTED_VOTES", 0)
    distributed_model = fit_label_model(stats_df, DEFAULT_RULES * 2)
    assert np.hstack(distributed_model.log_odds()) == pytest.approx(
        np.hstack(driver_model.log_odds())
    )
    assert distributed_model.good_share == pytest.approx(0.8, abs=0.02)


def test_retains_all_documents_in_clean_corpus(spark):
    scored_df = apply_quality_rules(
        build_documents_df(spark, [prose(seed, 12 + seed) for seed in range(150)])
    )
    assert scored_df.filter("NOT kept").count() == 0


def test_predictions_match_unseen_ground_truth_labels(spark, sample_tables):
    scored_df = queries.quality_votes(spark, sample_tables).join(
        read_table(spark, sample_tables, "labels"), "doc_id"
    )
    assert (
        scored_df.filter("NOT base_failed")
        .selectExpr("avg(int(int(kept) = quality))")
        .first()[0]
        > 0.98
    )


def test_handles_nulls_duplicates_extra_columns_and_empty_input(spark):
    docs = with_conflicting_columns(
        build_documents_df(
            spark, [prose(1), prose(1), prose(2), None], ids=[1, 1, None, 3]
        )
    )
    assert collect_sorted_rows(apply_quality_rules(docs), "doc_id", "kept") == [
        (None, True),
        (1, True),
        (1, True),
        (3, False),
    ]
    assert apply_quality_rules(docs.limit(0)).count() == 0
    with pytest.raises(ValueError, match="one rule"):
        fit_label_model(docs, [])
