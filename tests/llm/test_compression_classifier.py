import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.compression_classifier import (
    classify_quality,
    fit_quality_model,
    filter_by_quality,
)
from tallyhouse.llm.tables import read_table
from tallyhouse.scratch import create_small_df
from tests.builders import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    build_documents_df,
    get_physical_plan,
    prose,
    with_conflicting_columns,
)


def shouting(seed: int, n_words: int = 120) -> str:
    return " ".join(f"{word.upper()}!!" for word in prose(seed, n_words).split())


def build_labels_df(spark, rows):
    return create_small_df(spark, rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        (prose if doc_id % 3 else shouting)(doc_id, 20 + doc_id)
        for doc_id in range(240)
    ]
    labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(240)]
    docs_df = with_conflicting_columns(build_documents_df(spark, [*texts, None]))
    return fit_quality_model(
        docs_df.union(docs_df),
        build_labels_df(spark, [*labels, *labels, (240, 0), (None, 1), (999, 0)]),
    )


def test_classifies_unseen_texts_of_any_length(spark, model):
    texts = [
        generate_text(500, length)
        for length in (30, 300, 100_000)
        for generate_text in (shouting, prose)
    ]
    scored_df = classify_quality(build_documents_df(spark, texts), model)
    assert collect_sorted_rows(scored_df, "doc_id", "predicted") == [
        (n, n % 2) for n in range(6)
    ]


def test_detects_low_quality_text_with_high_quality_prefix(spark, model):
    docs_df = build_documents_df(spark, [f"{prose(1, 2_000)} {shouting(2, 40_000)}"])
    assert classify_quality(docs_df, model).first().predicted == 0


def test_edge_case_texts_get_valid_probabilities_and_null_scores_as_empty(spark, model):
    scored_df = classify_quality(
        with_conflicting_columns(build_documents_df(spark, EDGE_CASE_TEXTS)), model
    )
    rows = collect_sorted_rows(scored_df, "doc_id", "score", "predicted")
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.7) for _, score, predicted in rows
    )
    assert rows[0][1:] == rows[1][1:]
    assert (
        classify_quality(build_documents_df(spark, [""]), model, threshold=rows[1][1])
        .first()
        .predicted
        == 1
    )


def test_filter_preserves_input_columns_without_shuffle(spark, model):
    docs_df = with_conflicting_columns(
        build_documents_df(
            spark, [prose(901), prose(901), prose(902), shouting(903)], [1, 1, None, 1]
        )
    )
    filtered_df = filter_by_quality(docs_df, model)
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        docs_df.limit(3)
    ) and "Exchange" not in get_physical_plan(filtered_df)
    assert filter_by_quality(docs_df.limit(0), model).count() == 0


@pytest.mark.parametrize(
    ("labels", "share"), [([], 1 / 2), ([(0, 1), (1, 0), (1, 1), (2, None)], 2 / 3)]
)
def test_score_falls_back_to_class_prior_when_a_class_is_missing(spark, labels, share):
    docs_df = build_documents_df(spark, [prose(1), shouting(2), shouting(3)])
    fallback_model = fit_quality_model(docs_df, build_labels_df(spark, labels))
    assert [
        row.score for row in classify_quality(docs_df, fallback_model).collect()
    ] == pytest.approx([share] * 3)
    assert filter_by_quality(docs_df, fallback_model).count() == 3


def test_ranks_correctly_with_one_example_per_class(spark):
    docs_df = build_documents_df(spark, [shouting(1), prose(2), shouting(3), prose(4)])
    minimal_model = fit_quality_model(docs_df, build_labels_df(spark, [(0, 0), (1, 1)]))
    *_, (_, low_quality_score), (_, high_quality_score) = collect_sorted_rows(
        classify_quality(docs_df, minimal_model), "doc_id", "score"
    )
    assert low_quality_score < 0.5 < high_quality_score


def test_held_out_scores_are_accurate_and_calibrated(spark, sample_tables):
    scored_df = queries.compression_scores(spark, sample_tables).filter("held_out")
    metric_exprs = (
        "avg(int(predicted = quality))",
        "avg(pow(score - quality, 2))",
        "avg(score - quality)",
    )
    labelled_df = scored_df.join(read_table(spark, sample_tables, "labels"), "doc_id")
    accuracy, brier, bias = labelled_df.selectExpr(*metric_exprs).first()
    assert accuracy > 0.95 and brier < 0.04 and abs(bias) < 0.05
