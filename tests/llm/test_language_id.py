import re

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.language_id import (
    Landmarks,
    fit_language_model,
    identify_languages,
    filter_by_language,
    extract_byte_ngrams,
)
from tallyhouse.llm.sampling import stratified_sample
from tallyhouse.llm.tables import read_table
from tallyhouse.scratch import create_small_df
from tests.builders import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    build_documents_df,
    get_physical_plan,
    prose,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (prose(seed, 5 + 4 * seed, language), language)
        for language in SYLLABLES
        for seed in range(30)
    ]
    invalid_rows = [(None, "aa"), ("123", "digits"), (prose(1), None)]
    return fit_language_model(
        create_small_df(spark, rows * 2 + invalid_rows, "text string, lang string"),
        landmarks=30,
    )


def grams_of(text: str) -> set[bytes]:
    padded = b" " + re.sub(rb"[^a-z\x80-\xff]", b" ", text.lower().encode()) + b"   "
    return {
        padded[start : start + size]
        for start in range(len(padded) - 3)
        for size in (1, 2, 3, 4)
    }


def test_kernel_equals_normalized_shared_ngram_count():
    passages = [
        prose(seed, 20, language) for seed in range(4) for language in SYLLABLES
    ]
    texts = ["", "A\x00b!", *(prose(seed, seed, "bb").upper() for seed in range(40))]
    expected = [
        [len(a & b) / (len(a) * len(b)) ** 0.5 for b in map(grams_of, passages)]
        for a in map(grams_of, texts)
    ]
    assert Landmarks(passages).kernel(pa.array(texts)) == pytest.approx(
        np.array(expected)
    )


def test_primal_weights_match_kernel_expansion():
    landmarks = Landmarks([prose(seed, 20) for seed in range(9)])
    text = pa.array([prose(50)])
    coefficients = np.random.default_rng(0).normal(size=(9, 3))
    (ngrams,) = extract_byte_ngrams(text)
    primal_scores = (
        np.isin(landmarks.grams, ngrams)
        @ landmarks.fold(coefficients)
        / len(ngrams) ** 0.5
    )
    assert primal_scores == pytest.approx((landmarks.kernel(text) @ coefficients)[0])


def test_identifies_language_of_unseen_texts_of_any_length(spark, model):
    cases = [
        (language, length) for language in SYLLABLES for length in (4, 100, 200_000)
    ]
    docs = build_documents_df(
        spark, [prose(77, length, language) for language, length in cases]
    )
    predictions = collect_sorted_rows(
        identify_languages(docs, model), "doc_id", "lang_pred", "score"
    )
    assert model.languages == ("aa", "bb", "cc")
    assert [language for _, language, _ in predictions] == [
        language for language, _ in cases
    ]
    assert all(0.5 < score <= 1 for _, _, score in predictions)


def test_long_text_is_not_truncated(spark, model):
    docs = build_documents_df(spark, ["1234 " * 100_000 + prose(5, 50, "cc")])
    assert identify_languages(docs, model).first().lang_pred == "cc"


def test_only_texts_without_letters_are_undetermined(spark, model):
    predictions_df = identify_languages(
        with_conflicting_columns(build_documents_df(spark, EDGE_CASE_TEXTS)), model
    )
    assert collect_sorted_rows(
        predictions_df.filter("lang_pred = 'und'"), "doc_id", "score"
    ) == [(0, 0), (1, 0), (2, 0), (4, 0)]
    assert predictions_df.filter("score BETWEEN 0 AND 1").count() == len(
        EDGE_CASE_TEXTS
    )


def test_filter_preserves_matching_rows_without_shuffle(spark, model):
    texts = [prose(1), prose(1), prose(2, language="bb"), "数据处理很有趣" * 9, None]
    docs = with_conflicting_columns(
        build_documents_df(spark, texts, ids=[1, 1, None, 3, 4])
    )
    filtered_df = filter_by_language(docs, model)
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        docs.limit(3)
    ) and "Exchange" not in get_physical_plan(filtered_df)
    assert collect_sorted_rows(
        filter_by_language(docs, model, languages=["bb"]), "doc_id"
    ) == [(None,)]
    assert filter_by_language(docs.limit(0), model).count() == 0


def test_empty_model_predicts_undetermined_and_retains_texts_with_letters(spark):
    empty_model = fit_language_model(
        create_small_df(spark, [], "text string, lang string")
    )
    docs = build_documents_df(spark, [prose(1), "42"])
    assert collect_sorted_rows(
        identify_languages(docs, empty_model), "lang_pred", "score"
    ) == [("und", 0), ("und", 0)]
    assert collect_sorted_rows(filter_by_language(docs, empty_model), "doc_id") == [
        (0,)
    ]


def test_breaks_language_ties_alphabetically(spark):
    tied_model = fit_language_model(
        create_small_df(
            spark, [("same", "zz"), ("same", "yy")], "text string, lang string"
        )
    )
    assert collect_sorted_rows(
        identify_languages(build_documents_df(spark, ["same"]), tied_model),
        "lang_pred",
        "score",
    ) == [("yy", 0.5)]


def test_stratified_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    labeled_df = spark.range(5_000).selectExpr(
        "id", "CASE WHEN id < 3 THEN 'rare' WHEN id < 4000 THEN 'hot' END AS label"
    )
    sample_df, label_counts = stratified_sample(labeled_df, "id", 40)
    assert label_counts == {"rare": 3, "hot": 3_997}
    assert collect_sorted_rows(sample_df.groupBy("label").count()) == [
        ("hot", 20),
        ("rare", 3),
    ]
    assert collect_sorted_rows(
        stratified_sample(labeled_df.repartition(3), "id", 40).rows
    ) == collect_sorted_rows(sample_df)


def test_accuracy_on_held_out_documents(spark, sample_tables):
    predictions_df = queries.language_predictions(spark, sample_tables).filter(
        "held_out"
    )
    ground_truth_df = read_table(spark, sample_tables, "documents")
    count, accuracy = (
        predictions_df.join(ground_truth_df, "doc_id")
        .selectExpr("count(*)", "avg(int(lang = lang_pred))")
        .first()
    )
    assert 280 < count < 390 and accuracy > 0.98
