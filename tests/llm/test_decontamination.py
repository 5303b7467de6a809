"""All questions in these tests are synthetic; none come from a real benchmark."""

import re

import pytest
from pyspark.sql.functions import col, lit, transform

from tallyhouse.llm import decontamination, queries
from tallyhouse.llm.decontamination import (
    canonicalize_token,
    drop_contaminated,
    flag_contaminated,
    tokens,
)
from tallyhouse.llm.tables import read_table
from tallyhouse.operators import joins
from tallyhouse.scratch import create_small_df
from tests.builders import collect_sorted_rows, spark_settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    build_documents_df,
    get_physical_plan,
    prose,
    splits_skewed_join,
    with_conflicting_columns,
)

QUESTION_TEMPLATE = (
    "{0} walks {3} {5} to the market and then {1} rides {4} {6} further along the river. "
    "If {2} comes back the same way, how many {7} is that in all?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Mira", "Mira", "Mira", 3, 12, "miles", "miles", "miles"
)
SHORT_QUESTION = "which gas do green plants absorb"


@pytest.fixture
def benchmark(spark):
    items = [
        (1, ORIGINAL_QUESTION),
        (1, ORIGINAL_QUESTION),
        (2, SHORT_QUESTION),
        (3, "yes it is"),
        (4, None),
        (5, ""),
        (6, "1 2 3 4 5 6 7 8 9"),
    ]
    return with_conflicting_columns(
        create_small_df(spark, items, "id long, text string")
    ).withColumn("item_id", col("id"))


def test_numbers_names_and_units_become_typed_placeholders(spark):
    template = transform(
        tokens(lit("Émile paid $1,200.50 for three KG of RICE!")),
        lambda token: canonicalize_token(token),
    )
    expected = "<name> paid <unit> <number> for <number> <unit> of rice"
    assert spark.range(1).select(template).first()[0] == expected.split()


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_flags_only_copies_and_consistent_slot_substitutions(
    spark, benchmark, monkeypatch, broadcast_bytes
):
    cases = [
        (ORIGINAL_QUESTION, 1, 0),
        (ORIGINAL_QUESTION.upper(), 1, 0),
        (ORIGINAL_QUESTION.lower().replace(" ", "\n"), 1, 0),
        (
            QUESTION_TEMPLATE.format(
                "Tomas", "Tomas", "Tomas", "seven", "2.5", "km", "km", "km"
            ),
            1,
            8,
        ),
        (" ".join(ORIGINAL_QUESTION.split()[4:17]), 1, 0),
        (SHORT_QUESTION, 2, 0),
        ("1 2 3 4 5 6 7 8 9", 6, 0),
        (
            QUESTION_TEMPLATE.format(
                "Tomas", "Ines", "Olek", 7, 2, "km", "hours", "dollars"
            ),
            None,
            None,
        ),
        (" ".join(ORIGINAL_QUESTION.split()[4:16]), None, None),
        ("yes it is", None, None),
        ("10 20 30 40 50 60 70 80 90", None, None),
    ]
    docs = build_documents_df(
        spark,
        [
            f"{prose(doc_id, 40)} {text} {prose(0)}"
            for doc_id, (text, _, _) in enumerate(cases)
        ],
    )
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = collect_sorted_rows(
            flag_contaminated(docs, benchmark),
            "doc_id",
            "contaminated",
            "item_id",
            "changed_slots",
        )
    assert actual == [
        (doc_id, item_id is not None, item_id, changed_slots)
        for doc_id, (_, item_id, changed_slots) in enumerate(cases)
    ]


def test_matches_questions_with_variable_length_slot_values(spark):
    template = (
        "{0} fills a basket at the stall with {3} ripe pears and carries them all back to {1} "
        "who wants to know what is left for {2} after half of them have been eaten"
    )
    similar_template = (
        template.replace("basket", "crate")
        .replace("ripe", "red")
        .replace("wants", "likes")
        .replace("half", "most")
    )
    items = [
        (1, template.format(*["Mira"] * 3, 12)),
        (2, similar_template.format(*["Ana Sol"] * 3, "forty two")),
        (3, "la " * 14),
    ]
    cases = [
        (template.format(*["Ines Marie"] * 3, "twenty one"), 1),
        (template.format(*["Ines Marie Olek"] * 3, 7), 1),
        (similar_template.format(*["Tomas"] * 3, 7), 2),
        (template.format("Ines Marie", "Olek Brandt", "Tomas Vik", "twenty one"), None),
        (template.format(*[prose(5, 9)] * 4), None),
        ("la " * 8, None),
    ]
    docs = build_documents_df(
        spark, [f"{prose(1, 40)} {text} {prose(2)}" for text, _ in cases]
    )
    flagged_df = flag_contaminated(
        docs, create_small_df(spark, items, "item_id long, text string")
    )
    expected = [
        (doc_id, item_id, item_id and 1.0) for doc_id, (_, item_id) in enumerate(cases)
    ]
    assert (
        collect_sorted_rows(flagged_df, "doc_id", "item_id", "slot_consistency")
        == expected
    )


def test_flags_title_case_copies_but_not_unrelated_headings(spark, benchmark):
    docs = build_documents_df(
        spark,
        [
            ORIGINAL_QUESTION.title(),
            f"{SHORT_QUESTION.title()}? {prose(1)}",
            prose(2).title(),
        ],
    )
    actual = collect_sorted_rows(
        flag_contaminated(docs, benchmark), "doc_id", "item_id", "changed_slots"
    )
    assert actual == [(0, 1, 0), (1, 2, 0), (2, None, None)]


def test_locates_match_at_end_of_long_text_and_breaks_ties_by_lowest_item_id(spark):
    duplicate_items_df = create_small_df(
        spark,
        [(9, ORIGINAL_QUESTION), (4, ORIGINAL_QUESTION)],
        "item_id long, text string",
    )
    flagged_df = flag_contaminated(
        build_documents_df(spark, [f"{prose(1, 200_000)} {ORIGINAL_QUESTION}"]),
        duplicate_items_df,
    )
    assert collect_sorted_rows(
        flagged_df, "n_items", "item_id", "token_start", "token_end"
    ) == [(2, 4, 200_000, 200_031)]


def test_numeric_sequences_do_not_cause_join_explosion(spark, monkeypatch):
    def build_numeric_text(start: int, count: int) -> str:
        return " ".join(map(str, range(start, start + count)))

    def spy_alignments(matches_df):
        match_counts.append(matches_df.count())
        return original_alignments(matches_df)

    template = "find the median of the list {} and then say how far it lies from the mean of the same list"
    items = [
        (item_id, template.format(build_numeric_text(100 * item_id, 16)))
        for item_id in range(20)
    ]
    items = create_small_df(
        spark,
        [*items, (20, build_numeric_text(5_000, 30))],
        "item_id long, text string",
    )
    texts = [
        build_numeric_text(10_000, 3_000),
        build_numeric_text(4_000, 3_000),
        template.format(build_numeric_text(70_000, 16)),
    ]
    match_counts = []
    original_alignments = decontamination._alignments
    monkeypatch.setattr(decontamination, "_alignments", spy_alignments)
    assert collect_sorted_rows(
        flag_contaminated(build_documents_df(spark, texts), items), "doc_id", "n_items"
    ) == [(0, 0), (1, 1), (2, 20)]
    assert match_counts[0] < 1_000


def collect_contaminated_rows(
    spark, item_text: str, texts: list[str], *columns: str
) -> list[tuple]:
    docs = build_documents_df(
        spark, [f"{prose(1, 40)} {text} {prose(2, 40)}" for text in texts]
    )
    flagged_df = flag_contaminated(
        docs, create_small_df(spark, [(1, item_text)], "item_id long, text string")
    )
    return collect_sorted_rows(flagged_df.where("contaminated"), "doc_id", *columns)


def test_modified_number_list_matches_only_with_question_wording(spark):
    item_text = "What is the median of 3, 7, 9, 12, 15, 18, 21, 30?"
    texts = [
        item_text.replace("12", "13"),
        item_text.replace("30", "31"),
        item_text.replace("median", "sum"),
        item_text[22:],
    ]
    assert collect_contaminated_rows(
        spark, item_text, texts, "matched_tokens", "changed_slots"
    ) == [(0, 13, 1), (1, 13, 1)]


def test_matches_question_template_regardless_of_changed_slot_count(spark):
    item_text = "Mira ran 5 miles in 40 minutes and Tom ran 3 miles in 30 minutes. Who ran faster?"
    consistent_text = (
        "Ines ran 8 km in 2 hours and Olek ran 6 km in 1.5 hours. Who ran faster?"
    )
    inconsistent_text = consistent_text.replace("6 km in 1.5 hours", "6 feet in 9 days")
    assert collect_contaminated_rows(
        spark,
        item_text,
        [consistent_text, inconsistent_text],
        "matched_tokens",
        "changed_slots",
    ) == [(0, 18, 10)]
    texts = [
        "What is the median of 1, 2, 4, 5, 6, 8, 10, 11?",
        "What is the sum of 1, 2, 4, 5, 6, 8, 10, 11?",
    ]
    assert collect_contaminated_rows(
        spark,
        "What is the median of 3, 7, 9, 12, 15, 18, 21, 30?",
        texts,
        "changed_slots",
    ) == [(0, 8)]


def test_matches_short_questions_with_variable_length_slot_values(spark):
    template = (
        "{0} has {3} apples and gives {4} to {1}. How many apples does {2} have left?"
    )
    item_text = template.format("Mira", "Tom", "Mira", 12, 5)
    texts = [
        template.format("Mira", "Tom", "Mira", 12, "twenty-one"),
        template.format("Mira", "Tom", "Mira", 12, "twenty-one").lower(),
        template.format(
            "Ines Marie",
            "Olek Brandt",
            "Ines Marie",
            "two thousand five hundred ten",
            "twenty-one",
        ),
        template.format("Ines Marie", "Olek Brandt", "Tomas Vik", 12, "twenty-one"),
    ]
    actual = collect_contaminated_rows(
        spark, item_text, texts, "matched_tokens", "changed_slots", "slot_consistency"
    )
    assert actual == [(0, 16, 1, 1.0), (1, 16, 1, 1.0), (2, 16, 5, 1.0)]
    texts = [
        "Tom buys 7 pears and eats 2 of them",
        "Tom buys 7 pears and eats 2 of those",
    ]
    assert collect_contaminated_rows(
        spark, "Ana Sol buys forty two pears and eats twenty one of them", texts
    ) == [(0,)]


def test_matches_short_questions_with_different_capitalization(spark):
    assert collect_contaminated_rows(
        spark,
        SHORT_QUESTION,
        ["Which gas do green plants absorb?", "Which gas do green Cars absorb?"],
    ) == [(0,)]
    assert collect_contaminated_rows(
        spark, "how far does Mira walk in 5 days", ["How far does mira walk in 9 days?"]
    ) == [(0,)]


def test_matches_unsegmented_cjk_question_within_sentence(spark):
    item_text = "小明有十二个苹果，给了小红五个，还剩几个？"
    texts = [f"老师问道{item_text}", "小明有十二个朋友，他们都住在河边。"]
    assert collect_contaminated_rows(spark, item_text, texts, "matched_tokens") == [
        (0, 18)
    ]


def test_very_short_item_requires_whole_document_match(spark, benchmark):
    docs = build_documents_df(
        spark, ["Yes, it is.", "yes it is not", "yes it", f"yes it is {prose(1)}"]
    )
    assert collect_sorted_rows(
        flag_contaminated(docs, benchmark).where("contaminated"), "doc_id", "item_id"
    ) == [(0, 3)]


def test_splits_skewed_join_on_duplicate_ids(spark, benchmark):
    assert splits_skewed_join(
        spark, lambda docs: flag_contaminated(docs, benchmark), SHORT_QUESTION
    )


def test_handles_nulls_duplicates_extra_columns_and_empty_input(spark, benchmark):
    assert collect_sorted_rows(
        flag_contaminated(build_documents_df(spark, EDGE_CASE_TEXTS), benchmark),
        "n_items",
    ) == [(0,)] * len(EDGE_CASE_TEXTS)
    texts = [prose(1), prose(1), prose(2), None, ORIGINAL_QUESTION, ORIGINAL_QUESTION]
    docs = with_conflicting_columns(
        build_documents_df(spark, texts, ids=[1, 1, None, 2, None, 1])
    )
    assert collect_sorted_rows(
        drop_contaminated(docs, benchmark)
    ) == collect_sorted_rows(docs.limit(4))
    assert collect_sorted_rows(
        flag_contaminated(docs, benchmark).where("NOT contaminated"), "doc_id"
    ) == [(2,)]
    assert drop_contaminated(docs, benchmark.limit(0)).count() == len(texts)
    assert flag_contaminated(docs.limit(0), benchmark).count() == 0


def test_query_matches_brute_force_ngram_overlap_without_python_udfs(
    spark, sample_tables
):
    def extract_ngrams(text: str) -> set[tuple]:
        words = re.findall(r"\w+", text.lower())
        return {tuple(words[start : start + 13]) for start in range(len(words) - 12)}

    benchmark_ngrams = set().union(
        *(
            extract_ngrams(row.text)
            for row in read_table(spark, sample_tables, "benchmark").collect()
        )
    )
    texts = collect_sorted_rows(
        read_table(spark, sample_tables, "documents"), "doc_id", "text"
    )
    expected = [
        (doc_id, not benchmark_ngrams.isdisjoint(extract_ngrams(text)))
        for doc_id, text in texts
    ]
    result = queries.benchmark_leaks(spark, sample_tables)
    assert collect_sorted_rows(result, "doc_id", "contaminated") == expected and any(
        contaminated for _, contaminated in expected
    )
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result))
