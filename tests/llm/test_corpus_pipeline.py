from itertools import pairwise

import pytest

import corpus_pipeline
from tallyhouse.llm.packing import SEQUENCE_TOKENS, chunk_documents
from tallyhouse.llm.queries import packing_encoder
from tallyhouse.llm.tables import read_table
from tallyhouse.scratch import materialize, get_scratch_root, create_small_df
from tallyhouse.sources import filesystem
from tests.builders import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, with_conflicting_columns

CLEAN, JUNK = range(120), range(200, 240)
COPY, NEAR_COPY, LEAK, LONG, FIGURES = range(300, 305)
BENCHMARK_ITEM = prose(999, 30)


def write_corpus(spark, corpus_dir: str, rows: list[tuple]) -> str:
    labels = [
        *((doc_id, 1) for doc_id in CLEAN),
        *((doc_id, 0) for doc_id in JUNK),
        (None, None),
    ]
    tables = {
        "documents": with_conflicting_columns(
            create_small_df(spark, rows, "doc_id long, text string, lang string")
        ),
        "labels": create_small_df(spark, labels, "doc_id long, quality int"),
        "benchmark": create_small_df(
            spark, [(1, BENCHMARK_ITEM), (None, None)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.coalesce(2).write.parquet(f"{corpus_dir}/{name}.parquet")
    return corpus_dir


@pytest.fixture(scope="module")
def planted() -> list[tuple]:
    return [
        (COPY, prose(2), "aa"),
        (NEAR_COPY, prose(4) + " one more", None),
        (LEAK, f"{prose(500)} {BENCHMARK_ITEM}", "aa"),
        (LONG, prose(501, 30_000), "aa"),
        (FIGURES, "12 345 " * 40, "aa"),
    ]


def test_run_packs_only_clean_documents_and_removes_staging_tables(
    spark, tmp_path, planted
):
    clean_rows = [
        (n, prose(n, language=language), language)
        for n in CLEAN
        for language in [("aa", "bb")[n % 2]]
    ]
    junk_rows = [(n, prose(n).upper().replace(" ", "!! "), "aa") for n in JUNK]
    packed_df = corpus_pipeline.run(
        spark,
        write_corpus(
            spark, str(tmp_path), [*clean_rows, clean_rows[0], *junk_rows, *planted]
        ),
    )
    assert collect_sorted_rows(packed_df.filter("piece = 0"), "doc_id") == [
        (doc_id,) for doc_id in (*CLEAN, LONG)
    ]
    assert not filesystem.glob(spark, f"{get_scratch_root(spark)}/staged-*")


def test_each_stage_drops_expected_rows_and_handles_edge_cases(
    spark, tmp_path, planted
):
    edge_case_rows = [(None, text, None) for text in EDGE_CASE_TEXTS]
    corpus_dir = write_corpus(
        spark,
        str(tmp_path),
        [(2, prose(2), "aa"), (4, prose(4), "aa"), *planted, *edge_case_rows],
    )
    docs = read_table(spark, corpus_dir, "documents")
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    dropped_ids = {}
    for name, stage in filter_stages:
        filtered_df = materialize(stage(spark, docs, corpus_dir))
        assert filtered_df.dtypes == docs.dtypes
        dropped_ids[name] = {
            row[0]
            for row in set(collect_sorted_rows(docs))
            - set(collect_sorted_rows(filtered_df))
        }
    assert dropped_ids == {
        "quality_classifier": set(),
        "language_id": {FIGURES, None},
        "jaccard_join": {COPY, NEAR_COPY},
        "decontamination": {LEAK},
    }
    assert (
        pack_stage(spark, docs, corpus_dir).filter("piece = 0").count() == docs.count()
    )


def test_main_writes_all_token_ids_of_retained_documents(
    spark, tmp_path, planted, monkeypatch
):
    corpus_dir = write_corpus(
        spark, str(tmp_path), [(2, prose(2), "aa"), (4, prose(4), "aa"), *planted]
    )
    monkeypatch.setattr(
        "sys.argv", ["corpus_pipeline.py", corpus_dir, f"{corpus_dir}/sequences"]
    )
    corpus_pipeline.main()
    written_chunks = []
    for sequence in spark.read.parquet(f"{corpus_dir}/sequences").collect():
        assert len(sequence.ids) <= 4 * SEQUENCE_TOKENS
        byte_ranges = pairwise(
            [*(4 * offset for offset in sequence.offsets), len(sequence.ids)]
        )
        written_chunks += zip(
            sequence.doc_ids,
            (sequence.ids[start:end] for start, end in byte_ranges),
            strict=True,
        )
    retained_df = read_table(spark, corpus_dir, "documents").filter(
        f"doc_id IN (2, 4, {LONG})"
    )
    assert sorted(written_chunks) == sorted(
        collect_sorted_rows(
            chunk_documents(retained_df, packing_encoder()), "doc_id", "ids"
        )
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, str(tmp_path), [])).count() == 0
    )
