import zlib

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import udf
from tokenizers import Tokenizer

from tallyhouse.llm import queries
from tallyhouse.llm.feistel import FeistelPermutation
from tallyhouse.llm.shard_files import creating, read_manifest, read_sequences
from tallyhouse.llm.tables import read_table
from tallyhouse.llm.tokenizing import DocumentEncoder, tokenizer_file
from tallyhouse.llm.training_shards import write_training_shards
from tests.builders import spark_settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    build_documents_df,
    prose,
    with_conflicting_columns,
)

EOS_TOKEN_ID = 50256


@pytest.fixture(scope="module")
def encoder():
    return DocumentEncoder(
        tokenizer_file("byte_bpe_50k.json"), EOS_TOKEN_ID, special_as_text=True
    )


def decode_shards(shard_dir: str, index: list) -> list[tuple]:
    """Reconstruct (doc_id, text) pairs in corpus order using only the shards and their index."""
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    sequences = list(read_sequences(shard_dir))
    documents = []
    token_buffer = []
    assert sorted(row.slot for row in index) == list(range(len(sequences)))
    for row in sorted(index, key=lambda row: row.sequence_id):
        doc_ids = iter(row.doc_ids)
        for token in sequences[row.slot][: row.n_tokens].tolist():
            token_buffer.append(token)
            if token == EOS_TOKEN_ID:
                documents.append((next(doc_ids), tokenizer.decode(token_buffer)))
                token_buffer = []
        assert len(list(doc_ids)) == bool(token_buffer)
    return documents


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 17, 256, 257, 10_000])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = FeistelPermutation(size, "key")
    indices = np.arange(size)
    assert sorted(permutation.apply(indices)) == list(indices)
    assert list(permutation.invert(permutation.apply(indices))) == list(indices)


def test_permutation_is_uncorrelated_key_dependent_and_bounds_checked():
    indices = np.arange(20_000)
    permuted_a, permuted_b = (
        FeistelPermutation(10**13, key).apply(indices) for key in "ab"
    )
    correlations = np.corrcoef(
        [indices, permuted_a, np.roll(permuted_a, 1), permuted_b]
    )
    assert (
        np.abs(correlations - np.eye(4)).max() < 0.03
        and 0.99e13 < permuted_a.max() < 10**13
    )
    with pytest.raises(ValueError, match="permuted"):
        FeistelPermutation(5, "a").apply(np.array([5]))


def test_shards_round_trip_edge_case_documents_and_resume_from_any_slot(
    spark, encoder, tmp_path
):
    texts = [*EDGE_CASE_TEXTS, prose(1, 20_000), "twin", "twin", "nameless"]
    ids = [*range(len(texts) - 3), 99, 99, None]
    docs_df = with_conflicting_columns(build_documents_df(spark, texts, ids)).coalesce(
        2
    )
    shard_dir = tmp_path / "my shards"
    with spark_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        index = write_training_shards(
            docs_df, encoder, str(shard_dir), sequence_tokens=16, shard_sequences=700
        ).collect()
    assert decode_shards(str(shard_dir), index) == [
        (doc_id, text or "") for doc_id, text in zip(ids, texts, strict=True)
    ]

    shard_bytes = {path.name: path.read_bytes() for path in shard_dir.glob("shard-*")}
    assert all(
        zlib.crc32(shard_bytes[row.shard][row.byte_offset :][:32]) == row.ids_crc32
        for row in index
    )
    all_bytes = b"".join(shard_bytes[name] for name in sorted(shard_bytes))
    for slot in (0, 1, 699, 700, len(index) - 1, len(index), len(index) + 5):
        assert b"".join(read_sequences(str(shard_dir), slot)) == all_bytes[32 * slot :]


def test_shard_bytes_depend_on_key_but_not_on_passes_or_task_retries(
    spark, encoder, tmp_path
):
    @udf("string")
    def fail_first_attempt(text):
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")
        return text

    def write_and_read(name, df, **options):
        write_training_shards(
            df,
            encoder,
            str(tmp_path / name),
            sequence_tokens=32,
            shard_sequences=40,
            **options,
        )
        return [sequence.tobytes() for sequence in read_sequences(str(tmp_path / name))]

    docs_df = build_documents_df(spark, [prose(seed) for seed in range(10)]).coalesce(2)
    baseline = write_and_read("plain", docs_df, passes=1)
    reshuffled = write_and_read("other", docs_df, passes=1, key="epoch-1")
    assert (
        write_and_read(
            "retried", docs_df.withColumn("text", fail_first_attempt("text")), passes=2
        )
        == baseline
    )
    assert reshuffled != baseline and sorted(reshuffled) == sorted(baseline)


def test_large_token_ids_use_32_bits(spark, tmp_path):
    large_id_encoder = DocumentEncoder(
        tokenizer_file("byte_bpe_50k.json"), end_id=70_000
    )
    write_training_shards(
        build_documents_df(spark, [None]),
        large_id_encoder,
        str(tmp_path),
        sequence_tokens=2,
    )
    assert [sequence.tolist() for sequence in read_sequences(str(tmp_path))] == [
        [70_000, 70_000]
    ]


def test_empty_input_writes_manifest_and_existing_output_raises(
    spark, encoder, tmp_path
):
    assert (
        write_training_shards(
            build_documents_df(spark, []), encoder, str(tmp_path)
        ).count()
        == 0
    )
    assert read_manifest(str(tmp_path)).shards == 0
    with pytest.raises(FileExistsError):
        write_training_shards(
            build_documents_df(spark, ["text"]), encoder, str(tmp_path)
        )


def test_interrupted_write_does_not_create_target_file(tmp_path):
    with pytest.raises(OSError, match="power cut"), creating(
        str(tmp_path), "shard"
    ) as stream:
        stream.write(b"half")
        raise OSError("power cut")
    assert not (tmp_path / "shard").exists()


def test_training_order_query_writes_all_documents(spark, small_tables):
    index = queries.training_order(spark, small_tables).collect()
    documents = (
        read_table(spark, small_tables, "documents").select("doc_id", "text").collect()
    )
    assert decode_shards(index[0].folder, index) == list(map(tuple, documents))
