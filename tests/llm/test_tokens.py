import itertools
import pickle
import random
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

from tallyhouse.llm import queries
from tallyhouse.llm.tables import read_table
from tallyhouse.llm.token_counts import UnigramCounter, count_tokens
from tallyhouse.llm.tokenizing import DocumentEncoder, tokenizer_file
from tallyhouse.llm.word_memo import WordCache
from tests.builders import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    build_documents_df,
    get_physical_plan,
    prose,
    with_conflicting_columns,
)

BYTE_PIECES = [(f"<0x{byte:02X}>", 0.0) for byte in range(256)]
# Appending this protobuf field to a serialised SentencePiece model sets its type to unigram.
UNIGRAM_TYPE_FIELD = b"\x12\x02\x18\x01"


def generate_random_texts(parts: list[str], count: int = 400) -> list[str]:
    rng = random.Random(0)
    return ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(count)]


def build_unigram_tokenizer(
    pieces: list[tuple[str, float]], byte_fallback: bool
) -> Tokenizer:
    tokenizer = Tokenizer(
        models.Unigram([("<unk>", 0.0), *pieces, *BYTE_PIECES], 0, byte_fallback)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace()
    return tokenizer


def assert_encoder_matches_tokenizer(
    encoder: DocumentEncoder, path: str, texts: list[str]
) -> None:
    token_ids, offsets = encoder.encode(pa.array(texts))
    expected = [
        [*encoding.ids, 1]
        for encoding in Tokenizer.from_file(path).encode_batch(
            texts, add_special_tokens=False
        )
    ]
    assert [
        token_ids[start:stop].tolist() for start, stop in itertools.pairwise(offsets)
    ] == expected


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@pytest.mark.parametrize("special_as_text", [False, True])
def test_per_word_encoding_matches_full_text_encoding(name, special_as_text):
    parts = [
        *" \n\t\r\x00\x1c\x85\xa0\u1680\u2003\u3000\u0301!.,'sé5Σ  ",
        "ab",
        "'ll",
        "<|endoftext|>",
        "\x00 !",
    ]
    texts = [*EDGE_CASE_TEXTS[1:], *generate_random_texts(parts)]
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    tokenizer.encode_special_tokens = special_as_text
    encoder = pickle.loads(
        pickle.dumps(DocumentEncoder(tokenizer_file(name), 1, special_as_text))
    )
    token_ids, offsets = encoder.encode(pa.array(texts))
    expected = [
        [*encoding.ids, 1]
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert [
        token_ids[start:stop].tolist() for start, stop in itertools.pairwise(offsets)
    ] == expected


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_full_tokenizer_pipeline_runs_only_on_punctuation_around_uncached_words(
    name, monkeypatch
):
    words = [
        word
        for language in SYLLABLES
        for word in prose(0, 300, language).replace(".", "").split()
    ]
    encoder = DocumentEncoder(tokenizer_file(name), 1)
    pipeline_inputs = []
    full_pipeline = encoder._ids
    monkeypatch.setattr(
        encoder,
        "_ids",
        lambda text: pipeline_inputs.append(text) or full_pipeline(text),
    )
    texts = [f"{word} {word};\n{word.title()} {word}!" for word in words]
    assert_encoder_matches_tokenizer(encoder, tokenizer_file(name), texts)
    assert pipeline_inputs and not any(map(str.isalpha, "".join(pipeline_inputs)))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_tokenizer_around_punctuation_and_newlines(name):
    char_texts = [f"{c}{c} a{c}. {c}a\n\n{c}'s {c}" for c in map(chr, range(0x800))]
    random_texts = generate_random_texts(
        [*"\n\n\n\r\t  aAsİΣßж×é\u0301\u0338=|<'.-5数", "'re", "<|endoftext|>"], 2_000
    )
    encoder = DocumentEncoder(tokenizer_file(name), 1)
    for texts in (
        char_texts,
        random_texts,
        ["end\n\n", "Start", "", "."],
        ["."],
        ["\n"],
        [""],
    ):
        assert_encoder_matches_tokenizer(encoder, tokenizer_file(name), texts)


@pytest.mark.parametrize("step", ["added token", "normalizer", "pre-tokenizer"])
def test_encoder_applies_pipeline_steps_within_words(tmp_path, step):
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    path = str(tmp_path / "changed.json")
    if step == "added token":
        tokenizer.add_tokens(["kari"])
    elif step == "normalizer":
        tokenizer.normalizer = normalizers.Replace("kari", "q")
    else:
        steps = [pre_tokenizers.Whitespace(), pre_tokenizers.Split("kari", "isolated")]
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(steps)
    tokenizer.save(path)
    assert_encoder_matches_tokenizer(
        DocumentEncoder(path, 1), path, ["tokarimu kari.\nSenkari;", prose(0)]
    )


def test_encoder_rejects_tokenizer_with_cross_word_merges(tmp_path):
    Tokenizer(models.BPE({"w": 0, " ": 1, "w ": 2}, [("w", " ")])).save(
        str(tmp_path / "greedy.json")
    )
    with pytest.raises(ValueError, match="each word on its own"):
        DocumentEncoder(str(tmp_path / "greedy.json"), 0)


@pytest.mark.parametrize(("max_bytes", "computed_again"), [(10_000, []), (0, [" bb"])])
def test_word_cache_recomputes_only_after_eviction(max_bytes, computed_again):
    computed_words = []

    def compute_lengths(words: list[str]) -> pa.Array:
        computed_words.extend(words)
        return pa.array(map(len, words), pa.int32())

    cache = WordCache(compute_lengths, max_bytes)
    results = [
        cache.look_up(pa.array([text]))[0].to_pylist()
        for text in ("a bb bb", "a ccc", "a bb ccc")
    ]
    assert results == [[1, 3, 3], [1, 4], [1, 3, 4]]
    assert computed_words == ["a", " bb", " ccc", *computed_again]


@pytest.mark.parametrize("byte_fallback", [False, True])
@pytest.mark.parametrize("seed", range(8))
def test_counts_match_tokenizer_for_ties_and_unknown_characters(
    tmp_path, seed, byte_fallback
):
    rng = random.Random(seed)
    candidates = [
        "".join(letters)
        for size in (1, 2, 3, 4)
        for letters in itertools.product("▁abé", repeat=size)
    ]
    # Length-based scores cause frequent ties between segmentations with different token counts.
    pieces = [
        (piece, -float(len(piece) + (rng.random() < 0.2)))
        for piece in candidates
        if rng.random() < 0.6
    ]
    tokenizer = build_unigram_tokenizer(pieces, byte_fallback)
    tokenizer.save(str(tmp_path / "unigram.json"))
    texts = generate_random_texts([*"aaabbbéé  ▁\n数"])
    counts = UnigramCounter.from_file(str(tmp_path / "unigram.json")).count(
        pa.array(texts)
    )
    assert counts.to_pylist() == [
        len(encoding) for encoding in tokenizer.encode_batch(texts)
    ]


def test_counts_match_sentencepiece_in_unigram_mode():
    path = tokenizer_file("piece_bpe_32k.model")
    unigram = sentencepiece.SentencePieceProcessor(
        model_proto=Path(path).read_bytes() + UNIGRAM_TYPE_FIELD
    )
    texts = [prose(seed, 60, language) for seed in range(30) for language in SYLLABLES]
    assert UnigramCounter.from_file(path).count(pa.array(texts)).to_pylist() == list(
        map(len, unigram.encode(texts))
    )


def test_token_count_query_matches_tokenizer_without_shuffle(spark, small_tables):
    model = sentencepiece.SentencePieceProcessor(
        model_file=tokenizer_file("piece_bpe_32k.model")
    )
    tokenizer = build_unigram_tokenizer(
        [(model.id_to_piece(i), model.get_score(i)) for i in range(259, len(model))],
        True,
    )
    documents = collect_sorted_rows(
        read_table(spark, small_tables, "documents"), "doc_id", "text"
    )
    result_df = queries.unigram_token_counts(spark, small_tables)
    assert collect_sorted_rows(result_df) == [
        (doc_id, len(tokenizer.encode(text))) for doc_id, text in documents
    ]
    assert "Exchange" not in get_physical_plan(result_df)


def test_count_tokens_handles_edge_case_rows_extra_columns_and_empty_input(spark):
    pieces = [("▁", -2.0), ("x", -2.0), ("xx", -3.0), ("▁xx", -3.0)]
    counter = UnigramCounter(pieces)
    tokenizer = build_unigram_tokenizer(pieces, False)
    texts = [text for text in EDGE_CASE_TEXTS if "<0x" not in (text or "")] * 2
    docs_df = with_conflicting_columns(
        build_documents_df(
            spark, [*texts, " xx" * 2_000_000], ids=[None] * (len(texts) + 1)
        )
    )
    expected = [*(len(tokenizer.encode(text or "")) for text in texts), 2_000_000]
    assert [
        row.n_tokens
        for row in count_tokens(docs_df, counter).select("n_tokens").collect()
    ] == expected
    assert count_tokens(docs_df.limit(0), counter).count() == 0
