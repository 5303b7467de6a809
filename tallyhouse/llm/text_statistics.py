"""Word and line statistics computed over full texts, used as input to the quality rules."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallyhouse.llm.columns import doc_id, valid_utf8_text
from tallyhouse.llm.execution import apply_to_texts
from tallyhouse.llm.text_arrays import (
    EncodedWords,
    parent_indices,
    segment_sums,
    splitmix64_mix,
    split_words,
    make_struct_array,
    window_hashes,
    deduplicate_sorted,
)

REPEAT_WINDOW = 5

STATISTICS = {
    "n_words": "runs of characters other than ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among # * $ % & | < >",
    "n_dup_lines": "lines that hold a word and equal an earlier line",
    "n_repeat_words": "words inside a five-word window that occurs twice or more, its first occurrence included",
    "n_lines": "lines that hold a word",
    "n_non_letters": "code points in words that are neither letters nor accents",
    "n_letter_words": "words with a letter",
    "n_short_words": "words of one to three letters and nothing else",
    "n_upper_words": "words in capitals",
    "n_sentence_ends": "words that end in a full stop, question mark or exclamation mark",
    "top_word_count": "occurrences of the commonest word",
}


def text_statistics(docs_df: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the ``STATISTICS`` columns for every row. All counts are 0 for a null or empty text."""
    schema = ", ".join(f"{name} long" for name in STATISTICS)
    stats_col = apply_to_texts(
        docs_df.sparkSession, _compute_statistics, valid_utf8_text(), schema
    )
    return docs_df.select(doc_id(), stats_col.alias("counts")).select(
        "doc_id", "counts.*"
    )


def _compute_statistics(texts: pa.Array) -> pa.StructArray:
    words = split_words(texts)
    vocabulary = words.vocabulary

    def sum_per_text(vocab_values) -> np.ndarray:
        return segment_sums(np.asarray(vocab_values)[words.codes], words.bounds)

    lengths = pc.utf8_length(vocabulary).to_numpy()
    non_letter_counts = pc.count_substring_regex(vocabulary, r"[^\pL\pM]").to_numpy()
    n_lines, n_distinct_lines = _line_counts(texts)
    # Use a composite (text index, word code) key so the same word in different texts is counted separately.
    text_indices = parent_indices(words.bounds)
    word_keys = text_indices << 32 | words.codes
    return make_struct_array(
        n_words=np.diff(words.bounds),
        word_chars=sum_per_text(lengths),
        n_symbols=sum_per_text(pc.count_substring_regex(vocabulary, "[#*$%&|<>]")),
        n_dup_lines=n_lines - n_distinct_lines,
        n_repeat_words=_repeated_word_counts(words, text_indices, word_keys),
        n_lines=n_lines,
        n_non_letters=sum_per_text(non_letter_counts),
        n_letter_words=sum_per_text(non_letter_counts < lengths),
        n_short_words=sum_per_text((non_letter_counts == 0) & (lengths <= 3)),
        n_upper_words=sum_per_text(pc.utf8_is_upper(vocabulary)),
        n_sentence_ends=sum_per_text(pc.match_substring_regex(vocabulary, "[.?!]$")),
        top_word_count=_top_word_counts(word_keys, len(texts)),
    )


def _line_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.match_substring_regex(lines.flatten(), r"[^\x20\x09-\x0D]")
    text_indices = pc.list_parent_indices(lines).filter(has_word).to_numpy()
    codes = lines.flatten().filter(has_word).dictionary_encode().indices.to_numpy()
    distinct_keys = deduplicate_sorted(np.sort(text_indices << 32 | codes))
    return np.bincount(text_indices, minlength=len(texts)), np.bincount(
        distinct_keys >> 32, minlength=len(texts)
    )


def _repeated_word_counts(
    words: EncodedWords, text_indices: np.ndarray, word_keys: np.ndarray
) -> np.ndarray:
    hashes = window_hashes(splitmix64_mix(word_keys.view(np.uint64)), REPEAT_WINDOW)
    starts = np.flatnonzero(
        text_indices[: len(hashes)] == text_indices[REPEAT_WINDOW - 1 :]
    )
    starts = starts[np.argsort(hashes[starts])]
    duplicate_indices = np.flatnonzero(np.diff(hashes[starts]) == 0)
    repeated_starts = starts[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    is_repeated = np.zeros(len(word_keys), bool)
    for shift in range(REPEAT_WINDOW):
        is_repeated[repeated_starts + shift] = True
    return segment_sums(is_repeated, words.bounds)


def _top_word_counts(word_keys: np.ndarray, n_texts: int) -> np.ndarray:
    distinct_keys, counts = np.unique(word_keys, return_counts=True)
    max_counts = np.zeros(n_texts, np.int64)
    np.maximum.at(max_counts, distinct_keys >> 32, counts)
    return max_counts
