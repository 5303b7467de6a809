"""Cache tokenisation results so each distinct word is tokenised once.

If a tokenizer never merges across the space before a word, a text's tokens are exactly the concatenation of its words'
tokens. Most words in a corpus are repeats, so caching them is many times faster than tokenising the full text.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.text_arrays import strings_from_utf8_bytes, utf8_bytes

MAX_CACHE_BYTES = 32 * 1024 * 1024

# UTF-8 lead bytes that never start whitespace. All non-ASCII whitespace starts with one of the listed bytes.
_STARTS_WORD = (np.arange(256) > 0x20) & ~np.isin(
    np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3]
)


class WordBoundaries:
    """Finds additional split points that reduce the number of distinct words.

    Splits fall between one of the ``letters`` (one or two bytes each) and one of the ASCII ``delimiters``. With
    ``at_lines``, they also fall on both sides of a line feed that is followed by a letter.
    """

    def __init__(self, letters: str, delimiters: str, at_lines: bool = False):
        self._at_lines = at_lines
        self._is_mark = bytes(chr(byte) in delimiters for byte in range(256))
        self._starts_letter, self._ends_letter = np.zeros((2, 256, 256), bool)
        for letter in map(str.encode, letters):
            self._starts_letter[*letter, ...] = self._ends_letter[..., *letter] = True

    def find(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets of the split points in a buffer of concatenated texts."""

        def get_byte_pairs(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            return data.take(starts, mode="clip"), data.take(starts + 1, mode="clip")

        delimiter_offsets = np.flatnonzero(
            np.frombuffer(data.tobytes().translate(self._is_mark), bool)
        )
        delimiter_offsets = delimiter_offsets[
            self._ends_letter[get_byte_pairs(delimiter_offsets - 2)]
        ]
        if not self._at_lines:
            return delimiter_offsets
        line_starts = np.flatnonzero(data == 0x0A) + 1
        line_starts = line_starts[
            self._starts_letter[get_byte_pairs(line_starts)]
            & (text_offsets[text_offsets.searchsorted(line_starts)] != line_starts)
        ]
        return np.concatenate([delimiter_offsets, line_starts - 1, line_starts])


def split_at_word_boundaries(
    texts: pa.Array, edges: WordBoundaries | None
) -> tuple[pa.Array, np.ndarray]:
    """Split before each word's leading space and at ``edges``. Return the words and each text's offsets into them."""
    data, text_offsets = utf8_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    space_offsets = np.flatnonzero(data[:-1] == 0x20)
    is_boundary[space_offsets] = _STARTS_WORD[data[space_offsets + 1]]
    if edges:
        is_boundary[edges.find(data, text_offsets)] = True
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return strings_from_utf8_bytes(data, boundaries), boundaries.searchsorted(
        text_offsets
    )


class WordCache:
    """Caches the result of ``compute`` per word. Above ``max_bytes``, evicts all words not in the latest batch."""

    def __init__(
        self,
        compute: Callable[[list[str]], pa.Array],
        max_bytes: int = MAX_CACHE_BYTES,
        edges: WordBoundaries | None = None,
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._edges = edges
        self._words = pa.array([], pa.large_string())
        self._values = compute([])

    def look_up(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the value for every word in ``texts``, in order, and each text's offsets into those values."""
        words, offsets = split_at_word_boundaries(texts, self._edges)
        encoded = words.dictionary_encode()
        distinct_words = encoded.dictionary
        dictionary_indices = pc.index_in(self._words, value_set=distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[dictionary_indices.drop_null().to_numpy()] = np.flatnonzero(
            dictionary_indices.is_valid()
        )

        new_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        new_values = self._compute(new_words.to_numpy(zero_copy_only=False).tolist())
        self._values = pa.concat_arrays([self._values, new_values])
        self._words = pa.concat_arrays([self._words, new_words])

        values = self._values.take(cache_indices)
        if self._words.nbytes + self._values.nbytes > self._max_bytes:
            self._words, self._values = distinct_words, values
        return values.take(encoded.indices), offsets
