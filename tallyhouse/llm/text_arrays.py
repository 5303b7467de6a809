"""Vectorised word splitting and hashing for batches of texts, using flat arrays to avoid per-word Python loops."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 * 1024 * 1024

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class EncodedWords(NamedTuple):
    """Dictionary-encoded words: word ``k`` is ``vocabulary[codes[k]]``, and text ``i`` spans ``bounds[i]:bounds[i + 1]``."""

    codes: np.ndarray
    vocabulary: pa.Array
    bounds: np.ndarray


def iter_batch_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive slices of ``texts`` of at most ``SLICE_BYTES`` each. A longer text gets its own slice.

    Unused Arrow memory is released to the OS after the last slice, as the worker would otherwise hold it across jobs.
    """
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while True:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, "right")) - 1,
        )
        yield slice(start, stop)
        if stop >= len(texts):
            break
        start = stop
    pa.default_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer ``values`` in each segment. Empty segments sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def deduplicate_sorted(sorted_values: np.ndarray) -> np.ndarray:
    """Return the distinct values of a sorted array."""
    is_first = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_first[1:])
    return sorted_values[is_first]


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``texts`` and each text's offsets. ``texts`` must not contain nulls."""
    large_strings = texts.cast(pa.large_string())
    _, offsets_buffer, data = large_strings.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        large_strings.offset : large_strings.offset + len(large_strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def strings_from_utf8_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 bytes and offsets. This is the inverse of :func:`utf8_bytes`."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts into words on space, tab, line feed, vertical tab, form feed and carriage return."""
    data, text_offsets = utf8_bytes(texts)
    is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    follows_boundary = np.ones(len(data) + 1, bool)
    np.logical_not(is_word_byte, out=follows_boundary[1:])
    follows_boundary[text_offsets] = True
    is_word_start = is_word_byte & follows_boundary[:-1]
    word_bytes = data[is_word_byte]
    word_offsets = np.append(
        np.flatnonzero(is_word_start[is_word_byte]), len(word_bytes)
    )
    encoded = strings_from_utf8_bytes(word_bytes, word_offsets).dictionary_encode()
    bounds = np.searchsorted(np.flatnonzero(is_word_start), text_offsets)
    return EncodedWords(encoded.indices.to_numpy(), encoded.dictionary, bounds)


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def window_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash for each sliding window of ``width`` words."""
    n_windows = max(0, len(word_hashes) - width + 1)
    combined = word_hashes[:n_windows].copy()
    for shift in range(1, width):
        combined *= _ODD_MULTIPLIER
        combined += word_hashes[shift : shift + n_windows]
    return splitmix64_mix(combined)


def make_struct_array(**fields) -> pa.StructArray:
    """Build a struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
