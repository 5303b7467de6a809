"""Match many glob patterns at once with a bit-parallel Shift-And automaton."""

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from tallyhouse.llm.text_arrays import utf8_bytes

_GLOB_ELEMENT_PATTERN = re.compile(r"\*+|\[[^\]]+\]|\\.|.", re.DOTALL)
_ALL_BYTES = list(range(256))
_SEGMENT_BYTES = [byte for byte in _ALL_BYTES if byte not in b"/?"]
_UTF8_CONTINUATION_BYTES = list(range(0x80, 0xC0))
_STATE_BYTES = 1024 * 1024


def escape(literal: str) -> str:
    """Escape glob metacharacters so the resulting pattern matches only ``literal``."""
    return re.sub(r"[*?\[\\]", r"\\\g<0>", literal)


class WildcardAutomaton:
    """Finds the first of many patterns that matches an entire string.

    ``**`` matches anything, ``*`` anything without ``/`` or ``?``, and ``?`` one such character. ``[abc]`` matches one
    of the listed ASCII characters, and a backslash escapes the next character.

    Each pattern state is one bit in a vector of 64-bit words. For each input byte, active bits shift by one where the
    next state accepts that byte, and remain set where a wildcard self-loop consumes it. There is no backtracking, so
    matching time is linear in the input length for any set of patterns.
    """

    def __init__(self, patterns: Sequence[str]):
        state_chains = [list(_pattern_states(pattern)) for pattern in patterns]
        lengths = np.array([len(chain) for chain in state_chains], np.int64)
        self._last_bits = lengths.cumsum() - 1
        num_words = int(lengths.sum()) // 64 + 1
        self._enter, self._stay = np.zeros((2, 256, num_words), np.uint64)
        for bit, (entry_bytes, loop_bytes) in enumerate(
            state for chain in state_chains for state in chain
        ):
            self._enter[entry_bytes, bit // 64] |= np.uint64(1 << bit % 64)
            self._stay[loop_bytes, bit // 64] |= np.uint64(1 << bit % 64)
        self._initial, self._accepting = _bitmask(
            self._last_bits - lengths + 1, num_words
        ), _bitmask(self._last_bits, num_words)

    def first_match(self, strings: pa.Array) -> pa.Array:
        """Return the index of each string's first matching pattern, or null. ``strings`` must not contain nulls."""
        data, offsets = utf8_bytes(strings)
        lengths = np.diff(offsets)
        match_indices = np.full(len(strings), -1, np.int32)
        longest_first = np.argsort(-lengths)
        for rows in np.array_split(
            longest_first, len(strings) * self._initial.nbytes // _STATE_BYTES + 1
        ):
            accepted = self._run(data, offsets[rows], lengths[rows]) & self._accepting
            bits = np.unpackbits(
                accepted.astype("<u8").view(np.uint8), axis=1, bitorder="little"
            )
            match_indices[rows] = np.where(
                accepted.any(axis=1),
                self._last_bits.searchsorted(bits.argmax(axis=1)),
                -1,
            )
        return pa.array(match_indices, mask=match_indices < 0)

    def _run(
        self, data: np.ndarray, starts: np.ndarray, lengths_desc: np.ndarray
    ) -> np.ndarray:
        """Scan strings in lockstep and return their final states. Input is longest first, so active rows come first."""
        states = np.tile(self._initial, (len(starts), 1))
        active_counts = (-lengths_desc).searchsorted(
            -np.arange(lengths_desc.max(initial=0))
        )
        for position, num_active in enumerate(active_counts.tolist()):
            prev_states = states[:num_active]
            input_bytes = data[starts[:num_active] + position]
            shifted = prev_states << np.uint64(1)
            shifted[:, 1:] |= prev_states[:, :-1] >> np.uint64(63)
            states[:num_active] = (
                shifted & self._enter[input_bytes]
                | prev_states & self._stay[input_bytes]
            )
        return states


def _pattern_states(pattern: str) -> Iterator[tuple[list[int], list[int]]]:
    """Yield each state's entry and self-loop bytes. The initial state has no entry bytes, which isolates patterns."""
    entry_bytes, loop_bytes = [], []
    for element in _GLOB_ELEMENT_PATTERN.findall(pattern):
        if element[0] == "*":
            loop_bytes = _SEGMENT_BYTES if element == "*" else _ALL_BYTES
            continue
        for next_state in _element_states(element):
            yield entry_bytes, loop_bytes
            entry_bytes, loop_bytes = next_state
    yield entry_bytes, loop_bytes


def _element_states(element: str) -> list[tuple[list[int], list[int]]]:
    if element == "?":
        return [
            (
                [
                    byte
                    for byte in _SEGMENT_BYTES
                    if byte not in _UTF8_CONTINUATION_BYTES
                ],
                _UTF8_CONTINUATION_BYTES,
            )
        ]
    if element[0] == "[" and len(element) > 1:
        return [(list(element[1:-1].encode("ascii")), [])]
    return [([byte], []) for byte in element[-1].encode()]


def _bitmask(bit_indices: np.ndarray, num_words: int) -> np.ndarray:
    return np.packbits(
        np.isin(np.arange(64 * num_words), bit_indices), bitorder="little"
    ).view("<u8")
