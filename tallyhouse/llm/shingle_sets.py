"""Word shingle sets and their signatures. Similar sets are guaranteed to share at least one signature."""

import itertools
import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyhouse.llm.text_arrays import (
    lengths_to_offsets,
    splitmix64_mix,
    split_words,
    make_struct_array,
    window_hashes,
    deduplicate_sorted,
)

SKETCH_SCHEMA = "n_shingles long, set_key long, set_check long, signatures array<long>"

# Using more hash buckets than signatures lets a set skip its sparsest buckets, where unrelated sets could collide.
_PARTS_PER_SIGNATURE = 1.3


@dataclass(frozen=True)
class Shingling:
    """Converts texts to sets of ``width``-word shingles for matching at a Jaccard similarity of at least ``threshold``.

    Each shingle is represented by a 64-bit hash. Words are split on ASCII whitespace, and only A to Z are lowercased.
    """

    width: int
    threshold: Fraction

    def sets(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's sorted shingles. A text under ``width`` words has one shingle, or none if it has no words."""
        return _list_array(self._sorted_sets(texts))

    def sketches(self, texts: pa.Array) -> pa.StructArray:
        """Return the size, 128-bit fingerprint (as two 64-bit halves) and signatures of each text's shingle set."""
        shingle_sets = self._sorted_sets(texts)
        fingerprints = np.frombuffer(
            b"".join(map(xxhash.xxh3_128_digest, shingle_sets)), np.int64
        )
        return make_struct_array(
            n_shingles=np.fromiter(map(len, shingle_sets), np.int64),
            set_key=fingerprints[0::2],
            set_check=fingerprints[1::2],
            signatures=_list_array(
                [self.signatures(shingles) for shingles in shingle_sets]
            ),
        )

    def signatures(self, shingles: np.ndarray) -> np.ndarray:
        """Compute signatures such that any two sets meeting the threshold share at least one.

        The hash space is split into buckets, and a signature summarises a set's shingles in one bucket. Two sets that
        differ in at most ``d`` shingles differ in at most ``d`` buckets, so they match on one of the ``d + 1`` largest
        buckets of each. A bucket's shingles come from across the whole text, so a shared phrase or passage is rarely
        enough to produce a shared signature, and no corpus frequencies are needed.

        The bucket count depends on the size of the larger set, rounded up to a power of two. Signatures are therefore
        generated for the set's own size and for every larger size that a matching set could have.
        """
        size = len(shingles)
        if not size:
            return shingles
        max_differences = self._most_differences(size)
        prefix_sums = lengths_to_offsets(shingles)
        signatures = []
        for exponent in range(
            (size - 1).bit_length(), (size + max_differences - 1).bit_length() + 1
        ):
            lower_bounds, salts = _parts(
                math.ceil(
                    _PARTS_PER_SIGNATURE * (self._most_differences(2**exponent) + 1)
                )
            )
            offsets = np.append(shingles.searchsorted(lower_bounds), size)
            top_buckets = np.argsort(offsets[:-1] - offsets[1:], kind="stable")[
                : max_differences + 1
            ]
            signatures.append(
                prefix_sums[offsets[top_buckets + 1]]
                - prefix_sums[offsets[top_buckets]]
                + salts[top_buckets]
            )
        return np.concatenate(signatures)

    def _most_differences(self, size: int) -> int:
        """Return the maximum symmetric difference size between a set of ``size`` shingles and any similar set."""
        return (
            size
            * (self.threshold.denominator - self.threshold.numerator)
            // self.threshold.numerator
        )

    def _sorted_sets(self, texts: pa.Array) -> list[np.ndarray]:
        words = split_words(pc.ascii_lower(texts))
        vocab_bytes = words.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[words.codes]
        shingle_sets = []
        for start, stop in itertools.pairwise(words.bounds.tolist()):
            shingles = window_hashes(
                hashes[start:stop], min(self.width, max(1, stop - start))
            ).view(np.int64)
            shingles.sort()
            shingle_sets.append(deduplicate_sorted(shingles))
        return shingle_sets


@cache
def _parts(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the lower bound and a pseudorandom salt for each of ``count`` equal-width buckets of signed 64-bit hashes."""
    bucket_ids = np.arange(count, dtype=np.uint64)
    lower_bounds = bucket_ids * np.uint64((2**64 - 1) // count) + np.uint64(2**63)
    return lower_bounds.view(np.int64), splitmix64_mix(
        bucket_ids + np.uint64(count << 32)
    ).view(np.int64)


def _list_array(rows: list[np.ndarray]) -> pa.ListArray:
    offsets = lengths_to_offsets(np.fromiter(map(len, rows), np.int64))
    return pa.ListArray.from_arrays(
        offsets, np.concatenate([np.empty(0, np.int64), *rows])
    )
