"""Joins that check the data size before broadcasting and handle skew by salting hot keys.

Join keys use null-safe equality, as in a ``groupBy``: null equals null.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from tallyhouse.scratch import materialize

BROADCAST_BYTES = 64 * 1024 * 1024
HOT_KEY_ROWS = 100_000

_HASH_TABLE_BYTES = 64 * 1024 * 1024
# A key outside the 1,000 most frequent holds under 0.1% of the rows, so it is joined without salting.
_MAX_HOT_KEYS = 1_000
_SAMPLED_ROWS_PER_HOT_KEY = 100

# Each Bloom filter block is a row of six 64-bit words. Six bits of a key's hash select its bit in each word.
_WORD_SHIFTS = {f"_word_{word}": 6 * word for word in range(6)}
_BLOCK_SHIFT = 36
_BLOCK_BYTES = 64
_MIN_BLOCKS = 16_384
# The false positive rate is about 0.5% at the target number of keys per block, and about 25% at the maximum.
_KEYS_PER_BLOCK = 32
_MAX_KEYS_PER_BLOCK = 100


def estimate_size_bytes(rows: DataFrame) -> int:
    """Estimate the in-memory size of ``rows`` in a single pass."""
    var_width_columns = [
        name
        for name, dtype in rows.dtypes
        if dtype.startswith(("string", "binary", "array", "map", "struct"))
    ]
    size_exprs = [
        str(8 * (len(rows.columns) + 1)),
        *[f"coalesce(octet_length(string({name})), 0)" for name in var_width_columns],
    ]
    return rows.selectExpr(f"coalesce(sum({' + '.join(size_exprs)}), 0)").first()[0]


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the estimated size of ``rows`` is within the broadcast threshold."""
    return estimate_size_bytes(rows) <= BROADCAST_BYTES


def semi_join(rows: DataFrame, keys_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the ``rows`` whose ``key`` occurs in ``keys_df``."""
    return _join(rows, keys_df, key, "left_semi")


def prefilter_by_batch_keys(
    history: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Prefilter ``history`` before a shuffle with ``batch``, keeping at least the rows with a matching ``key``.

    If the batch keys are small enough, they are broadcast to drop all other rows during the scan, so that a small
    load does not shuffle years of history. Otherwise ``history`` is returned unfiltered.
    """
    keys_df = batch.select(*key)
    return (
        semi_join(history, broadcast(keys_df), key)
        if is_broadcastable(keys_df)
        else history
    )


class KeyBloomFilter:
    """A Bloom filter built from ``keys_df`` that filters other DataFrames during their scan, without a shuffle.

    At two bytes per key or less, it can be broadcast even when the keys are far too large to be. It has no false
    negatives but some false positives, so an exact match must follow. It is built once, on first use.
    """

    def __init__(self, keys_df: DataFrame):
        self._keys = keys_df
        self._hash = xxhash64(*keys_df.columns)

    @property
    def fits(self) -> bool:
        """Whether the keys fit in a broadcastable filter. If not, every row passes."""
        return self._block_count > 0

    def passing(self, rows: DataFrame) -> DataFrame:
        """Return all ``rows`` that match a key, plus any false positives."""
        return self._probe(rows, "left_semi") if self.fits else rows

    def others(self, rows: DataFrame) -> DataFrame:
        """Return the ``rows`` rejected by the filter, which are guaranteed not to match any key."""
        return self._probe(rows, "left_anti") if self.fits else rows.limit(0)

    @cached_property
    def _block_count(self) -> int:
        num_keys = self._keys.count()
        num_blocks = min(
            max(num_keys // _KEYS_PER_BLOCK, _MIN_BLOCKS),
            BROADCAST_BYTES // _BLOCK_BYTES,
        )
        return num_blocks if num_keys <= num_blocks * _MAX_KEYS_PER_BLOCK else 0

    @cached_property
    def _block(self) -> Column:
        return shiftrightunsigned(self._hash, _BLOCK_SHIFT) % self._block_count

    @cached_property
    def _bits(self) -> dict[str, Column]:
        offsets = {
            word: shiftright(self._hash, shift).bitwiseAND(63).cast("int")
            for word, shift in _WORD_SHIFTS.items()
        }
        return {
            word: call_function("shiftleft", lit(1).cast("long"), offset)
            for word, offset in offsets.items()
        }

    @cached_property
    def _blocks(self) -> DataFrame:
        word_aggs = [bit_or(mask).alias(word) for word, mask in self._bits.items()]
        return materialize(
            self._keys.groupBy(self._block.alias("_block")).agg(*word_aggs)
        )

    def _probe(self, rows: DataFrame, how: str) -> DataFrame:
        _require_same_types(rows, self._keys, self._keys.columns)
        might_contain = self._block == col("_block")
        for word, mask in self._bits.items():
            might_contain &= col(word).bitwiseAND(mask) != 0
        return rows.join(broadcast(self._blocks), might_contain, how)


def sparse_lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    row_id: Column | str,
    how: str = "inner",
    rows_per_key: str | None = None,
) -> DataFrame:
    """Run a :func:`lookup_join` optimised for a low match rate, keeping most unmatched ``rows`` out of the shuffle."""
    size_bytes = estimate_size_bytes(lookup)
    if size_bytes <= BROADCAST_BYTES:
        return lookup_join(rows, lookup, key, row_id, how, size_bytes)
    bloom_filter = KeyBloomFilter(lookup.select(*key))
    joined_df = lookup_join(
        bloom_filter.passing(rows), lookup, key, row_id, how, size_bytes, rows_per_key
    )
    return (
        joined_df.unionByName(bloom_filter.others(rows), allowMissingColumns=True)
        if how == "left"
        else joined_df
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    row_id: Column | str,
    how: str = "inner",
    lookup_bytes: int | None = None,
    rows_per_key: str | None = None,
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` that has at most one row per ``key``; ``how`` is ``inner`` or ``left``.

    A small lookup is broadcast. Otherwise hot keys are salted with a hash of ``row_id`` to spread their rows over all
    shuffle partitions, and only the lookup rows for those keys are replicated for each salt.

    The lookup is scanned for its size and the rows are sampled before the join, so both should be tables or
    materialised results. To skip these scans, pass an upper bound on the size in ``lookup_bytes``, and in
    ``rows_per_key`` the name of a lookup column that holds each key's row count.
    """
    _require_same_types(rows, lookup, key)
    size_bytes = estimate_size_bytes(lookup) if lookup_bytes is None else lookup_bytes
    if size_bytes <= BROADCAST_BYTES:
        return _join(rows, broadcast(lookup), key, how)

    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_counts = (
        estimate_key_counts(rows, key)
        if rows_per_key is None
        else lookup.withColumn("weight", col(rows_per_key))
    )
    # Salts are hash-partitioned, so use several per partition to even out collisions.
    num_salts = when(
        xxhash64(*key).isin(find_hot_key_hashes(key_counts, key)), 4 * num_partitions
    ).otherwise(1)
    # Using this hash as the first join key also speeds up any sort, since the ids themselves share a long prefix.
    salted_key = xxhash64(*key, "_salt")
    salted_rows = rows.withColumn("_salt", pmod(F.hash(row_id), num_salts)).withColumn(
        "_salt", salted_key
    )
    salted_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    ).withColumn("_salt", salted_key)
    # A shuffle hash join avoids the sort, but cannot spill its partition of the lookup to disk.
    join_hint = (
        "shuffle_hash" if size_bytes / num_partitions <= _HASH_TABLE_BYTES else "merge"
    )
    return _join(salted_rows, salted_lookup.hint(join_hint), ["_salt", *key], how).drop(
        "_salt"
    )


def _require_same_types(rows: DataFrame, lookup: DataFrame, key: Sequence[str]) -> None:
    row_types = dict(rows.dtypes)
    lookup_types = dict(lookup.dtypes)
    if mismatched_columns := [
        name for name in key if row_types[name] != lookup_types[name]
    ]:
        raise TypeError(
            f"keys must have the same type on both sides to hash alike: {', '.join(mismatched_columns)}"
        )


def _join(left: DataFrame, right: DataFrame, key: Sequence[str], how: str) -> DataFrame:
    right_aliases = {name: f"_their_{name}" for name in key}
    join_condition = expr(
        " AND ".join(f"{name} <=> {alias}" for name, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), join_condition, how).drop(
        *right_aliases.values()
    )


def estimate_key_counts(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Estimate the row count per key from a sample. Sampling affects a join's partitioning, never its result."""
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / HOT_KEY_ROWS)
    return (
        rows.select(*key)
        .sample(fraction, seed=0)
        .groupBy(*key)
        .agg((count("*") / fraction).alias("weight"))
    )


def find_hot_key_hashes(key_counts: DataFrame, key: Sequence[str]) -> list[int]:
    """Return the ``xxhash64`` of the most frequent keys whose ``weight`` is at least :data:`HOT_KEY_ROWS`."""
    hot_keys = key_counts.filter(col("weight") >= HOT_KEY_ROWS).select(
        xxhash64(*key).alias("key_hash"), "weight"
    )
    return [
        row.key_hash for row in hot_keys.orderBy(desc("weight")).take(_MAX_HOT_KEYS)
    ]
