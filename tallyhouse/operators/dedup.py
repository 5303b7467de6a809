"""Keep-first deduplication that treats null keys as equal. ``dropDuplicates`` would keep an arbitrary row.

For a result that is read once, prefer the ``deduplicate_`` functions, which need one shuffle. A job that writes several
outputs should use :func:`find_duplicate_keys` and :func:`drop_duplicate_records` to avoid materializing the whole feed.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    first,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tallyhouse.domain import TRANSACTION_KEY
from tallyhouse.operators import joins
from tallyhouse.scratch import materialize

ROWS_PER_TASK = 500_000


def deduplicate_by_key(
    rows: DataFrame,
    key: Sequence[str] = TRANSACTION_KEY,
    order: Column | str | list[str] = "ingest_seq",
    source: DataFrame | None = None,
) -> DataFrame:
    """Return the first row for each key by ``order``. See :func:`deduplicate_columnwise` for ``source``.

    Spark plans a filter on ``row_number`` as a group limit on both sides of the shuffle, so each input task sends at
    most one row per key, even for a hot key.
    """
    # Ids share a long prefix, so sorting by their hash first avoids nearly all string comparisons.
    row_number = F.row_number().over(
        Window.partitionBy(xxhash64(*key), *key).orderBy(order)
    )
    first_rows = _reduce_by_key(
        rows,
        key,
        lambda df: df.withColumn("_position", row_number).filter("_position = 1"),
        source,
    )
    return first_rows.drop("_position")


def deduplicate_with_counts(records: DataFrame) -> DataFrame:
    """Return the first record for each transaction id, with the id's record count in ``copies``."""
    packed = records.select(
        "transaction_id",
        "ingest_seq",
        struct(*_get_payload_columns(records)).alias("details"),
    )
    return (
        deduplicate_columnwise(packed)
        .select("*", "details.*")
        .select(*records.columns, "copies")
    )


def deduplicate_columnwise(
    records: DataFrame, source: DataFrame | None = None
) -> DataFrame:
    """Return the same result as :func:`deduplicate_with_counts`, aggregating each column separately.

    Spark can then prune unused columns, and needs no sort unless a remaining column is a string.
    If ``records`` is expensive to compute, pass its upstream ``source``, whose ids are then counted instead.
    """
    first_values = [
        expr(f"min_by({name}, ingest_seq) AS {name}")
        for name in _get_payload_columns(records)
    ]
    aggs = (
        expr("min(ingest_seq) AS ingest_seq"),
        *first_values,
        expr("count(*) AS copies"),
    )
    return _reduce_by_key(
        records,
        TRANSACTION_KEY,
        lambda df: df.groupBy(*TRANSACTION_KEY).agg(*aggs),
        source,
    )


def _get_payload_columns(records: DataFrame) -> list[str]:
    return [
        name for name in records.columns if name not in ("transaction_id", "ingest_seq")
    ]


def get_first_positions(records: DataFrame) -> DataFrame:
    """Return each ``transaction_id`` and the ``ingest_seq`` of its first record."""
    return deduplicate_columnwise(records.select("transaction_id", "ingest_seq")).drop(
        "copies"
    )


def filter_by_positions(rows: DataFrame, positions: DataFrame) -> DataFrame:
    """Keep the rows whose ``ingest_seq`` is in ``positions``. The join key is unique, so the join cannot be skewed."""
    # Sequence numbers compress so well that Spark would underestimate their size and broadcast millions of them.
    return rows.join(
        positions.select("ingest_seq").hint("merge"), "ingest_seq", "left_semi"
    )


def find_duplicate_keys(
    records: DataFrame,
    key: Sequence[str] = TRANSACTION_KEY,
    **existing_tables: DataFrame,
) -> DataFrame:
    """Materialize the duplicate keys of ``records``, expected to be few, with their ``first_seq`` and ``copies``.

    A key is a duplicate if it occurs more than once or is already in one of ``existing_tables``. Each table adds a
    boolean column, named after its keyword, that is true if it contains the key. Only keys and positions are shuffled.
    """
    occurrences = records.select(*key, "ingest_seq")
    for flag, table in existing_tables.items():
        occurrences = occurrences.unionByName(
            table.select(*key, lit(True).alias(flag)), allowMissingColumns=True
        )
    aggs = (
        expr("min(ingest_seq) AS first_seq"),
        expr("count(ingest_seq) AS copies"),
        expr("count(*) AS sightings"),
        *[expr(f"count({flag}) > 0 AS {flag}") for flag in existing_tables],
    )
    key_stats = _reduce_by_key(
        occurrences, key, lambda df: df.groupBy(*key).agg(*aggs), records
    )
    return materialize(
        key_stats.filter("copies > 0 AND sightings > 1").drop("sightings")
    )


def drop_duplicate_records(
    records: DataFrame, duplicate_keys: DataFrame, key: Sequence[str] = TRANSACTION_KEY
) -> DataFrame:
    """Keep the first record for each key, adding the ``copies`` and flags from :func:`find_duplicate_keys`.

    Downstream filters on the records' own columns are pushed below the join, so small outputs stay cheap.
    """
    flags = [
        name
        for name in duplicate_keys.columns
        if name not in (*key, "first_seq", "copies")
    ]
    return (
        joins.sparse_lookup_join(
            records,
            duplicate_keys,
            key,
            row_id="ingest_seq",
            how="left",
            rows_per_key="copies",
        )
        .filter("first_seq IS NULL OR first_seq = ingest_seq")
        .fillna({"copies": 1, **dict.fromkeys(flags, False)})
        .drop("first_seq")
    )


def get_dropped_duplicates(records: DataFrame) -> DataFrame:
    """Return the records that deduplication drops, each with the kept record's non-key columns in ``first``.

    A Bloom filter keeps almost all records with unique ids out of the full-row shuffle. Hot ids are salted across
    buckets, and the first record is replicated to every bucket.
    """
    duplicate_keys = find_duplicate_keys(records)
    (total_copies,) = duplicate_keys.selectExpr("coalesce(sum(copies), 0)").first()
    # Safe to broadcast: at most one row for every HOT_KEY_ROWS records.
    hot_keys = broadcast(duplicate_keys.filter(col("copies") > joins.HOT_KEY_ROWS))
    num_salts = coalesce(ceil(col("copies") / joins.HOT_KEY_ROWS), lit(1))
    row_salt = array(pmod(xxhash64("ingest_seq"), num_salts))
    all_salts = sequence(lit(0), num_salts - 1)
    salted_window = Window.partitionBy(
        xxhash64("transaction_id"), "transaction_id", "_slice"
    ).orderBy("ingest_seq")
    first_record = first(struct("ingest_seq", *_get_payload_columns(records)))
    return (
        joins.KeyBloomFilter(duplicate_keys.select("transaction_id"))
        .passing(records)
        .join(hot_keys, "transaction_id", "left")
        .withColumn(
            "_slice",
            explode(
                when(expr("ingest_seq = first_seq"), all_salts).otherwise(row_salt)
            ),
        )
        .repartition(
            _compute_num_partitions(total_copies, records), "transaction_id", "_slice"
        )
        .select(
            *records.columns,
            first_record.over(
                salted_window.rowsBetween(Window.unboundedPreceding, 0)
            ).alias("first"),
        )
        .filter("ingest_seq > first.ingest_seq")
    )


def _reduce_by_key(
    rows: DataFrame,
    key: Sequence[str],
    reduce_fn: Callable[[DataFrame], DataFrame],
    source: DataFrame | None,
) -> DataFrame:
    """Apply ``reduce_fn``, which returns one row per ``key``, in tasks of at most about :data:`ROWS_PER_TASK` rows.

    By default, Spark partially aggregates each input split, holding all of it in memory even though nearly every key is
    unique. Repartitioning the rows first avoids that. Only hot keys, detected by sampling ``source``, are aggregated
    before the shuffle, since each would otherwise overload a single task.
    """
    keys = (rows if source is None else source).select(*key)
    row_count = keys.count()
    if row_count <= ROWS_PER_TASK:
        return reduce_fn(rows)
    hot_key_hashes = joins.find_hot_key_hashes(
        joins.estimate_key_counts(keys, key), key
    )
    is_hot = xxhash64(*key).isin(hot_key_hashes)
    non_hot_result = reduce_fn(
        rows.filter(~is_hot).repartition(_compute_num_partitions(row_count, rows), *key)
    )
    return (
        non_hot_result.union(reduce_fn(rows.filter(is_hot)))
        if hot_key_hashes
        else non_hot_result
    )


def _compute_num_partitions(row_count: int, rows: DataFrame) -> int:
    """Return the partition count for :data:`ROWS_PER_TASK` rows each, rounded up to a multiple of the core count."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return cores * max(1, math.ceil(row_count / ROWS_PER_TASK / cores))
