"""Pack whole documents into training sequences with little splitting or padding.

Chunks are hash-partitioned into pools of a few thousand, each with the length distribution of the whole corpus. Each
pool is bin-packed by an island-model grouping genetic algorithm, with one Spark group per island. After every epoch, a
shuffle migrates each island's best packing to the next island in its pool. Every pool ends with one partially filled
sequence, so the chunks in those sequences are pooled and packed once more. The algorithm uses only chunk lengths.
"""

import math
from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    inline,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tallyhouse.llm.columns import doc_id, valid_utf8_text
from tallyhouse.llm.execution import (
    checkpoint_and_clean_shuffle,
    broadcast_model,
    ship_library,
)
from tallyhouse.llm.grouping_ga import Island
from tallyhouse.llm.text_arrays import (
    lengths_to_offsets,
    parent_indices,
    iter_batch_slices,
)
from tallyhouse.llm.tokenizing import DocumentEncoder
from tallyhouse.scratch import materialize

SEQUENCE_TOKENS = 4096

_ID_TYPE = np.dtype("<u4")
_CHUNK_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_INDIVIDUAL_SCHEMA = "pool long, island int, sizes array<int>, bins array<int>, cost array<long>, emptiest long"


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic algorithm settings: ``islands`` per pool, ``population`` per island and ``offspring`` per epoch."""

    pool_pieces: int = 4096
    islands: int = 3
    epochs: int = 3
    population: int = 4
    offspring: int = 12

    def __post_init__(self):
        if min(astuple(self)) < 1:
            raise ValueError(f"all settings must be positive: {self}")

    def pools_for(self, num_chunks: int) -> int:
        """Return the number of pools needed for ``num_chunks`` chunks."""
        return max(1, math.ceil(num_chunks / self.pool_pieces))


def chunk_documents(
    docs: DataFrame, encoder: DocumentEncoder, max_tokens: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize documents and split them into chunks of at most ``max_tokens`` tokens.

    Each row has ``doc_id``, the zero-based chunk index ``piece``, ``start``, ``length`` and the token ``ids`` as
    little-endian 32-bit integers. Only documents longer than ``max_tokens`` are split, into full chunks and a
    remainder. A null or empty text yields only the end-of-document token. Duplicate rows and rows with a null id are
    chunked normally. Other columns are ignored.
    """
    broadcast_encoder = broadcast_model(docs.sparkSession, encoder)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_batch_slices(batch["text"]):
                yield _build_chunk_batch(
                    batch["doc_id"][row_slice],
                    *broadcast_encoder.value.encode(batch["text"][row_slice]),
                    max_tokens,
                )

    return docs.select(doc_id(), valid_utf8_text()).mapInArrow(
        chunk_batches, _CHUNK_SCHEMA
    )


def pack_chunks(
    chunks: DataFrame,
    max_tokens: int = SEQUENCE_TOKENS,
    config: EvolutionConfig = EvolutionConfig(),
    seed: int = 0,
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within that sequence, contiguous from 0.

    No pool uses more sequences than best-fit decreasing would. Every row, including duplicates, is assigned exactly
    once, and chunks of equal length keep their order. Only ``length`` is read, and it must be between 1 and
    ``max_tokens``. Existing ``sequence_id`` and ``offset`` columns are overwritten, and empty input returns an empty
    result.
    """
    row_struct = struct("*").alias("row")
    rows = chunks.drop("sequence_id", "offset").select(
        row_struct, monotonically_increasing_id().alias("number")
    )
    rows = materialize(rows)
    num_chunks, num_valid = rows.select(
        count("*"), count_if(col("row.length").between(1, max_tokens))
    ).first()
    if num_valid < num_chunks:
        raise ValueError(
            f"{num_chunks - num_valid} pieces do not have a length from 1 to {max_tokens}"
        )

    lengths = rows.select("number", col("row.length").cast("int").alias("length"))
    pool_ids = range(config.pools_for(num_chunks))
    assignments = _assign_sequences(lengths, pool_ids, max_tokens, config, seed)
    if len(pool_ids) > 1:
        assignments = checkpoint_and_clean_shuffle(assignments)
        to_repack = assignments.filter("in_emptiest")
        repack_pool_ids = range(
            len(pool_ids), len(pool_ids) + config.pools_for(to_repack.count())
        )
        repacked = _assign_sequences(
            to_repack, repack_pool_ids, max_tokens, config, seed
        )
        assignments = assignments.filter("NOT in_emptiest").union(repacked)
    cumulative_length = F.sum("length").over(
        Window.partitionBy("sequence_id").orderBy(desc("length"), "number")
    )
    offsets = assignments.select(
        "number", "sequence_id", (cumulative_length - col("length")).alias("offset")
    )
    return rows.join(offsets, "number").select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with concatenated ``ids``, plus ``doc_ids`` and ``offsets`` for an attention mask."""
    chunks = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    ids = aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x)).alias("ids")
    boundaries = col("parts.doc_id").alias("doc_ids"), col("parts.offset").alias(
        "offsets"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(chunks)
        .select("sequence_id", ids, *boundaries)
    )


def _build_chunk_batch(
    doc_ids: pa.Array, ids: np.ndarray, doc_offsets: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    first_chunk_indices = lengths_to_offsets(-(-np.diff(doc_offsets) // max_tokens))
    doc_indices = parent_indices(first_chunk_indices)
    chunk_indices = np.arange(len(doc_indices)) - first_chunk_indices[doc_indices]
    chunk_offsets = np.append(
        doc_offsets[doc_indices] + chunk_indices * max_tokens, len(ids)
    )
    buffers = [
        None,
        pa.py_buffer(chunk_offsets * _ID_TYPE.itemsize),
        pa.py_buffer(ids.astype(_ID_TYPE, copy=False)),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": chunk_indices.astype(np.int32),
            "start": chunk_indices * max_tokens,
            "length": np.diff(chunk_offsets),
            "ids": pa.Array.from_buffers(
                pa.large_binary(), len(chunk_indices), buffers
            ),
        }
    )


def _assign_sequences(
    lengths: DataFrame,
    pool_ids: range,
    capacity: int,
    config: EvolutionConfig,
    seed: int,
) -> DataFrame:
    """Pack chunks within each pool and return their ``number``, ``length`` and ``sequence_id``.

    ``in_emptiest`` flags the chunks in each pool's least-filled sequence.
    """
    pool_id = (
        pool_ids.start
        + pmod(xxhash64("number", lit(pool_ids.start)), lit(len(pool_ids)))
    ).alias("pool")
    members = sort_array(collect_list(struct("number", "length"))).alias("members")
    pools = checkpoint_and_clean_shuffle(lengths.groupBy(pool_id).agg(members))
    best = _evolve(
        pools.select("pool", col("members.length").alias("sizes")),
        capacity,
        config,
        seed,
    )
    assignments = pools.join(best, "pool").select(
        "pool", "emptiest", inline(arrays_zip("members", "bins"))
    )
    return assignments.selectExpr(
        "members.*",
        "shiftleft(pool, 32) + bins AS sequence_id",
        "bins = emptiest AS in_emptiest",
    )


def _evolve(
    pools: DataFrame, capacity: int, config: EvolutionConfig, seed: int
) -> DataFrame:
    """Pack the ``sizes`` of each ``pool`` and return the best ``bins`` across islands, with the ``emptiest`` bin."""
    ship_library(pools.sparkSession)
    # The rows are few but expensive to process, so fix the partition count to stop AQE from coalescing by size.
    num_partitions = int(pools.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def run_epoch(individuals: DataFrame, epoch: int) -> DataFrame:
        def evolve_island(rows: pa.Table) -> pa.Table:
            return _run_island_epoch(rows, capacity, config, seed, epoch)

        islands = individuals.repartition(num_partitions, "pool", "island").groupBy(
            "pool", "island"
        )
        return islands.applyInArrow(evolve_island, _INDIVIDUAL_SCHEMA)

    individuals = pools.withColumn("island", explode(lit(list(range(config.islands)))))
    for epoch in range(config.epochs):
        individuals = run_epoch(individuals, epoch)
    best = min_by(struct("bins", "emptiest"), struct("cost", "island")).alias("best")
    return individuals.groupBy("pool").agg(best).select("pool", "best.*")


def _run_island_epoch(
    rows: pa.Table, capacity: int, config: EvolutionConfig, seed: int, epoch: int
) -> pa.Table:
    """Evolve an island for one epoch and return its survivors, plus a copy of its elite for the next island.

    The last epoch returns only the elite. The result is independent of row order and task attempt, so retries are
    deterministic.
    """
    pool_id = rows["pool"][0].as_py()
    island_id = rows["island"][0].as_py()
    sizes = rows["sizes"][0].values.to_numpy()
    island = Island(
        sizes, capacity, np.random.default_rng([seed, pool_id, island_id, epoch])
    )
    if epoch == 0:
        packings = island.founders(config.population)
    else:
        packings = sorted(
            (bins.values.to_numpy() for bins in rows["bins"]), key=np.ndarray.tobytes
        )
    elite, *others = island.evolve(packings, config.population, config.offspring)
    individuals = [(island_id, elite)]
    if epoch + 1 < config.epochs:
        individuals += [
            ((island_id + 1) % config.islands, elite),
            *((island_id, bins) for bins in others),
        ]
    return pa.table(
        {
            "pool": [pool_id] * len(individuals),
            "island": pa.array(
                [destination for destination, _ in individuals], pa.int32()
            ),
            "sizes": [sizes] * len(individuals),
            "bins": [bins.astype(np.int32) for _, bins in individuals],
            "cost": [island.cost(bins) for _, bins in individuals],
            "emptiest": [island.emptiest(bins)[0] for _, bins in individuals],
        }
    )
