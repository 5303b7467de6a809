"""Write a corpus as binary shards of token IDs, pre-shuffled into training order.

Documents are tokenised once and packed into fixed-length sequences. A keyed Feistel permutation assigns each sequence
a slot, its position in the training order. Slots are contiguous, so range partitioning is exactly balanced without
sampling, and each partition streams its range to one shard file.
"""

import itertools
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, col, expr, inline

from tallyhouse.llm.columns import doc_id, valid_utf8_text
from tallyhouse.llm.execution import checkpoint_and_clean_shuffle, broadcast_model
from tallyhouse.llm.feistel import FeistelPermutation
from tallyhouse.llm.shard_files import ShardLayout, creating, shard_name, write_manifest
from tallyhouse.llm.text_arrays import lengths_to_offsets, iter_batch_slices
from tallyhouse.llm.tokenizing import DocumentEncoder
from tallyhouse.scratch import create_small_df, staged
from tallyhouse.sources import filesystem

_SEQUENCE_SCHEMA = (
    "part int, number long, n_tokens int, doc_ids array<long>, ids binary"
)
_INDEX_SCHEMA = "slot long, sequence_id long, n_tokens int, doc_ids array<long>, shard string, byte_offset long, ids_crc32 long"


def write_training_shards(
    docs: DataFrame,
    encoder: DocumentEncoder,
    output_dir: str,
    key: str = "epoch-0",
    sequence_tokens: int = 2048,
    shard_sequences: int = 8192,
    passes: int = 4,
) -> DataFrame:
    """Write ``docs`` as shards to a new or empty ``output_dir`` and return an index with one row per sequence.

    Index columns: ``slot`` (training order), ``sequence_id`` (corpus order), ``n_tokens`` (excluding padding),
    ``doc_ids`` (source documents), ``shard``, ``byte_offset`` and ``ids_crc32``. Token IDs are 16-bit if they all fit,
    otherwise 32-bit. Executors write through ``pyarrow.fs``, and the manifest is written last.

    Documents are concatenated within each input partition, and only its last sequence is padded, using the end token.
    Output is deterministic for the same partitions and ``key``. Shards are written in several ``passes`` so that
    shuffle files hold only one pass's data at a time; the number of passes does not affect the output.

    Null or empty text produces only the end token, and long text spans multiple sequences. Duplicate rows and rows
    with a null ID are written as usual. Other columns are ignored. Empty input produces a manifest with no shards.
    """
    spark = docs.sparkSession
    if min(sequence_tokens, shard_sequences, passes) < 1:
        raise ValueError("sequence_tokens, shard_sequences and passes must be positive")
    if filesystem.glob(spark, f"{filesystem.escape_glob(output_dir)}/*"):
        raise FileExistsError(f"the output folder is not empty: {output_dir}")
    output_dir = filesystem.to_uri(spark, output_dir)
    id_dtype = "<u2" if encoder.largest_id < 2**16 else "<u4"
    index = create_small_df(spark, [], _INDEX_SCHEMA)
    with staged(
        _split_into_sequences(docs, encoder, sequence_tokens, id_dtype),
        compression="zstd",
    ) as sequences:
        partition_offsets = _first_sequence_ids(sequences)
        layout = ShardLayout(
            int(partition_offsets[-1]),
            sequence_tokens,
            shard_sequences,
            id_dtype,
            encoder.end_id,
            key,
        )
        with_slots = sequences.select(
            _assign_slots(sequences, partition_offsets, key),
            "n_tokens",
            "doc_ids",
            "ids",
        )
        pass_boundaries = sorted(
            {layout.shards * pass_index // passes for pass_index in range(passes + 1)}
        )
        for start, stop in itertools.pairwise(pass_boundaries):
            index = index.union(
                checkpoint_and_clean_shuffle(
                    _write_shard_range(
                        with_slots, output_dir, layout, range(start, stop)
                    )
                )
            )
    write_manifest(output_dir, layout)
    return index


def _split_into_sequences(
    docs: DataFrame, encoder: DocumentEncoder, length: int, id_dtype: str
) -> DataFrame:
    """Tokenise and pack documents into sequences, keyed by partition ID (``part``) and index within it (``number``)."""
    broadcast_encoder = broadcast_model(docs.sparkSession, encoder)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = _SequenceBuffer(TaskContext.get().partitionId(), length, id_dtype)
        for batch in batches:
            for batch_slice in iter_batch_slices(batch["text"]):
                buffer.add(
                    batch["doc_id"][batch_slice],
                    *broadcast_encoder.value.encode(batch["text"][batch_slice]),
                )
                yield buffer.take_full_sequences()
        yield buffer.take_padded_rest(broadcast_encoder.value.end_id)

    return docs.select(doc_id(), valid_utf8_text()).mapInArrow(
        pack_partition, _SEQUENCE_SCHEMA
    )


class _SequenceBuffer:
    """Buffers a partition's token IDs and their document IDs until they are emitted as sequences."""

    def __init__(self, part: int, length: int, id_dtype: str):
        self._part = part
        self._length = length
        self._taken = 0
        self._ids = np.empty(0, id_dtype)
        self._doc_ids: list[int | None] = []
        self._doc_ends = np.empty(0, np.int64)

    def add(
        self, doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        self._doc_ids += doc_ids.to_pylist()
        self._doc_ends = np.append(self._doc_ends, len(self._ids) + offsets[1:])
        self._ids = np.append(self._ids, token_ids.astype(self._ids.dtype))

    def take_padded_rest(self, pad_id: int) -> pa.RecordBatch:
        padding = -len(self._ids) % self._length
        self._ids = np.pad(self._ids, (0, padding), constant_values=pad_id)
        return self.take_full_sequences(padding)

    def take_full_sequences(self, padding: int = 0) -> pa.RecordBatch:
        num_sequences = len(self._ids) // self._length
        num_tokens = num_sequences * self._length
        starts = np.arange(0, num_tokens, self._length)
        stops = np.minimum(starts + self._length, num_tokens - padding)
        doc_spans = zip(
            self._doc_ends.searchsorted(starts, "right"),
            self._doc_ends.searchsorted(stops) + 1,
            strict=True,
        )
        sequences = {
            "part": np.full(num_sequences, self._part, np.int32),
            "number": self._taken + np.arange(num_sequences),
            "n_tokens": (stops - starts).astype(np.int32),
            "doc_ids": pa.array(
                [self._doc_ids[start:stop] for start, stop in doc_spans],
                pa.list_(pa.int64()),
            ),
            "ids": pa.array(
                [
                    row.tobytes()
                    for row in self._ids[:num_tokens].reshape(
                        num_sequences, self._length
                    )
                ],
                pa.binary(),
            ),
        }
        num_consumed_docs = self._doc_ends.searchsorted(num_tokens, "right")
        self._doc_ids, self._doc_ends = (
            self._doc_ids[num_consumed_docs:],
            self._doc_ends[num_consumed_docs:] - num_tokens,
        )
        self._ids, self._taken = self._ids[num_tokens:], self._taken + num_sequences
        return pa.record_batch(sequences)


def _first_sequence_ids(sequences: DataFrame) -> np.ndarray:
    """Return each input partition's first sequence ID, followed by the total count. Uses eight bytes per partition."""
    counts = sequences.groupBy("part").count().toArrow()
    return lengths_to_offsets(
        np.bincount(counts["part"].to_numpy(), counts["count"].to_numpy()).astype(
            np.int64
        )
    )


def _assign_slots(
    sequences: DataFrame, partition_offsets: np.ndarray, key: str
) -> Column:
    """Return a Spark generator expression that produces each sequence's ``slot`` and ``sequence_id``."""
    broadcast_offsets = broadcast_model(sequences.sparkSession, partition_offsets)
    permutation = FeistelPermutation(int(partition_offsets[-1]), key)

    @arrow_udf("slot long, sequence_id long")
    def permute(partition_ids: pa.Array, local_indices: pa.Array) -> pa.Array:
        sequence_ids = (
            broadcast_offsets.value[partition_ids.to_numpy()] + local_indices.to_numpy()
        )
        return pa.StructArray.from_arrays(
            [permutation.apply(sequence_ids), sequence_ids], ["slot", "sequence_id"]
        )

    # Use a generator so predicate pushdown does not copy the UDF into the downstream filter and evaluate it twice.
    return inline(array(permute("part", "number")))


def _write_shard_range(
    sequences: DataFrame, output_dir: str, layout: ShardLayout, shard_ids: range
) -> DataFrame:
    """Write the given shards, one per task, and return their index rows. Task retries are idempotent."""

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filename = shard_name(shard_ids[TaskContext.get().partitionId()])
        with creating(output_dir, filename) as stream:
            for batch in batches:
                checksums = []
                for record in batch["ids"]:
                    stream.write(record.as_buffer())
                    checksums.append(zlib.crc32(record.as_buffer()))
                offsets = (
                    batch["slot"].to_numpy() % layout.shard_sequences * layout.stride
                )
                index_batch = batch.drop_columns("ids").append_column(
                    "shard", pa.repeat(filename, len(batch))
                )
                index_batch = index_batch.append_column(
                    "byte_offset", pa.array(offsets)
                )
                yield index_batch.append_column("ids_crc32", pa.array(checksums))

    partition_id = (expr(f"slot div {layout.shard_sequences}") - shard_ids.start).cast(
        "int"
    )
    in_range = sequences.withColumn("partition", partition_id).filter(
        col("partition").between(0, len(shard_ids) - 1)
    )
    partitioned = (
        in_range.repartitionById(len(shard_ids), "partition")
        .drop("partition")
        .sortWithinPartitions("slot")
    )
    return partitioned.mapInArrow(write_shard, _INDEX_SCHEMA)
