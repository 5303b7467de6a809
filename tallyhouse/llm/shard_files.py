"""Training shard file format: fixed-length sequences stored contiguously in training order, plus a manifest.

The sequence in slot ``s`` is in shard ``s // shard_sequences`` at byte offset ``s % shard_sequences * stride``. A
trainer can therefore read sequentially, and only needs the number of sequences consumed in order to resume.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem

MANIFEST = "manifest.json"


@dataclass(frozen=True)
class ShardLayout:
    """Shard metadata stored in the manifest. ``id_type`` is the NumPy dtype of the token ids."""

    sequences: int
    sequence_tokens: int
    shard_sequences: int
    id_type: str
    end_id: int
    key: str

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.sequence_tokens * np.dtype(self.id_type).itemsize

    @property
    def shards(self) -> int:
        """The number of shard files. Only the last may be partially filled."""
        return -(-self.sequences // self.shard_sequences)


def shard_name(shard_index: int) -> str:
    """Return the file name of a shard."""
    return f"shard-{shard_index:08d}.bin"


@contextmanager
def creating(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Yield a stream to a temporary file and move it to ``name`` on success, so failed tasks publish no partial file."""
    fs, path = FileSystem.from_uri(folder)
    fs.create_dir(path)
    temp_path = f"{path}/.{name}.{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path, buffer_size=1024 * 1024) as stream:
        yield stream
    fs.move(temp_path, f"{path}/{name}")


def write_manifest(folder: str, layout: ShardLayout) -> None:
    """Write the manifest, marking the shards in ``folder`` as complete."""
    with creating(folder, MANIFEST) as stream:
        stream.write(json.dumps(asdict(layout), indent=2).encode())


def read_manifest(folder: str) -> ShardLayout:
    """Read the layout of the shards in ``folder``. Raises ``FileNotFoundError`` if the write never completed."""
    fs, path = FileSystem.from_uri(folder)
    with fs.open_input_stream(f"{path}/{MANIFEST}") as stream:
        return ShardLayout(**json.loads(stream.read()))


def read_sequences(folder: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield each sequence's token ids in training order, starting at ``first_slot``. No Spark session is required."""
    layout = read_manifest(folder)
    fs, path = FileSystem.from_uri(folder)
    for shard_index in range(first_slot // layout.shard_sequences, layout.shards):
        n_skipped = max(0, first_slot - shard_index * layout.shard_sequences)
        with fs.open_input_file(f"{path}/{shard_name(shard_index)}") as stream:
            stream.seek(min(n_skipped * layout.stride, stream.size()))
            while record := stream.read(layout.stride):
                yield np.frombuffer(record, layout.id_type)
