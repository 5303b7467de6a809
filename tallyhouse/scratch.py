"""Checkpointing and staging of intermediate results on shared storage, so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.sources.filesystem import temporary_folder


def get_scratch_root(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    scratch_root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if scratch_root is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        scratch_root = tempfile.mkdtemp(prefix="tallyhouse-")
    if checkpoint_dir is None:
        sc.setCheckpointDir(scratch_root)
    return scratch_root


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so that all downstream steps read the same result."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def staged(
    rows: DataFrame, by: Sequence[str] = (), compression: str | None = None
) -> Iterator[DataFrame]:
    """Stage ``rows`` as temporary Parquet files partitioned on the ``by`` columns, and yield the staged DataFrame.

    Use instead of :func:`materialize` for wide DataFrames needed only inside the ``with`` block, so downstream steps
    benefit from column and partition pruning. The files are deleted on exit.
    """
    spark = rows.sparkSession
    with temporary_folder(spark, get_scratch_root(spark)) as temp_dir:
        rows.write.partitionBy(*by).parquet(temp_dir, compression=compression)
        yield spark.read.schema(rows.schema).parquet(temp_dir)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few Python rows, using Arrow to avoid starting Python workers to read them."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, schema=to_arrow_schema(spark_schema)),
        spark_schema,
    )
