"""Helpers for running vectorised code on executors with bounded memory, and for checkpointing with shuffle cleanup."""

import io
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable
from pathlib import Path
from typing import TypeVar

import pyarrow as pa
from pyspark import Broadcast, SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from tallyhouse.llm.text_arrays import SLICE_BYTES, iter_batch_slices
from tallyhouse.scratch import materialize, new_scratch_path
from tallyhouse.sources import filesystem

Value = TypeVar("Value")

_PACKAGE = Path(__file__).resolve().parents[1]
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_conf_lock = threading.Lock()
_contexts_with_library: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on all current and future executors without installing it there."""
    sc = spark.sparkContext
    if sc in _contexts_with_library or not _PACKAGE.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zip_file:
        for module in _PACKAGE.rglob("*.py"):
            zip_file.writestr(
                module.relative_to(_PACKAGE.parent).as_posix(), module.read_bytes()
            )
    path = (
        f"{new_scratch_path(spark, 'library')}/{_PACKAGE.name}-{uuid.uuid4().hex}.zip"
    )
    filesystem.write_file(spark, path, buffer.getvalue())
    sc.addPyFile(path)
    _contexts_with_library.add(sc)


def broadcast_model(spark: SparkSession, model: Value) -> Broadcast[Value]:
    """Broadcast a model of bounded size to the executors. Each Python worker caches its copy across tasks.

    Also caps the session's Arrow batch size at a few megabytes, unless a limit is already configured.
    """
    ship_library(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, str(3 * SLICE_BYTES))
    return spark.sparkContext.broadcast(model)


def apply_to_texts(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    text: Column,
    return_type: str,
) -> Column:
    """Apply ``func`` to ``text`` as an Arrow UDF, in batches of a few megabytes. Individual texts are never split."""
    broadcast_func = broadcast_model(spark, func)

    @arrow_udf(return_type)
    def apply_in_batches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                broadcast_func.value(texts[batch_slice])
                for batch_slice in iter_batch_slices(texts)
            ]
        )

    return apply_in_batches(text)


def checkpoint_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to the shared scratch directory and delete its shuffle files immediately."""
    conf = df.sparkSession.conf
    with _conf_lock:
        previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
        conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            # A DataFrame captures this setting when it is created.
            df_with_cleanup = df.select("*")
        finally:
            conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
    return materialize(df_with_cleanup)
