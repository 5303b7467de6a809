"""Column expressions shared by the corpus operators, and a helper that joins their results back to the documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lit,
    make_valid_utf8,
    sequence,
    struct,
    when,
    xxhash64,
)


def doc_id() -> Column:
    """Return the document id cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def valid_utf8_text(col_name: str = "text") -> Column:
    """Return the text column as valid UTF-8, replacing null with an empty string."""
    return coalesce(make_valid_utf8(col(col_name).cast("string")), lit("")).alias(
        col_name
    )


def row_key() -> Column:
    """Build a non-null key that distinguishes documents even with null or duplicate ids. Sorts by id, nulls last."""
    key = struct(doc_id().isNull(), doc_id(), xxhash64("text"))
    # Match the type the key has after a Parquet round trip. A mismatch would add a second shuffle to joins.
    return key.cast("struct<no_id boolean, doc_id long, text_hash long>").alias(
        "row_key"
    )


def left_join_to_docs(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join the ``doc_id`` of every row in ``docs`` to ``results`` (one row per id), using null-safe equality."""
    # A null-safe join key forces a separate shuffle of the results, which Spark needs in order to split skewed ids.
    renamed_results = results.withColumnRenamed("doc_id", "found_id")
    return (
        docs.select(doc_id())
        .join(renamed_results, expr("doc_id <=> found_id"), "left")
        .drop("found_id")
    )


def explode_range(stop: Column, step: int = 1) -> Column:
    """Generate one row for each of 0, ``step``, 2 * ``step``, ... up to but excluding ``stop``."""
    return explode(when(stop > 0, sequence(lit(0), stop - 1, lit(step))))
