"""Reader for the corpus tables, each stored as a ``<table>.parquet`` file or directory under one data directory."""

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one of the following tables, including any additional columns it has.

    ============= ==================================================
    ``documents`` ``doc_id``, ``text``, ``lang``
    ``labels``    ``doc_id``, ``quality`` (1 for good, 0 for bad)
    ``benchmark`` ``item_id``, ``text``
    ``pages``     ``page_id``, ``url``
    ============= ==================================================
    """
    return spark.read.parquet(f"{data_dir}/{table}.parquet")
