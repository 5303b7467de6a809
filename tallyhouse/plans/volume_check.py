"""Volume check for loaded files. A truncated file loads without error, so it can only be detected by its row count."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, regexp_replace

from tallyhouse.operators.feed_health import detect_volume_drops
from tallyhouse.plans.transaction_etl import LEDGER
from tallyhouse.sources.feeds import DELIVERED_FILES, FileFeed
from tallyhouse.sources.warehouse import Warehouse

_DIRS_AND_DIGITS_PATTERN = r"^.*/|\d"


def find_low_volume_deliveries(
    warehouse: Warehouse, run_id: str, max_drop_pct: int = 5
) -> DataFrame:
    """Return a run's files whose row count fell more than ``max_drop_pct`` percent from their source's previous file.

    Files whose names differ only in their digits, such as ``cards_20240601.csv``, are treated as one source system.
    """
    files = (
        warehouse.table(DELIVERED_FILES).read_or_empty().select("delivery_id", "path")
    )
    row_counts = (
        warehouse.table(LEDGER)
        .read_or_empty()
        .filter(col("numbering") == FileFeed.numbering)
        .selectExpr("delivery_id", "run_id", "rows_read AS row_count")
        .join(files, "delivery_id")
        .withColumn(
            "source_system", regexp_replace("path", _DIRS_AND_DIGITS_PATTERN, "")
        )
    )
    volume_drops = detect_volume_drops(row_counts, max_drop_pct).filter(
        col("alert") & (col("run_id") == run_id)
    )
    return volume_drops.select(
        "delivery_id", "path", "row_count", "previous_count", "change_pct"
    )
