"""Export contact lists for the regional campaign teams."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, url_encode

from tallyhouse.operators.segment_reports import build_campaign_lists
from tallyhouse.plans.account_totals import compute_scores_from_totals
from tallyhouse.sources.csv_files import read_written_csv, write_csv
from tallyhouse.sources.versions import VersionedFolder
from tallyhouse.sources.warehouse import Warehouse


def export_campaign_lists(warehouse: Warehouse, output_path: str) -> DataFrame:
    """Write the lists as CSV with headers under ``for_campaign=<name>/in_province=<code>``, then read them back.

    Each export fully replaces the previous one, so ``output_path`` never holds stale lists. Campaign and province
    are also kept as data columns, so a file remains self-describing when it is shared on its own.
    """
    contacts = build_campaign_lists(
        compute_scores_from_totals(warehouse), warehouse.customers.read()
    )
    partition_cols = {
        "for_campaign": col("campaign"),
        "in_province": url_encode("province"),
    }
    export_folder = VersionedFolder(warehouse.spark, output_path)
    with export_folder.writing() as path:
        write_csv(
            contacts.withColumns(partition_cols).sortWithinPartitions(
                *partition_cols, "call_order"
            ),
            path,
            list(partition_cols),
        )
    return read_written_csv(
        warehouse.spark, export_folder.latest_path(), contacts.schema.toDDL()
    )
