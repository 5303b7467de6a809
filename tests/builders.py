"""Test data builders and helpers. All people, accounts and transactions are synthetic."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.scratch import create_small_df
from tallyhouse.sources import filesystem
from tallyhouse.sources.inputs import SCHEMAS

HEADER = "transaction_id,account_id,transaction_date,amount,transaction_type,merchant_category,status"
CUSTOMER_HEADER = "account_id,full_name,age,province,customer_since,account_type"
NOON = datetime(2024, 6, 1, 12, tzinfo=timezone.utc)


def raw_transaction(transaction_id: str | None, **changes: object) -> dict:
    """Build a raw transaction with valid, loadable defaults, overridden by ``changes``."""
    return {
        "delivery_id": 1,
        "received_at": NOON,
        "transaction_id": transaction_id,
        "account_id": "A",
        "transaction_date": "2024-05-31",
        "amount": "-10.00",
        "transaction_type": "DEBIT",
        "merchant_category": "FUEL",
        "status": "COMPLETED",
        **changes,
    }


def stored(
    account_id: str, amount: object = "-10", days_ago: int = 0, **changes: object
) -> dict:
    """Build a completed stored transaction dated ``days_ago`` days before 2024-06-30."""
    return {
        "account_id": account_id,
        "transaction_date": date(2024, 6, 30) - timedelta(days=days_ago),
        "amount": Decimal(str(amount)).quantize(Decimal("0.01")),
        "transaction_type": "DEBIT",
        "merchant_category": "FUEL",
        "status": "COMPLETED",
        "loaded_at": NOON,
        **changes,
    }


def profile(account_id: str, **changes: object) -> dict:
    """Build a stored customer record."""
    return {
        "account_id": account_id,
        "full_name": "Ada Example",
        "age": 40,
        "province": "ON",
        "customer_since": date(2020, 1, 15),
        "account_type": "SAVINGS",
        **changes,
    }


def raw_profile(account_id: str | None, **changes: object) -> dict:
    """Build a raw customer record with the same valid defaults as :func:`profile`, overridden by ``changes``."""
    return {
        **profile(account_id),
        "age": "40",
        "customer_since": "2020-01-15",
        **changes,
    }


def build_input_df(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    """Build a DataFrame with an input table's schema. Sequence numbers and transaction ids default to the row index."""
    columns = StructType.fromDDL(SCHEMAS[table]).names
    indexed_rows = [
        {"ingest_seq": n, "line_seq": n, "transaction_id": f"S{n}", **row}
        for n, row in enumerate(rows)
    ]
    return create_small_df(
        spark, [[row[name] for name in columns] for row in indexed_rows], SCHEMAS[table]
    )


def build_inbox_lines(files: dict[str, list[str]]) -> list[dict]:
    """Build ``inbox_lines`` rows from a mapping of file names to lines."""
    return [
        {"file_name": name, "line_text": text}
        for name, lines in files.items()
        for text in lines
    ]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples sorted with nulls first, optionally selecting only ``columns``."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


@contextmanager
def spark_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Override the Spark session config for the duration of a ``with`` block."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def crash_when_publishing(table: str) -> Iterator[None]:
    """Inject a failure between writing and committing the files of ``table``, and assert that the block raises it."""
    create_marker = filesystem.create_marker

    def fail_for_table(spark: SparkSession, path: str) -> None:
        if f"/{table}/write=" in path:
            raise OSError("power cut")
        create_marker(spark, path)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="power cut"
    ):
        patch.setattr(filesystem, "create_marker", fail_for_table)
        yield
