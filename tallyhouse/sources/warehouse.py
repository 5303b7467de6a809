"""The warehouse root directory for all job output tables, and the specs of its three main tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.domain import ACCOUNT_TYPES, AGE_RANGE, MONEY_TYPE, SEGMENTS, STATUSES
from tallyhouse.operators.constraints import PartitionSpec, TableSpec
from tallyhouse.rules import DEFAULT_RULES, Rules
from tallyhouse.sources.tables import ChangeLog, PartitionedTable, Table

AnyTable = TypeVar("AnyTable", bound=Table)

CUSTOMERS = TableSpec(
    "customers",
    {
        "account_id": "string",
        "full_name": "string",
        "age": "int",
        "province": "string",
        "customer_since": "date",
        "account_type": "string",
    },
    key=("account_id",),
    required=("full_name", "age", "province", "customer_since", "account_type"),
    domains={"account_type": ACCOUNT_TYPES},
    ranges={"age": AGE_RANGE},
)


def build_transactions_spec(rules: Rules = DEFAULT_RULES) -> TableSpec:
    """Build the transactions table spec. ``delivery_id`` and ``ingest_seq`` trace each row to its source record."""
    return TableSpec(
        "transactions",
        {
            "transaction_id": "string",
            "account_id": "string",
            "transaction_date": "date",
            "amount": MONEY_TYPE,
            "transaction_type": "string",
            "merchant_category": "string",
            "status": "string",
            "is_flagged": "int",
            "loaded_at": "timestamp",
            "delivery_id": "bigint",
            "ingest_seq": "bigint",
        },
        key=("transaction_id",),
        required=(
            "account_id",
            "transaction_date",
            "amount",
            "transaction_type",
            "status",
        ),
        domains={
            "transaction_type": rules.allowed_types,
            "status": STATUSES,
            "is_flagged": (0, 1),
        },
        defaults={
            "is_flagged": "0",
            "loaded_at": "current_timestamp()",
            "delivery_id": "NULL",
            "ingest_seq": "NULL",
        },
        partition=PartitionSpec("month", "trunc(transaction_date, 'month')"),
    )


def build_scores_spec(rules: Rules = DEFAULT_RULES) -> TableSpec:
    """Build the RFM scores table spec: one row per account with a completed transaction."""
    score_range = (1, rules.score_bins)
    total_range = (3, 3 * rules.score_bins)
    return TableSpec(
        "rfm_scores",
        {
            "account_id": "string",
            "recency_days": "int",
            "frequency": "bigint",
            "monetary_avg": "double",
            "r_score": "int",
            "f_score": "int",
            "m_score": "int",
            "rfm_total": "int",
            "segment": "string",
            "scored_at": "timestamp",
        },
        key=("account_id",),
        required=(
            "recency_days",
            "frequency",
            "monetary_avg",
            "r_score",
            "f_score",
            "m_score",
            "rfm_total",
            "segment",
        ),
        domains={"segment": SEGMENTS},
        ranges={
            "r_score": score_range,
            "f_score": score_range,
            "m_score": score_range,
            "rfm_total": total_range,
        },
        defaults={"scored_at": "current_timestamp()"},
    )


@dataclass(frozen=True)
class Warehouse:
    """A storage location and the business rules that apply to its tables.

    ``initial_rows`` maps table names to existing data that seeds those tables without being copied, so a load can be
    dry-run against production tables without modifying them.
    """

    spark: SparkSession
    root: str
    rules: Rules = DEFAULT_RULES
    initial_rows: Mapping[str, DataFrame] = field(default_factory=dict)

    def path(self, name: str) -> str:
        """Return the directory of a table, export, model or stream."""
        return f"{self.root.rstrip('/')}/{name}"

    def table(self, spec: TableSpec, table_cls: type[AnyTable] = Table) -> AnyTable:
        """Return a handle to the table defined by ``spec``, which may not exist yet."""
        return table_cls(
            self.spark, self.path(spec.name), spec, self.initial_rows.get(spec.name)
        )

    def change_log(self, spec: TableSpec) -> ChangeLog:
        """Return a handle to the continuously updated change log table defined by ``spec``."""
        return ChangeLog(self.spark, self.path(spec.name), spec)

    @property
    def transactions(self) -> PartitionedTable:
        """All loaded transactions, deduplicated and partitioned by month."""
        return self.table(build_transactions_spec(self.rules), PartitionedTable)

    @property
    def customers(self) -> Table:
        """The account profiles."""
        return self.table(CUSTOMERS)

    @property
    def scores(self) -> Table:
        """The latest score and segment of every active account."""
        return self.table(build_scores_spec(self.rules))

    def create_tables(self) -> list[Table]:
        """Create the three main tables if they do not exist, and return all three."""
        tables = [self.transactions, self.customers, self.scores]
        for table in tables:
            table.create_if_absent()
        return tables
