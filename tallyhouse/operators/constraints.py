"""Table constraints, which Parquet does not enforce: violation reports and pre-write validation."""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    count_if,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import IntegralType

from tallyhouse.errors import ConstraintError


class PartitionSpec(NamedTuple):
    """A table's date partitioning: the partition column ``name`` and a SQL expression for each row's ``date``."""

    name: str
    date: str


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, constraints and partitioning.

    Attributes:
        name: the table name, also used as its directory name.
        columns: column names and their Spark types, in order.
        key: the primary key columns, which are non-nullable.
        required: additional non-nullable columns.
        domains: the allowed non-null values per column.
        ranges: the inclusive integer bounds on non-null values per column.
        defaults: a default SQL expression for each column that a writer may omit.
        partition: the partition spec, if the table is partitioned by date.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    domains: Mapping[str, tuple] = field(default_factory=dict)
    ranges: Mapping[str, tuple[int, int]] = field(default_factory=dict)
    defaults: Mapping[str, str] = field(default_factory=dict)
    partition: PartitionSpec | None = None

    @property
    def schema(self) -> str:
        """The schema as a DDL string for Spark's readers."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def not_null(self) -> tuple[str, ...]:
        """All non-nullable columns."""
        return self.key + self.required

    @property
    def has_constraints(self) -> bool:
        """Whether the table declares any constraints."""
        return bool(self.not_null or self.domains or self.ranges)

    def with_columns(self, **columns: str) -> "TableSpec":
        """Return a copy of this spec with ``columns`` appended."""
        return replace(self, columns={**self.columns, **columns})


def apply_defaults(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Conform ``rows`` to the table schema. Defaults fill missing columns but never replace explicit nulls."""
    missing_defaults = {
        name: value for name, value in spec.defaults.items() if name not in rows.columns
    }
    cast_exprs = [
        f"CAST({missing_defaults.get(name, name)} AS {data_type}) AS {name}"
        for name, data_type in spec.columns.items()
    ]
    return rows.selectExpr(*cast_exprs)


def _is_outside_domain(column: str, allowed: Sequence) -> Column:
    return ~col(column).isin(*allowed)


def _range_violation_reason(column: str, low: int, high: int) -> Column:
    """Return NOT_INTEGER, BELOW or ABOVE for strings or numbers of any length; null for null or in-range values."""
    value = col(column)
    numeric_value = value.try_cast("double")
    return (
        when(~value.cast("string").rlike(r"^-?\d+\z"), "NOT_INTEGER")
        .when(numeric_value < low, "BELOW")
        .when(numeric_value > high, "ABOVE")
    )


def _is_out_of_range(rows: DataFrame, column: str, low: int, high: int) -> Column:
    if isinstance(rows.schema[column].dataType, IntegralType):
        return ~col(column).between(low, high)
    return isnotnull(_range_violation_reason(column, low, high))


def count_null_violations(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the nulls in ``columns`` in a single pass, returning one row per column."""
    checks = [
        struct(
            lit(name).alias("column_name"),
            F.count("*").alias("rows_checked"),
            count_if(isnull(name)).alias("violations"),
        )
        for name in columns
    ]
    null_counts = rows.agg(array(*checks).alias("checks")).select(inline("checks"))
    return null_counts.withColumn("passed", col("violations") == 0)


def find_domain_violations(
    rows: DataFrame, domains: Mapping[str, Sequence]
) -> DataFrame:
    """Return each non-null value outside its column's domain, with its row count. Missing columns are skipped."""
    checks = [
        struct(
            lit(name).alias("column_name"),
            when(_is_outside_domain(name, allowed), col(name).cast("string")).alias(
                "bad_value"
            ),
        )
        for name, allowed in domains.items()
        if name in rows.columns
    ]
    return (
        rows.select(inline(array(*checks)))
        .filter("bad_value IS NOT NULL")
        .groupBy("column_name", "bad_value")
        .agg(F.count("*").alias("violations"))
    )


def find_range_violations(
    rows: DataFrame, column: str, low: int, high: int
) -> DataFrame:
    """Return each non-null value that is not an integer from ``low`` to ``high``, with its row and account counts."""
    return (
        rows.select(
            col(column).cast("string").alias("bad_value"),
            _range_violation_reason(column, low, high).alias("problem"),
            "account_id",
        )
        .filter("problem IS NOT NULL")
        .groupBy("bad_value", "problem")
        .agg(
            F.count("*").alias("violations"),
            count_distinct("account_id").alias("accounts"),
        )
    )


def find_key_violations(rows: DataFrame, key: str) -> DataFrame:
    """Count rows and distinct ``versions`` for each duplicate or null key. One version means the rows are identical."""
    versions = rows.groupBy(*rows.columns).agg(F.count("*").alias("_copies"))
    return (
        versions.groupBy(col(key).alias("key_value"))
        .agg(F.sum("_copies").alias("row_count"), F.count("*").alias("versions"))
        .filter("row_count > 1 OR key_value IS NULL")
    )


def find_orphans(rows: DataFrame, parents: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose ``key`` has no match in ``parents``."""
    return rows.join(parents.select(*key), list(key), "left_anti")


def enforce_constraints(
    rows: DataFrame,
    spec: TableSpec,
    check_key: bool = True,
    parents: DataFrame | None = None,
    count_by: str = "0",
) -> Counter:
    """Raise :class:`ConstraintError` unless ``rows`` satisfy every constraint in ``spec``.

    Each row is counted under the first rule that it violates. If ``check_key`` is false, keys are assumed to be unique.
    If ``parents`` is given, every key must also exist there.

    Returns row counts grouped by the low-cardinality SQL expression ``count_by``, computed in the same pass.
    """
    rules = {f"{name} is null": isnull(name) for name in spec.not_null}
    rules |= {
        f"{name} is not an allowed value": _is_outside_domain(name, values)
        for name, values in spec.domains.items()
    }
    rules |= {
        f"{name} is out of range": _is_out_of_range(rows, name, *bounds)
        for name, bounds in spec.ranges.items()
    }

    rule_names = [*rules, "key is repeated"]
    checks = [
        when(is_violated, rule_index)
        for rule_index, is_violated in enumerate(rules.values())
    ]
    first_violation = coalesce(*checks, lit(None).cast("int")).alias("_rule")
    results = rows.select(
        *spec.key,
        first_violation,
        expr(count_by).alias("_group"),
        lit(1).alias("_rows"),
    )
    if spec.key and check_key:
        violated_rule = coalesce(
            F.min("_rule"), when(F.count("*") > 1, len(rules))
        ).alias("_rule")
        results = results.groupBy(*spec.key).agg(
            violated_rule, F.min("_group").alias("_group"), F.count("*").alias("_rows")
        )
    counts, violations = Counter(), Counter()
    for rule_index, group, count in (
        results.groupBy("_rule", "_group").sum("_rows").collect()
    ):
        if rule_index is None:
            counts[group] += count
        else:
            violations[rule_names[rule_index]] += count

    if parents is not None and (
        orphan_count := find_orphans(rows, parents, spec.key).count()
    ):
        violations["key has no parent row"] = orphan_count
    if violations:
        raise ConstraintError(spec.name, dict(violations))
    return counts
