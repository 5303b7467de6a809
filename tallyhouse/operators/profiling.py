"""Profile raw input data before cleaning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct, when

from tallyhouse.functions.numbers import has_point_or_exponent, is_number
from tallyhouse.functions.text import is_missing, is_one_of, normalize_type
from tallyhouse.rules import DEFAULT_RULES, Rules

_MISSING, _TEXT, _DECIMAL, _INTEGER = range(4)


def _infer_value_type(text: Column) -> Column:
    numeric_type = when(has_point_or_exponent(text), _DECIMAL).otherwise(_INTEGER)
    return (
        when(is_number(text), numeric_type)
        .when(is_missing(text), _MISSING)
        .otherwise(_TEXT)
    )


def profile_columns(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the shape, missing counts and inferred types of text columns in one pass, overall or per ``by`` group."""

    def build_counts_struct(name: str) -> Column:
        value_type = col(name)
        return struct(
            lit(name).alias("column_name"),
            count_if(value_type == _MISSING).alias("missing_count"),
            count_if(value_type.isin(_DECIMAL, _INTEGER)).alias("numeric_count"),
            count_if(value_type == _INTEGER).alias("integer_count"),
        )

    return (
        df.withColumns({name: _infer_value_type(col(name)) for name in columns})
        .groupBy(*by)
        .agg(
            count("*").alias("row_count"),
            array(*map(build_counts_struct, columns)).alias("counts"),
        )
        .select(*by, "row_count", inline("counts"))
        .selectExpr(
            *by,
            "column_name",
            "row_count",
            f"{len(columns)} AS column_count",
            "missing_count",
            "numeric_count",
            """CASE row_count - missing_count
                   WHEN 0 THEN 'empty'
                   WHEN integer_count THEN 'integer'
                   WHEN numeric_count THEN 'decimal'
                   ELSE 'text' END AS inferred_type""",
        )
    )


def profile_transaction_types(
    records: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each distinct raw transaction type, including null, with its normalised value, validity and row count."""
    type_counts = records.groupBy(col("transaction_type").alias("raw_type")).agg(
        count("*").alias("row_count")
    )
    normalized = normalize_type(col("raw_type"))
    is_valid = is_one_of(normalized, rules.allowed_types)
    return type_counts.select(
        "raw_type",
        normalized.alias("normalized_type"),
        is_valid.alias("is_valid"),
        "row_count",
    )
