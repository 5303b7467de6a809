"""Column expressions for normalizing and validating raw text fields."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat_ws,
    equal_null,
    lit,
    upper,
    when,
)

from tallyhouse.domain import TRANSACTION_TYPES

# Placeholders that senders use for missing values, including the empty string.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Unicode whitespace plus the separators U+001C to U+001F. The highest such code point is U+3000.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def upper_and_strip(text: Column) -> Column:
    """Uppercase ``text`` and strip leading and trailing Unicode whitespace. ``trim`` alone strips only spaces."""
    return upper(btrim(text, lit(WHITESPACE)))


def normalize_type(text: Column) -> Column:
    """Normalize a transaction type. Most values are already normalized and pass through unchanged."""
    return when(text.isin(*TRANSACTION_TYPES), text).otherwise(upper_and_strip(text))


def is_one_of(value: Column, allowed: Iterable) -> Column:
    """Null-safe ``isin``: return false for null input, so that the negated condition also matches nulls."""
    return coalesce(value.isin(*allowed), lit(False))


def is_missing(text: Column) -> Column:
    """Check whether ``text`` is null, empty or a null marker."""
    return text.isNull() | text.isin(*NULL_MARKERS)


def null_if_missing(text: Column) -> Column:
    """Replace empty strings and null markers with null."""
    return when(~text.isin(*NULL_MARKERS), text)


def differing_fields(left: Column, right: Column, field_names: Iterable[str]) -> Column:
    """Return the comma-separated names of the fields that differ between two structs, using null-safe equality."""
    return concat_ws(
        ",", *[when(~equal_null(left[name], right[name]), name) for name in field_names]
    )
