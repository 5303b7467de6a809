"""Column expressions that parse a single CSV line according to RFC 4180.

``from_csv`` needs the column count in advance and silently repairs invalid quoting, so it can neither read files with
an unknown schema nor detect malformed lines.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    transform,
    when,
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_LINE_PATTERN = rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"


def split_fields(line: Column, empty_as_null: bool = False) -> Column:
    """Split ``line`` into an array of unquoted fields, or return null if its quoting is invalid.

    With ``empty_as_null``, an unquoted empty field becomes null, while a quoted one remains an empty string.
    """
    quoted_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),")
    )
    fields = when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_LINE_PATTERN), quoted_fields
    )
    return transform(
        fields,
        lambda field: (
            when(field != "", _unquote(field)) if empty_as_null else _unquote(field)
        ),
    )


def _unquote(field: Column) -> Column:
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def strip_carriage_return(line: Column) -> Column:
    """Strip the trailing carriage return left by a Windows (CRLF) line ending."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def strip_byte_order_mark(line: Column) -> Column:
    """Strip a leading byte-order mark (BOM) from ``line``."""
    return regexp_replace(line, "^\N{BYTE ORDER MARK}", "")
