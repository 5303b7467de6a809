"""Tests for column expressions, using fixed examples and property-based comparisons with plain Python."""

import csv
import io
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import array, col

from tallyhouse.functions.csv_fields import split_fields
from tallyhouse.functions.dates import iso_date, parse_date
from tallyhouse.functions.numbers import (
    has_point_or_exponent,
    is_number,
    parse_amount,
    rounded_mean,
)
from tallyhouse.functions.text import WHITESPACE, normalize_type, null_if_missing
from tallyhouse.scratch import create_small_df


def apply_to_texts(spark, column_fn, texts):
    """Apply ``column_fn`` to a column of ``texts`` and return a dict mapping each input to its result."""
    df = create_small_df(spark, [(text,) for text in texts], "text string").repartition(
        2
    )
    return dict(df.select("text", column_fn(col("text"))).collect())


def test_parse_date_tries_year_first_then_day_first_then_month_first(spark):
    expected = {
        "2024-03-05": date(2024, 3, 5),
        "2024-3-5": date(2024, 3, 5),
        "5/3/2024": date(2024, 3, 5),
        "03/04/2024": date(2024, 4, 3),
        "03/15/2024": date(2024, 3, 15),
        "29/02/2024": date(2024, 2, 29),
        "0001-01-01": date(1, 1, 1),
        "10/10/1582": date(1582, 10, 10),
    }
    invalid_dates = [
        "31/02/2024",
        "29/02/2023",
        "13/13/2024",
        "2024-04-31",
        "0000-01-01",
        "1/1/0000",
        "1500-02-29",
    ]
    bad_formats = [
        "15/03/24",
        "2024/03/15",
        "20240315",
        "2024-03",
        "2024",
        "12024-03-05",
        "2024-003-05",
        "today",
    ]
    unexpected_chars = [
        "2024-03-15 10:00:00",
        "2024-03-15T",
        " 2024-03-15",
        "2024-03-15\n",
        "+2024-03-15",
        "٢٠٢٤-03-15",
    ]
    expected |= dict.fromkeys(
        [*invalid_dates, *bad_formats, *unexpected_chars, "", None]
    )
    assert apply_to_texts(spark, parse_date, expected) == expected


def test_month_first_changes_only_ambiguous_dates(spark):
    expected = {
        "03/04/2024": date(2024, 3, 4),
        "15/03/2024": date(2024, 3, 15),
        "2024-03-04": date(2024, 3, 4),
    }
    assert (
        apply_to_texts(spark, lambda text: parse_date(text, month_first=True), expected)
        == expected
    )


def test_iso_date_requires_zero_padding(spark):
    expected = {
        "2024-03-05": date(2024, 3, 5),
        "2024-3-05": None,
        "05/03/2024": None,
        "2024-02-30": None,
    }
    assert apply_to_texts(spark, iso_date, expected) == expected


def test_parse_amount_handles_valid_overflowing_and_non_numeric_input(spark):
    valid = {
        "-12.30": "-12.30",
        " +7 ": "7",
        "5.": "5",
        "-.5": "-0.5",
        "4999.995": "5000",
        "-0.005": "-0.01",
        "0.0049999999999999999999999": "0",
        "1.5E+3": "1500",
        "9999999999999999.994": "9999999999999999.99",
        "0" * 60 + "1." + "3" * 60: "1.33",
        "1e-999999999": "0",
        "0e99999999999": "0",
    }
    too_large = ["9999999999999999.995", "1e16", "1e999999999", "9" * 400]
    non_numeric = [
        "NaN",
        "Infinity",
        "1,000",
        "$5",
        "(5)",
        "1d",
        "0x10",
        "1e",
        ".",
        "-",
        "1 2",
    ]
    non_numeric += ["\t5", "5\n", "５", "", None]
    expected = {text: Decimal(value) for text, value in valid.items()} | dict.fromkeys(
        too_large + non_numeric
    )
    assert apply_to_texts(spark, parse_amount, expected) == expected


@given(
    st.lists(st.decimals(min_value=-(10**15), max_value=10**15, places=4), min_size=50)
)
def test_amounts_are_rounded_half_away_from_zero_in_any_notation(spark, values):
    cent = Decimal("0.01")
    expected = {
        format(value, fmt): value.quantize(cent, ROUND_HALF_UP)
        for value in values
        for fmt in "fE"
    }
    assert apply_to_texts(spark, parse_amount, expected) == expected


def test_is_number_accepts_any_magnitude(spark):
    expected = {
        "9" * 99: [True, True],
        " -1 ": [True, True],
        "1e999": [True, False],
        "NaN": [False, False],
    }

    def check_number_and_integer(text):
        return array(is_number(text), is_number(text) & ~has_point_or_exponent(text))

    assert apply_to_texts(spark, check_number_and_integer, expected) == expected


@given(
    st.lists(
        st.text(alphabet=WHITESPACE + "debitFEéßıſ-\N{ZERO WIDTH SPACE}", max_size=9),
        min_size=50,
    )
)
def test_normalize_type_matches_python_upper_and_strip(spark, texts):
    expected = {text: text.upper().strip() for text in [*texts, "\tdebit\n", "FEE"]}
    assert apply_to_texts(spark, normalize_type, expected) == expected


def test_missing_value_markers_must_match_exactly(spark):
    expected = {
        "NA": None,
        "#N/A N/A": None,
        "": None,
        None: None,
        "na": "na",
        " NA": " NA",
    }
    assert apply_to_texts(spark, null_if_missing, expected) == expected


@given(
    st.lists(
        st.lists(st.text(alphabet='ab ,"\\é😀', max_size=6), min_size=1, max_size=5),
        min_size=50,
    )
)
def test_split_fields_round_trips_csv_writer_output(spark, records):
    def to_csv_line(fields, quoting):
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting, lineterminator="\n").writerow(fields)
        return buffer.getvalue().removesuffix("\n")

    expected = {
        to_csv_line(fields, quoting): fields
        for fields in records
        for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL)
    }
    assert apply_to_texts(spark, split_fields, expected) == expected


def test_split_fields_returns_null_for_malformed_quotes_and_parses_long_lines(spark):
    expected = dict.fromkeys(['a,"b', 'a"b', '"a"b', ' "a"', '"a" ,b', '"""'])
    expected['"' + 'x""' * 50_000 + '"'] = ['x"' * 50_000]
    expected['"",' * 20_000] = [""] * 20_001
    assert apply_to_texts(spark, split_fields, expected) == expected


def test_rounded_mean_rounds_half_up_despite_floating_point_error(spark):
    pairs = [
        (cents, value / 100)
        for cents in range(1000, 1100)
        for value in (cents, cents + 1)
    ]
    means_df = (
        create_small_df(spark, pairs, "cents int, value double")
        .groupBy("cents")
        .agg(rounded_mean("value", 2))
    )
    assert dict(means_df.collect()) == {
        cents: (cents + 1) / 100 for cents in range(1000, 1100)
    }
