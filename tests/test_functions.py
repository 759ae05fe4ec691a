from datetime import UTC, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from millrace.functions.columns import is_finite
from millrace.functions.epochs import floor_to, period_number
from millrace.functions.formatting import shortest_decimal
from millrace.functions.parsing import parse_decimal, parse_integer, parse_log_time
from millrace.functions.text import words
from tests.comparing import create_dataframe

# Each Hypothesis example runs a Spark job, so use a few examples with many values each.
few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)


def lists_of(element_strategy):
    return st.lists(element_strategy, min_size=50, max_size=100)


def apply_column_function(spark, column_fn, values, data_type="string"):
    df = create_dataframe(spark, [(value,) for value in values], f"value {data_type}")
    return [result for (result,) in df.select(column_fn(F.col("value"))).collect()]


@few_examples
@given(times=lists_of(st.integers(-(2**62), 2**62)), period=st.integers(1, 10**6))
def test_periods_round_down_exactly(spark, times, period):
    def get_period_number_and_start(time_col):
        return F.array(period_number(time_col, period), floor_to(time_col, period))

    expected = [[time // period, time - time % period] for time in times]
    assert (
        apply_column_function(spark, get_period_number_and_start, times, "bigint")
        == expected
    )


@few_examples
@given(moments=lists_of(st.datetimes(datetime(1000, 1, 1), timezones=st.just(UTC))))
def test_log_timestamps_round_trip(spark, moments):
    formatted = [dt.strftime("%d/%m/%Y:%H:%M:%S") for dt in moments]
    expected = [dt.replace(microsecond=0).timestamp() for dt in moments]
    assert apply_column_function(spark, parse_log_time, formatted) == expected


@few_examples
@given(
    numbers=lists_of(
        st.floats(allow_nan=False, allow_infinity=False, allow_subnormal=False)
    )
)
def test_shortest_decimal_round_trips_with_fewest_digits(spark, numbers):
    def count_significant_digits(text):
        return len(Decimal(text).normalize().as_tuple().digits)

    formatted = apply_column_function(spark, shortest_decimal, numbers, "double")
    assert [float(text) for text in formatted] == numbers
    assert [count_significant_digits(text) for text in formatted] == [
        count_significant_digits(repr(number)) for number in numbers
    ]


def test_shortest_decimal_uses_scientific_notation_for_large_and_small_values(spark):
    expected = {
        12.0: "12.0",
        0.001: "0.001",
        -0.0001: "-1.0E-4",
        1.5e7: "1.5E7",
        2e23: "2.0E23",
    }
    expected[7.467828134595476e18] = "7.467828134595476E18"
    assert apply_column_function(spark, shortest_decimal, expected, "double") == list(
        expected.values()
    )


@pytest.mark.parametrize(
    ("parse", "accepted", "refused"),
    [
        (
            parse_integer,
            {"+7": 7, "-007": -7, str(-(2**63)): -(2**63)},
            ["", " 7", "7\n", "7.0", "1e3", "٣", str(2**63), None],
        ),
        (
            parse_decimal,
            {" -1.5e+2 ": -150.0, "3": 3.0},
            ["1.", ".5", "\t1", "NaN", "Infinity", "1d", "1e999", None],
        ),
        (
            parse_log_time,
            {"29/02/1972:00:00:01": 68_169_601},
            [
                "29/02/1900:00:00:00",
                "01/13/2024:00:00:00",
                "01/01/2024:24:00:00",
                "1/1/24",
                None,
            ],
        ),
    ],
)
def test_parsers_accept_valid_input_and_return_null_otherwise(
    spark, parse, accepted, refused
):
    expected = [*accepted.values(), *[None] * len(refused)]
    assert apply_column_function(spark, parse, [*accepted, *refused]) == expected


def test_words_splits_on_spaces_only(spark):
    assert apply_column_function(spark, words, [" a  b\tc ", "", None]) == [
        ["a", "b\tc"],
        [],
        None,
    ]


def test_is_finite_excludes_nan_and_infinity(spark):
    numbers = [0.0, -1e308, *map(float, ("nan", "inf", "-inf"))]
    assert apply_column_function(spark, is_finite, numbers, "double") == [
        True,
        True,
        False,
        False,
        False,
    ]
