"""Test column expressions on hand-picked and generated values."""

import re
import sys
from datetime import datetime

import pytest
from hypothesis import given, strategies
from hypothesis import settings as hypothesis_settings
from pyspark.sql import functions as F

from reelworks.functions import columns, numbers, text, times
from reelworks.operators.cleaning import cast_columns
from tests.support import assert_same_rows, collect_rows, settings

NAN, INF = float("nan"), float("inf")

# Each case is (input string, expected integer, expected double).
NUMBER_PARSING_CASES = [
    ("1994", 1994, 1994.0),
    ("1994.0", 1994, 1994.0),
    ("1994.7", 1994, 1994.7),
    ("-1.9", -1, -1.9),
    (" 12 ", 12, 12.0),
    ("\t12\n", 12, 12.0),
    ("\x0012\x1f", 12, 12.0),
    ("+7", 7, 7.0),
    ("0000000000007", 7, 7.0),
    (".5", 0, 0.5),
    ("-.5", 0, -0.5),
    ("5.", 5, 5.0),
    (".", 0, None),
    ("0.99999999999999999999", 0, 1.0),
    ("1e3", None, 1000.0),
    ("2147483647.9", 2147483647, 2147483647.9),
    ("-2147483648", -2147483648, -2147483648.0),
    ("2147483648", None, 2147483648.0),
    ("NaN", None, NAN),
    ("nAn", None, NAN),
    ("+inf", None, INF),
    ("-INFINITY", None, -INF),
    ("1.5d", None, 1.5),
    ("0.1F", None, 0.1),
    *[
        (invalid, None, None)
        for invalid in (
            None,
            "",
            " ",
            "-",
            "abc",
            "1,234",
            "1_000",
            "0x10",
            "1.2.3",
            "1 2",
            "- 1",
        )
    ],
    *[
        (invalid, None, None)
        for invalid in ("１９９４", "1994年", "12\x7f", "\xa012", "12\x85")
    ],
]


def evaluate(spark, expression, values, data_type="STRING") -> list:
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(expression(F.col("value"))).collect()]


def parse_numbers(spark, texts: list, ansi: str) -> list[tuple]:
    df = spark.createDataFrame(
        [(value,) * 3 for value in texts], "text STRING, whole STRING, real STRING"
    )
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        return collect_rows(cast_columns(df, {"whole": "int", "real": "double"}))


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_number_parsing_is_lenient(spark, ansi):
    actual = parse_numbers(spark, [case[0] for case in NUMBER_PARSING_CASES], ansi)
    assert_same_rows(actual, NUMBER_PARSING_CASES, ordered=True, tolerance=0)


@hypothesis_settings(max_examples=10, deadline=None, database=None)
@given(
    strategies.lists(
        strategies.text("0129+-. e,\t\x00\x7f\x85\xa0９", max_size=12),
        min_size=50,
        max_size=200,
    )
)
def test_number_parsing_matches_across_ansi_modes(spark, texts):
    assert parse_numbers(spark, texts, "true") == parse_numbers(spark, texts, "false")


def test_integer_parsing_matches_across_ansi_modes_with_unicode_characters(spark):
    texts = [
        template.format(chr(code))
        for code in range(0x3100)
        for template in ("{}1", "1{}", "1{}1", "1.{}", "-{}", "{}")
    ]
    ansi_values, non_ansi_values = [
        [int_value for _, int_value, _ in parse_numbers(spark, texts, ansi)]
        for ansi in ("true", "false")
    ]
    assert ansi_values == non_ansi_values


def test_rounds_half_away_from_zero_despite_floating_point_error(spark):
    values = [1.005, 1.0049999999999997, -2.675, 7.4449, 1e300, INF, None]
    actual = evaluate(
        spark, lambda value: numbers.round_half_up(value, 2), values, "DOUBLE"
    )
    assert actual == [1.01, 1.01, -2.68, 7.44, 1e300, INF, None]


def test_bucket_rounds_down(spark):
    values = [1999, 1990, 0, -5, -2147483648, None]
    assert evaluate(spark, numbers.bucket, values, "INT") == [
        1990,
        1990,
        0,
        -10,
        -2147483650,
        None,
    ]


def test_word_splitting_matches_python_str_split(spark):
    characters = [
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code <= 0xDFFF
    ]
    line = "x".join(characters)
    assert evaluate(spark, text.words, [line, "", " \t", None]) == [
        line.split(),
        [],
        [],
        None,
    ]


def test_strip_and_lower_case(spark):
    values = ["\xa0 İSTANBUL ΟΔΟΣ\n", "a\nb", " ", "😀 "]
    actual = evaluate(
        spark, lambda value: text.lower_case(text.strip_whitespace(value)), values
    )
    assert actual == [value.strip().lower() for value in values]


def test_terms_splits_chinese_text_into_bigrams(spark):
    assert evaluate(spark, text.terms, ["Red,red 电影院fox9。甲", ""]) == [
        ["red", "电影", "影院", "fox9"],
        [],
    ]


def test_parses_delimited_lists(spark):
    values = ["A//A/ B/", "", None]
    assert evaluate(spark, text.tokens, values) == [
        ["A", "", "A", " B", ""],
        [""],
        None,
    ]
    assert evaluate(spark, text.filled_tokens, values) == [["A", "A", " B"], [], None]
    assert evaluate(spark, text.labels, values) == [["A", " B"], [], None]
    assert evaluate(spark, text.leading_token, values) == ["A", "", None]
    with_totals = evaluate(
        spark, lambda value: text.append_total_key(text.labels(value)), values
    )
    assert with_totals == [["A", " B", None], [None], [None]]


@pytest.mark.parametrize("separator", ["|", ".", ", ", "\\"])
def test_separator_is_not_treated_as_regex(spark, separator):
    assert evaluate(
        spark, lambda value: text.tokens(value, separator), [f"ab{separator}c"]
    ) == [["ab", "c"]]


def test_is_missing_detects_null_and_nan(spark):
    double_results = evaluate(
        spark,
        lambda value: columns.is_missing(value, "double"),
        [0.0, NAN, None],
        "DOUBLE",
    )
    string_results = evaluate(
        spark, lambda value: columns.is_missing(value, "string"), ["", "NaN", None]
    )
    assert (double_results, string_results) == (
        [False, True, True],
        [False, False, True],
    )


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Kathmandu"])
def test_timestamp_ntz_functions_ignore_session_time_zone(spark, zone):
    timestamps = [
        datetime(2025, 3, 9, 2, 30, 59, 999999),
        datetime(1969, 12, 31, 23, 59, 1),
    ]
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        formatted = evaluate(spark, times.clock_text, timestamps, "TIMESTAMP_NTZ")
        minutes = evaluate(spark, times.start_of_minute, timestamps, "TIMESTAMP_NTZ")
    assert formatted == [
        re.sub(r"\..*", "", str(timestamp)) for timestamp in timestamps
    ]
    assert minutes == [
        timestamp.replace(second=0, microsecond=0) for timestamp in timestamps
    ]
