"""Tests for column expressions against hand-computed expected values."""

import hashlib
import math
from decimal import Decimal

import pytest
from pyspark.sql.functions import sort_array
from pyspark.sql.types import DoubleType, IntegerType, TimestampNTZType

from cartlens.functions import dates, geo, labels, money, parsing, text
from tests.support import at, day


def assert_expression_results(spark, schema, expression, cases):
    """Assert that `expression` maps each key of `cases` to its value. Tuples are multi-column rows."""
    rows = [inputs if isinstance(inputs, tuple) else (inputs,) for inputs in cases]
    results = [
        row[0]
        for row in spark.createDataFrame(rows, schema).select(expression).collect()
    ]
    assert dict(zip(cases, results)) == cases


def test_sales_week_maps_saturday_to_preceding_friday(spark):
    cases = {
        at("2018-03-30 23:59:59"): day("2018-03-30"),
        at("2018-03-31 23:59:59"): day("2018-03-30"),
        at("2018-04-01 00:00:00"): day("2018-04-06"),
        None: None,
    }
    assert_expression_results(spark, "t timestamp_ntz", dates.sales_week("t"), cases)


def test_delivery_and_delay_use_calendar_days(spark):
    cases = {
        (at("2018-01-01 23:00"), at("2018-01-02 01:00")): 1,
        (at("2018-01-02 01:00"), at("2018-01-02 23:00")): 0,
        (at("2018-01-02 01:00"), at("2018-01-01 23:00")): -1,
        (at("2018-01-02 01:00"), None): None,
    }
    for date_diff in (dates.delivery_days, dates.delay_days):
        assert_expression_results(
            spark, "a timestamp_ntz, b timestamp_ntz", date_diff("a", "b"), cases
        )


def test_elapsed_time_ignores_daylight_saving(spark):
    cases = {
        (at("2017-10-14 23:00:00"), at("2017-10-15 02:00:00.250")): Decimal("10800.25")
    }
    assert_expression_results(
        spark,
        "a timestamp_ntz, b timestamp_ntz",
        dates.elapsed_seconds("a", "b"),
        cases,
    )


def test_to_cents_avoids_floating_point_error(spark):
    cases = {0.29: 29, 1.15: 115, -4.35: -435, 0.1 + 0.2: 30, None: None}
    assert_expression_results(spark, "amount double", money.to_cents("amount"), cases)


def test_quotient_rounds_half_away_from_zero(spark):
    cases = {
        (5, 2): 3,
        (-5, 2): -3,
        (7, 3): 2,
        (-1, 3): 0,
        (201, 2): 101,
        (None, 0): None,
    }
    assert_expression_results(
        spark, "total long, n long", money.rounded_quotient("total", "n"), cases
    )


def test_review_score_labels(spark):
    cases = {"1": "Very Dissatisfied", "3": "Neutral", "5": "Very Satisfied"}
    cases |= dict.fromkeys(["0", "9", "-1", "n/a", None], "no review")
    assert_expression_results(
        spark, "score string", labels.label_review_score("score"), cases
    )


def test_delivery_delay_buckets(spark):
    cases = {
        **dict.fromkeys([-1, 0], "ahead of time delivery"),
        **dict.fromkeys([1, 7], "delay 1-6 days"),
        **dict.fromkeys([8, None], "delay >= 7 days"),
    }
    assert_expression_results(
        spark, "days int", labels.bucket_delivery_delay("days"), cases
    )


def test_state_codes(spark):
    cases = {"SP": "BR-SP", "": "BR-", "sp ": "BR-sp ", None: None}
    assert_expression_results(
        spark, "state string", labels.add_code_prefix("state"), cases
    )


def test_surrogate_key_distinguishes_null_from_empty_string(spark):
    cases = {
        (day("2018-03-04"), ""): hashlib.md5(b"2018-03-04-").hexdigest(),
        (day("2018-03-04"), None): hashlib.md5(b"2018-03-04-<null>").hexdigest(),
    }
    assert_expression_results(
        spark, "a date, b string", labels.surrogate_key("a", "b"), cases
    )


def test_parse_score_returns_integer_or_null(spark):
    cases = {
        " 4 ": 4,
        "04": 4,
        "+2": 2,
        "-1": -1,
        "\t5\n": 5,
        str(2**63 - 1): 2**63 - 1,
    }
    cases |= dict.fromkeys(
        ["", "n/a", "4.0", "4,5", "4 4", "٤", "4\x01", str(2**63), None]
    )
    assert_expression_results(
        spark, "score string", parsing.parse_score("score"), cases
    )


@pytest.mark.parametrize(
    ("data_type", "valid", "invalid"),
    [
        (
            IntegerType(),
            {"007": 7, "-3": -3},
            ["3x", "1.0", " 1", "1\n", "+1", str(2**31)],
        ),
        (
            DoubleType(),
            {"12.50": 12.5, "-4": -4.0},
            ["12,50", "1d", "1e3", "NaN", "-", "."],
        ),
        (
            TimestampNTZType(),
            {"2017-10-15 00:30:00": at("2017-10-15 00:30")},
            [
                "2018-02-30 00:00:00",
                "2018-01-01 24:00:00",
                "2018-01-01",
                "2018",
                "pending",
            ],
        ),
    ],
)
def test_parse_value_returns_null_for_invalid_formats(spark, data_type, valid, invalid):
    cases = valid | dict.fromkeys(invalid)
    assert_expression_results(
        spark, "field string", parsing.parse_value("field", data_type), cases
    )


def test_great_circle_distance(spark):
    quarter_circle_km = math.pi * geo.EARTH_RADIUS_KM / 2
    cases = {
        (0.0, 0.0, 0.0, 90.0): pytest.approx(quarter_circle_km),
        (12.3, -40.0, -12.3, 140.0): pytest.approx(2 * quarter_circle_km),
        (5.0, 5.0, 5.0, 5.0): 0.0,
        (None, 5.0, 5.0, 5.0): None,
    }
    schema = "a double, b double, c double, d double"
    assert_expression_results(spark, schema, geo.great_circle_km(*"abcd"), cases)


def test_distinct_terms_normalizes_text_and_splits_on_separators(spark):
    # The review comments below are synthetic test data.
    cases = {"Ótimo, ÓTIMO\nnão_1x📦": ["não", "x", "ótimo"], " ": [], None: None}
    assert_expression_results(
        spark, "message string", sort_array(text.distinct_terms("message")), cases
    )
