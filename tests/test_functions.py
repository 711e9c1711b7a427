"""Tests for the scalar SQL expression helpers."""

from datetime import datetime

import pytest

from keelwatch.functions import labels, text, times
from keelwatch.functions.sql import quote_identifier, text_literal
from keelwatch.schemas import TIMESTAMP_NTZ
from tests.helpers import make_df


@pytest.fixture
def check(spark):
    """Return a helper that asserts the result of an expression over ``x`` for each input value."""

    def check_cases(expression: str, x_type: str, cases: dict) -> None:
        input_df = make_df(spark, f"x {x_type}", [(value,) for value in cases])
        assert dict(input_df.selectExpr("x", expression).collect()) == cases

    return check_cases


def test_timestamps_render_with_six_fractional_digits_or_none(check):
    timestamps = [
        datetime(2026, 3, 8, 2, 30, 0, micros) for micros in (0, 1, 120_000, 999_999)
    ]
    cases = {None: None} | {timestamp: str(timestamp) for timestamp in timestamps}
    check(text.value_to_text("x", TIMESTAMP_NTZ), "timestamp_ntz", cases)


def test_is_non_blank_matches_python_for_all_whitespace(check):
    characters = [chr(code_point) for code_point in range(0x3100)]
    cases = {None: False, "": False, " x ": True} | {
        c: bool(c.strip()) for c in characters
    }
    check(text.is_non_blank("x"), "string", cases)


def test_strip_preserves_inner_whitespace(check):
    cases = {"\xa0a \tb\n\n": "a \tb", " ": "", "\x1c": "\x1c"}
    check(text.strip_white_space("x"), "string", cases)


def test_severity_tiers(check):
    cases = {None: None, 1: "low", 2: "low", 3: "medium", 4: "high", 99: "high"}
    check(labels.severity("x"), "long", cases)


def test_quantity_label_is_null_for_null_container_type(check):
    check(
        labels.quantity_label("2", "x"),
        "string",
        {"20DC": "2 X 20DC", "": "2 X ", None: None},
    )


def test_container_total_skips_items_without_a_quantity(check):
    cases = {
        None: 0,
        "2 X 20DC / 10 X 40HC": 12,
        "1234567890 X A / 007 X B": 7,
        " 1 X A / 2X": 0,
    }
    check(labels.sum_container_quantities("x"), "string", cases)


def test_hours_between_ignores_daylight_saving(check):
    start = times.time_literal(datetime(2026, 3, 7, 2, 30))
    cases = {datetime(2026, 3, 8, 2, 30): 24.0, datetime(2026, 3, 7): -2.5, None: None}
    check(times.hours_between(start, "x"), "timestamp_ntz", cases)


def test_next_report_time_includes_the_boundary_and_skips_weekends(check):
    friday = datetime(2026, 3, 6, 11, 30)
    monday = datetime(2026, 3, 9, 11, 30)
    cases = {
        datetime(2026, 3, 5, 12): friday,
        friday: friday,
        friday.replace(microsecond=1): monday,
        datetime(2026, 3, 8, 2, 30): monday,
    }
    check(times.next_report_time("x"), "timestamp_ntz", cases)


def test_parse_log_timestamp_requires_valid_date_in_exact_format(check):
    invalid_inputs = [
        "2026-03-08",
        "2026-02-30 00:00:00",
        "2026-03-08 02:30:00.12",
        "soon",
        None,
    ]
    cases = dict.fromkeys(invalid_inputs) | {
        "2026-03-08 02:30:00": datetime(2026, 3, 8, 2, 30)
    }
    check(times.parse_log_timestamp("x"), "string", cases)


def test_quoted_identifiers_and_literals_round_trip(spark):
    value, name = "it's \\ `fine`", "a.b `c`"
    assert (
        spark.sql(f"SELECT {text_literal(value)} AS {quote_identifier(name)}").first()[
            name
        ]
        == value
    )
