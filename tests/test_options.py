"""Tests for option parsing and validation, which run before any data is processed."""

from datetime import datetime

import pytest

from tallyhouse import OptionError, RunOptions


def test_date_only_bound_parses_as_midnight():
    options = RunOptions(date_from="2025-06-15", date_to="2025-07-15 23:59")
    assert options.earliest == datetime(2025, 6, 15)
    assert options.latest == datetime(2025, 7, 15, 23, 59)


def test_bounds_accept_seconds_with_space_or_t_separator():
    options = RunOptions(date_from="2025-06-15T00:00:01", date_to="2025-07-15 23:59:59")
    assert options.earliest == datetime(2025, 6, 15, 0, 0, 1)
    assert options.latest == datetime(2025, 7, 15, 23, 59, 59)


def test_empty_strings_are_treated_as_unset():
    options = RunOptions("", "", "")
    assert (options.earliest, options.latest, options.offhours_span) == (
        None,
        None,
        None,
    )


@pytest.mark.parametrize(
    ("text", "span"),
    [
        ("21:00-09:00", (1260, 540)),
        ("0:5-5:45", (5, 345)),
        ("18:00-24:00", (1080, 1440)),
    ],
)
def test_offhours_parse_to_minutes_since_midnight(text, span):
    assert RunOptions(offhours=text).offhours_span == span


@pytest.mark.parametrize(
    ("name", "text"),
    [
        ("date_from", "2025-02-30"),
        ("date_from", "2025-6-1"),
        ("date_from", "2025-06-01T10:00:60"),
        ("date_from", "2025-06-01T10:00:00Z"),
        ("date_to", "2025-06-01 24:00"),
        ("date_to", "2025-06-01 10:60"),
        ("date_to", "2025-06-01\n"),
        ("date_to", "last week"),
        ("offhours", "22:00"),
        ("offhours", "22:60-06:00"),
        ("offhours", "22:00-24:01"),
        ("offhours", " 22:00-06:00"),
    ],
)
def test_malformed_option_raises_error_with_option_name(name, text):
    with pytest.raises(OptionError, match=name):
        RunOptions(**{name: text})
