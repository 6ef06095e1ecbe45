"""Column expressions shared by the scoring and audience jobs."""

from airtime.functions.dates import (
    iso_monday,
    monday_of,
    scoring_window,
    timestamp_ntz_literal,
    week_start_date,
)
from airtime.functions.numbers import round_half_up
from airtime.functions.text import (
    capwords,
    capwords_py,
    collapse_spaces,
    normalise_attribute,
    normalise_attribute_py,
    normalise_request,
    normalise_request_py,
    title_case,
    title_case_py,
)

__all__ = [
    "capwords",
    "capwords_py",
    "collapse_spaces",
    "iso_monday",
    "monday_of",
    "normalise_attribute",
    "normalise_attribute_py",
    "normalise_request",
    "normalise_request_py",
    "round_half_up",
    "scoring_window",
    "timestamp_ntz_literal",
    "title_case",
    "title_case_py",
    "week_start_date",
]
