"""Parse dates and timestamps, and derive election years."""

from rotunda.expressions import literal
from rotunda.functions.text import capture, matches, substitute

MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)

_YEAR = "(?!0000)[0-9]{4}"
_ISO_DAY = _YEAR + "-[0-9]{2}-[0-9]{2}"
_TIME_OF_DAY = "[ T](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_MONTH_AND_DAY = "([0-9]{1,2})/([0-9]{1,2})/"

# Month/day/year patterns and their year-month-day replacements. Years 69 to 99 map to the 1900s.
_SLASH_DATE_FORMATS = {
    f"{_MONTH_AND_DAY}({_YEAR})": "$3-$1-$2",
    f"{_MONTH_AND_DAY}([0-5][0-9]|6[0-8])": "20$3-$1-$2",
    f"{_MONTH_AND_DAY}(69|[7-9][0-9])": "19$3-$1-$2",
}


def _anchor_pattern(pattern: str) -> str:
    return rf"(?U)^\s*+{pattern}\s*\z"


def parse_date(text: str) -> str:
    """Parse a date like ``2024-03-04`` (with an optional time), ``3/4/2024``, ``3/4/24`` or ``March 4, 2024``.

    Return null for other formats and for invalid calendar dates.
    """
    iso_pattern = _anchor_pattern(f"({_ISO_DAY})(?:{_TIME_OF_DAY})?")
    long_pattern = _anchor_pattern(f"([A-Za-z]+) ([0-9]{{1,2}}), ({_YEAR})")
    month = f"find_in_set(lower({capture(text, long_pattern, 1)}), {literal(','.join(MONTH_NAMES).lower())})"
    date_exprs = {
        iso_pattern: capture(text, iso_pattern),
        **{
            _anchor_pattern(fmt): substitute(text, _anchor_pattern(fmt), repl)
            for fmt, repl in _SLASH_DATE_FORMATS.items()
        },
        long_pattern: f"concat_ws('-', {capture(text, long_pattern, 3)}, string({month}), {capture(text, long_pattern, 2)})",
    }
    when_clauses = " ".join(
        f"WHEN {matches(text, pattern)} THEN {expr}"
        for pattern, expr in date_exprs.items()
    )
    return f"try_cast(CASE {when_clauses} END AS date)"


def parse_timestamp(text: str) -> str:
    """Parse an ISO date with optional time and fractional seconds. A trailing ``Z`` causes no time zone conversion."""
    timestamp_text = capture(
        text, rf"^({_ISO_DAY}(?:{_TIME_OF_DAY}(?:\.[0-9]+)?)?)Z?\z"
    )
    return f"try_cast({timestamp_text} AS timestamp_ntz)"


def election_year(year: str) -> str:
    """Round ``year`` up to an election year; elections are held in even years."""
    return f"try_add({year}, pmod({year}, 2))"
