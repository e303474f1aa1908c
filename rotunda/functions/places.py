"""Normalize states, cities and ZIP codes. Inputs must already be cleaned.

Data entry differed between the archive and the live source, so each has its own state and ZIP
rules, which intentionally produce different results.
"""

from collections.abc import Sequence

from rotunda.expressions import sql_literals
from rotunda.functions.text import capture_or_null, empty_to_null, recode, substitute

HOME_STATE = "ID"

# The 50 US states in alphabetical order.
STATE_NAMES = (
    "Alabama",
    "Alaska",
    "Arizona",
    "Arkansas",
    "California",
    "Colorado",
    "Connecticut",
    "Delaware",
    "Florida",
    "Georgia",
    "Hawaii",
    "Idaho",
    "Illinois",
    "Indiana",
    "Iowa",
    "Kansas",
    "Kentucky",
    "Louisiana",
    "Maine",
    "Maryland",
    "Massachusetts",
    "Michigan",
    "Minnesota",
    "Mississippi",
    "Missouri",
    "Montana",
    "Nebraska",
    "Nevada",
    "New Hampshire",
    "New Jersey",
    "New Mexico",
    "New York",
    "North Carolina",
    "North Dakota",
    "Ohio",
    "Oklahoma",
    "Oregon",
    "Pennsylvania",
    "Rhode Island",
    "South Carolina",
    "South Dakota",
    "Tennessee",
    "Texas",
    "Utah",
    "Vermont",
    "Virginia",
    "Washington",
    "West Virginia",
    "Wisconsin",
    "Wyoming",
)

# USPS abbreviations for the 50 states, followed by DC, the territories and military mail.
POSTAL_CODES = (
    "AL",
    "AK",
    "AZ",
    "AR",
    "CA",
    "CO",
    "CT",
    "DE",
    "FL",
    "GA",
    "HI",
    "ID",
    "IL",
    "IN",
    "IA",
    "KS",
    "KY",
    "LA",
    "ME",
    "MD",
    "MA",
    "MI",
    "MN",
    "MS",
    "MO",
    "MT",
    "NE",
    "NV",
    "NH",
    "NJ",
    "NM",
    "NY",
    "NC",
    "ND",
    "OH",
    "OK",
    "OR",
    "PA",
    "RI",
    "SC",
    "SD",
    "TN",
    "TX",
    "UT",
    "VT",
    "VA",
    "WA",
    "WV",
    "WI",
    "WY",
    "DC",
    "AS",
    "GU",
    "MP",
    "PR",
    "VI",
    "AA",
    "AE",
    "AP",
)

# Corrections for known data entry errors in the two sources.
ARCHIVE_STATE_FIXES = {
    "8": "ID",
    "10": "ID",
    "11": "NY",
    "50": "ID",
    "55": "ID",
    "83": "ID",
}
ARCHIVE_CITY_FIXES = {
    "Spokane,": "Spokane",
    "Cranbury,": "Cranbury",
    "Milwaukee,": "Milwaukee",
}
LIVE_STATE_FIXES = {"MIS": "MS"}


def is_postal_code(state: str) -> str:
    """Check whether the value exactly matches a USPS abbreviation. Return false for null."""
    return f"coalesce({state} IN ({sql_literals(POSTAL_CODES)}), false)"


def live_state(state: str) -> str:
    """Uppercase the state and correct known errors. The result may not be a valid USPS abbreviation."""
    return empty_to_null(recode(f"upper({state})", LIVE_STATE_FIXES))


def archive_state(state: str) -> str:
    """Correct known errors, and uppercase the state only if that yields a USPS abbreviation."""
    upper = f"upper({state})"
    return f"IF({is_postal_code(upper)}, {upper}, {empty_to_null(recode(state, ARCHIVE_STATE_FIXES))})"


def archive_city(city: str) -> str:
    """Correct known errors in the city name."""
    return recode(city, ARCHIVE_CITY_FIXES)


def zip5(zip_code: str) -> str:
    """Return the five leading digits, or null if there are fewer."""
    return capture_or_null(zip_code, "^([0-9]{5})")


def _restore_leading_zero(zip_code: str) -> str:
    return substitute(zip_code, r"^[0-9]{4}\z", "0$0")


def live_zip(zip_code: str) -> str:
    """Unwrap formulas like ``="2134"`` and restore a missing leading zero. ZIP+4 and invalid values are preserved."""
    unwrapped = substitute(zip_code, r'(?s)^="?(\d{4,10}(-\d{4})?).*', "$1")
    return empty_to_null(_restore_leading_zero(unwrapped))


def archive_zip(zip_code: str) -> str:
    """Normalize values like ``2134.0`` and ``83702-1234`` to five digits. Masked values like ``*0123`` become null."""
    return zip5(_restore_leading_zero(f"substring_index({zip_code}, '.', 1)"))


def first_gazetteer_match(location: str, gazetteer: Sequence[str] = STATE_NAMES) -> str:
    """Return the first ``gazetteer`` entry that is a case-insensitive substring of the location.

    Entries are checked in list order, so ``West Virginia`` resolves to ``Virginia``.
    """
    return f"get(filter(array({sql_literals(gazetteer)}), entry -> contains(lower({location}), lower(entry))), 0)"
