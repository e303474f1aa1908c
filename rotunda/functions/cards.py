"""Extract fields from the ordered text lines of a member card."""

from rotunda.functions.text import capture_or_null, matches, trim_to_null

# Rules for detecting contact lines and excluding other lines as occupation candidates.
_CONTACT_PATTERN = r"(?i)\(\d{3}\)|home|statehouse|fax"
_NON_OCCUPATION_PATTERN = r"(?i)committees|subscribe|view|session only|\d{3}-\d{4}"
_OCCUPATION_LENGTH_LIMIT = 150


def _first_matching_line(lines: str, pattern: str) -> str:
    return f"get(filter({lines}, line -> {matches('line', pattern)}), 0)"


def _first_number(line: str, data_type: str) -> str:
    return f"try_cast({capture_or_null(line, '([0-9]+)')} AS {data_type})"


def district_number(lines: str) -> str:
    """Extract the first number from the first line that starts with ``District``."""
    return _first_number(_first_matching_line(lines, "^District"), "bigint")


def total_terms(lines: str) -> str:
    """Extract the first number from the first line with a term count, even if that number is not the count."""
    return _first_number(_first_matching_line(lines, r"(?iU)[0-9]\s*term"), "int")


def seat(lines: str) -> str:
    """Extract ``A`` or ``B`` from the first line that mentions a seat; later lines are ignored."""
    return capture_or_null(_first_matching_line(lines, "Seat"), r"(?U)Seat\s([AB])")


def occupation(lines: str) -> str:
    """Return the first short line after the first contact line, skipping contacts, links and headings."""
    is_contact = matches("line", _CONTACT_PATTERN)
    first_contact_pos = f"int(nullif(array_position(transform({lines}, line -> {is_contact}), true), 0))"
    is_candidate = f"NOT {is_contact} AND NOT {matches('line', _NON_OCCUPATION_PATTERN)} AND length(line) < {_OCCUPATION_LENGTH_LIMIT}"
    return f"get(filter(slice({lines}, {first_contact_pos}, size({lines})), line -> {is_candidate}), 0)"


def extract_biography(table_text: str, email: str) -> str:
    """Return the biography table's text with the first occurrence of the member's email address removed."""
    email_pattern = rf"concat(r'(?ius)^(.*?)\Q', {email}, r'\E')"
    return trim_to_null(f"regexp_replace({table_text}, {email_pattern}, '$1')")
