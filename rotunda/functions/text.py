"""String cleaning helpers. Whitespace means Unicode whitespace, including non-breaking spaces."""

from collections.abc import Mapping

from rotunda.expressions import literal, sql_literals

_TRIM_PATTERN = r"(?Us)^\s*+(.*\S)"

# Content ends at the last character that is neither whitespace nor a separator, or at a separator followed
# by whitespace and more separators. Backtracking from the end does all three clean_cell steps in one pass.
_CELL_CONTENT = r"(?Us)^\s*+(.*(?:[^\s,;:]|[,;:](?=\s+[,;:])))"


def capture(text: str, pattern: str, group: int = 1) -> str:
    """Return a capture group from the first match of ``pattern``, or an empty string if there is no match."""
    return f"regexp_extract({text}, {literal(pattern)}, {group})"


def capture_or_null(text: str, pattern: str, group: int = 1) -> str:
    """Return a capture group from the first match of ``pattern``, or null if there is no match."""
    return empty_to_null(capture(text, pattern, group))


def matches(text: str, pattern: str) -> str:
    """Check whether ``pattern`` matches anywhere in the text."""
    return f"({text} RLIKE {literal(pattern)})"


def substitute(text: str, pattern: str, replacement: str) -> str:
    """Replace every match of ``pattern`` with ``replacement``."""
    return f"regexp_replace({text}, {literal(pattern)}, {literal(replacement)})"


def empty_to_null(text: str) -> str:
    """Convert empty strings to null."""
    return f"nullif({text}, '')"


def placeholder_to_null(text: str) -> str:
    """Convert the paginated service's missing-value placeholders (``''`` and ``' '``) to null, without trimming."""
    return f"CASE WHEN {text} NOT IN ('', ' ') THEN {text} END"


def trim(text: str) -> str:
    """Strip leading and trailing whitespace. Spark's built-in ``trim`` only removes ASCII spaces."""
    return capture(text, _TRIM_PATTERN)


def trim_to_null(text: str) -> str:
    """Trim the text, returning null if the result is empty."""
    return empty_to_null(trim(text))


def clean_cell(text: str) -> str:
    """Trim, strip one trailing sequence of commas, semicolons and colons, and trim again.

    Not idempotent, so apply it only once: ``'a, ;'`` becomes ``'a,'``, which a second pass would shorten.
    """
    return capture(text, _CELL_CONTENT)


def decode(text: str, mapping: Mapping[str, str]) -> str:
    """Look up the text in ``mapping`` by exact match, returning null for unmapped values."""
    entries = sql_literals(part for entry in mapping.items() for part in entry)
    return f"try_element_at(map({entries}), {text})"


def recode(text: str, mapping: Mapping[str, str]) -> str:
    """Like :func:`decode`, but leave unmapped values unchanged."""
    return f"coalesce({decode(text, mapping)}, {text})"


def parse_yes_no(text: str) -> str:
    """Parse yes/no as a boolean, ignoring case. Return null for anything else, including ``y`` and ``true``."""
    return f"try_element_at(map('yes', true, 'no', false), lower({trim(text)}))"
