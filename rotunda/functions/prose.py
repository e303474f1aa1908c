"""Extract biography fields from free text.

These heuristics are used to measure source coverage. Each field's patterns are tried in order,
and only the first match of each pattern is considered.
"""

from collections.abc import Sequence

from rotunda.expressions import literal
from rotunda.functions.dates import MONTH_NAMES
from rotunda.functions.places import first_gazetteer_match
from rotunda.functions.text import capture, capture_or_null, matches, trim

# Birth date phrases and the range of plausible birth years.
BIRTH_DATE_PATTERNS = (
    r"\(born\s+\w+\s+\d+,\s+\d{4}\)",
    r"[Bb]orn\s+\w+\s+\d+,\s+\d{4}",
    r"[Bb]orn\s*:?\s*\w+\s+\d+,\s+\d{4}",
    r"\(born\s+\d{4}\)",
    r"[Bb]orn\s+\d{4}",
)
BIRTH_YEAR_PATTERN = r"\b(19[3-9][0-9]|20[0-2][0-9])\b"

# Birthplace phrases.
BIRTHPLACE_PATTERNS = (
    r"[Bb]orn\s+\w+\s+\d+,\s+\d{4},?\s+in\s+([^,()\n]+,\s*[A-Z][a-z]+)",
    r"[Bb]orn\s+\w+\s+\d+,\s+\d{4},?\s+in\s+([^,()\n]+)",
    r"[Bb]orn\s+in\s+([^,()\n]+,\s*[A-Z][a-z]+)",
    r"[Bb]orn\s+in\s+([^,()\n]+)",
    r"[Bb]irthplace\s*:?\s*([^\n]+)",
)

# Infobox labels for religion and gender.
RELIGION_PATTERNS = (
    r"[Rr]eligion\s*:?\s*([^\n]{3,80}?)(?:\n|Personal|Political|Education|Profession|Contact)",
    r"[Rr]eligion\s*:?\s*([^\n]{3,80})",
    r"[Rr]eligious\s+[Vv]iews?\s*:?\s*([^\n]{3,80})",
)
GENDER_PATTERN = r"[Gg]ender\s*:?\s*(Male|Female|male|female)"

# Articles introduce their subject first. Later names and pronouns often refer to other people, so
# the subject and pronoun checks only scan a prefix of the text.
SUBJECT_SPAN = 2000
PRONOUN_SPAN = 3000
MIN_PRONOUNS = 3


def _unicode(pattern: str) -> str:
    return f"(?U){pattern}"


def _trimmed_captures(text: str, patterns: Sequence[str]) -> str:
    return f"array({', '.join(trim(capture(text, _unicode(pattern))) for pattern in patterns)})"


def birth_year(text: str) -> str:
    """Extract the first year between 1930 and 2029 found in a birth date phrase."""
    phrases = ", ".join(
        capture(text, _unicode(pattern), 0) for pattern in BIRTH_DATE_PATTERNS
    )
    joined_phrases = f"concat_ws(' ', {phrases})"
    return f"int({capture_or_null(joined_phrases, _unicode(BIRTH_YEAR_PATTERN))})"


def birthplace(text: str) -> str:
    """Extract the US state from a birthplace phrase, falling back to the captured text if it is 4 to 59 characters.

    Captures that start with a month name are treated as dates and skipped.
    """
    is_date = matches("place", f"^(?:{'|'.join(MONTH_NAMES)})")
    candidates = f"filter({_trimmed_captures(text, BIRTHPLACE_PATTERNS)}, place -> length(place) > 3 AND NOT {is_date})"
    resolved = f"coalesce({first_gazetteer_match('place')}, IF(length(place) < 60, place, NULL))"
    return f"get(array_compact(transform({candidates}, place -> {resolved})), 0)"


def gender(text: str) -> str:
    """Extract ``Male`` or ``Female`` from a label, falling back to the most frequent pronouns in the opening text."""
    male_count, female_count = (
        f"regexp_count(left({text}, {PRONOUN_SPAN}), {literal(pattern)})"
        for pattern in (r"(?iU)\b(?:he|his|him)\b", r"(?iU)\b(?:she|her|hers)\b")
    )
    inferred_gender = f"""CASE
        WHEN {male_count} >= greatest({female_count} + 1, {MIN_PRONOUNS}) THEN 'Male'
        WHEN {female_count} >= greatest({male_count} + 1, {MIN_PRONOUNS}) THEN 'Female' END"""
    return f"coalesce(initcap({capture_or_null(text, _unicode(GENDER_PATTERN))}), {inferred_gender})"


def religion(text: str) -> str:
    """Extract the first value of 3 to 79 characters that follows a religion label."""
    return f"get(filter({_trimmed_captures(text, RELIGION_PATTERNS)}, faith -> length(faith) BETWEEN 3 AND 79), 0)"


def opening(text: str) -> str:
    """Return the lowercased article prefix in which the subject's name must appear."""
    return f"lower(left({text}, {SUBJECT_SPAN}))"


def mentions_subject(page_opening: str, surname: str) -> str:
    """Check whether an article's :func:`opening` contains the surname. Return false if either is missing."""
    return f"coalesce({surname} != '' AND contains({page_opening}, lower({surname})), false)"
