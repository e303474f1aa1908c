"""Normalize person and organization names for search and matching."""

from rotunda.functions.text import empty_to_null, matches, substitute

# Name parts that vary between sources: nicknames in straight or curly quotes, and initials.
_NICKNAME = '["“”][^"“”]*["“”]'
_INITIAL = r"(?U)\b[A-Z]\.\s*"

_LAST_COMMA_FIRST = r"^([^,]*+),([^,]*+)\z"

# Fast path: most names are plain, single-spaced words and only need uppercasing.
_PLAIN_WORDS = r"^[\w'&-]++(?: [\w'&-]++)*+\z"


def clean_name(name: str) -> str:
    """The name without nicknames and initials: ``Robin Q. "Bo" Sample`` gives ``Robin Sample``."""
    stripped = substitute(substitute(name, _NICKNAME, ""), _INITIAL, "")
    single_spaced = substitute(stripped, r"(?U)\s+", " ")
    return f"trim({single_spaced})"


def name_key(name: str) -> str:
    """A key under which ``Sample, Robin Q.`` and ``robin sample`` meet; null if nothing is left."""
    cleaned = clean_name(substitute(f"upper({name})", _LAST_COMMA_FIRST, "$2 $1"))
    return empty_to_null(f"IF({matches(name, _PLAIN_WORDS)}, upper({name}), {cleaned})")


def surname(name: str) -> str:
    """Return the last word of the cleaned name, or an empty string if there is none."""
    return f"substring_index({clean_name(name)}, ' ', -1)"
