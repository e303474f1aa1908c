"""Step-by-step DuckDB SQL implementations of the column-level rules, independent of the Spark versions."""

from rotunda.functions.places import POSTAL_CODES

SPACE = r"[\s\x0B\x{85}\pZ]"


def trim(text: str) -> str:
    """Strip leading and trailing Unicode whitespace."""
    return f"regexp_replace({text}, '^{SPACE}+|{SPACE}+$', '', 'g')"


def clean_text(text: str) -> str:
    """Trim, strip trailing separators, and trim again."""
    return trim(f"rtrim({trim(text)}, ',;:')")


def parse_integer(text: str, data_type: str = "INTEGER") -> str:
    """Parse a signed integer string as ``data_type``."""
    return f"TRY_CAST(regexp_extract({trim(text)}, '^[+-]?[0-9]+$') AS {data_type})"


def parse_decimal(text: str, data_type: str) -> str:
    """Parse a decimal string as ``data_type``."""
    return rf"TRY_CAST(regexp_extract({trim(text)}, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS {data_type})"


def parse_money(text: str) -> str:
    """Parse a dollar amount to two decimal places."""
    return parse_decimal(f"regexp_replace({text}, '[$,]', '', 'g')", "DECIMAL(18,2)")


def total(amount: str, condition: str = "true") -> str:
    """Return the sum of ``amount`` over rows matching ``condition``, or 0 if there are none."""
    return f"coalesce(sum({amount}) FILTER ({condition}), 0)::DECIMAL(28,2)"


def date(text: str) -> str:
    """Parse a date in any of the supported formats."""
    return rf"""list_transform([{trim(text)}], lambda t: CASE
        WHEN contains(t, '0000') THEN NULL
        WHEN t SIMILAR TO '\d{{4}}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?'
            THEN try_strptime(t[:10], '%Y-%m-%d')
        WHEN t SIMILAR TO '\d\d?/\d\d?/\d{{4}}' THEN try_strptime(t, '%m/%d/%Y')
        WHEN t SIMILAR TO '\d\d?/\d\d?/\d\d' THEN try_strptime(t, '%m/%d/%y')
        WHEN t SIMILAR TO '[A-Za-z]+ \d\d?, \d{{4}}' THEN try_strptime(t, '%B %d, %Y')
        END::DATE)[1]"""


def zip5(text: str) -> str:
    """Extract the five leading digits."""
    return rf"nullif(regexp_extract({text}, '^\d{{5}}'), '')"


def clean_name(name: str) -> str:
    """Remove nicknames, initials and extra whitespace."""
    without_nicknames = f"""regexp_replace({name}, '["“”][^"“”]*["“”]', '', 'g')"""
    without_initials = rf"regexp_replace({without_nicknames}, '(^|[^\pL\pM\pN_])([A-Z]\.{SPACE}*)+', '\1', 'g')"
    return f"trim(regexp_replace({without_initials}, '{SPACE}+', ' ', 'g'))"


def name_key(name: str) -> str:
    """Build a normalized join key from a name."""
    parts = f"string_split(upper({name}), ',')"
    reordered = f"CASE WHEN len({parts}) = 2 THEN {parts}[2] || ' ' || {parts}[1] ELSE upper({name}) END"
    return f"nullif({clean_name(reordered)}, '')"


def _pad_zip(text: str) -> str:
    return rf"CASE WHEN {text} SIMILAR TO '\d{{4}}' THEN '0' || {text} ELSE {text} END"


def clean_live_zip(zip_code: str) -> str:
    """Normalize a ZIP code from the live source."""
    return _pad_zip(
        rf"""coalesce(nullif(regexp_extract({zip_code}, '^="?(\d{{4,10}}(-\d{{4}})?)', 1), ''), nullif({zip_code}, ''))"""
    )


def clean_archive_zip(zip_code: str) -> str:
    """Normalize a ZIP code from the archive."""
    return zip5(_pad_zip(f"split_part({zip_code}, '.', 1)"))


def is_postal(state: str) -> str:
    """Check whether the value is a USPS state abbreviation."""
    return f"coalesce({state} IN {POSTAL_CODES}, false)"


def clean_live_state(state: str) -> str:
    """Normalize a state from the live source."""
    return f"CASE upper({state}) WHEN 'MIS' THEN 'MS' WHEN '' THEN NULL ELSE upper({state}) END"


def clean_archive_state(state: str) -> str:
    """Normalize a state from the archive."""
    return f"""CASE WHEN {state} IN ('8', '10', '50', '55', '83') THEN 'ID' WHEN {state} = '11' THEN 'NY'
        WHEN {is_postal(f"upper({state})")} THEN upper({state}) ELSE nullif({state}, '') END"""
