"""Parse amounts and integers, and sum monetary values, using exact arithmetic."""

from rotunda.functions.text import capture, capture_or_null

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(28,2)"

_INTEGER = r"(?U)^\s*+([+-]?[0-9]++)\s*\z"

_ZERO = r"(?:0++\.?+0*+|\.0++)(?=[eE])"
_MANTISSA = r"(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)"
# An exponent of ten times the mantissa's length already yields zero or overflows. Further digits
# cannot change the result and are dropped, since rescaling by a billion places would stall the task.
_SCALED = "|".join(
    rf"[0-9.]{{1,{10**digits}}}+(?![0-9.])(?:[eE][+-]?0*[0-9]{{1,{digits + 2}}})?"
    for digits in range(2, 10)
)
_DECIMAL = rf"(?U)^\s*+(?=[+-]?{_MANTISSA}(?:[eE][+-]?[0-9]++)?\s*\z)([+-]?(?:{_ZERO}|{_SCALED}))"


def parse_money(text: str) -> str:
    """Parse an amount such as ``-$1,234.505`` to two decimal places, rounding half away from zero.

    Return null for parentheses, words and values with more than 16 digits before the decimal point.
    """
    numeric_text = f"replace(replace({text}, '$'), ',')"
    return f"try_cast({capture(numeric_text, _DECIMAL)} AS {MONEY})"


def parse_integer(text: str, kind: str = "int") -> str:
    """Parse a signed integer as the SQL type ``kind``. Return null for decimals like ``12.0`` and on overflow."""
    return f"try_cast({capture_or_null(text, _INTEGER)} AS {kind})"


def parse_truncated(text: str) -> str:
    """Parse a decimal and truncate it to an int, since spreadsheets store years like ``2012.0``."""
    return f"try_cast(try_cast({capture_or_null(text, _DECIMAL)} AS decimal(38,27)) AS int)"


def money_sum(amount: str, condition: str = "true") -> str:
    """Return the exact sum of ``amount`` over rows matching ``condition``, or 0 if there are none."""
    return f"CAST(coalesce(sum(IF({condition}, {amount}, NULL)), 0) AS {MONEY_TOTAL})"


def safe_ratio(numerator: str, denominator: str) -> str:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is not positive."""
    return f"IF({denominator} > 0, double({numerator}) / double({denominator}), NULL)"
