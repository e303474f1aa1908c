"""Per-legislature settings: URLs, email domain and legacy record filters."""

import json
import re
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass
from datetime import datetime
from decimal import Decimal


def _make_text_parser(pattern: str) -> Callable[[object], str]:
    def parse(value: object) -> str:
        if not (isinstance(value, str) and re.fullmatch(pattern, value)):
            raise ValueError(f"expected text of the form {pattern}")
        return value

    return parse


def _amount(value: object) -> Decimal:
    return Decimal(_make_text_parser(r"-?[0-9]{1,16}(\.[0-9]{1,2})?")(str(value)))


def _parse_year(value: object) -> int:
    return int(_make_text_parser("[0-9]{1,4}")(str(value)))


def _parse_timestamp(value: object) -> datetime:
    timestamp = datetime.fromisoformat(str(value))
    if timestamp.tzinfo:
        raise ValueError("expected a time without a zone")
    return timestamp


def _make_range_parser(
    parse_bound: Callable[[object], object],
) -> Callable[[object], tuple]:
    def parse(value: object) -> tuple:
        if not isinstance(value, (list, tuple)) or len(value) != 2:
            raise ValueError("expected a lower and an upper bound")
        low, high = map(parse_bound, value)
        if low > high:
            raise ValueError("the lower bound is above the upper one")
        return low, high

    return parse


_PARSERS = {
    "article_prefix": _make_text_parser(r"\S+"),
    "mail_domain": _make_text_parser(r"[\w-]+(\.[\w-]+)*"),
    "portrait_origin": _make_text_parser(r"https?://\S*[^\s/]"),
    "amounts": _make_range_parser(_amount),
    "election_years": _make_range_parser(_parse_year),
    "dates": _make_range_parser(_parse_timestamp),
}


@dataclass(frozen=True)
class Settings:
    """Settings for one site, validated on construction so that errors surface before any job writes."""

    # Substring that identifies an encyclopedia article URL.
    article_prefix: str = "en.encyclopedia.example/wiki/"
    # Domain that follows ``@house.`` or ``@senate.`` in a member's email address.
    mail_domain: str = "legis.example"
    # Base URL prepended to portrait paths.
    portrait_origin: str = "https://legis.example"
    # Filters for loading legacy donations. Amount and year ranges are inclusive; dates exclude the upper bound.
    amounts: tuple[Decimal, Decimal] = (Decimal(1), Decimal(1_000_000))
    election_years: tuple[int, int] = (2019, 2026)
    dates: tuple[datetime, datetime] = (
        datetime(2020, 1, 1, 7),
        datetime(2027, 1, 1, 7),
    )

    def __post_init__(self):
        for name, parse in _PARSERS.items():
            try:
                object.__setattr__(self, name, parse(getattr(self, name)))
            except ValueError as error:
                raise ValueError(f"Malformed setting {name}: {error}") from None

    @classmethod
    def of(cls, values: Mapping[str, object]) -> "Settings":
        """Build settings from a mapping, such as parsed JSON. Missing keys use their defaults."""
        if not isinstance(values, Mapping):
            raise ValueError("Malformed settings: expected names with their values")
        if unknown_keys := sorted(values.keys() - _PARSERS.keys()):
            raise ValueError(
                f"Unknown settings {', '.join(unknown_keys)}; there are {', '.join(_PARSERS)}"
            )
        return cls(**values)

    def as_plain(self) -> dict[str, str | list[str]]:
        """Serialize the settings to a dict of stringified values that round-trips through :meth:`of`."""
        return json.loads(json.dumps(asdict(self), default=str))
