"""Decode and classify archived contributions. Inputs must already be cleaned."""

from rotunda.expressions import literal, sql_literals
from rotunda.functions.text import decode, recode

# Archive codes for parties, elections and contribution types. All are case-sensitive.
PARTIES = {
    "REP": "Republican",
    "DEM": "Democratic",
    "LIB": "Libertarian",
    "CON": "Constitution",
    "IND": "Independent",
    "NON": "Non-Partisan",
    "Non-partisan": "Non-Partisan",
    "NAT": "Natural Law",
    "REF": "Reform",
    "UNI": "Reform",
    "UNK": "Unknown",
}
ELECTIONS = {
    "G": "General",
    "g": "General",
    "General": "General",
    "P": "Primary",
    "p": "Primary",
    "Primary": "Primary",
}
LOAN_CODES = ("L", "Loan")
IN_KIND_CODES = ("I", "In Kind")

# Data quality note for contributions dated far from their report year.
DATE_DISCREPANCY = "ContrDate falls more than 2 years outside of report year"


def party_name(code: str) -> str:
    """Map a party code to its name, leaving unknown codes unchanged."""
    return recode(code, PARTIES)


def election_name(code: str) -> str:
    """Map an election code to ``General`` or ``Primary``, or null if it is unknown."""
    return decode(code, ELECTIONS)


def transaction_sub_type(amount: str, code: str) -> str:
    """Classify a transaction as a loan, repayment, return, in-kind or itemized. Null amounts count as non-negative."""
    return f"""CASE
        WHEN {code} IN ({sql_literals(LOAN_CODES)}) THEN IF({amount} < 0, 'Loan Repayment', 'Loan')
        WHEN {amount} < 0 THEN 'Returned Contribution'
        WHEN {code} IN ({sql_literals(IN_KIND_CODES)}) THEN 'In-Kind'
        ELSE 'Itemized' END"""


def transaction_type(sub_type: str) -> str:
    """Map a transaction subtype to its parent type."""
    return decode(
        sub_type,
        {
            "Itemized": "Contribution",
            "In-Kind": "Contribution",
            "Loan": "Loan",
            "Loan Repayment": "Returned Contribution",
            "Returned Contribution": "Returned Contribution",
        },
    )


def contributor_type(
    candidate: tuple[str, str], contributor: tuple[str, str], code: str
) -> str:
    """Return ``Self`` if the (first, last) names match case-insensitively, otherwise the source's type code."""

    def build_match_key(first_name: str, last_name: str) -> str:
        return f"array(lower(coalesce({first_name}, '')), lower({last_name}))"

    is_same_person = f"{candidate[1]} != '' AND {build_match_key(*candidate)} = {build_match_key(*contributor)}"
    return f"IF({is_same_person}, 'Self', coalesce({code}, ''))"


def date_discrepancy(date: str, report_year: str) -> str:
    """Return a note if the date is more than two calendar years from the report year, otherwise null."""
    return f"IF(abs(year({date}) - bigint({report_year})) > 2, {literal(DATE_DISCREPANCY)}, NULL)"
