"""Expressions for parsing the report site's number formats and for arithmetic on amounts.

The parsers remove thousands separators, treat blanks as zero and return null for invalid input.
They never raise, whether or not ANSI mode is enabled.
"""

from erario.functions.text import matches

INTEGER = r"[+-]?[0-9]+"
PLAIN_DECIMAL = r"[+-]?[0-9]+(?:\.[0-9]+)?"

# The same two patterns with commas allowed anywhere, so a cell can be validated without copying it.
_FORMATTED_INTEGER = r",*+(?:[+-],*+)?[0-9][0-9,]*"
_FORMATTED_DECIMAL = rf"{_FORMATTED_INTEGER}(?:\.,*+[0-9][0-9,]*)?"
_FORMATTED_BLANK = r",*"


def is_number(cell: str) -> str:
    """Check whether the cell is blank or a plain decimal of any magnitude."""
    return matches(cell, f"{_FORMATTED_DECIMAL}|{_FORMATTED_BLANK}")


def whole_amount(cell: str) -> str:
    """Parse an amount as a BIGINT, rejecting decimals."""
    return rounded_amount(cell, allowed="false")


def rounded_amount(cell: str, allowed: str = "true") -> str:
    """Parse an amount as a BIGINT. Decimals are rounded half away from zero if ``allowed`` is true, else rejected."""
    digits = _remove_commas(cell)
    return f"""CASE
        WHEN {matches(cell, _FORMATTED_INTEGER)} THEN try_cast({digits} AS BIGINT)
        WHEN {matches(cell, _FORMATTED_BLANK)} THEN 0L
        WHEN ({allowed}) AND {matches(cell, _FORMATTED_DECIMAL)}
            THEN try_cast(try_cast({digits} AS DECIMAL(19,0)) AS BIGINT)
    END"""


def unrounded_amount(cell: str) -> str:
    """Parse an amount as a DOUBLE, keeping its fractional part."""
    return _parse_decimal_as(cell, "DOUBLE")


def progress(cell: str) -> str:
    """Parse a percentage from -999.9 to 999.9, rounding half away from zero to one decimal place."""
    return _parse_decimal_as(cell, "DECIMAL(4,1)")


def total(amount: str, where: str | None = None) -> str:
    """Sum an amount with an optional filter, treating nulls and empty input as zero."""
    filter_clause = f" FILTER (WHERE {where})" if where else ""
    return f"coalesce(sum({amount}){filter_clause}, 0)"


def totals(amounts: list[str], where: str | None = None) -> dict[str, str]:
    """Map each amount column to its ``total`` expression."""
    return {amount: total(amount, where) for amount in amounts}


def percentage(numerator: str, denominator: str) -> str:
    """Return ``numerator`` as a percentage of ``denominator``, or null unless the denominator is positive."""
    return (
        f"CASE WHEN {denominator} > 0 THEN 100D * ({numerator}) / ({denominator}) END"
    )


def to_exact_decimal(integer: str) -> str:
    """Cast a BIGINT to DECIMAL to avoid overflow and rounding in multiplication."""
    return f"CAST({integer} AS DECIMAL(19,0))"


def _remove_commas(cell: str) -> str:
    return f"replace({cell}, ',', '')"


def _parse_decimal_as(cell: str, data_type: str) -> str:
    return f"""CASE
        WHEN {matches(cell, _FORMATTED_DECIMAL)} THEN try_cast({_remove_commas(cell)} AS {data_type})
        WHEN {matches(cell, _FORMATTED_BLANK)} THEN CAST(0 AS {data_type})
    END"""
