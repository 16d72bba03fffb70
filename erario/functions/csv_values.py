"""Expressions for parsing semicolon-delimited CSV records.

Spark's CSV parser tolerates unclosed quotes and reads ``""`` as null. Bulk loads must reject
unclosed quotes and distinguish empty strings from nulls, so records are split here instead.
"""

from erario.functions.numbers import INTEGER, PLAIN_DECIMAL
from erario.functions.text import sql_literal, matches

_VALUE_PATTERN = r'"(?:[^"]+|"")*+"|(?!")[^;]*'


def split_values(line: str) -> str:
    """Split a line into raw fields, preserving quotes. Return null if a quoted field is malformed."""
    field_pattern = rf"\G({_VALUE_PATTERN});"
    return f"""CASE
        WHEN NOT contains({line}, '"') THEN split({line}, ';')
        WHEN {matches(line, f"(?>{_VALUE_PATTERN})(?:;(?:{_VALUE_PATTERN}))*+")}
            THEN regexp_extract_all(concat({line}, ';'), {sql_literal(field_pattern)}, 1)
    END"""


def unquote(value: str) -> str:
    """Unquote and unescape a raw field. Only an unquoted empty field becomes null."""
    return f"""CASE
        WHEN startswith({value}, '"') THEN replace(substr({value}, 2, length({value}) - 2), '""', '"')
        WHEN {value} <> '' THEN {value}
    END"""


def number(text: str, data_type: str) -> str:
    """Cast a string to an integer or decimal type. Return null on invalid input or overflow."""
    pattern = PLAIN_DECIMAL if data_type.startswith("DECIMAL") else INTEGER
    return f"CASE WHEN {matches(text, f' *{pattern} *')} THEN try_cast({text} AS {data_type}) END"
