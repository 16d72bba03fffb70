"""String expression helpers."""

import unicodedata
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Unlike \s, this character class includes non-breaking spaces.
WHITE_SPACE = r"\p{IsWhite_Space}"
# The same characters as a string: Python's whitespace set, excluding the four ASCII separators.
WHITE_SPACE_CHARACTERS = "".join(
    chr(n) for n in range(0x3001) if chr(n).isspace() and not 0x1C <= n <= 0x1F
)


def sql_literal(text: str) -> str:
    """Quote and escape a Python string as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def matches(value: str, pattern: str) -> str:
    """Check whether the entire value matches the regular expression."""
    anchored_pattern = rf"\A(?:{pattern})\z"
    return f"({value} RLIKE {sql_literal(anchored_pattern)})"


def extract(value: str, pattern: str, group: int = 1) -> str:
    """Extract a capture group from the first match. Return null if there is no match or the group is empty."""
    return f"nullif(regexp_extract({value}, {sql_literal(pattern)}, {group}), '')"


def translate(value: str, mapping: Mapping[str, str]) -> str:
    """Look up the value in ``mapping``. Return null if no key matches."""
    cases = " ".join(
        f"WHEN {sql_literal(key)} THEN {sql_literal(replacement)}"
        for key, replacement in mapping.items()
    )
    return f"CASE {value} {cases} END"


def strip(value: str) -> str:
    """Trim leading and trailing Unicode whitespace."""
    trim_pattern = rf"\A{WHITE_SPACE}+|(?<!{WHITE_SPACE}){WHITE_SPACE}++\z"
    return f"regexp_replace({value}, {sql_literal(trim_pattern)}, '')"


def folded(column: str) -> Column:
    """Normalize a string column for comparison: uppercase it, remove accents and collapse whitespace.

    Spark has no built-in Unicode decomposition, so this uses an Arrow UDF and returns a Column.
    """
    return F.arrow_udf(_normalize_text_batch, StringType())(column)


def _normalize_text_batch(texts: pa.Array) -> pa.Array:
    encoded = texts.dictionary_encode()
    normalized = pa.array(
        [_normalize_text(text) for text in encoded.dictionary.to_pylist()], pa.string()
    )
    return normalized.take(encoded.indices)


def _normalize_text(text: str) -> str:
    decomposed = unicodedata.normalize("NFD", text)
    unaccented = "".join(
        char for char in decomposed if not unicodedata.category(char).startswith("M")
    )
    return " ".join(unaccented.upper().split())
