"""Fixed-width and delimiter-based parsing of a report's ``code: label`` cell.

Both agree on well-formed items but differ when a code has a nonstandard width or the separator is missing.
"""

from erario.functions.text import WHITE_SPACE, sql_literal, matches, strip

SEPARATOR = ": "
CATEGORY_CODE_WIDTH = 4
FUNCTION_CODE_WIDTH = 2


def fixed_width_code(item: str, spend_type: str = "tipo_gasto") -> str:
    """Extract the code: the first four characters for a category, or the first two for a function."""
    return f"substr({item}, 1, {_code_width(spend_type)})"


def fixed_width_label(item: str, spend_type: str = "tipo_gasto") -> str:
    """Extract the label by skipping the width of the code and the separator."""
    return f"substr({item}, {_code_width(spend_type)} + {len(SEPARATOR) + 1})"


def delimited_code(item: str) -> str:
    """Return the trimmed text before the first separator, or the whole trimmed item if there is none."""
    return strip(_before_separator(item))


def delimited_label(item: str) -> str:
    """Return the trimmed text after the first separator, or an empty string if there is none."""
    return strip(
        f"substr({item}, length({_before_separator(item)}) + {len(SEPARATOR) + 1})"
    )


def has_standard_format(item: str, spend_type: str = "tipo_gasto") -> str:
    """Check that a trimmed item starts with a standard-width code and the separator, with no extra whitespace."""
    category_pattern, function_pattern = (
        sql_literal(rf"\A[^{WHITE_SPACE}]{{{width}}}{SEPARATOR}(?!{WHITE_SPACE})")
        for width in (CATEGORY_CODE_WIDTH, FUNCTION_CODE_WIDTH)
    )
    return f"if({spend_type} = 'c', {item} RLIKE {category_pattern}, {item} RLIKE {function_pattern})"


def is_valid_code(code: str = "codigo", spend_type: str = "tipo_gasto") -> str:
    """Check for a four-digit category or two-digit function code. Return null for a null code or unknown spend type."""
    return f"""CASE {spend_type}
        WHEN 'c' THEN {matches(code, "[0-9]" * CATEGORY_CODE_WIDTH)}
        WHEN 'f' THEN {matches(code, "[0-9]" * FUNCTION_CODE_WIDTH)} END"""


def _code_width(spend_type: str) -> str:
    return f"if({spend_type} = 'c', {CATEGORY_CODE_WIDTH}, {FUNCTION_CODE_WIDTH})"


def _before_separator(item: str) -> str:
    return f"substring_index({item}, '{SEPARATOR}', 1)"
