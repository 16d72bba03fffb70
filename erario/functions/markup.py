"""Regex fast path for parsing report tables with simple markup, entirely in the JVM.

The report table is the first ``table`` with the class token ``Data``. A single pass of
``regexp_extract_all`` locates it, validates its markup and extracts its cells. Each match is anchored
to the end of the previous one, so the sentinel appended to the page is captured only if the scan
reaches ``</table>``. Anything the grammar below does not support (nested tables, markup inside a
label, uncommon character references) produces a null result. Those pages fall back to
``erario.functions.html_tables``.
"""

from html.entities import name2codepoint

from erario.functions.text import (
    WHITE_SPACE,
    WHITE_SPACE_CHARACTERS,
    sql_literal,
    matches,
)

# The rest of a tag after its name. Quoted attribute values may contain ">".
_ATTRIBUTE = r"""\s+[\w:-]+(?:="[^"]*"|='[^']*'|=[^\s"'<>]+)?"""
_TAG_END = rf"(?:{_ATTRIBUTE})*+\s*/?>"

# The start tag of the report table. Only a tag's first class attribute is used.
_QUOTED_CLASSES = "|".join(
    rf"{quote}(?>(?:[^{quote}]*\s)?Data(?=[\s{quote}]))[^{quote}]*{quote}"
    for quote in "\"'"
)
_DATA_CLASS = rf"\s+class=(?-i:{_QUOTED_CLASSES}|Data(?=[\s>]))"
_REPORT_TABLE = rf"<table(?:(?!\s+class[\s=>]){_ATTRIBUTE})*+{_DATA_CLASS}{_TAG_END}"

# Match from the start of the page to that tag, skipping comments and scripts that may contain false matches.
_RAW_TEXT_NAMES = ["script", "style", "title", "textarea"]
_RAW_TEXT = "|".join(
    rf"<{name}{_TAG_END}(?:[^<]+|<(?!/{name}))*+</{name}\s*>"
    for name in _RAW_TEXT_NAMES
)
_COMMENT = r"<!--(?!-?>)(?:[^-]+|-(?!-!?>))*+-->"
_OTHER_TAG = (
    rf"(?!{_REPORT_TABLE}|<(?:{'|'.join(_RAW_TEXT_NAMES)})\b)</?[a-z][\w:-]*+{_TAG_END}"
)
_UP_TO_TABLE = (
    rf"\A(?:[^<]+|{_OTHER_TAG}|<!doctype[^>]*>|{_COMMENT}|{_RAW_TEXT})*+{_REPORT_TABLE}"
)
_INSIDE_TABLE = rf"(?:(?!\A)|{_UP_TO_TABLE})"

# Supported table markup. Inline tags may surround a cell's text, but not appear within it.
_INLINE = "(?:input|img|a|b|i|em|strong|font|span|div)"
_INLINE_STARTS = rf"(?:\s*+<{_INLINE}{_TAG_END})*+"
_CELL_START = rf"<td{_TAG_END}{_INLINE_STARTS}"
_STRIPPED_TEXT = rf"[^<]*[^<{WHITE_SPACE}]|"
_BETWEEN_CELLS = rf"</(?:t[dh]|{_INLINE})>|\s+|<th{_TAG_END}{_INLINE_STARTS}[^<]*"
_BETWEEN_ROWS = rf"</tr>|\s+|</?t(?:head|body|foot){_TAG_END}"
_AFTER_TABLE = r"(?<=(?i:</table>)).*"

# Anchored scan patterns. Each captures the next cell or row, or the rest of the page after </table>.
# The "</td><td>" alternative is only an optimization for the most common cell boundary.
_NEXT_CELL = (
    rf"(?s)\G(?:(?!\A)</td><td>|(?i:{_INSIDE_TABLE}(?:{_BETWEEN_CELLS}|<tr{_TAG_END}|{_BETWEEN_ROWS})*+"
    rf"(?:{_CELL_START}|</table>)))"
    rf"(?:(?<!(?i:</table>)){WHITE_SPACE}+)?+({_AFTER_TABLE}|{_STRIPPED_TEXT}){WHITE_SPACE}*"
)
_NEXT_ROW = (
    rf"(?is)\G{_INSIDE_TABLE}(?:{_BETWEEN_ROWS})*+(?:<tr{_TAG_END}|</table>)"
    rf"({_AFTER_TABLE}|(?:(?:</td><td>|{_CELL_START})[^<]*|{_BETWEEN_CELLS})*+)"
)
_NEXT_CELL_OF_ROW = rf"\G(?:</td><td>|(?i:(?:{_BETWEEN_CELLS})*+{_CELL_START})){WHITE_SPACE}*({_STRIPPED_TEXT}){WHITE_SPACE}*"

# Closes a truncated table. No cell or row can end with the sentinel's last character.
_END_SENTINEL = "</table><"

# Character references for printable Latin-1, which is sufficient for Spanish text.
_CODE_POINTS = {
    "&": ord("&"),
    **{
        f"&{name};": codepoint
        for name, codepoint in name2codepoint.items()
        if codepoint < 256
    },
}
_NAMED_REFERENCES = ",".join(
    f"{reference}:{codepoint}" for reference, codepoint in _CODE_POINTS.items()
)
_DECIMAL_REFERENCE = r"&#(?:3[2-9]|[4-9][0-9]|1[016-9][0-9]|2[0-4][0-9]|25[0-5]);"
_HEX_REFERENCE = r"(?i)&#x[2-6a-f][0-9a-f];"
_REFERENCE_OR_TEXT = r"[^&]+|&(?:[#\w]+;?)?"
_UNDECODED_SENTINEL = chr(0xFFFF)


def scan_cells(html: str) -> str:
    """Extract the trimmed, undecoded text of each cell, followed by the rest of the page."""
    return _scan(html, _NEXT_CELL)


def scan_rows(html: str) -> str:
    """Extract the inner HTML of each ``tr``, followed by the rest of the page."""
    return _scan(html, _NEXT_ROW)


def extract_table_elements(scan_result: str) -> str:
    """Return the scanned cells or rows, or null if the scan did not reach the end of the table."""
    reached_end = f"endswith(try_element_at({scan_result}, -1), '{_END_SENTINEL[-1]}')"
    return f"CASE WHEN {reached_end} THEN slice({scan_result}, 1, size({scan_result}) - 1) END"


def extract_row_cells(row: str) -> str:
    """Extract the trimmed, undecoded text of each cell in a scanned row."""
    return f"regexp_extract_all({row}, {sql_literal(_NEXT_CELL_OF_ROW)}, 1)"


def decode_cells(cells: str) -> str:
    """Decode HTML character references in each cell. Cells with an unsupported reference become null."""
    decoded_token = f"""CASE
        WHEN NOT startswith(piece, '&') THEN piece
        WHEN startswith(piece, '&#') THEN CASE
            WHEN {matches("piece", _DECIMAL_REFERENCE)} THEN chr(int(substr(piece, 3, length(piece) - 3)))
            WHEN {matches("piece", _HEX_REFERENCE)} THEN chr(int(conv(substr(piece, 4, 2), 16, 10))) END
        ELSE chr(int(try_element_at(str_to_map('{_NAMED_REFERENCES}'), piece))) END"""
    tokens = f"regexp_extract_all(cell, {sql_literal(_REFERENCE_OR_TEXT)}, 0)"
    decoded = f"array_join(transform({tokens}, piece -> {decoded_token}), '', '{_UNDECODED_SENTINEL}')"
    trimmed_or_null = f"if(contains(text, '{_UNDECODED_SENTINEL}'), NULL, btrim(text, {sql_literal(WHITE_SPACE_CHARACTERS)}))"
    return f"""transform({cells}, cell -> CASE
        WHEN NOT contains(cell, '&') THEN cell
        WHEN cell = '&nbsp;' THEN ''
        ELSE transform(array({decoded}), text -> {trimmed_or_null})[0] END)"""


def _scan(html: str, pattern: str) -> str:
    return f"regexp_extract_all(concat({html}, '{_END_SENTINEL}'), {sql_literal(pattern)}, 1)"
