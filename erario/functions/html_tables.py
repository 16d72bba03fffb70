"""Parse report tables from irregular or malformed pages with an HTML tokenizer.

These functions wrap Arrow UDFs and return Columns. They are the fallback for the few pages that
``erario.functions.markup`` cannot parse, and follow HTML's rules for nested tables and unclosed elements.
"""

import re
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from erario.functions.text import WHITE_SPACE_CHARACTERS

_SECTION_TAGS = ("thead", "tbody", "tfoot")
_STRING_LIST_TYPE = pa.list_(pa.string())


def parse_html_cells(html: str) -> Column:
    """Return the text of every ``td`` in the report table, or null if the table is missing."""
    return F.arrow_udf(_parse_cells_batch, ArrayType(StringType()))(html)


def parse_html_table(html: str) -> Column:
    """Return a struct of ``cells`` (see ``parse_html_cells``) and ``table_rows`` (the ``td`` texts in each ``tr``)."""
    return F.arrow_udf(
        _parse_tables_batch, "cells ARRAY<STRING>, table_rows ARRAY<ARRAY<STRING>>"
    )(html)


def _parse_cells_batch(pages: pa.Array) -> pa.Array:
    return pa.array(
        [
            table and _join_cell_fragments(table.cells)
            for table in map(_read, pages.to_pylist())
        ],
        _STRING_LIST_TYPE,
    )


def _parse_tables_batch(pages: pa.Array) -> pa.Array:
    tables = map(_read, pages.to_pylist())
    records = [
        table
        and (
            _join_cell_fragments(table.cells),
            list(map(_join_cell_fragments, table.rows)),
        )
        for table in tables
    ]
    return pa.array(
        records,
        pa.struct(
            {"cells": _STRING_LIST_TYPE, "table_rows": pa.list_(_STRING_LIST_TYPE)}
        ),
    )


def _join_cell_fragments(cells: list[list[str]]) -> list[str]:
    return ["".join(fragments).strip(WHITE_SPACE_CHARACTERS) for fragments in cells]


def _read(html: str | None) -> "_ReportTable | None":
    if not html or not re.search("<table", html, re.IGNORECASE):
        return None
    parser = _ReportTable()
    parser.feed(html)
    # Flush any buffered text, but discard a truncated tag or comment.
    if not re.match("</?[A-Za-z]|<[!?]", parser.rawdata):
        parser.close()
    return parser if parser.found else None


@dataclass
class _TableParseState:
    """Tracks the open elements of one table. A cell is stored as a list of text fragments."""

    section: str = "tbody"
    row: list[list[str]] | None = None
    cell_tag: str | None = None
    cell: list[str] | None = None

    def close_cell(self) -> None:
        self.cell_tag = self.cell = None

    def close_row(self) -> None:
        self.close_cell()
        self.row = None


class _ReportTable(HTMLParser):
    """Collects the cells and rows of the first table that has the class token ``Data``."""

    CDATA_CONTENT_ELEMENTS = ("script", "style", "title", "textarea")

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.found = False
        self.cells: list[list[str]] = []
        self.rows: list[list[list[str]]] = []
        self._open: list[_TableParseState] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._open:
            self._start(tag, self._open[-1])
        elif tag == "table" and not self.found:
            classes = (
                next((value for name, value in attrs if name == "class"), None) or ""
            )
            if "Data" in re.split("[ \t\n\f\r]+", classes):
                self.found = True
                self._open.append(_TableParseState())

    # HTML ignores the self-closing slash in <td/>, so treat it as a start tag.
    handle_startendtag = handle_starttag

    def handle_endtag(self, tag: str) -> None:
        if not self._open:
            return
        state = self._open[-1]
        if tag == "table":
            self._open.pop()
        elif tag == state.cell_tag:
            state.close_cell()
        elif tag == "tr":
            state.close_row()
        elif tag == state.section:
            self._open[-1] = _TableParseState()

    def handle_data(self, data: str) -> None:
        for state in self._open:
            if state.cell is not None:
                state.cell.append(data)

    def _start(self, tag: str, state: _TableParseState) -> None:
        if tag in ("td", "th"):
            self._start_cell(tag, state)
        elif tag == "tr":
            self._start_row(state)
        elif tag in _SECTION_TAGS:
            self._open[-1] = _TableParseState(section=tag)
        elif tag == "caption":
            self._open[-1] = _TableParseState(cell_tag=tag)
        elif tag == "table":
            # Tables can only be nested inside a cell. Anywhere else, a new table closes the current one.
            if state.cell_tag is None:
                self._open.pop()
            if self._open:
                self._open.append(_TableParseState())

    def _start_row(self, state: _TableParseState) -> None:
        state.close_row()
        state.row = []
        self.rows.append(state.row)

    def _start_cell(self, tag: str, state: _TableParseState) -> None:
        if state.row is None:
            self._start_row(state)
        state.close_cell()
        state.cell_tag = tag
        if tag == "td":
            state.cell = []
            self.cells.append(state.cell)
            for enclosing in self._open:
                if enclosing.row is not None:
                    enclosing.row.append(state.cell)
