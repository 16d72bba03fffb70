"""Extract report table cells and rows from the HTML of landed pages.

Nothing here shuffles: each page is parsed, typed and validated in the task that scans it. Simple
markup is parsed in the JVM, and only pages with irregular markup fall back to the Python parser.
"""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.functions import html_tables, items, markup, numbers, urls
from erario.operators.frames import extend, extend_once, project
from erario.schemas import (
    AMOUNT_COLUMNS,
    HEADLINE_AMOUNT_COLUMNS,
    NUMERIC_COLUMNS,
    REPORT_CELLS,
    ROW_WIDTH,
)

NEWEST_FIRST = "fetched_at DESC, page_id DESC"

# Maps the name of each required numeric cell to the function that builds its parsing expression.
Parsers = Mapping[str, Callable[[str], str]]

WHOLE_HEADLINE_PARSERS: Parsers = dict.fromkeys(
    HEADLINE_AMOUNT_COLUMNS, numbers.whole_amount
)
UNROUNDED_HEADLINE_PARSERS: Parsers = dict.fromkeys(
    HEADLINE_AMOUNT_COLUMNS, numbers.unrounded_amount
)


def build_fact_parsers(round_amounts: str = "true") -> Parsers:
    """Return parsers for all numeric fact columns. Decimal amounts are valid where ``round_amounts`` is true."""
    parse_amount = partial(numbers.rounded_amount, allowed=round_amounts)
    return {**dict.fromkeys(AMOUNT_COLUMNS, parse_amount), "avance": numbers.progress}


def with_cells(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with ``cells``: the text of the report table's cells, or null if the table is missing."""
    scanned = extend(pages, scanned=markup.scan_cells("html"))
    decoded = extend(
        scanned, reading=markup.decode_cells(markup.extract_table_elements("scanned"))
    )
    routed = _split_fallback_pages(decoded, "forall(reading, cell -> cell IS NOT NULL)")
    parsed = routed.withColumn("parsed", html_tables.parse_html_cells("untidy"))
    return extend_once(parsed, cells="coalesce(plain, parsed)").drop(
        "plain", "untidy", "parsed"
    )


def with_table_rows(pages: DataFrame) -> DataFrame:
    """Like ``with_cells``, but also add ``table_rows``: the cells grouped by ``tr`` element."""
    row_cells = markup.decode_cells(markup.extract_row_cells("row_markup"))
    scanned = extend(pages, scanned=markup.scan_rows("html"))
    decoded = extend(
        scanned,
        reading=f"transform({markup.extract_table_elements('scanned')}, row_markup -> {row_cells})",
    )
    routed = _split_fallback_pages(
        decoded, "forall(flatten(reading), cell -> cell IS NOT NULL)"
    )
    parsed = routed.withColumn("parsed", html_tables.parse_html_table("untidy"))
    return extend_once(
        parsed,
        cells="coalesce(flatten(plain), parsed.cells)",
        table_rows="coalesce(plain, parsed.table_rows)",
    ).drop("plain", "untidy", "parsed")


def with_cell_count(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with ``n_cells``, null if the report table is missing. The JVM path skips text decoding."""
    scanned = extend(pages, scanned=markup.scan_cells("html"))
    counted = extend(
        scanned, reading=f"array_size({markup.extract_table_elements('scanned')})"
    )
    parsed = _split_fallback_pages(counted, "reading IS NOT NULL").withColumn(
        "parsed", html_tables.parse_html_cells("untidy")
    )
    return extend_once(parsed, n_cells="coalesce(plain, array_size(parsed))").drop(
        "plain", "untidy", "parsed"
    )


def with_typed_rows(pages: DataFrame, parsers: Parsers) -> DataFrame:
    """Replace ``html`` with the page's typed rows and a page-level validation result.

    ``report_rows`` holds a struct of ``item`` and the parsed numbers for every ten cells.
    ``reason`` is null for a valid page. Otherwise it is a reason from ``emptiness``, ``processing_error``
    for a non-numeric cell, or ``insert_error`` for a number that does not fit its column;
    ``bad_row`` is the first row with that error.
    """
    fields = ", ".join(
        f"'{name}', {parse(cell(name))}" for name, parse in parsers.items()
    )
    typed = extend_once(
        with_cells(pages),
        report_rows=transform_rows_expr(
            f"named_struct('item', {cell('item')}, {fields})"
        ),
    )

    has_invalid = " OR ".join(f"typed.{name} IS NULL" for name in parsers)
    has_non_numeric = " OR ".join(
        f"NOT {numbers.is_number(cell(name))}" for name in parsers
    )
    checked = extend(
        typed,
        first_invalid=_first_true_position(
            f"transform(report_rows, typed -> {has_invalid})"
        ),
    )
    checked = extend(
        checked,
        first_text=f"CASE WHEN first_invalid > 0 THEN {_first_true_position(transform_rows_expr(has_non_numeric))} END",
    )
    return extend_once(
        checked,
        reason=f"""coalesce({emptiness("array_size(cells)")}, CASE
            WHEN first_text > 0 THEN 'processing_error'
            WHEN first_invalid > 0 THEN 'insert_error' END)""",
        bad_row="CASE WHEN first_text > 0 THEN first_text WHEN first_invalid > 0 THEN first_invalid END",
    ).drop("cells", "first_invalid", "first_text")


def explode_report_rows(pages: DataFrame, *keep_columns: str) -> DataFrame:
    """Explode ``report_rows`` into rows with ``keep_columns``, a 1-based ``row_no`` and the struct's fields."""
    exploded = pages.selectExpr(
        *keep_columns, "posexplode(report_rows) AS (row_index, report_row)"
    )
    return exploded.selectExpr(*keep_columns, "row_index + 1 AS row_no", "report_row.*")


def filter_spending_reports(pages: DataFrame) -> DataFrame:
    """Keep the pages whose URL requests spending by category or by function, and add ``tipo_gasto``."""
    return extend_once(
        pages, tipo_gasto=urls.spend_type(urls.extract_query_string("url"))
    ).where("tipo_gasto IS NOT NULL")


def extract_raw_rows(pages: DataFrame, *keep_columns: str) -> DataFrame:
    """Return one row of raw text per ten cells, excluding the selector cell."""
    row_offsets = with_cells(pages).selectExpr(
        *keep_columns, "cells", f"explode({_row_offsets_expr()}) AS row_start"
    )
    cell_exprs = {name: cell(name) for name in REPORT_CELLS[1:]}
    return project(
        row_offsets,
        *keep_columns,
        row_no=f"int(row_start div {ROW_WIDTH}) + 1",
        **cell_exprs,
    )


def typed_rows(pages: DataFrame) -> DataFrame:
    """Parse each report row independently, so that one bad cell does not invalidate the whole page.

    Invalid numbers become null and ``bad_column`` names the first of them. For such rows, ``raw``
    holds the original cell text as a JSON object.
    """
    parsers = build_fact_parsers()
    rows = project(
        extract_raw_rows(
            filter_spending_reports(pages), "page_id", "url", "tipo_gasto"
        ),
        "page_id",
        "row_no",
        "url",
        texts=f"struct({', '.join(REPORT_CELLS[1:])})",
        codigo=items.fixed_width_code("item"),
        descri=items.fixed_width_label("item"),
        **{name: parsers[name](name) for name in NUMERIC_COLUMNS},
    )
    null_cases = " ".join(
        f"WHEN {name} IS NULL THEN '{name}'" for name in NUMERIC_COLUMNS
    )
    validated = extend(rows, bad_column=f"CASE {null_cases} END")
    return validated.withColumn(
        "raw", F.expr("if(bad_column IS NULL, NULL, to_json(texts))")
    ).drop("texts")


def emptiness(n_cells: str) -> str:
    """Return SQL for the reason a page with ``n_cells`` cells has no report rows, or null if it has any."""
    return f"""CASE
        WHEN {n_cells} IS NULL THEN 'missing_table'
        WHEN {n_cells} = 0 THEN 'missing_cells'
        WHEN {n_cells} < {ROW_WIDTH} THEN 'no_rows' END"""


def transform_rows_expr(expression: str) -> str:
    """Return SQL that maps ``expression`` over each complete row of ``cells``. The expression may use ``cell``."""
    return f"transform({_row_offsets_expr()}, row_start -> {expression})"


def cell(name: str) -> str:
    """Return SQL for the named cell of the row that begins at ``row_start``."""
    return f"cells[row_start + {REPORT_CELLS.index(name)}]"


def _row_offsets_expr() -> str:
    max_offset = f"array_size(cells) - {ROW_WIDTH}"
    return f"if({max_offset} >= 0, sequence(0, {max_offset}, {ROW_WIDTH}), array())"


def _first_true_position(flags: str) -> str:
    return f"int(array_position({flags}, true))"


def _split_fallback_pages(pages: DataFrame, is_jvm_parsed: str) -> DataFrame:
    """Keep either the JVM result ``reading`` as ``plain``, or the HTML for fallback as ``untidy``, never both."""
    routed = extend_once(
        extend(pages, is_plain=is_jvm_parsed),
        plain="if(is_plain, reading, NULL)",
        untidy="if(is_plain, NULL, html)",
    )
    return routed.drop("html", "scanned", "reading", "is_plain")
