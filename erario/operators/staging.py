"""CSV staging: row-based page parsing and validation of staged records."""

from pyspark.sql import DataFrame

from erario.functions import csv_values, items, numbers
from erario.operators import extraction, loading
from erario.operators.frames import extend, extend_once, project, summarize, union
from erario.schemas import (
    AMOUNT_COLUMNS,
    FACTS,
    MAX_LENGTHS,
    NUMERIC_COLUMNS,
    REPORT_CELLS,
    REQUEST_KEY,
    ROW_WIDTH,
    STAGED_RECORD,
)

# Staged records use this constant in place of the fact table's government level.
SECTOR = 99

STAGED_VALUE_COLUMNS = [name for name in STAGED_RECORD if name != "sector"]
_STAGED_NUMERIC_COLUMNS = [*NUMERIC_COLUMNS, "anio"]


def validate_pages(responses: DataFrame) -> DataFrame:
    """Parse and validate pages by row. ``extraction.with_typed_rows`` is the cell-based counterpart.

    The first ``tr`` is treated as the header. Later rows with fewer than ten cells are skipped and their row
    numbers listed in ``short_rows``. A page is rejected if any amount is not a valid 64-bit integer.
    """
    fields = {
        "item": _cell_expr("item"),
        **{name: numbers.whole_amount(_cell_expr(name)) for name in AMOUNT_COLUMNS},
        "avance": f"if({_cell_expr('avance')} = '', '0.0', {_cell_expr('avance')})",
    }
    struct_args = ", ".join(
        f"'{name}', {expression}" for name, expression in fields.items()
    )
    short_row_numbers = f"transform(table_rows, (tr, index) -> if(index > 0 AND size(tr) < {ROW_WIDTH}, index + 1, NULL))"
    parsed = extend_once(
        extraction.with_table_rows(responses),
        report_rows=_transform_full_rows_expr(f"named_struct({struct_args})"),
        short_rows=f"array_compact({short_row_numbers})",
    )
    is_invalid = " OR ".join(f"typed.{name} IS NULL" for name in AMOUNT_COLUMNS)
    validated = extend(
        parsed,
        first_invalid=f"int(array_position(transform(report_rows, typed -> {is_invalid}), true))",
    )
    return project(
        validated,
        *REQUEST_KEY,
        "page_id",
        "url",
        "fetched_at",
        "report_rows",
        "short_rows",
        reason=f"""coalesce({extraction.emptiness("array_size(cells)")}, CASE
            WHEN size(report_rows) = 0 THEN 'no_rows'
            WHEN first_invalid > 0 THEN 'processing_error' END)""",
        bad_row="nullif(first_invalid, 0)",
    )


def validate_and_deduplicate_pages(responses: DataFrame) -> DataFrame:
    """Return the latest valid page per request with its rows, plus all rejected pages without theirs.

    A page with short rows gets an extra entry with the reason ``short_row``, even if it is superseded.
    """
    reasons_expr = "if(size(short_rows) > 0, array(reason, 'short_row'), array(reason))"
    exploded = extend(validate_pages(responses), reason=f"explode({reasons_expr})")
    return loading.drop_superseded(
        extend(exploded, report_rows="if(reason IS NULL, report_rows, NULL)"),
        REQUEST_KEY,
    )


def records(validated: DataFrame) -> DataFrame:
    """Extract the CSV records from valid pages."""
    rows = extend(
        extraction.explode_report_rows(
            loading.filter_valid_pages(validated), *REQUEST_KEY
        ),
        codigo=items.delimited_code("item"),
        descri=items.delimited_label("item"),
        sector=str(SECTOR),
    )
    return rows.selectExpr(*STAGED_RECORD)


def build_quarantine_records(validated: DataFrame) -> DataFrame:
    """Build quarantine records for rejected pages and skipped short rows."""
    return loading.rejections(
        extend(
            validated,
            bad_row="explode(if(reason = 'short_row', short_rows, array(bad_row)))",
        )
    )


def find_parser_mismatches(pages: DataFrame) -> DataFrame:
    """Find pages where parsing by ``tr`` and parsing in ten-cell chunks produce different rows."""
    item = extraction.cell("item")
    chunk_expr = f"concat(array({items.fixed_width_code(item)}, {items.fixed_width_label(item)}), {_slice_numeric_cells('cells', 'row_start')})"
    item = _cell_expr("item")
    row_expr = f"concat(array({items.delimited_code(item)}, {items.delimited_label(item)}), {_slice_numeric_cells('tr', '0')})"
    tables = extraction.with_table_rows(
        extraction.filter_spending_reports(pages)
    ).where("cells IS NOT NULL")
    irregular = tables.where(f"NOT ({_is_regular_table()})")
    parsed = extend_once(
        irregular,
        chunked=extraction.transform_rows_expr(chunk_expr),
        rowwise=_transform_full_rows_expr(row_expr),
    )
    return project(
        parsed.where("chunked <> rowwise"),
        "page_id",
        n_chunked="size(chunked)",
        n_rowwise="size(rowwise)",
        first_difference="int(array_position(zip_with(chunked, rowwise, (one, other) -> one <=> other), false))",
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Split, cast and validate every staged line except the header.

    ``status`` is ``malformed``, ``bad_number``, ``too_long`` or ``ok``. Only ``ok`` lines have
    parsed values; the others keep their original text in ``raw``.
    """
    unquoted_fields = f"transform({csv_values.split_values('line')}, written -> {csv_values.unquote('written')})"
    split_lines = extend_once(lines.where("line_no <> 1"), texts=unquoted_fields)

    raw_exprs = {
        name: f"get(texts, {index})" for index, name in enumerate(STAGED_RECORD)
    }
    value_exprs = {name: raw_exprs[name] for name in STAGED_VALUE_COLUMNS}
    value_exprs |= {
        name: csv_values.number(raw_exprs[name], FACTS[name])
        for name in _STAGED_NUMERIC_COLUMNS
    }
    has_bad_number = " OR ".join(
        f"({name} IS NULL AND {raw_exprs[name]} IS NOT NULL)"
        for name in _STAGED_NUMERIC_COLUMNS
    )
    is_too_long = " OR ".join(
        f"length({name}) > {limit}"
        for name, limit in MAX_LENGTHS.items()
        if name in value_exprs
    )
    validated = extend_once(
        project(split_lines, "*", **value_exprs),
        status=f"""CASE
            WHEN texts IS NULL OR size(texts) <> {len(STAGED_RECORD)} THEN 'malformed'
            WHEN {has_bad_number} THEN 'bad_number'
            WHEN {is_too_long} THEN 'too_long'
            ELSE 'ok' END""",
    )
    output_exprs = {
        name: f"if(status = 'ok', {name}, NULL)" for name in STAGED_VALUE_COLUMNS
    }
    return project(
        validated,
        "file_name",
        "line_no",
        "status",
        **output_exprs,
        raw="if(status = 'ok', NULL, line)",
    )


def get_invalid_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines that failed validation as quarantine records."""
    return project(
        parsed.where("status <> 'ok'"),
        "raw",
        reason="status",
        source="file_name",
        position="line_no",
    )


def file_verdicts(lines: DataFrame, parsed: DataFrame) -> DataFrame:
    """Return the record count, first invalid line and insert totals per file, including header-only files.

    ``digest`` is a 128-bit content hash that distinguishes files with different records.
    """
    headers = lines.where("line_no = 1").select("file_name")
    record_json = f"to_json(struct(line_no, {', '.join(STAGED_VALUE_COLUMNS)}))"
    digest_parts = ", ".join(
        f"lpad(hex(bit_xor(xxhash64({seed}, record))), 16, '0')" for seed in range(2)
    )
    file_stats = summarize(
        union(
            project(
                parsed, "file_name", "line_no", "status", "pim", record=record_json
            ),
            headers,
        ),
        ["file_name"],
        n_records="count(status)",
        first_bad_line="min(line_no) FILTER (WHERE status <> 'ok')",
        pim=numbers.total(numbers.to_exact_decimal("pim")),
        digest=f"concat({digest_parts})",
    )
    return extend(
        file_stats,
        n_inserted="if(first_bad_line IS NULL, n_records, 0)",
        pim_inserted="if(first_bad_line IS NULL, try_cast(pim AS BIGINT), 0)",
    ).drop("pim")


def _cell_expr(name: str) -> str:
    return f"tr[{REPORT_CELLS.index(name)}]"


def _transform_full_rows_expr(expression: str) -> str:
    full_rows = (
        f"filter(table_rows, (tr, index) -> index > 0 AND size(tr) >= {ROW_WIDTH})"
    )
    return f"transform({full_rows}, tr -> {expression})"


def _is_regular_table() -> str:
    """Build a predicate that all cells are in ten-cell data rows with standard-format items, so both parsers agree."""
    is_regular_row = f"if(index > 0 AND size(tr) = {ROW_WIDTH}, {items.has_standard_format(_cell_expr('item'))}, false)"
    regular_cell_count = (
        f"{ROW_WIDTH} * size(filter(table_rows, (tr, index) -> {is_regular_row}))"
    )
    # Cells of a nested table also belong to the enclosing rows, so they are counted more than once.
    total_cell_count = "aggregate(table_rows, 0, (n, tr) -> n + size(tr))"
    return f"size(cells) = {total_cell_count} AND size(cells) = {regular_cell_count}"


def _slice_numeric_cells(cells: str, row_start: str) -> str:
    return f"slice({cells}, {row_start} + {REPORT_CELLS.index(NUMERIC_COLUMNS[0]) + 1}, {len(NUMERIC_COLUMNS)})"
