"""Brute-force reference implementations of the page and CSV loads."""

import re
from collections import defaultdict

from tests.brute_force.tables import NUMERIC_COLUMNS, YEARS, Page, amount, progress


def get_latest_rows(government, request, pages):
    for page in pages:
        rows = [
            (
                *page.split(row[1]),
                *(amount(cell, government.kind == "district") for cell in row[2:9]),
                progress(row[9]),
            )
            for row in page.rows
        ]
        if rows and not any(None in row for row in rows):
            return [
                (page.page_id, row_no, *request, *row)
                for row_no, row in enumerate(rows, 1)
            ]
    return []


def load(tables, governments, years=YEARS):
    return [
        row
        for request_group in tables.requests(governments, years)
        for row in get_latest_rows(*request_group)
    ]


def load_regional_facts(tables):
    return load(tables, tables.governments("regional"))


def load_province_facts(tables):
    return load(tables, tables.governments("province"))


def load_district_facts(tables):
    return load(tables, tables.governments("district"))


def load_continued_reports(tables):
    tagged_pages = [(page, False) for page in tables.pages]
    tagged_pages += [
        (Page(**vars(row)), True) for row in tables.rows("continued_pages")
    ]
    pages_by_request = defaultdict(list)
    for page, _ in sorted(
        tagged_pages,
        key=lambda pair: (pair[0].fetched_at, pair[0].page_id, pair[1]),
        reverse=True,
    ):
        parsed_url, page_no = page.asked, page.asked.values.get("cpage", "1")
        if re.fullmatch("[0-9]{1,9}", page_no) and int(page_no):
            pages_by_request[
                parsed_url.address, parsed_url.spend, parsed_url.mode, parsed_url.year
            ].append((int(page_no), page))

    for government, request, _ in tables.requests(tables.governments()):
        reports = list(
            whole_reports(
                government, request, pages_by_request[government.address, *request[2:]]
            )
        )
        is_complete, rows_by_page = max(
            reports, key=lambda report: report[0], default=(False, {})
        )
        rows = [
            (row[0], page_no, *row[7:])
            for page_no in sorted(rows_by_page)
            for row in rows_by_page[page_no]
        ]
        yield from (
            (*request, row_no, *row, is_complete) for row_no, row in enumerate(rows, 1)
        )


def whole_reports(government, request, numbered_pages):
    """Yield (is_complete, rows by page number) for each paginated report, newest first."""
    first_pages = [page for page_no, page in numbered_pages if page_no == 1]

    def find_first_page(page):
        return next(
            (
                first_page
                for first_page in first_pages
                if first_page.fetched_at <= page.fetched_at
            ),
            None,
        )

    for first_page in first_pages:
        report_pages = defaultdict(list, {1: [first_page]})
        for page_no, page in numbered_pages:
            if page_no > 1 and find_first_page(page) is first_page:
                report_pages[page_no].append(page)
        rows_by_page = {
            page_no: rows
            for page_no in report_pages
            if (rows := get_latest_rows(government, request, report_pages[page_no]))
        }
        if 1 in rows_by_page:
            last_page_no = max(rows_by_page)
            reached_end = len(rows_by_page[last_page_no]) < 400 or any(
                page.cells is not None and not page.rows
                for page in report_pages[last_page_no + 1]
            )
            yield reached_end and all(
                len(rows_by_page.get(page_no, [])) >= 400
                for page_no in range(1, last_page_no)
            ), rows_by_page


def build_district_map(tables):
    listings = {
        page.asked.address: page
        for page in tables.pages
        if page.asked.year == 2025 and page.cells
    }
    code_by_ubigeo = {}
    for place in tables.places:
        if page := listings.get(("listing", place)):
            for cell in page.cells[1::10]:
                ubigeo, dash, _ = cell.partition("-")
                codes = re.findall("-([0-9]+):", cell)
                if dash and ubigeo.isascii() and ubigeo.isdigit() and codes:
                    code_by_ubigeo[ubigeo] = codes[0]
    return list(code_by_ubigeo.items())


def build_warehouse(tables):
    groups = defaultdict(list)
    for row in load(tables, tables.governments(codes=dict(build_district_map(tables)))):
        groups[row[2], row[3], row[6]].append(row)
    return [
        (
            *key,
            len({row[4:6] for row in rows}),
            len(rows),
            *(
                sum(row[column] for row in rows if row[4:6] == ("f", "1"))
                for column in (10, 14, 15)
            ),
        )
        for key, rows in groups.items()
    ]


def resume_district_load(tables):
    loaded_requests = {fact.request for fact in tables.facts}
    for government, request, pages in tables.requests(tables.governments("district")):
        if government.address and request not in loaded_requests:
            rows = get_latest_rows(government, request, pages)
            page_id = rows[0][0] if rows else None
            yield *request[1:], page_id, len(rows), sum(row[10] for row in rows), sum(
                row[14] for row in rows
            )


def refresh_year_facts(tables):
    new_rows = load(tables, tables.governments(), [2024])
    replaced_requests = {row[2:7] for row in new_rows}
    yield from ((None, row[0], *row[2:]) for row in new_rows)
    for fact in tables.facts:
        if fact.anio == 2024 and fact.request not in replaced_requests:
            yield fact.id, None, *fact.request, fact.codigo, fact.descri, *(
                vars(fact)[name] for name in NUMERIC_COLUMNS
            )


def append_year_facts(tables):
    yield from (
        (None, row[0], *row[2:]) for row in load(tables, tables.governments(), [2024])
    )
    for fact in tables.facts:
        if fact.anio == 2024:
            yield fact.id, None, *fact.request, fact.codigo, fact.descri, *(
                vars(fact)[name] for name in NUMERIC_COLUMNS
            )


def preview_refresh(tables):
    fetched = defaultdict(dict)
    stored = defaultdict(dict)
    for row in load(tables, tables.governments()):
        fetched[row[2:7]][row[7]] = list(row[9:16])
    for fact in tables.current:
        stored[fact.request][fact.codigo] = [
            vars(fact)[name] for name in NUMERIC_COLUMNS[:7]
        ]
    for request, new in fetched.items():
        old = stored[request]
        n_unchanged = sum(old.get(code) == amounts for code, amounts in new.items())
        counts = (
            len(new.keys() - old),
            len(old.keys() - new),
            len(new.keys() & old) - n_unchanged,
            n_unchanged,
        )
        deltas = [
            sum(row[i] for row in new.values())
            - sum(row[i] or 0 for row in old.values())
            for i in (1, 5, 6)
        ]
        yield *request, *counts, *deltas


def parse_page_rows(page):
    for cells in page.table_rows[1:]:
        if len(cells) >= 10:
            code, _, label = cells[1].partition(": ")
            yield code.strip(), label.strip(), *cells[2:10]


def stage_province_csv(tables):
    for _, request, pages in tables.requests(tables.governments("province")):
        for page in pages:
            rows = list(parse_page_rows(page))
            if rows and all(
                amount(cell) is not None for row in rows for cell in row[2:9]
            ):
                for row in rows:
                    yield row[0] or None, row[1] or None, *map(amount, row[2:9]), row[
                        9
                    ] or "0.0", 99, *request[1:]
                break


def parse_csv_line(line):
    """Split a semicolon-delimited line into fields, or return None if a quoted field is not properly terminated."""
    values, text, state = [], "", "start"
    for char in line + ";":
        if state == "quoted":
            state, text = ("closed", text) if char == '"' else (state, text + char)
        elif char == ";":
            values.append(None if state == "start" else text)
            text, state = "", "start"
        elif char == '"' and state != "bare":
            state, text = "quoted", text + char * (state == "closed")
        elif state == "closed":
            return None
        else:
            state, text = "bare", text + char
    return None if state == "quoted" else values


def validate_csv_line(line):
    raw_values = parse_csv_line(line)
    if raw_values is None or len(raw_values) != 15:
        return "malformed", None
    values = list(raw_values)
    for index in [*range(2, 10), 14]:
        if raw_values[index] is not None:
            text = raw_values[index].strip(" ")
            values[index] = (
                (progress if index == 9 else amount)(text)
                if text and "," not in text
                else None
            )
            if values[index] is None or (
                index == 14 and not -(2**15) <= values[index] < 2**15
            ):
                return "bad_number", None
    if any(
        len(raw_values[index] or "") > limit
        for index, limit in [(0, 10), (11, 6), (12, 1), (13, 1)]
    ):
        return "too_long", None
    return "ok", values[:10] + values[11:]


def parse_staged_csv(tables):
    for row in tables.rows("staged_csv"):
        if row.line_no != 1:
            status, values = validate_csv_line(row.line)
            yield row.file_name, row.line_no, status, *(values or [None] * 14)


def load_staged_csv(tables):
    lines_by_file = {row.file_name: [] for row in tables.rows("staged_csv")}
    for line in parse_staged_csv(tables):
        lines_by_file[line[0]].append(line)
    reports = []
    for file_name, lines in lines_by_file.items():
        first_invalid_line = min(
            (line[1] for line in lines if line[2] != "ok"), default=None
        )
        status, inserted = (
            ("loaded", lines) if first_invalid_line is None else ("rolled_back", [])
        )
        reports.append(
            (
                file_name,
                status,
                len(lines),
                first_invalid_line,
                len(inserted),
                sum(line[6] or 0 for line in inserted),
            )
        )
    total_rows = len(tables.facts) + sum(report[4] for report in reports)
    return [(*report, total_rows) for report in reports]
