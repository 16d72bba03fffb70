"""Brute-force reference implementations of the crawl and run log reports."""

import calendar
import re
from collections import Counter, defaultdict
from datetime import UTC, date, datetime, timedelta
from itertools import pairwise, zip_longest

from tests.brute_force import loads
from tests.brute_force.tables import (
    NUMERIC_COLUMNS,
    Url,
    amount,
    plain_decimal,
    progress,
)
from tests.builders import make_report_url

AP_VALUES = {"1": "", "2": "Proyecto", "3": "Actividad"}
ERROR_KINDS = {
    "missing_table": "no table",
    "missing_cells": "no cells",
    "no_rows": "no rows",
    "processing_error": "processing failed",
    "insert_error": "insert failed",
}
TIME_PATTERN = r"(?P<time>\d\d/\d\d/\d{4} \d\d:\d\d)"
LOAD_LINE_PATTERN = re.compile(
    rf"(?P<n>\d+) rows (?P<kind>stored): '(?P<ubigeo>\d+)', {TIME_PATTERN}, (?P<url>\S+)",
    re.ASCII,
)
ERROR_LINE_PATTERN = re.compile(
    rf"(?P<kind>no table|no cells|no rows|insert failed|processing failed)( {TIME_PATTERN})?"
    r" \('(?P<ubigeo>\d+)', '[^']*', '[^']*', '[^']*'\)( .*,)? (?P<url>\S+)",
    re.ASCII,
)


def parse_page_urls(tables):
    for page in tables.pages:
        parsed_url, kind = page.asked, page.asked.address[0]
        if kind == "other":
            yield page.page_id, kind, *[None] * 5
            continue
        ubigeo = parsed_url.province
        if kind == "regional":
            ubigeo = tables.entities.get(parsed_url.address[1])
        if kind == "district":
            matches = [
                place
                for place, code in tables.codes.items()
                if (place[:4], code) == parsed_url.address[1:]
            ]
            ubigeo = min(matches, default=None)
        yield page.page_id, kind, parsed_url.level, ubigeo, parsed_url.spend, parsed_url.spend and parsed_url.mode, parsed_url.year


def extract_report_rows(tables):
    return [
        (page.page_id, row_no, *row[1:])
        for page in tables.pages
        for row_no, row in enumerate(page.rows, 1)
    ]


def parse_numbers(row):
    return [*(amount(cell, allow_decimals=True) for cell in row[2:9]), progress(row[9])]


def type_report_rows(tables):
    for page in tables.pages:
        for row_no, row in enumerate(page.rows if page.asked.spend else [], 1):
            numbers = parse_numbers(row)
            bad_column = (
                NUMERIC_COLUMNS[numbers.index(None)] if None in numbers else None
            )
            yield page.page_id, row_no, *page.split(row[1]), *numbers, bad_column


def quarantine_pages(tables):
    for page in tables.pages:
        rows = list(enumerate(page.rows, 1))
        errors = [(page.emptiness, None)] if page.emptiness else []
        errors += [
            ("processing_error", row_no)
            for row_no, row in rows
            if None in map(plain_decimal, row[2:])
        ]
        errors += [
            ("insert_error", row_no)
            for row_no, row in rows
            if None in parse_numbers(row)
        ]
        if errors:
            yield page.page_id, page.url, page.fetched_at, *errors[0]


def find_load_error(government, page):
    """Return the (reason, row number) for which the government's load rejects the page, or None if it is valid."""
    rows = list(enumerate(page.rows, 1))
    errors = [(page.emptiness, None)] if page.emptiness else []
    errors += [
        ("processing_error", row_no)
        for row_no, row in rows
        if None in map(plain_decimal, row[2:])
    ]
    for row_no, row in rows:
        if None in [
            *(amount(cell, government.kind == "district") for cell in row[2:9]),
            progress(row[9]),
        ]:
            errors.append(("insert_error", row_no))
    return errors[0] if errors else None


def plan_next_crawl(tables):
    n_calls = Counter(
        (call.codigo_ubigeo, call.cp) for call in tables.rows("lookup_calls")
    )
    for government, request, pages in tables.requests(tables.governments()):
        errors = [find_load_error(government, page) for page in pages]
        if government.address and all(errors):
            _, ubigeo, spend, mode, year = request
            url = make_report_url(
                *government.address[1:], spend=spend, ap=AP_VALUES[mode], year=year
            )
            if government.kind == "regional":
                url = url.replace("&ap=&", "&")
            yield *request, url, errors[0][0] if errors else "unfetched", len(
                pages
            ), n_calls[ubigeo, spend]


def build_load_log(tables, timestamp):
    line_counts = Counter()
    for government, (_, ubigeo, spend, mode, year), pages in tables.requests(
        tables.governments()
    ):
        latest_valid_page = next(
            (page for page in pages if not find_load_error(government, page)), None
        )
        for page in pages:
            if page is latest_valid_page:
                line_counts[
                    "loads.log",
                    f"{len(page.rows)} rows stored: '{ubigeo}', {timestamp}, {page.url}",
                ] += 1
            elif error := find_load_error(government, page):
                params = (
                    ubigeo,
                    "30=" if spend == "c" else "8=",
                    AP_VALUES[mode],
                    str(year),
                )
                message = f"bad number in row {error[1]}, " if error[1] else ""
                line_counts[
                    f"errors_{government.kind}.log",
                    f"{ERROR_KINDS[error[0]]} {timestamp} {params} {message}{page.url}",
                ] += 1
    return [
        (name, line, n, *log_entry(line)) for (name, line), n in line_counts.items()
    ]


def page_load_metrics(tables):
    for page in tables.pages:
        if page.rows:
            is_full = len(page.rows) >= 400
            has_next_page = is_full and page.asked.values.get("cpage") == "1"
            next_page_url = (
                re.sub("(?<=[?&])cpage=1", "cpage=2", page.url, count=1)
                if has_next_page
                else None
            )
            timestamp = page.fetched_at.strftime("%d/%m/%Y %H:%M")
            yield page.page_id, page.url, *divmod(
                len(page.cells), 10
            ), is_full, next_page_url, timestamp


def district_map_changes(tables):
    old = tables.codes
    new = dict(loads.build_district_map(tables))
    n_rows = Counter(fact.ubigeo for fact in tables.facts if fact.nivel_gobierno == "M")
    for place in {*old, *new}:
        if old.get(place) != new.get(place):
            change = (
                "added"
                if place not in old
                else "removed" if place not in new else "recoded"
            )
            yield place, change, old.get(place), new.get(place), n_rows[place]


def crawl_coverage(tables):
    counts = defaultdict(lambda: [0, 0, 0, 0])
    for government, request, pages in tables.requests(tables.governments()):
        status_flags = [
            not government.address,
            not pages,
            any(page.rows for page in pages),
            True,
        ]
        counts[government.kind, government.ubigeo[:2], request[4]][
            status_flags.index(True)
        ] += 1
    return [
        (*key, sum(status_counts), *status_counts)
        for key, status_counts in counts.items()
    ]


def group_by_url(pages):
    grouped = defaultdict(list)
    for page in pages:
        grouped[page.url].append(page)
    return grouped.items()


def refetch_queue(tables):
    for url, pages in group_by_url(tables.pages):
        attempts = list({page.fetched_at: page for page in pages}.values())
        last_success = max(
            (page.fetched_at for page in attempts if page.rows), default=None
        )
        failure_times = [
            page.fetched_at
            for page in attempts
            if last_success is None or page.fetched_at > last_success
        ]
        if failure_times:
            yield url, attempts[-1].emptiness, last_success, len(
                failure_times
            ), failure_times[0], failure_times[-1]


def extractor_disagreements(tables):
    for page in tables.pages:
        if page.asked.spend:
            chunked, rowwise = [
                (*page.split(row[1]), *row[2:]) for row in page.rows
            ], list(loads.parse_page_rows(page))
            mismatches = [
                left != right for left, right in zip_longest(chunked, rowwise)
            ]
            if any(mismatches):
                yield page.page_id, len(chunked), len(rowwise), mismatches.index(
                    True
                ) + 1


def headline_rows(page):
    """Return (code, (pim, devengado, girado)) for each row, or an empty list if any of these amounts is invalid."""
    rows = [
        (page.split(row[1])[0], tuple(amount(row[index]) for index in (3, 7, 8)))
        for row in page.rows
    ]
    return [] if any(None in amounts for _, amounts in rows) else rows


def as_bigint(number):
    return number if -(2**63) <= number < 2**63 else None


def page_revisions(tables):
    for _, pages in group_by_url(
        page for page in tables.pages if page.asked.spend and headline_rows(page)
    ):
        for previous_page, page in pairwise(pages):
            old, new = dict(headline_rows(previous_page)), dict(headline_rows(page))
            for code in {*old, *new}:
                if old.get(code) != new.get(code):
                    change = (
                        "added"
                        if code not in old
                        else "removed" if code not in new else "revised"
                    )
                    deltas = [
                        curr - prev
                        for curr, prev in zip(
                            new.get(code, [0] * 3), old.get(code, [0] * 3)
                        )
                    ]
                    yield page.page_id, code, previous_page.page_id, page.fetched_at, change, *map(
                        as_bigint, deltas
                    )


def month_end_execution(tables):
    matching_pages = [
        page
        for page in tables.pages
        if (page.asked.year, page.asked.spend, page.asked.mode) == (2025, "f", "1")
    ]
    for url, pages in group_by_url(filter(headline_rows, matching_pages)):
        previous_spent = None
        for month in range(1, 13):
            month_end = date(2025, month, calendar.monthrange(2025, month)[1])
            if pages_to_date := [
                page for page in pages if page.fetched_at.date() <= month_end
            ]:
                pim, spent, _ = map(
                    sum,
                    zip(*(amounts for _, amounts in headline_rows(pages_to_date[-1]))),
                )
                delta = None if previous_spent is None else spent - previous_spent
                yield url, month_end, pages_to_date[-1].page_id, as_bigint(
                    pim
                ), spent, delta
                previous_spent = spent


def log_entry(line):
    """Parse a log line into (kind, ubigeo, URL, row count, timestamp)."""
    match = LOAD_LINE_PATTERN.fullmatch(line) or ERROR_LINE_PATTERN.fullmatch(line)
    if not match:
        return "other", None, None, None, None
    try:
        timestamp = datetime.strptime(match["time"] or "", "%d/%m/%Y %H:%M").replace(
            tzinfo=UTC
        )
    except ValueError:
        timestamp = None
    return (
        match["kind"],
        match["ubigeo"],
        match["url"],
        int(match["n"]) if match["kind"] == "stored" else None,
        timestamp,
    )


def parse_run_log(tables):
    line_counts = Counter((row.log_name, row.line) for row in tables.rows("run_log"))
    return [
        (name, line, n, *log_entry(line)) for (name, line), n in line_counts.items()
    ]


def summarize_load_runs(tables):
    entries = [
        entry
        for entry in map(log_entry, {row.line for row in tables.rows("run_log")})
        if entry[0] != "other"
    ]
    untimed_counts = defaultdict(list)
    runs_by_kind = defaultdict(list)
    for _, _, url, n_rows, _ in (entry for entry in entries if not entry[4]):
        untimed_counts[Url(url).address[0]].append(n_rows)
    for kind, counts in untimed_counts.items():
        yield kind, None, None, None, len(counts) - counts.count(None), counts.count(
            None
        ), sum(filter(None, counts))
    for _, _, url, n_rows, timestamp in sorted(
        (entry for entry in entries if entry[4]), key=lambda entry: entry[4]
    ):
        runs = runs_by_kind[Url(url).address[0]]
        if not runs or timestamp - runs[-1][-1][0] > timedelta(minutes=30):
            runs.append([])
        runs[-1].append((timestamp, n_rows))
    for kind, runs in runs_by_kind.items():
        for run in runs:
            start = run[0][0]
            end = run[-1][0]
            stored_counts = [n_rows for _, n_rows in run if n_rows is not None]
            n_minutes = (end - start) // timedelta(minutes=1) + 1
            yield kind, start, end, n_minutes, len(stored_counts), len(run) - len(
                stored_counts
            ), sum(stored_counts)


def group_entries_by_request(lines, kinds):
    grouped = defaultdict(list)
    for kind, ubigeo, url, n_rows, _ in map(log_entry, lines):
        parsed_url = Url(url or "")
        if (
            kind in kinds
            and parsed_url.level
            and parsed_url.spend
            and parsed_url.mode != "0"
            and parsed_url.year is not None
        ):
            grouped[
                parsed_url.level,
                ubigeo,
                parsed_url.spend,
                parsed_url.mode,
                parsed_url.year,
            ].append((kind, url, n_rows))
    return grouped.items()


def retry_list_from_log(tables):
    loaded_requests = {fact.request for fact in tables.facts}
    lines = [row.line for row in tables.rows("run_log")]
    for request, entries in group_entries_by_request(
        lines, ["no table", "no rows", "insert failed", "processing failed"]
    ):
        if request not in loaded_requests:
            kinds, urls, _ = zip(*entries)
            yield *request, len(entries), ",".join(sorted(set(kinds))), min(urls)


def reconcile_log_with_facts(tables):
    fact_counts = Counter(fact.request for fact in tables.facts)
    for request, entries in group_entries_by_request(
        {row.line for row in tables.rows("run_log")}, ["stored"]
    ):
        n_logged = sum(n_rows for _, _, n_rows in entries)
        status = (
            "match"
            if n_logged == fact_counts[request]
            else "lost_rows" if n_logged > fact_counts[request] else "unlogged_rows"
        )
        yield *request, len(entries), n_logged, fact_counts[request], status
