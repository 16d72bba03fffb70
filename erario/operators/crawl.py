"""Crawl monitoring: invalid pages, coverage gaps and upstream data revisions."""

from pyspark.sql import DataFrame

from erario.functions import items, times, urls
from erario.functions.numbers import total
from erario.operators import extraction, grid, loading
from erario.operators.frames import extend, first_per_group, project, summarize, union
from erario.operators.grid import RequestGrid
from erario.operators.ordered import OrderedGroups, lag
from erario.operators.skew import Lookup
from erario.schemas import (
    HEADLINE_AMOUNT_COLUMNS,
    PAGE_ROW_LIMIT,
    REQUEST_KEY,
    ROW_WIDTH,
)
from erario.sources.scratch import materialize

# Each page holds all of its rows, so the hot key threshold is far lower for URLs than for budget lines.
HOT_URL_PAGES = 20_000


def find_unloadable_pages(pages: DataFrame) -> DataFrame:
    """Return the pages that cannot be loaded regardless of URL, with the error type in ``kind``."""
    validated = extraction.with_typed_rows(pages, extraction.build_fact_parsers())
    rejected = validated.where("reason IS NOT NULL")
    return project(
        rejected, "page_id", "url", "fetched_at", kind="reason", first_bad_row="bad_row"
    )


def page_metrics(pages: DataFrame) -> DataFrame:
    """Return the row count of each non-empty page, plus the next page's URL if it reaches the site's row limit."""
    non_empty_pages = extraction.with_cell_count(pages).where(f"n_cells >= {ROW_WIDTH}")
    at_row_limit = f"n_cells >= {PAGE_ROW_LIMIT * ROW_WIDTH}"
    return project(
        non_empty_pages,
        "page_id",
        "url",
        n_rows=f"int(n_cells div {ROW_WIDTH})",
        leftover_cells=f"n_cells % {ROW_WIDTH}",
        maybe_truncated=at_row_limit,
        next_url=f"CASE WHEN {at_row_limit} THEN {urls.build_second_page_url('url')} END",
        fetched_text=times.format_log_time("fetched_at"),
    )


def coverage(request_grid: RequestGrid, pages: DataFrame) -> DataFrame:
    """Count unmapped, unfetched, non-empty and failed requests per government kind, department and year.

    Request totals are derived from the number of governments, so the full grid is never expanded.
    """
    department = "substr(ubigeo, 1, 2)"
    group_keys = ["kind", "department"]
    planned = summarize(
        extend(request_grid.governments, department=department),
        group_keys,
        planned=f"count(*) * {grid.REQUESTS_PER_YEAR}",
        unmapped=f"count_if(code IS NULL) * {grid.REQUESTS_PER_YEAR}",
    )
    matched_pages = extend(
        extraction.with_cell_count(request_grid.answering(pages)), department=department
    )
    fetched = summarize(
        matched_pages,
        [*group_keys, "anio", "doc_key", "tipo_gasto", "acti_proy"],
        has_rows=f"any(coalesce(n_cells, 0) >= {ROW_WIDTH})",
    )
    return summarize(
        union(request_grid.each_year(planned), fetched),
        [*group_keys, "anio"],
        n_requests="sum(planned)",
        n_unmapped="sum(unmapped)",
        n_unfetched="sum(planned - unmapped) - count(has_rows)",
        n_with_rows="count_if(has_rows)",
        n_failed="count_if(NOT has_rows)",
    )


def next_crawl(
    request_grid: RequestGrid,
    pages: DataFrame,
    calls: DataFrame,
    site: str = urls.DEFAULT_SITE,
) -> DataFrame:
    """Return the requests that still lack a loadable page, as a work list for the fetcher.

    ``reason`` is ``unfetched`` or the error of the latest of the request's ``n_pages`` pages. ``n_calls``
    counts the lookup calls for its place and spend type, as a measure of demand for the missing data.
    """
    validated = loading.validate_fact_pages(request_grid.answering(pages))
    fetched = summarize(
        validated,
        REQUEST_KEY,
        n_pages="count(*)",
        is_loadable="any(reason IS NULL)",
        fault="max_by(reason, struct(fetched_at, page_id))",
    )
    requests = (
        request_grid.load_urls(site)
        .where("url IS NOT NULL")
        .join(fetched, REQUEST_KEY, "left")
    )
    join_keys = ["ubigeo", "tipo_gasto"]
    call_counts = summarize(
        project(calls, ubigeo="codigo_ubigeo", tipo_gasto="cp"),
        join_keys,
        n_calls="count(*)",
    )
    return project(
        requests.where("is_loadable IS NOT TRUE").join(call_counts, join_keys, "left"),
        *REQUEST_KEY,
        "url",
        reason="coalesce(fault, 'unfetched')",
        n_pages="coalesce(n_pages, 0)",
        n_calls="coalesce(n_calls, 0)",
    )


def refetch_queue(pages: DataFrame) -> DataFrame:
    """Return the URLs whose latest attempt had no rows, with the time they started failing.

    Pages with the same URL and fetch time are deduplicated to the one with the highest ``page_id``.
    """
    attempts = summarize(
        extraction.with_cell_count(pages),
        ["url", "fetched_at"],
        n_cells="max_by(n_cells, page_id)",
    )
    attempts = materialize(attempts, "attempts")
    failing_urls = summarize(
        attempts,
        ["url"],
        reason=extraction.emptiness("max_by(n_cells, fetched_at)"),
        last_good_at=f"max(fetched_at) FILTER (WHERE n_cells >= {ROW_WIDTH})",
    ).where("reason IS NOT NULL")
    failed_attempts = attempts.where(f"coalesce(n_cells, 0) < {ROW_WIDTH}")
    failures = Lookup.of(failing_urls, ["url"]).join(
        failed_attempts, spread_by="fetched_at"
    )
    return summarize(
        failures.where("last_good_at IS NULL OR fetched_at > last_good_at"),
        ["url", "reason", "last_good_at"],
        n_failures="count(*)",
        failing_since="min(fetched_at)",
        last_tried_at="max(fetched_at)",
    )


def detect_revisions(pages: DataFrame, hot_pages: int = HOT_URL_PAGES) -> DataFrame:
    """Return the codes added, removed or revised between consecutive valid fetches of each URL.

    Whole pages are compared first, so only changed pages are exploded into rows. If a code is
    duplicated within a page, its last row is used. A delta that overflows 64 bits is null.
    """
    parsed = extraction.with_typed_rows(
        extraction.filter_spending_reports(pages), extraction.WHOLE_HEADLINE_PARSERS
    )
    amounts = ", ".join(f"typed.{name}" for name in HEADLINE_AMOUNT_COLUMNS)
    figures = f"transform(report_rows, typed -> struct({items.fixed_width_code('typed.item')} AS codigo, {amounts}))"
    valid_pages = project(
        loading.filter_valid_pages(parsed),
        "url",
        "fetched_at",
        "page_id",
        figures=figures,
    )
    fetches = OrderedGroups.cut_hot(
        valid_pages, ["url"], ["fetched_at", "page_id"], hot_pages, sample_from=pages
    )
    changed = fetches.calculate(earlier=lag("struct(page_id, figures)")).rows.where(
        "figures <> earlier.figures"
    )

    revision_keys = ["page_id", "previous_page_id", "fetched_at"]
    rows = changed.selectExpr(
        "page_id",
        "earlier.page_id AS previous_page_id",
        "fetched_at",
        "size(figures) AS n_new",
        "posexplode(concat(figures, earlier.figures)) AS (position, figure)",
    ).selectExpr(*revision_keys, "position", "position < n_new AS is_new", "figure.*")
    deltas = {
        f"{name}_delta": f"""try_subtract(coalesce(max_by({name}, position) FILTER (WHERE is_new), 0),
            coalesce(max_by({name}, position) FILTER (WHERE NOT is_new), 0))"""
        for name in HEADLINE_AMOUNT_COLUMNS
    }
    code_changes = summarize(
        rows,
        [*revision_keys, "codigo"],
        change="CASE WHEN every(is_new) THEN 'added' WHEN any(is_new) THEN 'revised' ELSE 'removed' END",
        **deltas,
    )
    has_amount_change = " OR ".join(f"NOT {delta} <=> 0" for delta in deltas)
    return code_changes.where(f"change <> 'revised' OR {has_amount_change}").selectExpr(
        "page_id", "codigo", "previous_page_id", "fetched_at", "change", *deltas
    )


def month_end_execution(pages: DataFrame, year: int) -> DataFrame:
    """Return the totals of each of the year's all-spending reports by function, as of each month end.

    A month's latest page is forward-filled until the next month with a page. This replaces an as-of
    join with one aggregation and a window over at most twelve rows.
    """
    reports = grid.filter_pages_by_year(pages, [year]).where(
        "tipo_gasto = 'f' AND acti_proy = '1'"
    )
    dated = extend(reports, day=times.utc_date("fetched_at")).where(
        f"year(day) <= {year:d}"
    )
    valid_pages = loading.filter_valid_pages(
        extraction.with_typed_rows(dated, extraction.WHOLE_HEADLINE_PARSERS)
    )
    sum_exprs = {
        name: f"""try_cast(aggregate(report_rows, CAST(0 AS DECIMAL(38,0)), (so_far, typed) -> so_far + typed.{name})
            AS BIGINT)"""
        for name in ["pim", "devengado"]
    }
    first_month = f"if(year(day) < {year:d}, 1, month(day))"
    page_totals = project(
        valid_pages,
        "url",
        "page_id",
        "fetched_at",
        first_month=first_month,
        **sum_exprs,
    )
    month_window = "OVER (PARTITION BY url ORDER BY first_month)"
    month_ranges = extend(
        first_per_group(page_totals, ["url", "first_month"], extraction.NEWEST_FIRST),
        last_month=f"lead(first_month - 1, 1, 12) {month_window}",
        step=f"try_subtract(devengado, lag(devengado) {month_window})",
    )
    return month_ranges.selectExpr(
        "*", "explode(sequence(first_month, last_month)) AS month"
    ).selectExpr(
        "url",
        f"last_day(make_date({year:d}, month, 1)) AS month_end",
        "page_id",
        "pim",
        "devengado",
        "if(month = first_month, step, 0) AS devengado_change",
    )


def compute_hourly_health(pages: DataFrame, min_pages: int = 5) -> DataFrame:
    """Aggregate fetch results per UTC hour, for a batch or streaming DataFrame.

    An hour is an outage if it has at least ``min_pages`` pages and more than half have no report table.
    """
    hourly_pages = extend(
        extraction.with_cell_count(pages),
        hour_start="timestamp_seconds(floor(unix_seconds(fetched_at) / 3600) * 3600)",
    )
    counts = summarize(
        hourly_pages,
        ["hour_start"],
        n_pages="count(*)",
        n_missing_table="count_if(n_cells IS NULL)",
        n_empty=f"count_if(n_cells < {ROW_WIDTH})",
        n_rows=total(f"n_cells div {ROW_WIDTH}"),
    )
    return extend(
        counts, outage=f"n_pages >= {min_pages:d} AND 2 * n_missing_table > n_pages"
    )
