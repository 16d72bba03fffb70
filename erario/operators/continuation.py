"""Reassembles paginated reports, which the site limits to 400 rows per page.

``age`` is a sort key across all pages, newest last. A continuation page belongs to the latest first page of the same
request fetched at or before its own fetch time. A report is identified by that first page's age, ``first_age``.
Only page metadata is sorted and grouped; the report rows are joined in after the pages have been selected.
"""

from pyspark.sql import DataFrame

from erario.functions import items, urls
from erario.operators import extraction, loading
from erario.operators.frames import extend, first_per_group, project, summarize, union
from erario.operators.grid import RequestGrid
from erario.operators.ordered import OrderedGroups, running_max
from erario.schemas import PAGE_ROW_LIMIT, REQUEST_KEY

_REPORT_KEY = [*REQUEST_KEY, "first_age"]


def validate_pages(
    request_grid: RequestGrid, pages: DataFrame, continued_pages: DataFrame
) -> DataFrame:
    """Parse and validate each page with a valid ``page_no`` from both tables, and add its ``age``."""
    all_pages = union(
        extend(pages, is_continued="false"),
        extend(continued_pages, is_continued="true"),
    )
    numbered_pages = extend(
        all_pages,
        page_no=urls.extract_page_number("url"),
        age="struct(fetched_at, page_id, is_continued)",
    )
    validated_pages = loading.validate_fact_pages(
        request_grid.answering(numbered_pages.where("page_no > 0"))
    )
    return loading.prune_validated_pages(
        validated_pages, [*REQUEST_KEY, "page_no", "age"]
    )


def link_to_first_page(validated_pages: DataFrame) -> DataFrame:
    """Replace each page's rows with ``n_rows`` and add ``first_age``, which is null for orphaned continuation pages."""
    page_metadata = extend(
        validated_pages, n_rows="array_size(report_rows)", is_further="page_no > 1"
    ).drop("report_rows")
    ordered_pages = OrderedGroups.cut_hot(
        page_metadata, REQUEST_KEY, ["fetched_at", "is_further", "age"]
    )
    return ordered_pages.calculate(
        first_age=running_max("if(is_further, NULL, age)")
    ).rows.drop("slab", "is_further")


def chosen_pages(linked_pages: DataFrame) -> DataFrame:
    """Select the pages of each request's latest ``complete`` report, falling back to its latest report.

    A report requires a valid first page and uses the latest valid page for each later page number. It is complete if
    no page number is missing, all pages but the last are full, and the last is either partial or followed by an empty
    table. ``n_earlier`` is each page's row offset within its report.
    """
    latest_pages = summarize(
        linked_pages.where("first_age IS NOT NULL"),
        [*_REPORT_KEY, "page_no"],
        newest="max(struct(age, n_rows)) FILTER (WHERE reason IS NULL)",
        has_empty_table="any(reason IN ('missing_cells', 'no_rows'))",
    ).selectExpr("*", "newest.*")
    report_stats = summarize(
        latest_pages,
        _REPORT_KEY,
        n_pages="count(age)",
        first_no="min(page_no) FILTER (WHERE age IS NOT NULL)",
        last_no="max(page_no) FILTER (WHERE age IS NOT NULL)",
        first_short_no=f"min(page_no) FILTER (WHERE n_rows < {PAGE_ROW_LIMIT})",
        first_empty_no="min(page_no) FILTER (WHERE age IS NULL AND has_empty_table)",
    )
    is_complete = (
        "n_pages = last_no AND last_no <=> coalesce(first_short_no, first_empty_no - 1)"
    )
    candidate_reports = project(
        report_stats.where("first_no = 1"), *_REPORT_KEY, complete=is_complete
    )
    selected_reports = first_per_group(
        candidate_reports, REQUEST_KEY, "complete DESC, first_age DESC"
    )
    selected_pages = latest_pages.where("age IS NOT NULL").join(
        selected_reports, _REPORT_KEY
    )
    row_offset_expr = f"sum(n_rows) OVER (PARTITION BY {', '.join(_REPORT_KEY)} ORDER BY page_no) - n_rows"
    return project(
        selected_pages, *REQUEST_KEY, "age", "complete", n_earlier=row_offset_expr
    )


def build_fact_rows(validated_pages: DataFrame, selected_pages: DataFrame) -> DataFrame:
    """Explode the selected pages into fact rows, numbering ``row_no`` consecutively across each report."""
    page_columns = [
        *REQUEST_KEY,
        "page_id",
        "fetched_at",
        "page_no",
        "complete",
        "n_earlier",
    ]
    rows = extraction.explode_report_rows(
        validated_pages.join(selected_pages, [*REQUEST_KEY, "age"]), *page_columns
    )
    return extend(
        rows,
        row_no="n_earlier + row_no",
        codigo=items.fixed_width_code("item"),
        descri=items.fixed_width_label("item"),
    )


def build_quarantine_records(
    linked_pages: DataFrame, selected_pages: DataFrame
) -> DataFrame:
    """Build quarantine records for rejected pages, orphaned pages and the first pages of incomplete reports."""
    incomplete_reports = linked_pages.where("page_no = 1").join(
        selected_pages.where("NOT complete"), [*REQUEST_KEY, "age"], "semi"
    )
    quarantined_pages = union(
        linked_pages.where("reason IS NOT NULL"),
        extend(linked_pages.where("first_age IS NULL"), reason="'continues_nothing'"),
        extend(incomplete_reports, reason="'incomplete_report'"),
    )
    source_table_expr = "if(age.is_continued, 'continued_pages', 'report_pages')"
    return project(
        quarantined_pages,
        "reason",
        "page_id",
        "url",
        "fetched_at",
        source=source_table_expr,
        position="bad_row",
    )
