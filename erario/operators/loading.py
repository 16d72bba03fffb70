"""Validate and deduplicate fetched pages to select the one to load for each request."""

from pyspark.sql import DataFrame

from erario.functions import items
from erario.functions.numbers import to_exact_decimal, total
from erario.operators import extraction
from erario.operators.facts import get_current_figures
from erario.operators.frames import extend, first_per_group, project, summarize, union
from erario.schemas import (
    AMOUNT_COLUMNS,
    HEADLINE_AMOUNT_COLUMNS,
    LINE_KEY,
    PAGE_ROW_LIMIT,
    REQUEST_KEY,
)

# District amounts are rounded to whole units. At other levels, a page with a decimal amount is rejected.
_ROUND_AMOUNTS = "kind = 'district'"


def validate_fact_pages(pages: DataFrame) -> DataFrame:
    """Parse and validate pages, tagged with their request, using the rules for their kind of government."""
    return extraction.with_typed_rows(
        pages, extraction.build_fact_parsers(_ROUND_AMOUNTS)
    )


def validate_and_deduplicate_fact_pages(pages: DataFrame) -> DataFrame:
    """Validate pages tagged with their request, keeping the latest valid page per request and all rejected pages."""
    return select_latest_and_rejected(validate_fact_pages(pages), REQUEST_KEY)


def select_latest_and_rejected(
    validated: DataFrame, request_key: list[str]
) -> DataFrame:
    """Return the latest valid page per request with its rows, and all rejected pages without theirs."""
    return drop_superseded(prune_validated_pages(validated, request_key), request_key)


def drop_superseded(validated: DataFrame, request_key: list[str]) -> DataFrame:
    """Drop valid pages superseded by a newer valid page for the same request.

    Each rejected page forms its own group, so a single pass yields both the pages to store and
    the pages to quarantine.
    """
    keyed = extend(validated, rejected_id="if(reason IS NULL, NULL, page_id)")
    return first_per_group(
        keyed, [*request_key, "rejected_id"], extraction.NEWEST_FIRST
    ).drop("rejected_id")


def prune_validated_pages(validated: DataFrame, request_key: list[str]) -> DataFrame:
    """Drop unused columns and the report rows of rejected pages to reduce shuffle and cache size."""
    columns = [*request_key, "page_id", "url", "fetched_at", "reason", "bad_row"]
    return project(
        validated, *columns, report_rows="if(reason IS NULL, report_rows, NULL)"
    )


def filter_valid_pages(screened: DataFrame) -> DataFrame:
    """Return the pages that passed validation."""
    return screened.where("reason IS NULL")


def rejections(screened: DataFrame) -> DataFrame:
    """Return the pages that failed validation as quarantine records."""
    rejected = screened.where("reason IS NOT NULL")
    return project(
        rejected, "reason", "page_id", "url", "fetched_at", position="bad_row"
    )


def extract_fact_rows(screened: DataFrame) -> DataFrame:
    """Explode valid pages into fact rows, each with its source page and row number."""
    rows = extraction.explode_report_rows(
        filter_valid_pages(screened), *REQUEST_KEY, "page_id", "fetched_at"
    )
    return extend(
        rows,
        codigo=items.fixed_width_code("item"),
        descri=items.fixed_width_label("item"),
    ).drop("item")


def load_metrics(screened: DataFrame) -> DataFrame:
    """Return each valid page's row count and whether the site's row limit may have truncated it."""
    return project(
        filter_valid_pages(screened),
        *REQUEST_KEY,
        "page_id",
        "url",
        "fetched_at",
        n_rows="size(report_rows)",
        maybe_truncated=f"size(report_rows) >= {PAGE_ROW_LIMIT}",
        loaded_at="current_timestamp()",
    )


def compute_pending_changes(screened: DataFrame, facts: DataFrame) -> DataFrame:
    """For each request with a valid page, summarize the changes from replacing its stored rows with that page.

    A line is revised if any of its seven amounts differs. If a code is duplicated on the page, its
    last row is used. Deltas are fetched minus stored amounts, and are null on 64-bit overflow.
    """
    amounts = f"struct({', '.join(AMOUNT_COLUMNS)})"
    lines = summarize(
        union(
            project(extract_fact_rows(screened), *LINE_KEY, "row_no", fetched=amounts),
            project(get_current_figures(facts), *LINE_KEY, stored=amounts),
        ),
        LINE_KEY,
        fetched="max_by(fetched, row_no)",
        stored="max(stored)",
    )
    fetched_totals, stored_totals = (
        {
            name: total(to_exact_decimal(f"{side}.{name}"))
            for name in HEADLINE_AMOUNT_COLUMNS
        }
        for side in ("fetched", "stored")
    )
    changes = summarize(
        lines,
        REQUEST_KEY,
        n_added="count_if(stored IS NULL)",
        n_removed="count_if(fetched IS NULL)",
        n_revised="count_if(fetched <> stored)",
        n_unchanged="count_if(fetched = stored)",
        **{
            f"{name}_delta": f"try_cast({fetched_totals[name]} - {stored_totals[name]} AS BIGINT)"
            for name in HEADLINE_AMOUNT_COLUMNS
        },
    )
    return changes.where("n_added + n_revised + n_unchanged > 0")


def differing_from_stored(screened: DataFrame, stored: DataFrame) -> DataFrame:
    """Exclude pages that are already the only source of their request's rows in ``stored``."""
    has_single_source = "count(page_id) = count(*) AND min(page_id) = max(page_id)"
    source_pages = summarize(
        stored, REQUEST_KEY, is_sole=has_single_source, page_id="max(page_id)"
    )
    return screened.join(
        source_pages.where("is_sole"), [*REQUEST_KEY, "page_id"], "left_anti"
    )


def newer_than_stored(screened: DataFrame, stored: DataFrame) -> DataFrame:
    """Return pages whose request has either no source page in ``stored`` or only older ones."""
    source_pages = (
        stored.where("page_id IS NOT NULL")
        .select(*REQUEST_KEY, "fetched_at", "page_id")
        .distinct()
    )
    latest_loaded = summarize(
        source_pages, REQUEST_KEY, loaded="max(struct(fetched_at, page_id))"
    )
    is_newer = "loaded IS NULL OR struct(fetched_at, page_id) > loaded"
    return (
        screened.join(latest_loaded, REQUEST_KEY, "left").where(is_newer).drop("loaded")
    )
