"""Jobs that load landed pages into the fact table and compact it."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from erario.functions.numbers import total
from erario.operators import continuation, loading, logs
from erario.operators.facts import current_rows
from erario.operators.frames import extend, project, summarize, union
from erario.operators.grid import RequestGrid
from erario.operators.skew import Lookup
from erario.schemas import GOVERNMENT_KEY, REQUEST_KEY
from erario.session import run_concurrently
from erario.sources.database import Database, publish_facts
from erario.sources.scratch import materialize, materialized, working_tables
from erario.sources.tables import KeySet
from erario.sources.text_files import write_log_lines
from erario.sources.warehouse import FactTable, Warehouse

STAGE = "load"

# Takes valid pages and the stored rows for their requests, and returns the pages to load.
PageSelector = Callable[[DataFrame, DataFrame], DataFrame]


def load_facts(
    request_grid: RequestGrid, pages: DataFrame, warehouse: Warehouse
) -> None:
    """Upsert the rows of the latest valid page for each request in the grid.

    The new rows replace all of the request's stored rows, so this job handles initial loads, reruns and
    refreshes of a year. Requests that have no valid page or are already up to date are left unchanged.
    Rejected pages and unmapped districts are quarantined.
    """
    with materialized(
        loading.validate_and_deduplicate_fact_pages(request_grid.answering(pages)),
        "pages",
    ) as validated:
        run_concurrently(
            warehouse.spark,
            lambda: replace_requests(
                validated, warehouse.facts, loading.differing_from_stored
            ),
            lambda: _write_quarantine_and_metrics(request_grid, validated, warehouse),
        )


def append_load(
    request_grid: RequestGrid, pages: DataFrame, warehouse: Warehouse
) -> None:
    """Like ``load_facts``, but append to the stored rows to preserve the history of revised lines.

    A page is appended only if it is newer than every page already loaded for its request, so reruns are idempotent.
    """
    with materialized(
        loading.validate_and_deduplicate_fact_pages(request_grid.answering(pages)),
        "pages",
    ) as validated:
        newer_pages = loading.newer_than_stored(
            validated, warehouse.facts.read().where(request_grid.in_years)
        )
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.facts.append(loading.extract_fact_rows(newer_pages)),
            lambda: _write_quarantine_and_metrics(request_grid, validated, warehouse),
        )


def load_paginated_reports(
    request_grid: RequestGrid,
    pages: DataFrame,
    continuation_pages: DataFrame,
    warehouse: Warehouse,
) -> None:
    """Like ``load_facts``, but combine each report's first page with its continuation pages.

    Upserts each request's latest complete report, or its latest report if none is complete, in a single commit.
    Rejected pages, orphaned continuation pages and incomplete reports are recorded in the quarantine.
    """
    with working_tables() as materialize_table:
        validated = materialize_table(
            continuation.validate_pages(request_grid, pages, continuation_pages),
            "pages",
        )
        linked = materialize_table(
            continuation.link_to_first_page(validated), "linked-pages"
        )
        selected = materialize_table(continuation.chosen_pages(linked), "chosen-pages")
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.facts.upsert(
                continuation.build_fact_rows(validated, selected), REQUEST_KEY
            ),
            lambda: warehouse.quarantine.add(
                "whole_reports", continuation.build_quarantine_records(linked, selected)
            ),
        )


def resume_load(
    request_grid: RequestGrid, pages: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Load only the requests missing from the fact table, leaving stored rows unchanged.

    Returns one row per missing request with the loaded page, if any, and the row count and amounts added.
    """
    loaded_requests = (
        warehouse.facts.read()
        .where(request_grid.in_years)
        .select(*REQUEST_KEY)
        .distinct()
    )
    planned_requests = (
        request_grid.requests().where("code IS NOT NULL").select(*REQUEST_KEY)
    )
    # Materialize now, because this is derived from the fact table, which is about to change.
    pending_requests = materialize(
        planned_requests.join(loaded_requests, REQUEST_KEY, "left_anti"),
        "open-requests",
    )

    responses = Lookup.of(pending_requests, REQUEST_KEY).join(
        request_grid.answering(pages), spread_by="page_id", how="semi"
    )
    with materialized(
        loading.validate_and_deduplicate_fact_pages(responses), "pages"
    ) as validated:
        # Write the facts last: once they are committed, a restart skips these requests.
        _write_quarantine_and_metrics(request_grid, validated, warehouse)
        warehouse.facts.append(loading.extract_fact_rows(validated))

    load_stats = summarize(
        warehouse.facts.read().where(
            f"{request_grid.in_years} AND page_id IS NOT NULL"
        ),
        REQUEST_KEY,
        page_id="max(page_id)",
        n_added="count(*)",
        pim_added=total("pim"),
        devengado_added=total("devengado"),
    )
    return pending_requests.join(load_stats, REQUEST_KEY, "left").fillna(
        0, ["n_added", "pim_added", "devengado_added"]
    )


def load_database(
    request_grid: RequestGrid,
    pages: DataFrame,
    database: Database,
    warehouse: Warehouse,
) -> DataFrame:
    """Append each request's latest valid page directly to a database table, in one transaction per request.

    No page is appended twice for a request. Returns the load receipts. The warehouse stores only those receipts,
    load metrics and quarantine records. Pages the database rejects are quarantined with the reason ``insert_error``.
    """
    with materialized(
        loading.validate_and_deduplicate_fact_pages(request_grid.answering(pages)),
        "pages",
    ) as validated:
        _write_quarantine_and_metrics(request_grid, validated, warehouse)
        rows = extend(loading.extract_fact_rows(validated), id="bigint(NULL)")
        receipts = publish_facts(
            rows, database, f"{warehouse.folder}/database_receipts.parquet"
        )
        failed_pages = receipts.where("status = 'rolled_back'").join(
            validated, [*REQUEST_KEY, "page_id"]
        )
        quarantine_records = project(
            failed_pages,
            "ubigeo",
            "page_id",
            "url",
            "fetched_at",
            reason="'insert_error'",
            raw="error",
        )
        warehouse.quarantine.add(STAGE, quarantine_records)
    return receipts


def compact(warehouse: Warehouse) -> None:
    """Rewrite the fact table in place with only the current row of each line."""
    if not warehouse.facts.exists():
        raise FileNotFoundError(f"there is no fact table in {warehouse.folder}")
    warehouse.facts.overwrite(current_rows(warehouse.facts.read()))


def replace_requests(
    validated: DataFrame, table: FactTable, select_pages: PageSelector
) -> None:
    """Upsert the rows of the valid pages returned by ``select_pages``, replacing their requests' stored rows."""
    valid_pages = loading.filter_valid_pages(validated)
    if not table.exists():
        table.overwrite(loading.extract_fact_rows(valid_pages))
        return
    stored_rows = KeySet.of(valid_pages, REQUEST_KEY).matching(table.read())
    with materialized(
        select_pages(valid_pages, stored_rows), "chosen-pages"
    ) as selected:
        table.upsert(loading.extract_fact_rows(selected), REQUEST_KEY)


def export_logs(request_grid: RequestGrid, warehouse: Warehouse, folder: str) -> None:
    """Export the grid's load metrics and rejections as text logs for log monitoring tools."""
    metrics = warehouse.load_metrics.read().where(request_grid.in_years)
    governments = Lookup.of(request_grid.mapped.select(*GOVERNMENT_KEY), GOVERNMENT_KEY)
    loaded = governments.join(metrics, spread_by="page_id", how="semi")
    quarantine_records = warehouse.quarantine.read().where(f"stage = '{STAGE}'")
    rejected = request_grid.answering(
        quarantine_records.select("page_id", "url", "found_at", "reason", "position")
    )
    write_log_lines(
        union(logs.format_load_lines(loaded), logs.format_error_lines(rejected)), folder
    )


def _write_quarantine_and_metrics(
    request_grid: RequestGrid, validated: DataFrame, warehouse: Warehouse
) -> None:
    unmapped = project(request_grid.unmapped, "ubigeo", reason="'unmapped_place'")
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.quarantine.add(
            STAGE, union(loading.rejections(validated), unmapped)
        ),
        lambda: warehouse.load_metrics.append_absent(
            loading.load_metrics(validated), ["page_id", "ubigeo"]
        ),
    )
