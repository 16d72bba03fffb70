"""Streaming ingestion of pages into the fact table, the JSON documents and an archive."""

from pyspark.sql import DataFrame, SparkSession

from erario.functions import times
from erario.operators import documents, loading
from erario.operators.frames import extend, project, summarize, union
from erario.operators.grid import RequestGrid
from erario.operators.skew import Lookup, find_hot_values
from erario.plans import loads, publishing
from erario.schemas import PAGES, REQUEST_KEY
from erario.session import run_concurrently
from erario.sources.document_folder import DocumentFolder
from erario.sources.scratch import materialized
from erario.sources.tables import KeySet, ParquetTable
from erario.sources.warehouse import Quarantine, Warehouse
from erario.streaming.jobs import StreamJob

_DELIVERY_KEY_EXPR = "concat_ws(' ', string(unix_micros(fetched_at)), coalesce(html_sha256, 'no-body'), url)"


def pages_to_facts(
    pages: DataFrame,
    request_grid: RequestGrid,
    warehouse: Warehouse,
    fold_every: int = 20,
) -> StreamJob:
    """Build a job that upserts each request's facts from its latest valid page, regardless of arrival order.

    Upserting scattered requests rewrites much of the fact table, so each batch only stages its parsed pages in the
    warehouse's ``waiting_pages``. They are merged into the fact table every ``fold_every`` batches and when the job has
    caught up. Fact rows reference their source page, so staging or merging a page twice does not change the result.
    """
    staging_table = warehouse.waiting_pages

    def merge_staged_pages() -> None:
        if not (staged_pages := staging_table.read()).isEmpty():
            with materialized(
                loading.drop_superseded(staged_pages, REQUEST_KEY), "pages"
            ) as latest_pages:
                loads.replace_requests(
                    latest_pages, warehouse.facts, loading.newer_than_stored
                )
            staging_table.overwrite(staged_pages.limit(0))

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with materialized(
            loading.validate_and_deduplicate_fact_pages(request_grid.answering(batch)),
            "pages",
        ) as validated:
            run_concurrently(
                warehouse.spark,
                lambda: staging_table.append(loading.filter_valid_pages(validated)),
                lambda: warehouse.quarantine.add_batch(
                    loads.STAGE, loading.rejections(validated)
                ),
            )
        if (batch_id + 1) % fold_every == 0:
            merge_staged_pages()

    return StreamJob(pages, process_batch, on_caught_up=merge_staged_pages)


def pages_to_documents(
    pages: DataFrame,
    request_grid: RequestGrid,
    folder: DocumentFolder,
    quarantine: Quarantine,
) -> StreamJob:
    """Build a job that merges each valid page's records into its government's document, skipping existing records.

    The first batch normalizes all documents in the request grid. Later batches rewrite only the
    documents they have records for.
    """

    def add_records(validated_pages: DataFrame, doc_keys: DataFrame) -> None:
        records = documents.extract_page_records(validated_pages)
        publishing.merge_records(
            folder,
            doc_keys,
            documents.deduplicate_records(records),
            find_hot_values(records, "doc_key"),
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        validated = documents.validate_pages(request_grid.answering(batch))
        with materialized(
            loading.prune_validated_pages(validated, documents.DOCUMENT_REQUEST_KEY),
            "pages",
        ) as pruned:
            doc_keys = (
                request_grid.mapped
                if batch_id == 0
                else loading.filter_valid_pages(pruned).select("doc_key").distinct()
            )
            run_concurrently(
                folder.spark,
                lambda: add_records(pruned, doc_keys),
                lambda: quarantine.add_batch(
                    publishing.STAGE, loading.rejections(pruned)
                ),
            )

    return StreamJob(pages, process_batch)


def open_archive_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the page archive table, partitioned by fetch month."""
    schema = {**PAGES, "html_sha256": "STRING", "html_bytes": "BIGINT", "month": "DATE"}
    return ParquetTable(spark, path, schema, partition_by=["month"])


def pages_to_archive(pages: DataFrame, archive: ParquetTable) -> StreamJob:
    """Build a job that archives each delivery (URL, fetch time and body) once, however late duplicates arrive.

    Each batch is deduplicated against archived pages with the same fetch times, which avoids an
    unbounded state store. Deduplication shuffles only digests; page bodies go directly from the
    scan to the archive. Duplicates must have distinct ``page_id`` values, as in the landing table.
    """

    def process_batch(batch: DataFrame, _: int) -> None:
        enriched = extend(
            batch,
            html_sha256="sha2(html, 256)",
            html_bytes="octet_length(html)",
            month=f"trunc({times.utc_date('fetched_at')}, 'month')",
        )
        incoming = extend(enriched, delivery=_DELIVERY_KEY_EXPR)
        with materialized(
            incoming.select("delivery", "page_id", "month", "fetched_at"), "digests"
        ) as digests:
            flagged = _find_duplicate_deliveries(digests, archive).join(
                incoming, spread_by="page_id", how="left"
            )
            archive.append(
                flagged.where(
                    "first_id IS NULL OR (page_id = first_id AND NOT is_archived)"
                )
            )

    return StreamJob(pages, process_batch)


def _find_duplicate_deliveries(digests: DataFrame, archive: ParquetTable) -> Lookup:
    """Return a lookup of incoming deliveries that are duplicated within the batch or already archived."""
    archived_candidates = KeySet.of(digests, ["month", "fetched_at"]).matching(
        archive.read()
    )
    delivery_stats = summarize(
        union(digests, project(archived_candidates, delivery=_DELIVERY_KEY_EXPR)),
        ["delivery"],
        first_id="min(page_id)",
        is_archived="any(page_id IS NULL)",
        n_copies="count(*)",
    )
    return Lookup.of(
        delivery_stats.where("first_id IS NOT NULL AND n_copies > 1").drop("n_copies"),
        ["delivery"],
    )
