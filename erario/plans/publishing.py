"""Jobs that publish spending data as one JSON document per government."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from erario.operators import documents, loading
from erario.operators.frames import union
from erario.operators.grid import RequestGrid
from erario.operators.skew import find_hot_values
from erario.session import run_concurrently
from erario.sources.document_folder import DocumentFolder
from erario.sources.scratch import materialize, materialized
from erario.sources.warehouse import Quarantine

STAGE = "documents"


def export_documents(
    request_grid: RequestGrid,
    pages: DataFrame,
    folder: DocumentFolder,
    quarantine: Quarantine,
) -> None:
    """Overwrite each government's document with the rows of its latest valid pages, as fetched."""

    def write(records: DataFrame) -> None:
        folder.write_records(records, documents.PAGE_ORDER, keys=request_grid.mapped)

    _publish_pages(request_grid, pages, quarantine, write)


def rebuild_documents(
    request_grid: RequestGrid,
    pages: DataFrame,
    folder: DocumentFolder,
    quarantine: Quarantine,
) -> None:
    """Overwrite the entire folder with documents of deduplicated, sorted records."""

    def write(records: DataFrame) -> None:
        folder.replace_all(
            lambda staging_folder: _write_merged(
                staging_folder,
                request_grid.mapped,
                documents.build_merge_candidates(records),
            )
        )

    _publish_pages(request_grid, pages, quarantine, write)


def merge_documents(
    request_grid: RequestGrid,
    pages: DataFrame,
    folder: DocumentFolder,
    quarantine: Quarantine,
) -> None:
    """Merge new records from each government's latest valid pages into its document."""
    _publish_pages(
        request_grid,
        pages,
        quarantine,
        lambda records: merge_records(folder, request_grid.mapped, records),
    )


def merge_records(
    folder: DocumentFolder,
    keys: DataFrame,
    records: DataFrame,
    hot_keys: Sequence[str] = (),
) -> None:
    """Merge new records into the documents listed in ``keys``, leaving other documents untouched.

    The merge is insert-only, and a missing or corrupt document is treated as empty. ``hot_keys`` lists documents
    that receive a large number of records. Task retries are idempotent: a retry that finds its document already
    rewritten writes the same content again.
    """
    stored = folder.select(keys)
    candidates = documents.build_merge_candidates(
        records, documents.explode_records(stored.bodies, with_json=True)
    )
    _write_merged(folder, keys, candidates, large=[*stored.large, *hot_keys])


def compact_documents(folder: DocumentFolder, quarantine: Quarantine) -> DataFrame:
    """Deduplicate each document to the last-added version of each line, and return those rows with ``n_stored``.

    Merges are insert-only, so summing an uncompacted document double-counts revised lines. Corrupt
    documents are left untouched and recorded in the quarantine.
    """
    stored = _read_and_validate(folder, quarantine)
    # Materialize first, because the source files are about to be overwritten.
    latest_records = materialize(
        documents.last_versions(documents.explode_records(stored, with_json=True)),
        "last-versions",
    )
    folder.write_records(
        latest_records,
        ["t", "c", "pos"],
        large=find_hot_values(latest_records, "doc_key"),
    )
    return latest_records


def publish_history(facts: DataFrame, folder: DocumentFolder) -> None:
    """Overwrite the folder with one document per government, containing all of its current lines."""
    records = documents.build_history_records(facts)
    hot_keys = find_hot_values(facts, documents.HISTORY_KEY)
    folder.replace_all(
        lambda staging_folder: staging_folder.write_records(
            records, documents.HISTORY_ORDER, large=hot_keys
        )
    )


def read_documents(
    folder: DocumentFolder,
    entities: DataFrame,
    quarantine: Quarantine,
    all_keys: DataFrame | None = None,
) -> DataFrame:
    """Read all records in the folder into one typed DataFrame. Corrupt documents are quarantined.

    ``all_keys``, if given, must list every document in the folder. It is used to parallelize the scan for empty files.
    """
    return documents.with_ubigeo(
        documents.explode_records(_read_and_validate(folder, quarantine, all_keys)),
        entities,
    )


def _read_and_validate(
    folder: DocumentFolder, quarantine: Quarantine, all_keys: DataFrame | None = None
) -> DataFrame:
    stored = folder.read()
    quarantine.add(
        STAGE, documents.corrupt(union(stored, folder.empty_files(all_keys)))
    )
    return stored


def _write_merged(
    folder: DocumentFolder,
    keys: DataFrame,
    candidates: DataFrame,
    large: Sequence[str] = (),
) -> None:
    folder.write_records(
        candidates,
        documents.MERGED_ORDER,
        keys=keys,
        keep=documents.MERGE_DEDUP_CONDITION,
        large=large,
    )


def _publish_pages(
    request_grid: RequestGrid,
    pages: DataFrame,
    quarantine: Quarantine,
    write: Callable[[DataFrame], None],
) -> None:
    """Write the records of each request's latest valid page, which means at most six pages per document.

    An invalid page is quarantined without affecting the government's other pages.
    """
    validated = documents.validate_pages(request_grid.answering(pages))
    with materialized(
        loading.select_latest_and_rejected(validated, documents.DOCUMENT_REQUEST_KEY),
        "pages",
    ) as deduplicated:
        run_concurrently(
            pages.sparkSession,
            lambda: write(documents.extract_page_records(deduplicated)),
            lambda: quarantine.add(STAGE, loading.rejections(deduplicated)),
        )
