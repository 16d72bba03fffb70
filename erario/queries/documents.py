"""Queries that write, merge, read and validate the JSON documents."""

from pyspark.sql import DataFrame, SparkSession

from erario.operators import documents, grid
from erario.operators.frames import extend, project
from erario.operators.grid import RequestGrid
from erario.plans import publishing
from erario.queries import LAST_CLOSED_YEAR, RUNNING_YEAR
from erario.sources.dataset import Dataset
from erario.sources.warehouse import Warehouse


def export_regional_documents(
    spark: SparkSession, data_dir: str, year: int = RUNNING_YEAR
) -> DataFrame:
    """Export the year's figures, as fetched, to regional documents and return their records."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    region_grid = RequestGrid(grid.get_regions(dataset.entities), [year])
    publishing.export_documents(
        region_grid, dataset.pages, warehouse.documents, warehouse.quarantine
    )
    return documents.explode_records(warehouse.documents.read())


def rebuild_regional_documents(
    spark: SparkSession, data_dir: str, year: int = RUNNING_YEAR
) -> DataFrame:
    """Rebuild the folder of stored regional documents from the year's pages and return its records."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    warehouse.documents.write_bodies(dataset.documents.where("length(doc_key) = 3"))
    region_grid = RequestGrid(grid.get_regions(dataset.entities), [year])
    publishing.rebuild_documents(
        region_grid, dataset.pages, warehouse.documents, warehouse.quarantine
    )
    return documents.explode_records(warehouse.documents.read())


def merge_province_documents(
    spark: SparkSession, data_dir: str, year: int = RUNNING_YEAR
) -> DataFrame:
    """Merge the year's figures into the stored province documents and return their records."""
    dataset = Dataset(spark, data_dir)
    return _run_document_merge(
        dataset, RequestGrid(grid.get_provinces(dataset.places), [year])
    )


def merge_district_documents(
    spark: SparkSession, data_dir: str, year: int = RUNNING_YEAR
) -> DataFrame:
    """Merge the year's figures into the stored documents of mapped districts and return their records."""
    dataset = Dataset(spark, data_dir)
    return _run_document_merge(
        dataset,
        RequestGrid(grid.get_districts(dataset.places, dataset.district_codes), [year]),
    )


def compact_place_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the stored documents and return their records, with each line's version count before compaction."""
    warehouse = Warehouse.scratch(spark)
    line_key_expr = f"struct({', '.join(documents.DOCUMENT_LINE_KEY)})"
    warehouse.documents.write_bodies(Dataset(spark, data_dir).documents)
    counts_df = project(
        publishing.compact_documents(warehouse.documents, warehouse.quarantine),
        "n_stored",
        line=line_key_expr,
    )
    return (
        extend(
            documents.explode_records(warehouse.documents.read()), line=line_key_expr
        )
        .join(counts_df, "line")
        .drop("line")
    )


def publish_fact_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each government's full history as a document and return the records."""
    folder = Warehouse.scratch(spark).documents
    publishing.publish_history(Dataset(spark, data_dir).facts, folder)
    return documents.replace_doc_key_with_ubigeo(
        documents.explode_records(folder.read())
    )


def read_place_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored documents to files and read them back as one typed table."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    warehouse.documents.write_bodies(dataset.documents)
    return publishing.read_documents(
        warehouse.documents,
        dataset.entities,
        warehouse.quarantine,
        all_keys=dataset.documents,
    )


def audit_place_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each stored or expected document is present, valid, sorted and free of duplicates and conflicts."""
    dataset = Dataset(spark, data_dir)
    return documents.audit_documents(
        dataset.documents, dataset.entities, dataset.places
    )


def reconcile_documents_with_facts(
    spark: SparkSession, data_dir: str, year: int = LAST_CLOSED_YEAR
) -> DataFrame:
    """Count the year's budget lines that match the fact table, per document."""
    dataset = Dataset(spark, data_dir)
    return documents.reconcile_with_facts(
        dataset.documents, dataset.entities, dataset.facts, year
    )


def _run_document_merge(data: Dataset, request_grid: RequestGrid) -> DataFrame:
    warehouse = Warehouse.scratch(data.spark)
    warehouse.documents.write_bodies(data.documents)
    publishing.merge_documents(
        request_grid, data.pages, warehouse.documents, warehouse.quarantine
    )
    return documents.explode_records(warehouse.documents.read(request_grid.mapped))
