"""Queries that load the fact table from pages and CSV files."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from erario.operators import grid, loading, logs
from erario.operators.grid import RequestGrid
from erario.plans import csv_route, district_map, full_build, loads
from erario.queries import LAST_CLOSED_YEAR, RUNNING_YEAR
from erario.schemas import CLOSED_YEARS, FACT_COLUMNS, NUMERIC_COLUMNS, REQUEST_KEY
from erario.sources.dataset import Dataset
from erario.sources.scratch import new_scratch_folder
from erario.sources.text_files import read_log_lines
from erario.sources.warehouse import Warehouse


def load_regional_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load regional government pages into an empty warehouse and return the fact table."""
    dataset = Dataset(spark, data_dir)
    return _load_into_empty_warehouse(dataset, grid.get_regions(dataset.entities))


def load_province_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load province pages into an empty warehouse and return the fact table."""
    dataset = Dataset(spark, data_dir)
    return _load_into_empty_warehouse(dataset, grid.get_provinces(dataset.places))


def load_district_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load district pages, resolved through the code map, into an empty warehouse and return the fact table."""
    dataset = Dataset(spark, data_dir)
    return _load_into_empty_warehouse(
        dataset, grid.get_districts(dataset.places, dataset.district_codes)
    )


def load_continued_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load reports for all three levels, including continuation pages, and return the fact table."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    loads.load_paginated_reports(
        RequestGrid(dataset.governments),
        dataset.pages,
        dataset.continued_pages,
        warehouse,
    )
    facts_df = warehouse.facts.read()
    return facts_df.select(
        *REQUEST_KEY,
        "row_no",
        "page_id",
        "page_no",
        "codigo",
        "descri",
        *NUMERIC_COLUMNS,
        "complete",
    )


def build_district_map(
    spark: SparkSession, data_dir: str, year: int = RUNNING_YEAR
) -> DataFrame:
    """Build the district code map from the year's listings and read it back from its JSON file."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    path = warehouse.district_map_path
    district_map.build_district_map(
        dataset.pages, dataset.places, year, path, warehouse.quarantine
    )
    return district_map.read_district_map(spark, path)


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse from the landed pages alone and summarize its contents by government and year."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    full_build.build_warehouse(
        dataset.entities,
        dataset.places,
        dataset.pages,
        warehouse,
        CLOSED_YEARS,
        RUNNING_YEAR,
    )
    return full_build.contents(warehouse.facts.read())


def resume_district_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume the load for district requests missing from the fact table and report what was added for each."""
    dataset = Dataset(spark, data_dir)
    district_grid = RequestGrid(
        grid.get_districts(dataset.places, dataset.district_codes)
    )
    return loads.resume_load(
        district_grid, dataset.pages, _copy_stored_facts(dataset)
    ).drop("nivel_gobierno")


def refresh_year_facts(
    spark: SparkSession, data_dir: str, year: int = LAST_CLOSED_YEAR
) -> DataFrame:
    """Overwrite the stored rows of refetched requests and return the year's facts."""
    return _load_year(Dataset(spark, data_dir), year, loads.load_facts)


def append_year_facts(
    spark: SparkSession, data_dir: str, year: int = LAST_CLOSED_YEAR
) -> DataFrame:
    """Append the rows of refetched requests as new versions and return the year's facts."""
    return _load_year(Dataset(spark, data_dir), year, loads.append_load)


def preview_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the lines and amounts that loading each request's latest page would add, remove or revise."""
    dataset = Dataset(spark, data_dir)
    matched_pages_df = RequestGrid(dataset.governments).answering(dataset.pages)
    return loading.compute_pending_changes(
        loading.validate_and_deduplicate_fact_pages(matched_pages_df), dataset.facts
    )


def write_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all levels, export the text logs and read them back as a typed table."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    full_grid = RequestGrid(dataset.governments)
    log_folder = f"{warehouse.folder}/logs"
    loads.load_facts(full_grid, dataset.pages, warehouse)
    loads.export_logs(full_grid, warehouse, log_folder)
    return logs.parse_log(read_log_lines(spark, log_folder))


def stage_province_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage province pages as CSV files and read the records back."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    province_grid = RequestGrid(grid.get_provinces(dataset.places))
    return csv_route.stage_csv(
        province_grid, dataset.pages, f"{warehouse.folder}/staged", warehouse.quarantine
    )


def load_staged_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-load the staged files into a copy of the stored facts and return the outcome per file."""
    dataset = Dataset(spark, data_dir)
    return csv_route.bulk_load(dataset.staged_lines, _copy_stored_facts(dataset))


def parse_staged_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each staged line and return its status, plus its typed values if it is valid."""
    return csv_route.salvage_lines(
        Dataset(spark, data_dir).staged_lines, Warehouse.scratch(spark).quarantine
    )


def export_facts_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the current facts to CSV, partitioned by year, and read them back."""
    return csv_route.export_facts(
        Dataset(spark, data_dir).facts, new_scratch_folder(spark, "csv-export")
    )


def _load_into_empty_warehouse(data: Dataset, governments_df: DataFrame) -> DataFrame:
    warehouse = Warehouse.scratch(data.spark)
    loads.load_facts(RequestGrid(governments_df), data.pages, warehouse)
    return warehouse.facts.read().selectExpr("page_id", "row_no", *FACT_COLUMNS)


def _load_year(
    data: Dataset,
    year: int,
    load_fn: Callable[[RequestGrid, DataFrame, Warehouse], None],
) -> DataFrame:
    warehouse = _copy_stored_facts(data)
    year_grid = RequestGrid(data.governments, [year])
    load_fn(year_grid, data.pages, warehouse)
    facts_df = warehouse.facts.read().where(year_grid.in_years)
    return facts_df.selectExpr(
        "if(page_id IS NULL, id, NULL) AS stored_id", "page_id", *FACT_COLUMNS
    )


def _copy_stored_facts(data: Dataset) -> Warehouse:
    warehouse = Warehouse.scratch(data.spark)
    warehouse.facts.import_rows(data.facts)
    return warehouse
