"""Restartable end-to-end job that builds a queryable warehouse from landed pages."""

from collections.abc import Callable, Sequence
from urllib.parse import quote

from pyspark.sql import DataFrame

from erario.functions.numbers import totals
from erario.operators import grid, lookup
from erario.operators.facts import BY_FUNCTION_FILTER
from erario.operators.frames import summarize
from erario.plans.district_map import build_district_map, read_district_map
from erario.plans.loads import load_facts
from erario.schemas import GOVERNMENT_YEAR_KEY, HEADLINE_AMOUNT_COLUMNS
from erario.sources.folders import FileSystem
from erario.sources.warehouse import Warehouse


def build_warehouse(
    entities: DataFrame,
    places: DataFrame,
    pages: DataFrame,
    warehouse: Warehouse,
    years: Sequence[int],
    listing_year: int,
    run_name: str = "initial",
) -> None:
    """Rebuild the district map, use it to load all three government levels, and register the SQL spending lookup.

    Each completed stage writes a marker file to the warehouse, keyed by run name and years, so a rerun with
    the same arguments skips it. Use a new ``run_name`` to ingest pages that have landed since.
    """
    spark = warehouse.spark
    run_folder = f"{warehouse.folder}/runs/{quote(run_name, safe='')}-{listing_year}"

    def map_districts() -> None:
        build_district_map(
            pages,
            places,
            listing_year,
            warehouse.district_map_path,
            warehouse.quarantine,
        )

    def load_all_levels() -> None:
        district_codes = read_district_map(spark, warehouse.district_map_path)
        load_facts(
            grid.RequestGrid(
                grid.get_all_governments(entities, places, district_codes), years
            ),
            pages,
            warehouse,
        )

    stages: dict[str, Callable[[], None]] = {
        "district-map": map_districts,
        "facts-" + "-".join(map(str, sorted(years))): load_all_levels,
    }
    fs = FileSystem(spark, warehouse.folder)
    for name, run_stage in stages.items():
        marker_path = f"{run_folder}/{name}.done"
        if not fs.exists(marker_path):
            run_stage()
            fs.write_text(marker_path, "")
    lookup.register_sql_function(warehouse.facts.read())


def contents(facts: DataFrame) -> DataFrame:
    """Summarize a fact table per government and year: request count, row count and by-function report totals."""
    return summarize(
        facts,
        GOVERNMENT_YEAR_KEY,
        n_requests="count(DISTINCT tipo_gasto, acti_proy)",
        n_rows="count(*)",
        **totals(HEADLINE_AMOUNT_COLUMNS, where=BY_FUNCTION_FILTER),
    )
