"""Build, validate and diff the mapping from districts to the codes used in the site's URLs."""

from pyspark.sql import DataFrame

from erario.functions.text import extract
from erario.operators import extraction, grid, loading
from erario.operators.frames import extend, project, summarize
from erario.operators.skew import Lookup
from erario.schemas import REPORT_CELLS, ROW_WIDTH

# Listing items have the format "ubigeo-code: name".
_UBIGEO_PATTERN = r"\A([0-9]+)-"
_CODE_PATTERN = r"-([0-9]+):"


def validate_listings(pages: DataFrame, places: DataFrame, year: int) -> DataFrame:
    """Return each province's latest listing with cells for the year, plus all empty listings with a ``reason``."""
    listings = grid.filter_pages_by_year(pages, [year]).where("kind = 'listing'")
    provinces = Lookup.of(grid.get_provinces(places).select("area"), ["area"])
    parsed = extend(
        extraction.with_cells(
            provinces.join(listings, spread_by="page_id", how="semi")
        ),
        reason=f"nullif({extraction.emptiness('array_size(cells)')}, 'no_rows')",
    )
    return loading.drop_superseded(
        parsed.select("area", "page_id", "url", "fetched_at", "reason", "cells"),
        ["area"],
    )


def build_from_listings(validated_listings: DataFrame) -> DataFrame:
    """Build the district map. For a duplicated district, keep the last entry from the highest province code."""
    cells = validated_listings.selectExpr(
        "area", "posexplode(cells) AS (cell_index, item)"
    )
    entries = project(
        cells.where(f"cell_index % {ROW_WIDTH} = {REPORT_CELLS.index('item')}"),
        "area",
        "cell_index",
        ubigeo=extract("item", _UBIGEO_PATTERN),
        code=extract("item", _CODE_PATTERN),
    ).where("ubigeo IS NOT NULL AND code IS NOT NULL")
    return summarize(entries, ["ubigeo"], code="max_by(code, struct(area, cell_index))")


def check(places: DataFrame, district_codes: DataFrame) -> DataFrame:
    """Compare the district list with the code map and return each district's mapping status."""
    entries = extend(district_codes, province="substr(ubigeo, 1, 4)", in_map="true")
    shared_codes = summarize(
        entries.where("code <> ''"), ["province", "code"], n_users="count(*)"
    ).where("n_users > 1")
    listed_districts = project(
        places.where("length(ubigeo) = 6"), "ubigeo", listed="true"
    )
    return project(
        entries.join(shared_codes, ["province", "code"], "left").join(
            listed_districts, "ubigeo", "full"
        ),
        "ubigeo",
        department="substr(ubigeo, 1, 2)",
        province="substr(ubigeo, 1, 4)",
        code="code",
        status="""CASE
            WHEN listed IS NULL THEN 'not_listed'
            WHEN in_map IS NULL THEN 'unmapped'
            WHEN code IS NULL OR code = '' THEN 'empty_code'
            WHEN n_users IS NOT NULL THEN 'shared_code'
            ELSE 'ok' END""",
    )


def diff_district_maps(
    old_map: DataFrame, new_map: DataFrame, facts: DataFrame
) -> DataFrame:
    """Return the added, removed and recoded entries, each with the number of stored fact rows it affects."""
    old_codes = project(old_map.where("code <> ''"), "ubigeo", old_code="code")
    new_codes = project(new_map, "ubigeo", new_code="code")
    changed = old_codes.join(new_codes, "ubigeo", "full").where(
        "NOT old_code <=> new_code"
    )
    fact_counts = summarize(
        facts.where("nivel_gobierno = 'M'"), ["ubigeo"], n_rows="count(*)"
    )
    return project(
        changed.join(fact_counts, "ubigeo", "left"),
        "ubigeo",
        change="CASE WHEN old_code IS NULL THEN 'added' WHEN new_code IS NULL THEN 'removed' ELSE 'recoded' END",
        old_code="old_code",
        new_code="new_code",
        n_fact_rows="coalesce(n_rows, 0)",
    )
