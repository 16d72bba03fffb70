"""Build and read the district map file, a JSON object that maps each ``ubigeo`` to the site's code."""

import posixpath

from pyspark.sql import DataFrame, SparkSession

from erario.operators import district_map
from erario.schemas import DISTRICT_CODES
from erario.session import run_concurrently
from erario.sources.document_folder import DocumentFolder
from erario.sources.scratch import materialized
from erario.sources.warehouse import Quarantine

STAGE = "district_map"


def build_district_map(
    pages: DataFrame, places: DataFrame, year: int, path: str, quarantine: Quarantine
) -> None:
    """Write the district map from the given year's province listings. Listings without cells are quarantined."""
    folder, name = _resolve_map_path(pages.sparkSession, path)
    with materialized(
        district_map.validate_listings(pages, places, year), "listings"
    ) as validated:
        run_concurrently(
            pages.sparkSession,
            lambda: folder.write_mapping(
                name, district_map.build_from_listings(validated)
            ),
            lambda: quarantine.add(STAGE, validated.where("reason IS NOT NULL")),
        )


def read_district_map(spark: SparkSession, path: str) -> DataFrame:
    """Read a district map file as a lookup table with the columns ``ubigeo`` and ``code``."""
    folder, name = _resolve_map_path(spark, path)
    return folder.read_mapping(name, *DISTRICT_CODES)


def _resolve_map_path(spark: SparkSession, path: str) -> tuple[DocumentFolder, str]:
    parent, file_name = posixpath.split(path)
    name, extension = posixpath.splitext(file_name)
    if extension != ".json":
        raise ValueError(f"the district map is a .json file, not {path}")
    return DocumentFolder(spark, parent or "."), name
