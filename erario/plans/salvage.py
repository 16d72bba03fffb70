"""Recover valid rows from pages that a regular load would reject entirely."""

from pyspark.sql import DataFrame

from erario.operators import extraction
from erario.operators.frames import extend
from erario.sources.folders import FileSystem, OutputFolder

GOOD = "good_rows.parquet"
QUARANTINED = "quarantined_rows.parquet"


def salvage_rows(pages: DataFrame, folder: str) -> DataFrame:
    """Parse all report rows and write them to two tables under ``folder`` in a single pass.

    ``GOOD`` holds the valid rows. ``QUARANTINED`` holds the invalid rows with their URL and raw cell
    text. Returns the union of both tables.
    """
    spark = pages.sparkSession
    rows = extend(extraction.typed_rows(pages), url="if(bad_column IS NULL, NULL, url)")

    def write_tables(staging_path: str) -> None:
        routed = extend(
            rows, target=f"if(bad_column IS NULL, '{GOOD}', '{QUARANTINED}')"
        )
        routed.write.partitionBy("target").parquet(staging_path)
        fs = FileSystem(spark, staging_path)
        for table in (GOOD, QUARANTINED):
            fs.make_folder(f"{staging_path}/target={table}")
            fs.move(f"{staging_path}/target={table}", f"{staging_path}/{table}")

    OutputFolder(spark, folder).replace(write_tables)
    return spark.read.schema(rows.schema).parquet(
        f"{folder}/{GOOD}", f"{folder}/{QUARANTINED}"
    )
