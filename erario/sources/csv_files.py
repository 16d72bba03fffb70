"""Read and write CSV files: UTF-8, semicolon-delimited, quotes escaped by doubling and one header per file."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from erario.schemas import Schema, to_ddl
from erario.sources.folders import OutputFolder

_CSV_OPTIONS = {
    "sep": ";",
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "header": "true",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Quoted line breaks make CSV files non-splittable, so cap the file size.
_MAX_RECORDS_PER_FILE = 1_000_000


def write_csv(
    df: DataFrame,
    path: str,
    *,
    keep_empty_text: bool,
    partition_by: Sequence[str] = (),
    append: bool = False,
) -> None:
    """Write the DataFrame as CSV, overwriting or appending to the folder.

    Nulls are written as empty fields. So are empty strings, unless ``keep_empty_text`` is set, which quotes them.
    """
    writer = df.write.partitionBy(*partition_by).options(
        **_CSV_OPTIONS,
        emptyValue='""' if keep_empty_text else "",
        maxRecordsPerFile=_MAX_RECORDS_PER_FILE,
    )
    folder = OutputFolder(df.sparkSession, path)
    if append:
        folder.change(writer.csv)
    else:
        folder.replace(writer.csv)


def read_csv(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read files written by ``write_csv``, matching columns by position.

    Unquoted empty fields become nulls, and quoted empty fields become empty strings.
    """
    # With the default nullValue (the empty string), Spark would read quoted empty strings as null.
    reader = spark.read.schema(to_ddl(schema)).options(
        **_CSV_OPTIONS, multiLine="true", mode="FAILFAST", nullValue=uuid.uuid4().hex
    )
    return reader.csv(path).selectExpr(*schema)
