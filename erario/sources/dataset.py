"""Read the input tables with their fixed schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from erario import schemas
from erario.operators.grid import get_all_governments
from erario.sources.folders import FileSystem, settled


@dataclass(frozen=True)
class Dataset:
    """A folder with one ``<table>.parquet`` file or directory per input table.

    The three manually maintained reference tables may instead be ``<table>.csv``, semicolon-delimited with a header.
    """

    spark: SparkSession
    folder: str

    @property
    def entities(self) -> DataFrame:
        """The regional governments and their ids on the source site."""
        return self._read_list("regional_entities", schemas.ENTITIES)

    @property
    def places(self) -> DataFrame:
        """The provinces and districts to fetch."""
        return self._read_list("places", schemas.PLACES)

    @property
    def district_codes(self) -> DataFrame:
        """The current mapping from districts to source site codes."""
        return self._read_list("district_codes", schemas.DISTRICT_CODES)

    @property
    def governments(self) -> DataFrame:
        """All regions, provinces and districts, with their addresses on the source site."""
        return get_all_governments(self.entities, self.places, self.district_codes)

    @property
    def pages(self) -> DataFrame:
        """The raw ingested report pages."""
        return ensure_min_parallelism(
            self._read("report_pages", schemas.PAGES), "page_id"
        )

    @property
    def continued_pages(self) -> DataFrame:
        """Pages from crawls that followed report pagination beyond the first page."""
        return ensure_min_parallelism(
            self._read("continued_pages", schemas.PAGES), "page_id"
        )

    @property
    def facts(self) -> DataFrame:
        """The append-only fact table populated by previous loads."""
        return self._read("budget_facts", schemas.FACTS)

    @property
    def facts_with_lineage(self) -> DataFrame:
        """The facts with lineage columns (source page or file), which are null unless a warehouse recorded them."""
        return self._read("budget_facts", {**schemas.FACTS, **schemas.LINEAGE})

    @property
    def staged_lines(self) -> DataFrame:
        """The lines of CSV files staged for bulk loading."""
        return ensure_min_parallelism(
            self._read("staged_csv", schemas.STAGED_LINES), "file_name", "line_no"
        )

    @property
    def documents(self) -> DataFrame:
        """The text of the published JSON documents."""
        return ensure_min_parallelism(
            self._read("place_documents", schemas.DOCUMENTS), "doc_key"
        )

    @property
    def log_lines(self) -> DataFrame:
        """The log lines from previous loads."""
        return self._read("run_log", schemas.LOG_LINES)

    @property
    def lookup_calls(self) -> DataFrame:
        """The arguments of calls to the spending lookup."""
        return self._read("lookup_calls", schemas.LOOKUP_CALLS)

    def tables(self) -> dict[str, DataFrame]:
        """Return the folder's Parquet tables by name. The fact table includes lineage where available."""
        tables = {}
        for entry in FileSystem(self.spark, self.folder).names_in(self.folder):
            name, _, extension = entry.partition(".")
            if extension == "parquet" and name == "budget_facts":
                tables[name] = self.facts_with_lineage
            elif extension == "parquet" and name.isidentifier():
                tables[name] = self._read(name)
        return tables

    def _read_list(self, table: str, schema: schemas.Schema) -> DataFrame:
        csv_path = f"{self.folder}/{table}.csv"
        if FileSystem(self.spark, self.folder).exists(csv_path):
            return self.spark.read.csv(
                csv_path, schemas.to_ddl(schema), sep=";", header=True, mode="FAILFAST"
            ).distinct()
        return self._read(table, schema)

    def _read(self, table: str, schema: schemas.Schema | None = None) -> DataFrame:
        path = f"{self.folder}/{table}.parquet"
        with settled(self.spark, path):
            return self.spark.read.load(
                path, "parquet", schema and schemas.to_ddl(schema)
            )


def ensure_min_parallelism(df: DataFrame, *partition_keys: str) -> DataFrame:
    """Repartition ``df`` if it has so few partitions that at least half the cores would be idle.

    Spark sizes input splits by compressed bytes, which underestimates the cost of parsing text. Large
    inputs already have enough partitions and are not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, *partition_keys)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )
