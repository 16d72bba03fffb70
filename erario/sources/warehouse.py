"""Warehouse storage: the fact table, quarantine, load metrics and documents under one root folder."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from erario import schemas
from erario.functions.text import sql_literal
from erario.operators.frames import extend
from erario.sources.document_folder import DocumentFolder
from erario.sources.scratch import new_scratch_folder
from erario.sources.tables import ParquetTable

LOADED_FILES: schemas.Schema = {
    "file_name": "STRING",
    "digest": "STRING",
    "n_inserted": "BIGINT",
    "pim_inserted": "BIGINT",
}

# ``source`` is the file or document name, ``position`` the row or line within it, and ``raw`` the rejected text.
QUARANTINE: schemas.Schema = {
    "stage": "STRING",
    "reason": "STRING",
    "ubigeo": "STRING",
    "page_id": "BIGINT",
    "url": "STRING",
    "fetched_at": "TIMESTAMP",
    "source": "STRING",
    "position": "BIGINT",
    "raw": "STRING",
    "found_at": "TIMESTAMP",
}

LOAD_METRICS: schemas.Schema = {
    **{name: schemas.FACTS[name] for name in schemas.REQUEST_KEY},
    "page_id": "BIGINT",
    "url": "STRING",
    "fetched_at": "TIMESTAMP",
    "n_rows": "INT",
    "maybe_truncated": "BOOLEAN",
    "loaded_at": "TIMESTAMP",
}

_TYPED_ROW_DDL = ", ".join(
    f"{name}: {schemas.FACTS.get(name, 'STRING')}" for name in schemas.REPORT_CELLS[1:]
)
PENDING_PAGES: schemas.Schema = {
    **{name: schemas.FACTS[name] for name in schemas.REQUEST_KEY},
    "page_id": "BIGINT",
    "fetched_at": "TIMESTAMP",
    "reason": "STRING",
    "report_rows": f"ARRAY<STRUCT<{_TYPED_ROW_DDL}>>",
}


class FactTable(ParquetTable):
    """The fact table, partitioned by year and sorted by place within each file.

    New rows get an ``id`` greater than all existing ids, increasing in source page or file order,
    so the row with the highest id is always the latest version of a budget line.
    """

    _ORDER = (
        "anio",
        "ubigeo",
        "tipo_gasto",
        "nivel_gobierno",
        "acti_proy",
        "row_no",
        "file_name",
        "line_no",
    )

    def __init__(self, spark: SparkSession, path: str) -> None:
        # Loads run province by province, so clustering by province limits the files a reload rewrites.
        province_expr = "substr(ubigeo, 1, 4)"
        super().__init__(
            spark,
            path,
            {**schemas.FACTS, **schemas.LINEAGE},
            ["anio"],
            cluster_by=[province_expr],
        )

    def import_rows(self, facts: DataFrame) -> None:
        """Initialize the table from facts that already have ids. Do nothing if the table exists."""
        if not self.exists():
            self._write(facts.selectExpr(*schemas.FACTS))

    def append(self, df: DataFrame, from_files: DataFrame | None = None) -> None:
        """Append the rows and record ``from_files`` in ``loaded_files`` in the same commit."""
        # Duplicates of a budget line can come from different tasks; only range partitioning preserves their order.
        self._write(
            self._numbered(self._conform(df).repartitionByRange(*self._ORDER)),
            ledger=from_files,
        )

    def loaded_files(self) -> DataFrame:
        """Return every file ever appended, even if none of its rows remain in the table."""
        return ParquetTable(self.spark, self._folder.ledger_path, LOADED_FILES).read()

    def _arrange(self, df: DataFrame) -> DataFrame:
        return self._numbered(super()._arrange(df))

    def _numbered(self, df: DataFrame) -> DataFrame:
        new_id_expr = f"{self.next_serial('id')}L + monotonically_increasing_id()"
        return extend(
            df.sortWithinPartitions(*self._ORDER), id=f"coalesce(id, {new_id_expr})"
        )


class Quarantine(ParquetTable):
    """A table of rejected records and their rejection reasons. Each rejection is stored once."""

    _FINDING = ("stage", "reason", "ubigeo", "page_id", "source", "position")

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, QUARANTINE)

    def add(self, stage: str, rejected: DataFrame, within: str = "true") -> None:
        """Quarantine the records rejected by ``stage``. They may have any subset of the table's columns."""
        rejections = extend(
            rejected, stage=sql_literal(stage), found_at="current_timestamp()"
        )
        self.append_absent(
            rejections,
            self._FINDING,
            within=f"stage = {sql_literal(stage)} AND {within}",
        )

    def add_batch(self, stage: str, rejected_pages: DataFrame) -> None:
        """Quarantine one batch of pages. Their narrow id range lets the duplicate check skip older files."""
        min_page_id, max_page_id = rejected_pages.selectExpr(
            "min(page_id)", "max(page_id)"
        ).first()
        if min_page_id is not None:
            self.add(
                stage,
                rejected_pages,
                within=f"page_id BETWEEN {min_page_id} AND {max_page_id}",
            )


class Warehouse:
    """The output tables and documents written by the jobs."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in a new scratch folder."""
        return cls(spark, new_scratch_folder(spark, "warehouse"))

    @cached_property
    def facts(self) -> FactTable:
        return FactTable(self.spark, f"{self.folder}/budget_facts.parquet")

    @cached_property
    def quarantine(self) -> Quarantine:
        return Quarantine(self.spark, f"{self.folder}/quarantine.parquet")

    @cached_property
    def load_metrics(self) -> ParquetTable:
        """Row counts per government and loaded page."""
        return ParquetTable(
            self.spark, f"{self.folder}/load_metrics.parquet", LOAD_METRICS
        )

    @cached_property
    def waiting_pages(self) -> ParquetTable:
        """Staging table for parsed pages that a stream has ingested but not yet merged into the fact table."""
        return ParquetTable(
            self.spark, f"{self.folder}/waiting_pages.parquet", PENDING_PAGES
        )

    @cached_property
    def documents(self) -> DocumentFolder:
        return DocumentFolder(self.spark, f"{self.folder}/documents")

    @property
    def district_map_path(self) -> str:
        return f"{self.folder}/district_map.json"
