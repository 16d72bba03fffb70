"""Output tables, stored as plain Parquet folders that any Parquet reader can use."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from erario.operators.frames import project, summarize, union
from erario.operators.skew import fits_broadcast_expr
from erario.schemas import Schema, to_ddl
from erario.sources.folders import OutputFolder


def replace_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return the written table."""
    folder = OutputFolder(df.sparkSession, path)
    folder.replace(df.write.partitionBy(*partition_by).parquet)
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(folder.path)
        .selectExpr(*df.columns)
    )


@dataclass(frozen=True)
class KeySet:
    """Distinct keys for semi and anti joins against a much larger table. Keys must not be null."""

    keys: DataFrame
    bounds: Column
    is_empty: bool

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> "KeySet":
        """Build a key set, computing in one pass its size (for broadcasting) and min/max bounds (for file skipping)."""
        keys = df.selectExpr(*columns).distinct()
        ranges = {name: f"array(min({name}), max({name}))" for name in columns}
        (stats,) = (
            summarize(
                keys,
                [],
                n_keys="count(*)",
                is_small=fits_broadcast_expr(keys),
                **ranges,
            )
            .toArrow()
            .to_pylist()
        )
        bounds = reduce(and_, (F.col(name).between(*stats[name]) for name in columns))
        return cls(
            F.broadcast(keys) if stats["is_small"] else keys,
            bounds,
            stats["n_keys"] == 0,
        )

    def matching(self, df: DataFrame) -> DataFrame:
        return df.where(self.bounds).join(self.keys, self.keys.columns, "left_semi")

    def others(self, df: DataFrame) -> DataFrame:
        return df.join(self.keys, self.keys.columns, "left_anti")


class ParquetTable:
    """A fixed-schema table that supports atomic, incremental writes.

    With ``cluster_by``, rows are clustered by those expressions into evenly sized files;
    without it, rows are written with their existing partitioning.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        partition_by: Sequence[str] = (),
        cluster_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.schema = schema
        self._partition_by = list(partition_by)
        self._cluster_by = list(cluster_by)
        self._folder = OutputFolder(spark, path)
        self._highest: dict[str, int] = {}

    def exists(self) -> bool:
        return self._folder.exists()

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame if the table does not exist yet."""
        if not self.exists():
            return self._conform(self.spark.range(0).drop("id")).limit(0)
        return self._reader().parquet(self._folder.path).selectExpr(*self.schema)

    def next_serial(self, column: str) -> int:
        """Return a positive integer greater than every stored value of the column.

        Later calls filter on the cached maximum, so Parquet statistics let them skip older files.
        """
        max_value = self._highest.get(column, 0)
        if self.exists():
            max_value = (
                self.read()
                .where(f"{column} > {max_value}")
                .selectExpr(f"max({column})")
                .first()[0]
                or max_value
            )
        self._highest[column] = max_value
        return max_value + 1

    def overwrite(self, df: DataFrame) -> None:
        """Replace all stored rows. ``df`` may be derived from this table."""
        self._folder.replace(
            self._arrange(self._conform(df))
            .write.partitionBy(*self._partition_by)
            .parquet
        )

    def append(self, df: DataFrame) -> None:
        """Append the rows, filling missing columns with null."""
        self._write(self._arrange(self._conform(df)))

    def append_absent(
        self, df: DataFrame, keys: Sequence[str], within: str = "true"
    ) -> None:
        """Insert one row per new key, using null-safe equality. ``within`` filters the existing rows to check."""
        key_expr = f"struct({', '.join(keys)})"
        new_rows = project(self._conform(df), "*", row_key=key_expr).dropDuplicates(
            ["row_key"]
        )
        if self.exists():
            new_rows = new_rows.join(
                project(self.read().where(within), row_key=key_expr),
                "row_key",
                "left_anti",
            )
        self.append(new_rows)

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Insert the rows, replacing all existing rows with the same keys. Keys must not be null.

        Only files that contain matching keys are rewritten. ``df`` is evaluated more than once, so it
        should be materialized.
        """
        df = self._conform(df)
        affected_files: list[str] = []
        if self.exists():
            changed_keys = KeySet.of(df, keys)
            if changed_keys.is_empty:
                return
            affected_files = self._files_holding(changed_keys)
            if affected_files:
                existing = self._reader().parquet(
                    *(f"{self._folder.path}/{name}" for name in affected_files)
                )
                df = union(df, changed_keys.others(existing))
        self._write(self._arrange(df), replaced=affected_files)

    def _arrange(self, df: DataFrame) -> DataFrame:
        """Cluster rows for writing. Rebalancing merges small partitions and splits large ones."""
        if not self._cluster_by:
            return df
        cluster_expr = (
            f"xxhash64({', '.join([*self._partition_by, *self._cluster_by])})"
        )
        return (
            project(df, "*", cluster=cluster_expr)
            .hint("rebalance", "cluster")
            .drop("cluster")
        )

    def _write(
        self,
        df: DataFrame,
        replaced: Sequence[str] = (),
        ledger: DataFrame | None = None,
    ) -> None:
        write_ledger = None if ledger is None else ledger.write.parquet
        self._folder.change(
            df.write.partitionBy(*self._partition_by).parquet, replaced, write_ledger
        )

    def _files_holding(self, changed_keys: KeySet) -> list[str]:
        """Return the table-relative paths of the files that contain any of the keys.

        Collecting is safe: the result is no larger than the file listing Spark needs to read the table.
        """
        existing = project(
            self._reader().parquet(self._folder.path), "*", file="_metadata.file_path"
        )
        files = changed_keys.matching(existing).select("file").distinct()
        relative_paths = files.selectExpr(
            f"substring_index(file, '/', {-len(self._partition_by) - 1})"
        )
        return [unquote(path) for (path,) in relative_paths.collect()]

    def _reader(self) -> DataFrameReader:
        return self.spark.read.schema(to_ddl(self.schema)).option(
            "basePath", self._folder.path
        )

    def _conform(self, df: DataFrame) -> DataFrame:
        columns = set(df.columns)
        casts = {
            name: f"CAST({name if name in columns else 'NULL'} AS {dtype})"
            for name, dtype in self.schema.items()
        }
        return project(df, **casts)
