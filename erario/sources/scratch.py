"""Scratch folders for intermediate data on storage shared by all executors."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from erario.session import temporary_settings
from erario.sources.folders import FileSystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Config key holding the checkpoint subfolder of the active ``scratch_scope``, if any.
_SCOPE_SETTING = "erario.scratch.scope"

# Writes a DataFrame to a scratch table named for its purpose and returns the reloaded DataFrame.
Materializer = Callable[[DataFrame, str], DataFrame]


def new_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """The path of a new folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out. It then gets a temporary folder that lasts as
    long as the Python process.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    root = spark.conf.get(_SCOPE_SETTING, checkpoint_dir)
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        root = _get_local_root().name
    return f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write rows to a scratch table and read them back to truncate lineage. The result survives executor loss."""
    return _round_trip(rows, new_scratch_folder(rows.sparkSession, purpose))


@contextmanager
def scratch_space(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield the fully qualified path of a new scratch folder, and delete the folder on exit."""
    path = new_scratch_folder(spark, purpose)
    filesystem = FileSystem(spark, path)
    try:
        yield filesystem.qualified(path)
    finally:
        filesystem.remove(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete all scratch folders created in the block. DataFrames that read them must be consumed first."""
    with scratch_space(spark, "run") as root, temporary_settings(
        spark, {_SCOPE_SETTING: root}
    ):
        yield


@contextmanager
def materialized(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the scratch table on exit."""
    with scratch_space(rows.sparkSession, purpose) as path:
        yield _round_trip(rows, path)


@contextmanager
def working_tables() -> Iterator[Materializer]:
    """Yield a function like ``materialize`` whose scratch tables are all deleted on exit."""
    with ExitStack() as stack:
        yield lambda rows, purpose: stack.enter_context(materialized(rows, purpose))


def _round_trip(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@cache
def _get_local_root() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="erario-", ignore_cleanup_errors=True)
