"""Streaming queries. Each replays a full table as a file stream in several micro-batches until all input is processed."""

from pyspark.sql import DataFrame, SparkSession

from erario.operators import documents, grid
from erario.operators.frames import union
from erario.operators.grid import RequestGrid
from erario.queries import RUNNING_YEAR
from erario.schemas import FACT_COLUMNS, FACTS, PAGES
from erario.session import temporary_settings
from erario.sources.dataset import Dataset
from erario.sources.scratch import new_scratch_folder
from erario.sources.warehouse import Warehouse
from erario.streaming import ingest, monitors
from erario.streaming.jobs import StreamJob, replay_as_stream


def stream_pages_to_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the pages of all three levels into the fact table and return the final table."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    _run(
        ingest.pages_to_facts(
            _replay_pages(dataset), RequestGrid(dataset.governments), warehouse
        )
    )
    return warehouse.facts.read().selectExpr("page_id", "row_no", *FACT_COLUMNS)


def stream_document_merge(
    spark: SparkSession, data_dir: str, year: int = RUNNING_YEAR
) -> DataFrame:
    """Merge the page stream into the municipal documents and return their distinct records, flagging new ones."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    governments_df = union(
        grid.get_provinces(dataset.places),
        grid.get_districts(dataset.places, dataset.district_codes),
    )
    municipal_grid = RequestGrid(governments_df, [year])
    warehouse.documents.write_bodies(dataset.documents)
    _run(
        ingest.pages_to_documents(
            _replay_pages(dataset),
            municipal_grid,
            warehouse.documents,
            warehouse.quarantine,
        )
    )
    merged_df = warehouse.documents.read(municipal_grid.mapped)
    return documents.diff_records(
        before=documents.explode_records(dataset.documents),
        after=documents.explode_records(merged_df),
    )


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the page stream, deduplicating redeliveries, and return the archive index."""
    archive_table = ingest.open_archive_table(
        spark, new_scratch_folder(spark, "archive")
    )
    _run(
        ingest.pages_to_archive(_replay_pages(Dataset(spark, data_dir)), archive_table)
    )
    return archive_table.read().select(
        "url", "fetched_at", "html_sha256", "html_bytes", "page_id"
    )


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fetch results by hour and flag site outages."""
    health_table = monitors.open_health_table(
        spark, new_scratch_folder(spark, "health")
    )
    _run(
        monitors.monitor_fetch_health(
            _replay_pages(Dataset(spark, data_dir)), health_table
        )
    )
    return health_table.read()


def stream_crawl_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize fetches by department and return each session's start, end and fetch volume."""
    sessions_table = monitors.open_sessions_table(
        spark, new_scratch_folder(spark, "sessions")
    )
    _run(
        monitors.monitor_crawl_sessions(
            _replay_pages(Dataset(spark, data_dir)), sessions_table
        )
    )
    return sessions_table.read()


def stream_government_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all fact rows and return the final totals per government and year."""
    folder = new_scratch_folder(spark, "totals")
    facts_stream = replay_as_stream(
        Dataset(spark, data_dir).facts, new_scratch_folder(spark, "landing"), FACTS
    )
    _run(monitors.monitor_government_totals(facts_stream, folder))
    return monitors.open_totals_table(spark, folder).read()


def _replay_pages(data: Dataset) -> DataFrame:
    return replay_as_stream(
        data.pages, new_scratch_folder(data.spark, "landing"), PAGES
    )


def _run(job: StreamJob) -> None:
    """Run the job until all available input is processed.

    The streaming state is not reused after this run, so it needs no more partitions than the current core count.
    """
    spark = job.stream.sparkSession
    with temporary_settings(
        spark,
        {"spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)},
    ):
        job.catch_up(new_scratch_folder(spark, "stream-checkpoint"))
