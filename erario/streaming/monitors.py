"""Streaming aggregations for site health, crawl sessions and per-government totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.functions import urls
from erario.functions.numbers import totals
from erario.operators import crawl
from erario.operators.facts import BY_FUNCTION_FILTER
from erario.operators.frames import extend, project, summarize
from erario.schemas import FACTS, GOVERNMENT_YEAR_KEY, HEADLINE_AMOUNT_COLUMNS, Schema
from erario.sources.scratch import materialized
from erario.sources.tables import KeySet, ParquetTable
from erario.streaming.jobs import StreamJob

HEALTH: Schema = {
    "hour_start": "TIMESTAMP",
    **dict.fromkeys(["n_pages", "n_missing_table", "n_empty", "n_rows"], "BIGINT"),
    "outage": "BOOLEAN",
}
SESSIONS: Schema = {
    "department": "STRING",
    "started_at": "TIMESTAMP",
    "ended_at": "TIMESTAMP",
    "n_pages": "BIGINT",
    "n_no_body": "BIGINT",
}
TOTALS: Schema = {
    **{name: FACTS[name] for name in GOVERNMENT_YEAR_KEY},
    **dict.fromkeys(
        ["n_lines", "n_rows_seen", *HEADLINE_AMOUNT_COLUMNS, "last_id"], "BIGINT"
    ),
}
_VERSION_KEY = [*GOVERNMENT_YEAR_KEY, "codigo"]
_LINE_VERSIONS: Schema = {
    **{name: FACTS[name] for name in _VERSION_KEY},
    **dict.fromkeys(
        ["n_rows_seen", *HEADLINE_AMOUNT_COLUMNS, "last_id", "batch_id"], "BIGINT"
    ),
    "bucket": "INT",
}

# Each state store partition commits files in every batch, so use few partitions for state that grows only with time.
_SMALL_STATE_SETTINGS = {"spark.sql.shuffle.partitions": "4"}
_SESSION_STATE_SETTINGS = {
    **_SMALL_STATE_SETTINGS,
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}


def open_health_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the output table of ``monitor_fetch_health``."""
    return ParquetTable(spark, path, HEALTH)


def monitor_fetch_health(pages: DataFrame, table: ParquetTable) -> StreamJob:
    """Build a job that maintains hourly fetch metrics. Each batch overwrites the table (only 8,760 rows a year)."""
    return StreamJob(
        crawl.compute_hourly_health(pages),
        lambda batch, _: table.overwrite(batch),
        "complete",
        _SMALL_STATE_SETTINGS,
    )


def open_sessions_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the output table of ``monitor_crawl_sessions``."""
    return ParquetTable(spark, path, SESSIONS)


def monitor_crawl_sessions(
    pages: DataFrame, table: ParquetTable, gap_duration: str = "30 minutes"
) -> StreamJob:
    """Build a job that sessionizes each department's fetches, splitting on gaps longer than ``gap_duration``.

    A late page can merge two sessions, so each batch overwrites the table. The table and state grow
    with the time span covered, not with the number of pages, and a high-volume department's pages
    are pre-aggregated into sessions before the shuffle.
    """
    fetches = project(
        pages,
        "fetched_at",
        department=urls.extract_query_param(
            urls.extract_query_string("url"), "department"
        ),
        has_no_body="html IS NULL OR html = ''",
    ).where("department <> ''")
    sessions = summarize(
        fetches,
        ["department", F.session_window("fetched_at", gap_duration)],
        started_at="min(fetched_at)",
        ended_at="max(fetched_at)",
        n_pages="count(*)",
        n_no_body="count_if(has_no_body)",
    )
    return StreamJob(
        sessions,
        lambda batch, _: table.overwrite(batch),
        "complete",
        _SESSION_STATE_SETTINGS,
    )


def open_totals_table(spark: SparkSession, folder: str) -> ParquetTable:
    """Return the output table of ``monitor_government_totals`` under ``folder``."""
    return ParquetTable(spark, f"{folder}/totals", TOTALS, cluster_by=["ubigeo"])


def monitor_government_totals(
    facts: DataFrame, folder: str, compact_every: int = 50, n_buckets: int = 256
) -> StreamJob:
    """Build a job that updates each government's yearly totals as facts are appended, without double-counting reruns.

    The job's only state is ``<folder>/line_versions``, so a folder must not be shared between checkpoints. Each batch
    appends one version per budget line to it, unless an earlier attempt of the batch already did, and then recomputes
    the affected totals.

    Loads run province by province, so versions are hash-partitioned by province into ``n_buckets`` buckets. This number
    must not change between runs. A batch reads only the buckets it affects, and every ``compact_every``-th batch also
    compacts them.
    """
    spark = facts.sparkSession
    versions_table = ParquetTable(
        spark,
        f"{folder}/line_versions",
        _LINE_VERSIONS,
        ["bucket"],
        cluster_by=["bucket"],
    )
    totals_table = open_totals_table(spark, folder)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        rows = extend(batch, n_rows_seen="1L", last_id="id", batch_id=str(batch_id))
        lines = _merge_versions(
            extend(rows, bucket=f"pmod(hash(substr(ubigeo, 1, 4)), {n_buckets:d})")
        )
        with materialized(lines, "lines") as new_versions:
            buckets = [
                row.bucket for row in new_versions.select("bucket").distinct().collect()
            ]
            bucket_filter = F.col("bucket").isin(buckets)
            if (
                versions_table.read()
                .where(bucket_filter)
                .where(f"batch_id = {batch_id}")
                .isEmpty()
            ):
                versions_table.append(new_versions)
            stored_versions = versions_table.read().where(bucket_filter)
            recomputed_totals = summarize(
                _merge_versions(
                    KeySet.of(new_versions, GOVERNMENT_YEAR_KEY).matching(
                        stored_versions
                    )
                ),
                GOVERNMENT_YEAR_KEY,
                n_lines="count(*)",
                last_id="max(last_id)",
                **totals(["n_rows_seen", *HEADLINE_AMOUNT_COLUMNS]),
            )
            with materialized(recomputed_totals, "totals") as changed_totals:
                totals_table.upsert(changed_totals, GOVERNMENT_YEAR_KEY)
        if (batch_id + 1) % compact_every == 0:
            with materialized(_merge_versions(stored_versions), "lines") as compacted:
                versions_table.upsert(compacted, ["bucket"])

    return StreamJob(facts.where(BY_FUNCTION_FILTER), process_batch)


def _merge_versions(versions: DataFrame) -> DataFrame:
    """Merge versions into one row per budget line, taking the amounts from the version with the highest id."""
    return summarize(
        versions,
        [*_VERSION_KEY, "bucket"],
        n_rows_seen="sum(n_rows_seen)",
        last_id="max(last_id)",
        batch_id="max(batch_id)",
        **{name: f"max_by({name}, last_id)" for name in HEADLINE_AMOUNT_COLUMNS},
    )
