"""Tests for streaming jobs: late data, duplicates and micro-batch replay after a failure."""

from dataclasses import replace
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from erario import schemas
from erario.operators import documents, grid
from erario.streaming import ingest, monitors
from erario.streaming.jobs import StreamJob, read_file_stream, replay_as_stream
from tests.builders import (
    BASE_TIMESTAMP,
    make_arrow_table,
    fact,
    make_df,
    page,
    report_row,
    make_report_url,
)
from tests.compare import assert_same_rows
from tests.faults import Stopped

URL = make_report_url("0101")


class LandingZone:
    """A streaming source directory that receives one file at a time, each followed by a job run."""

    def __init__(self, spark, root, schema):
        self.folder = root / "landing"
        self.checkpoint = str(root / "checkpoint")
        self.schema = schema
        self.folder.mkdir()
        self.stream = read_file_stream(spark, str(self.folder), schema)
        self.numbers = count()

    def deliver(self, job, *rows, stop_once=False):
        """Write ``rows`` to a new file and run ``job`` on the available input.

        With ``stop_once``, the first run fails after writing its output, so a second run replays the batch.
        """

        def write_then_fail(batch_df, batch_id):
            job.on_batch(batch_df, batch_id)
            raise Stopped

        pq.write_table(
            make_arrow_table(self.schema, rows),
            self.folder / f"{next(self.numbers)}.parquet",
        )
        if stop_once:
            with pytest.raises(StreamingQueryException, match="Stopped"):
                replace(job, on_batch=write_then_fail).catch_up(self.checkpoint)
        job.catch_up(self.checkpoint)


@pytest.fixture
def landing(spark, tmp_path):
    return LandingZone(spark, tmp_path, schemas.PAGES)


@pytest.fixture
def provinces(spark):
    return grid.RequestGrid(
        grid.get_provinces(make_df(spark, schemas.PLACES, [("0101",), ("0102",)])),
        [2024],
    )


def test_only_newer_valid_page_replaces_request_facts(landing, provinces, warehouse):
    job = ingest.pages_to_facts(landing.stream, provinces, warehouse)
    landing.deliver(job, page(5, URL, report_row("01: FIRST"), report_row("02: GONE")))
    landing.deliver(
        job, page(6, URL, report_row("01: NEWER")), page(7, URL), stop_once=True
    )
    landing.deliver(job, page(8, URL, report_row("01: LATE"), minute=1))

    assert_same_rows(warehouse.facts.read().select("page_id", "descri"), [(6, "NEWER")])
    assert_same_rows(
        warehouse.quarantine.read().select("page_id", "reason"), [(7, "missing_cells")]
    )


def test_small_batch_across_all_provinces_does_not_rewrite_existing_rows(
    spark, landing, warehouse
):
    province_codes = [f"{n:04d}" for n in range(20)]
    existing_rows = [
        fact(n, ubigeo=province_codes[n % 20], acti_proy="12"[n >= 20], codigo=str(n))
        for n in range(2_000)
    ]
    warehouse.facts.import_rows(make_df(spark, schemas.FACTS, existing_rows))
    request_grid = grid.RequestGrid(
        grid.get_provinces(make_df(spark, schemas.PLACES, list(zip(province_codes)))),
        [2024],
    )
    job = replace(
        ingest.pages_to_facts(landing.stream, request_grid, warehouse, fold_every=2),
        on_caught_up=lambda: None,
    )

    landing.deliver(
        job,
        *(
            page(n, make_report_url(code), report_row("01: NEW"))
            for n, code in enumerate(province_codes)
        ),
    )
    files = Path(warehouse.folder).rglob("part-*.parquet")
    assert sum(pq.read_metadata(file).num_rows for file in files) == len(
        existing_rows
    ) + len(province_codes)

    landing.deliver(
        job,
        page(99, make_report_url(province_codes[0]), report_row("01: NEWER")),
        stop_once=True,
    )
    assert_same_rows(
        warehouse.facts.read().groupBy("descri").count(),
        [("LABEL", 1_980), ("NEW", 19), ("NEWER", 1)],
    )
    assert warehouse.waiting_pages.read().isEmpty()


def test_documents_store_each_version_exactly_once(landing, provinces, warehouse):
    job = ingest.pages_to_documents(
        landing.stream, provinces, warehouse.documents, warehouse.quarantine
    )
    landing.deliver(job, page(1, URL, report_row("02: B", pim=1)))
    landing.deliver(
        job,
        page(2, URL, report_row("02: B", pim=2), report_row("01: A", pim=3)),
        stop_once=True,
    )

    documents_df = warehouse.documents.read()
    assert_same_rows(documents_df.select("doc_key"), [("0101",), ("0102",)])
    assert_same_rows(
        documents.explode_records(documents_df).select("pos", "c", "p"),
        [(1, "01", 3), (2, "02", 1), (3, "02", 2)],
    )


def test_archive_deduplicates_across_batches(spark, landing, tmp_path):
    archive = ingest.open_archive_table(spark, str(tmp_path / "archive"))
    job = ingest.pages_to_archive(landing.stream, archive)
    landing.deliver(job, (1, URL, BASE_TIMESTAMP, None), (2, URL, BASE_TIMESTAMP, "ñ"))
    landing.deliver(
        job,
        (3, URL, BASE_TIMESTAMP, None),
        (4, URL, BASE_TIMESTAMP, ""),
        (5, URL, BASE_TIMESTAMP, "ñ"),
        stop_once=True,
    )

    archived_df = archive.read().select("page_id", "html", "html_bytes")
    assert_same_rows(archived_df, [(1, None, None), (2, "ñ", 2), (4, "", 0)])


def test_late_failures_flag_hour_as_outage(spark, landing, tmp_path):
    health_table = monitors.open_health_table(spark, str(tmp_path / "health"))
    job = monitors.monitor_fetch_health(landing.stream, health_table)
    landing.deliver(
        job,
        page(1, URL, report_row("01: A")),
        page(2, URL),
        page(3, URL, minute=60 * 24 * 90),
    )
    landing.deliver(
        job,
        *[(page_id, URL, BASE_TIMESTAMP, None) for page_id in (4, 5, 6)],
        stop_once=True,
    )

    assert_same_rows(
        health_table.read().drop("hour_start"),
        [(5, 3, 1, 1, True), (1, 0, 1, 0, False)],
    )


def test_late_page_merges_two_sessions(spark, landing, tmp_path):
    sessions_table = monitors.open_sessions_table(spark, str(tmp_path / "sessions"))
    job = monitors.monitor_crawl_sessions(landing.stream, sessions_table)
    landing.deliver(
        job,
        page(1, URL, minute=0),
        page(2, URL, minute=60),
        page(3, URL, minute=90.001),
    )
    assert_same_rows(sessions_table.read().select("n_pages"), [(1,), (1,), (1,)])

    landing.deliver(job, page(4, URL, minute=30), stop_once=True)
    assert_same_rows(sessions_table.read().select("n_pages"), [(3,), (1,)])


@pytest.mark.parametrize(("compact_every", "n_versions"), [(50, 5), (1, 3)])
def test_late_row_with_lower_id_does_not_change_total_amounts(
    spark, tmp_path, compact_every, n_versions
):
    landing = LandingZone(spark, tmp_path, schemas.FACTS)
    totals_path = str(tmp_path / "totals")
    job = monitors.monitor_government_totals(landing.stream, totals_path, compact_every)
    landing.deliver(
        job, fact(5, pim=50), fact(6, codigo=None, pim=7), fact(7, ubigeo="02")
    )
    landing.deliver(
        job, fact(1, pim=999), fact(8, codigo=None, pim=None), stop_once=True
    )

    totals_df = (
        monitors.open_totals_table(spark, totals_path)
        .read()
        .select("ubigeo", "n_lines", "n_rows_seen", "pim", "last_id")
    )
    assert_same_rows(totals_df, [("010101", 2, 4, 50, 8), ("02", 1, 1, 100, 7)])
    assert spark.read.parquet(f"{totals_path}/line_versions").count() == n_versions


def test_totals_read_only_buckets_affected_by_batch(spark, tmp_path):
    landing = LandingZone(spark, tmp_path, schemas.FACTS)
    totals_path = tmp_path / "totals"
    job = monitors.monitor_government_totals(
        landing.stream, str(totals_path), compact_every=3
    )
    landing.deliver(job, fact(1, ubigeo="0101"))
    for file in (totals_path / "line_versions").rglob("part-*.parquet"):
        file.write_text("made-up damage that fails whoever reads this file")
    landing.deliver(job, fact(2, ubigeo="0202"))
    landing.deliver(job, fact(3, ubigeo="0202", pim=7))
    totals_df = monitors.open_totals_table(spark, str(totals_path)).read()
    assert_same_rows(
        totals_df.select("ubigeo", "n_rows_seen", "pim"),
        [("0101", 1, 100), ("0202", 2, 7)],
    )


def test_replay_streams_full_table_in_multiple_batches(spark, tmp_path):
    batch_sizes = []
    stream_df = replay_as_stream(
        spark.range(100, numPartitions=1), str(tmp_path / "landing"), {"id": "BIGINT"}
    )
    StreamJob(
        stream_df, lambda batch_df, _: batch_sizes.append(batch_df.count())
    ).catch_up(str(tmp_path / "checkpoint"))
    assert len(batch_sizes) == 3 and sum(batch_sizes) == 100
