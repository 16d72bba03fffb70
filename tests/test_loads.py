"""Tests for the load jobs' side outputs (quarantine, metrics) and their behavior on reruns."""

from unittest import mock

import pytest
from pyspark.sql import functions as F

from erario import schemas
from erario.operators import grid
from erario.operators.facts import current_rows
from erario.plans import district_map, full_build, loads, salvage
from erario.sources.warehouse import Warehouse
from tests.builders import (
    BASE_TIMESTAMP,
    fact,
    make_df,
    make_listing_url,
    page,
    report_row,
    make_report_url,
)
from tests.compare import assert_same_rows, collect_rows
from tests.faults import Stopped, stopping_at_move

PAGES = [
    page(
        1, make_report_url("0101", "500"), report_row("01: OLD"), report_row("02: GONE")
    ),
    page(
        2,
        make_report_url("0101", "500"),
        report_row("01: FIRST", pim="10.5"),
        report_row("01: AGAIN", pim=20),
    ),
    page(
        3,
        make_report_url("0101", "500"),
        report_row("01: FINE"),
        report_row("02: BAD", pim="n/a"),
    ),
    page(4, make_report_url("0101"), report_row("01: DECIMAL", pim="10.5")),
    page(5, make_report_url("601", year=2023), report_row("03: REGION")),
    page(
        6,
        make_listing_url("0101"),
        report_row("010101-500: A"),
        report_row("010102-500: B"),
    ),
    (7, make_report_url("0909"), BASE_TIMESTAMP, None),
    page(8, make_listing_url("0101")),
]
EXPECTED_LOADED_ROWS = [
    *[
        (place, 2, *row)
        for place in ("010101", "010102")
        for row in [("FIRST", 11), ("AGAIN", 20)]
    ],
    ("01", 5, "REGION", 100),
]
EXPECTED_QUARANTINED_ROWS = [
    ("processing_error", None, 3, 2),
    ("insert_error", None, 4, 1),
    ("unmapped_place", "010103", None, None),
]


@pytest.fixture
def entities(spark):
    return make_df(spark, schemas.ENTITIES, [("601", "01")])


@pytest.fixture
def places(spark):
    return make_df(
        spark, schemas.PLACES, [("0101",), ("010101",), ("010102",), ("010103",)]
    )


@pytest.fixture
def request_grid(spark, entities, places):
    codes_df = make_df(
        spark,
        schemas.DISTRICT_CODES,
        [("010101", "500"), ("010102", "500"), ("010103", "")],
    )
    return grid.RequestGrid(
        grid.get_all_governments(entities, places, codes_df), [2023, 2024]
    )


@pytest.fixture
def pages(spark):
    return make_df(spark, schemas.PAGES, PAGES)


def loaded(warehouse):
    return warehouse.facts.read().select("ubigeo", "page_id", "descri", "pim")


def read_quarantined_rows(warehouse):
    return warehouse.quarantine.read().select("reason", "ubigeo", "page_id", "position")


def test_load_facts_is_idempotent(request_grid, pages, warehouse):
    for _ in range(2):
        loads.load_facts(request_grid, pages, warehouse)
        assert_same_rows(loaded(warehouse), EXPECTED_LOADED_ROWS)
        assert_same_rows(read_quarantined_rows(warehouse), EXPECTED_QUARANTINED_ROWS)
        metrics_df = warehouse.load_metrics.read().select("ubigeo", "page_id", "n_rows")
        assert_same_rows(metrics_df, [("010101", 2, 2), ("010102", 2, 2), ("01", 5, 1)])


def test_complete_report_takes_precedence_over_newer_incomplete_report(
    spark, request_grid, warehouse
):
    def make_page(page_id, place, page_no, n_rows):
        return page(
            page_id,
            make_report_url(place).replace("cpage=1", f"cpage={page_no}"),
            *[report_row("01: A")] * n_rows,
        )

    first_pages_df = make_df(spark, schemas.PAGES, [make_page(2, "0101", 1, 400)])
    extra_pages = [
        make_page(1, "0101", 2, 9),
        make_page(3, "0101", 2, 5),
        make_page(4, "0101", 1, 400),
    ]
    extra_pages += [
        make_page(5, "601", 1, 400),
        make_page(6, "601", 3, 2),
        make_page(7, "601", 2, 0),
    ]
    for _ in range(2):
        loads.load_paginated_reports(
            request_grid,
            first_pages_df,
            make_df(spark, schemas.PAGES, extra_pages),
            warehouse,
        )

    page_stats_df = (
        warehouse.facts.read()
        .groupBy("page_id", "page_no", "complete")
        .agg(F.count("*"), F.max("row_no"))
    )
    assert_same_rows(
        page_stats_df,
        [
            (2, 1, True, 400, 400),
            (3, 2, True, 5, 405),
            (5, 1, False, 400, 400),
            (6, 3, False, 2, 402),
        ],
    )
    quarantined_df = warehouse.quarantine.read().select("page_id", "reason")
    assert_same_rows(
        quarantined_df,
        [(1, "continues_nothing"), (5, "incomplete_report"), (7, "missing_cells")],
    )


def test_load_replaces_appended_rows_and_rerun_rewrites_no_files(
    request_grid, pages, warehouse
):
    for page_filter in ["page_id = 1", "true"]:
        loads.append_load(request_grid, pages.where(page_filter), warehouse)
    loads.load_facts(request_grid, pages, warehouse)
    assert_same_rows(loaded(warehouse), EXPECTED_LOADED_ROWS)

    files_before = set(warehouse.facts.read().inputFiles())
    loads.load_facts(request_grid, pages, warehouse)
    assert set(warehouse.facts.read().inputFiles()) == files_before


def test_assigned_ids_make_last_row_per_budget_line_current(
    spark, request_grid, pages, warehouse
):
    warehouse.facts.import_rows(
        make_df(spark, schemas.FACTS, [fact(900, ubigeo="020202")])
    )
    loads.load_facts(request_grid, pages, warehouse)

    ids = [row_id for (row_id,) in collect_rows(warehouse.facts.read().select("id"))]
    assert len(set(ids)) == 6 and min(ids) == 900
    expected = [
        ("010101", "AGAIN"),
        ("010102", "AGAIN"),
        ("01", "REGION"),
        ("020202", "LABEL"),
    ]
    assert_same_rows(
        current_rows(warehouse.facts.read()).select("ubigeo", "descri"), expected
    )

    loads.compact(warehouse)
    assert_same_rows(warehouse.facts.read().select("ubigeo", "descri"), expected)


def test_compact_raises_when_fact_table_is_missing(warehouse):
    with pytest.raises(FileNotFoundError):
        loads.compact(warehouse)


def test_append_preserves_existing_rows_and_loads_each_newer_page_once(
    spark, request_grid, pages, warehouse
):
    warehouse.facts.import_rows(
        make_df(spark, schemas.FACTS, [fact(1, descri="STORED")])
    )
    for page_filter in ["page_id = 1", "true", "true", "page_id = 1"]:
        loads.append_load(request_grid, pages.where(page_filter), warehouse)

    line_history_df = (
        warehouse.facts.read()
        .where("ubigeo = '010101' AND codigo = '01'")
        .orderBy("id")
    )
    assert [row.descri for row in line_history_df.collect()] == [
        "STORED",
        "OLD",
        "FIRST",
        "AGAIN",
    ]
    assert_same_rows(read_quarantined_rows(warehouse), EXPECTED_QUARANTINED_ROWS)


def test_interrupted_refresh_recovers_without_data_loss(
    spark, request_grid, pages, warehouse
):
    existing = [
        fact(1, descri="STALE"),
        fact(2, descri="OTHER MODE", acti_proy="2"),
        fact(3, descri="EARLY", anio=2016),
    ]
    warehouse.facts.import_rows(make_df(spark, schemas.FACTS, existing))
    with pytest.raises(Stopped), stopping_at_move(4):
        loads.load_facts(request_grid, pages, warehouse)

    reopened_warehouse = Warehouse(spark, warehouse.folder)
    loads.load_facts(request_grid, pages, reopened_warehouse)
    unchanged_rows = [
        ("010101", None, "OTHER MODE", 100),
        ("010101", None, "EARLY", 100),
    ]
    assert_same_rows(loaded(reopened_warehouse), EXPECTED_LOADED_ROWS + unchanged_rows)
    assert_same_rows(
        read_quarantined_rows(reopened_warehouse), EXPECTED_QUARANTINED_ROWS
    )


def test_resume_loads_only_pending_requests_and_is_idempotent(
    spark, request_grid, pages, warehouse
):
    warehouse.facts.import_rows(make_df(spark, schemas.FACTS, [fact(1, descri="DONE")]))
    expected = [
        ("010101", None, "DONE", 100),
        *(row for row in EXPECTED_LOADED_ROWS if row[0] != "010101"),
    ]

    first_run_df = loads.resume_load(request_grid, pages, warehouse)
    assert_same_rows(
        first_run_df.where("n_added > 0").select("ubigeo", "pim_added"),
        [("010102", 31), ("01", 100)],
    )
    second_run_df = loads.resume_load(request_grid, pages, warehouse)
    assert tuple(second_run_df.selectExpr("count(*)", "sum(n_added)").first()) == (
        4 * 12 - 3,
        0,
    )
    assert_same_rows(loaded(warehouse), expected)
    assert_same_rows(read_quarantined_rows(warehouse), EXPECTED_QUARANTINED_ROWS)


def test_restarted_build_skips_completed_stages(
    spark, entities, places, pages, warehouse
):
    def run_build():
        full_build.build_warehouse(
            entities,
            places,
            pages,
            Warehouse(spark, warehouse.folder),
            [2023, 2024],
            2025,
        )

    with pytest.raises(Stopped), stopping_at_move(1):
        run_build()
    with mock.patch.object(full_build, "build_district_map", side_effect=Stopped):
        run_build()
        with mock.patch.object(full_build, "load_facts", side_effect=Stopped):
            run_build()

    assert_same_rows(loaded(warehouse), EXPECTED_LOADED_ROWS)
    assert_same_rows(
        read_quarantined_rows(warehouse),
        [*EXPECTED_QUARANTINED_ROWS, ("missing_cells", None, 8, None)],
    )
    assert_same_rows(
        spark.sql("SELECT descr FROM place_spending('01', 'f')"), [("REGION",)]
    )


@pytest.mark.parametrize(
    ("year", "text"),
    [(2025, '{\n"010101":"500",\n"010102":"500"\n}\n'), (2019, "{\n}\n")],
)
def test_district_map_is_written_as_single_json_object(
    spark, places, pages, warehouse, tmp_path, year, text
):
    path = tmp_path / "codes.json"
    district_map.build_district_map(
        pages, places, year, str(path), warehouse.quarantine
    )
    assert path.read_text() == text
    assert district_map.read_district_map(spark, str(path)).count() == text.count(":")


def test_salvage_writes_valid_and_quarantined_tables(spark, pages, tmp_path):
    salvage.salvage_rows(pages.where("page_id = 3"), str(tmp_path / "rows"))
    valid_df, quarantined_df = (
        spark.read.parquet(str(tmp_path / "rows" / table))
        for table in (salvage.GOOD, salvage.QUARANTINED)
    )
    assert_same_rows(valid_df.select("descri"), [("FINE",)])
    errors_df = quarantined_df.selectExpr(
        "url", "bad_column", "get_json_object(raw, '$.pim')"
    )
    assert_same_rows(errors_df, [(PAGES[2][1], "pia", "n/a")])
