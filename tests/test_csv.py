"""Tests for CSV import and export. The malformed lines are synthetic test data."""

import csv
from itertools import count
from unittest import mock

from erario import schemas
from erario.operators import grid
from erario.plans import csv_route, loads
from erario.session import temporary_settings
from erario.sources.text_files import read_staged_lines
from erario.sources.warehouse import Quarantine, Warehouse
from tests.builders import fact, make_df, page, report_row, make_report_url
from tests.compare import assert_same_rows, collect_rows
from tests.faults import Stopped, stopping_at_move

VALID_LINE_TEMPLATE = "01;HEALTH;1;{};3;4;5;6;7;50.0;99;0101;f;1;2024"


def read_csv_lines(folder):
    return [
        line
        for path in sorted(folder.rglob("*.csv"))
        for line in path.read_text(encoding="utf-8").splitlines()
    ]


def test_staging_writes_plain_csv_compatible_with_bulk_load(spark, warehouse, tmp_path):
    provinces = grid.RequestGrid(
        grid.get_provinces(make_df(spark, schemas.PLACES, [("0101",)]))
    )
    raw_pages = [
        page(
            1,
            make_report_url("0101"),
            report_row('01: A;"Ñ"', avance=""),
            ["note"],
            report_row("02"),
        ),
        page(2, make_report_url("0101"), report_row("01: DECIMAL", pim="1.5")),
    ]
    folder = tmp_path / "staged"
    csv_route.stage_csv(
        provinces,
        make_df(spark, schemas.PAGES, raw_pages),
        str(folder),
        warehouse.quarantine,
    )

    assert read_csv_lines(folder) == [
        ";".join(schemas.STAGED_RECORD),
        '01;"A;""Ñ""";100;100;100;100;100;50;50;0.0;99;0101;f;1;2024',
        "02;;100;100;100;100;100;50;50;50.0;99;0101;f;1;2024",
    ]
    quarantined = warehouse.quarantine.read().select("reason", "page_id", "position")
    assert_same_rows(quarantined, [("short_row", 1, 3), ("processing_error", 2, 1)])

    csv_route.bulk_load(read_staged_lines(spark, str(folder)), warehouse)
    assert_same_rows(
        warehouse.facts.read().select("nivel_gobierno", "descri"),
        [("M", 'A;"Ñ"'), ("M", None)],
    )

    pages = make_df(spark, schemas.PAGES, raw_pages)
    assert (
        csv_route.stage_csv(
            provinces, pages, str(folder), warehouse.quarantine, append=True
        ).count()
        == 4
    )


def test_bulk_load_is_atomic_per_file_and_idempotent(spark, warehouse):
    files = {
        "good.csv": map(VALID_LINE_TEMPLATE.format, [10, 20]),
        "bad.csv": map(VALID_LINE_TEMPLATE.format, [1, "x"]),
        "bare.csv": [],
    }
    lines = [
        (name, n, line)
        for name, records in files.items()
        for n, line in enumerate(["header", *records], 1)
    ]
    for _ in range(2):
        report = csv_route.bulk_load(
            make_df(spark, schemas.STAGED_LINES, lines[::-1]), warehouse
        )
        assert_same_rows(
            report,
            [
                ("good.csv", "loaded", 2, None, 2, 30, 2),
                ("bad.csv", "rolled_back", 2, 3, 0, 0, 2),
                ("bare.csv", "loaded", 0, None, 0, 0, 2),
            ],
        )
    quarantined = warehouse.quarantine.read().select(
        "source", "position", "reason", "raw"
    )
    assert_same_rows(
        quarantined, [("bad.csv", 3, "bad_number", VALID_LINE_TEMPLATE.format("x"))]
    )
    assert collect_rows(warehouse.facts.read().orderBy("id").select("pim")) == [
        (10,),
        (20,),
    ]


def load_file(warehouse, name, pim):
    lines = make_df(
        warehouse.spark,
        schemas.STAGED_LINES,
        [(name, 1, "header"), (name, 2, VALID_LINE_TEMPLATE.format(pim))],
    )
    return csv_route.bulk_load(lines, warehouse).first()


def test_reload_after_compaction_skips_unchanged_file_and_loads_changed_file(warehouse):
    load_file(warehouse, "a.csv", 5)
    load_file(warehouse, "b.csv", 500)
    loads.compact(warehouse)
    assert load_file(warehouse, "a.csv", 5).table_rows == 1
    assert load_file(warehouse, "a.csv", 7).pim_inserted == 7
    assert collect_rows(warehouse.facts.read().orderBy("id").select("pim")) == [
        (500,),
        (7,),
    ]


def test_retry_after_failure_at_any_step_creates_no_duplicates(spark, tmp_path):
    for step in count():
        folder = str(tmp_path / str(step))
        try:
            with stopping_at_move(step), mock.patch.object(Quarantine, "add"):
                load_file(Warehouse(spark, folder), "a.csv", 5)
        except Stopped:
            assert load_file(Warehouse(spark, folder), "a.csv", 5).table_rows == 1
        else:
            break
    assert step > 3


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    line_counts = {"a b+c.csv": 700, "small.csv": 2}
    for name, n_lines in line_counts.items():
        (tmp_path / name).write_text(
            "".join(f"line {n}\r\n" for n in range(1, n_lines + 1))
        )
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines = read_staged_lines(spark, str(tmp_path))
    assert_same_rows(
        lines,
        [
            (name, n, f"line {n}")
            for name, n_lines in line_counts.items()
            for n in range(1, n_lines + 1)
        ],
    )


def test_export_distinguishes_null_from_empty_string_and_overwrites_all_partitions(
    spark, tmp_path
):
    folder = tmp_path / "export"
    csv_route.export_facts(
        make_df(spark, schemas.FACTS, [fact(1, anio=2016)]), str(folder)
    )
    csv_route.export_facts(
        make_df(spark, schemas.FACTS, [fact(1, codigo=None, descri="")]), str(folder)
    )

    header, line = read_csv_lines(folder)
    assert [path.name for path in folder.glob("year=*")] == ["year=2024"]
    assert ';;"";' in line
    assert next(csv.reader([header], delimiter=";")) == schemas.FACT_COLUMNS
