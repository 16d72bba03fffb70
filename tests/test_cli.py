"""Tests for the CLI, run in the shared test SparkSession."""

import json
import shlex
import shutil
from functools import partial
from pathlib import Path
from unittest import mock

import pytest

from erario import cli
from erario.queries.catalog import discover_queries
from erario.sources import site
from erario.sources.scratch import materialize
from tests.brute_force import crawl, documents, loads
from tests.brute_force.tables import tables_in
from tests.builders import make_report_html, report_row
from tests.compare import assert_same_rows


@pytest.fixture
def data(data_root):
    return data_root / "sf0.001"


@pytest.fixture
def erario(spark, data, tmp_path):
    """Return a CLI runner that replaces DATA and TMP with the input and temporary directories."""

    def run(command_line):
        cli.main(
            [
                arg.replace("DATA", str(data)).replace("TMP", str(tmp_path))
                for arg in shlex.split(command_line)
            ]
        )

    return run


def test_load_filters_by_place_and_year(spark, erario, data, tmp_path):
    tables = tables_in(str(data))
    districts = tables.governments(
        "district", codes=dict(loads.build_district_map(tables))
    )
    all_facts = loads.load(tables, districts)
    place, year = all_facts[0][3], all_facts[0][6]

    erario("map-districts --data DATA --warehouse TMP --year 2025")
    erario(
        f"load --data DATA --warehouse TMP --places {place} --years {year} --district-map TMP/district_map.json"
    )

    stored = spark.read.parquet(str(tmp_path / "budget_facts.parquet")).select(
        "page_id", "row_no"
    )
    assert_same_rows(
        stored, [row[:2] for row in all_facts if (row[3], row[6]) == (place, year)]
    )


def test_query_and_sql_commands_read_built_warehouse(
    spark, erario, data, tmp_path, capsys
):
    expected = loads.build_warehouse(tables_in(str(data)))
    _, place, first_year, *_ = min(expected, key=lambda row: row[2])
    spending_sql = " UNION ".join(
        f"SELECT * FROM place_spending('{place}', '{spend_type}')"
        for spend_type in "cf"
    )

    erario("build --data DATA --warehouse TMP/warehouse --year 2025 --out TMP/contents")
    erario("query fact_table_counts --data TMP/warehouse --out TMP/counts")
    erario(f'sql "SELECT min(ano_eje) FROM ({spending_sql})" --data TMP/warehouse')

    assert_same_rows(spark.read.parquet(str(tmp_path / "contents")), expected)
    n_rows = (
        spark.read.parquet(str(tmp_path / "counts"))
        .where("anio IS NULL")
        .select("n_rows")
    )
    assert_same_rows(n_rows, [(sum(row[4] for row in expected),)])
    assert f"{first_year}|" in capsys.readouterr().out

    unlogged_pages_sql = (
        "SELECT page_id FROM budget_facts EXCEPT SELECT page_id FROM load_metrics"
    )
    erario(f'sql "{unlogged_pages_sql}" --data TMP/warehouse --out TMP/unlogged')
    assert spark.read.parquet(str(tmp_path / "unlogged")).isEmpty()


def test_query_accepts_only_declared_parameters(spark, erario, tmp_path):
    erario("query document_request_grid --data DATA --set year=2031 --out TMP/grid")
    assert (
        spark.read.parquet(str(tmp_path / "grid"))
        .selectExpr("every(contains(url, '&y=2031&'))")
        .first()[0]
    )
    with pytest.raises(SystemExit, match="no parameter month"):
        erario("query document_request_grid --data DATA --set month=1")


def test_every_query_and_command_is_documented():
    root = Path(__file__).parent.parent
    query_docs, readme = (
        (root / name).read_text(encoding="utf-8")
        for name in ("docs/queries.md", "README.md")
    )
    assert [name for name in discover_queries() if f"`{name}`" not in query_docs] == []
    assert [
        command
        for command in cli.COMMANDS
        if f"{command.__name__.replace('_', '-')}`" not in readme
    ] == []


def test_reads_government_lists_from_csv(spark, erario, tmp_path):
    (tmp_path / "regional_entities.csv").write_bytes(b"pliego;ubigeo\r\n601;01\r\n")
    (tmp_path / "places.csv").write_bytes(b"ubigeo\n0101\n010101\n0101\n")
    (tmp_path / "district_codes.csv").write_bytes(b"ubigeo;code\n010101;007")
    erario("query request_grid --data TMP --out TMP/grid")
    requests = spark.read.parquet(str(tmp_path / "grid")).where("url IS NOT NULL")
    assert_same_rows(
        requests.groupBy("ubigeo").count(), [("01", 54), ("0101", 54), ("010101", 54)]
    )


def test_fetch_and_build_warehouse_end_to_end(spark, erario, tmp_path, monkeypatch):
    # Stub the site with two synthetic responses.
    listing = make_report_html(report_row("010101-007: A"))
    report = make_report_html(report_row("01: HEALTH"))
    stub_fetch = partial(
        site.fetch_pages,
        transport=lambda url: site.Response(200, listing if "&7=&" in url else report),
    )
    monkeypatch.setattr(site, "fetch_pages", stub_fetch)
    (tmp_path / "regional_entities.csv").write_text("pliego;ubigeo\n601;01\n")
    (tmp_path / "places.csv").write_text("ubigeo\n0101\n010101\n")

    fetch_command = "fetch --data TMP --landing TMP/report_pages.parquet --pause 0"
    erario(f"{fetch_command} --kinds province --for-documents --years 2025")
    erario("map-districts --data TMP --warehouse TMP/warehouse --year 2025")
    erario(f"{fetch_command} --district-map TMP/warehouse/district_map.json")
    erario("build --data TMP --warehouse TMP/warehouse --year 2025 --out TMP/contents")

    counts_by_place = (
        spark.read.parquet(str(tmp_path / "contents")).groupBy("ubigeo").sum("n_rows")
    )
    assert_same_rows(counts_by_place, [("01", 54), ("0101", 54), ("010101", 54)])


def test_staged_csv_can_be_loaded(spark, erario, data, tmp_path):
    erario("stage-csv --data DATA --warehouse TMP --folder TMP/csv")
    erario("load-csv --folder TMP/csv --warehouse TMP --out TMP/report")
    n_staged = len(list(loads.stage_province_csv(tables_in(str(data)))))
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "report")).selectExpr("sum(n_records)"),
        [(n_staged,)],
    )


def test_export_documents_filters_by_kind(erario, data, tmp_path):
    erario(
        "export-documents --data DATA --kinds regional --year 2025 --warehouse TMP --folder TMP/json"
    )
    expected = {
        key: len(records)
        for key, records in documents.fetched(tables_in(str(data)), "regional").items()
    }
    assert {
        path.stem: len(json.loads(path.read_bytes()))
        for path in (tmp_path / "json").iterdir()
    } == expected


def test_load_database_skips_pages_already_published(spark, erario, tmp_path):
    connection_config = {
        "module": "sqlite3",
        "settings": {"database": str(tmp_path / "facts.db"), "timeout": 60},
    }
    (tmp_path / "connection.json").write_text(json.dumps(connection_config))
    regional_args = "--data DATA --kinds regional --warehouse TMP/house"
    connection_args = "--connection TMP/connection.json"
    erario(f"load {regional_args}")
    erario(
        f"publish-database --data TMP/house {connection_args} --folder TMP/receipts --out TMP/first"
    )
    erario(f"load-database {regional_args} {connection_args} --out TMP/second")

    loaded = spark.read.parquet(str(tmp_path / "house" / "budget_facts.parquet"))
    n_pages, n_rows = loaded.selectExpr("count(DISTINCT page_id)", "count(*)").first()
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "first")),
        [("stored", n_pages, n_rows, n_rows)],
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "second")),
        [("already_stored", n_pages, n_rows, 0)],
    )


def test_stream_processes_available_data_once_and_exits(spark, erario, data, tmp_path):
    (tmp_path / "landing").mkdir()
    shutil.copy(data / "report_pages.parquet", tmp_path / "landing")
    for _ in range(2):
        erario(
            "stream-health --landing TMP/landing --checkpoint TMP/checkpoint --folder TMP/health"
        )
    n_pages = len(tables_in(str(data)).pages)
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "health")).selectExpr("sum(n_pages)"),
        [(n_pages,)],
    )


def test_exported_logs_reconcile_with_appended_facts(spark, erario, tmp_path):
    regional_args = "--data DATA --kinds regional --warehouse TMP"
    erario(f"load {regional_args} --append")
    erario(f"export-logs {regional_args} --folder TMP/logs")
    erario("import-logs --folder TMP/logs --out TMP/run_log.parquet")
    erario("query reconcile_log_with_facts --data TMP --out TMP/check")
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "check")).select("status").distinct(),
        [("match",)],
    )


def test_refetch_requests_planned_urls_meeting_min_calls(erario, data):
    expected_urls = [
        (row[5],) for row in crawl.plan_next_crawl(tables_in(str(data))) if row[-1] >= 1
    ]
    with mock.patch.object(site, "fetch_pages") as mock_fetch:
        erario("refetch --data DATA --landing TMP/landing --min-calls 1")
    assert expected_urls
    assert_same_rows(mock_fetch.call_args.args[0].select("url"), expected_urls)


def test_command_cleans_up_only_its_own_scratch_tables(spark, erario, tmp_path):
    existing_df = materialize(spark.range(3), "earlier")
    paths_before = set(Path(spark.conf.get("spark.checkpoint.dir")).iterdir())
    erario("query code_lineage --data DATA --out TMP/lineage")
    assert set(Path(spark.conf.get("spark.checkpoint.dir")).iterdir()) == paths_before
    assert (
        existing_df.count() == 3
        and not spark.read.parquet(str(tmp_path / "lineage")).isEmpty()
    )


@pytest.mark.parametrize("command", cli.COMMANDS, ids=lambda command: command.__name__)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command.__name__.replace("_", "-"), "--help"])
    assert command.__doc__.split()[0] in capsys.readouterr().out
