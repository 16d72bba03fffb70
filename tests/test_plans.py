"""Tests for the physical plan properties that determine whether a query scales to large tables."""

import re
from unittest import mock

import pytest

from erario.operators import crawl, grid, loading
from erario.queries.catalog import discover_queries
from erario.sources import scratch
from erario.sources.dataset import Dataset

QUERIES = discover_queries()


@pytest.fixture
def folder(data_root):
    return str(data_root / "sf0.001")


def final_plan(result):
    result.collect()
    return (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_scan_metadata(result):
    scan = result._jdf.queryExecution().sparkPlan().collectLeaves().head()
    return {key: scan.metadata().apply(key) for key in ("PushedFilters", "ReadSchema")}


@pytest.mark.parametrize(
    "name",
    [
        "extract_report_rows",
        "crawl_coverage",
        "refetch_queue",
        "extractor_disagreements",
        "page_revisions",
        "month_end_execution",
        "district_map_changes",
        "plan_next_crawl",
        "preview_refresh",
    ],
)
def test_pages_are_parsed_once_and_never_cross_joined(spark, data_root, name):
    with mock.patch.object(
        scratch, "_round_trip", wraps=scratch._round_trip
    ) as round_trip_spy:
        result_df = QUERIES[name](spark, str(data_root / "sf0.01"))
    plan = "".join(
        map(
            final_plan,
            [result_df, *(call.args[0] for call in round_trip_spy.call_args_list)],
        )
    )
    assert plan.count("regexp_extract_all(concat(html") == 1
    assert plan.count("ArrowEvalPython") == 1
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )


def test_load_drops_superseded_pages_before_shuffle(spark, folder):
    dataset = Dataset(spark, folder)
    matched_df = grid.RequestGrid(
        grid.get_districts(dataset.places, dataset.district_codes)
    ).answering(dataset.pages)
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit.*Partial",
        final_plan(loading.validate_and_deduplicate_fact_pages(matched_df)),
    )


def test_page_validation_does_not_shuffle(spark, folder):
    assert "Exchange" not in final_plan(
        crawl.find_unloadable_pages(
            spark.read.parquet(f"{folder}/report_pages.parquet")
        )
    )


def test_lookup_pushes_down_filters(spark, folder):
    scan = get_scan_metadata(QUERIES["place_spending"](spark, folder))
    assert (
        "EqualTo(ubigeo,0731)" in scan["PushedFilters"]
        and "EqualTo(tipo_gasto,c)" in scan["PushedFilters"]
    )


def test_current_rows_allows_predicate_pushdown_and_column_pruning(spark, folder):
    scan = get_scan_metadata(QUERIES["budget_modifications"](spark, folder))
    assert "EqualTo(tipo_gasto,c)" in scan["PushedFilters"]
    assert "descri" not in scan["ReadSchema"] and "girado" not in scan["ReadSchema"]


def test_url_parsing_prunes_html_column(spark, folder):
    assert (
        "html"
        not in get_scan_metadata(QUERIES["parse_page_urls"](spark, folder))[
            "ReadSchema"
        ]
    )
