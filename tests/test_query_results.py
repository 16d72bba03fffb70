"""Tests that every exact query matches its reference SQL or brute-force implementation."""

from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pytest

from erario.queries import sql
from erario.queries.catalog import discover_queries
from tests.brute_force import crawl, documents, labels, loads, streams
from tests.brute_force.tables import tables_in
from tests.compare import assert_same_rows, collect_rows

STARTED_AT = datetime.now(UTC).replace(second=0, microsecond=0)
QUERIES = discover_queries()
BRUTE_FORCE_FUNCTIONS = {
    name: function
    for module in (crawl, documents, labels, loads, streams)
    for name, function in vars(module).items()
    if name in QUERIES
}

# Queries that take a different code path for large lookup tables, hot keys or large documents.
SIZE_DEPENDENT_QUERIES = [
    "budget_line_history",
    "code_repairs",
    "compact_place_documents",
    "derive_missing_reports",
    "execution_outliers",
    "fact_rule_violations",
    "label_repairs",
    "load_continued_reports",
    "load_staged_csv",
    "merge_district_documents",
    "parse_page_urls",
    "peer_districts",
    "place_spending_batch",
    "publish_fact_documents",
    "read_place_documents",
    "refetch_queue",
    "resume_district_load",
    "stream_document_merge",
    "stream_drop_redeliveries",
    "unanswered_lookup_calls",
    "year_over_year_change",
]


def check_against_sql(name, result, folder):
    with duckdb.connect() as conn:
        for path in Path(folder).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        expected = conn.sql(sql.statement(name))
        assert result.columns == expected.columns
        assert_same_rows(result, expected.fetchall())


def check_against_brute_force(name, result, folder):
    assert_same_rows(result, BRUTE_FORCE_FUNCTIONS[name](tables_in(folder)))


def check_one_copy_of_each_delivery(_, archive, folder):
    page_ids_by_delivery = streams.deduplicate_deliveries(tables_in(folder))
    assert_same_rows(archive.drop("page_id"), page_ids_by_delivery)
    assert all(
        page_id in page_ids_by_delivery[tuple(delivery)]
        for *delivery, page_id in collect_rows(archive)
    )


def check_log_with_the_time_of_the_load(_, log, folder):
    earliest, latest = collect_rows(log.selectExpr("min(logged_at)", "max(logged_at)"))[
        0
    ]
    assert STARTED_AT <= earliest and latest <= datetime.now(UTC)
    first_minute = f"{earliest:%d/%m/%Y %H:%M}"
    normalized_rows = [
        (
            name,
            line.replace(f"{logged_at:%d/%m/%Y %H:%M}", first_minute),
            *rest,
            earliest,
        )
        for name, line, *rest, logged_at in collect_rows(log)
    ]
    assert Counter(normalized_rows) == Counter(
        crawl.build_load_log(tables_in(folder), first_minute)
    )


CHECKS = {
    **dict.fromkeys(sql.list_query_names(), check_against_sql),
    **dict.fromkeys(BRUTE_FORCE_FUNCTIONS, check_against_brute_force),
    "stream_drop_redeliveries": check_one_copy_of_each_delivery,
    "write_run_log": check_log_with_the_time_of_the_load,
}


def test_no_query_has_both_sql_and_brute_force_references():
    assert not set(sql.list_query_names()) & set(BRUTE_FORCE_FUNCTIONS)


@pytest.mark.parametrize("name", CHECKS)
def test_result_matches_reference(result, data_dir, name):
    CHECKS[name](name, result, data_dir)


@pytest.mark.usefixtures("everything_is_large")
@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_large_data_code_path_matches_reference(spark, folder_of, name):
    folder = folder_of("awkward")
    CHECKS[name](name, QUERIES[name](spark, folder), folder)
