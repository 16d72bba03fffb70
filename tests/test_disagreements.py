"""Tests for mismatches between the two page parsers. The HTML is synthetic and often deliberately malformed."""

from itertools import product
from unittest import mock

from erario import schemas
from erario.functions import items
from erario.operators import staging
from tests.builders import (
    HEADER_ROW_HTML,
    BASE_TIMESTAMP,
    make_df,
    page,
    make_report_html,
    report_row,
    make_report_url,
    texts,
)
from tests.compare import assert_same_rows

URL = make_report_url("0101")
ROW = report_row("01: A")


def test_only_irregular_tables_are_compared_row_by_row(spark):
    category_url = make_report_url("0101", spend="c")
    raw_pages = [
        page(1, URL, ROW, ROW),
        page(2, category_url, report_row("0001: A: B")),
        page(3, category_url, ROW),
    ]
    with mock.patch.object(
        staging, "extend_once", wraps=staging.extend_once
    ) as extend_once_spy:
        mismatches = staging.find_parser_mismatches(
            make_df(spark, schemas.PAGES, raw_pages)
        )
    assert_same_rows(extend_once_spy.call_args.args[0].select("page_id"), [(3,)])
    assert_same_rows(mismatches, [(3, 1, 1, 1)])


def test_handles_malformed_tables_null_pages_and_duplicate_ids(spark):
    cells = "".join(f"<td>{cell}</td>" for cell in ROW)
    mismatch_by_html = {
        None: None,
        "": None,
        make_report_html(): None,
        make_report_html(ROW, [], ROW): None,
        make_report_html(ROW, ["note"]): None,
        make_report_html(report_row("01")): None,
        make_report_html(["note"], ROW): (1, 1, 1),
        make_report_html([*ROW, "extra"], ROW): (2, 2, 2),
        make_report_html(ROW[:5], ROW[5:]): (1, 0, 1),
        make_report_html(ROW, report_row("02: &nbsp;B")): (2, 2, 2),
        make_report_html(ROW, ROW).replace(HEADER_ROW_HTML, ""): (2, 1, 2),
        f'<table class="Data">{HEADER_ROW_HTML}<tr><th><table><tr>{cells}</tr></table></th></tr></table>': (
            1,
            2,
            2,
        ),
    }
    raw_pages = [
        (n, url, BASE_TIMESTAMP, html)
        for n, html in enumerate(mismatch_by_html)
        for url in (URL, URL, None)
    ]
    expected = [
        (n, *mismatch)
        for n, mismatch in enumerate(mismatch_by_html.values())
        if mismatch
    ]
    assert_same_rows(
        staging.find_parser_mismatches(make_df(spark, schemas.PAGES, raw_pages)),
        2 * expected,
    )


def test_fixed_width_and_delimited_parsing_match_for_standard_items(spark):
    item_texts = {
        "".join(chars).strip()
        for chars in product("1: \xa0\N{GRINNING FACE}", repeat=7)
    }
    items_df = texts(spark, "item", sorted(item_texts)).selectExpr(
        "item", "explode(array('c', 'f')) AS tipo_gasto"
    )
    same_code = f"{items.fixed_width_code('item')} = {items.delimited_code('item')}"
    same_label = f"{items.fixed_width_label('item')} = {items.delimited_label('item')}"
    comparisons = items_df.where(items.has_standard_format("item")).selectExpr(
        "tipo_gasto", same_code, same_label
    )
    assert_same_rows(
        comparisons.toDF("type", "code", "label").distinct(),
        [("c", True, True), ("f", True, True)],
    )
