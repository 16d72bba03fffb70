"""Tests for report table extraction. The HTML is synthetic, and much of it is intentionally malformed."""

import random
import time
from decimal import Decimal

import pytest

from erario.functions import html_tables, markup, numbers
from erario.operators import extraction
from erario.operators.frames import project
from erario.sources.dataset import Dataset
from tests.awkward_data import generate_malformed_html
from tests.builders import make_report_html, report_row, texts
from tests.compare import collect_rows


def table(content):
    return f'<table class="Data">{content}</table>'


CELL_EXTRACTION_CASES = {
    "no body": (None, None),
    "no table": ("<p>Data</p>", None),
    "cells before any table": ("</td><td>1</td><td>2</td></tr></table>", None),
    "cells before the table": (
        "</td><td>0</td></tr></table>" + table("<tr><td>1</td></tr>"),
        ["1"],
    ),
    "no cells": (table("<tr><th>a</th></tr>"), []),
    "class token": ("<table class='a Data b'><tr><td>1</td></tr></table>", ["1"]),
    "longer class": (
        '<table class="Database" id="Data"><tr><td>1</td></tr></table>',
        None,
    ),
    "lower-case class": ('<table class="data"><tr><td>1</td></tr></table>', None),
    "class inside a value": (
        "<table title=' class=Data '><tr><td>1</td></tr></table>",
        None,
    ),
    "upper-case tags": ("<TABLE CLASS=Data><TR><TD>1</TD></TR></TABLE><td>2", ["1"]),
    "first table only": (
        table("<tr><td>1</td></tr>") + table("<tr><td>2</td></tr>"),
        ["1"],
    ),
    "table in a comment": (f"<!-- {table('<td>0')} -->{table('<td>1')}", ["1"]),
    "table in a script": (
        f"<script>'{table('<td>0')}'</script>{table('<td>1')}",
        ["1"],
    ),
    "table in a value": (f"<input value='{table('<td>0')}'>{table('<td>1')}", ["1"]),
    "open comment": (f"<!-- {table('<td>0')}", None),
    "enclosing layout": (
        f"<table><tr><td>{table('<tr><td>1</td></tr>')}</td><td>2</td></tr></table>",
        ["1"],
    ),
    "unclosed cells": (table("<tr><td>1<td>2<tr><td>3<th>x<td>"), ["1", "2", "3", ""]),
    "cut off": ('<table class="Data"><tr><td>1</td><td> 2', ["1", "2"]),
    "cut off in a tag": ('<table class="Data"><tr><td>1</td><td>2</t', ["1", "2"]),
    "cut off in a value": ('<table class="Data"><tr><td>1<td title="a > b', ["1"]),
    "nested table": (
        table("<tr><td>a<table><tr><td>b<td>c</table>d</td><td>e</td></tr>"),
        ["abcd", "b", "c", "e"],
    ),
    "table outside a cell": (
        table("<tr><td>1</td></tr><table><tr><td>2</td></tr></table><td>3"),
        ["1"],
    ),
    "stray end tag": (table("<tr><td>a</th>b</td>c<td>d</td></tr>"), ["ab", "d"]),
    "self-closed cell": (table("<tr><td/>a<td>b</td></tr>"), ["a", "b"]),
    "bracket in a value": (table('<tr><td title="a > b">1</td></tr>'), ["1"]),
    "brackets in text": (table("<tr><td>> 1 < 2</td></tr>"), ["> 1 < 2"]),
    "inline markup": (
        table("<tr><td> <b>0</b>1: <!-- <td> --><i>A</i> </td></tr>"),
        ["01: A"],
    ),
    "references": (
        table("<tr><td>&Aacute;&#211;&#xD1; &lt;td&gt; &amp;amp; a & b</td></tr>"),
        ["ÁÓÑ <td> &amp; a & b"],
    ),
    "rare references": (table("<tr><td>&euro;&#8364;&#128;&copy</td></tr>"), ["€€€©"]),
    "white space": (
        table("<tr><td>\r\n&nbsp;a&nbsp;b&#160;\N{EM SPACE}</td><td>&nbsp;</td></tr>"),
        ["a\xa0b", ""],
    ),
}


@pytest.fixture(scope="module")
def cells_read(spark):
    pages_df = texts(
        spark, "html", [html for html, _ in CELL_EXTRACTION_CASES.values()]
    )
    extracted_dfs = [
        extraction.with_cells(pages_df),
        extraction.with_table_rows(pages_df),
    ]
    return [dict(collect_rows(df.select("n", "cells"))) for df in extracted_dfs]


@pytest.mark.parametrize("case", CELL_EXTRACTION_CASES)
def test_extracts_cells(cells_read, case):
    for cells_by_case in cells_read:
        assert (
            cells_by_case[list(CELL_EXTRACTION_CASES).index(case)]
            == CELL_EXTRACTION_CASES[case][1]
        )


def test_regex_fast_path_matches_tokenizer(spark):
    rng = random.Random(3)
    tokens = [
        "<td>",
        "</td>",
        "<tr>",
        "</tr>",
        "<th>",
        "</th>",
        "</td><td>",
        "<tbody>",
        "</tbody>",
        "</thead>",
    ]
    tokens += [
        "</table>",
        "<input>",
        "<TD a='>'>",
        " ",
        "\xa0",
        "x",
        "1",
        ">",
        "&amp;",
        "&",
        ";",
        "&#65;",
        "&nbsp;",
    ]
    tokens += ["<td>", "<b>", "</b>", "<A href='x'>", "</a>", "<br>"]
    fuzzed = [
        '<table class="Data"><tr>' + "".join(rng.choices(tokens, k=rng.randint(0, 9)))
        for _ in range(40_000)
    ]
    reports = [generate_malformed_html(rng) for _ in range(1_000)]
    truncated = [html[: rng.randrange(len(html))] for html in reports if html]
    truncated += [html[rng.randrange(len(html)) :] for html in reports if html]
    truncated += [
        html[html.find("</td><td>") :] for html in fuzzed[:2_000] + reports if html
    ]
    pages_df = texts(spark, "html", fuzzed + reports + truncated).selectExpr(
        "*", "html AS original"
    )

    comparison_df = extraction.with_table_rows(pages_df).withColumnsRenamed(
        {"cells": "flat_rows"}
    )
    comparison_df = extraction.with_cell_count(
        comparison_df.selectExpr("*", "original AS html")
    )
    comparison_df = extraction.with_cells(
        comparison_df.selectExpr("*", "original AS html")
    ).withColumns(
        {
            "slow_cells": html_tables.parse_html_cells("original"),
            "slow": html_tables.parse_html_table("original"),
        }
    )
    mismatches_df = comparison_df.where(
        """NOT (cells <=> slow_cells AND flat_rows <=> slow_cells
        AND table_rows <=> slow.table_rows AND n_cells <=> array_size(slow_cells))"""
    )
    assert mismatches_df.take(3) == []


def test_nearly_all_real_reports_use_jvm_fast_path(spark, data_root):
    reports_df = Dataset(spark, str(data_root / "sf0.01")).pages.where(
        "contains(html, '<td')"
    )
    for scan in (markup.scan_cells, markup.scan_rows):
        hit_rate = reports_df.selectExpr(
            f"count({markup.extract_table_elements(scan('html'))}) / count(*)"
        ).first()[0]
        assert hit_rate > 0.97


def test_cells_wrapped_in_inline_elements_use_jvm_fast_path(spark):
    html = table(
        "<tr><th><a href='#'>A</a></th></tr><tr><td> <span><b> 1 </b></span> </td><td><i></i></td></tr>"
    )
    pages_df = texts(spark, "html", [html])
    assert collect_rows(
        pages_df.selectExpr(markup.extract_table_elements(markup.scan_cells("html")))
    ) == [(["1", ""],)]


def test_large_pages_are_parsed_without_truncation(spark):
    rows = [report_row(f"{code:04d}: " + "&Ntilde;  " * 20) for code in range(5_000)]
    long_label_row = report_row("9999: " + "A &amp; " * 50_000 + "Z")
    html = f'<input value="{"x" * 1_000_000}">{"<p>a</p>" * 50_000}{make_report_html(*rows, long_label_row)}'
    extracted_df = extraction.extract_raw_rows(texts(spark, "html", [html]))
    assert tuple(extracted_df.selectExpr("count(*)", "max(length(item))").first()) == (
        5_001,
        6 + 4 * 50_000 + 1,
    )


def test_long_unclosed_class_attribute_is_rejected_quickly(spark):
    pages_df = texts(spark, "html", ['<table class="' + "Data " * 100_000])
    start = time.monotonic()
    assert collect_rows(extraction.with_cell_count(pages_df)) == [(0, None)]
    assert time.monotonic() - start < 60


NUMBER_PARSING_CASES = {
    "": (0, 0, "0.0"),
    "1,234,567": (1_234_567, 1_234_567, None),
    "-1,2": (-12, -12, "-12.0"),
    "+007": (7, 7, "7.0"),
    "123.5": (None, 124, "123.5"),
    "-0.5": (None, -1, "-0.5"),
    "98.25": (None, 98, "98.3"),
    "999.94": (None, 1_000, "999.9"),
    "999.95": (None, 1_000, None),
    "0." + "4" + "9" * 60: (None, 0, "0.5"),
    "9223372036854775807": (2**63 - 1, 2**63 - 1, None),
    "9223372036854775807.5": (None, None, None),
    "-9223372036854775808.4": (None, -(2**63), None),
    "9" * 60: (None, None, None),
    **dict.fromkeys(
        [
            "1e3",
            "5.",
            ".5",
            "1 000",
            "(5)",
            "-",
            "NaN",
            "5\n",
            "\N{FULLWIDTH DIGIT FIVE}",
        ],
        (None,) * 3,
    ),
}


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parses_numbers(spark, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    parsed_df = project(
        texts(session, "cell", list(NUMBER_PARSING_CASES)),
        "cell",
        whole=numbers.whole_amount("cell"),
        rounded=numbers.rounded_amount("cell"),
        progress=numbers.progress("cell"),
    )
    expected = [
        (cell, whole, rounded, text and Decimal(text))
        for cell, (whole, rounded, text) in NUMBER_PARSING_CASES.items()
    ]
    assert collect_rows(parsed_df) == expected


def test_non_numeric_error_takes_precedence_over_earlier_overflow(spark):
    html = make_report_html(
        report_row("01: A"),
        report_row("02: B", avance="1000"),
        report_row("03: C", pim="n/a"),
    )
    validated_df = extraction.with_typed_rows(
        texts(spark, "html", [html]), extraction.build_fact_parsers()
    )
    assert collect_rows(validated_df.select("reason", "bad_row")) == [
        ("processing_error", 3)
    ]
