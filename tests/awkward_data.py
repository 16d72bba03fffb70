"""Generate a small synthetic dataset of edge cases and deliberately malformed records."""

import json
import random
from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from erario import schemas
from tests.builders import (
    HEADER_ROW_HTML,
    BASE_TIMESTAMP,
    make_arrow_table,
    make_listing_url,
    make_report_html,
    report_row,
    make_report_url,
)

ENTITIES = [("601", "07"), ("602", "0731"), ("603", "09")]
DISTRICTS = [f"0731{number:02d}" for number in range(1, 15)] + [
    "090101",
    "090102",
    "090201",
]
PLACES = ["0731", "0901", "0902", "09", "09011", *DISTRICTS]
CODES = [
    *[
        ("073101", "501"),
        ("073102", "501"),
        ("073103", "003"),
        ("073104", ""),
        ("073105", None),
    ],
    *[("090101", "501"), ("090102", "None"), ("099999", "777"), ("07", "501")],
]
ADDRESSES = [
    *[
        ("601", None),
        ("602", None),
        ("699", None),
        ("0731", None),
        ("0901", None),
        ("0999", None),
    ],
    *[
        ("0731", "501"),
        ("0731", "003"),
        ("0731", "3"),
        ("0731", ""),
        ("0901", "501"),
        ("0901", "None"),
    ],
]
EDGE_CASE_NUMBERS = [
    *[
        "",
        " ",
        "&nbsp;",
        ",",
        "-1,234",
        "+7",
        "007",
        "-0",
        "1,2,3",
        "&#49;2",
        "<b>4</b>2",
    ],
    *["123.5", "-0.5", "2.49", "98.25", "999.94", "999.95", "1,000.0", "5.", ".5"],
    *[
        "n/a",
        "1e3",
        "1 000",
        "(5)",
        "-",
        "\N{ARABIC-INDIC DIGIT THREE}",
        "9,223,372,036,854,775,808",
    ],
]
ITEMS = [
    *[
        "0001: ROADS",
        "0002: A: B",
        "0003",
        "01: HEALTH",
        "02: X;Y",
        '03: "SO" &amp; SO',
        "",
        "1 - ODD",
        "04 :  PAD ",
    ],
    *[
        "05: A&Ntilde;O &#xD1; &#211; &amp;amp; &lt;td&gt;",
        "06: &euro; &#150; &copy R&D",
        "07: a < b > c",
    ],
    *[
        "<a href='#'>08</a>: <!-- <td> -->LINK",
        "\N{NO-BREAK SPACE}09: TWO\nLINES\N{EM SPACE}",
        "\N{ROCKET}1: WIDE",
    ],
]
LABELS = [
    *["EDUCACIÓN BÁSICA"] * 6,
    *[
        "EDUCACIO\N{COMBINING ACUTE ACCENT}N BÁSICA",
        " educacion\N{NO-BREAK SPACE} basica ",
        "EDUCASIÓN BÁSIC",
    ],
    *["SALUD", 'A;"B"\r\nC', "back\\slash", "", None, "LONG " * 900],
]


def write_edge_case_data(folder: Path, seed: int = 7) -> None:
    rng = random.Random(seed)
    facts = _facts(rng)
    tables = {
        "regional_entities": (schemas.ENTITIES, ENTITIES),
        "places": (schemas.PLACES, [(place,) for place in PLACES]),
        "district_codes": (schemas.DISTRICT_CODES, CODES),
        "report_pages": (schemas.PAGES, _generate_pages(rng)),
        "budget_facts": (schemas.FACTS, facts),
        "staged_csv": (schemas.STAGED_LINES, _generate_staged_lines(rng)),
        "place_documents": (schemas.DOCUMENTS, _generate_documents(rng)),
        "run_log": (schemas.LOG_LINES, _generate_log_lines(rng)),
        "lookup_calls": (schemas.LOOKUP_CALLS, _generate_calls(rng)),
    }
    for name, (schema, rows) in tables.items():
        pq.write_table(
            make_arrow_table(schema, rng.sample(rows, len(rows))),
            folder / f"{name}.parquet",
        )
    pq.write_table(
        make_arrow_table(schemas.PAGES, _generate_continued_pages(rng)),
        folder / "continued_pages.parquet",
    )


def generate_malformed_html(rng: random.Random) -> str | None:
    """Generate a report page with randomly injected markup and data errors."""
    if rng.random() < 0.08:
        return rng.choice(
            [None, "", "<h1>Busy</h1>", make_report_html(), make_report_html(["note"])]
        )
    rows = [_generate_table_row(rng) for _ in range(rng.randint(1, 4))]
    decoy = make_report_html(report_row("99: DECOY"))
    prefix = _maybe_edge_case(
        rng,
        "",
        f"<!-- {decoy} -->",
        f"<script>x='{decoy}'</script>",
        decoy.replace("Data", "data"),
    )
    opening_tag = _maybe_edge_case(
        rng,
        '<table class="Data">',
        *[
            "<TABLE CLASS=Data border=1>",
            "<table id='a>b' class='wide Data striped'>",
            '<table class = "Data">',
        ],
        *[
            '<table class="Database" data-class="Data">',
            '<table class="x" class="Data">',
        ],
    )
    header = _maybe_edge_case(
        rng,
        HEADER_ROW_HTML,
        "",
        f"<thead>{HEADER_ROW_HTML}</thead><tbody>",
        HEADER_ROW_HTML.replace("th>", "td>"),
    )
    suffix = _maybe_edge_case(
        rng,
        "</table>\n</td></tr><tr><td>foot</td></tr></table>",
        "",
        f"</table>{decoy}",
    )
    return f"<!DOCTYPE html><table class=Frame><tr><td>{prefix}{opening_tag}\n{header}{''.join(rows)}{suffix}"


def _maybe_edge_case(
    rng: random.Random, default: object, *edge_cases: object, share: float = 0.25
) -> object:
    return rng.choice(edge_cases) if rng.random() < share else default


def _generate_table_row(rng: random.Random) -> str:
    amounts = [f"{rng.choice([0, 5, 1200, 3_000_000]):,}" for _ in range(7)]
    numbers = [
        _maybe_edge_case(rng, number, *EDGE_CASE_NUMBERS, share=0.03)
        for number in [*amounts, "12.5"]
    ]
    numbers[0] = _maybe_edge_case(
        rng, numbers[0], "9,223,372,036,854,775,807", "-9223372036854775808", share=0.05
    )
    cells = ['<input type="radio">', rng.choice(ITEMS), *numbers]
    nested_cells = [*cells[:-1], f"<table><tr><td>{cells[-1]}</table>"]
    cells = _maybe_edge_case(
        rng, cells, cells[:1], [*cells, "*"], nested_cells, share=0.06
    )
    template = _maybe_edge_case(
        rng,
        "<td>{}</td>",
        "<td>{}",
        "<TD>\r\n\t{}\r\n</TD>",
        '<td title="a > b"> {} </td> ',
    )
    return (
        "<tr>"
        + "".join(map(template.format, cells))
        + _maybe_edge_case(rng, "</tr>\n", "")
    )


def _generate_url(rng: random.Random) -> str:
    ap = _maybe_edge_case(
        rng, "", "Proyecto", "Actividad", "Proyecto", "proyecto", share=0.4
    )
    year = _maybe_edge_case(
        rng, rng.choice([2024, 2025]), 2016, 2015, "24", "", share=0.15
    )
    url = make_report_url(
        *rng.choice(ADDRESSES), spend=rng.choice("cff"), ap=ap, year=year
    )
    base_url, query = url.split("?")
    reordered = f"{base_url}?{'&'.join(reversed(query.split('&')))}"
    variants = [
        reordered,
        f"{url}#y=1999",
        f"{url}&y=2017&38=",
        url.replace("&ap=&", "&"),
        url.replace("1=M", "1=E"),
    ]
    return _maybe_edge_case(
        rng,
        url,
        *variants,
        url.replace("5=07&6=31", "5=0&6=731"),
        "timed out",
        share=0.15,
    )


def _generate_pages(rng: random.Random) -> list[tuple]:
    def generate_timestamp():
        day = rng.choice([-3, 0, 30, 31, 58, 200, 364, 365])
        return BASE_TIMESTAMP + timedelta(
            day, minutes=30 * rng.randrange(-2, 12), microseconds=rng.choice([0, 0, 1])
        )

    pages = [
        (_generate_url(rng), generate_timestamp(), generate_malformed_html(rng))
        for _ in range(700)
    ]
    items = [
        "073101-501: A",
        "073103-003: B",
        "073103-X-004: C-5: D",
        "090101-9: E",
        "junk",
        "-1: F",
        "073109-501",
    ]
    for province, year in [
        ("0731", 2025),
        ("0731", 2025),
        ("0731", 2024),
        ("0901", 2025),
        ("0999", 2025),
    ]:
        rows = [report_row(item) for item in rng.sample(items, 5)]
        pages.append(
            (
                make_listing_url(province, year),
                generate_timestamp(),
                make_report_html(*rows, ["", "090102-501: CUT"]),
            )
        )
    pages.append(
        (make_listing_url("0901"), BASE_TIMESTAMP + timedelta(400), make_report_html())
    )
    full_page = make_report_html(
        *(report_row(f"{code:04d}: FULL") for code in range(400))
    )
    for page_param in ["cpage=1", "cpage=10", "xcpage=1&cpage=1#cpage=1"]:
        pages.append(
            (
                make_report_url("603", spend="c").replace("cpage=1", page_param),
                generate_timestamp(),
                full_page,
            )
        )
    pages += rng.sample(pages, 60)
    return [
        (page_id, *page)
        for page_id, page in enumerate(rng.sample(pages, len(pages)), 1)
    ]


def _generate_continued_pages(rng: random.Random) -> list[tuple]:
    """Generate paginated crawls of a few requests, with missing, failed, duplicate and misnumbered pages."""
    bodies = {
        n: make_report_html(*(report_row(f"{code:04d}: OF {n}") for code in range(n)))
        for n in (0, 3, 400, 401)
    }
    pages = []
    for _ in range(60):
        url = make_report_url(
            *rng.choice(ADDRESSES), spend="c", year=rng.choice([2022, 2023, 2024])
        )
        started_at = BASE_TIMESTAMP + timedelta(rng.choice([0, 30, 365, 400, 401]))
        for page_no, n_rows in enumerate(
            [*[400] * rng.randrange(3), rng.choice([0, 3])], 1
        ):
            for _ in range(_maybe_edge_case(rng, 1, 0, 2)):
                cpage = _maybe_edge_case(
                    rng,
                    f"cpage={page_no}",
                    f"cpage=0{page_no}",
                    "cpage=0",
                    "cpage=x",
                    "c=",
                    share=0.1,
                )
                fetched_at = started_at + timedelta(
                    minutes=_maybe_edge_case(rng, page_no, 1, 0, share=0.15)
                )
                html = _maybe_edge_case(
                    rng, bodies[n_rows], None, *bodies.values(), share=0.15
                )
                pages.append((url.replace("cpage=1", cpage), fetched_at, html))
    return [
        (page_id, *page)
        for page_id, page in enumerate(rng.sample(pages, len(pages)), 1)
    ]


def _facts(rng: random.Random) -> list[tuple]:
    governments = [
        ("R", "07"),
        ("R", "0731"),
        ("M", "0731"),
        ("R", "55"),
        ("X", "073101"),
        ("M", "a/../b"),
    ]
    governments += [("M", district) for district in DISTRICTS]
    rows = []
    for _ in range(5_000):
        spend = _maybe_edge_case(rng, rng.choice("cff"), "p", share=0.02)
        code = (
            f"{rng.randint(1, 9):04d}" if spend == "c" else f"{rng.randint(1, 4):02d}"
        )
        request = (
            *rng.choice(governments),
            spend,
            _maybe_edge_case(rng, rng.choice("11223"), "0", "x", share=0.03),
        )
        year = _maybe_edge_case(
            rng, rng.randint(2020, 2024), 2015, 2016, 2025, share=0.05
        )
        label = (
            rng.choice(LABELS)
            if spend == "f"
            else _maybe_edge_case(rng, f"NAME {int(code) // 2}", "", None)
        )
        amounts = [
            _maybe_edge_case(
                rng, rng.choice([5, 8, 16, 1200]), None, 0, -5, 10**16, share=0.15
            )
            for _ in range(7)
        ]
        progress = _maybe_edge_case(
            rng,
            Decimal(rng.randint(495, 505)) / 10,
            None,
            Decimal("-999.9"),
            Decimal("31.3"),
        )
        rows.append(
            (
                *request,
                year,
                _maybe_edge_case(rng, code, None, "", " 1", share=0.08),
                label,
                *amounts,
                progress,
            )
        )
    rows += rng.choices(rows[:400], k=800)
    return [
        (3 * position - 50, *row)
        for position, row in enumerate(rng.sample(rows, len(rows)))
    ]


def _generate_staged_lines(rng: random.Random) -> list[tuple]:
    valid_fields = [
        "01",
        "HEALTH",
        *"1 2 3 4 5 6 7".split(),
        "50.05",
        "99",
        "0731",
        "f",
        "1",
        "2024",
    ]
    edge_cases = [
        "",
        '""',
        " ",
        " 5 ",
        '"6"',
        '"a;""b"""',
        'a"b',
        '"open',
        '"a"b',
        "x" * 11,
        "1.5",
        "-1",
        "40000",
        "9" * 19,
    ]
    lines = [
        ("header-only.csv", 1, "codigo;descri"),
        ("no-line-one.csv", 2, ";".join(valid_fields)),
    ]
    for file_no in range(120):
        for line_no in range(1, rng.randint(2, 6)):
            line = ";".join(
                _maybe_edge_case(rng, value, *edge_cases, share=0.05)
                for value in valid_fields
            )
            lines.append(
                (
                    f"{file_no}.csv",
                    line_no,
                    _maybe_edge_case(rng, line, "", line[:20], line + ";", share=0.05),
                )
            )
    return lines


def _generate_documents(rng: random.Random) -> list[tuple]:
    def generate_record():
        key_fields = {
            "a": rng.choice(["2024", "2025"]),
            "g": "M",
            "op": "f",
            "c": rng.choice(["01", "02", "Ñ", "a"]),
        }
        fields = {
            **key_fields,
            "t": rng.choice("12"),
            **{name: rng.choice([0, 0.0, 5, 1200]) for name in "pdi"},
        }
        corrupted = {
            name: _maybe_edge_case(rng, value, None, 2024, "5", True, [1], share=0.02)
            for name, value in fields.items()
        }
        return dict(
            rng.sample(
                [*corrupted.items(), ("extra", {"a": 1})], _maybe_edge_case(rng, 9, 7)
            )
        )

    doc_keys = [
        "601",
        "602",
        "999",
        "0731",
        "073101",
        "073103",
        "090101",
        "_hidden",
        "../up",
        "100% a+b",
    ]
    bodies = {
        key: json.dumps(
            [generate_record() for _ in range(90)], indent=rng.choice([None, 2])
        )
        for key in doc_keys
    }
    edge_case_bodies = [
        None,
        "",
        "[]",
        " [ {} ] ",
        '{"a": "2024"}',
        '[{"a": "2024"}, {"a"',
    ]
    edge_case_bodies += ["[{}, null]", "[1]", "[{}] x", "null"]
    return [
        *bodies.items(),
        *zip(
            ["603", "0901", "0902", "073102", "090102", *DISTRICTS[5:]],
            edge_case_bodies,
        ),
    ]


def _generate_log_lines(rng: random.Random) -> list[tuple]:
    lines = []
    for _ in range(500):
        place = rng.choice(["07", "0731", "073101", "090101", "123"])
        url = _generate_url(rng)
        timestamp = _maybe_edge_case(
            rng,
            "06/02/2025 14:05",
            "31/02/2025 10:00",
            "01/01/2025 24:00",
            "6/2/2025 14:05",
        )
        error_type = rng.choice(
            [
                "no table",
                "no cells",
                "no rows",
                "insert failed",
                "processing failed",
                "No table",
            ]
        )
        message = rng.choice(["", "bad value '7', at 01/01/2025 00:00, "])
        error_line = f"{error_type} {rng.choice(['', timestamp + ' '])}('{place}', '8=', '', '2024') {message}{url}"
        load_line = f"{rng.randint(0, 9)} rows stored: '{place}', {timestamp}, {url}"
        lines.append(
            _maybe_edge_case(
                rng,
                rng.choice([error_line, load_line]),
                "",
                f" {load_line}",
                f"{error_line} ",
                "trace",
                share=0.1,
            )
        )
    return [(rng.choice(["a.log", "b.log"]), line) for line in lines + lines[:80]]


def _generate_calls(rng: random.Random) -> list[tuple]:
    places = ["0731", "073101", "731", " 0731", None]
    return [
        (call_id, rng.choice(places), rng.choice(["c", "f", "C", "p", None]))
        for call_id in range(40)
    ]
