"""In-memory input tables and page parsing for the brute-force reference implementations."""

import re
from dataclasses import dataclass, field
from datetime import datetime
from decimal import ROUND_HALF_UP, Context, Decimal
from functools import cache, cached_property
from html import unescape
from itertools import product
from types import SimpleNamespace
from typing import NamedTuple

import pyarrow.parquet as pq

YEARS = range(2016, 2025)
NUMERIC_COLUMNS = [
    "pia",
    "pim",
    "certi",
    "comp_anua",
    "eje_aten_comp_men",
    "devengado",
    "girado",
    "avance",
]

HTML_TOKEN_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<script\b[^>]*>(?P<script>.*?)(?:</script>|\Z)|<![^>]*>"""
    r"""|<(?P<closing>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:"[^"]*"|'[^']*'|[^>])*+)>|(?P<text><?[^<]*)""",
    re.IGNORECASE | re.DOTALL,
)
HTML_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")


@dataclass
class Element:
    tag: str
    classes: list[str] = field(default_factory=list)
    children: list = field(default_factory=list)

    def find_all(self, tag):
        for child in self.children:
            if isinstance(child, Element):
                if child.tag == tag:
                    yield child
                yield from child.find_all(tag)

    def text(self):
        return "".join(
            child.text() if isinstance(child, Element) else child
            for child in self.children
        )

    def cells(self):
        return [cell.text().strip() for cell in self.find_all("td")]


def parse_report_table(html):
    """Parse the HTML into a tree of tables, rows and cells, and return the first table of class ``Data``, if any."""
    stack = [Element("root")]

    def close_element(*tags):
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth].tag in tags:
                del stack[depth:]
                return
            if stack[depth].tag == "table":
                return

    for token in HTML_TOKEN_PATTERN.finditer(html or ""):
        tag = (token["tag"] or "").lower()
        if token["text"] or token["script"]:
            stack[-1].children.append(token["script"] or unescape(token["text"]))
        elif tag in ("thead", "tbody", "tfoot"):
            close_element("tr")
        elif tag in ("table", "tr", "td", "th") and token["closing"]:
            close_element(tag)
        elif tag in ("table", "tr", "td", "th"):
            close_element(*{"table": [], "tr": ["tr"]}.get(tag, ["td", "th"]))
            classes = [
                value
                for name, value in HTML_ATTRIBUTE_PATTERN.findall(token["attributes"])
                if name.lower() == "class"
            ]
            element = Element(tag, classes[0].strip("\"'").split() if classes else [])
            stack[-1].children.append(element)
            stack.append(element)
    return next(
        (table for table in stack[0].find_all("table") if "Data" in table.classes), None
    )


def plain_decimal(cell):
    text = cell.replace(",", "") or "0"
    return Decimal(text) if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text) else None


def parse_rounded_number(cell, rounding_unit, min_value, max_value):
    number = plain_decimal(cell)
    if number is None:
        return None
    number = number.quantize(Decimal(rounding_unit), ROUND_HALF_UP, Context(prec=1_000))
    return number if min_value <= number <= max_value else None


def amount(cell, allow_decimals=False):
    number = parse_rounded_number(cell, "1", -(2**63), 2**63 - 1)
    return (
        None if number is None or ("." in cell and not allow_decimals) else int(number)
    )


def progress(cell):
    return parse_rounded_number(cell, "0.1", Decimal("-999.9"), Decimal("999.9"))


class Url:
    def __init__(self, url):
        self.values = {}
        for pair in url.partition("?")[2].partition("#")[0].split("&"):
            name, separator, value = pair.partition("=")
            if separator:
                self.values.setdefault(name, value)
        get = self.values.get
        self.level = get("1")
        self.spend = "c" if "30" in self.values else "f" if "8" in self.values else None
        self.mode = {"": "1", "Proyecto": "2", "Actividad": "3"}.get(get("ap", ""), "0")
        self.year = int(get("y")) if re.fullmatch("[0-9]{4}", get("y", "")) else None
        self.province = (
            get("5") + get("6") if len(get("5", "")) == len(get("6", "")) == 2 else None
        )
        if self.spend and self.level == "R":
            self.address = ("regional", get("3"))
        elif self.spend and self.level == "M" and get("7") is None:
            self.address = ("province", self.province)
        elif self.spend and self.level == "M" and get("7"):
            self.address = ("district", self.province, get("7"))
        elif not self.spend and self.level == "M" and get("7") == "":
            self.address = ("listing", self.province)
        else:
            self.address = ("other",)


@dataclass
class Page:
    page_id: int
    url: str
    fetched_at: datetime
    html: str | None

    def __post_init__(self):
        self.asked = Url(self.url)
        table = parse_report_table(self.html)
        self.cells = table and table.cells()
        self.table_rows = [row.cells() for row in table.find_all("tr")] if table else []
        self.rows = [
            self.cells[start : start + 10]
            for start in range(0, len(self.cells or []) - 9, 10)
        ]

    def split(self, item):
        code_width = 4 if self.asked.spend == "c" else 2
        return item[:code_width], item[code_width + 2 :]

    @property
    def emptiness(self):
        if self.rows:
            return None
        return (
            "missing_table"
            if self.cells is None
            else "no_rows" if self.cells else "missing_cells"
        )


class Government(NamedTuple):
    kind: str
    level: str
    ubigeo: str
    doc_key: str
    address: tuple | None


class Tables:
    def __init__(self, folder):
        self.folder = folder

    def rows(self, name):
        return [
            SimpleNamespace(**row)
            for row in pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        ]

    @cached_property
    def pages(self):
        """Return the parsed report pages, oldest first."""
        pages = [Page(**vars(row)) for row in self.rows("report_pages")]
        return sorted(pages, key=lambda page: (page.fetched_at, page.page_id))

    @cached_property
    def facts(self):
        facts = self.rows("budget_facts")
        for fact in facts:
            fact.request = (
                fact.nivel_gobierno,
                fact.ubigeo,
                fact.tipo_gasto,
                fact.acti_proy,
                fact.anio,
            )
        return sorted(facts, key=lambda fact: fact.id)

    @cached_property
    def current(self):
        return list({(fact.request, fact.codigo): fact for fact in self.facts}.values())

    @cached_property
    def codes(self):
        return {row.ubigeo: row.code for row in self.rows("district_codes") if row.code}

    @cached_property
    def entities(self):
        return {row.pliego: row.ubigeo for row in self.rows("regional_entities")}

    @cached_property
    def places(self):
        return sorted(row.ubigeo for row in self.rows("places"))

    def governments(self, *kinds, codes=None):
        codes = self.codes if codes is None else codes
        governments = [
            Government("regional", "R", place, key, ("regional", key))
            for key, place in self.entities.items()
        ]
        for place in self.places:
            if len(place) == 4:
                governments.append(
                    Government("province", "M", place, place, ("province", place))
                )
            if len(place) == 6:
                address = (
                    ("district", place[:4], codes[place]) if place in codes else None
                )
                governments.append(Government("district", "M", place, place, address))
        return [
            government
            for government in governments
            if government.kind in kinds or not kinds
        ]

    def requests(self, governments, years=YEARS):
        """Yield (government, request key, matching pages) for each request, with the pages ordered newest first."""
        pages_by_request = {}
        for page in reversed(self.pages):
            parsed_url = page.asked
            pages_by_request.setdefault(
                (
                    parsed_url.address,
                    parsed_url.spend,
                    parsed_url.mode,
                    parsed_url.year,
                ),
                [],
            ).append(page)
        for government, *params in product(governments, "cf", "123", years):
            yield government, (
                government.level,
                government.ubigeo,
                *params,
            ), pages_by_request.get((government.address, *params), [])


@cache
def tables_in(folder):
    return Tables(folder)
