"""Builders for small test inputs. All places, pages and amounts are synthetic."""

from datetime import UTC, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from erario import schemas

BASE_URL = "https://budget.example/report?_uhc=yes&0=&"
BASE_TIMESTAMP = datetime(2025, 1, 1, tzinfo=UTC)
HEADER_ROW_HTML = "<tr>" + "<th>title</th>" * 10 + "</tr>"

_ARROW_TYPES = {
    "STRING": pa.string(),
    "BIGINT": pa.int64(),
    "SMALLINT": pa.int16(),
    "DECIMAL(4,1)": pa.decimal128(4, 1),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}


def make_arrow_table(schema: schemas.Schema, rows: list[tuple]) -> pa.Table:
    arrow_schema = pa.schema(
        {name: _ARROW_TYPES[sql_type] for name, sql_type in schema.items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(schema, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(
    spark: SparkSession, schema: schemas.Schema, rows: list[tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def texts(spark: SparkSession, column: str, values: list[str | None]) -> DataFrame:
    """Build a DataFrame of the strings, with their zero-based index in column ``n``."""
    return make_df(spark, {"n": "BIGINT", column: "STRING"}, list(enumerate(values)))


def address(place: str, code: str | None = None) -> str:
    """Build the URL parameters for a regional entity (three characters), a province or, given ``code``, a district."""
    if len(place) == 3:
        return f"1=R&2=99&3={place}"
    return f"1=M&37=M&5={place[:2]}&6={place[2:4]}" + (
        "" if code is None else f"&7={code}"
    )


def make_report_url(
    place: str,
    code: str | None = None,
    spend: str = "f",
    ap: str = "",
    year: int | str = 2024,
) -> str:
    return f"{BASE_URL}{address(place, code)}&{'30' if spend == 'c' else '8'}=&y={year}&ap={ap}&cpage=1&psize=400"


def make_listing_url(province: str, year: int = 2025) -> str:
    return f"{BASE_URL}{address(province, '')}&y={year}&cpage=1&psize=400"


def report_row(
    item: str, pim: object = 100, devengado: object = 50, avance: object = "50.0"
) -> list[str]:
    return [
        "",
        item,
        *map(str, [pim, pim, pim, pim, pim, devengado, devengado, avance]),
    ]


def make_report_html(*rows: list[str]) -> str:
    body = "".join(
        "<tr>" + "".join(f"<td>{cell}</td>" for cell in row) + "</tr>" for row in rows
    )
    return (
        f'<html><body><table class="Data">{HEADER_ROW_HTML}{body}</table></body></html>'
    )


def page(
    page_id: int, url: str, *rows: list[str], minute: float | None = None
) -> tuple:
    """Build a raw page row fetched ``minute`` minutes (default: ``page_id``) after ``BASE_TIMESTAMP``."""
    return (
        page_id,
        url,
        BASE_TIMESTAMP + timedelta(minutes=page_id if minute is None else minute),
        make_report_html(*rows),
    )


def fact(row_id: int, **values: object) -> tuple:
    """Build a valid district fact row, then override its columns with ``values``."""
    key = {
        "nivel_gobierno": "M",
        "ubigeo": "010101",
        "tipo_gasto": "f",
        "acti_proy": "1",
        "anio": 2024,
    }
    measures = {
        **dict.fromkeys(schemas.AMOUNT_COLUMNS, 100),
        "avance": Decimal("100.0"),
    }
    row = {"id": row_id, **key, "codigo": "01", "descri": "LABEL", **measures, **values}
    return tuple(row.values())
