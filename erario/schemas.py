"""The data model: keys, column groups and the fixed schemas of all tables.

A *government* is identified by a level (R regional, M municipal) and a place code, the ``ubigeo``.
A *request* identifies one of a government's reports: by category (c) or function (f), for all
spending (1), projects (2) or activities (3), in one year. A budget *line* is one code within a request.
"""

GOVERNMENT_KEY = ["nivel_gobierno", "ubigeo"]
GOVERNMENT_YEAR_KEY = [*GOVERNMENT_KEY, "anio"]
REQUEST_KEY = [*GOVERNMENT_KEY, "tipo_gasto", "acti_proy", "anio"]
LINE_KEY = [*REQUEST_KEY, "codigo"]

# Opening budget, modified budget, certified, committed yearly, committed monthly, accrued, paid.
AMOUNT_COLUMNS = [
    "pia",
    "pim",
    "certi",
    "comp_anua",
    "eje_aten_comp_men",
    "devengado",
    "girado",
]
HEADLINE_AMOUNT_COLUMNS = ["pim", "devengado", "girado"]
NUMERIC_COLUMNS = [*AMOUNT_COLUMNS, "avance"]
FACT_COLUMNS = [*LINE_KEY, "descri", *NUMERIC_COLUMNS]

# The cells of a report row from left to right, and the site's maximum number of rows per page.
REPORT_CELLS = ["selector", "item", *NUMERIC_COLUMNS]
ROW_WIDTH = len(REPORT_CELLS)
PAGE_ROW_LIMIT = 400

CLOSED_YEARS = range(2016, 2025)
LOOKUP_YEARS = range(2016, 2024)

Schema = dict[str, str]

FACTS: Schema = {
    "id": "BIGINT",
    "nivel_gobierno": "STRING",
    "ubigeo": "STRING",
    "tipo_gasto": "STRING",
    "acti_proy": "STRING",
    "anio": "SMALLINT",
    "codigo": "STRING",
    "descri": "STRING",
    **dict.fromkeys(AMOUNT_COLUMNS, "BIGINT"),
    "avance": "DECIMAL(4,1)",
}
# Maximum string lengths for fact table columns.
MAX_LENGTHS = {
    "nivel_gobierno": 1,
    "ubigeo": 6,
    "tipo_gasto": 1,
    "acti_proy": 1,
    "codigo": 10,
}

# The source of a fact row: a page row or a CSV line. Null for imported rows.
# Only paginated report loads populate `page_no` and `complete`.
LINEAGE: Schema = {
    "page_id": "BIGINT",
    "fetched_at": "TIMESTAMP",
    "row_no": "INT",
    "page_no": "INT",
    "complete": "BOOLEAN",
    "file_name": "STRING",
    "line_no": "BIGINT",
}

PAGES: Schema = {
    "page_id": "BIGINT",
    "url": "STRING",
    "fetched_at": "TIMESTAMP",
    "html": "STRING",
}
ENTITIES: Schema = {"pliego": "STRING", "ubigeo": "STRING"}
PLACES: Schema = {"ubigeo": "STRING"}
DISTRICT_CODES: Schema = {"ubigeo": "STRING", "code": "STRING"}
STAGED_LINES: Schema = {"file_name": "STRING", "line_no": "BIGINT", "line": "STRING"}
DOCUMENTS: Schema = {"doc_key": "STRING", "body": "STRING"}
LOG_LINES: Schema = {"log_name": "STRING", "line": "STRING"}
LOOKUP_CALLS: Schema = {"call_id": "BIGINT", "codigo_ubigeo": "STRING", "cp": "STRING"}

# A record of a published JSON document: year, level, tipo_gasto, codigo, pim, devengado, girado
# and acti_proy.
RECORD: Schema = {
    "a": "STRING",
    "g": "STRING",
    "op": "STRING",
    "c": "STRING",
    "p": "DOUBLE",
    "d": "DOUBLE",
    "i": "DOUBLE",
    "t": "STRING",
}

# A record of a staged CSV file. Progress (`avance`) stays a string until the bulk load validates it.
STAGED_RECORD: Schema = {
    "codigo": "STRING",
    "descri": "STRING",
    **dict.fromkeys(AMOUNT_COLUMNS, "BIGINT"),
    "avance": "STRING",
    "sector": "INT",
    "ubigeo": "STRING",
    "tipo_gasto": "STRING",
    "acti_proy": "STRING",
    "anio": "SMALLINT",
}


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark's readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())
