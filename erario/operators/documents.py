"""Build, merge, parse and audit the records of the published JSON documents.

Records are processed as rows throughout. Only the writer assembles them into a document, by
streaming them to the file in one of the sort orders below.
"""

from pyspark.sql import DataFrame

from erario.functions import items
from erario.functions.json_records import parse_records, split_records
from erario.operators import extraction, loading
from erario.operators.facts import get_current_figures
from erario.operators.frames import extend, extend_once, project, summarize, union
from erario.schemas import RECORD, REQUEST_KEY

DOCUMENT_REQUEST_KEY = ["doc_key", *REQUEST_KEY]
DOCUMENT_LINE_KEY = ["doc_key", "a", "g", "op", "c", "t"]

# Fetch order: categories before functions, then by acti_proy, then by row number on the page.
PAGE_ORDER = ["op", "t", "row_no"]
# By acti_proy and code; within these, stored records in their original order, then new ones in fetch order.
MERGED_ORDER = ["t", "c", "is_new", "pos", "op", "fetched_at", "row_no"]
# By acti_proy and code, then by year.
HISTORY_ORDER = ["t", "c", "a", "op"]

# History documents are keyed by level and place, since places are not unique across levels.
HISTORY_KEY = "concat(nivel_gobierno, '-', ubigeo)"

# Keep all stored records, including duplicates, and the first occurrence of each record not yet stored.
MERGE_DEDUP_CONDITION = f"""NOT is_new OR 1 = row_number() OVER (
    PARTITION BY doc_key, {", ".join(RECORD)} ORDER BY is_new, fetched_at, row_no)"""

_FIELD_SOURCES = {
    "a": "string(anio)",
    "g": "nivel_gobierno",
    "op": "tipo_gasto",
    "c": "codigo",
    "p": "double(pim)",
    "d": "double(devengado)",
    "i": "double(girado)",
    "t": "acti_proy",
}


def validate_pages(matched_pages: DataFrame) -> DataFrame:
    """Parse and validate the three amounts used in records. Other cells are not validated."""
    return extraction.with_typed_rows(
        matched_pages, extraction.UNROUNDED_HEADLINE_PARSERS
    )


def extract_page_records(validated: DataFrame) -> DataFrame:
    """Return one record per report row of the valid pages."""
    rows = extraction.explode_report_rows(
        loading.filter_valid_pages(validated), *DOCUMENT_REQUEST_KEY, "fetched_at"
    )
    rows_with_code = extend(rows, codigo=items.fixed_width_code("item"))
    return project(rows_with_code, "doc_key", "fetched_at", "row_no", **_FIELD_SOURCES)


def build_history_records(facts: DataFrame) -> DataFrame:
    """Return one record per budget line, with its current amounts."""
    return project(get_current_figures(facts), doc_key=HISTORY_KEY, **_FIELD_SOURCES)


def replace_doc_key_with_ubigeo(records: DataFrame) -> DataFrame:
    """Replace the ``doc_key`` of history records with the ``ubigeo`` it contains."""
    return records.selectExpr(
        "substr(doc_key, length(g) + 2) AS ubigeo", "pos", *RECORD
    )


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Deduplicate each document's page records on all eight fields, e.g. after repeated fetches of a page."""
    return summarize(
        records,
        ["doc_key", *RECORD],
        fetched_at="min(fetched_at)",
        row_no="min(row_no)",
    )


def build_merge_candidates(
    fetched: DataFrame, stored: DataFrame | None = None
) -> DataFrame:
    """Union page and stored records, to be filtered by ``MERGE_DEDUP_CONDITION`` and sorted by ``MERGED_ORDER``."""
    new_records = extend(fetched, is_new="true", pos="CAST(NULL AS INT)")
    return (
        new_records
        if stored is None
        else union(extend(stored, is_new="false"), new_records)
    )


def parse_documents(documents: DataFrame) -> DataFrame:
    """Replace ``body`` with the parsed ``records``, which is null for a corrupt document."""
    return extend_once(documents, records=parse_records("body")).drop("body")


def explode_records(documents: DataFrame, with_json: bool = False) -> DataFrame:
    """Return one row per record, with its 1-based position. Corrupt documents produce no rows.

    If a document is split across several bodies, the ``n_earlier`` column holds each body's record offset.
    ``with_json`` adds ``stored_json``, the record's raw JSON, including unknown and mistyped fields.
    """
    offset_expr = "n_earlier" if "n_earlier" in documents.columns else "0"
    parsed = parse_documents(
        extend_once(documents, texts=split_records("body")) if with_json else documents
    )
    exploded = parsed.selectExpr("*", "posexplode(records) AS (record_index, record)")
    json_columns = ["texts[record_index] AS stored_json"] if with_json else []
    return exploded.selectExpr(
        "doc_key", f"{offset_expr} + record_index + 1 AS pos", "record.*", *json_columns
    )


def last_versions(records: DataFrame) -> DataFrame:
    """Return the last record for each budget line of a document, with the line's record count in ``n_stored``."""
    value_columns = ", ".join(
        name for name in records.columns if name not in DOCUMENT_LINE_KEY
    )
    lines = summarize(
        records,
        DOCUMENT_LINE_KEY,
        last=f"max_by(struct({value_columns}), pos)",
        n_stored="count(*)",
    )
    return lines.selectExpr(*DOCUMENT_LINE_KEY, "last.*", "n_stored")


def corrupt(documents: DataFrame) -> DataFrame:
    """Return a quarantine entry for each document that is not a JSON array of objects."""
    return project(
        parse_documents(documents).where("records IS NULL"),
        reason="'corrupt_document'",
        source="doc_key",
    )


def with_ubigeo(records: DataFrame, entities: DataFrame) -> DataFrame:
    """Add the ``ubigeo`` of each record's document."""
    joined = records.join(
        project(entities, doc_key="pliego", entity_place="ubigeo"), "doc_key", "left"
    )
    return joined.selectExpr(
        "doc_key", "pos", "coalesce(entity_place, doc_key) AS ubigeo", *RECORD
    )


def audit_documents(
    documents: DataFrame, entities: DataFrame, places: DataFrame
) -> DataFrame:
    """Find documents that are missing, corrupt or unsorted, or contain duplicate or conflicting records.

    Each document is already a single row, so it is checked by sorting its records array and comparing
    adjacent elements. Only the audit results are shuffled.
    """
    sorted_docs = extend_once(
        parse_documents(documents),
        by_line="sort_array(transform(records, r -> struct(struct(r.a, r.g, r.op, r.c, r.t) AS line, r.p, r.d, r.i)))",
        sort_keys="transform(records, r -> struct(r.t, r.c))",
    )
    deduplicated = extend_once(
        sorted_docs, versions="filter(by_line, (r, n) -> NOT r <=> get(by_line, n - 1))"
    )
    is_second_version = "r.line <=> get(versions, n - 1).line AND NOT r.line <=> get(versions, n - 2).line"
    audit_results = project(
        deduplicated,
        "doc_key",
        status="if(records IS NULL, 'corrupt', 'ok')",
        n_records="bigint(array_size(records))",
        n_repeats="bigint(array_size(records) - array_size(versions))",
        n_conflicts=f"bigint(array_size(filter(versions, (r, n) -> {is_second_version})))",
        is_sorted="sort_keys = sort_array(sort_keys)",
    )
    expected_keys = union(
        project(entities, doc_key="pliego"), project(places, doc_key="ubigeo")
    ).distinct()
    return audit_results.join(
        extend(expected_keys, expected="true"), "doc_key", "full"
    ).selectExpr(
        "doc_key",
        "coalesce(expected, false) AS expected",
        "coalesce(status, 'missing') AS status",
        "n_records",
        "n_repeats",
        "n_conflicts",
        "is_sorted",
    )


def reconcile_with_facts(
    documents: DataFrame, entities: DataFrame, facts: DataFrame, year: int
) -> DataFrame:
    """Per document, count the year's budget lines that match the facts, differ, or exist on one side only.

    A line matches if any of its versions in the document has the same amounts as its current fact row.
    """
    regions = project(entities, "ubigeo", "pliego", nivel_gobierno="'R'")
    joined = (
        get_current_figures(facts)
        .where(f"anio = {year:d}")
        .join(regions, ["nivel_gobierno", "ubigeo"], "left")
    )
    stored = project(
        joined,
        doc_key="if(nivel_gobierno = 'M', ubigeo, pliego)",
        is_fact="true",
        **_FIELD_SOURCES,
    )
    published = extend(
        explode_records(documents).where(f"a = '{year:d}'"), is_fact="false"
    )

    line_key = ["doc_key", "op", "t", "c"]
    versions = summarize(
        union(stored.where("doc_key IS NOT NULL"), published),
        [*line_key, "p", "d", "i"],
        in_facts="any(is_fact)",
        in_document="any(NOT is_fact)",
    )
    lines = summarize(
        versions,
        line_key,
        agrees="any(in_facts AND in_document)",
        stored="any(in_facts)",
        published="any(in_document)",
    )
    return summarize(
        lines,
        ["doc_key"],
        n_equal="count_if(agrees)",
        n_different="count_if(stored AND published AND NOT agrees)",
        n_only_facts="count_if(NOT published)",
        n_only_document="count_if(NOT stored)",
    )


def diff_records(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count each distinct record of ``after`` per document, and flag those missing from ``before`` as new."""
    tagged = union(extend(before, is_earlier="true"), extend(after, is_earlier="false"))
    counts = summarize(
        tagged,
        ["doc_key", *RECORD],
        n_copies="count_if(NOT is_earlier)",
        is_new="NOT any(is_earlier)",
    )
    return counts.where("n_copies > 0")
