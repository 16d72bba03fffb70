"""SQL expressions for building and parsing report site URLs.

The site identifies a government by ``kind``, ``area`` and ``code``: a regional government by its
entity number, a province by its place code, and a district by its province plus a site-specific
code. ``code`` is empty for all but districts.
"""

from erario.functions.text import extract, sql_literal, matches, translate
from erario.schemas import PAGE_ROW_LIMIT

DEFAULT_SITE = "https://budget.example/report"
ADDRESS_COLUMNS = ["kind", "area", "code"]
UNKNOWN_ACTI_PROY = "0"

# Fixed query string fragments, parameter names, and mappings from internal codes to the site's equivalents.
_QUERY_PREFIX = "?_uhc=yes&0=&"
_REGIONAL_PARAMS = "1=R&2=99&3="
_MUNICIPAL_PARAMS = "1=M&37=M&5="
_FIRST_PAGE_PARAMS = f"&cpage=1&psize={PAGE_ROW_LIMIT}"
_SORT_PARAMS = "&of=col2&od=1"
QUERY_PARAMS = {
    "level": "1",
    "entity": "3",
    "department": "5",
    "province": "6",
    "district": "7",
    "year": "y",
    "ap": "ap",
}
SPEND_TYPE_PARAMS = {"c": "30", "f": "8"}
AP_VALUES = {"1": "", "2": "Proyecto", "3": "Actividad"}


def build_load_url(site: str = DEFAULT_SITE) -> str:
    """Build the request URL for a fact load from the address and request columns; null if the code is missing."""
    return _build_report_url(
        site, keep_empty_ap="kind <> 'regional'", ending=_FIRST_PAGE_PARAMS
    )


def build_document_url(site: str = DEFAULT_SITE) -> str:
    """Build the request URL for a document refresh, with server-side sorting."""
    return _build_report_url(
        site, keep_empty_ap="false", ending=_FIRST_PAGE_PARAMS + _SORT_PARAMS
    )


def build_listing_url(site: str = DEFAULT_SITE) -> str:
    """Build the URL of the page that lists a province's districts for the year ``anio``."""
    return f"concat({_build_government_url(site)}, '&7=&y=', string(anio), '{_FIRST_PAGE_PARAMS}')"


def extract_query_string(url: str) -> str:
    """Extract the query string with an ``&`` before every key-value pair, as the parsers below expect."""
    return f"concat('&', regexp_extract({url}, {sql_literal(r'\A[^?#]*\?([^#]*)')}, 1))"


def extract_query_param(query: str, param_key: str) -> str:
    """Extract the first raw value of a parameter in ``QUERY_PARAMS``; null if it is absent."""
    return _first_param_value(query, QUERY_PARAMS[param_key])


def extract_page_number(url: str) -> str:
    """Extract the requested page number: 1 if it is absent, null if it is not a valid number."""
    raw_page = (
        f"coalesce({_first_param_value(extract_query_string(url), 'cpage')}, '1')"
    )
    return f"try_cast({extract(raw_page, r'\A([0-9]{1,9})\z')} AS INT)"


def spend_type(query: str) -> str:
    """Derive ``tipo_gasto``: c (by category) takes precedence over f (by function); null if neither is requested."""
    cases = " ".join(
        f"WHEN contains({query}, '&{name}=') THEN '{code}'"
        for code, name in SPEND_TYPE_PARAMS.items()
    )
    return f"CASE {cases} END"


def parameters(query: str) -> str:
    """Build a struct of ``QUERY_PARAMS`` and ``spend_type`` for ``request_columns`` and ``address_columns``."""
    fields = ", ".join(
        f"'{param_key}', {extract_query_param(query, param_key)}"
        for param_key in QUERY_PARAMS
    )
    return f"named_struct({fields}, 'spend_type', {spend_type(query)})"


def request_columns(params: str) -> dict[str, str]:
    """Derive the level, spend type, activity or project, and year columns from a ``parameters`` struct."""
    ap_cases = " ".join(
        f"WHEN '{value}' THEN '{code}'" for code, value in AP_VALUES.items()
    )
    return {
        "nivel_gobierno": f"{params}.level",
        "tipo_gasto": f"{params}.spend_type",
        "acti_proy": f"CASE coalesce({params}.ap, '') {ap_cases} ELSE '{UNKNOWN_ACTI_PROY}' END",
        "anio": f"CASE WHEN {matches(f'{params}.year', '[0-9]{4}')} THEN try_cast({params}.year AS SMALLINT) END",
    }


def address_columns(params: str) -> dict[str, str]:
    """Derive ``ADDRESS_COLUMNS`` from a ``parameters`` struct. ``kind`` is a government type, listing or other."""
    is_report = f"{params}.spend_type IS NOT NULL"
    return {
        "kind": f"""CASE
            WHEN {params}.level = 'R' AND {is_report} THEN 'regional'
            WHEN {params}.level = 'M' AND {is_report} AND {params}.district IS NULL THEN 'province'
            WHEN {params}.level = 'M' AND {is_report} AND {params}.district <> '' THEN 'district'
            WHEN {params}.level = 'M' AND NOT {is_report} AND {params}.district = '' THEN 'listing'
            ELSE 'other' END""",
        "area": f"""CASE
            WHEN {params}.level = 'R' THEN {params}.entity
            WHEN length({params}.department) = 2 AND length({params}.province) = 2
                THEN concat({params}.department, {params}.province) END""",
        "code": f"if({params}.level = 'R', '', coalesce({params}.district, ''))",
    }


def build_second_page_url(url: str) -> str:
    """Rewrite a page 1 URL to request page 2; null for any other URL."""
    first_page = sql_literal(r"\A([^?#]*+\?(?:(?!cpage=)[^&#]*+&)*+cpage=)1(?![^&#])")
    return f"CASE WHEN {url} RLIKE {first_page} THEN regexp_replace({url}, {first_page}, {sql_literal(r'$1\2')}) END"


def _first_param_value(query: str, name: str) -> str:
    key = f"'&{name}='"
    query_prefix = f"substring_index({query}, {key}, 2)"
    return f"if(contains({query}, {key}), substring_index(substring_index({query_prefix}, {key}, -1), '&', 1), NULL)"


def _build_government_url(site: str) -> str:
    municipal_params = (
        f"concat('{_MUNICIPAL_PARAMS}', substr(area, 1, 2), '&6=', substr(area, 3, 2))"
    )
    return f"""concat({sql_literal(site + _QUERY_PREFIX)}, CASE kind
        WHEN 'regional' THEN concat('{_REGIONAL_PARAMS}', area)
        WHEN 'province' THEN {municipal_params}
        WHEN 'district' THEN concat({municipal_params}, '&7=', code) END)"""


def _build_report_url(site: str, keep_empty_ap: str, ending: str) -> str:
    spend_param = translate("tipo_gasto", SPEND_TYPE_PARAMS)
    ap_value = translate("acti_proy", AP_VALUES)
    return f"""concat({_build_government_url(site)}, '&', {spend_param}, '=&y=', string(anio),
        if({ap_value} <> '' OR {keep_empty_ap}, concat('&ap=', {ap_value}), ''), '{ending}')"""
