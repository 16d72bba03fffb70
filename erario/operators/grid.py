"""The request grid: enumerate report requests, build their URLs and match fetched pages to them.

A *governments* DataFrame has the level, ``ubigeo``, the site's address columns (``kind``, ``area``,
``code``) and ``doc_key``, the name of the government's JSON document. A district that is missing
from the code map has a null ``code`` and cannot be requested.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from erario.functions import urls
from erario.functions.text import sql_literal
from erario.operators.frames import extend, extend_once, project, summarize, union
from erario.operators.skew import Lookup
from erario.schemas import CLOSED_YEARS, GOVERNMENT_KEY, REQUEST_KEY

REQUESTS_PER_YEAR = len(urls.SPEND_TYPE_PARAMS) * len(urls.AP_VALUES)


def get_regions(entities: DataFrame) -> DataFrame:
    """Return the regional governments."""
    return _governments(
        entities, "regional", level="R", area="pliego", code="''", doc_key="pliego"
    )


def get_provinces(places: DataFrame) -> DataFrame:
    """Return the provincial governments: places with a four-character ``ubigeo``."""
    provinces = places.where("length(ubigeo) = 4")
    return _governments(
        provinces, "province", level="M", area="ubigeo", code="''", doc_key="ubigeo"
    )


def get_districts(places: DataFrame, district_codes: DataFrame) -> DataFrame:
    """Return the district governments: places with a six-character ``ubigeo``, including unmapped ones."""
    districts = places.where("length(ubigeo) = 6").join(
        district_codes, "ubigeo", "left"
    )
    return _governments(
        districts,
        "district",
        level="M",
        area="substr(ubigeo, 1, 4)",
        code="nullif(code, '')",
        doc_key="ubigeo",
    )


def get_all_governments(
    entities: DataFrame, places: DataFrame, district_codes: DataFrame
) -> DataFrame:
    """Return the union of regional, provincial and district governments."""
    return union(
        get_regions(entities),
        get_provinces(places),
        get_districts(places, district_codes),
    )


def filter_by_places(
    governments: DataFrame, ubigeo_prefixes: Sequence[str]
) -> DataFrame:
    """Keep the governments whose ``ubigeo`` starts with any given department, province or district code."""
    return governments.where(
        " OR ".join(
            f"startswith(ubigeo, {sql_literal(prefix)})" for prefix in ubigeo_prefixes
        )
    )


@dataclass(frozen=True)
class RequestGrid:
    """The Cartesian product of governments, years, both spend types and all three activity settings."""

    governments: DataFrame
    years: Sequence[int] = CLOSED_YEARS

    @property
    def mapped(self) -> DataFrame:
        """The governments that can be requested from the site."""
        return self.governments.where("code IS NOT NULL")

    @property
    def unmapped(self) -> DataFrame:
        """The districts whose code is missing or empty."""
        return self.governments.where("code IS NULL")

    @property
    def in_years(self) -> str:
        """A SQL predicate that matches rows in the grid's years."""
        return f"anio IN ({_to_smallint_literals(self.years)})"

    def each_year(self, rows: DataFrame) -> DataFrame:
        """Repeat each row once per year, adding the year as ``anio``."""
        return project(
            rows, "*", anio=f"explode(array({_to_smallint_literals(self.years)}))"
        )

    def requests(self) -> DataFrame:
        """Return one row per request. The fixed dimensions are exploded from literals to avoid a join."""
        return project(
            self.each_year(self.governments),
            "*",
            tipo_gasto=f"explode(array({_to_string_literals(urls.SPEND_TYPE_PARAMS)}))",
            acti_proy=f"explode(array({_to_string_literals(urls.AP_VALUES)}))",
        )

    def load_urls(self, site: str = urls.DEFAULT_SITE) -> DataFrame:
        """Return the URLs to fetch for a fact load. Unmapped districts are included with a null ``url``."""
        return project(self.requests(), *REQUEST_KEY, url=urls.build_load_url(site))

    def document_urls(self, site: str = urls.DEFAULT_SITE) -> DataFrame:
        """Return the URLs to fetch for a document refresh: sorted reports and the provinces' district listings."""
        requests = extend(
            self.requests().where("code IS NOT NULL"), url=urls.build_document_url(site)
        )
        provinces_by_year = self.each_year(self.governments.where("kind = 'province'"))
        listings = project(
            provinces_by_year, *GOVERNMENT_KEY, url=urls.build_listing_url(site)
        )
        return union(
            requests.selectExpr(
                "'report' AS kind", *GOVERNMENT_KEY, "tipo_gasto", "acti_proy", "url"
            ),
            extend(listings, kind="'listing'"),
        )

    def answering(self, pages: DataFrame) -> DataFrame:
        """Match pages to the grid's requests, returning one row per match with the request's columns.

        The fixed dimensions are applied as a filter, so only the governments need to be joined.
        """
        filtered = filter_pages_by_year(pages, self.years).where(
            f"acti_proy IN ({_to_string_literals(urls.AP_VALUES)})"
        )
        return self._lookup.join(filtered.drop("nivel_gobierno"), spread_by="page_id")

    @cached_property
    def _lookup(self) -> Lookup:
        return Lookup.of(self.mapped, urls.ADDRESS_COLUMNS)


def with_request_columns(pages: DataFrame) -> DataFrame:
    """Add the request columns parsed from ``url``: the site's address, level, spend type, activity and year."""
    parsed = extend_once(
        extend(pages, url_query=urls.extract_query_string("url")),
        asked=urls.parameters("url_query"),
    )
    return project(
        parsed,
        *pages.columns,
        **urls.address_columns("asked"),
        **urls.request_columns("asked"),
    )


def filter_pages_by_year(pages: DataFrame, years: Sequence[int]) -> DataFrame:
    """Keep the pages whose URL requests one of ``years``, adding the columns from ``with_request_columns``."""
    # Unlike the exact filter, this substring prefilter is pushed down to the scan, so most rows skip URL parsing.
    year_prefilter = " OR ".join(f"contains(url, 'y={year:04d}')" for year in years)
    return with_request_columns(pages.where(year_prefilter)).where(
        f"anio IN ({_to_smallint_literals(years)})"
    )


def resolve_urls(
    pages: DataFrame, entities: DataFrame, district_codes: DataFrame
) -> DataFrame:
    """Resolve each page's URL to its request and place. A shared district code resolves to the lowest ``ubigeo``."""
    mapped_districts = project(
        district_codes.where("code <> ''"),
        "ubigeo",
        "code",
        kind="'district'",
        area="substr(ubigeo, 1, 4)",
    )
    places = summarize(
        union(get_regions(entities), mapped_districts),
        urls.ADDRESS_COLUMNS,
        place="min(ubigeo)",
    )
    page_requests = with_request_columns(pages.select("page_id", "url"))
    return project(
        Lookup.of(places, urls.ADDRESS_COLUMNS).join(
            page_requests, spread_by="page_id", how="left"
        ),
        "page_id",
        "kind",
        nivel_gobierno="if(kind = 'other', NULL, nivel_gobierno)",
        ubigeo="if(kind IN ('province', 'listing'), area, place)",
        tipo_gasto="if(kind = 'other', NULL, tipo_gasto)",
        acti_proy="if(kind IN ('other', 'listing'), NULL, acti_proy)",
        anio="if(kind = 'other', NULL, anio)",
    )


def _governments(rows: DataFrame, kind: str, level: str, **columns: str) -> DataFrame:
    return project(
        rows, "ubigeo", nivel_gobierno=f"'{level}'", kind=f"'{kind}'", **columns
    )


def _to_string_literals(codes: dict[str, str]) -> str:
    return ", ".join(f"'{code}'" for code in codes)


def _to_smallint_literals(years: Sequence[int]) -> str:
    return ", ".join(f"{year:d}S" for year in years)
