"""Tests for building URLs from requests and parsing them back. The fuzzed URLs are synthetic."""

import random

from erario import schemas
from erario.functions import urls
from erario.operators import grid
from erario.operators.frames import extend, project
from tests.brute_force.tables import Url
from tests.builders import make_df, texts
from tests.compare import assert_same_rows, collect_rows


def test_grid_urls_round_trip_to_their_requests(spark):
    governments_df = grid.get_all_governments(
        make_df(spark, schemas.ENTITIES, [("601", "01"), ("602", "0101")]),
        make_df(
            spark, schemas.PLACES, [("0101",), ("010101",), ("010102",), ("020101",)]
        ),
        make_df(
            spark,
            schemas.DISTRICT_CODES,
            [("010101", "8"), ("010102", "030"), ("020101", "8")],
        ),
    )
    request_grid = grid.RequestGrid(governments_df, [2024])
    request_columns = ["url", *schemas.GOVERNMENT_KEY, "tipo_gasto", "acti_proy"]
    for requests_df in (
        request_grid.load_urls(),
        request_grid.document_urls().where("kind = 'report'"),
    ):
        matched_df = request_grid.answering(
            extend(requests_df.select("url"), page_id="xxhash64(url)")
        )
        assert requests_df.count() == 6 * grid.REQUESTS_PER_YEAR
        assert_same_rows(
            matched_df.select(request_columns),
            collect_rows(requests_df.select(request_columns)),
        )


def test_extract_query_param_returns_first_value_without_decoding(spark):
    rng = random.Random(8)
    tokens = [
        "&",
        "&",
        "=",
        "&y=",
        "&7=",
        "&37=",
        "&ap=",
        "y",
        "7",
        "ñ",
        "%41",
        "+",
        "?",
        "#",
        "\n",
    ]
    fuzzed_urls = [
        "x?" + "".join(rng.choices(tokens, k=rng.randint(0, 9))) for _ in range(5_000)
    ]
    param_exprs = {
        name: urls.extract_query_param(urls.extract_query_string("url"), name)
        for name in urls.QUERY_PARAMS
    }
    expected = [
        (url, *map(Url(url).values.get, urls.QUERY_PARAMS.values()))
        for url in fuzzed_urls
    ]
    assert_same_rows(
        project(texts(spark, "url", fuzzed_urls), "url", **param_exprs), expected
    )
