"""Tests for the spending lookup's Python and SQL APIs."""

import pytest

from erario import schemas
from erario.operators import lookup
from tests.builders import fact, make_df
from tests.compare import assert_same_rows, collect_rows


@pytest.fixture
def stored(spark):
    overrides = [{"anio": year} for year in (2015, 2016, 2016, 2024)]
    overrides += [
        {"anio": 2023, "nivel_gobierno": "R"},
        {"anio": 2020, "acti_proy": "x"},
    ]
    overrides += [{"anio": 2020, "ubigeo": "731"}]
    facts_df = make_df(
        spark,
        schemas.FACTS,
        [fact(n, **{"ubigeo": "0731", **values}) for n, values in enumerate(overrides)],
    )
    lookup.register_sql_function(facts_df)
    return facts_df


def test_returns_deduplicated_rows_for_both_government_levels_latest_first(
    spark, stored
):
    result_df = lookup.place_spending(stored, "0731", "f")
    expected = [(2023, "R", 1), (2020, "M", None), (2016, "M", 1)]
    assert (
        collect_rows(result_df.select("ano_eje", "tipo_gobierno", "tip_act_proy"))
        == expected
    )
    assert_same_rows(
        spark.sql("SELECT * FROM place_spending('0731', 'f')"), collect_rows(result_df)
    )


def test_null_argument_returns_no_rows(spark, stored):
    assert lookup.place_spending(stored, None, "f").isEmpty()
    assert spark.sql("SELECT * FROM place_spending('0731', NULL)").isEmpty()


def test_sql_function_accepts_column_arguments(spark, stored):
    calls_sql = "VALUES ('0731'), ('731'), ('9999') AS calls (place)"
    counts_df = spark.sql(
        f"SELECT place, count(*) FROM {calls_sql}, LATERAL place_spending(place, 'f') GROUP BY place"
    )
    assert_same_rows(counts_df, [("0731", 3), ("731", 1)])
