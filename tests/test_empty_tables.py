"""Tests that every query handles empty input tables."""

import pytest

from erario.queries.catalog import discover_queries
from tests.compare import collect_rows

DATASETS = ["empty"]
GRAND_TOTALS = {
    "fact_table_counts": [(None, None, *[0] * 7)],
    "approx_fact_cardinalities": [(None, 0, 0, 0, 0)],
}


@pytest.mark.parametrize("name", discover_queries())
def test_empty_input_returns_no_rows_except_grand_totals(result, name):
    assert collect_rows(result) == GRAND_TOTALS.get(name, [])
